"""Streaming byte-level BPE that produces the same token IDs and decoded text as the `tokenizers` library.

A merge at the end of a word can change earlier tokens, but only through a chain of merge rules of
increasing rank. The longest such chain in a merge list gives a lookahead beyond which tokens are final
(see Berglund and van der Merwe, "Formalizing BPE tokenization"). The encoder therefore reads text
in chunks with a buffer sized by that lookahead, even for a word that is megabytes long.

Token IDs are stored as binary little-endian uint32 values, the layout that training loaders memory-map.
"""

import codecs
import json
import unicodedata
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import repeat
from pathlib import Path
from struct import pack, unpack

import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length
from tokenizers import Regex, normalizers

from tillroll.llm.batches import map_texts, map_values

# Pre-tokenization pattern for byte-level BPE; L and N are placeholders for the letter and number classes.
_WORD_PATTERN_TEMPLATE = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?{L}+| ?{N}+| ?[^\s{L}{N}]+|\s+(?!\S)|\s+"
)

# Tokenizer files store each byte as its Latin-1 character if visible, otherwise as a character from U+0100 up.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
]
BYTE_CHARACTERS = "".join(
    chr(
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    )
    for byte in range(256)
)

_NO_MERGE = 2**31
_CHUNK_SIZE = 2**14
_MAX_CACHED_WORDS = 500_000
_MAX_CACHED_WORD_LENGTH = 40


def encode_documents(docs: DataFrame, codec: "BpeCodec") -> DataFrame:
    """Tokenize each document without a shuffle, returning `doc_id`, `n_tokens` and `ids`.

    Null or empty text produces no token IDs. Special token strings are encoded as special tokens.
    Duplicate rows and null `doc_id` values are preserved, other columns are ignored, and empty input
    returns no rows. Text is never truncated; merges of equal rank apply leftmost first.
    """
    return _with_token_count(
        docs.select(
            "doc_id", map_texts("text", codec.encode_all, "binary").alias("ids")
        )
    )


def decode_documents(encoded_df: DataFrame, codec: "BpeCodec") -> DataFrame:
    """Decode each row's `ids`, including special tokens, returning `doc_id` and `text`.

    Null `ids` decode to an empty string, unknown IDs are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    return encoded_df.select(
        "doc_id", map_values(col("ids"), codec.decode_all, "string").alias("text")
    )


def round_trip_documents(docs: DataFrame, codec: "BpeCodec") -> DataFrame:
    """Encode and decode in one pass, returning the `encode_documents` columns plus the decoded `text`."""
    round_trip = map_texts(
        "text", codec.round_trip_all, "struct<ids: binary, text: string>"
    )
    return _with_token_count(
        docs.select("doc_id", round_trip.alias("both")).select("doc_id", "both.*")
    )


def _with_token_count(encoded_df: DataFrame) -> DataFrame:
    return encoded_df.select(
        "doc_id",
        (length("ids") / 4).cast("long").alias("n_tokens"),
        *encoded_df.columns[1:],
    )


def compute_lookahead_bytes(merges: Sequence[tuple[bytes, bytes]]) -> int:
    """Return how many trailing bytes of a partial word may be tokenized differently once more input arrives.

    A token is unstable if a rule could merge it with an unstable right neighbour. Instability
    propagates further left only through a later rule whose right side starts with that token.
    """
    lookahead_by_prefix: dict[bytes, int] = {}
    for left, right in reversed(merges):
        lookahead = len(left) + lookahead_by_prefix.get(left, 0)
        for end in range(1, len(right) + 1):
            lookahead_by_prefix[right[:end]] = max(
                lookahead, lookahead_by_prefix.get(right[:end], 0)
            )
    return max(lookahead_by_prefix.values(), default=0)


class BpeCodec:
    """A BPE encoder and decoder built from a byte vocabulary, merges in priority order, and special tokens."""

    def __init__(
        self,
        vocabulary: Mapping[bytes, int],
        merges: Sequence[tuple[bytes, bytes]],
        special_tokens: Mapping[str, int],
    ):
        rank_by_token = {
            left + right: rank for rank, (left, right) in enumerate(merges)
        }
        if any(
            rank_by_token.get(part, -1) >= rank
            for rank, pair in enumerate(merges)
            for part in pair
        ):
            raise ValueError(
                "A merge uses a token that a later merge makes, so no lookahead is sufficient"
            )
        self.lookahead = compute_lookahead_bytes(merges)
        self._byte_ids = [vocabulary[bytes([byte])] for byte in range(256)]
        self._ranks = {
            (vocabulary[left], vocabulary[right]): rank
            for rank, (left, right) in enumerate(merges)
        }
        self._merged = [vocabulary[left + right] for left, right in merges]
        self._special = dict(special_tokens)
        self._bytes = {token_id: token for token, token_id in vocabulary.items()}
        self._bytes |= {
            token_id: token.encode() for token, token_id in special_tokens.items()
        }
        self._specials = regex.compile(
            "|".join(map(regex.escape, sorted(special_tokens, key=len, reverse=True)))
            or "(?!)"
        )
        self._words = _compile_word_pattern()
        self._known: dict[str, bytes] = {}

    @classmethod
    def from_file(cls, path: str) -> "BpeCodec":
        """Load a `tokenizers` JSON file. Raise ValueError unless it is plain byte-level BPE."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        unsupported = [
            config["normalizer"],
            pre_tokenizer.get("add_prefix_space"),
            not pre_tokenizer.get("use_regex", True),
        ]
        unsupported += map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        )
        unsupported += [
            token[flag]
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip")
        ]
        if (
            model["type"] != "BPE"
            or pre_tokenizer.get("type") != "ByteLevel"
            or any(unsupported)
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        char_to_byte = {
            ord(character): byte for byte, character in enumerate(BYTE_CHARACTERS)
        }

        def token_to_bytes(token: str) -> bytes:
            return token.translate(char_to_byte).encode("latin-1")

        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        return cls(
            {
                token_to_bytes(token): token_id
                for token, token_id in model["vocab"].items()
            },
            [(token_to_bytes(left), token_to_bytes(right)) for left, right in pairs],
            {token["content"]: token["id"] for token in added_tokens},
        )

    def encode_stream(self, chunks: Iterable[str]) -> Iterator[bytes]:
        """Yield packed token IDs as soon as no later chunk can change them. Chunk boundaries may fall anywhere."""
        pending_text, partial_word = "", b""
        for text, terminator in self._between_specials(chunks):
            words = self._words.findall(pending_text + text)
            pending_text = ""
            if terminator is None and words:
                # The last word may continue in the next chunk, and a preceding apostrophe may start a contraction.
                pending_text = words.pop()
                if words and words[-1] == "'" and len(pending_text) == 1:
                    pending_text = words.pop() + pending_text
            if partial_word and words:
                ids, remainder = self._stable_ids(partial_word + words.pop(0).encode())
                yield _packed(ids + self._merge(remainder))
                partial_word = b""
            get_cached = self._known.get
            yield b"".join(
                [get_cached(word) or self._encode_word(word) for word in words]
            )
            if len(pending_text) > 3:
                # The pattern only needs the last two characters to resume matching the word.
                ids, partial_word = self._stable_ids(
                    partial_word + pending_text[:-2].encode()
                )
                pending_text = pending_text[-2:]
                yield _packed(ids)
            if terminator:
                yield terminator

    def decode_stream(self, chunks: Iterable[bytes]) -> Iterator[str]:
        """Decode chunks of packed token IDs. Only an incomplete UTF-8 sequence is buffered between chunks."""
        decoder = codecs.getincrementaldecoder("utf-8")(errors="replace")
        for chunk in chunks:
            yield decoder.decode(
                b"".join(
                    map(
                        self._bytes.get,
                        unpack(f"<{len(chunk) // 4}I", chunk),
                        repeat(b""),
                    )
                )
            )
        yield decoder.decode(b"", final=True)

    def encode_all(self, texts: list[str]) -> list[bytes]:
        return [b"".join(self.encode_stream(_iter_chunks(text))) for text in texts]

    def decode_all(self, encoded: list[bytes | None]) -> list[str]:
        return [
            "".join(self.decode_stream(_iter_chunks(ids or b""))) for ids in encoded
        ]

    def round_trip_all(self, texts: list[str]) -> list[tuple[bytes, str]]:
        encoded = self.encode_all(texts)
        return list(zip(encoded, self.decode_all(encoded)))

    def _between_specials(
        self, chunks: Iterable[str]
    ) -> Iterator[tuple[str, bytes | None]]:
        """Split the stream on special tokens, yielding (text, terminator) pairs.

        The terminator is the special token's packed ID, None if the text may continue, or empty at end of input.
        """
        buffer, max_partial_length = "", max(map(len, self._special), default=1) - 1
        for chunk in chunks:
            buffer, start = buffer + chunk, 0
            stable_end = len(buffer) - max_partial_length
            for match in self._specials.finditer(buffer):
                if match.start() < stable_end:
                    yield buffer[start : match.start()], _packed(
                        [self._special[match[0]]]
                    )
                    start = match.end()
            yield buffer[start : max(start, stable_end)], None
            buffer = buffer[max(start, stable_end) :]
        terminators = [
            _packed([self._special[token]]) for token in self._specials.findall(buffer)
        ]
        yield from zip(self._specials.split(buffer), [*terminators, b""])

    def _encode_word(self, word: str) -> bytes:
        if len(word) > _MAX_CACHED_WORD_LENGTH:
            ids, remainder = self._stable_ids(word.encode())
            return _packed(ids + self._merge(remainder))
        cache = self._known
        if len(cache) >= _MAX_CACHED_WORDS:
            # Frequent words tend to be cached early, so evict the newer half.
            while len(cache) > _MAX_CACHED_WORDS // 2:
                cache.popitem()
        ids = cache[word] = _packed(self._merge(word.encode()))
        return ids

    def _stable_ids(self, data: bytes) -> tuple[list[int], bytes]:
        """Return a word's leading IDs that later input cannot change, and a remainder shorter than one window."""
        window_size = 2 * self.lookahead + 1
        ids, start = [], 0
        while len(data) - start >= window_size:
            stable_end = start + window_size - self.lookahead
            for token_id in self._merge(data[start : start + window_size]):
                if start + len(self._bytes[token_id]) > stable_end:
                    break
                ids.append(token_id)
                start += len(self._bytes[token_id])
        return ids, data[start:]

    def _merge(self, data: bytes) -> list[int]:
        """Apply BPE merges to one window, always merging the leftmost pair with the lowest rank first."""
        get_rank = self._ranks.get
        merged_ids = self._merged
        ids = [-1, *map(self._byte_ids.__getitem__, data), -1]
        ranks = list(map(get_rank, zip(ids, ids[1:]), repeat(_NO_MERGE)))
        while (min_rank := min(ranks)) != _NO_MERGE:
            index = ranks.index(min_rank)
            token_id = ids[index] = merged_ids[min_rank]
            del ids[index + 1], ranks[index]
            ranks[index - 1] = get_rank((ids[index - 1], token_id), _NO_MERGE)
            ranks[index] = get_rank((token_id, ids[index + 1]), _NO_MERGE)
        return ids[1:-1]


def _packed(ids: list[int]) -> bytes:
    return pack(f"<{len(ids)}I", *ids)


def _iter_chunks(data: str | bytes) -> Iterator:
    return (
        data[start : start + _CHUNK_SIZE] for start in range(0, len(data), _CHUNK_SIZE)
    )


def _compile_word_pattern() -> "regex.Pattern":
    """Compile the word pattern, excluding letters and numbers newer than the Unicode version in `tokenizers`."""
    alphanumerics = regex.findall(r"[\p{L}\p{N}]", "".join(map(chr, range(0x40000))))
    unassigned = "".join(
        character
        for character in alphanumerics
        if unicodedata.category(character) == "Cn"
    )
    unsupported = normalizers.Replace(Regex(r"[\p{L}\p{N}]"), "").normalize_str(
        unassigned
    )
    if not unsupported:
        return regex.compile(_WORD_PATTERN_TEMPLATE.format(L=r"\p{L}", N=r"\p{N}"))
    codes = set(map(ord, unsupported))
    range_starts, range_ends = (
        sorted(code for code in codes if code + step not in codes) for step in (-1, 1)
    )
    ranges = "".join(
        f"{chr(start)}-{chr(end)}" for start, end in zip(range_starts, range_ends)
    )
    # Check the enclosing range first so that most characters skip the individual ranges.
    excluded = f"[{unsupported[0]}-{unsupported[-1]}&&[{ranges}]]"
    return regex.compile(
        _WORD_PATTERN_TEMPLATE.format(
            L=rf"[\p{{L}}--{excluded}]", N=rf"[\p{{N}}--{excluded}]"
        ),
        regex.V1,
    )
