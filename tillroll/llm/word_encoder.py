"""Compute a `tokenizers` tokenizer's token ids several times faster than encoding whole texts.

Two fast paths are first validated on probe texts, and each is enabled only if it produces identical ids.
"""

from codecs import charmap_decode
from collections.abc import Callable
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import CharDelimiterSplit

from tillroll.llm.bpe import BYTE_CHARACTERS

_MAX_CACHE_BYTES = 12 * 2**20
_WORDS_PER_CALL = 2_000

# A plain word consists of Latin-1 letters, optionally followed by these punctuation characters.
_LETTERS = "".join(
    letter for letter in map(chr, [*range(128), *range(192, 256)]) if letter.isalpha()
)
_PUNCTUATION = '!"#$%&)*,-.:;?]'


class WordEncoder:
    """Tokenizer wrapper that encodes each distinct word once and caches it, if the tokenizer discards whitespace.

    If the tokenizer's only preprocessing of a plain word is to lowercase it and split off punctuation,
    the letters are passed directly to the underlying model, in batches of thousands of words.
    """

    def __init__(self, tokenizer_path: str):
        self._tokenizer = Tokenizer.from_file(tokenizer_path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        self._stems = _WordCache()
        self._others = _WordCache()

        probe_text = " It's  a\ttest,\r\n of 12\x0bwords\x0c. "
        text_ids, *word_ids = self._by_tokenizer(
            pa.array([probe_text, *probe_text.split()])
        ).to_pylist()
        self._by_word = text_ids == b"".join(word_ids)
        endings = ["", *_PUNCTUATION, _PUNCTUATION]
        probe_words = pa.array(
            [
                prefix + letter + ending
                for prefix in ("", "ab")
                for letter in _LETTERS
                for ending in endings
            ]
        )
        marks_word_ends = bool(suffix) and len(
            self._by_model(pa.array(list(_LETTERS.lower())))
        ) == len(_LETTERS)
        self._model_suffices = marks_word_ends and self._in_two_parts(
            probe_words
        ).equals(self._by_tokenizer(probe_words))

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Encode each UTF-8 text to token ids, packed as little-endian unsigned 32-bit integers."""
        texts = pa.array(texts, pa.binary()).view(pa.string())
        if not self._by_word:
            return self._by_tokenizer(texts).to_pylist()
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        if self._model_suffices:
            ids = self._in_two_parts(words.dictionary)
        else:
            ids = self._others.ids(words.dictionary, self._by_tokenizer)
        return pc.binary_join(
            pa.ListArray.from_arrays(word_lists.offsets, ids.take(words.indices)), b""
        ).to_pylist()

    def _in_two_parts(self, words: pa.Array) -> pa.Array:
        stems = pc.ascii_rtrim(words, _PUNCTUATION)
        is_plain = pc.equal(pc.utf8_ltrim(stems, _LETTERS), "")
        stem_ids = self._stems.ids(
            pc.if_else(is_plain, pc.utf8_lower(stems), ""), self._by_model
        )
        remainder_ids = self._others.ids(
            pc.if_else(is_plain, pc.utf8_ltrim(words, _LETTERS), words),
            self._by_tokenizer,
        )
        return pc.binary_join_element_wise(stem_ids, remainder_ids, b"")

    def _by_tokenizer(self, texts: pa.Array) -> pa.Array:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return pa.array(
            [pack(f"<{len(encoding)}I", *encoding.ids) for encoding in encodings],
            pa.binary(),
        )

    def _by_model(self, stems: pa.Array) -> pa.Array:
        stem_tokenizer = Tokenizer(self._tokenizer.model)
        stem_tokenizer.pre_tokenizer = CharDelimiterSplit(BYTE_CHARACTERS[ord(" ")])
        byte_level_text, _ = charmap_decode(
            " ".join(stems.to_numpy(zero_copy_only=False)).encode(),
            "strict",
            BYTE_CHARACTERS,
        )
        ids = np.array(
            stem_tokenizer.encode_batch_fast(
                [byte_level_text], add_special_tokens=False
            )[0].ids,
            "<u4",
        )
        offsets = (
            ids.itemsize * np.flatnonzero(np.append(True, self._ends_word[ids]))
        ).astype(np.int32)
        return pa.Array.from_buffers(
            pa.binary(),
            len(offsets) - 1,
            [None, pa.py_buffer(offsets), pa.py_buffer(ids)],
        )


class _WordCache:
    """A size-limited cache of token ids. Keeps the first words seen, which tend to be the frequent ones."""

    def __init__(self):
        self._words = pa.array([""])
        self._ids = pa.array([b""])

    def ids(self, words: pa.Array, encode: Callable[[pa.Array], pa.Array]) -> pa.Array:
        dict_array = pa.concat_arrays([self._words, words]).dictionary_encode()
        batch_starts = range(
            len(self._words), len(dict_array.dictionary), _WORDS_PER_CALL
        )
        ids = pa.concat_arrays(
            [
                self._ids,
                *(
                    encode(dict_array.dictionary.slice(start, _WORDS_PER_CALL))
                    for start in batch_starts
                ),
            ]
        )
        requested_ids = ids.take(dict_array.indices[len(self._words) :])
        if dict_array.dictionary.nbytes + ids.nbytes <= _MAX_CACHE_BYTES:
            self._words, self._ids = dict_array.dictionary, ids
        return requested_ids
