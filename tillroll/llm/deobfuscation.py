"""Restore words that were obfuscated to evade a filter, using a noisy channel model.

Each suspicious span is expanded into a lattice: a digit or symbol may represent a letter, a separator
between single letters may be padding, and a run of one letter may reduce to one or two. The Viterbi
algorithm finds the lowest-cost path, where cost is the candidate's surprisal under a character
trigram model of the corpus plus a penalty for each edit. Each remaining separator between two
letters is then scored with the same model, and removed if the parts are far more likely as one word.
"""

import re
from collections.abc import Iterator
from statistics import multimode

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import slice_bounds
from tillroll.llm.columns import text_or_empty
from tillroll.llm.ngrams import code_points

# Maps digits and symbols to the letters they commonly replace.
LEETSPEAK = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "i",
    "$": "s",
    "+": "t",
    "@": "a",
    "|": "il",
}

# Channel model penalties, in nats, for each edit type and for leaving a suspicious character unchanged.
_SUBSTITUTION = 1.0
_DELETION = 0.2
_REPETITION = 1.0
_DOUBLING = 6.0
_LITERAL, _LITERAL_SYMBOL = 3.0, 6.0
_JOINING, _JOINING_OVER_SPACE = 3.0, 6.0

# The model's alphabet: a boundary, a digit, a to z, and all other letters hashed into the remaining symbols.
_NUM_SYMBOLS = 64
_BOUNDARY = 0
_DIGIT = 1
_FIRST_LETTER = 2
_FIRST_FOLDED = 28

_WINDOW_SIZE = 2**18
_MAX_CACHED_SPANS = 100_000
_MAX_CACHED_SPAN_LENGTH = 64
_CONTEXT_OFFSETS = np.arange(-2, 2)[:, None]
_SEPARATORS = " .-_*"
_INVISIBLE_CHAR_PATTERN = re.compile(r"[\u00ad\u200b-\u200d\u2060\ufeff]")

# The patterns below match a text's shape, which maps each character to a class: l = letter, r = likely extra
# repeat of a letter, d = digit, s = leet symbol that may end a word, p = other leet symbol, g = anything else.
# For `_SPACED_WORD_PATTERN` only, `_SEPARATORS` have their own class, w.
_OBFUSCATION_PATTERNS = [
    re.compile(pattern)
    for pattern in (rb"r", rb"d(?:l|(?<=ld))", rb"s(?:l|(?<=ls)s?(?!s))", rb"pl")
]
_SPACED_WORD_PATTERN = re.compile(rb"[gw]([ldsp](?:(?:g|w+)[ldsp]){2,})(?![lrds])")
_CHAR_RUN_PATTERN = re.compile(rf"[{re.escape(_SEPARATORS)}]+|(.)\1*", re.DOTALL)


class Deobfuscator:
    """A noisy channel decoder backed by a character trigram language model."""

    def __init__(self, trigram_counts: np.ndarray):
        trigrams = trigram_counts.reshape(_NUM_SYMBOLS, _NUM_SYMBOLS, _NUM_SYMBOLS)
        self._surprise = _smoothed_surprisal(trigrams).ravel()
        self._seldom_doubled = trigrams.sum(axis=0).diagonal() < np.exp(
            -_DOUBLING
        ) * trigrams.sum(axis=(0, 2))
        self._shapes = np.full(129, ord("g"), np.uint8)
        for characters, shape in (
            ("0123456789", "d"),
            ("$@", "s"),
            ("!+|", "p"),
            (_SEPARATORS, "w"),
        ):
            self._shapes[code_points(characters)] = ord(shape)
        self._known: dict[str, str] = {}

    @classmethod
    def fit(cls, docs: DataFrame) -> "Deobfuscator":
        """Fit the trigram model on the full text of every document. The driver collects at most 64**3 counts."""
        partial_counts = docs.select(text_or_empty().alias("text")).mapInArrow(
            _count_trigrams, "trigram long, count long"
        )
        totals = (
            partial_counts.groupBy("trigram")
            .agg(F.sum("count").alias("count"))
            .toArrow()
        )
        counts = np.zeros(_NUM_SYMBOLS**3)
        counts[totals["trigram"].to_numpy()] = totals["count"].to_numpy()
        return cls(counts)

    def restore_all(self, texts: list[str]) -> list[str]:
        return list(map(self.restore, texts))

    def restore(self, text: str) -> str:
        """Return the most likely original text, lowercased and with invisible characters removed."""
        text = f" {_INVISIBLE_CHAR_PATTERN.sub('', text).lower()} "
        parts, offset = [], 0
        for start, stop in sorted(self._suspicious(text)):
            if start >= offset:
                span = text[start:stop]
                parts += text[offset:start], self._known.get(span) or self._decode(span)
                offset = stop
        return self._rejoin("".join([*parts, text[offset:]]))[1:-1]

    def _rejoin(self, text: str) -> str:
        """Remove separators that split a word. Each removal affects only a few trigrams, so scoring is vectorized."""
        codes = code_points(text)
        is_separator = self._shapes[np.minimum(codes, 128)] == ord("w")
        # The text begins and ends with a separator. Skip both, since neither lies between letters.
        starts, stops = (
            (np.flatnonzero(is_separator[1:] != is_separator[:-1])[1:-1] + 1)
            .reshape(-1, 2)
            .T
        )
        before, last, first, after = _encode_symbols(
            codes[np.stack([starts - 2, starts - 1, stops, stops + 1])]
        )
        cost = self._surprise.reshape(_NUM_SYMBOLS, _NUM_SYMBOLS, _NUM_SYMBOLS)
        split_cost = (
            cost[before, last, _BOUNDARY]
            + cost[_BOUNDARY, _BOUNDARY, first]
            + cost[_BOUNDARY, first, after]
        )
        gain = split_cost - cost[before, last, first] - cost[last, first, after]
        parts, offset = [], 0
        for index in np.flatnonzero(
            (gain > _JOINING) & (np.minimum(last, first) >= _FIRST_LETTER)
        ).tolist():
            if (
                gain[index] > _JOINING_OVER_SPACE
                or " " not in text[starts[index] : stops[index]]
            ):
                parts.append(text[offset : starts[index]])
                offset = stops[index]
        return "".join([*parts, text[offset:]])

    def _suspicious(self, text: str) -> Iterator[tuple[int, int]]:
        codes = code_points(text)
        is_letter = np.strings.isalpha(codes.view("<U1"))
        shapes = np.where(
            is_letter, np.uint8(ord("l")), self._shapes[np.minimum(codes, 128)]
        )
        repeat_indices = np.flatnonzero((codes[1:] == codes[:-1]) & is_letter[1:]) + 1
        shapes[
            repeat_indices[self._is_surplus(codes[repeat_indices + _CONTEXT_OFFSETS])]
        ] = ord("r")
        shape = shapes.tobytes()
        for match in _SPACED_WORD_PATTERN.finditer(shape):
            if b"l" in match[1]:
                yield match.span(1)
        shape = shape.replace(b"w", b"g")
        for pattern in _OBFUSCATION_PATTERNS:
            stop = 0
            while match := pattern.search(shape, stop):
                stop = shape.index(b"g", match.start())
                yield shape.rindex(b"g", 0, match.start()) + 1, stop

    def _is_surplus(self, codes: np.ndarray) -> np.ndarray:
        """Flag repeated letters that are at least the third in a row or form an unlikely double.

        `codes` holds the code points at `_CONTEXT_OFFSETS` from each repeated letter. Doubles that
        are common in the corpus are not flagged, as the word may simply be out of vocabulary.
        """
        before, letter, _, after = _encode_symbols(codes)
        cost = self._surprise.reshape(_NUM_SYMBOLS, _NUM_SYMBOLS, _NUM_SYMBOLS)
        gain = (
            cost[before, letter, letter]
            + cost[letter, letter, after]
            - cost[before, letter, after]
        )
        return (codes[0] == codes[1]) | (
            self._seldom_doubled[letter] & (gain > _DOUBLING)
        )

    def _decode(self, span: str) -> str:
        """Viterbi-decode the span's lattice. A state is the last two symbols; a path is a linked list of candidates."""
        get_surprisal = self._surprise.item
        best_paths = {_BOUNDARY: (0.0, None)}
        for candidates in _build_lattice(span):
            next_paths = {}
            for prev_state, (prev_cost, path) in best_paths.items():
                for candidate, symbols, penalty in candidates:
                    state, cost = prev_state, prev_cost + penalty
                    for symbol in symbols:
                        if symbol != _BOUNDARY or state != _BOUNDARY:
                            cost += get_surprisal(state * _NUM_SYMBOLS + symbol)
                        state = symbol and state % _NUM_SYMBOLS * _NUM_SYMBOLS + symbol
                    if state not in next_paths or cost < next_paths[state][0]:
                        next_paths[state] = cost, (candidate, path)
            best_paths = next_paths
        candidates, path = [], best_paths[_BOUNDARY][1]
        while path:
            candidate, path = path
            candidates.append(candidate)
        restored = "".join(reversed(candidates))
        if len(self._known) >= _MAX_CACHED_SPANS:
            self._known.clear()
        if len(span) <= _MAX_CACHED_SPAN_LENGTH:
            self._known[span] = restored
        return restored


def _build_lattice(span: str) -> Iterator[list[tuple[str, list[int], float]]]:
    """Yield (text, symbols, penalty) candidates for each run of separators or of one character, then a word boundary.

    Separator runs of the span's most common width are likely padding. Other widths more likely separate two words.
    """
    char_to_symbol = dict(zip(span, _encode_symbols(code_points(span)).tolist()))
    stripped = span.rstrip("!")
    runs = [match[0] for match in _CHAR_RUN_PATTERN.finditer(stripped)]
    padding_width = min(
        multimode(len(run) for run in runs if run[0] in _SEPARATORS), default=0
    )
    for run in runs:
        character, count, symbol = run[0], len(run), char_to_symbol[run[0]]
        if character in _SEPARATORS:
            keep_penalty, delete_penalty = (
                (_LITERAL, _DELETION) if count == padding_width else (0.0, _JOINING)
            )
            yield [(run, [symbol], keep_penalty), ("", [], delete_penalty)]
            continue
        is_plausible = character.isalpha() and count < 3
        collapse_penalty = _REPETITION if count > 2 else _DOUBLING
        literal_penalty = (
            _LITERAL_SYMBOL
            if character in LEETSPEAK and not character.isdigit()
            else _LITERAL
        )
        candidates = [
            (
                character * count,
                [symbol] * min(count, 3),
                0.0 if is_plausible else literal_penalty * min(count, 3),
            )
        ]
        if character.isalpha():
            candidates += [
                (character * length, [symbol] * length, collapse_penalty)
                for length in (1, 2)
                if length < count
            ]
        for letter in LEETSPEAK.get(character, ""):
            for length in range(1, min(count, 2) + 1):
                penalty = _SUBSTITUTION + collapse_penalty * (length < count)
                candidates.append(
                    (
                        letter * length,
                        [_FIRST_LETTER + ord(letter) - ord("a")] * length,
                        penalty,
                    )
                )
        yield candidates
    yield [(span[len(stripped) :], [_BOUNDARY], 0.0)]


def _encode_symbols(codes: np.ndarray) -> np.ndarray:
    hashed = _FIRST_FOLDED + codes % (_NUM_SYMBOLS - _FIRST_FOLDED)
    letters = np.where(codes < 128, codes - (ord("a") - _FIRST_LETTER), hashed)
    return np.where(
        np.strings.isalpha(codes.view("<U1")), letters, _DIGIT * (codes - ord("0") < 10)
    )


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count character trigrams within words, resetting the context at each word boundary."""
    counts = np.zeros(_NUM_SYMBOLS**3, np.int64)
    for batch in batches:
        texts = batch["text"]
        for start, stop in slice_bounds(texts):
            joined_text = f"  {' '.join(texts[start:stop].to_pylist()).lower()} "
            for offset in range(0, len(joined_text) - 2, _WINDOW_SIZE):
                symbols = _encode_symbols(
                    code_points(joined_text[offset : offset + _WINDOW_SIZE + 2])
                )
                trigrams = (
                    symbols[:-2] * _NUM_SYMBOLS + symbols[1:-1]
                ) * _NUM_SYMBOLS + symbols[2:]
                counts += np.bincount(trigrams, minlength=len(counts))
    counts_3d = counts.reshape(_NUM_SYMBOLS, _NUM_SYMBOLS, _NUM_SYMBOLS)
    word_start_counts = counts_3d[:, _BOUNDARY, 1:].sum(axis=0)
    counts_3d[:, _BOUNDARY] = 0
    counts_3d[_BOUNDARY, _BOUNDARY, 1:] = word_start_counts
    observed_trigrams = np.flatnonzero(counts)
    yield pa.record_batch(
        {"trigram": observed_trigrams, "count": counts[observed_trigrams]}
    )


def _smoothed_surprisal(trigrams: np.ndarray) -> np.ndarray:
    """Return the negative log-probability of each symbol given the previous two, using Witten-Bell interpolation."""
    probabilities = np.full(_NUM_SYMBOLS, 1 / _NUM_SYMBOLS)
    for counts in (trigrams.sum(axis=(0, 1)), trigrams.sum(axis=0), trigrams):
        num_continuations = np.maximum((counts > 0).sum(axis=-1, keepdims=True), 1)
        probabilities = (counts + num_continuations * probabilities) / (
            counts.sum(axis=-1, keepdims=True) + num_continuations
        )
    return -np.log(probabilities).astype(np.float32)
