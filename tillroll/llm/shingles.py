"""Hash the word shingles of a text, one block at a time."""

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
from xxhash import xxh64_intdigest

# Matches the seed of Spark's `xxhash64`, so every hash can be reproduced in SQL.
SEED = 42

_BLOCK_BYTES = 2**18
_WHITESPACE_PATTERN = re.compile(rb"\s")


def shingle_hashes(text: bytes, width: int) -> Iterator[np.ndarray]:
    """Yield the XXH64 of every shingle of `width` space-joined words, including duplicates, in bounded-size arrays.

    Words are split on ASCII whitespace, and A to Z are lowercased. A text with fewer than `width`
    words yields a single shingle containing all of them, and a text with no words yields nothing.
    """
    words, start, has_full_shingle = [], 0, False
    while start < len(text):
        boundary = _WHITESPACE_PATTERN.search(text, start + _BLOCK_BYTES)
        stop = boundary.end() if boundary else len(text)
        words += text[start:stop].lower().split()
        start = stop
        if (num_shingles := len(words) - width + 1) > 0:
            shingles = map(b" ".join, zip(*(words[offset:] for offset in range(width))))
            yield np.fromiter(
                map(xxh64_intdigest, shingles, repeat(SEED)), "<u8", num_shingles
            )
            words, has_full_shingle = words[num_shingles:], True
    if words and not has_full_shingle:
        yield np.array([xxh64_intdigest(b" ".join(words), SEED)], "<u8")
