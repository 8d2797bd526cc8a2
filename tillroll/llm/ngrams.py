"""Hashed character n-gram counts, used as classifier features."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

_WINDOW_SIZE = 2**16
_BOUNDARY = np.uint32(ord(" "))
# The standard Fibonacci hashing multiplier: 2**32 divided by the golden ratio.
_MULTIPLIER = np.uint32(0x9E3779B1)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


@dataclass(frozen=True)
class NgramSpace:
    """Hashed feature space of character n-grams of the given orders.

    N-grams are extracted from lower-cased runs of letters, padded with a boundary marker at each end.
    """

    orders: Sequence[int]
    bits: int

    @property
    def size(self) -> int:
        return 2**self.bits

    def occurrences(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the text index and hash bucket of every n-gram, in batches of bounded size."""
        max_order = max(self.orders)
        normalised_texts = [" " + text.lower() for text in texts]
        stream = "".join(normalised_texts) + " " * max_order
        text_indices = np.repeat(
            np.arange(len(texts), dtype=np.int32), list(map(len, normalised_texts))
        )
        for start in range(0, len(text_indices), _WINDOW_SIZE):
            rows = text_indices[start : start + _WINDOW_SIZE]
            codes = code_points(stream[start : start + len(rows) + max_order])
            is_letter = np.strings.isalpha(codes.view("<U1"))
            codes = np.where(is_letter, codes, _BOUNDARY)
            hashes = np.zeros(len(rows), np.uint32)
            in_word = is_letter[: len(rows)]
            for offset in range(max_order):
                hashes = (hashes ^ codes[offset : offset + len(rows)]) * _MULTIPLIER
                if offset == 1:
                    in_word = in_word | is_letter[1 : 1 + len(rows)]
                elif offset > 1:
                    in_word = in_word & is_letter[offset - 1 : offset - 1 + len(rows)]
                if offset + 1 in self.orders:
                    yield rows[in_word], hashes[in_word] >> (32 - self.bits)

    def counts(
        self,
        texts: list[str],
        bucket_to_column: np.ndarray | None = None,
        width: int | None = None,
    ) -> np.ndarray:
        """Count n-grams per text and bucket, optionally mapping buckets to `width` columns via `bucket_to_column`."""
        width = width or self.size
        counts = np.zeros(len(texts) * width, np.int64)
        for rows, buckets in self.occurrences(texts):
            np.add.at(
                counts,
                rows * width
                + (buckets if bucket_to_column is None else bucket_to_column[buckets]),
                1,
            )
        return counts.reshape(len(texts), width)
