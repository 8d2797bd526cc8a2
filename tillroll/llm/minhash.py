"""Compact fingerprints for estimating the Jaccard similarity of two texts' word shingles.

Implements one-permutation MinHash (Li, Owen and Zhang 2012): each shingle is hashed once, the hash
determines a bin, and each bin keeps its minimum hash. An empty bin copies the value of a non-empty
bin, found through a fixed per-bin sequence of random probes (optimal densification, Shrivastava
2017). Only a few low-order bits of each bin are stored, and the estimate is corrected for random
collisions (b-bit MinHash, Li and König 2010).
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    bit_count,
    lit,
    lower,
    lpad,
    shiftrightunsigned,
    transform,
    when,
    zip_with,
)

from tillroll.llm.batches import map_values
from tillroll.llm.columns import let, text_or_empty
from tillroll.llm.shingles import shingle_hashes

_EMPTY = np.iinfo(np.uint64).max
_PROBE_BATCH_SIZE = 2**18


@dataclass(frozen=True)
class MinHasher:
    """Compute and compare MinHash fingerprints. The defaults use 128 bytes per text, with an error of about 0.03."""

    shingle_words: int = 5
    bins: int = 256
    bits: int = 4

    def __post_init__(self):
        if (
            self.bits not in (1, 2, 4, 8, 16)
            or self.bins < 1
            or self.bins * self.bits % 64
        ):
            raise ValueError(
                "bits must be 1, 2, 4, 8 or 16, and the bins must fill whole 64-bit words"
            )

    def fingerprint(self, text: Column | str) -> Column:
        """Return the text's bins packed into an array of 64-bit words. A null text is treated as empty."""
        return map_values(
            text_or_empty(text).cast("binary"), self.fingerprints, "array<bigint>"
        )

    def similarity(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two shingle sets from their fingerprints."""
        low_bit_mask = int(self._packed(np.ones((1, self.bins), np.uint64))[0, 0])

        def count_mismatched_bins(diff_bits: Column) -> Column:
            folded = reduce(
                Column.bitwiseOR,
                [shiftrightunsigned(diff_bits, bit) for bit in range(self.bits)],
            )
            return bit_count(folded.bitwiseAND(lit(low_bit_mask).cast("long")))

        mismatches_per_word = zip_with(
            left, right, lambda a, b: let(a.bitwiseXOR(b), count_mismatched_bins)
        )
        num_mismatches = aggregate(
            mismatches_per_word, lit(0), lambda acc, count: acc + count
        )
        corrected = 1 - num_mismatches / (self.bins * (1 - 2.0**-self.bits))
        return let(
            corrected, lambda estimate: when(estimate < 0, 0.0).otherwise(estimate)
        )

    def fingerprints(self, texts: list[bytes]) -> list[np.ndarray]:
        """Compute fingerprints for a batch of UTF-8 texts. `fingerprint` runs this in each task."""
        min_hashes = np.full((len(texts), self.bins), _EMPTY, np.uint64)
        for bins, text in zip(min_hashes, texts):
            for hashes in shingle_hashes(text, self.shingle_words):
                np.minimum.at(bins, (hashes % self.bins).astype(np.intp), hashes)
        # Rehash with a per-bin salt so that collisions stay independent across bins densified from the same hash.
        return list(
            self._packed(
                _splitmix64_finalise(
                    self._densified(min_hashes)
                    + _splitmix64_finalise(np.arange(self.bins, dtype=np.uint64))
                )
            )
        )

    def _densified(self, min_hashes: np.ndarray) -> np.ndarray:
        is_filled = min_hashes != _EMPTY
        dense = min_hashes.copy()
        rows, bins = np.nonzero(~is_filled & is_filled.any(axis=1, keepdims=True))
        seeds = np.arange(1, self.bins + 1, dtype=np.uint64)[:, None] << 32
        probe_offset = 0
        while len(rows):
            num_probes = min(
                probe_offset + 1, max(1, _PROBE_BATCH_SIZE // max(len(rows), self.bins))
            )
            probes = (
                _splitmix64_finalise(
                    seeds
                    + np.arange(
                        probe_offset, probe_offset + num_probes, dtype=np.uint64
                    )
                )
                % self.bins
            ).astype(np.intp)
            hits = is_filled[rows[:, None], probes[bins]]
            has_hit = hits.any(axis=1)
            source_bins = probes[bins[has_hit], hits[has_hit].argmax(axis=1)]
            dense[rows[has_hit], bins[has_hit]] = min_hashes[rows[has_hit], source_bins]
            rows = rows[~has_hit]
            bins = bins[~has_hit]
            probe_offset = probe_offset + num_probes
        return dense

    def _packed(self, values: np.ndarray) -> np.ndarray:
        shifts = np.arange(0, 64, self.bits, dtype=np.uint64)
        fields = (values & (2**self.bits - 1)).reshape(len(values), -1, len(shifts))
        return np.bitwise_or.reduce(fields << shifts, axis=2).view(np.int64)


def fingerprint_documents(
    docs: DataFrame, hasher: MinHasher = MinHasher()
) -> DataFrame:
    """Return `doc_id` and the text's `fingerprint` for each row, without a shuffle.

    A fingerprint depends only on the set of shingles, so duplicate rows and identical texts get the
    same fingerprint. Null texts and texts with no words share one that is distinct from all others.
    Null ids are preserved, other columns are ignored, and empty input returns no rows. Texts are
    never truncated.
    """
    return docs.select("doc_id", hasher.fingerprint("text").alias("fingerprint"))


def as_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as a string of 16 lower-case hex digits per word."""
    return lower(
        array_join(transform(fingerprint, lambda word: lpad(F.hex(word), 16, "0")), "")
    )


def _splitmix64_finalise(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, using its published multipliers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)
