"""Binned training data stored in NumPy blocks, and the Spark jobs that gradient boosting runs on it.

Each row takes about 30 bytes, so the roughly one thousand passes of a fit read memory sequentially and
create no per-row objects to garbage collect. Only per-bin aggregates reach the driver. Blocks are plain
tuples of arrays, because executors unpickle them without this package installed.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tillroll.models.training import FEATURES_COLUMN, TrainingSet

# Maps each internal node to (feature index, last bin of the left child). Node n has children 2n and 2n + 1.
Splits = Mapping[int, tuple[int, int]]
ROOT = 1

LEAST_TASK_ROWS = 500_000
MOST_TASK_ROWS = 4_000_000
_PARTITIONS_PER_BLOCK = 2
_MAX_COLLECTED_SUMS = 256

# Above this bin count, a joint histogram of two features costs more than the row scan it saves.
_MAX_PAIRED_BINS = 32

# Number of per-tree sample flags packed into one integer. Also the margin checkpoint interval, in trees.
_WORD_BITS = 32


class BinnedRows:
    """Binned rows and their current ensemble margins, used to build residual histograms for the next tree.

    Every pass incurs launch overhead per task, so the cores are divided among the `concurrent_fits`.
    """

    def __init__(
        self,
        training: TrainingSet,
        label_col: str,
        is_classifier: bool,
        thresholds: Sequence[np.ndarray],
        samples: Column,
        concurrent_fits: int,
    ) -> None:
        self._is_class = is_classifier
        self._bins = max(map(len, thresholds)) + 1
        self._trees = 0
        bin_dtype = np.min_scalar_type(self._bins - 1)
        df = training.rows.select(
            vector_to_array(FEATURES_COLUMN), col(label_col).cast("double"), samples
        )
        df = df.withColumn("samples", _words(df.schema["samples"].dataType.names))
        batches = df.mapInArrow(
            partial(_bin_and_pack_batches, thresholds, bin_dtype),
            "bins binary, labels binary, samples binary",
        ).rdd
        num_tasks = compute_tasks_per_pass(
            training.size, ceil(batches.context.defaultParallelism / concurrent_fits)
        )
        self._packed = (
            batches.mapPartitionsWithIndex(
                lambda index, partition: [(index, list(map(tuple, partition)))]
            )
            .partitionBy(num_tasks, int)
            .mapPartitions(
                partial(_merge_into_blocks, len(thresholds), bin_dtype, is_classifier)
            )
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        self._sum_levels = 1 if num_tasks <= _MAX_COLLECTED_SUMS else 2
        self._cached: list[RDD] = []
        self._keep(
            self._packed.map(
                lambda block: _with_margins(0, (block, np.zeros(len(block[1]))))
            )
        )

    def histograms(self, splits: Splits, leaves: Sequence[int]) -> np.ndarray:
        """Return the count and residual sum of each given leaf's sampled rows, by feature and bin."""
        compute_block_histograms = partial(
            _compute_histograms,
            dict(splits),
            list(leaves),
            self._trees,
            self._is_class,
            self._bins,
        )
        totals = (
            self._cached[-1]
            .map(compute_block_histograms)
            .treeReduce(np.add, self._sum_levels)
        )
        while len(self._cached) > 1:
            self._cached.pop(0).unpersist()
        return totals

    def add_tree(self, splits: Splits, steps: Mapping[int, float]) -> None:
        """Update each row's margin by adding its leaf's value from `steps`."""
        blocks = self._cached[-1].map(
            partial(_update_margins, dict(splits), dict(steps))
        )
        self._trees += 1
        if self._trees % _WORD_BITS == 0:
            margins = self._keep(blocks.map(lambda block: block[-1]))
            margins.checkpoint()
            margins.count()
            blocks = self._packed.zip(margins).map(
                partial(_with_margins, self._trees // _WORD_BITS)
            )
        self._keep(blocks)

    def close(self) -> None:
        for blocks in (self._packed, *self._cached):
            blocks.unpersist()

    def _keep(self, blocks: RDD) -> RDD:
        self._cached.append(blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER))
        return blocks


def build_row_sample_flags(trees: int, subsampling_rate: float, seed: int) -> Column:
    """Build a struct with one row sampling flag per tree. On a training set, this matches MLlib's sampling.

    Spark splits the generated code for a wide struct. Sampling directly into bitmasks generates a method too large to compile.
    """
    flag_exprs = [
        f"rand({seed + tree + 1}) < {subsampling_rate}D AS tree{tree}"
        for tree in range(trees)
    ]
    return expr(f"struct({', '.join(flag_exprs)})").alias("samples")


def compute_tasks_per_pass(num_rows: int, num_cores: int) -> int:
    """Return a multiple of `num_cores` with at most `MOST_TASK_ROWS` rows per task, or fewer tasks if launch overhead dominates."""
    return min(
        ceil(num_rows / LEAST_TASK_ROWS),
        num_cores * ceil(num_rows / (num_cores * MOST_TASK_ROWS)),
    )


def _words(trees: Sequence[str]) -> Column:
    bits = [
        f"shiftleft(int(samples.{tree}), {index % _WORD_BITS})"
        for index, tree in enumerate(trees)
    ]
    return F.array(
        *[
            expr(" | ".join(bits[start : start + _WORD_BITS]))
            for start in range(0, len(bits), _WORD_BITS)
        ]
    )


def _bin_and_pack_batches(
    thresholds: Sequence[np.ndarray],
    bin_dtype: np.dtype,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        vectors, labels, samples = batch.columns
        values = vectors.flatten().to_numpy().reshape(len(batch), -1)
        bins = np.column_stack(
            [
                np.searchsorted(bin_edges, column)
                for bin_edges, column in zip(thresholds, values.T)
            ]
        )
        arrays = {
            "bins": bins.astype(bin_dtype),
            "labels": labels.to_numpy(),
            "samples": samples.flatten().to_numpy(),
        }
        yield pa.record_batch(
            {name: [array.tobytes()] for name, array in arrays.items()}
        )


def _merge_into_blocks(
    width: int,
    bin_dtype: np.dtype,
    is_classifier: bool,
    partitions: Iterable[tuple[int, list]],
) -> Iterator[tuple]:
    non_empty = [batches for _, batches in sorted(partitions) if batches]
    for start in range(0, len(non_empty), _PARTITIONS_PER_BLOCK):
        batches = [
            batch
            for partition in non_empty[start : start + _PARTITIONS_PER_BLOCK]
            for batch in partition
        ]
        bins, labels, samples = map(b"".join, zip(*batches))
        labels = np.frombuffer(labels)
        yield (
            np.frombuffer(bins, bin_dtype).reshape(-1, width).T.copy(),
            (2 * labels - 1).astype(np.int8) if is_classifier else labels,
            np.frombuffer(samples, np.uint32).reshape(len(labels), -1).T.copy(),
        )


def _with_margins(word: int, block_and_margins: tuple) -> tuple:
    (bins, labels, samples), margins = block_and_margins
    return bins, labels, samples[word], margins


def _iter_node_members(
    splits: Splits, bins: np.ndarray, mask: np.ndarray, node: int = ROOT
) -> Iterator[tuple]:
    if node not in splits:
        yield node, mask
        return
    feature, split_bin = splits[node]
    left_mask = mask & (bins[feature] <= split_bin)
    yield from _iter_node_members(splits, bins, left_mask, 2 * node)
    yield from _iter_node_members(splits, bins, mask ^ left_mask, 2 * node + 1)


def _compute_histograms(
    splits: Splits,
    leaves: list[int],
    tree_index: int,
    is_classifier: bool,
    size: int,
    block: tuple,
) -> np.ndarray:
    bins, labels, samples, margins = block
    num_pairs = len(bins) // 2 if size <= _MAX_PAIRED_BINS else 0
    joint_bins = bins[:num_pairs] * np.uint16(size) + bins[num_pairs : 2 * num_pairs]
    totals = np.zeros((len(leaves), 2, len(bins), size))
    for leaf, mask in _iter_node_members(
        splits, bins, samples & (1 << tree_index % _WORD_BITS) != 0
    ):
        if leaf in leaves:
            row_indices = np.flatnonzero(mask)
            leaf_hist = totals[leaves.index(leaf)]
            residuals = _compute_residuals(
                labels.take(row_indices),
                margins.take(row_indices),
                tree_index,
                is_classifier,
            )
            for feature, column in enumerate(joint_bins):
                joint_hist = _aggregate_residuals(
                    column.take(row_indices), residuals, size * size
                ).reshape(2, size, size)
                leaf_hist[:, feature], leaf_hist[:, num_pairs + feature] = (
                    joint_hist.sum(axis=2),
                    joint_hist.sum(axis=1),
                )
            for feature in range(2 * num_pairs, len(bins)):
                leaf_hist[:, feature] = _aggregate_residuals(
                    bins[feature].take(row_indices), residuals, size
                )
    return totals


def _aggregate_residuals(
    bin_indices: np.ndarray, residuals: np.ndarray, size: int
) -> np.ndarray:
    bin_indices = bin_indices.astype(np.intp)
    return np.array(
        [
            np.bincount(bin_indices, None, size),
            np.bincount(bin_indices, residuals, size),
        ]
    )


def _compute_residuals(
    labels: np.ndarray, margins: np.ndarray, tree_index: int, is_classifier: bool
) -> np.ndarray:
    """Return the labels for the first tree, otherwise the negative gradient of the log-loss or squared error."""
    if tree_index == 0:
        return labels
    return (
        4 * labels / (1 + np.exp(2 * labels * margins))
        if is_classifier
        else 2 * (labels - margins)
    )


def _update_margins(splits: Splits, steps: Mapping[int, float], block: tuple) -> tuple:
    bins, labels, samples, margins = block
    leaf_ids = np.zeros(len(labels), np.min_scalar_type(max(steps)))
    for leaf, mask in _iter_node_members(splits, bins, np.ones(len(labels), bool)):
        leaf_ids += mask.view(np.uint8) * leaf_ids.dtype.type(leaf)
    step_by_leaf = np.array([steps.get(node, 0.0) for node in range(max(steps) + 1)])
    return bins, labels, samples, margins + step_by_leaf.take(leaf_ids)
