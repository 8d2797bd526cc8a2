"""Link 64-bit fingerprints within a Hamming distance, using a grid join on per-segment popcounts.

Each fingerprint is embedded as the vector of its segments' popcounts. Flipping one bit changes one
count by one, so the Manhattan distance between two vectors is a lower bound on the Hamming distance
between their fingerprints. Each count is unary-encoded within its own segment. Every bit of the
embedding then indicates which side of a grid boundary (count >= t) the point lies on, and the
Manhattan distance is the number of boundaries between two points. Any set of boundaries defines a
grid. It is stored as a bit mask in the `walls` column, and a point's cell is `point & walls`.

Points within distance d are separated by at most d boundaries. If the boundaries are partitioned
across d + 1 grids, such points share a cell in at least one, by the pigeonhole principle. Candidate
pairs in a cell are prefiltered by Manhattan distance and then verified by Hamming distance.
Oversized cells are recursively split on their unused boundaries before being searched, which bounds
the work per cell without losing edges. Splitting can continue until the boundaries are exhausted, at
which point a cell's fingerprints have nearly identical popcounts.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    lit,
    shiftleft,
    shiftrightunsigned,
    size,
    struct,
    xxhash64,
)

from tillroll.functions.arrays import constant_array, find_interval_index
from tillroll.llm.columns import let
from tillroll.operators.joins import lookup_join
from tillroll.operators.shaping import union_all
from tillroll.sources.scratch import stage_as_parquet

_BITS = 64
_MEMBER_BATCH_SIZE = 2**16
_EDGE_BATCH_SIZE = 2**19


@dataclass(frozen=True)
class GridSettings:
    """Grid join settings. `segment_bits` and `cell_size` affect only performance, not the result.

    Shorter segments preserve more information: two unrelated fingerprints pass the Manhattan prefilter
    at distance 3 with a probability of about 3e-10 for 2-bit segments, 3e-6 for 4 and 1e-3 for 8.
    """

    max_distance: int = 3
    segment_bits: int = 2
    cell_size: int = 4096

    def __post_init__(self):
        if self.segment_bits not in (1, 2, 4, 8):
            raise ValueError("segment_bits must be 1, 2, 4 or 8")
        if not 0 <= self.max_distance < _BITS:
            raise ValueError("max_distance must lie between 0 and 63")


def find_spanning_edges(
    fingerprints_df: DataFrame, settings: GridSettings = GridSettings()
) -> DataFrame:
    """Return edges (`fingerprint`, `linked`) with the same connected components as all pairs within `max_distance`.

    The input must have a `fingerprint` column of distinct values. Each cell emits fewer edges than
    it has members, regardless of how many of its pairs match.
    """
    point = embed_popcounts(col("fingerprint"), settings.segment_bits)
    points_df = stage_as_parquet(
        fingerprints_df.select(
            "fingerprint", point.alias("point"), lit(0).cast("long").alias("walls")
        )
    )
    grids, num_splits, leaf_dfs = [0], settings.max_distance + 1, []
    while True:
        finer = [
            grid_mask for grid in grids for grid_mask in _refine_grid(grid, num_splits)
        ]
        members_df = _assign_grid_cells(points_df, grids, finer)
        num_unused_bits = min(
            len(_unused_bit_positions(grid_mask)) for grid_mask in finer
        )
        # Splitting is less effective when fewer boundaries remain, so raise the size threshold accordingly.
        max_cell_size = settings.cell_size * _BITS // max(num_unused_bits, 1)
        oversized_df = stage_as_parquet(
            members_df.groupBy("cell")
            .count()
            .filter(col("count") > max_cell_size)
            .select("cell")
        )
        if num_unused_bits < num_splits or oversized_df.isEmpty():
            leaf_dfs.append(members_df)
            break
        leaf_dfs.append(
            lookup_join(members_df, oversized_df, "cell", ["fingerprint"], "left_anti")
        )
        points_df = stage_as_parquet(
            lookup_join(members_df, oversized_df, "cell", ["fingerprint"]).drop("cell")
        )
        grids = sorted(
            row.walls for row in points_df.select("walls").distinct().collect()
        )
    cells_df = (
        union_all(leaf_dfs)
        .groupBy("cell")
        .agg(collect_list(struct("fingerprint", "point")).alias("members"))
    )
    search = partial(_search_cells, max_distance=settings.max_distance)
    return (
        cells_df.filter(size("members") > 1)
        .select("members")
        .mapInArrow(search, "fingerprint long, linked long")
    )


def embed_popcounts(fingerprint: Column, segment_bits: int) -> Column:
    """Encode each segment's popcount in unary: a count of k sets the segment's lowest k bits."""
    low_bit_mask = _to_signed_int64(
        sum(1 << start for start in range(0, _BITS, segment_bits))
    )

    def add_bit(counts: Column, bit: int) -> Column:
        is_set = shiftrightunsigned(fingerprint, bit).bitwiseAND(low_bit_mask)
        segment_mask = reduce(
            Column.bitwiseOR, [shiftleft(is_set, shift) for shift in range(bit + 1)]
        )
        return let(
            counts,
            lambda prev: prev.bitwiseOR(
                shiftleft(prev, 1).bitwiseOR(low_bit_mask).bitwiseAND(segment_mask)
            ),
        )

    return reduce(add_bit, range(segment_bits), lit(0).cast("long"))


def _to_signed_int64(bits: int) -> int:
    return bits - (bits >> (_BITS - 1) << _BITS)


def _unused_bit_positions(grid_mask: int) -> list[int]:
    return [bit for bit in range(_BITS) if not grid_mask >> bit & 1]


def _refine_grid(grid_mask: int, num_splits: int) -> list[int]:
    """Partition a grid's unused bits into `num_splits` groups and return its mask extended by each group."""
    bit_groups = np.array_split(_unused_bit_positions(grid_mask), num_splits)
    return [
        grid_mask | _to_signed_int64(sum(1 << int(bit) for bit in group))
        for group in bit_groups
    ]


def _assign_grid_cells(
    points_df: DataFrame, grids: list[int], finer: list[int]
) -> DataFrame:
    """Explode each point into one row per refinement of its current grid, with its `cell` in that refinement."""
    num_splits = len(finer) // len(grids)
    child_grids = F.slice(
        constant_array(finer),
        find_interval_index(col("walls"), grids) * num_splits + 1,
        num_splits,
    )
    # Hash collisions are harmless: the colliding cells are searched together.
    cell = xxhash64("walls", col("point").bitwiseAND(col("walls")))
    return points_df.withColumn("walls", explode(child_grids)).withColumn("cell", cell)


def _search_cells(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cells = batch["members"]
        cell_sizes = cells.value_lengths().to_numpy()
        slice_starts = np.flatnonzero(
            np.diff(np.cumsum(cell_sizes) // _MEMBER_BATCH_SIZE, prepend=-1)
        )
        for start, stop in zip(slice_starts, [*slice_starts[1:], len(cells)]):
            fingerprints, points = (
                field.to_numpy() for field in cells[start:stop].flatten().flatten()
            )
            nodes, node_indices = np.unique(fingerprints, return_inverse=True)
            roots = np.arange(len(nodes))
            for left, right in _find_close_pairs(
                fingerprints, points, cell_sizes[start:stop], max_distance
            ):
                roots = _merged(roots, node_indices[left], node_indices[right])
            non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
            yield pa.record_batch(
                {"fingerprint": nodes[non_roots], "linked": nodes[roots[non_roots]]}
            )


def _find_close_pairs(
    fingerprints: np.ndarray,
    points: np.ndarray,
    cell_sizes: np.ndarray,
    max_distance: int,
) -> Iterator[np.ndarray]:
    """Yield the indices of same-cell pairs within `max_distance`, as (2, n) arrays of bounded size.

    The inputs hold consecutive cells, with lengths given by `cell_sizes`.
    """
    fingerprints = fingerprints.view(np.uint64)
    points = points.view(np.uint64)
    active = np.arange(len(points))
    remaining_in_cell = np.repeat(np.cumsum(cell_sizes), cell_sizes) - 1 - active
    pair_buffer, num_pairs = [], 0
    for offset in range(1, cell_sizes.max()):
        active = active[remaining_in_cell[active] >= offset]
        candidates = active[
            np.bitwise_count(points[active] ^ points[active + offset]) <= max_distance
        ]
        matches = candidates[
            np.bitwise_count(
                fingerprints[candidates] ^ fingerprints[candidates + offset]
            )
            <= max_distance
        ]
        pair_buffer.append(np.stack([matches, matches + offset]))
        num_pairs += len(matches)
        if num_pairs > _EDGE_BATCH_SIZE:
            yield np.hstack(pair_buffer)
            pair_buffer, num_pairs = [], 0
    if pair_buffer:
        yield np.hstack(pair_buffer)


def _merged(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the given pairs with vectorised union-find and return the smallest node in each node's component."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
