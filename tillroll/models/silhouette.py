"""Mean silhouette with plain Euclidean distance (Rousseeuw, 1987), in two passes over the customers.

MLlib's evaluator uses squared distances, which gives much higher scores, and the exact value needs
all pairwise distances. This module aggregates each group into the cells of a fine grid and computes
distances between cells. No customers are left out; the only error comes from approximating the
points in a small cell by their mean and variance, and it stays well below 0.01.
"""

from collections import defaultdict
from collections.abc import Hashable, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    avg,
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    greatest,
    lit,
    pandas_udf,
    percentile_approx,
    rint,
    size,
    struct,
    var_pop,
    when,
)

from tillroll.operators.shaping import create_local_dataframe
from tillroll.sources.scratch import materialize

# Cells are finest at a group's median and widen outwards. No point lies more than `_MAX_UNITS`
# from the median, which limits a group to 45 cells along each axis.
_CELLS_PER_UNIT = 8
_MAX_UNITS = 1_000
MAX_GROUPS = 100

# Number of pairwise distances that a task holds in memory at a time.
_BLOCK_SIZE = 100_000


def mean_silhouette(
    points: DataFrame, scheme_col: str, group_col: str, features: Sequence[str]
) -> DataFrame:
    """Return `customers`, `num_groups` and `silhouette` for each segmentation scheme in `scheme_col`.

    The silhouette is null with fewer than two groups. More than `MAX_GROUPS` groups in total raise a
    ValueError, which bounds the number of cells collected and broadcast regardless of input size.
    """
    cells = materialize(
        _aggregate_grid_cells(points, [scheme_col, group_col], features)
    )
    cells_by_scheme = defaultdict(dict)
    for scheme, label, group_cells in (
        cells.groupBy(scheme_col, group_col).agg(collect_list("cell")).collect()
    ):
        cells_by_scheme[scheme][label] = np.array(group_cells)
    sc = points.sparkSession.sparkContext
    broadcast_cells = sc.broadcast(dict(cells_by_scheme))

    @pandas_udf("double")
    def silhouette_udf(batch: pd.DataFrame) -> pd.Series:
        scores = np.zeros(len(batch))
        batch_cells = np.stack(batch["cell"].to_numpy())
        for (scheme, label), indices in batch.groupby(
            [scheme_col, group_col]
        ).indices.items():
            scores[indices] = _compute_cell_silhouettes(
                batch_cells[indices], label, broadcast_cells.value[scheme]
            )
        return pd.Series(scores)

    point_count = col("cell")[0]
    num_groups = size(collect_set(group_col))
    return (
        cells.repartition(sc.defaultParallelism)
        .withColumn("score", silhouette_udf(struct(scheme_col, group_col, "cell")))
        .groupBy(scheme_col)
        .agg(
            F.sum(point_count).cast("bigint").alias("customers"),
            num_groups.alias("num_groups"),
            when(
                num_groups > 1, F.sum(point_count * col("score")) / F.sum(point_count)
            ).alias("silhouette"),
        )
    )


def _aggregate_grid_cells(
    points: DataFrame, keys: list[str], features: Sequence[str]
) -> DataFrame:
    """Return one `cell` per non-empty grid cell of each group: [count, variance, mean coordinates...].

    The grid unit is the group's 10th to 90th percentile range, which is robust to outliers. Wider
    ranges are used as a fallback when most of the group's points are identical.
    """
    quantiles = [
        percentile_approx(feature, [0.0, 0.01, 0.1, 0.5, 0.9, 0.99, 1.0], 1_000)
        for feature in features
    ]
    widths = [
        greatest(q[4] - q[2], (q[5] - q[1]) / 4, (q[6] - q[0]) / _MAX_UNITS)
        for q in quantiles
    ]
    grids = points.groupBy(*keys).agg(
        array(*[q[3] for q in quantiles]).alias("origin"),
        greatest(*widths, lit(1e-12)).alias("unit"),
    )
    if len(grid_rows := grids.take(MAX_GROUPS + 1)) > MAX_GROUPS:
        raise ValueError(
            f"The silhouette is meant for segmentations, with at most {MAX_GROUPS} groups"
        )
    grids = create_local_dataframe(
        points.sparkSession, grid_rows, grids.schema.toNullable().toDDL()
    )

    def get_grid_index(i: int, feature: str) -> Column:
        units = (col(feature) - col("origin")[i]) / col("unit")
        return rint(asinh(asinh(units)) * _CELLS_PER_UNIT).cast("int")

    cell = array(count("*"), sum(map(var_pop, features)), *map(avg, features))
    indices = [get_grid_index(i, feature) for i, feature in enumerate(features)]
    return (
        points.join(broadcast(grids), keys)
        .groupBy(*keys, *indices)
        .agg(cell.alias("cell"))
        .select(*keys, "cell")
    )


def _compute_cell_silhouettes(
    own_cells: np.ndarray, own_label: Hashable, groups: Mapping[Hashable, np.ndarray]
) -> np.ndarray:
    """Compute silhouettes for cells of one group; 0 if it has a single point or is the only group."""
    sizes = {label: cells[:, 0].sum() for label, cells in groups.items()}
    if sizes[own_label] == 1 or len(groups) == 1:
        return np.zeros(len(own_cells))
    distance_sums = {
        label: _summed_distances(own_cells, cells) for label, cells in groups.items()
    }
    intra_dist = distance_sums.pop(own_label) / (sizes[own_label] - 1)
    inter_dist = np.min(
        [total / sizes[label] for label, total in distance_sums.items()], axis=0
    )
    max_dist = np.maximum(intra_dist, inter_dist)
    return np.divide(
        inter_dist - intra_dist,
        max_dist,
        out=np.zeros(len(own_cells)),
        where=max_dist > 1e-9,
    )


def _summed_distances(source_cells: np.ndarray, target_cells: np.ndarray) -> np.ndarray:
    """Sum the root mean square distances from a point in each source cell to all points in the target cells."""
    counts, variances, *centres = target_cells.T
    totals = []
    for block in np.array_split(
        source_cells, len(source_cells) * len(target_cells) // _BLOCK_SIZE + 1
    ):
        squared_dists = sum(
            (block[:, [i]] - centre) ** 2 for i, centre in enumerate(centres, start=2)
        )
        totals.append(np.sqrt(squared_dists + variances + block[:, [1]]) @ counts)
    return np.concatenate(totals)
