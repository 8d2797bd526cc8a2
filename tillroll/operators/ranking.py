"""Distributed row numbers, order statistics and running totals over a total order.

An unpartitioned window, or one with a hot partition, sorts its rows in a single task. These
operators use range partitions of similar size instead, so only one subtotal per partition has
to be combined centrally. The partitions are checkpointed because their boundaries are sampled
and would shift if Spark recomputed them after losing an executor.
"""

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    monotonically_increasing_id,
    posexplode,
    spark_partition_id,
    zeroifnull,
)

from tillroll.sources.scratch import materialize

SortKeys = Sequence[Column | str]

# `monotonically_increasing_id` stores the row index within a partition in its lower 33 bits.
_PARTITION_ROW_MASK = 2**33 - 1


class NumberedRows(NamedTuple):
    rows: DataFrame
    total: int


def number_rows(
    df: DataFrame, order: SortKeys, output_col: str, start: int = 1
) -> NumberedRows:
    """Assign consecutive row numbers from `start`. Sort keys must be unique. The rows are read twice."""
    partitioned = materialize(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select(
            "*",
            spark_partition_id().alias("_range"),
            monotonically_increasing_id()
            .bitwiseAND(_PARTITION_ROW_MASK)
            .alias(output_col),
        )
    )
    row_counts = dict(partitioned.groupBy("_range").count().collect())
    offsets = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=start
    )
    partition_offset = expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[_range]"
    )
    return NumberedRows(
        partitioned.withColumn(output_col, partition_offset + col(output_col)).drop(
            "_range"
        ),
        sum(row_counts.values()),
    )


def compute_quantile_boundaries(
    df: DataFrame, measures: Sequence[str], tie_break_col: str, num_buckets: int
) -> dict[str, list[tuple[float, int]]]:
    """Return, per measure, the (value, tie-breaker) of the last row in every quantile bucket but the highest.

    For n rows in ascending order, bucket j ends at zero-based row floor(j (n - 1) / num_buckets).
    This matches linear interpolation: a row is above a quantile if and only if it is above the
    boundary. All measures share a single sort.
    """
    values = array(*[col(measure).cast("double") for measure in measures])
    unpivoted = df.select(posexplode(values).alias("measure", "value"), tie_break_col)
    ranked, total = number_rows(unpivoted, unpivoted.columns, "position", start=0)
    num_rows = total // len(measures)
    bucket_ends = (
        [bucket * (num_rows - 1) // num_buckets for bucket in range(1, num_buckets)]
        if num_rows
        else []
    )
    positions_by_measure = {
        measure: [i * num_rows + end for end in bucket_ends]
        for i, measure in enumerate(measures)
    }
    positions = [
        position
        for positions in positions_by_measure.values()
        for position in positions
    ]
    rows = ranked.filter(col("position").isin(positions)).collect()
    boundaries = {row.position: (row.value, row[tie_break_col]) for row in rows}
    return {
        measure: [boundaries[position] for position in positions_by_measure[measure]]
        for measure in measures
    }


def with_running_totals(
    df: DataFrame, group_col: str, order: SortKeys, count_cols: Sequence[str]
) -> DataFrame:
    """Add an inclusive running total `<count>_so_far` and a group total `<count>_total` for each count column.

    `group_col` must be non-null and the sort keys must be unique within each group.
    """
    partitioned = materialize(
        df.repartitionByRange(group_col, *order).withColumn(
            "_range", spark_partition_id()
        )
    )
    group_window = Window.partitionBy(group_col)
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    subtotals = partitioned.groupBy(group_col, "_range").agg(
        *[F.sum(name).alias(name) for name in count_cols]
    )
    offsets = subtotals.select(
        group_col,
        "_range",
        *[
            zeroifnull(F.sum(name).over(preceding_window)).alias(f"{name}_so_far")
            for name in count_cols
        ],
        *[F.sum(name).over(group_window).alias(f"{name}_total") for name in count_cols],
    )
    partition_window = (
        Window.partitionBy(group_col, "_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = {
        f"{name}_so_far": col(f"{name}_so_far") + F.sum(name).over(partition_window)
        for name in count_cols
    }
    return (
        partitioned.join(offsets, [group_col, "_range"])
        .withColumns(running_totals)
        .drop("_range")
    )
