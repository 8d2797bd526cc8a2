"""Equal-width histograms, one per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    expr,
    floor,
    least,
    lit,
    sequence,
    when,
)
from pyspark.sql.types import DoubleType

from tillroll.operators.sizing import localize_if_small
from tillroll.sources.scratch import materialize


def histogram(
    df: DataFrame, value_col: str, group_cols: Sequence[str], bins: int
) -> DataFrame:
    """Return `bin`, `lower_edge`, `upper_edge` and `customers` for every bin of every group.

    Bins span each group's range, the last bin includes its upper edge, and empty bins have a count of 0.
    If all of a group's values are equal, its range is padded by 0.5 on each side. Integers and decimals
    are binned exactly, doubles in floating point. Values and group keys must not be null.
    """
    counts = materialize(
        df.groupBy(*group_cols, value_col).agg(count("*").alias("customers"))
    )
    margin = when(F.min(value_col) == F.max(value_col), expr("0.5BD")).otherwise(0)
    ranges = localize_if_small(
        counts.groupBy(*group_cols).agg(
            (F.min(value_col) - margin).alias("low"),
            (F.max(value_col) + margin).alias("high"),
        )
    )

    scaled = (col(value_col) - col("low")) * bins
    span = col("high") - col("low")
    if isinstance(df.schema[value_col].dataType, DoubleType):
        bin_index = floor(scaled / span)
    else:
        bin_index = call_function("div", scaled, span)
    binned_counts = counts.join(ranges, list(group_cols)).select(
        *ranges.columns,
        least(bin_index, lit(bins - 1)).cast("int").alias("bin"),
        "customers"
    )
    all_bins = explode(sequence(lit(0), lit(bins - 1))).alias("bin")
    zero_counts = ranges.select("*", all_bins, lit(0).alias("customers"))

    def get_edge(offset: int) -> Column:
        return (
            col("low").cast("double")
            + (col("bin") + offset) * span.cast("double") / bins
        )

    return (
        binned_counts.unionByName(zero_counts)
        .groupBy(*ranges.columns, "bin")
        .agg(F.sum("customers").alias("customers"))
        .select(
            *group_cols,
            "bin",
            get_edge(0).alias("lower_edge"),
            get_edge(1).alias("upper_edge"),
            "customers"
        )
        .orderBy(*group_cols, "bin")
    )
