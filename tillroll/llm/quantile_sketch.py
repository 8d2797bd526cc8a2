"""A mergeable quantile sketch stored as a DataFrame, using only built-in functions.

Implements DDSketch (Masson, Rim and Lee 2019): values are counted in buckets whose bounds grow
geometrically, so each bucket's `centre` is within a fixed relative error of every value in it.
Sketches merge by summing counts. Merging is lossless, so quantiles do not depend on partitioning
or task retries. Each bucket is a separate shuffle key, so even a corpus-wide sketch is not merged
in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, ceil, col, isnotnull, lit, log, when


def build_sketch(
    df: DataFrame, group_cols: Sequence[str], value_col: str, relative_error: float
) -> DataFrame:
    """Return the `count` for each group and bucket `centre`. Values must be non-negative; nulls are ignored.

    Zero has its own bucket. Values spanning six orders of magnitude use at most 7 / `relative_error` others.
    """
    if not 0 < relative_error < 1:
        raise ValueError("The relative error must lie between 0 and 1")
    growth_factor = (1 + relative_error) / (1 - relative_error)
    upper_bound = F.pow(lit(growth_factor), ceil(log(growth_factor, value_col)))
    centre = when(col(value_col) > 0, upper_bound * (1 - relative_error)).otherwise(0.0)
    return (
        df.filter(isnotnull(value_col))
        .groupBy(*group_cols, centre.alias("centre"))
        .count()
    )


def merge(sketches: DataFrame, *grouping_sets: Sequence[str]) -> DataFrame:
    """Merge into one sketch per group for each grouping set. Columns outside a row's grouping set are null."""
    columns = dict.fromkeys(
        column for group_cols in grouping_sets for column in group_cols
    )
    grouped = sketches.groupingSets(
        [[*group_cols, "centre"] for group_cols in grouping_sets], *columns, "centre"
    )
    return grouped.agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, group_cols: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Return each group's `count` and `quantiles`: the smallest centres at which the CDF reaches each probability."""
    window = Window.partitionBy(*group_cols)
    cumulative_df = sketches.withColumn(
        "reached",
        F.sum("count").over(window.orderBy("centre")) / F.sum("count").over(window),
    )
    quantiles = [
        F.min(when(col("reached") >= probability, col("centre")))
        for probability in probabilities
    ]
    return cumulative_df.groupBy(*group_cols).agg(
        F.sum("count").alias("count"), array(*quantiles).alias("quantiles")
    )
