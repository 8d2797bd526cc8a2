"""Feature drift between the customers in a new extract and those the models were trained on."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, try_divide, zeroifnull

from tillroll.operators.ranking import with_running_totals
from tillroll.operators.shaping import create_local_dataframe, union_all

COMPARISON_SIDES = ("stored", "extract")


def feature_drift(
    stored_df: DataFrame, extract_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute each side's customer count and mean, and the exact Kolmogorov-Smirnov `distance`, per feature.

    The distance is the largest absolute difference between the two empirical CDFs, or null if either
    side is empty. Only the counts per distinct value are sorted, using range partitioning.
    """

    def unpivot_features(side: str, customers: DataFrame) -> DataFrame:
        features_df = customers.select([col(name).cast("double") for name in features])
        return features_df.unpivot([], None, "feature", "value").withColumn(
            "side", lit(side)
        )

    long_df = union_all(
        map(unpivot_features, COMPARISON_SIDES, (stored_df, extract_df))
    )
    counts = long_df.groupBy("feature", "value").agg(
        *[count_if(col("side") == side).alias(side) for side in COMPARISON_SIDES]
    )
    stored_cdf, extract_cdf = (
        try_divide(f"{side}_so_far", f"{side}_total") for side in COMPARISON_SIDES
    )
    all_features = create_local_dataframe(
        stored_df.sparkSession, zip(features), "feature string"
    )
    return (
        union_all(
            [
                with_running_totals(counts, "feature", ["value"], COMPARISON_SIDES),
                all_features,
            ]
        )
        .groupBy("feature")
        .agg(
            *[
                zeroifnull(F.sum(side)).alias(f"{side}_customers")
                for side in COMPARISON_SIDES
            ],
            *[
                try_divide(F.sum(col("value") * col(side)), F.sum(side)).alias(
                    f"{side}_mean"
                )
                for side in COMPARISON_SIDES
            ],
            F.max(F.abs(stored_cdf - extract_cdf)).alias("distance"),
        )
    )
