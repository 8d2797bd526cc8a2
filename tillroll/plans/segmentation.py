"""Customer segmentation job that clusters the exported customer features."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillroll.models.segmentation import (
    SCALED_FEATURES,
    SegmentModel,
    cluster_centroids,
)
from tillroll.models.silhouette import mean_silhouette
from tillroll.operators.customer_reports import segment_profile
from tillroll.operators.shaping import create_local_dataframe
from tillroll.plans.outputs import Outputs
from tillroll.sources.scratch import materialize

MODEL_NAME = "segmentation"


def segment_customers(outputs: Outputs, num_starts: int = 10) -> DataFrame:
    """Fit and save the segmentation model, export cluster assignments, and report cluster quality.

    Returns the exported DataFrame: the 16 features plus `cluster`, `cluster_name` and `action`.
    """
    customers = materialize(outputs.read_export("customer_features"))
    model = SegmentModel.fit(customers, starts=num_starts)
    model.save(outputs.spark, outputs.model_folder(MODEL_NAME))
    clustered_df = model.assign(customers)
    outputs.export("clustered_customers", clustered_df)
    outputs.report_all(
        "segmentation",
        {
            "silhouette": compare_with_rules(clustered_df),
            "cluster_centroids": cluster_centroids(clustered_df),
            "segment_profile": segment_profile(clustered_df),
        },
    )
    return outputs.read_export("clustered_customers")


def compare_with_rules(clustered_df: DataFrame) -> DataFrame:
    """Compute the mean silhouette of the learned (`clusters`) and rule-based (`rules`) segments."""
    scheme_columns = [
        col("cluster").cast("string").alias("clusters"),
        col("segment").alias("rules"),
    ]
    silhouette_df = mean_silhouette(
        clustered_df.unpivot(list(SCALED_FEATURES), scheme_columns, "scheme", "group"),
        "scheme",
        "group",
        SCALED_FEATURES,
    )
    schemes_df = create_local_dataframe(
        clustered_df.sparkSession, [("clusters",), ("rules",)], "scheme string"
    )
    return schemes_df.join(silhouette_df, "scheme", "left").fillna(
        0, ["customers", "num_groups"]
    )
