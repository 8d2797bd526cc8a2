"""Customer segmentation queries: clustering, profiling, evaluation and assignment of new customers."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.models import segmentation
from tillroll.models.segmentation import (
    SCALED_FEATURES,
    SegmentModel,
    with_scaled_features,
)
from tillroll.operators import customer_reports, rfm, weekly
from tillroll.plans import segmentation as jobs
from tillroll.plans.outputs import Outputs
from tillroll.plans.reports import publish_dashboard_reports
from tillroll.queries.business import RFM_BASE_SQL
from tillroll.queries.customers import load_extract_orders, load_stored_rfm
from tillroll.queries.saved_models import has_model, get_model_outputs
from tillroll.session import run_concurrently
from tillroll.settings import SNAPSHOT
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import read_tables


def _load_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    rfm_df = load_stored_rfm(spark, data_dir)
    return materialize(rfm_df.withColumn("monetary", rfm_df["monetary"].cast("double")))


def _get_outputs(customers_df: DataFrame) -> Outputs:
    return get_model_outputs(customers_df.select("customer_id", *rfm.RFM), "segments")


def load_or_fit_model(customers_df: DataFrame) -> SegmentModel:
    """Load the segmentation model for these customers, fitting and saving it first if none exists."""
    outputs = _get_outputs(customers_df)
    if not has_model(outputs, jobs.MODEL_NAME):
        SegmentModel.fit(customers_df).save(
            outputs.spark, outputs.model_folder(jobs.MODEL_NAME)
        )
    return SegmentModel.load(outputs.spark, outputs.model_folder(jobs.MODEL_NAME))


def _load_clustered_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    customers_df = _load_customers(spark, data_dir)
    return load_or_fit_model(customers_df).assign(customers_df)


def customer_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into four named clusters, each with a recommended action; save the table and model."""
    customers_df = rfm.customer_features(read_tables(spark, data_dir), SNAPSHOT)
    outputs = _get_outputs(customers_df)
    outputs.export("customer_features", customers_df)
    return jobs.segment_customers(outputs).select(
        "customer_id", *rfm.RFM, "cluster", "cluster_name", "action"
    )


CLUSTER_FEATURES_SQL = f"""
SELECT customer_id, coalesce((COLUMNS('z_.*') - avg(COLUMNS('z_.*')) OVER ())
    / nullif(stddev_pop(COLUMNS('z_.*')) OVER (), 0), 0)
FROM (SELECT customer_id, recency_days AS z_recency, ln(1 + frequency) AS z_frequency,
    ln(1 + greatest(monetary, 0)) AS z_monetary FROM ({RFM_BASE_SQL}))
"""


def cluster_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise recency, log frequency and log spend to z-scores."""
    return with_scaled_features(_load_customers(spark, data_dir)).select(
        "customer_id", *SCALED_FEATURES
    )


def cluster_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cluster centroids in original RFM units, with the score used to rank and name them."""
    return segmentation.cluster_centroids(_load_clustered_customers(spark, data_dir))


def segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's size, mean RFM values and churn rate."""
    return customer_reports.segment_profile(_load_clustered_customers(spark, data_dir))


def segment_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a marketing scorecard of each cluster's size, share, churn percentage and recommended action."""
    return customer_reports.segment_scorecard(
        _load_clustered_customers(spark, data_dir)
    )


def segment_rfm_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean RFM values per cluster in long format, for heat maps and grouped bar charts."""
    return customer_reports.segment_rfm_means(
        _load_clustered_customers(spark, data_dir)
    )


def segment_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly sample up to 2,000 customers for plotting recency against spend by cluster."""
    return customer_reports.segment_sample(_load_clustered_customers(spark, data_dir))


def segment_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the fitted clusters with the rule-based segments by mean silhouette score."""
    customers_df = rfm.with_rfm_scores(_load_customers(spark, data_dir))
    return jobs.compare_with_rules(load_or_fit_model(customers_df).assign(customers_df))


def silhouette_by_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare silhouette scores for k=2 and k=4 to measure the cost of the finer segmentation."""
    return segmentation.compare_cluster_counts(cluster_features(spark, data_dir))


def clusters_from_rule_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine the rule-based segments into four clusters without random initialisation."""
    return segmentation.refine_rule_segments(
        with_scaled_features(rfm.with_rfm_scores(load_stored_rfm(spark, data_dir)))
    )


def segment_extract_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the new extract's customers to clusters using the saved model fitted on the stored customers."""
    extract_rfm_df = rfm.customer_rfm(load_extract_orders(spark, data_dir), SNAPSHOT)
    clustered_df = load_or_fit_model(_load_customers(spark, data_dir)).assign(
        extract_rfm_df
    )
    return clustered_df.select("customer_id", *rfm.RFM, "cluster_name", "distance")


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the feature files, then publish the dashboard's datasets and return their manifest."""
    tables = read_tables(spark, data_dir)
    outputs = Outputs.scratch(spark, "dashboard")

    def export_customers() -> None:
        customers_df = rfm.customer_features(tables, SNAPSHOT)
        outputs.export(
            "clustered_customers", load_or_fit_model(customers_df).assign(customers_df)
        )

    run_concurrently(
        spark,
        [
            export_customers,
            lambda: outputs.export("weekly_features", weekly.weekly_features(tables)),
        ],
    )
    return publish_dashboard_reports(tables, outputs)
