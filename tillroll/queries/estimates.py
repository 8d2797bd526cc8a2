"""Approximate queries with known error bounds, for data where exact reports are too expensive."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import sketches
from tillroll.operators.rfm import with_approx_rfm_scores
from tillroll.queries.customers import load_stored_rfm
from tillroll.sources.tables import read_tables


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct purchasing customers per market by week, month, year and overall (about 1% error)."""
    return sketches.approx_active_customers(read_tables(spark, data_dir))


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM scores from approximate quintile boundaries, avoiding a global ranking."""
    scored_df = with_approx_rfm_scores(load_stored_rfm(spark, data_dir).drop("churned"))
    return scored_df.withColumnRenamed("recency", "recency_days")


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each month's 10 best-selling products from per-task partial aggregates."""
    return sketches.approx_top_products(read_tables(spark, data_dir))
