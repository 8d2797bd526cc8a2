"""Export the customer and weekly feature tables used for model training."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tillroll.operators.customer_reports import churn_summary, segment_distribution
from tillroll.operators.rfm import customer_features
from tillroll.operators.weekly import weekly_features
from tillroll.plans.outputs import Outputs
from tillroll.settings import CHURN_DAYS
from tillroll.sources.tables import Tables


def export_customer_features(
    tables: Tables, outputs: Outputs, snapshot_date: date, churn_days: int = CHURN_DAYS
) -> DataFrame:
    """Export the customer features, report class balance and segment sizes, and return the export."""
    outputs.export(
        "customer_features", customer_features(tables, snapshot_date, churn_days)
    )
    features_df = outputs.read_export("customer_features")
    outputs.report_all(
        "features",
        {
            "churn_summary": churn_summary(features_df),
            "segment_distribution": segment_distribution(features_df),
        },
    )
    return features_df


def export_weekly_features(tables: Tables, outputs: Outputs) -> DataFrame:
    """Export the shop-level features sorted by week, report the week count and date range, and return the export."""
    outputs.export("weekly_features", weekly_features(tables).orderBy("week_start"))
    weekly_df = outputs.read_export("weekly_features")
    coverage_df = weekly_df.agg(
        count("*").alias("weeks"),
        F.min("week_start").alias("first_week"),
        F.max("week_start").alias("last_week"),
    )
    outputs.report("features", "weekly_coverage", coverage_df)
    return weekly_df
