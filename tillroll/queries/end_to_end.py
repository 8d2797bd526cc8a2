"""End-to-end batch pipeline, from raw transactions to scored customers."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans.end_to_end import RunSettings, run_pipeline
from tillroll.plans.outputs import Outputs
from tillroll.settings import SNAPSHOT, YEARS
from tillroll.sources.extracts import RawSource
from tillroll.sources.tables import get_table_path


def end_to_end_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw transactions, build all reports and models, and return customers with cluster and churn risk."""
    source = RawSource(get_table_path(data_dir, "raw_transactions"), "parquet")
    return run_pipeline(
        source, Outputs.scratch(spark, "run"), RunSettings(SNAPSHOT, YEARS)
    )
