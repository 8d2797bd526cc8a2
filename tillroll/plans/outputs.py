"""Output locations for publishing job results and reading them in downstream jobs."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillroll import schemas
from tillroll.session import run_concurrently
from tillroll.sources.publishing import (
    publish,
    publish_csv,
    read_published,
    read_published_csv,
)
from tillroll.sources.scratch import new_scratch_path
from tillroll.sources.tables import Warehouse

# Schemas of the CSV exports consumed by downstream jobs and marketing.
EXPORT_SCHEMAS = {
    "customer_features": schemas.CUSTOMER_FEATURES,
    "clustered_customers": schemas.CLUSTERED_CUSTOMERS,
    "weekly_features": schemas.WEEKLY_FEATURES,
    "win_back_list": schemas.WIN_BACK_LIST,
}


@dataclass(frozen=True)
class Outputs:
    """The layout of an output folder.

    tables/                    the four tables, one version per load
    exports/<name>/            CSV with a header
    reports/<topic>/<name>/    Parquet
    models/<name>/
    """

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession, purpose: str) -> "Outputs":
        """Return an instance rooted at a new path on the cluster's shared scratch storage."""
        return cls(spark, new_scratch_path(spark, purpose))

    @property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, f"{self.root}/tables")

    def model_folder(self, name: str) -> str:
        return f"{self.root}/models/{name}"

    def export_folder(self, name: str) -> str:
        return f"{self.root}/exports/{name}"

    def report_folder(self, topic: str, name: str) -> str:
        return f"{self.root}/reports/{topic}/{name}"

    def export(self, name: str, df: DataFrame) -> None:
        """Conform the DataFrame to the export's schema and publish it as CSV."""
        publish_csv(
            df.to(StructType.fromDDL(EXPORT_SCHEMAS[name])), self.export_folder(name)
        )

    def read_export(self, name: str) -> DataFrame:
        return read_published_csv(
            self.spark, self.export_folder(name), EXPORT_SCHEMAS[name]
        )

    def report(self, topic: str, name: str, df: DataFrame) -> DataFrame:
        """Publish a report to its own folder and return the data read back from storage."""
        return publish(df, self.report_folder(topic, name))

    def report_all(
        self, topic: str, reports: Mapping[str, DataFrame]
    ) -> dict[str, DataFrame]:
        """Publish multiple reports concurrently."""
        write_tasks = [
            partial(self.report, topic, name, df) for name, df in reports.items()
        ]
        return dict(zip(reports, run_concurrently(self.spark, write_tasks)))

    def read_report(self, topic: str, name: str) -> DataFrame:
        return read_published(self.spark, self.report_folder(topic, name))
