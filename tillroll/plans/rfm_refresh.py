"""A persisted recency, frequency and monetary (RFM) table, refreshed incrementally from new sales."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct, when

from tillroll.functions.dates import days_until
from tillroll.operators.normalize import filter_new_keys
from tillroll.operators.rfm import combine_totals, customer_totals
from tillroll.schemas import CUSTOMER_TOTALS
from tillroll.sources import files
from tillroll.sources.publishing import (
    FULL_SNAPSHOT_MARKER,
    new_version,
    read_parquet,
    version_number,
    list_active_versions,
)
from tillroll.sources.scratch import materialize

_REVISION_SCHEMA = f"{CUSTOMER_TOTALS}, revision int, change string"
_PROCESSED_INVOICES_SCHEMA = "invoice_no string"


@dataclass(frozen=True)
class RfmTable:
    """Versioned RFM table where each revision stores its changed customers and processed invoices.

    Both are published atomically, so an interrupted or repeated refresh never double-counts an
    invoice. Purchase timestamps are stored instead of recency, so rows need no daily rewrite.
    """

    spark: SparkSession
    folder: str

    def create(self, orders_df: DataFrame) -> None:
        """Initialize the table from the order totals of the existing sales."""
        if list_active_versions(self.spark, self.folder):
            raise FileExistsError(f"{self.folder} already holds a table")
        self._write(
            customer_totals(orders_df).withColumn("change", lit("inserted")),
            orders_df.limit(0),
        )

    def refresh(self, orders_df: DataFrame, initial_invoices_df: DataFrame) -> None:
        """Upsert customer totals from orders not already processed by the initial load or an earlier refresh."""
        revision_paths = list_active_versions(self.spark, self.folder)
        processed_df = self._read(
            revision_paths, "invoices", _PROCESSED_INVOICES_SCHEMA
        )
        new_orders_df = materialize(
            filter_new_keys(
                orders_df, processed_df.union(initial_invoices_df.select("invoice_no"))
            )
        )
        new_totals_df = customer_totals(new_orders_df)
        affected_df = self._read(revision_paths, "customers", _REVISION_SCHEMA).join(
            new_totals_df, "customer_id", "left_semi"
        )
        previous_totals_df = materialize(
            _get_latest_records(affected_df).select(*new_totals_df.columns)
        )
        updated_keys_df = previous_totals_df.select(
            "customer_id", lit("updated").alias("change")
        )
        upserts_df = combine_totals(previous_totals_df.union(new_totals_df)).join(
            updated_keys_df, "customer_id", "left"
        )
        self._write(upserts_df.fillna("inserted", "change"), new_orders_df)

    def compact(self) -> None:
        """Merge all revisions into one without changing query results. Earlier revisions are no longer read and may expire."""
        revision_paths = list_active_versions(self.spark, self.folder)
        if len(revision_paths) > 1:
            self._write(
                self._current(revision_paths),
                self._read(revision_paths, "invoices", _PROCESSED_INVOICES_SCHEMA),
                complete=True,
            )

    def read(self, snapshot_date: date) -> DataFrame:
        """Return each customer's RFM metrics, with recency as of `snapshot_date` and `change` from the latest refresh."""
        recency = days_until(snapshot_date, "last_purchase_at").alias("recency_days")
        customers_df = self._current(list_active_versions(self.spark, self.folder))
        return customers_df.select(
            "customer_id", recency, "frequency", "monetary", "change"
        )

    def _current(self, revision_paths: list[str]) -> DataFrame:
        is_latest_revision = col("revision") == max(
            map(version_number, revision_paths), default=0
        )
        change_type = when(is_latest_revision, col("change")).otherwise("unchanged")
        return _get_latest_records(
            self._read(revision_paths, "customers", _REVISION_SCHEMA)
        ).withColumn("change", change_type)

    def _read(self, revision_paths: list[str], dataset: str, schema: str) -> DataFrame:
        return read_parquet(
            self.spark, [f"{path}/{dataset}" for path in revision_paths], schema
        )

    def _write(
        self, customers_df: DataFrame, processed_df: DataFrame, complete: bool = False
    ) -> None:
        with new_version(self.spark, self.folder) as path:
            customers_df.withColumn(
                "revision", lit(version_number(path))
            ).write.parquet(f"{path}/customers")
            processed_df.select("invoice_no").write.parquet(f"{path}/invoices")
            if complete:
                files.write_json(self.spark, f"{path}/{FULL_SNAPSHOT_MARKER}", {})


def _get_latest_records(df: DataFrame) -> DataFrame:
    latest_record = max_by(struct(*df.columns[1:]), "revision").alias("newest")
    return (
        df.groupBy("customer_id").agg(latest_record).select("customer_id", "newest.*")
    )
