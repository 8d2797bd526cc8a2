"""Load an extract into the four warehouse tables: clean, validate, merge and verify."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from tillroll.functions.money import line_revenue, money_sum
from tillroll.functions.parsing import DatePatterns
from tillroll.operators import cleaning, reconciliation
from tillroll.operators.audit import integrity_audit, load_summary
from tillroll.operators.normalize import (
    build_rows_to_append,
    build_sales_tables,
    drop_resent_lines,
)
from tillroll.operators.shaping import combine_aggregates, union_all
from tillroll.plans.outputs import Outputs
from tillroll.session import temporary_settings
from tillroll.sources.extracts import RawSource
from tillroll.sources.files import get_small_file_settings
from tillroll.sources.scratch import stage_as_parquet
from tillroll.sources.tables import Tables

# Uniqueness and referential integrity checks that must report no violations after a load.
KEY_VIOLATIONS = (
    "repeated_key",
    "item_without_invoice",
    "item_without_product",
    "invoice_unknown_customer",
)


@dataclass(frozen=True)
class LoadResult:
    """Result of a completed load. The tables are read back from storage, so their metrics verify the write."""

    inspected: DataFrame
    before: Tables
    added: Tables
    after: Tables

    def summary(self) -> DataFrame:
        """Return one row with raw and clean line counts, table row counts, total revenue and date range."""
        return combine_aggregates(
            cleaning.funnel_counts(self.inspected).select("raw_rows", "clean_rows"),
            self.after.products.agg(count("*").alias("products")),
            load_summary(self.after),
        ).select(
            "raw_rows",
            "clean_rows",
            "customers",
            "products",
            "invoices",
            "line_items",
            "total_revenue",
            "first_invoice_at",
            "last_invoice_at",
        )

    def changes(self) -> DataFrame:
        """Return each table's before, added and after row counts, plus post-load revenue for invoice items."""

        def summarize_table_changes(name: str, added_df: DataFrame) -> DataFrame:
            existing_df = self.before[name].withColumn("is_new", lit(False))
            revenue_aggs = (
                [money_sum(line_revenue()).alias("revenue_after")]
                if name == "invoice_items"
                else []
            )
            return existing_df.unionByName(
                added_df.withColumn("is_new", lit(True))
            ).agg(
                lit(name).alias("table_name"),
                count_if(~col("is_new")).alias("rows_before"),
                count_if("is_new").alias("rows_added"),
                count("*").alias("rows_after"),
                *revenue_aggs,
            )

        return union_all(
            summarize_table_changes(name, added_df)
            for name, added_df in self.added.items()
        )


def load_lines(
    raw_df: DataFrame,
    order: Sequence[str],
    outputs: Outputs,
    date_pattern: DatePatterns = None,
) -> LoadResult:
    """Merge raw lines into the warehouse tables. The `order` columns define the row order in the extract.

    The first load creates the tables. Loads are append-only, and lines of an existing invoice are
    skipped as resent. Each load also commits atomically, so it is idempotent: rerunning it, after
    a failure or by mistake, neither loses nor duplicates rows.

    The cleaning funnel is published as a report, and lines that violate the table schema go to the
    `quarantine` report instead of failing the load. The `line_fates` report counts all lines by
    outcome, including resent ones. The extract is parsed only once.
    """
    # Stage the validation flag so that building each table reads only the columns it needs.
    with temporary_settings(
        raw_df.sparkSession, get_small_file_settings(raw_df.sparkSession)
    ):
        flagged_df = stage_as_parquet(
            cleaning.parse_and_flag_lines(raw_df, date_pattern).withColumn(
                "is_rejected", cleaning.violates_schema()
            )
        )
    clean_df = cleaning.filter_valid_lines(flagged_df)
    quarantine_df = cleaning.schema_violations(
        clean_df.filter("is_rejected").drop("is_rejected")
    )
    outputs.report_all(
        "load",
        {
            "cleaning_funnel": cleaning.cleaning_funnel(flagged_df),
            "quarantine": quarantine_df,
        },
    )

    warehouse = outputs.warehouse
    existing_tables = warehouse.tables()
    valid_df = cleaning.round_to_storage_precision(clean_df.filter("NOT is_rejected"))
    added = warehouse.append(
        build_rows_to_append(
            drop_resent_lines(valid_df, existing_tables.invoices, order),
            existing_tables,
            order,
        )
    )
    outputs.report(
        "load",
        "line_fates",
        cleaning.count_line_outcomes(flagged_df, valid_df, added.invoice_items),
    )
    return LoadResult(flagged_df, existing_tables, added, warehouse.tables())


def load_and_verify(source: RawSource, outputs: Outputs) -> DataFrame:
    """Load the source and publish a summary and an integrity audit. Raise `ValueError` on key violations."""
    result = load_lines(
        source.read(outputs.spark), source.order, outputs, source.date_pattern
    )
    published = outputs.report_all(
        "load",
        {"summary": result.summary(), "integrity_audit": integrity_audit(result.after)},
    )
    violation_counts = dict(published["integrity_audit"].collect())
    if failed_checks := {
        rule: violation_counts[rule]
        for rule in KEY_VIOLATIONS
        if violation_counts[rule]
    }:
        raise ValueError(f"The loaded tables have broken keys: {failed_checks}")
    return published["summary"]


def reconcile(
    source: RawSource, existing_tables: Tables, outputs: Outputs
) -> DataFrame:
    """Compare resent invoices, which a load would skip, with the stored ones, then publish and return the result.

    Also publishes the unmatched lines and the totals per status. The tables are not modified.
    """
    lines_df = cleaning.get_storable_lines(
        cleaning.clean_lines(source.read(outputs.spark), source.date_pattern)
    )
    resent = reconciliation.ResentInvoices.find(
        build_sales_tables(lines_df, source.order), existing_tables
    )
    published = outputs.report_all(
        "resent", {"invoices": resent.verdicts(), "lines_left_over": resent.left_over()}
    )
    by_status = published["invoices"].groupBy("status")
    totals_df = by_status.agg(
        count("*").alias("invoices"), F.sum("resent_lines").alias("lines")
    )
    outputs.report("resent", "totals", totals_df)
    return published["invoices"]
