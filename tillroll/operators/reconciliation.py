"""Reconcile invoices resent in an extract against their stored versions."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, struct, when, zeroifnull

from tillroll.functions.money import line_revenue, money_sum
from tillroll.operators.joins import lookup_join
from tillroll.operators.normalize import ITEM_COLUMNS
from tillroll.operators.shaping import union_all
from tillroll.sources.scratch import stage_as_parquet
from tillroll.sources.tables import Tables

COMPARISON_SIDES = ("resent", "stored")


@dataclass(frozen=True)
class ResentInvoices:
    """Header mismatch flags for resent invoices, and per-side counts of each distinct line.

    Identical lines match one to one, so comparing counts avoids a line-level join.
    """

    headers: DataFrame
    tallies: DataFrame

    @classmethod
    def find(cls, extract: Tables, stored: Tables) -> "ResentInvoices":
        header = struct("invoice_date", "customer_id")
        incoming_headers = extract.invoices.select("invoice_no", header.alias("sent"))
        header_differs = ~col("sent").eqNullSafe(header)
        headers = stage_as_parquet(
            incoming_headers.join(stored.invoices, "invoice_no").select(
                "invoice_no", header_differs.alias("header_differs")
            )
        )

        def select_side_lines(side: str, tables: Tables) -> DataFrame:
            matched_items = lookup_join(
                tables.invoice_items, headers.select("invoice_no"), "invoice_no", ["id"]
            )
            return matched_items.select(*ITEM_COLUMNS, line_revenue().alias(side))

        combined_lines = union_all(
            map(select_side_lines, COMPARISON_SIDES, (extract, stored))
        )
        line_counts = [count(side).alias(f"{side}_lines") for side in COMPARISON_SIDES]
        revenue_sums = [
            money_sum(zeroifnull(side)).alias(f"{side}_revenue")
            for side in COMPARISON_SIDES
        ]
        return cls(
            headers,
            stage_as_parquet(
                combined_lines.groupBy(*ITEM_COLUMNS).agg(*line_counts, *revenue_sums)
            ),
        )

    def verdicts(self) -> DataFrame:
        """Return each invoice's resent and stored totals, unmatched line counts and `status`.

        The status is `conflict` if the header differs or the extract has extra lines, `partial` if
        the extract is only missing lines, and `identical` otherwise.
        """
        count_diff = col("resent_lines") - col("stored_lines")
        totals = self.tallies.groupBy("invoice_no").agg(
            *[
                F.sum(f"{side}_lines").alias(f"{side}_lines")
                for side in COMPARISON_SIDES
            ],
            *[
                money_sum(f"{side}_revenue").alias(f"{side}_revenue")
                for side in COMPARISON_SIDES
            ],
            F.sum(greatest(count_diff, lit(0))).alias("extra_lines"),
            F.sum(greatest(-count_diff, lit(0))).alias("missing_lines"),
        )
        status = (
            when(col("header_differs") | (col("extra_lines") > 0), "conflict")
            .when(col("missing_lines") > 0, "partial")
            .otherwise("identical")
        )
        return totals.join(self.headers, "invoice_no").withColumn("status", status)

    def left_over(self) -> DataFrame:
        """Return each unmatched line with its source `side` and number of unmatched `copies`."""
        count_diff = col("resent_lines") - col("stored_lines")
        side = when(count_diff > 0, "resent").otherwise("stored")
        copies = F.abs(count_diff).alias("copies")
        return self.tallies.filter(count_diff != 0).select(
            *ITEM_COLUMNS, side.alias("side"), copies
        )
