"""Streaming sales aggregations. Each micro-batch upserts only the totals it changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.dates import month_label, truncate_to_month, truncate_to_week
from tillroll.functions.money import line_revenue, money_sum
from tillroll.functions.parsing import DatePatterns
from tillroll.operators.cleaning import clean_lines, get_storable_lines
from tillroll.operators.sales import invoices_with_country, order_totals
from tillroll.operators.shaping import with_pushdown_barrier, union_all
from tillroll.schemas import MONEY_TYPE
from tillroll.sources.ranged import ROWS_PER_RANGE, RangedTable
from tillroll.sources.tables import Tables
from tillroll.streaming.inputs import pre_aggregate
from tillroll.streaming.job import StreamingJob
from tillroll.streaming.sinks import UpsertTable, keep_latest_by


class WeeklySales(StreamingJob):
    """Aggregates weekly revenue, orders, customers and units, using each raw line's own date and customer."""

    def start(
        self, raw_lines: DataFrame, date_pattern: DatePatterns = None
    ) -> StreamingQuery:
        """Start the query that updates weekly totals.

        Streaming has no exact distinct count, so invoices and customers are deduplicated per week and
        then counted. Each distinct key is a small state row, which avoids holding a full set per week.
        The sum and deduplication branches reuse one shuffle, so each line is cleaned only once.
        """
        lines = get_storable_lines(clean_lines(raw_lines, date_pattern)).select(
            truncate_to_week("invoice_date").alias("week_start"),
            line_revenue().cast(MONEY_TYPE).alias("revenue"),
            col("quantity").cast("bigint"),
            "invoice_no",
            col("customer_id").cast("string"),
        )
        dedup_columns = ["week_start", "kind", "member"]
        unpivoted = lines.unpivot(
            ["week_start", "revenue", "quantity"], None, "kind", "member"
        )
        shuffled = with_pushdown_barrier(
            pre_aggregate(unpivoted, ["revenue", "quantity"]).repartition(
                *dedup_columns
            )
        )
        is_order = col("kind") == "invoice_no"
        order_amount_exprs = [
            when(is_order, col(name)).alias(name) for name in ("revenue", "quantity")
        ]
        amounts = shuffled.select("week_start", *order_amount_exprs)
        distinct_keys = shuffled.select(dedup_columns).dropDuplicates()
        weekly_totals = (
            union_all([amounts, distinct_keys])
            .groupBy("week_start")
            .agg(
                money_sum("revenue").alias("revenue"),
                count_if(col("kind") == "invoice_no").alias("orders"),
                count_if(col("kind") == "customer_id").alias("customers"),
                F.sum("quantity").alias("units_sold"),
            )
        )
        return self._start(
            weekly_totals.writeStream.outputMode("update").foreachBatch(
                self._table.upsert
            )
        )

    def read(self) -> DataFrame:
        return self._table.read()

    @property
    def _table(self) -> UpsertTable:
        schema = f"week_start date, revenue {MONEY_TYPE}, orders bigint, customers bigint, units_sold bigint"
        return UpsertTable(
            self.spark,
            f"{self.folder}/weekly_sales",
            schema,
            keep_latest_by(["week_start"]),
        )


class CountryRevenue(StreamingJob):
    """Aggregates lines, units and revenue by month and country from streamed items of already stored invoices."""

    def start(
        self, items: DataFrame, stored: Tables, rows_per_range: int = ROWS_PER_RANGE
    ) -> StreamingQuery:
        """Start the query against a snapshot of invoices and customers. Unknown countries form their own group.

        The snapshot is range-partitioned by invoice number, and each batch reads only the ranges it needs.
        """
        headers = invoices_with_country(stored, "left").withColumn(
            "month", truncate_to_month("invoice_date")
        )
        invoice_lookup = RangedTable.store(
            headers.select("invoice_no", "month", "country"),
            "invoice_no",
            rows_per_range,
        )

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            orders = order_totals(
                Tables.of(
                    invoice_items=batch_df, invoices=invoice_lookup.around(batch_df)
                )
            )
            batch_totals = _aggregate_country_totals(
                orders.withColumnsRenamed(
                    {"lines": "line_items", "units": "units_sold"}
                )
            )
            self._table.upsert(
                batch_totals.withColumn("month", month_label("month")), batch_id
            )

        return self._start(items.writeStream.foreachBatch(upsert_batch))

    def read(self) -> DataFrame:
        return self._table.read()

    @property
    def _table(self) -> UpsertTable:
        schema = f"month string, country string, line_items bigint, units_sold bigint, revenue {MONEY_TYPE}"
        return UpsertTable(
            self.spark,
            f"{self.folder}/country_revenue",
            schema,
            _aggregate_country_totals,
        )


def _aggregate_country_totals(partial_totals: DataFrame) -> DataFrame:
    return partial_totals.groupBy("month", "country").agg(
        F.sum("line_items").alias("line_items"),
        F.sum("units_sold").alias("units_sold"),
        money_sum("revenue").alias("revenue"),
    )
