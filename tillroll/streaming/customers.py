"""Customer streaming jobs: running RFM totals, churn alerts and scoring of what-if requests."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    inline,
    isnotnull,
    sort_array,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.dates import truncate_to_day, days_until
from tillroll.functions.money import line_revenue
from tillroll.models.churn import ChurnModel
from tillroll.operators.loyalty import find_inactivity_gaps
from tillroll.operators.rfm import churn_label, combine_totals, customer_totals
from tillroll.operators.sales import drop_anonymous_sales
from tillroll.operators.shaping import union_all
from tillroll.schemas import CUSTOMER_TOTALS, MONEY_TYPE
from tillroll.settings import CHURN_DAYS
from tillroll.streaming.inputs import pre_aggregate
from tillroll.streaming.job import StreamingJob
from tillroll.streaming.sinks import AppendTable, UpsertTable, keep_latest_by


class CustomerRfm(StreamingJob):
    """Maintains purchase times, frequency and spend per customer from invoice and item streams."""

    def start(self, invoices: DataFrame, items: DataFrame) -> StreamingQuery:
        """Start the query that incrementally updates customer totals.

        The state holds one row per invoice number: its header, if received, and its line totals.
        Each micro-batch contains both the input rows and the updated state of every affected invoice.
        These are used to compute the deltas that are added to the customer totals.
        """
        headers = drop_anonymous_sales(invoices).select(
            "invoice_no", "invoice_date", "customer_id"
        )
        events = union_all(
            [
                headers,
                items.select(
                    "invoice_no", line_revenue().cast(MONEY_TYPE).alias("revenue")
                ),
            ]
        )
        count_conditions = {
            "headers": isnotnull("customer_id"),
            "lines": isnotnull("revenue"),
        }
        increments = events.withColumns(
            {
                name: condition.cast("bigint")
                for name, condition in count_conditions.items()
            }
        )
        running_totals = increments.groupBy("invoice_no").agg(
            F.max("invoice_date").alias("invoice_date"),
            F.max("customer_id").alias("customer_id"),
            *[
                F.sum(name).alias(f"all_{name}")
                for name in ("revenue", *count_conditions)
            ],
        )

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._table.upsert(
                customer_totals(
                    _compute_invoice_deltas(batch_df), frequency=count_if("is_new")
                ),
                batch_id,
            )

        return self._start(
            union_all([increments, running_totals])
            .writeStream.outputMode("update")
            .foreachBatch(upsert_batch)
        )

    def read(self, snapshot_date: date, churn_days: int = CHURN_DAYS) -> DataFrame:
        recency = days_until(snapshot_date, "last_purchase_at")
        return self._table.read().select(
            "customer_id",
            "first_purchase_at",
            "last_purchase_at",
            recency.alias("recency_days"),
            "frequency",
            "monetary",
            churn_label(recency, churn_days).alias("churned"),
        )

    @property
    def _table(self) -> UpsertTable:
        return UpsertTable(
            self.spark,
            f"{self.folder}/customer_totals",
            CUSTOMER_TOTALS,
            combine_totals,
        )


def _compute_invoice_deltas(batch_df: DataFrame) -> DataFrame:
    """Return the revenue delta of each invoice with a header and lines, or its full total when it first has both."""
    sum_columns = [
        prefix + name
        for prefix in ("", "all_")
        for name in ("revenue", "headers", "lines")
    ]
    sum_exprs = [zeroifnull(F.sum(name)).alias(name) for name in sum_columns]
    header_exprs = [F.max(name).alias(name) for name in ("invoice_date", "customer_id")]
    matched = (
        batch_df.groupBy("invoice_no")
        .agg(*header_exprs, *sum_exprs)
        .filter("all_headers > 0 AND all_lines > 0")
    )
    is_new = (col("headers") == col("all_headers")) | (col("lines") == col("all_lines"))
    revenue_delta = when(is_new, col("all_revenue")).otherwise(col("revenue"))
    return matched.withColumns({"is_new": is_new, "revenue": revenue_delta})


class ChurnAlerts(StreamingJob):
    """Raises an alert for each inactivity gap beyond the churn threshold and closes it on the next purchase."""

    def start(
        self, invoices: DataFrame, churn_days: int = CHURN_DAYS
    ) -> StreamingQuery:
        """Start the query. Each customer's state is their set of purchase dates, at most one entry per day.

        Each purchase recomputes that customer's alerts, so a late invoice corrects or retracts
        any that it invalidates. The last alert in the list becomes due if the customer makes no
        further purchase, so inactivity raises an alert without any new input.
        """
        purchase_days = sort_array(collect_set(truncate_to_day("invoice_date"))).alias(
            "days"
        )
        alerts = (
            drop_anonymous_sales(invoices)
            .groupBy("customer_id")
            .agg(purchase_days)
            .select(
                "customer_id",
                find_inactivity_gaps(col("days"), churn_days).alias("alerts"),
            )
        )
        return self._start(
            alerts.writeStream.outputMode("update").foreachBatch(self._table.upsert)
        )

    def read(self, as_of_date: date) -> DataFrame:
        """Return one row per closed alert and per open alert due on or before `as_of_date`."""
        alerts = self._table.read().select("customer_id", inline("alerts"))
        return alerts.filter(
            col("returned_date").isNotNull() | (col("alert_date") <= as_of_date)
        )

    @property
    def _table(self) -> UpsertTable:
        alert_type = (
            "struct<last_purchase_date: date, alert_date: date, returned_date: date>"
        )
        schema = f"customer_id bigint, alerts array<{alert_type}>"
        return UpsertTable(
            self.spark,
            f"{self.folder}/churn_alerts",
            schema,
            keep_latest_by(["customer_id"]),
        )


class RequestScorer(StreamingJob):
    """Scores what-if requests with a saved churn model, deduplicating retries however late they arrive."""

    def start(self, requests: DataFrame, model_folder: str) -> StreamingQuery:
        model = ChurnModel.load(self.spark, model_folder)
        predictions = model.answer(
            pre_aggregate(requests).dropDuplicates(["request_id"])
        ).select(
            "request_id",
            "requested_at",
            "is_valid",
            "churn_probability",
            "prediction",
            "risk_band",
        )
        return self._start(predictions.writeStream.foreachBatch(self._table.append))

    def read(self) -> DataFrame:
        return self._table.read()

    @property
    def _table(self) -> AppendTable:
        schema = (
            "request_id bigint, requested_at timestamp_ntz, is_valid boolean, "
            "churn_probability double, prediction string, risk_band string"
        )
        return AppendTable(self.spark, f"{self.folder}/answers", schema)
