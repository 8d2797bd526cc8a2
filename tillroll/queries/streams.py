"""Streaming backfills: replay stored rows through a job in micro-batches and return its output table."""

from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.parsing import DEFAULT_TIMESTAMP_FORMAT
from tillroll.operators.normalize import flatten_transactions
from tillroll.operators.sales import invoices_with_country, order_totals
from tillroll.operators.sizing import task_count
from tillroll.queries import loading
from tillroll.queries.business import SALES_SQL
from tillroll.queries.churn import saved_model_folder
from tillroll.session import temporary_settings
from tillroll.settings import SNAPSHOT
from tillroll.sources.extracts import restore_archive, with_archived_names
from tillroll.sources.files import get_small_file_settings
from tillroll.sources.scratch import new_scratch_path
from tillroll.sources.tables import read_table, read_tables
from tillroll.streaming.customers import ChurnAlerts, CustomerRfm, RequestScorer
from tillroll.streaming.inputs import BACKFILL_BATCHES, replay
from tillroll.streaming.job import StreamingJob
from tillroll.streaming.loading import ExtractMerger, ExtractMonitor, TableLoader
from tillroll.streaming.sales import CountryRevenue, WeeklySales

Job = TypeVar("Job", bound=StreamingJob)


def _run_backfill(job_cls: type[Job], *tables: DataFrame, **static_inputs) -> Job:
    """Replay the tables as streams through a new job on scratch storage and return the finished job."""
    spark = tables[0].sparkSession
    job = job_cls(
        spark,
        new_scratch_path(spark, "stream"),
        state_partitions=max(map(task_count, tables)),
    )
    job.start(*map(replay, tables), **static_inputs).awaitTermination()
    return job


LOADED_TRANSACTIONS_SQL = f"""
SELECT line_id AS id, invoice_no, invoice_date, customer_id, country, stock_code, description, quantity,
    unit_price, (quantity::DECIMAL(20) * unit_price)::DECIMAL(21, 2) AS revenue
FROM (SELECT line_id, invoice_no, stock_code, quantity, unit_price FROM ({loading.STORABLE_LINES_SQL}))
JOIN ({loading.BUILD_INVOICES_SQL}) USING (invoice_no)
JOIN ({loading.BUILD_CUSTOMERS_SQL}) USING (customer_id)
JOIN ({loading.BUILD_PRODUCTS_SQL}) USING (stock_code)
"""


def stream_load_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw lines into four empty tables and return the denormalised transactions."""
    return flatten_transactions(
        _run_backfill(
            TableLoader, read_table(spark, data_dir, "raw_transactions")
        ).tables()
    )


def stream_extract_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archived extracts from a landing directory and log each cleaning rule's drop count per file."""
    landing_dir, file_names_df, files_per_batch = _stage_archived_extracts(
        spark, data_dir
    )
    job = ExtractMonitor(spark, new_scratch_path(spark, "stream"))
    with temporary_settings(spark, get_small_file_settings(spark)):
        job.start(landing_dir, files_per_batch=files_per_batch).awaitTermination()
    return with_archived_names(job.read(), file_names_df)


def stream_merge_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally merge the archived extracts into the stored tables and return totals per new invoice."""
    landing_dir, file_names_df, files_per_batch = _stage_archived_extracts(
        spark, data_dir
    )
    job = ExtractMerger(spark, new_scratch_path(spark, "stream"))
    with temporary_settings(spark, get_small_file_settings(spark)):
        job.start(
            landing_dir,
            read_tables(spark, data_dir),
            date_pattern=(DEFAULT_TIMESTAMP_FORMAT, "d/M/yyyy H:mm"),
            files_per_batch=files_per_batch,
            renamed=partial(with_archived_names, names=file_names_df),
        ).awaitTermination()
    inserted = job.added().replacing(customers=job.tables().customers)
    orders_df = order_totals(
        inserted.replacing(invoices=invoices_with_country(inserted))
    )
    return orders_df.selectExpr(
        "invoice_no",
        "invoice_date",
        "customer_id",
        "country",
        "lines AS line_items",
        "revenue",
    )


def _stage_archived_extracts(
    spark: SparkSession, data_dir: str
) -> tuple[str, DataFrame, int]:
    """Restore the archived extracts and return the landing directory, original file names and files per batch.

    Every merge micro-batch scans the stored keys, so the number of batches must not grow with the archive.
    """
    landing_dir = new_scratch_path(spark, "deliveries")
    file_names_df = restore_archive(
        read_table(spark, data_dir, "extract_files"), landing_dir
    )
    return landing_dir, file_names_df, file_names_df.count() // BACKFILL_BATCHES + 1


WEEKLY_SALES_SQL = f"""
SELECT date_trunc('week', invoice_date)::DATE AS week_start,
    sum(quantity::DECIMAL(20) * unit_price)::DECIMAL(31, 2) AS revenue, count(DISTINCT invoice_no) AS orders,
    count(DISTINCT customer_id) AS customers, sum(quantity)::BIGINT AS units_sold
FROM ({loading.STORABLE_LINES_SQL}) GROUP BY ALL
"""


def stream_weekly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate weekly revenue, orders, customers and units from a stream of raw lines."""
    return _run_backfill(
        WeeklySales, read_table(spark, data_dir, "raw_transactions")
    ).read()


COUNTRY_REVENUE_SQL = f"""
SELECT month, country, count(*) AS line_items, sum(quantity)::BIGINT AS units_sold,
    sum(amount)::DECIMAL(31, 2) AS revenue
FROM ({SALES_SQL}) LEFT JOIN customers USING (customer_id) GROUP BY ALL
"""


def stream_country_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate revenue by month and country from a stream of invoice items."""
    tables = read_tables(spark, data_dir)
    return _run_backfill(CountryRevenue, tables.invoice_items, stored=tables).read()


CUSTOMER_RFM_SQL = f"""
SELECT customer_id, min(invoice_date) AS first_purchase_at, max(invoice_date) AS last_purchase_at,
    (DATE '2011-12-10' - last_purchase_at::DATE)::INT AS recency_days, count(DISTINCT invoice_no) AS frequency,
    sum(amount)::DECIMAL(31, 2) AS monetary, (recency_days >= 90)::INT AS churned
FROM ({SALES_SQL}) WHERE customer_id IS NOT NULL GROUP BY customer_id
"""


def stream_customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute each customer's RFM metrics and churn flag from streams of invoices and items."""
    tables = read_tables(spark, data_dir)
    return _run_backfill(CustomerRfm, tables.invoices, tables.invoice_items).read(
        SNAPSHOT
    )


CHURN_ALERTS_SQL = """
SELECT customer_id, day AS last_purchase_date, day + 90 AS alert_date,
    lead(day) OVER (PARTITION BY customer_id ORDER BY day) AS returned_date
FROM (SELECT DISTINCT customer_id, invoice_date::DATE AS day FROM invoices WHERE customer_id IS NOT NULL)
QUALIFY coalesce(returned_date, DATE '2011-12-10') - day >= 90
"""


def stream_churn_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream invoices and emit an alert whenever a customer goes 90 days without a purchase."""
    return _run_backfill(ChurnAlerts, read_table(spark, data_dir, "invoices")).read(
        SNAPSHOT
    )


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a stream of what-if requests with the saved churn model, deduplicating retries."""
    requests_df = read_table(spark, data_dir, "churn_requests")
    return _run_backfill(
        RequestScorer, requests_df, model_folder=saved_model_folder(spark, data_dir)
    ).read()
