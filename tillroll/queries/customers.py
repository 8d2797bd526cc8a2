"""Queries for customer features, their summaries and changes over time."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import customer_reports, loyalty, normalize, rfm
from tillroll.operators.sales import order_totals
from tillroll.plans.features import export_customer_features
from tillroll.plans.outputs import Outputs
from tillroll.plans.rfm_refresh import RfmTable
from tillroll.queries import loading
from tillroll.queries.business import RFM_BASE_SQL, SALES_SQL
from tillroll.schemas import LINE_ORDER
from tillroll.settings import CHURN_DAYS, SNAPSHOT
from tillroll.sources.scratch import materialize, new_scratch_path
from tillroll.sources.tables import read_tables


def load_stored_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load RFM metrics and churn labels for the stored customers. Shared across queries."""
    return rfm.customer_rfm(order_totals(read_tables(spark, data_dir)), SNAPSHOT)


def load_extract_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load invoices and their revenue from the raw extract. Shared across queries."""
    return normalize.build_orders(
        loading.read_storable_lines(spark, data_dir), LINE_ORDER
    )


def _build_features_sql(sales_sql: str, snapshot_date: str) -> str:
    return f"""
    WITH measures AS (
        SELECT customer_id, (DATE '{snapshot_date}' - max(invoice_date)::DATE)::INT AS recency,
            count(DISTINCT invoice_no) AS frequency, (sum(amount) * 100)::HUGEINT / 100 AS monetary,
            count(DISTINCT stock_code) AS unique_products,
            sign(sum(unit_price)) * (((abs(sum(unit_price)) * 200)::HUGEINT + count(*)) // (2 * count(*)))
                / 100 AS avg_unit_price,
            date_sub('day', min(invoice_date), max(invoice_date)) AS lifespan_days,
            round_even(monetary / frequency * 100, 0) / 100 AS avg_order_value,
            round_even(frequency / (lifespan_days + 1) * 10000, 0) / 10000 AS purchase_rate,
            round_even(monetary / unique_products * 100, 0) / 100 AS revenue_per_product
        FROM ({sales_sql}) WHERE customer_id IS NOT NULL GROUP BY customer_id),
    ranked AS (
        SELECT *, quantile_cont(recency, [0.2, 0.4, 0.6, 0.8]) OVER () AS edges,
            greatest(count(*) OVER () - 1, 1) AS others,
            row_number() OVER (ORDER BY frequency, customer_id) - 1 AS rarer,
            row_number() OVER (ORDER BY monetary, customer_id) - 1 AS poorer
        FROM measures)
    SELECT * EXCLUDE (edges, others, rarer, poorer),
        5 - len([edge FOR edge IN edges IF edge < recency - 1e-6])::INT AS r_score,
        greatest(1, ceil(5 * rarer / others))::INT AS f_score,
        greatest(1, ceil(5 * poorer / others))::INT AS m_score,
        r_score + f_score + m_score AS rfm_score,
        CASE WHEN rfm_score >= 13 THEN 'Champion' WHEN rfm_score >= 10 THEN 'Loyal'
            WHEN rfm_score >= 7 THEN 'At Risk' WHEN rfm_score >= 4 THEN 'Hibernating'
            ELSE 'Lost' END AS segment,
        (recency >= 90)::INT AS churned
    FROM ranked
    """


CUSTOMER_FEATURES_SQL = _build_features_sql(SALES_SQL, "2011-12-10")


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each customer's metrics, ratios, quintile scores, rule-based segment and churn label."""
    return export_customer_features(
        read_tables(spark, data_dir), Outputs.scratch(spark, "features"), SNAPSHOT
    )


CHURN_SUMMARY_SQL = f"""
SELECT unnest(['Churned', 'Active']) AS status, unnest([lost, total - lost]) AS customers,
    100 * unnest([lost, total - lost]) / nullif(total, 0) AS share_pct
FROM (SELECT count(*) AS total, count(*) FILTER (recency_days >= 90) AS lost FROM ({RFM_BASE_SQL}))
"""


def churn_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count churned and active customers."""
    return customer_reports.churn_summary(load_stored_rfm(spark, data_dir))


SEGMENT_DISTRIBUTION_SQL = f"""
SELECT segment, count(*) AS customers, 100 * count(*) / sum(count(*)) OVER () AS share_pct
FROM ({CUSTOMER_FEATURES_SQL}) GROUP BY segment
"""


def segment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer count and share of each rule-based segment."""
    return customer_reports.segment_distribution(
        rfm.with_rfm_scores(load_stored_rfm(spark, data_dir))
    )


OVERVIEW_KPIS_SQL = f"""
SELECT (SELECT sum(monetary) FROM ({RFM_BASE_SQL}))::DECIMAL(31, 2) AS total_revenue, count(*) AS total_customers,
    100 * avg(churned) AS churn_rate_pct, avg(avg_order_value) AS avg_order_value
FROM ({CUSTOMER_FEATURES_SQL})
"""


def overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total revenue, customer count, churn rate and the mean of per-customer average order values."""
    return customer_reports.overview_kpis(load_stored_rfm(spark, data_dir))


REFRESH_CUSTOMER_RFM_SQL = f"""
SELECT customer_id, (DATE '2011-12-10' - max(invoice_date)::DATE)::INT AS recency_days,
    count(DISTINCT invoice_no) AS frequency,
    sum(quantity::DECIMAL(20) * unit_price)::DECIMAL(31, 2) AS monetary,
    CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated'
        ELSE 'unchanged' END AS change
FROM (
    SELECT *, false AS is_new FROM ({SALES_SQL})
    UNION ALL BY NAME
    SELECT *, true AS is_new
    FROM ({loading.BUILD_INVOICES_SQL}) JOIN ({loading.BUILD_INVOICE_ITEMS_SQL}) USING (invoice_no)
        ANTI JOIN invoices USING (invoice_no))
WHERE customer_id IS NOT NULL GROUP BY ALL
"""


def refresh_customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the RFM table from stored orders, then upsert only customers with new orders in the extract."""
    stored_tables = read_tables(spark, data_dir)
    rfm_table = RfmTable(spark, new_scratch_path(spark, "rfm"))
    rfm_table.create(order_totals(stored_tables))
    rfm_table.refresh(load_extract_orders(spark, data_dir), stored_tables.invoices)
    return rfm_table.read(SNAPSHOT)


MONTHLY_CHURN_BACKFILL_SQL = f"""
WITH purchases AS (
    SELECT DISTINCT customer_id, invoice_date::DATE AS day FROM ({SALES_SQL}) WHERE customer_id IS NOT NULL),
snapshots AS (
    SELECT unnest(generate_series(date_trunc('month', min(day)) + INTERVAL 1 MONTH,
        DATE '2011-12-01', INTERVAL 1 MONTH))::DATE AS snapshot_date
    FROM purchases),
states AS (
    SELECT snapshot_date, customer_id, snapshot_date - max(day) >= 90 AS is_churned
    FROM snapshots JOIN purchases ON day < snapshot_date GROUP BY snapshot_date, customer_id)
SELECT snapshot_date, count(*) AS customers, count(*) FILTER (is_churned) AS churned,
    100 * avg(is_churned::INT) AS churn_pct,
    count(*) FILTER (is_churned AND NOT was_churned) AS newly_churned,
    count(*) FILTER (was_churned AND NOT is_churned) AS won_back
FROM (SELECT *, lag(is_churned, 1, false) OVER (PARTITION BY customer_id ORDER BY snapshot_date)
    AS was_churned FROM states)
GROUP BY ALL
"""


def monthly_churn_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the churn rate at the start of each month, with newly churned and reactivated counts."""
    return loyalty.monthly_churn(order_totals(read_tables(spark, data_dir)), SNAPSHOT)


EARLIER_FEATURES_SQL = _build_features_sql(
    f"{SALES_SQL} WHERE invoice_date < '2011-09-11'", "2011-09-11"
)

SEGMENT_MIGRATION_SQL = f"""
SELECT coalesce(earlier.segment, 'New') AS from_segment, later.segment AS to_segment,
    count(*) AS customers, coalesce(sum(spent), 0)::DECIMAL(31, 2) AS revenue_since
FROM ({CUSTOMER_FEATURES_SQL}) later
LEFT JOIN ({EARLIER_FEATURES_SQL}) earlier USING (customer_id)
LEFT JOIN (SELECT customer_id, sum(amount) AS spent FROM ({SALES_SQL})
    WHERE invoice_date >= '2011-09-11' GROUP BY ALL) USING (customer_id)
GROUP BY ALL
"""


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer count and revenue per rule-based segment transition over the last 90 days."""
    orders = materialize(
        order_totals(read_tables(spark, data_dir)).select(
            "invoice_date", "customer_id", "revenue"
        )
    )
    return customer_reports.segment_migration(
        orders, SNAPSHOT - timedelta(days=CHURN_DAYS), SNAPSHOT
    )
