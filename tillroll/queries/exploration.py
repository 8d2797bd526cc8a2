"""Queries for the exploratory chart datasets, individually and as a report pack."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import customer_reports, loyalty, revenue, rfm
from tillroll.operators.sales import order_totals
from tillroll.plans.outputs import Outputs
from tillroll.plans.reports import publish_exploration_reports
from tillroll.queries import business
from tillroll.queries.business import ORDERS_PER_CUSTOMER_SQL, RFM_BASE_SQL, SALES_SQL
from tillroll.settings import SNAPSHOT, YEARS
from tillroll.sources.tables import read_tables

TOP_EXPORT_COUNTRIES_SQL = f"""
SELECT country, sum(amount)::DECIMAL(31, 2) AS revenue
FROM ({SALES_SQL}) JOIN customers USING (customer_id) WHERE country <> 'United Kingdom'
GROUP BY ALL ORDER BY revenue DESC, country LIMIT 10
"""


def top_export_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 countries by revenue, excluding the home country."""
    tables = read_tables(spark, data_dir)
    return revenue.top_export_countries(order_totals(tables), tables.customers)


TOP_DESCRIPTIONS_SQL = """
SELECT row_number() OVER (ORDER BY qty DESC, name NULLS LAST)::INT AS rank, name[:35] AS description, qty
FROM (SELECT description AS name, sum(quantity)::BIGINT AS qty
    FROM invoice_items JOIN products USING (stock_code) GROUP BY ALL)
QUALIFY rank <= 10
"""


def top_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 product descriptions by units sold, aggregated across stock codes."""
    return revenue.top_descriptions(read_tables(spark, data_dir))


ORDERS_BY_WEEKDAY_SQL = """
SELECT dayname(invoice_date) AS day_of_week, dayofweek(invoice_date)::INT + 1 AS day_num, count(*) AS orders
FROM invoices GROUP BY ALL
"""


def orders_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invoices by day of week, starting on Sunday."""
    return revenue.orders_by_weekday(read_tables(spark, data_dir).invoices)


# Build 50 equal-width bins per metric. Expects a `measured` table with values in integer hundredths.
HISTOGRAM_SQL = """
SELECT metric, bin::INT AS bin, (lo + bin * (hi - lo) / 50) / 100 AS lower_edge,
    (lo + (bin + 1) * (hi - lo) / 50) / 100 AS upper_edge,
    count(*) FILTER (least(49, 50 * (hundredths - lo) // (hi - lo)) = bin) AS customers
FROM measured JOIN (
    SELECT metric, smallest - margin AS lo, largest + margin AS hi, unnest(range(50)) AS bin
    FROM (SELECT metric, min(hundredths) AS smallest, max(hundredths) AS largest,
        if(smallest = largest, 50, 0) AS margin FROM measured GROUP BY metric)
) USING (metric)
GROUP BY metric, bin, lo, hi
"""

ORDER_COUNT_HISTOGRAM_SQL = f"""
WITH measured AS (SELECT 'orders' AS metric, total_orders * 100 AS hundredths FROM ({ORDERS_PER_CUSTOMER_SQL}))
SELECT * EXCLUDE metric FROM ({HISTOGRAM_SQL})
"""


def order_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of orders per customer with 50 equal-width bins."""
    return loyalty.order_count_histogram(read_tables(spark, data_dir).invoices)


ONE_TIME_BUYER_SHARE_SQL = f"""
SELECT count(*) AS customers, count(*) FILTER (total_orders = 1) AS one_time_buyers,
    100 * avg((total_orders = 1)::INT) AS one_time_pct
FROM ({ORDERS_PER_CUSTOMER_SQL})
"""


def one_time_buyer_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of customers with exactly one order."""
    return loyalty.one_time_buyer_share(read_tables(spark, data_dir).invoices)


RFM_HISTOGRAMS_SQL = f"""
WITH measured AS (
    SELECT unnest(['recency', 'frequency', 'monetary']) AS metric,
        (unnest([recency_days, frequency, least(monetary, 5000)]) * 100)::HUGEINT AS hundredths
    FROM ({RFM_BASE_SQL}))
{HISTOGRAM_SQL}
"""


def rfm_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 50-bin histograms of customer recency, frequency and monetary value."""
    return customer_reports.rfm_histograms(
        rfm.customer_rfm(order_totals(read_tables(spark, data_dir)), SNAPSHOT)
    )


YOY_REVENUE_SQL = f"""
SELECT month(invoice_date)::INT AS month_num,
    sum(if(year(invoice_date) = 2009, amount, 0))::DECIMAL(31, 2) AS revenue_2009,
    sum(if(year(invoice_date) = 2010, amount, 0))::DECIMAL(31, 2) AS revenue_2010,
    sum(if(year(invoice_date) = 2011, amount, 0))::DECIMAL(31, 2) AS revenue_2011
FROM ({SALES_SQL}) GROUP BY ALL
"""


def yoy_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by calendar month, pivoted to one column per year."""
    return revenue.yoy_revenue(order_totals(read_tables(spark, data_dir)), YEARS)


REVENUE_BY_HOUR_SQL = f"""
SELECT hour(invoice_date)::INT AS hour, sum(amount)::DECIMAL(31, 2) AS revenue FROM ({SALES_SQL}) GROUP BY ALL
"""


def revenue_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by hour of day."""
    return revenue.revenue_by_hour(order_totals(read_tables(spark, data_dir)))


EXPLORATION_REPORT_PACK_SQL = business.build_manifest_sql(
    {
        "monthly_revenue": (business.MONTHLY_REVENUE_SQL, "revenue"),
        "top_export_countries": (TOP_EXPORT_COUNTRIES_SQL, "revenue"),
        "top_descriptions": (TOP_DESCRIPTIONS_SQL, "qty"),
        "orders_by_weekday": (ORDERS_BY_WEEKDAY_SQL, "orders"),
        "order_count_histogram": (ORDER_COUNT_HISTOGRAM_SQL, "customers"),
        "monthly_aov": (business.MONTHLY_AOV_SQL, "avg_order_value"),
        "new_vs_returning": (business.NEW_VS_RETURNING_SQL, "new_customers"),
        "revenue_by_hour": (REVENUE_BY_HOUR_SQL, "revenue"),
        "rfm_histograms": (RFM_HISTOGRAMS_SQL, "customers"),
        "yoy_revenue": (YOY_REVENUE_SQL, "revenue_2011"),
    }
)


def exploration_report_pack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ten chart datasets, and return a row count and control total for each."""
    return publish_exploration_reports(
        read_tables(spark, data_dir),
        Outputs.scratch(spark, "exploration"),
        SNAPSHOT,
        YEARS,
    )
