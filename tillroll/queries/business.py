"""Queries for the ten business reports, individually and as a report pack."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import loyalty, revenue, rfm
from tillroll.operators.sales import order_totals
from tillroll.plans.outputs import Outputs
from tillroll.plans.reports import publish_business_reports
from tillroll.settings import SNAPSHOT
from tillroll.sources.tables import read_tables

SALES_SQL = """
SELECT *, quantity::DECIMAL(20) * unit_price AS amount, strftime(invoice_date, '%Y-%m') AS month,
    date_trunc('week', invoice_date)::DATE AS week_start
FROM invoice_items JOIN invoices USING (invoice_no)
"""

MONTHLY_REVENUE_SQL = f"""
SELECT month, sum(amount)::DECIMAL(31, 2) AS revenue, count(DISTINCT invoice_no) AS num_orders,
    count(DISTINCT customer_id) AS unique_customers
FROM ({SALES_SQL}) GROUP BY ALL
"""


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, order count and distinct customer count by month."""
    return revenue.monthly_revenue(order_totals(read_tables(spark, data_dir)))


TOP_CUSTOMERS_SQL = f"""
SELECT customer_id, country, sum(amount)::DECIMAL(31, 2) AS total_revenue,
    count(DISTINCT invoice_no) AS total_orders
FROM ({SALES_SQL}) JOIN customers USING (customer_id)
GROUP BY ALL ORDER BY total_revenue DESC, customer_id LIMIT 10
"""


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 customers by revenue."""
    tables = read_tables(spark, data_dir)
    return revenue.top_customers(order_totals(tables), tables.customers)


REVENUE_BY_COUNTRY_SQL = f"""
SELECT country, sum(amount)::DECIMAL(31, 2) AS revenue, count(DISTINCT customer_id) AS customers,
    count(DISTINCT invoice_no) AS orders
FROM ({SALES_SQL}) JOIN customers USING (customer_id)
GROUP BY ALL ORDER BY revenue DESC, country NULLS LAST LIMIT 15
"""


def revenue_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 countries by revenue, with customer and order counts."""
    tables = read_tables(spark, data_dir)
    return revenue.revenue_by_country(order_totals(tables), tables.customers)


TOP_PRODUCTS_SQL = """
SELECT stock_code, description, sum(quantity)::BIGINT AS total_qty_sold,
    sum(quantity::DECIMAL(20) * unit_price)::DECIMAL(31, 2) AS total_revenue
FROM invoice_items JOIN products USING (stock_code)
GROUP BY ALL ORDER BY total_qty_sold DESC, stock_code LIMIT 10
"""


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 products by units sold."""
    return revenue.top_products(read_tables(spark, data_dir))


MONTHLY_AOV_SQL = f"""
SELECT month, (sign(revenue) * (((abs(revenue) * 200)::HUGEINT + num_orders) // (2 * num_orders))::DECIMAL(30)
    * 0.01)::DECIMAL(31, 2) AS avg_order_value
FROM ({MONTHLY_REVENUE_SQL})
"""


def monthly_aov(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average order value by month."""
    return revenue.monthly_aov(order_totals(read_tables(spark, data_dir)))


ORDERS_PER_CUSTOMER_SQL = """
SELECT count(*) AS total_orders FROM invoices WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

ORDER_FREQUENCY_DISTRIBUTION_SQL = f"""
SELECT total_orders, count(*) AS num_customers FROM ({ORDERS_PER_CUSTOMER_SQL}) GROUP BY ALL
"""


def order_frequency_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by number of orders placed."""
    return loyalty.order_frequency_distribution(read_tables(spark, data_dir).invoices)


REVENUE_BY_WEEKDAY_SQL = f"""
SELECT dayname(invoice_date) AS day_of_week, dayofweek(invoice_date)::INT + 1 AS day_num,
    sum(amount)::DECIMAL(31, 2) AS revenue, count(DISTINCT invoice_no) AS orders
FROM ({SALES_SQL}) GROUP BY ALL
"""


def revenue_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and order count by day of week, starting on Sunday."""
    return revenue.revenue_by_weekday(order_totals(read_tables(spark, data_dir)))


INVOICE_AGES_SQL = """
SELECT *, min(invoice_date) OVER (PARTITION BY customer_id) AS first_at,
    date_diff('month', first_at, invoice_date) AS age
FROM invoices WHERE customer_id IS NOT NULL
"""

NEW_VS_RETURNING_SQL = f"""
SELECT strftime(invoice_date, '%Y-%m') AS month,
    count(DISTINCT customer_id) FILTER (age = 0) AS new_customers,
    count(DISTINCT customer_id) FILTER (age > 0) AS returning_customers
FROM ({INVOICE_AGES_SQL}) GROUP BY ALL
"""


def new_vs_returning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new and returning customers by month."""
    return loyalty.new_vs_returning(read_tables(spark, data_dir).invoices)


RFM_BASE_SQL = f"""
SELECT customer_id, (DATE '2011-12-10' - max(invoice_date)::DATE)::INT AS recency_days,
    count(DISTINCT invoice_no) AS frequency, sum(amount)::DECIMAL(31, 2) AS monetary
FROM ({SALES_SQL}) WHERE customer_id IS NOT NULL GROUP BY ALL
"""


def rfm_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recency, frequency and monetary value per purchasing customer at the snapshot date."""
    return rfm.rfm_base(order_totals(read_tables(spark, data_dir)), SNAPSHOT)


COHORT_RETENTION_SQL = f"""
SELECT strftime(first_at, '%Y-%m') AS cohort_month,
    count(DISTINCT customer_id) FILTER (age = 0) AS m0, count(DISTINCT customer_id) FILTER (age = 1) AS m1,
    count(DISTINCT customer_id) FILTER (age = 2) AS m2, count(DISTINCT customer_id) FILTER (age = 3) AS m3
FROM ({INVOICE_AGES_SQL}) GROUP BY ALL
"""


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers in each monthly cohort who order again one, two and three months later."""
    return loyalty.cohort_retention(read_tables(spark, data_dir).invoices)


def build_manifest_sql(datasets: Mapping[str, tuple[str, str]]) -> str:
    """Build a report pack's manifest query from each dataset's SQL statement and control column."""
    return " UNION ALL ".join(
        f"""SELECT {chart_no} AS chart_no, '{name}' AS dataset, count(*) AS row_count,
            coalesce(sum({control_column}), 0)::DECIMAL(31, 2) AS control_total FROM ({statement})"""
        for chart_no, (name, (statement, control_column)) in enumerate(
            datasets.items(), start=1
        )
    )


_REPORT_PACK = {
    "monthly_revenue": (MONTHLY_REVENUE_SQL, "revenue"),
    "top_customers": (TOP_CUSTOMERS_SQL, "total_revenue"),
    "revenue_by_country": (REVENUE_BY_COUNTRY_SQL, "revenue"),
    "top_products": (TOP_PRODUCTS_SQL, "total_qty_sold"),
    "monthly_aov": (MONTHLY_AOV_SQL, "avg_order_value"),
    "order_frequency_distribution": (ORDER_FREQUENCY_DISTRIBUTION_SQL, "num_customers"),
    "revenue_by_weekday": (REVENUE_BY_WEEKDAY_SQL, "orders"),
    "new_vs_returning": (NEW_VS_RETURNING_SQL, "returning_customers"),
    "rfm_base": (RFM_BASE_SQL, "recency_days"),
    "cohort_retention": (COHORT_RETENTION_SQL, "m1"),
}

BUSINESS_REPORT_PACK_SQL = f"""
SELECT dataset AS report, row_count, control_total FROM ({build_manifest_sql(_REPORT_PACK)})
"""


def business_report_pack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ten reports, and return a row count and control total for each."""
    return publish_business_reports(
        read_tables(spark, data_dir), Outputs.scratch(spark, "business"), SNAPSHOT
    )
