"""Revenue aggregations by time period, customer, country and product.

`orders` is the output of `order_totals`. All top-N queries break ties by their grouping key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    dayofweek,
    desc,
    element_at,
    hour,
    lit,
    month,
    row_number,
    substring,
    when,
    zeroifnull,
)

from tillroll.functions.dates import truncate_to_day, month_label, truncate_to_month
from tillroll.functions.money import line_revenue, rounded_money_mean, money_sum
from tillroll.operators.sales import drop_anonymous_sales
from tillroll.schemas import MONEY_TYPE
from tillroll.settings import HOME_COUNTRY
from tillroll.sources.tables import Tables

# Weekday names in `dayofweek` order (1 = Sunday).
WEEKDAYS = (
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
)


def _sum_revenue() -> Column:
    return money_sum("revenue").alias("revenue")


def _aggregate_by_month(orders: DataFrame, *measures: Column) -> DataFrame:
    monthly_totals = orders.groupBy(
        truncate_to_month("invoice_date").alias("month")
    ).agg(*measures)
    return monthly_totals.withColumn("month", month_label("month")).orderBy("month")


def _aggregate_by_weekday(invoices: DataFrame, *measures: Column) -> DataFrame:
    weekday_totals = invoices.groupBy(
        dayofweek(truncate_to_day("invoice_date")).alias("day_num")
    ).agg(*measures)
    day_name = element_at(lit(list(WEEKDAYS)), col("day_num"))
    return weekday_totals.select(day_name.alias("day_of_week"), "*").orderBy("day_num")


def monthly_revenue(orders: DataFrame) -> DataFrame:
    """Return revenue, order count and distinct customer count for each month with sales."""
    return _aggregate_by_month(
        orders,
        _sum_revenue(),
        count("*").alias("num_orders"),
        count_distinct("customer_id").alias("unique_customers"),
    )


def monthly_aov(orders: DataFrame) -> DataFrame:
    """Return the average order value per month, rounded half-up to cents."""
    return _aggregate_by_month(
        orders,
        rounded_money_mean(F.sum("revenue"), count("*")).alias("avg_order_value"),
    )


def revenue_by_weekday(orders: DataFrame) -> DataFrame:
    return _aggregate_by_weekday(orders, _sum_revenue(), count("*").alias("orders"))


def orders_by_weekday(invoices: DataFrame) -> DataFrame:
    """Count invoices per weekday, including those without lines."""
    return _aggregate_by_weekday(invoices, count("*").alias("orders"))


def revenue_by_hour(orders: DataFrame) -> DataFrame:
    return (
        orders.groupBy(hour("invoice_date").alias("hour"))
        .agg(_sum_revenue())
        .orderBy("hour")
    )


def yoy_revenue(orders: DataFrame, years: Sequence[int]) -> DataFrame:
    """Pivot revenue into calendar month rows and `revenue_<year>` columns, filling nulls with 0."""
    monthly_totals = orders.groupBy(
        truncate_to_month("invoice_date").alias("month")
    ).agg(_sum_revenue())

    def sum_revenue_for_year(year: int) -> Column:
        total = F.sum(when(F.year("month") == year, col("revenue")))
        return zeroifnull(total).cast(MONEY_TYPE).alias(f"revenue_{year}")

    return (
        monthly_totals.groupBy(month("month").alias("month_num"))
        .agg(*map(sum_revenue_for_year, years))
        .orderBy("month_num")
    )


def _customer_revenue(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return revenue and order count per customer, aggregating before the join to avoid skew from hot customers."""
    totals = (
        drop_anonymous_sales(orders)
        .groupBy("customer_id")
        .agg(_sum_revenue(), count("*").alias("orders"))
    )
    return totals.join(customers, "customer_id")


def top_customers(orders: DataFrame, customers: DataFrame, n: int = 10) -> DataFrame:
    return (
        _customer_revenue(orders, customers)
        .selectExpr(
            "customer_id",
            "country",
            "revenue AS total_revenue",
            "orders AS total_orders",
        )
        .orderBy(desc("total_revenue"), "customer_id")
        .limit(n)
    )


def revenue_by_country(
    orders: DataFrame, customers: DataFrame, n: int = 15
) -> DataFrame:
    """Return the top `n` countries by revenue. Customers with a null country form one group."""
    return (
        _customer_revenue(orders, customers)
        .groupBy("country")
        .agg(
            _sum_revenue(),
            count("*").alias("customers"),
            F.sum("orders").alias("orders"),
        )
        .orderBy(desc("revenue"), asc_nulls_last("country"))
        .limit(n)
    )


def top_export_countries(
    orders: DataFrame,
    customers: DataFrame,
    home_country: str = HOME_COUNTRY,
    n: int = 10,
) -> DataFrame:
    """Return the top `n` countries by revenue, excluding the home country and nulls."""
    export_customers = customers.filter(col("country") != home_country)
    return revenue_by_country(orders, export_customers, n).select("country", "revenue")


def _product_sales(tables: Tables) -> DataFrame:
    """Return units sold and revenue per product, aggregating before the join to avoid skew from hot stock codes."""
    totals = tables.invoice_items.groupBy("stock_code").agg(
        F.sum("quantity").alias("total_qty_sold"),
        money_sum(line_revenue()).alias("total_revenue"),
    )
    return tables.products.join(totals, "stock_code")


def top_products(tables: Tables, n: int = 10) -> DataFrame:
    """Return the top `n` stock codes by units sold."""
    return _product_sales(tables).orderBy(desc("total_qty_sold"), "stock_code").limit(n)


def top_descriptions(tables: Tables, n: int = 10, width: int = 35) -> DataFrame:
    """Return the top `n` descriptions by units sold across stock codes, truncated to `width` for use as labels."""
    order = [desc("qty"), asc_nulls_last("description")]
    description_totals = (
        _product_sales(tables)
        .groupBy("description")
        .agg(F.sum("total_qty_sold").alias("qty"))
    )
    top_n = description_totals.orderBy(*order).limit(n)
    return top_n.withColumn("rank", row_number().over(Window.orderBy(*order))).select(
        "rank", substring("description", 1, width).alias("description"), "qty"
    )
