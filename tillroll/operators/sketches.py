"""Approximate aggregations using mergeable summaries, for when exact distinct counts and rankings are too expensive."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_format,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    row_number,
)

from tillroll.functions.dates import month_label, truncate_to_month, truncate_to_week
from tillroll.operators.sales import invoices_with_country, sales_lines
from tillroll.sources.tables import Tables


def approx_active_customers(tables: Tables, lg_config_k: int = 14) -> DataFrame:
    """Count invoices and approximate distinct customers per country by week, month, year and overall.

    HyperLogLog sketches are built once per (country, week, month) and then merged for each period.
    The standard error is about 1.04 / sqrt(2 ** lg_config_k).
    """
    sketches_df = (
        invoices_with_country(tables)
        .filter(col("country").isNotNull())
        .groupBy(
            "country",
            truncate_to_week("invoice_date").alias("week"),
            truncate_to_month("invoice_date").alias("month"),
        )
        .agg(
            count("*").alias("orders"),
            hll_sketch_agg("customer_id", lg_config_k).alias("buyers"),
        )
    )
    period_labels = {
        "week": col("week").cast("string"),
        "month": month_label("month"),
        "year": date_format("month", "yyyy"),
        "all": lit("all"),
    }
    distinct_estimate = hll_sketch_estimate(hll_union_agg("buyers"))
    return (
        sketches_df.withColumns(period_labels)
        .unpivot(
            ["country", "orders", "buyers"], list(period_labels), "grain", "period"
        )
        .groupBy("country", "grain", "period")
        .agg(
            F.sum("orders").alias("orders"),
            least(distinct_estimate, F.sum("orders")).alias("approx_customers"),
        )
    )


def approx_top_products(tables: Tables, n: int = 10) -> DataFrame:
    """Return the top `n` stock codes per month, with their units sold and the monthly total.

    Each task pre-aggregates by month and stock code, and later keeps only its local top `n` per
    month, so the ranking shuffle does not grow with the catalogue. This is cheaper than sketching
    individual lines, and the result is exact.
    """
    product_units_df = (
        sales_lines(tables)
        .filter("quantity > 0")
        .groupBy(truncate_to_month("invoice_date").alias("month"), "stock_code")
        .agg(F.sum("quantity").alias("approx_units"))
    )
    monthly_totals_df = product_units_df.groupBy("month").agg(
        F.sum("approx_units").alias("month_units")
    )
    rank_window = Window.partitionBy("month").orderBy(
        desc("approx_units"), "stock_code"
    )
    top_products_df = product_units_df.withColumn(
        "rank", row_number().over(rank_window)
    ).filter(col("rank") <= n)
    return top_products_df.join(monthly_totals_df, "month").select(
        month_label("month").alias("month"),
        "rank",
        "stock_code",
        "approx_units",
        "month_units",
    )
