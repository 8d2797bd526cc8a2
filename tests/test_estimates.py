"""Tests that approximate queries stay within their stated error bounds."""

import numpy as np
import pytest

from tests.support import assert_matches_sql, physical_plan, query_duckdb
from tillroll.queries import estimates
from tillroll.queries.business import SALES_SQL


@pytest.mark.parametrize("shop", ["medium_shop", "awkward_shop"])
def test_active_customer_counts_are_within_error_bound(spark, request, shop):
    data_dir = request.getfixturevalue(shop)
    exact_sql = """
        SELECT country, grain, period, count(*) AS orders, count(DISTINCT customer_id) AS customers
        FROM (SELECT *, unnest(['week', 'month', 'year', 'all']) AS grain,
                unnest([strftime(date_trunc('week', invoice_date), '%Y-%m-%d'), strftime(invoice_date, '%Y-%m'),
                    strftime(invoice_date, '%Y'), 'all']) AS period
            FROM invoices JOIN customers USING (customer_id) WHERE country IS NOT NULL)
        GROUP BY ALL
    """
    joined = (
        estimates.approx_active_customers(spark, data_dir)
        .toPandas()
        .merge(query_duckdb(data_dir, exact_sql), how="outer")
    )
    assert (
        (joined.approx_customers - joined.customers).abs()
        <= np.maximum(0.03 * joined.customers, 2)
    ).all()


@pytest.mark.parametrize("shop", ["medium_shop", "awkward_shop"])
def test_quintile_edges_are_within_error_bound(spark, request, shop):
    scored = estimates.approx_rfm_scores(
        spark, request.getfixturevalue(shop)
    ).toPandas()
    tolerance = 0.001 + 1 / len(scored)
    buckets_by_measure = {
        "recency_days": 5 - scored.r_score,
        "frequency": scored.f_score - 1,
        "monetary": scored.m_score - 1,
    }
    for measure, buckets in buckets_by_measure.items():
        values = scored[measure]
        for quintile in range(1, 5):
            edge = values[buckets < quintile].max()
            assert (values > edge).equals(buckets >= quintile)
            assert (
                (values < edge).mean() - tolerance
                <= quintile / 5
                <= (values <= edge).mean() + tolerance
            )


@pytest.mark.parametrize("shop", ["medium_shop", "awkward_shop"])
def test_top_products_are_exact_and_avoid_arrow_udfs(spark, request, configure, shop):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    data_dir = request.getfixturevalue(shop)
    exact_sql = f"""
        SELECT month, row_number() OVER (PARTITION BY month ORDER BY units DESC, stock_code) AS rank, stock_code,
            units AS approx_units, sum(units) OVER (PARTITION BY month) AS month_units
        FROM (SELECT month, stock_code, sum(quantity) AS units FROM ({SALES_SQL}) WHERE quantity > 0 GROUP BY ALL)
        QUALIFY rank <= 10
    """
    top_products_df = estimates.approx_top_products(spark, data_dir)
    assert_matches_sql(top_products_df, data_dir, exact_sql)
    assert "Arrow" not in physical_plan(
        top_products_df
    ) and "WindowGroupLimit" in physical_plan(top_products_df)


@pytest.mark.parametrize(
    "query",
    [
        estimates.approx_active_customers,
        estimates.approx_rfm_scores,
        estimates.approx_top_products,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_shop, query):
    assert query(spark, empty_shop).collect() == []
