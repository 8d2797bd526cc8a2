"""Tests for the query plan properties that affect scalability."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import assert_matches_sql, assert_same_rows, physical_plan
from tillroll.models.training import MAX_TASK_ROWS, get_training_partition_count
from tillroll.operators import sizing
from tillroll.operators.joins import lookup_join
from tillroll.operators.loyalty import monthly_churn
from tillroll.operators.normalize import flatten_transactions
from tillroll.operators.rfm import customer_behaviour
from tillroll.operators.sales import order_totals
from tillroll.plans.sql_script import export_script
from tillroll.queries import business, customers, evaluation, forecasts, loading
from tillroll.settings import SNAPSHOT
from tillroll.sources.tables import Tables, read_tables


def test_cleaning_does_not_shuffle(spark, small_shop):
    assert "Exchange" not in physical_plan(
        loading.clean_transactions(spark, small_shop)
    )


@pytest.mark.parametrize(
    "query",
    [
        business.top_customers,
        business.rfm_base,
        forecasts.product_weekly_features,
        evaluation.roc_points,
        loading.build_invoice_items,
    ],
)
def test_queries_avoid_forced_broadcast_and_single_partition(
    spark, configure, small_shop, query
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert not re.search(
        "Broadcast|SinglePartition", physical_plan(query(spark, small_shop))
    )


def test_customer_behaviour_scans_and_joins_line_items_once(
    spark, configure, small_shop
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = physical_plan(customer_behaviour(read_tables(spark, small_shop), SNAPSHOT))
    assert (plan.count("FileScan"), plan.count("Join"), plan.count("Exchange")) == (
        2,
        1,
        4,
    )


def test_rows_per_training_task_are_bounded():
    assert all(
        10**power / get_training_partition_count(10**power) <= MAX_TASK_ROWS
        for power in range(12)
    )


def test_sql_script_partition_count_scales_with_table_size(
    spark, awkward_shop, tmp_path, monkeypatch
):
    tables = read_tables(spark, awkward_shop)
    original_conf = spark.conf.getAll
    script = "SELECT invoice_no, count(*) AS lines, spark_partition_id() AS task FROM invoice_items GROUP BY invoice_no"
    (baseline_df,) = export_script(tables, script, str(tmp_path)).values()
    monkeypatch.setattr(
        sizing,
        "_STORED_BYTES_PER_PARTITION",
        sizing.estimate_size_bytes(tables.invoice_items) // 12,
    )
    (scaled_df,) = export_script(tables, script, str(tmp_path)).values()
    assert (
        baseline_df.select("task").distinct().count() == 3
        and scaled_df.select("task").distinct().count() >= 12
    )
    assert_same_rows(scaled_df.drop("task"), baseline_df.drop("task"))
    assert spark.conf.getAll == original_conf


def test_partition_config_keeps_smaller_split_size_and_ignores_unknown_sizes(
    spark, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "1k"})
    conf = sizing.build_partition_size_config(spark.createDataFrame([(1,)], "id int"))
    assert (
        conf["spark.sql.files.maxPartitionBytes"],
        conf["spark.sql.shuffle.partitions"],
    ) == ("1024", "3")


def test_skewed_product_key_is_spread_across_partitions(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "40",
        }
    )
    tables = Tables.of(
        customers=spark.range(900).selectExpr(
            "id AS customer_id", "'Malta' AS country"
        ),
        products=spark.range(900).selectExpr(
            "string(id) AS stock_code", "'MUG' AS description"
        ),
        invoices=spark.range(9_000).selectExpr(
            "string(id) AS invoice_no",
            "TIMESTAMP_NTZ '2011-01-01' AS invoice_date",
            "id % 900 AS customer_id",
        ),
        invoice_items=spark.range(90_000, numPartitions=12).selectExpr(
            "id",
            "string(if(id % 3 = 1, 0, id div 10)) AS invoice_no",
            "string(if(id % 3 = 0, 0, id % 900)) AS stock_code",
            "1 AS quantity",
            "2.50 AS unit_price",
        ),
    )
    rows_per_partition = [
        row["count"]
        for row in flatten_transactions(tables)
        .groupBy(spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(rows_per_partition) == 90_000 and max(rows_per_partition) < 9_000


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, configure, how):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    skewed_df = spark.range(2_000).selectExpr(
        "id", "decode(id % 4, 0, 7, 1, NULL, 2, 1000, id % 300) AS key"
    )
    lookup_df = spark.range(200).selectExpr("nullif(id, 0) AS key", "id * 2 AS value")
    salted_df = lookup_join(skewed_df, lookup_df, "key", ["id"], how)
    assert "_piece" in physical_plan(salted_df)
    assert_same_rows(salted_df, skewed_df.join(lookup_df, "key", how))


@pytest.mark.parametrize("churn_days", [1, 20, 45])
def test_incremental_churn_history_matches_recomputed_snapshots(
    spark, awkward_shop, churn_days
):
    history_df = monthly_churn(
        order_totals(read_tables(spark, awkward_shop)), SNAPSHOT, churn_days
    )
    backfill_sql = customers.MONTHLY_CHURN_BACKFILL_SQL.replace(
        ">= 90", f">= {churn_days}"
    )
    newly_churned_expr = "if(snapshot_date = min(snapshot_date) OVER (), 0, newly_churned) AS newly_churned"
    assert_matches_sql(
        history_df,
        awkward_shop,
        f"SELECT * REPLACE ({newly_churned_expr}) FROM ({backfill_sql})",
    )
