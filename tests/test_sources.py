"""Tests for publishing, scratch storage, JDBC and ad hoc SQL."""

from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pandas as pd
import pytest
from py4j.protocol import Py4JJavaError

from tests.support import assert_matches_sql, assert_same_rows
from tillroll.operators.analyst_sql import run_sql, split_statements
from tillroll.operators.sales import day_after_last_invoice
from tillroll.operators.shaping import create_local_dataframe
from tillroll.plans.features import export_weekly_features
from tillroll.plans.reports import publish_business_reports
from tillroll.plans.sql_script import SqlStatementError, export_script
from tillroll.queries import business
from tillroll.session import run_concurrently
from tillroll.settings import SNAPSHOT
from tillroll.sources import publishing, scratch
from tillroll.sources.jdbc import Database, session_database
from tillroll.sources.tables import read_tables


def test_failed_rerun_preserves_previous_output(spark, tmp_path):
    folder = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        publishing.read_published(spark, folder)
    publishing.publish(spark.range(3), folder)
    with pytest.raises(OSError), publishing.new_version(spark, folder) as path:
        spark.range(50).write.parquet(path)
        raise OSError("power cut")
    assert publishing.read_published(spark, folder).count() == 3
    publishing.publish(spark.range(5), folder)
    assert publishing.read_published(spark, folder).count() == 5


def test_read_published_csv_rejects_header_mismatch(spark, tmp_path):
    publishing.publish_csv(spark.range(3), str(tmp_path))
    with pytest.raises(Py4JJavaError, match="CSV header does not conform"):
        publishing.read_published_csv(
            spark, str(tmp_path), "customer_id bigint"
        ).collect()


def test_rerun_replaces_reports_and_preserves_sort_order(
    spark, small_shop, awkward_shop, outputs
):
    for data_dir in (small_shop, awkward_shop):
        publish_business_reports(read_tables(spark, data_dir), outputs, SNAPSHOT)
    assert_matches_sql(
        outputs.read_report("business", "rfm_base"), awkward_shop, business.RFM_BASE_SQL
    )

    def read_report(name: str) -> pd.DataFrame:
        return pd.read_parquet(
            publishing.get_current_version(
                spark, outputs.report_folder("business", name)
            )
        )

    assert read_report("rfm_base").monetary.is_monotonic_decreasing
    assert read_report("top_products").total_qty_sold.is_monotonic_decreasing
    assert read_report("monthly_revenue").month.is_monotonic_increasing


def test_weekly_export_is_csv_in_week_order(spark, small_shop, outputs):
    weekly_df = export_weekly_features(read_tables(spark, small_shop), outputs)
    part_files = sorted(
        Path(
            publishing.get_current_version(
                spark, outputs.export_folder("weekly_features")
            )
        ).glob("*.csv")
    )
    exported = pd.concat(map(pd.read_csv, part_files))
    assert (
        exported.columns.tolist() == weekly_df.columns
        and exported.week_start.is_monotonic_increasing
    )
    assert outputs.read_report("features", "weekly_coverage").first().weeks == len(
        exported
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(
            SimpleNamespace(sparkContext=context, conf={}), "anything"
        )


def test_jdbc_round_trip_preserves_values_after_resuming_partial_write(
    spark, awkward_shop, small_shop
):
    tables = read_tables(spark, awkward_shop)
    padded_df = create_local_dataframe(
        spark,
        [("SHIP ", "equal to SHIP in SQL")],
        "stock_code string, description string",
    )
    tables = tables.replacing(products=tables.products.union(padded_df))
    with session_database(spark) as embedded:
        database = Database(spark, embedded.url, connections=3)
        database.write_tables(
            tables.replacing(invoice_items=tables.invoice_items.where("id < 500"))
        )
        database.write_tables(tables)
        with pytest.raises(ValueError, match="already holds rows"):
            database.write_tables(read_tables(spark, small_shop))
        for name, jdbc_df in database.read_tables().items():
            assert (
                jdbc_df.dtypes == tables[name].dtypes
                and jdbc_df.rdd.getNumPartitions() == 3
            )
            assert_same_rows(jdbc_df, tables[name])


def test_database_enforces_primary_and_foreign_keys(spark, awkward_shop, small_shop):
    with session_database(spark) as database:
        database.write_tables(read_tables(spark, small_shop), foreign_keys=True)
    tables = read_tables(spark, awkward_shop)
    with session_database(spark) as database, pytest.raises(
        Py4JJavaError, match="foreign key"
    ):
        database.write_tables(tables, foreign_keys=True)
    with session_database(spark) as database, pytest.raises(
        Py4JJavaError, match="duplicate key"
    ):
        database.write_tables(
            tables.replacing(
                customers=tables.customers.union(tables.customers).coalesce(1)
            )
        )


def test_connection_settings_come_from_the_session(spark, configure):
    with pytest.raises(ValueError, match="jdbc.url"):
        Database.from_settings(spark)
    # The URL and password are dummy values; no connection is opened.
    configure(
        {
            "spark.tillroll.jdbc.url": "jdbc:mysql://db.example/shop",
            "spark.tillroll.jdbc.password": "made-up",
        }
    )
    with session_database(spark) as database:
        assert (database.url, database.options) == (
            "jdbc:mysql://db.example/shop",
            {"password": "made-up"},
        )
        assert "made-up" not in repr(database)


def test_sql_parameters_are_bound_as_literals(spark, awkward_shop):
    tables = read_tables(spark, awkward_shop)
    assert run_sql(
        tables,
        "SELECT * FROM customers WHERE country = :name",
        {"name": "x' OR '1' = '1"},
    ).isEmpty()
    assert run_sql(tables, "SELECT :at AS at", {"at": datetime(2011, 1, 1)}).dtypes == [
        ("at", "timestamp_ntz")
    ]


def test_semicolons_in_quotes_and_comments_do_not_split():
    statements = [
        r"""SELECT ';', 'it''s;', "\";", r'\', 1 AS `a;b` -- don't;""",
        "SELECT /* a; /* b; */ c; */ 2",
    ]
    assert (
        list(
            split_statements(
                "-- first;\n;" + "\n;;\n".join(statements) + "; /* end; */"
            )
        )
        == statements
    )


def test_script_replaces_previous_results_only_on_success(spark, small_shop, tmp_path):
    def list_result_dirs() -> list[str]:
        return sorted(
            path.name
            for path in Path(publishing.get_current_version(spark, folder)).glob(
                "statement-*"
            )
        )

    tables = read_tables(spark, small_shop)
    folder = str(tmp_path)
    results = export_script(
        tables, "SELECT * FROM invoices; SELECT 1 AS a, 2 AS A WHERE false", folder
    )
    assert_same_rows(results[1], tables.invoices)
    assert results[2].columns == ["a", "A_2"] and results[2].isEmpty()
    with pytest.raises(
        SqlStatementError, match="Statement 2 failed: SELECT raise_error"
    ):
        export_script(
            tables, "SELECT 1; SELECT raise_error('no') FROM invoices; SELECT 3", folder
        )
    assert list_result_dirs() == ["statement-001", "statement-002"]
    export_script(tables, "SELECT 1", folder)
    assert list_result_dirs() == ["statement-001"]


def test_default_snapshot_is_day_after_last_invoice(spark, awkward_shop):
    assert day_after_last_invoice(read_tables(spark, awkward_shop).invoices) == date(
        2012, 1, 3
    )


def test_concurrent_actions_inherit_job_description(spark):
    context = spark.sparkContext
    context.setJobDescription("nightly")
    try:
        assert (
            run_concurrently(
                spark, [lambda: context.getLocalProperty("spark.job.description")] * 3
            )
            == ["nightly"] * 3
        )
    finally:
        context.setJobDescription(None)
