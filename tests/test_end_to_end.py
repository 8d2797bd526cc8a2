"""End-to-end tests for the pipeline and CLI."""

import pytest

from tests import shops
from tests.support import (
    SMALL_CHURN_BOOSTING,
    SMALL_FORECAST_BOOSTING,
    assert_matches_sql,
    assert_same_rows,
    pairwise_auc,
)
from tillroll.cli import main
from tillroll.plans.end_to_end import STAGES, PipelineRun, RunSettings, run_pipeline
from tillroll.plans.outputs import Outputs
from tillroll.queries import loading, streams
from tillroll.queries.customers import CUSTOMER_FEATURES_SQL
from tillroll.queries.end_to_end import end_to_end_run
from tillroll.settings import SNAPSHOT, YEARS
from tillroll.sources.extracts import RawSource
from tillroll.sources.publishing import get_current_version, list_published_versions
from tillroll.sources.tables import read_tables
from tillroll.streaming.sales import CountryRevenue

SETTINGS = RunSettings(
    SNAPSHOT,
    churn_boosting=SMALL_CHURN_BOOSTING,
    forecast_boosting=SMALL_FORECAST_BOOSTING,
)


def test_resumed_run_matches_uninterrupted_run(
    spark, small_shop, tmp_path, outputs, monkeypatch
):
    source = RawSource(f"{small_shop}/raw_transactions.parquet", "parquet")
    uninterrupted_outputs = Outputs(spark, str(tmp_path / "unbroken"))
    main(
        [
            "run",
            "--input",
            source.path,
            "--format",
            "parquet",
            "--output",
            uninterrupted_outputs.root,
        ]
        + ["--snapshot", "2011-12-10", "--churn-trees", "5", "--forecast-trees", "5"]
    )

    def simulate_failure(_):
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setitem(STAGES, "segments", simulate_failure)
        run_pipeline(source, outputs, SETTINGS)
    assert not list_published_versions(
        spark, outputs.report_folder("dashboard", "overview_kpis")
    )

    resumed_df = run_pipeline(source, outputs, SETTINGS)
    assert_same_rows(resumed_df, run_pipeline(source, uninterrupted_outputs, SETTINGS))
    for model in ("churn", "segmentation", "seasonal_forecast", "boosted_forecast"):
        assert len(list_published_versions(spark, outputs.model_folder(model))) == 1

    features_df = resumed_df.drop("cluster_name", "churn_probability")
    expected_sql = f"""
        WITH invoices AS ({loading.BUILD_INVOICES_SQL}), invoice_items AS ({loading.BUILD_INVOICE_ITEMS_SQL})
        SELECT {", ".join(features_df.columns)} FROM ({CUSTOMER_FEATURES_SQL})
    """
    assert_matches_sql(features_df, small_shop, expected_sql)
    assert (
        pairwise_auc(*zip(*resumed_df.select("churned", "churn_probability").collect()))
        > 0.65
    )
    with pytest.raises(ValueError, match="other input files or settings"):
        run_pipeline(source, outputs, RunSettings())


def test_full_run_ranks_churned_customers_higher(full_fits):
    customers = full_fits["end_to_end_run"].result().toPandas()
    assert customers.cluster_name.nunique() == 4
    assert pairwise_auc(customers.churned, customers.churn_probability) >= 0.65


def test_resume_rejects_modified_input_file(tmp_path, outputs, monkeypatch):
    def simulate_failure(*_):
        raise OSError("power cut")

    monkeypatch.setattr("tillroll.plans.end_to_end.load_and_verify", simulate_failure)
    extract = tmp_path / "extract.csv"
    extract.write_bytes(shops.DIRTY_EXTRACT)
    with pytest.raises(OSError, match="power cut"):
        run_pipeline(RawSource(str(extract)), outputs, SETTINGS)
    extract.write_bytes(shops.DIRTY_EXTRACT.replace(b"France", b"Greece"))
    with pytest.raises(ValueError, match="other input files"):
        run_pipeline(RawSource(str(extract)), outputs, SETTINGS)


def test_later_invoice_does_not_change_comparison_years(spark, awkward_shop, outputs):
    tables = read_tables(spark, awkward_shop)
    assert not tables.invoices.where("year(invoice_date) = 2012").isEmpty()
    PipelineRun(tables, outputs, RunSettings(SNAPSHOT, YEARS)).exploration_reports()
    assert outputs.read_report("exploration", "yoy_revenue").columns[-3:] == [
        f"revenue_{year}" for year in YEARS
    ]


def test_empty_extract_returns_no_rows(spark, empty_shop):
    assert end_to_end_run(spark, empty_shop).collect() == []


def test_load_stage_and_sql_commands(spark, tmp_path, outputs, capsys):
    (tmp_path / "extract.csv").write_bytes(shops.DIRTY_EXTRACT)
    main(["load", "--input", str(tmp_path / "extract.csv"), "--output", outputs.root])
    main(["stage", "customer_features", "--output", outputs.root, "--churn-days", "2"])
    assert_same_rows(
        outputs.read_export("customer_features").select(
            "customer_id", "recency", "churned"
        ),
        [(1, 224, 1), (2, 2, 1), (3, 1, 0)],
    )
    main(["stage", "outlook", "--output", outputs.root])
    assert_same_rows(
        outputs.read_report("forecast", "outlook").select("forecast"), [(15.0,)] * 8
    )
    capsys.readouterr()
    statement = "SELECT sum(revenue) FROM vw_transactions WHERE country = :country"
    main(["sql", statement, "--bind", "country=France", "--output", outputs.root])
    assert "50.00" in capsys.readouterr().out
    main(["compact", "--output", outputs.root])
    main(
        [
            "reconcile",
            "--input",
            str(tmp_path / "extract.csv"),
            "--output",
            outputs.root,
        ]
    )
    assert_same_rows(outputs.read_report("resent", "totals"), [("identical", 4, 6)])
    main(["drift", "--input", str(tmp_path / "extract.csv"), "--output", outputs.root])
    assert_same_rows(
        outputs.read_report("features", "drift").select("distance"), [(0.0,)] * 9
    )


def test_sql_command_writes_untruncated_result(spark, small_shop, tmp_path, outputs):
    (tmp_path / "script.sql").write_text("SELECT * FROM invoices;")
    main(
        [
            "sql",
            "--script",
            str(tmp_path / "script.sql"),
            "--tables",
            small_shop,
            "--output",
            outputs.root,
        ]
    )
    written_df = spark.read.parquet(
        f"{get_current_version(spark, outputs.report_folder('sql', 'results'))}/statement-001"
    )
    assert_same_rows(written_df, read_tables(spark, small_shop).invoices)


def test_stream_command(spark, tmp_path, awkward_shop, outputs):
    shops.write_rows(
        tmp_path / "invoice_items" / "0.parquet",
        "invoice_items",
        shops.make_edge_case_tables()["invoice_items"],
    )
    main(
        [
            "stream",
            "country_revenue",
            "--landing",
            str(tmp_path),
            "--tables",
            awkward_shop,
            "--output",
            outputs.root,
        ]
    )
    totals_df = CountryRevenue(spark, f"{outputs.root}/streams/country_revenue").read()
    assert_matches_sql(totals_df, awkward_shop, streams.COUNTRY_REVENUE_SQL)
