"""Tests for cleaning, loading and merging, using a synthetic dirty extract with hand-computed expected results."""

import re
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.shops import DIRTY_EXTRACT, HEADER, to_csv
from tests.support import assert_matches_sql, assert_same_rows
from tillroll.functions.parsing import DEFAULT_TIMESTAMP_FORMAT, to_timestamp_ntz
from tillroll.operators import cleaning, normalize
from tillroll.operators.rfm import customer_features
from tillroll.operators.sales import order_totals
from tillroll.plans import compaction
from tillroll.plans.loading import load_lines, reconcile
from tillroll.plans.rfm_refresh import RfmTable
from tillroll.queries.customers import load_extract_orders
from tillroll.settings import SNAPSHOT
from tillroll.sources import files
from tillroll.sources.extracts import EXTRACT_ORDER, RawSource, read_extract_archive
from tillroll.sources.tables import read_tables

NEXT_EXTRACT = to_csv(
    HEADER,
    [
        ["1004", "C3", "RESENT", "9", "2011-09-12 12:00:00", "1.00", "3", "Germany"],
        [
            "2001",
            "A1",
            "RENAMED MUG",
            "1.5",
            "2011-10-01 10:00:00",
            "2.505",
            "1",
            "Italy",
        ],
        ["2001", "D4", "LAMP", "1", "2011-09-30 10:00:00", "20", "5", "Norway"],
    ],
)


@pytest.fixture
def load(spark, outputs):
    def load_extract(content: bytes):
        archive_df = spark.range(1).select(
            lit("extract.csv").alias("file_name"), lit(content).alias("content")
        )
        return load_lines(read_extract_archive(archive_df), EXTRACT_ORDER, outputs)

    return load_extract


def test_dirty_extract_produces_expected_tables(load, outputs):
    tables = load(DIRTY_EXTRACT).after

    funnel_df = outputs.read_report("load", "cleaning_funnel").orderBy("step_no")
    assert [row.row_count for row in funnel_df.collect()] == [13, 2, 1, 2, 1, 7]
    assert_same_rows(
        outputs.read_report("load", "quarantine").select(
            "record_no", "invoice_no", "rule"
        ),
        [(13, "1011", "stock_code_missing"), (13, "1011", "quantity_range")],
    )
    assert_same_rows(
        tables.customers, [(1, "France"), (2, "United Kingdom"), (3, "Germany")]
    )
    assert_same_rows(
        tables.products, [("A1", "RED MUG"), ("B2", "Unknown"), ("C3", "PAD")]
    )
    assert tables.invoices.filter(
        "invoice_no = '1001'"
    ).first().invoice_date == datetime(2011, 1, 3, 17)
    assert_same_rows(
        customer_features(tables, SNAPSHOT).select(
            "customer_id",
            "recency",
            "monetary",
            "avg_unit_price",
            "lifespan_days",
            "purchase_rate",
            "churned",
        ),
        [
            (1, 312, 50.0, 6.25, 28, 0.069, 1),
            (2, 90, 10.0, 2.5, 0, 1.0, 1),
            (3, 89, 0.0, 0.0, 0, 1.0, 0),
        ],
    )


def test_reconciles_resent_invoices_by_line_item(load, outputs, tmp_path):
    tables = load(DIRTY_EXTRACT).after
    lines = DIRTY_EXTRACT.splitlines()
    resent_lines = [*lines[:2], *lines[3:6], lines[5], lines[6].replace(b"3.0", b"4")]
    (tmp_path / "again.csv").write_bytes(b"\n".join(resent_lines))
    reconciliation_df = reconcile(
        RawSource(str(tmp_path / "again.csv")), tables, outputs
    )
    assert_same_rows(
        reconciliation_df.select(
            "invoice_no", "extra_lines", "missing_lines", "status"
        ),
        [
            ("1001", 0, 1, "partial"),
            ("1002", 0, 0, "identical"),
            ("1003", 1, 0, "conflict"),
            ("1004", 0, 0, "conflict"),
        ],
    )
    unmatched_df = outputs.read_report("resent", "lines_left_over").select(
        "invoice_no", "side", "copies"
    )
    assert_same_rows(unmatched_df, [("1001", "stored", 1), ("1003", "resent", 1)])
    totals_df = outputs.read_report("resent", "totals")
    assert_same_rows(
        totals_df, [("partial", 1, 2), ("identical", 1, 1), ("conflict", 2, 3)]
    )


def test_compaction_preserves_rows_and_allows_subsequent_loads(
    spark, awkward_shop, load, outputs, monkeypatch
):
    source_tables = read_tables(spark, awkward_shop)
    warehouse = outputs.warehouse
    warehouse.append(source_tables)
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="differ from the originals"
    ):
        patch.setattr(
            compaction,
            "lookup_join",
            lambda items_df, months_df, join_key, *_: items_df.join(
                months_df, join_key
            ),
        )
        compaction.compact(warehouse.tables(), warehouse)

    layout_df = compaction.compact(warehouse.tables(), warehouse)
    expected_sql = """
        SELECT coalesce(strftime(invoice_date, '%Y-%m'), 'none') AS month, count(*) AS row_count,
            sum(quantity::DECIMAL(20) * unit_price) AS revenue, 1 AS files
        FROM invoice_items LEFT JOIN invoices USING (invoice_no) GROUP BY ALL
    """
    assert_matches_sql(
        layout_df.filter("table_name = 'invoice_items'").drop("table_name", "bytes"),
        awkward_shop,
        expected_sql,
    )
    for name, df in warehouse.tables().items():
        assert_same_rows(df, source_tables[name])

    added_count = load(NEXT_EXTRACT).added.invoice_items.count()
    assert (
        compaction.compact(warehouse.tables(), warehouse, rows_per_file=20)
        .agg(F.max("files"))
        .first()[0]
        > 1
    )
    assert (
        added_count
        and load(NEXT_EXTRACT).after.invoice_items.count()
        == source_tables.invoice_items.count() + added_count
    )


def test_compaction_writes_at_most_one_file_per_task(spark, awkward_shop, outputs):
    compaction.compact(read_tables(spark, awkward_shop), outputs.warehouse)
    output_files = outputs.warehouse.tables().invoice_items.inputFiles()
    assert (
        len({re.search(r"/part-(\d+)", path)[1] for path in output_files})
        == len(output_files)
        > 10
    )


def test_timestamp_parsing_requires_exact_format_match(spark):
    valid = ["2011-03-01 08:05:00", "1/3/2011 8:05", "01/03/2011 08:05"]
    invalid = [
        "29/2/2011 8:05",
        "1/3/2011 24:00",
        "001/3/2011 8:05",
        "1/3/11 8:05",
        '"1/3/2011 8:05"',
        "1/3/2011 8:05 ",
    ]
    df = spark.createDataFrame(zip(valid + invalid), "text string")
    parsed_df = df.select(
        "text",
        to_timestamp_ntz(df.text, [DEFAULT_TIMESTAMP_FORMAT, "d/M/yyyy H:mm"]).alias(
            "at"
        ),
    ).dropna()
    assert_same_rows(parsed_df, [(text, datetime(2011, 3, 1, 8, 5)) for text in valid])


def test_cleans_extracts_with_alternate_headers_and_date_formats(spark):
    record = {
        "Invoice": "1",
        "StockCode": "A",
        "Description": "\N{IDEOGRAPHIC SPACE}MUG\N{EM SPACE}",
    }
    record |= {
        "Quantity": "1",
        "Price": "2",
        " Customer ID": "7.9999999",
        "Country": "Malta",
    }

    def create_extract(date_col: str, timestamp: str):
        return spark.createDataFrame(
            [(timestamp, *record.values())], [date_col, *record]
        )

    raw_df = cleaning.union_extracts(
        create_extract("InvoiceDate", "12/1/2010 8:26"),
        create_extract("Invoice Date", "13/1/2010 8:26"),
    )
    assert_same_rows(
        cleaning.clean_lines(raw_df, "M/d/yyyy H:mm").select(
            "invoice_date", "customer_id", "description"
        ),
        [(datetime(2010, 12, 1, 8, 26), 7, "MUG")],
    )


def test_rfm_refresh_is_atomic_and_idempotent(
    spark, awkward_shop, tmp_path, monkeypatch
):
    tables = read_tables(spark, awkward_shop)
    new_orders_df = load_extract_orders(spark, awkward_shop)
    rfm_table = RfmTable(spark, str(tmp_path))
    rfm_table.create(order_totals(tables))
    initial_rows = rfm_table.read(SNAPSHOT).collect()

    def simulate_write_failure(*_):
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(files, "write_json", simulate_write_failure)
        rfm_table.refresh(new_orders_df, tables.invoices)
    assert_same_rows(rfm_table.read(SNAPSHOT), initial_rows)

    rfm_table.refresh(new_orders_df, tables.invoices)
    refreshed_rows = (
        rfm_table.read(date(2012, 1, 1))
        .withColumn("change", lit("unchanged"))
        .collect()
    )
    added_count = normalize.filter_new_keys(new_orders_df, tables.invoices).count()
    assert (
        sum(row.frequency for row in refreshed_rows)
        == sum(row.frequency for row in initial_rows) + added_count
    )
    rfm_table.refresh(new_orders_df, tables.invoices)
    assert_same_rows(rfm_table.read(date(2012, 1, 1)), refreshed_rows)
    with pytest.raises(FileExistsError):
        rfm_table.create(order_totals(tables))


def test_rfm_table_compaction_preserves_results(spark, awkward_shop, tmp_path):
    tables = read_tables(spark, awkward_shop)
    new_orders_df = load_extract_orders(spark, awkward_shop)
    rfm_table = RfmTable(spark, str(tmp_path))
    rfm_table.create(order_totals(tables))
    rfm_table.refresh(new_orders_df, tables.invoices)
    before_df = rfm_table.read(SNAPSHOT)

    rfm_table.compact()
    assert_same_rows(rfm_table.read(SNAPSHOT), before_df)
    assert all("/v000003-" in path for path in rfm_table.read(SNAPSHOT).inputFiles())

    rfm_table.refresh(new_orders_df, tables.invoices)
    assert_same_rows(
        rfm_table.read(SNAPSHOT), before_df.withColumn("change", lit("unchanged"))
    )
