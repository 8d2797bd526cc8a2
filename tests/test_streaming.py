"""Test streaming jobs with late data, restarts and crashes between writing and committing a batch."""

import os
from datetime import date, datetime
from decimal import Decimal
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from tests import shops
from tests.support import SMALL_CHURN_BOOSTING, assert_matches_sql, assert_same_rows
from tillroll.models.churn import ChurnModel
from tillroll.operators.normalize import flatten_transactions
from tillroll.operators.rfm import customer_behaviour
from tillroll.operators.shaping import create_local_dataframe
from tillroll.queries import loading, streams
from tillroll.schemas import INPUT_TABLES
from tillroll.settings import SNAPSHOT
from tillroll.sources import files
from tillroll.sources.ranged import RangedTable
from tillroll.sources.tables import read_tables
from tillroll.streaming import sinks
from tillroll.streaming.customers import ChurnAlerts, CustomerRfm, RequestScorer
from tillroll.streaming.inputs import (
    BACKFILL_BATCHES,
    pre_aggregate,
    read_stream,
    replay,
)
from tillroll.streaming.job import STATE_STORE_SETTINGS
from tillroll.streaming.loading import ExtractMerger, ExtractMonitor, TableLoader
from tillroll.streaming.sales import CountryRevenue, WeeklySales

EDGE_CASE_TABLES = shops.make_edge_case_tables()


@pytest.fixture
def land(spark, tmp_path):
    """Provide a helper that writes rows to a new file in a table's landing folder and returns its stream."""
    file_ids = count()

    def write_landing_file(table: str, rows: list[tuple]):
        shops.write_rows(tmp_path / table / f"{next(file_ids)}.parquet", table, rows)
        return read_stream(
            spark, str(tmp_path / table), INPUT_TABLES[table], files_per_batch=1
        )

    return write_landing_file


@pytest.fixture
def crash_then_resume(monkeypatch):
    """Provide a helper that injects a failure after a job's first write, then restarts the job."""

    def run(job, *inputs) -> None:
        original_write = sinks._write

        def write_then_fail(df, folder):
            original_write(df, folder)
            raise OSError("power cut")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power cut"
        ):
            patch.setattr(sinks, "_write", write_then_fail)
            job.start(*inputs).awaitTermination()
        job.start(*inputs).awaitTermination()

    return run


def test_tables_do_not_depend_on_arrival_order(
    spark, tmp_path, awkward_shop, land, crash_then_resume
):
    lines = sorted(EDGE_CASE_TABLES["raw_transactions"])
    job = TableLoader(spark, str(tmp_path / "job"))
    job.start(land("raw_transactions", lines[300:])).awaitTermination()
    crash_then_resume(job, land("raw_transactions", lines[:300]))
    assert_matches_sql(
        flatten_transactions(job.tables()),
        awkward_shop,
        streams.LOADED_TRANSACTIONS_SQL,
    )
    assert_matches_sql(
        job.quarantine.read().select("line_id", "rule"),
        awkward_shop,
        loading.SCHEMA_VIOLATIONS_SQL,
    )


def test_weekly_distinct_counts_persist_across_restarts(
    spark, tmp_path, awkward_shop, land, crash_then_resume
):
    lines = EDGE_CASE_TABLES["raw_transactions"]
    job = WeeklySales(spark, str(tmp_path / "job"))
    job.start(land("raw_transactions", lines[:300])).awaitTermination()
    crash_then_resume(job, land("raw_transactions", lines[300:]))
    assert_matches_sql(job.read(), awkward_shop, streams.WEEKLY_SALES_SQL)
    assert not STATE_STORE_SETTINGS.keys() & spark.conf.getAll.keys()


def test_weekly_sales_reads_input_once_with_custom_date_pattern(spark, tmp_path, land):
    lines = [
        (line_id, "1", "A", "MUG", "2", "12/1/2010 8:26", "1.50", "7", "Malta")
        for line_id in range(3)
    ]
    job = WeeklySales(spark, str(tmp_path / "job"))
    query = job.start(land("raw_transactions", lines), "M/d/yyyy H:mm")
    query.awaitTermination()
    assert query.lastProgress.numInputRows == 3
    assert_same_rows(job.read(), [(date(2010, 11, 29), Decimal("9.00"), 1, 1, 6)])


def test_key_lookup_scans_only_matching_ranges(spark):
    table = RangedTable.store(
        spark.range(1000).selectExpr("string(id) AS key", "id"),
        "key",
        rows_per_range=100,
    )
    keys_df = create_local_dataframe(spark, [("",), ("555",)], "key string")
    pruned_df = table.around(keys_df)
    assert pruned_df.select("_metadata.file_path").distinct().count() == 2
    assert_same_rows(keys_df.join(pruned_df, "key"), [("555", 555)])


def test_country_totals_persist_across_restarts(
    spark, tmp_path, awkward_shop, land, crash_then_resume
):
    items = EDGE_CASE_TABLES["invoice_items"]
    stored_tables = read_tables(spark, awkward_shop)
    job = CountryRevenue(spark, str(tmp_path / "job"))
    job.start(land("invoice_items", items[:500]), stored_tables).awaitTermination()
    crash_then_resume(job, land("invoice_items", items[500:]), stored_tables, 50)
    assert_matches_sql(job.read(), awkward_shop, streams.COUNTRY_REVENUE_SQL)


def test_items_and_invoices_join_in_either_arrival_order(
    spark, tmp_path, land, crash_then_resume
):
    april_ts = datetime(2011, 4, 1, 9)
    december_ts = datetime(2011, 12, 1, 9)
    price = Decimal("2.50")
    job = CustomerRfm(spark, str(tmp_path / "job"))
    invoices = land(
        "invoices",
        [
            ("A", april_ts, 1),
            ("lines come later", april_ts, 2),
            ("never any lines", december_ts, 2),
        ],
    )
    items = land(
        "invoice_items",
        [(1, "A", "P", 1, price), (2, "header comes later", "P", 2, price)],
    )
    query = job.start(invoices, items)
    query.awaitTermination()
    assert [state.numRowsTotal for state in query.lastProgress.stateOperators] == [4]
    assert_same_rows(
        job.read(SNAPSHOT), [(1, april_ts, april_ts, 253, 1, Decimal("2.50"), 1)]
    )

    invoices = land("invoices", [("header comes later", december_ts, 1)])
    items = land(
        "invoice_items",
        [(3, "A", "P", 1, price), (4, "lines come later", "P", 4, price)],
    )
    crash_then_resume(job, invoices, items)
    assert_same_rows(
        job.read(SNAPSHOT),
        [
            (1, april_ts, december_ts, 9, 2, Decimal("10.00"), 0),
            (2, april_ts, april_ts, 253, 1, Decimal("10.00"), 1),
        ],
    )


def test_late_invoices_update_and_retract_alerts(
    spark, tmp_path, land, crash_then_resume
):
    def make_invoices(customer_id: int, *months: int) -> list[tuple]:
        return [
            (f"{customer_id}-{month}", datetime(2011, month, 1, 12), customer_id)
            for month in months
        ]

    job = ChurnAlerts(spark, str(tmp_path / "job"))
    job.start(
        land("invoices", make_invoices(1, 7, 11) + make_invoices(2, 1))
    ).awaitTermination()
    assert_same_rows(
        job.read(SNAPSHOT),
        [
            (1, date(2011, 7, 1), date(2011, 9, 29), date(2011, 11, 1)),
            (2, date(2011, 1, 1), date(2011, 4, 1), None),
        ],
    )
    crash_then_resume(job, land("invoices", make_invoices(1, 9) + make_invoices(2, 10)))
    assert_same_rows(
        job.read(SNAPSHOT), [(2, date(2011, 1, 1), date(2011, 4, 1), date(2011, 10, 1))]
    )
    assert job.read(date(2012, 6, 1)).filter("returned_date IS NULL").count() == 2


def test_each_file_is_logged_once_regardless_of_age(spark, tmp_path, crash_then_resume):
    landing_dir = tmp_path / "deliveries"
    job = ExtractMonitor(spark, str(tmp_path / "job"))
    landing_dir.mkdir()
    (landing_dir / "b.csv").write_bytes(shops.DIRTY_EXTRACT)
    job.start(str(landing_dir)).awaitTermination()
    (landing_dir / "a.csv").write_bytes(shops.DIRTY_EXTRACT)
    os.utime(landing_dir / "a.csv", (10**9, 10**9))
    crash_then_resume(job, str(landing_dir))
    assert_same_rows(
        job.read(), [(name, 13, 2, 1, 2, 1, 7) for name in ("a.csv", "b.csv")]
    )
    (landing_dir / "_late.csv").write_bytes(shops.DIRTY_EXTRACT)
    with pytest.raises(ValueError, match="cannot see _late.csv"):
        job.start(str(landing_dir))


def test_small_files_avoid_per_file_listing_and_tasks(spark, tmp_path, monkeypatch):
    landing_dir = tmp_path / "deliveries"
    job = ExtractMonitor(spark, str(tmp_path / "job"))
    names = [f"{day}/extract.csv" for day in range(300)]
    for name in names:
        (landing_dir / name).parent.mkdir(parents=True)
        (landing_dir / name).write_bytes(shops.DIRTY_EXTRACT)
    monkeypatch.setattr(
        files,
        "list_files",
        lambda *_: pytest.fail("The folder was walked file by file"),
    )
    query = job.start(str(landing_dir), files_per_batch=150)
    query.awaitTermination()
    assert_same_rows(job.read(), [(name, 13, 2, 1, 2, 1, 7) for name in names])

    tracker = spark.sparkContext.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(query.runId))
    assert (
        0
        < sum(
            tracker.getStageInfo(stage).numTasks
            for info in jobs
            for stage in info.stageIds
        )
        < len(names)
    )


def test_running_stream_fails_on_hidden_file(spark, tmp_path):
    landing_dir = tmp_path / "deliveries"
    job = ExtractMonitor(spark, str(tmp_path / "job"), interval="1 second")
    landing_dir.mkdir()
    query = job.start(str(landing_dir))
    try:
        for name in ("_late.csv", "a.csv"):
            (landing_dir / name).write_bytes(shops.DIRTY_EXTRACT)
        with pytest.raises(StreamingQueryException, match="cannot see _late.csv"):
            query.awaitTermination(120)
    finally:
        query.stop()


@pytest.mark.parametrize("archived", [400, 40_000])
def test_backfill_batch_count_does_not_grow_with_archive_size(
    spark, empty_shop, monkeypatch, archived
):
    monkeypatch.setattr(streams, "restore_archive", lambda *_: spark.range(archived))
    *_, files_per_batch = streams._stage_archived_extracts(spark, empty_shop)
    assert len(range(0, archived, files_per_batch)) == BACKFILL_BATCHES


def test_extract_merge_handles_late_files_crash_and_compaction(
    spark, tmp_path, crash_then_resume
):
    def write_extract(name: str, *lines: str) -> None:
        (landing_dir / name).write_text(
            "\n".join([shops.HEADER, *lines]), encoding="utf-8"
        )

    data_dir = shops.write_input_tables(
        tmp_path / "shop",
        customers=[(1, "Malta")],
        invoices=[("OLD", datetime(2010, 1, 1), 1)],
        invoice_items=[(40, "OLD", "A", 1, Decimal(1))],
    )
    landing_dir = tmp_path / "deliveries"
    job = ExtractMerger(spark, str(tmp_path / "job"))
    inputs = str(landing_dir), read_tables(spark, data_dir), "UTF-8", ["M/d/yyyy H:mm"]
    landing_dir.mkdir()
    write_extract(
        "b.csv",
        "NEW,A,MUG,1,12/2/2010 9:00,1,1,Spain",
        "OLD,A,MUG,1,12/2/2010 9:00,1,1,Spain",
    )
    job.start(*inputs).awaitTermination()
    invalid_lines = "NEW,,X,1,12/1/2010 8:26,1,2,", "NEW,A,X,1,13/1/2010 8:26,1,2,"
    write_extract("a.csv", "NEW,A,CAFÉ,2,12/1/2010 8:26,1,2,Peru", *invalid_lines)
    crash_then_resume(job, *inputs)
    job.compact()
    write_extract("c.csv", "NEW,A,MUG,3,12/3/2010 9:00,1,2,Chile")
    job.start(*inputs).awaitTermination()

    tables = job.tables()
    assert_same_rows(tables.customers, [(1, "Malta"), (2, "Peru")])
    assert_same_rows(tables.products, [("A", "CAFÉ")])
    assert_same_rows(job.added().invoices, [("NEW", datetime(2010, 12, 1, 8, 26), 2)])
    assert_same_rows(
        tables.invoice_items.select("id", "quantity"),
        [(40, 1), (41, 1), (42, 2), (43, 3)],
    )
    status_counts_df = job.report.read().select(
        "bad_date", "quarantined", "resent", "loaded"
    )
    assert_same_rows(status_counts_df, [(0, 0, 1, 1), (1, 1, 0, 1), (0, 0, 0, 1)])


def test_retried_requests_are_deduplicated(
    spark, tmp_path, awkward_shop, land, crash_then_resume
):
    model_folder = str(tmp_path / "model")
    job = RequestScorer(spark, str(tmp_path / "job"))
    customers = customer_behaviour(read_tables(spark, awkward_shop), SNAPSHOT)
    ChurnModel.fit(customers, SMALL_CHURN_BOOSTING).save(spark, model_folder)
    job.start(
        land("churn_requests", EDGE_CASE_TABLES["churn_requests"][:5]), model_folder
    ).awaitTermination()
    crash_then_resume(
        job, land("churn_requests", EDGE_CASE_TABLES["churn_requests"]), model_folder
    )
    assert_same_rows(
        job.read().select("request_id", "is_valid"),
        [(request_id, request_id <= 4) for request_id in range(1, 8)],
    )


def test_upserts_are_idempotent_across_compaction(spark, tmp_path):
    schema = "name string, total int"
    table = sinks.UpsertTable(
        spark, str(tmp_path), schema, sinks.keep_latest_by(["name"]), compact_every=3
    )
    batches = [[("a", 1), (None, 1)], [("b", 2)], [("a", 3)], [(None, 4)]]
    for batch_id in (0, 1, 1, 2, 2, 3):
        table.upsert(create_local_dataframe(spark, batches[batch_id], schema), batch_id)
    assert_same_rows(table.read(), [("a", 3), ("b", 2), (None, 4)])
    assert len({path.split("/")[-3] for path in table.read().inputFiles()}) == 2


def test_hot_keys_are_pre_aggregated_before_shuffle(spark):
    skewed_df = spark.range(30_000, numPartitions=2).selectExpr(
        "nullif(id % 2, 0) AS key", "decimal(1) AS amount"
    )
    aggregated_df = pre_aggregate(skewed_df, sums=["amount"])
    assert aggregated_df.count() <= 8
    assert_same_rows(
        aggregated_df.groupBy("key").sum("amount"), [(None, 15_000), (1, 15_000)]
    )


def test_replay_emits_all_rows_across_multiple_batches(spark, tmp_path):
    stream = replay(spark.range(100, numPartitions=1))
    batch_sizes = []
    writer = stream.writeStream.foreachBatch(
        lambda batch_df, _: batch_sizes.append(batch_df.count())
    )
    writer.option("checkpointLocation", str(tmp_path)).trigger(
        availableNow=True
    ).start().awaitTermination()
    assert len(batch_sizes) == 3 and sum(batch_sizes) == 100
