"""Tests for CSV extract ingestion, using Python's CSV reader as the reference. The malformed files are synthetic."""

import gzip
import random
import re
from codecs import BOM_UTF8
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from tests.shops import HEADER, to_csv, write_input_tables
from tests.support import assert_same_rows, connect_duckdb, parse_extract, physical_plan
from tillroll.operators.cleaning import DROP_REASONS
from tillroll.queries import loading, streams
from tillroll.sources.extracts import (
    read_extract_archive,
    read_extract_folder,
    restore_archive,
    with_archived_names,
)
from tillroll.sources.files import list_files
from tillroll.sources.tables import read_table

EDGE_CASE_FILES = {
    "line ends.csv": f'\r\n\n{HEADER}\r\n1,a,"x\r\ny\n\nz",2\n\r\n2,b,"ends in CR\r"\r\n3,c'.encode(),
    "quotes+%41[a]*.csv": f'{HEADER}\n1,7" TRAY,"say ""hi""",""\n"a"b,\\,"\\", "x"\n""\n,\n \n#1,"NA", NA\n'.encode(),
    "columns.csv": b'Note,"Unit Price",A,B,C,D,E,F,G,H, INVOICE\t\nn,2.5,,,,,,,,,77,surplus\nn,3.5\n',
    "unclosed.csv": f'{HEADER}\n1,a,"never closed\n2,b,c'.encode(),
    "latin.csv": HEADER.encode() + b"\n1,\xe9,\xa3\x85\xa0,\x00\n",
    "header only.csv": HEADER.encode(),
    "empty.csv": b"",
    "marked.csv": BOM_UTF8 + f"{HEADER}\n1,a\n".encode(),
    "marked quote.csv": BOM_UTF8 + b'"x,Price\n1,2"\n3,4',
    "marked blank.csv": BOM_UTF8 + f"\n{HEADER}\n1,a".encode(),
    "really.csv.gz": gzip.compress(
        f"{HEADER}\n1,a\n2,b\n".encode(), compresslevel=0, mtime=0
    ),
    "only named.csv.gz": f"{HEADER}\n1,a\n".encode(),
    "_late %41 é.csv": f"{HEADER}\n1,a\n".encode(),
    "day=1/.dotted.csv": f'{HEADER}\n1,"never closed\n'.encode(),
    "day=1/latin.csv": f"{HEADER}\n7,below\n".encode(),
}


def random_extract(seed: int) -> bytes:
    """Generate random CSV content with a high density of quotes, commas and line breaks."""
    tokens = random.Random(seed).choices(
        ['"', '"', '""', ",", ",", "\n", "\r\n", "a", "bc", " "], k=600
    )
    return f'{HEADER}\n{"".join(tokens)}x",end'.encode()


def write_extracts(folder: Path, extracts: dict[str, bytes]) -> list[tuple]:
    for name, content in extracts.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return [
        record
        for name, content in extracts.items()
        for record in parse_extract(name, content)
    ]


def read_archived_records(data_dir: str) -> list[tuple]:
    archive_rows = pq.read_table(f"{data_dir}/extract_files.parquet").to_pylist()
    return sorted(
        (record for row in archive_rows for record in parse_extract(**row)),
        key=lambda record: record[:2],
    )


def write_raw_transactions(folder: Path, records: list[tuple]) -> str:
    return write_input_tables(
        folder,
        raw_transactions=[
            (line_id, *record[2:]) for line_id, record in enumerate(records)
        ],
    )


@pytest.mark.parametrize("shop", ["medium_shop", "awkward_shop", "empty_shop"])
def test_reads_archive_without_shuffle(spark, request, shop):
    data_dir = request.getfixturevalue(shop)
    records_df = loading.read_extract_files(spark, data_dir)
    assert_same_rows(records_df, read_archived_records(data_dir))
    plan = physical_plan(records_df).split("== Initial Plan ==")[0]
    assert "Exchange" not in plan and plan.count("FileScan") == 1


def test_parses_large_archived_file_across_partitions(spark, awkward_shop):
    records_df = read_extract_archive(
        read_table(spark, awkward_shop, "extract_files"), spread_records=True
    )
    assert_same_rows(records_df, read_archived_records(awkward_shop))
    partition_counts = Counter(
        name
        for name, _ in records_df.select("file_name", spark_partition_id())
        .distinct()
        .collect()
    )
    assert partition_counts["a.csv"] > 1


def test_archive_folder_and_restored_archive_return_same_records(spark, tmp_path):
    # Python's CSV reader treats a bare carriage return as a line terminator, so these expected records are hard-coded.
    extracts = EDGE_CASE_FILES | {
        "cr.csv": b"Country\nFrance\r",
        "cr alone.csv": b"Country\nFrance\r\n\r",
    }
    countries = [
        ("cr.csv", 1, "France\r"),
        ("cr alone.csv", 1, "France"),
        ("cr alone.csv", 2, "\r"),
    ]
    expected = [
        record
        for record in write_extracts(tmp_path / "in", extracts)
        if record[0] in EDGE_CASE_FILES
    ]
    expected += [
        (name, record_no, *[None] * 7, country)
        for name, record_no, country in countries
    ]
    for whole_file_bytes in (10**6, 0):
        assert_same_rows(
            read_extract_folder(
                spark, str(tmp_path / "in"), whole_file_bytes=whole_file_bytes
            ),
            expected,
        )

    long_name = "é" * 300 + ".csv"
    expected += parse_extract(long_name, extracts["marked.csv"])
    data_dir = write_input_tables(
        tmp_path / "shop",
        extract_files=[*extracts.items(), (long_name, extracts["marked.csv"])],
    )
    archive_df = read_table(spark, data_dir, "extract_files")
    restored_dir = str(tmp_path / "restored")
    assert_same_rows(read_extract_archive(archive_df), expected)
    archived_names = restore_archive(archive_df, restored_dir)
    assert_same_rows(
        with_archived_names(read_extract_folder(spark, restored_dir), archived_names),
        expected,
    )


def test_large_file_is_not_partitioned_by_file_name_alone(spark, configure, tmp_path):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.files.maxPartitionBytes": "300",
        }
    )
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    expected = write_extracts(tmp_path, {"large.csv": random_extract(99)})
    records_df = read_extract_folder(spark, str(tmp_path), whole_file_bytes=0)
    assert_same_rows(records_df, expected)
    assert not re.search(
        r"hashpartitioning\(file_name#\d+, \d+\)", physical_plan(records_df)
    )


def test_unclosed_quote_error_identifies_record_and_file(spark, configure, tmp_path):
    configure({"spark.sql.files.maxPartitionBytes": "700"})
    write_extracts(
        tmp_path, {"stray.csv": f'{HEADER}\n1,a\n2,"b\n'.encode() + b"3,c\n" * 500}
    )
    with pytest.raises(ValueError, match="Record 2 of stray.csv"):
        read_extract_folder(
            spark, str(tmp_path), whole_file_bytes=0, max_record_bytes=1000
        )


@pytest.mark.parametrize("whole_file_bytes", [10**6, 150, 0])
def test_whole_file_and_split_reads_match(spark, configure, tmp_path, whole_file_bytes):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "61",
            "spark.sql.files.maxPartitionNum": "8",
        }
    )
    expected = write_extracts(
        tmp_path,
        EDGE_CASE_FILES
        | {f"random{seed}.csv": random_extract(seed) for seed in range(12)},
    )
    assert_same_rows(
        read_extract_folder(spark, str(tmp_path), whole_file_bytes=whole_file_bytes),
        expected,
    )


@pytest.mark.parametrize("whole_file_bytes", [10**6, 0])
def test_reads_field_larger_than_input_split(
    spark, configure, tmp_path, whole_file_bytes
):
    configure({"spark.sql.files.maxPartitionBytes": "20000"})
    expected = write_extracts(
        tmp_path,
        {"long.csv": to_csv(HEADER, [["1", "a", 'x,"\n' * 30_000, "2"], ["2", "b"]])},
    )
    assert_same_rows(
        read_extract_folder(spark, str(tmp_path), whole_file_bytes=whole_file_bytes),
        expected,
    )


def test_skips_per_file_listing_for_regular_file_names(spark, tmp_path, monkeypatch):
    extracts = {
        f"day {day}/a+%41[é].csv": f"{HEADER}\n{day},a".encode() for day in range(40)
    }
    expected = write_extracts(tmp_path / "in [1]", extracts | {"_SUCCESS": b""})
    monkeypatch.setattr(
        "tillroll.sources.files.list_files",
        lambda *_: pytest.fail("The folder was walked"),
    )
    assert_same_rows(read_extract_folder(spark, str(tmp_path / "in [1]")), expected)


def test_reads_only_selected_files(spark, tmp_path):
    expected = [
        record
        for record in write_extracts(tmp_path, EDGE_CASE_FILES)
        if record[0] == "quotes+%41[a]*.csv"
    ]
    selected_files = [
        file
        for file in list_files(spark, str(tmp_path))
        if file.name.startswith("quotes")
    ]
    assert_same_rows(
        read_extract_folder(spark, str(tmp_path), only=selected_files), expected
    )


@pytest.mark.parametrize("shop", ["small_shop", "awkward_shop", "empty_shop"])
def test_archive_load_summary_matches_duckdb(spark, request, tmp_path, shop):
    data_dir = request.getfixturevalue(shop)
    expected = connect_duckdb(
        write_raw_transactions(tmp_path, read_archived_records(data_dir))
    ).execute(
        f"""
        SELECT (SELECT count(*) FROM raw_transactions), (SELECT count(*) FROM ({loading.CLEAN_TRANSACTIONS_SQL})),
            count(DISTINCT customer_id), count(DISTINCT stock_code), count(DISTINCT invoice_no), count(*),
            sum(quantity::DECIMAL(20) * unit_price), min(opened_at), max(opened_at)
        FROM (SELECT *, arg_min(invoice_date, line_id) OVER (PARTITION BY invoice_no) AS opened_at
            FROM ({loading.STORABLE_LINES_SQL}))
    """
    )
    assert_same_rows(loading.load_extract_files(spark, data_dir), expected.fetchall())


@pytest.mark.parametrize("shop", ["awkward_shop", "empty_shop"])
def test_archive_streaming_funnel_matches_duckdb(spark, request, tmp_path, shop):
    data_dir = request.getfixturevalue(shop)
    records = read_archived_records(data_dir)
    outcomes_sql = f"SELECT line_id, outcome FROM ({loading.FLAGGED_LINES_SQL})"
    outcomes = connect_duckdb(write_raw_transactions(tmp_path, records)).execute(
        outcomes_sql
    )
    outcome_counts = Counter(
        (records[line_id][0], outcome) for line_id, outcome in outcomes.fetchall()
    )
    expected = [
        (
            name,
            record_count,
            *[outcome_counts[name, outcome] for outcome in (*DROP_REASONS, "clean")],
        )
        for name, record_count in Counter(record[0] for record in records).items()
    ]
    assert_same_rows(streams.stream_extract_funnel(spark, data_dir), expected)


@pytest.mark.parametrize("shop", ["awkward_shop", "empty_shop"])
def test_archive_streaming_merge_matches_duckdb(spark, request, tmp_path, shop):
    def normalize_timestamp(timestamp: str | None) -> str | None:
        day_first = re.fullmatch(
            r"(\d\d?)/(\d\d?)/(\d{4}) (\d\d?):(\d\d)", timestamp or ""
        )
        return (
            "{2}-{1:0>2}-{0:0>2} {3:0>2}:{4}:00".format(*day_first.groups())
            if day_first
            else timestamp
        )

    data_dir = request.getfixturevalue(shop)
    records = [
        (*record[:6], normalize_timestamp(record[6]), *record[7:])
        for record in read_archived_records(data_dir)
    ]
    expected = connect_duckdb(write_raw_transactions(tmp_path, records)).execute(f"""
        WITH fresh AS (FROM ({loading.STORABLE_LINES_SQL}) ANTI JOIN '{data_dir}/invoices.parquet' USING (invoice_no)),
        countries AS (
            SELECT DISTINCT ON (customer_id) customer_id, country
            FROM (SELECT *, -1 AS line_id FROM '{data_dir}/customers.parquet' UNION ALL BY NAME FROM fresh)
            ORDER BY line_id),
        orders AS (
            SELECT invoice_no, arg_min(invoice_date, line_id) AS opened, arg_min(customer_id, line_id) AS customer_id,
                count(*) AS line_items, sum(quantity::DECIMAL(20) * unit_price) AS revenue
            FROM fresh GROUP BY invoice_no)
        SELECT invoice_no, opened, customer_id, country, line_items, revenue
        FROM orders JOIN countries USING (customer_id)
    """)
    assert_same_rows(
        streams.stream_merge_extracts(spark, data_dir), expected.fetchall()
    )
