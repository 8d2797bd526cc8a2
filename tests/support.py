"""Assertion helpers and brute-force reference implementations shared across test modules."""

import csv
import io
import math
from collections.abc import Iterable
from dataclasses import replace

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tillroll.models.churn import CHURN_BOOSTING
from tillroll.models.forecast import FORECAST_BOOSTING
from tillroll.schemas import EXTRACT_FIELDS, INPUT_TABLES

# Enough trees for every property except accuracy, which is tested with the full ensembles.
SMALL_CHURN_BOOSTING = replace(CHURN_BOOSTING, trees=5)
SMALL_FORECAST_BOOSTING = replace(FORECAST_BOOSTING, trees=5)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def query_duckdb(data_dir: str, statement: str) -> pd.DataFrame:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(statement).df()


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that the rows match in any order, comparing floats with a small tolerance."""
    actual = _sorted_rows(actual)
    expected = _sorted_rows(expected)
    assert len(actual) == len(expected)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_same_value, left, right)
        ), f"{left} != {right}"


def assert_matches_sql(result: DataFrame, data_dir: str, statement: str) -> None:
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(statement)
        assert result.columns == expected.columns
        assert_same_rows(result, expected.fetchall())


def _sorted_rows(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> list[str]:
        return [
            f"{value + 0.0:.6f}" if isinstance(value, float) else repr(value)
            for value in row
        ]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _same_value(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return (
            math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-10)
            or math.isnan(left)
            and math.isnan(right)
        )
    return left == right


def pairwise_auc(labels, scores) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores, dtype=float)
    return float(
        (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2
    )


def parse_extract(file_name: str, content: bytes) -> list[tuple]:
    """Parse an extract into reference records using the standard library CSV reader."""
    aliases = {
        "invoice": "invoice_no",
        "stockcode": "stock_code",
        "price": "unit_price",
        "invoicedate": "invoice_date",
    }
    header, *records = [
        row
        for row in csv.reader(io.StringIO(content.decode("latin-1"), newline=""))
        if row
    ] or [[]]
    column_names = [raw_name.strip().lower().replace(" ", "_") for raw_name in header]
    parsed = []
    for record_number, record in enumerate(records, start=1):
        values = {
            aliases.get(name, name): value for name, value in zip(column_names, record)
        }
        non_null_values = {
            name: value
            for name, value in values.items()
            if value not in ("", "NA", "N/A", "NULL", "NaN")
        }
        parsed.append(
            (file_name, record_number, *map(non_null_values.get, EXTRACT_FIELDS))
        )
    return parsed


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
