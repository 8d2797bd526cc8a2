"""Ad hoc SQL over the stored tables."""

import re
from collections.abc import Iterator, Mapping
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.dates import timestamp_ntz_literal
from tillroll.operators.normalize import flatten_transactions
from tillroll.sources.tables import Tables

TRANSACTIONS_VIEW = "vw_transactions"

# Matches raw strings, other strings, quoted identifiers, line comments, `/*`, or any other non-space character.
_TOKEN_PATTERN = re.compile(
    r"""\b[rR](['"]).*?\1|(['"])(?:\\.|(?!\2)[^\\])*\2|`[^`]*`|--[^\n]*|/\*|\S""",
    re.DOTALL,
)
_COMMENT_DELIMITER_PATTERN = re.compile(r"/\*|\*/")


def register_transactions_view(tables: Tables) -> DataFrame:
    """Register the flattened lines as the `vw_transactions` temp view and return them."""
    lines = flatten_transactions(tables)
    lines.createOrReplaceTempView(TRANSACTIONS_VIEW)
    return lines


def register_temp_views(tables: Tables, sql: str) -> SparkSession:
    """Register the four tables and `vw_transactions` for the given SQL, and return their session."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    # Hot key detection samples the largest table, so skip it unless the SQL references the view.
    flatten_transactions(
        tables, split_hot_keys=TRANSACTIONS_VIEW in sql.lower()
    ).createOrReplaceTempView(TRANSACTIONS_VIEW)
    return tables.invoices.sparkSession


def to_sql_parameters(params: Mapping[str, Any] | None) -> dict[str, Any]:
    """Prepare values for `:name` parameters. Naive datetimes become TIMESTAMP_NTZ to match the tables."""
    return {
        name: (
            timestamp_ntz_literal(value)
            if isinstance(value, datetime) and value.tzinfo is None
            else value
        )
        for name, value in (params or {}).items()
    }


def run_sql(
    tables: Tables, statement: str, params: Mapping[str, Any] | None = None
) -> DataFrame:
    """Run a statement over the four tables and `vw_transactions`, binding its `:name` parameters.

    Values are bound after parsing, so quotes in them cannot inject SQL.
    """
    return register_temp_views(tables, statement).sql(
        statement, args=to_sql_parameters(params)
    )


def split_statements(script: str) -> Iterator[str]:
    """Split a SQL script on semicolons outside quotes and comments, skipping empty statements."""
    start, position = None, 0
    while token := _TOKEN_PATTERN.search(script, position):
        position = token.end()
        if token[0] == "/*":
            position = _find_comment_end(script, position)
        elif token[0] == ";":
            if start is not None:
                yield script[start : token.start()].rstrip()
            start = None
        elif start is None and not token[0].startswith("--"):
            start = token.start()
    if start is not None:
        yield script[start:].rstrip()


def _find_comment_end(script: str, position: int) -> int:
    depth = 1
    for delimiter in _COMMENT_DELIMITER_PATTERN.finditer(script, position):
        depth += 1 if delimiter[0] == "/*" else -1
        if not depth:
            return delimiter.end()
    raise ValueError("A comment in the script is never closed")
