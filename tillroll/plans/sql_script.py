"""Run an analyst's SQL script and export each result set in full."""

from collections.abc import Mapping
from itertools import count
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from tillroll.operators.analyst_sql import (
    to_sql_parameters,
    register_temp_views,
    split_statements,
)
from tillroll.operators.sizing import build_partition_size_config
from tillroll.session import temporary_settings
from tillroll.sources.publishing import new_version, read_parquet
from tillroll.sources.tables import Tables


class SqlStatementError(RuntimeError):
    """Raised when a statement in a SQL script fails. The message identifies the statement."""


def export_script(
    tables: Tables,
    script: str,
    output_dir: str,
    params: Mapping[str, Any] | None = None,
) -> dict[int, DataFrame]:
    """Run the statements in order, and write each result as Parquet to `statement-<number>`.

    The results are published together as a new version of `output_dir`, so a rerun replaces all
    previous results and a failed run leaves them intact. Returns the results read back from Parquet,
    keyed by statement number. While the script runs, partitioning is tuned to the input table sizes.
    """
    statements = list(split_statements(script))
    results = {}
    spark = tables.invoices.sparkSession
    settings = build_partition_size_config(*(df for _, df in tables.items()))
    with temporary_settings(spark, settings), new_version(
        spark, output_dir
    ) as version_dir:
        register_temp_views(tables, script)
        for number, statement in enumerate(statements, start=1):
            path = f"{version_dir}/statement-{number:03d}"
            try:
                df = _rename_duplicate_columns(
                    spark.sql(statement, args=to_sql_parameters(params))
                )
                if df.columns:
                    df.write.parquet(path)
                    results[number] = read_parquet(spark, [path], df.schema)
            except (PySparkException, Py4JJavaError) as error:
                raise SqlStatementError(
                    f"Statement {number} failed: {statement}"
                ) from error
    return results


def _rename_duplicate_columns(df: DataFrame) -> DataFrame:
    """Add a numeric suffix to repeated column names, which are valid in SQL but not in Parquet."""
    unique_names = {}
    for name in df.columns:
        candidates = (f"{name}_{suffix}" if suffix > 1 else name for suffix in count(1))
        unique_name = next(
            candidate
            for candidate in candidates
            if candidate.lower() not in unique_names
        )
        unique_names[unique_name.lower()] = unique_name
    return df.toDF(*unique_names.values())
