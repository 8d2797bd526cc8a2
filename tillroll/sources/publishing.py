"""Atomic publishing: write a new version of a dataset, then commit it with a marker file.

    monthly_revenue/v000001-3fa9c2/   published, superseded
    monthly_revenue/v000002-b07e11/   published, current version
    monthly_revenue/v000003-5d42aa/   no marker: incomplete run, ignored by readers

A rerun supersedes the previous output as soon as its marker is written. Until then readers see the
previous version, so a failed run does not affect them, and no job has to delete or rename anything.
"""

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timezone
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillroll.sources import files

PUBLISHED_MARKER = "_PUBLISHED"
# In an incremental dataset, marks a full snapshot that supersedes all earlier versions.
FULL_SNAPSHOT_MARKER = "_COMPLETE"
_VERSION_PATTERN = re.compile(r"v([0-9]+)-[0-9a-f]+")

# Use RFC 4180 quoting and preserve whitespace.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _list_all_versions(spark: SparkSession, folder: str) -> list[tuple[int, str]]:
    matches = filter(
        None, map(_VERSION_PATTERN.fullmatch, files.list_names(spark, folder))
    )
    return sorted((int(match[1]), f"{folder}/{match[0]}") for match in matches)


def list_published_versions(spark: SparkSession, folder: str) -> list[str]:
    """Return the paths of the folder's published versions, oldest first."""
    return [
        path
        for _, path in _list_all_versions(spark, folder)
        if files.exists(spark, f"{path}/{PUBLISHED_MARKER}")
    ]


def iter_versions_newest_first(spark: SparkSession, folder: str) -> Iterator[str]:
    """Iterate over published version paths, newest first, checking their markers lazily."""
    return (
        path
        for _, path in reversed(_list_all_versions(spark, folder))
        if files.exists(spark, f"{path}/{PUBLISHED_MARKER}")
    )


def list_active_versions(spark: SparkSession, folder: str) -> list[str]:
    """Return the paths of the latest full snapshot, if any, and all versions published since, oldest first."""
    versions = []
    for path in iter_versions_newest_first(spark, folder):
        versions.append(path)
        if files.exists(spark, f"{path}/{FULL_SNAPSHOT_MARKER}"):
            break
    return versions[::-1]


def version_number(path: str) -> int:
    """Parse the version number from a path. Numbers increase over time, but failed runs leave gaps."""
    return int(_VERSION_PATTERN.fullmatch(path.rpartition("/")[2])[1])


def get_current_version(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest published version."""
    for path in iter_versions_newest_first(spark, folder):
        return path
    raise FileNotFoundError(f"Nothing has been published in {folder}")


@contextmanager
def new_version(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the path for a new version, and publish it if the block succeeds."""
    next_number = (
        max((number for number, _ in _list_all_versions(spark, folder)), default=0) + 1
    )
    path = f"{folder}/v{next_number:06d}-{uuid4().hex[:6]}"
    yield path
    files.write_json(
        spark,
        f"{path}/{PUBLISHED_MARKER}",
        {"at": datetime.now(timezone.utc).isoformat()},
    )


def read_parquet(
    spark: SparkSession, paths: Sequence[str], schema: StructType | str
) -> DataFrame:
    """Read Parquet from all `paths`. With no paths, return a DataFrame that Catalyst knows is empty."""
    df = spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)
    return df if paths else df.limit(0)


def publish(df: DataFrame, folder: str) -> DataFrame:
    """Publish `df` as a new Parquet version of the dataset and return a DataFrame that reads from it."""
    with new_version(df.sparkSession, folder) as path:
        df.write.parquet(path)
    return read_parquet(df.sparkSession, [path], df.schema)


def read_published(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(get_current_version(spark, folder))


def publish_csv(df: DataFrame, folder: str) -> None:
    """Publish `df` as a new CSV version of the dataset, with a header in each part file."""
    with new_version(df.sparkSession, folder) as path:
        df.write.csv(path, **CSV_OPTIONS)


def read_published_csv(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read the latest published CSV export. Fails if a header or value does not match the schema."""
    path = get_current_version(spark, folder)
    return spark.read.csv(
        path, schema, mode="FAILFAST", enforceSchema=False, **CSV_OPTIONS
    )
