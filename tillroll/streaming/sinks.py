"""Exactly-once Parquet append and upsert sinks for `foreachBatch`.

Each micro-batch is published under its batch ID, which makes writes idempotent. When Spark replays
the last batch after a restart, the new output replaces the earlier attempt instead of duplicating it.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct

from tillroll.sources import files
from tillroll.sources.publishing import (
    new_version,
    list_published_versions,
    read_parquet,
)

BATCH_ID_COLUMN = "_batch"
_PREFIX, _COMPLETE = "batch-", "-complete"

# Reduces rows from multiple batches, tagged with `BATCH_ID_COLUMN`, to one row per key without that column.
MergeFunction = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class AppendTable:
    spark: SparkSession
    folder: str
    schema: str

    def append(self, rows: DataFrame, batch_id: int) -> None:
        _write(rows, f"{self.folder}/{_batch_name(batch_id)}")

    def batch_ids(self) -> list[int]:
        return [
            int(name.removeprefix(_PREFIX))
            for name in files.list_names(self.spark, self.folder)
        ]

    def read(self, batch_ids: Iterable[int] | None = None) -> DataFrame:
        """Read the given batches, or all batches by default."""
        names = map(_batch_name, self.batch_ids() if batch_ids is None else batch_ids)
        paths = [
            path
            for name in names
            for path in list_published_versions(self.spark, f"{self.folder}/{name}")[
                -1:
            ]
        ]
        return read_parquet(self.spark, paths, self.schema)


@dataclass(frozen=True)
class UpsertTable:
    """A keyed merge-on-read table in which each batch writes only the rows it changes.

    A full snapshot is written every `compact_every` batches, and reads start from the latest snapshot.
    """

    spark: SparkSession
    folder: str
    schema: str
    merge: MergeFunction
    compact_every: int = 20

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        name = _batch_name(batch_id)
        rows = changes.withColumn(BATCH_ID_COLUMN, lit(batch_id).cast("bigint"))
        if (batch_id + 1) % self.compact_every == 0:
            merged = self.merge(
                rows.unionByName(self._stored(changes.sparkSession, before=name))
            )
            name = name + _COMPLETE
            rows = merged.withColumn(BATCH_ID_COLUMN, lit(batch_id).cast("bigint"))
        _write(rows, f"{self.folder}/{name}")

    def read(self) -> DataFrame:
        return self.merge(self._stored(self.spark))

    def _stored(self, spark: SparkSession, before: str | None = None) -> DataFrame:
        paths = []
        for name in reversed(files.list_names(spark, self.folder)):
            if before is None or name < before:
                paths += (
                    published_paths := list_published_versions(
                        spark, f"{self.folder}/{name}"
                    )[-1:]
                )
                if published_paths and name.endswith(_COMPLETE):
                    break
        return read_parquet(spark, paths, f"{self.schema}, {BATCH_ID_COLUMN} bigint")


def keep_latest_by(keys: Sequence[str]) -> MergeFunction:
    """Return a merge function that keeps the row with the highest batch ID per key. Null is a valid key."""

    def merge(rows: DataFrame) -> DataFrame:
        values = struct(
            *[name for name in rows.columns if name not in (*keys, BATCH_ID_COLUMN)]
        )
        return (
            rows.groupBy(*keys)
            .agg(max_by(values, BATCH_ID_COLUMN).alias("latest"))
            .select(*keys, "latest.*")
        )

    return merge


def _batch_name(batch_id: int) -> str:
    return f"{_PREFIX}{batch_id:010d}"


def _write(rows: DataFrame, folder: str) -> None:
    with new_version(rows.sparkSession, folder) as path:
        rows.write.parquet(path)
