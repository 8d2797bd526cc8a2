"""Access the four normalised tables in plain Parquet or in a versioned warehouse."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from tillroll.schemas import INPUT_TABLES, STORED_TABLES
from tillroll.sources import files
from tillroll.sources.publishing import (
    FULL_SNAPSHOT_MARKER,
    new_version,
    read_parquet,
    list_active_versions,
)


class Tables:
    """The customers, products, invoices and invoice items tables, each loaded lazily on first access."""

    def __init__(self, load_table: Callable[[str], DataFrame]):
        self._open = cache(load_table)

    @classmethod
    def of(cls, **dataframes: DataFrame) -> "Tables":
        return cls(dataframes.__getitem__)

    def replacing(self, **overrides: DataFrame) -> "Tables":
        return Tables(lambda name: overrides[name] if name in overrides else self[name])

    def __getitem__(self, name: str) -> DataFrame:
        return self._open(name)

    def items(self) -> list[tuple[str, DataFrame]]:
        """Return (name, DataFrame) pairs, parent tables first."""
        return [(name, self[name]) for name in STORED_TABLES]

    @property
    def customers(self) -> DataFrame:
        return self["customers"]

    @property
    def products(self) -> DataFrame:
        return self["products"]

    @property
    def invoices(self) -> DataFrame:
        return self["invoices"]

    @property
    def invoice_items(self) -> DataFrame:
        return self["invoice_items"]


@dataclass(frozen=True)
class Warehouse:
    """Storage for the four tables as a series of incremental loads. Supports one writer at a time.

    Each load appends to all four tables and is committed atomically, so a job that fails
    between tables leaves no orphan rows and no invoices without their line items.
    """

    spark: SparkSession
    folder: str

    def tables(self) -> Tables:
        """Return a snapshot of the current tables, unaffected by later loads."""
        return self.read(self.versions())

    def versions(self) -> list[str]:
        """Return the paths of the latest full snapshot, if any, and all subsequent loads."""
        return list_active_versions(self.spark, self.folder)

    def append(self, batch: Tables) -> Tables:
        """Append one load, parent tables first, creating the tables if needed. Return the load as written."""
        with new_version(self.spark, self.folder) as version_path:
            for name, df in batch.items():
                df.write.parquet(f"{version_path}/{name}")
        return self.read([version_path])

    @contextmanager
    def rewrite(self, metadata: Mapping | None = None) -> Iterator[str]:
        """Yield the path for a full snapshot that supersedes all earlier versions if the block succeeds."""
        with new_version(self.spark, self.folder) as path:
            yield path
            files.write_json(
                self.spark, f"{path}/{FULL_SNAPSHOT_MARKER}", metadata or {}
            )

    def note(self) -> dict:
        """Return the metadata stored by the latest `rewrite`, or an empty dict if there is none."""
        marker_paths = [
            f"{path}/{FULL_SNAPSHOT_MARKER}" for path in self.versions()[:1]
        ]
        return (
            files.read_json(self.spark, marker_paths[0])
            if marker_paths and files.exists(self.spark, marker_paths[0])
            else {}
        )

    def read(self, version_paths: list[str]) -> Tables:
        """Read the tables from the given versions, whether or not they are published."""

        def load_table(name: str) -> DataFrame:
            paths = [f"{version_path}/{name}" for version_path in version_paths]
            return read_parquet(self.spark, paths, STORED_TABLES[name])

        return Tables(load_table)


def get_table_path(folder: str, name: str) -> str:
    """Return the path of an input table under `folder`. The table may be a single file or a folder of files."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.schema(INPUT_TABLES[name]).parquet(get_table_path(folder, name))


def read_tables(spark: SparkSession, folder: str) -> Tables:
    return Tables(partial(read_table, spark, folder))
