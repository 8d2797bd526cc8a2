"""Read and write the four normalised tables in a relational database over JDBC."""

import os
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from itertools import accumulate, pairwise
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, xxhash64
from pyspark.sql.types import StringType

from tillroll.sources.scratch import is_local_mode, stage_as_parquet
from tillroll.sources.tables import Tables

# Session settings with this prefix are JDBC options: url, user, password and so on.
SETTINGS_PREFIX = "spark.tillroll.jdbc."

BATCH_SIZE = 5_000
_MAX_WRITE_ATTEMPTS = 3

_TEXT_KEYS = ("invoice_no", "stock_code")
_MIN_KEY_LENGTH = 64
_NULLABLE_COLUMNS = {
    "customers": "country",
    "products": "description",
    "invoices": "customer_id",
}
_FOREIGN_KEYS = {
    "invoices": {"customer_id": "customers"},
    "invoice_items": {"invoice_no": "invoices", "stock_code": "products"},
}

# Derby reports a successful database shutdown as an exception with this SQLSTATE.
_DERBY_SHUTDOWN_SQLSTATE = "08006"


@dataclass(frozen=True)
class Database:
    """A JDBC database client. `connections` limits the number of concurrent connections."""

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "Database":
        """Create a client from the session's `spark.tillroll.jdbc.*` settings."""
        options = {
            name.removeprefix(SETTINGS_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(SETTINGS_PREFIX)
        }
        if "url" not in options:
            raise ValueError(
                f"Set {SETTINGS_PREFIX}url to a database that every executor can reach"
            )
        return cls(spark, options.pop("url"), options)

    def write_tables(
        self, tables: Tables, batch_size: int = BATCH_SIZE, foreign_keys: bool = False
    ) -> None:
        """Create any missing tables with primary key and NOT NULL constraints, then load all four, parents first.

        Only missing rows are inserted, so rerunning completes an interrupted write. Fails if a table
        contains rows that are not in the source. With `foreign_keys`, orphan rows are also rejected.

        Many databases ignore case or padding when comparing strings, so each text key has an
        accompanying `<key>_hash` column that makes the constraints use exact matches.
        """
        for table_name, df in tables.items():
            self._create(_with_key_hashes(df), table_name, foreign_keys)
        missing_by_table = {
            table_name: self._missing(df, table_name)
            for table_name, df in tables.items()
        }
        for table_name, df in tables.items():
            self._fill(df, missing_by_table[table_name], table_name, batch_size)

    def read_tables(self) -> Tables:
        return Tables(self.read_table)

    def read_table(self, table_name: str) -> DataFrame:
        """Read a table in parallel, range-partitioned on its primary key (the first column)."""
        key = self._reader().option("dbtable", table_name).load().schema[0]
        column = self.quoted(key.name)
        min_key, max_key = self.read_query(
            f"SELECT MIN({column}) lo, MAX({column}) hi FROM {table_name}"
        ).first()
        if isinstance(key.dataType, StringType):
            df = self._reader().jdbc(
                self.url,
                table_name,
                predicates=self._text_ranges(table_name, column, min_key, max_key),
            )
        else:
            df = self._reader().jdbc(
                self.url,
                table_name,
                key.name,
                min_key or 0,
                max_key or 0,
                self.connections,
            )
        return df.drop(*[f"{key}_hash" for key in _TEXT_KEYS])

    def read_query(self, query: str) -> DataFrame:
        """Run a query in the database and read the result over a single connection."""
        return self._reader().option("query", query).load()

    def row_count(self, table_name: str) -> int:
        """Return a table's row count, computed in the database."""
        return self.read_query(f"SELECT COUNT(*) n FROM {table_name}").first()[0]

    def quoted(self, column: str) -> str:
        """Quote a column name for this database's SQL dialect."""
        return self._dialect().quoteIdentifier(column)

    def _dialect(self):
        return self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)

    def _text_ranges(
        self, table_name: str, column: str, min_key: str | None, max_key: str | None
    ) -> list[str]:
        """Build predicates that partition a text key into ranges of similar size.

        Boundaries come from row counts grouped by the first two characters after the keys' common prefix.
        """
        prefix_expr = f"SUBSTR({column}, 1, {min(len(os.path.commonprefix([min_key or '', max_key or ''])) + 2, _MIN_KEY_LENGTH)})"
        with self._connection(table_name) as connection:
            result_set = connection.createStatement().executeQuery(
                f"SELECT head, COUNT(*) FROM (SELECT {prefix_expr} AS head FROM {table_name}) heads GROUP BY head ORDER BY head"
            )
            prefix_counts = [
                (result_set.getString(1), result_set.getLong(2))
                for _ in iter(result_set.next, False)
            ]
        *row_offsets, total_rows = accumulate(
            (count for _, count in prefix_counts), initial=0
        )
        lower_bounds = {}
        for (prefix, _), offset in zip(prefix_counts, row_offsets):
            # Only ASCII letters and digits are safe in a SQL literal on every database.
            if (
                prefix
                and prefix.isascii()
                and prefix.isalnum()
                and (partition_id := offset * self.connections // total_rows)
            ):
                lower_bounds.setdefault(partition_id, f"'{prefix}'")
        if not (boundaries := list(lower_bounds.values())):
            return ["1 = 1"]
        inner_predicates = [
            f"{column} >= {start} AND {column} < {end}"
            for start, end in pairwise(boundaries)
        ]
        return [
            f"{column} < {boundaries[0]}",
            *inner_predicates,
            f"{column} >= {boundaries[-1]}",
        ]

    def _create(self, df: DataFrame, table_name: str, foreign_keys: bool) -> None:
        """Create the table if it does not exist.

        Text keys use VARCHAR, which every database can compare and index, sized to fit the longest key.
        """
        jdbc_utils = (
            self.spark._jvm.org.apache.spark.sql.execution.datasources.jdbc.JdbcUtils
        )

        def build_column_ddl(column: str) -> str:
            if column in _TEXT_KEYS:
                sql_type = f"VARCHAR({max(df.agg(F.max(octet_length(column))).first()[0] or 0, _MIN_KEY_LENGTH)})"
            else:
                data_type = df._jdf.schema().apply(column).dataType()
                sql_type = jdbc_utils.getJdbcType(
                    data_type, self._dialect()
                ).databaseTypeDefinition()
            return f"{self.quoted(column)} {sql_type}{'' if _NULLABLE_COLUMNS.get(table_name) == column else ' NOT NULL'}"

        def format_key_columns(key: str) -> str:
            return ", ".join(
                map(self.quoted, [key, f"{key}_hash"] if key in _TEXT_KEYS else [key])
            )

        with self._connection(table_name) as connection:
            if not jdbc_utils.tableExists(connection, self._jdbc_options(table_name)):
                clauses = [
                    *map(build_column_ddl, df.columns),
                    f"PRIMARY KEY ({format_key_columns(df.columns[0])})",
                ]
                for key, parent in (
                    _FOREIGN_KEYS.get(table_name, {}).items() if foreign_keys else ()
                ):
                    clauses.append(
                        f"FOREIGN KEY ({format_key_columns(key)}) REFERENCES {parent} ({format_key_columns(key)})"
                    )
                connection.createStatement().executeUpdate(
                    f"CREATE TABLE {table_name} ({', '.join(clauses)})"
                )

    def _missing(self, df: DataFrame, table_name: str) -> DataFrame:
        if not self.row_count(table_name):
            return df
        existing_df = stage_as_parquet(self.read_table(table_name).to(df.schema))
        if not existing_df.exceptAll(df).isEmpty():
            raise ValueError(
                f"Table {table_name} already holds rows that are not being published"
            )
        return df.join(existing_df.select(df.columns[0]), df.columns[0], "left_anti")

    def _fill(
        self, df: DataFrame, missing_df: DataFrame, table_name: str, batch_size: int
    ) -> None:
        """Insert the missing rows exactly once.

        Each task is one transaction, so task retries are normally safe. If an executor is lost just
        after committing, however, the retried task violates the primary key. The write is then
        retried with the rows that are still missing.
        """
        columns = self._reader().option("dbtable", table_name).load().columns
        options = {
            "numPartitions": self.connections,
            "batchsize": batch_size,
            **self.options,
        }
        for attempts_left in reversed(range(_MAX_WRITE_ATTEMPTS)):
            try:
                writer = (
                    _with_key_hashes(missing_df).select(columns).write.format("jdbc")
                )
                writer.options(url=self.url, dbtable=table_name, **options).save(
                    mode="append"
                )
                break
            except Py4JJavaError:
                if not attempts_left:
                    raise
                missing_df = self._missing(df, table_name)
        if self.row_count(table_name) != (expected_count := df.count()):
            raise RuntimeError(
                f"Table {table_name} does not hold the {expected_count} rows that were written to it"
            )

    def _jdbc_options(self, table_name: str):
        settings = self.spark._jvm.PythonUtils.toScalaMap(
            {"url": self.url, "dbtable": table_name, **self.options}
        )
        return self.spark._jvm.org.apache.spark.sql.execution.datasources.jdbc.JdbcOptionsInWrite(
            settings
        )

    def _connection(self, table_name: str):
        return closing(
            self._dialect()
            .createConnectionFactory(self._jdbc_options(table_name))
            .apply(-1)
        )

    def _reader(self) -> DataFrameReader:
        defaults = {"preferTimestampNTZ": True, "fetchsize": BATCH_SIZE}
        return self.spark.read.format("jdbc").options(
            url=self.url, **{**defaults, **self.options}
        )


def _with_key_hashes(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {f"{key}_hash": xxhash64(key) for key in _TEXT_KEYS if key in df.columns}
    )


@contextmanager
def session_database(spark: SparkSession) -> Iterator[Database]:
    """Yield the database configured in the session's settings.

    A local session without a JDBC URL falls back to an empty in-memory Derby database, which is
    embedded in the Spark process, opens no port and is dropped on exit.
    """
    if spark.conf.get(f"{SETTINGS_PREFIX}url", None) or not is_local_mode(spark):
        yield Database.from_settings(spark)
        return

    java = spark._jvm.java
    java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:tillroll{uuid4().hex}"
    java.sql.DriverManager.getConnection(f"{url};create=true").close()
    try:
        yield Database(spark, url)
    finally:
        try:
            java.sql.DriverManager.getConnection(f"{url};drop=true")
        except Py4JJavaError as error:
            if error.java_exception.getSQLState() != _DERBY_SHUTDOWN_SQLSTATE:
                raise
