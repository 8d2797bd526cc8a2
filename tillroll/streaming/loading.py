"""Streaming ingestion of raw lines or CSV extracts into the four tables, with data quality reporting."""

from collections.abc import Callable
from functools import partial
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillroll.functions.parsing import DatePatterns
from tillroll.operators import cleaning, normalize
from tillroll.operators.normalize import ITEM_COLUMNS, PARENT_COLUMNS, first_lines
from tillroll.plans.compaction import compact
from tillroll.schemas import CLEAN_LINES, STORED_TABLES
from tillroll.session import run_concurrently, temporary_settings
from tillroll.sources import files
from tillroll.sources.extracts import (
    ENCODING,
    HIDDEN_FILE_PATTERN,
    select_file_metadata,
    list_extracts,
    read_extract_folder,
)
from tillroll.sources.scratch import stage_as_parquet
from tillroll.sources.tables import Tables, Warehouse
from tillroll.streaming.inputs import FILES_PER_BATCH, create_file_stream_reader
from tillroll.streaming.job import StreamingJob
from tillroll.streaming.sinks import AppendTable, UpsertTable

_FUNNEL_SCHEMA = ", ".join(
    f"{name} bigint" for name in ("raw_rows", *cleaning.DROP_REASONS, "clean_rows")
)


class _StreamingTableWriter(StreamingJob):
    """Base class for jobs that write the four tables and keep no other state.

    Each customer, product and invoice stores the position (`PLACE`) of its source line, so an earlier
    line takes precedence even if it arrives out of order.
    """

    PLACE: ClassVar[str]

    def tables(self) -> Tables:
        return self._tables(self._items.batch_ids())

    def compact(self) -> DataFrame:
        """Compact the item files of all completed batches by month. Safe to call while the stream is running."""
        completed_batch_ids = self._items.batch_ids()[:-1]
        return compact(
            self._tables(completed_batch_ids),
            self._compacted,
            {"last_batch": max(completed_batch_ids, default=-1)},
        )

    @property
    def quarantine(self) -> AppendTable:
        """Lines that violate the table schema, with one row per violated rule."""
        return AppendTable(
            self.spark,
            f"{self.folder}/quarantine",
            f"{self.PLACE}, {CLEAN_LINES}, rule string",
        )

    @property
    def _order(self) -> list[str]:
        return StructType.fromDDL(self.PLACE).names

    @property
    def _items(self) -> AppendTable:
        return AppendTable(
            self.spark, f"{self.folder}/invoice_items", STORED_TABLES["invoice_items"]
        )

    @property
    def _compacted(self) -> Warehouse:
        return Warehouse(self.spark, f"{self.folder}/compacted")

    def _parent(self, name: str) -> UpsertTable:
        keep_earliest = partial(first_lines, table=name, order=self._order)
        return UpsertTable(
            self.spark,
            f"{self.folder}/{name}",
            f"{STORED_TABLES[name]}, {self.PLACE}",
            keep_earliest,
        )

    def _tables(self, batch_ids: list[int]) -> Tables:
        last_compacted_id = self._compacted.note().get("last_batch", -1)
        uncompacted_items = self._items.read(
            batch_id for batch_id in batch_ids if batch_id > last_compacted_id
        )
        parents = {
            name: self._parent(name).read().drop(*self._order)
            for name in PARENT_COLUMNS
        }
        return Tables.of(
            **parents,
            invoice_items=self._compacted.tables().invoice_items.union(
                uncompacted_items
            ),
        )

    def _write(
        self, parents: dict[str, DataFrame], items: DataFrame, batch_id: int
    ) -> None:
        upserts = [
            partial(self._parent(name).upsert, rows, batch_id)
            for name, rows in parents.items()
        ]
        run_concurrently(items.sparkSession, upserts)
        self._items.append(items, batch_id)


class TableLoader(_StreamingTableWriter):
    """Incrementally loads the four tables from raw lines, using `line_id` as the item ID."""

    PLACE = "line_id bigint"

    def start(
        self, raw_lines: DataFrame, date_pattern: DatePatterns = None
    ) -> StreamingQuery:
        return self._start(
            cleaning.clean_lines(raw_lines, date_pattern).writeStream.foreachBatch(
                self._load
            )
        )

    def _load(self, cleaned_lines: DataFrame, batch_id: int) -> None:
        lines = cleaning.get_storable_lines(cleaned_lines.persist())
        try:
            self.quarantine.append(cleaning.schema_violations(cleaned_lines), batch_id)
            parents = {
                name: first_lines(lines, name, self._order) for name in PARENT_COLUMNS
            }
            self._write(
                parents, lines.selectExpr("line_id AS id", *ITEM_COLUMNS), batch_id
            )
        finally:
            cleaned_lines.unpersist()


class ExtractMerger(_StreamingTableWriter):
    """Merges CSV extracts from a landing folder into its own copy of the stored tables.

    Pre-existing rows are never updated, and lines for pre-existing invoices are dropped as resent.
    An invoice added by the stream can receive more lines from any later file.
    """

    PLACE = "file_name string, record_no bigint"

    def start(
        self,
        landing_folder: str,
        stored: Tables,
        encoding: str = ENCODING,
        date_pattern: DatePatterns = None,
        files_per_batch: int = FILES_PER_BATCH,
        renamed: Callable[[DataFrame], DataFrame] = lambda records: records,
    ) -> StreamingQuery:
        """Start the query, copying `stored` on the first run only. `renamed` can override the `file_name` sort key."""
        if not self._before.versions():
            self._before.append(stored)
        before = self._before.tables()
        last_stored_id = before.invoice_items.agg(F.max("id")).first()[0] or 0

        def merge_batch(records: DataFrame, batch_id: int) -> None:
            flagged_lines = stage_as_parquet(
                renamed(cleaning.parse_and_flag_lines(records, date_pattern))
            )
            previous_report = self.report.read([batch_id - 1]).first()
            self._merge(
                flagged_lines,
                before,
                previous_report.last_id if previous_report else last_stored_id,
                batch_id,
            )

        return _start_extract_stream(
            self, landing_folder, encoding, files_per_batch, merge_batch
        )

    def tables(self) -> Tables:
        before = self._before.tables()
        added = self.added()
        return Tables(lambda name: before[name].union(added[name]))

    def added(self) -> Tables:
        """Return the rows that the stream has added to each table."""
        return super().tables()

    @property
    def report(self) -> AppendTable:
        """Per-batch metrics: cleaning funnel counts, clean line counts by outcome and the last assigned item ID."""
        schema = f"{_FUNNEL_SCHEMA}, quarantined bigint, resent bigint, loaded bigint, last_id bigint"
        return AppendTable(self.spark, f"{self.folder}/report", schema)

    @property
    def _before(self) -> Warehouse:
        return Warehouse(self.spark, f"{self.folder}/before")

    def _merge(
        self, flagged_lines: DataFrame, before: Tables, last_id: int, batch_id: int
    ) -> None:
        cleaned_lines = cleaning.filter_valid_lines(flagged_lines)
        storable_lines = cleaning.get_storable_lines(cleaned_lines)
        new_lines = normalize.drop_resent_lines(
            storable_lines, before.invoices, self._order
        )
        self.quarantine.append(cleaning.schema_violations(cleaned_lines), batch_id)
        candidates = {
            name: first_lines(new_lines, name, self._order) for name in PARENT_COLUMNS
        }
        # Invoices need no key filter because lines for pre-existing invoices were dropped above.
        parents = candidates | {
            name: normalize.filter_new_keys(candidates[name], before[name])
            for name in ("customers", "products")
        }
        self._write(
            parents,
            normalize.build_items(new_lines, self._order, last_id + 1),
            batch_id,
        )
        outcome_counts = cleaning.count_line_outcomes(
            flagged_lines, storable_lines, new_lines
        )
        self.report.append(
            outcome_counts.withColumn("last_id", col("loaded") + last_id), batch_id
        )


class ExtractMonitor(StreamingJob):
    """Logs how many records each cleaning rule drops from each CSV extract in a landing folder."""

    def start(
        self,
        landing_folder: str,
        encoding: str = ENCODING,
        date_pattern: DatePatterns = None,
        files_per_batch: int = FILES_PER_BATCH,
    ) -> StreamingQuery:
        def log_funnel_counts(records: DataFrame, batch_id: int) -> None:
            flagged_lines = cleaning.parse_and_flag_lines(records, date_pattern)
            self._log.append(
                cleaning.funnel_counts(flagged_lines, ["file_name"]), batch_id
            )

        return _start_extract_stream(
            self, landing_folder, encoding, files_per_batch, log_funnel_counts
        )

    def read(self) -> DataFrame:
        """Return one row per file that contains at least one record."""
        return self._log.read()

    @property
    def _log(self) -> AppendTable:
        return AppendTable(
            self.spark,
            f"{self.folder}/funnel_log",
            f"file_name string, {_FUNNEL_SCHEMA}",
        )


def _start_extract_stream(
    job: StreamingJob,
    folder: str,
    encoding: str,
    files_per_batch: int,
    batch_handler: Callable[[DataFrame, int], None],
) -> StreamingQuery:
    """Stream the records of new files to `batch_handler`. Files must appear atomically, e.g. via a move.

    The stream carries only file names and sizes, at most `files_per_batch` at a time. The batch reader
    then parses those files, so large files are split as usual. Spark ignores file names that start
    with `_` or `.`, so the stream fails on such a file instead of silently skipping it.
    A job without a trigger interval processes only the files present at startup, so it checks only then.

    Spark lists new files using the current settings of the job's session. A session not created by
    `build_session` should keep the settings from `get_small_file_settings` applied while the stream runs.
    """
    spark = job.spark

    def check_no_hidden_files(session: SparkSession) -> None:
        for file in list_extracts(session, folder):
            if HIDDEN_FILE_PATTERN.search(file.name):
                raise ValueError(
                    f"A stream cannot see {file.name} in {folder}; rename it and start again"
                )

    def process_batch(metadata_df: DataFrame, batch_id: int) -> None:
        if job.interval:
            check_no_hidden_files(metadata_df.sparkSession)
        batch_files = [files.FileInfo(*row) for row in metadata_df.collect()]
        batch_handler(
            read_extract_folder(
                metadata_df.sparkSession, folder, batch_files, encoding
            ),
            batch_id,
        )

    check_no_hidden_files(spark)
    binary_file_schema = (
        "path string, modificationTime timestamp, length bigint, content binary"
    )
    with temporary_settings(spark, files.get_small_file_settings(spark)):
        file_stream = create_file_stream_reader(
            spark, binary_file_schema, files_per_batch
        ).load(folder, "binaryFile", recursiveFileLookup=True)
        return job._start(
            select_file_metadata(
                file_stream, files.get_folder_uri(spark, folder)
            ).writeStream.foreachBatch(process_batch)
        )
