"""Streaming file sources and map-side pre-aggregation."""

from collections.abc import Iterator, Sequence
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tillroll.sources.scratch import new_scratch_path

FILES_PER_BATCH = 1_000
BACKFILL_BATCHES = 3

# Each batch is split into one file per core, subject to this approximate minimum row count per file.
_MIN_FILE_ROWS = 25_000


def create_file_stream_reader(
    spark: SparkSession, schema: StructType | str, files_per_batch: int
) -> DataStreamReader:
    """Create a reader for new files of any age. By default, Spark skips files a week older than the newest."""
    return spark.readStream.schema(schema).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def read_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read Parquet files as a stream as they arrive in a folder."""
    return create_file_stream_reader(spark, schema, files_per_batch).parquet(folder)


def replay(table: DataFrame, num_batches: int = BACKFILL_BATCHES) -> DataFrame:
    """Replay a stored table unchanged as a stream of about `num_batches` micro-batches, for backfills."""
    spark = table.sparkSession
    staging_path = new_scratch_path(spark, "replay")
    rows_per_batch = ceil(table.count() / num_batches)
    files_per_batch = min(
        spark.sparkContext.defaultParallelism, rows_per_batch // _MIN_FILE_ROWS + 1
    )
    table.write.option(
        "maxRecordsPerFile", ceil(rows_per_batch / files_per_batch)
    ).parquet(staging_path)
    staged_files = spark.read.schema(table.schema).parquet(staging_path).inputFiles()
    return read_stream(
        spark, staging_path, table.schema, max(1, ceil(len(staged_files) / num_batches))
    )


def pre_aggregate(stream: DataFrame, sums: Sequence[str] = ()) -> DataFrame:
    """Sum the `sums` columns, grouped by all other columns, within each Arrow batch and without a shuffle.

    Streaming joins and deduplication have no map-side combine and no adaptive skew handling, so
    every row of a hot key would go to one task. This step reduces such a key to one row per Arrow
    batch. The columns in `sums` must be of a type wide enough for their totals.
    """
    group_keys = [name for name in stream.columns if name not in sums]

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            aggregated = (
                pa.table(batch)
                .group_by(group_keys, use_threads=False)
                .aggregate([(name, "sum") for name in sums])
            )
            columns = [
                aggregated[f"{name}_sum" if name in sums else name]
                for name in batch.schema.names
            ]
            yield from pa.table(columns, names=batch.schema.names).cast(
                batch.schema
            ).to_batches()

    return stream.mapInArrow(aggregate_batches, stream.schema)
