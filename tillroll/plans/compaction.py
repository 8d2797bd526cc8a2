"""Compact the small files left by incremental loads, partitioning the sales tables by month."""

from functools import partial
from itertools import accumulate, chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    lit,
    pmod,
    regexp_extract,
    xxhash64,
)

from tillroll.functions.dates import month_label, truncate_to_month
from tillroll.functions.money import line_revenue, money_sum
from tillroll.operators.audit import table_profiles
from tillroll.operators.joins import lookup_join
from tillroll.operators.shaping import union_all
from tillroll.operators.sizing import build_partition_size_config
from tillroll.schemas import MONEY_TYPE
from tillroll.session import run_concurrently, temporary_settings
from tillroll.sources.tables import Tables, Warehouse

# A month partition is split into multiple files only if each would hold about this many rows.
ROWS_PER_FILE = 16_000_000
NULL_MONTH_PARTITION = "none"

# Without this, Spark sorts each task's rows by month before writing, even if they all share one month.
_UNSORTED_WRITE_CONFIG = {"spark.sql.maxConcurrentOutputFileWriters": "2"}


def compact(
    tables: Tables,
    target: Warehouse,
    metadata: dict | None = None,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Replace the target's contents with a compacted copy of the tables and return its `file_layout`.

    The copy is validated against the original and published atomically, so readers see every row
    exactly once even if the job is interrupted. Later loads append to it. The old files are not deleted.
    """
    spark_config = (
        build_partition_size_config(*(df for _, df in tables.items()))
        | _UNSORTED_WRITE_CONFIG
    )
    with temporary_settings(target.spark, spark_config), target.rewrite(
        metadata
    ) as version_path:
        _write_by_month(tables, version_path, rows_per_file)
        compacted = target.read([version_path])
        if mismatches := set(table_profiles(compacted).collect()) - set(
            table_profiles(tables).collect()
        ):
            raise RuntimeError(
                f"The rewritten tables differ from the originals: {mismatches}"
            )
    return file_layout(compacted)


def _write_by_month(tables: Tables, version_path: str, rows_per_file: int) -> None:
    """Write the tables partitioned by month, using one task per file so rows are streamed without buffering."""
    invoice_months_df = tables.invoices.select(
        "invoice_no", month_label(truncate_to_month("invoice_date")).alias("month")
    )
    item_counts_df = (
        tables.invoice_items.groupBy("invoice_no")
        .count()
        .join(invoice_months_df, "invoice_no", "left")
    )
    tables_with_month = {
        "invoices": tables.invoices.withColumn(
            "month", month_label(truncate_to_month("invoice_date"))
        ),
        "invoice_items": lookup_join(
            tables.invoice_items, invoice_months_df, "invoice_no", ["id"], "left"
        ),
    }

    def write_table(name: str) -> None:
        df = (
            tables_with_month[name]
            if name in tables_with_month
            else tables[name].withColumn("month", lit(NULL_MONTH_PARTITION))
        )
        counts_df = (
            item_counts_df
            if name == "invoice_items"
            else df.withColumn("count", lit(1))
        )
        row_counts = (
            counts_df.fillna(NULL_MONTH_PARTITION, "month")
            .groupBy("month")
            .sum("count")
            .collect()
        )
        file_counts = {
            month: max(1, row_count // rows_per_file) for month, row_count in row_counts
        } or {NULL_MONTH_PARTITION: 1}
        partition_offsets = dict(
            zip(file_counts, accumulate(file_counts.values(), initial=0))
        )
        partition_id = _lookup_by_month(partition_offsets) + pmod(
            xxhash64(tables[name].columns[0]), _lookup_by_month(file_counts)
        )
        repartitioned_df = df.fillna(NULL_MONTH_PARTITION, "month").repartitionById(
            sum(file_counts.values()), partition_id.cast("int")
        )
        repartitioned_df.write.option("maxRecordsPerFile", 0).partitionBy(
            "month"
        ).parquet(f"{version_path}/{name}")

    run_concurrently(
        invoice_months_df.sparkSession,
        [partial(write_table, name) for name, _ in tables.items()],
    )


def _lookup_by_month(values_by_month: dict[str, int]) -> Column:
    return create_map(*map(lit, chain.from_iterable(values_by_month.items())))[
        col("month")
    ]


def file_layout(compacted: Tables) -> DataFrame:
    """Return `row_count`, `revenue` (invoice items only), `files` and `bytes` per table and month."""

    def compute_file_stats(name: str, df: DataFrame) -> DataFrame:
        revenue = (
            line_revenue() if name == "invoice_items" else lit(None).cast(MONEY_TYPE)
        )
        return df.groupBy("_metadata.file_path", "_metadata.file_size").agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            money_sum(revenue).alias("revenue"),
        )

    month = regexp_extract("file_path", "/month=([^/]+)/[^/]+$", 1).alias("month")
    return (
        union_all(compute_file_stats(name, df) for name, df in compacted.items())
        .groupBy("table_name", month)
        .agg(
            F.sum("row_count").alias("row_count"),
            money_sum("revenue").alias("revenue"),
            count("*").alias("files"),
            F.sum("file_size").alias("bytes"),
        )
    )
