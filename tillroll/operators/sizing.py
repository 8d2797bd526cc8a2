"""DataFrame size estimation and partition tuning."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.shaping import create_local_dataframe

_BYTES_PER_TASK = 16 * 2**20

# Spark's minimum split size for a file scan.
_MIN_SCAN_BYTES = 4 * 2**20

# Parquet rows expand to about 50 times their on-disk size when joined, sorted or grouped.
_STORED_BYTES_PER_PARTITION = 4 * 2**20


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Catalyst's size estimate: the file size for a scan, but a large overestimate after a join."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size is within Spark's automatic broadcast join threshold."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimate_size_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()


def localize_if_small(df: DataFrame, max_rows: int = 10_000) -> DataFrame:
    """Collect `df` into a local relation that Spark can auto-broadcast, or return it unchanged if over `max_rows`."""
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        return df
    return create_local_dataframe(df.sparkSession, rows, df.schema.toNullable().toDDL())


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def task_count(df: DataFrame) -> int:
    """Return a task count of at least one per core, scaling with data size up to the shuffle partition count."""
    spark = df.sparkSession
    tasks_by_size = min(
        get_shuffle_partitions(spark), estimate_size_bytes(df) // _BYTES_PER_TASK
    )
    return max(spark.sparkContext.defaultParallelism, tasks_by_size)


def build_partition_size_config(*tables: DataFrame) -> dict[str, str]:
    """Build Spark settings that scale the number of scan and shuffle partitions with the input, rather than their size.

    Adaptive query execution coalesces small partitions but does not split uniformly oversized ones.
    Existing settings that already give smaller partitions are preserved.
    """
    spark = tables[0].sparkSession
    partitions_by_size = (
        sum(map(_input_file_bytes, tables)) // _STORED_BYTES_PER_PARTITION
    )
    settings = {
        "spark.sql.shuffle.partitions": max(
            get_shuffle_partitions(spark), partitions_by_size
        )
    }
    for name in (
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    ):
        current_bytes = (
            spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
                spark.conf.get(name)
            )
        )
        settings[name] = min(current_bytes, _BYTES_PER_TASK)
    return {name: str(value) for name, value in settings.items()}


def _input_file_bytes(df: DataFrame) -> int:
    """Return the total size of the input files. Estimates for joins and other sources are too unreliable to use."""
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    scans = (
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.productPrefix() == "FileSourceScanExec"
    )
    return sum(scan.relation().sizeInBytes() for scan in scans)


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all cores before expensive per-row work.

    Adaptive query execution sizes partitions by bytes and would otherwise use too few tasks.
    """
    return df.repartition(task_count(df), *keys)


def repartition_if_small(scan: DataFrame, *keys: str) -> DataFrame:
    """Repartition with `spread` if the scan is too small to use all cores. Larger scans are not shuffled."""
    is_small = (
        estimate_size_bytes(scan)
        < scan.sparkSession.sparkContext.defaultParallelism * _MIN_SCAN_BYTES
    )
    return spread(scan, *keys) if is_small else scan
