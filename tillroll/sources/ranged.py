"""Range-partitioned tables that use partition pruning to limit the files read by key lookups."""

from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from tillroll.functions.arrays import find_interval_index
from tillroll.sources.scratch import stage_as_parquet, new_scratch_path

ROWS_PER_RANGE = 2_000_000


@dataclass(frozen=True)
class RangedTable:
    """A table range-partitioned by `key`. `starts` holds one (partition ID, minimum key) pair per file."""

    rows: DataFrame
    key: str
    starts: list

    @classmethod
    def store(
        cls, df: DataFrame, key: str, rows_per_range: int = ROWS_PER_RANGE
    ) -> "RangedTable":
        spark = df.sparkSession
        staged_df = stage_as_parquet(df)
        partitioned_df = staged_df.repartitionByRange(
            max(1, ceil(staged_df.count() / rows_per_range)), key
        )
        partitioned_df = partitioned_df.withColumn("_range", spark_partition_id())
        path = new_scratch_path(spark, "ranged")
        partitioned_df.write.partitionBy("_range").parquet(path)
        stored_df = spark.read.schema(partitioned_df.schema).parquet(path)
        return cls(
            stored_df,
            key,
            sorted(stored_df.groupBy("_range").agg(F.min(key)).collect()),
        )

    def around(self, lookup_keys: DataFrame) -> DataFrame:
        """Return all rows from the partitions whose ranges cover any of the lookup keys."""
        if not self.starts:
            return self.rows.drop("_range")
        partition_ids, lower_bounds = zip(*self.starts)
        matched_indices = (
            lookup_keys.select(find_interval_index(col(self.key), lower_bounds))
            .distinct()
            .collect()
        )
        return self.rows.filter(
            col("_range").isin([partition_ids[index] for (index,) in matched_indices])
        ).drop("_range")
