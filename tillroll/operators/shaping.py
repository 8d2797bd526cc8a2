"""DataFrame reshaping helpers shared by several operators."""

from collections.abc import Iterable
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as a table of model parameters, via Arrow.

    Unlike a DataFrame created from a list, its size is known to the optimizer.
    """
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def combine_aggregates(*aggregates: DataFrame) -> DataFrame:
    """Combine the columns of several single-row aggregates into one row."""
    unioned = union_all(aggregates)
    return unioned.agg(*[F.max(name).alias(name) for name in unioned.columns])


def with_pushdown_barrier(df: DataFrame) -> DataFrame:
    """Block predicate pushdown without changing the rows or adding a shuffle.

    Catalyst would otherwise inline an expensive parsing expression into every predicate that uses
    it, repeating the work and making the generated method too large for the JVM to compile.
    """
    return df.select(inline(array(struct("*"))))
