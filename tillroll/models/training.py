"""Training data preparation for reproducible MLlib models."""

from collections.abc import Sequence
from math import ceil, sqrt
from typing import NamedTuple

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from tillroll.sources.scratch import materialize

FEATURES_COLUMN = "_features"
MAX_TASK_ROWS = 50_000


class TrainingSet(NamedTuple):
    rows: DataFrame
    size: int


def with_feature_vector(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Assemble the features into a vector column. Nulls become NaN instead of failing the job."""
    return VectorAssembler(
        inputCols=list(features), outputCol=FEATURES_COLUMN, handleInvalid="keep"
    ).transform(df)


def build_training_set(
    df: DataFrame, keys: Sequence[str], features: Sequence[str], *labels: str
) -> TrainingSet:
    """Checkpoint feature vectors and labels with deterministic partitioning and row order.

    MLlib seeds its sampling per partition, so file layout or cluster size would otherwise change
    the model.
    """
    df = materialize(df.select(*keys, *features, *labels))
    row_count = df.count()
    sorted_df = df.repartition(
        get_training_partition_count(row_count), *keys
    ).sortWithinPartitions(*keys)
    return TrainingSet(
        materialize(
            with_feature_vector(sorted_df, features).select(FEATURES_COLUMN, *labels)
        ),
        row_count,
    )


def get_training_partition_count(row_count: int) -> int:
    """Return the number of partitions to use for training.

    Fitting makes hundreds of short passes, each with per-task overhead. Partitions therefore start small
    and grow with the square root of the row count, up to `MAX_TASK_ROWS`. Beyond that only their number grows.
    """
    return max(1, ceil(sqrt(row_count) / 60), ceil(row_count / MAX_TASK_ROWS))


def fingerprint(df: DataFrame) -> str:
    """Return a short content hash that is independent of row order."""
    digest = F.sum(xxhash64(*df.columns).cast("decimal(20,0)"))
    count, total = df.agg(F.count("*"), digest).first()
    return f"{count}-{int(total or 0) % 2**64:016x}"
