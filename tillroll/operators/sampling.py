"""Deterministic sampling, train/test splits and cross-validation folds.

Randomness comes from a seeded hash of each row's key. Unlike `rand`, it gives the same result
regardless of partitioning, row order or task retries.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when, xxhash64

from tillroll.operators.ranking import SortKeys, number_rows
from tillroll.settings import SEED

TRAIN, TEST = "train", "test"


def random_order(key: str, seed: int, namespace: str) -> list[Column]:
    """Return sort keys for a pseudorandom total order of unique keys. Each namespace gives an independent order."""
    return [xxhash64(lit(namespace), lit(seed), key), col(key)]


def stratified_split(
    customers: DataFrame, test_fraction: float = 0.2, seed: int = SEED
) -> DataFrame:
    """Add a `split` column that holds out `test_fraction` of each churn class, rounded to the nearest customer."""
    ranked = _with_class_rank(customers, random_order("customer_id", seed, "split"))
    is_test = col("_rank") < F.round(col("_size") * test_fraction)
    return ranked.select(
        *customers.columns, when(is_test, TEST).otherwise(TRAIN).alias("split")
    )


def stratified_folds(customers: DataFrame, num_folds: int = 5) -> DataFrame:
    """Add a one-based `fold` column that divides each churn class into equally sized folds in customer id order."""
    ranked = _with_class_rank(customers, ["customer_id"])
    return ranked.select(
        *customers.columns,
        expr(f"int(_rank * {num_folds} div _size) + 1").alias("fold"),
    )


def filter_split(df: DataFrame, split: str) -> DataFrame:
    return df.filter(col("split") == split)


def _with_class_rank(customers: DataFrame, order: SortKeys) -> DataFrame:
    """Add a zero-based `_rank` within each churn class and the class `_size`.

    Avoids a window because each class is far too large for a single partition.
    """
    ranked, total_count = number_rows(customers, ["churned", *order], "_rank", start=0)
    is_active = col("churned") == 0
    active_count = ranked.filter(is_active).count()
    return ranked.withColumns(
        {
            "_rank": col("_rank") - when(is_active, 0).otherwise(active_count),
            "_size": when(is_active, active_count).otherwise(
                total_count - active_count
            ),
        }
    )
