"""Salted lookup joins for skewed data, where one join key may account for a third of the rows.

Most operators aggregate by key before joining and do not need this. It is for those that need
every row. Adaptive query execution alone is not enough there: it detects skew by compressed size,
and above 2,000 partitions it sees only the average size of most shuffle blocks.
"""

from collections.abc import Sequence
from itertools import chain
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    create_map,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tillroll.operators.sizing import (
    estimate_size_bytes,
    fits_broadcast,
    get_shuffle_partitions,
)

# Approximate sample size for counting keys, and the share of rows a key must exceed to count as hot.
_SAMPLE_BYTES = 2**20
_MIN_HOT_SHARE = 0.001

# A hot key is split into salted chunks, sized so that this many fill an average partition.
_CHUNKS_PER_PARTITION = 8


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    join_key: str,
    row_id_cols: Sequence[str],
    how: str = "inner",
    counted_in: DataFrame | None = None,
) -> DataFrame:
    """Inner, left or anti join `df` to a lookup `table` with unique keys, salting hot keys.

    If either side is small enough to broadcast, this is a plain join. Otherwise the rows of a hot key
    are salted by a hash of `row_id_cols`, with a salt range proportional to the key's share, and its
    lookup row is replicated for each salt value. Hot key sampling affects only partition balance,
    never the result. Pass `counted_in` to sample it instead when `df` is expensive to compute twice.
    """
    sample_source = df if counted_in is None else counted_in
    hot_keys = (
        {}
        if fits_broadcast(table) or fits_broadcast(sample_source)
        else _find_hot_keys(sample_source.select(join_key))
    )
    if not hot_keys:
        return df.join(table, join_key, how)

    num_chunks = get_shuffle_partitions(df.sparkSession) * _CHUNKS_PER_PARTITION
    max_salt_by_key = {
        value: ceil(share * num_chunks) - 1 for value, share in hot_keys.items()
    }
    max_salt = when(isnull(join_key), max_salt_by_key.pop(None, 0))
    if max_salt_by_key:
        key_max_salt = create_map(
            *map(lit, chain.from_iterable(max_salt_by_key.items()))
        )[col(join_key)]
        max_salt = max_salt.when(
            col(join_key).isin(list(max_salt_by_key)), key_max_salt
        )
    max_salt = max_salt.otherwise(0)
    salted_df = df.withColumn(
        "_piece", pmod(xxhash64(*row_id_cols), max_salt + 1).cast("int")
    )
    replicated_df = table.withColumn("_piece", explode(sequence(lit(0), max_salt)))
    return salted_df.join(replicated_df, [join_key, "_piece"], how).drop("_piece")


def _find_hot_keys(keys_df: DataFrame) -> dict:
    """Estimate the row share of each key larger than one chunk. Returns at most 1 / `_MIN_HOT_SHARE` keys."""
    chunk_share = 1 / (
        get_shuffle_partitions(keys_df.sparkSession) * _CHUNKS_PER_PARTITION
    )
    sample_df = keys_df.sample(
        min(1.0, _SAMPLE_BYTES / (estimate_size_bytes(keys_df) + 1)), seed=0
    )
    counts = sample_df.groupBy(*keys_df.columns).count()
    shares = counts.select(
        *keys_df.columns,
        (col("count") / counts.agg(F.sum("count")).scalar()).alias("share")
    )
    return dict(
        shares.filter(col("share") > max(chunk_share, _MIN_HOT_SHARE)).collect()
    )
