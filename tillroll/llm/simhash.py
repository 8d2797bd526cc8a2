"""Near-duplicate detection with SimHash.

Texts that share most of their shingles get fingerprints with a small Hamming distance. Fingerprints
are deduplicated first, so exact duplicates add no search cost. `popcount_grid` then finds edges
between the distinct fingerprints, which are grouped into connected components.
"""

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    isnull,
    min_by,
    struct,
    xxhash64,
)

from tillroll.llm.batches import map_values
from tillroll.llm.columns import row_key, row_salt, text_or_empty
from tillroll.llm.components import connected_components
from tillroll.llm.decisions import join_decisions
from tillroll.llm.popcount_grid import GridSettings, find_spanning_edges
from tillroll.llm.shingles import shingle_hashes
from tillroll.operators.joins import lookup_join
from tillroll.sources.scratch import stage_as_parquet

SHINGLE_WORDS = 3


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash: a strict bitwise majority of the text's `shingle_hashes`, or zero if it has no words."""
    return map_values(
        text_or_empty(text).cast("binary"),
        partial(_compute_fingerprints, width=shingle_words),
        "long",
    )


def near_duplicate_components(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    grid: GridSettings = GridSettings(),
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the minimum id in its connected component.

    Two fingerprints are linked if their Hamming distance is at most `grid.max_distance`; no match is missed.

    Null and empty texts have fingerprint zero and are matched normally. A tied vote sets the bit
    to zero. Duplicate rows are each returned, and rows with the same id but different text are
    separate documents. A row with a null id still joins its component, whose id is null only if all
    member ids are null. Other columns are ignored, and empty input returns no rows. Texts are never truncated.
    """
    fingerprints_df = stage_as_parquet(
        docs.select(
            "doc_id", row_salt(), simhash("text", shingle_words).alias("fingerprint")
        )
    )
    representatives_df = _find_component_representatives(
        fingerprints_df, col("doc_id"), grid
    )
    return lookup_join(
        fingerprints_df, representatives_df, "fingerprint", ["salt"], "left"
    ).select(
        "doc_id", "fingerprint", coalesce("leader", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    grid: GridSettings = GridSettings(),
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each of the `near_duplicate_components`.

    The row with the minimum id is kept, with null ids ordered last. Ties, such as between
    duplicate rows, are broken by row hash so the result is deterministic.
    """
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    fingerprints_df = stage_as_parquet(
        docs.select("doc_id", row_key().alias("key"), row_salt(), fingerprint)
    )
    representatives_df = _find_component_representatives(
        fingerprints_df, struct(isnull("doc_id"), "doc_id", "key"), grid
    )
    members_df = lookup_join(
        fingerprints_df, representatives_df, "fingerprint", ["salt"]
    )
    decisions_df = stage_as_parquet(
        members_df.groupBy("key")
        .agg(
            bool_or(col("key") == col("leader.key")).alias("leads"),
            count("*").alias("copies"),
        )
        .filter(~col("leads") | (col("copies") > 1))
    )
    joined_df = join_decisions(docs, decisions_df)
    deduplicated_df = joined_df.filter(isnull("leads")).select("row")
    if not decisions_df.filter("leads").isEmpty():
        canonical_row = min_by("row", xxhash64(col("row").cast("string"))).alias("row")
        deduplicated_df = deduplicated_df.union(
            joined_df.filter("leads").groupBy("key").agg(canonical_row).select("row")
        )
    return deduplicated_df.select("row.*")


def _find_component_representatives(
    fingerprints_df: DataFrame, sort_key: Column, grid: GridSettings
) -> DataFrame:
    """Map each fingerprint in a multi-row component to that component's minimum `sort_key`, as `leader`."""
    distinct_df = stage_as_parquet(
        fingerprints_df.groupBy("fingerprint").agg(
            F.min(sort_key).alias("least"), count("*").alias("rows")
        )
    )
    roots_df = connected_components(find_spanning_edges(distinct_df, grid)).toDF(
        "fingerprint", "root"
    )
    membership_df = stage_as_parquet(
        distinct_df.join(roots_df, "fingerprint", "left").withColumn(
            "root", coalesce("root", "fingerprint")
        )
    )
    components_df = membership_df.groupBy("root").agg(
        F.min("least").alias("leader"), F.sum("rows").alias("rows")
    )
    duplicate_components_df = stage_as_parquet(
        components_df.filter(col("rows") > 1).drop("rows")
    )
    return stage_as_parquet(
        lookup_join(
            membership_df, duplicate_components_df, "root", ["fingerprint"]
        ).select("fingerprint", "leader")
    )


def _compute_fingerprints(texts: list[bytes], width: int) -> np.ndarray:
    votes = np.zeros((len(texts), 64), np.int64)
    for text_votes, text in zip(votes, texts):
        for hashes in shingle_hashes(text, width):
            bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(
                -1, 64
            )
            text_votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(hashes)
    return np.packbits(votes > 0, axis=1, bitorder="little").view("<i8").ravel()
