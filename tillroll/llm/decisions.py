"""Join decisions computed from hashes alone back to the source documents."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, struct

from tillroll.llm.columns import row_key

# Use a broadcast join for the `_MAX_HOT_KEYS` most frequent keys with at least `_MIN_HOT_KEY_ROWS` rows.
# Any other key that reaches the threshold accounts for less than 0.1% of the table.
_MIN_HOT_KEY_ROWS = 1000
_MAX_HOT_KEYS = 1000


def join_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Left join documents to decisions, returning `key`, the document as a `row` struct, and the decision columns.

    `decisions` has one row per `row_key`, with the number of `copies` that share the key. It grows
    with the corpus, so it uses a shuffle hash join, which avoids sorting the text. Only decisions for
    hot keys are broadcast, because a shuffle would cause skew by sending all of a key's rows to one task.
    """
    keyed_docs = docs.select(row_key().alias("key"), struct("*").alias("row"))
    hot_key_candidates = decisions.filter(col("copies") >= _MIN_HOT_KEY_ROWS).orderBy(
        desc("copies"), "key"
    )
    hot_keys = [row.key for row in hot_key_candidates.select("key").take(_MAX_HOT_KEYS)]
    if not hot_keys:
        return keyed_docs.join(decisions.hint("shuffle_hash"), "key", "left")
    is_hot = col("key").isin(hot_keys)
    non_skewed_df = keyed_docs.filter(~is_hot).join(
        decisions.hint("shuffle_hash"), "key", "left"
    )
    return non_skewed_df.unionByName(
        keyed_docs.filter(is_hot).join(
            broadcast(decisions.filter(is_hot)), "key", "left"
        )
    )
