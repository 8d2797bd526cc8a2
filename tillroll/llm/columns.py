"""Column expressions shared by the text operators. All of them run in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    btrim,
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    regexp_replace,
    split,
    transform,
    xxhash64,
)

WHITESPACE = " \t\n\x0b\x0c\r"


def text_or_empty(column: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 sequences with U+FFFD."""
    return coalesce(make_valid_utf8(column), lit(""))


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace, dropping empty strings."""
    return array_remove(split(regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def split_lines(text: Column) -> Column:
    return split(text, "\n")


def trim_whitespace(text: Column) -> Column:
    return btrim(text, lit(WHITESPACE))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` uses it for each element of an array."""
    return transform(array(value), lambda x: body(x))[0]


def row_key() -> Column:
    """Build a non-null join key from `doc_id` and a hash of the text."""
    return concat_ws(
        ":", col("doc_id").cast("string"), xxhash64(text_or_empty()).cast("string")
    )


def row_salt() -> Column:
    """Return a `salt` column that is unique even for duplicate rows. Stage it before use so it is stable on retry."""
    return monotonically_increasing_id().alias("salt")


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the `text` column and recompute `n_chars` if present."""
    updated_df = docs.withColumn("text", text)
    if "n_chars" not in docs.columns:
        return updated_df
    return updated_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )
