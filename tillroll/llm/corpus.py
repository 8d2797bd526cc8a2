"""Readers for the corpus tables, and the train/holdout split."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from tillroll.operators.sizing import repartition_if_small
from tillroll.sources.tables import get_table_path

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, quality bigint, toxic bigint"
CONVERSATIONS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table. Per-row processing is expensive, so small inputs are repartitioned to use all cores."""
    return repartition_if_small(
        spark.read.schema(DOCUMENTS_SCHEMA).parquet(
            get_table_path(data_dir, "documents")
        ),
        "doc_id",
    )


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(LABELS_SCHEMA).parquet(get_table_path(data_dir, "labels"))


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(CONVERSATIONS_SCHEMA).parquet(
        get_table_path(data_dir, "conversations")
    )


def held_out() -> Column:
    """Flag the 20% holdout set, which must never be used for training. False if `doc_id` is null."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return a tokenizer file's path on the submitting machine. `tokenizer_dir` defaults to $TOKENIZER_DIR."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {filename}")
    return os.path.join(tokenizer_dir, filename)
