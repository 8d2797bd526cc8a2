"""Small synthetic corpora and edge-case rows that every operator must handle."""

import random
import re
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillroll.llm.corpus import DOCUMENTS_SCHEMA
from tillroll.operators.shaping import create_local_dataframe

# Column names that the operators use internally, added to inputs to expose name collisions.
CONFLICTING_COLUMNS = """
    row key kept n_words group counts fences fingerprint component_id leader spans score verdict draw ids start length
    offset sequence_id removed site hashes position part status toxic _piece a.b salt copies leads rule ratio
""".split()


def prose(seed: int, words: int = 120) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("ghijklmnopqrstuvw", k=rng.randint(2, 8)))
        for _ in range(words)
    )


def words_in(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_document_rows(
    texts: Iterable[str | None],
    first_id: int = 0,
    lang: str = "en",
    source: str | None = None,
) -> list[tuple]:
    """Build document rows with consecutive IDs. Each row gets a unique source unless `source` is given."""
    return [
        (
            doc_id,
            text,
            lang,
            source or f"site{doc_id}",
            None if text is None else len(text),
        )
        for doc_id, text in enumerate(texts, first_id)
    ]


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "1234 5678 !!!",
    "no\u00a0break\u2003space\x1cand\x85more İstanbul ΟΔΟΣ 😀😀😀 漢字 e\u0301 \x00",
    "a b c a b c a b\nsame\nsame\n \n \nsame\r\n",
    "x" * 30_000,
    "\n".join(prose(seed, 60) for seed in range(1000, 2000)),
]
EDGE_CASE_ROWS = [
    *make_document_rows(EDGE_CASE_TEXTS, first_id=900),
    (950, prose(950), None, None, None),
    *[(951, prose(951), "en", "twice", 1)] * 2,
    (952, prose(952), "en", "same id", 1),
    (952, prose(953), "en", "same id", 1),
    (None, prose(954), "en", "no id", 1),
    (None, None, None, None, None),
]


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return with_conflicting_columns(
        create_local_dataframe(spark, rows, DOCUMENTS_SCHEMA).repartition(3)
    )


def with_conflicting_columns(table: DataFrame) -> DataFrame:
    return table.select(
        "*", *[lit("extra").alias(name) for name in CONFLICTING_COLUMNS]
    )


def read_pandas_table(data_dir: str, table_name: str = "documents") -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{table_name}.parquet")


def read_document_rows(data_dir: str) -> list[tuple]:
    return list(read_pandas_table(data_dir).itertuples(index=False, name=None))
