"""Five-stage pipeline that cleans, deduplicates and packs raw documents into training sequences.

Each stage reads the full output of the previous stage and is written to shared storage as Parquet
before the next one starts. All stages except the last preserve the input schema, including extra
columns of any name. Every stage processes texts without truncation and returns no rows for empty input.

    spark-submit --conf spark.checkpoint.dir=SCRATCH corpus_pipeline.py TABLES OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.corpus import read_documents
from tillroll.llm.line_dedup import BoilerplateSettings, without_boilerplate
from tillroll.llm.quality import filter_by_quality
from tillroll.llm.queries import build_packing_manifest, build_training_sequences
from tillroll.llm.secret_scan import SecretScanner, redact_secrets
from tillroll.llm.simhash import drop_near_duplicates
from tillroll.session import build_session
from tillroll.sources.publishing import publish, read_published
from tillroll.sources.scratch import new_scratch_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that violate the quality thresholds for their language and source.

    Null and empty texts are dropped. A null language or source forms its own group, and a null ID has
    no effect. Thresholds are inclusive, and duplicate rows are either all kept or all dropped.
    """
    return filter_by_quality(docs)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in at least five sources and five distinct texts, and update `n_chars`.

    All rows are preserved, including duplicates, rows with a null ID and rows left empty. Null text
    stays null, and null sources do not count toward the source threshold. Identical texts count once,
    so a widely copied document does not have its own content removed as boilerplate.
    """
    return without_boilerplate(docs, BoilerplateSettings(copies_count_once=True))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID (nulls last) in each near-duplicate cluster.

    Null and empty texts form a single cluster. Only one row is kept among duplicates or other ties.
    """
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a redaction marker, merging overlapping matches, and update `n_chars`.

    All rows are preserved, including duplicates, and nulls stay null.
    """
    return redact_secrets(docs, SecretScanner().primed_from(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack their pieces into sequences, ordering equal-length pieces by ID.

    Null or empty text yields only the end-of-document token. Duplicates and rows with a null ID are all packed.
    """
    return build_packing_manifest(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_shared_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("secret_scans", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents table in `sf_dir` and return the final stage's output.

    Each output is published under its stage name in `output_dir`, which defaults to a scratch path.
    """
    docs = read_documents(spark, sf_dir)
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        docs = publish(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Clean, deduplicate and pack a corpus."
    )
    parser.add_argument("tables", help="folder that holds documents.parquet")
    parser.add_argument("output", help="folder for each stage's result")
    parser.add_argument(
        "--sequences",
        action="store_true",
        help="also write the padded token ids of each sequence",
    )
    args = parser.parse_args(argv)
    spark = build_session()
    run(spark, args.tables, args.output)
    if args.sequences:
        cleaned_df = read_published(spark, f"{args.output}/secret_scans")
        publish(build_training_sequences(cleaned_df), f"{args.output}/sequences")


if __name__ == "__main__":
    main()
