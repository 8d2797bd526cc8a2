"""Named queries, called as `query(spark, data_dir)`, that run each operator on its full table with default settings.

Large outputs are returned as lengths and digests, which is enough to compare two runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import crc32, lower, lpad, sha2

from tillroll.llm import bpe, line_dedup, packing, quality, simhash
from tillroll.llm.corpus import (
    held_out,
    read_documents,
    read_labels,
    resolve_tokenizer_path,
)
from tillroll.llm.language_id import LanguageModel
from tillroll.llm.toxicity import ToxicityModel

BYTE_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1

QUALITY_COUNTS_SQL = r"""
WITH split AS (
    SELECT doc_id, text, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(text, chr(10)), lambda l: regexp_matches(l, '[^\x20\x09-\x0D]')) AS lines
    FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents)
), numbered AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), runs AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS run
    FROM numbered WINDOW w AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM runs WHERE run IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place) AS places
    FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS place FROM repeated) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       length(regexp_replace(text, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(places, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""

WITHOUT_BOILERPLATE_SQL = r"""
WITH lines AS (
    SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents)
), marked AS (
    SELECT *, bare <> '' AND count(DISTINCT source) OVER (PARTITION BY bare) >= 5 AS shared
    FROM (SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS bare FROM lines)
), rebuilt AS (
    SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT shared), '') AS text,
           count(*) AS n_lines, count(*) FILTER (shared) AS n_removed
    FROM marked GROUP BY doc_id
)
SELECT doc_id, rebuilt.text, coalesce(n_lines, 0) AS n_lines, coalesce(n_removed, 0) AS n_removed
FROM documents LEFT JOIN rebuilt USING (doc_id)
"""


def assess_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text counts and whether it passes the thresholds for its language and source."""
    return quality.assess_quality(read_documents(spark, data_dir))


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the minimum id in its near-duplicate component."""
    components = simhash.near_duplicate_components(read_documents(spark, data_dir))
    return components.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs = read_documents(spark, data_dir)
    model = ToxicityModel.fit(docs, read_labels(spark, data_dir).filter(~held_out()))
    return model.score(docs).select(
        "doc_id", held_out().alias("held_out"), "score", "predicted"
    )


def pack_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each tokenized document chunk in the training sequences."""
    return build_packing_manifest(read_documents(spark, data_dir))


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Return the packed document chunks, with a checksum in place of their token ids."""
    checksum = crc32("ids").alias("ids_crc32")
    packed_df = packing.pack_documents(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT, keep=checksum
    )
    return packed_df.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def build_training_sequences(docs: DataFrame) -> DataFrame:
    """Return the padded token ids of the sequences described by `build_packing_manifest`."""
    return packing.assemble_sequences(
        packing.pack_documents(
            docs, resolve_tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT
        )
    )


def strip_corpus_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in five or more sources from each document's text."""
    return line_dedup.strip_boilerplate(read_documents(spark, data_dir))


def round_trip_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token count, with digests of the token ids and decoded text."""
    codec = bpe.BpeCodec.from_file(resolve_tokenizer_path(BYTE_TOKENIZER))
    return bpe.round_trip_documents(read_documents(spark, data_dir), codec).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the held-out documents."""
    docs = read_documents(spark, data_dir)
    predictions = LanguageModel.fit(docs.filter(~held_out())).identify(docs)
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "ambiguous"
    )
