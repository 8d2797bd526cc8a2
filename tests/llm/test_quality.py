from collections import Counter

import duckdb

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    prose,
    make_document_rows,
    read_pandas_table,
    words_in,
)
from tests.support import assert_same_rows, physical_plan
from tillroll.llm import queries
from tillroll.llm.quality import COUNT_COLUMNS, assess_quality, filter_by_quality


def reference_quality_counts(text: str | None) -> tuple:
    words = words_in(text)
    lines = [line for line in (text or "").split("\n") if words_in(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 2 * n_repeated > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        base_failed,
    )


def table_like(seed: int) -> str:
    return prose(seed).replace(" ", " | ")


def test_counts_match_sql_and_decisions_match_labels(spark, medium_shop):
    quality_df = queries.assess_document_quality(spark, medium_shop)
    with duckdb.connect() as connection:
        connection.register("documents", read_pandas_table(medium_shop))
        expected = connection.sql(queries.QUALITY_COUNTS_SQL).fetchall()
    assert_same_rows(
        quality_df.select("doc_id", *COUNT_COLUMNS, "base_failed"), expected
    )
    labelled = quality_df.toPandas().merge(read_pandas_table(medium_shop, "labels"))
    assert (labelled.kept == ((labelled.quality == 1) & ~labelled.base_failed)).all()
    assert "Python" not in physical_plan(quality_df)


def test_edge_case_counts_match_reference(spark):
    quality_df = assess_quality(create_documents_df(spark, EDGE_CASE_ROWS))
    expected = [(row[0], *reference_quality_counts(row[1])) for row in EDGE_CASE_ROWS]
    assert_same_rows(
        quality_df.drop("broken_rules"), [(*row, not row[-1]) for row in expected]
    )


def test_thresholds_depend_on_language_and_source(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rows = [
        *make_document_rows(map(prose, range(300)), 0, source="news"),
        *make_document_rows(map(table_like, range(60)), 300, source="tables"),
        *[
            (1000 + n, table_like(99), "en", source, 1)
            for n, source in enumerate(["news", "tables", "tiny", None])
        ],
        (1004, table_like(99), "rare", "tables", 1),
        (1005, prose(7) + " & co", "en", "news", 1),
    ]
    results = assess_quality(create_documents_df(spark, rows)).collect()
    assert {row.doc_id for row in results if not row.kept} == {1000, 1002, 1003, 1004}
    assert all("symbols" in row.broken_rules for row in results if not row.kept)


def test_outlier_thresholds_use_higher_quantiles_when_quartiles_are_zero(spark):
    def make_repetitive_texts(seed: int) -> list[str]:
        lines = [f"{prose(seed + n, 20)}\nok" for n in range(8)] + ["ok"] * 4
        return [
            "\n".join(lines),
            f"{prose(seed, 22)} {prose(seed + 1, 56)} {prose(seed, 22)}",
        ]

    # Each seed yields two synthetic texts: one with 55% duplicate lines and one with 44% repeated words.
    songs = [text for seed in range(40) for text in make_repetitive_texts(seed)]
    rows = [
        *make_document_rows(
            [*make_repetitive_texts(0), prose(7) + " & co", *map(prose, range(1300))],
            source="news",
        ),
        *make_document_rows([*songs, *map(prose, range(1300))], 2000, source="songs"),
    ]
    violations = {
        row.doc_id: row.broken_rules
        for row in assess_quality(create_documents_df(spark, rows)).collect()
        if not row.kept
    }
    assert (
        set(violations) == {0, 1}
        and "duplicate_lines" in violations[0]
        and violations[1] == "repeated_words"
    )


def test_filter_preserves_all_columns(spark):
    docs = create_documents_df(spark, EDGE_CASE_ROWS)
    filtered_df = filter_by_quality(docs)
    assert filtered_df.columns == docs.columns
    assert_same_rows(
        filtered_df,
        [row for row in docs.collect() if not reference_quality_counts(row.text)[-1]],
    )


def test_empty_table(spark):
    assert assess_quality(create_documents_df(spark, [])).count() == 0
