import duckdb

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    prose,
    make_document_rows,
    read_pandas_table,
)
from tests.support import assert_same_rows
from tillroll.llm import queries
from tillroll.llm.line_dedup import (
    BoilerplateSettings,
    find_boilerplate_lines,
    strip_boilerplate,
    without_boilerplate,
)


def test_query_matches_sql(spark, medium_shop):
    with duckdb.connect() as connection:
        connection.register("documents", read_pandas_table(medium_shop))
        expected = connection.sql(queries.WITHOUT_BOILERPLATE_SQL).fetchall()
    assert sum(row[-1] for row in expected) > 100
    assert_same_rows(queries.strip_corpus_boilerplate(spark, medium_shop), expected)


def test_boilerplate_is_detected_by_distinct_sites_not_frequency(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    unchanged = [
        *make_document_rows(["house style\nhouse style"] * 40, 100, source="one site"),
        *make_document_rows(["on four sites"] * 4, 200),
        (204, "on four sites", "en", None, 13),
        *[
            (*row[:4], None if row[1] is None else len(row[1]))
            for row in EDGE_CASE_ROWS
        ],
    ]
    rows = [
        *make_document_rows(f"banner\n{prose(n)}\n\n banner\r" for n in range(5)),
        (None, "banner", None, None, 6),
    ]
    expected = [
        *make_document_rows(f"{prose(n)}\n" for n in range(5)),
        (None, "", None, None, 0),
    ]
    assert_same_rows(
        without_boilerplate(create_documents_df(spark, rows + unchanged)),
        create_documents_df(spark, expected + unchanged),
    )


def test_lines_near_the_threshold_are_counted_exactly(spark):
    site_counts = [20, *range(290, 311), 900]
    texts = [
        "\n".join(f"on {n_sites} sites" for n_sites in site_counts if site < n_sites)
        for site in range(900)
    ]
    low_precision_settings = BoilerplateSettings(least_sites=300, sketch_bits=6)
    boilerplate_lines = find_boilerplate_lines(
        create_documents_df(spark, make_document_rows(texts)), low_precision_settings
    ).collect()
    assert sorted(row.sites for row in boilerplate_lines if row.exact) == list(
        range(300, 311)
    )
    assert len(boilerplate_lines) == 12


def test_handles_null_text_and_empty_table(spark):
    assert_same_rows(
        strip_boilerplate(create_documents_df(spark, make_document_rows([None, ""]))),
        [(0, None, 0, 0), (1, "", 1, 0)],
    )
    assert strip_boilerplate(create_documents_df(spark, [])).count() == 0
