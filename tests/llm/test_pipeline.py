from zlib import crc32

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    prose,
    make_document_rows,
)
from tillroll.sources.publishing import read_published
from tillroll.sources.scratch import stage_as_parquet


def collect_results(spark, rows: list[tuple]) -> dict[str, list]:
    docs = create_documents_df(spark, rows)
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        input_df = docs
        docs = stage_as_parquet(stage(spark, docs, ""))
        assert name == "packing" or docs.dtypes == input_df.dtypes
        results[name] = docs.collect()
    return results


def test_each_stage_applies_its_transformation(spark):
    original = prose(50, 3000)
    # The password is a dummy test value.
    texts = [
        *(f"{prose(n)}\nshared footer" for n in range(6)),
        original,
        original + " more",
        "too short",
    ]
    results = collect_results(
        spark,
        make_document_rows([*texts, f"{prose(60)} password=notreal12345"])
        + EDGE_CASE_ROWS,
    )
    texts = {
        name: {row.doc_id: row.text for row in rows}
        for name, rows in results.items()
        if name != "packing"
    }

    assert set(texts["quality_rules"]) == {*range(8), 9, 909, 950, 951, 952, None}
    assert texts["line_dedup"][0] == prose(0) and len(results["line_dedup"]) == len(
        results["quality_rules"]
    )
    assert set(texts["line_dedup"]) - set(texts["simhash_near_dedup"]) == {7}
    assert len(results["simhash_near_dedup"]) == len(results["line_dedup"]) - 2
    assert texts["secret_scans"][9].endswith("password=[REDACTED]")
    assert all(row.n_chars == len(row.text) for row in results["secret_scans"])
    assert {row.doc_id for row in results["packing"]} == set(texts["secret_scans"])


def test_packs_one_copy_of_each_heavily_duplicated_document(spark):
    originals = [f"{prose(70)}\n{prose(71)}", prose(72)]
    texts = [
        *[originals[0]] * 5,
        *[f"{originals[1]}\nshared footer"] * 20,
        *(f"{prose(n)}\nshared footer" for n in range(4)),
    ]
    results = collect_results(spark, make_document_rows(texts))
    expected = {
        0: originals[0],
        5: originals[1],
        **{25 + n: prose(n) for n in range(4)},
    }
    assert {row.doc_id: row.text for row in results["secret_scans"]} == expected
    assert {row.doc_id for row in results["packing"] if row.doc_tokens > 100} == set(
        expected
    )


def test_empty_table(spark):
    assert not any(collect_results(spark, []).values())


def test_cli_packs_most_documents_into_sequences_matching_manifest(
    spark, small_shop, tmp_path
):
    corpus_pipeline.main([small_shop, str(tmp_path), "--sequences"])
    manifest, sequences = (
        read_published(spark, str(tmp_path / name)).toPandas()
        for name in ("packing", "sequences")
    )
    assert 120 < manifest.doc_id.nunique() < 190
    assert (
        manifest.groupby("doc_id").length.sum()
        == manifest.groupby("doc_id").doc_tokens.max()
    ).all()
    for piece in manifest.merge(sequences, how="left").itertuples():
        assert (
            crc32(piece.ids[4 * piece.offset : 4 * (piece.offset + piece.length)])
            == piece.ids_crc32
        )
