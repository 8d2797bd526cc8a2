import random
from zlib import crc32

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    make_document_rows,
    read_pandas_table,
)
from tillroll.llm import queries
from tillroll.llm.language_id import LanguageModel, make_codewords

LANGUAGES = [f"l{number:02}" for number in range(12)]


def generate_text(language: str, seed: int, n_words: int = 40) -> str:
    """Generate text in a synthetic language, defined by twenty syllables sampled from a shared alphabet."""
    language_rng = random.Random(language)
    text_rng = random.Random(seed)
    syllables = [
        language_rng.choice("bcdfghjklmnprstvz") + language_rng.choice("aeiouy")
        for _ in range(20)
    ]
    return " ".join(
        "".join(text_rng.choices(syllables, k=text_rng.randint(1, 3)))
        for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    rows = [
        row
        for lang in LANGUAGES
        for row in make_document_rows(
            (generate_text(lang, n) for n in range(25)), lang=lang
        )
    ]
    invalid_rows = [(1, "no language", None, None, 1), (2, "123", "digits", None, 1)]
    return LanguageModel.fit(create_documents_df(spark, rows + invalid_rows))


def test_held_out_accuracy(spark, medium_shop):
    result = (
        queries.predict_languages(spark, medium_shop)
        .toPandas()
        .merge(read_pandas_table(medium_shop))
    )
    assert list(result.held_out) == [
        crc32(str(doc_id).encode()) % 5 == 0 for doc_id in result.doc_id
    ]
    held_out = result[result.held_out]
    assert (held_out.lang_pred == held_out.lang).mean() > 0.98
    assert result.score.between(0, 1).all() and result.ambiguous.mean() < 0.03


@pytest.mark.parametrize("classes", [2, 3, 4, 6, 7, 12, 100])
def test_hamming_distance_exceeds_half_the_codeword_length(classes):
    codewords = make_codewords(classes)
    distances = (codewords[:, None] != codewords).sum(axis=2)[
        ~np.eye(classes, dtype=bool)
    ]
    assert (
        2 * distances.min() > codewords.shape[1]
        and (np.ptp(codewords, axis=0) == 2).all()
    )


def test_predicts_each_language_and_flags_ambiguous_mixed_text(model):
    assert model.languages == LANGUAGES
    predictions = model.predict([generate_text(lang, 999) for lang in LANGUAGES])
    assert [(lang, ambiguous) for lang, _, ambiguous in predictions] == [
        (lang, False) for lang in LANGUAGES
    ]
    mixed_preds = model.predict(
        [
            f"{generate_text('l01', 1, n)} {generate_text('l02', 2, 200 - n)}"
            for n in range(0, 201, 4)
        ]
    )
    assert {lang for lang, _, _ in mixed_preds} == {"l01", "l02"}
    assert (
        any(ambiguous for _, _, ambiguous in mixed_preds)
        and not mixed_preds[0][2]
        and not mixed_preds[-1][2]
    )


def test_decode_corrects_three_bit_errors_and_scores_ties_uniformly(model):
    margins = 4 * model.codewords
    margins[:, [0, 5, 9]] *= -1
    assert list(model.decode(margins).argmax(axis=1)) == list(range(12))
    assert model.decode(np.zeros((1, 15))) == pytest.approx(1 / 12)


def test_edge_case_rows(spark, model):
    rows = model.identify(create_documents_df(spark, EDGE_CASE_ROWS)).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and all(0 <= row.score <= 1 for row in rows)
    assert {row.doc_id for row in rows if row.lang_pred == "und"} == {
        900,
        901,
        902,
        905,
        None,
    }
    assert model.identify(create_documents_df(spark, [])).collect() == []


def test_fit_on_empty_or_single_language_corpus(spark):
    assert LanguageModel.fit(create_documents_df(spark, [])).predict(["word"]) == [
        ("und", 0.0, True)
    ]
    assert LanguageModel.fit(create_documents_df(spark, EDGE_CASE_ROWS)).predict(
        ["word"]
    ) == [("en", 1.0, False)]
