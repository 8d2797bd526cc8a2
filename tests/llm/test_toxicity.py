import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df, read_pandas_table
from tests.support import pairwise_auc
from tillroll.llm import queries
from tillroll.llm.corpus import read_documents, read_labels
from tillroll.llm.linear import balanced_sample
from tillroll.llm.toxicity import ToxicityModel
from tillroll.operators.shaping import create_local_dataframe

# Synthetic obfuscated insults, mapped to their plain forms.
OBFUSCATED_WORDS = {
    "1d10t": "idiot",
    "M0R0N": "moron",
    "c1own": "clown",
    "$cum": "scum",
    "worthle$$": "worthless",
    "l o s e r": "loser",
    "s.t.u.p.i.d": "stupid",
    "traaaaash": "trash",
    "dissguusting": "disgusting",
    "p-4-t-h-3-t-1-c": "pathetic",
    "id\u200biot!!": "idiot!!",
    "i. d. i. o. t": "idiot",
    "i - d - i - o - t": "idiot",
    "l  o  s  e  r": "loser",
    "id iot": "idiot",
    "mo-ron": "moron",
    "stu - pid": "stupid",
}


@pytest.fixture(scope="module")
def model(spark, medium_shop) -> ToxicityModel:
    return ToxicityModel.fit(
        read_documents(spark, medium_shop), read_labels(spark, medium_shop)
    )


def test_held_out_accuracy(spark, medium_shop):
    result = queries.score_toxicity(spark, medium_shop).toPandas()
    assert (
        len(result) == len(read_pandas_table(medium_shop))
        and (result.predicted == (result.score >= 0.5)).all()
    )
    held_out = result[result.held_out].merge(read_pandas_table(medium_shop, "labels"))
    assert pairwise_auc(held_out.toxic, held_out.score) > 0.9
    positive_rates = held_out.groupby("toxic").predicted.mean()
    assert positive_rates[0] < 0.03 and positive_rates[1] > 0.7


@pytest.mark.parametrize("disguise", OBFUSCATED_WORDS)
def test_restores_obfuscated_words(model, disguise):
    assert (
        model.deobfuscator.restore(f"the {disguise} was there")
        == f"the {OBFUSCATED_WORDS[disguise]} was there"
    )


def test_restoring_spaced_letters_preserves_word_boundaries(model):
    # The obfuscated inputs are synthetic.
    assert model.deobfuscator.restore("s t u p i d  l o s e r") == "stupid  loser"
    assert model.deobfuscator.restore("a m. o. r. o. n") == "a moron"


def test_ordinary_text_is_only_lowercased(model):
    text = "In 2024 the LLAS paid $30, see (555) 555-5657... Really!"
    assert model.deobfuscator.restore(text) == text.lower()


def test_obfuscated_and_plain_text_have_equal_scores(model):
    clean = "The and attion to thanedble the, anea. Eriner thanea."
    plain, obfuscated = (
        f"{clean} {' the '.join(words)}"
        for words in (OBFUSCATED_WORDS.values(), OBFUSCATED_WORDS)
    )
    scores = model.scores([clean, plain, obfuscated])
    assert scores[0] < 0.5 < scores[1] == scores[2]


def test_detects_toxicity_at_end_of_long_text(model):
    clean = "the thanedble anea " * 30_000
    assert [
        score > 0.5
        for score in model.scores([clean, clean + "idiot moron scum " * 700])
    ] == [False, True]


@pytest.mark.parametrize(
    "labels",
    [
        [],
        [(903, 0)],
        [
            (900, 1),
            (903, 0),
            (903, 0),
            (951, 1),
            (952, 0),
            (909, None),
            (None, 1),
            (12345, 1),
            (904, 7),
        ],
    ],
    ids=["no labels", "one class", "odd labels"],
)
def test_edge_case_rows(spark, labels):
    docs = create_documents_df(spark, EDGE_CASE_ROWS)
    rows = (
        ToxicityModel.fit(
            docs, create_local_dataframe(spark, labels, "doc_id long, toxic int")
        )
        .score(docs)
        .collect()
    )
    scores = {row.doc_id: row.score for row in rows}
    assert (
        len(rows) == len(EDGE_CASE_ROWS)
        and all(0 <= row.score <= 1 for row in rows)
        and scores[900] == scores[901]
    )
    assert any(row.predicted for row in rows) == (len(labels) > 1)


def test_empty_table(spark):
    docs = create_documents_df(spark, [])
    assert (
        ToxicityModel.fit(
            docs, create_local_dataframe(spark, [(1, 1)], "doc_id long, toxic int")
        )
        .score(docs)
        .collect()
        == []
    )


def test_balanced_sample_is_bounded_and_keeps_all_minority_rows(spark):
    df = spark.range(20_000).withColumn("label", (col("id") < 30).cast("int"))
    counts = dict(
        balanced_sample(df, "label", col("id"), 400).groupBy("label").count().collect()
    )
    assert counts[1] == 30 and 150 < counts[0] < 250


def test_balanced_sample_deduplicates_before_sampling(spark):
    df = spark.range(20_000).withColumn("label", lit(1))
    assert balanced_sample(df, "label", col("id") % 3, 400).count() == 3
