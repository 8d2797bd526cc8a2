import numpy as np
import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df, prose, words_in
from tillroll.llm.minhash import MinHasher, fingerprint_documents
from tillroll.operators.shaping import create_local_dataframe


def jaccard(left: str, right: str) -> float:
    a, b = (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        for words in map(words_in, (left, right))
    )
    return len(a & b) / len(a | b)


def estimate_similarities(spark, hasher: MinHasher, pairs: list[tuple]) -> np.ndarray:
    pairs_df = create_local_dataframe(spark, pairs, "a string, b string")
    fingerprints = pairs_df.select(
        hasher.fingerprint("a").alias("a"), hasher.fingerprint("b").alias("b")
    )
    return np.array(
        [
            row[0]
            for row in fingerprints.select(
                hasher.similarity(fingerprints.a, fingerprints.b)
            ).collect()
        ]
    )


@pytest.mark.parametrize("words", [12, 60, 2000])
@pytest.mark.parametrize(
    "hasher", [MinHasher(), MinHasher(bins=1024, bits=1)], ids=["4 bits", "1 bit"]
)
def test_estimates_are_unbiased_for_sparse_and_full_bins(spark, hasher, words):
    pairs = [
        (prose(n, words), f"{prose(n, words * 3 // 4)} {prose(-n - 500, words // 4)}")
        for n in range(150)
    ]
    errors = estimate_similarities(spark, hasher, pairs) - [
        jaccard(*pair) for pair in pairs
    ]
    assert abs(errors.mean()) < 0.012 and errors.std() < 0.045


def test_unrelated_short_texts_have_low_similarity(spark):
    assert (
        estimate_similarities(
            spark, MinHasher(), [(f"left{n}", f"right{n}") for n in range(200)]
        ).max()
        < 0.08
    )


def test_null_and_blank_texts_match_only_each_other(spark):
    similarities = estimate_similarities(
        spark,
        MinHasher(),
        [(None, " \n"), ("Same  words", "same words"), (None, "word")],
    )
    assert list(similarities[:2]) == [1, 1] and 0 <= similarities[2] < 0.08


def test_fingerprint_is_independent_of_other_rows(spark):
    actual = fingerprint_documents(create_documents_df(spark, EDGE_CASE_ROWS)).collect()
    expected = [
        (row[0], MinHasher().fingerprints([(row[1] or "").encode()])[0].tolist())
        for row in EDGE_CASE_ROWS
    ]
    assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)
    assert {len(row.fingerprint) for row in actual} == {16}


def test_empty_table(spark):
    assert fingerprint_documents(create_documents_df(spark, [])).collect() == []


def test_rejects_fingerprint_size_not_aligned_to_64_bits():
    with pytest.raises(ValueError, match="whole 64-bit words"):
        MinHasher(bins=10)
