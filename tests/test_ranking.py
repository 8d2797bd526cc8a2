"""Tests for distributed ranking, quintiles, splits, histograms and rounding against pandas, NumPy and Decimal."""

from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, desc, expr

from tests.support import assert_same_rows
from tillroll.functions.money import rounded_money_mean, round_half_even
from tillroll.operators.histogram import histogram
from tillroll.operators.ranking import number_rows, with_running_totals
from tillroll.operators.rfm import with_rfm_scores
from tillroll.operators.sampling import stratified_folds, stratified_split
from tillroll.operators.shaping import create_local_dataframe


def test_row_numbers_are_consecutive_across_range_partitions(spark):
    df = spark.range(1000, numPartitions=5).withColumn(
        "value", expr("if(id % 3 = 0, 0, id * 37 % 101)")
    )
    numbered_df, row_count = number_rows(
        df, [desc("value"), "id"], "position", start=2**40
    )
    sorted_pdf = numbered_df.toPandas().sort_values(
        ["value", "id"], ascending=[False, True]
    )
    assert row_count == 1000
    assert sorted_pdf.position.tolist() == list(range(2**40, 2**40 + 1000))
    assert numbered_df.rdd.getNumPartitions() > 1


def test_running_totals_handle_skewed_group(spark):
    df = spark.range(600).selectExpr(
        "if(id % 10 = 0, string(id % 7), 'hot') AS name", "id", "id % 5 AS n"
    )
    totals_pdf = (
        with_running_totals(df, "name", [desc("id")], ["n"])
        .toPandas()
        .sort_values("id", ascending=False)
    )
    assert len(totals_pdf) == 600
    assert totals_pdf.n_so_far.equals(totals_pdf.groupby("name").n.cumsum())
    assert totals_pdf.n_total.equals(totals_pdf.groupby("name").n.transform("sum"))


@pytest.mark.parametrize("size", [2, 7, 11, 403])
def test_quintile_scores_match_pandas(spark, size):
    rng = np.random.default_rng(size)
    customers_pdf = pd.DataFrame(
        {
            "customer_id": np.arange(size),
            "recency": rng.permutation(size) // max(1, size // 40),
            "frequency": rng.integers(1, 4, size),
            "monetary": rng.integers(-5, 50, size) / 4,
        }
    )
    scored_pdf = (
        with_rfm_scores(spark.createDataFrame(customers_pdf))
        .orderBy("customer_id")
        .toPandas()
    )
    assert (
        scored_pdf.r_score.tolist()
        == (5 - pd.qcut(customers_pdf.recency, 5, labels=False)).tolist()
    )
    for score_col, metric_col in (("f_score", "frequency"), ("m_score", "monetary")):
        ranks = customers_pdf[metric_col].rank(method="first")
        assert (
            scored_pdf[score_col].tolist()
            == (1 + pd.qcut(ranks, 5, labels=False)).tolist()
        )


def test_rfm_scores_handle_single_customer(spark):
    df = create_local_dataframe(
        spark,
        [(1, 30, 2, 9.5)],
        "customer_id bigint, recency int, frequency bigint, monetary double",
    )
    assert_same_rows(with_rfm_scores(df).drop(*df.columns), [(5, 1, 1, 7, "At Risk")])


def test_split_is_stratified_random_and_independent_of_partitioning(spark):
    customers_df = spark.range(2003).selectExpr(
        "id AS customer_id", "int(id % 7 < 2) AS churned"
    )
    split_df = stratified_split(customers_df)
    assert_same_rows(
        stratified_split(customers_df.repartition(5).orderBy(desc("customer_id"))),
        split_df,
    )
    assert stratified_split(customers_df, seed=1).exceptAll(split_df).count() > 400
    for _, group in split_df.toPandas().groupby("churned"):
        test_pdf = group[group.split == "test"]
        assert abs(len(test_pdf) - 0.2 * len(group)) <= 0.5
        assert abs((test_pdf.customer_id < 1000).mean() - 0.5) < 0.15


def test_folds_are_contiguous_id_ranges_within_each_class(spark):
    customers_df = spark.range(53).selectExpr(
        "id * 3 AS customer_id", "int(id % 4 = 0) AS churned"
    )
    for _, group in (
        stratified_folds(customers_df)
        .toPandas()
        .sort_values("customer_id")
        .groupby("churned")
    ):
        assert group.fold.tolist() == [
            5 * rank // len(group) + 1 for rank in range(len(group))
        ]


def test_histograms_match_numpy(spark):
    groups = {
        "spread": np.random.default_rng(0).normal(size=200).tolist(),
        "constant": [0.25] * 3,
    }
    rows = [(name, value) for name, values in groups.items() for value in values]
    expected = []
    for name, values in groups.items():
        counts, edges = np.histogram(values, bins=8)
        expected += [
            (name, i, float(edges[i]), float(edges[i + 1]), int(count))
            for i, count in enumerate(counts)
        ]
    assert_same_rows(
        histogram(
            create_local_dataframe(spark, rows, "name string, value double"),
            "value",
            ["name"],
            8,
        ),
        expected,
    )


def test_money_mean_rounds_half_up_without_double_rounding(spark):
    cases = [
        ("0.05", 2),
        ("-0.05", 2),
        ("1.00", 3),
        ("0.00", 5),
        ("50000000000.00", 10**13 + 1),
        ("9" * 20 + ".99", 7),
    ]
    df = create_local_dataframe(
        spark,
        [(Decimal(total), count) for total, count in cases],
        "total decimal(31,2), n bigint",
    )
    for total, count, mean in df.select(
        "*", rounded_money_mean(col("total"), col("n"))
    ).collect():
        assert mean == (total / count).quantize(Decimal("0.01"), ROUND_HALF_UP)


def test_round_half_even_matches_numpy(spark):
    df = spark.range(-2000, 2000).selectExpr("id / 1000 AS value")
    rounded_pdf = df.withColumn("rounded", round_half_even(col("value"), 2)).toPandas()
    assert rounded_pdf.rounded.equals(rounded_pdf.value.round(2))
