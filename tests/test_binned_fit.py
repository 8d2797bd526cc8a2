"""Tests for histogram-based boosting on large training sets, with MLlib as the reference. All data is synthetic."""

from collections.abc import Callable
from dataclasses import replace
from functools import partial
from unittest.mock import Mock
from uuid import uuid4

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame

from tests.support import assert_same_rows
from tillroll.models import binned_rows, boosting, shapley
from tillroll.models.boosting import BoostedTrees, read_tree_nodes
from tillroll.models.churn import CHURN_BOOSTING, FEATURES, ChurnModel, cross_validate
from tillroll.models.forecast import FORECAST_BOOSTING


def customers(spark, num_rows: int) -> DataFrame:
    """Generate customers with constant, low- and high-cardinality features. Those with over five orders never churn."""
    feature_exprs = [
        f"pmod(xxhash64(id, {index}), 100000) / 100 AS {name}"
        for index, name in enumerate(FEATURES)
    ]
    feature_exprs[0], feature_exprs[2] = (
        "pmod(xxhash64(id), 8) AS frequency",
        "1 AS unique_products",
    )
    return (
        spark.range(num_rows, numPartitions=2)
        .selectExpr("id AS customer_id", *feature_exprs)
        .selectExpr(
            "*",
            "int(frequency <= 5 AND monetary + lifespan_days > pmod(hash(customer_id), 1500)) AS churned",
            "exp(monetary / 200) * frequency + pmod(hash(customer_id), 90) AS revenue",
        )
    )


def count_completed_tasks(spark, action: Callable[[], object]) -> int:
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return sum(
        stage.numCompletedTasks
        for stage in map(tracker.getStageInfo, stage_ids)
        if stage
    )


@pytest.mark.parametrize(
    ("estimator", "label", "settings"),
    [
        (GBTClassifier, "churned", replace(CHURN_BOOSTING, trees=3)),
        (GBTClassifier, "churned", replace(CHURN_BOOSTING, trees=34, depth=1)),
        (GBTRegressor, "revenue", replace(FORECAST_BOOSTING, trees=3)),
        (
            GBTRegressor,
            "revenue",
            replace(FORECAST_BOOSTING, trees=32, depth=1, bins=300),
        ),
    ],
)
def test_binned_trees_match_mllib(
    spark, tmp_path, monkeypatch, estimator, label, settings
):
    df = customers(spark, 12_000)
    fit = partial(
        BoostedTrees.fit, estimator, df, ["customer_id"], FEATURES, label, settings
    )
    expected = fit()
    expected.save(spark, f"{tmp_path}/mllib")
    monkeypatch.setattr(boosting, "LEAST_BINNED_ROWS", 1)
    monkeypatch.setattr(binned_rows, "LEAST_TASK_ROWS", 4_000)
    fit().save(spark, f"{tmp_path}/binned")
    binned = BoostedTrees.load(spark, f"{tmp_path}/binned")
    assert_same_rows(
        read_tree_nodes(spark, f"{tmp_path}/binned"),
        read_tree_nodes(spark, f"{tmp_path}/mllib"),
    )
    assert_same_rows(
        binned.predict(df, "prediction"), expected.predict(df, "prediction")
    )
    np.testing.assert_allclose(
        binned.model.featureImportances.toArray(),
        expected.model.featureImportances.toArray(),
    )


def test_large_regression_fit_runs_one_task_per_tree_level(spark):
    fit = partial(
        BoostedTrees.fit,
        GBTRegressor,
        customers(spark, 200_000),
        ["customer_id"],
        FEATURES,
        "revenue",
    )
    one_tree_tasks, two_tree_tasks = (
        count_completed_tasks(spark, partial(fit, replace(FORECAST_BOOSTING, trees=n)))
        for n in (1, 2)
    )
    assert two_tree_tasks - one_tree_tasks == FORECAST_BOOSTING.depth


def test_rows_per_task_are_bounded():
    assert all(
        10**power / binned_rows.compute_tasks_per_pass(10**power, 12)
        <= binned_rows.MOST_TASK_ROWS
        for power in range(12)
    )


def test_concurrent_binned_cross_validation_matches_mllib(spark, monkeypatch):
    validate = partial(
        cross_validate, customers(spark, 4_000), replace(CHURN_BOOSTING, trees=2)
    )
    expected = validate().collect()
    monkeypatch.setattr(boosting, "LEAST_BINNED_ROWS", 1)
    assert_same_rows(validate(), expected)


def test_binned_model_shapley_values_match_mllib(spark, tmp_path, monkeypatch):
    df = customers(spark, 4_000)
    settings = replace(CHURN_BOOSTING, trees=2)
    ChurnModel.fit(df, settings).save(spark, f"{tmp_path}/mllib")
    monkeypatch.setattr(boosting, "LEAST_BINNED_ROWS", 1)
    ChurnModel.fit(df, settings).save(spark, f"{tmp_path}/binned")
    assert_same_rows(
        *[
            shapley.explain(customers(spark, 50), f"{tmp_path}/{name}")
            for name in ("binned", "mllib")
        ]
    )


def test_large_churn_fit_runs_one_task_per_tree_level(spark):
    fit = partial(ChurnModel.fit, customers(spark, 200_000))
    one_tree_tasks, two_tree_tasks = (
        count_completed_tasks(spark, partial(fit, replace(CHURN_BOOSTING, trees=n)))
        for n in (1, 2)
    )
    assert two_tree_tasks - one_tree_tasks == CHURN_BOOSTING.depth


def test_parallelism_is_split_across_folds(spark, monkeypatch):
    partition_counts = set()
    original_histograms = binned_rows.BinnedRows.histograms

    def histograms_spy(binned, *args):
        partition_counts.add(binned._packed.getNumPartitions())
        return original_histograms(binned, *args)

    monkeypatch.setattr(boosting, "LEAST_BINNED_ROWS", 1)
    monkeypatch.setattr(binned_rows, "LEAST_TASK_ROWS", 10)
    monkeypatch.setattr(binned_rows.BinnedRows, "histograms", histograms_spy)
    cross_validate(
        customers(spark, 400), replace(CHURN_BOOSTING, trees=1, depth=1), folds=2
    )
    assert partition_counts == {spark.sparkContext.defaultParallelism // 2}


@pytest.mark.parametrize(
    ("width", "size", "passes"), [(8, 32, 4), (5, 7, 3), (1, 32, 1), (3, 256, 3)]
)
def test_histograms_pair_features_with_few_bins(monkeypatch, width, size, passes):
    rng = np.random.default_rng(0)
    bins = rng.integers(size, size=(width, 500), dtype=np.uint8)
    labels = rng.normal(size=500)
    sampled = rng.integers(2, size=500, dtype=np.uint32)
    monkeypatch.setattr(np, "bincount", Mock(wraps=np.bincount))
    (histogram,) = binned_rows._compute_histograms(
        {1: (0, 3)}, [3], 0, False, size, (bins, labels, sampled, np.zeros(500))
    )
    bin_mask = (
        (bins[:, None] == np.arange(size)[:, None]) & (sampled == 1) & (bins[0] > 3)
    )
    np.testing.assert_allclose(
        histogram, [bin_mask.sum(axis=2), bin_mask @ labels], rtol=0, atol=1e-12
    )
    assert np.bincount.call_count == 2 * passes
