"""Tests for the churn models, using brute-force reference implementations and held-out customers."""

from datetime import date
from itertools import combinations, product
from math import comb

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from tests.support import (
    SMALL_CHURN_BOOSTING,
    assert_same_rows,
    pairwise_auc,
    query_duckdb,
)
from tillroll.cli import main
from tillroll.models import shapley
from tillroll.models.boosting import read_tree_nodes
from tillroll.models.churn import (
    FEATURES,
    REQUEST_DEFAULTS,
    ChurnModel,
    LogisticBaseline,
    cross_validate,
    forward_backtest,
)
from tillroll.operators.rfm import customer_features
from tillroll.operators.sales import filter_sales_before
from tillroll.operators.sampling import TRAIN, filter_split, stratified_split
from tillroll.plans.churn import MODEL, train_churn
from tillroll.plans.outputs import Outputs
from tillroll.queries import churn, segments, streams
from tillroll.queries.business import SALES_SQL
from tillroll.queries.customers import CUSTOMER_FEATURES_SQL, EARLIER_FEATURES_SQL
from tillroll.settings import SNAPSHOT
from tillroll.sources.publishing import get_current_version
from tillroll.sources.tables import read_table, read_tables


@pytest.fixture(scope="module")
def features(medium_shop) -> pd.DataFrame:
    return (
        query_duckdb(medium_shop, CUSTOMER_FEATURES_SQL)
        .set_index("customer_id")
        .sort_index()
    )


@pytest.fixture(scope="module")
def trained(spark, medium_shop, tmp_path_factory) -> Outputs:
    outputs = Outputs(spark, str(tmp_path_factory.mktemp("churn")))
    outputs.export(
        "customer_features",
        customer_features(read_tables(spark, medium_shop), SNAPSHOT),
    )
    train_churn(outputs, SMALL_CHURN_BOOSTING)
    return outputs


def to_pandas_by_customer(df) -> pd.DataFrame:
    return df.toPandas().set_index("customer_id", verify_integrity=True).sort_index()


def build_design_matrix(df: pd.DataFrame, train: pd.DataFrame) -> np.ndarray:
    train_features = train[list(FEATURES)]
    return np.column_stack(
        [
            np.ones(len(df)),
            (df[list(FEATURES)] - train_features.mean()) / train_features.std(ddof=0),
        ]
    )


def fit_newton_weights(train: pd.DataFrame) -> np.ndarray:
    x = build_design_matrix(train, train)
    weights = np.zeros(9)
    penalty = np.diag([0.0] + [1.0] * 8)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ weights))
        weights -= np.linalg.solve(
            (x.T * p * (1 - p)) @ x + penalty,
            x.T @ (p - train.churned) + penalty @ weights,
        )
    return weights


@pytest.mark.parametrize("shop", ["medium_shop", "awkward_shop"])
def test_logistic_weights_match_newton_solution(spark, request, shop):
    data_dir = request.getfixturevalue(shop)
    features = query_duckdb(data_dir, CUSTOMER_FEATURES_SQL)
    terms = (
        churn.churn_logistic_weights(spark, data_dir)
        .toPandas()
        .set_index("term")
        .loc[["intercept", *FEATURES]]
    )
    np.testing.assert_allclose(terms.weight, fit_newton_weights(features), atol=5e-3)
    np.testing.assert_allclose(terms.feature_mean[1:], features[list(FEATURES)].mean())
    np.testing.assert_allclose(
        terms.feature_scale[1:], features[list(FEATURES)].std(ddof=0)
    )


def test_scaling_and_baseline_are_fit_on_train_split_only(
    spark, medium_shop, features, trained
):
    scores = to_pandas_by_customer(trained.read_report("churn", "training_scores"))
    matrix = to_pandas_by_customer(churn.churn_training_matrix(spark, medium_shop))
    train = features[scores.split == "train"]
    assert matrix.split.equals(scores.split)
    np.testing.assert_allclose(
        matrix.filter(like="z_"), build_design_matrix(features, train)[:, 1:], atol=1e-9
    )
    expected = 1 / (
        1 + np.exp(-build_design_matrix(features, train) @ fit_newton_weights(train))
    )
    np.testing.assert_allclose(scores.baseline_probability, expected, atol=2e-3)


def test_training_reports_match_held_out_metrics(trained):
    def read_report(name: str) -> pd.DataFrame:
        return trained.read_report("churn", name).toPandas()

    held_out = read_report("training_scores").query("split == 'test'")
    aucs = {
        name: pairwise_auc(held_out.churned, held_out[f"{name}_probability"])
        for name in ("baseline", "boosted")
    }
    comparison = read_report("model_comparison").set_index("scorer")
    assert comparison.auc.to_dict() == pytest.approx(aucs)
    assert comparison.lift_points["boosted"] == pytest.approx(
        100 * (aucs["boosted"] - aucs["baseline"])
    )

    likelihood = held_out.boosted_probability.where(
        held_out.churned == 1, 1 - held_out.boosted_probability
    )
    curve = read_report("learning_curve").set_index("trees").log_loss
    assert len(curve) == SMALL_CHURN_BOOSTING.trees
    assert curve[SMALL_CHURN_BOOSTING.trees] == pytest.approx(
        -np.log(likelihood).mean()
    )
    for report_name in ("confusion_counts", "probability_histogram"):
        assert read_report(report_name).customers.sum() == 2 * len(held_out)
    assert (
        len(read_report("class_metrics")) == len(read_report("shapley_importance")) == 8
    )
    assert read_report("roc_points").tpr.max() == 1

    folds = read_report("cross_validation")
    assert folds.test_rows.sum() == len(read_report("training_scores"))
    np.testing.assert_allclose(
        folds[["mean_auc", "std_auc"]], [[folds.auc.mean(), folds.auc.std(ddof=0)]] * 5
    )


def test_fold_is_scored_by_model_trained_on_other_folds(features, trained):
    by_class = features.groupby("churned").churned
    fold = features[5 * by_class.cumcount() // by_class.transform("size") == 2]
    customers = trained.read_export("customer_features")
    is_held_out = col("customer_id").isin(fold.index.tolist())
    model = ChurnModel.fit(customers.where(~is_held_out), SMALL_CHURN_BOOSTING)
    auc = pairwise_auc(
        fold.churned,
        to_pandas_by_customer(
            model.score(customers.where(is_held_out))
        ).churn_probability,
    )
    reported = trained.read_report("churn", "cross_validation").where("fold = 3")
    assert_same_rows(
        reported.select("test_rows", "churned_rows", "auc"),
        [(len(fold), fold.churned.sum(), auc)],
    )
    assert reported.first().mean_auc > 0.7


def test_refit_with_different_partitioning_matches_saved_model(
    spark, configure, trained
):
    configure({"spark.sql.shuffle.partitions": "5"})
    customers = trained.read_export("customer_features").repartition(7)
    saved = ChurnModel.load(spark, trained.model_folder(MODEL))
    refitted = ChurnModel.fit(
        filter_split(stratified_split(customers), TRAIN), SMALL_CHURN_BOOSTING
    )
    expected = trained.read_report("churn", "training_scores").select(
        "customer_id", "boosted_probability"
    )
    for model in (saved, refitted):
        assert_same_rows(
            model.score(customers).select("customer_id", "churn_probability"), expected
        )
    assert saved.scaling.means == pytest.approx(refitted.scaling.means)


def test_shapley_values_match_brute_force(spark, features, trained):
    model_dir = trained.model_folder(MODEL)
    sample = features.iloc[::40]
    nodes = {
        (node.tree, node.node): node
        for node in read_tree_nodes(
            spark, get_current_version(spark, model_dir)
        ).collect()
    }
    weights = ChurnModel.load(spark, model_dir).trees.model.treeWeights
    x = sample[list(FEATURES)].to_numpy()

    def expectation(node, coalition):
        if node.left < 0:
            return node.value
        left = nodes[node.tree, node.left]
        right = nodes[node.tree, node.right]
        left_weight = (
            x[:, node.feature] <= node.threshold
            if node.feature in coalition
            else left.cover / node.cover
        )
        return left_weight * expectation(left, coalition) + (
            1 - left_weight
        ) * expectation(right, coalition)

    log_odds = {
        frozenset(coalition): sum(
            2 * weight * expectation(nodes[tree, 0], coalition)
            for tree, weight in enumerate(weights)
        )
        for size in range(9)
        for coalition in combinations(range(8), size)
    }
    expected = [
        sum(
            (log_odds[subset | {i}] - log_odds[subset]) / (8 * comb(7, len(subset)))
            for subset in log_odds
            if i not in subset
        )
        for i in range(8)
    ]
    customers = trained.read_export("customer_features").where(
        col("customer_id").isin(sample.index.tolist())
    )
    shapley_values = shapley.explain(customers, model_dir).toPandas()
    contributions = shapley_values.pivot(
        index="feature", columns="customer_id", values="contribution"
    )
    np.testing.assert_allclose(contributions.loc[list(FEATURES)], expected, atol=1e-10)
    np.testing.assert_allclose(shapley_values.base_value, log_odds[frozenset()])


def test_what_if_effects_match_brute_force(spark, trained):
    inputs = REQUEST_DEFAULTS | {
        "frequency": 1,
        "monetary": 40.0,
        "lifespan_days": 1,
        "purchase_rate": 0.9,
        "unique_products": 2,
    }
    options = [
        f"--{name.replace('_', '-')}={value}"
        for name, value in inputs.items()
        if value != REQUEST_DEFAULTS[name]
    ]
    main(["what-if", "--output", trained.root, *options])
    response = trained.read_report("what_if", "answers").first()

    coalitions = list(product([0, 1], repeat=8))
    rows = [
        (
            mask,
            *[
                float((REQUEST_DEFAULTS, inputs)[k][name])
                for k, name in zip(mask, FEATURES)
            ],
        )
        for mask in coalitions
    ]
    model = ChurnModel.load(spark, trained.model_folder(MODEL))
    scored = model.score(spark.createDataFrame(rows, ["known", *FEATURES]))
    probs = {tuple(row.known): row.churn_probability for row in scored.collect()}
    log_odds = {mask: np.log(p / (1 - p)) for mask, p in probs.items()}
    assert (response.preset_probability, response.churn_probability) == (
        probs[coalitions[0]],
        probs[coalitions[-1]],
    )
    for i, name in enumerate(FEATURES):
        gains = [
            (log_odds[(*k[:i], 1, *k[i + 1 :])] - log_odds[k]) / (8 * comb(7, sum(k)))
            for k in coalitions
            if not k[i]
        ]
        assert response[f"effect_{name}"] == pytest.approx(sum(gains), abs=1e-10)
    assert response.effect_avg_unit_price == 0 != response.effect_lifespan_days


def test_what_if_scores_request_file_and_quarantines_invalid_rows(trained, tmp_path):
    (tmp_path / "entries.csv").write_text(
        "request_id,monetary\n1,500\n1,500\n2,90\n3,1\n4,\n5,lots\n"
    )
    main(
        [
            "what-if",
            "--output",
            trained.root,
            "--requests",
            str(tmp_path / "entries.csv"),
        ]
    )
    assert_same_rows(
        trained.read_report("what_if", "answers").select("request_id"), [(1,), (2,)]
    )
    assert_same_rows(
        trained.read_report("what_if", "invalid_requests").select("request_id"),
        [(3,), (4,), (5,)],
    )


def test_requests_are_validated_on_inclusive_ranges(spark, awkward_shop, trained):
    model = ChurnModel.load(spark, trained.model_folder(MODEL))
    responses = {
        row.request_id: row
        for row in model.answer(
            read_table(spark, awkward_shop, "churn_requests")
        ).collect()
    }
    assert {request_id for request_id, row in responses.items() if row.is_valid} == {
        1,
        2,
        3,
        4,
    }
    assert responses[1].churn_probability == responses[2].churn_probability
    for row in (responses[5], responses[6], responses[7]):
        assert (row.is_valid, row.churn_probability, row.prediction, row.risk_band) == (
            False,
            None,
            None,
            None,
        )


def test_forward_backtest_does_not_leak_future_data(spark, awkward_shop):
    tables = read_tables(spark, awkward_shop)
    scored = forward_backtest(tables, SNAPSHOT, SMALL_CHURN_BOOSTING)
    history_only = forward_backtest(
        filter_sales_before(tables, date(2011, 9, 11)), SNAPSHOT, SMALL_CHURN_BOOSTING
    )
    assert_same_rows(scored.drop("churned"), history_only.drop("churned"))
    expected = f"""
        SELECT customer_id, frequency, monetary, (NOT EXISTS (
            FROM ({SALES_SQL}) sales WHERE sales.customer_id = known.customer_id
                AND invoice_date >= '2011-09-11' AND invoice_date < '2011-12-10'))::INT
        FROM ({EARLIER_FEATURES_SQL}) known
    """
    assert_same_rows(
        scored.drop("churn_probability"),
        query_duckdb(awkward_shop, expected).itertuples(index=False),
    )


def test_forward_backtest_beats_frequency_baseline(spark, medium_shop):
    scored = forward_backtest(
        read_tables(spark, medium_shop), SNAPSHOT, SMALL_CHURN_BOOSTING
    ).toPandas()
    assert pairwise_auc(scored.churned, scored.churn_probability) > pairwise_auc(
        scored.churned, -scored.frequency
    )


def test_empty_input_returns_five_empty_folds(spark, empty_shop):
    expected = [(fold, 0, 0, None, None, None) for fold in range(1, 6)]
    assert_same_rows(churn.churn_cross_validation(spark, empty_shop), expected)


def test_single_class_returns_null_weights_and_auc(spark, trained, tmp_path):
    customers = (
        trained.read_export("customer_features")
        .where("churned = 1")
        .orderBy("customer_id")
        .limit(3)
    )
    assert {
        row.weight for row in LogisticBaseline.fit(customers).terms(spark).collect()
    } == {None}
    assert_same_rows(
        cross_validate(customers, SMALL_CHURN_BOOSTING).select(
            "fold", "test_rows", "auc", "mean_auc"
        ),
        [
            (fold, size, None, None)
            for fold, size in enumerate([1, 1, 0, 1, 0], start=1)
        ],
    )
    ChurnModel.fit(customers, SMALL_CHURN_BOOSTING).save(spark, str(tmp_path))
    assert {
        row.contribution for row in shapley.explain(customers, str(tmp_path)).collect()
    } == {0.0}


@pytest.mark.parametrize(
    "query",
    [
        churn.churn_training,
        churn.churn_training_matrix,
        churn.churn_forward_backtest,
        churn.churn_learning_curve,
        churn.churn_shapley_values,
        churn.score_customers,
        churn.score_churn_requests,
        churn.explain_what_if,
        churn.calibrate_churn_scores,
        churn.win_back_list,
        streams.stream_score_requests,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_shop, query):
    assert query(spark, empty_shop).collect() == []


def test_empty_input_returns_zero_importance_for_all_features(spark, empty_shop):
    expected = [
        (name, 0.0, rank) for rank, name in enumerate(sorted(FEATURES), start=1)
    ]
    assert_same_rows(churn.churn_shapley_importance(spark, empty_shop), expected)


@pytest.fixture(scope="module")
def scored(spark, medium_shop, full_fits) -> pd.DataFrame:
    """Return scores from the full 300-tree model. The queries tested below load the same model."""
    training_scores = to_pandas_by_customer(full_fits["churn_training"].result())
    return to_pandas_by_customer(churn.score_customers(spark, medium_shop)).join(
        training_scores
    )


def test_held_out_accuracy(spark, medium_shop, features, scored):
    held_out = scored[scored.split == "test"]
    assert 0.7 < pairwise_auc(held_out.churned, held_out.churn_probability) < 0.95
    assert scored.churn_probability.equals(scored.boosted_probability)
    assert abs(scored.churn_probability.mean() - features.churned.mean()) < 0.05
    assert (scored.prediction == "Churned").equals(scored.churn_probability >= 0.5)
    losses = dict(churn.churn_learning_curve(spark, medium_shop).collect())
    assert len(losses) == 300 and losses[300] < losses[1] + 0.01


def test_full_ensemble_cross_validation_auc(full_fits):
    assert 0.66 < full_fits["churn_cross_validation"].result().first().mean_auc < 0.95


def test_full_ensemble_backtest_beats_frequency_baseline(full_fits):
    scored = full_fits["churn_forward_backtest"].result().toPandas()
    baseline_auc = pairwise_auc(scored.churned, -scored.frequency)
    assert baseline_auc < pairwise_auc(scored.churned, scored.churn_probability) < 0.95


def test_calibration_matches_isotonic_regression_on_test_split(
    spark, medium_shop, scored
):
    groups = scored[scored.split == "test"].groupby("boosted_probability").churned
    cum_churned, cum_customers = (
        np.concatenate([[0], total.cumsum()]) for total in (groups.sum(), groups.size())
    )

    def min_churn_rate(start: int, index: int) -> float:
        return (
            (cum_churned[index + 1 :] - cum_churned[start])
            / (cum_customers[index + 1 :] - cum_customers[start])
        ).min()

    fitted = [
        max(min_churn_rate(start, index) for start in range(index + 1))
        for index in range(groups.ngroups)
    ]
    result = to_pandas_by_customer(churn.calibrate_churn_scores(spark, medium_shop))
    expected = np.interp(scored.boosted_probability, groups.size().index, fitted)
    np.testing.assert_allclose(result.calibrated_probability, expected, atol=1e-9)
    assert (result.risk_band == "high").equals(result.calibrated_probability >= 0.6)


def test_shapley_contributions_sum_to_log_odds(spark, medium_shop, scored):
    shapley_values = churn.churn_shapley_values(spark, medium_shop).toPandas()
    totals = (
        shapley_values.groupby("customer_id").contribution.sum()
        + shapley_values.base_value[0]
    )
    probability = scored.churn_probability[totals.index]
    np.testing.assert_allclose(
        totals, np.log(probability / (1 - probability)), atol=1e-8
    )

    ranking = (
        churn.churn_shapley_importance(spark, medium_shop)
        .toPandas()
        .sort_values("rank")
    )
    expected = (
        shapley_values.contribution.abs()
        .groupby(shapley_values.feature)
        .mean()
        .sort_values(ascending=False)
    )
    assert ranking.feature.tolist() == expected.index.tolist()
    np.testing.assert_allclose(ranking.importance, expected)


def test_batch_and_streaming_scores_match_with_one_row_per_request(spark, medium_shop):
    batch_df = churn.score_churn_requests(spark, medium_shop)
    assert_same_rows(
        streams.stream_score_requests(spark, medium_shop).select(batch_df.columns),
        batch_df,
    )
    assert batch_df.count() == len(
        query_duckdb(medium_shop, "SELECT DISTINCT request_id FROM churn_requests")
    )


def test_win_back_list_contains_flagged_at_risk_customers(spark, medium_shop, scored):
    segmented = to_pandas_by_customer(segments.segment_sample(spark, medium_shop)).join(
        scored
    )
    flagged = segmented.query("cluster_name == 'At Risk' and churn_probability >= 0.5")
    expected = flagged.sort_values(
        ["churn_probability", "monetary", "customer_id"], ascending=[False, False, True]
    )
    audience = churn.win_back_list(spark, medium_shop).select("priority", "customer_id")
    assert len(segmented) == len(scored) and len(expected) > 0
    assert_same_rows(audience, enumerate(expected.index, start=1))
