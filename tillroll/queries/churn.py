"""Queries for churn model training, evaluation, explanation and scoring."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.models import churn, shapley
from tillroll.models.churn import FEATURES, ChurnModel, LogisticBaseline
from tillroll.operators.drift import feature_drift
from tillroll.operators.evaluation import detect_target_leakage
from tillroll.operators.normalize import build_sales_tables
from tillroll.operators.rfm import customer_behaviour, customer_features
from tillroll.operators.sampling import TEST, TRAIN, filter_split, stratified_split
from tillroll.plans import churn as jobs
from tillroll.plans.outputs import Outputs
from tillroll.queries import loading, segments
from tillroll.queries.customers import CUSTOMER_FEATURES_SQL
from tillroll.queries.saved_models import has_model, get_model_outputs
from tillroll.schemas import LINE_ORDER
from tillroll.settings import SNAPSHOT
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import read_table, read_tables


def _load_customer_behaviour(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(customer_behaviour(read_tables(spark, data_dir), SNAPSHOT))


def _get_outputs(customers: DataFrame) -> Outputs:
    return get_model_outputs(
        customers.select("customer_id", "churned", *FEATURES), "churn"
    )


def _ensure_model_trained(
    customers: DataFrame, split_df: DataFrame | None = None
) -> Outputs:
    outputs = _get_outputs(customers)
    if not has_model(outputs, jobs.MODEL):
        model = ChurnModel.fit(
            filter_split(
                stratified_split(customers) if split_df is None else split_df, TRAIN
            )
        )
        model.save(outputs.spark, outputs.model_folder(jobs.MODEL))
    return outputs


def saved_model_folder(spark: SparkSession, data_dir: str) -> str:
    """Return the directory of the saved churn model for these tables, training it first if needed."""
    return _ensure_model_trained(
        _load_customer_behaviour(spark, data_dir)
    ).model_folder(jobs.MODEL)


def churn_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, evaluate and save the churn models; return every customer's split and probabilities."""
    customers = customer_features(read_tables(spark, data_dir), SNAPSHOT)
    outputs = _get_outputs(customers)
    outputs.export("customer_features", customers)
    return jobs.train_churn(outputs)


def churn_training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stratified 80/20 split, with the eight features standardised on the training set."""
    return churn.build_training_matrix(_load_customer_behaviour(spark, data_dir))


def churn_logistic_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients of a logistic regression churn model fitted on all customers."""
    return LogisticBaseline.fit(_load_customer_behaviour(spark, data_dir)).terms(spark)


def churn_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the boosted model's ranking performance and stability with 5-fold cross-validation."""
    return churn.cross_validate(_load_customer_behaviour(spark, data_dir))


def churn_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return probabilities and actual outcomes for the last 90 days, training on the preceding 90."""
    return churn.forward_backtest(read_tables(spark, data_dir), SNAPSHOT)


def churn_learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved model's test log loss per boosting iteration, to show where overfitting starts."""
    customers = _load_customer_behaviour(spark, data_dir)
    model = ChurnModel.load(
        spark, _ensure_model_trained(customers).model_folder(jobs.MODEL)
    )
    return model.learning_curve(filter_split(stratified_split(customers), TEST))


def churn_shapley_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Shapley values of the eight features for each test-set customer's churn score."""
    customers = _load_customer_behaviour(spark, data_dir)
    split_df = stratified_split(customers)
    return shapley.explain(
        filter_split(split_df, TEST),
        _ensure_model_trained(customers, split_df).model_folder(jobs.MODEL),
    )


def churn_shapley_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the model's features by mean absolute Shapley value."""
    return shapley.importance(churn_shapley_values(spark, data_dir), FEATURES)


def score_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's churn probability, prediction and risk band from the saved model."""
    customers = _load_customer_behaviour(spark, data_dir)
    return jobs.score_customers(customers, _ensure_model_trained(customers))


def score_churn_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and validate what-if requests, and score the valid ones with the saved model."""
    model = ChurnModel.load(spark, saved_model_folder(spark, data_dir))
    scored_df = model.answer(
        read_table(spark, data_dir, "churn_requests").dropDuplicates(["request_id"])
    )
    return scored_df.select("request_id", "is_valid", "churn_probability", "prediction")


def explain_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability, action and feature contributions for each valid what-if request."""
    return jobs.answer_what_if(
        read_table(spark, data_dir, "churn_requests"),
        _ensure_model_trained(_load_customer_behaviour(spark, data_dir)),
    )


def calibrate_churn_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's churn probability and risk band, calibrated on the test set."""
    customers = _load_customer_behaviour(spark, data_dir)
    split_df = stratified_split(customers)
    return jobs.calibrate_scores(split_df, _ensure_model_trained(customers, split_df))


def win_back_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export At Risk customers also flagged by the churn model, by descending churn probability."""
    customers = _load_customer_behaviour(spark, data_dir)
    clustered_df = segments.load_or_fit_model(customers).assign(customers)
    return jobs.export_win_back_list(
        clustered_df,
        read_tables(spark, data_dir).customers,
        _ensure_model_trained(customers),
    )


FEATURE_LEAKAGE_SCREEN_SQL = f"""
WITH measured AS (
    UNPIVOT (SELECT churned, COLUMNS({["recency", *FEATURES]})::DOUBLE FROM ({CUSTOMER_FEATURES_SQL}))
    ON COLUMNS(* EXCLUDE churned) INTO NAME feature VALUE value),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY feature ORDER BY value)
        + (count(*) OVER (PARTITION BY feature, value) - 1) / 2 AS midrank
    FROM measured)
SELECT feature, (sum(midrank * churned) - sum(churned) * (sum(churned) + 1) / 2)
    / nullif(sum(churned) * sum(1 - churned), 0) AS auc, auc IN (0, 1) AS leaks
FROM (SELECT unnest({["recency", *FEATURES]}) AS feature) LEFT JOIN ranked USING (feature)
GROUP BY feature
"""


def feature_leakage_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each feature for target leakage using its univariate AUC against the churn label."""
    return detect_target_leakage(
        customer_behaviour(read_tables(spark, data_dir), SNAPSHOT),
        ["recency", *FEATURES],
    )


FEATURE_DRIFT_SQL = f"""
WITH sides AS (
    SELECT *, 1 AS is_stored FROM ({CUSTOMER_FEATURES_SQL})
    UNION ALL
    SELECT *, 0 FROM (
        WITH invoices AS ({loading.BUILD_INVOICES_SQL}), invoice_items AS ({loading.BUILD_INVOICE_ITEMS_SQL})
        FROM ({CUSTOMER_FEATURES_SQL}))),
measured AS (
    UNPIVOT (SELECT is_stored, COLUMNS({["recency", *FEATURES]})::DOUBLE FROM sides)
    ON COLUMNS(* EXCLUDE is_stored) INTO NAME feature VALUE value),
gaps AS (
    SELECT *, sum(is_stored) OVER so_far / nullif(sum(is_stored) OVER whole, 0)
        - sum(1 - is_stored) OVER so_far / nullif(sum(1 - is_stored) OVER whole, 0) AS gap
    FROM measured WINDOW whole AS (PARTITION BY feature), so_far AS (PARTITION BY feature ORDER BY value))
SELECT feature, count(*) FILTER (is_stored = 1) AS stored_customers,
    count(*) FILTER (is_stored = 0) AS extract_customers, avg(value) FILTER (is_stored = 1) AS stored_mean,
    avg(value) FILTER (is_stored = 0) AS extract_mean, max(abs(gap)) AS distance
FROM (SELECT unnest({["recency", *FEATURES]}) AS feature) LEFT JOIN gaps USING (feature)
GROUP BY feature
"""


def customer_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift between stored customers and the raw extract, as a retraining signal."""
    datasets = read_tables(spark, data_dir), build_sales_tables(
        loading.read_storable_lines(spark, data_dir), LINE_ORDER
    )
    return feature_drift(
        *[customer_behaviour(tables, SNAPSHOT) for tables in datasets],
        ["recency", *FEATURES],
    )
