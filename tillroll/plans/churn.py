"""Training, evaluation and batch inference jobs for the churn model."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillroll.functions.labels import risk_band
from tillroll.models import shapley
from tillroll.models.boosting import Boosting
from tillroll.models.calibration import Calibration
from tillroll.models.churn import (
    CHURN_BOOSTING,
    FEATURES,
    FOLDS,
    REQUEST_DEFAULTS,
    ChurnModel,
    LogisticBaseline,
    cross_validate,
)
from tillroll.operators import evaluation
from tillroll.operators.customer_reports import WIN_BACK_TIER, win_back_list
from tillroll.operators.sampling import TEST, TRAIN, filter_split, stratified_split
from tillroll.operators.sizing import spread
from tillroll.plans.outputs import Outputs
from tillroll.session import run_concurrently
from tillroll.sources.scratch import materialize

MODEL, CALIBRATION = "churn", "churn_calibration"


def train_churn(outputs: Outputs, boosting: Boosting = CHURN_BOOSTING) -> DataFrame:
    """Fit baseline and boosted models on the exported features, save the boosted one and publish holdout metrics.

    Returns each customer's label, split and predicted probability from both models. Cross-validation
    is independent of the other steps, so it runs concurrently.
    """
    customers = materialize(
        outputs.read_export("customer_features").select(
            "customer_id", "churned", *FEATURES
        )
    )

    def run_cross_validation() -> None:
        outputs.report("churn", "cross_validation", cross_validate(customers, boosting))

    scores_df, _ = run_concurrently(
        outputs.spark,
        [
            partial(_fit_and_evaluate, customers, outputs, boosting),
            run_cross_validation,
        ],
    )
    return scores_df


def _fit_and_evaluate(
    customers: DataFrame, outputs: Outputs, boosting: Boosting
) -> DataFrame:
    split_df = stratified_split(customers, seed=boosting.seed)
    train_df = filter_split(split_df, TRAIN)
    test_df = filter_split(split_df, TEST)
    baseline, model = run_concurrently(
        outputs.spark,
        [
            partial(LogisticBaseline.fit, train_df),
            partial(ChurnModel.fit, train_df, boosting, FOLDS + 1),
        ],
    )
    model.save(outputs.spark, outputs.model_folder(MODEL))

    scored_df = model.score(
        split_df.withColumn("baseline_probability", baseline.probability()),
        "boosted_probability",
    )
    output_cols = [
        "customer_id",
        "churned",
        "split",
        "baseline_probability",
        "boosted_probability",
    ]
    scores_df = outputs.report(
        "churn", "training_scores", scored_df.select(output_cols)
    )

    probability_cols = [
        col(f"{name}_probability").alias(name) for name in ("baseline", "boosted")
    ]
    test_scores_df = filter_split(scores_df, TEST).unpivot(
        "churned", probability_cols, "scorer", "probability"
    )
    outputs.report_all(
        "churn",
        {
            "learning_curve": model.learning_curve(test_df),
            "model_comparison": evaluation.compare_scorers(test_scores_df),
            "roc_points": evaluation.roc_points(test_scores_df),
            "confusion_counts": evaluation.confusion_counts(test_scores_df),
            "class_metrics": evaluation.class_metrics(test_scores_df),
            "probability_histogram": evaluation.probability_histogram(test_scores_df),
            "shapley_importance": shapley.importance(
                shapley.explain(test_df, outputs.model_folder(MODEL)), FEATURES
            ),
        },
    )
    return scores_df


def score_customers(customers: DataFrame, outputs: Outputs) -> DataFrame:
    """Score customers with the saved model and publish their churn probability, prediction and risk band."""
    model = ChurnModel.load(outputs.spark, outputs.model_folder(MODEL))
    scored_df = evaluation.with_recommendations(
        model.score(customers), "churn_probability"
    )
    report_df = scored_df.select(
        "customer_id", "churn_probability", "prediction", "risk_band"
    )
    return outputs.report("churn", "scored_customers", report_df)


def calibrate_scores(
    customers: DataFrame, outputs: Outputs, seed: int = CHURN_BOOSTING.seed
) -> DataFrame:
    """Calibrate the saved model on its holdout set, save the calibration and publish the calibrated risk bands.

    `customers` and `seed` must match those used in training to reproduce the same holdout set.
    If the training `split` column is already present, it is reused rather than recomputed.
    """
    spark = outputs.spark
    raw_score_col = "boosted_probability"
    split_df = (
        customers
        if "split" in customers.columns
        else stratified_split(customers, seed=seed)
    )
    scored_df = ChurnModel.load(spark, outputs.model_folder(MODEL)).score(
        split_df, raw_score_col
    )
    scored_df = materialize(
        scored_df.select("customer_id", "churned", "split", raw_score_col)
    )
    Calibration.fit(filter_split(scored_df, TEST), raw_score_col).save(
        spark, outputs.model_folder(CALIBRATION)
    )
    calibrated_df = Calibration.load(spark, outputs.model_folder(CALIBRATION)).apply(
        scored_df, raw_score_col
    )
    report_df = calibrated_df.withColumn(
        "risk_band", risk_band(col("calibrated_probability"))
    )
    return outputs.report("churn", "calibrated_scores", report_df)


def answer_what_if(requests_df: DataFrame, outputs: Outputs) -> DataFrame:
    """Publish the saved model's prediction for each valid request, with feature effects relative to the defaults.

    Retries are deduplicated by `request_id`. Invalid requests are published separately as `invalid_requests`.
    """
    spark = outputs.spark
    model_path = outputs.model_folder(MODEL)
    model = ChurnModel.load(spark, model_path)
    defaults_df = spark.range(1, numPartitions=1).withColumns(
        {name: lit(value) for name, value in REQUEST_DEFAULTS.items()}
    )
    preset_probability = lit(model.score(defaults_df).first().churn_probability).cast(
        "double"
    )

    scored_df = materialize(
        model.answer(spread(requests_df.dropDuplicates(["request_id"]), "request_id"))
    )
    outputs.report(
        "what_if",
        "invalid_requests",
        scored_df.filter(~col("is_valid")).select(requests_df.columns),
    )
    responses_df = shapley.with_feature_effects(
        scored_df.filter("is_valid"), model_path, REQUEST_DEFAULTS
    ).select(
        "request_id",
        "churn_probability",
        "action",
        preset_probability.alias("preset_probability"),
        *[f"effect_{name}" for name in model.trees.features],
    )
    return outputs.report("what_if", "answers", responses_df)


def export_win_back_list(
    clustered_df: DataFrame, customers: DataFrame, outputs: Outputs
) -> DataFrame:
    """Export the At Risk customers who are also flagged by the saved model, ordered by priority."""
    model = ChurnModel.load(outputs.spark, outputs.model_folder(MODEL))
    scored_df = model.score(clustered_df.filter(col("cluster_name") == WIN_BACK_TIER))
    candidates_df = materialize(
        scored_df.select(
            "customer_id", "cluster_name", "recency", "monetary", "churn_probability"
        )
    )
    win_back_df = win_back_list(candidates_df, customers)
    outputs.export("win_back_list", win_back_df)
    return win_back_df
