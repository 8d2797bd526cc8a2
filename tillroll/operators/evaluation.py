"""Model-agnostic evaluation metrics for churn probabilities.

`scored_df` has one row per `scorer` and customer, with a `probability` and the 0/1 label
`churned`. Metrics use no binning or sampling and never move a scorer's rows to a single partition.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    desc,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from tillroll.functions import labels
from tillroll.functions.dates import days_until
from tillroll.functions.labels import ACTIVE, CHURNED
from tillroll.operators.histogram import histogram
from tillroll.operators.ranking import with_running_totals
from tillroll.operators.rfm import churn_label
from tillroll.operators.shaping import create_local_dataframe
from tillroll.settings import CHURN_DAYS

_CLASSES = (ACTIVE, CHURNED)


def with_outcomes(
    scores: DataFrame, invoices: DataFrame, snapshot: date, churn_days: int = CHURN_DAYS
) -> DataFrame:
    """Deduplicate the valid scores and join them to the actual churn labels, dropping unknown customers."""
    outcomes = (
        invoices.groupBy("customer_id")
        .agg(F.max("invoice_date").alias("latest"))
        .select(
            "customer_id",
            churn_label(days_until(snapshot, "latest"), churn_days).alias("churned"),
        )
    )
    valid_scores = scores.filter(labels.is_probability(col("probability"))).distinct()
    return valid_scores.join(outcomes, "customer_id")


def with_recommendations(scores: DataFrame, probability_col: str) -> DataFrame:
    """Add `prediction`, `risk_band` and `action`, all null where the probability is invalid."""
    valid_probability = when(
        labels.is_probability(col(probability_col)), col(probability_col)
    )
    return scores.withColumns(
        {
            "prediction": labels.classify_churn(valid_probability),
            "risk_band": labels.risk_band(valid_probability),
        }
    ).withColumn(
        "action", labels.lookup(col("prediction"), labels.CHURN_STATUS_ACTIONS)
    )


def _count_by_threshold(scored_df: DataFrame) -> DataFrame:
    """Count `positives` and `negatives` per distinct probability, with running totals at or above it."""
    counts = scored_df.groupBy("scorer", col("probability").alias("threshold")).agg(
        count_if(col("churned") == 1).alias("positives"),
        count_if(col("churned") == 0).alias("negatives"),
    )
    return with_running_totals(
        counts, "scorer", [desc("threshold")], ["positives", "negatives"]
    )


def roc_points(scored_df: DataFrame) -> DataFrame:
    """Return one ROC point per scorer and distinct probability. A rate is null if its class is absent."""
    return _count_by_threshold(scored_df).select(
        "scorer",
        "threshold",
        col("positives_so_far").alias("true_positives"),
        col("negatives_so_far").alias("false_positives"),
        try_divide("positives_so_far", "positives_total").alias("tpr"),
        try_divide("negatives_so_far", "negatives_total").alias("fpr"),
    )


def roc_auc(scored_df: DataFrame) -> DataFrame:
    """Compute ROC AUC per scorer as the fraction of concordant (churned, active) pairs; ties count as half.

    Pairs are counted from running totals, as decimals because the count can overflow a long.
    """
    decimal_type = "decimal(18,0)"
    positives = F.sum("positives")
    negatives = F.sum("negatives")
    twice_concordant = col("negatives").cast(decimal_type) * (
        col("positives_so_far") * 2 - col("positives")
    ).cast(decimal_type)
    total_pairs = positives.cast(decimal_type) * negatives.cast(decimal_type)
    return (
        _count_by_threshold(scored_df)
        .groupBy("scorer")
        .agg(
            (positives + negatives).alias("customers"),
            positives.alias("churned_customers"),
            try_divide(
                F.sum(twice_concordant).cast("double"), total_pairs.cast("double") * 2
            ).alias("auc"),
        )
    )


def compare_scorers(scored_df: DataFrame, baseline: str = "baseline") -> DataFrame:
    """Return `roc_auc` with `lift_points`, the AUC gain over the baseline scorer in percentage points."""
    auc_df = roc_auc(scored_df)
    baseline_auc = auc_df.agg(
        F.max(when(col("scorer") == baseline, col("auc")))
    ).scalar()
    return auc_df.withColumn("lift_points", (col("auc") - baseline_auc) * 100)


def detect_target_leakage(customers: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's univariate `auc`, and set `leaks` if it separates the classes perfectly."""
    features_df = customers.select(
        "churned", *[col(name).cast("double") for name in features]
    )
    auc_df = roc_auc(
        features_df.unpivot("churned", list(features), "scorer", "probability")
    )
    all_features = create_local_dataframe(
        customers.sparkSession, zip(features), "scorer string"
    )
    return all_features.join(auc_df, "scorer", "left").select(
        col("scorer").alias("feature"), "auc", col("auc").isin(0.0, 1.0).alias("leaks")
    )


def _actual_status() -> Column:
    return labels.status(col("churned") == 1)


def _confusion_cell_name(actual: str, predicted: str) -> str:
    return f"{actual}_as_{predicted}"


def _confusion_cells(scored_df: DataFrame) -> DataFrame:
    predictions = scored_df.select(
        "scorer",
        _actual_status().alias("actual"),
        labels.classify_churn(col("probability")).alias("predicted"),
    )
    return predictions.groupBy("scorer").agg(
        *[
            count_if((col("actual") == actual) & (col("predicted") == predicted)).alias(
                _confusion_cell_name(actual, predicted)
            )
            for actual in _CLASSES
            for predicted in _CLASSES
        ]
    )


def confusion_counts(scored_df: DataFrame) -> DataFrame:
    """Return each scorer's confusion matrix as four rows, one per pair of actual and predicted status."""
    cells = [
        struct(
            lit(actual).alias("actual"),
            lit(predicted).alias("predicted"),
            col(_confusion_cell_name(actual, predicted)).alias("customers"),
        )
        for actual in _CLASSES
        for predicted in _CLASSES
    ]
    return _confusion_cells(scored_df).select("scorer", inline(array(*cells)))


def class_metrics(scored_df: DataFrame) -> DataFrame:
    """Compute precision, recall and F1 per class, with macro and weighted averages; 0 where undefined."""

    def safe_divide(numerator: Column, denominator: Column) -> Column:
        return coalesce(try_divide(numerator, denominator), lit(0.0))

    def build_row(label: str, metrics: dict[str, Column], support: Column) -> Column:
        metric_cols = [metric.alias(name) for name, metric in metrics.items()]
        return struct(lit(label).alias("label"), *metric_cols, support.alias("support"))

    def build_class_row(label: str, other: str) -> Column:
        tp = col(_confusion_cell_name(label, label))
        support = tp + col(_confusion_cell_name(label, other))
        num_predicted = tp + col(_confusion_cell_name(other, label))
        metrics = {
            "precision": safe_divide(tp, num_predicted),
            "recall": safe_divide(tp, support),
            "f1": safe_divide(tp * 2, num_predicted + support),
        }
        return build_row(label, metrics, support).alias(label)

    active, churned = col(ACTIVE), col(CHURNED)
    total = active["support"] + churned["support"]
    metric_names = ("precision", "recall", "f1")
    macro_avg = {name: (active[name] + churned[name]) / 2 for name in metric_names}
    weighted_avg = {
        name: (active[name] * active["support"] + churned[name] * churned["support"])
        / total
        for name in metric_names
    }
    rows = array(
        active,
        churned,
        build_row("macro avg", macro_avg, total),
        build_row("weighted avg", weighted_avg, total),
    )
    num_correct = col(_confusion_cell_name(ACTIVE, ACTIVE)) + col(
        _confusion_cell_name(CHURNED, CHURNED)
    )
    return (
        _confusion_cells(scored_df)
        .select("*", build_class_row(ACTIVE, CHURNED), build_class_row(CHURNED, ACTIVE))
        .select("scorer", inline(rows), (num_correct / total).alias("accuracy"))
    )


def probability_histogram(scored_df: DataFrame, bins: int = 40) -> DataFrame:
    """Compute a histogram of probabilities for each scorer and actual churn status."""
    return histogram(
        scored_df.withColumn("actual", _actual_status()),
        "probability",
        ["scorer", "actual"],
        bins,
    )
