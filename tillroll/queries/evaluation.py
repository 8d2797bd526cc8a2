"""Queries that evaluate external scorers' churn probabilities against actual outcomes."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import evaluation
from tillroll.settings import SNAPSHOT
from tillroll.sources.tables import read_table


def _load_scored_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    scores, invoices = (
        read_table(spark, data_dir, name) for name in ("outside_scores", "invoices")
    )
    return evaluation.with_outcomes(scores, invoices, SNAPSHOT)


SCORED_OUTCOMES_SQL = """
SELECT scorer, probability, if(max(invoice_date)::DATE <= '2011-09-11', 'Churned', 'Active') AS actual,
    if(probability >= 0.5, 'Churned', 'Active') AS predicted
FROM outside_scores JOIN invoices USING (customer_id) WHERE probability BETWEEN 0 AND 1
GROUP BY customer_id, scorer, probability
"""

COMPARE_CLASSIFIERS_SQL = f"""
WITH scored AS ({SCORED_OUTCOMES_SQL}),
pairs AS (
    SELECT scorer, avg((sign(lost.probability - kept.probability) + 1) / 2) AS auc
    FROM scored lost JOIN scored kept USING (scorer)
    WHERE lost.actual = 'Churned' AND kept.actual = 'Active' GROUP BY ALL)
SELECT scorer, count(*) AS customers, count(*) FILTER (actual = 'Churned') AS churned_customers, auc,
    100 * (auc - (SELECT auc FROM pairs WHERE scorer = 'baseline')) AS lift_points
FROM scored LEFT JOIN pairs USING (scorer) GROUP BY scorer, auc
"""


def compare_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scorer's exact ROC AUC and its lift over the baseline scorer."""
    return evaluation.compare_scorers(_load_scored_outcomes(spark, data_dir))


ROC_POINTS_SQL = f"""
SELECT DISTINCT scorer, probability AS threshold,
    count(*) FILTER (actual = 'Churned') OVER from_top AS true_positives,
    count(*) FILTER (actual = 'Active') OVER from_top AS false_positives,
    true_positives / nullif(count(*) FILTER (actual = 'Churned') OVER (PARTITION BY scorer), 0) AS tpr,
    false_positives / nullif(count(*) FILTER (actual = 'Active') OVER (PARTITION BY scorer), 0) AS fpr
FROM ({SCORED_OUTCOMES_SQL}) WINDOW from_top AS (PARTITION BY scorer ORDER BY probability DESC)
"""


def roc_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scorer's full ROC curve, with one point per distinct probability."""
    return evaluation.roc_points(_load_scored_outcomes(spark, data_dir))


CONFUSION_COUNTS_SQL = f"""
SELECT scorer, cell.actual, cell.predicted,
    count(*) FILTER (scored.actual = cell.actual AND scored.predicted = cell.predicted) AS customers
FROM ({SCORED_OUTCOMES_SQL}) scored, (VALUES ('Active', 'Active'), ('Active', 'Churned'),
    ('Churned', 'Active'), ('Churned', 'Churned')) cell(actual, predicted)
GROUP BY ALL
"""


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scorer's 2x2 confusion matrix."""
    return evaluation.confusion_counts(_load_scored_outcomes(spark, data_dir))


CLASS_METRICS_SQL = f"""
WITH classes AS (
    SELECT scorer, label, coalesce(avg(is_right) FILTER (predicted = label), 0) AS "precision",
        coalesce(avg(is_right) FILTER (actual = label), 0) AS recall,
        coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1,
        count(*) FILTER (actual = label) AS support, avg(is_right) AS accuracy
    FROM (SELECT *, (actual = predicted)::INT AS is_right, unnest(['Active', 'Churned']) AS label
        FROM ({SCORED_OUTCOMES_SQL}))
    GROUP BY scorer, label)
FROM classes
UNION ALL
SELECT scorer, 'macro avg', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT, max(accuracy)
FROM classes GROUP BY scorer
UNION ALL
SELECT scorer, 'weighted avg', weighted_avg("precision", support), weighted_avg(recall, support),
    weighted_avg(f1, support), sum(support)::BIGINT, max(accuracy)
FROM classes GROUP BY scorer
"""


def class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scorer's accuracy and its per-class and averaged precision, recall and F1."""
    return evaluation.class_metrics(_load_scored_outcomes(spark, data_dir))


PROBABILITY_HISTOGRAM_SQL = f"""
SELECT scorer, actual, bin::INT AS bin, lo + bin * (hi - lo) / 40 AS lower_edge,
    lo + (bin + 1) * (hi - lo) / 40 AS upper_edge,
    count(*) FILTER (least(39, floor((probability - lo) * 40 / (hi - lo))) = bin) AS customers
FROM (
    SELECT *, if(smallest = largest, 0.5, 0) AS margin, smallest - margin AS lo,
        largest + margin AS hi, unnest(range(40)) AS bin
    FROM (SELECT *, min(probability) OVER own AS smallest, max(probability) OVER own AS largest
        FROM ({SCORED_OUTCOMES_SQL}) WINDOW own AS (PARTITION BY scorer, actual)))
GROUP BY scorer, actual, bin, lo, hi
"""


def probability_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return histograms of each scorer's probabilities for churned and active customers."""
    return evaluation.probability_histogram(_load_scored_outcomes(spark, data_dir))


CHURN_ACTIONS_SQL = """
SELECT DISTINCT customer_id, scorer, probability,
    CASE WHEN usable >= 0.5 THEN 'Churned' WHEN usable < 0.5 THEN 'Active' END AS prediction,
    CASE WHEN usable >= 0.6 THEN 'high' WHEN usable >= 0.4 THEN 'medium'
        WHEN usable < 0.4 THEN 'low' END AS risk_band,
    CASE prediction WHEN 'Churned' THEN 'Send a win-back campaign with a discount offer.'
        WHEN 'Active' THEN 'Upsell with a loyalty reward or premium product.' END AS action
FROM (SELECT *, CASE WHEN probability BETWEEN 0 AND 1 THEN probability END AS usable FROM outside_scores)
"""


def churn_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the external scores and add a prediction, risk band and recommended action."""
    return evaluation.with_recommendations(
        read_table(spark, data_dir, "outside_scores").distinct(), "probability"
    )
