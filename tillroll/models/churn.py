"""Churn prediction from behavioural features: a logistic baseline and gradient-boosted trees.

Recency is excluded because it defines the label. The other features still overlap the label
window, and this leakage makes every hold-out metric optimistic. Use `forward_backtest` for an
out-of-time evaluation.
"""

from dataclasses import asdict, dataclass
from datetime import date, timedelta
from functools import partial, reduce
from operator import and_

from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import avg, col, exp, lit, stddev_pop, when, zeroifnull

from tillroll.models.boosting import BoostedTrees, Boosting
from tillroll.models.scaling import Scaling
from tillroll.models.training import (
    FEATURES_COLUMN,
    build_training_set,
    with_feature_vector,
)
from tillroll.operators.evaluation import roc_auc, with_recommendations
from tillroll.operators.rfm import build_labelled_snapshots
from tillroll.operators.sampling import (
    TRAIN,
    filter_split,
    stratified_folds,
    stratified_split,
)
from tillroll.operators.shaping import create_local_dataframe, union_all
from tillroll.session import run_concurrently
from tillroll.settings import CHURN_DAYS
from tillroll.sources import files
from tillroll.sources.publishing import get_current_version, new_version
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import Tables

# Model features and their valid ranges (inclusive) in a what-if request.
REQUEST_RANGES = {
    "frequency": (1, 100),
    "monetary": (10, 100_000),
    "unique_products": (1, 200),
    "avg_unit_price": (0.1, 500),
    "lifespan_days": (1, 730),
    "avg_order_value": (1, 5_000),
    "purchase_rate": (0.001, 1),
    "revenue_per_product": (0.1, 5_000),
}
FEATURES = tuple(REQUEST_RANGES)

# Default feature values for a what-if request.
REQUEST_DEFAULTS = {
    "frequency": 5,
    "monetary": 500.0,
    "unique_products": 20,
    "avg_unit_price": 3.5,
    "lifespan_days": 180,
    "avg_order_value": 150.0,
    "purchase_rate": 0.03,
    "revenue_per_product": 25.0,
}

# MLlib does not regularise the values of small leaves, so enforce a minimum leaf size instead.
CHURN_BOOSTING = Boosting(trees=300, depth=5, feature_sample=0.8, leaf_scale=5, bins=32)
FOLDS = 5


def _feature_columns() -> dict[str, Column]:
    return {name: col(name) for name in FEATURES}


def build_training_matrix(customers: DataFrame) -> DataFrame:
    """Return each customer's label, split and features, standardised with statistics from the training split."""
    split_df = stratified_split(customers)
    z_scores = Scaling.fit(filter_split(split_df, TRAIN), _feature_columns()).scores(
        _feature_columns()
    )
    return split_df.withColumns(z_scores).select(
        "customer_id", "churned", "split", *z_scores
    )


@dataclass(frozen=True)
class LogisticBaseline:
    """Logistic regression on standardised features.

    Single-class training data has no finite solution, so the predicted probability is then that class's label.
    """

    scaling: Scaling
    churn_rate: float | None
    intercept: float | None = None
    weights: tuple[float | None, ...] = (None,) * len(FEATURES)

    @classmethod
    def fit(
        cls, customers: DataFrame, max_iterations: int = 1_000
    ) -> "LogisticBaseline":
        """Minimise the summed log-loss plus an L2 penalty of half the sum of squared feature weights."""
        scaling = Scaling.fit(customers, _feature_columns())
        z_scores = scaling.scores(_feature_columns())
        training = build_training_set(
            customers.withColumns(z_scores), ["customer_id"], list(z_scores), "churned"
        )
        churn_rate = training.rows.agg(avg("churned")).first()[0]
        if churn_rate in (None, 0, 1):
            return cls(scaling, churn_rate)
        model = LogisticRegression(
            featuresCol=FEATURES_COLUMN,
            labelCol="churned",
            regParam=1 / training.size,
            standardization=False,
            maxIter=max_iterations,
            tol=1e-7,
        ).fit(training.rows)
        return cls(
            scaling,
            churn_rate,
            model.intercept,
            tuple(model.coefficients.toArray().tolist()),
        )

    def probability(self) -> Column:
        if self.intercept is None:
            return lit(self.churn_rate).cast("double")
        z_scores = self.scaling.scores(_feature_columns()).values()
        log_odds = (
            sum(z_score * weight for z_score, weight in zip(z_scores, self.weights))
            + self.intercept
        )
        return 1 / (1 + exp(-log_odds))

    def terms(self, spark: SparkSession) -> DataFrame:
        """Return the intercept and each feature's mean, scale and weight."""
        feature_rows = zip(
            FEATURES,
            self.scaling.means.values(),
            self.scaling.scales.values(),
            self.weights,
        )
        rows = [("intercept", None, None, self.intercept), *feature_rows]
        return create_local_dataframe(
            spark,
            rows,
            "term string, feature_mean double, feature_scale double, weight double",
        )


def _fit_trees(
    customers: DataFrame, boosting: Boosting, concurrent_fits: int = 1
) -> BoostedTrees:
    return BoostedTrees.fit(
        GBTClassifier,
        customers,
        ["customer_id"],
        FEATURES,
        "churned",
        boosting,
        concurrent_fits,
    )


@dataclass(frozen=True)
class ChurnModel:
    """Boosted trees fitted on unscaled features, stored with the scaling statistics of the training data."""

    trees: BoostedTrees
    scaling: Scaling

    @classmethod
    def fit(
        cls,
        customers: DataFrame,
        boosting: Boosting = CHURN_BOOSTING,
        concurrent_fits: int = 1,
    ) -> "ChurnModel":
        """Fit the model. `concurrent_fits` is the number of fits sharing the cluster, including this one."""
        return cls(
            _fit_trees(customers, boosting, concurrent_fits),
            Scaling.fit(customers, _feature_columns()),
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        with new_version(spark, model_dir) as path:
            self.trees.save(spark, path)
            files.write_json(spark, f"{path}/scaling.json", asdict(self.scaling))

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "ChurnModel":
        path = get_current_version(spark, model_dir)
        return cls(
            BoostedTrees.load(spark, path),
            Scaling(**files.read_json(spark, f"{path}/scaling.json")),
        )

    def score(
        self, customers: DataFrame, output_col: str = "churn_probability"
    ) -> DataFrame:
        return self.trees.predict(customers, output_col)

    def answer(self, requests: DataFrame) -> DataFrame:
        """Add `is_valid` and, for valid requests only, a churn probability and recommendation.

        This is a projection, so it also works on streaming DataFrames.
        """
        in_range = reduce(
            and_,
            (col(name).between(*bounds) for name, bounds in REQUEST_RANGES.items()),
        )
        scored_df = self.score(
            requests.withColumn("is_valid", in_range.eqNullSafe(True))
        )
        probability = when(col("is_valid"), col("churn_probability"))
        return with_recommendations(
            scored_df.withColumn("churn_probability", probability), "churn_probability"
        )

    def learning_curve(self, holdout_df: DataFrame) -> DataFrame:
        """Return the hold-out `log_loss` after each boosting iteration (`trees`)."""
        losses = []
        if self.trees.model is not None and not holdout_df.isEmpty():
            losses = self.trees.model.evaluateEachIteration(
                with_feature_vector(holdout_df, self.trees.features)
            )
        # MLlib's loss is twice the usual log-loss.
        rows = [(num_trees, loss / 2) for num_trees, loss in enumerate(losses, start=1)]
        return create_local_dataframe(
            holdout_df.sparkSession, rows, "trees int, log_loss double"
        )


def cross_validate(
    customers: DataFrame, boosting: Boosting = CHURN_BOOSTING, folds: int = FOLDS
) -> DataFrame:
    """Run stratified k-fold cross-validation and return the per-fold AUCs with their mean and standard deviation."""
    spark = customers.sparkSession
    folds_df = stratified_folds(customers, folds)

    def score_fold(fold: int) -> DataFrame:
        trees = _fit_trees(folds_df.filter(col("fold") != fold), boosting, folds)
        scored_df = trees.predict(folds_df.filter(col("fold") == fold), "probability")
        return materialize(
            scored_df.select(col("fold").alias("scorer"), "churned", "probability")
        )

    scored_df = union_all(
        run_concurrently(
            spark, [partial(score_fold, fold + 1) for fold in range(folds)]
        )
    )
    fold_ids_df = create_local_dataframe(
        spark, [(fold + 1,) for fold in range(folds)], "scorer int"
    )
    global_window = Window.partitionBy()
    return fold_ids_df.join(roc_auc(scored_df), "scorer", "left").select(
        col("scorer").alias("fold"),
        zeroifnull("customers").alias("test_rows"),
        zeroifnull("churned_customers").alias("churned_rows"),
        "auc",
        avg("auc").over(global_window).alias("mean_auc"),
        stddev_pop("auc").over(global_window).alias("std_auc"),
    )


def forward_backtest(
    tables: Tables,
    snapshot: date,
    boosting: Boosting = CHURN_BOOSTING,
    churn_days: int = CHURN_DAYS,
) -> DataFrame:
    """Score the last churn period before the snapshot with a model trained on the preceding period."""
    period = timedelta(days=churn_days)
    train_df, test_df = build_labelled_snapshots(
        tables, [snapshot - 2 * period, snapshot - period], churn_days
    )
    scored_df = _fit_trees(train_df, boosting).predict(test_df, "churn_probability")
    return scored_df.select(
        "customer_id", "frequency", "monetary", "churned", "churn_probability"
    )
