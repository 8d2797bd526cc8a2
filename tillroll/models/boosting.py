"""A wrapper around MLlib's gradient-boosted trees that takes named feature columns."""

from collections.abc import Sequence
from dataclasses import dataclass
from math import sqrt

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from tillroll.models.binned_fit import fit_binned
from tillroll.models.training import (
    FEATURES_COLUMN,
    build_training_set,
    with_feature_vector,
)
from tillroll.settings import SEED
from tillroll.sources import files

_MODEL_TYPES = {
    model_type.__name__: model_type
    for model_type in (GBTClassificationModel, GBTRegressionModel)
}

# Floating-point error can give rows with identical labels a gain this small, which must not trigger a split.
_ROUNDING_TOLERANCE = 1e-12

# Below this row count, task launch overhead dominates, so the binned trainer gains little over MLlib's.
LEAST_BINNED_ROWS = 200_000


@dataclass(frozen=True)
class Boosting:
    """Gradient boosting hyperparameters. There is no early stopping."""

    trees: int
    depth: int
    learning_rate: float = 0.05
    row_sample: float = 0.8
    feature_sample: float = 1.0
    leaf_scale: float = 0.0
    bins: int = 64
    seed: int = SEED

    def min_leaf_rows(self, num_rows: int) -> int:
        """Return the minimum leaf size: `leaf_scale * sqrt(num_rows)`, capped at an eighth of the rows but at least 1."""
        return max(1, min(num_rows // 8, int(self.leaf_scale * sqrt(num_rows))))


@dataclass(frozen=True)
class BoostedTrees:
    """A fitted ensemble and its feature columns. Predicts null if the training set was empty."""

    features: tuple[str, ...]
    model: GBTClassificationModel | GBTRegressionModel | None

    @classmethod
    def fit(
        cls,
        estimator_cls: type[GBTClassifier] | type[GBTRegressor],
        df: DataFrame,
        key_cols: Sequence[str],
        features: Sequence[str],
        label_col: str,
        boosting: Boosting,
        concurrent_fits: int = 1,
    ) -> "BoostedTrees":
        """Fit an ensemble. `concurrent_fits` is the number of fits sharing the cluster, including this one."""
        training = build_training_set(df, key_cols, features, label_col)
        estimator = estimator_cls(
            featuresCol=FEATURES_COLUMN,
            labelCol=label_col,
            predictionCol="_prediction",
            maxIter=boosting.trees,
            maxDepth=boosting.depth,
            stepSize=boosting.learning_rate,
            subsamplingRate=boosting.row_sample,
            featureSubsetStrategy=str(float(boosting.feature_sample)),
            minInstancesPerNode=boosting.min_leaf_rows(training.size),
            minInfoGain=_ROUNDING_TOLERANCE,
            maxBins=boosting.bins,
            seed=boosting.seed,
        )
        if training.size >= LEAST_BINNED_ROWS:
            return cls(
                tuple(features), fit_binned(estimator, training, concurrent_fits)
            )
        return cls(
            tuple(features), estimator.fit(training.rows) if training.size else None
        )

    def predict(self, df: DataFrame, name: str) -> DataFrame:
        """Add the prediction as column `name`. For a classifier, this is the probability of label 1."""
        if self.model is None:
            return df.withColumn(name, lit(None).cast("double"))
        is_classifier = isinstance(self.model, GBTClassificationModel)
        prediction = (
            vector_to_array("probability")[1] if is_classifier else col("_prediction")
        )
        input_df = with_feature_vector(df, self.features).select(
            struct(*df.columns).alias("row"), FEATURES_COLUMN
        )
        return self.model.transform(input_df).select("row.*", prediction.alias(name))

    def save(self, spark: SparkSession, path: str) -> None:
        model_type = None if self.model is None else type(self.model).__name__
        files.write_json(
            spark,
            f"{path}/inputs.json",
            {"features": self.features, "kind": model_type},
        )
        if model_type:
            self.model.save(f"{path}/trees")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BoostedTrees":
        metadata = files.read_json(spark, f"{path}/inputs.json")
        model = (
            _MODEL_TYPES[metadata["kind"]].load(f"{path}/trees")
            if metadata["kind"]
            else None
        )
        return cls(tuple(metadata["features"]), model)


def read_tree_nodes(spark: SparkSession, path: str) -> DataFrame:
    """Read the nodes of a saved ensemble, which the Python API does not expose. Leaves have `left` = -1."""
    return spark.read.parquet(f"{path}/trees/data").selectExpr(
        "treeID AS tree",
        "nodeData.id AS node",
        "nodeData.leftChild AS left",
        "nodeData.rightChild AS right",
        "nodeData.split.featureIndex AS feature",
        "get(nodeData.split.leftCategoriesOrThreshold, 0) AS threshold",
        "nodeData.rawCount AS cover",
        "nodeData.prediction AS value",
    )
