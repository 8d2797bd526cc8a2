"""Linear classifiers, fitted on a labelled sample of bounded size."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    create_map,
    lit,
    shiftrightunsigned,
    xxhash64,
)

MAX_CLASSES = 1024


@dataclass(frozen=True)
class LinearModel:
    """A set of binary classifiers, each with one column of `weights` and one `bias` term."""

    weights: np.ndarray
    bias: np.ndarray

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds. Unlike matmul, einsum keeps each row's result independent of the rest of the batch."""
        return (
            np.einsum(
                "rf,qf->rq", features, np.ascontiguousarray(self.weights.T)
            ).astype(float)
            + self.bias
        )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def balanced_sample(
    df: DataFrame, label_col: str, sample_key: Column, max_rows: int
) -> DataFrame:
    """Return a stratified sample of at most `max_rows` rows, with an equal quota per label.

    Labels below their quota keep all their rows. Sampling is deterministic: rows are selected by a
    hash of `sample_key`, which is added as `draw`. Rows are deduplicated by sample key and label.
    """
    hashed_df = df.withColumn("draw", shiftrightunsigned(xxhash64(sample_key), 1))
    counts = (
        hashed_df.groupBy(label_col)
        .agg(approx_count_distinct("draw"))
        .take(MAX_CLASSES + 1)
    )
    if len(counts) > MAX_CLASSES:
        raise ValueError(f"{label_col} has more than {MAX_CLASSES} values")
    if not counts:
        return hashed_df
    fractions = create_map(
        *[
            lit(x)
            for label, count in counts
            for x in (label, max_rows / len(counts) / count)
        ]
    )
    scaled_hash = col("draw") / 2.0**63 / fractions[col(label_col)]
    return (
        hashed_df.filter(scaled_hash < 1)
        .dropDuplicates(["draw", label_col])
        .orderBy(scaled_hash, "draw", label_col)
        .limit(max_rows)
    )


def as_matrix(features: pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow column of float arrays to a NumPy matrix with one row per array."""
    arrays = [chunk.flatten().to_numpy() for chunk in features.chunks]
    return np.concatenate([np.zeros(0, np.float32), *arrays]).reshape(
        len(features), width
    )


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    steps: int,
    ridge: float,
    lasso: float = 0.0,
    positive: bool = False,
) -> LinearModel:
    """Fit a regularised logistic regression per column of 0/1 `targets` by accelerated proximal gradient descent.

    The penalties are added to the summed loss, so their effect decreases as the sample grows. With
    `positive`, weights are constrained to be non-negative.
    """
    feature_means = features.mean(axis=0)
    features -= feature_means
    targets = targets.astype(np.float32)
    step_size = np.float32(1 / (1.1 * _largest_eigenvalue(features) / 4 + ridge))
    weights = lookahead_weights = np.zeros(
        (features.shape[1], targets.shape[1]), np.float32
    )
    bias = lookahead_bias = np.zeros(targets.shape[1], np.float32)
    for step in range(steps):
        errors = sigmoid(features @ lookahead_weights + lookahead_bias) - targets
        next_weights = lookahead_weights - step_size * (
            (errors.T @ features).T + ridge * lookahead_weights
        )
        next_weights -= np.clip(
            next_weights, -np.inf if positive else -step_size * lasso, step_size * lasso
        )
        next_bias = lookahead_bias - 4 * errors.mean(axis=0)
        momentum = step / (step + 3)
        lookahead_weights = next_weights + momentum * (next_weights - weights)
        lookahead_bias = next_bias + momentum * (next_bias - bias)
        weights, bias = next_weights, next_bias
    features += feature_means
    return LinearModel(weights, bias - feature_means @ weights)


def _largest_eigenvalue(features: np.ndarray) -> float:
    eigenvector = np.random.default_rng(0).random(features.shape[1], np.float32)
    eigenvalue = 0.0
    for _ in range(20):
        eigenvector = (features @ eigenvector) @ features
        eigenvalue = float(np.linalg.norm(eigenvector))
        eigenvector /= eigenvalue or 1
    return eigenvalue
