"""Exact Shapley values of the saved churn model, in log-odds.

The value of a feature subset is the model's expected output when splits on those features use the
customer's values and all other splits are weighted by training cover (Lundberg et al., 2018). A
leaf's contribution depends only on which of its path conditions the customer satisfies, so it is
precomputed per leaf and explaining a customer is a lookup. The size of the lookup tables depends
only on the number and depth of the trees; the customer data stays distributed.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    col,
    desc,
    inline,
    lit,
    pandas_udf,
    row_number,
    zeroifnull,
)

from tillroll.models.boosting import BoostedTrees, read_tree_nodes
from tillroll.operators.shaping import create_local_dataframe, union_all
from tillroll.operators.sizing import spread
from tillroll.sources.publishing import get_current_version


class _PathCondition(NamedTuple):
    """A path's interval (low, high] for one feature, and the `share` of training rows that satisfy it."""

    low: float = -np.inf
    high: float = np.inf
    share: float = 1.0


class _TreeTable(NamedTuple):
    """Per-leaf lookup table of path features, their intervals, and contributions by condition bitmask."""

    features: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    contributions: np.ndarray
    expected: float


def explain(customers: DataFrame, model_dir: str) -> DataFrame:
    """Return one row per customer and feature. `base_value` plus a customer's contributions is their log-odds."""
    trees, contributions, base_value = _build_explainer(
        customers.sparkSession, model_dir
    )
    explanations = trees.predict(
        spread(customers, "customer_id"), "churn_probability"
    ).select(
        "customer_id",
        lit(list(trees.features)).alias("feature"),
        _feature_array(trees).alias("feature_value"),
        contributions.alias("contribution"),
        "churn_probability",
    )
    return explanations.select(
        "customer_id",
        inline(arrays_zip("feature", "feature_value", "contribution")),
        lit(base_value).alias("base_value"),
        "churn_probability",
    )


def with_feature_effects(
    df: DataFrame, model_dir: str, baseline: Mapping[str, float]
) -> DataFrame:
    """Add an `effect_<feature>` column per feature. The effects sum to the row's log-odds minus the baseline's.

    Features outside a subset take their baseline value, so a feature equal to its baseline has no effect.
    """
    trees, contributions, _ = _build_explainer(df.sparkSession, model_dir, baseline)
    effects = {
        f"effect_{name}": col("_effects")[index]
        for index, name in enumerate(trees.features)
    }
    return (
        df.withColumn("_effects", contributions).withColumns(effects).drop("_effects")
    )


def importance(explanations: DataFrame, features: Sequence[str]) -> DataFrame:
    """Rank all features by mean absolute contribution, which is 0 if `explanations` is empty."""
    all_features = create_local_dataframe(
        explanations.sparkSession, zip(features), "feature string"
    )
    mean = zeroifnull(avg(F.abs("contribution"))).alias("importance")
    means = (
        union_all([explanations.select("feature", "contribution"), all_features])
        .groupBy("feature")
        .agg(mean)
    )
    return means.withColumn(
        "rank", row_number().over(Window.orderBy(desc("importance"), "feature"))
    )


def _build_explainer(
    spark: SparkSession, model_dir: str, baseline: Mapping[str, float] | None = None
) -> tuple[BoostedTrees, Column, float]:
    """Return the saved trees, an array column of feature contributions, and the base value in log-odds."""
    path = get_current_version(spark, model_dir)
    trees = BoostedTrees.load(spark, path)
    if trees.model is None:
        return trees, lit([0.0] * len(trees.features)), 0.0
    nodes = defaultdict(dict)
    for node in read_tree_nodes(spark, path).collect():
        nodes[node.tree][node.node] = node
    baseline_point = baseline and [baseline[name] for name in trees.features]
    # MLlib's margin is half the log-odds.
    weights = [2 * weight for weight in trees.model.treeWeights]
    tables = [
        _build_tree_table(nodes[tree], weight, len(trees.features), baseline_point)
        for tree, weight in enumerate(weights)
    ]
    # Broadcast plain tuples, because executors unpickle them without this package installed.
    broadcast_tables = spark.sparkContext.broadcast(list(map(tuple, tables)))

    @pandas_udf("array<double>")
    def contributions_udf(values: pd.Series) -> pd.Series:
        points = np.asfortranarray(np.stack(values.to_numpy()))
        return pd.Series(
            list(
                sum(
                    _look_up_contributions(_TreeTable(*table), points)
                    for table in broadcast_tables.value
                )
            )
        )

    return (
        trees,
        contributions_udf(_feature_array(trees)),
        float(sum(table.expected for table in tables)),
    )


def _feature_array(trees: BoostedTrees) -> Column:
    return array(*[col(name).cast("double") for name in trees.features])


def _iter_leaf_paths(
    nodes: Mapping[int, Row],
    node: Row,
    path: dict[int, _PathCondition],
    baseline: Sequence[float] | None,
) -> Iterator[tuple[float, dict[int, _PathCondition]]]:
    if node.left < 0:
        yield node.value, path
        return
    low, high, share = path.get(node.feature, _PathCondition())
    left, right = nodes[node.left], nodes[node.right]
    intervals = (low, min(high, node.threshold)), (max(low, node.threshold), high)
    for child, interval in zip((left, right), intervals):
        if baseline:
            branch_share = (baseline[node.feature] <= node.threshold) == (child is left)
        else:
            branch_share = child.cover / (left.cover + right.cover)
        yield from _iter_leaf_paths(
            nodes,
            child,
            path | {node.feature: _PathCondition(*interval, share * branch_share)},
            baseline,
        )


def _build_tree_table(
    nodes: Mapping[int, Row],
    weight: float,
    width: int,
    baseline: Sequence[float] | None,
) -> _TreeTable:
    """Precompute each leaf's contributions to `width` features for every combination of satisfied conditions.

    A Shapley value is the integral of a feature's marginal contribution over the probability t that
    each other feature is included (Owen, 1972). For a leaf the integrand is a polynomial in t, which
    Gauss-Legendre quadrature integrates exactly. Short paths are padded with always-true conditions,
    which contribute nothing.
    """
    leaf_values, paths = zip(*_iter_leaf_paths(nodes, nodes[0], {}, baseline))
    leaf_values = weight * np.array(leaf_values)
    depth = max(1, *map(len, paths))
    features = np.array([[*path, *[0] * (depth - len(path))] for path in paths])
    conditions = np.array(
        [[*path.values(), *[_PathCondition()] * (depth - len(path))] for path in paths]
    )
    lows, highs, shares = np.moveaxis(conditions, -1, 0)

    satisfied = (np.arange(2**depth)[:, None] >> np.arange(depth)) & 1
    delta = satisfied - shares[:, None]
    roots, root_weights = np.polynomial.legendre.leggauss((depth + 1) // 2)
    integral = 0
    for t, root_weight in zip((roots + 1) / 2, root_weights / 2):
        factors = shares[:, None] + t * delta
        integral = integral + root_weight * factors.prod(
            axis=2, keepdims=True
        ) / np.where(factors == 0, 1, factors)
    contributions = (leaf_values[:, None, None] * delta * integral) @ np.eye(width)[
        features
    ]
    return _TreeTable(
        features, lows, highs, contributions, leaf_values @ shares.prod(axis=1)
    )


def _look_up_contributions(table: _TreeTable, points: np.ndarray) -> np.ndarray:
    """Look up contributions for one representative per cell, as points that no split separates share them."""
    cell_ids = _assign_cell_ids(table, points)
    representatives = np.empty(cell_ids.max() + 1, np.intp)
    representatives[cell_ids] = np.arange(len(points))
    return _sum_leaf_contributions(table, points[representatives]).take(
        cell_ids, axis=0
    )


def _assign_cell_ids(table: _TreeTable, points: np.ndarray) -> np.ndarray:
    """Assign consecutive IDs from 0, shared by points on the same side of every split threshold."""
    cell_ids = np.zeros(len(points), np.int64)
    splits = sorted(
        set(zip(table.features.ravel().tolist(), table.lows.ravel().tolist()))
    )
    spare_bits = 63 - len(points).bit_length()
    for start in range(0, len(splits), spare_bits):
        for feature, threshold in splits[start : start + spare_bits]:
            cell_ids <<= 1
            cell_ids |= points[:, feature] > threshold
        cell_ids = pd.factorize(cell_ids)[0]
    return cell_ids


def _sum_leaf_contributions(table: _TreeTable, points: np.ndarray) -> np.ndarray:
    feature_values = points.T[table.features]
    satisfied = (feature_values > table.lows[..., None]) & (
        feature_values <= table.highs[..., None]
    )
    bitmasks = sum(
        satisfied[:, bit].astype(np.uint16) << bit for bit in range(satisfied.shape[1])
    )
    return sum(
        leaf.take(bitmask, axis=0)
        for leaf, bitmask in zip(table.contributions, bitmasks)
    )
