"""Fitting an MLlib ensemble from histograms of `BinnedRows`, for large training sets.

Thresholds, row samples and feature samples are MLlib's own, so this gives the trees of its `fit`,
except where rounding decides there. Of equally good splits the first wins. Impurities are not recorded.
"""

import json
from collections.abc import Iterator, Sequence
from contextlib import closing
from itertools import repeat
from math import ceil, nan
from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession

from tillroll.models.binned_rows import ROOT, BinnedRows, build_row_sample_flags
from tillroll.models.training import TrainingSet
from tillroll.sources.scratch import new_scratch_path

_GAIN_TIE_FACTOR = 1 - 1e-11

_NODE_SCHEMA = """
    treeID int, nodeData struct<id: int, prediction: double, impurity: double, impurityStats: array<double>,
        rawCount: bigint, gain: double, leftChild: int, rightChild: int,
        split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>
"""


class _Tree(NamedTuple):
    """The split and gain of each inner node, and the count and summed residual of every node."""

    weight: float
    splits: dict[int, tuple[int, int]]
    gains: dict[int, float]
    totals: dict[int, list[float]]

    def steps(self) -> dict[int, float]:
        return {
            node: self.weight * (total / max(count, 1))
            for node, (count, total) in self.totals.items()
        }


def fit_binned(
    learner: GBTClassifier | GBTRegressor, training: TrainingSet, fits: int = 1
) -> GBTClassificationModel | GBTRegressionModel:
    """The model of a learner with the default loss, no row weights and its feature sample given as a share."""
    spark = training.rows.sparkSession
    is_class = isinstance(learner, GBTClassifier)
    cuts = _find_split_thresholds(learner, training.rows)
    trees = []
    samples = build_row_sample_flags(
        learner.getMaxIter(), learner.getSubsamplingRate(), learner.getSeed()
    )
    share = float(learner.getFeatureSubsetStrategy())
    with closing(
        BinnedRows(training, learner.getLabelCol(), is_class, cuts, samples, fits)
    ) as rows:
        for number in range(learner.getMaxIter()):
            if trees:
                rows.add_tree(trees[-1].splits, trees[-1].steps())
            features = _sample_features(
                spark, len(cuts), share, learner.getSeed() + number
            )
            trees.append(_grow_tree(rows, learner, features, is_first=not trees))
    return _to_mllib_model(spark, learner, trees, cuts)


def _find_split_thresholds(
    learner: GBTClassifier | GBTRegressor, rows: DataFrame
) -> list[np.ndarray]:
    """Where MLlib would cut each feature, which the Python API does not expose. Invalid rows raise as in its `fit`."""
    jvm = rows.sparkSession._jvm

    def mllib(name: str):
        return getattr(getattr(jvm, f"org.apache.spark.ml.{name}$"), "MODULE$")

    learner._transfer_params_to_java()
    classes = jvm.scala.Option.apply(2 if isinstance(learner, GBTClassifier) else None)
    instances = mllib("util.DatasetUtils").extractInstances(
        learner._java_obj, rows._jdf, classes
    )
    strategy = jvm.org.apache.spark.mllib.tree.configuration.Strategy.defaultStrategy(
        "Regression"
    )
    strategy.setMaxBins(learner.getMaxBins())
    shape = mllib("tree.impl.DecisionTreeMetadata").buildMetadata(instances, strategy)
    splits = mllib("tree.impl.RandomForest").findSplits(
        instances, shape, learner.getSeed()
    )
    return [np.array([split.threshold() for split in feature]) for feature in splits]


def _sample_features(
    spark: SparkSession, width: int, share: float, seed: int
) -> Iterator[list[int]]:
    """The features that each node of a tree may use in turn: reservoir samples from MLlib's generators."""
    size = ceil(share * width)
    if size == width:
        yield from repeat(list(range(width)))
    seeds = getattr(spark._jvm, "java.util.Random")(seed)
    generator = getattr(spark._jvm, "org.apache.spark.util.random.XORShiftRandom")
    while True:
        chance = generator(seeds.nextLong())
        chosen = list(range(size))
        for feature in range(size, width):
            if (place := int(chance.nextDouble() * (feature + 1))) < size:
                chosen[place] = feature
        yield chosen


def _grow_tree(
    rows: BinnedRows,
    learner: GBTClassifier | GBTRegressor,
    features: Iterator[list[int]],
    is_first: bool,
) -> _Tree:
    """One Spark job a level. It counts the smaller child of each split; the other has the rest of the parent."""
    histograms = {ROOT: rows.histograms({}, [ROOT])[0]}
    everyone = histograms[ROOT][:, 0].sum(axis=1).tolist()
    tree, level = _Tree(
        1.0 if is_first else learner.getStepSize(), {}, {}, {ROOT: everyone}
    ), [ROOT]
    for depth in range(1, learner.getMaxDepth() + 1):
        for node in level:
            _split_node(tree, node, histograms[node], next(features), learner)
        pairs = [(2 * node, 2 * node + 1) for node in level if node in tree.splits]
        if not pairs or depth == learner.getMaxDepth():
            break
        smaller = [min(pair, key=lambda node: tree.totals[node][0]) for pair in pairs]
        for node, counted in zip(smaller, rows.histograms(tree.splits, smaller)):
            histograms[node], histograms[node ^ 1] = (
                counted,
                histograms[node // 2] - counted,
            )
        # MLlib deals out feature samples from the last child backwards, and none to a node of one class.
        level = [node for pair in pairs for node in pair][::-1]
        if is_first and isinstance(learner, GBTClassifier):
            level = [
                node
                for node in level
                if abs(tree.totals[node][1]) < tree.totals[node][0]
            ]
    return tree


def _split_node(
    tree: _Tree,
    node: int,
    histogram: np.ndarray,
    features: list[int],
    learner: GBTClassifier | GBTRegressor,
) -> None:
    """Split the node where that removes the most variance, if the learner allows it anywhere."""
    left = histogram[:, features].cumsum(axis=2)
    right = left[..., -1:] - left
    with np.errstate(divide="ignore", invalid="ignore"):
        gains = (
            left[0]
            * right[0]
            * ((left[1] / left[0] - right[1] / right[0]) / left[0, :, -1:]) ** 2
        )
    gains[np.minimum(left[0], right[0]) < learner.getMinInstancesPerNode()] = 0
    best = float(gains.max())
    if best > 0 and best >= learner.getMinInfoGain():
        place, last_bin = np.argwhere(gains >= best * _GAIN_TIE_FACTOR)[0].tolist()
        tree.splits[node], tree.gains[node] = (features[place], last_bin), best
        for child, side in enumerate((left, right), start=2 * node):
            tree.totals[child] = side[:, place, last_bin].tolist()


def _to_mllib_model(
    spark: SparkSession,
    learner: GBTClassifier | GBTRegressor,
    trees: Sequence[_Tree],
    cuts: Sequence[np.ndarray],
) -> GBTClassificationModel | GBTRegressionModel:
    """MLlib makes a model of given trees only by loading it, so they pass through its saved form."""

    def metadata(kind: str, settings: dict, **sizes: int) -> str:
        header = {
            "class": f"org.apache.spark.ml.{kind}",
            "timestamp": 0,
            "sparkVersion": spark.version,
        }
        return json.dumps(
            header
            | {"uid": learner.uid, "paramMap": settings, "defaultParamMap": {}}
            | sizes
        )

    is_class = isinstance(learner, GBTClassifier)
    path = new_scratch_path(spark, "trees")
    package, model = (
        ("classification", GBTClassificationModel)
        if is_class
        else ("regression", GBTRegressionModel)
    )
    settings = {param.name: value for param, value in learner.extractParamMap().items()}
    ensemble = metadata(
        f"{package}.{model.__name__}",
        settings,
        numFeatures=len(cuts),
        numTrees=len(trees),
    )
    member = metadata("regression.DecisionTreeRegressionModel", {})
    weights = [(number, member, tree.weight) for number, tree in enumerate(trees)]
    nodes = [
        (number, node)
        for number, tree in enumerate(trees)
        for node in _serialise_nodes(tree, cuts)
    ]
    for name, rows, schema, kind in (
        ("metadata", [(ensemble,)], "value string", "text"),
        (
            "treesMetadata",
            weights,
            "treeID int, metadata string, weights double",
            "parquet",
        ),
        ("data", nodes, _NODE_SCHEMA, "parquet"),
    ):
        spark.createDataFrame(
            spark.sparkContext.parallelize(rows, 1), schema
        ).write.save(f"{path}/{name}", kind)
    return model.load(path)


def _serialise_nodes(tree: _Tree, cuts: Sequence[np.ndarray]) -> Iterator[tuple]:
    ids = {node: index for index, node in enumerate(sorted(tree.totals))}
    for node, (count, total) in tree.totals.items():
        branches = (-1.0, -1, -1, (-1, [], -1))
        if node in tree.splits:
            feature, last_bin = tree.splits[node]
            split = (feature, [float(cuts[feature][last_bin])], -1)
            branches = (tree.gains[node], ids[2 * node], ids[2 * node + 1], split)
        yield ids[node], total / max(count, 1), nan, [count, total, nan], int(
            count
        ), *branches
