"""Customer tiers from k-means on recency, log frequency and log spend."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from math import dist

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    desc,
    element_at,
    expm1,
    expr,
    lit,
    row_number,
    sqrt,
    try_divide,
    zeroifnull,
)

from tillroll.functions.labels import TIER_ACTIONS, TIERS, lookup
from tillroll.functions.money import clipped_log1p, round_half_even
from tillroll.models.scaling import Scaling
from tillroll.models.silhouette import mean_silhouette
from tillroll.models.training import FEATURES_COLUMN, build_training_set
from tillroll.operators.shaping import union_all
from tillroll.session import run_concurrently
from tillroll.settings import SEED
from tillroll.sources import files
from tillroll.sources.publishing import get_current_version, new_version
from tillroll.sources.scratch import materialize

Centre = Sequence[float]

SCALED_FEATURES = ("z_recency", "z_frequency", "z_monetary")

# Initial cluster assignment for each rule-based segment in `refine_rule_segments`.
INITIAL_CLUSTERS = {
    "Champion": 0,
    "Loyal": 1,
    "At Risk": 2,
    "Hibernating": 3,
    "Lost": 3,
}


def _rfm_features() -> dict[str, Column]:
    return {
        "recency": col("recency"),
        "frequency": clipped_log1p("frequency"),
        "monetary": clipped_log1p("monetary"),
    }


def with_scaled_features(
    customers: DataFrame, scaling: Scaling | None = None
) -> DataFrame:
    """Add the `SCALED_FEATURES` columns, fitting the scaling on `customers` if none is given."""
    scaling = scaling or Scaling.fit(customers, _rfm_features())
    return customers.withColumns(scaling.scores(_rfm_features()))


def with_nearest_cluster(points: DataFrame, centres: Mapping[int, Centre]) -> DataFrame:
    """Add the nearest centre's `cluster` ID and the Euclidean `distance` to it. Ties go to the lowest ID."""
    cluster_ids = sorted(centres)
    distance_exprs = [
        " + ".join(
            f"pow({feature} - ({coord!r}D), 2)"
            for feature, coord in zip(SCALED_FEATURES, centres[i])
        )
        for i in cluster_ids
    ]
    squared_distances = array(*map(expr, distance_exprs)).cast("array<double>")
    nearest_position = array_position(
        squared_distances, array_min(squared_distances)
    ).cast("int")
    cluster = element_at(lit(cluster_ids).cast("array<int>"), nearest_position)
    return points.withColumns(
        {"cluster": cluster, "distance": sqrt(array_min(squared_distances))}
    )


def best_centres(
    points: DataFrame, k: int, starts: int = 10, seed: int = SEED
) -> list[Centre]:
    """Return the centres of the k-means run with the lowest inertia, or the distinct points if there are at most k.

    Centres are sorted so that the order is deterministic when several runs find the same solution.
    """
    # The first rows almost always contain more than k distinct points, so checking them first avoids a shuffle.
    features_df = points.select(*SCALED_FEATURES)
    if (
        len(set(features_df.take(100 * k))) <= k
        and len(distinct_points := features_df.distinct().take(k + 1)) <= k
    ):
        return sorted(map(tuple, distinct_points))
    vectors = build_training_set(points, ["customer_id"], SCALED_FEATURES).rows

    def fit_kmeans(run_index: int) -> tuple[float, list[Centre]]:
        model = KMeans(
            featuresCol=FEATURES_COLUMN,
            k=k,
            seed=seed + run_index,
            maxIter=300,
            tol=0.003,
        ).fit(vectors)
        return model.summary.trainingCost, sorted(
            {tuple(centre.tolist()) for centre in model.clusterCenters()}
        )

    vectors.persist()
    try:
        runs = run_concurrently(
            points.sparkSession,
            [partial(fit_kmeans, run_index) for run_index in range(starts)],
        )
    finally:
        vectors.unpersist()
    return min(runs)[1]


def cluster_centroids(
    clustered_df: DataFrame, names: Sequence[str] = TIERS
) -> DataFrame:
    """Return named centroids in original RFM units, ranked with recent, frequent, high-spending clusters first."""
    centres = clustered_df.groupBy("cluster").agg(
        count("*").alias("customers"),
        avg("recency").alias("recency"),
        round_half_even(expm1(avg(clipped_log1p("frequency"))), 1).alias("frequency"),
        round_half_even(expm1(avg(clipped_log1p("monetary"))), 0).alias("monetary"),
    )
    relative_spend = zeroifnull(
        try_divide("monetary", F.max("monetary").over(Window.partitionBy()))
    )
    return (
        centres.withColumn(
            "rank_score", 100 * relative_spend + 5 * col("frequency") - col("recency")
        )
        .withColumn(
            "rank", row_number().over(Window.orderBy(desc("rank_score"), "cluster"))
        )
        .withColumn(
            "cluster_name", lookup(col("rank"), dict(enumerate(names, start=1)))
        )
        .select("rank", "cluster_name", *centres.columns, "rank_score")
    )


@dataclass(frozen=True)
class SegmentModel:
    """Fitted scaling, cluster centres and tier names. Clusters are numbered by rank, so 0 is the best tier."""

    scaling: Scaling
    centres: Sequence[Centre]
    names: Sequence[str]

    @classmethod
    def fit(
        cls,
        customers: DataFrame,
        names: Sequence[str] = TIERS,
        starts: int = 10,
        seed: int = SEED,
    ) -> "SegmentModel":
        """Fit k-means with one cluster per tier name. Scans `customers` several times."""
        scaling = Scaling.fit(customers, _rfm_features())
        points = with_scaled_features(customers, scaling)
        centres = dict(enumerate(best_centres(points, len(names), starts, seed)))
        ranked = sorted(
            cluster_centroids(with_nearest_cluster(points, centres), names).collect()
        )
        return cls(scaling, [centres[row.cluster] for row in ranked], list(names))

    def assign(
        self, customers: DataFrame, actions: Mapping[str, str] = TIER_ACTIONS
    ) -> DataFrame:
        """Add the scaled features, `cluster`, `distance`, `cluster_name` and `action` without refitting."""
        return (
            with_nearest_cluster(
                with_scaled_features(customers, self.scaling),
                dict(enumerate(self.centres)),
            )
            .withColumn(
                "cluster_name", lookup(col("cluster"), dict(enumerate(self.names)))
            )
            .withColumn("action", lookup(col("cluster_name"), actions))
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        with new_version(spark, model_dir) as path:
            files.write_json(spark, f"{path}/model.json", asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "SegmentModel":
        model_data = files.read_json(
            spark, f"{get_current_version(spark, model_dir)}/model.json"
        )
        return cls(
            Scaling(**model_data["scaling"]),
            list(map(tuple, model_data["centres"])),
            model_data["names"],
        )


def compare_cluster_counts(
    points: DataFrame,
    k_values: Sequence[int] = (2, 4),
    starts: int = 10,
    seed: int = SEED,
) -> DataFrame:
    """Return the clusters, `inertia` and `silhouette` for each k, skipping any k with too few distinct points."""
    centre_sets = run_concurrently(
        points.sparkSession,
        [partial(best_centres, points, k, starts, seed) for k in k_values],
    )
    clustered_df = union_all(
        with_nearest_cluster(points, dict(enumerate(centres)))
        .withColumn("k", lit(k))
        .filter(lit(len(centres) == k))
        for k, centres in zip(k_values, centre_sets)
    )
    centres_by_k = {
        k: list(map(list, centres))
        for k, centres in zip(k_values, centre_sets)
        if centres
    }
    centres_expr = lookup(
        col("k"), {k: lit(centres) for k, centres in centres_by_k.items()}
    ).cast("array<array<double>>")
    cluster_stats = clustered_df.groupBy("k", "cluster").agg(
        count("*").alias("customers"), F.sum(col("distance") ** 2).alias("squares")
    )
    return cluster_stats.join(
        mean_silhouette(clustered_df, "k", "cluster", SCALED_FEATURES).select(
            "k", "silhouette"
        ),
        "k",
    ).select(
        "k",
        "cluster",
        "customers",
        *[
            centres_expr[col("cluster")][i].alias(feature)
            for i, feature in enumerate(SCALED_FEATURES)
        ],
        F.sum("squares").over(Window.partitionBy("k")).alias("inertia"),
        "silhouette",
    )


def refine_rule_segments(
    points: DataFrame, tolerance: float = 1e-4, max_iterations: int = 300
) -> DataFrame:
    """Run k-means initialised from the rule-based segment means, so that clusters keep their meaning.

    MLlib's DataFrame API does not accept initial centres, so each iteration of Lloyd's algorithm runs as
    one aggregation. It converges when the sum of squared centre shifts is at most `tolerance`.
    """

    def compute_centres(clustered_df: DataFrame) -> dict[int, Centre]:
        return {
            cluster: centre
            for cluster, *centre in clustered_df.groupBy("cluster")
            .avg(*SCALED_FEATURES)
            .collect()
        }

    points = materialize(points.select("customer_id", "segment", *SCALED_FEATURES))
    centres = compute_centres(
        points.withColumn("cluster", lookup(col("segment"), INITIAL_CLUSTERS))
    )
    iterations, squared_shift = 0, float("inf")
    while squared_shift > tolerance and iterations < max_iterations:
        new_centres = centres | compute_centres(with_nearest_cluster(points, centres))
        squared_shift = sum(
            dist(centres[cluster], new_centres[cluster]) ** 2 for cluster in centres
        )
        centres, iterations = new_centres, iterations + 1
    return (
        with_nearest_cluster(points, centres)
        .drop(*SCALED_FEATURES)
        .withColumn("rounds", lit(iterations))
    )
