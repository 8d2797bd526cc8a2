"""Test clustering and silhouette scores against brute-force NumPy reference implementations."""

import numpy as np
import pandas as pd
import pytest

from tests.support import assert_same_rows, query_duckdb
from tillroll.functions.labels import SCORECARD_ACTIONS, TIER_ACTIONS, TIERS
from tillroll.models.segmentation import (
    SCALED_FEATURES,
    INITIAL_CLUSTERS,
    SegmentModel,
    compare_cluster_counts,
    with_scaled_features,
)
from tillroll.models.silhouette import mean_silhouette
from tillroll.operators import customer_reports
from tillroll.operators.rfm import RFM
from tillroll.operators.shaping import create_local_dataframe
from tillroll.queries import business, exploration, forecasts, loading, segments
from tillroll.queries.customers import CUSTOMER_FEATURES_SQL, OVERVIEW_KPIS_SQL


@pytest.fixture(scope="module", params=["medium_shop", "awkward_shop"])
def shop(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def customers(spark, shop) -> pd.DataFrame:
    """Join the raw and scaled features from the reference SQL to the cluster assignments under test."""
    statement = f"FROM ({CUSTOMER_FEATURES_SQL}) JOIN ({segments.CLUSTER_FEATURES_SQL}) USING (customer_id)"
    clustered = segments.customer_segmentation(spark, shop).toPandas()
    merged = query_duckdb(shop, statement).merge(
        clustered, how="outer", validate="one_to_one"
    )
    assert not merged.isna().any(axis=None)
    return merged.set_index("customer_id").sort_index()


def pairwise_distances(points, other_points) -> np.ndarray:
    return np.linalg.norm(
        np.asarray(points)[:, None] - np.asarray(other_points), axis=2
    )


def reference_kmeans(
    points: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, int]:
    for iterations in range(1, 301):
        labels = pairwise_distances(points, centroids).argmin(axis=1)
        previous, centroids = centroids, np.array(
            [points[labels == i].mean(axis=0) for i in range(len(centroids))]
        )
        if ((centroids - previous) ** 2).sum() <= 1e-4:
            break
    return centroids, iterations


def best_inertia(points: np.ndarray, k: int) -> float:
    inits = [
        np.random.default_rng(seed).choice(points, k, replace=False)
        for seed in range(10)
    ]
    return min(
        (
            pairwise_distances(points, reference_kmeans(points, init)[0]).min(axis=1)
            ** 2
        ).sum()
        for init in inits
    )


def exact_silhouette(points, labels) -> float:
    distances, labels, scores = (
        pairwise_distances(points, points),
        np.asarray(labels),
        [],
    )
    for row, label in zip(distances, labels):
        same_cluster = labels == label
        a = row[same_cluster].sum() / max(same_cluster.sum() - 1, 1)
        b = min(row[labels == other].mean() for other in set(labels) - {label})
        scores.append(
            (b - a) / max(a, b) if same_cluster.sum() > 1 and max(a, b) > 0 else 0
        )
    return float(np.mean(scores))


def test_kmeans_converges_with_inertia_close_to_reference(customers):
    points = customers[list(SCALED_FEATURES)].to_numpy()
    means = customers.groupby("cluster")[list(SCALED_FEATURES)].mean()
    assert means.index.tolist() == [0, 1, 2, 3]
    assert (
        pairwise_distances(points, means).argmin(axis=1) == customers.cluster
    ).mean() >= 0.995
    assert (
        (points - means.loc[customers.cluster].to_numpy()) ** 2
    ).sum() <= 1.01 * best_inertia(points, 4)
    assert customers.action.equals(customers.cluster_name.map(TIER_ACTIONS))


def test_tiers_are_named_by_centroid_rank(spark, shop, customers):
    grouped = customers.groupby(["cluster_name", "cluster"])
    geometric_means = grouped[["frequency", "monetary"]].agg(
        lambda values: np.expm1(np.log1p(values.clip(0)).mean())
    )
    centroids = pd.DataFrame(
        {"customers": grouped.size(), "recency": grouped.recency.mean()}
    )
    centroids = centroids.join(geometric_means.round({"frequency": 1, "monetary": 0}))
    centroids["score"] = (
        -centroids.recency
        + 100 * centroids.monetary / centroids.monetary.max()
        + 5 * centroids.frequency
    )
    ranked = centroids.sort_values("score", ascending=False).reset_index()
    assert tuple(ranked.cluster_name) == TIERS
    assert_same_rows(
        segments.cluster_centroids(spark, shop),
        ranked.set_index(ranked.index + 1).itertuples(),
    )


def test_tier_summaries(spark, shop, customers):
    grouped = customers.groupby("cluster_name")
    sizes = grouped.size()
    means = grouped[[*RFM, "churned"]].mean()

    profile = (
        segments.segment_profile(spark, shop)
        .toPandas()
        .set_index("cluster_name")
        .sort_index()
    )
    np.testing.assert_allclose(profile, pd.concat([sizes, means], axis=1), atol=0.00501)
    long_pdf = segments.segment_rfm_means(spark, shop).toPandas()
    wide_pdf = long_pdf.pivot(
        index="cluster_name", columns="metric", values="mean_value"
    )
    np.testing.assert_allclose(wide_pdf[list(RFM)], means[list(RFM)], atol=0.0501)
    shares = 100 * sizes / len(customers)
    expected_scorecard = [
        (
            rank,
            name,
            SCORECARD_ACTIONS[name],
            sizes[name],
            shares[name],
            100 * means.churned[name],
        )
        for rank, name in enumerate(TIERS, start=1)
    ]
    assert_same_rows(segments.segment_scorecard(spark, shop), expected_scorecard)


def test_cluster_and_rule_segment_silhouettes_match_reference(spark, shop, customers):
    actual = {
        row.scheme: row for row in segments.segment_silhouette(spark, shop).collect()
    }
    for scheme, labels in (
        ("clusters", customers.cluster),
        ("rules", customers.segment),
    ):
        expected = pytest.approx(
            exact_silhouette(customers[list(SCALED_FEATURES)], labels), abs=0.005
        )
        assert actual[scheme][1:] == (len(customers), labels.nunique(), expected)


def test_silhouette_edge_cases(spark):
    rng = np.random.default_rng(3)
    samples = rng.normal(size=(900, 3))
    schemes = {
        "heavy tails": (rng.standard_cauchy((900, 3)), rng.integers(3, size=900)),
        "far outlier": (
            np.vstack([samples, [[900, 0, 0]], [[-900, 0, 0]]]),
            [*(samples[:, 0] > 0), 1, 0],
        ),
        "on a line": (samples * [1, 0, 0], samples[:, 0] > 1),
        "lattice": (samples.round(), samples[:, 1] > 0.2),
        "handful": (samples[:5], [0, 0, 1, 1, 2]),
        "all equal": (np.full((7, 3), 0.1), [0, 0, 0, 1, 1, 1, 1]),
        "one group": (samples[:9], [0] * 9),
    }
    rows = [
        (name, int(label), *point)
        for name, (points, labels) in schemes.items()
        for point, label in zip(points, labels)
    ]
    points = create_local_dataframe(
        spark, rows, "scheme string, label int, x double, y double, z double"
    )
    actual = {
        row.scheme: row.silhouette
        for row in mean_silhouette(points, "scheme", "label", "xyz").collect()
    }
    assert actual.pop("one group") is None
    assert actual == pytest.approx(
        {name: exact_silhouette(*schemes[name]) for name in actual}, abs=0.01
    )


def test_metrics_for_two_and_four_clusters_match_reference(spark, shop, customers):
    points = customers[list(SCALED_FEATURES)].to_numpy()
    comparison = segments.silhouette_by_k(spark, shop).toPandas().sort_values("cluster")
    assert sorted(comparison.k) == [2, 2, 4, 4, 4, 4]
    for k, clusters in comparison.groupby("k"):
        distances = pairwise_distances(points, clusters[list(SCALED_FEATURES)])
        labels = distances.argmin(axis=1)
        assert clusters.customers.tolist() == np.bincount(labels).tolist()
        np.testing.assert_allclose(
            clusters[list(SCALED_FEATURES)],
            pd.DataFrame(points).groupby(labels).mean(),
            atol=0.02,
        )
        np.testing.assert_allclose(clusters.inertia, (distances.min(axis=1) ** 2).sum())
        np.testing.assert_allclose(
            clusters.silhouette, exact_silhouette(points, labels), atol=0.005
        )
        assert clusters.inertia.max() <= 1.01 * best_inertia(points, k)


def test_kmeans_seeded_from_rule_segments_matches_reference(spark, shop, customers):
    points = customers[list(SCALED_FEATURES)]
    initial_centroids = points.groupby(customers.segment.map(INITIAL_CLUSTERS)).mean()
    centroids, iterations = reference_kmeans(
        points.to_numpy(), initial_centroids.to_numpy()
    )
    distances = pairwise_distances(points, centroids)
    expected = customers[["segment"]].assign(
        cluster=distances.argmin(axis=1), distance=distances.min(axis=1), n=iterations
    )
    assert_same_rows(
        segments.clusters_from_rule_segments(spark, shop), expected.itertuples()
    )


def test_extract_customers_are_scaled_with_training_statistics(spark, shop, customers):
    def build_features(pdf: pd.DataFrame) -> np.ndarray:
        return np.column_stack(
            [
                pdf.recency,
                np.log1p(pdf.frequency),
                np.log1p(pdf.monetary.astype(float).clip(0)),
            ]
        )

    assigned = (
        segments.segment_extract_customers(spark, shop)
        .orderBy("customer_id")
        .toPandas()
    )
    extract_ctes = f"WITH invoices AS ({loading.BUILD_INVOICES_SQL}), invoice_items AS ({loading.BUILD_INVOICE_ITEMS_SQL})"
    expected = query_duckdb(
        shop, f"{extract_ctes} {business.RFM_BASE_SQL} ORDER BY customer_id"
    )
    np.testing.assert_allclose(assigned[["customer_id", *RFM]].astype(float), expected)

    training = build_features(customers)
    centroids = customers.groupby("cluster_name")[list(SCALED_FEATURES)].mean()
    distances = pairwise_distances(
        (build_features(assigned) - training.mean(axis=0)) / training.std(axis=0),
        centroids,
    )
    np.testing.assert_allclose(assigned.distance, distances.min(axis=1), atol=0.02)
    assert (
        centroids.index[distances.argmin(axis=1)] == assigned.cluster_name
    ).mean() > 0.99


def test_fewer_distinct_customers_than_tiers(spark, tmp_path):
    rows = [(1, 5, 9, 900.0, 0), (2, 5, 9, 900.0, 0), (3, 400, 1, -3.0, 1)]
    df = create_local_dataframe(
        spark,
        rows,
        "customer_id bigint, recency int, frequency bigint, monetary double, churned int",
    )
    model = SegmentModel.fit(df)
    model.save(spark, str(tmp_path))
    assert SegmentModel.load(spark, str(tmp_path)) == model
    assert_same_rows(
        customer_reports.segment_scorecard(model.assign(df)).select(
            "cluster_name", "customers", "churn_pct"
        ),
        zip(TIERS, [2, 1, 0, 0], [0.0, 100.0, None, None]),
    )
    wide_df = customer_reports.segment_rfm_means(model.assign(df), long=False)
    assert [row.recency for row in wide_df.collect()] == [5, 400, None, None]
    assert_same_rows(
        compare_cluster_counts(with_scaled_features(df)).select("k", "customers"),
        [(2, 2), (2, 1)],
    )


def test_identical_customers_form_one_tier(spark):
    identical_df = spark.range(6).selectExpr(
        "id AS customer_id", "7 AS recency", "1L AS frequency", "0.1D AS monetary"
    )
    assigned_df = SegmentModel.fit(identical_df).assign(identical_df)
    assert_same_rows(
        assigned_df.select("cluster", "cluster_name", "distance"),
        [(0, "Champions", 0.0)] * 6,
    )


def test_sample_is_unbiased_and_deterministic(spark):
    customers_df = spark.range(20_000).selectExpr(
        "id AS customer_id", "1 AS recency", "-1D AS monetary", "'Lost' AS cluster_name"
    )
    sample_df = customer_reports.segment_sample(customers_df)
    assert_same_rows(
        customer_reports.segment_sample(customers_df.repartition(7)), sample_df
    )
    sample_pdf = sample_df.toPandas()
    assert sample_pdf.customer_id.nunique() == 2_000 and set(
        sample_pdf.log_monetary
    ) == {0}
    assert abs((sample_pdf.customer_id < 10_000).mean() - 0.5) < 0.04


def test_dashboard_manifest(spark, shop, customers):
    reference_queries = {
        "overview_kpis": (OVERVIEW_KPIS_SQL, "total_revenue"),
        "monthly_revenue": (business.MONTHLY_REVENUE_SQL, "unique_customers"),
        "top_export_countries": (exploration.TOP_EXPORT_COUNTRIES_SQL, "revenue"),
        "weekly_features": (forecasts.WEEKLY_FEATURES_SQL, "orders"),
        "recent_weeks": (forecasts.RECENT_WEEKS_SQL, "revenue"),
    }
    expected = [
        *query_duckdb(shop, business.build_manifest_sql(reference_queries))
        .drop(columns="chart_no")
        .itertuples(index=False),
        ("segment_scorecard", 4, float(len(customers))),
        ("segment_sample", len(customers), None),
        ("segment_rfm_means", 12, None),
    ]
    manifest = segments.dashboard_refresh(spark, shop)
    assert_same_rows(
        manifest.selectExpr("dataset", "row_count", "double(control_total)"), expected
    )


@pytest.mark.parametrize(
    ("query", "rows"),
    [
        (segments.customer_segmentation, 0),
        (segments.segment_scorecard, 4),
        (segments.segment_rfm_means, 12),
        (segments.segment_silhouette, 2),
        (segments.silhouette_by_k, 0),
        (segments.clusters_from_rule_segments, 0),
        (segments.segment_extract_customers, 0),
        (segments.dashboard_refresh, 8),
    ],
)
def test_row_counts_for_empty_input(spark, empty_shop, query, rows):
    assert len(query(spark, empty_shop).collect()) == rows
