"""Test k-means with pivot-based pruning against a pure-Python reference implementation."""

import hashlib
import math
from collections import Counter

import numpy as np
import pytest

from linkloom.llm import jobs
from linkloom.llm.clustering import (
    PivotSearch,
    cluster_vectors,
    compute_pivot_distances,
)
from linkloom.workspace import create_small_df
from tests.compare import collect_multiset
from tests.llm.helpers import read_table_by_key, write_corpus

SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def reference_k_means(rows, n_dimensions, n_clusters, n_iterations, seed=0):
    """Return ``(vec_id, cluster, distance)`` for each valid vector, along with the centroids."""
    points = [
        (vec_id, [math.floor(1024 * x) for x in vector])
        for vec_id, vector in rows
        if vector
        and len(vector) == n_dimensions
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    hashed_points = sorted(
        (sha256(f"{seed}:{'' if vec_id is None else vec_id}"), point)
        for vec_id, point in points
    )
    centroids = [point for _, point in hashed_points[:n_clusters]]

    def find_nearest_centroid(point):
        return min(
            (sum((x - y) ** 2 for x, y in zip(point, centroid, strict=True)), n)
            for n, centroid in enumerate(centroids)
        )

    for _ in range(n_iterations):
        labels = [find_nearest_centroid(point)[1] for _, point in points]
        for cluster in set(labels):
            cluster_points = [
                point
                for (_, point), label in zip(points, labels, strict=True)
                if label == cluster
            ]
            centroids[cluster] = [
                sum(column) // len(cluster_points)
                for column in zip(*cluster_points, strict=True)
            ]
    return [
        (vec_id, *find_nearest_centroid(point)[::-1]) for vec_id, point in points
    ], centroids


def build_reference_report(rows, *args):
    members, centroids = reference_k_means(rows, *args)
    inertias = Counter()
    for _, cluster, distance in members:
        inertias[cluster] += distance
    return Counter(
        (
            vec_id,
            cluster,
            *(
                n if n < 2**63 else None
                for n in (distance, inertias[cluster], inertias.total())
            ),
            sha256(",".join(map(str, centroids[cluster]))),
        )
        for vec_id, cluster, distance in members
    )


def test_pivot_search_matches_brute_force_including_ties():
    rng = np.random.default_rng(0)
    for n_dimensions in (1, 2, 5):
        points, centroids, pivots = (
            rng.integers(-3, 4, (n, n_dimensions)) for n in (2000, 9, 4)
        )
        search = PivotSearch(centroids.astype(object), pivots.astype(float))
        exact = np.square(points[:, None] - centroids).sum(axis=2)
        pivot_distances = compute_pivot_distances(search.pivots, points)
        clusters, distances, _ = search.nearest(points, pivot_distances)
        assert (search.lower_bounds(pivot_distances) <= exact).all()
        assert (clusters.tolist(), distances.tolist()) == (
            exact.argmin(axis=1).tolist(),
            exact.min(axis=1).tolist(),
        )


def test_pivots_prune_most_distance_computations_for_clustered_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(12, 16))[rng.integers(12, size=1500)] + rng.normal(
        0, 0.1, (1500, 16)
    )
    rows = list(enumerate(vectors.tolist()))
    result = cluster_vectors(
        create_small_df(spark, rows, SCHEMA).repartition(3), 16, 12, 4, pivot_sample=100
    )
    members, centroids = reference_k_means(rows, 16, 12, 4)
    assert (collect_multiset(result.members), result.centroids) == (
        Counter(members),
        centroids,
    )
    assert 1500 <= result.n_exact < 1500 * 12 / 4


@pytest.mark.parametrize("n_clusters", [3, 20])
def test_handles_edge_case_rows(spark, n_clusters):
    rows = (
        [(n, [0.5, -0.0004]) for n in range(6)]
        + [(6, [1.0, 2.0])] * 2
        + [(6, [0.0, 2.0]), (None, [-3.0, 1.0])]
    )
    rows += [
        (7, None),
        (8, []),
        (9, [1.0]),
        (10, [1.0, None]),
        (11, [math.nan, 0.0]),
        (12, [0.0, -math.inf]),
    ]
    rows += [(n, [1.0, 2.0, 3.0]) for n in range(100, 400)]
    vectors_df = create_small_df(
        spark, rows, "id BIGINT, numbers ARRAY<DOUBLE>"
    ).selectExpr("*", "1 AS vec_id", "2 AS lot")
    result = cluster_vectors(
        vectors_df, 2, n_clusters, 3, "id", "numbers", pivot_sample=1
    )
    members, centroids = reference_k_means(rows, 2, n_clusters, 3)
    assert (collect_multiset(result.members), result.centroids) == (
        Counter(members),
        centroids,
    )


@pytest.mark.parametrize("n_clusters", [1, 4])
def test_components_exceeding_int64_stay_exact(spark, tmp_path, n_clusters):
    rows = [(n, [n / 7, -n / 3]) for n in range(30)] + [
        (30, [3e38, 1.0]),
        (31, [-2.5e12, 1e7]),
    ]
    clusters_df = jobs.embedding_clusters(
        spark, write_corpus(tmp_path, embeddings=rows), 2, n_clusters, 4
    )
    assert collect_multiset(clusters_df) == build_reference_report(
        rows, 2, n_clusters, 4, 3
    )


def test_job_matches_reference(spark, sample_dir):
    rows = [
        (vec_id, row["embedding"])
        for vec_id, row in read_table_by_key(sample_dir, "embeddings", "vec_id").items()
    ]
    clusters_df = jobs.embedding_clusters(spark, sample_dir)
    assert [dtype for _, dtype in clusters_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
        "bigint",
        "string",
    ]
    assert collect_multiset(clusters_df) == build_reference_report(rows, 64, 8, 10, 3)
