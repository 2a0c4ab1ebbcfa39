"""K-means in exact integer arithmetic, using a LAESA pivot table to prune distance computations.

The distances from each vector to a few fixed pivots are precomputed. By the triangle inequality, the distance between
a vector and a centroid is at least the difference of their distances to any pivot. Each iteration checks centroids in
order of that lower bound, and computes an exact distance only if the bound doesn't exceed the best distance so far.

Each iteration scans the materialized table once. It shuffles one row per centroid component and task; the vectors
themselves are never shuffled.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from linkloom.shipping import ship_library
from linkloom.workspace import create_small_df, materialize

PIVOT_SAMPLE_SIZE = 4096
MAX_PIVOTS = 16

# Approximate number of (vector, centroid) lower bounds held in memory at a time.
BATCH_CELLS = 2**20

# Pivot distances are floats, so bounds are relaxed by this relative tolerance, which far exceeds any rounding error.
_EPSILON = 1e-9

# Arbitrary-precision sums are passed to Spark as digits in this base.
_BASE = 2**62
_LONG_MAX = 2**63 - 1

_POINTS_SCHEMA = "vec_id BIGINT, point ARRAY<DOUBLE>, to_pivots ARRAY<DOUBLE>"
_MEMBERS_SCHEMA = "vec_id BIGINT, cluster INT, distance BIGINT"


@dataclass(frozen=True)
class Clustering:
    """The result of ``cluster_vectors``.

    Attributes:
        members: ``(vec_id, cluster, distance)`` per valid vector; the squared distance is null if it overflows int64.
        centroids: The components of each cluster's centroid.
        inertias: The sum of the squared distances in each cluster.
        n_exact: The number of exact distance computations in the final assignment.
    """

    members: DataFrame
    centroids: Sequence[Sequence[int]]
    inertias: Sequence[int]
    n_exact: int


@dataclass(frozen=True)
class PivotSearch:
    """Nearest-centroid search that prunes candidates using ``pivots``. ``centroids`` holds Python integers."""

    centroids: np.ndarray
    pivots: np.ndarray

    def lower_bounds(self, pivot_distances: np.ndarray) -> np.ndarray:
        """Return a lower bound on the squared distance for each (vector, centroid) pair."""
        centroids = self.centroids.astype(float)
        tolerance = _EPSILON * np.linalg.norm(centroids, axis=1)
        bounds = np.zeros((len(pivot_distances), len(centroids)))
        for point_dist, centroid_dist in zip(
            pivot_distances.T[:, :, None],
            compute_pivot_distances(self.pivots, centroids).T,
            strict=True,
        ):
            np.fmax(
                bounds,
                np.abs(point_dist - centroid_dist)
                - _EPSILON * (point_dist + centroid_dist)
                - tolerance,
                out=bounds,
            )
        return bounds**2

    def nearest(
        self, points: np.ndarray, pivot_distances: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each integer point's nearest cluster, squared distance and number of exact distance computations."""
        centroids = as_integers(self.centroids)
        bounds = self.lower_bounds(pivot_distances)
        clusters, n_exact = np.zeros((2, len(points)), np.int64)
        best_dist = np.zeros(len(points), np.result_type(points, centroids))
        rows = np.arange(len(points))
        for rank, candidates in enumerate(bounds.argsort(axis=1).T):
            if rank:
                rows = rows[bounds[rows, candidates[rows]] <= best_dist[rows]]
            if not len(rows):
                break
            cluster_ids = candidates[rows]
            dist = np.square(points[rows] - centroids[cluster_ids]).sum(axis=1)
            is_better = (
                (rank == 0)
                | (dist < best_dist[rows])
                | (dist == best_dist[rows]) & (cluster_ids < clusters[rows])
            )
            clusters[rows[is_better]], best_dist[rows[is_better]] = (
                cluster_ids[is_better],
                dist[is_better],
            )
            n_exact[rows] += 1
        return clusters, best_dist, n_exact

    def totals(self, points: np.ndarray, pivot_distances: np.ndarray) -> np.ndarray:
        """Return one row per cluster: component sums, size, inertia and number of exact distance computations."""
        clusters, distances, n_exact = self.nearest(points, pivot_distances)
        totals = np.zeros((len(self.centroids), points.shape[1] + 3), object)
        for cluster in np.unique(clusters):
            in_cluster = clusters == cluster
            stats = (
                int(in_cluster.sum()),
                sum(distances[in_cluster].tolist()),
                int(n_exact[in_cluster].sum()),
            )
            totals[cluster] = [*points[in_cluster].sum(axis=0).tolist(), *stats]
        return totals

    def moved(self, totals: np.ndarray) -> "PivotSearch":
        """Return a copy with each non-empty cluster's centroid updated to its mean, rounded down."""
        sums, sizes = totals[:, :-3], totals[:, -3:-2]
        return PivotSearch(
            np.where(sizes > 0, sums // np.maximum(sizes, 1), self.centroids),
            self.pivots,
        )


def cluster_vectors(
    vectors: DataFrame,
    n_dimensions: int,
    n_clusters: int,
    max_iterations: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    scale: int = 1024,
    seed: int = 0,
    pivot_sample: int = PIVOT_SAMPLE_SIZE,
) -> Clustering:
    """Cluster the vectors that have ``n_dimensions`` finite components, dropping all others, including nulls.

    Each component ``x`` is quantized to ``floor(scale * x)``. Centroids are initialized to the vectors with the
    smallest SHA-256 of ``<seed>:<id>``, so there are never more clusters than vectors, and empty input yields none.
    Each iteration assigns every vector to its nearest centroid, breaking ties by lowest index, and updates each
    non-empty cluster's centroid to its mean, rounded down. A final pass assigns vectors to the resulting centroids.

    Duplicate rows are counted separately, a null id is hashed as the empty string, and other columns are ignored.
    Pivots are chosen from at most ``pivot_sample`` vectors and affect only performance.
    """
    if min(n_dimensions, n_clusters) < 1 or max_iterations < 0:
        raise ValueError(
            "There must be a dimension and a cluster, and the rounds can't be negative"
        )
    ship_library(vectors.sparkSession)
    valid_vectors = vectors.select(
        col(id_col).cast("long").alias("vec_id"),
        col(vector_col).cast("array<double>").alias("vector"),
    ).filter(
        f"size(vector) = {n_dimensions:d} AND forall(vector, x -> abs({scale:d} * x) < double('inf'))"
    )
    sample = _sample_by_hash(
        valid_vectors, seed, n_clusters, max(n_clusters, pivot_sample), vectors.count()
    )
    if not len(sample):
        return Clustering(
            create_small_df(vectors.sparkSession, [], _MEMBERS_SCHEMA), [], [], 0
        )
    search = _init_pivot_search(
        as_integers(np.floor(scale * _lists_to_matrix(sample))),
        n_clusters,
        max_iterations,
    )
    points_df = materialize(
        valid_vectors.mapInArrow(
            partial(_with_pivot_distances, pivots=search.pivots, scale=scale),
            _POINTS_SCHEMA,
        )
    )

    totals = _aggregate_cluster_totals(points_df, search)
    for _ in range(max_iterations):
        updated_search = search.moved(totals)
        if np.array_equal(updated_search.centroids, search.centroids):
            break
        search = updated_search
        totals = _aggregate_cluster_totals(points_df, updated_search)
    members = points_df.mapInArrow(
        partial(_assign_clusters, search=search), _MEMBERS_SCHEMA
    )
    return Clustering(
        members, search.centroids.tolist(), totals[:, -2].tolist(), totals[:, -1].sum()
    )


def as_integers(matrix: np.ndarray) -> np.ndarray:
    """Cast an integer-valued matrix to int64, or to Python integers if squared row distances could overflow."""
    if 2 * int(np.abs(matrix).max()) <= (_LONG_MAX / 2 / matrix.shape[1]) ** 0.5:
        return matrix.astype(np.int64)
    return np.frompyfunc(int, 1, 1)(matrix)


def as_long(number: int) -> int | None:
    """Return the non-negative ``number`` if it fits in int64, otherwise None."""
    return number if number <= _LONG_MAX else None


def compute_pivot_distances(pivots: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Return one row per point with its Euclidean distance to each pivot."""
    points = points.astype(float, copy=False)
    return np.stack(
        [np.linalg.norm(points - pivot, axis=1) for pivot in pivots], axis=1
    )


def _sample_by_hash(
    vectors: DataFrame, seed: int, min_size: int, max_size: int, n_rows: int
) -> pa.ListArray:
    """Collect the vectors with the smallest hashes.

    A hash threshold avoids collecting rows from every task. It is raised if too few vectors pass.
    """
    hashed = vectors.withColumn(
        "lot", expr(f"sha2(concat_ws('', '{seed:d}:', string(vec_id)), 256)")
    )
    fraction = max_size / max(n_rows, 1)
    while True:
        candidates = (
            hashed
            if fraction >= 1
            else hashed.filter(col("lot") < f"{int(fraction * 2**64):016x}")
        )
        sample = (
            candidates.orderBy("lot", "vector")
            .limit(max_size)
            .toArrow()["vector"]
            .combine_chunks()
        )
        if fraction >= 1 or len(sample) >= min_size:
            return sample
        fraction *= 16


def _init_pivot_search(
    sample: np.ndarray, n_clusters: int, n_iterations: int
) -> PivotSearch:
    """Run k-means on the sample and use its final and initial centroids as pivots.

    Lower bounds are tight when a pivot is close to the centroid.
    """
    initial_centroids = sample[:n_clusters].astype(object)
    sample_search = PivotSearch(
        initial_centroids, initial_centroids[:MAX_PIVOTS].astype(float)
    )
    pivot_distances = compute_pivot_distances(sample_search.pivots, sample)
    for _ in range(n_iterations):
        sample_search = sample_search.moved(
            sample_search.totals(sample, pivot_distances)
        )
    return PivotSearch(
        initial_centroids,
        np.concatenate([sample_search.centroids, initial_centroids])[
            :MAX_PIVOTS
        ].astype(float),
    )


def _with_pivot_distances(
    batches: Iterator[pa.RecordBatch], pivots: np.ndarray, scale: int
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        points = np.floor(scale * _lists_to_matrix(batch["vector"]))
        columns = {
            "point": _matrix_to_lists(points),
            "to_pivots": _matrix_to_lists(compute_pivot_distances(pivots, points)),
        }
        yield pa.record_batch({"vec_id": batch["vec_id"], **columns})


def _aggregate_cluster_totals(points_df: DataFrame, search: PivotSearch) -> np.ndarray:
    """Sum ``PivotSearch.totals`` across all partitions."""
    shape = len(search.centroids), search.centroids.shape[1] + 3

    def encode_partition_totals(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = sum(
            (search.totals(*arrays) for _, *arrays in _chunks(batches, search)),
            np.zeros(shape, object),
        )
        signs = np.sign(totals.ravel())
        remaining = np.abs(totals.ravel())
        power = 0
        while len(cells := np.flatnonzero(remaining)):
            digits = (signs * (remaining % _BASE))[cells].astype(np.int64)
            yield pa.record_batch(
                {"cell": cells, "power": np.full_like(cells, power), "digit": digits}
            )
            remaining, power = remaining // _BASE, power + 1

    digits = points_df.mapInArrow(
        encode_partition_totals, "cell BIGINT, power BIGINT, digit BIGINT"
    )
    totals = np.zeros(shape, object)
    for cell, power, total in (
        digits.groupBy("cell", "power")
        .agg(expr("sum(CAST(digit AS DECIMAL(28)))"))
        .collect()
    ):
        totals.flat[cell] += int(total) * _BASE**power
    return totals


def _assign_clusters(
    batches: Iterator[pa.RecordBatch], search: PivotSearch
) -> Iterator[pa.RecordBatch]:
    for ids, points, pivot_distances in _chunks(batches, search):
        clusters, distances, _ = search.nearest(points, pivot_distances)
        int64_distances = pa.array(
            map(as_long, distances) if distances.dtype == object else distances,
            pa.int64(),
        )
        yield pa.record_batch(
            {
                "vec_id": ids,
                "cluster": clusters.astype(np.int32),
                "distance": int64_distances,
            }
        )


def _chunks(
    batches: Iterator[pa.RecordBatch], search: PivotSearch
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield the ids, points and pivot distances of the materialized table in chunks of bounded size."""
    chunk_size = max(1, BATCH_CELLS // max(search.centroids.shape))
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            chunk = batch.slice(start, chunk_size)
            yield chunk["vec_id"], as_integers(
                _lists_to_matrix(chunk["point"])
            ), _lists_to_matrix(chunk["to_pivots"])


def _lists_to_matrix(lists: pa.ListArray) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(0, matrix.size + 1, matrix.shape[1], np.int32), matrix.ravel()
    )
