"""Local clustering coefficients and k-core decomposition, treating the graph as undirected."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, count

from linkloom.graph.bands import Bands
from linkloom.graph.model import ARC_COLUMNS, ArticleGraph, join_endpoint_attributes
from linkloom.graph.parcels import (
    Band,
    Mail,
    first_of_runs,
    receive_labels,
    send_labels,
    tally,
)
from linkloom.workspace import materialize


class _CoreState(NamedTuple):
    """Per-band state of the k-core decomposition.

    Attributes:
        levels: Current core number estimate of each page.
        histograms: Three rows: local page index, level, and number of the page's neighbours at that level.
        fallen: Local indices of the pages with a level update to send to their neighbours.
        votes: Histogram deltas for those neighbours: +1 for each new level and -1 for each old level.
    """

    levels: np.ndarray
    histograms: np.ndarray
    fallen: np.ndarray
    votes: list[tuple[np.ndarray, int]]


def local_clustering(graph: ArticleGraph) -> DataFrame:
    """Compute each node's neighbour count, triangle count and local clustering coefficient.

    Each undirected edge is oriented from its lower-degree to its higher-degree endpoint. This bounds
    adjacency lists at sqrt(2 * edges) entries, keeping those of hubs especially short, and each triangle
    appears in exactly one intersection of two lists.
    """
    edges = graph.arcs.selectExpr(
        "least(source_id, target_id)", "greatest(source_id, target_id)"
    ).toDF(*ARC_COLUMNS)
    undirected_graph = graph.with_arcs(edges.distinct())
    degrees = undirected_graph.degrees.selectExpr(
        "page_id", "in_degree + out_degree AS n_neighbours"
    )
    in_order = "source_n_neighbours <= target_n_neighbours"
    oriented = materialize(
        join_endpoint_attributes(undirected_graph.arcs, degrees).selectExpr(
            f"if({in_order}, source_id, target_id) AS source_id",
            f"if({in_order}, target_id, source_id) AS target_id",
        )
    )
    adjacency = oriented.groupBy(col("source_id").alias("page_id")).agg(
        collect_list("target_id").alias("above")
    )
    triangle_counts = (
        join_endpoint_attributes(oriented, materialize(adjacency))
        .selectExpr(
            *ARC_COLUMNS,
            "explode(array_intersect(source_above, target_above)) AS third_id",
        )
        .selectExpr("explode(array(source_id, target_id, third_id)) AS page_id")
        .groupBy("page_id")
        .count()
    )
    return degrees.join(triangle_counts, "page_id", "left").selectExpr(
        "page_id",
        "n_neighbours",
        "zeroifnull(count) AS n_triangles",
        "if(n_neighbours < 2, 0D, 2D * n_triangles / (double(n_neighbours) * (n_neighbours - 1))) AS clustering",
    )


def core_numbers(graph: ArticleGraph) -> DataFrame:
    """Compute each node's core number: the largest k for which it is in a subgraph of minimum degree k.

    A page's estimate (its level) starts at its degree and is lowered to the largest k for which k neighbours
    have a level of at least k, until convergence. Each page stores only a histogram of its neighbours'
    levels, with at most sqrt(4 * edges) entries, and only pages whose level decreased send updates.
    """
    edges = materialize(graph.undirected())
    degrees = edges.groupBy("page_id").agg(count("*").alias("level"))
    with Bands(graph.nodes, graph.n_nodes, edges, 2 * graph.n_arcs) as bands:
        state = bands.derive(_init_core_state, bands.load(degrees))
        while any(bands.measure(lambda own: len(own.fallen), state)):
            state = bands.exchange(_send_levels, _update_levels, state)
        levels = bands.store(
            lambda band, own: [[band.ids, own.levels]],
            state,
            "page_id BIGINT, level BIGINT",
        )
    return graph.nodes.join(levels, "page_id", "left").selectExpr(
        "page_id", "zeroifnull(level) AS core_number"
    )


def _init_core_state(band: Band, given: dict[str, np.ndarray]) -> _CoreState:
    return _CoreState(
        given["level"], np.zeros((3, 0), np.uint32), band.places, [(given["level"], 1)]
    )


def _send_levels(band: Band, own: _CoreState) -> Mail:
    return send_labels(band, own.fallen, *own.votes)


def _update_levels(band: Band, own: _CoreState, mail: Mail) -> _CoreState:
    deltas = receive_labels(band, mail)
    is_affected = np.bincount(deltas[0], minlength=len(band.ids)).astype(bool)[
        own.histograms[0]
    ]
    indices, bins, counts = np.hstack(
        [own.histograms.compress(is_affected, axis=1), deltas]
    )
    # Cap bins at the page's own level, since higher levels are equivalent. Negate them to sort descending.
    indices, negated_bins, counts = tally(
        indices, -np.minimum(bins, own.levels[indices]), counts
    )
    updated = np.stack([indices, -negated_bins, counts]).compress(counts > 0, axis=1)
    affected, supported_levels = _compute_supported_levels(*updated)
    decreased = affected[supported_levels < own.levels[affected]]
    levels = own.levels.copy()
    levels[affected] = supported_levels
    histograms = np.hstack(
        [own.histograms.compress(~is_affected, axis=1), updated.astype(np.uint32)]
    )
    return _CoreState(
        levels,
        histograms,
        decreased,
        [(levels[decreased], 1), (own.levels[decreased], -1)],
    )


def _compute_supported_levels(
    indices: np.ndarray, bins: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return page indices and the h-index of each page's neighbour levels, given bins in descending order."""
    starts = first_of_runs(indices)
    cumulative_counts = counts.cumsum()
    cumulative_counts -= np.repeat(
        (cumulative_counts - counts)[starts], np.diff(starts, append=len(indices))
    )
    return indices[starts], np.maximum.reduceat(
        np.minimum(bins, cumulative_counts), starts
    )
