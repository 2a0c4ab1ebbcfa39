"""Iterative link analysis: PageRank and HITS (hubs and authorities)."""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, zeroifnull

from linkloom.graph.adjacency import Adjacency
from linkloom.graph.bands import Bands
from linkloom.graph.model import ArticleGraph
from linkloom.graph.parcels import Band, Mail, receive_values, send_values
from linkloom.workspace import checkpoint_with_metrics, materialize_with_metrics

STEPS_PER_CYCLE = 4
HISTORY_CYCLES = 8
MAX_CYCLES = 500

_VISITS_SCHEMA = "page_id BIGINT, visits DOUBLE"


class _History(NamedTuple):
    """A band's iterates (``results``) and residuals (``moves``) from recent cycles, newest first."""

    results: list[np.ndarray]
    moves: list[np.ndarray]


class _ConvergenceStats(NamedTuple):
    """Convergence metrics of the latest cycle, for one band or stacked into arrays across all bands."""

    largest_relative_move: np.ndarray
    moved: np.ndarray
    visits: np.ndarray
    positive_visits: np.ndarray
    products_of_moves: np.ndarray


def page_rank(graph: ArticleGraph, damping: float, tolerance: float) -> DataFrame:
    """Compute PageRank, iterating until the relative change in every score is at most ``tolerance``."""
    return _solve_page_rank(
        graph,
        graph.nodes,
        damping,
        lambda stats: stats.largest_relative_move.max() <= tolerance,
    )


def personalized_rank(
    graph: ArticleGraph, source_title: str, damping: float, tolerance: float
) -> DataFrame:
    """Compute personalized PageRank for a single restart page, with an L1 error of at most ``tolerance``.

    Each step contracts the error by a factor of ``damping``, so the last residual bounds the remaining error.
    Normalizing the scores to sum to 1 at most doubles that bound.
    """
    contraction = damping**STEPS_PER_CYCLE
    threshold = tolerance * (1 - contraction) / (2 * contraction)
    source = graph.resolve(source_title)
    return _solve_page_rank(
        graph,
        source,
        damping,
        lambda stats: stats.moved.sum() <= threshold * stats.visits.sum(),
    )


def _solve_page_rank(
    graph: ArticleGraph,
    restart_pages: DataFrame,
    damping: float,
    has_converged: Callable[[_ConvergenceStats], bool],
) -> DataFrame:
    """Solve ``visits = restarts + damping * incoming contributions`` and normalize the visits to sum to 1.

    Normalizing once at the end redistributes the mass lost at dangling nodes to the restart pages, so no step
    needs a global sum. Each cycle starts from the combination of earlier results that minimizes the residual
    (Anderson acceleration), which halves the number of passes over the arcs.
    """
    restarts, n_restarts = materialize_with_metrics(
        restart_pages.selectExpr("page_id", "1D AS restarts"), "count(*)"
    )
    if not n_restarts:
        return restarts.withColumnRenamed("restarts", "score")
    shares = (
        graph.forward()
        .groupBy("page_id")
        .agg(expr("0D AS restarts"), expr(f"{damping}D / count(*) AS share"))
    )
    weights = np.ones(1)
    gram_matrix = np.zeros((0, 0))
    with Bands.of(graph) as bands:
        inputs = bands.load(shares.union(restarts.withColumn("share", lit(0.0))))
        history = bands.derive(
            lambda _, band_inputs: _History([band_inputs["restarts"]], []), inputs
        )
        for cycle in range(MAX_CYCLES):
            n_kept = min(cycle, HISTORY_CYCLES - 1)
            visits = start = bands.derive(partial(_combine_results, weights), history)
            for _ in range(STEPS_PER_CYCLE):
                visits = bands.exchange(_send_visits, _receive_visits, inputs, visits)
            history = bands.derive(
                partial(_update_history, n_kept), history, start, visits
            )
            stats = _ConvergenceStats(
                *map(
                    np.array,
                    zip(
                        *bands.measure(
                            _compute_convergence_stats, history, keeping=[inputs]
                        ),
                        strict=True,
                    ),
                )
            )
            if has_converged(stats):
                final_visits = bands.store(
                    lambda band, state: [[band.ids, state.results[0]]],
                    history,
                    _VISITS_SCHEMA,
                )
                return graph.nodes.join(final_visits, "page_id", "left").selectExpr(
                    "page_id",
                    f"greatest(visits, 0) / {stats.positive_visits.sum()}D AS score",
                )
            gram_matrix = np.pad(gram_matrix[:n_kept, :n_kept], ((1, 0), (1, 0)))
            gram_matrix[0, :] = gram_matrix[:, 0] = stats.products_of_moves.sum(axis=0)
            weights = _solve_min_norm_weights(gram_matrix)
    raise RuntimeError(
        f"The scores did not settle within {MAX_CYCLES * STEPS_PER_CYCLE} steps"
    )


def _combine_results(weights: np.ndarray, _: Band, history: _History) -> np.ndarray:
    return sum(
        weight * result for weight, result in zip(weights, history.results, strict=True)
    )


def _send_visits(band: Band, given: dict[str, np.ndarray], visits: np.ndarray) -> Mail:
    indices = np.flatnonzero(visits)
    return send_values(band, indices, [(visits * given["share"])[indices]], np.add)


def _receive_visits(
    band: Band, given: dict[str, np.ndarray], _: np.ndarray, mail: Mail
) -> np.ndarray:
    indices, [received] = receive_values(band, mail, np.add)
    visits = given["restarts"].copy()
    visits[indices] += received
    return visits


def _update_history(
    n_kept: int, _: Band, history: _History, start: np.ndarray, result: np.ndarray
) -> _History:
    return _History(
        [result, *history.results[:n_kept]], [result - start, *history.moves[:n_kept]]
    )


def _compute_convergence_stats(history: _History) -> _ConvergenceStats:
    result = history.results[0]
    residual = history.moves[0]
    return _ConvergenceStats(
        (abs(residual) / np.maximum(result, 1)).max(initial=0),
        abs(residual).sum(),
        result.sum(),
        np.maximum(result, 0).sum(),
        np.array([(residual * other).sum() for other in history.moves]),
    )


def _solve_min_norm_weights(gram_matrix: np.ndarray) -> np.ndarray:
    """Return the weights, summing to 1, of the minimum-norm combination of vectors with this Gram matrix."""
    scale = 1 / np.sqrt(np.diag(gram_matrix))
    regularized = gram_matrix * np.outer(scale, scale) + 1e-10 * np.eye(len(scale))
    weights = scale * np.linalg.solve(regularized, scale)
    return weights / weights.sum()


def hubs_and_authorities(graph: ArticleGraph, n_iterations: int) -> DataFrame:
    """Run HITS for ``n_iterations`` and return ``hub`` and ``authority`` scores, each normalized to sum to 1.

    The updates are linear, so dividing by a checkpoint's total is deferred to the next step, which avoids
    a separate normalization pass.
    """
    hubs = graph.nodes.selectExpr("page_id", "1D AS score")
    hub_total = 1.0
    authorities, authority_total = hubs.limit(0), 1.0
    total_expr = "coalesce(sum(score), 1)"
    with Adjacency(graph.forward(), graph.n_arcs) as links, Adjacency(
        graph.backward(), graph.n_arcs
    ) as backlinks:
        for iteration in range(1, n_iterations + 1):
            authorities = _sum_neighbour_scores(links, hubs, hub_total)
            if iteration == n_iterations:
                authorities, authority_total = checkpoint_with_metrics(
                    authorities, total_expr
                )
            hubs, hub_total = checkpoint_with_metrics(
                _sum_neighbour_scores(backlinks, authorities), total_expr
            )
    return (
        graph.nodes.join(hubs.toDF("page_id", "hub"), "page_id", "left")
        .join(authorities.toDF("page_id", "authority"), "page_id", "left")
        .select(
            "page_id",
            (zeroifnull("hub") / hub_total).alias("hub"),
            (zeroifnull("authority") / authority_total).alias("authority"),
        )
    )


def _sum_neighbour_scores(
    adjacency: Adjacency, scores: DataFrame, divisor: float = 1.0
) -> DataFrame:
    contributions = adjacency.follow(scores).groupBy(expr("next_id AS page_id"))
    return contributions.agg(expr(f"sum(score) / {divisor:.17e}D AS score"))
