"""Bidirectional best-first path search guided by a learned distance heuristic.

Each page stores its distances to and from a few landmarks. A regression model predicts true distances from the
path lengths via those landmarks. The search expands only the best-scoring pages on each side, starting with a
beam width of one and doubling it whenever the best score fails to improve. A side pauses while its selected
pages have far more arcs than the other side's, so the two tend to meet at a hub without expanding it.
The search always finds a path if one exists. The path is short, but not guaranteed to be a shortest one.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, lit, xxhash64

from linkloom.graph.bands import Bands
from linkloom.graph.distances import choose_landmarks, compute_landmark_distances
from linkloom.graph.model import ArticleGraph
from linkloom.graph.step_index import ExpandFn
from linkloom.learning.linear import LinearModel, fit_least_squares
from linkloom.operators.joins import lookup_join
from linkloom.operators.ordering import top_per_group
from linkloom.operators.sizing import fits_broadcast
from linkloom.workspace import (
    AppendOnlyTable,
    materialize,
    materialize_with_metrics,
    drop_materialized,
)

# Default detour length when there is no path via any landmark.
UNKNOWN_DETOUR = 20

# Weight hops already taken less than estimated remaining hops, so each side prefers to extend its deepest path.
PATH_COST_WEIGHT = 0.5

# A side pauses while its beam has more than this many times as many arcs as the other side's.
WAITING_RATIO = 3

_SIDE_KEYS = ["pair_id", "forward"]
_VISIT_KEYS = [*_SIDE_KEYS, "page_id"]
_PRIOR = LinearModel(
    0.0, {"shortest_detour": 1.0, "longest_detour": 0.0, "lower_bound": 0.0}
)


@dataclass(frozen=True)
class SearchHeuristic:
    """Per-page degrees and landmark distances (``bearings``), and a model of the distance between two pages."""

    pages: DataFrame
    model: LinearModel


def train_heuristic(
    graph: ArticleGraph, bands: Bands, n_landmarks: int, n_examples: int, seed: int
) -> tuple[SearchHeuristic, DataFrame]:
    """Fit the heuristic to the true distances from all pages to ``n_examples`` random goal pages.

    A quarter of the goals are held out. Returns the heuristic and a single-row DataFrame of holdout errors
    in hops, for both the model and a baseline that predicts the shortest distance via a landmark.
    """
    landmarks = choose_landmarks(graph, n_landmarks)
    goal_candidates = graph.degrees.filter("in_degree > 0").orderBy(
        xxhash64(lit(seed), "page_id")
    )
    goals = [row.page_id for row in goal_candidates.take(n_examples)]
    n = len(landmarks)
    distances = materialize(
        compute_landmark_distances(bands, graph, landmarks + goals).selectExpr(
            "page_id",
            f"struct(slice(hops_from, 1, {n}) AS hops_from, slice(hops_to, 1, {n}) AS hops_to) AS bearings",
            f"slice(hops_to, {n + 1}, {len(goals)}) AS label",
        )
    )
    pages = distances.select("page_id", "bearings")
    examples = (
        distances.withColumn("goal_id", lit(goals).cast("array<bigint>"))
        .selectExpr("bearings AS origin", "inline(arrays_zip(goal_id, label))")
        .filter("label > 0")
        .join(
            broadcast(pages.filter(col("page_id").isin(goals)).toDF("goal_id", "goal")),
            "goal_id",
        )
    )
    is_held_out = col("goal_id").isin(goals[3::4])
    model = fit_least_squares(_with_features(examples.filter(~is_held_out)), _PRIOR)
    metrics = _with_features(examples.filter(is_held_out)).selectExpr(
        "count(*) AS n_held_out",
        f"avg(abs({_estimated_hops_expr(model)} - label)) AS mean_error",
        "avg(abs(shortest_detour - label)) AS baseline_mean_error",
        f"sqrt(avg(pow({_estimated_hops_expr(model)} - label, 2))) AS rms_error",
        "sqrt(avg(pow(shortest_detour - label, 2))) AS baseline_rms_error",
    )
    return SearchHeuristic(pages.join(graph.degrees, "page_id"), model), metrics


def find_guided_paths(
    expand: ExpandFn, heuristic: SearchHeuristic, pairs: DataFrame
) -> DataFrame:
    """Return each pair with ``n_visited`` and the ``hops`` and ``page_ids`` of a path within its hop limit, or nulls.

    ``pairs`` has a unique ``pair_id``, ``start_id``, ``end_id`` and ``max_hops``. Each iteration reads only the index
    partitions of the pages it expands, and its tables are dropped once the next iteration's are materialized.
    """
    enriched_pairs = pairs
    for endpoint in ("start", "end"):
        landmark_distances = heuristic.pages.selectExpr(
            f"page_id AS {endpoint}_id", f"bearings AS {endpoint}_bearings"
        )
        enriched_pairs = lookup_join(
            enriched_pairs, landmark_distances, f"{endpoint}_id"
        )
    enriched_pairs = materialize(enriched_pairs)
    origins = enriched_pairs.selectExpr(
        "pair_id", "stack(2, true, start_id, false, end_id) AS (forward, page_id)"
    )
    visited = _score_candidates(
        origins.withColumn("trail", array("page_id")), enriched_pairs, heuristic
    )
    side_states = origins.selectExpr(
        *_SIDE_KEYS, "1L AS width", "double(NULL) AS record", "false AS has_grown"
    )
    progress = AppendOnlyTable(pairs.sparkSession)
    stale_tables = []
    max_width = 1
    while True:
        visited = materialize(visited)
        beam, max_width = materialize_with_metrics(
            _choose(visited, side_states, 2 * max_width), "coalesce(max(width), 1)"
        )
        drop_materialized(*stale_tables)
        [n_open] = progress.append_with(
            _compute_progress(visited, beam, enriched_pairs), "count_if(is_open)"
        )
        if not n_open:
            finished = progress.whole().filter("NOT is_open")
            return finished.select(
                *pairs.columns, "path.hops", "path.page_ids", "n_visited"
            )
        open_pairs = (
            progress.newest()
            .filter("is_open")
            .select("pair_id", "grows_forward", "grows_backward")
        )
        active_beam = lookup_join(beam, open_pairs, "pair_id").withColumn(
            "has_grown", F.expr("if(forward, grows_forward, grows_backward)")
        )
        side_states = active_beam.filter("rank = 1").select(side_states.columns)
        expanded = active_beam.filter("has_grown")
        candidates = materialize(
            _select_best_arrivals(
                expand(
                    expanded.select(*_VISIT_KEYS, "hops", "trail"), fits_broadcast(beam)
                )
            )
        )
        active_visits = lookup_join(visited, open_pairs, "pair_id", "left_semi")
        stale_tables = [visited, beam, candidates]
        visited = _merge_visits(
            active_visits,
            expanded,
            _score_candidates(candidates, enriched_pairs, heuristic),
        )


def _estimated_hops_expr(model: LinearModel) -> str:
    """Return SQL for the predicted distance, rounded to whole hops and clamped to the landmark bounds."""
    return f"greatest(least(rint({model.formula}), shortest_detour), lower_bound)"


def _with_features(df: DataFrame) -> DataFrame:
    """Add distance features derived from the landmark distances in the ``origin`` and ``goal`` columns."""
    detours = (
        "zip_with(origin.hops_to, goal.hops_from, (there, onward) -> there + onward)"
    )
    lower_bounds = """concat(
        zip_with(goal.hops_from, origin.hops_from, (far, near) -> far - near),
        zip_with(origin.hops_to, goal.hops_to, (far, near) -> far - near)
    )"""
    unreachable_flags = """concat(
        zip_with(origin.hops_from, goal.hops_from, (near, far) -> near IS NOT NULL AND far IS NULL),
        zip_with(goal.hops_to, origin.hops_to, (near, far) -> near IS NOT NULL AND far IS NULL)
    )"""
    return df.selectExpr(
        "*",
        f"coalesce(array_min({detours}), {UNKNOWN_DETOUR}) AS shortest_detour",
        f"coalesce(array_max({detours}), {UNKNOWN_DETOUR}) AS longest_detour",
        f"greatest(array_max({lower_bounds}), 0) AS lower_bound",
        f"zeroifnull(array_position({detours}, array_min({detours}))) AS best_landmark",
        f"exists({unreachable_flags}, proven -> proven) AS is_cut_off",
    )


def _score_candidates(
    candidates: DataFrame, pairs: DataFrame, heuristic: SearchHeuristic
) -> DataFrame:
    """Compute the search priority (``promise``, lower is better) of the last page on each candidate path.

    The priority is null if the page cannot reach the goal within the hop limit. Ties are broken by landmark
    order, so both sides search towards the same landmark.
    """
    enriched = lookup_join(
        lookup_join(candidates, heuristic.pages, "page_id"),
        pairs,
        "pair_id",
        skewed_like=candidates,
    )
    oriented = enriched.selectExpr(
        "*",
        "if(forward, bearings, start_bearings) AS origin",
        "if(forward, end_bearings, bearings) AS goal",
    )
    priority = f"{PATH_COST_WEIGHT}D * hops + {_estimated_hops_expr(heuristic.model)} + best_landmark / 256"
    return _with_features(oriented).selectExpr(
        *_VISIT_KEYS,
        "size(trail) - 1L AS hops",
        "if(forward, out_degree, in_degree) AS degree",
        f"if(is_cut_off OR degree = 0 OR hops + greatest(lower_bound, 1) > max_hops, NULL, {priority}) AS promise",
        "trail",
    )


def _choose(visited: DataFrame, side_states: DataFrame, max_width: int) -> DataFrame:
    """Select each side's beam: its top ``width`` open pages by priority.

    The width doubles if the side was expanded without improving on its best priority so far (``record``).
    """
    ranked = top_per_group(
        visited.filter("promise IS NOT NULL"),
        _SIDE_KEYS,
        "promise, degree, page_id",
        max_width,
    )
    best_priority = "min(promise) OVER (PARTITION BY pair_id, forward)"
    updates = {
        "width": f"if(has_grown AND {best_priority} >= record, 2, 1) * width",
        "record": f"least({best_priority}, record)",
    }
    widened = ranked.join(side_states, _SIDE_KEYS).withColumns(
        {name: F.expr(expr) for name, expr in updates.items()}
    )
    return widened.filter("rank <= width")


def _select_best_arrivals(neighbours: DataFrame) -> DataFrame:
    """Keep each side's shortest path to each neighbour of the expanded pages, breaking ties lexicographically."""
    best_paths = neighbours.groupBy(*_SIDE_KEYS, "next_id").agg(
        F.expr("min(struct(hops, trail)).trail AS trail")
    )
    return best_paths.selectExpr(
        *_SIDE_KEYS, "next_id AS page_id", "array_append(trail, next_id) AS trail"
    )


def _merge_visits(
    visited: DataFrame, expanded: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Mark the expanded pages as closed and merge in the candidates. Only a shorter path reopens a page."""
    closed = expanded.withColumn("promise", lit(None)).select(visited.columns)
    visits = visited.union(closed).unionByName(candidates).groupBy(_VISIT_KEYS)
    return visits.agg(
        F.expr("min(struct(hops, degree, promise, trail)) AS best")
    ).select(*_VISIT_KEYS, "best.*")


def _compute_progress(
    visited: DataFrame, beam: DataFrame, pairs: DataFrame
) -> DataFrame:
    visit_costs = visited.selectExpr(*_VISIT_KEYS, "trail", "0L AS cost").union(
        beam.select(*_VISIT_KEYS, "trail", "degree")
    )
    pages = visit_costs.groupBy("pair_id", "page_id").agg(
        F.expr("min(trail) FILTER (WHERE forward) AS outward"),
        F.expr("min(trail) FILTER (WHERE NOT forward) AS homeward"),
        F.expr("sum(if(forward, cost, 0)) AS forward_cost"),
        F.expr("sum(if(forward, 0, cost)) AS backward_cost"),
    )
    summary = (
        pages.withColumn(
            "page_ids",
            F.expr("concat(outward, slice(reverse(homeward), 2, size(homeward)))"),
        )
        .withColumn("hops", F.expr("size(page_ids) - 1L"))
        .groupBy("pair_id")
        .agg(
            F.expr(
                "min(struct(hops, page_ids)) FILTER (WHERE page_ids IS NOT NULL) AS shortest"
            ),
            F.expr("sum(forward_cost) AS forward_cost"),
            F.expr("sum(backward_cost) AS backward_cost"),
            F.expr("count(*) AS n_visited"),
        )
    )
    return summary.join(pairs, "pair_id").selectExpr(
        "*",
        "if(shortest.hops > max_hops, NULL, shortest) AS path",
        "path IS NULL AND forward_cost > 0 AND backward_cost > 0 AS is_open",
        f"forward_cost <= {WAITING_RATIO} * backward_cost AS grows_forward",
        f"backward_cost <= {WAITING_RATIO} * forward_cost AS grows_backward",
    )
