"""Batched bidirectional BFS for shortest paths between pairs of pages.

Each pair is searched forward from its start and backward from its end until the two sides meet. In a graph
with hubs, their expansion costs can differ by orders of magnitude, so one side is paused while the other is
much cheaper. This keeps the visited sets small. Each iteration reads only the part of the graph index that
contains the frontier, and writes only newly visited pages.

The pairs DataFrame has a unique ``pair_id``, plus ``start_id``, ``end_id`` and ``max_hops`` (null for
no limit). Pairs with no path within their limit are omitted from all results.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.graph.model import ArticleGraph, LinkGraph
from linkloom.graph.step_index import ExpandFn, StepIndex
from linkloom.operators.joins import lookup_join
from linkloom.operators.sizing import broadcast_limit, fits_broadcast
from linkloom.workspace import (
    AppendOnlyTable,
    materialize,
    materialize_with_metrics,
    run_concurrently,
)

# Traversing this many arcs, split across the active pairs, is cheaper than running an extra iteration.
CHEAP_STEP_ARCS = 500_000

_DIRECTION_OF_SIDE = {"start": "forward", "end": "NOT forward"}


@dataclass(frozen=True)
class _PayloadSpec:
    """SQL to initialize a search payload, extend it along an arc, merge it, and finalize it where the sides meet."""

    initial: str
    extended: str
    merge: str
    at_meeting: str


# Ties are broken by taking the lexicographically smallest array of page ids.
_PATH_FROM_START = _PayloadSpec(
    initial="array(page_id)",
    extended="if(forward, array_append(cargo, next_id), array_prepend(cargo, next_id))",
    merge="min",
    at_meeting="concat(start_cargo, slice(end_cargo, 2, size(end_cargo)))",
)
_PATH_FROM_END = _PayloadSpec(
    initial="array(page_id)",
    extended="if(forward, array_prepend(cargo, next_id), array_append(cargo, next_id))",
    merge="min",
    at_meeting="concat(end_cargo, slice(start_cargo, 2, size(start_cargo)))",
)
_PATH_COUNT = _PayloadSpec(
    initial="1L", extended="cargo", merge="sum", at_meeting="start_hops"
)


@dataclass(frozen=True)
class _SearchState:
    """The materialized pairs and their BFS layers, with one layer of newly visited pages per iteration.

    For each side, a layer row holds the page's ``hops``, payload (``cargo``), and whether it is ``new`` to that side.
    """

    pairs: DataFrame
    n_pairs: int
    cargo: _PayloadSpec
    layers: AppendOnlyTable


def find_shortest_paths(
    graph: LinkGraph,
    pairs: DataFrame,
    ties_from_start: bool = False,
    allowed: str = "true",
) -> DataFrame:
    """Return each pair with the ``hops`` and ``page_ids`` of one shortest path.

    Ties are broken by lowest page ids, compared from the end backwards, or from the start if
    ``ties_from_start`` is set. ``allowed`` is a SQL predicate that filters traversed arcs. It can
    reference ``forward``, ``page_id``, ``next_id`` and any column of ``pairs``.
    """
    payload_spec = _PATH_FROM_START if ties_from_start else _PATH_FROM_END
    search = _init_search(graph, pairs, payload_spec)
    with graph.index.following() as expand:
        results = _expand_search(graph, expand, search, allowed)
    path_expr = "best.cargo" if ties_from_start else "reverse(best.cargo)"
    return results.filter("found").selectExpr(
        *pairs.columns, "best.hops", f"{path_expr} AS page_ids"
    )


def find_shortest_path(
    graph: LinkGraph, pair: DataFrame, max_hops: int | None = None
) -> list[int]:
    """Return the page ids that ``find_shortest_paths`` finds for at most one pair, or ``[]`` if there is no path.

    Progress for one pair is a single row, so it is collected instead of stored, avoiding a join per iteration.
    """
    spark = graph.spark
    payload_spec = _PATH_FROM_END
    hop_limit = math.inf if max_hops is None else max_hops
    layers = AppendOnlyTable(spark)
    run_concurrently(
        spark,
        lambda: layers.append(_build_initial_layer(pair, payload_spec)),
        lambda: _is_small_graph(graph.index, CHEAP_STEP_ARCS),
    )
    active_sides, frontier_stats, frontiers = list(_DIRECTION_OF_SIDE), {}, {}
    with graph.index.following() as expand:
        while True:
            progress = (
                _with_degrees(graph.index, layers.newest(), CHEAP_STEP_ARCS)
                .selectExpr(*_layer_aggregate_exprs(payload_spec))
                .first()
            )
            if progress.best:
                return (
                    progress.best.cargo[::-1] if progress.best.hops <= hop_limit else []
                )
            for side in active_sides:
                frontier_stats[side], frontiers[side] = progress[
                    f"{side}_reached"
                ], _get_newly_reached(side, layers.newest())
            if (
                not all(stats and stats.cost for stats in frontier_stats.values())
                or sum(stats.hops for stats in frontier_stats.values()) >= hop_limit
            ):
                return []
            max_cost = max(
                2 * min(stats.cost for stats in frontier_stats.values()),
                CHEAP_STEP_ARCS,
            )
            active_sides = [
                side for side, stats in frontier_stats.items() if stats.cost <= max_cost
            ]
            can_broadcast = sum(
                frontier_stats[side].n_bytes for side in active_sides
            ) <= broadcast_limit(spark)
            expanded = expand(
                reduce(DataFrame.union, map(frontiers.get, active_sides)), can_broadcast
            )
            layers.append(_newly_reached(expanded, layers.whole(), payload_spec))


def _get_newly_reached(side: str, layer: DataFrame) -> DataFrame:
    # A literal direction would be constant-folded out of the join keys, reshuffling the arcs on the remaining keys.
    forward_expr = "start_new" if side == "start" else "NOT end_new"
    return layer.filter(f"{side}_new").selectExpr(
        "pair_id",
        "page_id",
        f"{forward_expr} AS forward",
        f"{side}_hops AS hops",
        f"{side}_cargo AS cargo",
    )


def find_shortest_path_arcs(graph: ArticleGraph, pairs: DataFrame) -> DataFrame:
    """Return ``(pair_id, hops, source_id, target_id, step, n_paths)`` for every arc on a shortest path.

    All shortest paths cross the layer where the two sides meet. Path counts are propagated from that layer
    to both endpoints, using only the arcs that the search traversed. Paths are never enumerated.
    """
    search = _init_search(graph, pairs, _PATH_COUNT)
    with graph.index.following() as expand:
        results = _expand_search(graph, expand, search, allowed="true")
        visited = _get_pages_within_meeting_radius(search.layers.whole(), results)
        traversed_arcs = materialize(
            expand(
                visited.filter("depth < radius"), fits_broadcast(visited)
            ).selectExpr(
                "pair_id",
                "forward",
                "next_id",
                "depth + 1 AS depth",
                "page_id",
                "n_within",
                "hops",
            )
        )
    join_keys = ["pair_id", "forward", "next_id", "depth"]
    frontier = (
        visited.filter("depth = radius AND on_path")
        .withColumnRenamed("page_id", "next_id")
        .select(*join_keys, "n_beyond")
    )
    layers = []
    while True:
        layer, depth = materialize_with_metrics(
            lookup_join(traversed_arcs, frontier, join_keys), "zeroifnull(max(depth))"
        )
        layers.append(layer)
        if depth <= 1:
            break
        predecessors = layer.selectExpr(
            "pair_id", "forward", "page_id AS next_id", "depth - 1 AS depth", "n_beyond"
        )
        frontier = predecessors.groupBy(join_keys).agg(
            F.expr("sum(n_beyond) AS n_beyond")
        )
    return reduce(DataFrame.union, layers).selectExpr(
        "pair_id",
        "hops",
        "if(forward, page_id, next_id) AS source_id",
        "if(forward, next_id, page_id) AS target_id",
        "if(forward, depth, hops - depth + 1) AS step",
        "n_within * n_beyond AS n_paths",
    )


def _get_pages_within_meeting_radius(
    layers: DataFrame, results: DataFrame
) -> DataFrame:
    """Return one row per connected pair, side and page, up to the ``radius`` at which the sides meet.

    ``n_within`` counts the page's shortest paths to its own side's endpoint, and ``n_beyond`` those to the other.
    """
    meetings = results.filter("found").selectExpr(
        "pair_id", "best.hops", "best.cargo AS layer"
    )
    state_cols = [
        f"{side}_{name}" for side in _DIRECTION_OF_SIDE for name in ("hops", "cargo")
    ]
    grouped = lookup_join(layers, meetings, "pair_id").groupBy(
        *meetings.columns, "page_id"
    )
    pages_by_side = grouped.agg(
        *(F.min(name).alias(name) for name in state_cols)
    ).selectExpr(
        "pair_id",
        "page_id",
        "hops",
        "start_hops + end_hops <=> hops AS on_path",
        """stack(2, true, layer, start_hops, start_cargo, end_cargo,
                    false, hops - layer, end_hops, end_cargo, start_cargo)
           AS (forward, radius, depth, n_within, n_beyond)""",
    )
    return materialize(
        pages_by_side.filter("depth < radius OR depth = radius AND on_path")
    )


def _init_search(
    graph: LinkGraph, pairs: DataFrame, cargo: _PayloadSpec
) -> _SearchState:
    """Materialize the pairs and the initial layer of endpoints, building the graph index concurrently if needed."""

    def init_state() -> _SearchState:
        search = _SearchState(
            *materialize_with_metrics(pairs, "count(*)"),
            cargo,
            AppendOnlyTable(graph.spark),
        )
        search.layers.append(_build_initial_layer(search.pairs, cargo))
        return search

    return run_concurrently(
        graph.spark, init_state, lambda: _is_small_graph(graph.index, CHEAP_STEP_ARCS)
    )[0]


def _build_initial_layer(pairs: DataFrame, cargo: _PayloadSpec) -> DataFrame:
    initial_exprs = [
        f"if(page_id = {side}_id, {expr}, NULL) AS {side}_{name}"
        for side in _DIRECTION_OF_SIDE
        for name, expr in {"hops": "0L", "cargo": cargo.initial, "new": "true"}.items()
    ]
    endpoints = pairs.selectExpr(
        "*", "explode(array_distinct(array(start_id, end_id))) AS page_id"
    )
    return endpoints.selectExpr("pair_id", "page_id", *initial_exprs)


def _expand_search(
    graph: LinkGraph, expand: ExpandFn, search: _SearchState, allowed: str
) -> DataFrame:
    """Append BFS layers until no pair is active, and return each pair's initial and per-iteration progress."""
    pair_cols = search.pairs.columns
    payload_spec = search.cargo
    layers = search.layers
    n_active = search.n_pairs
    initial_exprs = [
        "NULL AS start_rim",
        "NULL AS end_rim",
        "true AS grow_start",
        "true AS grow_end",
    ]
    active_pairs = search.pairs.selectExpr("*", *initial_exprs)
    results = []
    while True:
        progress, n_active, frontier_bytes = materialize_with_metrics(
            _compute_progress(
                graph, layers.newest(), active_pairs, pair_cols, payload_spec, n_active
            ),
            "count_if(is_open)",
            "sum(if(is_open, if(grow_start, start_rim.n_bytes, 0) + if(grow_end, end_rim.n_bytes, 0), 0))",
        )
        results.append(progress)
        if not n_active:
            return reduce(DataFrame.union, results)
        active_pairs = progress.filter("is_open")
        visited = lookup_join(layers.whole(), active_pairs, "pair_id")
        expanded = expand(
            _get_active_frontiers(visited, pair_cols),
            frontier_bytes <= broadcast_limit(graph.spark),
        )
        layers.append(_newly_reached(expanded.filter(allowed), visited, payload_spec))


def _get_active_frontiers(balls: DataFrame, pair_cols: list[str]) -> DataFrame:
    side_exprs = (
        f"{side == 'start'}, grow_{side} AND {side}_new AND {side}_hops = {side}_rim.hops, {side}_hops, {side}_cargo"
        for side in _DIRECTION_OF_SIDE
    )
    stack_expr = f"stack(2, {', '.join(side_exprs)}) AS (forward, grows, hops, cargo)"
    return balls.selectExpr(*pair_cols, "page_id", stack_expr).filter("grows")


def _newly_reached(
    stepped: DataFrame, balls: DataFrame, cargo: _PayloadSpec
) -> DataFrame:
    """Return the pages newly visited by either side. Existing payloads take precedence over incoming ones."""
    incoming_exprs = _per_side_exprs(
        hops="hops + 1", cargo="NULL", offer=cargo.extended
    )
    existing_exprs, merge_exprs = [], []
    for side in _DIRECTION_OF_SIDE:
        existing_exprs += [f"{side}_hops", f"{side}_cargo", "NULL"]
        existing = f"{cargo.merge}({side}_cargo)"
        incoming = f"{cargo.merge}({side}_offer)"
        merge_exprs += [
            f"min({side}_hops) AS {side}_hops",
            f"coalesce({existing}, {incoming}) AS {side}_cargo",
            f"{existing} IS NULL AND {incoming} IS NOT NULL AS {side}_new",
        ]
    reached = stepped.selectExpr("pair_id", "next_id AS page_id", *incoming_exprs)
    combined = reached.union(balls.selectExpr("pair_id", "page_id", *existing_exprs))
    return (
        combined.groupBy("pair_id", "page_id")
        .agg(*map(F.expr, merge_exprs))
        .filter("start_new OR end_new")
    )


def _per_side_exprs(**exprs: str) -> list[str]:
    """Build ``start_<name>`` and ``end_<name>`` expressions, each null unless the row's direction matches its side."""
    return [
        f"if({direction}, {expr}, NULL) AS {side}_{name}"
        for side, direction in _DIRECTION_OF_SIDE.items()
        for name, expr in exprs.items()
    ]


def _compute_progress(
    graph: LinkGraph,
    layer: DataFrame,
    active_pairs: DataFrame,
    pair_cols: list[str],
    cargo: _PayloadSpec,
    n_active: int,
) -> DataFrame:
    """Return each pair's ``best`` meeting, its ``found`` and ``is_open`` flags, and which sides to expand next.

    ``<side>_rim`` holds the frontier's depth (``hops``), expansion ``cost`` and estimated size. It is null once
    expanding that side reaches no new page. If neither side reached a new page, the pair is omitted.
    """
    frontier_exprs = [
        f"if(grow_{side}, {side}_reached, {side}_rim) AS {side}_rim"
        for side in _DIRECTION_OF_SIDE
    ]
    arc_budget = CHEAP_STEP_ARCS // max(n_active, 1)
    summary = (
        _with_degrees(graph.index, layer, arc_budget)
        .groupBy("pair_id")
        .agg(*map(F.expr, _layer_aggregate_exprs(cargo)))
    )
    return (
        summary.join(active_pairs.drop("best"), "pair_id")
        .selectExpr(*pair_cols, "best", *frontier_exprs)
        .selectExpr(
            "*",
            "best IS NOT NULL AND coalesce(best.hops <= max_hops, true) AS found",
            """(best IS NULL AND start_rim.cost > 0 AND end_rim.cost > 0
                AND (max_hops IS NULL OR start_rim.hops + end_rim.hops < max_hops)) IS TRUE AS is_open""",
            f"start_rim.cost <= greatest(2 * end_rim.cost, {arc_budget}) AS grow_start",
            f"end_rim.cost <= greatest(2 * start_rim.cost, {arc_budget}) AS grow_end",
        )
    )


def _layer_aggregate_exprs(cargo: _PayloadSpec) -> list[str]:
    """Build SQL aggregates over a layer with degrees: the ``best`` meeting and each side's frontier statistics."""
    meeting_expr = (
        f"named_struct('hops', start_hops + end_hops, 'cargo', {cargo.at_meeting})"
    )
    agg_exprs = [
        f"min({meeting_expr}) FILTER (WHERE start_hops + end_hops IS NOT NULL) AS best"
    ]
    for side, degree_col in (("start", "out_degree"), ("end", "in_degree")):
        hops = f"max({side}_hops) FILTER (WHERE {side}_new)"
        n_pages = f"count_if({side}_new)"
        agg_exprs.append(
            f"""if({n_pages} > 0, struct({hops} AS hops,
                                         sum({degree_col}) FILTER (WHERE {side}_new) AS cost,
                                         {n_pages} * 8 * (4 + {hops}) AS n_bytes), NULL) AS {side}_reached"""
        )
    return agg_exprs


def _with_degrees(index: StepIndex, layer: DataFrame, arc_budget: int) -> DataFrame:
    """Add degree columns. A placeholder of 1 suffices if the layer is small and traversing every arc is cheap."""
    can_broadcast = fits_broadcast(layer)
    if can_broadcast and _is_small_graph(index, arc_budget):
        return layer.coalesce(1).selectExpr("*", "1L AS in_degree", "1L AS out_degree")
    return index.with_degrees(layer, can_broadcast)


def _is_small_graph(index: StepIndex, max_arcs: int) -> bool:
    return index.n_buckets == 1 and index.n_steps <= 2 * max_arcs
