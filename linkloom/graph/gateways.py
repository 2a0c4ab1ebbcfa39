"""Dominator analysis: a page's gateways (dominators) are the pages on every path to it from a start page.

Any path to a page contains all of its dominators, so each page keeps a bitmask with one bit per page on its path
in a shortest path tree. An arc clears its target's bits for the pages it bypasses: those that are not on the
source's path or do not dominate the source. The bits still set at convergence identify the dominators.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from linkloom.graph.adjacency import Adjacency
from linkloom.graph.model import ArticleGraph, join_endpoint_attributes
from linkloom.graph.spreading import Rule, settle
from linkloom.workspace import materialize, materialize_with_metrics

BITS_PER_MASK = 64

_MIN_PATH_RULE = Rule(
    "min",
    send="named_struct('hops', value.hops + 1, 'trail', array_append(value.trail, next_id))",
    mark="value.hops",
    row_bytes=128,
)


def gateway_pages(graph: ArticleGraph, start_title: str) -> DataFrame:
    """Return each reachable page's immediate dominator (``gateway_id``) and dominated page count (``n_dependent``)."""
    start = graph.resolve(start_title).selectExpr(
        "page_id", "struct(0 AS hops, array(page_id) AS trail) AS value"
    )
    with Adjacency(graph.forward(), graph.n_arcs) as adjacency:
        reachable = settle(adjacency, start, _MIN_PATH_RULE).select(
            "page_id", "value.*"
        )
    paths, depth = materialize_with_metrics(reachable, "greatest(max(hops), 1)")
    edges = materialize(
        join_endpoint_attributes(graph.arcs, paths).selectExpr(
            "source_id AS page_id",
            "target_id AS next_id",
            "size(array_intersect(source_trail, target_trail)) AS n_common",
            "target_hops",
        )
    )
    batches = (
        _find_gateway_batch(offset, paths, edges, graph.n_arcs)
        for offset in range(0, depth, BITS_PER_MASK)
    )
    dominance_rows = reduce(DataFrame.union, batches).selectExpr(
        "stack(2, page_id, gateway_id, level, gateway_id, NULL, NULL) AS (page_id, gateway_id, level)"
    )
    return (
        dominance_rows.union(paths.selectExpr("page_id", "NULL", "-1"))
        .groupBy("page_id")
        .agg(
            expr("max_by(gateway_id, level) AS gateway_id"),
            expr("count_if(level IS NULL) AS n_dependent"),
        )
    )


def _find_gateway_batch(
    offset: int, paths: DataFrame, edges: DataFrame, n_steps: int
) -> DataFrame:
    """Return ``(page_id, gateway_id, level)`` for dominators at depths in ``[offset, offset + BITS_PER_MASK)``."""

    def build_mask_below(level: str) -> str:
        return f"if({level} - {offset} >= 64, -1L, ~shiftleft(-1L, greatest({level} - {offset}, 0)))"

    masks = edges.selectExpr(
        "page_id",
        "next_id",
        f"{build_mask_below('n_common')} AS common",
        f"~{build_mask_below('target_hops')} AS beyond",
    )
    with Adjacency(masks, n_steps) as adjacency:
        bits = settle(
            adjacency,
            paths.selectExpr("page_id", "-1L AS value"),
            Rule("bit_and", "value & common | beyond"),
        )
    return (
        bits.join(paths, "page_id")
        .selectExpr(
            "page_id",
            "hops",
            "value",
            f"posexplode(slice(trail, {offset + 1}, {BITS_PER_MASK})) AS (bit, id)",
        )
        .filter(f"getbit(value, bit) = 1 AND {offset} + bit < hops")
        .selectExpr("page_id", "id AS gateway_id", f"{offset} + bit AS level")
    )
