"""Link path queries between pages identified by title."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, expr, lit, posexplode, when

from linkloom.graph.model import ArticleGraph, LinkGraph, join_endpoint_attributes
from linkloom.graph.pair_search import (
    find_shortest_path,
    find_shortest_path_arcs,
    find_shortest_paths,
)
from linkloom.operators.joins import lookup_join, tiled_join
from linkloom.workspace import materialize


def link_path(
    graph: LinkGraph, start_title: str, end_title: str, max_hops: int | None = None
) -> DataFrame:
    """Return one shortest path as ``(step, page_id, title)`` rows.

    The result is empty if a title is unknown or no path exists. Ties are broken by backtracking from the end
    and choosing the predecessor with the smallest id among those one hop closer to the start.
    """
    page_ids = find_shortest_path(
        graph, resolve_title_pair(graph, start_title, end_title), max_hops
    )
    # Deduplicate, since a dump may list a page more than once.
    titles = (
        graph.nodes.filter(col("page_id").isin(page_ids))
        .groupBy("page_id")
        .agg(F.min("title").alias("title"))
    )
    step = array_position(lit(page_ids).cast("array<bigint>"), col("page_id")) - 1
    return (
        titles.select(step.alias("step"), "page_id", "title")
        .coalesce(1)
        .sortWithinPartitions("step")
    )


def find_path_avoiding_hubs(
    graph: ArticleGraph, start_title: str, end_title: str, max_degree: int
) -> DataFrame:
    """Like ``link_path``, but exclude intermediate pages whose total degree exceeds ``max_degree``."""
    endpoints = graph.resolve(start_title).union(graph.resolve(end_title))
    hubs = graph.degrees.filter(f"in_degree + out_degree > {max_degree:d}").join(
        endpoints, "page_id", "left_anti"
    )
    subgraph = graph.with_arcs(join_endpoint_attributes(graph.arcs, hubs, "left_anti"))
    return link_path(subgraph, start_title, end_title)


def resolve_requests(graph: LinkGraph, requests: DataFrame) -> DataFrame:
    """Map each ``request_id`` to a ``pair_id`` search key, which is null if either title is unknown.

    The key is a struct of ``start_id``, ``end_id`` and ``max_hops``, so duplicate requests share one search.
    """
    resolved = requests
    for endpoint in ("start", "end"):
        title_ids = graph.title_ids.selectExpr(
            f"title AS {endpoint}_title", f"page_id AS {endpoint}_id"
        )
        resolved = lookup_join(
            resolved, title_ids, f"{endpoint}_title", "left", skewed_like=requests
        )
    pair_id_expr = "if(start_id IS NULL OR end_id IS NULL, NULL, struct(start_id, end_id, max_hops))"
    return materialize(resolved.selectExpr("request_id", f"{pair_id_expr} AS pair_id"))


def get_distinct_pairs(resolved: DataFrame) -> DataFrame:
    """Return the distinct, non-null search pairs of the resolved requests."""
    return resolved.select("pair_id").dropna().distinct().select("pair_id", "pair_id.*")


def build_path_results(
    graph: LinkGraph, resolved: DataFrame, paths: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return each resolved request with its ``status``, its path from ``paths`` and any ``extra_columns``."""
    titled_paths = (
        _get_titled_steps(graph, paths.select("pair_id", "hops", "page_ids"))
        .groupBy("pair_id", "hops", "page_ids")
        .agg(expr("sort_array(collect_list(struct(step, title))).title AS titles"))
    )
    status = "CASE WHEN pair_id IS NULL THEN 'unknown_title' WHEN hops IS NULL THEN 'no_path' ELSE 'found' END"
    return lookup_join(
        resolved, materialize(titled_paths), "pair_id", "left"
    ).selectExpr(
        "request_id",
        f"{status} AS status",
        "hops",
        "page_ids",
        "titles",
        *extra_columns,
    )


def find_requested_paths(graph: LinkGraph, requests: DataFrame) -> DataFrame:
    """Return a shortest path for each request, or a status explaining why there is none."""
    resolved = resolve_requests(graph, requests)
    return build_path_results(
        graph, resolved, find_shortest_paths(graph, get_distinct_pairs(resolved))
    )


def all_shortest_paths(graph: ArticleGraph, requests: DataFrame) -> DataFrame:
    """Return every arc on each request's shortest paths, with its ``step`` and the number of paths using it."""
    resolved = resolve_requests(graph, requests)
    arcs = find_shortest_path_arcs(graph, get_distinct_pairs(resolved))
    return tiled_join(resolved, arcs, "pair_id").select(
        "request_id", "source_id", "target_id", "step", "n_paths"
    )


def resolve_title_pair(
    graph: LinkGraph, start_title: str, end_title: str, max_hops: int | None = None
) -> DataFrame:
    """Resolve two titles to a single-row DataFrame of page ids, or an empty one if either title is unknown."""
    title = col("title")
    pair = graph.title_ids.filter(title.isin(start_title, end_title)).select(
        lit(0).alias("pair_id"),
        F.min(when(title == start_title, col("page_id"))).alias("start_id"),
        F.min(when(title == end_title, col("page_id"))).alias("end_id"),
        lit(max_hops).cast("int").alias("max_hops"),
    )
    return pair.dropna(subset=["start_id", "end_id"])


def _get_titled_steps(graph: LinkGraph, paths: DataFrame) -> DataFrame:
    steps = paths.select("*", posexplode("page_ids").alias("step", "page_id"))
    titled_steps = lookup_join(
        steps.withColumn("step", col("step").cast("long")), graph.nodes, "page_id"
    )
    # Deduplicate, since a dump may list a page more than once.
    return titled_steps.groupBy(steps.columns).agg(F.min("title").alias("title"))
