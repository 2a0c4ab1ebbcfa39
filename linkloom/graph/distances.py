"""Single-source and multi-source shortest path distances."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, struct

from linkloom.graph.adjacency import Adjacency
from linkloom.graph.bands import Bands
from linkloom.graph.model import ArticleGraph, join_endpoint_attributes
from linkloom.graph.searches import run_multi_source_bfs
from linkloom.graph.spreading import Rule, hops_from, settle
from linkloom.operators.joins import lookup_join
from linkloom.workspace import checkpoint, materialize

MAX_SEARCHES = 64


def compute_click_distances(graph: ArticleGraph, start_title: str) -> DataFrame:
    """Return ``(page_id, hops)`` for every page reachable from ``start_title``."""
    with Adjacency(graph.forward(), graph.n_arcs) as adjacency:
        return hops_from(adjacency, graph.resolve(start_title))


def build_shortest_path_tree(graph: ArticleGraph, start_title: str) -> DataFrame:
    """Return each node's ``hops`` from ``start_title`` and ``parent_id``, its lowest-id predecessor one hop closer."""
    with Adjacency(graph.forward(), graph.n_arcs) as adjacency:
        distances = hops_from(adjacency, graph.resolve(start_title))
        tree = _with_predecessor(adjacency, distances, "hops", "parent_id")
    return graph.nodes.select("page_id").join(tree, "page_id", "left")


def find_cheapest_routes(graph: ArticleGraph, goal_title: str) -> DataFrame:
    """Return the minimum ``cost`` and next hop (``next_id``) for each page that can reach ``goal_title``.

    Each arc is weighted by its source's out-degree: the number of links a reader has to scan on that page.
    """
    costs = graph.degrees.selectExpr("page_id AS next_id", "out_degree")
    with Adjacency(
        lookup_join(graph.backward(), costs, "next_id"), graph.n_arcs
    ) as backlinks:
        goal = graph.resolve(goal_title).selectExpr("page_id", "0L AS value")
        distances = settle(
            backlinks, goal, Rule("min", "value + out_degree")
        ).withColumnRenamed("value", "cost")
        return _with_predecessor(backlinks, distances, "cost", "next_id")


def _with_predecessor(
    adjacency: Adjacency, distances: DataFrame, dist_col: str, output_col: str
) -> DataFrame:
    """Add each page's minimum-distance predecessor, breaking ties by lowest id; null at the origin."""
    parents = (
        adjacency.follow(distances)
        .groupBy("next_id")
        .agg(F.min(struct(dist_col, "page_id")).alias("best"))
    )
    joined = distances.join(
        parents.withColumnRenamed("next_id", "page_id"), "page_id", "left"
    )
    return checkpoint(
        joined.selectExpr(
            "page_id",
            dist_col,
            f"if({dist_col} > 0, best.page_id, NULL) AS {output_col}",
        )
    )


def extract_neighbourhood(
    graph: ArticleGraph, start_title: str, max_hops: int
) -> DataFrame:
    """Return all arcs between pages within ``max_hops`` of ``start_title``, with endpoint titles and hops.

    For a few hops, rescanning the arcs on each iteration is cheaper than building an adjacency structure.
    """
    distances = materialize(
        graph.resolve(start_title).selectExpr("page_id", "0L AS hops")
    )
    for hops in range(max_hops):
        frontier_arcs = lookup_join(
            graph.forward(), distances.filter(f"hops = {hops}"), "page_id"
        )
        candidates = distances.union(frontier_arcs.selectExpr("next_id", "hops + 1"))
        distances = materialize(
            candidates.groupBy("page_id").agg(expr("min(hops) AS hops"))
        )
    subgraph_nodes = materialize(graph.nodes.join(distances, "page_id"))
    return join_endpoint_attributes(graph.arcs, subgraph_nodes).select(
        "source_id",
        "target_id",
        "source_title",
        "target_title",
        "source_hops",
        "target_hops",
    )


def choose_landmarks(graph: ArticleGraph, n_landmarks: int) -> list[int]:
    """Return the ids of the ``n_landmarks`` pages with the highest total degree."""
    pages_by_degree = graph.degrees.orderBy(
        expr("in_degree + out_degree").desc(), "page_id"
    )
    return [row.page_id for row in pages_by_degree.take(n_landmarks)]


def compute_landmark_distances(
    bands: Bands, graph: ArticleGraph, landmarks: list[int]
) -> DataFrame:
    """Return per-node ``hops_from`` and ``hops_to`` arrays for up to 64 landmarks; entries are null if unreachable."""
    if len(landmarks) > MAX_SEARCHES:
        raise ValueError(f"At most {MAX_SEARCHES} pages can be searched from at once")
    default_rows = graph.nodes.selectExpr("true", "page_id", "NULL", "0L")

    def build_hops_expr(direction: str) -> str:
        exprs = (
            f"min(hops) FILTER (WHERE {direction} AND getbit(searches, {i}) = 1)"
            for i in range(len(landmarks))
        )
        return f"CAST(array({', '.join(exprs)}) AS ARRAY<BIGINT>)"

    return (
        run_multi_source_bfs(bands, landmarks, landmarks)
        .union(default_rows)
        .groupBy("page_id")
        .agg(
            expr(f"{build_hops_expr('forward')} AS hops_from"),
            expr(f"{build_hops_expr('NOT forward')} AS hops_to"),
        )
    )


def landmark_index(graph: ArticleGraph, n_landmarks: int) -> DataFrame:
    """Return every node's hop counts from and to each landmark, sorted by page id.

    One page's ``hops_to`` plus another's ``hops_from`` is an upper bound on the distance between them.
    """
    landmarks = choose_landmarks(graph, n_landmarks)
    with Bands.of(graph) as bands:
        distances = materialize(compute_landmark_distances(bands, graph, landmarks))
    return (
        distances.orderBy("page_id")
        .withColumn("landmark_id", lit(landmarks).cast("array<bigint>"))
        .selectExpr("page_id", "inline(arrays_zip(landmark_id, hops_from, hops_to))")
        .select("landmark_id", "page_id", "hops_from", "hops_to")
    )
