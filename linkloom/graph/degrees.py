"""In-degree and out-degree statistics for articles."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, broadcast, count, desc, expr

from linkloom.graph.model import ArticleGraph
from linkloom.operators.ordering import top_rows
from linkloom.workspace import checkpoint


def compute_page_degrees(graph: ArticleGraph) -> DataFrame:
    """Return each article's degrees and ``kind``: ``isolated``, ``orphan``, ``dead_end`` or ``linked``."""
    kind_expr = """CASE WHEN in_degree = 0 AND out_degree = 0 THEN 'isolated'
                   WHEN in_degree = 0 THEN 'orphan'
                   WHEN out_degree = 0 THEN 'dead_end'
                   ELSE 'linked' END"""
    return graph.nodes.join(graph.degrees, "page_id").withColumn(
        "kind", expr(kind_expr)
    )


def compute_degree_distribution(graph: ArticleGraph) -> DataFrame:
    """Compute in-degree and out-degree histograms, with the fraction of nodes at or above each degree."""
    degrees = graph.degrees.selectExpr(
        "stack(2, 'in', in_degree, 'out', out_degree) AS (direction, degree)"
    )
    # Distinct degrees sum to at most the number of arcs, so a window partition has at most sqrt(2 * arcs) rows.
    histogram = degrees.groupBy("direction", "degree").agg(count("*").alias("n_pages"))
    tail_share_expr = """sum(n_pages) OVER (PARTITION BY direction ORDER BY degree DESC)
                    / sum(n_pages) OVER (PARTITION BY direction)"""
    return histogram.withColumn("tail_share", expr(tail_share_expr))


def get_most_linked(graph: ArticleGraph, titled_edges: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` articles by in-degree, with counts of redirect-only and reciprocal incoming arcs.

    ``titled_edges`` contains the graph's edges, each with the ``target_title`` used in the original link.
    """
    ranked = top_rows(
        graph.nodes.join(graph.degrees, "page_id"),
        [desc("in_degree"), asc("page_id")],
        k,
    )
    top = broadcast(checkpoint(ranked.select("rank", "page_id", "title", "in_degree")))
    arcs = (
        graph.both_ways()
        .join(top, "page_id")
        .selectExpr(*top.columns, "next_id", "if(forward, 'out', 'in') AS tie")
    )
    backlinks = titled_edges.selectExpr(
        "target_id AS page_id", "target_title AS title", "source_id"
    )
    direct_links = backlinks.join(top, ["page_id", "title"]).selectExpr(
        *top.columns, "source_id", "'named'"
    )
    neighbour_flags = (
        arcs.union(direct_links)
        .groupBy("page_id", "next_id")
        .agg(
            *(
                expr(f"bool_or(tie = '{link_type}') AS is_{link_type}")
                for link_type in ("in", "out", "named")
            )
        )
    )
    counts = neighbour_flags.groupBy("page_id").agg(
        expr("count_if(is_in AND NOT is_named) AS n_redirect_only"),
        expr("count_if(is_in AND is_out) AS n_mutual"),
    )
    return top.join(broadcast(counts), "page_id", "left").selectExpr(
        *top.columns,
        "zeroifnull(n_redirect_only) AS n_redirect_only",
        "zeroifnull(n_mutual) AS n_mutual",
    )
