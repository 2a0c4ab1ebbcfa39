"""Graph export formats for downstream lookup and search systems."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from linkloom.graph.model import ArticleGraph, join_endpoint_attributes
from linkloom.operators.ordering import SlicedWindow


def build_link_blocks(
    pairs: DataFrame, key_col: str, value_col: str, block_size: int
) -> DataFrame:
    """Split each key's sorted values into blocks, keeping row size bounded for high-degree pages.

    ``pairs`` must be distinct. Returns ``(<key_col>, block_no, members, n_members)``.
    """
    numbered = SlicedWindow([key_col], [value_col]).number(
        pairs.select(key_col, value_col), "place", "n_members"
    )
    return numbered.groupBy(key_col, expr(f"place DIV {block_size:d} AS block_no")).agg(
        expr(f"sort_array(collect_list({value_col})) AS members"),
        expr("max(n_members) AS n_members"),
    )


def build_backlink_blocks(edges: DataFrame, block_size: int) -> DataFrame:
    """Return each target's distinct source ids, sorted ascending and split into blocks."""
    blocks = build_link_blocks(
        edges.select("target_id", "source_id").distinct(),
        "target_id",
        "source_id",
        block_size,
    )
    return blocks.toDF("target_id", "block_no", "source_ids", "n_sources")


def build_outlink_blocks(graph: ArticleGraph, block_size: int) -> DataFrame:
    """Return each article's target ids, sorted ascending and split into blocks."""
    blocks = build_link_blocks(graph.arcs, "source_id", "target_id", block_size)
    return blocks.toDF("source_id", "block_no", "target_ids", "n_targets")


def adjacency_lists(graph: ArticleGraph) -> DataFrame:
    """Return one row per article with its ``target_ids`` sorted ascending.

    A page's entire adjacency list is stored in one row, at eight bytes per link. Use
    ``build_outlink_blocks`` for lists that are too large for a single row.
    """
    targets = (
        graph.forward()
        .groupBy("page_id")
        .agg(expr("sort_array(collect_list(next_id)) AS target_ids"))
    )
    return graph.nodes.join(targets, "page_id", "left").withColumn(
        "target_ids", expr("coalesce(target_ids, array())")
    )


def build_dense_nodes(graph: ArticleGraph) -> DataFrame:
    """Assign each node a zero-based index in page id order and its offset into the sorted arcs."""
    window = SlicedWindow([], ["page_id"])
    sliced = window.slice(graph.nodes.join(graph.degrees, "page_id"))
    numbered = window.with_sums(sliced, lit(1), "node_no")
    with_offsets = window.with_sums(numbered, col("out_degree"), "first_arc")
    return with_offsets.select("node_no", "page_id", "title", "first_arc")


def build_dense_arcs(graph: ArticleGraph, nodes: DataFrame) -> DataFrame:
    """Return the arcs as pairs of node indices from ``build_dense_nodes``, sorted by source and target."""
    numbered = join_endpoint_attributes(
        graph.arcs, nodes.selectExpr("page_id", "node_no AS no")
    )
    return numbered.select("source_no", "target_no").orderBy("source_no", "target_no")


def build_dense_rows(nodes: DataFrame, arcs: DataFrame) -> DataFrame:
    """Return one row per node with the sorted dense indices of its targets."""
    targets = arcs.groupBy(col("source_no").alias("node_no")).agg(
        expr("sort_array(collect_list(target_no)) AS target_nos")
    )
    return nodes.join(targets, "node_no", "left").selectExpr(
        "node_no", "page_id", "first_arc", "coalesce(target_nos, array()) AS target_nos"
    )
