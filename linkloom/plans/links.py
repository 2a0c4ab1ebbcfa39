"""Jobs that resolve, audit and export the loaded link table."""

from pyspark.sql import DataFrame, SparkSession

from linkloom.graph import exports
from linkloom.operators import dictionary, link_reports, redirects, title_search
from linkloom.sources.stages import publish
from linkloom.wiki import WikiTables
from linkloom.workspace import materialize, resolve_output_dir


def edges(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    file_format: str = "csv",
) -> DataFrame:
    """Resolve the link table against the dictionary and write the integer edge list, target column first."""
    return WikiTables(spark, tables_dir).store_edges(
        resolve_output_dir(spark, out_dir), file_format
    )


def all_namespace_edges(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the edges for all namespaces, partitioned by source namespace."""
    wiki = WikiTables(spark, tables_dir)
    edges_df = dictionary.build_all_namespace_edges(
        wiki["wiki_page"], wiki["wiki_redirect"], wiki["wiki_pagelinks"]
    )
    return publish(
        edges_df,
        f"{resolve_output_dir(spark, out_dir)}/all_namespace_edges",
        ["source_namespace"],
    )


def link_loss_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count link rows by outcome: how many become edges, and why the others are dropped."""
    wiki = WikiTables(spark, tables_dir)
    return link_reports.count_link_outcomes(
        wiki["wiki_pagelinks"], wiki.pages, wiki.followed_redirects
    )


def recovered_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the edges that are missing from the edge list only because they target a multi-hop redirect."""
    wiki = WikiTables(spark, tables_dir)
    chained_titles_df = redirects.resolve_chained_titles(
        wiki.pages, wiki["wiki_redirect"]
    ).join(wiki.title_ids, "title", "left_anti")
    return dictionary.edges(wiki.links, materialize(chained_titles_df))


def link_repairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suggest a correction for each missing link target that is one edit away from an existing title."""
    wiki = WikiTables(spark, tables_dir)
    missing_df = materialize(
        link_reports.find_missing_titles(wiki.links, wiki.pages).drop("first_source_id")
    )
    return missing_df.join(
        title_search.find_nearest_titles(missing_df.select("title"), wiki.title_ids),
        "title",
    )


def wanted_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank the titles that content pages link to but that have no page."""
    wiki = WikiTables(spark, tables_dir)
    return link_reports.rank_wanted_pages(wiki.links, wiki.pages)


def snapshot_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find inconsistencies between the page, redirect and link tables."""
    wiki = WikiTables(spark, tables_dir)
    return link_reports.find_snapshot_problems(
        wiki["wiki_page"], wiki["wiki_redirect"], wiki["wiki_pagelinks"]
    )


def approx_link_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile the raw link table by source and target namespace."""
    return link_reports.profile_links(WikiTables(spark, tables_dir)["wiki_pagelinks"])


def backlink_index(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    block_size: int = 500,
) -> DataFrame:
    """Write each article's backlinks in blocks of bounded size, sorted for lookups by target."""
    blocks_df = exports.build_backlink_blocks(
        WikiTables(spark, tables_dir).edges, block_size
    )
    return publish(
        blocks_df.orderBy("target_id", "block_no"),
        f"{resolve_output_dir(spark, out_dir)}/backlink_index",
    )


def outlink_index(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    block_size: int = 500,
) -> DataFrame:
    """Write each article's link targets in blocks of bounded size, to handle arbitrarily long index pages."""
    blocks_df = exports.build_outlink_blocks(
        WikiTables(spark, tables_dir).graph, block_size
    )
    return publish(
        blocks_df.orderBy("source_id", "block_no"),
        f"{resolve_output_dir(spark, out_dir)}/outlink_index",
    )


def adjacency_lists(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one sorted adjacency list per article, ordered for lookups by source."""
    adjacency_df = exports.adjacency_lists(WikiTables(spark, tables_dir).graph)
    return publish(
        adjacency_df.orderBy("page_id"),
        f"{resolve_output_dir(spark, out_dir)}/adjacency_lists",
    )


def dense_graph_export(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the graph with contiguous node IDs and sorted arcs, as required by array-based path servers."""
    graph = WikiTables(spark, tables_dir).graph
    export_dir = resolve_output_dir(spark, out_dir)
    nodes_df = publish(exports.build_dense_nodes(graph), f"{export_dir}/dense_nodes")
    arcs_df = publish(
        exports.build_dense_arcs(graph, nodes_df), f"{export_dir}/dense_arcs"
    )
    return exports.build_dense_rows(nodes_df, arcs_df)
