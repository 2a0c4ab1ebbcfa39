"""Jobs that compute paths and distances in the graph built from the loaded tables.

The default titles refer to pages in the demo wiki; override them for other wikis.
"""

from pyspark.sql import DataFrame, SparkSession

from linkloom.graph import alternatives, distances, gateways, paths
from linkloom.sources.stages import publish
from linkloom.wiki import WikiTables, open_graph
from linkloom.workspace import resolve_output_dir

DEFAULT_START = "Amberlow"
DEFAULT_END = "Zennick_Quarry"
DEFAULT_PORTAL = "Front_Portal"
DEFAULT_GOAL = "Ostrevane"


def find_path(
    spark: SparkSession,
    graph_dir: str,
    start: str,
    end: str,
    max_hops: int | None = None,
) -> DataFrame:
    """Find a shortest path between two titles in a graph written by the snapshot job."""
    return paths.link_path(open_graph(spark, graph_dir), start, end, max_hops)


def link_path(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
    max_hops: int | None = None,
) -> DataFrame:
    """Write the dictionary and edges for the loaded tables if they don't exist yet, then find a shortest path."""
    graph_dir = resolve_output_dir(spark, out_dir)
    WikiTables(spark, tables_dir).store_graph(graph_dir)
    return find_path(spark, graph_dir, start, end, max_hops)


def link_paths_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find paths for all rows of ``path_requests`` in one batched search."""
    wiki = WikiTables(spark, tables_dir)
    return paths.find_requested_paths(wiki.uncleaned_graph, wiki["path_requests"])


def all_shortest_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the edges on all shortest paths for each request, with the number of paths through each edge."""
    wiki = WikiTables(spark, tables_dir)
    return paths.all_shortest_paths(wiki.graph, wiki["path_requests"])


def path_avoiding_hubs(
    spark: SparkSession,
    tables_dir: str,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
    max_degree: int = 100,
) -> DataFrame:
    """Find the shortest path that does not pass through high-degree hub or index pages."""
    return paths.find_path_avoiding_hubs(
        WikiTables(spark, tables_dir).graph, start, end, max_degree
    )


def alternative_paths(
    spark: SparkSession,
    tables_dir: str,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
    n_paths: int = 5,
) -> DataFrame:
    """Find the ``n_paths`` shortest distinct paths between two titles. Their lengths may differ."""
    return alternatives.alternative_paths(
        WikiTables(spark, tables_dir).uncleaned_graph, start, end, n_paths
    )


def distances_from_page(
    spark: SparkSession, tables_dir: str, start: str = DEFAULT_PORTAL
) -> DataFrame:
    """Build a shortest-path tree with each article's hop distance from ``start``."""
    return distances.build_shortest_path_tree(
        WikiTables(spark, tables_dir).graph, start
    )


def gateway_pages(
    spark: SparkSession, tables_dir: str, start: str = DEFAULT_PORTAL
) -> DataFrame:
    """Find dominators (pages on every path from ``start`` to an article) and count the articles each dominates."""
    return gateways.gateway_pages(WikiTables(spark, tables_dir).graph, start)


def routes_to_page(
    spark: SparkSession, tables_dir: str, goal: str = DEFAULT_GOAL
) -> DataFrame:
    """Find each article's next hop on the cheapest path to ``goal``, where cost is the number of links scanned."""
    return distances.find_cheapest_routes(WikiTables(spark, tables_dir).graph, goal)


def landmark_index(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    n_landmarks: int = 8,
) -> DataFrame:
    """Write hop distances to and from central landmark pages, to bound path lengths in later queries."""
    index_df = distances.landmark_index(
        WikiTables(spark, tables_dir).graph, n_landmarks
    )
    return publish(index_df, f"{resolve_output_dir(spark, out_dir)}/landmark_index")


def page_neighbourhood(
    spark: SparkSession, tables_dir: str, start: str = DEFAULT_PORTAL, max_hops: int = 3
) -> DataFrame:
    """Extract the subgraph within ``max_hops`` of a page, with titles, for visualization or local search."""
    return distances.extract_neighbourhood(
        WikiTables(spark, tables_dir).graph, start, max_hops
    )
