"""Jobs that compute structural metrics and page rankings for the graph built from the loaded tables."""

from pyspark.sql import DataFrame, SparkSession

from linkloom.graph import (
    centrality,
    cohesion,
    communities,
    components,
    degrees,
    link_sets,
    ranking,
    related,
    walks,
)
from linkloom.plans.paths import DEFAULT_START
from linkloom.wiki import WikiTables


def page_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each article's in-degree and out-degree, and flag orphans and dead ends."""
    return degrees.compute_page_degrees(WikiTables(spark, tables_dir).graph)


def degree_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the in-degree and out-degree histograms and their tail distributions."""
    return degrees.compute_degree_distribution(WikiTables(spark, tables_dir).graph)


def most_linked_pages(
    spark: SparkSession, tables_dir: str, n_pages: int = 100
) -> DataFrame:
    """Rank the most linked articles after resolving redirects."""
    wiki = WikiTables(spark, tables_dir)
    return degrees.get_most_linked(wiki.graph, wiki.edges, n_pages)


def related_pages(
    spark: SparkSession, tables_dir: str, n_related: int = 10, min_shared: int = 2
) -> DataFrame:
    """Find each article's top related articles by co-citation (how often the same pages link to both)."""
    return related.related_pages(
        WikiTables(spark, tables_dir).graph, n_related, min_shared
    )


def similar_link_sets(
    spark: SparkSession, tables_dir: str, min_links: int = 8, min_jaccard: float = 0.8
) -> DataFrame:
    """Find article pairs whose outlinks have high Jaccard similarity, such as boilerplate and merge candidates."""
    return link_sets.similar_link_sets(
        WikiTables(spark, tables_dir).graph, min_links, min_jaccard
    )


def local_clustering(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each article's triangle count and local clustering coefficient."""
    return cohesion.local_clustering(WikiTables(spark, tables_dir).graph)


def core_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each article's core number in the k-core decomposition."""
    return cohesion.core_numbers(WikiTables(spark, tables_dir).graph)


def weak_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the weakly connected components of the article graph."""
    return components.weak_components(WikiTables(spark, tables_dir).graph)


def strong_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the strongly connected components, within which every path query succeeds."""
    return components.strong_components(WikiTables(spark, tables_dir).graph)


def bow_tie(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify articles into bow-tie regions around the giant component, to explain why some pairs have no path."""
    return components.bow_tie(WikiTables(spark, tables_dir).graph)


def graph_diameter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the core's diameter: the longest shortest path between two mutually reachable pages."""
    return components.core_diameter(WikiTables(spark, tables_dir).graph)


def link_communities(
    spark: SparkSession, tables_dir: str, min_gain: float = 0.02, seed: int = 0
) -> DataFrame:
    """Detect topical communities of articles using only the link structure."""
    return communities.link_communities(
        WikiTables(spark, tables_dir).graph, min_gain, seed
    )


def page_rank(
    spark: SparkSession, tables_dir: str, damping: float = 0.85, tolerance: float = 1e-7
) -> DataFrame:
    """Rank all articles by PageRank."""
    return ranking.page_rank(WikiTables(spark, tables_dir).graph, damping, tolerance)


def personalized_rank(
    spark: SparkSession,
    tables_dir: str,
    home: str = DEFAULT_START,
    damping: float = 0.85,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Score each article's relevance to ``home`` using personalized PageRank (random walk with restart)."""
    return ranking.personalized_rank(
        WikiTables(spark, tables_dir).graph, home, damping, tolerance
    )


def hubs_and_authorities(
    spark: SparkSession, tables_dir: str, n_iterations: int = 20
) -> DataFrame:
    """Compute HITS hub and authority scores."""
    return ranking.hubs_and_authorities(
        WikiTables(spark, tables_dir).graph, n_iterations
    )


def degrees_of_separation(
    spark: SparkSession, tables_dir: str, max_hops: int = 12
) -> DataFrame:
    """Estimate the number of article pairs within each hop distance."""
    return centrality.degrees_of_separation(
        WikiTables(spark, tables_dir).graph, max_hops
    )


def approx_closeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate each article's harmonic closeness centrality."""
    return centrality.harmonic_closeness(WikiTables(spark, tables_dir).graph)


def approx_betweenness(
    spark: SparkSession, tables_dir: str, n_pairs: int = 1200, seed: int = 0
) -> DataFrame:
    """Estimate betweenness centrality from a sample of article pairs."""
    return centrality.betweenness(WikiTables(spark, tables_dir).graph, n_pairs, seed)


def random_walks(
    spark: SparkSession, tables_dir: str, n_steps: int = 10, seed: int = 0
) -> DataFrame:
    """Generate a random walk from each article to simulate random browsing."""
    return walks.random_walks(WikiTables(spark, tables_dir).graph, n_steps, seed)
