"""Build the title dictionary and the edge list.

Links and redirects reference their source by id but their target by title, so each target must be resolved
to an id to form an edge. Titles are matched byte for byte, redirects are followed for one hop, and a lookup
with multiple matches takes the minimum to avoid join fan-out.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, try_divide

from linkloom.operators.joins import lookup_join
from linkloom.operators.ordering import last_per_key
from linkloom.workspace import materialize

CONTENT_NAMESPACE = 0

TITLES_SCHEMA = "title STRING, page_id BIGINT"
LINKS_SCHEMA = "target_title STRING, source_id BIGINT"
EDGES_SCHEMA = "target_id BIGINT, source_id BIGINT"


def unique_pages(dumped: DataFrame) -> DataFrame:
    """Deduplicate a dump's pages by id, keeping the latest by ``page_touched`` if that column exists."""
    return last_per_key(
        dumped, ["page_id"], [name for name in dumped.columns if name == "page_touched"]
    )


def unique_redirects(
    dumped: DataFrame, namespace: int = CONTENT_NAMESPACE
) -> DataFrame:
    """Deduplicate a dump's redirects by id, preferring targets in ``namespace``, then the smallest title."""
    preferred_row = expr(
        f"min(struct(rd_namespace != {namespace:d}, rd_title, struct(*) AS row)).row AS chosen"
    )
    return dumped.groupBy("rd_from").agg(preferred_row).select("chosen.*")


def content_pages(page: DataFrame, namespace: int = CONTENT_NAMESPACE) -> DataFrame:
    """Return ``(title, page_id, is_redirect)`` for pages in ``namespace``, treating a null flag as false."""
    return page.filter(f"page_namespace = {namespace:d}").selectExpr(
        "page_title AS title", "page_id", "page_is_redirect <=> 1 AS is_redirect"
    )


def direct_pages(pages: DataFrame) -> DataFrame:
    """Return ``(title, page_id)`` for articles, the content pages that are not redirects."""
    return pages.filter("NOT is_redirect").drop("is_redirect")


def redirect_pages(pages: DataFrame) -> DataFrame:
    """Return ``(title, page_id)`` for content pages that are redirects."""
    return pages.filter("is_redirect").drop("is_redirect")


def redirect_targets(
    redirect: DataFrame, namespace: int = CONTENT_NAMESPACE
) -> DataFrame:
    """Return ``(redirect_id, target_title)`` for redirects whose target is in ``namespace``."""
    return redirect.filter(f"rd_namespace = {namespace:d}").selectExpr(
        "rd_from AS redirect_id", "rd_title AS target_title"
    )


def content_links(
    pagelinks: DataFrame, namespace: int = CONTENT_NAMESPACE
) -> DataFrame:
    """Return ``(target_title, source_id)`` for links whose source and target are both in ``namespace``."""
    return pagelinks.filter(
        f"pl_namespace = {namespace:d} AND pl_from_namespace = {namespace:d}"
    ).selectExpr("pl_title AS target_title", "pl_from AS source_id")


def get_min_id_per_title(titles: DataFrame) -> DataFrame:
    """Return one ``(title, page_id)`` row per title, resolving duplicates to the minimum id."""
    return titles.groupBy("title").agg(expr("min(page_id) AS page_id"))


def follow_redirects(
    redirects: DataFrame, targets: DataFrame, articles: DataFrame
) -> DataFrame:
    """Return ``(redirect_id, title, page_id)`` for each redirect page that points to an article.

    ``targets`` must have at most one row per id. Redirect chains, cycles, missing targets and redirects
    with no row in ``targets`` are dropped.
    """
    with_targets = lookup_join(
        redirects.withColumnRenamed("page_id", "redirect_id"), targets, "redirect_id"
    )
    article_ids = get_min_id_per_title(articles).withColumnRenamed(
        "title", "target_title"
    )
    resolved = lookup_join(
        with_targets, article_ids, "target_title", skewed_like=targets
    )
    return resolved.select("redirect_id", "title", "page_id")


def resolved_redirects(
    redirects: DataFrame, targets: DataFrame, articles: DataFrame
) -> DataFrame:
    """Return dictionary rows that map each redirect's ``title`` to its target article's ``page_id``.

    A dump may contain multiple rows for one redirect, in which case the smallest target title is used.
    """
    deduped_targets = targets.groupBy("redirect_id").agg(
        expr("min(target_title) AS target_title")
    )
    return follow_redirects(redirects, deduped_targets, articles).drop("redirect_id")


def title_dictionary(pages: DataFrame, targets: DataFrame) -> DataFrame:
    """Return ``(title, page_id)`` for all articles and resolved redirects in the content pages, keeping duplicates."""
    articles = direct_pages(pages)
    return articles.unionByName(
        resolved_redirects(redirect_pages(pages), targets, articles)
    )


def resolution_rate(redirects: DataFrame, resolved: DataFrame) -> DataFrame:
    """Return one row with the ``total`` and ``resolved`` redirect counts and the resolution ``rate``."""
    flagged = redirects.selectExpr("false AS hit").union(
        resolved.selectExpr("true AS hit")
    )
    counts = flagged.selectExpr(
        "count_if(NOT hit) AS total", "count_if(hit) AS resolved"
    )
    return counts.withColumn("rate", try_divide("resolved", "total"))


def resolve_links(
    links: DataFrame, title_ids: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``target_id`` by looking up ``target_title`` in ``title_ids``, which must have one row per title."""
    targets = title_ids.selectExpr("title AS target_title", "page_id AS target_id")
    return lookup_join(links, targets, "target_title", how)


def edges(links: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return ``(target_id, source_id)`` for each link whose title resolves, keeping duplicates and self-loops."""
    return resolve_links(links, get_min_id_per_title(dictionary)).select(
        "target_id", "source_id"
    )


def build_all_namespace_edges(
    page: DataFrame, redirect: DataFrame, pagelinks: DataFrame
) -> DataFrame:
    """Resolve links in all namespaces at once, including cross-namespace redirects."""
    join_keys = ["pl_namespace", "pl_title"]
    pages = page.selectExpr(
        "page_namespace AS pl_namespace",
        "page_title AS pl_title",
        "page_id",
        "page_is_redirect",
    )
    direct = (
        pages.filter("NOT page_is_redirect <=> 1")
        .groupBy(join_keys)
        .agg(F.min("page_id").alias("target_id"))
        .withColumn("target_namespace", col("pl_namespace"))
    )
    redirects = pages.filter("page_is_redirect = 1").join(
        redirect.selectExpr("rd_from AS page_id", "rd_namespace", "rd_title"), "page_id"
    )
    target_lookup = direct.withColumnsRenamed(
        {"pl_namespace": "rd_namespace", "pl_title": "rd_title"}
    )
    resolved = lookup_join(
        redirects, target_lookup, ["rd_namespace", "rd_title"]
    ).select(direct.columns)
    dictionary = (
        direct.union(resolved)
        .groupBy(join_keys)
        .agg(
            expr("min(target_id) AS target_id"),
            expr("min_by(target_namespace, target_id) AS target_namespace"),
        )
    )
    return lookup_join(pagelinks, materialize(dictionary), join_keys).selectExpr(
        "target_id",
        "target_namespace",
        "pl_from AS source_id",
        "pl_from_namespace AS source_namespace",
    )
