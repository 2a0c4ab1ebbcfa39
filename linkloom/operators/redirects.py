"""Redirect analysis: failure reasons, chain resolution and usage statistics."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from linkloom.operators.dictionary import redirect_pages, redirect_targets
from linkloom.operators.joins import lookup_join
from linkloom.workspace import materialize_with_metrics


def get_page_ids_by_title(pages: DataFrame) -> DataFrame:
    """Return the smallest article id and the smallest redirect id for each ``target_title``."""
    return pages.groupBy(col("title").alias("target_title")).agg(
        expr("min(page_id) FILTER (WHERE NOT is_redirect) AS article_id"),
        expr("min(page_id) FILTER (WHERE is_redirect) AS next_redirect_id"),
    )


def audit_redirects(pages: DataFrame, redirect: DataFrame) -> DataFrame:
    """Assign each redirect page a ``status``: ``resolved``, or the reason it does not resolve in one hop."""
    targets = redirect.selectExpr(
        "rd_from AS page_id", "rd_namespace", "rd_title AS target_title"
    )
    with_targets = redirect_pages(pages).join(targets, "page_id", "left")
    return lookup_join(
        with_targets, get_page_ids_by_title(pages), "target_title", "left"
    ).selectExpr(
        "page_id",
        "title",
        "target_title",
        """CASE WHEN target_title IS NULL THEN 'no_row'
                WHEN rd_namespace != 0 THEN 'other_namespace'
                WHEN article_id IS NOT NULL THEN 'resolved'
                WHEN target_title = title THEN 'self'
                WHEN next_redirect_id IS NOT NULL THEN 'double'
                ELSE 'missing' END AS status""",
        "if(status = 'resolved', article_id, NULL) AS target_id",
    )


def follow_chains(pages: DataFrame, redirect: DataFrame) -> DataFrame:
    """Follow every redirect chain to its end: ``resolved`` with ``final_id`` and ``hops``, ``broken`` or ``loop``.

    Uses pointer jumping: each iteration doubles the length of every pending path, so a chain of n redirects
    takes log n iterations. If any path can still terminate, at least one does in each iteration, so the paths
    left once the pending count stops changing lead into cycles.
    """
    targets = redirect_targets(redirect).withColumnRenamed("redirect_id", "page_id")
    with_targets = redirect_pages(pages).join(targets, "page_id", "left")
    first_hops = lookup_join(
        with_targets, get_page_ids_by_title(pages), "target_title", "left"
    ).selectExpr(
        "page_id",
        "article_id AS final_id",
        "if(article_id IS NULL, next_redirect_id, NULL) AS open_at",
        "1L AS hops",
    )
    paths, n_pending = materialize_with_metrics(first_hops, "count(open_at)")
    prev_n_pending = None
    while n_pending and n_pending != prev_n_pending:
        successors = paths.selectExpr(
            "page_id AS open_at", "struct(final_id, open_at, hops) AS onward"
        )
        extended_paths = lookup_join(
            paths.filter("open_at IS NOT NULL"), successors, "open_at"
        ).selectExpr(
            "page_id", "onward.final_id", "onward.open_at", "hops + onward.hops AS hops"
        )
        prev_n_pending = n_pending
        paths, n_pending = materialize_with_metrics(
            paths.filter("open_at IS NULL").union(extended_paths), "count(open_at)"
        )
    return paths.selectExpr(
        "page_id",
        """CASE WHEN final_id IS NOT NULL THEN 'resolved'
                WHEN open_at IS NOT NULL THEN 'loop'
                ELSE 'broken' END AS status""",
        "final_id",
        "if(final_id IS NOT NULL, hops, NULL) AS hops",
    )


def resolve_chained_titles(pages: DataFrame, redirect: DataFrame) -> DataFrame:
    """Return ``(title, page_id)`` for the redirects that need more than one hop to reach an article."""
    chains = follow_chains(pages, redirect).filter("hops > 1")
    return (
        redirect_pages(pages)
        .join(chains, "page_id")
        .selectExpr("title", "final_id AS page_id")
    )


def get_article_aliases(
    articles: DataFrame, resolved_redirects: DataFrame, links: DataFrame
) -> DataFrame:
    """Return each article's redirect titles, the number of links to them and the number of unused ones."""
    link_counts = links.groupBy(col("target_title").alias("title")).agg(
        count("*").alias("n_uses")
    )
    aliases = (
        lookup_join(resolved_redirects.distinct(), link_counts, "title", "left")
        .groupBy("page_id")
        .agg(
            expr("sort_array(collect_list(title)) AS aliases"),
            expr("coalesce(sum(n_uses), 0) AS n_links"),
            expr("count_if(n_uses IS NULL) AS n_unused"),
        )
    )
    return articles.join(aliases, "page_id")
