"""Diff two snapshots, or reconcile a dump with the tables maintained from the change feed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from linkloom.changes import feeds
from linkloom.changes.feeds import LINK_KEY
from linkloom.operators.ordering import last_per_key


def diff_pages(old_pages: DataFrame, dumped_pages: DataFrame) -> DataFrame:
    """Return the pages that were created, deleted, moved, or converted to or from redirects.

    The dump is deduplicated by page id, keeping the last tuple by ``line_id`` and ``tuple_no``.
    """

    def prefix_columns(pages: DataFrame, prefix: str, *extra_columns: str) -> DataFrame:
        return pages.selectExpr(
            "page_id",
            f"page_namespace AS {prefix}_namespace",
            f"page_title AS {prefix}_title",
            f"page_is_redirect <=> 1 AS {prefix}_redirect",
            *extra_columns,
        )

    file_order = ["line_id", "tuple_no"]
    new_pages = last_per_key(
        prefix_columns(dumped_pages, "new", *file_order), ["page_id"], file_order
    )
    joined = prefix_columns(old_pages, "old").join(new_pages, "page_id", "full")
    return joined.selectExpr(
        "page_id",
        """CASE WHEN old_redirect IS NULL THEN 'created'
                WHEN new_redirect IS NULL THEN 'deleted'
                WHEN old_namespace != new_namespace OR old_title != new_title THEN 'moved'
                WHEN new_redirect AND NOT old_redirect THEN 'to_redirect'
                WHEN old_redirect AND NOT new_redirect THEN 'from_redirect' END AS change""",
        "old_namespace",
        "old_title",
        "new_namespace",
        "new_title",
    ).filter("change IS NOT NULL")


def diff_edges(old_edges: DataFrame, new_edges: DataFrame) -> DataFrame:
    """Return the distinct edges found in only one edge list, labeled ``added`` or ``removed``."""
    edge_keys = ["target_id", "source_id"]
    return (
        old_edges.selectExpr(*edge_keys, "false AS is_new")
        .union(new_edges.selectExpr(*edge_keys, "true"))
        .groupBy(edge_keys)
        .agg(
            expr("bool_and(is_new) AS only_new"),
            expr("bool_and(NOT is_new) AS only_old"),
        )
        .filter("only_new OR only_old")
        .selectExpr(*edge_keys, "if(only_new, 'added', 'removed') AS change")
    )


def reconcile_links(
    pagelinks: DataFrame, link_changes: DataFrame, dumped_links: DataFrame
) -> DataFrame:
    """Return link keys found only in the snapshot plus feed (``only_maintained``) or only in the dump (``only_dumped``)."""
    latest_changes = feeds.latest(feeds.changed_links(link_changes), feeds.LINK_STATES)
    all_links = (
        latest_changes.selectExpr(
            *LINK_KEY,
            "present",
            "change_id",
            "false AS in_snapshot",
            "false AS in_dump",
        )
        .union(pagelinks.selectExpr(*LINK_KEY, "NULL", "NULL", "true", "false"))
        .union(dumped_links.selectExpr(*LINK_KEY, "NULL", "NULL", "false", "true"))
    )
    return (
        all_links.groupBy(LINK_KEY)
        .agg(
            expr("coalesce(max(present), max(in_snapshot)) AS maintained"),
            expr("max(in_dump) AS dumped"),
            expr("max(change_id) AS last_change_id"),
        )
        .filter("maintained != dumped")
        .selectExpr(
            *LINK_KEY,
            "if(dumped, 'only_dumped', 'only_maintained') AS problem",
            "last_change_id",
        )
    )
