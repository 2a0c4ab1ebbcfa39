"""Edge history: the title lookup and edge list, computed over validity periods rather than at a point in time."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull

from linkloom.changes import feeds
from linkloom.changes.periods import (
    EARLIEST,
    LATEST,
    PERIOD_COLUMNS,
    join_over_time,
    min_over_time,
    merge_periods,
    materialize_large_periods,
    materialize_periods,
    add_period_end,
)
from linkloom.operators.joins import lookup_join
from linkloom.operators.ordering import last_per_key
from linkloom.workspace import materialize, run_concurrently

HISTORY_SCHEMA = "target_id BIGINT, source_id BIGINT, version BIGINT, valid_from TIMESTAMP, valid_to TIMESTAMP"


def build_edge_history(
    page: DataFrame,
    redirect: DataFrame,
    pagelinks: DataFrame,
    page_changes: DataFrame,
    link_changes: DataFrame,
) -> DataFrame:
    """Return one row per edge and maximal period in which at least one link resolved to it, through any title.

    ``valid_from`` is null for periods that start at the snapshot. ``valid_to`` is exclusive, and null for open
    periods. If a page or link has several changes with the same timestamp, only the last is applied.
    """
    title_lookup, links = run_concurrently(
        page.sparkSession,
        lambda: _build_title_lookup_periods(page, redirect, page_changes),
        lambda: _build_link_periods(pagelinks, link_changes),
    )
    edges = join_over_time(links, title_lookup, "title").selectExpr(
        "page_id AS target_id", "source_id", "since", "until"
    )
    return merge_periods(edges, ["target_id", "source_id"]).selectExpr(
        "target_id",
        "source_id",
        "version",
        f"timestamp_micros(nullif(since, {EARLIEST})) AS valid_from",
        f"timestamp_micros(nullif(until, {LATEST})) AS valid_to",
    )


def get_edges_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return the distinct edges that existed at ``as_of``."""
    has_started = isnull("valid_from") | (col("valid_from") <= as_of)
    has_not_ended = isnull("valid_to") | (col("valid_to") > as_of)
    return history.filter(has_started & has_not_ended).select("target_id", "source_id")


def _build_state_periods(
    snapshot: DataFrame, changes: DataFrame, keys: list[str], skewed_like: DataFrame
) -> DataFrame:
    """Return the periods in which each key is present, along with its state.

    A snapshot row is valid until its key's first change, so the snapshot is joined once and only changes are sorted.
    """
    deduplicated = last_per_key(changes, [*keys, "changed_at"], ["change_id"])
    transitions = materialize(
        deduplicated.withColumn(
            "since", expr(f"coalesce(unix_micros(changed_at), {EARLIEST})")
        )
    )
    first_changes = materialize(
        transitions.groupBy(keys).agg(F.min("since").alias("until"))
    )
    initial_periods = lookup_join(
        snapshot, first_changes, keys, "left", skewed_like=skewed_like
    ).selectExpr(
        *snapshot.columns, f"{EARLIEST} AS since", f"coalesce(until, {LATEST}) AS until"
    )
    return initial_periods.unionByName(add_period_end(transitions, keys)).filter(
        "present AND since < until"
    )


def _build_link_periods(pagelinks: DataFrame, link_changes: DataFrame) -> DataFrame:
    snapshot = pagelinks.filter(
        "pl_namespace = 0 AND pl_from_namespace = 0"
    ).selectExpr("*", *feeds.FROM_SNAPSHOT)
    changes = feeds.changed_links(link_changes.filter("pl_namespace = 0"))
    links = _build_state_periods(
        snapshot, changes, feeds.LINK_KEY, skewed_like=snapshot
    ).filter("pl_from_namespace = 0")
    return materialize_large_periods(
        links.selectExpr("pl_title AS title", "pl_from AS source_id", "since", "until")
    )


def _build_title_lookup_periods(
    page: DataFrame, redirect: DataFrame, page_changes: DataFrame
) -> DataFrame:
    snapshot = feeds.snapshot_pages(page, redirect)
    changes = feeds.changed_pages(page_changes)
    states = _build_state_periods(snapshot, changes, ["page_id"], skewed_like=page)
    content_pages = states.filter("page_namespace = 0 AND page_title IS NOT NULL")
    pages = materialize_periods(
        content_pages.withColumn("is_redirect", expr("page_is_redirect <=> 1")),
        "is_redirect",
    )
    articles = pages.filter("NOT is_redirect").selectExpr(
        "page_title AS title", "page_id", *PERIOD_COLUMNS
    )
    article_ids = min_over_time(articles, "title", "page_id")
    redirects = pages.filter(
        "is_redirect AND rd_namespace = 0 AND rd_title IS NOT NULL"
    ).selectExpr("rd_title AS title", "page_title", *PERIOD_COLUMNS)
    resolved = join_over_time(redirects, article_ids, "title").select(
        "page_title", "page_id", "since", "until"
    )
    return min_over_time(
        article_ids.union(materialize_periods(resolved)), "title", "page_id"
    )
