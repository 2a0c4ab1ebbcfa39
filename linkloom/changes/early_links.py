"""Count the links that other pages add to a new page's title within a wait window after its creation.

Joining creations to links would be quadratic for a title that is frequent in both feeds. Instead, both
become events on a timeline, and the count for a creation is the difference between two running counts.

Time is split into buckets (``stretch``) the size of the wait window. A creation belongs to the timeline of its
title and bucket, and a link to those of its own bucket and the previous one. Each timeline is therefore
self-contained and can be recomputed independently when late events arrive.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, unix_micros

from linkloom.operators.joins import lookup_join
from linkloom.operators.ordering import SLICE_COLUMN, SlicedWindow
from linkloom.workspace import materialize

TIMELINE_KEYS = ["page_namespace", "page_title", "stretch"]
EVENTS_SCHEMA = "page_namespace INT, page_title STRING, stretch BIGINT, at BIGINT, kind INT, change_id BIGINT, page_id BIGINT"

# Event kinds, in tie-break order for equal timestamps, so the wait window is inclusive at both ends.
WAIT_STARTS, LINK, WAIT_ENDS = 0, 1, 2


def build_wait_events(creations: DataFrame, wait_micros: int) -> DataFrame:
    """Emit two events per page creation: the start and the end of its wait window."""
    return creations.withColumn("created", unix_micros("changed_at")).selectExpr(
        "page_namespace",
        "page_title",
        f"created DIV {wait_micros}L AS stretch",
        f"stack(2, created, {WAIT_STARTS}, created + {wait_micros}L, {WAIT_ENDS}) AS (at, kind)",
        "change_id",
        "page_id",
    )


def build_addition_events(additions: DataFrame, wait_micros: int) -> DataFrame:
    """Emit one event per added link on each of its timelines, with the source page as ``page_id``."""
    return additions.withColumn("at", unix_micros("changed_at")).selectExpr(
        "pl_namespace AS page_namespace",
        "pl_title AS page_title",
        f"explode(array(at DIV {wait_micros}L - 1, at DIV {wait_micros}L)) AS stretch",
        "at",
        f"{LINK} AS kind",
        "change_id",
        "pl_from AS page_id",
    )


def count_early_links(events: DataFrame) -> DataFrame:
    """Return ``(change_id, page_id, n_links, first_linked_at)`` for each creation, given complete timelines.

    An event's ``n_foreign`` is the number of preceding links from other pages. A page's events with
    the same ``n_foreign`` form a run with no such link between them, so the link that follows the run
    is the next link from another page for every event in it.
    """
    is_link = expr(f"int(kind = {LINK})")
    for keys, count_column in [
        (TIMELINE_KEYS, "n_before"),
        ([*TIMELINE_KEYS, "page_id"], "n_own"),
    ]:
        window = SlicedWindow(keys, ["at", "kind", "change_id"])
        events = window.with_sums(window.slice(events), is_link, count_column).drop(
            SLICE_COLUMN, "total"
        )
    running_counts = materialize(
        events.withColumn("n_foreign", expr("n_before - n_own"))
    )

    run_keys = [*TIMELINE_KEYS, "page_id", "n_foreign"]
    next_links = running_counts.groupBy(run_keys).agg(
        F.max(col("n_before") + is_link).alias("n_before")
    )
    link_counts = (
        running_counts.filter(f"kind != {LINK}")
        .groupBy(*TIMELINE_KEYS, "change_id", "page_id")
        .agg(
            expr("min(n_foreign) AS n_foreign"),
            expr("max(n_foreign) - min(n_foreign) AS n_links"),
        )
    )
    link_times = running_counts.filter(f"kind = {LINK}").select(
        *TIMELINE_KEYS, "n_before", "at"
    )
    joined = lookup_join(
        lookup_join(link_counts, next_links, run_keys),
        link_times,
        [*TIMELINE_KEYS, "n_before"],
        "left",
    )
    return joined.selectExpr(
        "change_id",
        "page_id",
        "n_links",
        "if(n_links > 0, timestamp_micros(at), NULL) AS first_linked_at",
    )
