"""Streaming job that combines the page and link feeds to track early links to new pages."""

from pyspark.sql import DataFrame, SparkSession

from linkloom.changes import early_links
from linkloom.changes.early_links import TIMELINE_KEYS, WAIT_STARTS
from linkloom.sources.upserts import Draft, KeyedTable, UpsertStore
from linkloom.streaming.runs import merge_stream, read_landing_stream
from linkloom.workspace import materialize

_MICROS_PER_HOUR = 3_600_000_000
_EVENTS_TABLE = KeyedTable(early_links.EVENTS_SCHEMA, clustered_by="stretch")
_NEW_PAGES = KeyedTable(
    "change_id BIGINT, page_id BIGINT, n_links BIGINT, first_linked_at TIMESTAMP",
    ["change_id"],
)


def track_new_pages(
    spark: SparkSession, landing_dir: str, out_dir: str, within_hours: int = 24
) -> DataFrame:
    """For each page creation, count the links that other pages add to its title within ``within_hours``.

    Events may arrive from either feed first, since each micro-batch recomputes every affected timeline.
    """
    window_micros = within_hours * _MICROS_PER_HOUR
    creations = (
        read_landing_stream(spark, landing_dir, "page_changes")
        .filter("op = 'create'")
        .dropDuplicates(["change_id"])
    )
    additions = (
        read_landing_stream(spark, landing_dir, "link_changes")
        .filter("op = 'add'")
        .dropDuplicates(["change_id"])
    )
    events = early_links.build_wait_events(creations, window_micros).unionByName(
        early_links.build_addition_events(additions, window_micros)
    )
    store = UpsertStore(
        spark,
        f"{out_dir}/new_page_links/{within_hours}h",
        events=_EVENTS_TABLE,
        new_pages=_NEW_PAGES,
    )
    merge_stream(events, store, _upsert_link_counts)
    return store.latest().read("new_pages")


def _upsert_link_counts(draft: Draft, news: DataFrame) -> None:
    draft.upsert(events=news)
    is_creation = f"kind = {WAIT_STARTS}"
    affected_creations = draft.read(
        "events", only=news.select(TIMELINE_KEYS).distinct(), among=is_creation
    )
    counts = early_links.count_early_links(
        draft.read(
            "events",
            only=materialize(affected_creations.select(TIMELINE_KEYS).distinct()),
        )
    )
    null_key_creations = news.filter(
        f"{is_creation} AND (page_namespace IS NULL OR page_title IS NULL)"
    )
    draft.upsert(
        new_pages=counts.union(
            null_key_creations.selectExpr("change_id", "page_id", "0L", "NULL")
        )
    )
