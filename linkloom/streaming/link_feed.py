"""Streaming jobs over the link change feed. Each job processes all available files and returns the stored result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit, window

from linkloom.changes import feeds
from linkloom.changes.feeds import LINK_KEY, LINK_STATES
from linkloom.operators.dictionary import (
    TITLES_SCHEMA,
    resolve_links,
    get_min_id_per_title,
)
from linkloom.operators.joins import lookup_join
from linkloom.sources.stages import Stage
from linkloom.sources.upserts import Draft, KeyedTable, UpsertStore
from linkloom.streaming.runs import read_new_files, merge_stream, read_landing_stream
from linkloom.wiki import WikiTables
from linkloom.workspace import materialize

TARGET_COLUMNS = ["pl_namespace", "pl_title"]

_CHANGE_SCHEMA = "change_id BIGINT, changed_at TIMESTAMP, op STRING"
_BACKLINK_COUNTS = KeyedTable(
    "pl_namespace INT, pl_title STRING, n_before BIGINT, n_now BIGINT, named BOOLEAN",
    TARGET_COLUMNS,
    clustered_by="pl_title",
)


def resolve_link_feed(
    spark: SparkSession, landing_dir: str, out_dir: str, tables_dir: str
) -> DataFrame:
    """Resolve the link feed to edge changes between page IDs, writing unmatched titles to a separate table."""
    title_ids = _get_or_create_title_ids(spark, tables_dir, out_dir)

    def append_batch(draft: Draft, changes: DataFrame) -> None:
        draft.upsert(
            edge_changes=resolve_links(changes, title_ids),
            unknown_titles=resolve_links(changes, title_ids, "left_anti"),
        )

    store = UpsertStore(
        spark,
        f"{out_dir}/edge_feed",
        edge_changes=KeyedTable(
            f"{_CHANGE_SCHEMA}, target_id BIGINT, source_id BIGINT"
        ),
        unknown_titles=KeyedTable(
            f"{_CHANGE_SCHEMA}, target_title STRING, source_id BIGINT"
        ),
    )
    stream = _filter_content_changes(
        read_landing_stream(spark, landing_dir, "link_changes")
    )
    merge_stream(stream.dropDuplicates(["change_id"]), store, append_batch)
    return store.latest().read("edge_changes")


def count_backlinks(
    spark: SparkSession, landing_dir: str, out_dir: str, tables_dir: str
) -> DataFrame:
    """Incrementally update the backlink count per title, and return the counts for titles seen in the feed.

    Whether a change affects a count depends on the link's previous state. That state is as large as the
    link table, so it is kept in a stored table and each micro-batch shuffles only the affected keys.
    """

    def initialize_state(draft: Draft) -> None:
        draft.upsert(
            links=feeds.snapshot_links(WikiTables(spark, tables_dir)["wiki_pagelinks"])
        )
        counts = draft.read("links").groupBy(TARGET_COLUMNS).count()
        draft.upsert(
            counts=counts.selectExpr(
                *TARGET_COLUMNS, "count AS n_before", "count AS n_now", "false AS named"
            )
        )

    def merge_batch(draft: Draft, changes: DataFrame) -> None:
        old_states = materialize(
            draft.read("links", only=changes.select(LINK_KEY).distinct())
        )
        new_states = feeds.latest(old_states.unionByName(changes), LINK_STATES)
        counts_and_deltas = (
            draft.read("counts", only=changes.select(TARGET_COLUMNS).distinct())
            .drop("named")
            .union(old_states.selectExpr(*TARGET_COLUMNS, "0", "-int(present)"))
            .union(new_states.selectExpr(*TARGET_COLUMNS, "0", "int(present)"))
        )
        counts = counts_and_deltas.groupBy(TARGET_COLUMNS).agg(
            expr("sum(n_before) AS n_before"), expr("sum(n_now) AS n_now")
        )
        draft.upsert(
            links=feeds.latest(changes, LINK_STATES),
            counts=counts.withColumn("named", lit(True)),
        )

    store = UpsertStore(
        spark, f"{out_dir}/backlink_counts", links=LINK_STATES, counts=_BACKLINK_COUNTS
    )
    store.start(initialize_state)
    merge_stream(
        feeds.changed_links(read_landing_stream(spark, landing_dir, "link_changes")),
        store,
        merge_batch,
    )
    return store.latest().read("counts").filter("named").drop("named")


def count_link_activity(
    spark: SparkSession, landing_dir: str, out_dir: str, late_after_minutes: int = 60
) -> DataFrame:
    """Count additions and removals per UTC hour and source namespace, counting late events separately."""
    is_late = expr(
        f"unix_micros(received_at) - unix_micros(changed_at) > {late_after_minutes * 60_000_000}L"
    )
    hourly_counts = (
        feeds.link_events(read_landing_stream(spark, landing_dir, "link_changes"))
        .dropDuplicates(["change_id"])
        .withColumn("is_late", is_late)
        .groupBy(window("changed_at", "1 hour"), "pl_from_namespace")
        .agg(
            expr("count_if(op = 'add' AND NOT is_late) AS n_added"),
            expr("count_if(op = 'remove' AND NOT is_late) AS n_removed"),
            expr("count_if(is_late) AS n_late"),
        )
        .withColumn("hour_start", col("window.start"))
    )
    table = KeyedTable(
        "hour_start TIMESTAMP, pl_from_namespace INT, n_added BIGINT, n_removed BIGINT, n_late BIGINT",
        ["hour_start", "pl_from_namespace"],
    )
    return _upsert_aggregate(hourly_counts, f"{out_dir}/link_activity", table)


def find_trending_targets(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    tables_dir: str,
    window_hours: int = 3,
    min_sources: int = 5,
) -> DataFrame:
    """Find articles that gain links from at least ``min_sources`` distinct pages within a sliding window."""
    additions = _filter_content_changes(
        read_landing_stream(spark, landing_dir, "link_changes")
    ).filter("op = 'add'")
    path = f"{out_dir}/trending_targets"
    new_changes = _filter_content_changes(
        read_new_files(spark, landing_dir, "link_changes", path)
    )
    targets = _get_or_create_title_ids(spark, tables_dir, out_dir).toDF(
        "target_title", "target_id"
    )
    trending = (
        lookup_join(additions, targets, "target_title", skewed_like=new_changes)
        .select(
            window("changed_at", f"{window_hours} hours", "1 hour"),
            "target_id",
            "source_id",
        )
        .dropDuplicates()
        .groupBy(col("window.start").alias("window_start"), "target_id")
        .agg(count("*").alias("n_sources"))
        .filter(col("n_sources") >= min_sources)
    )
    table = KeyedTable(
        "window_start TIMESTAMP, target_id BIGINT, n_sources BIGINT",
        ["window_start", "target_id"],
    )
    return _upsert_aggregate(trending, path, table)


def _upsert_aggregate(
    aggregated_df: DataFrame, path: str, table: KeyedTable
) -> DataFrame:
    store = UpsertStore(aggregated_df.sparkSession, path, counts=table)
    merge_stream(
        aggregated_df,
        store,
        lambda draft, updates: draft.upsert(counts=updates),
        "update",
    )
    return store.latest().read("counts")


def _filter_content_changes(link_changes: DataFrame) -> DataFrame:
    content_changes = feeds.link_events(link_changes).filter(
        "pl_namespace = 0 AND pl_from_namespace = 0"
    )
    return content_changes.selectExpr(
        "change_id",
        "changed_at",
        "op",
        "pl_title AS target_title",
        "pl_from AS source_id",
    )


def _get_or_create_title_ids(
    spark: SparkSession, tables_dir: str, out_dir: str
) -> DataFrame:
    """Return the title dictionary snapshot from the first run, so all batches resolve titles consistently."""
    stage = Stage(spark, f"{out_dir}/title_ids", TITLES_SCHEMA)
    return stage.read_or_write(
        lambda: get_min_id_per_title(WikiTables(spark, tables_dir).dictionary)
    )
