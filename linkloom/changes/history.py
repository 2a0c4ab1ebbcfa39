"""Page title history and point-in-time link resolution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit

from linkloom.changes.periods import (
    EARLIEST,
    LATEST,
    explode_containing_blocks,
    explode_covering_blocks,
)
from linkloom.operators.joins import lookup_join
from linkloom.operators.ordering import SlicedWindow, last_per_key
from linkloom.workspace import checkpoint, materialize

_PAGE_WINDOW = SlicedWindow(["page_id"], ["valid_from"])
_TITLE_KEYS = ["page_namespace", "page_title"]
_BLOCK_KEYS = [*_TITLE_KEYS, "level", "block_no"]


def build_title_history(page: DataFrame, page_changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each page's namespace, title and redirect flag, with a 1-based ``version``.

    ``valid_from`` is null for periods that start at the snapshot. ``valid_to`` is exclusive, and null
    for open periods.
    """
    numbered = _PAGE_WINDOW.with_sums(
        _build_page_periods(page, page_changes), lit(1), "n_earlier"
    )
    return numbered.selectExpr(
        "page_id",
        "n_earlier + 1 AS version",
        *_TITLE_KEYS,
        "is_redirect",
        "valid_from",
        "valid_to",
    )


def _build_page_periods(page: DataFrame, page_changes: DataFrame) -> DataFrame:
    """Return the periods in which a page is present and unchanged, still sliced for ``_PAGE_WINDOW``."""
    changes = page_changes.selectExpr(
        "page_id",
        "changed_at AS valid_from",
        _page_state_expr("op != 'delete'"),
        "change_id",
    )
    deduplicated = last_per_key(changes, ["page_id", "valid_from"], ["change_id"]).drop(
        "change_id"
    )
    timeline = _PAGE_WINDOW.slice(
        deduplicated.union(page.selectExpr("page_id", "NULL", _page_state_expr("true")))
    )
    transitions = (
        _PAGE_WINDOW.with_previous(timeline, "state", "before")
        .filter("NOT state <=> before")
        .drop("before")
    )
    periods = _PAGE_WINDOW.with_next(
        checkpoint(transitions), "valid_from", "valid_to"
    ).filter("state.present")
    return checkpoint(periods.select("*", "state.*").drop("state", "present"))


def _page_state_expr(present_expr: str) -> str:
    """Build a SQL struct expression for a page's state. All absent pages have the same value."""
    return f"""struct(
        {present_expr} AS present,
        if({present_expr}, page_namespace, NULL) AS page_namespace,
        if({present_expr}, page_title, NULL) AS page_title,
        if({present_expr}, page_is_redirect <=> 1, NULL) AS is_redirect
    ) AS state"""


def resolve_links_as_of_change(
    page: DataFrame, page_changes: DataFrame, link_changes: DataFrame
) -> DataFrame:
    """Resolve each added link to the smallest ``page_id`` with its title at that time, plus a ``was_redirect`` flag.

    Joining a title's links to all its periods would be quadratic for a title that is both heavily linked and
    frequently moved. Instead, period boundaries are numbered as ticks, each period is indexed by the few aligned
    blocks of 2**level ticks that cover it, and each link is joined to the blocks that contain its tick.
    """
    events = _assign_ticks(
        _build_page_periods(page, page_changes), link_changes.filter("op = 'add'")
    )
    link_blocks = explode_containing_blocks(
        events.filter("is_link").selectExpr("id AS change_id", *_TITLE_KEYS, "tick")
    )
    candidates = lookup_join(
        link_blocks,
        _get_min_page_by_block(events.filter("NOT is_link")),
        _BLOCK_KEYS,
        "left",
    )
    return _get_min_page(candidates, ["change_id"])


def _assign_ticks(periods: DataFrame, additions: DataFrame) -> DataFrame:
    """Assign each period boundary and link a ``tick``: the running count of boundaries for its title."""
    boundaries = periods.withColumns(
        {
            "since": expr(f"coalesce(unix_micros(valid_from), {EARLIEST})"),
            "until": expr(f"coalesce(unix_micros(valid_to), {LATEST})"),
        }
    ).selectExpr(
        *_TITLE_KEYS,
        "explode(array(since, until)) AS at",
        "page_id AS id",
        "since",
        "is_redirect AS was_redirect",
    )
    links = additions.selectExpr(
        "pl_namespace AS page_namespace",
        "pl_title AS page_title",
        "unix_micros(changed_at) AS at",
        "change_id AS id",
    )
    events = boundaries.unionByName(
        links.distinct(), allowMissingColumns=True
    ).withColumn("is_link", isnull("since"))
    window = SlicedWindow(_TITLE_KEYS, ["at", "is_link", "id", "since"])
    is_boundary = expr("int(NOT is_link)")
    running_counts = window.with_sums(window.slice(events), is_boundary, "n_earlier")
    return materialize(
        running_counts.select(
            *events.columns, (col("n_earlier") + is_boundary).alias("tick")
        ).drop("at")
    )


def _get_min_page_by_block(boundaries: DataFrame) -> DataFrame:
    periods = boundaries.groupBy(
        *_TITLE_KEYS, col("id").alias("page_id"), "since", "was_redirect"
    )
    tick_ranges = periods.agg(F.min("tick").alias("low"), F.max("tick").alias("high"))
    return _get_min_page(explode_covering_blocks(tick_ranges), _BLOCK_KEYS)


def _get_min_page(candidates: DataFrame, keys: list[str]) -> DataFrame:
    return candidates.groupBy(keys).agg(
        expr("min(page_id) AS page_id"),
        expr("min_by(was_redirect, page_id) AS was_redirect"),
    )
