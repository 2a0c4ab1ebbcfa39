"""Operations on temporal tables, where each key can have any number of validity periods.

A period is the half-open interval ``[since, until)``, in microseconds. Most periods are unbounded. Materialized
periods are flagged and partitioned by ``is_always``, so steps that only need bounded periods can skip the rest.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from linkloom.operators.joins import lookup_join
from linkloom.operators.ordering import SlicedWindow
from linkloom.workspace import checkpoint, materialize, materialize_partitioned

EARLIEST, LATEST = f"{-(2**63)}L", f"{2**63 - 1}L"
UNBOUNDED_PERIOD = [f"{EARLIEST} AS since", f"{LATEST} AS until"]
IS_UNBOUNDED = f"(since = {EARLIEST} AND until = {LATEST})"
PERIOD_COLUMNS = ["since", "until", "is_always"]


def materialize_periods(periods: DataFrame, *flags: str) -> DataFrame:
    """Materialize periods, partitioned by ``is_always`` and any additional ``flags``."""
    return materialize_partitioned(
        periods.withColumn("is_always", expr(IS_UNBOUNDED)), *flags, "is_always"
    )


def materialize_large_periods(periods: DataFrame) -> DataFrame:
    """Variant of ``materialize_periods`` for large joins, whose tasks lack the memory to sort for a partitioned write.

    Bounded periods are deduplicated and written to a separate copy instead.
    """
    stored = materialize(periods)
    bounded = materialize(stored.filter(f"NOT {IS_UNBOUNDED}").distinct()).withColumn(
        "is_always", lit(False)
    )
    return stored.filter(IS_UNBOUNDED).withColumn("is_always", lit(True)).union(bounded)


def explode_covering_blocks(tick_ranges: DataFrame) -> DataFrame:
    """Explode each row into the few aligned blocks of ``2**level`` ticks that cover its range ``[low, high)``.

    At each level, emit the first and last ``block_no`` fully contained in the range.
    """
    return (
        tick_ranges.withColumn("level", expr(_explode_levels_expr("high - low")))
        .selectExpr(
            "*",
            "shiftright(low - 1, level) + 1 AS first_no",
            "shiftright(high, level) - 1 AS last_no",
        )
        .filter("first_no <= last_no")
        .withColumn("block_no", expr("explode(array(first_no, last_no))"))
    )


def explode_containing_blocks(df: DataFrame) -> DataFrame:
    """Explode each row into the ``level`` and ``block_no`` of every block that contains its ``tick`` but not tick 0."""
    with_levels = df.withColumn("level", expr(_explode_levels_expr("tick")))
    return with_levels.withColumn("block_no", expr("shiftright(tick, level)"))


def _explode_levels_expr(number_expr: str) -> str:
    return f"explode(sequence(0, length(bin({number_expr})) - 1))"


def add_period_end(transitions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Set each row's ``until`` to its key's next ``since``, or ``LATEST``. Rows must be unique by key and ``since``."""
    window = SlicedWindow(keys, ["since"])
    periods = window.with_next(window.slice(transitions), "since", "until")
    return periods.selectExpr(
        *transitions.columns, f"coalesce(until, {LATEST}) AS until"
    )


def min_over_time(periods: DataFrame, key: str, value: str) -> DataFrame:
    """Return non-overlapping periods per key, each with the minimum value of the materialized ``periods`` at that time.

    A single aggregation resolves keys with one period or only unbounded periods. The remaining keys are flagged
    ``is_contested`` and resolved separately.
    """
    summary = periods.groupBy(key).agg(
        # Collapse a key's unbounded periods into one, keeping their minimum value.
        expr(
            f"if(bool_or(is_always), min({value}) FILTER (WHERE is_always), min({value})) AS {value}"
        ),
        F.min("since").alias("since"),
        F.max("until").alias("until"),
        expr("bool_or(is_always) AS has_lasting"),
        expr("count(*) > 1 AND NOT bool_and(is_always) AS is_contested"),
    )
    summary = materialize_periods(summary, "is_contested")
    conflicts = materialize(summary.filter("is_contested"))
    bounded = lookup_join(
        periods.filter("NOT is_always"), conflicts.select(key), key, "left_semi"
    )
    columns = [key, value, *PERIOD_COLUMNS]
    candidates = materialize(
        bounded.select(columns).union(conflicts.filter("has_lasting").select(columns))
    )
    boundaries = candidates.selectExpr(
        key, "explode(array(since, until)) AS since"
    ).distinct()
    numbered = SlicedWindow([key], ["since"]).number(boundaries, "n_earlier", "n_ticks")
    ticks = materialize(numbered.selectExpr(key, "since", "n_earlier + 1 AS tick"))
    tick_ranges = candidates
    for time_column, tick_column in (("since", "low"), ("until", "high")):
        tick_ranges = lookup_join(
            tick_ranges,
            ticks.toDF(key, time_column, tick_column),
            [key, time_column],
            skewed_like=candidates,
        )
    block_keys = [key, "level", "block_no"]
    block_minimums = materialize(
        explode_covering_blocks(tick_ranges)
        .groupBy(block_keys)
        .agg(F.min(value).alias(value))
    )
    matched_blocks = lookup_join(
        explode_containing_blocks(ticks), block_minimums, block_keys
    )
    tick_minimums = matched_blocks.groupBy(key, "tick", "since").agg(
        F.min(value).alias(value)
    )
    timeline = tick_minimums.join(
        ticks.selectExpr(key, "tick - 1 AS tick", "since AS until"), [key, "tick"]
    )
    timeline = materialize(
        timeline.selectExpr(key, value, "since", "until")
    ).withColumn("is_always", lit(False))
    return summary.filter("NOT is_contested").select(columns).union(timeline)


def join_over_time(periods: DataFrame, timeline: DataFrame, key: str) -> DataFrame:
    """Join ``periods`` to the overlapping periods of ``timeline``, returning the intersection of each pair.

    Both inputs are materialized periods, and those of ``timeline`` must not overlap within a key. When either side
    is unbounded, an equi-join on the key is sufficient.
    """
    left_columns = [
        name for name in periods.columns if name not in (key, *PERIOD_COLUMNS)
    ]
    right_columns = [
        name for name in timeline.columns if name not in (key, *PERIOD_COLUMNS)
    ]
    unbounded = lookup_join(
        periods.filter("is_always").drop(*PERIOD_COLUMNS),
        timeline.drop("is_always"),
        key,
    )
    static_lookup = timeline.filter("is_always").selectExpr(
        key, *right_columns, "true AS is_steady"
    )
    bounded = lookup_join(
        periods.filter("NOT is_always").drop("is_always"), static_lookup, key, "left"
    )
    bounded = materialize_partitioned(bounded.fillna(False, ["is_steady"]), "is_steady")
    unmatched = (
        bounded.filter("NOT is_steady")
        .select(key, *left_columns, "since", "until")
        .distinct()
    )
    overlaps = _join_overlapping_periods(
        unmatched,
        timeline.filter("NOT is_always").drop("is_always"),
        key,
        left_columns,
        right_columns,
    )
    return overlaps.union(bounded.filter("is_steady").select(overlaps.columns)).union(
        unbounded.select(overlaps.columns)
    )


def _join_overlapping_periods(
    periods: DataFrame,
    timeline: DataFrame,
    key: str,
    left_columns: list[str],
    right_columns: list[str],
) -> DataFrame:
    """Join overlapping periods using a running count of the timeline's boundaries, to avoid comparing all pairs."""
    endpoints_expr = "stack(2, since, true, until, false) AS (at, is_start)"
    events = periods.selectExpr(
        "*", endpoints_expr, "false AS is_boundary"
    ).unionByName(
        timeline.selectExpr("*", endpoints_expr, "true AS is_boundary"),
        allowMissingColumns=True,
    )
    # At equal timestamps, sort ends before starts so that adjacent periods don't count as overlapping.
    window = SlicedWindow(
        [key], ["at", "is_start", "is_boundary", "since", "until", *left_columns]
    )
    numbered = window.with_sums(
        window.slice(events), expr("int(is_boundary)"), "n_boundaries"
    )
    numbered = checkpoint(
        numbered.withColumn(
            "period_no", expr("shiftright(n_boundaries - int(NOT is_start), 1)")
        )
    )
    overlaps = (
        numbered.filter("NOT is_boundary")
        .groupBy(periods.columns)
        .agg(
            expr("min_by(period_no, at) AS first_no"),
            expr("max_by(period_no, at) AS last_no"),
        )
        .filter("first_no <= last_no")
        .withColumn("period_no", expr("explode(sequence(first_no, last_no))"))
    )
    timeline_periods = numbered.filter("is_boundary AND is_start").selectExpr(
        key, "period_no", *right_columns, "since AS met_since", "until AS met_until"
    )
    return lookup_join(
        materialize(overlaps), materialize(timeline_periods), [key, "period_no"]
    ).selectExpr(
        key,
        *left_columns,
        *right_columns,
        "greatest(since, met_since) AS since",
        "least(until, met_until) AS until",
    )


def merge_periods(periods: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each key's overlapping and adjacent periods, and number the results with a 1-based ``version``."""
    stored = materialize_periods(periods.distinct())
    unbounded = stored.filter("is_always").select(*keys)
    bounded = lookup_join(stored.filter("NOT is_always"), unbounded, keys, "left_anti")
    deltas = bounded.selectExpr(*keys, "stack(2, since, 1, until, -1) AS (at, change)")
    window = SlicedWindow(keys, ["at"])
    # Checkpoint to avoid recomputing the join: slicing reads its input twice, first to sample it.
    net_deltas = window.slice(
        checkpoint(deltas.groupBy(*keys, "at").agg(F.sum("change").alias("change")))
    )
    boundaries = window.with_sums(net_deltas, col("change"), "n_open").filter(
        "n_open = 0 OR n_open + change = 0"
    )
    merged = (
        window.with_sums(checkpoint(boundaries.drop("total")), lit(1), "n_turns")
        .groupBy(*keys, expr("n_turns DIV 2 + 1").alias("version"))
        .agg(F.min("at").alias("since"), F.max("at").alias("until"))
    )
    return merged.union(unbounded.selectExpr(*keys, "1L", *UNBOUNDED_PERIOD))
