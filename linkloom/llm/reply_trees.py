"""Select the best root-to-leaf paths in reply trees using iterative self-joins on ids only.

Uses pointer doubling: each message starts with a pointer to its parent, and every self-join doubles the distance it
spans while accumulating scores and messages, so the number of joins is logarithmic in the tree depth. Leaves are then
ranked by their path totals. Each row stores only a short path segment (``trail``). Longer paths are reconstructed from
these segments by following the stored pointers, so no step has to hold a whole path or tree in one row or task.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, expr, struct

from linkloom.operators.joins import lookup_join
from linkloom.operators.ordering import SlicedWindow, top_per_group
from linkloom.workspace import (
    AppendOnlyTable,
    materialize,
    materialize_with_metrics,
    drop_materialized,
)

# Number of doubling iterations that extend ``trail``, which caps it at 2**TRAIL_LEVELS messages.
TRAIL_LEVELS = 4

# The number of rows per join key is bounded by the tree's leaf count. Up to this limit, joins skip skew handling.
FEW_LEAVES = 256

# Columns summed along the path from a message to its root.
_SUM_COLUMNS = ("n_turns", "score_sum", "size_sum")

_JoinFunction = Callable[[DataFrame, DataFrame, str], DataFrame]


def select_best_paths(replies: DataFrame, n_branches: int | None) -> DataFrame:
    """Materialize one row per message on each conversation's top ``n_branches`` paths, or on all paths if None.

    ``replies`` has the columns ``(conv_id, message_id, parent_id, score, size, content_id)``; only the first three
    are nullable. The result has the path's ``conv_id``, ``branch``, ``score`` and ``n_turns``, and the message's
    ``position``, ``content_id`` and ``offset`` (the total size of the preceding messages).

    Branches are numbered from 1 by descending mean score; ties go to the longer path, then to the smaller leaf id. A
    message whose parent is null or missing is a root. Messages in or below a cycle have no root and are excluded.
    Rows with the same message id are deduplicated, keeping the highest score.
    """
    messages = materialize(_prepare_messages(replies))
    has_few_leaves = (
        messages.filter("is_leaf")
        .groupBy("node.conv_id")
        .count()
        .filter(f"count > {FEW_LEAVES}")
        .isEmpty()
    )
    join_fn = (
        (lambda left, right, key: left.join(right, key))
        if has_few_leaves
        else lookup_join
    )
    levels = _build_ancestor_levels(messages, join_fn)
    leaves = (
        _get_rooted_paths(levels)
        .filter("is_leaf")
        .selectExpr("node", "n_turns", "score_sum / n_turns AS score")
    )

    path_cols = ["branch", "score", "n_turns"]
    segment_ends = AppendOnlyTable(replies.sparkSession)
    segment_ends.append(
        _rank_leaves(leaves, n_branches).selectExpr(
            *path_cols, "node", "n_turns - 1 AS position"
        )
    )
    for level in reversed(range(TRAIL_LEVELS, len(levels) - 1)):
        with_ancestors = join_fn(
            segment_ends.whole().filter(f"position >= {2**level}"),
            levels[level].select("node", "ancestor"),
            "node",
        )
        segment_ends.append(
            with_ancestors.selectExpr(
                *path_cols, "ancestor AS node", f"position - {2**level} AS position"
            )
        )
    segments = join_fn(
        segment_ends.whole(),
        _get_rooted_paths(levels).select("node", "trail", "size_sum"),
        "node",
    )
    paths = materialize(
        segments.selectExpr(
            "*", "posexplode(trail.content_id) AS (n_above, content_id)"
        ).selectExpr(
            "node.conv_id",
            *path_cols,
            "position - n_above AS position",
            "content_id",
            "aggregate(slice(trail, 1, n_above + 1), size_sum, (rest, step) -> rest - step.size) AS offset",
        )
    )
    drop_materialized(*levels)
    return paths


def _prepare_messages(replies: DataFrame) -> DataFrame:
    """Deduplicate messages. A missing parent becomes a placeholder root that contributes nothing to a path."""
    parent_expr = "named_struct('conv_id', conv_id, 'message_id', parent_id)"
    message_expr = f"struct(score, size, content_id, if(parent_id IS NULL, NULL, {parent_expr}) AS ancestor) AS own"
    return (
        replies.selectExpr("struct(conv_id, message_id) AS node", message_expr)
        .union(replies.filter("parent_id IS NOT NULL").selectExpr(parent_expr, "NULL"))
        .groupBy("node")
        .agg(expr("max(own) AS own"), expr("bool_and(own IS NOT NULL) AS is_leaf"))
        .selectExpr(
            "node",
            "is_leaf",
            "slice(array(struct(own.content_id, own.size)), 1, int(own IS NOT NULL)) AS trail",
            "own.ancestor",
            "bigint(own IS NOT NULL) AS n_turns",
            "zeroifnull(own.score) AS score_sum",
            "zeroifnull(own.size) AS size_sum",
        )
    )


def _build_ancestor_levels(
    messages: DataFrame, join_fn: _JoinFunction
) -> list[DataFrame]:
    """Build one table per level ``k``, where ``ancestor`` is ``2**k`` steps up, or null once the sums include the root.

    Stops when every message is resolved to a root, or when an iteration resolves none, meaning only cycles remain.
    """
    levels = [messages]
    n_unresolved = -1
    prev_n_unresolved = None
    while n_unresolved and n_unresolved != prev_n_unresolved:
        unresolved = levels[-1].filter("ancestor IS NOT NULL")
        all_nodes = unresolved.union(_get_rooted_paths(levels))
        ancestors = all_nodes.select(
            col("node").alias("ancestor"),
            struct("ancestor", "trail", *_SUM_COLUMNS).alias("above"),
        )
        updated_cols = {
            "ancestor": col("above.ancestor"),
            **{name: col(name) + col("above")[name] for name in _SUM_COLUMNS},
        }
        if len(levels) <= TRAIL_LEVELS:
            updated_cols["trail"] = concat("trail", "above.trail")
        prev_n_unresolved = n_unresolved
        level, n_unresolved = materialize_with_metrics(
            join_fn(unresolved, ancestors, "ancestor")
            .withColumns(updated_cols)
            .select(messages.columns),
            "count(ancestor)",
        )
        levels.append(level)
    return levels


def _get_rooted_paths(levels: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, levels).filter("ancestor IS NULL")


def _rank_leaves(leaves: DataFrame, n_branches: int | None) -> DataFrame:
    sort_key = (
        "struct(-score AS score, -n_turns AS n_turns, node.message_id) AS demerit"
    )
    leaves = leaves.selectExpr("*", "struct(node.conv_id) AS tree", sort_key)
    if n_branches is not None:
        return top_per_group(leaves, ["tree"], "demerit", n_branches).withColumnRenamed(
            "rank", "branch"
        )
    ranked = SlicedWindow(["tree"], ["demerit"]).number(leaves, "n_better", "n_leaves")
    return ranked.withColumn("branch", col("n_better") + 1)
