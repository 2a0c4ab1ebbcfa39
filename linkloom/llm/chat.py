"""Format reply trees as conversations for fine-tuning, with a loss mask over the assistant's messages.

``reply_trees`` selects paths using only ids. The texts are then shuffled once to join them to their conversation's
paths. Only conversations too large for a single row are distributed across tasks and written in parts.
"""

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat_ws,
    expr,
    length,
    lit,
    nanvl,
    octet_length,
    sha2,
    struct,
    unhex,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type, to_arrow_schema

from linkloom.llm.batches import configure_text_processing, sanitize_text
from linkloom.llm.chat_template import ChatTemplate
from linkloom.llm.reply_trees import select_best_paths
from linkloom.operators.joins import lookup_join
from linkloom.operators.ordering import SlicedWindow
from linkloom.workspace import (
    freeing_shuffles,
    materialize,
    materialize_with_metrics,
    drop_materialized,
)

PART_BYTES = 4 * 2**20
TURN_OVERHEAD_BYTES = 256
DEFAULT_TEMPLATE = ChatTemplate()

_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
_RENDERED_TYPE = pa.struct({"text": pa.string(), "loss_spans": _SPANS_TYPE})
_DIGEST_FIELDS = {
    "n_turns": pa.int64(),
    "turns_sha256": pa.string(),
    "loss_chars": pa.int64(),
    "loss_sha256": pa.string(),
    "formatted_chars": pa.int64(),
}
_DIGESTS_PER_BATCH = 10_000


def format_reply_trees(
    messages: DataFrame,
    n_branches: int | None = 1,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Format the top ``n_branches`` root-to-leaf paths of each tree (all if None) as one conversation each.

    ``messages`` has ``(conv_id, message_id, parent_id, role, text, score)`` and is read more than once; other
    columns are ignored. See ``select_best_paths`` for branch ranking and the handling of ties, duplicate ids, missing
    parents and cycles. A null role or text is treated as empty, a null or NaN score as 0, and a null ``conv_id`` as
    a regular id. Empty input produces empty output.

    Returns ``(conv_id, branch, score, n_turns, first_turn, is_whole, text, loss_spans)``. Each span gives the
    ``start`` and ``end``, in code points, of a text to train on. A path larger than about ``part_bytes`` is split at
    turn boundaries into multiple rows, ordered by ``first_turn``. Individual texts are never split or truncated.
    """
    score = zeroifnull(nanvl(col("score").cast("double"), lit(0.0))).alias("score")
    parent_id = col("parent_id").cast(messages.schema["message_id"].dataType)
    with_content = _with_content_id(messages, col("message_id"), parent_id, score)
    with freeing_shuffles(messages.sparkSession):
        return _format(
            with_content.drop("content"), with_content, n_branches, template, part_bytes
        )


def format_turns(
    turns: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Format linear conversations of ``(conv_id, turn, role, text)`` rows, as ``format_reply_trees`` does for trees.

    Every row is a turn, including duplicates. Ties on the turn number are broken by role and then by text, and rows
    with a null turn number sort last.
    """
    with_content = _with_content_id(turns, col("turn"))
    keyed = with_content.withColumn("slot", xxhash64("conv_id", "turn", "content.role"))
    with freeing_shuffles(turns.sparkSession):
        # Include the text in the sort key only when it is needed to break a tie.
        duplicate_keys = materialize(keyed.groupBy("slot").count().where("count > 1"))
        sort_key = "struct(turn IS NULL AS is_last, turn, content.role, if(count > 1, content.text, '') AS text) AS place"
        unsorted = materialize(
            lookup_join(keyed, duplicate_keys, "slot", "left").selectExpr(
                "tree", sort_key, "size", "content_id"
            )
        )
        numbered = SlicedWindow(["tree"], ["place"]).number(
            unsorted, "message_id", "n_messages"
        )
        drop_materialized(duplicate_keys, unsorted)
        replies = numbered.selectExpr(
            "tree",
            "tree.conv_id",
            "message_id",
            "nullif(message_id - 1, -1) AS parent_id",
            "size",
            "content_id",
        )
        return _format(
            replies.withColumn("score", lit(0.0)), with_content, 1, template, part_bytes
        )


def summarize_formatted_chats(
    formatted: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Parse formatted conversations and compute counts and checksums of each one's training content.

    Returns ``conv_id``, ``branch``, ``n_turns``, ``turns_sha256`` over each newline-terminated role and text,
    ``loss_chars`` and ``loss_sha256`` over the unescaped text in the loss spans, and ``formatted_chars``. The parts
    of a long conversation are hashed incrementally, in order.
    """
    configure_text_processing(formatted.sparkSession)
    key_columns = ["conv_id", "branch"]
    schema = pa.schema(
        [
            *to_arrow_schema(formatted.select(key_columns).schema),
            *_DIGEST_FIELDS.items(),
        ]
    )
    parts = (
        formatted.where("NOT is_whole")
        .repartition(*key_columns)
        .sortWithinPartitions(*key_columns, "first_turn")
    )
    compute_digests = partial(_digest_batches, template=template, schema=schema)
    single_part_digests, multipart_digests = (
        df.select(*key_columns, "text", "loss_spans").mapInArrow(
            compute_digests, from_arrow_schema(schema)
        )
        for df in (formatted.where("is_whole"), parts)
    )
    return single_part_digests.union(multipart_digests)


def _with_content_id(df: DataFrame, *extra_columns: Column) -> DataFrame:
    """Hash role and text into ``content_id``, and wrap ``conv_id`` in a ``tree`` struct as a null-safe join key."""
    role = sanitize_text("role")
    text = sanitize_text("text")
    return df.select(
        "conv_id",
        *extra_columns,
        struct("conv_id").alias("tree"),
        struct(role.alias("role"), text.alias("text")).alias("content"),
        unhex(sha2(concat_ws(":", length(role), role, text), 256))
        .substr(1, 16)
        .alias("content_id"),
        (
            octet_length(role).cast("long") + octet_length(text) + TURN_OVERHEAD_BYTES
        ).alias("size"),
    )


def _format(
    replies: DataFrame,
    with_content: DataFrame,
    n_branches: int | None,
    template: ChatTemplate,
    part_bytes: int,
) -> DataFrame:
    replies = materialize(replies)
    paths = select_best_paths(replies, n_branches).withColumn("tree", struct("conv_id"))
    tree_sizes = replies.groupBy("tree").agg(F.sum("size").alias("size"))
    large_keys, n_large = materialize_with_metrics(
        tree_sizes.where(col("size") > part_bytes).select("tree"), "count(*)"
    )
    drop_materialized(replies)
    contents = with_content.select("tree", "content_id", "content")
    if not n_large:
        return _render(_collect_turns_by_tree(paths, contents), template)
    small_trees, large_trees = (
        [
            lookup_join(df, large_keys, "tree", how, skewed_like=paths)
            for df in (paths, contents)
        ]
        for how in ("left_anti", "left_semi")
    )
    grouped_turns = _collect_turns_by_tree(*small_trees), _collect_turns_by_part(
        *large_trees, part_bytes
    )
    return DataFrame.union(*(_render(df, template) for df in grouped_turns))


def _collect_turns_by_tree(paths: DataFrame, contents: DataFrame) -> DataFrame:
    """Collect each path's turns, using a single shuffle by tree for both the content lookup and the grouping."""
    combined = paths.unionByName(contents, allowMissingColumns=True).repartition("tree")
    turns = combined.withColumn(
        "content", expr("first(content, true) OVER (PARTITION BY tree, content_id)")
    )
    return _collect_ordered_turns(turns.where("position IS NOT NULL")).withColumn(
        "is_whole", lit(True)
    )


def _collect_turns_by_part(
    paths: DataFrame, contents: DataFrame, part_bytes: int
) -> DataFrame:
    turns = lookup_join(
        paths, contents.dropDuplicates(["tree", "content_id"]), ["tree", "content_id"]
    )
    parts = _collect_ordered_turns(turns, expr(f"offset DIV {part_bytes:d}"))
    return parts.withColumn("is_whole", expr("size(turns) = n_turns"))


def _collect_ordered_turns(turns: DataFrame, *part_keys: Column) -> DataFrame:
    return turns.groupBy("tree", "branch", "score", "n_turns", *part_keys).agg(
        expr("min(position) AS first_turn"),
        expr("sort_array(collect_list(struct(position, content))).content AS turns"),
    )


def _render(grouped_turns: DataFrame, template: ChatTemplate) -> DataFrame:
    configure_text_processing(grouped_turns.sparkSession)

    @arrow_udf(from_arrow_type(_RENDERED_TYPE))
    def render(paths: pa.Array) -> pa.Array:
        get_role_and_text = itemgetter("role", "text")
        return pa.array(
            [
                template.render(map(get_role_and_text, turns))
                for turns in paths.to_pylist()
            ],
            _RENDERED_TYPE,
        )

    return grouped_turns.withColumn("rendered", render("turns")).select(
        "tree.conv_id",
        "branch",
        "score",
        "n_turns",
        "first_turn",
        "is_whole",
        "rendered.*",
    )


def _digest_batches(
    batches: Iterator[pa.RecordBatch], template: ChatTemplate, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    paths = groupby(
        (row for batch in batches for row in batch.to_pylist()),
        itemgetter("conv_id", "branch"),
    )
    digests = (
        (*path_key, *_digest_conversation(parts, template)) for path_key, parts in paths
    )
    while rows := list(islice(digests, _DIGESTS_PER_BATCH)):
        yield pa.record_batch(list(zip(*rows, strict=True)), schema=schema)


def _digest_conversation(
    parts: Iterator[dict], template: ChatTemplate
) -> tuple[int, str, int, str, int]:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["text"])
        for role, text in template.parse(part["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in part["loss_spans"]:
            text = template.unescape(part["text"][span["start"] : span["end"]])
            loss_hash.update(text.encode())
            loss_chars += len(text)
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
