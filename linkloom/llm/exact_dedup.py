"""Exact deduplication by Grace hashing.

Records are hash-partitioned into buckets sized to fill half of a task's hash table. A bucket that fits is
deduplicated with an open-addressing table that compares full contents. An oversized bucket is split into slices that
fit. Each slice is deduplicated locally, and its remaining records are spilled to the shared directory and
repartitioned with a new hash. This splits up buckets that overflowed through collisions, and shrinks a duplicate
group of any size by a large factor per level.
"""

import hashlib
import math
from collections.abc import Callable, Sequence

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    least,
    lit,
    octet_length,
    pmod,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from linkloom.operators.joins import lookup_join
from linkloom.operators.sizing import shuffle_partitions
from linkloom.shipping import ship_library
from linkloom.workspace import freeing_shuffles, materialize, materialize_with_metrics

TABLE_BYTES = 32 * 2**20
MIN_TABLE_BYTES = 2**17
RECORD_OVERHEAD_BYTES = 200
BUCKETS_PER_PARTITION = 4

_GROUPED_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "keep_id": pa.int64(),
        "group_size": pa.int64(),
        "text_sha256": pa.string(),
        "overflowed": pa.bool_(),
        "spilled_content": pa.binary(),
    }
)
_RESULT_COLUMNS = ["doc_id", "keep_id", "group_size", "text_sha256"]


def find_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    table_bytes: int = TABLE_BYTES,
) -> DataFrame:
    """Return ``(doc_id, keep_id, group_size, kept, text_sha256)`` per row, keeping the largest id for each text.

    Texts are compared byte for byte, and a null text is treated as empty. The digest only labels a group. Duplicate
    rows are counted separately and get the same result. A row with a null id is counted but never kept. A task's
    hash table holds about ``table_bytes``, or a few texts if they exceed that size. Other columns are ignored, and
    empty input yields an empty result.
    """
    ship_library(docs.sparkSession)
    records = docs.select(
        col(id_col).cast("long").alias("doc_id"),
        lit(1).cast("long").alias("n_rows"),
        coalesce(col(text_col), lit("")).cast("binary").alias("content"),
    )
    with freeing_shuffles(docs.sparkSession):
        groups = _deduplicate(records, table_bytes, level=0)
    return groups.selectExpr(
        "doc_id",
        "keep_id",
        "group_size",
        "(doc_id = keep_id) IS TRUE AS kept",
        "text_sha256",
    )


def _deduplicate(records: DataFrame, table_bytes: int, level: int) -> DataFrame:
    slices = _partition(records, table_bytes, level).groupBy("bucket", "slice")
    slice_results, n_spilled = materialize_with_metrics(
        slices.applyInArrow(_group_duplicates, from_arrow_schema(_GROUPED_SCHEMA)),
        "count(spilled_content)",
    )
    if not n_spilled:
        return slice_results.select(_RESULT_COLUMNS)
    spilled = slice_results.where("spilled_content IS NOT NULL").selectExpr(
        "keep_id AS doc_id", "group_size AS n_rows", "spilled_content AS content"
    )
    spill_results = _deduplicate(spilled, table_bytes, level + 1).selectExpr(
        "concat_ws(':', text_sha256, doc_id) AS survivor", "keep_id", "group_size"
    )
    unresolved = slice_results.where("overflowed").selectExpr(
        "concat_ws(':', text_sha256, keep_id) AS survivor", "doc_id", "text_sha256"
    )
    resolved = lookup_join(
        unresolved, materialize(spill_results.distinct()), "survivor"
    )
    return (
        slice_results.where("NOT overflowed")
        .select(_RESULT_COLUMNS)
        .union(resolved.select(_RESULT_COLUMNS))
    )


def _partition(records: DataFrame, table_bytes: int, level: int) -> DataFrame:
    """Add ``bucket``, ``overflowed`` and ``slice`` columns, splitting buckets into slices that fit a hash table."""
    # Cap the estimated size at an eighth of a table, so even very large duplicates share a slice and get merged.
    record_bytes = least(
        octet_length("content") + RECORD_OVERHEAD_BYTES, lit(math.ceil(table_bytes / 8))
    )
    total_bytes, max_record_bytes = records.agg(
        zeroifnull(F.sum(record_bytes)), zeroifnull(F.max(record_bytes))
    ).first()
    # Use smaller hash tables for small inputs to keep every core busy.
    target_bytes = (
        2
        * total_bytes
        / (BUCKETS_PER_PARTITION * shuffle_partitions(records.sparkSession))
    )
    capacity = min(
        table_bytes, max(target_bytes, MIN_TABLE_BYTES, 8 * max_record_bytes)
    )
    n_buckets = 1 if total_bytes <= capacity else math.ceil(2 * total_bytes / capacity)
    bucketed = records.withColumn(
        "bucket", pmod(xxhash64(lit(level), "content"), lit(n_buckets))
    )
    oversized_buckets = (
        bucketed.groupBy("bucket")
        .agg(ceil(2 * F.sum(record_bytes) / capacity).alias("n_slices"))
        .where("n_slices > 2")
    )
    return lookup_join(
        bucketed, materialize(oversized_buckets.repartition(1)), "bucket", "left"
    ).selectExpr(
        *bucketed.columns,
        "n_slices IS NOT NULL AS overflowed",
        "pmod(xxhash64(doc_id, spark_partition_id()), coalesce(n_slices, 1)) AS slice",
    )


def find_first_occurrences(
    contents: Sequence[bytes],
    hash_of: Callable[[bytes], int] = xxhash.xxh3_64_intdigest,
) -> list[int]:
    """Return the index of each value's first occurrence, using linear probing with a load factor of at most 0.5."""
    slots = [-1] * (2 * len(contents))
    first_indices = []
    for index, content in enumerate(contents):
        slot = hash_of(content) % len(slots)
        while slots[slot] >= 0 and contents[slots[slot]] != content:
            slot = (slot + 1) % len(slots)
        if slots[slot] < 0:
            slots[slot] = index
        first_indices.append(slots[slot])
    return first_indices


def _group_duplicates(records: pa.Table) -> pa.Table:
    """Group one slice's records by content. If its bucket overflowed, spill the content of one record per group."""
    ids = records["doc_id"].to_pylist()
    contents = records["content"].to_pylist()
    overflowed = records["overflowed"][0].as_py()
    group_ids = find_first_occurrences(contents)
    sizes, keep_ids = dict.fromkeys(group_ids, 0), {}
    for group_id, doc_id, n_rows in zip(
        group_ids, ids, records["n_rows"].to_pylist(), strict=True
    ):
        sizes[group_id] += n_rows
        if doc_id is not None:
            keep_ids[group_id] = max(doc_id, keep_ids.get(group_id, doc_id))
    digests = {
        group_id: hashlib.sha256(contents[group_id]).hexdigest() for group_id in sizes
    }
    columns = [
        records["doc_id"],
        [keep_ids.get(group_id) for group_id in group_ids],
        [sizes[group_id] for group_id in group_ids],
        [digests[group_id] for group_id in group_ids],
        records["overflowed"],
        [
            content if overflowed and index in sizes else None
            for index, content in enumerate(contents)
        ],
    ]
    return pa.table(columns, schema=_GROUPED_SCHEMA)
