"""Joins that handle heavily skewed keys."""

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
)

from linkloom.operators.sizing import estimate_bytes, fits_broadcast, shuffle_partitions
from linkloom.operators.sketches import find_frequent_items
from linkloom.workspace import materialize_with_metrics

# Regardless of the partition count, a key is hot only if it reaches this fraction of the rows or this many bytes.
HOT_KEY_SHARE = 0.0005
HOT_BYTES = 256 * 2**20

# Lower bound on the hot key threshold, which limits the size of the sketch and of the hot key list.
MIN_HOT_KEY_SHARE = 2**-15

TILE_SIZE = 1000
SALT_COLUMN = "_salt"


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    skewed_like: DataFrame | None = None,
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Join possibly skewed ``rows`` to a lookup ``table`` that has few rows per key.

    The table is broadcast if it passes the session's size check. Otherwise a sketch detects the hot keys
    in ``rows``. Those keys are salted and their lookup rows replicated for every salt, so that no single
    task receives all rows of a hot key.

    Args:
        rows: The side that may be skewed.
        table: The lookup table. Materialize it if it is the result of a join, otherwise its size is unknown.
        on: The join key columns, which must have the same names on both sides.
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        skewed_like: A DataFrame that has the same hot keys as ``rows`` but is cheaper to scan.
        sized_like: A materialized superset of ``table`` to use instead for the broadcast size check.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(sized_like or table):
        return rows.join(broadcast(table), join_keys, how)
    n_salts = salts_per_key(
        skewed_like or rows, join_keys, shuffle_partitions(rows.sparkSession)
    )
    if n_salts is None:
        return rows.join(table, join_keys, how)
    # Salt by input partition rather than by row hash so that exact duplicates are also spread out.
    salted = rows.withColumn(SALT_COLUMN, spark_partition_id() % n_salts)
    return salted.join(
        replicate_for_salts(table, n_salts), [*join_keys, SALT_COLUMN], how
    ).drop(SALT_COLUMN)


def salts_per_key(
    rows: DataFrame, join_keys: Sequence[str], n_partitions: int
) -> Column | None:
    """Return an expression for the number of salts per key, so that no salted key exceeds half a partition.

    Hot keys are detected in one pass with a frequent-items sketch, without shuffling the rows.
    Returns None if there are no hot keys.
    """
    key_hash = f"xxhash64({', '.join(join_keys)})"
    hashes_by_salt_count = defaultdict(list)
    max_share = 1 / (2 * n_partitions)
    for hot_key in find_frequent_items(
        rows, key_hash, get_hot_key_threshold(estimate_bytes(rows), n_partitions)
    ).collect():
        hashes_by_salt_count[
            2 ** math.ceil(math.log2(2 * hot_key.share / max_share))
        ].append(f"{hot_key.item}L")
    if not hashes_by_salt_count:
        return None
    cases = (
        f"WHEN {key_hash} IN ({', '.join(hashes)}) THEN {n}"
        for n, hashes in hashes_by_salt_count.items()
    )
    return expr(f"CASE {' '.join(cases)} ELSE 1 END")


def get_hot_key_threshold(n_bytes: int, n_partitions: int) -> float:
    """Return the fraction of rows at which a key is salted, given the input size and partition count."""
    return max(
        1 / (2 * n_partitions),
        min(HOT_KEY_SHARE, HOT_BYTES / max(n_bytes, 1)),
        MIN_HOT_KEY_SHARE,
    )


def replicate_for_salts(table: DataFrame, n_salts: Column) -> DataFrame:
    """Replicate each row once for every salt value of its key."""
    return table.withColumn(SALT_COLUMN, explode(sequence(lit(0), n_salts - 1)))


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, min_partitions: int = 1
) -> DataFrame:
    """Inner join on a key that may be skewed on both sides.

    A hot key's rows are hashed into bands on each side, and each pair of bands (a tile) is joined separately.
    """
    tagged_keys = left.selectExpr(key, "true AS is_left").union(
        right.selectExpr(key, "false")
    )
    band_counts, n_hot_keys = materialize_with_metrics(
        tagged_keys.groupBy(key)
        .agg(
            expr(f"int(ceil(count_if(is_left) / {TILE_SIZE})) AS n_left"),
            expr(f"int(ceil(count_if(NOT is_left) / {TILE_SIZE})) AS n_right"),
        )
        .filter("greatest(n_left, n_right) > 1"),
        "count(*)",
    )
    # The join fans out, so its partitions must not be coalesced based on input size.
    n_partitions = max(shuffle_partitions(left.sparkSession), min_partitions)
    if not n_hot_keys:
        return left.repartition(n_partitions, key).join(
            right.repartition(n_partitions, key), key
        )
    tile_keys = [key, "left_band", "right_band"]

    def tile(rows: DataFrame, side: str, other_side: str) -> DataFrame:
        matched = lookup_join(rows, band_counts, key, "left").filter(
            f"NOT n_{other_side} <=> 0"
        )
        banded = matched.selectExpr(
            *rows.columns,
            f"pmod(hash({', '.join(rows.columns)}), coalesce(n_{side}, 1)) AS {side}_band",
            f"explode(sequence(0, coalesce(n_{other_side}, 1) - 1)) AS {other_side}_band",
        )
        return banded.repartition(n_partitions, *tile_keys)

    return (
        tile(left, "left", "right")
        .join(tile(right, "right", "left"), tile_keys)
        .drop("left_band", "right_band")
    )
