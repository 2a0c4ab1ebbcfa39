"""Approximate aggregations using sketches, merged in two stages.

A sketch is small, but a very large scan produces one in each of a million tasks. Merging them per
bucket first avoids sending them all to a single task.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    xxhash64,
)

N_SKETCH_BUCKETS = 256


def find_frequent_items(df: DataFrame, item_expr: str, min_share: float) -> DataFrame:
    """Return ``(item, count, share)`` for every value that occurs in at least ``min_share`` of the rows.

    ``item_expr`` is a SQL expression that must never be null. This takes one pass and shuffles no input rows.
    A sketch's error is at most 3.5 / sketch_size of its row count, and it is sized to keep that under a quarter
    of ``min_share``. No value with less than half of ``min_share`` is reported.
    """
    sketch_size = math.ceil(16 / min_share)
    bucket_sketches = (
        _with_sketch_bucket(df)
        .groupBy("_lane")
        .agg(
            expr("count(*) AS n_rows"),
            expr(
                f"approx_top_k({item_expr}, {sketch_size}, {sketch_size}) AS frequent"
            ),
        )
    )
    # Store the total row count under a null sentinel item, so it is always the maximum count.
    counts = (
        bucket_sketches.withColumn(
            "frequent",
            expr(
                f"filter(frequent, entry -> entry.count >= {min_share / 8:e}D * n_rows)"
            ),
        )
        .selectExpr(
            "inline(concat(frequent, array(named_struct('item', NULL, 'count', n_rows))))"
        )
        .groupBy("item")
        .agg(expr("sum(count) AS count"))
    )
    shares = counts.withColumn("share", expr("count / max(count) OVER ()"))
    return shares.filter(f"item IS NOT NULL AND share >= {0.75 * min_share:e}D")


def estimate_distinct_counts(
    df: DataFrame,
    keys: Sequence[str],
    input_col: str,
    output_col: str,
    precision: int = 14,
) -> DataFrame:
    """Estimate distinct values per key with HyperLogLog. The relative error is about ``1.04 / sqrt(2**precision)``."""
    # Hash the values first because the sketch ignores empty strings.
    bucket_sketches = (
        _with_sketch_bucket(df)
        .groupBy(*keys, "_lane")
        .agg(hll_sketch_agg(xxhash64(input_col), precision).alias("sketch"))
    )
    return bucket_sketches.groupBy(*keys).agg(
        hll_sketch_estimate(hll_union_agg("sketch")).alias(output_col)
    )


def _with_sketch_bucket(df: DataFrame) -> DataFrame:
    return df.withColumn("_lane", expr(f"spark_partition_id() % {N_SKETCH_BUCKETS}"))
