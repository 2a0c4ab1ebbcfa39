"""Split candidate groups of look-alike texts, such as templated ones, without losing any similar pair.

Within a group (``arena``), shingles that occur in the same sets, identified by the XOR of the set id hashes, form one
feature (``trait``). Each set orders its features rarest first, so template features come last. The similarity
threshold limits how many shingles a set can leave unmatched, so by the pigeonhole principle it shares one of its
first few features with every similar set (prefix filtering). The set is assigned to one bucket (``room``) per prefix
feature. Buckets that are still too large are split again on the next shared feature, using each set's remaining
mismatch budget. Each group is compared at its cheapest split depth, which may be zero.
"""

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, explode, expr, lit

from linkloom.llm.batches import to_list_array
from linkloom.llm.parity_sketch import SimilarityConfig
from linkloom.operators.joins import lookup_join
from linkloom.workspace import (
    AppendOnlyTable,
    materialize,
    materialize_with_metrics,
    drop_materialized,
)

MAX_SPLIT_DEPTH = 8

_SET_COLUMNS = ["arena", "set_id", "size", "label", "is_inside"]


def split_candidate_groups(
    members: DataFrame,
    shingles: DataFrame,
    similarity: SimilarityConfig,
    tile_shingles: int,
) -> DataFrame:
    """Split groups, keeping similar sets with different labels together unless both are ``is_inside``."""
    features = materialize(_get_shared_features(members, shingles))
    levels = AppendOnlyTable(members.sparkSession)
    buckets = members.join(features, ["arena", "set_id"]).selectExpr(
        *_SET_COLUMNS,
        "arena AS room",
        "0 AS next",
        "element_at(traits, -1).before AS most_shared",
    )
    for depth in count():
        levels.append(
            _with_comparison_cost(
                materialize(buckets), similarity, tile_shingles
            ).withColumn("depth", lit(depth))
        )
        costs = (
            levels.whole()
            .groupBy("arena", "depth")
            .agg(F.sum("cost").alias("cost"), F.count("*").alias("n_seats"))
        )
        # Each member costs at least one entry, so splitting again only helps while members are far fewer than entries.
        best_depths, n_splittable = materialize_with_metrics(
            costs.groupBy("arena").agg(
                expr("min_by(depth, struct(cost, depth)) AS depth"),
                expr(
                    f"2 * max(if(depth = {depth}, n_seats, NULL)) < min(cost) AS is_open"
                ),
            ),
            "count_if(is_open)",
        )
        if not n_splittable or depth == MAX_SPLIT_DEPTH:
            break
        splittable = lookup_join(
            levels.newest().filter("cost > 0"),
            best_depths.filter("is_open"),
            "arena",
            "left_semi",
        )
        oversized = splittable.filter("cost > 1").join(features, ["arena", "set_id"])
        buckets = _split(oversized, similarity).union(
            splittable.filter("cost = 1").select(buckets.columns)
        )
    drop_materialized(features)
    selected = lookup_join(
        levels.whole().filter("cost > 0"), best_depths, ["arena", "depth"], "left_semi"
    )
    return materialize(selected.selectExpr("room AS arena", *_SET_COLUMNS[1:]))


def _get_shared_features(members: DataFrame, shingles: DataFrame) -> DataFrame:
    """Return each set's shared features, the shingle count ``before`` each, and a sentinel for no further overlap."""

    @arrow_udf("array<bigint>")
    def unpack_shingles(packed_sets: pa.Array) -> pa.Array:
        return to_list_array(
            [np.frombuffer(packed, np.int64) for packed in packed_sets.to_pylist()],
            np.int64,
        )

    exploded = members.join(shingles, "set_id").select(
        "arena", "set_id", explode(unpack_shingles("shingles")).alias("shingle")
    )
    exploded = materialize(exploded)
    feature_aggs = expr("count(*) AS n_holders"), expr(
        "bit_xor(xxhash64(set_id)) AS trait"
    )
    shared = materialize(
        exploded.groupBy("arena", "shingle").agg(*feature_aggs).filter("n_holders > 1")
    )
    return (
        lookup_join(exploded, shared, ["arena", "shingle"])
        .groupBy("arena", "set_id", "n_holders", "trait")
        .count()
        .withColumn(
            "before",
            expr(
                "sum(count) OVER (PARTITION BY arena, set_id ORDER BY n_holders, trait) - count"
            ),
        )
        .groupBy("arena", "set_id")
        .agg(
            expr("sort_array(collect_list(struct(before, trait))) AS traits"),
            expr("sum(count) AS before"),
        )
        .selectExpr(
            "arena",
            "set_id",
            "array_append(traits, struct(before, 0L AS trait)) AS traits",
        )
    )


def _with_comparison_cost(
    buckets: DataFrame, similarity: SimilarityConfig, tile_shingles: int
) -> DataFrame:
    """Add ``cost``: the number of tiles a member is compared against, or 0 if nothing in its bucket can match.

    The smaller set of a similar pair could also reach the threshold against a set of its own size. ``smallest`` is
    the minimum size of such sets in the bucket. A set that can't reach the threshold against it has no match there.
    """
    weight = f"least(size, {tile_shingles // 4}) / {tile_shingles}"
    bucket_stats = buckets.groupBy("room").agg(
        expr(
            f"min(size) FILTER (WHERE {similarity.is_reached_by('most_shared', '2 * size')}) AS smallest"
        ),
        expr("min(label) < max(label) AS is_mixed"),
        expr(f"ceil(sum({weight})) AS n_tiles"),
        expr(f"ceil(sum(if(is_inside, 0, {weight}))) AS n_outside"),
    )
    needs_comparison = (
        f"is_mixed AND {similarity.is_reached_by('most_shared', 'size + smallest')}"
    )
    return lookup_join(buckets, materialize(bucket_stats), "room").selectExpr(
        *buckets.columns,
        "smallest",
        f"if({needs_comparison}, if(is_inside, n_outside, n_tiles), 0) AS cost",
    )


def _split(oversized: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Assign each set to a bucket per possible next shared feature, counting skipped features as unmatched."""
    return (
        oversized.selectExpr("*", "explode(sequence(next, size(traits) - 1)) AS place")
        .withColumn(
            "most_shared",
            expr("most_shared - traits[place].before + traits[next].before"),
        )
        .filter(similarity.is_reached_by("most_shared", "size + smallest"))
        .selectExpr(
            *_SET_COLUMNS,
            "xxhash64(room, traits[place].trait) AS room",
            "least(place + 1, size(traits) - 1) AS next",
            "most_shared",
        )
    )
