"""Related pages by co-citation, the number of source pages that link to both."""

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, expr

from linkloom.graph.model import ARC_COLUMNS, ArticleGraph, join_endpoint_attributes
from linkloom.graph.signatures import Scoring, best_of_long, with_subsets
from linkloom.operators.joins import lookup_join, tiled_join
from linkloom.operators.ordering import top_per_group
from linkloom.operators.sizing import (
    choose_partition_count,
    repartition_for_parallelism,
)
from linkloom.workspace import materialize

N_LARGEST_SOURCES = 32

# A page's own source count is an upper bound on the number of sources it can share.
_COUNT_SCORING = Scoring(
    lambda sources: np.ones((1, len(sources))),
    lambda sums, n_sources: np.minimum(sums[0], n_sources),
)


def related_pages(graph: ArticleGraph, k: int, min_shared: int) -> DataFrame:
    """Return each page's exact top ``k`` pages by shared source count, requiring at least ``min_shared``.

    A self-join on the targets of an index page would be quadratic in the size of the wiki, so only small
    sources generate candidate pairs. The large sources that link to a page form its signature, and the size of
    the signature intersection is added to a pair's count. Pairs that share only large sources are found by
    comparing signatures rather than pages.

    Each pair carries its page attributes from the start and is aggregated in a partition of bounded size.
    Pairs below ``min_shared`` are filtered out before ranking.
    """
    is_large = _is_large_source(graph)
    large_sources = graph.degrees.filter(is_large).selectExpr("page_id AS source_id")
    eligible = graph.degrees.filter(f"in_degree >= {min_shared:d}")
    signatures = (
        lookup_join(graph.arcs, large_sources, "source_id", "left_semi")
        .groupBy(col("target_id").alias("page_id"))
        .agg(expr("sort_array(collect_list(source_id)) AS signature"))
    )
    pages = materialize(
        eligible.join(signatures, "page_id", "left").selectExpr(
            "page_id", "in_degree", "coalesce(signature, array()) AS signature"
        )
    )

    small_source_arcs = lookup_join(
        graph.arcs, large_sources, "source_id", "left_anti"
    ).selectExpr("source_id", "target_id AS page_id")
    small_source_arcs = materialize(
        lookup_join(small_source_arcs, pages, "page_id").withColumnRenamed(
            "source_id", "citing_id"
        )
    )
    join_sides = (
        small_source_arcs.select("citing_id", "page_id", "in_degree", "signature").toDF(
            "citing_id", f"{side}_id", f"{side}_in_degree", f"{side}_signature"
        )
        for side in ("source", "target")
    )
    n_candidates_expr = (
        f"zeroifnull(sum(out_degree * (out_degree - 1) DIV 2 + {k + 1}))"
    )
    n_partitions = choose_partition_count(
        graph.spark,
        graph.degrees.filter(~is_large).selectExpr(n_candidates_expr).first()[0],
    )
    signature_pairs = _find_related_by_signature(pages, k, min_shared).selectExpr(
        "least(page_id, related_id) AS source_id",
        "greatest(page_id, related_id) AS target_id",
    )
    pair_columns = [
        *ARC_COLUMNS,
        """if(size(source_signature) = 0 OR size(target_signature) = 0, 0,
            size(array_intersect(source_signature, target_signature))) AS n_large""",
        "source_in_degree + target_in_degree AS n_arcs",
    ]
    pair_counts = (
        tiled_join(*join_sides, "citing_id", n_partitions)
        .selectExpr(*pair_columns, "1 AS n_small")
        .union(
            join_endpoint_attributes(materialize(signature_pairs), pages).selectExpr(
                *pair_columns, "0"
            )
        )
        .filter("source_id < target_id")
        .repartition(n_partitions, *ARC_COLUMNS)
        .groupBy(*ARC_COLUMNS, "n_large", "n_arcs")
        .agg(F.sum("n_small").alias("n_small"))
        .selectExpr(
            *ARC_COLUMNS,
            "n_small + n_large AS n_shared",
            "n_shared / (n_arcs - n_shared) AS jaccard",
        )
    )
    symmetric_pairs = pair_counts.filter(f"n_shared >= {min_shared:d}").selectExpr(
        "stack(2, source_id, target_id, target_id, source_id) AS (page_id, related_id)",
        "n_shared",
        "jaccard",
    )
    top_related = top_per_group(
        symmetric_pairs, ["page_id"], "n_shared DESC, related_id", k
    )
    return top_related.select("page_id", "rank", "related_id", "n_shared", "jaccard")


def _is_large_source(graph: ArticleGraph) -> Column:
    """Return a predicate matching the few largest sources and any with an out-degree above sqrt(arcs).

    Fewer than sqrt(arcs) sources can exceed that out-degree.
    """
    top_sources = graph.degrees.orderBy(desc("out_degree")).take(N_LARGEST_SOURCES + 1)
    threshold = min(
        [math.isqrt(graph.n_arcs), *(source.out_degree for source in top_sources)]
    )
    return col("out_degree") > threshold


def _find_related_by_signature(pages: DataFrame, k: int, min_shared: int) -> DataFrame:
    """Return each page's top ``k`` related pages, and possibly the page itself, counting only large sources.

    Pages with the same signature score equally and ties go to the smaller id, so the ``k + 1`` smallest ids
    of a signature represent all its pages. Small sources can only increase a count, so any other page in
    a top ``k`` is already generated as a candidate by a small source.
    """
    eligible = pages.filter(f"size(signature) >= {min_shared:d}")
    signature_groups = materialize(_collect_smallest_ids(eligible, "signature", k + 1))
    queries = signature_groups.selectExpr(
        "array_min(first_ids) AS asker", "signature", f"{k + 1} AS n_wanted"
    )
    targets = signature_groups.selectExpr(
        "explode(first_ids) AS target_id", "signature", "size(signature) AS merit"
    )
    long_matches = (
        best_of_long(queries, targets, _COUNT_SCORING)
        .filter(col("score") >= min_shared)
        .join(queries, "asker")
    )
    candidates = _find_subset_candidates(signature_groups, k + 1, min_shared).union(
        long_matches.select("signature", "target_id", "score")
    )
    # Use dense_rank because candidates may be duplicated. Spark also applies the rank limit before the shuffle.
    rank = expr(
        "dense_rank() OVER (PARTITION BY signature ORDER BY n_shared DESC, related_id)"
    )
    top_related = (
        candidates.withColumn("rank", rank)
        .filter(f"rank <= {k + 1}")
        .select("signature", "related_id")
        .distinct()
    )
    return lookup_join(eligible, materialize(top_related), "signature")


def _collect_smallest_ids(pages: DataFrame, key: str, n_ids: int) -> DataFrame:
    return (
        top_per_group(pages, [key], "page_id", n_ids)
        .groupBy(key)
        .agg(collect_list("page_id").alias("first_ids"))
    )


def _find_subset_candidates(
    signature_groups: DataFrame, n_ids: int, min_shared: int
) -> DataFrame:
    """Return ``(signature, related_id, n_shared)`` candidates for short signatures by joining on their subsets.

    Each subset contributes its ``n_ids`` smallest page ids. All pages containing a subset share at least those
    sources, so a top match is among the smallest ids of the exact subset it shares. Subsets smaller than a
    signature's largest subset with ``n_ids`` pages cannot yield a better match and are pruned.
    """
    subsets = materialize(
        with_subsets(repartition_for_parallelism(signature_groups), min_shared)
    )
    smallest_ids = _collect_smallest_ids(
        subsets.selectExpr("subset", "explode(first_ids) AS page_id"), "subset", n_ids
    )
    max_full_subset_size = expr(
        f"max(if(size(first_ids) = {n_ids}, size(subset), 0)) OVER (PARTITION BY signature)"
    )
    return (
        lookup_join(subsets.drop("first_ids"), materialize(smallest_ids), "subset")
        .withColumn("fullest", max_full_subset_size)
        .filter("size(subset) >= fullest")
        .selectExpr(
            "signature", "size(subset) AS n_shared", "explode(first_ids) AS related_id"
        )
        .groupBy("signature", "related_id")
        .agg(F.max("n_shared").alias("n_shared"))
    )
