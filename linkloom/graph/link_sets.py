"""Jaccard similarity self-join on the pages' outgoing link sets."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from linkloom.graph.model import ArticleGraph
from linkloom.operators.joins import lookup_join, tiled_join
from linkloom.operators.ordering import SlicedWindow
from linkloom.workspace import materialize

# Filter tolerance, so that floating-point error does not drop pairs exactly at the threshold.
_EPSILON = 1e-9


def similar_link_sets(
    graph: ArticleGraph, min_links: int, min_jaccard: float
) -> DataFrame:
    """Find page pairs with at least ``min_links`` targets each and Jaccard similarity of at least ``min_jaccard``.

    Pages with identical link sets are grouped, and only the lowest-id page of each group is compared.
    Groups are expanded back to individual pages only in the final result.
    """
    groups = materialize(_group_identical_link_sets(graph, min_links))
    representatives = groups.filter("page_id = family_id").selectExpr(
        "page_id AS source_id", "n_pages"
    )
    arcs = lookup_join(graph.arcs, representatives, "source_id", "left_semi")
    inter_group = _with_jaccard(
        graph, _find_candidate_pairs(graph, arcs, min_jaccard)
    ).filter(f"jaccard >= {min_jaccard}D")
    intra_group = representatives.filter("n_pages > 1").selectExpr(
        "source_id", "source_id", "1D"
    )

    pairs = materialize(inter_group.union(intra_group))
    for join_key, page_col in [("source_id", "one"), ("other_id", "other")]:
        pairs = tiled_join(
            pairs,
            groups.selectExpr(f"family_id AS {join_key}", f"page_id AS {page_col}"),
            join_key,
        )
    return pairs.filter("source_id != other_id OR one < other").selectExpr(
        "least(one, other) AS page_a", "greatest(one, other) AS page_b", "jaccard"
    )


def _group_identical_link_sets(graph: ArticleGraph, min_links: int) -> DataFrame:
    """Group pages by a 128-bit fingerprint of their link set, returning ``(page_id, family_id, n_pages)``."""
    fingerprint_cols = ["size", "hash_1", "hash_2"]
    fingerprints = materialize(
        graph.forward()
        .groupBy("page_id")
        .agg(
            expr("count(*) AS size"),
            *(expr(f"bit_xor(xxhash64({n}, next_id)) AS hash_{n}") for n in (1, 2)),
        )
        .filter(f"size >= {min_links:d}")
    )
    groups = fingerprints.groupBy(fingerprint_cols).agg(
        expr("min(page_id) AS family_id"), expr("count(*) AS n_pages")
    )
    return lookup_join(fingerprints, groups, fingerprint_cols).drop(*fingerprint_cols)


def _find_candidate_pairs(
    graph: ArticleGraph, arcs: DataFrame, min_jaccard: float
) -> DataFrame:
    """Generate candidate source pairs and their link set sizes, with no false negatives.

    Uses prefix filtering: with targets sorted by ascending in-degree, two similar pages must share a target
    in their prefixes. Only the prefixes are joined, which avoids the cost of joining on popular targets.
    """
    in_degrees = graph.degrees.selectExpr("page_id AS target_id", "in_degree")
    arcs_with_degree = lookup_join(
        arcs, in_degrees, "target_id", skewed_like=graph.arcs
    )
    ranked = SlicedWindow(["source_id"], ["in_degree", "target_id"]).number(
        arcs_with_degree, "place", "size"
    )

    # The overlap is a larger fraction of the smaller set, so that set can use a shorter prefix.
    larger_ratio = min_jaccard - _EPSILON
    smaller_ratio = 2 * min_jaccard / (1 + min_jaccard) - _EPSILON
    prefixes = materialize(ranked.filter(f"size - place >= {larger_ratio}D * size"))
    smaller = prefixes.filter(f"size - place >= {smaller_ratio}D * size").select(
        "target_id", "source_id", "size"
    )
    larger = prefixes.selectExpr(
        "target_id", "source_id AS other_id", "size AS other_size"
    )
    return materialize(
        tiled_join(smaller, larger, "target_id")
        .filter("size < other_size OR size = other_size AND source_id < other_id")
        .filter(f"size >= {larger_ratio}D * other_size")
        .drop("target_id")
        .distinct()
    )


def _with_jaccard(graph: ArticleGraph, candidates: DataFrame) -> DataFrame:
    """Return ``(source_id, other_id, jaccard)``, counting overlaps by join so no link set has to fit in an array."""
    candidate_ids = candidates.selectExpr(
        "explode(array(source_id, other_id)) AS source_id"
    ).distinct()
    arcs = materialize(lookup_join(graph.arcs, candidate_ids, "source_id", "left_semi"))
    probes = tiled_join(candidates, arcs, "source_id")
    shared_targets = lookup_join(
        probes,
        arcs.toDF("other_id", "target_id"),
        ["other_id", "target_id"],
        "left_semi",
    )
    overlaps = shared_targets.groupBy(candidates.columns).count()
    return overlaps.selectExpr(
        "source_id", "other_id", "count / (size + other_size - count) AS jaccard"
    )
