"""Connected components of a document graph given as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by, xxhash64

from linkloom.operators.joins import lookup_join
from linkloom.workspace import materialize, materialize_with_metrics


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each node in a two-column edge list. A component's id is its smallest node."""
    labels = _contract_graph(edges.toDF("node", "other"), 0)
    component_ids = materialize(
        labels.groupBy("label").agg(F.min("node").alias("component"))
    )
    return lookup_join(labels, component_ids, "label").select("node", "component")


def _contract_graph(edges: DataFrame, level: int) -> DataFrame:
    """Return ``(node, label)`` by merging each node into the minimum of its neighbourhood until no edges remain.

    Levels alternate between ordering by id and by hash. Ordering by id contracts a star centred on its smallest node
    in one level. Ordering by hash eliminates a constant fraction of the nodes of any graph, so even a long chain
    takes a logarithmic number of levels.
    """
    sort_key = xxhash64(lit(level), "other") if level % 2 else col("other")
    neighbours = edges.selectExpr(
        "stack(4, node, other, other, node, node, node, other, other) AS (node, other)"
    )
    labels = materialize(
        neighbours.groupBy("node").agg(min_by("other", sort_key).alias("label"))
    )
    src_relabelled = lookup_join(edges, labels, "node").selectExpr(
        "other AS node", "label AS other"
    )
    relabelled = lookup_join(
        src_relabelled, labels, "node", skewed_like=edges.selectExpr("other AS node")
    )
    contracted_edges = relabelled.filter("label != other").selectExpr(
        "least(label, other) AS node", "greatest(label, other) AS other"
    )
    remaining_edges, n_remaining = materialize_with_metrics(
        contracted_edges.distinct(), "count(*)"
    )
    if not n_remaining:
        return labels
    merged = lookup_join(
        labels,
        _contract_graph(remaining_edges, level + 1).toDF("label", "merged"),
        "label",
        "left",
    )
    return materialize(merged.selectExpr("node", "coalesce(merged, label) AS label"))
