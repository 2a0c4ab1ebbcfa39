"""Random walks over the link graph."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from linkloom.graph.adjacency import Adjacency
from linkloom.graph.model import ARC_COLUMNS, ArticleGraph
from linkloom.operators.joins import lookup_join
from linkloom.operators.ordering import number_rows
from linkloom.operators.sizing import fits_broadcast
from linkloom.workspace import materialize


def random_walks(graph: ArticleGraph, n_steps: int, seed: int) -> DataFrame:
    """Generate one walk of ``n_steps`` arcs from every node, stopping early only at a node with no outgoing arcs.

    Arcs are numbered in source order, so a walk samples a ``position`` in its page's range and joins to that
    single arc, avoiding fan-out at hubs. Sampling hashes the seed, the walk and the step, so it is deterministic
    regardless of partitioning or retries.
    """
    numbered_arcs = materialize(number_rows(graph.arcs.orderBy(ARC_COLUMNS)))
    arc_ranges = materialize(
        numbered_arcs.groupBy(col("source_id").alias("next_id")).agg(
            expr("min(position) AS first_arc"), expr("count(*) AS n_arcs")
        )
    )
    targets = numbered_arcs.selectExpr("position", "target_id AS next_id")
    transitions = materialize(lookup_join(targets, arc_ranges, "next_id", "left"))
    starts = graph.nodes.selectExpr(
        "page_id AS start_id", "array(page_id) AS page_ids", "page_id AS next_id"
    )
    walks = starts.join(arc_ranges, "next_id", "left")

    extended_path = expr(
        "if(next_id IS NULL, page_ids, array_append(page_ids, next_id))"
    )
    with Adjacency(transitions, graph.n_arcs, origin="position") as by_position:
        for step in range(n_steps):
            position_expr = f"first_arc + pmod(xxhash64({seed:d}L, start_id, {step}), n_arcs) AS position"
            sampled, arc_lookup = (
                walks.selectExpr("start_id", "page_ids", position_expr),
                transitions,
            )
            if not fits_broadcast(transitions):
                # Fetch only the sampled arcs before the join to avoid shuffling the full arc table.
                sampled = materialize(sampled)
                arc_lookup = materialize(
                    by_position.follow(sampled.select("position").distinct()).select(
                        transitions.columns
                    )
                )
            walks = lookup_join(sampled, arc_lookup, "position", "left").withColumn(
                "page_ids", extended_path
            )
    return walks.select("start_id", "page_ids")
