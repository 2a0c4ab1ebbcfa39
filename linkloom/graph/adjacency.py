"""Pre-partitioned edges for iterative graph algorithms."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod

from linkloom.operators.joins import SALT_COLUMN, replicate_for_salts, salts_per_key
from linkloom.operators.sizing import shuffle_partitions

STEPS_PER_SMALL_TASK = 125_000


class Adjacency:
    """Edges from an ``origin`` column to ``next_id``, partitioned and sorted once and then cached.

    Each iteration then shuffles only its own rows, not the edges. Edges of high-degree nodes are salted across
    several partitions. If the edges have a ``forward`` column, it becomes part of the join key, so searches in
    both directions can share one loop. Use as a context manager to unpersist the edges on exit.
    """

    def __init__(self, edges: DataFrame, n_steps: int, origin: str = "page_id"):
        self.keys = [name for name in ("forward", origin) if name in edges.columns]
        n_tasks = math.ceil(n_steps / STEPS_PER_SMALL_TASK)
        self._n_partitions = max(
            2, min(n_tasks, shuffle_partitions(edges.sparkSession))
        )
        self._n_salts = (
            salts_per_key(edges, self.keys, self._n_partitions) if n_tasks > 2 else None
        )
        self._join_keys = self.keys
        if self._n_salts is not None:
            edges = edges.withColumn(
                SALT_COLUMN, pmod(F.hash("next_id"), self._n_salts)
            )
            self._join_keys = [*self.keys, SALT_COLUMN]
        partitioned_edges = edges.repartition(
            self._n_partitions, *self._join_keys
        ).sortWithinPartitions(self._join_keys)
        self.steps = partitioned_edges.persist()
        self._merging_steps = self.steps.hint("merge")

    def __enter__(self) -> "Adjacency":
        return self

    def __exit__(self, *_exc_info) -> None:
        self.steps.unpersist()

    def follow(self, df: DataFrame) -> DataFrame:
        """Join each row to its page's outgoing edges, returning one row per match with the edge's columns."""
        if self._n_salts is not None:
            df = replicate_for_salts(df, self._n_salts)
        return self._merging_steps.join(
            df.repartition(self._n_partitions, *self._join_keys), self._join_keys
        )
