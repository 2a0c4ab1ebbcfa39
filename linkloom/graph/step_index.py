"""A partitioned arc index that keeps the cost of a search hop roughly proportional to the frontier size."""

import math
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from functools import cache, cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from linkloom.graph.adjacency import Adjacency
from linkloom.operators.joins import lookup_join
from linkloom.operators.sizing import estimate_bytes
from linkloom.sources.stages import Stage

BUCKET_BYTES = 16 * 2**20
MAX_BUCKETS = 8192

ExpandFn = Callable[[DataFrame, bool], DataFrame]


class StepIndex:
    """Forward and backward arcs (``steps``) and page degrees, partitioned on disk by the ``shelf`` column.

    Each partition holds one hash bucket of pages and, for steps, one direction. Small lookups broadcast their rows
    with the partition key so that Spark can apply dynamic partition pruning. A hub's steps are split across
    several files in its partition. Missing tables are written on first use. Arcs that fit in one bucket gain
    nothing from pruning and are read directly from the source.
    """

    def __init__(
        self,
        folder: str,
        arcs: DataFrame,
        steps: DataFrame,
        count_degrees: Callable[[], DataFrame],
    ):
        self._folder = folder
        self._count_degrees = count_degrees
        self.n_buckets = min(
            MAX_BUCKETS, max(1, math.ceil(estimate_bytes(arcs) / BUCKET_BYTES))
        )
        keyed_steps = self._shelve_steps(steps)
        self.steps = (
            self._stored("steps", keyed_steps) if self.n_buckets > 1 else keyed_steps
        )

    @cached_property
    def degrees(self) -> DataFrame:
        """``(page_id, in_degree, out_degree, shelf)`` of every page."""
        return self._stored("degrees", self._shelve_pages(self._count_degrees()))

    @cached_property
    def n_steps(self) -> int:
        """The total number of steps across both directions."""
        return self.steps.count()

    def with_degrees(self, df: DataFrame, can_broadcast: bool) -> DataFrame:
        """Add each page's ``in_degree`` and ``out_degree``. Set ``can_broadcast`` if ``df`` fits in a broadcast."""
        if can_broadcast:
            return self._look_up(self.degrees, self._shelve_pages(df), "page_id")
        return lookup_join(df, self.degrees.drop("shelf"), "page_id")

    @contextmanager
    def following(self) -> Iterator[ExpandFn]:
        """Yield ``expand(df, can_broadcast)``, which joins each row to every step from its ``(forward, page_id)``.

        The first non-broadcast call caches the steps in memory as an ``Adjacency``, so later calls don't shuffle them.
        """
        with ExitStack() as stack:

            @cache
            def get_adjacency() -> Adjacency:
                return stack.enter_context(
                    Adjacency(self.steps.drop("shelf"), self.n_steps)
                )

            def expand(df: DataFrame, can_broadcast: bool) -> DataFrame:
                if can_broadcast:
                    return self._look_up(
                        self.steps, self._shelve_steps(df), "forward", "page_id"
                    )
                return get_adjacency().follow(df)

            yield expand

    def _stored(self, name: str, keyed_df: DataFrame) -> DataFrame:
        stage = Stage(
            keyed_df.sparkSession,
            f"{self._folder}/{name}_in_{self.n_buckets}",
            keyed_df.schema,
        )
        if stage.is_finished():
            return stage.read()
        return stage.write(
            keyed_df.hint("rebalance", "shelf"), overwrite=True, partition_by=["shelf"]
        )

    def _shelve_pages(self, df: DataFrame) -> DataFrame:
        return df.selectExpr("*", f"pmod(hash(page_id), {self.n_buckets}) AS shelf")

    def _shelve_steps(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            "*", f"2 * pmod(hash(page_id), {self.n_buckets}) + int(forward) AS shelf"
        )

    @staticmethod
    def _look_up(table: DataFrame, keyed_df: DataFrame, *join_keys: str) -> DataFrame:
        # Dynamic partition pruning requires a filter on the broadcast side, hence the always-true predicate.
        return table.join(
            broadcast(keyed_df.filter("shelf >= 0")), ["shelf", *join_keys]
        ).drop("shelf")
