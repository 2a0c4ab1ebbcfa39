"""Sharding by consistent hashing with bounded loads.

Each shard owns many virtual nodes on a hash ring, and a row maps to the first node clockwise from its key's hash. A
shard accepts rows in a deterministic pseudo-random order until it is full. Overflow rows move clockwise to the next
shard with spare capacity, over as many rounds as needed, which guarantees balance. When shards or rows are added,
only the rows that map to a new shard and the few that overflow are reassigned.

Groups of rows that share a key are assigned first, by descending load, and move clockwise as a unit if they don't
fit. Individual rows then fill the remaining capacity.

The rounds operate on hashes only. They produce one cutoff per full shard, so a row's shard can be computed without
a join. Only the few groups assigned elsewhere need a lookup, so the texts are usually shuffled only once.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    pmod,
    when,
    xxhash64,
)

from linkloom.llm.rows import ROW_COLUMN, as_column, pack, unpack
from linkloom.operators.joins import lookup_join
from linkloom.operators.ordering import SlicedWindow
from linkloom.operators.sizing import shuffle_partitions
from linkloom.shipping import ship_library
from linkloom.sources.stages import publish
from linkloom.workspace import (
    AppendOnlyTable,
    create_small_df,
    materialize,
    materialize_with_metrics,
)

VIRTUAL_NODES = 1024
CHUNKS_PER_PARTITION = 2


@dataclass(frozen=True)
class HashRing:
    """A hash ring that records, per round, the last ``(priority, tie)`` accepted by each shard that filled up."""

    n_shards: int
    virtual_nodes: int = VIRTUAL_NODES
    cut_offs: Sequence[dict[int, tuple[int, int] | None]] = ()

    def successors(
        self, points: np.ndarray, excluded_shards: Sequence[int] = ()
    ) -> np.ndarray:
        """Return the first shard clockwise from each point, skipping ``excluded_shards``."""
        node_points, node_shards = _build_virtual_nodes(
            self.n_shards, self.virtual_nodes
        )
        is_available = ~np.isin(node_shards, excluded_shards)
        return node_shards[is_available].take(
            node_points[is_available].searchsorted(points), mode="wrap"
        )

    def first_with_room(self, capacities: Sequence[int]) -> Column:
        """Return the first shard clockwise from the ``point`` column with capacity for the whole ``load``, or -1."""
        capacities = np.array(capacities)

        @arrow_udf("int")
        def find_available_shards(points: pa.Array, loads: pa.Array) -> pa.Array:
            unique_capacities = np.unique(capacities)
            shards = np.full(len(points), -1, np.int32)
            capacity_buckets = unique_capacities.searchsorted(loads.to_numpy())
            for bucket in np.unique(
                capacity_buckets[capacity_buckets < len(unique_capacities)]
            ):
                in_bucket = capacity_buckets == bucket
                shards[in_bucket] = self.successors(
                    points.to_numpy()[in_bucket],
                    np.flatnonzero(capacities < unique_capacities[bucket]),
                )
            return pa.array(shards)

        return find_available_shards.asNondeterministic()("point", "load")

    def place(
        self, points: np.ndarray, priorities: np.ndarray, tiebreakers: np.ndarray
    ) -> np.ndarray:
        """Return each row's shard after the rounds recorded so far. A cutoff of None means no rows were accepted."""
        shards = self.successors(points)
        pending, full_shards = np.arange(len(points)), []
        for round_cutoffs in self.cut_offs:
            full_shards += round_cutoffs
            limits = np.full((self.n_shards, 2), np.iinfo(np.int64).max)
            for shard, cutoff in round_cutoffs.items():
                limits[shard] = cutoff or np.iinfo(np.int64).min
            max_priority, max_tiebreaker = limits[shards[pending]].T
            pending = pending[
                (priorities[pending] > max_priority)
                | (priorities[pending] == max_priority)
                & (tiebreakers[pending] > max_tiebreaker)
            ]
            shards[pending] = self.successors(points[pending], full_shards)
        return shards

    def shard_column(self) -> Column:
        """Apply ``place`` to the ``point``, ``priority`` and ``tie`` columns."""

        @arrow_udf("int")
        def compute_shards(
            points: pa.Array, priorities: pa.Array, tiebreakers: pa.Array
        ) -> pa.Array:
            return pa.array(
                self.place(
                    points.to_numpy(), priorities.to_numpy(), tiebreakers.to_numpy()
                )
            )

        return compute_shards.asNondeterministic()("point", "priority", "tie")


@lru_cache(maxsize=2)
def _build_virtual_nodes(
    n_shards: int, virtual_nodes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted ring points and their shards. A shard's points don't depend on the number of shards."""
    node_names = (
        f"{shard}/{node}".encode()
        for shard in range(n_shards)
        for node in range(virtual_nodes)
    )
    points = np.fromiter(map(xxhash.xxh3_64_intdigest, node_names), np.uint64).view(
        np.int64
    )
    order = np.argsort(points)
    return points[order], (order // virtual_nodes).astype(np.int32)


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    id_col: str = "doc_id",
    key: Column | str | None = None,
    weight: Column | str | None = None,
    slack: float = 0.0,
    virtual_nodes: int = VIRTUAL_NODES,
) -> DataFrame:
    """Add or replace each row's ``shard`` and ``slot``. Slots are contiguous per shard, in pseudo-random order.

    Args:
        docs: A materialized table, since it is read twice. Every row is assigned; empty input gives empty output.
        n_shards: Number of shards. Shard ids start at 0.
        id_col: Row identifier. Null is treated as an ordinary value, both here and in the key. Rows with the same id
            and key get separate slots but can't be split, so they overfill a shard if none has capacity for them.
        key: Shard key, of any length; defaults to the id. Rows with equal keys are co-located, but balance takes
            priority: a group is split if no shard has capacity left for it, and salted by id if it exceeds a shard.
        weight: Integer load of a row, such as its size in bytes. Defaults to 1; nulls and values below 1 count as 1.
        slack: Shard capacity is ``1 + slack`` times the mean load, and is exceeded by less than one row. With the
            defaults, row counts differ by at most one. More slack means fewer rows move when resharding.
        virtual_nodes: Number of ring points per shard. Higher values reduce overflow.
    """
    if n_shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "There must be a shard and a virtual node, and the slack can't be negative"
        )
    ship_library(docs.sparkSession)
    load = lit(1) if weight is None else greatest(as_column(weight), lit(1))
    point = xxhash64(id_col if key is None else key)
    hashed = pack(docs, point=point, tie=xxhash64(id_col), load=load.cast("long"))
    keys, total_load = materialize_with_metrics(
        hashed.drop(ROW_COLUMN), "coalesce(sum(load), 0)"
    )
    base_capacity, remainder = divmod(
        total_load + math.ceil(total_load * slack), n_shards
    )
    capacities = [base_capacity + (shard < remainder) for shard in range(n_shards)]
    # Safe to collect: fewer than n_shards groups can exceed a shard's capacity.
    groups, n_groups, oversized_points = materialize_with_metrics(
        keys.groupBy("point")
        .agg(F.sum("load").alias("load"), count("*").alias("n_rows"))
        .filter("n_rows > 1"),
        "count(*)",
        f"collect_list(if(load > {capacities[0]}, point, NULL))",
    )
    ring, keys, hashed = (
        HashRing(n_shards, virtual_nodes),
        _with_ring_position(keys, oversized_points),
        _with_ring_position(hashed, oversized_points),
    )
    if n_groups == len(oversized_points):
        shard = _fill_shards(ring, keys, capacities).shard_column()
        return unpack(_with_slots(hashed, keys, shard, n_shards), "shard", "slot")
    group_shards, remaining_capacities = _assign_groups(ring, groups, capacities)
    shard = _fill_shards(
        ring,
        lookup_join(keys, group_shards, "point", "left_anti"),
        remaining_capacities,
    ).shard_column()
    with_default_shard = _with_ring_position(
        group_shards.withColumn("tie", lit(0)), []
    ).withColumn("shard", shard)
    overrides = materialize(
        with_default_shard.filter("home != shard")
        .select("point", "home")
        .hint("rebalance")
    )
    joined_dfs = (
        lookup_join(df, overrides, "point", "left", skewed_like=keys)
        for df in (hashed, keys)
    )
    return unpack(
        _with_slots(*joined_dfs, coalesce("home", shard), n_shards), "shard", "slot"
    )


def write_shards(sharded: DataFrame, output_dir: str) -> DataFrame:
    """Publish the output of ``assign_shards``, partitioned by shard and sorted by slot, and read it back."""
    return publish(
        sharded.sortWithinPartitions("shard", "slot"),
        output_dir,
        partition_by=["shard"],
    )


def _with_ring_position(df: DataFrame, oversized_points: Sequence[int]) -> DataFrame:
    salted_point = when(
        col("point").isin(oversized_points), xxhash64("point", "tie")
    ).otherwise(col("point"))
    return df.withColumn("point", salted_point).withColumn(
        "priority", xxhash64("point")
    )


def _assign_groups(
    ring: HashRing, groups: DataFrame, capacities: Sequence[int]
) -> tuple[DataFrame, list[int]]:
    """Return the ``(point, home)`` assignment of each group that fits a shard, and each shard's remaining capacity."""
    window = SlicedWindow(["home"], ["lightness", "priority"])
    rounds = AppendOnlyTable(groups.sparkSession)
    pending = groups.selectExpr(
        "point", "load", "-load AS lightness", "xxhash64(point) AS priority"
    )
    remaining_capacities = list(capacities)
    while True:
        candidates = window.slice(
            pending.withColumn(
                "home", ring.first_with_room(remaining_capacities)
            ).filter("home >= 0")
        )
        fits = col("ahead") + col("load") <= lit(remaining_capacities)[col("home")]
        rounds.append(
            window.with_sums(candidates, col("load"), before="ahead").withColumn(
                "fits", fits
            )
        )
        shard_loads = (
            rounds.newest()
            .groupBy("home", "fits")
            .agg(F.sum("load").alias("load"))
            .collect()
        )
        for row in shard_loads:
            remaining_capacities[row.home] -= row.load * row.fits
        if all(row.fits for row in shard_loads):
            return (
                rounds.whole().filter("fits").select("point", "home"),
                remaining_capacities,
            )
        pending = rounds.newest().filter("NOT fits").select(pending.columns)


def _fill_shards(
    ring: HashRing, keys: DataFrame, capacities: Sequence[int]
) -> HashRing:
    """Run assignment rounds until no row overflows. Each fills at least one shard, usually half of those remaining."""
    window = SlicedWindow(["shard"], ["priority", "tie"])
    remaining_capacities = dict(enumerate(capacities))
    pending = keys
    while True:
        candidates = window.slice(pending.withColumn("shard", ring.shard_column()))
        capacities_df = broadcast(
            create_small_df(
                keys.sparkSession,
                list(remaining_capacities.items()),
                "shard INT, room BIGINT",
            )
        )
        shard_loads = (
            window.with_sums(candidates, col("load"), before="ahead")
            .join(capacities_df, "shard")
            .groupBy("shard")
            .agg(
                expr("sum(load) AS load"),
                expr(
                    "max(struct(priority, tie)) FILTER (WHERE ahead < room) AS last_taken"
                ),
                expr("max(struct(priority, tie)) AS last_come"),
            )
            .collect()
        )
        overflowing_shards = [
            row for row in shard_loads if row.last_taken != row.last_come
        ]
        round_cutoffs = {
            row.shard: row.last_taken and tuple(row.last_taken)
            for row in overflowing_shards
        }
        if not round_cutoffs:
            return ring
        remaining_capacities |= {
            row.shard: remaining_capacities[row.shard] - row.load for row in shard_loads
        }
        ring = replace(ring, cut_offs=(*ring.cut_offs, round_cutoffs))
        cutoff_rows = [
            (shard, *(cutoff or (None, None)))
            for shard, cutoff in round_cutoffs.items()
        ]
        cutoffs_df = create_small_df(
            keys.sparkSession,
            cutoff_rows,
            "shard INT, last_priority BIGINT, last_tie BIGINT",
        )
        pending = (
            candidates.join(broadcast(cutoffs_df), "shard")
            .filter(
                "last_tie IS NULL OR priority > last_priority OR (priority = last_priority AND tie > last_tie)"
            )
            .select(keys.columns)
        )


def _with_slots(
    df: DataFrame, keys: DataFrame, shard: Column, n_shards: int
) -> DataFrame:
    """Number rows in chunks so no single task processes a whole shard. Chunk offsets are computed from ``keys``."""
    n_chunks = math.ceil(
        CHUNKS_PER_PARTITION * shuffle_partitions(df.sparkSession) / n_shards
    )
    partition_cols = {"shard": shard, "piece": pmod("tie", lit(n_chunks))}
    chunk_sizes = (
        keys.withColumns(partition_cols)
        .groupBy(*partition_cols)
        .agg(expr("count(*) AS size"))
    )
    chunk_offsets = chunk_sizes.selectExpr(
        *partition_cols,
        "sum(size) OVER (PARTITION BY shard ORDER BY piece) - size AS first_slot",
    )
    return (
        df.withColumns(partition_cols)
        .withColumn(
            "rank",
            expr("row_number() OVER (PARTITION BY shard, piece ORDER BY tie, point)"),
        )
        .join(materialize(chunk_offsets), list(partition_cols))
        .withColumn("slot", expr("first_slot + rank - 1"))
    )
