"""An exact Jaccard self-join of word shingles, by parity sketches.

1. Every sketch cell of the corpus is counted. A document with more cells of its own than a similar one could
   differ in is a *loner*. Most are, and their shingles are never stored or shuffled.
2. Of the other documents, those with equal sets are reduced to one.
3. Each set offers its rarest cells, one more than may differ. Similar sets offer a common cell, and cells of
   boilerplate are hardly ever offered.
4. Sets that offer the same cell get seats in one *arena*. Arenas of mostly the same sets are merged, so that a
   set travels about once, however many cells it shares.
5. Tasks compare the bit sketches in an arena and verify what remains. A large arena is cut into tiles. Only the
   sets that the tiles leave outside its main component are compared with the other tiles, so a huge group of near
   copies costs as much as its size, and its pairs are never listed. If many stay outside, as texts of one template
   do, ``arena_splits`` first applies the pigeonhole principle again to what tells them apart.

Shingles are told apart by 64-bit hashes. Apart from that, no link is missed and none is made up.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, flatten, greatest, least
from pyspark.sql.pandas.types import from_arrow_schema

from linkloom.llm.arena_splits import split_candidate_groups
from linkloom.llm.batches import to_list_array, map_texts
from linkloom.llm.components import find_connected_components
from linkloom.llm.parity_sketch import ShingleSetGroup, SimilarityConfig
from linkloom.operators.joins import lookup_join
from linkloom.operators.sizing import shuffle_partitions, repartition_for_parallelism
from linkloom.workspace import freeing_shuffles, materialize, materialize_with_metrics

# A tile holds an even share of the seated shingles, within these bounds. A task holds two tiles at most.
MOST_TILE_SHINGLES = 2**19
MIN_TILE_SHINGLES = 2**14

# The same few sets of an arena sit in all of its tiles, adding this share to each, and so connect them.
PROBE_FRACTION = 1 / 8

# If more tiles than this stay outside an arena's main component, its best-linked sets are tried on them first.
OUTSIDE_TILES_THRESHOLD = 8
N_HUBS = 4

# Splitting an arena makes a row of every shingle, which costs about as much as shipping each set to this many tiles.
TILES_WORTH_A_SPLIT = 32

_ASSIGNMENT_COLUMNS = ["arena", "set_id", "label"]
_SKETCH_TYPE = pa.struct({"must_share": pa.int32(), "cells": pa.list_(pa.int64())})
_SKETCH_FIELDS = {"size": pa.int32(), "sketches": pa.list_(_SKETCH_TYPE)}
_STORED_FIELDS = {"digest": pa.binary(), "shingles": pa.binary()}
_LINKS_SCHEMA = pa.schema(
    {
        "left_id": pa.int64(),
        "right_id": pa.int64(),
        "jaccard": pa.float64(),
        "root_id": pa.int64(),
    }
)


@dataclass(frozen=True)
class NearDuplicates:
    """The result of the join.

    Attributes:
        members: ``(doc_id, n_shingles, component_id, set_id)`` per document. ``component_id`` is the smallest id
            that links lead to, and ``set_id`` the smallest id with the same shingles.
        links: ``(left_id, right_id, jaccard)`` for verified pairs of set ids, the smaller first.
    """

    members: DataFrame
    links: DataFrame


def find_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    similarity: SimilarityConfig | None = None,
    every_link: bool = False,
) -> NearDuplicates:
    """Group the documents that chains of similar texts connect.

    The links returned are enough to connect every component. With ``every_link`` they are all similar pairs of
    distinct sets instead, which are as many as the square of a group's size.

    A null or wordless text has no shingles and stays alone. Texts of any length are compared whole, and a pair
    exactly at the threshold is linked. Rows that share an id are one document, with the first of their texts in byte
    order. Rows without an id are left out. Other columns are ignored, and no rows give no rows.
    """
    similarity = similarity or SimilarityConfig()
    texts = docs.select(
        col(id_col).cast("long").alias("doc_id"), col(text_col).alias("text")
    )
    texts = texts.where("doc_id IS NOT NULL").fillna({"text": ""})
    with freeing_shuffles(docs.sparkSession):
        loners = materialize(
            _find_singletons(
                repartition_for_parallelism(texts), texts.select("doc_id"), similarity
            )
        )
        # The loners are most of the corpus, so they are never broadcast. Hashing them spares the texts a sort.
        others = texts.join(loners.hint("shuffle_hash"), "doc_id", "left_anti")
        others = others.groupBy("doc_id").agg(F.min("text").alias("text"))
        crowd = materialize(_compute_sketches(others, similarity, with_shingles=True))
        sets = materialize(
            crowd.groupBy("digest", "size").agg(
                expr("min(doc_id) AS set_id"), expr("first(sketches) AS sketches")
            )
        )
        seats = _merge_candidate_groups(
            _assign_candidate_groups(_select_prefix_cells(sets))
        )
        arenas = _CandidateGroups(
            seats, crowd.selectExpr("doc_id AS set_id", "shingles"), similarity
        )
        links = arenas.every_link() if every_link else arenas.connecting_links()
        components = materialize(_find_components(links))
        classes = materialize(
            sets.select("digest", "set_id").join(components, "set_id", "left")
        )
    members = lookup_join(
        crowd.select("doc_id", "size", "digest"), classes, "digest"
    ).selectExpr(
        "doc_id",
        "bigint(size) AS n_shingles",
        "if(size = 0, doc_id, coalesce(component_id, set_id)) AS component_id",
        "if(size = 0, doc_id, set_id) AS set_id",
    )
    return NearDuplicates(
        members.union(loners.select("doc_id", "size", "doc_id", "doc_id")),
        links.drop("root_id").distinct(),
    )


def _compute_sketches(
    texts: DataFrame, similarity: SimilarityConfig, with_shingles: bool
) -> DataFrame:
    """Each document's set ``size`` and its ``sketches``, one per band, and on request the set itself."""
    fields = pa.struct(
        _SKETCH_FIELDS | _STORED_FIELDS if with_shingles else _SKETCH_FIELDS
    )

    def describe(chunk: pa.Array) -> pa.Array:
        sets = similarity.shingle_sets(chunk)
        per_set = [list(similarity.join_sketches(shingles)) for shingles in sets]
        must_share = pa.array(
            [n for sketches in per_set for n, _ in sketches], pa.int32()
        )
        cells = to_list_array(
            [cells for sketches in per_set for _, cells in sketches], np.int64
        )
        columns = [
            pa.array(map(len, sets), pa.int32()),
            pa.ListArray.from_arrays(
                np.cumsum([0, *map(len, per_set)], dtype=np.int32),
                pa.StructArray.from_arrays([must_share, cells], fields=_SKETCH_TYPE),
            ),
        ]
        if with_shingles:
            packed = [shingles.tobytes() for shingles in sets]
            columns += [
                pa.array(map(xxhash.xxh3_128_digest, packed), pa.binary()),
                pa.array(packed, pa.binary()),
            ]
        return pa.StructArray.from_arrays(columns, fields=fields)

    return texts.select(
        "doc_id", map_texts("text", describe, fields).alias("set")
    ).select("doc_id", "set.*")


def _find_singletons(
    texts: DataFrame, ids: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """``(doc_id, size)`` of the documents that share too few cells with all others together to be similar to one.

    The rows without a size count each id's rows, since a repeated id may have cells of several texts.
    """
    return (
        _compute_sketches(texts, similarity, with_shingles=False)
        .withColumn("cells", flatten("sketches.cells"))
        .selectExpr(
            "doc_id",
            "size",
            "size(cells) - array_min(sketches.must_share) AS most_own",
            "cells",
        )
        .selectExpr("doc_id", "size", "most_own", "explode_outer(cells) AS cell")
        .groupBy("cell")
        .agg(
            count("*").alias("n_holders"),
            *(F.min(name).alias(name) for name in ("doc_id", "size", "most_own")),
        )
        .where("n_holders = 1")
        .unionByName(ids, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            expr("max(size) AS size"),
            expr(
                "count(size) > max(most_own) AND count_if(size IS NULL) = 1 AS is_alone"
            ),
        )
        .where("is_alone")
        .drop("is_alone")
    )


def _select_prefix_cells(sets: DataFrame) -> DataFrame:
    """``(set_id, size, cell)`` for the shared cells of each sketch but its ``must_share - 1`` most frequent.

    Of the cells that two similar sets have in common, both therefore offer the rarest.
    """
    cells = sets.selectExpr(
        "set_id", "size", "posexplode(sketches) AS (band, sketch)"
    ).selectExpr(
        "set_id", "size", "band", "sketch.must_share", "explode(sketch.cells) AS cell"
    )
    shared = materialize(
        cells.groupBy("cell").agg(expr("count(*) AS n_holders")).where("n_holders > 1")
    )
    rank = expr(
        "row_number() OVER (PARTITION BY set_id, band ORDER BY n_holders DESC, cell)"
    )
    offered = (
        lookup_join(cells, shared, "cell")
        .withColumn("rank", rank)
        .where("rank >= must_share")
    )
    return materialize(offered.select("set_id", "size", "cell"))


def _assign_candidate_groups(offered: DataFrame) -> DataFrame:
    """``(set_id, size, arena)``, where all sets that offer a cell sit in the arena of the first of them."""
    meetings = offered.groupBy("cell").agg(
        expr("min(set_id) AS arena"), expr("count(*) > 1 AS is_met")
    )
    seats = lookup_join(
        offered, materialize(meetings.where("is_met").drop("is_met")), "cell"
    )
    return materialize(seats.drop("cell").distinct())


def _merge_candidate_groups(seats: DataFrame) -> DataFrame:
    """Move each arena, whole, into the one that is the largest arena of most of its sets."""
    sized = lookup_join(
        seats,
        materialize(seats.groupBy("arena").agg(expr("count(*) AS n_seats"))),
        "arena",
    )
    homed = sized.withColumn(
        "home", expr("max_by(arena, struct(n_seats, arena)) OVER (PARTITION BY set_id)")
    )
    moved = lookup_join(
        seats, materialize(_get_mode_per_group(homed, "home", "target")), "arena"
    )
    return moved.selectExpr("set_id", "size", "target AS arena").distinct()


def _get_mode_per_group(seats: DataFrame, column: str, name: str) -> DataFrame:
    votes = seats.groupBy("arena", column).agg(expr("count(*) AS n_votes"))
    return votes.groupBy("arena").agg(
        expr(f"max_by({column}, struct(n_votes, {column})) AS {name}")
    )


def _find_components(links: DataFrame) -> DataFrame:
    """``(set_id, component_id)``, found from the stars that the tasks have already made of their links."""
    stars = links.selectExpr(
        "explode(array(left_id, right_id)) AS set_id", "root_id"
    ).where("set_id != root_id")
    return find_connected_components(stars).toDF("set_id", "component_id")


def _with_component_labels(seats: DataFrame, links: DataFrame) -> DataFrame:
    """Add each set's component so far as its ``label``, and whether that ``is_inside`` its arena's main one."""
    labelled = materialize(
        seats.join(_find_components(links), "set_id", "left").selectExpr(
            "arena", "set_id", "size", "coalesce(component_id, set_id) AS label"
        )
    )
    sided = lookup_join(
        labelled, materialize(_get_mode_per_group(labelled, "label", "main")), "arena"
    )
    return materialize(sided.withColumn("is_inside", expr("label = main")))


def _pair_outside_tiles_with_hubs(tiled: DataFrame, links: DataFrame) -> DataFrame:
    """Let each outside tile meet its arena's best-linked sets, such as an original that its copies only resemble."""
    degrees = (
        links.selectExpr("explode(array(left_id, right_id)) AS set_id")
        .groupBy("set_id")
        .count()
    )
    hubs = (
        tiled.join(degrees, "set_id")
        .groupBy("arena", "n_outside", expr(f"pmod(xxhash64(set_id), {N_HUBS})"))
        .agg(expr("max(struct(count, set_id, label)) AS best"))
        .select("arena", "n_outside", "best.*")
    )
    return hubs.selectExpr(
        *_ASSIGNMENT_COLUMNS,
        "-1L AS tile",
        "explode(sequence(0, n_outside - 1)) AS opponent",
    ).union(
        tiled.where("NOT is_inside").selectExpr(*_ASSIGNMENT_COLUMNS, "tile", "-1L")
    )


def _pair_outside_tiles_with_all(tiled: DataFrame) -> DataFrame:
    """Let each outside tile meet every tile of its arena; inside ones never meet."""
    opponents = "sequence(0, n_outside - 1 + if(is_inside, 0, n_inside))"
    return tiled.selectExpr(
        *_ASSIGNMENT_COLUMNS, "tile", f"explode({opponents}) AS opponent"
    )


class _CandidateGroups:
    """The seated sets, and the tasks of bounded size in which they are compared."""

    def __init__(
        self, seats: DataFrame, shingles: DataFrame, similarity: SimilarityConfig
    ):
        self._seats, n_shingles = materialize_with_metrics(
            seats, "coalesce(sum(size), 0)"
        )
        self._shingles = shingles
        self._similarity = similarity
        even_share = n_shingles // shuffle_partitions(seats.sparkSession)
        self._tile_shingles = min(
            MOST_TILE_SHINGLES, max(MIN_TILE_SHINGLES, even_share)
        )

    def every_link(self) -> DataFrame:
        """All links, some of them more than once."""
        tiled, _ = self._tile_by_side(
            self._seats.selectExpr("*", "set_id AS label", "false AS is_inside")
        )
        return materialize(
            self._compare(_pair_outside_tiles_with_all(tiled), every_link=True)
        )

    def connecting_links(self) -> DataFrame:
        """Enough links to connect all sets that any links connect."""
        tilings, most_tiles = materialize_with_metrics(
            self._seats.groupBy("arena").agg(self._n_tiles("true").alias("n_tiles")),
            "coalesce(max(n_tiles), 1)",
        )
        seats = lookup_join(self._seats, tilings, "arena")
        is_scout = f"pmod(xxhash64('scout', set_id), {round(1 / PROBE_FRACTION)} * n_tiles) = 0"
        tiles = f"if({is_scout}, sequence(0, n_tiles - 1), array(pmod(xxhash64(set_id), n_tiles)))"
        alone = seats.selectExpr(
            "arena", "set_id", "set_id AS label", f"explode({tiles}) AS tile"
        )
        links = materialize(
            self._compare(
                alone.withColumn("opponent", col("tile")).hint("shuffle_hash")
            )
        )
        if most_tiles == 1:
            return links
        large = seats.where("n_tiles > 1")
        tiled, most_outside = self._tile_by_side(_with_component_labels(large, links))
        if most_outside > OUTSIDE_TILES_THRESHOLD:
            links = self._add_links(links, _pair_outside_tiles_with_hubs(tiled, links))
            tiled, most_outside = self._tile_by_side(
                _with_component_labels(large, links)
            )
        if most_outside > TILES_WORTH_A_SPLIT:
            is_crowded = col("n_outside") > TILES_WORTH_A_SPLIT
            rooms = split_candidate_groups(
                tiled.where(is_crowded),
                self._shingles,
                self._similarity,
                self._tile_shingles,
            )
            tiled, most_outside = self._tile_by_side(
                rooms.union(tiled.where(~is_crowded).select(rooms.columns))
            )
        return (
            self._add_links(links, _pair_outside_tiles_with_all(tiled))
            if most_outside
            else links
        )

    def _add_links(self, links: DataFrame, entries: DataFrame) -> DataFrame:
        """Later entries are often few. As a table they have a known size, which then spares the sets a shuffle."""
        return links.union(materialize(self._compare(materialize(entries))))

    def _n_tiles(self, condition: str) -> Column:
        """How many tiles the seats that meet a condition need. Even of giant sets, a tile takes a few."""
        weight = f"if({condition}, least(size, {self._tile_shingles // 4}), 0)"
        return expr(f"ceil(sum({weight}) / {self._tile_shingles})")

    def _tile_by_side(self, seats: DataFrame) -> tuple[DataFrame, int]:
        """Give each seat a ``tile``, the arena's ``n_outside`` first; and tell the greatest such number."""
        sides = self._n_tiles("NOT is_inside").alias("n_outside"), self._n_tiles(
            "is_inside"
        ).alias("n_inside")
        tilings, most_outside = materialize_with_metrics(
            seats.groupBy("arena").agg(*sides).where("n_outside > 0"),
            "coalesce(max(n_outside), 0)",
        )
        tile = "if(is_inside, n_outside + pmod(xxhash64(set_id), n_inside), pmod(xxhash64(set_id), n_outside))"
        return (
            lookup_join(seats, tilings, "arena").withColumn("tile", expr(tile)),
            most_outside,
        )

    def _compare(self, entries: DataFrame, every_link: bool = False) -> DataFrame:
        similarity = self._similarity
        task = ["arena", "low_tile", "high_tile"]
        return (
            entries.join(self._shingles, "set_id")
            .withColumns(
                {
                    "low_tile": least("tile", "opponent"),
                    "high_tile": greatest("tile", "opponent"),
                }
            )
            .repartition(shuffle_partitions(entries.sparkSession), *task)
            .groupBy(*task)
            .applyInArrow(
                lambda rows: _link(rows, similarity, every_link),
                from_arrow_schema(_LINKS_SCHEMA),
            )
        )


def _link(rows: pa.Table, similarity: SimilarityConfig, every_link: bool) -> pa.Table:
    """The links within one tile or between two. Unless all are wanted, sets of one ``label`` aren't compared."""
    rows = rows.sort_by([("tile", "ascending"), ("set_id", "ascending")])
    ids = rows["set_id"].to_numpy()
    labels = rows["label"].to_numpy().copy()
    tiles = rows["tile"].to_numpy()
    n_low = np.searchsorted(tiles, rows["low_tile"][0].as_py(), "right")
    first_high = np.searchsorted(tiles, rows["high_tile"][0].as_py())
    lineup = ShingleSetGroup(
        [np.frombuffer(packed, np.uint64) for packed in rows["shingles"].to_pylist()],
        similarity,
    )
    ones, others, indices = [], [], []
    for one in range(min(n_low, len(ids) - 1)):
        start = max(one + 1, first_high)
        for other in lineup.plausible(
            one, start + np.flatnonzero(labels[start:] != labels[one])
        ).tolist():
            if (
                labels[other] == labels[one]
                or (jaccard := lineup.verify(one, other)) is None
            ):
                continue
            ones.append(one)
            others.append(other)
            indices.append(jaccard)
            if not every_link:
                labels[labels == max(labels[one], labels[other])] = min(
                    labels[one], labels[other]
                )
    ends = ids[ones], ids[others]
    return pa.table(
        [np.minimum(*ends), np.maximum(*ends), indices, labels[ones]],
        schema=_LINKS_SCHEMA,
    )
