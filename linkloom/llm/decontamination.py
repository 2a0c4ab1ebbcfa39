"""Finding benchmark passages in training texts with spaced seeds, using built-in functions only.

A text overlaps an item if, laid side by side somewhere, they agree in 11 of 13 consecutive words. The corpus is
scanned once, through a filter of the items' seeds that has a fixed size, and is never shuffled. Only the hits are
joined with an index of the items' distinct passages, and the words around each are then compared one by one.

A seed that many passages share, such as the stem of a question, would pair each of them with every text that has
it. Such a seed is extended in every way to 11 words or more, so that only true overlaps meet. They meet once for a
whole *class* of items, those that have the same words. An item with fewer than 11 words is hashed whole, as is
every run of that many words in the texts.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_distinct,
    explode,
    expr,
    forall,
    from_json,
    lit,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from linkloom.functions.barrier import evaluate_once
from linkloom.llm.spaced_seeds import (
    SeedFamily,
    bloom_filter_seeds,
    split_into_chunks,
    with_seeds,
)
from linkloom.operators.joins import lookup_join, tiled_join
from linkloom.operators.sizing import repartition_for_parallelism
from linkloom.workspace import materialize, materialize_with_metrics, drop_materialized

BLOOM_FILTER_CELLS = 2**20
PASSAGES_PER_SEED = 16

_SPANS_FULL_LINE = "breaks[position] AND array_position(slice(breaks, position + 2, span), true) = span"


@dataclass(frozen=True)
class EvidenceThresholds:
    """When the match of a short item is ``telling``, and no mere chance. A text that is just the item always is.

    Attributes:
        words_anywhere: An item of this many words tells wherever it stands.
        words_on_a_line: One of this many tells where it makes up a whole line.
        rare_share: Any item tells if no more than this share of the documents, rounded up, holds it.
    """

    words_anywhere: int = 7
    words_on_a_line: int = 3
    rare_share: float = 1e-4

    def stands_out(self) -> Column:
        """Whether the hit of a whole item tells, however many documents have one."""
        least_words = (
            f"if({_SPANS_FULL_LINE}, {self.words_on_a_line:d}, {self.words_anywhere:d})"
        )
        return expr(f"span = n_words OR span >= {least_words}")


@dataclass(frozen=True)
class Matches:
    """All overlaps, without a row for every pair of a document and an item.

    Attributes:
        classes: ``(doc_id, class_id, n_equal, first_word, last_word, telling)`` for each class that a document
            overlaps. ``n_equal`` is the number of equal words in the best window. The next two are the positions in
            the document, from 0, of its first and last verified seed.
        members: ``(class_id, item_id)`` for each item of a class.
    """

    classes: DataFrame
    members: DataFrame

    def per_item(self) -> DataFrame:
        """The rows of ``classes`` for each document and ``item_id``."""
        return _aggregate_matches(
            tiled_join(self.classes, self.members, "class_id"), "item_id"
        )

    def per_document(self) -> DataFrame:
        """``(doc_id, telling, n_items, first_item_id, n_equal)``. A document's largest class is only counted."""
        sizes = self.members.groupBy("class_id").agg(
            expr("count(*) AS size"), expr("min(item_id) AS first_id")
        )
        largest = expr(
            "max_by(class_id, struct(size, class_id)) OVER (PARTITION BY doc_id)"
        )
        sized = lookup_join(
            self.classes, sizes, "class_id", sized_like=self.members
        ).withColumn("largest", largest)
        others = (
            sized.filter("class_id != largest").select("largest", "class_id").distinct()
        )
        beyond = others.join(self.members, "class_id").join(
            self.members.toDF("largest", "item_id"), ["largest", "item_id"], "left_anti"
        )
        return (
            sized.join(beyond, ["largest", "class_id"], "left")
            .groupBy("doc_id")
            .agg(
                expr("bool_or(telling) AS telling"),
                expr("max(size) + count(DISTINCT item_id) AS n_items"),
                expr("min(first_id) AS first_item_id"),
                expr("max(n_equal) AS n_equal"),
            )
        )


def find_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    seeds: SeedFamily | None = None,
    evidence: EvidenceThresholds | None = None,
    filter_cells: int = BLOOM_FILTER_CELLS,
) -> Matches:
    """Find which ``(item_id, text)`` rows of the benchmark each document overlaps; none is missed.

    An item with fewer words than a window must agree in is found wherever it stands verbatim, even a single word,
    and ``evidence`` decides whether that is ``telling``. All other overlaps are.

    Texts and items that are null or have no word overlap nothing, and an empty table on either side gives no rows.
    Texts and items of any length are searched whole, repeated rows count once, and other columns are ignored. The
    default ``filter_cells`` suit up to five million benchmark words; beyond that, more false hits are shuffled.
    """
    seeds = seeds or SeedFamily()
    evidence = evidence or EvidenceThresholds()
    items, short_lengths = materialize_with_metrics(
        split_into_chunks(benchmark.select("item_id", "text"), "item_id", seeds.window),
        f"collect_set(if(n_words BETWEEN 1 AND {seeds.n_needed - 1}, n_words, NULL))",
    )
    masks = [*seeds.masks, *("1" * length for length in sorted(short_lengths))]
    is_spaced = col("mask") < len(seeds.masks)
    # A seed either has a context to compare, or proves by itself that so many words are equal.
    seed = [
        "mask",
        "seed",
        when(is_spaced, seeds.context()).alias("context"),
        col("span").alias("n_proven"),
    ]
    suits_item = when(is_spaced, col("n_words") >= seeds.n_needed).otherwise(
        expr("span = n_words")
    )
    wanted = materialize(
        with_seeds(items, masks).filter(suits_item).select("item_id", *seed)
    )

    texts = repartition_for_parallelism(
        docs.select(col(id_col).alias("doc_id"), col(text_col).alias("text"))
    )
    seeded = with_seeds(
        split_into_chunks(
            texts, "doc_id", seeds.window, with_breaks=bool(short_lengths)
        ),
        masks,
    )
    telling = is_spaced | evidence.stands_out() if short_lengths else is_spaced
    noted = [
        "doc_id",
        expr("start + position AS position"),
        telling.alias("telling"),
        *seed,
    ]
    hits = materialize(bloom_filter_seeds(seeded, wanted, filter_cells).select(noted))

    probes, entries = _extend_frequent_seeds(hits, wanted, seeds)
    index, members = _build_seed_index(entries)
    classes = materialize(
        _aggregate_matches(
            _verify(lookup_join(probes, index, "seed"), seeds), "class_id"
        )
    )
    drop_materialized(items, wanted, hits, index)
    if short_lengths:
        is_rare = col("count") <= math.ceil(evidence.rare_share * docs.count())
        counted = lookup_join(
            classes, materialize(classes.groupBy("class_id").count()), "class_id"
        )
        classes = counted.withColumn("telling", col("telling") | is_rare).select(
            classes.columns
        )
    return Matches(classes, members)


def flag_contaminated(
    docs: DataFrame, matches: Matches, id_col: str = "doc_id"
) -> DataFrame:
    """``(doc_id, contaminated, n_items, first_item_id, n_equal)`` for every row; those without an id aren't flagged.

    Only a telling overlap contaminates, while the other columns report all.
    """
    joined = docs.select(col(id_col).alias("doc_id")).join(
        matches.per_document(), "doc_id", "left"
    )
    return joined.selectExpr(
        "doc_id",
        "telling IS TRUE AS contaminated",
        "zeroifnull(n_items) AS n_items",
        "first_item_id",
        "n_equal",
    )


def _extend_frequent_seeds(
    hits: DataFrame, wanted: DataFrame, seeds: SeedFamily
) -> list[DataFrame]:
    """On both sides, replace each seed of many passages with one for every extension whose words are all there."""
    n_passages = wanted.groupBy("seed").agg(
        count_distinct("context").alias("n_passages")
    )
    crowded, n_crowded = materialize_with_metrics(
        n_passages.filter(f"n_passages > {PASSAGES_PER_SEED}"), "count(*)"
    )
    if not n_crowded:
        return [hits, wanted]
    by_mask = from_json(
        lit(str([seeds.extensions(mask) for mask in seeds.masks])),
        "array<array<array<int>>>",
    )

    def extended(places: Column) -> Column:
        words = transform(places, lambda place: col("context")[place])
        longer = struct(
            xxhash64("seed", places, words).alias("seed"),
            size(places).alias("n_proven"),
        )
        return when(forall(words, lambda word: word.isNotNull()), longer)

    is_plain = col("n_passages").isNull()
    extensions = array_compact(transform(by_mask[col("mask")], extended))
    key = explode(
        when(is_plain, array(struct("seed", "n_proven"))).otherwise(extensions)
    )
    context = when(is_plain, col("context"))
    keyed = {
        "seed": col("key.seed"),
        "n_proven": col("key.n_proven"),
        "context": context,
    }
    sides = (lookup_join(rows, crowded, "seed", "left") for rows in (hits, wanted))
    return [rows.withColumn("key", key).withColumns(keyed) for rows in sides]


def _build_seed_index(entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each distinct ``(seed, passage)`` with its ``class_id``, the parity of its items' hashes; and their members."""
    named = entries.selectExpr(
        "item_id",
        "seed",
        "context AS passage",
        "xxhash64(seed, string(context)) AS entry_id",
    )
    classes = named.distinct().groupBy("entry_id", "seed", "passage")
    index = materialize(classes.agg(expr("bit_xor(xxhash64(item_id)) AS class_id")))
    one_of_each = index.groupBy("class_id").agg(F.min("entry_id").alias("entry_id"))
    members = (
        named.join(one_of_each, "entry_id").select("class_id", "item_id").distinct()
    )
    return index, materialize(members)


def _verify(candidates: DataFrame, seeds: SeedFamily) -> DataFrame:
    compared = candidates.withColumn(
        "agreement", evaluate_once(seeds.agreement("context", "passage"))
    )
    n_equal = when(col("passage").isNull(), col("n_proven")).otherwise(
        seeds.most_in_a_window(col("agreement"))
    )
    verified = compared.withColumn("n_equal", n_equal).filter(
        f"passage IS NULL OR n_equal >= {seeds.n_needed}"
    )
    return verified.selectExpr("*", "position AS first_word", "position AS last_word")


def _aggregate_matches(matches: DataFrame, key: str) -> DataFrame:
    return matches.groupBy("doc_id", key).agg(
        expr("max(n_equal) AS n_equal"),
        expr("min(first_word) AS first_word"),
        expr("max(last_word) AS last_word"),
        expr("bool_or(telling) AS telling"),
    )
