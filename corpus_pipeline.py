"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables, and processes the
full output of the previous stage. Stages preserve all columns of ``docs``, regardless of name; the last stage adds
``shard`` and ``slot``, replacing any existing columns with those names. Text is never truncated, null text is treated
as empty, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from linkloom import cli
from linkloom.llm.decontamination import find_matches
from linkloom.llm.jaccard_join import find_near_duplicates
from linkloom.llm.recipes import (
    QUALITY_THRESHOLD,
    draw_mixture,
    profile_rows,
    train_and_score_quality,
    shard,
)
from linkloom.llm.rows import pack, unpack
from linkloom.llm.sharding import write_shards
from linkloom.llm.tables import read_table
from linkloom.operators.ordering import top_per_group
from linkloom.operators.sizing import repartition_for_parallelism
from linkloom.workspace import (
    freeing_shuffles,
    materialize,
    resolve_output_dir,
    drop_materialized,
)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows rejected by the quality classifier, including their duplicates. Keep all rows if there are no labels."""
    score = train_and_score_quality(docs, read_table(spark, sf_dir, "labels"))
    return repartition_for_parallelism(docs).filter(score >= QUALITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Rows with a null id are dropped.

    When rows share an id, only the first by text, language and source is considered.
    """
    canonical_ids = materialize(
        find_near_duplicates(docs)
        .members.filter("doc_id = component_id")
        .select("doc_id")
    )
    # The join and the deduplication share a single shuffle by id.
    canonical_docs = pack(
        _join_on_doc_id(docs, canonical_ids.hint("merge"), "left_semi"),
        doc_id=docs["doc_id"],
    )
    return unpack(
        top_per_group(canonical_docs, ["doc_id"], "row.text, row.lang, row.source", 1)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop all rows for each id whose text contains a benchmark passage, as well as rows with a null id.

    Short benchmark items count only when the match is significant, so a common word does not remove a document.
    """
    overlaps = find_matches(
        docs, read_table(spark, sf_dir, "benchmark")
    ).classes.filter("telling")
    return _join_on_doc_id(
        docs.filter("doc_id IS NOT NULL"),
        materialize(overlaps.select("doc_id").distinct()),
        "left_anti",
    )


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample rows to match the target mixture. A null source or language is treated as a distinct value.

    Duplicate rows each add weight and are sampled together. If all texts are empty, there are no tokens to sample
    and the result is empty.
    """
    return unpack(draw_mixture(profile_rows(docs)).filter("selected"))


def place_in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every row, including duplicates, a ``shard`` and its own ``slot``. Shard sizes differ by at most one row."""
    return shard(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_to_targets),
    ("sharding", place_in_shards),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and publish the result with one directory per shard.

    Each intermediate result is materialized as Parquet in the shared directory, then deleted
    once the next stage's output has been written.
    """
    *filter_stages, final_stage = (stage for _, stage in STAGES)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    with freeing_shuffles(spark):
        for stage in filter_stages:
            filtered_docs = materialize(stage(spark, docs, sf_dir))
            drop_materialized(docs)
            docs = filtered_docs
        shards = write_shards(
            final_stage(spark, docs, sf_dir), resolve_output_dir(spark, out_dir)
        )
    drop_materialized(docs)
    return shards


def _join_on_doc_id(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    return docs.join(ids, docs["doc_id"] == ids["doc_id"], how)


if __name__ == "__main__":
    cli.main(offered={"run": run})
