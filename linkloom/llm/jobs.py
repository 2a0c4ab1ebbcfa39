"""Corpus jobs. Each applies one operator, with its production settings, to full tables in a directory."""

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    crc32,
    length,
    lit,
    octet_length,
    zeroifnull,
)

from linkloom.llm import recipes
from linkloom.llm.chat import format_reply_trees, format_turns
from linkloom.llm.clustering import as_long, cluster_vectors
from linkloom.llm.decontamination import find_matches, flag_contaminated
from linkloom.llm.divergence import audit_sources
from linkloom.llm.exact_dedup import find_exact_duplicates
from linkloom.llm.extraction import main_text, train_extractor
from linkloom.llm.jaccard_join import find_near_duplicates
from linkloom.llm.language import predict_language, train_language_model
from linkloom.llm.licenses import find_licenses
from linkloom.llm.rows import ROW_COLUMN
from linkloom.llm.sharding import write_shards
from linkloom.llm.starter_pages import generate_starter_pages
from linkloom.llm.tables import read_table
from linkloom.llm.token_counts import token_count
from linkloom.operators.sizing import repartition_for_parallelism
from linkloom.workspace import create_small_df, materialize, resolve_output_dir

TOKENIZER_NAME = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048


def page_texts(
    spark: SparkSession, tables_dir: str, labelled_pages: str | None = None
) -> DataFrame:
    """Extract the main text of each web page: ``(page_id, url, text, n_chars)``.

    The extractor is trained on ``labelled_pages``, a Parquet table of ``(html, main_text)``, or by default on the
    generated starter pages.
    """
    model = train_extractor(
        spark.read.parquet(labelled_pages)
        if labelled_pages
        else generate_starter_pages(spark)
    )
    pages = repartition_for_parallelism(read_table(spark, tables_dir, "pages"))
    texts = pages.select("page_id", "url", main_text("html", model).alias("text"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detect each document's licenses: ``(doc_id, license, coverage, matches)``.

    ``license`` and ``coverage`` come from the best match, which is listed first, and are null if nothing matches.
    """
    docs = repartition_for_parallelism(read_table(spark, tables_dir, "documents"))
    return docs.select("doc_id", find_licenses("text").alias("matches")).selectExpr(
        "doc_id",
        "get(matches, 0).license AS license",
        "get(matches, 0).coverage AS coverage",
        "matches",
    )


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group near-duplicate documents: ``(doc_id, n_shingles, component_id, set_id)``.

    Two documents match if their five-word shingles have a Jaccard similarity of at least 0.8.
    """
    return find_near_duplicates(read_table(spark, tables_dir, "documents")).members


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample a mixture rebalanced by source, language and topic, with each document's sampling probability and draw."""
    profiled = recipes.profile_rows(read_table(spark, tables_dir, "documents"))
    return recipes.draw_mixture(materialize(profiled.drop(ROW_COLUMN)))


def token_counts(
    spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Count each document's tokens: ``(doc_id, n_bytes, n_tokens, over_limit)``.

    The tokenizer defaults to ``word_bpe_49k.json`` in the directory set by the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_file = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    counts = repartition_for_parallelism(
        read_table(spark, tables_dir, "documents")
    ).select(
        "doc_id",
        _text_byte_length().alias("n_bytes"),
        token_count("text", tokenizer_file).alias("n_tokens"),
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def benchmark_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage: ``(doc_id, contaminated, n_items, first_item_id, n_equal)``."""
    docs = read_table(spark, tables_dir, "documents")
    return flag_contaminated(
        docs, find_matches(docs, read_table(spark, tables_dir, "benchmark"))
    )


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group identical texts and keep the largest id per group: ``(doc_id, keep_id, group_size, kept, text_sha256)``."""
    return find_exact_duplicates(read_table(spark, tables_dir, "documents"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each document's quality: ``(doc_id, held_out, score, predicted)``. Training excludes held-out labels."""
    docs = read_table(spark, tables_dir, "documents")
    score = recipes.train_and_score_quality(
        docs, read_table(spark, tables_dir, "labels")
    )
    scored = repartition_for_parallelism(docs).select(
        "doc_id", recipes.is_quality_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= recipes.QUALITY_THRESHOLD).cast("int")
    )


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each document's language: ``(doc_id, held_out, lang_pred, score)``. A third is held out from training."""
    docs = read_table(spark, tables_dir, "documents").withColumn(
        "held_out", recipes.in_fold(1, n_folds=3)
    )
    model = train_language_model(docs.filter("NOT held_out"))
    predictions = repartition_for_parallelism(docs).select(
        "doc_id", "held_out", predict_language("text", model).alias("guess")
    )
    return predictions.selectExpr(
        "doc_id", "held_out", "guess.lang AS lang_pred", "guess.score AS score"
    )


def shard_manifest(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the documents as shards whose row counts differ by at most one, and return a manifest of their contents.

    ``size`` is the text's byte length plus one for a separator, and ``law`` is the balancing criterion.
    ``grown_shard`` is always null because shard assignment depends on the other shards' loads, not just the row id.
    """
    written = write_shards(
        recipes.shard(read_table(spark, tables_dir, "documents")),
        resolve_output_dir(spark, out_dir),
    )
    return written.select(
        "doc_id",
        (_text_byte_length() + 1).alias("size"),
        zeroifnull(crc32(col("text").cast("binary"))).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each source within a language, rank the most divergent other sources and its overrepresented terms."""
    return audit_sources(read_table(spark, tables_dir, "documents"))


def chat_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Format each conversation as one ``text`` for fine-tuning, with ``loss_spans`` covering the assistant's text."""
    return format_turns(read_table(spark, tables_dir, "conversations"))


def best_chat_branches(
    spark: SparkSession, messages_path: str, n_branches: int = 1
) -> DataFrame:
    """Format the highest-scoring paths through reply trees as conversations.

    ``messages_path`` is a Parquet table of ``(conv_id, message_id, parent_id, role, text, score)``.
    """
    return format_reply_trees(spark.read.parquet(messages_path), n_branches)


def embedding_clusters(
    spark: SparkSession,
    tables_dir: str,
    n_dimensions: int = 64,
    n_clusters: int = 8,
    n_rounds: int = 10,
    seed: int = 3,
) -> DataFrame:
    """Cluster the embeddings: ``(vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256)``.

    ``centroid_sha256`` hashes the centroid's comma-separated components, making runs easy to compare. Distances
    and inertias that overflow 64 bits are null.
    """
    result = cluster_vectors(
        read_table(spark, tables_dir, "embeddings"),
        n_dimensions,
        n_clusters,
        n_rounds,
        seed=seed,
    )
    digests = (
        hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in result.centroids
    )
    total_inertia = as_long(sum(result.inertias))
    rows = [
        (cluster, as_long(result.inertias[cluster]), total_inertia, digest)
        for cluster, digest in enumerate(digests)
    ]
    clusters = create_small_df(
        spark,
        rows,
        "cluster INT, cluster_inertia BIGINT, inertia BIGINT, centroid_sha256 STRING",
    )
    return result.members.join(broadcast(clusters), "cluster").select(
        *result.members.columns, *clusters.columns[1:]
    )


def _text_byte_length() -> Column:
    return zeroifnull(octet_length("text")).cast("long")
