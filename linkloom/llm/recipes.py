"""Production settings shared by the corpus jobs and the corpus pipeline."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, crc32, lit

from linkloom.llm.mixing import Marginal, estimate_tokens, mix
from linkloom.llm.quality import quality_score, train_quality_model
from linkloom.llm.rows import pack
from linkloom.llm.sharding import assign_shards
from linkloom.llm.topics import train_topic_model, predict_topic
from linkloom.operators.sizing import repartition_for_parallelism

QUALITY_THRESHOLD = 0.7
N_SHARDS = 16

# Upweight underrepresented sources, languages and topics by temperature-scaling their token shares.
MIXTURE = (
    Marginal("topic", exponent=0.7),
    Marginal("lang", exponent=0.8),
    Marginal("source", exponent=0.5),
)
MIXTURE_TOKEN_SHARE = 0.6
N_TOPICS = 8


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, equals ``fold``. False for null ids."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )


def is_quality_held_out() -> Column:
    """Flag the 25% of documents whose labels are held out to evaluate the quality model."""
    return in_fold(2, n_folds=4)


def train_and_score_quality(docs: DataFrame, labels: DataFrame) -> Column:
    """Train a quality model on the labelled documents outside the holdout set and return its score for ``text``."""
    return quality_score(
        "text", train_quality_model(docs, labels.filter(~is_quality_held_out()))
    )


def profile_rows(docs: DataFrame) -> DataFrame:
    """Pack each row alongside its ``doc_id``, ``source``, ``lang``, predicted ``topic`` and estimated ``n_tokens``."""
    metadata_cols = {name: col(name) for name in ("doc_id", "source", "lang")}
    topic = predict_topic("text", "lang", train_topic_model(docs, N_TOPICS))
    return pack(
        repartition_for_parallelism(docs),
        **metadata_cols,
        topic=topic,
        n_tokens=estimate_tokens("text")
    )


def draw_mixture(profiled: DataFrame) -> DataFrame:
    """Add a sampling ``probability`` and a ``selected`` flag to the profiled rows."""
    return mix(profiled, MIXTURE, "n_tokens", MIXTURE_TOKEN_SHARE)


def shard(docs: DataFrame) -> DataFrame:
    """Assign each row a ``shard`` and ``slot``, using its text as the hash ring key. Null is treated as empty text."""
    return assign_shards(docs, N_SHARDS, key=coalesce("text", lit("")))
