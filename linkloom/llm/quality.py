"""A quality classifier that uses gradient-boosted trees on text statistics."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from linkloom.llm.batches import to_list_array, map_texts
from linkloom.llm.boosting import BoostedTrees, fit_trees
from linkloom.llm.text_statistics import statistics_matrix
from linkloom.operators.sizing import repartition_for_parallelism

MAX_TRAINING_ROWS = 30_000

# Prior probability that a text is good, before any labels are seen.
PRIOR_QUALITY = 0.9

_STATISTICS_TYPE = pa.list_(pa.float32())


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    max_rows: int = MAX_TRAINING_ROWS,
) -> BoostedTrees:
    """Train a binary classifier that predicts a document's label (1 = good, 0 = bad) from its text alone.

    Samples at most ``max_rows`` labelled documents by id hash. Labels that are null, are not 0 or 1, or have no
    matching document are ignored. Duplicate ids are deduplicated, keeping the lowest label. Other columns are
    ignored. If there are no labels or no documents, the model scores every text as ``PRIOR_QUALITY``.
    """
    texts = docs.select(col(id_col).alias("doc_id"), col(text_col).alias("text"))
    sampled_labels = (
        labels.select(col(id_col).alias("doc_id"), col(label_col).alias("label"))
        .filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
        .join(texts.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"))
        .limit(max_rows)
    )
    statistics = map_texts(
        "text",
        lambda batch: to_list_array(statistics_matrix(batch), np.float32),
        _STATISTICS_TYPE,
    )
    featurized = (
        repartition_for_parallelism(texts)
        .join(broadcast(sampled_labels), "doc_id")
        .withColumn("statistics", statistics)
    )
    examples = (
        featurized.groupBy("doc_id", "label")
        .agg(F.min("statistics").alias("statistics"))
        .toArrow()
    )
    examples = examples.sort_by("doc_id")
    features = np.array(examples["statistics"].to_numpy().tolist())
    return fit_trees(features, examples["label"].to_numpy(), prior=PRIOR_QUALITY)


def quality_score(text: Column | str, model: BoostedTrees) -> Column:
    """Return the probability that a text is good, scored without truncation. Null is treated as empty text."""
    return map_texts(
        text,
        lambda batch: pa.array(model.predict(statistics_matrix(batch))),
        pa.float64(),
    )
