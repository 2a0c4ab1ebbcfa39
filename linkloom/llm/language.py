"""Language identification by kernel ridge regression with a string kernel.

The kernel of two texts is the number of distinct character n-grams they share (lengths 1 to 4, equally weighted),
divided by the geometric mean of their distinct n-gram counts. The Nystroem method approximates the full kernel matrix
using the kernels against a few landmark texts. A one-vs-rest ridge regression is fitted for each language.

A text's scores are its presence vector times the landmarks' presence matrix times the coefficients. The last two
are multiplied once, after training, so that scoring a batch of texts takes a single matrix product.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from linkloom.llm.batches import (
    to_list_array,
    map_texts,
    find_run_starts,
    sorted_unique,
)
from linkloom.llm.text import SPACE, iter_code_point_windows, folding
from linkloom.operators.joins import lookup_join
from linkloom.operators.sizing import repartition_for_parallelism
from linkloom.workspace import materialize

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
ROWS_PER_LANGUAGE = 1000
MAX_TRAINING_ROWS = 30_000
N_LANDMARKS = 512
RIDGE_PENALTY = 0.05
BATCH_CELLS = 2**20

_BITS_PER_SYMBOL = 64 // MAX_NGRAM_LENGTH
_PREDICTION_TYPE = pa.struct({"lang": pa.string(), "score": pa.float64()})


@cache
def _build_symbol_table() -> np.ndarray:
    """Map code points to nonzero ``_BITS_PER_SYMBOL``-bit ids, lowercasing letters and marks and treating the rest as spaces."""
    return (folding("LM") % (2**_BITS_PER_SYMBOL - 1) + 1).astype(np.uint16)


def spectrum(text: str) -> np.ndarray:
    """Return the sorted distinct n-grams of the full text, each packed into a 64-bit integer."""
    longest_ngrams = np.empty(0, np.uint64)
    for code_points in iter_code_point_windows(
        f" {text}{chr(SPACE) * MAX_NGRAM_LENGTH}", overlap=MAX_NGRAM_LENGTH - 1
    ):
        symbols = _build_symbol_table().take(code_points).astype(">u2")
        packed = np.ndarray(
            len(symbols) - MAX_NGRAM_LENGTH + 1, ">u8", symbols, strides=symbols.strides
        )
        longest_ngrams = sorted_unique(np.concatenate([longest_ngrams, packed]))
    ngrams_by_length = [longest_ngrams]
    for _ in range(MAX_NGRAM_LENGTH - 1):
        prefixes = ngrams_by_length[0] >> _BITS_PER_SYMBOL
        ngrams_by_length.insert(0, prefixes[find_run_starts(prefixes)])
    return np.concatenate(ngrams_by_length)


def _lookup_ngram_indices(vocabulary: np.ndarray, ngrams: np.ndarray) -> np.ndarray:
    indices = vocabulary.searchsorted(ngrams)
    return indices[vocabulary.take(indices, mode="clip") == ngrams]


class Landmarks:
    """The n-grams of the landmark texts, stored as a bit matrix with one row per n-gram."""

    def __init__(self, spectra: Sequence[np.ndarray]):
        self.vocabulary = sorted_unique(np.concatenate(spectra))
        self._scales = np.array([len(ngrams) for ngrams in spectra]) ** -0.5
        self._presence = np.zeros(
            (len(self.vocabulary), (len(spectra) + 7) // 8), np.uint8
        )
        for index, ngrams in enumerate(spectra):
            self._presence[
                _lookup_ngram_indices(self.vocabulary, ngrams), index // 8
            ] |= (128 >> index % 8)

    def kernels(self, ngrams: np.ndarray) -> np.ndarray:
        """Compute the kernel between an n-gram spectrum and each landmark."""
        n_shared = self._unpack(
            self._presence[_lookup_ngram_indices(self.vocabulary, ngrams)]
        ).sum(axis=0, dtype=np.int32)
        return n_shared * self._scales / np.sqrt(len(ngrams))

    def fold(self, coefficients: np.ndarray) -> np.ndarray:
        """Convert per-landmark coefficients to per-n-gram weights that produce the same scores."""
        scaled = (coefficients * self._scales[:, None]).astype(np.float32)
        blocks = np.array_split(
            self._presence, self._presence.size * 8 // BATCH_CELLS + 1
        )
        return np.concatenate([self._unpack(block) @ scaled for block in blocks])

    def _unpack(self, rows: np.ndarray) -> np.ndarray:
        return np.unpackbits(rows, axis=1, count=len(self._scales))


@dataclass(frozen=True)
class LanguageModel:
    """Linear classifier whose ``weights`` have a row per n-gram of the sorted ``vocabulary`` and a column per language."""

    languages: Sequence[str]
    vocabulary: np.ndarray
    weights: np.ndarray

    def scores(self, texts: Sequence[str]) -> np.ndarray:
        """Return a text-by-language matrix of regression scores, with target 1 for the true language and 0 otherwise."""
        scores = np.zeros((len(texts), len(self.languages)))
        batch_size = max(1, BATCH_CELLS // len(self.vocabulary))
        for start in range(0, len(texts), batch_size):
            batch = texts[start : start + batch_size]
            presence = np.zeros((len(batch), len(self.vocabulary)), np.float32)
            for row, ngrams in zip(presence, map(spectrum, batch), strict=True):
                row[_lookup_ngram_indices(self.vocabulary, ngrams)] = (
                    len(ngrams) ** -0.5
                )
            scores[start : start + batch_size] = presence @ self.weights
        return scores


def train_language_model(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    rows_per_language: int = ROWS_PER_LANGUAGE,
    max_rows: int = MAX_TRAINING_ROWS,
    n_landmarks: int = N_LANDMARKS,
) -> LanguageModel:
    """Train a language identification model on the full texts of labelled documents.

    Samples about ``rows_per_language`` documents per language by id hash, up to ``max_rows`` in total. Landmarks are
    selected from the sample round-robin across languages, regardless of text length. Other columns, rows with a null
    id or language, and texts without letters are ignored, and duplicate ids count once. If no rows remain, the
    model has no languages.
    """
    labelled = docs.select(
        col(id_col).alias("doc_id"),
        col(text_col).alias("text"),
        col(lang_col).alias("lang"),
    )
    labelled = labelled.dropna().filter(col("text").rlike(r"\p{L}"))
    sampled_ids = _sample_stratified(
        materialize(labelled.drop("text")), rows_per_language
    ).limit(max_rows)
    sampled_docs = labelled.join(broadcast(sampled_ids), ["doc_id", "lang"])
    examples = materialize(
        sampled_docs.groupBy("rank", "lang").agg(F.min("text").alias("text"))
    )

    row_number = expr("row_number() OVER (PARTITION BY lang ORDER BY rank)")
    landmark_keys = (
        examples.drop("text")
        .withColumn("turn", row_number)
        .orderBy("turn", "lang")
        .limit(n_landmarks)
    )
    ngrams_col = map_texts(
        "text",
        lambda texts: to_list_array(_compute_spectra(texts), np.int64),
        pa.list_(pa.int64()),
    )
    landmark_table = (
        examples.join(broadcast(landmark_keys), ["rank", "lang"])
        .select("turn", "lang", ngrams_col.alias("grams"))
        .toArrow()
    )
    landmark_table = landmark_table.sort_by(
        [("turn", "ascending"), ("lang", "ascending")]
    )
    spectra = [row.view(np.uint64) for row in landmark_table["grams"].to_numpy()]
    if not spectra:
        return LanguageModel([], np.empty(0, np.uint64), np.empty((0, 0), np.float32))
    landmarks = Landmarks(spectra)

    def compute_kernels(texts: pa.Array) -> pa.Array:
        return to_list_array(
            [landmarks.kernels(ngrams) for ngrams in _compute_spectra(texts)],
            np.float32,
        )

    kernels_col = map_texts("text", compute_kernels, pa.list_(pa.float32())).alias(
        "kernels"
    )
    kernel_table = (
        repartition_for_parallelism(examples)
        .select("rank", "lang", kernels_col)
        .toArrow()
    )
    kernel_table = kernel_table.sort_by([("rank", "ascending"), ("lang", "ascending")])
    languages, labels = np.unique(kernel_table["lang"].to_numpy(), return_inverse=True)
    coefficients = fit_nystroem_ridge(
        np.stack(kernel_table["kernels"].to_numpy()),
        np.stack([landmarks.kernels(ngrams) for ngrams in spectra]),
        labels[:, None] == np.arange(len(languages)),
    )
    return LanguageModel(
        languages.tolist(), landmarks.vocabulary, landmarks.fold(coefficients)
    )


def _sample_stratified(ids: DataFrame, n_per_language: int) -> DataFrame:
    """Sample rows per language, ordered by a ``rank`` estimated from the id hash to avoid sorting each language in full."""
    with_counts = lookup_join(ids, materialize(ids.groupBy("lang").count()), "lang")
    ranked = with_counts.selectExpr(
        "doc_id",
        "lang",
        f"shiftrightunsigned(xxhash64(doc_id), 11) / {2**53} * count AS rank",
    )
    return (
        ranked.filter(col("rank") < n_per_language).distinct().orderBy("rank", "lang")
    )


def _compute_spectra(texts: pa.Array) -> list[np.ndarray]:
    return [spectrum(text) for text in texts.to_pylist()]


def fit_nystroem_ridge(
    kernels: np.ndarray, landmark_kernels: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Fit a kernel ridge regression for each column of ``targets`` and return the per-landmark coefficients."""
    eigenvalues, eigenvectors = np.linalg.eigh(landmark_kernels)
    # Drop the near-zero eigenvalues caused by duplicate landmarks.
    is_nonzero = eigenvalues > 1e-6 * eigenvalues[-1]
    whitening = eigenvectors[:, is_nonzero] / np.sqrt(eigenvalues[is_nonzero])
    features = kernels @ whitening
    return whitening @ np.linalg.solve(
        features.T @ features + RIDGE_PENALTY * np.eye(features.shape[1]),
        features.T @ targets,
    )


def predict_language(text: Column | str, model: LanguageModel) -> Column:
    """Return ``(lang, score)`` for a full text of any length: the top language and its score clipped to [0, 1].

    Ties are broken by language name, in ascending order. Returns ``("und", 0)`` if the text is null or contains no
    letters, or if the model has no languages.
    """

    def predict_batch(batch: pa.Array) -> pa.Array:
        texts = batch.to_pylist()
        languages = np.full(len(texts), UNDETERMINED, object)
        best_scores = np.zeros(len(texts))
        if model.languages:
            rows_with_letters = [
                row
                for row, row_text in enumerate(texts)
                if any(map(str.isalpha, row_text))
            ]
            scores = model.scores([texts[row] for row in rows_with_letters])
            languages[rows_with_letters] = np.array(model.languages, object)[
                scores.argmax(axis=1)
            ]
            best_scores[rows_with_letters] = scores.max(axis=1).clip(0, 1)
        return pa.StructArray.from_arrays(
            [pa.array(languages, pa.string()), pa.array(best_scores)],
            fields=_PREDICTION_TYPE,
        )

    return map_texts(text, predict_batch, _PREDICTION_TYPE)
