"""Unsupervised topic modeling for a corpus without topic labels.

Each text is converted to hashed term counts, then to standardized residuals against the expected term frequencies.
The residuals are projected onto their principal axes, as in correspondence analysis, and clustered with spherical
k-means. Each language is clustered separately, since the clusters would otherwise just be the languages.
Every step is a sum over all documents, so the driver holds only a few small matrices per language.

Each language's model is a weight matrix (hash buckets by topics) that term counts are multiplied by to score topics.
"""

from collections.abc import Callable, Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from linkloom.llm.batches import map_texts, find_run_starts
from linkloom.llm.text import Pieces
from linkloom.operators.sizing import estimate_bytes, repartition_for_parallelism
from linkloom.workspace import materialized_briefly

N_HASH_BUCKETS = 2048
MAX_SUMMARY_ROWS = 4096
ROWS_PER_TOPIC = 5
N_RESTARTS = 10
N_POWER_ITERATIONS = 12

# K-means converges once the mean cosine similarity of documents to their centroids improves by no more than this.
MIN_IMPROVEMENT = 1e-4

_BYTES_PER_TASK = 4 * 2**20
_DENSE_BATCH_ROWS = 64
_ENTRY_DTYPE = np.dtype([("cell", "<i2"), ("count", "<f4")])
_PACKED_SCHEMA = "lang STRING, data BINARY"
_UNSPACED_SCRIPTS = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]"

_ByLanguage = dict[str | None, np.ndarray]


def train_topic_model(
    docs: DataFrame,
    n_topics: int,
    text_col: str = "text",
    lang_col: str = "lang",
    max_rows: int = MAX_SUMMARY_ROWS,
) -> _ByLanguage:
    """Fit up to ``n_topics`` topics per language on the full text of all documents. Null is its own language.

    Duplicate rows each count, and texts without terms are ignored. A language gets at most one topic per five
    documents. Empty input returns an empty model. To initialize k-means, each language's documents are aggregated by
    direction into at most ``max_rows`` rows; the centroids are then refined on the individual documents.
    """
    texts = repartition_for_parallelism(
        docs.select(col(lang_col).alias("lang"), col(text_col).alias("text"))
    )
    vectorized = texts.select(
        "lang", map_texts("text", _packed_vectors, pa.binary()).alias("data")
    )
    with materialized_briefly(vectorized.filter("length(data) > 0")) as materialized:
        vectors = _coalesce_by_size(materialized)
        tf_sums = _sum_by_language(
            vectors,
            lambda _, data: np.bincount(
                *_unpack_term_frequencies(data)[1:], N_HASH_BUCKETS
            ),
        )
        if not tf_sums:
            return {}
        n_docs = {lang: round(tf_sum.sum()) for lang, tf_sum in tf_sums.items()}
        expected = {lang: tf_sum / n_docs[lang] for lang, tf_sum in tf_sums.items()}
        topic_counts = {
            lang: max(1, min(n_topics, n // ROWS_PER_TOPIC))
            for lang, n in n_docs.items()
        }
        axes = _compute_principal_axes(vectors, expected, topic_counts)
        with materialized_briefly(
            vectors.mapInArrow(partial(_project, expected, axes), _PACKED_SCHEMA)
        ) as projected:
            points = _coalesce_by_size(projected)
            centroids = _refine_centroids(
                points, _initialize_centroids(points, max_rows), n_docs
            )
    model = {}
    for lang in sorted(n_docs, key=lambda lang: (-n_docs[lang], repr(lang))):
        weights = (
            axes[lang] @ centroids[lang].T / _smoothed_std(expected[lang])[:, None]
        )
        centered_weights = (weights - expected[lang] @ weights).astype(np.float32)
        model[lang] = _align_topics(
            centered_weights, next(iter(model.values()), centered_weights)
        )
    return model


def predict_topic(
    text: Column | str, lang: Column | str, model: Mapping[str | None, np.ndarray]
) -> Column:
    """Predict a topic id from the full text, choosing the lowest id on ties.

    The result is null if the text is null, has no terms, or is in a language missing from the model.
    """

    def predict_batch(texts: pa.Array, langs: pa.Array) -> pa.Array:
        vectors = term_vectors(texts)
        topics = np.full(len(texts), -1, np.int32)
        langs = np.array(langs.to_pylist(), object)
        has_terms = np.diff(vectors.offsets) > 0
        for language in model.keys() & set(langs):
            row_idx = np.flatnonzero(has_terms & (langs == language))
            for chunk in np.array_split(row_idx, len(row_idx) // 1024 + 1):
                topics[chunk] = (
                    _to_dense(vectors.take(chunk)) @ model[language]
                ).argmax(axis=1)
        return pa.array(topics, mask=topics < 0)

    return map_texts(text, predict_batch, pa.int32(), beside=[lang])


def term_vectors(texts: pa.Array) -> pa.MapArray:
    """Count each text's terms by hash bucket. In scripts written without spaces, each character is a term."""
    if (np.frombuffer(texts.buffers()[2], np.uint8) >= 0xE0).any():
        texts = pc.replace_substring_regex(texts, _UNSPACED_SCRIPTS, r" \0 ")
    terms = Pieces.terms(texts)
    term_bytes = terms.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    buckets = (
        np.fromiter(map(xxhash.xxh3_64_intdigest, term_bytes), np.uint64)
        % N_HASH_BUCKETS
    ).astype(np.int64)
    entries = np.sort(terms.owners * N_HASH_BUCKETS + buckets[terms.codes])
    starts = find_run_starts(entries)
    offsets = (
        entries[starts]
        .searchsorted(np.arange(len(texts) + 1) * N_HASH_BUCKETS)
        .astype(np.int32)
    )
    counts = np.diff(starts, append=len(entries)).astype(np.float32)
    return pa.MapArray.from_arrays(
        offsets, (entries[starts] % N_HASH_BUCKETS).astype(np.int16), counts
    )


def _packed_vectors(texts: pa.Array) -> pa.Array:
    """Serialize term vectors to binary, which is much cheaper to scan repeatedly than a map column."""
    vectors = term_vectors(texts)
    entries = np.rec.fromarrays(
        [vectors.keys.to_numpy(), vectors.items.to_numpy()], dtype=_ENTRY_DTYPE
    )
    return _pack(entries, vectors.offsets.to_numpy())


def _pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values.tobytes()),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _coalesce_by_size(df: DataFrame) -> DataFrame:
    return df.coalesce(estimate_bytes(df) // _BYTES_PER_TASK + 1)


def _iter_language_batches(
    batches: Iterator[pa.RecordBatch], batch_size: int
) -> Iterator[tuple[str | None, list[bytes]]]:
    for batch in batches:
        langs = batch["lang"].dictionary_encode(null_encoding="encode")
        for code, lang in enumerate(langs.dictionary.to_pylist()):
            rows = (
                batch["data"]
                .filter(pc.equal(langs.indices, code))
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            yield from (
                (lang, rows[start : start + batch_size])
                for start in range(0, len(rows), batch_size)
            )


def _sum_by_language(
    df: DataFrame,
    map_fn: Callable[[str | None, list[bytes]], np.ndarray],
    batch_size: int = _DENSE_BATCH_ROWS,
) -> _ByLanguage:
    """Apply ``map_fn`` to batches of up to ``batch_size`` rows and return the flattened sum for each language."""

    def sum_partition(
        batch_fn: Callable, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        sums = {}
        for lang, data in _iter_language_batches(batches, batch_size):
            sums[lang] = sums.get(lang, 0.0) + batch_fn(lang, data)
        for lang, total in sums.items():
            yield pa.record_batch(
                {"lang": pa.array([lang], pa.string()), "data": [total.tobytes()]}
            )

    partials = df.mapInArrow(
        partial(sum_partition, map_fn), _PACKED_SCHEMA
    ).repartition("lang")
    totals = partials.mapInArrow(
        partial(sum_partition, lambda _, data: _unpack_matrix(data).sum(axis=0)),
        _PACKED_SCHEMA,
    )
    return {lang: np.frombuffer(data).copy() for lang, data in totals.collect()}


def _unpack_matrix(data: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(data)).reshape(len(data), -1)


def _unpack_term_frequencies(
    data: list[bytes],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, hash bucket and relative term frequency of each entry in the packed vectors."""
    entries = np.frombuffer(b"".join(data), _ENTRY_DTYPE)
    row_idx = np.repeat(
        np.arange(len(data)), [len(row) // _ENTRY_DTYPE.itemsize for row in data]
    )
    return (
        row_idx,
        entries["cell"].astype(int),
        entries["count"] / np.bincount(row_idx, entries["count"])[row_idx],
    )


def _smoothed_std(expected: np.ndarray) -> np.ndarray:
    # Smoothing prevents a term that occurs in only one text from dominating.
    return np.sqrt(expected + 0.1 / N_HASH_BUCKETS)


def _standardized_residuals(data: list[bytes], expected: np.ndarray) -> np.ndarray:
    row_idx, buckets, frequencies = _unpack_term_frequencies(data)
    std = _smoothed_std(expected)
    residuals = np.tile(-expected / std, len(data))
    residuals[row_idx * N_HASH_BUCKETS + buckets] = (
        frequencies - expected[buckets]
    ) / std[buckets]
    return residuals.reshape(-1, N_HASH_BUCKETS)


def _compute_principal_axes(
    vectors: DataFrame, expected: _ByLanguage, n_axes: Mapping[str | None, int]
) -> _ByLanguage:
    """Compute ``n_axes[lang]`` principal axes per language by power iteration over the L2-normalized residuals."""

    def power_step(
        axes: _ByLanguage, lang: str | None, data: list[bytes]
    ) -> np.ndarray:
        residuals = _standardized_residuals(data, expected[lang])
        return (
            residuals
            @ axes[lang]
            / np.maximum(np.vecdot(residuals, residuals), 1e-18)[:, None]
        ).T @ residuals

    axes = {
        lang: np.random.default_rng(0).standard_normal((N_HASH_BUCKETS, n))
        for lang, n in n_axes.items()
    }
    for _ in range(N_POWER_ITERATIONS):
        products = _sum_by_language(vectors, partial(power_step, axes))
        axes = {
            lang: np.linalg.qr(product.reshape(-1, N_HASH_BUCKETS).T).Q
            for lang, product in products.items()
        }
    return axes


def _project(
    expected: _ByLanguage, axes: _ByLanguage, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for lang, data in _iter_language_batches(batches, _DENSE_BATCH_ROWS):
        points = _normalize_rows(
            _standardized_residuals(data, expected[lang]) @ axes[lang]
        )
        packed = _pack(points, np.arange(len(points) + 1) * points.shape[1])
        yield pa.record_batch(
            {"lang": pa.array([lang] * len(data), pa.string()), "data": packed}
        )


def _initialize_centroids(points: DataFrame, max_rows: int) -> _ByLanguage:
    """Bucket points by random-hyperplane LSH, then return the best of several k-means runs on the bucket sums."""
    n_planes = max_rows.bit_length() - 1

    def sum_by_lsh_bucket(_: str | None, data: list[bytes]) -> np.ndarray:
        vectors = _unpack_matrix(data)
        sign_bits = (
            vectors
            @ np.random.default_rng(0).standard_normal((vectors.shape[1], n_planes))
            > 0
        )
        return _sum_rows_by_group(
            vectors, sign_bits @ 2 ** np.arange(n_planes), 2**n_planes
        )

    def fit_best_centroids(sums: np.ndarray) -> np.ndarray:
        rng = np.random.default_rng(0)
        candidates = (
            _spherical_k_means(sums, sums.shape[1], rng) for _ in range(N_RESTARTS)
        )
        return max(
            candidates, key=lambda centroids: (sums @ centroids.T).max(axis=1).sum()
        )

    summaries = _sum_by_language(points, sum_by_lsh_bucket, MAX_SUMMARY_ROWS)
    return {
        lang: fit_best_centroids(sums.reshape(2**n_planes, -1))
        for lang, sums in summaries.items()
    }


def _refine_centroids(
    points: DataFrame, initial: _ByLanguage, n_docs: Mapping[str | None, int]
) -> _ByLanguage:
    """Run spherical k-means iterations until no language improves by more than ``MIN_IMPROVEMENT``."""

    def sum_by_cluster(
        centroids: _ByLanguage, lang: str | None, data: list[bytes]
    ) -> np.ndarray:
        vectors = _unpack_matrix(data)
        return _sum_rows_by_group(
            vectors, (vectors @ centroids[lang].T).argmax(axis=1), len(centroids[lang])
        )

    centroids = dict(initial)
    scores = dict.fromkeys(initial, -np.inf)
    improved = True
    while improved:
        improved = False
        for lang, flat_sums in _sum_by_language(
            points, partial(sum_by_cluster, centroids), MAX_SUMMARY_ROWS
        ).items():
            sums = flat_sums.reshape(centroids[lang].shape)
            score = np.linalg.norm(sums, axis=1).sum() / n_docs[lang]
            improved |= score > scores[lang] + MIN_IMPROVEMENT
            centroids[lang], scores[lang] = _normalize_rows(sums), score
    return centroids


def _sum_rows_by_group(
    rows: np.ndarray, groups: np.ndarray, n_groups: int
) -> np.ndarray:
    return np.column_stack([np.bincount(groups, column, n_groups) for column in rows.T])


def _align_topics(weights: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Greedily reorder topics to match those of a language with more documents. Relies on terms the two share."""
    n_topics = weights.shape[1]
    similarity = reference[:, :n_topics].T @ weights
    order = np.zeros(n_topics, int)
    for _ in range(n_topics):
        reference_topic, topic = np.unravel_index(similarity.argmax(), similarity.shape)
        order[reference_topic] = topic
        similarity[reference_topic], similarity[:, topic] = -np.inf, -np.inf
    return weights[:, order]


def _spherical_k_means(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Fit unit-length centroids, weighting each point by its norm.

    Seeding follows k-means++: points are sampled by weight and by distance from the centroids already chosen.
    """
    weights = np.linalg.norm(points, axis=1) + 1e-18
    centroids = _normalize_rows(rng.choice(points, 1, p=weights / weights.sum()))
    while len(centroids) < n_clusters:
        distances = np.maximum(
            weights - (points @ centroids.T).max(axis=1), 1e-9 * weights
        )
        centroids = _normalize_rows(
            np.vstack([centroids, rng.choice(points, p=distances / distances.sum())])
        )
    score = -np.inf
    while (similarity := points @ centroids.T).max(
        axis=1
    ).sum() > score + 1e-5 * weights.sum():
        score = similarity.max(axis=1).sum()
        centroids = _normalize_rows(
            _sum_rows_by_group(points, similarity.argmax(axis=1), n_clusters)
        )
    return centroids


def _to_dense(vectors: pa.MapArray) -> np.ndarray:
    rows = np.zeros((len(vectors), N_HASH_BUCKETS), np.float32)
    rows[
        np.repeat(np.arange(len(rows)), np.diff(vectors.offsets)),
        vectors.keys.to_numpy(),
    ] = vectors.items.to_numpy()
    return rows


def _normalize_rows(rows: np.ndarray) -> np.ndarray:
    rows /= np.maximum(np.sqrt(np.einsum("ij,ij->i", rows, rows)), 1e-9)[:, None]
    return rows
