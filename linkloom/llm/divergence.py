"""Measure how term distributions diverge between the sources of a corpus, per language.

Every vocabulary term has a smoothed probability ``p``, in integer billionths, for each source and for its language
overall. Compared with a reference probability ``q``, it contributes ``floor((p - q)**2 / q)`` to Pearson's
chi-squared divergence. All arithmetic is on integers, so the result doesn't depend on summation order.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.pandas.types import from_arrow_schema

from linkloom.llm.batches import find_run_starts, sanitize_text
from linkloom.llm.iceberg import Cells, count_frequent_terms
from linkloom.operators.joins import lookup_join
from linkloom.operators.ordering import top_per_group
from linkloom.workspace import freeing_shuffles, materialize

SCALE = 10**9

# Approximate number of (term, source) probabilities held in memory at a time.
MATRIX_CELLS = 2**16

_GROUP_KEYS = ["lang", "source"]
_FINDING_SCHEMA = pa.schema(
    dict.fromkeys(["lang", "source", "part", "item"], pa.string())
    | {"value": pa.int64()}
)


def audit_sources(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    source_col: str = "source",
    min_docs: int = 3,
    smoothing: int = 1,
    n_terms: int = 200,
) -> DataFrame:
    """Return ``(lang, source, part, item, value, rank)`` per language and source, including those with no terms.

    Rows where ``part`` is ``pair`` give the source's divergence from each other source in the language. Rows where
    it is ``term`` give the source's ``n_terms`` most overrepresented terms relative to the language overall.
    Ranks start at 1 in descending order of value, with ties broken by the item's UTF-8 bytes.

    A language's vocabulary is the terms that occur in at least ``min_docs`` of its documents, and ``smoothing`` is
    added to every count. If the vocabulary is empty, its divergences are 0. Each row is a document, so duplicate
    rows are counted separately. A null text, language or source is treated as the empty string. Texts are never
    truncated, other columns are ignored, and empty input yields an empty result.
    """
    if min_docs < 1 or smoothing < 1:
        raise ValueError("The threshold and the smoothing must be at least 1")
    column_mapping = {"lang": lang_col, "source": source_col, "text": text_col}
    texts = docs.select(
        *(
            sanitize_text(input_col).alias(name)
            for name, input_col in column_mapping.items()
        )
    )
    with freeing_shuffles(docs.sparkSession):
        blocks = count_frequent_terms(texts, min_docs)
        lang_totals = materialize(_compute_language_totals(texts, blocks))
        # Add one row with null cells per language, so that languages with no terms are still reported.
        with_totals = lookup_join(
            blocks.select("lang", "cells"), lang_totals, "lang"
        ).unionByName(lang_totals, True)
        score = partial(
            _score_blocks,
            smoothing=smoothing,
            n_terms=n_terms,
            matrix_cells=MATRIX_CELLS,
        )
        findings = materialize(
            with_totals.mapInArrow(score, from_arrow_schema(_FINDING_SCHEMA))
        )
    order = "value DESC, item"
    pairs = (
        findings.where("part = 'pair'")
        .groupBy(*_GROUP_KEYS, "part", "item")
        .agg(expr("sum(value) AS value"))
    )
    pairs = pairs.withColumn(
        "rank", expr(f"row_number() OVER (PARTITION BY lang, source ORDER BY {order})")
    )
    terms = top_per_group(findings.where("part = 'term'"), _GROUP_KEYS, order, n_terms)
    return pairs.union(terms.withColumn("rank", col("rank").cast("int")))


def _compute_language_totals(texts: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return each language's vocabulary size (``n_kept``) and total term count per source (``totals``)."""
    source_totals = (
        blocks.selectExpr(
            "lang", "n_terms", "posexplode(totals) AS (place, source, total)"
        )
        .selectExpr(*_GROUP_KEYS, "total", "if(place = 0, n_terms, 0) AS n_terms")
        .union(texts.selectExpr(*_GROUP_KEYS, "0", "0"))
        .groupBy(_GROUP_KEYS)
        .agg(expr("sum(total) AS total"), expr("sum(n_terms) AS n_terms"))
    )
    return source_totals.groupBy("lang").agg(
        expr("sum(n_terms) AS n_kept"),
        expr("map_from_entries(collect_list((source, total))) AS totals"),
    )


def _score_blocks(
    batches: Iterator[pa.RecordBatch], smoothing: int, n_terms: int, matrix_cells: int
) -> Iterator[pa.RecordBatch]:
    """Score each block, emitting only its partial sums and top terms.

    A block holds all the counts for its terms, so it can be scored locally.
    """
    for row in (row for batch in batches for row in batch.to_struct_array()):
        sources, totals = row["totals"].values.flatten()
        scorer = _LanguageScorer(
            row["lang"].as_py(),
            sources,
            totals.to_numpy(),
            row["n_kept"].as_py(),
            smoothing,
        )
        if row["cells"].is_valid:
            cells = Cells.unpack([row["cells"]])
            source = pc.index_in(cells.sources, sources).to_numpy()[cells.source]
            yield scorer.overused_terms(cells, source, n_terms)
            yield from scorer.pairs(scorer.corrections(cells, source, matrix_cells))
        else:
            yield from scorer.pairs(
                scorer.n_kept * _chi_square_term(p, scorer.unused)
                for p in scorer.unused
            )


@dataclass(frozen=True)
class _LanguageScorer:
    """Computes a language's divergences as a zero-count baseline plus a correction for each block's terms.

    The methods take a block's cells, sorted by term, and each cell's index into ``sources``.
    """

    name: str
    sources: pa.Array
    totals: np.ndarray
    n_kept: int
    smoothing: int

    @property
    def unused(self) -> np.ndarray:
        return self.shares(np.zeros_like(self.totals), self.totals)

    def shares(self, counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
        """Return scaled, smoothed probabilities, using Python integers if a large corpus would overflow int64."""
        dtype = (
            np.int64 if (int(counts.max()) + self.smoothing) * SCALE < 2**63 else object
        )
        denominator = np.maximum(totals + self.smoothing * self.n_kept, 1)
        return (
            1
            + (counts.astype(dtype) + self.smoothing)
            * SCALE
            // denominator.astype(dtype)
        ).astype(np.int64)

    def overused_terms(
        self, cells: Cells, source: np.ndarray, n_terms: int
    ) -> pa.RecordBatch:
        lang_counts = np.zeros(len(cells.terms), np.int64)
        np.add.at(lang_counts, cells.term, cells.count)
        p = self.shares(cells.count, self.totals[source])
        q = self.shares(lang_counts, self.totals.sum(keepdims=True))[cells.term]
        scored = pa.record_batch(
            {
                "source": source,
                "value": _chi_square_term(p, q),
                "item": cells.terms.take(cells.term),
            }
        )
        scored = scored.filter(p > q).sort_by(
            [("source", "ascending"), ("value", "descending"), ("item", "ascending")]
        )
        source_indices = scored["source"].to_numpy()
        top_terms = scored.filter(
            np.arange(len(source_indices)) - source_indices.searchsorted(source_indices)
            < n_terms
        )
        return self._findings(
            top_terms["source"],
            "term",
            top_terms["item"].cast(pa.string()),
            top_terms["value"],
        )

    def corrections(
        self, cells: Cells, source: np.ndarray, matrix_cells: int
    ) -> Iterator[np.ndarray]:
        """Yield the block's corrections to the pairwise baseline divergences, one row per source."""
        baseline = self.unused
        p = self.shares(cells.count, self.totals[source])
        term_starts = find_run_starts(cells.term)
        chunk_size = max(1, matrix_cells // len(baseline))
        term_offsets = np.repeat(
            np.arange(len(term_starts)) % chunk_size,
            np.diff(term_starts, append=len(p)),
        )
        for source_batch in np.split(
            np.arange(len(baseline)), range(chunk_size, len(baseline), chunk_size)
        ):
            sums = -len(term_starts) * _chi_square_term(
                baseline[source_batch, None], baseline
            )
            for chunk in np.split(
                np.arange(len(p)), term_starts[chunk_size::chunk_size]
            ):
                probs = np.repeat(
                    baseline[:, None], term_offsets[chunk[-1]] + 1, axis=1
                )
                probs[source[chunk], term_offsets[chunk]] = p[chunk]
                sums += [
                    _chi_square_term(probs[source_index], probs).sum(axis=1)
                    for source_index in source_batch
                ]
            yield from sums

    def pairs(self, rows: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        for source_index, values in enumerate(rows):
            other_indices = np.delete(np.arange(len(values)), source_index)
            yield self._findings(
                np.full_like(other_indices, source_index),
                "pair",
                self.sources.take(other_indices),
                values[other_indices],
            )

    def _findings(
        self, source: np.ndarray, part: str, items: pa.Array, values: np.ndarray
    ) -> pa.RecordBatch:
        lang, parts = (pa.repeat(text, len(items)) for text in (self.name, part))
        return pa.record_batch(
            [lang, self.sources.take(source), parts, items, values],
            schema=_FINDING_SCHEMA,
        )


def _chi_square_term(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q
