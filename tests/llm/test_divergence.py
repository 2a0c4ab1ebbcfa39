"""Test the source audit and its iceberg query for frequent terms against a pure-Python reference."""

import re
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from linkloom.llm import divergence, iceberg, jobs, sql
from linkloom.llm.divergence import audit_sources
from linkloom.llm.iceberg import Cells, count_frequent_terms
from linkloom.workspace import create_small_df
from tests.compare import collect_multiset
from tests.conftest import settings
from tests.llm.helpers import assert_matches_sql, generate_text

SCHEMA = "lang STRING, source STRING, text STRING"


def extract_terms(text):
    return [
        term.encode().lower()
        for term in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    ]


def get_frequent_terms(rows, min_docs):
    doc_frequencies = Counter(
        (lang or "", term)
        for lang, _, text in rows
        for term in set(extract_terms(text))
    )
    return {key for key, n in doc_frequencies.items() if n >= min_docs}


def build_reference_audit(rows, min_docs=3, smoothing=1, n_terms=200):
    counts = defaultdict(lambda: defaultdict(Counter))
    frequent_terms = get_frequent_terms(rows, min_docs)
    report = Counter()
    for lang, source, text in rows:
        counts[lang or ""][source or ""].update(extract_terms(text))

    def compute_distribution(lang, term_counts):
        smoothed = {
            term: term_counts[term] + smoothing
            for term_lang, term in frequent_terms
            if term_lang == lang
        }
        total = sum(smoothed.values())
        return {term: 1 + 10**9 * n // total for term, n in smoothed.items()}

    for lang, sources in counts.items():
        lang_dist = compute_distribution(lang, sum(sources.values(), Counter()))
        source_dists = {
            source: compute_distribution(lang, term_counts)
            for source, term_counts in sources.items()
        }
        for source, p in source_dists.items():
            pair_scores = {
                other.encode(): sum((p[t] - q[t]) ** 2 // q[t] for t in p)
                for other, q in source_dists.items()
            }
            del pair_scores[source.encode()]
            term_scores = {
                t: (p[t] - q) ** 2 // q
                for t, q in lang_dist.items()
                if sources[source][t] and p[t] > q
            }
            for section, scores, limit in (
                ("pair", pair_scores, None),
                ("term", term_scores, n_terms),
            ):
                ranked = sorted((-score, item) for item, score in scores.items())[
                    :limit
                ]
                for rank, (score, item) in enumerate(ranked, 1):
                    report[lang, source, section, item.decode(), -score, rank] += 1
    return report


def generate_shared_prefix_rows(n_rows, n_sources):
    """Generate rows from a few syllables, so many terms are prefixes of others and prefixes split multibyte characters."""
    rng = Random(n_rows)

    def generate_document():
        terms = (
            "".join(rng.choices(["a", "Ab", "é", "水𐐨", "É"], k=rng.randint(1, 9)))
            for _ in range(25)
        )
        return "".join(term + rng.choice(" 1_\n[@`{") for term in terms)

    sources = [f"s{int(rng.random() ** 2 * n_sources)}" for _ in range(n_rows)]
    return [
        (rng.choice(["en", "en", "de"]), source, generate_document())
        for source in sources
    ]


@pytest.fixture
def small_batches(spark, monkeypatch):
    monkeypatch.setattr(iceberg, "TEXT_BYTES_AT_ONCE", 2000)
    monkeypatch.setattr(iceberg, "CELLS_PER_TASK", 150)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        yield


@pytest.mark.parametrize("min_docs", [1, 4])
def test_refinement_keeps_exactly_the_frequent_terms(spark, small_batches, min_docs):
    rows = generate_shared_prefix_rows(150, 2) + [
        ("en", "s0", "x" * length) for length in (3, 4, 8, 63, 64, 65) for _ in range(4)
    ]
    rows += [("en", "s0", f"{'y' * 40}{letter}") for letter in "abcde"] + [
        ("de", "s0", "often " * 50)
    ]
    actual = Counter()
    for block in count_frequent_terms(
        create_small_df(spark, rows, SCHEMA), min_docs
    ).collect():
        cells = Cells.unpack([pa.scalar(block.cells)])
        actual.update(
            (block.lang, term) for term in set(cells.terms.take(cells.term).to_pylist())
        )
    assert actual == Counter(get_frequent_terms(rows, min_docs))


def test_refinement_stops_early_for_rare_prefixes(monkeypatch):
    widths = []
    original_next_width = iceberg._next_width
    monkeypatch.setattr(
        iceberg,
        "_next_width",
        lambda width: widths.append(width) or original_next_width(width),
    )
    texts = [f"the {letter * 5000} common{letter * 5000}" for letter in "abcdefgh"]
    frequent_cells = Cells.of_texts(
        pa.record_batch({"source": ["web"] * 8, "text": texts, "row_no": range(8)})
    ).refined(6, 3)
    assert frequent_cells.terms.take(frequent_cells.term).to_pylist() == [b"the"] * 8
    assert widths == [6, 9]
    assert frequent_cells.condensed(3).count.tolist() == [1, 1, 6]


def test_partitioned_audit_matches_reference(
    spark, as_if_large, small_batches, monkeypatch
):
    monkeypatch.setattr(divergence, "MATRIX_CELLS", 30)
    rows = generate_shared_prefix_rows(120, 10)
    audit_df = audit_sources(
        create_small_df(spark, rows, SCHEMA), min_docs=2, smoothing=2, n_terms=5
    )
    assert collect_multiset(audit_df) == build_reference_audit(rows, 2, 2, 5)


def test_handles_edge_case_rows(spark):
    rows = [("en", "web", "b a c")] * 3 + [
        ("en", "mute", None),
        ("en", None, "z " * 4),
        ("en", "", "Z"),
    ]
    rows += [
        ("en", "long", f"{generate_text(0, 60_000)} z"),
        (None, "web", "one"),
        ("", "news", "12 !"),
        ("solo", "web", ""),
    ]
    docs_df = create_small_df(spark, rows, "tongue STRING, site STRING, body STRING")
    docs_df = docs_df.selectExpr(
        "*", "1 AS lang", "2 AS term", "3 AS row_no", "4 AS count"
    )
    actual = collect_multiset(audit_sources(docs_df, "body", "tongue", "site"))
    assert actual == build_reference_audit(rows)
    assert actual["", "web", "pair", "news", 0, 1] == 1
    assert sorted(
        (row[5], row[3]) for row in actual if row[1:3] == ("web", "term")
    ) == [(1, "a"), (2, "b"), (3, "c")]


def test_term_probabilities_stay_exact_for_large_counts():
    count = 7 * 10**13 + 1
    total = 9 * 10**14 + 7
    vocab_size = 10**9
    scorer = divergence._LanguageScorer(
        "en", pa.array(["web"]), np.array([total]), vocab_size, smoothing=1
    )
    assert scorer.shares(np.array([count]), scorer.totals).tolist() == [
        1 + 10**9 * (count + 1) // (total + vocab_size)
    ]


def test_job_matches_sql(spark, sample_dir):
    assert_matches_sql(
        jobs.source_divergence(spark, sample_dir), sample_dir, sql.SOURCE_DIVERGENCE
    )
