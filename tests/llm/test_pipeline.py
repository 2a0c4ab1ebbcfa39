"""Tests for the corpus pipeline on synthetic cases, and for every job on empty tables."""

from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from linkloom.llm import jobs
from linkloom.llm.tables import read_table
from linkloom.workspace import materialize, get_shared_dir
from tests.compare import collect_multiset
from tests.llm.helpers import (
    index_by_key,
    replace_words,
    generate_text,
    read_table_by_key,
    words,
    write_corpus,
)

CLEAN = range(200)
JUNK = range(200, 260)
COPIES = range(300, 320)
LEAKS = range(400, 410)
CONFLICTING_COLUMNS = [
    "score",
    "component_id",
    "selected",
    "topic",
    "n_tokens",
    "shard",
    "_salt",
    "row",
]


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory):
    texts = {n: generate_text(n, 120) + " a" * (n > 100) for n in CLEAN}
    # Simulate low-quality documents by deliberately corrupting synthetic text.
    texts |= {n: generate_text(n, 120).replace(" ", "$$$ ") for n in JUNK}
    texts |= {
        n: replace_words(words(n % 5, 120), [n % 120] * (n % 2), n) for n in COPIES
    }
    texts |= {
        n: f"{generate_text(n, 100)} {replace_words(words('item', 20), [n % 20], n)}"
        for n in LEAKS
    }
    rows = [
        (n, text, ["en", "en", "de", None][n % 4], ["web", "web", None][n % 3], None)
        for n, text in texts.items()
    ]
    return write_corpus(
        tmp_path_factory.mktemp("planted"),
        documents=[
            *rows,
            rows[7],
            (None, generate_text("nameless", 120), None, None, None),
        ],
        labels=[(n, int(n in CLEAN)) for n in range(0, 260, 2)],
        benchmark=[(1, generate_text("item", 20)), (2, None), (3, "A")],
    )


def test_each_stage_removes_expected_documents(spark, planted_dir):
    docs = read_table(spark, planted_dir, "documents").selectExpr(
        "*", *(f"'own' AS {name}" for name in CONFLICTING_COLUMNS)
    )
    columns, ids_by_stage = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, planted_dir))
        ids_by_stage[name] = Counter(row.doc_id for row in docs.collect())
    assert ids_by_stage["quality"] == Counter([*CLEAN, *COPIES, *LEAKS, 7, None])
    assert ids_by_stage["near_duplicates"] == Counter([*CLEAN, *LEAKS])
    assert ids_by_stage["decontamination"] == Counter(CLEAN)
    assert (
        ids_by_stage["mixing"] < Counter(CLEAN)
        and 95 < ids_by_stage["mixing"].total() < 145
    )
    assert ids_by_stage["sharding"] == ids_by_stage["mixing"]
    assert all(
        (row[name] == "own") == (name != "shard")
        for row in docs.collect()
        for name in CONFLICTING_COLUMNS
    )


def test_stages_handle_long_texts_and_duplicate_rows(spark, tmp_path):
    long_row = (1, generate_text(1, 60_000), "en", "web", None)
    rows = [
        long_row,
        long_row,
        (2, "b", "en", "web", None),
        (2, "a", "en", "web", None),
    ]
    corpus_dir = write_corpus(
        tmp_path, documents=rows, benchmark=[(1, " ".join(words(1, 60_000)[-13:]))]
    )
    docs = read_table(spark, corpus_dir, "documents")
    rows_by_stage = {
        name: collect_multiset(stage(spark, docs, corpus_dir).select(docs.columns))
        for name, stage in corpus_pipeline.STAGES
    }
    assert rows_by_stage["quality"] == rows_by_stage["sharding"] == Counter(rows)
    assert rows_by_stage["near_duplicates"] == Counter([long_row, rows[3]])
    assert rows_by_stage["decontamination"] == Counter(rows[2:])
    assert (
        rows_by_stage["mixing"][long_row] in (0, 2)
        and rows_by_stage["mixing"][rows[2]] == rows_by_stage["mixing"][rows[3]]
    )


def list_scratch_files(spark):
    return set(Path(urlparse(get_shared_dir(spark)).path).glob("table-*/*.parquet"))


def test_pipeline_end_to_end(spark, sample_dir):
    existing_files = list_scratch_files(spark)
    actual = index_by_key(corpus_pipeline.run(spark, sample_dir))
    docs = read_table_by_key(sample_dir, "documents")
    assert all(row.items() >= docs[doc_id].items() for doc_id, row in actual.items())
    assert len({row["text"] for row in actual.values()}) == len(actual) > len(docs) / 3
    counts = Counter(row["shard"] for row in actual.values())
    assert len(counts) == 16 and max(counts.values()) - min(counts.values()) <= 1
    assert not any(
        "text" in pq.read_schema(file).names
        for file in list_scratch_files(spark) - existing_files
    )


def test_stages_handle_null_and_empty_texts(spark, tmp_path):
    corpus_dir = write_corpus(
        tmp_path, documents=[(1, None, None, None, None), (2, "", "en", "web", 0)]
    )
    docs = read_table(spark, corpus_dir, "documents")
    counts = {
        name: stage(spark, docs, corpus_dir).count()
        for name, stage in corpus_pipeline.STAGES
    }
    assert counts == {
        "quality": 2,
        "near_duplicates": 2,
        "decontamination": 2,
        "mixing": 0,
        "sharding": 2,
    }


@pytest.mark.parametrize(
    "job",
    [
        corpus_pipeline.run,
        jobs.page_texts,
        jobs.license_scan,
        jobs.token_counts,
        jobs.benchmark_overlaps,
        jobs.exact_duplicates,
        jobs.quality_scores,
        jobs.languages,
        jobs.shard_manifest,
        jobs.near_duplicates,
        jobs.source_mixture,
        jobs.source_divergence,
        jobs.chat_texts,
        jobs.embedding_clusters,
    ],
)
def test_jobs_return_no_rows_for_empty_tables(spark, tmp_path, job):
    assert job(spark, write_corpus(tmp_path)).collect() == []


def test_mixing_assigns_topics_for_rare_languages(spark, monkeypatch):
    monkeypatch.setattr(
        corpus_pipeline,
        "draw_mixture",
        lambda df: df.selectExpr("*", "topic >= 0 AS selected"),
    )
    docs = spark.range(20_000).selectExpr(
        "id AS doc_id",
        "'plain words' AS text",
        "concat('lang', least(id, 12)) AS lang",
        "'web' AS source",
    )
    assert corpus_pipeline.mix_to_targets(spark, docs, "").count() == 20_000
