"""Tests for consistent hashing with bounded loads: shard balance, row reassignment, and output files."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import xxhash64

from linkloom.llm import jobs
from linkloom.llm.sharding import HashRing, _build_virtual_nodes, assign_shards
from linkloom.workspace import create_small_df
from tests.compare import collect_multiset
from tests.llm.helpers import (
    index_by_key,
    generate_text,
    read_table_by_key,
    write_corpus,
)


def assert_slots_are_contiguous(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row["shard"]].append(row["slot"])
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.fixture(scope="module")
def numbered(spark):
    ids = spark.range(6003).toDF("doc_id")
    return ids.withColumn("point", xxhash64("doc_id")).withColumn(
        "priority", xxhash64("point")
    )


def test_assigns_rows_to_next_shard_with_capacity(numbered):
    actual = index_by_key(assign_shards(numbered, 5, virtual_nodes=4))
    ring = list(
        zip(*(part.tolist() for part in _build_virtual_nodes(5, 4)), strict=True)
    )
    remaining_capacity = [1201, 1201, 1201, 1200, 1200]
    full_shards = set()
    expected = {}
    pending_rows = sorted(actual.values(), key=lambda row: row["priority"])
    while pending_rows:
        skipped_shards = set(full_shards)
        for row in pending_rows:
            successors = [node for node in ring if node[0] >= row["point"]] + ring
            shard = next(
                shard for _, shard in successors if shard not in skipped_shards
            )
            if remaining_capacity[shard]:
                remaining_capacity[shard] -= 1
                expected[row["doc_id"]] = shard
            else:
                full_shards.add(shard)
        pending_rows = [row for row in pending_rows if row["doc_id"] not in expected]
    assert {doc_id: row["shard"] for doc_id, row in actual.items()} == expected
    assert_slots_are_contiguous(actual.values())


def test_adding_a_shard_reassigns_few_rows(numbered):
    before, after = (index_by_key(assign_shards(numbered, n)) for n in (8, 9))
    moved = [
        row for doc_id, row in after.items() if row["shard"] != before[doc_id]["shard"]
    ]
    assert len(moved) < 1.35 * len(after) / 9


def test_unbounded_ring_only_reassigns_keys_to_new_shard():
    points = np.random.default_rng(0).integers(-(2**63), 2**63, 5000)
    before = HashRing(16).successors(points)
    after = HashRing(17).successors(points)
    assert set(after[before != after]) == {16}


def test_balances_weighted_load_and_splits_hot_key(spark, as_if_large):
    docs = spark.range(3000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, -1, id % 500) AS family", "id % 97 + 1 AS size"
    )
    rows = index_by_key(
        assign_shards(docs, 6, key="family", weight="size", slack=0.02)
    ).values()
    loads, shards_by_key = Counter(), defaultdict(set)
    for row in rows:
        loads[row["shard"]] += row["size"]
        shards_by_key[row["family"]].add(row["shard"])
    assert max(loads.values()) < 1.02 * loads.total() / 6 + 98
    assert len(shards_by_key.pop(-1)) == 6
    assert all(len(shards) == 1 for shards in shards_by_key.values())
    assert_slots_are_contiguous(rows)


def test_colocates_duplicate_texts_and_balances_row_counts(spark, tmp_path):
    long_text = generate_text(0, 100_000)
    group_sizes = {
        None: 3,
        "": 2,
        long_text: 2,
        "a": 20,
        "b": 15,
        "c": 12,
        **{f"copy {n}": 2 + n % 3 for n in range(70)},
    }
    texts = [
        *(text for text, size in group_sizes.items() for _ in range(size)),
        *map(str, range(60)),
    ]
    corpus_dir = write_corpus(
        tmp_path,
        documents=[(n, text, None, None, None) for n, text in enumerate(texts)],
    )
    actual = index_by_key(jobs.shard_manifest(spark, corpus_dir))
    assert len(
        {(text or "", actual[n]["shard"]) for n, text in enumerate(texts)}
    ) == len(set(texts) - {None})
    assert (
        sorted(Counter(row["shard"] for row in actual.values()).values())
        == [20] * 13 + [21] * 3
    )
    digests = [(actual[n]["size"], actual[n]["text_crc32"]) for n in (0, 5)]
    assert digests == [(1, 0), (len(long_text) + 1, zlib.crc32(long_text.encode()))]
    assert_slots_are_contiguous(actual.values())


def test_handles_edge_case_rows(spark):
    rows = [(1, "a"), (1, "a"), (None, None), (2, None), (3, "")]
    docs = create_small_df(spark, rows, "doc_id BIGINT, text STRING")
    docs = docs.selectExpr("*", "'x' AS Shard", "7 AS row", "8 AS point", "9 AS `a.b`")
    result = assign_shards(docs, 16, key="text")
    assert result.columns == ["doc_id", "text", "row", "point", "a.b", "shard", "slot"]
    assert collect_multiset(result.drop("shard", "slot")) == Counter(
        (*row, 7, 8, 9) for row in rows
    )
    assigned_rows = result.toArrow().to_pylist()
    assert sorted(Counter(row["shard"] for row in assigned_rows).values()) == [
        1,
        1,
        1,
        2,
    ]
    assert_slots_are_contiguous(assigned_rows)


def test_shard_manifest_job(spark, sample_dir, tmp_path):
    actual = index_by_key(jobs.shard_manifest(spark, sample_dir, str(tmp_path)))
    texts = {
        doc_id: doc["text"].encode()
        for doc_id, doc in read_table_by_key(sample_dir, "documents").items()
    }
    assert {
        doc_id: (row["size"], row["text_crc32"]) for doc_id, row in actual.items()
    } == {doc_id: (len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()}
    counts = Counter(row["shard"] for row in actual.values())
    assert sorted(counts) == list(range(16))
    assert max(counts.values()) - min(counts.values()) <= 1
    assert_slots_are_contiguous(actual.values())
    slots_per_file = [
        pq.ParquetFile(file).read()["slot"].to_pylist()
        for file in tmp_path.glob("*/shard=*/*.parquet")
    ]
    assert sum(map(len, slots_per_file)) == len(texts)
    assert all(slots == sorted(slots) for slots in slots_per_file)
