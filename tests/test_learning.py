"""Tests for the trained models: output invariants on any wiki and held-out quality on the sample wiki."""

import math
import random
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from linkloom.learning import title_matching
from linkloom.operators import title_search
from linkloom.workspace import create_small_df
from tests.brute_force import Graph
from tests.compare import collect_multiset


@pytest.fixture(scope="module")
def sample(sample_dir):
    return Graph.of(sample_dir)


def read_quality_metrics(out_dir):
    [metrics] = [
        row
        for path in out_dir.glob("*/quality/v*/*.parquet")
        for row in pq.read_table(path).to_pylist()
    ]
    return metrics


def validate_suggestions(suggestions_df, graph):
    rows_by_source = defaultdict(list)
    for row in sorted(suggestions_df.collect()):
        rows_by_source[row.source_id].append(row)
    for source, rows in rows_by_source.items():
        targets = {row.target_id for row in rows}
        assert [row.rank for row in rows] == list(range(1, len(targets) + 1)) and len(
            rows
        ) <= 10
        assert rows == sorted(rows, key=lambda row: (-row.score, row.target_id))
        assert all(math.isfinite(row.score) for row in rows)
        assert targets <= graph.titles.keys() and not targets & {
            source,
            *graph.targets[source],
        }
    return {
        (row.source_id, row.target_id)
        for rows in rows_by_source.values()
        for row in rows
    }


def test_candidates_are_independent_of_fuzzy_search_strategy(spark, monkeypatch):
    rng = random.Random(0)
    titles = ["".join(rng.choices("abA", k=rng.randint(1, 7))) for _ in range(400)]
    articles_df = create_small_df(
        spark, list(enumerate(titles[:150])), "page_id BIGINT, title STRING"
    )
    queries_df = create_small_df(spark, [(title,) for title in titles], "title STRING")
    results = []
    for titles_per_half in (0, 3, 1000):
        monkeypatch.setattr(title_search, "TITLES_PER_HALF", titles_per_half)
        results.append(
            collect_multiset(
                title_matching.generate_candidates(queries_df, articles_df)
            )
        )
    assert results[0] == results[1] == results[2]


def count_bidirectional_bfs_visits(graph, start, end, max_hops):
    """Count the pages visited by a bidirectional BFS that always expands the frontier with fewer edges."""
    adjacency = [graph.targets, graph.sources]
    visited = [{start}, {end}]
    frontiers = [{start}, {end}]
    for _ in range(len(graph.nodes) if max_hops is None else max_hops):
        if visited[0] & visited[1] or not all(frontiers):
            break
        side = min(
            (0, 1), key=lambda i: sum(len(adjacency[i][page]) for page in frontiers[i])
        )
        frontiers[side] = {
            neighbor for page in frontiers[side] for neighbor in adjacency[side][page]
        } - visited[side]
        visited[side] |= frontiers[side]
    return len(visited[0] | visited[1])
