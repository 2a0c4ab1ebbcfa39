"""Test graph components, rankings and approximate metrics against plain Python reference implementations."""

import math
import random
from collections import Counter
from itertools import combinations, pairwise

import pytest
from linkloom.operators import sizing
from linkloom.plans import structure
from tests import made_up
from tests.brute_force import Graph, search
from tests.compare import collect_multiset, get_max_shuffle_partitions


def build_membership_rows(groups):
    return Counter(
        (page, group_id, len(group))
        for group in groups
        for group_id in [min(group)]
        for page in group
    )


def create_small_wiki(output_dir, edges, extra_nodes=()):
    wiki_dir = made_up.write_tables(
        output_dir, made_up.build_wiki_from_edges(edges, extra_nodes)
    )
    return wiki_dir, Graph.of(wiki_dir)


def check_diameter(spark, tables_dir, graph):
    [(n_pages, diameter, start, end)] = structure.graph_diameter(
        spark, tables_dir
    ).collect()
    core_subgraph = graph.with_arcs(
        edge for edge in graph.arcs if set(edge) <= graph.core
    )
    assert n_pages == len(graph.core)
    assert diameter == max(
        max(search(core_subgraph.targets, page).values()) for page in graph.core
    )
    assert start in graph.core and search(core_subgraph.targets, start)[end] == diameter


@pytest.mark.job("weak_components")
def test_weak_components(result, expected):
    assert collect_multiset(result) == build_membership_rows(expected.weak_components)


@pytest.mark.job("strong_components")
def test_strong_components(result, expected):
    assert collect_multiset(result) == build_membership_rows(expected.strong_components)


@pytest.mark.job("bow_tie")
def test_bow_tie(result, expected):
    assert collect_multiset(result) == Counter(expected.zones().items())


def test_bow_tie_core_can_exclude_highest_degree_page(spark, tmp_path):
    star_edges = [(1, 0), (2, 0), (0, 3), (0, 4)]
    wiki_dir, graph = create_small_wiki(
        tmp_path, [*star_edges, (20, 21), (21, 20), (10, 11), (11, 10), (4, 10)]
    )
    assert graph.core == {10, 11}
    assert collect_multiset(structure.bow_tie(spark, wiki_dir)) == Counter(
        graph.zones().items()
    )


def test_diameter(spark, tables_dir, expected):
    check_diameter(spark, tables_dir, expected)


@pytest.mark.job("core_numbers")
def test_core_numbers(result, expected):
    assert collect_multiset(result) == Counter(expected.core_numbers().items())


@pytest.mark.job("link_communities")
def test_communities(result, expected):
    rows = collect_multiset(result)
    community_by_page = {page: community for page, community, _ in rows}
    groups = [
        {page for page in expected.nodes if community_by_page[page] == label}
        for label in set(community_by_page.values())
    ]
    assert rows == build_membership_rows(groups)
    assert all(
        any(group <= component for component in expected.weak_components)
        for group in groups
    )
    assert expected.modularity(community_by_page) >= 0.3


def iter_set_partitions(pages):
    if not pages:
        yield {}
        return
    for assignment in iter_set_partitions(pages[1:]):
        yield from (
            assignment | {pages[0]: label} for label in {pages[0], *assignment.values()}
        )


def test_communities_in_low_modularity_graph(spark, tmp_path):
    rng = random.Random(33)
    wiki_dir, graph = create_small_wiki(
        tmp_path, [edge for edge in combinations(range(9), 2) if rng.random() < 0.8]
    )
    max_modularity = max(map(graph.modularity, iter_set_partitions(graph.nodes)))
    community_by_page = {
        page: community
        for page, community, _ in structure.link_communities(spark, wiki_dir).collect()
    }
    assert 0.05 > graph.modularity(community_by_page) >= 2 / 3 * max_modularity > 0


def test_detects_weak_community_structure_in_large_graph(spark, tmp_path):
    rng = random.Random(0)
    edges = [
        (a, b)
        for a, b in combinations(range(600), 2)
        if rng.random() < (0.16 if a % 3 == b % 3 else 0.07)
    ]
    wiki_dir, graph = create_small_wiki(tmp_path, edges)
    community_by_page = {
        page: community
        for page, community, _ in structure.link_communities(spark, wiki_dir).collect()
    }
    assert len(edges) > 15_000
    assert (
        0.3
        > graph.modularity(community_by_page)
        >= 0.95 * graph.modularity({page: page % 3 for page in graph.nodes})
    )


def test_related_pages_partition_count_scales_with_pair_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 2000)
    wiki_dir, _ = create_small_wiki(
        tmp_path,
        [(-1 - n, page) for n in range(40) for page in range(28 * n, 28 * n + 30)],
    )
    related_df = structure.related_pages(spark, wiki_dir)
    assert get_max_shuffle_partitions(related_df, "target_id") >= 40 * 435 / 2000
    assert collect_multiset(related_df) == {
        (page, 1, page ^ 1, 2, 1.0): 1
        for n in range(1, 40)
        for page in (28 * n, 28 * n + 1)
    }


@pytest.mark.job("page_rank")
def test_page_rank(result, expected):
    scores = dict(result.collect())
    assert scores == pytest.approx(expected.reading_shares(expected.nodes), rel=1e-6)


@pytest.mark.job("personalized_rank")
def test_personalized_page_rank(result, expected):
    scores = dict(result.collect())
    expected_scores = expected.reading_shares([expected.title_ids["Amberlow"]])
    assert (
        sum(abs(scores[page] - expected_scores[page]) for page in expected.nodes)
        <= 1e-3
    )
    assert all(
        scores[page] >= 0 if expected_scores[page] else scores[page] == 0
        for page in expected.nodes
    )


@pytest.mark.job("hubs_and_authorities")
def test_hubs_and_authorities(result, expected):
    rows = result.collect()
    hubs, authorities = expected.hubs_and_authorities(20)
    assert {row.page_id: row.hub for row in rows} == pytest.approx(
        hubs, rel=1e-9, abs=1e-300
    )
    assert {row.page_id: row.authority for row in rows} == pytest.approx(
        authorities, rel=1e-9, abs=1e-300
    )


@pytest.mark.job("degrees_of_separation")
def test_degrees_of_separation(result, expected):
    pair_counts_by_distance = sum(expected.distance_counts.values(), Counter())
    rows = sorted(result.collect())
    assert [row.hops for row in rows] == list(range(1, 13))
    assert all(
        previous.n_pairs <= current.n_pairs for previous, current in pairwise(rows)
    )
    for hops, n_pairs, n_nodes in rows:
        assert n_nodes == len(expected.nodes)
        assert n_pairs == pytest.approx(
            sum(pair_counts_by_distance[n] for n in range(hops + 1)), rel=0.15
        )


@pytest.mark.job("approx_closeness")
def test_closeness(result, expected):
    estimates = dict(result.collect())
    n_within_tolerance = 0
    for page, counts in expected.distance_counts.items():
        expected_score = sum(n / hops for hops, n in counts.items() if hops)
        assert estimates[page] >= 0 if expected_score else estimates[page] == 0
        n_within_tolerance += abs(estimates[page] - expected_score) <= max(
            1, 0.2 * expected_score
        )
    assert n_within_tolerance >= 0.95 * len(expected.nodes)


@pytest.mark.job("approx_betweenness")
def test_betweenness(result, expected):
    estimates = dict(result.collect())
    expected_scores = expected.betweenness()
    assert estimates == pytest.approx(expected_scores, abs=0.05)
    assert sum(estimates.values()) == pytest.approx(
        sum(expected_scores.values()), rel=0.2
    )
    assert all(
        estimates[page] == 0 for page in expected.nodes if not expected_scores[page]
    )


def test_betweenness_is_exact_on_small_graph(spark, tmp_path):
    wiki_dir, graph = create_small_wiki(
        tmp_path, [(1, 2), (1, 3), (2, 4), (3, 4), (4, 5), (7, 8)], [9]
    )
    assert dict(
        structure.approx_betweenness(spark, wiki_dir).collect()
    ) == pytest.approx(graph.betweenness())


def test_betweenness_samples_more_pairs_when_few_are_connected(spark, tmp_path):
    wiki_dir, graph = create_small_wiki(
        tmp_path,
        [
            edge
            for start in range(0, 60, 3)
            for edge in pairwise(range(start, start + 3))
        ],
    )
    assert dict(
        structure.approx_betweenness(spark, wiki_dir, n_pairs=100).collect()
    ) == pytest.approx(graph.betweenness())


def test_betweenness_with_many_small_components(spark, tmp_path):
    chains = [range(start, start + 3 + start % 2) for start in range(0, 25_000, 5)]
    wiki_dir, graph = create_small_wiki(
        tmp_path, [edge for chain in chains for edge in pairwise(chain)]
    )
    estimates = dict(structure.approx_betweenness(spark, wiki_dir).collect())
    assert sum(estimates.values()) == pytest.approx(
        sum(graph.betweenness().values()), rel=0.2
    )


@pytest.mark.job("random_walks")
def test_random_walks(result, expected):
    walks = dict(result.collect())
    assert sorted(walks) == expected.nodes
    for start, walk in walks.items():
        assert walk[0] == start and set(pairwise(walk)) <= expected.arcs
        assert len(walk) == 11 or (len(walk) < 11 and not expected.targets[walk[-1]])
    transition_counts = Counter(
        edge for walk in walks.values() for edge in pairwise(walk)
    )
    outgoing_counts = Counter(page for walk in walks.values() for page in walk[:-1])
    for source, target in expected.arcs:
        expected_count = outgoing_counts[source] / len(expected.targets[source])
        assert (
            abs(transition_counts[source, target] - expected_count)
            <= 6 * math.sqrt(expected_count) + 10
        )


def test_random_walks_are_deterministic_for_given_seed(spark, made_up_dir, request):
    walks = collect_multiset(structure.random_walks(spark, made_up_dir, n_steps=2))
    assert (
        collect_multiset(structure.random_walks(spark, made_up_dir, n_steps=2, seed=1))
        != walks
    )
    request.getfixturevalue("as_if_large")
    assert (
        collect_multiset(structure.random_walks(spark, made_up_dir, n_steps=2)) == walks
    )
