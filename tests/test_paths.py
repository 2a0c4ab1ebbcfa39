"""Test paths and distances against plain Python reference implementations."""

import heapq
from collections import Counter
from itertools import pairwise

import pytest

from linkloom.graph import gateways, pair_search, step_index
from linkloom.graph.paths import link_path
from linkloom.plans import paths
from linkloom.wiki import WikiTables
from tests import made_up
from tests.brute_force import (
    Graph,
    count_shortest_paths,
    link_events,
    read_rows,
    search,
)
from tests.compare import collect_multiset, iter_executed_plan_nodes

START = "Amberlow"
END = "Zennick_Quarry"
PORTAL = "Front_Portal"
GOAL = "Ostrevane"


def build_path_rows(graph, path):
    return Counter((step, page, graph.titles[page]) for step, page in enumerate(path))


def solve_path_requests(graph, tables_dir):
    for request in read_rows(tables_dir, "path_requests"):
        start = request["start_title"]
        end = request["end_title"]
        path = graph.path(start, end, request["max_hops"])
        if path:
            yield request["request_id"], "found", len(path) - 1, tuple(path), tuple(
                graph.titles[page] for page in path
            )
        else:
            titles_exist = start in graph.title_ids and end in graph.title_ids
            yield request["request_id"], (
                "no_path" if titles_exist else "unknown_title"
            ), None, None, None


def find_shortest_path_edges(graph, tables_dir):
    for request_id, _, length, path, _ in solve_path_requests(graph, tables_dir):
        if length:
            hops_from, n_paths_from = count_shortest_paths(graph.targets, path[0])
            hops_to, n_paths_to = count_shortest_paths(graph.sources, path[-1])
            for source, target in graph.arcs:
                if (
                    hops_from.get(source, length) + 1 + hops_to.get(target, length)
                    == length
                ):
                    yield request_id, source, target, hops_from[target], n_paths_from[
                        source
                    ] * n_paths_to[target]


@pytest.mark.job("link_path")
def test_link_path(result, expected):
    assert collect_multiset(result) == build_path_rows(
        expected, expected.path(START, END)
    )


@pytest.mark.job("link_paths_batch")
def test_link_paths_batch(result, tables_dir, expected):
    assert collect_multiset(result) == Counter(
        solve_path_requests(expected, tables_dir)
    )


@pytest.mark.job("all_shortest_paths")
def test_all_shortest_paths(result, tables_dir, expected):
    assert collect_multiset(result) == Counter(
        find_shortest_path_edges(expected, tables_dir)
    )


def test_batch_searches_expanding_only_cheaper_frontier(
    spark, tables_dir, expected, as_if_large, monkeypatch
):
    monkeypatch.setattr(pair_search, "CHEAP_STEP_ARCS", 0)
    assert collect_multiset(paths.link_paths_batch(spark, tables_dir)) == Counter(
        solve_path_requests(expected, tables_dir)
    )
    assert collect_multiset(paths.all_shortest_paths(spark, tables_dir)) == Counter(
        find_shortest_path_edges(expected, tables_dir)
    )


@pytest.fixture
def ring(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(step_index, "BUCKET_BYTES", 500)
    return WikiTables(
        spark,
        made_up.write_tables(
            tmp_path, made_up.build_wiki_from_edges([*pairwise([*range(1000), 0])])
        ),
    ).graph


@pytest.fixture
def scans_of_steps(monkeypatch):
    """Record, for each search hop, the number of edge rows scanned and whether they were shuffled."""
    scans = []
    original_newly_reached = pair_search._newly_reached

    def record_scans(expanded_df, *args):
        for node, ancestors in iter_executed_plan_nodes(expanded_df):
            if "Scan" in node.nodeName() and "next_id" in node.output().toString():
                scans.append(
                    (
                        node.metrics().apply("numOutputRows").value(),
                        "Exchange" in "".join(ancestors),
                    )
                )
        return original_newly_reached(expanded_df, *args)

    monkeypatch.setattr(pair_search, "_newly_reached", record_scans)
    return scans


def test_small_frontier_scans_only_matching_buckets(ring, scans_of_steps):
    assert [row.page_id for row in link_path(ring, "P998", "P2").collect()] == [
        998,
        999,
        0,
        1,
        2,
    ]
    assert [(n_rows < 300, is_shuffled) for n_rows, is_shuffled in scans_of_steps] == [
        (True, False)
    ] * 2


def test_edges_are_not_shuffled_when_broadcast_is_disabled(
    ring, scans_of_steps, as_if_large
):
    assert link_path(ring, "P998", "P2").count() == 5
    assert [is_shuffled for _, is_shuffled in scans_of_steps] == [False] * 2


def test_single_path_search_expands_only_cheaper_frontier(
    spark, tmp_path, scans_of_steps, as_if_large, monkeypatch
):
    monkeypatch.setattr(pair_search, "CHEAP_STEP_ARCS", 0)
    edges = [
        (0, 1),
        (0, 2),
        (1, 4),
        (2, 3),
        (3, 5),
        (4, 5),
        *((n, 5) for n in range(10, 30)),
    ]
    graph = WikiTables(
        spark, made_up.write_tables(tmp_path, made_up.build_wiki_from_edges(edges))
    ).graph
    assert [
        row.page_id for row in link_path(graph, "P0", "P5", max_hops=3).collect()
    ] == [0, 2, 3, 5]
    assert [is_shuffled for _, is_shuffled in scans_of_steps] == [False] * 3
    for start, end, max_hops in [
        ("P0", "P5", 2),
        ("P5", "P0", None),
        ("P0", "Unknown", None),
        ("P0", "P0", -1),
    ]:
        assert link_path(graph, start, end, max_hops).collect() == []


def test_same_start_and_end_scans_no_edges(ring, scans_of_steps):
    assert collect_multiset(link_path(ring, "P5", "P5")) == Counter([(0, 5, "P5")])
    assert not scans_of_steps


def brute_force_dominators(graph, start_title):
    hops = graph.hops_from_title(start_title)
    dominated_pages = {
        dominator: hops.keys()
        - {dominator}
        - search(graph.targets | {dominator: ()}, graph.title_ids[start_title]).keys()
        for dominator in hops
    }
    return Counter(
        (
            page,
            max(
                (other for other in hops if page in dominated_pages[other]),
                key=hops.get,
                default=None,
            ),
            len(dominated_pages[page]),
        )
        for page in hops
    )


@pytest.mark.job("gateway_pages")
def test_gateway_pages(result, expected):
    assert collect_multiset(result) == brute_force_dominators(expected, PORTAL)


def test_gateway_pages_in_deep_graph_with_bypasses_and_cycles(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(gateways, "BITS_PER_MASK", 3)
    walks = [
        range(9),
        [1, 20, 21, 22, 3],
        [8, 2],
        [5, 30, 32, 33, 32],
        [5, 31, 33, 34],
        [40, 7],
    ]
    wiki_dir = made_up.write_tables(
        tmp_path,
        made_up.build_wiki_from_edges(
            [edge for walk in walks for edge in pairwise(walk)]
        ),
    )
    assert collect_multiset(
        paths.gateway_pages(spark, wiki_dir, "P0")
    ) == brute_force_dominators(Graph.of(wiki_dir), "P0")


def test_path_avoiding_hubs(spark, tables_dir, expected):
    endpoints = {expected.title_ids.get(START), expected.title_ids.get(END)}
    allowed_pages = {
        page for page in expected.nodes if expected.degree(page) <= 20
    } | endpoints
    subgraph = expected.with_arcs(
        edge for edge in expected.arcs if set(edge) <= allowed_pages
    )
    path_df = paths.path_avoiding_hubs(spark, tables_dir, max_degree=20)
    assert collect_multiset(path_df) == build_path_rows(
        expected, subgraph.path(START, END)
    )


@pytest.mark.job("alternative_paths")
def test_alternative_paths(result, expected):
    expected_paths = expected.simple_paths(
        expected.title_ids[START], expected.title_ids[END], 5
    )
    assert collect_multiset(result) == Counter(
        (rank, len(path) - 1, path) for rank, path in enumerate(expected_paths, start=1)
    )


def test_alternative_paths_exclude_cycles(spark, tmp_path):
    edges = [(1, 2), (2, 1), (2, 3), (3, 2), (2, 4), (3, 4), (4, 1)]
    wiki_dir = made_up.write_tables(tmp_path, made_up.build_wiki_from_edges(edges))
    paths_df = paths.alternative_paths(spark, wiki_dir, "P1", "P4")
    assert collect_multiset(paths_df) == Counter(
        [(1, 2, (1, 2, 4)), (2, 3, (1, 2, 3, 4))]
    )


@pytest.mark.job("distances_from_page")
def test_distances_from_page(result, expected):
    hops = expected.hops_from_title(PORTAL)
    expected_rows = Counter(
        (page, hops.get(page), expected.parent(hops, page)) for page in expected.nodes
    )
    assert collect_multiset(result) == expected_rows


def test_routes_to_page_with_salted_hubs(spark, tables_dir, expected, as_if_large):
    routes = {}
    queue = [(0, expected.title_ids[GOAL], None)]
    while queue:
        cost, page, next_id = heapq.heappop(queue)
        if page not in routes:
            routes[page] = (page, cost, next_id)
            for source in expected.sources[page]:
                heapq.heappush(
                    queue, (cost + len(expected.targets[source]), source, page)
                )
    assert collect_multiset(paths.routes_to_page(spark, tables_dir)) == Counter(
        routes.values()
    )


@pytest.mark.job("landmark_index")
def test_landmark_index(result, expected):
    expected_rows = Counter()
    for landmark in sorted(expected.nodes, key=lambda page: -expected.degree(page))[:8]:
        hops_from, hops_to = search(expected.targets, landmark), search(
            expected.sources, landmark
        )
        expected_rows.update(
            (landmark, page, hops_from.get(page), hops_to.get(page))
            for page in expected.nodes
        )
    assert collect_multiset(result) == expected_rows


@pytest.mark.parametrize(
    "job", [paths.routes_to_page, paths.page_neighbourhood, paths.alternative_paths]
)
def test_unknown_title_returns_no_rows(spark, made_up_dir, job):
    assert job(spark, made_up_dir, "No such page").count() == 0
