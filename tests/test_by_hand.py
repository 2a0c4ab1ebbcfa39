"""Tests for the relational jobs on a tiny synthetic wiki with hand-computed expected results.

Dictionary entries, by position: A 1, B 2, B 5, C 3, NULL 0, To_B 2. Arcs: 1→2, 1→3, 2→3, 3→1, 0→2, 0→3.
"""

from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from linkloom.operators.statements import MalformedDumpError
from linkloom.plans import dumps, links
from tests.made_up import DATE, FEBRUARY, page_row, build_insert_statement, write_tables


def day(offset):
    return FEBRUARY + timedelta(days=offset)


def change_row(change_id, day_offset, *payload):
    return change_id, day(day_offset), day(40), *payload


ARTICLES = {0: "NULL", 1: "A", 2: "B", 3: "C", 5: "B"}
REDIRECTS = {
    10: ("To_B", "B"),
    11: ("Twice", "To_B"),
    12: ("Loop", "Loop"),
    13: ("Gone", "Nowhere"),
}
LINKS = [
    (1, "B"),
    (1, "To_B"),
    (1, "C"),
    (1, "C"),
    (2, "C"),
    (3, "A"),
    (3, "Twice"),
    (0, "B"),
    (0, "C"),
    (9, "New"),
]

WIKI = {
    "wiki_page": [
        *(
            page_row(page_id, title, None if page_id == 3 else 0)
            for page_id, title in ARTICLES.items()
        ),
        *(page_row(page_id, title, 1) for page_id, (title, _) in REDIRECTS.items()),
        page_row(14, "No_row", 1),
    ],
    "wiki_redirect": [
        (page_id, 0, target, None, None)
        for page_id, (_, target) in (REDIRECTS | {5: ("", "A")}).items()
    ],
    "wiki_pagelinks": [
        *((source, 0, title, 0) for source, title in LINKS),
        (2, 0, "A", 1),
    ],
    "title_lookups": [
        (1, 1, "B", None, None),
        (2, 1, "B", 2, 2),
        (3, 1, "C", 0, 3),
        (4, 1, "To_B", 0, 4),
        (5, 2, "A", 3, 1),
        (6, 2, None, None, 2),
        (7, 3, "a", None, None),
    ],
    "page_changes": [
        change_row(2, 1, "move", 1, 0, "Passing", 0, None, None),
        change_row(3, 1, "move", 1, 0, "New", 0, None, None),
        change_row(4, 2, "edit", 1, 0, "New", None, None, None),
        change_row(1, 3, "delete", 2, None, None, None, None, None),
    ],
    "link_changes": [
        change_row(1, 5, "remove", 1, 0, "C", 0),
        change_row(2, 4, "add", 1, 0, "C", 0),
        change_row(3, 2, "add", 5, 0, "B", 0),
        change_row(3, 2, "add", 5, 0, "B", 0),
        change_row(4, 30, "add", 3, 0, "B", 0),
        change_row(5, 0, "add", 2, 0, "New", 0),
    ],
    "run_lines": [
        (1, 1, "B,2"),
        (4, 1, "a,1"),
        (5, 1, "a,1"),
        (6, 2, "b,1"),
        (8, 2, "B,1"),
        (9, 2, ""),
    ],
    "dump_lines": [
        (
            1,
            DATE,
            "pagelinks",
            build_insert_statement(
                "pagelinks", [(source, 0, title, 0) for source, title in LINKS]
            ),
        ),
        (
            2,
            DATE,
            "pagelinks",
            build_insert_statement("pagelinks", [(5, 0, "B", 0), (7, 0, "A", 0)]),
        ),
        (3, DATE, "pagelinks", build_insert_statement("pagelinks", [(2, 0, "A")])),
    ],
}

EXPECTED_EDGES = [(2, 1), (2, 1), (3, 1), (3, 1), (3, 2), (1, 3), (2, 0), (3, 0)]
TWO_THIRDS = round(2 / 3, 10)

# The second wiki has a link chain starting at the portal, three pages with near-duplicate links, and a later dump.
TITLES = {0: "Front_Portal"} | {n: f"P{n}" for n in range(1, 23)}
CHAIN = [(0, 1), (1, 2), (2, 3), (3, 1), (3, 4)]
SIMILAR_PAGE_EDGES = [
    (source, target)
    for source, end in {20: 18, 21: 20, 22: 17}.items()
    for target in range(10, end)
]
OLD_LINKS = [
    (source, 0, TITLES[target], 0) for source, target in CHAIN + SIMILAR_PAGE_EDGES
]
NEW_PAGES = [
    *(page_row(n, title) for n, title in TITLES.items() if n not in (4, 5, 6)),
    *[
        page_row(4, "P4", 1),
        page_row(6, "Moved"),
        page_row(30, "Fresh"),
        page_row(31, "Alias"),
    ],
]
EXTENDED_WIKI = {
    "wiki_page": [
        *(page_row(n, title) for n, title in TITLES.items()),
        page_row(31, "Alias", 1),
    ],
    "wiki_pagelinks": OLD_LINKS,
    "dump_lines": [
        (1, DATE, "page", build_insert_statement("page", NEW_PAGES)),
        (
            2,
            DATE,
            "redirect",
            build_insert_statement("redirect", [(4, 0, "P2", None, None)]),
        ),
        (3, DATE, "pagelinks", "  `pl_from` int,"),
        (4, DATE, "pagelinks", "  `pl_title` varbinary(255),"),
        (5, DATE, "pagelinks", "  `pl_weight` int,"),
        (
            6,
            DATE,
            "pagelinks",
            build_insert_statement("pagelinks", [*OLD_LINKS[1:], (30, 0, "Moved", 0)]),
        ),
    ],
}


@pytest.fixture(scope="module")
def wiki(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("by_hand"), WIKI)


def test_strict_validation_fails_without_writing_output(spark, wiki, tmp_path):
    with pytest.raises(MalformedDumpError, match="1 malformed statements, from line 3"):
        dumps.dump_validation(spark, wiki, str(tmp_path), strict=True)
    assert not list(tmp_path.iterdir())


def test_all_namespace_edges_are_partitioned_by_source_namespace(spark, wiki, tmp_path):
    links.all_namespace_edges(spark, wiki, str(tmp_path))
    row_counts = {
        partition.name: len(pq.read_table(partition))
        for partition in tmp_path.glob("*/*/source_namespace=*")
    }
    assert row_counts == {"source_namespace=0": 8, "source_namespace=1": 1}


def test_dense_arcs_are_sorted_across_files(spark, wiki, tmp_path, as_if_large):
    links.dense_graph_export(spark, wiki, str(tmp_path))
    files = sorted(tmp_path.glob("dense_arcs/*/*.parquet"))
    stored_arcs = [
        tuple(row.values()) for file in files for row in pq.read_table(file).to_pylist()
    ]
    assert len(files) > 1
    assert stored_arcs == [(0, 2), (0, 3), (1, 2), (1, 3), (2, 3), (3, 1)]
