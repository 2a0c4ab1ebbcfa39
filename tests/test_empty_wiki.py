"""Tests that table-based jobs handle an empty wiki and a wiki with a single page and no links."""

import inspect

import pytest

from linkloom.cli import discover_jobs
from tests import made_up
from tests.conftest import run_jobs_concurrently


def needs_only_tables(job):
    required = [
        name
        for name, p in inspect.signature(job).parameters.items()
        if p.default is inspect.Parameter.empty
    ]
    return required == ["spark", "tables_dir"]


TABLE_JOBS = [name for name, job in discover_jobs().items() if needs_only_tables(job)]
EMPTY_INPUT_ROW_COUNTS = {
    "redirect_resolution_rate": 1,
    "lookup_key": 3,
    "degrees_of_separation": 12,
}
SINGLE_PAGE_EXPECTED_ROWS = {
    "adjacency_lists": (7, "Amberlow", []),
    "approx_betweenness": (7, 0.0),
    "approx_closeness": (7, 0.0),
    "bow_tie": (7, "core"),
    "core_numbers": (7, 0),
    "graph_diameter": (1, 0, 7, 7),
    "hubs_and_authorities": (7, 0.0, 0.0),
    "link_communities": (7, 7, 1),
    "page_rank": (7, 1.0),
    "personalized_rank": (7, 1.0),
    "random_walks": (7, [7]),
    "strong_components": (7, 7, 1),
    "weak_components": (7, 7, 1),
}


@pytest.fixture(scope="module")
def results_without_input(spark, tmp_path_factory):
    return run_jobs_concurrently(
        spark, made_up.write_tables(tmp_path_factory.mktemp("empty"), {}), TABLE_JOBS
    )


@pytest.fixture(scope="module")
def results_of_a_lone_page(spark, tmp_path_factory):
    tables_dir = made_up.write_tables(
        tmp_path_factory.mktemp("lone"),
        {"wiki_page": [made_up.page_row(7, "Amberlow")]},
    )
    return run_jobs_concurrently(spark, tables_dir, SINGLE_PAGE_EXPECTED_ROWS)


@pytest.mark.parametrize("name", TABLE_JOBS)
def test_job_handles_empty_input(results_without_input, name):
    assert results_without_input[name].result().count() == EMPTY_INPUT_ROW_COUNTS.get(
        name, 0
    )


@pytest.mark.parametrize("name", SINGLE_PAGE_EXPECTED_ROWS)
def test_job_handles_single_page(results_of_a_lone_page, name):
    assert results_of_a_lone_page[name].result().collect() == [
        SINGLE_PAGE_EXPECTED_ROWS[name]
    ]
