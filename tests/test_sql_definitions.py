"""Test that every job with a SQL definition returns exactly the same rows as that query."""

import random

import pytest

from linkloom.cli import discover_jobs
from linkloom.plans.sql import load_sql_definitions
from tests import made_up
from tests.compare import assert_matches_sql

DEFINITIONS = load_sql_definitions()


@pytest.mark.parametrize(
    "name", [pytest.param(name, marks=pytest.mark.job(name)) for name in DEFINITIONS]
)
def test_job_matches_sql(result, tables_dir, name):
    assert_matches_sql(result, tables_dir, DEFINITIONS[name])


@pytest.mark.parametrize("name", ["edges", "dump_validation", "lookup_keys"])
def test_job_matches_sql_on_sample_wiki(spark, sample_dir, name):
    assert_matches_sql(
        discover_jobs()[name](spark, sample_dir), sample_dir, DEFINITIONS[name]
    )


@pytest.mark.parametrize(
    "name", ["similar_link_sets", "related_pages", "local_clustering"]
)
def test_job_matches_sql_with_duplicate_link_sets(spark, tmp_path, name):
    rng = random.Random(3)
    link_sets = [rng.sample(range(16), rng.randrange(7, 14)) for _ in range(25)]
    edges = [
        (page, target)
        for page in range(90)
        for target in rng.choice([link_sets[0], rng.choice(link_sets)])
    ]
    wiki_dir = made_up.write_tables(tmp_path, made_up.build_wiki_from_edges(edges))
    assert_matches_sql(
        discover_jobs()[name](spark, wiki_dir), wiki_dir, DEFINITIONS[name]
    )
