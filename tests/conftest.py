"""Shared fixtures for the Spark session and the wiki test datasets."""

import os
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest

from linkloom.cli import discover_jobs
from linkloom.graph import adjacency
from linkloom.operators import joins
from linkloom.session import get_session
from linkloom.workspace import checkpoint
from tests import made_up
from tests.brute_force import Graph

SYNTHETIC = "made_up"


def pytest_addoption(parser):
    parser.addoption(
        "--wiki",
        action="append",
        help=f"check the jobs on this folder below TEST_DATA_DIR, or on '{SYNTHETIC}' (the default); may be repeated",
    )


def pytest_generate_tests(metafunc):
    if "tables_dir" in metafunc.fixturenames:
        wikis = metafunc.config.getoption("--wiki", None) or [SYNTHETIC]
        metafunc.parametrize("tables_dir", wikis, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.buffer.pageSize": "2m",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Results must not depend on the session time zone, so use one with an unusual UTC offset.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def made_up_dir(tmp_path_factory):
    return made_up.write_tables(
        tmp_path_factory.mktemp(SYNTHETIC), made_up.generate_edge_case_wiki()
    )


@pytest.fixture(scope="session")
def sample_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def tables_dir(request, made_up_dir):
    return (
        made_up_dir
        if request.param == SYNTHETIC
        else os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    )


@pytest.fixture(scope="session")
def expected(tables_dir):
    return Graph.of(tables_dir)


def run_jobs_concurrently(spark, tables_dir, job_names):
    """Run jobs concurrently, since each is mostly idle on small tables, and return completed futures by job name."""
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(
                lambda job: checkpoint(job(spark, tables_dir)), discover_jobs()[name]
            )
            for name in job_names
        }


@pytest.fixture(scope="session")
def marked_results(request, spark, tables_dir):
    job_names = {
        marker.args[0]
        for item in request.session.items
        for marker in item.iter_markers("job")
    }
    return run_jobs_concurrently(spark, tables_dir, sorted(job_names))


@pytest.fixture
def result(request, marked_results):
    """Return the output of the job named in the test's ``job`` marker, run with default arguments."""
    return marked_results[request.node.get_closest_marker("job").args[0]].result()


@contextmanager
def settings(spark, values):
    previous_values = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_values.items():
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force the large-data code paths on small inputs: no broadcast joins, many partitions, salted hot keys."""
    monkeypatch.setattr(adjacency, "STEPS_PER_SMALL_TASK", 5)
    monkeypatch.setattr(joins, "TILE_SIZE", 3)
    values = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, values):
        yield
