"""Test streaming jobs against plain Python references after restarting from a crash just before a commit."""

from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from linkloom.plans import dumps
from linkloom.sources.tables import DUMP_SCHEMAS, Tables
from linkloom.streaming import dump_ingest
from tests.brute_force import link_events
from tests.compare import collect_multiset

HOUR = timedelta(hours=1)


def write_landing_file(tables_dir, landing_dir, table, split_index):
    arrow_table = pq.read_table(f"{tables_dir}/{table}.parquet")
    (landing_dir / table).mkdir(parents=True, exist_ok=True)
    pq.write_table(
        arrow_table.take(list(range(split_index, len(arrow_table), 2))),
        landing_dir / table / f"half{split_index}.parquet",
    )


@pytest.fixture
def changes(tables_dir):
    return link_events(tables_dir)


def iter_resolvable_changes(changes, graph):
    for change in changes:
        if (
            change["pl_namespace"] == 0 == change["pl_from_namespace"]
            and change["pl_title"] in graph.title_ids
        ):
            yield change, graph.title_ids[change["pl_title"]]


def get_change_hour(change):
    return change["changed_at"].replace(minute=0, second=0, microsecond=0)


def get_target_key(link):
    return link["pl_namespace"], link["pl_title"]


def test_streaming_dump_ingest_matches_batch_parsing(spark, tables_dir, tmp_path):
    for split_index in (0, 1):
        write_landing_file(tables_dir, tmp_path / "landing", "dump_lines", split_index)
        summary_df = dump_ingest.ingest_dump_lines(
            spark, str(tmp_path / "landing"), str(tmp_path / "out")
        )
    rejected_counts = collect_multiset(
        dumps.dump_validation(spark, tables_dir).select("dump_date", "dump_table")
    )
    summary_rows = summary_df.collect()
    assert len(summary_rows) == 6
    for date, table, *metrics in summary_rows:
        columns = DUMP_SCHEMAS[table].names
        expected_rows = collect_multiset(
            dumps.read_dump_rows(Tables(spark, tables_dir), table, date).select(columns)
        )
        stored_df = spark.read.parquet(str(tmp_path / "out" / table)).filter(
            f"dump_date = {date}"
        )
        assert collect_multiset(stored_df.select(columns)) == expected_rows
        n_content_rows = sum(row[1] == 0 for row in expected_rows.elements())
        assert metrics == [
            expected_rows.total(),
            n_content_rows,
            rejected_counts[date, table],
            max((row[0] for row in expected_rows), default=None),
        ]
