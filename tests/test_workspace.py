"""Tests for the storage location and cleanup of intermediate results."""

from pathlib import Path
from urllib.parse import urlparse

from linkloom import workspace
from linkloom.sources.stages import publish


def get_table_dir(df):
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_intermediates_are_written_to_configured_directory(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(workspace.SHARED_FOLDER_SETTING, f"{tmp_path}/")
    _, n_rows, max_id = workspace.checkpoint_with_metrics(
        session.range(5), "count(*)", "max(id)"
    )
    assert (n_rows, max_id) == (5, 4)
    table = workspace.materialize(session.range(5))
    [workspace_dir] = tmp_path.iterdir()
    assert get_table_dir(table).parent == workspace_dir
    assert list(workspace_dir.glob("rdd-*"))


def test_removes_only_scratch_tables_created_inside_context(spark):
    preexisting_dir = get_table_dir(workspace.materialize(spark.range(1)))
    with workspace.removing_scratch(spark):
        scratch_dir = get_table_dir(workspace.materialize(spark.range(2)))
        published_dir = get_table_dir(
            publish(spark.range(3), workspace.resolve_output_dir(spark, None))
        )
    assert [
        path.exists() for path in (preexisting_dir, scratch_dir, published_dir)
    ] == [True, False, True]


def test_drops_only_materialized_tables_passed_directly(spark):
    dropped_df, retained_df = (workspace.materialize(spark.range(n)) for n in (1, 2))
    published_df = publish(spark.range(3), workspace.resolve_output_dir(spark, None))
    table_paths = [
        get_table_dir(table) for table in (dropped_df, retained_df, published_df)
    ]
    workspace.drop_materialized(
        dropped_df, dropped_df, retained_df.select("id"), published_df, spark.range(4)
    )
    assert [path.exists() for path in table_paths] == [False, True, True]
