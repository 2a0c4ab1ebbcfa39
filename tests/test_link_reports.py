"""Tests that the integrity report's shuffle partition count scales with input size."""

from linkloom.operators import sizing
from linkloom.operators.link_reports import find_snapshot_problems
from tests.compare import collect_multiset, get_max_shuffle_partitions


def test_partitions_scale_with_link_count_and_hot_key_counts_stay_exact(
    spark, monkeypatch
):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 500)
    pages_df = spark.range(0, 100, 1, 4).selectExpr(
        "id AS page_id",
        "0 AS page_namespace",
        "string(greatest(id, 1)) AS page_title",
        "0 AS page_is_redirect",
    )
    redirects_df = spark.range(7, 8).toDF("rd_from")
    links_df = spark.range(0, 10_000, 1, 4).selectExpr(
        "if(id % 2 = 0, 100, id % 100) AS pl_from",
        "int(id = 3) AS pl_from_namespace",
        "0 AS pl_namespace",
        "if(id % 2 = 0, 'Same', string(id)) AS pl_title",
    )
    problems_df = find_snapshot_problems(pages_df, redirects_df, links_df)
    assert get_max_shuffle_partitions(problems_df, "pl_title") >= 20
    assert sorted(collect_multiset(problems_df).elements()) == [
        ("repeated_link", 100, 4999),
        ("shared_title", 0, 1),
        ("shared_title", 1, 1),
        ("stale_namespace", 3, 1),
        ("stray_redirect_row", 7, 1),
        ("unknown_source", 100, 5000),
    ]
