"""Test that skew-handling operators match the standard operators and spread hot keys across partitions."""

import sys
from collections import Counter
from functools import reduce

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, spark_partition_id

from linkloom.graph.adjacency import Adjacency
from linkloom.operators import dictionary, joins
from linkloom.operators.joins import (
    get_hot_key_threshold,
    lookup_join,
    salts_per_key,
    tiled_join,
)
from linkloom.operators.ordering import SLICE_COLUMN, SlicedWindow, top_per_group
from linkloom.operators.sizing import estimate_bytes
from linkloom.sources.tables import Tables
from tests.compare import collect_multiset
from tests.conftest import settings


@pytest.fixture
def skewed(spark):
    """Return 6,000 rows, of which two thirds have key 0 and a few have a null key."""
    return spark.range(0, 6000, 1, 24).selectExpr(
        "nullif(if(id % 3 > 0, 0, id % 100), 99) AS key", "id"
    )


def get_largest_partition_fraction(df):
    partition_sizes = Counter(
        row[0] for row in df.select(spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def capture_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_standard_join(spark, skewed, as_if_large, how):
    lookup_df = spark.range(0, 100, 2).selectExpr("id AS key", "-id AS value")
    assert collect_multiset(
        lookup_join(skewed, lookup_df, "key", how)
    ) == collect_multiset(skewed.join(lookup_df, "key", how))


def test_salted_lookup_spreads_duplicate_rows_across_partitions(
    spark, skewed, as_if_large, capsys
):
    joined_df = lookup_join(skewed.select("key"), spark.range(100).toDF("key"), "key")
    assert "Broadcast" not in capture_query_plan(joined_df, capsys)
    assert get_largest_partition_fraction(joined_df) < 0.5


@pytest.mark.parametrize(("threshold", "is_broadcast"), [("1kb", True), ("700", False)])
def test_lookup_table_is_broadcast_only_within_threshold(
    spark, skewed, capsys, threshold, is_broadcast
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        joined_df = lookup_join(skewed, spark.range(100).toDF("key"), "key")
        assert (
            "BroadcastHashJoin" in capture_query_plan(joined_df, capsys)
        ) == is_broadcast


def test_hot_key_threshold_decreases_with_input_size():
    assert get_hot_key_threshold(0, 8) == get_hot_key_threshold(2**40, 8) == 1 / 16
    assert [get_hot_key_threshold(2**power, 10**6) for power in (30, 42, 47)] == [
        0.0005,
        2**-14,
        2**-15,
    ]


def test_low_frequency_key_is_salted_in_large_input(spark, monkeypatch):
    df = spark.range(0, 200_000, 1, 2).selectExpr("if(id % 10000 = 0, -1, id) AS key")
    assert salts_per_key(df, ["key"], 10**6) is None
    monkeypatch.setattr(joins, "HOT_BYTES", 1)
    assert collect_multiset(df.filter(salts_per_key(df, ["key"], 10**6) > 1)) == {
        (-1,): 20
    }


def test_size_estimate_over_int_digit_limit_returns_maxsize(spark):
    joined_df = reduce(
        lambda acc, _: acc.join(spark.range(10**18), "id", "left"),
        range(40),
        spark.range(1),
    )
    original_max_digits = sys.get_int_max_str_digits()
    sys.set_int_max_str_digits(640)
    try:
        assert estimate_bytes(joined_df) == sys.maxsize
    finally:
        sys.set_int_max_str_digits(original_max_digits)


def test_tiled_join_matches_standard_join(skewed, as_if_large):
    left_df = skewed.filter("id < 90")
    right_df = skewed.filter("id < 60").toDF("key", "other_id")
    joined_df = tiled_join(left_df, right_df, "key")
    assert collect_multiset(joined_df) == collect_multiset(
        left_df.join(right_df, "key")
    )
    assert get_largest_partition_fraction(joined_df) < 0.5


def test_sliced_window_matches_standard_window(skewed, as_if_large):
    df = skewed.dropna()
    sliced_window = SlicedWindow(["key"], ["id"])
    standard_window = Window.partitionBy("key").orderBy("id")
    sliced_df = sliced_window.slice(df)
    assert max(collect_multiset(sliced_df.select(SLICE_COLUMN)).values()) < 2500

    result_df = sliced_window.with_sums(sliced_df, col("id"), "before", "total")
    result_df = sliced_window.with_next(
        sliced_window.with_previous(result_df, "id", "previous"), "id", "next"
    )
    group_total = F.sum("id").over(Window.partitionBy("key"))
    preceding_sum = F.sum("id").over(standard_window) - col("id")
    expected_df = df.select(
        "*",
        preceding_sum,
        group_total,
        lag("id").over(standard_window),
        lead("id").over(standard_window),
    )
    assert collect_multiset(result_df.drop(SLICE_COLUMN)) == collect_multiset(
        expected_df
    )


def test_adjacency_spreads_hub_edges_across_partitions(spark, skewed, as_if_large):
    edges_df = skewed.dropna().toDF("page_id", "next_id")
    frontier_df = spark.range(50).toDF("page_id")
    with Adjacency(edges_df, 6000) as adjacency:
        assert get_largest_partition_fraction(adjacency.steps) < 0.5
        assert collect_multiset(
            adjacency.follow(frontier_df).select(edges_df.columns)
        ) == collect_multiset(edges_df.join(frontier_df, "page_id"))


def test_top_per_group_applies_limit_before_shuffle(skewed, capsys):
    assert "3, Partial" in capture_query_plan(
        top_per_group(skewed, ["key"], "id", 3), capsys
    )


def test_content_pages_scan_uses_predicate_pushdown_and_column_pruning(
    spark, made_up_dir, capsys
):
    plan = capture_query_plan(
        dictionary.content_pages(Tables(spark, made_up_dir)["wiki_page"]), capsys
    )
    assert "EqualTo(page_namespace,0)" in plan
    assert "page_touched" not in plan
