"""Tests for title lookups, suggestions and approximate summaries that have no SQL reference query."""

import random
from collections import Counter, defaultdict

import pytest

from linkloom.operators import link_reports, title_search
from linkloom.operators.membership import TitleFilter
from linkloom.plans import dumps, links, titles
from linkloom.sources.tables import Tables
from tests import made_up
from tests.brute_force import Graph, fold, read_rows, within_one_edit
from tests.compare import collect_multiset


def find_nearest_titles(unknown_titles, title_ids):
    normalized_titles = {title: fold(title) for title in title_ids}
    for title in unknown_titles:
        query = fold(title)
        candidates = [
            (int(normalized != query), known_title)
            for known_title, normalized in normalized_titles.items()
            if within_one_edit(normalized, query)
        ]
        distance, suggestion = min(candidates, default=(None, None))
        yield title, suggestion, title_ids.get(suggestion), distance


def check_suggestions(spark, tables_dir):
    title_ids = Graph.of(tables_dir).title_ids
    unknown_titles = {
        row["title"] for row in read_rows(tables_dir, "title_lookups")
    } - {None, *title_ids}
    assert collect_multiset(titles.title_suggestions(spark, tables_dir)) == Counter(
        find_nearest_titles(unknown_titles, title_ids)
    )


def test_suggestions(spark, tables_dir):
    check_suggestions(spark, tables_dir)


@pytest.mark.parametrize("titles_per_half", [0, 3, 1000])
def test_suggestions_with_many_short_similar_titles(
    spark, tmp_path, monkeypatch, titles_per_half
):
    monkeypatch.setattr(title_search, "TITLES_PER_HALF", titles_per_half)
    rng = random.Random(1)
    random_titles = [
        "".join(rng.choices("aA1: _\U00020000", k=rng.randrange(5))) for _ in range(500)
    ]
    tables = {
        "wiki_page": [
            made_up.page_row(n, title) for n, title in enumerate(random_titles[:60])
        ],
        "title_lookups": [
            (n, 0, title, None, None) for n, title in enumerate(random_titles)
        ],
    }
    check_suggestions(spark, made_up.write_tables(tmp_path, tables))


def test_link_repairs(spark, tables_dir, expected):
    source_counts = dict(
        links.wanted_pages(spark, tables_dir).select("title", "n_sources").collect()
    )
    nearest_titles = find_nearest_titles(source_counts, expected.title_ids)
    expected_repairs = Counter(
        (title, source_counts[title], *repair)
        for title, *repair in nearest_titles
        if repair[0] is not None
    )
    assert (
        expected_repairs
        and collect_multiset(links.link_repairs(spark, tables_dir)) == expected_repairs
    )


def test_lookup_by_position(spark, made_up_dir, tmp_path):
    sorted_rows = sorted(
        titles.sorted_position(spark, made_up_dir, str(tmp_path)).collect()
    )
    for position in (0, 17, -1):
        [row] = titles.lookup_position(
            spark, made_up_dir, str(tmp_path), position
        ).collect()
        assert (row.position, row.title, row.page_id) == sorted_rows[position][:3]
    assert (
        titles.lookup_position(
            spark, made_up_dir, str(tmp_path), len(sorted_rows)
        ).count()
        == 0
    )


@pytest.mark.job("title_membership_filter")
def test_membership_filter_has_no_false_negatives(result, tables_dir, expected):
    maybe_known = dict(result.collect())
    assert maybe_known.keys() == {
        row["title"] for row in read_rows(tables_dir, "title_lookups")
    } - {None}
    unknown_titles = maybe_known.keys() - expected.title_ids.keys()
    assert all(maybe_known[title] for title in maybe_known.keys() - unknown_titles)
    assert (
        sum(maybe_known[title] for title in unknown_titles)
        <= 0.02 * len(unknown_titles) + 3
    )


def test_membership_filter_is_compact_with_low_false_positive_rate(spark, tmp_path):
    titles_df = spark.range(100_000).selectExpr("id", "concat('Page_', id) AS title")
    TitleFilter.write(titles_df.filter("id < 50000"), str(tmp_path))
    n_positives = (
        TitleFilter.read(spark, str(tmp_path))
        .probe(titles_df)
        .filter("maybe_known")
        .count()
    )
    assert 50_000 <= n_positives < 50_250
    assert (
        sum(path.stat().st_size for path in tmp_path.rglob("*") if path.is_file())
        <= 4 * 50_000
    )


@pytest.mark.job("approx_link_profile")
def test_link_profile(result, tables_dir):
    groups = defaultdict(list)
    for link in read_rows(tables_dir, "wiki_pagelinks"):
        groups[link["pl_from_namespace"], link["pl_namespace"]].append(link)
    profile = {row[:2]: row for row in result.collect()}
    assert profile.keys() == groups.keys()
    for namespace_pair, group in groups.items():
        row, counts = profile[namespace_pair], list(
            Counter(link["pl_from"] for link in group).values()
        )
        assert (row.n_links, row.n_sources) == (len(group), len(counts))
        assert row.n_titles == pytest.approx(
            len({link["pl_title"] for link in group}), rel=0.05, abs=2
        )
        for quantile, value in [(0.5, row.median_links), (0.99, row.p99_links)]:
            assert value in counts
            assert sum(count < value for count in counts) <= (quantile + 0.005) * len(
                counts
            )
            assert sum(count <= value for count in counts) >= (quantile - 0.005) * len(
                counts
            )


def check_heavy_hitters(heavy_hitters, pagelinks):
    true_counts = collect_multiset(pagelinks.select("pl_namespace", "pl_title"))
    estimates = {row[:2]: row.n_links for row in heavy_hitters.collect()}
    error_bound = 0.001 * true_counts.total()
    assert {
        target for target, count in true_counts.items() if count >= 2 * error_bound
    } <= estimates.keys()
    assert all(
        true_counts[target] >= error_bound >= abs(estimate - true_counts[target])
        for target, estimate in estimates.items()
    )


@pytest.mark.job("heavy_link_targets")
def test_heavy_hitters_from_dump(spark, result, tables_dir):
    pagelinks = dumps.read_dump_rows(
        Tables(spark, tables_dir), "pagelinks", made_up.DATE
    )
    check_heavy_hitters(result, pagelinks)


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    pagelinks = spark.range(200_000).selectExpr(
        "-1 AS pl_namespace",
        "concat('a:', if(id % 2 = 0, id, floor(sqrt(pmod(hash(id), 90000))))) AS pl_title",
    )
    check_heavy_hitters(link_reports.find_frequent_targets(pagelinks, 0.002), pagelinks)
