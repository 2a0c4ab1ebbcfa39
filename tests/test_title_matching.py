"""Test candidate article generation for fuzzy title matching."""

import math
from itertools import product

import pytest

from linkloom.learning import title_matching
from linkloom.operators import title_search
from linkloom.workspace import create_small_df
from tests.compare import collect_multiset, count_join_output_rows


@pytest.mark.parametrize("titles_per_half", [0, 1000])
def test_all_titles_within_one_edit_count_as_competing_candidates(
    spark, monkeypatch, titles_per_half
):
    monkeypatch.setattr(title_search, "TITLES_PER_HALF", titles_per_half)
    # The titles and their misspellings are synthetic.
    titles = ["Old_mill", "Old_hill", "Old_till", "Old_xills", "New_gate", "Old_wall"]
    articles_df = create_small_df(
        spark, list(enumerate(titles)), "page_id BIGINT, title STRING"
    )
    queries_df = create_small_df(spark, [("Old_xill",), ("New_gata",)], "title STRING")
    candidates = (
        title_matching.generate_candidates(queries_df, articles_df)
        .filter("one_edit")
        .collect()
    )
    assert {
        (row.title, row.candidate_id): row.rivals for row in candidates
    } == pytest.approx(
        {
            ("New_gata", 4): 0,
            **{("Old_xill", page_id): math.log(4) for page_id in range(4)},
        }
    )


def generate_single_edit_variants(text, alphabet):
    splits = [(text[:n], text[n:]) for n in range(len(text) + 1)]
    return {
        prefix + letter + suffix[skip:]
        for prefix, suffix in splits
        for letter in ("", *alphabet)
        for skip in (0, 1)
    }


@pytest.mark.parametrize("titles_per_half", [0, 5])
def test_edit_classes_count_each_matching_page_once(
    spark, monkeypatch, titles_per_half
):
    monkeypatch.setattr(title_search, "TITLES_PER_HALF", titles_per_half)
    queries = [
        "".join(letters) for n in range(6) for letters in product("ab", repeat=n)
    ]
    titles = [title for n, title in enumerate(queries) if n % 5] + [
        "AB",
        "aab",
        "aAb",
        "",
    ]
    expected_matches = {
        query: [
            n
            for n, title in enumerate(titles)
            if title.lower() in generate_single_edit_variants(query, "ab")
        ]
        for query in queries
    }
    articles_df = create_small_df(
        spark, list(enumerate(titles)), "page_id BIGINT, title STRING"
    )
    matches_df = title_search.near_pages(
        create_small_df(spark, list(zip(queries)), "title STRING"), articles_df, 3
    )
    assert collect_multiset(matches_df) == {
        (query, len(ids), tuple(ids[:3])): 1 for query, ids in expected_matches.items()
    }


def create_same_pattern_titles_df(spark, codepoint_offset, n_titles):
    rows = [(n, f"第{chr(0x4E00 + codepoint_offset + n)}号") for n in range(n_titles)]
    return create_small_df(spark, rows, "page_id BIGINT, title STRING")


def test_join_output_scales_linearly_for_titles_differing_in_one_character(spark):
    def measure_join_rows(n_titles):
        queries_df, articles_df = (
            create_same_pattern_titles_df(spark, offset, n_titles)
            for offset in (0, 5000)
        )
        matches_df = title_search.near_pages(queries_df, articles_df, 2)
        assert collect_multiset(matches_df.drop("title")) == {
            (n_titles, (0, 1)): n_titles
        }
        return count_join_output_rows(matches_df)

    assert measure_join_rows(2000) < 4.5 * measure_join_rows(500)


def test_candidate_truncation_does_not_change_model_or_predictions(spark, monkeypatch):
    def train_and_predict():
        candidates_df = title_matching.generate_candidates(examples_df, articles_df)
        model = title_matching.train(examples_df, articles_df, candidates_df)
        return model, collect_multiset(
            title_matching.guess(examples_df, candidates_df, model)
        )

    articles_df = create_same_pattern_titles_df(spark, 0, 12)
    examples_df = create_same_pattern_titles_df(spark, 100, 9).union(
        articles_df.selectExpr("page_id", "title || ' '")
    )
    result_with_truncation = train_and_predict()
    monkeypatch.setattr(
        title_matching,
        "near_pages",
        lambda queries_df, titles_df, _: title_search.near_pages(
            queries_df, titles_df, 99
        ),
    )
    assert train_and_predict() == result_with_truncation
