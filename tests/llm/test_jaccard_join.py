"""Test the parity-sketch Jaccard join against a brute-force all-pairs comparison."""

import re
from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linkloom.llm import jaccard_join, jobs, sql
from linkloom.llm.components import find_connected_components
from linkloom.llm.jaccard_join import find_near_duplicates
from linkloom.llm.parity_sketch import ShingleSetGroup, SimilarityConfig
from linkloom.workspace import create_small_df
from tests.compare import collect_multiset
from tests.llm.helpers import (
    assert_matches_sql,
    index_by_key,
    create_documents_df,
    replace_words,
    generate_text,
    words,
)


def extract_shingles(text, n_words):
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(tokens[start : start + n_words])
        for start in range(max(len(tokens) - n_words + 1, bool(tokens)))
    }


def brute_force_jaccard_join(texts, similarity):
    """Return each text's shingle count and component ID, and the Jaccard index of each similar pair."""
    shingle_sets = [extract_shingles(text, similarity.shingle_words) for text in texts]
    labels, links = list(range(len(texts))), {}
    for (left_id, left_set), (right_id, right_set) in combinations(
        enumerate(shingle_sets), 2
    ):
        if left_set and Fraction(
            len(left_set & right_set), len(left_set | right_set)
        ) >= Fraction(str(similarity.threshold)):
            links[left_id, right_id] = len(left_set & right_set) / len(
                left_set | right_set
            )
            min_label, max_label = sorted([labels[left_id], labels[right_id]])
            labels = [min_label if label == max_label else label for label in labels]
    return list(zip(map(len, shingle_sets), labels, strict=True)), links


def generate_edge_case_texts():
    rng = Random(0)
    texts = [
        None,
        "",
        " \n\t",
        "",
        "One two",
        "one\x0bTWO ",
        "one two three",
        "É a",
        "é a",
        "a b",
        "a b",
    ]
    texts += ["ha " * 9, "HA " * 400, "ha " * 4]
    # Pairs at and just below the threshold, including on either side of the size band boundaries.
    for size in (5, 10, 125, 130, 155, 260, 315):
        texts += [generate_text(size, size + 4), generate_text(size, size * 4 // 5 + 4)]
        texts += [
            generate_text(-size - 0.5, size + 4),
            generate_text(-size - 0.5, size * 4 // 5 + 3),
        ]
    # A transitive chain whose endpoints share no shingles.
    texts += [
        " ".join(words("chain", 300)[start : start + 104])
        for start in range(0, 190, 10)
    ]
    # Near duplicates, many of which fall just below the threshold against every other text.
    texts += [
        replace_words(words("base", 150), rng.sample(range(150), rng.randint(0, 5)), n)
        for n in range(120)
    ]
    # Texts that consist mostly of a shared passage but are still below the threshold.
    texts += [
        f"{generate_text('passage', 100)} {generate_text(f'own {n}', 14)}"
        for n in range(25)
    ]
    texts += [
        generate_text("long", 20_000),
        replace_words(words("long", 20_000), range(0, 20_000, 60), 0),
        generate_text("alone", 50),
    ]
    rng.shuffle(texts)
    return texts


def assert_members(result, expected):
    actual = index_by_key(result.members)
    assert [
        (actual[n]["n_shingles"], actual[n]["component_id"]) for n in range(len(actual))
    ] == expected


def test_components_match_brute_force_with_small_tiles(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(jaccard_join, "MOST_TILE_SHINGLES", 1000)
    texts = generate_edge_case_texts()
    members, links = brute_force_jaccard_join(texts, SimilarityConfig())
    result = find_near_duplicates(create_documents_df(spark, texts))
    assert_members(result, members)
    assert {
        (left, right): jaccard for left, right, jaccard in result.links.collect()
    }.items() <= links.items()


@pytest.fixture
def n_entries(monkeypatch):
    """Use small tiles and record the number of shingle sets shuffled in each comparison pass."""
    monkeypatch.setattr(jaccard_join, "MOST_TILE_SHINGLES", 1500)
    counts = []
    original_compare = jaccard_join._CandidateGroups._compare

    def compare_spy(candidate_groups, entries):
        counts.append(entries.count())
        return original_compare(candidate_groups, entries)

    monkeypatch.setattr(jaccard_join._CandidateGroups, "_compare", compare_spy)
    return counts


def test_templated_texts_are_partitioned_by_slot_values(spark, n_entries, monkeypatch):
    monkeypatch.setattr(jaccard_join, "TILES_WORTH_A_SPLIT", 8)

    def fill_template(template, values):
        return (
            " ".join(
                f"{generate_text(f'{template} {slot}', 14)} {value}"
                for slot, value in enumerate(values)
            )
            + " a b c d"
        )

    texts = [
        fill_template("unique", words(n, 6)[:4] + ["same"] * 2) for n in range(200)
    ]
    texts += [
        fill_template("drawn", Random(n).choices(range(12), k=6)) for n in range(500)
    ]
    members, links = brute_force_jaccard_join(texts, SimilarityConfig())
    assert_members(find_near_duplicates(create_documents_df(spark, texts)), members)
    all_tile_pairs_cost = (
        (200**2 + 500**2) * members[0][0] / jaccard_join.MOST_TILE_SHINGLES
    )
    assert len(links) > 30 and n_entries[-1] < all_tile_pairs_cost / 3


def test_cost_is_linear_when_near_duplicates_match_only_the_original(spark, n_entries):
    texts = [
        *(
            f"{generate_text('original', 124)} {generate_text(n, 20)}"
            for n in range(400)
        ),
        generate_text("original", 124),
    ]
    assert_members(
        find_near_duplicates(create_documents_df(spark, texts)),
        [(140, 0)] * 400 + [(120, 0)],
    )
    assert len(n_entries) == 2 and sum(n_entries) < 3 * len(texts)


def test_finds_every_link_at_custom_threshold(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "MOST_TILE_SHINGLES", 4000)
    texts = generate_edge_case_texts()
    similarity = SimilarityConfig(0.7, shingle_words=3)
    members, links = brute_force_jaccard_join(texts, similarity)
    result = find_near_duplicates(
        create_documents_df(spark, texts), similarity=similarity, every_link=True
    )
    assert_members(result, members)
    duplicate_ids = {
        right_id for (_, right_id), jaccard in links.items() if jaccard == 1
    }
    expected = [
        (*pair, jaccard)
        for pair, jaccard in links.items()
        if duplicate_ids.isdisjoint(pair)
    ]
    assert sorted(map(tuple, result.links.collect())) == expected


@settings(max_examples=300, deadline=None)
@given(
    st.sampled_from([0.5, 0.7, 0.8, 0.95, 1]),
    st.integers(1, 700),
    st.floats(0, 1),
    st.sampled_from([64, 57]),
)
def test_sketches_have_no_false_negatives_at_threshold(
    threshold, n_common, left_fraction, n_bits
):
    # With fewer bits, the shingle hashes are concentrated in a few sketch cells.
    similarity = SimilarityConfig(threshold)
    n_unshared = int(n_common / Fraction(str(threshold))) - n_common
    hashes = np.random.default_rng(n_common).integers(
        2**n_bits, size=n_common + n_unshared, dtype=np.uint64
    )
    n_left_only = int(left_fraction * n_unshared)
    left = np.sort(hashes[: n_left_only + n_common])
    right = np.sort(hashes[n_left_only:])
    assert any(
        len(np.intersect1d(left_sketch, right_sketch))
        >= max(left_min_overlap, right_min_overlap)
        for left_min_overlap, left_sketch in similarity.join_sketches(left)
        for right_min_overlap, right_sketch in similarity.join_sketches(right)
    )
    group = ShingleSetGroup([left, right, np.sort(hashes[::2])], similarity)
    assert group.plausible(0, np.array([1])).tolist() == [1]
    assert group.verify(0, 1) == n_common / len(hashes)


def test_finds_connected_components_of_long_chain(spark):
    links = [(n, n + 1) for n in range(60)] + [(100, 200), (-5, 200)]
    components_df = find_connected_components(
        create_small_df(spark, links, "a BIGINT, b BIGINT")
    )
    assert sorted(collect_multiset(components_df).elements()) == [
        (-5, -5),
        *((n, 0) for n in range(61)),
        (100, -5),
        (200, -5),
    ]


def test_rejects_low_thresholds():
    with pytest.raises(ValueError, match="threshold"):
        SimilarityConfig(0.3)


def test_handles_edge_case_rows(spark):
    rows = [
        (7, f"z {generate_text(0, 40)}"),
        (7, "a b"),
        (7, "a b"),
        (None, "a b"),
        (-1, "A B"),
        (3, None),
        (4, ""),
    ]
    docs_df = create_small_df(spark, rows, "id INT, body STRING").selectExpr(
        "*", "0 AS doc_id", "1 AS size", "2 AS cell"
    )
    members_df = find_near_duplicates(docs_df, "id", "body").members
    assert sorted(collect_multiset(members_df).elements()) == [
        (-1, 1, -1, -1),
        (3, 0, 3, 3),
        (4, 0, 4, 4),
        (7, 1, -1, -1),
    ]


def test_job_matches_sql(spark, sample_dir):
    assert_matches_sql(
        jobs.near_duplicates(spark, sample_dir), sample_dir, sql.NEAR_DUPLICATES
    )
