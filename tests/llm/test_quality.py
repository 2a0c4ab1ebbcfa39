"""Tests for the gradient-boosted quality model, its text features, and its accuracy on held-out labels."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from linkloom.llm import boosting, jobs, recipes, text
from linkloom.llm.boosting import fit_trees
from linkloom.llm.quality import PRIOR_QUALITY, quality_score, train_quality_model
from linkloom.llm.text_statistics import statistics_matrix, text_statistics
from linkloom.workspace import create_small_df
from tests.llm.helpers import (
    index_by_key,
    create_documents_df,
    generate_text,
    read_table_by_key,
    evaluate_column,
)

LABELS = "doc_id BIGINT, quality INT"


def generate_low_quality_text(seed):
    """Return deliberately corrupted synthetic text."""
    return generate_text(seed, 40).upper().replace(" ", "!!! ")


def test_trees_learn_interaction_and_match_row_wise_traversal():
    matrix = np.random.default_rng(0).normal(size=(3000, 5)).astype(np.float32)
    labels = ((matrix[:, 0] > 0.3) != (matrix[:, 3] > -0.5)).astype(int)
    model = fit_trees(matrix[:2000], labels[:2000])
    assert ((model.predict(matrix[2000:]) > 0.5) == labels[2000:]).mean() > 0.97
    for row, probability in zip(matrix[:20], model.predict(matrix[:20]), strict=True):
        margin = model.base
        for features, thresholds, leaves in zip(
            model.features, model.thresholds, model.leaves, strict=True
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
            margin += leaves[node - len(features)]
        assert probability == pytest.approx(1 / (1 + np.exp(-margin)))


def test_histogram_splits_match_exhaustive_search():
    rng = np.random.default_rng(1)
    bins = rng.integers(0, 12, (4, 300))
    nodes = rng.integers(0, 3, 300)
    residuals = rng.normal(size=300) + (bins[nodes, np.arange(300)] > 5)
    hessians = rng.random(300)

    def score_split(node, feature, threshold):
        child_masks = (
            (nodes == node) & ((bins[feature] > threshold) == is_right)
            for is_right in (False, True)
        )
        return sum(
            residuals[mask].sum() ** 2 / (hessians[mask].sum() + boosting.LEAF_PENALTY)
            for mask in child_masks
        )

    for node, split in enumerate(
        zip(
            *boosting._find_best_splits(bins, nodes, 3, residuals, hessians),
            strict=True,
        )
    ):
        assert score_split(node, *split) == pytest.approx(
            max(
                score_split(node, feature, threshold)
                for feature in range(4)
                for threshold in range(12)
            )
        )


def test_statistics_match_hand_computed_values():
    actual = {
        name: values[1]
        for name, values in text_statistics(
            pa.array(["go", "go go Go.\n7 é\n7 é", ""])
        ).items()
    }
    expected = {
        "n_chars": 17,
        "n_words": 7,
        "n_lines": 3,
        "upper_share": 1 / 17,
        "digit_share": 2 / 17,
        "bytes_per_char": 19 / 17,
        "word_length": 11 / 7,
        "echoed_word_share": 1 / 7,
        "repeated_1_gram_share": 3 / 7,
        "repeated_2_gram_share": 1 / 6,
        "top_1_gram_share": 1 / 7,
        "repeated_line_share": 1 / 3,
        "stop_then_newline": 1 / 3,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)


def test_statistics_are_independent_of_batch_and_window_size(monkeypatch):
    texts = [
        "",
        generate_text(1, 300),
        " \n",
        generate_low_quality_text(2),
        "a",
        "a a a a a a a",
    ]
    batch_stats = statistics_matrix(pa.array(texts))
    monkeypatch.setattr(text, "WINDOW_CHARS", 7)
    assert (
        np.concatenate([statistics_matrix(pa.array([doc])) for doc in texts])
        == batch_stats
    ).all()


def test_handles_edge_case_rows(spark):
    docs = create_documents_df(
        spark,
        [
            *(
                generate_low_quality_text(n) if n % 2 else generate_text(n, 40)
                for n in range(60)
            ),
            None,
        ],
    )
    docs = docs.union(docs).selectExpr(
        "*", "1 AS label", "2 AS quality", "3 AS statistics"
    )
    label_rows = [
        *((n, 1 - n % 2) for n in range(61)),
        (1, 1),
        (2, None),
        (3, 7),
        (None, 1),
        (999, 0),
    ]
    model = train_quality_model(
        docs, create_small_df(spark, label_rows, LABELS), max_rows=50
    )
    texts = [
        None,
        "",
        generate_text(100, 40),
        generate_low_quality_text(101),
        f"{generate_text(102, 2000)} {generate_low_quality_text(103) * 3000}",
    ]
    null_score, empty_score, good_score, bad_score, bad_suffix_score = evaluate_column(
        spark, texts, quality_score("text", model)
    )
    assert 0 <= null_score == empty_score <= 1
    assert good_score > 0.9 and bad_score < 0.1 and bad_suffix_score < 0.3


def test_scores_default_to_prior_without_labels(spark):
    model = train_quality_model(
        create_documents_df(spark, ["a"]), create_small_df(spark, [], LABELS)
    )
    assert evaluate_column(
        spark, [None, generate_low_quality_text(0)], quality_score("text", model)
    ) == pytest.approx([PRIOR_QUALITY] * 2)


def test_held_out_labels_do_not_affect_scores(spark):
    texts = [
        generate_low_quality_text(n) if n % 3 else generate_text(n, 40)
        for n in range(60)
    ]
    held_out = [zlib.crc32(str(n).encode()) % 4 == 2 for n in range(60)]

    def compute_scores(flip):
        labels = create_small_df(
            spark,
            [(n, int((n % 3 == 0) != (flip and held_out[n]))) for n in range(60)],
            LABELS,
        )
        return evaluate_column(
            spark,
            texts,
            recipes.train_and_score_quality(create_documents_df(spark, texts), labels),
        )

    assert compute_scores(flip=True) == compute_scores(flip=False)


def test_quality_scores_job(spark, sample_dir):
    actual = index_by_key(jobs.quality_scores(spark, sample_dir))
    assert actual.keys() == read_table_by_key(sample_dir, "documents").keys()
    for doc_id, row in actual.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert row["predicted"] == (row["score"] >= 0.7)
    label_rows = read_table_by_key(sample_dir, "labels")
    labels = {
        doc_id: row["quality"]
        for doc_id, row in label_rows.items()
        if actual[doc_id]["held_out"]
    }
    for quality in (0, 1):
        assert (
            np.mean(
                [
                    actual[doc_id]["predicted"] == label
                    for doc_id, label in labels.items()
                    if label == quality
                ]
            )
            > 0.9
        )
