"""Tests for the string kernel against a substring-set reference, and for held-out language ID accuracy."""

import zlib
from random import Random

import numpy as np
import pytest

from linkloom.llm import jobs, language, text
from linkloom.llm.language import (
    Landmarks,
    LanguageModel,
    predict_language,
    spectrum,
    train_language_model,
)
from linkloom.workspace import create_small_df
from tests.llm.helpers import (
    index_by_key,
    read_table_by_key,
    evaluate_column,
    write_corpus,
)

# Syllables for three synthetic languages; the first two share an alphabet.
SYLLABLES = {
    "aa": ["ka", "to", "mi", "ru"],
    "bb": ["ak", "ot", "mur", "ik"],
    "cc": ["ζω", "λα", "水", "𐐨"],
}
SCHEMA = "doc_id BIGINT, text STRING, lang STRING"


def generate_language_text(lang, seed, n_words=30):
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def compute_substring_kernel(left, right):
    def substrings(doc):
        padded = (
            f" {''.join(char.lower() if char.isalpha() else ' ' for char in doc)}    "
        )
        return {
            padded[start : start + n]
            for n in range(1, 5)
            for start in range(len(padded) - 3)
        }

    return (
        len(substrings(left) & substrings(right))
        / (len(substrings(left)) * len(substrings(right))) ** 0.5
    )


def test_matches_kernel_ridge_regression_when_all_texts_are_landmarks(monkeypatch):
    monkeypatch.setattr(text, "WINDOW_CHARS", 16)
    monkeypatch.setattr(language, "BATCH_CELLS", 1000)
    train_texts = [
        generate_language_text(lang, n) for n, lang in enumerate(list(SYLLABLES) * 4)
    ]
    test_texts = [
        generate_language_text("aa", 50).upper(),
        generate_language_text("cc", 51) + " 12, é!",
        "x",
        "",
        generate_language_text("bb", 52),
    ]
    targets = np.tile(np.eye(3), (4, 1))
    gram, cross_kernel = (
        np.array(
            [
                [compute_substring_kernel(left, right) for right in train_texts]
                for left in split
            ]
        )
        for split in (train_texts, test_texts)
    )
    landmarks = Landmarks([spectrum(doc) for doc in train_texts])
    assert np.array(
        [landmarks.kernels(spectrum(doc)) for doc in test_texts]
    ) == pytest.approx(cross_kernel)
    weights = landmarks.fold(language.fit_nystroem_ridge(gram, gram, targets))
    scores = LanguageModel(list(SYLLABLES), landmarks.vocabulary, weights).scores(
        test_texts
    )
    assert scores == pytest.approx(
        cross_kernel
        @ np.linalg.solve(gram + language.RIDGE_PENALTY * np.eye(12), targets),
        abs=1e-5,
    )


def test_handles_edge_case_rows_and_rare_language(spark):
    rows = [
        (n, generate_language_text(lang, n), lang)
        for n, lang in enumerate(["aa"] * 200 + ["bb"] * 4 + ["cc"] * 20)
    ]
    rows += [
        rows[0],
        (300, None, "dd"),
        (301, "123", "dd"),
        (302, "words", None),
        (None, "words", "dd"),
    ]
    docs = create_small_df(spark, rows, SCHEMA).selectExpr("*", "1 AS rank", "2 AS lot")
    model = train_language_model(
        docs, rows_per_language=30, max_rows=40, n_landmarks=15
    )
    assert model.languages == ["aa", "bb", "cc"]
    texts = [
        None,
        "",
        "12 + 3 \u0301",
        *(generate_language_text(lang, 999, 5) for lang in SYLLABLES),
        "1 " * 300_000 + generate_language_text("bb", 7),
    ]
    predictions = evaluate_column(spark, texts, predict_language("text", model))
    assert [prediction["lang"] for prediction in predictions] == [
        "und",
        "und",
        "und",
        "aa",
        "bb",
        "cc",
        "bb",
    ]
    assert [prediction["score"] for prediction in predictions[:3]] == [0, 0, 0]
    assert all(0.3 < prediction["score"] <= 1 for prediction in predictions[3:])


def test_selects_landmarks_for_languages_with_only_long_texts(spark):
    lengths = {"aa": 30, "bb": 3000, "cc": 3000}
    rows = [
        (n, generate_language_text(lang, n, lengths[lang]), lang)
        for n, lang in enumerate(["aa"] * 100 + ["bb", "cc"] * 10)
    ]
    assert min(len(text) for _, text, lang in rows if lang != "aa") > 10_000
    model = train_language_model(create_small_df(spark, rows, SCHEMA), n_landmarks=6)
    test_texts = [
        generate_language_text(lang, 500 + n, lengths[lang])
        for n in range(10)
        for lang in lengths
    ]
    assert [
        prediction["lang"]
        for prediction in evaluate_column(
            spark, test_texts, predict_language("text", model)
        )
    ] == list(lengths) * 10


def test_breaks_ties_by_language_name(spark):
    model = LanguageModel(
        ["aa", "bb"], spectrum("word"), np.ones((len(spectrum("word")), 2), np.float32)
    )
    assert evaluate_column(spark, ["word"], predict_language("text", model)) == [
        {"lang": "aa", "score": 1}
    ]


def test_held_out_labels_do_not_affect_predictions(spark, tmp_path_factory):
    def get_predictions(held_out_label):
        langs = enumerate(list(SYLLABLES) * 10)
        labelled = [
            (
                n,
                generate_language_text(lang, n),
                lang,
                zlib.crc32(str(n).encode()) % 3 == 1,
            )
            for n, lang in langs
        ]
        rows = [
            (n, doc, held_out_label if held_out else lang, None, None)
            for n, doc, lang, held_out in labelled
        ]
        actual = index_by_key(
            jobs.languages(
                spark, write_corpus(tmp_path_factory.mktemp("corpus"), documents=rows)
            )
        )
        return {
            doc_id: (row["lang_pred"], round(row["score"], 4))
            for doc_id, row in actual.items()
        }

    assert get_predictions("zz") == get_predictions(None)


def test_predicts_undetermined_without_labels(spark):
    model = train_language_model(create_small_df(spark, [(1, "words", None)], SCHEMA))
    assert evaluate_column(spark, ["words"], predict_language("text", model)) == [
        {"lang": "und", "score": 0}
    ]


def test_languages_job(spark, sample_dir):
    actual = index_by_key(jobs.languages(spark, sample_dir))
    docs = read_table_by_key(sample_dir, "documents")
    assert {doc_id: row["held_out"] for doc_id, row in actual.items()} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in docs
    }
    is_correct = [
        row["lang_pred"] == docs[doc_id]["lang"]
        for doc_id, row in actual.items()
        if row["held_out"]
    ]
    assert np.mean(is_correct) > 0.97
