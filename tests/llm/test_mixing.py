"""Tests for raking to target marginals, using hand-computed examples and invariants."""

import math
from collections import Counter
from random import Random

import pytest

from linkloom.llm import jobs, mixing, recipes
from linkloom.llm.mixing import Marginal, estimate_tokens, mix
from linkloom.llm.topics import train_topic_model, predict_topic
from linkloom.workspace import create_small_df
from tests.llm.helpers import index_by_key, read_table_by_key, evaluate_column, words

SCHEMA = "doc_id BIGINT, source STRING, lang STRING, tokens BIGINT"


def shares(rows, attribute, weight_col, tokens_col="tokens"):
    sums = Counter()
    for row in rows:
        sums[row[attribute]] += row[tokens_col] * row[weight_col]
    return {
        value: weighted_tokens / sums.total() for value, weighted_tokens in sums.items()
    }


def test_correlated_attributes_all_meet_their_targets(spark):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id",
        "CASE WHEN id % 10 < 6 THEN 'web' WHEN id % 10 < 9 THEN 'books' END AS source",
        "if(id % 10 + id % 7 < 10, 'en', 'de') AS lang",
        "int((id % 10 + id % 11) DIV 7) AS topic",
        "10 + id % 13 * (1 + id % 2) AS tokens",
    )
    targets = {
        "source": {"web": 0.4, "books": 0.4, None: 0.2},
        "lang": {"en": 0.6, "de": 0.4},
    }
    marginals = [
        *(Marginal(name, weights) for name, weights in targets.items()),
        Marginal("topic", exponent=0),
    ]
    rows = index_by_key(mix(docs, marginals, "tokens", 0.25))
    for attribute, weights in (
        targets | {"topic": dict.fromkeys(range(3), 1 / 3)}
    ).items():
        assert shares(rows.values(), attribute, "probability") == pytest.approx(
            weights, abs=1e-4
        )
        assert shares(rows.values(), attribute, "selected") == pytest.approx(
            weights, abs=0.02
        )
    total_tokens = sum(row["tokens"] for row in rows.values())
    assert sum(
        row["tokens"] * row["probability"] for row in rows.values()
    ) == pytest.approx(total_tokens / 4, rel=1e-4)
    assert index_by_key(
        mix(docs.repartition(3), marginals, "tokens", 0.25).drop("probability")
    ) == {
        doc_id: {name: value for name, value in row.items() if name != "probability"}
        for doc_id, row in rows.items()
    }


@pytest.mark.parametrize("most_local_cells", [0, 100])
def test_matches_hand_computed_probabilities(spark, monkeypatch, most_local_cells):
    # Raking preserves the odds ratio of 4, so uniform marginals of 30 tokens require cells of 20, 10, 10 and 20.
    monkeypatch.setattr(mixing, "MOST_LOCAL_CELLS", most_local_cells)
    monkeypatch.setattr(mixing, "TOLERANCE", 1e-3)
    rows = [
        (0, "a", "en", 400),
        (1, "a", None, 100),
        (2, "b", "en", 50),
        (3, "b", None, 50),
    ]
    uniform_marginals = [Marginal("source", exponent=0), Marginal("lang", exponent=0)]
    actual = index_by_key(
        mix(create_small_df(spark, rows, SCHEMA), uniform_marginals, "tokens", 0.1)
    )
    assert [actual[n]["probability"] for n in range(4)] == pytest.approx(
        [0.05, 0.1, 0.2, 0.4], rel=1e-3
    )


def test_fully_samples_scarce_source_and_excludes_unlisted_source(spark):
    rows = [
        (0, "rare", "en", 10),
        (1, "web", "en", 690),
        (2, "books", "en", 200),
        (3, "spam", "en", 100),
    ]
    target = Marginal("source", {"rare": 1, "web": 1, "books": 1, "absent": 5})
    actual = index_by_key(
        mix(create_small_df(spark, rows, SCHEMA), [target], "tokens", 0.31)
    )
    assert [actual[n]["probability"] for n in range(4)] == pytest.approx(
        [1, 150 / 690, 0.75, 0]
    )


def test_handles_edge_case_rows_and_conflicting_targets(spark):
    rows = [
        (0, "a", "en", 50),
        (0, "a", "en", 50),
        (None, None, None, 100),
        (1, "a", "en", None),
        (2, "c", "fr", -3),
    ]
    docs = create_small_df(spark, rows, SCHEMA).selectExpr(
        "*", "1 AS cell", "2 AS _salt", "'x' AS Selected"
    )
    result = mix(
        docs,
        [Marginal("source", {"a": 9, None: 1}), Marginal("lang", exponent=0)],
        "tokens",
        0.5,
    )
    assert result.columns == [
        "doc_id",
        "source",
        "lang",
        "tokens",
        "cell",
        "_salt",
        "probability",
        "selected",
    ]
    assert Counter(
        (row.doc_id, round(row.probability, 6)) for row in result.collect()
    ) == {
        (0, 0.5): 2,
        (None, 0.5): 1,
        (1, 0.5): 1,
        (2, 0.0): 1,
    }


def test_probabilities_match_document_level_raking(spark):
    rng = Random(0)
    pairs = [(rng.choice("aaabbc"), rng.choice("xxyz")) for _ in range(300)]
    rows = [
        (n, *pair, rng.randint(1, 99))
        for n, pair in enumerate(pairs + [("c", "z")] * 40)
    ]
    targets = {1: {"a": 0.3, "b": 0.4, "c": 0.3}, 2: {"x": 0.4, "y": 0.4, "z": 0.2}}
    weights, budget = [1.0] * len(rows), 0.45 * sum(row[3] for row in rows)
    for _ in range(200):
        for axis, target_shares in targets.items():
            sampled_tokens = Counter()
            for row, weight in zip(rows, weights, strict=True):
                sampled_tokens[row[axis]] += row[3] * min(weight, 1)
            weights = [
                weights[row[0]]
                * budget
                * target_shares[row[axis]]
                / sampled_tokens[row[axis]]
                for row in rows
            ]
    marginals = [Marginal("source", targets[1]), Marginal("lang", targets[2])]
    actual = index_by_key(
        mix(create_small_df(spark, rows, SCHEMA), marginals, "tokens", 0.45)
    )
    assert [actual[n]["probability"] for n in range(340)] == pytest.approx(
        [min(w, 1) for w in weights], abs=1e-4
    )
    assert max(weights) > 1


def test_token_estimate_does_not_rely_on_whitespace(spark):
    assert evaluate_column(
        spark, [None, "", "a b c", "水" * 5500], estimate_tokens("text")
    ) == [0, 0, 2, 4125]


def test_recovers_synthetic_topics_in_every_language(spark):
    def generate_topic_text(lang, true_topic, seed):
        rng = Random(seed)
        if lang == "ja":
            return "".join(
                chr(0x4E00 + 99 * rng.choice([9, 9, true_topic]) + rng.randrange(99))
                for _ in range(200)
            )
        return " ".join(
            rng.choices(background_words, k=140)
            + rng.choices(topic_words[true_topic], k=60)
        )

    background_words = words("background", 2000)
    topic_words = [words(n, 100) for n in range(4)]
    ground_truth = [
        (["en", "en", None, "ja"][n % 4], [0, 0, 1, 2, 3][n % 5]) for n in range(800)
    ]
    rows = [
        (n, generate_topic_text(lang, true_topic, n), lang)
        for n, (lang, true_topic) in enumerate(ground_truth)
    ]
    rows += [(800, None, "en"), (801, "1 2", "en"), (802, f"{rows[0][1]} " * 500, "en")]
    docs = create_small_df(
        spark, rows, "doc_id BIGINT, text STRING, lang STRING"
    ).selectExpr("*", "1 AS lot")
    actual = dict(
        docs.select(
            "doc_id",
            predict_topic("text", "lang", train_topic_model(docs, 4, max_rows=500)),
        ).collect()
    )
    assert [actual.pop(n) for n in (800, 801, 802)] == [None, None, actual[0]]
    for langs in (["en", None], ["ja"]):
        pairs = {
            (true_topic, actual[n])
            for n, (lang, true_topic) in enumerate(ground_truth)
            if lang in langs
        }
        assert sorted(topic for _, topic in pairs) == [0, 1, 2, 3]


def test_topic_model_trains_on_all_documents(spark):
    common_df = spark.range(20_000).selectExpr(
        "id AS doc_id", "'plain words' AS text", "'en' AS lang"
    )
    rare_df = spark.range(-40, 0).selectExpr(
        "id", "if(id % 2 = 0, 'oak elm', 'cod eel')", "concat('rare', ~id DIV 10)"
    )
    model = train_topic_model(common_df.union(rare_df), 2)
    assert {lang: topic_matrix.shape[1] for lang, topic_matrix in model.items()} == {
        "en": 2
    } | {f"rare{n}": 2 for n in range(4)}
    actual = (
        rare_df.toDF(*common_df.columns)
        .select("lang", "text", predict_topic("text", "lang", model))
        .distinct()
        .collect()
    )
    assert len(actual) == len({(lang, topic) for lang, _, topic in actual}) == 8


def test_source_mixture_job(spark, sample_dir):
    actual = index_by_key(jobs.source_mixture(spark, sample_dir))
    docs = read_table_by_key(sample_dir, "documents")
    assert {doc_id: row["n_tokens"] for doc_id, row in actual.items()} == {
        doc_id: math.ceil(len(doc["text"].encode()) / 4) for doc_id, doc in docs.items()
    }
    rows = [row | {"all": 1} for row in actual.values()]
    for marginal in recipes.MIXTURE:
        input_shares = shares(rows, marginal.attribute, "all", "n_tokens")
        max_shares, scale = {
            value: share / recipes.MIXTURE_TOKEN_SHARE
            for value, share in input_shares.items()
        }, 1
        for _ in range(100):
            expected = {
                value: min(scale * share**marginal.exponent, max_shares[value])
                for value, share in input_shares.items()
            }
            scale /= sum(expected.values())
        assert shares(
            rows, marginal.attribute, "probability", "n_tokens"
        ) == pytest.approx(expected, abs=1e-3)
