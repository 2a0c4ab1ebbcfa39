"""Test spaced-seed decontamination against a brute-force sliding-window search."""

import re
from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import pytest
from pyspark.sql.functions import udf

from linkloom.llm import decontamination, jobs, spaced_seeds, sql
from linkloom.llm.decontamination import (
    EvidenceThresholds,
    find_matches,
    flag_contaminated,
)
from linkloom.llm.spaced_seeds import SeedFamily
from linkloom.llm.tables import read_table
from linkloom.workspace import create_small_df
from tests.compare import collect_multiset
from tests.llm.helpers import (
    assert_matches_sql,
    create_documents_df,
    replace_words,
    generate_text,
    words,
    write_corpus,
)


def items(spark, texts):
    return create_documents_df(spark, texts).withColumnRenamed("doc_id", "item_id")


def find_overlaps(*tables, **options):
    return find_matches(*tables, **options).per_item()


def find_sliding_window_overlaps(texts, item_texts):
    """Return the number of matching words in the best window of each overlapping document-item pair."""
    best_counts = {}
    for doc_id, text in enumerate(texts):
        for item_id, item in enumerate(item_texts):
            doc_words, item_words = (
                re.findall(r"[^\W_]+", (content or "").lower())
                for content in (text, item)
            )
            diagonals = defaultdict(list)
            for doc_pos, word in enumerate(doc_words):
                for item_pos in (
                    n for n, item_word in enumerate(item_words) if item_word == word
                ):
                    diagonals[doc_pos - item_pos].append(doc_pos)
            counts = [
                sum(0 <= n - start < 13 for n in positions)
                for positions in diagonals.values()
                for start in positions
            ]
            if item_words and max(counts, default=0) >= min(len(item_words), 11):
                best_counts[doc_id, item_id] = max(counts)
    return best_counts


def test_tolerates_any_two_substitutions_but_not_three(spark):
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    texts = [
        f"{generate_text(n, n % 4)} {replace_words(words('item', 13), positions, n)}"
        for n, positions in enumerate(substitutions)
    ]
    overlaps_df = find_overlaps(
        create_documents_df(spark, texts), items(spark, [generate_text("item", 13)])
    )
    assert sorted(row.doc_id for row in overlaps_df.collect()) == list(range(78))


@pytest.mark.parametrize("passages_per_seed", [0, 16])
def test_filtering_seed_extension_and_chunking_preserve_all_matches(
    spark, monkeypatch, passages_per_seed
):
    monkeypatch.setattr(spaced_seeds, "STRETCH_WORDS", 16)
    monkeypatch.setattr(decontamination, "PASSAGES_PER_SEED", passages_per_seed)
    rng = Random(0)
    item_words = [words(f"item {n}", n) for n in (3, 6, 7, 10, 12, 14, 40, 70)]
    item_texts = [
        *map(" ".join, item_words),
        None,
        "",
        "la " * 20,
        " ".join(item_words[6]),
    ]
    texts = [None, "", "?!", "La, la. " * 30, "la " * 10]
    for n in range(150):
        source = rng.choice(item_words)
        passage = source[rng.randrange(max(len(source) - 12, 1)) :][
            : rng.randint(9, 20)
        ]
        mutated = replace_words(
            passage, rng.sample(range(len(passage)), rng.randint(0, 3)), n
        )
        texts.append(
            f"{generate_text(n, n % 37)}\n{mutated.upper().replace(' ', ', ', 2)}. {generate_text(-n - 0.5, n % 5)}"
        )
    overlaps = find_overlaps(
        create_documents_df(spark, texts), items(spark, item_texts), filter_cells=3
    ).collect()
    assert {
        (row.doc_id, row.item_id): row.n_equal for row in overlaps
    } == find_sliding_window_overlaps(texts, item_texts)
    assert len(overlaps) > 30


def test_items_shorter_than_every_mask_require_exact_match(spark):
    short_items = [words(f"item {n}", n) for n in range(1, 7)]
    copies = [" ".join(item_words) for item_words in short_items]
    quotes = [
        f"{generate_text(n, 20)} {copy.upper()}! {generate_text(n + 6, 5)}"
        for n, copy in enumerate(copies)
    ]
    near_misses = [
        replace_words(item_words, [n // 2], n)
        for n, item_words in enumerate(short_items)
    ]
    overlaps_df = find_overlaps(
        create_documents_df(spark, copies + quotes + near_misses),
        items(spark, [*copies, "?!", generate_text(99, 20)]),
    )
    assert collect_multiset(overlaps_df) == {
        (n + id_offset, n, n + 1, pos, pos, not pos): 1
        for id_offset, pos in ((0, 0), (6, 20))
        for n in range(6)
    }


def test_short_items_flag_contamination_only_with_sufficient_evidence(spark, tmp_path):
    # The benchmark items and the documents that quote them are synthetic.
    benchmark = [
        "A",
        "none of the above",
        "quokka",
        "what is the capital of old Amberlow",
    ]
    clean = [
        f"{generate_text(0, 9)} a {generate_text(1, 9)}",
        "Options:\nA)\nB)",
        "I like none of the above.\nNone of\nthe above",
    ]
    contaminated = [
        "(a)",
        "Pick one:\n- None of the above!\nThanks",
        "see the quokka",
        *[f"so {benchmark[3]} now"] * 2,
    ]
    rows = [(n, text, None, None, None) for n, text in enumerate(clean + contaminated)]
    corpus_dir = write_corpus(tmp_path, documents=rows, benchmark=enumerate(benchmark))
    flags_df = jobs.benchmark_overlaps(spark, corpus_dir)
    assert_matches_sql(flags_df, corpus_dir, sql.BENCHMARK_OVERLAPS)
    assert collect_multiset(flags_df.select("doc_id", "contaminated", "n_items")) == {
        (n, n >= 3, 1): 1 for n in range(8)
    }
    tables = (
        read_table(spark, corpus_dir, name) for name in ("documents", "benchmark")
    )
    assert (
        find_overlaps(*tables, evidence=EvidenceThresholds(rare_share=1))
        .filter("telling")
        .count()
        == 8
    )


def test_shared_question_stems_use_single_scan_without_per_item_fanout(
    spark, monkeypatch
):
    candidate_counts = Counter()
    original_verify = decontamination._verify
    n_read = spark.sparkContext.accumulator(0)

    def verify_spy(candidates, seeds):
        candidate_counts.update(dict(candidates.groupBy("doc_id").count().collect()))
        return original_verify(candidates, seeds)

    monkeypatch.setattr(decontamination, "_verify", verify_spy)
    short_stem = "which of the following is the most likely cause of"
    long_stem = generate_text("stem", 12)
    stems = [short_stem] * 200 + [long_stem] * 300
    questions = [
        f"q{n} " * (n % 3) + stem + f" q{n}" * 8 for n, stem in enumerate(stems)
    ]
    texts = [
        f"{questions[7]} {questions[250]}",
        *(question.replace("q", "t") for question in questions[1:]),
    ]
    count_reads_udf = udf(lambda text: n_read.add(1) or text).asNondeterministic()
    docs_df = create_documents_df(spark, texts).withColumn(
        "text", count_reads_udf("text")
    )
    actual = collect_multiset(
        find_matches(docs_df, items(spark, questions), filter_cells=500).per_document()
    )
    assert actual == {
        (0, True, 301, 7, 13): 1,
        **{(n, True, 300, 200, 12): 1 for n in range(200, 500)},
    }
    assert (
        candidate_counts.keys() == {0, *range(200, 500)}
        and candidate_counts[499] < 100
        and n_read.value == 500
    )


def test_handles_edge_case_rows(spark):
    contaminated_text = f"{generate_text(1, 50_000)} {generate_text('item', 20)}"
    rows = [
        (1, contaminated_text),
        (1, contaminated_text),
        (None, contaminated_text),
        (2, None),
        (3, generate_text(3, 30)),
    ]
    docs_df = create_small_df(spark, rows, "id BIGINT, body STRING").selectExpr(
        "*", "0 AS doc_id", "1 AS seed"
    )
    benchmark_df = items(spark, [generate_text("item", 20)])
    matches = find_matches(docs_df, benchmark_df.union(benchmark_df), "id", "body")
    assert collect_multiset(matches.per_item()) == {
        (1, 0, 13, 50_000, 50_013, True): 1,
        (None, 0, 13, 50_000, 50_013, True): 1,
    }
    expected_clean = {(doc_id, False, 0, None, None): 1 for doc_id in (None, 2, 3)}
    assert collect_multiset(flag_contaminated(docs_df, matches, "id")) == {
        (1, True, 1, 0, 13): 2,
        **expected_clean,
    }


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="No mask survives"):
        SeedFamily(["1111111"])


def test_job_matches_sql(spark, sample_dir):
    assert_matches_sql(
        jobs.benchmark_overlaps(spark, sample_dir), sample_dir, sql.BENCHMARK_OVERLAPS
    )
