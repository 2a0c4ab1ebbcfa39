"""Test exact deduplication against a dictionary-based reference."""

import hashlib
from collections import Counter

from linkloom.llm import exact_dedup, jobs, sql
from linkloom.llm.exact_dedup import find_exact_duplicates, find_first_occurrences
from linkloom.workspace import create_small_df
from tests.compare import collect_multiset
from tests.llm.helpers import assert_matches_sql, create_documents_df, generate_text


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "a"),
        (3, "a"),
        (-4, "a"),
        (5, "A"),
        (6, "a "),
        (None, "A"),
        (None, "b"),
    ]
    docs_df = create_small_df(spark, rows, "id BIGINT, body STRING").selectExpr(
        "*", "1 AS doc_id", "2 AS bucket"
    )
    assert collect_multiset(find_exact_duplicates(docs_df, "id", "body")) == Counter(
        [
            (1, 2, 2, False, digest("")),
            (2, 2, 2, True, digest("")),
            (3, 3, 3, True, digest("a")),
            (3, 3, 3, True, digest("a")),
            (-4, 3, 3, False, digest("a")),
            (5, 5, 2, True, digest("A")),
            (None, 5, 2, False, digest("A")),
            (6, 6, 1, True, digest("a ")),
            (None, None, 1, False, digest("b")),
        ]
    )


def test_small_hash_tables_trigger_multilevel_partitioning(
    spark, as_if_large, monkeypatch
):
    texts = ["hot" if n % 3 == 0 else generate_text(n % 200, 8) for n in range(900)] + [
        generate_text("long", 20_000)
    ] * 12
    max_slice_sizes = []
    original_partition = exact_dedup._partition

    def partition_spy(*args):
        partitioned_df = original_partition(*args)
        max_slice_sizes.append(
            partitioned_df.groupBy("bucket", "slice")
            .count()
            .agg({"count": "max"})
            .first()[0]
        )
        return partitioned_df

    monkeypatch.setattr(exact_dedup, "_partition", partition_spy)
    result_df = find_exact_duplicates(
        create_documents_df(spark, texts), table_bytes=4000
    )
    group_sizes = Counter(texts)
    last_id_by_text = {text: n for n, text in enumerate(texts)}
    assert collect_multiset(result_df) == Counter(
        (
            n,
            last_id_by_text[text],
            group_sizes[text],
            n == last_id_by_text[text],
            digest(text),
        )
        for n, text in enumerate(texts)
    )
    assert len(max_slice_sizes) >= 3
    assert max(max_slice_sizes) <= 30


def test_resolves_hash_collisions_by_comparing_content():
    assert find_first_occurrences(
        [b"a", b"b", b"", b"a", b"ab", b"b"], hash_of=lambda _: 11
    ) == [0, 1, 2, 0, 4, 1]


def test_job_matches_sql(spark, sample_dir):
    assert_matches_sql(
        jobs.exact_duplicates(spark, sample_dir), sample_dir, sql.EXACT_DUPLICATES
    )
