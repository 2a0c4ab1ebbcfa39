"""Tests comparing token counts with the reference `tokenizers` library."""

import json
import os
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from linkloom.llm import jobs, token_counts
from linkloom.llm.token_counts import TokenCounter, count_bpe_tokens, token_count
from tests.llm.helpers import (
    index_by_key,
    create_documents_df,
    generate_text,
    read_table_by_key,
    evaluate_column,
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "It's 2024: they'LL pay 3.50€!!",
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|> <|endoftext",
    "ΟΔΥΣΣΕΥΣ İstanbul e\u0301 \u0301 ǅ ß ẞ",
    "no\u00a0break\u2003wide\x1cfile\x85next\u200bzero\x00nul\ufeff",
    "日本語のテキスト 👩\u200d👩\u200d👧 한국어",
    "ab" * 20_000,
    generate_text(1, 30_000),
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizer_file(request):
    return os.path.join(os.environ["TOKENIZER_DIR"], request.param)


@pytest.fixture(scope="module")
def library(tokenizer_file):
    return Tokenizer.from_file(tokenizer_file)


@pytest.fixture(scope="module")
def counter(tokenizer_file):
    return TokenCounter(Path(tokenizer_file).read_text(encoding="utf-8"))


def count_reference_tokens(tokenizer, texts):
    return [
        len(encoding)
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def test_matches_reference_on_edge_case_texts(spark, tokenizer_file, library):
    assert evaluate_column(
        spark, EDGE_CASE_TEXTS, token_count("text", tokenizer_file)
    ) == count_reference_tokens(library, EDGE_CASE_TEXTS)


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.text(st.one_of(st.characters(codec="utf-8"), st.sampled_from(" \n'sT1."))),
        min_size=1,
    )
)
def test_matches_reference_on_arbitrary_texts(counter, library, texts):
    assert counter.count_texts(pa.array(texts)).to_pylist() == count_reference_tokens(
        library, texts
    )


@given(
    st.text("ab", min_size=1, max_size=30),
    st.permutations(["a a", "a b", "b a", "aa b", "ab a", "b ab", "aa aa"]),
)
def test_heap_based_bpe_matches_naive_implementation(word, merges):
    ranks = {tuple(merge.split()): rank for rank, merge in enumerate(merges)}
    symbols = list(word)
    while candidates := [
        (ranks[pair], left)
        for left, pair in enumerate(pairwise(symbols))
        if pair in ranks
    ]:
        _, left = min(candidates)
        symbols[left : left + 2] = [symbols[left] + symbols[left + 1]]
    assert count_bpe_tokens(list(word), ranks) == len(symbols)


def test_cache_eviction_does_not_affect_counts(counter, library, monkeypatch):
    monkeypatch.setattr(token_counts, "REMEMBERED_WORDS", 8)
    texts = [generate_text(seed % 3, 200) for seed in range(6)]
    assert [
        counter.count_texts(pa.array([text]))[0].as_py() for text in texts
    ] == count_reference_tokens(library, texts)


def test_rejects_unsupported_tokenizers(spark, tmp_path):
    (tmp_path / "other.json").write_text(
        json.dumps({"model": {"type": "Unigram"}, "pre_tokenizer": None})
    )
    with pytest.raises(ValueError, match="byte-level"):
        token_count("text", str(tmp_path / "other.json"))


def test_preserves_duplicate_rows_and_extra_columns(spark):
    docs = create_documents_df(spark, ["a"] * 2).selectExpr("text", "'own' AS n_tokens")
    n_tokens = token_count(
        "text", os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_NAME)
    )
    assert (
        list(map(tuple, docs.select("n_tokens", n_tokens).collect()))
        == [("own", 1)] * 2
    )


def test_token_counts_job(spark, sample_dir):
    docs = read_table_by_key(sample_dir, "documents")
    actual = index_by_key(jobs.token_counts(spark, sample_dir))
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_NAME)
    )
    expected_counts = count_reference_tokens(
        tokenizer, [doc["text"] for doc in docs.values()]
    )
    assert actual == {
        doc_id: {
            "doc_id": doc_id,
            "n_bytes": len(doc["text"].encode()),
            "n_tokens": n,
            "over_limit": n > 2048,
        }
        for (doc_id, doc), n in zip(docs.items(), expected_counts, strict=True)
    }
