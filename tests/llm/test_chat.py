"""Test reply trees against a pure-Python traversal, and chat template round trips. All chat turns are synthetic."""

import hashlib
import math
from collections import Counter, defaultdict
from random import Random

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from linkloom.llm import jobs, reply_trees
from linkloom.llm.chat import (
    format_reply_trees,
    format_turns,
    summarize_formatted_chats,
)
from linkloom.llm.chat_template import ChatTemplate
from linkloom.llm.tables import CORPUS_SCHEMAS
from linkloom.workspace import create_small_df
from tests.compare import collect_multiset, iter_executed_plan_nodes
from tests.llm.helpers import generate_text

MESSAGE_SCHEMA = "conv_id BIGINT, message_id BIGINT, parent_id BIGINT, role STRING, text STRING, score DOUBLE"
TEMPLATE = ChatTemplate()
EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.sampled_from(
        [
            "<",
            "|",
            "\\",
            "\n",
            "%",
            "0A",
            "25",
            "<|im_end|>",
            "<|im_start|>",
            "assistant",
            "𐐨",
        ]
    ),
    max_size=8,
).map("".join)


def find_best_paths(messages, n_branches):
    """Return the turns of each conversation's top-scoring paths, keyed by ``(conv_id, branch)``."""
    messages_by_id = {row[:2]: row for row in messages}
    paths = defaultdict(list)
    for leaf_key in messages_by_id.keys() - {(row[0], row[2]) for row in messages}:
        path = [messages_by_id[leaf_key]]
        while parent := messages_by_id.get((leaf_key[0], path[0][2])):
            path.insert(0, parent)
        mean_score = sum(row[5] for row in path) / len(path)
        paths[leaf_key[0]].append(
            (-mean_score, -len(path), leaf_key[1], [row[3:5] for row in path])
        )
    return {
        (conv_id, branch): path[-1]
        for conv_id, conv_paths in paths.items()
        for branch, path in enumerate(sorted(conv_paths)[:n_branches], 1)
    }


def extract_turns(formatted_df):
    turns = defaultdict(list)
    for row in sorted(formatted_df.collect(), key=lambda row: row.first_turn):
        assert row.first_turn == len(turns[row.conv_id, row.branch])
        assert row.is_whole == (len(TEMPLATE.parse(row.text)) == row.n_turns)
        turns[row.conv_id, row.branch] += TEMPLATE.parse(row.text)
    return turns


def compute_path_digests(paths):
    def sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()

    def summarize_turns(turns):
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        return (
            len(turns),
            sha256(transcript),
            len(assistant_text),
            sha256(assistant_text),
            len(TEMPLATE.render(turns)[0]),
        )

    return Counter(
        (*path_key, *summarize_turns(turns)) for path_key, turns in paths.items()
    )


def test_template_renders_expected_text_and_spans():
    text, spans = TEMPLATE.render([("user", "a <| b"), ("assistant", "𐐨<\\|")])
    assert (
        text
        == "<|im_start|>user\na <\\| b<|im_end|>\n<|im_start|>assistant\n𐐨<\\\\|<|im_end|>\n"
    )
    assert spans == [(57, 62)]


@given(
    st.lists(st.tuples(EDGE_CASE_TEXT_STRATEGY, EDGE_CASE_TEXT_STRATEGY), max_size=4)
)
def test_template_prevents_turn_injection_and_round_trips(turns):
    text, spans = TEMPLATE.render(turns)
    assert text.count("<|") == 2 * len(turns)
    assert TEMPLATE.parse(text) == turns
    assistant_texts = [content for role, content in turns if role == "assistant"]
    assert [
        TEMPLATE.unescape(text[start:end]) for start, end in spans
    ] == assistant_texts


def test_rejects_unescapable_markers():
    with pytest.raises(ValueError, match="Both markers"):
        ChatTemplate("[[turn]]", "[[end]]")


@pytest.mark.parametrize(
    ("n_branches", "trail_levels", "few_leaves"), [(2, 1, 100), (None, 4, 10)]
)
def test_branches_match_reference_for_random_and_skewed_trees(
    spark, as_if_large, monkeypatch, n_branches, trail_levels, few_leaves
):
    monkeypatch.setattr(reply_trees, "TRAIL_LEVELS", trail_levels)
    monkeypatch.setattr(reply_trees, "FEW_LEAVES", few_leaves)
    rng = Random(0)
    parents = {
        conv_id: [
            None,
            *(rng.randrange(max(0, n - 3), n) for n in range(1, conv_id + 1)),
        ]
        for conv_id in range(14)
    }
    parents[99] = [None, *[0] * 40, *range(40, 60)]
    messages = [
        (
            conv_id,
            n,
            parent_id,
            rng.choice(["user", "assistant"]),
            f"<|{rng.randrange(9)}",
            rng.randrange(3),
        )
        for conv_id, parent_ids in parents.items()
        for n, parent_id in enumerate(parent_ids)
    ]
    formatted_df = format_reply_trees(
        create_small_df(spark, messages, MESSAGE_SCHEMA), n_branches, part_bytes=2000
    )
    assert extract_turns(formatted_df) == find_best_paths(messages, n_branches)
    assert collect_multiset(
        summarize_formatted_chats(formatted_df)
    ) == compute_path_digests(find_best_paths(messages, n_branches))


def test_reply_trees_handle_orphans_duplicates_cycles_and_nulls(spark):
    messages = [
        ("orphan", "b", "lost", "user", "first", 4.0),
        ("orphan", "c", "b", "assistant", None, None),
        ("repeats", "a", None, None, "worse", 1.0),
        ("repeats", "a", None, None, "better", 2.0),
        ("repeats", None, "a", "user", "nameless", math.nan),
        ("loop", "a", "b", "user", "round", 9.0),
        ("loop", "b", "a", "user", "and round", 9.0),
        ("loop", "c", "b", "user", "below", 9.0),
        ("loop", "d", "d", "user", "itself", 9.0),
        ("loop", "e", None, "user", "beside", 3.0),
        (None, "a", None, "user", "", 5.0),
    ]
    messages_df = create_small_df(
        spark, messages, MESSAGE_SCHEMA.replace("BIGINT", "STRING")
    )
    formatted_df = format_reply_trees(
        messages_df.selectExpr("*", "1 AS tree", "2 AS size", "3 AS branch"), None
    )
    assert {
        row.conv_id: (row.branch, row.score, TEMPLATE.parse(row.text))
        for row in formatted_df.collect()
    } == {
        "orphan": (1, 2, [("user", "first"), ("assistant", "")]),
        "repeats": (1, 1, [("", "better"), ("user", "nameless")]),
        "loop": (1, 3, [("user", "beside")]),
        None: (1, 5, [("user", "")]),
    }


def test_empty_input_returns_no_rows(spark, tmp_path):
    create_small_df(spark, [], MESSAGE_SCHEMA).write.parquet(str(tmp_path / "messages"))
    assert jobs.best_chat_branches(spark, str(tmp_path / "messages")).collect() == []


def test_handles_edge_case_turns(spark):
    long_text = generate_text(0, 100_000)
    rows = [
        (1, None, "user", "last"),
        (1, 7, "user", "b"),
        (1, 7, "user", "a"),
        (1, 7, "user", "a"),
    ]
    rows += [
        (1, 7, "assistant", "z"),
        (1, -2, None, None),
        (None, 0, "assistant", long_text),
        (None, 1, "user", ""),
    ]
    turns_df = create_small_df(spark, rows, CORPUS_SCHEMAS["conversations"]).selectExpr(
        "*", "1 AS slot", "2 AS content"
    )
    expected = {
        (1, 1): [
            ("", ""),
            ("assistant", "z"),
            ("user", "a"),
            ("user", "a"),
            ("user", "b"),
            ("user", "last"),
        ],
        (None, 1): [("assistant", long_text), ("user", "")],
    }
    formatted_df = format_turns(turns_df, part_bytes=10_000)
    assert extract_turns(formatted_df) == expected
    assert collect_multiset(
        summarize_formatted_chats(formatted_df)
    ) == compute_path_digests(expected)


def test_job_matches_reference_with_single_shuffle(spark, sample_dir):
    expected = defaultdict(list)
    for row in (
        pq.read_table(f"{sample_dir}/conversations.parquet").sort_by("turn").to_pylist()
    ):
        expected[row["conv_id"], 1].append((row["role"], row["text"]))
    digests_df = summarize_formatted_chats(jobs.chat_texts(spark, sample_dir))
    assert collect_multiset(digests_df) == compute_path_digests(expected)
    assert [node.nodeName() for node, _ in iter_executed_plan_nodes(digests_df)].count(
        "Exchange"
    ) == 1
