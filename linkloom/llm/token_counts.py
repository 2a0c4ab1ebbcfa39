"""Count byte-pair encoding (BPE) tokens without materializing them.

Each word starts as a linked list with one symbol per byte. A heap yields the lowest-ranked adjacent pair, which
is merged, until no mergeable pair remains. The token count is the initial symbol count minus the number of merges.
"""

import heapq
import json
import re
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from tokenizers import Tokenizer

from linkloom.llm.batches import map_texts
from linkloom.llm.text import Pieces

# Each Python worker caches token counts for up to this many short words, and as many pre-tokenized pieces.
REMEMBERED_WORDS = 400_000
MAX_CACHED_LENGTH = 32
CHUNK_BYTES = 8 * 2**20


def token_count(text: Column | str, tokenizer_file: str) -> Column:
    """Count the tokens in each text, given a byte-level BPE tokenizer in the ``tokenizers`` JSON format.

    No special tokens, padding or truncation are applied, regardless of length. A special token in the text counts as
    one token. Null and empty texts count as 0. The file only needs to be readable on the driver. As a column
    expression, it gives duplicate rows the same count, leaves other columns unchanged, and supports empty DataFrames.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    _check_supported(json.loads(definition))
    return map_texts(
        text,
        lambda texts: _get_token_counter(definition).count_texts(texts),
        pa.int64(),
        CHUNK_BYTES,
    )


def count_bpe_tokens(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """Count the symbols left after merging pairs in rank order, leftmost first on ties."""
    n_symbols = len(symbols)
    heap = [
        (ranks[pair], left)
        for left, pair in enumerate(pairwise(symbols))
        if pair in ranks
    ]
    heapq.heapify(heap)
    # The empty string is a sentinel that never merges. It terminates both ends of the list and marks removed symbols.
    symbols = [*symbols, ""]
    next_idx = list(range(1, n_symbols + 2))
    prev_idx = list(range(-1, n_symbols))
    n_merges = 0
    while heap:
        rank, left = heapq.heappop(heap)
        right = next_idx[left]
        if ranks.get((symbols[left], symbols[right])) != rank:
            continue
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = ""
        successor = next_idx[left] = next_idx[right]
        prev_idx[successor] = left
        n_merges += 1
        if (rank := ranks.get((symbols[prev_idx[left]], merged))) is not None:
            heapq.heappush(heap, (rank, prev_idx[left]))
        if (rank := ranks.get((merged, symbols[successor]))) is not None:
            heapq.heappush(heap, (rank, left))
    return n_symbols - n_merges


class _BoundedCache(dict):
    """Memoizes a function for short strings. Evicts the newest entries when full, as frequent words appear early."""

    def __init__(self, compute):
        super().__init__()
        self._compute = compute

    def __missing__(self, key: str) -> int:
        value = self._compute(key)
        if len(key) <= MAX_CACHED_LENGTH:
            if len(self) >= REMEMBERED_WORDS:
                for _ in range(REMEMBERED_WORDS // 4):
                    self.popitem()
            self[key] = value
        return value


class TokenCounter:
    """Counts tokens from BPE merge ranks, using ``tokenizers`` only for normalization and pre-tokenization."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        model = config["model"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._ranks = {tuple(pair): rank for rank, pair in enumerate(pairs)}
        self._word_end = model.get("end_of_word_suffix") or ""
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._specials = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        preprocessor = Tokenizer.from_str(
            json.dumps({**config, "model": {**model, "vocab": {}, "merges": []}})
        )
        self._normalize = (
            preprocessor.normalizer.normalize_str
            if preprocessor.normalizer is not None
            else str
        )
        self._split = preprocessor.pre_tokenizer.pre_tokenize_str
        splits_on_whitespace = self._pieces(" a \t\n\v\f\r! ! 1 ") == [
            "a",
            "!",
            "!",
            "1",
        ]
        self._drops_white_space = splits_on_whitespace and not re.search(
            r"\s", "".join(special_tokens)
        )
        self._per_word, self._per_piece = _BoundedCache(self.count), _BoundedCache(
            self._count_piece
        )

    def count_texts(self, texts: pa.Array) -> pa.Array:
        """Count the tokens in each text. If whitespace is only a delimiter, each distinct word is processed once."""
        if not self._drops_white_space:
            return pa.array(map(self.count, texts.to_pylist()), pa.int64())
        words = Pieces.words(texts)
        vocabulary = words.vocabulary.to_numpy(zero_copy_only=False)
        return pa.array(
            words.sum_per_text(
                np.fromiter(map(self._per_word.__getitem__, vocabulary), np.int64)
            )
        )

    def count(self, text: str) -> int:
        """Count the tokens in a single text."""
        segments = self._specials.split(text)
        return (
            len(segments)
            - 1
            + sum(
                self._per_piece[piece]
                for part in segments
                for piece in self._pieces(part)
            )
        )

    def _pieces(self, text: str) -> list[str]:
        return [piece for piece, _ in self._split(self._normalize(text))]

    def _count_piece(self, piece: str) -> int:
        return count_bpe_tokens([*piece[:-1], piece[-1] + self._word_end], self._ranks)


@lru_cache(maxsize=1)
def _get_token_counter(definition: str) -> TokenCounter:
    return TokenCounter(definition)


def _check_supported(config: dict) -> None:
    model = config["model"]
    if model.get("type", "BPE") != "BPE" or '"ByteLevel"' not in json.dumps(
        config["pre_tokenizer"]
    ):
        raise ValueError("Only byte-level BPE tokenizers can be counted")
    unsupported = [
        name
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model.get(name)
    ]
    token_options = [
        "single_word",
        "lstrip",
        "rstrip",
        *(["normalized"] if config["normalizer"] else []),
    ]
    unsupported += [
        name
        for name in token_options
        if any(token[name] for token in config["added_tokens"])
    ]
    if unsupported:
        raise ValueError(
            f"Tokenizer options that can't be counted: {', '.join(unsupported)}"
        )
