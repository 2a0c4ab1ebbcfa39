"""Language-agnostic document statistics for text quality filtering."""

from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from linkloom.llm.batches import find_run_starts
from linkloom.llm.text import Pieces, categories, iter_code_point_windows

CHAR_CLASSES = (
    "other",
    "lower",
    "upper",
    "digit",
    "space",
    "newline",
    "stop",
    "comma",
    "punctuation",
    "symbol",
)

# Character class bigrams, normalized by word count: capitalization, all caps, sentence ends, repeated spaces or marks.
CHAR_CLASS_PAIRS = (
    ("space", "upper"),
    ("upper", "upper"),
    ("lower", "upper"),
    ("lower", "digit"),
    ("lower", "stop"),
    ("stop", "stop"),
    ("space", "space"),
    ("space", "symbol"),
    ("symbol", "symbol"),
    ("punctuation", "punctuation"),
)

# Character class bigrams, normalized by line count: terminal punctuation, blank lines, bullets, mid-sentence breaks.
NEWLINE_CLASS_PAIRS = (
    ("stop", "newline"),
    ("newline", "newline"),
    ("newline", "punctuation"),
    ("newline", "lower"),
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute all statistics, keyed by name, with one value per text. Ratios with a zero denominator are 0."""
    words = Pieces.words(texts)
    lines = Pieces.lines(texts)
    return (
        _character_statistics(texts, words, lines)
        | _word_statistics(words)
        | _line_statistics(lines)
    )


def statistics_matrix(texts: pa.Array) -> np.ndarray:
    """Return the statistics as a feature matrix with one row per text."""
    return np.column_stack(list(text_statistics(texts).values())).astype(np.float32)


@cache
def _build_char_class_table() -> np.ndarray:
    table = np.zeros(len(categories()), np.uint8)
    major_categories = categories().astype("S1")
    by_category = {
        b"L": "lower",
        b"M": "lower",
        b"N": "digit",
        b"Z": "space",
        b"P": "punctuation",
        b"S": "symbol",
    }
    for category, char_class in by_category.items():
        table[major_categories == category] = CHAR_CLASSES.index(char_class)
    table[categories() == b"Lu"] = CHAR_CLASSES.index("upper")
    overrides = {
        "space": "\t\r",
        "newline": "\n",
        "stop": ".!?…。！？",
        "comma": ",;:，、",
        "other": "\ufffd",
    }
    for char_class, characters in overrides.items():
        table[list(map(ord, characters))] = CHAR_CLASSES.index(char_class)
    return table


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _character_statistics(
    texts: pa.Array, words: Pieces, lines: Pieces
) -> dict[str, np.ndarray]:
    bigrams = np.zeros((len(texts), len(CHAR_CLASSES) ** 2), np.int64)
    for counts, text in zip(bigrams, texts.to_pylist(), strict=True):
        for code_points in iter_code_point_windows(text + "\n", overlap=1):
            class_ids = _build_char_class_table().take(code_points)
            counts += np.bincount(
                class_ids[:-1] * len(CHAR_CLASSES) + class_ids[1:],
                minlength=len(counts),
            )
    bigrams = bigrams.reshape(len(texts), len(CHAR_CLASSES), len(CHAR_CLASSES))
    unigrams = dict(zip(CHAR_CLASSES, bigrams.sum(axis=2).T, strict=True))
    n_chars = bigrams.sum(axis=(1, 2))
    stats = {"n_chars": n_chars} | {
        f"{name}_share": _safe_ratio(count, n_chars) for name, count in unigrams.items()
    }
    stats["letter_share"] = _safe_ratio(unigrams["lower"] + unigrams["upper"], n_chars)
    stats["bytes_per_char"] = _safe_ratio(pc.binary_length(texts).to_numpy(), n_chars)
    for class_pairs, pieces in (
        (CHAR_CLASS_PAIRS, words),
        (NEWLINE_CLASS_PAIRS, lines),
    ):
        for first, second in class_pairs:
            count = bigrams[:, CHAR_CLASSES.index(first), CHAR_CLASSES.index(second)]
            stats[f"{first}_then_{second}"] = _safe_ratio(count, pieces.counts)
    return stats


def _word_statistics(words: Pieces) -> dict[str, np.ndarray]:
    lengths = pc.utf8_length(words.vocabulary).to_numpy().astype(np.int64)
    mean_length = _safe_ratio(words.sum_per_text(lengths), words.counts)
    is_repeat = (words.codes[1:] == words.codes[:-1]) & (
        words.owners[1:] == words.owners[:-1]
    )
    stats = {
        "n_words": words.counts,
        "word_length": mean_length,
        "word_length_variance": _safe_ratio(
            words.sum_per_text(lengths**2), words.counts
        )
        - mean_length**2,
        "short_word_share": _safe_ratio(
            words.sum_per_text((lengths == 2) | (lengths == 3)), words.counts
        ),
        "long_word_share": _safe_ratio(words.sum_per_text(lengths > 20), words.counts),
        "echoed_word_share": _safe_ratio(
            np.bincount(words.owners[1:][is_repeat], minlength=len(words.counts)),
            words.counts,
        ),
    }
    for n in (1, 2, 5):
        stats[f"repeated_{n}_gram_share"], stats[f"top_{n}_gram_share"] = (
            _ngram_repetition_ratios(words, n)
        )
    return stats


def _line_statistics(lines: Pieces) -> dict[str, np.ndarray]:
    lengths = pc.utf8_length(lines.vocabulary).to_numpy()
    repeated_ratio, top_ratio = _ngram_repetition_ratios(lines, 1)
    return {
        "n_lines": lines.counts,
        "line_length": _safe_ratio(lines.sum_per_text(lengths), lines.counts),
        "short_line_share": _safe_ratio(lines.sum_per_text(lengths < 30), lines.counts),
        "repeated_line_share": repeated_ratio,
        "top_line_share": top_ratio,
    }


def _ngram_repetition_ratios(pieces: Pieces, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return, per text, the fractions of n-grams that repeat any earlier n-gram and that repeat the most frequent."""
    codes = pieces.codes.astype(np.uint64)
    hashes = codes[: max(len(codes) - n + 1, 0)].copy()
    for shift in range(1, n):
        hashes *= _HASH_MULTIPLIER
        hashes += codes[shift : shift + len(hashes)]
    repeated_ratio, top_ratio = np.zeros((2, len(pieces.counts)))
    for text_idx in np.flatnonzero(pieces.counts > n).tolist():
        ngrams = np.sort(
            hashes[pieces.offsets[text_idx] : pieces.offsets[text_idx + 1] - n + 1]
        )
        starts = find_run_starts(ngrams)
        if len(starts) < len(ngrams):
            repeated_ratio[text_idx] = 1 - len(starts) / len(ngrams)
            top_ratio[text_idx] = (
                (starts[1:] - starts[:-1]).max(initial=len(ngrams) - starts[-1]) - 1
            ) / len(ngrams)
    return repeated_ratio, top_ratio
