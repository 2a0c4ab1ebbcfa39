"""License detection by patience alignment against templates.

Texts are tokenized into lowercase runs of letters and digits, so line breaks and comment markers are ignored. A
template's *coverage* is the fraction of its words aligned within a text span at most twice the template's length.
Two lossless count-based filters restrict alignment to the spans that could reach the minimum coverage.
A span may contain several similar licenses, as in a list of third-party notices, so it is aligned in windows. The most
likely windows are tried first. Short templates are sensitive to a misplaced anchor, so they fall back to all viable windows.
A notice is rejected if it contains a word that changes its meaning, such as the NC of a non-commercial license.
"""

import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from linkloom.llm.batches import map_texts
from linkloom.llm.license_fields import LicenseFieldParser
from linkloom.llm.license_templates import Template, standard_templates
from linkloom.llm.patience import align
from linkloom.llm.text import SPACE, Pieces, iter_code_point_windows, folding

MIN_COVERAGE = 0.8
MAX_SPAN_RATIO = 2
SHORT_TEMPLATE_WORDS = 32

# Padding for inserted words on each side of the most likely window, as a fraction of the template length.
MARGIN = 0.15

# Qualifiers adjacent to a notice: a negation just before it, or a restriction just after it.
_NEGATION_PATTERN = re.compile(
    r"(?:\b(?:not|never|no longer) (?:\w+ )?)?\Z", re.IGNORECASE
)
_RESTRICTION_PATTERN = re.compile(
    r"(?:-(?:nc|nd|sa)\b|[ ,(]+(?:non[- ]?commercial|no[- ]?deriv\w*))*", re.IGNORECASE
)

Window = tuple[int, int]

_MATCHES_TYPE = pa.list_(
    pa.struct(
        {
            "license": pa.string(),
            "coverage": pa.float64(),
            "start": pa.int64(),
            "end": pa.int64(),
        }
    )
)


def find_licenses(
    text: Column | str,
    templates: Sequence[Template] | None = None,
    min_coverage: float = MIN_COVERAGE,
) -> Column:
    """Return an array of ``(license, coverage, start, end)`` for a full text of any length, best match first.

    ``start`` and the exclusive ``end`` are zero-based code point offsets. Matches are ranked by aligned words minus
    missing and inserted words, with ties broken by position and then by template order. Only the best of any
    overlapping matches is kept, and consecutive repeats of a notice are reported once. Licenses declared in a
    license field are listed first, one per operand of the expression.

    Null and empty texts return an empty array. The expression is evaluated per row: duplicate rows get the same
    result, other columns are unaffected, and an empty DataFrame stays empty.
    """
    if not 0 < min_coverage <= 1:
        raise ValueError("The least coverage must be above 0 and at most 1")
    scanner = LicenseScanner(
        standard_templates() if templates is None else templates, min_coverage
    )
    return map_texts(text, scanner.scan, _MATCHES_TYPE)


class _Match(NamedTuple):
    shortfall: int
    first_word: int
    template: int
    last_word: int
    coverage: float


def _normalize_text(text: str) -> str:
    """Lowercase the text and replace non-word characters with spaces, preserving code point offsets."""
    return "".join(
        folding("LMN").take(code_points).tobytes().decode("utf-32-le")
        for code_points in iter_code_point_windows(text)
    )


def _allowances(template: Template) -> dict[str, int]:
    """Return the maximum number of times each veto word may occur in a match."""
    counts = Counter(_normalize_text(template.text).split())
    return {word: counts[word] for word in _normalize_text(template.vetoes).split()}


class LicenseScanner:
    """Aligns batches of texts against license templates encoded as word ids."""

    def __init__(self, templates: Sequence[Template], min_coverage: float):
        self._fields = LicenseFieldParser(
            [template for template in templates if template.is_name]
        )
        templates = [template for template in templates if not template.is_name]
        self._allowances = [_allowances(template) for template in templates]
        word_to_id: dict[str, int] = defaultdict(lambda: len(word_to_id))
        self._licenses = [template.license for template in templates]
        self._words = [
            [word_to_id[word] for word in _normalize_text(template.text).split()]
            for template in templates
        ]
        self._required = [
            {word_to_id[word] for word in _normalize_text(template.required).split()}
            for template in templates
        ]
        if not templates or not all(self._words):
            raise ValueError("There must be a template, and each must have a word")
        self._vocabulary = pa.array(list(word_to_id))
        # Reserve one extra id for out-of-vocabulary words.
        self._counts, self._demands = (
            np.array(
                [
                    np.bincount(list(words), minlength=len(word_to_id) + 1)
                    for words in words_by_template
                ],
                np.float32,
            )
            for words_by_template in (self._words, self._required)
        )
        self._needed = np.array(
            [math.ceil(round(min_coverage * len(words), 9)) for words in self._words]
        )

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return the license matches for each text."""
        raw_texts = texts.to_pylist()
        normalized_texts = [_normalize_text(text) for text in raw_texts]
        words = Pieces.words(pa.array(normalized_texts, pa.string()))
        vocabulary_ids = pc.index_in(words.vocabulary, self._vocabulary).fill_null(
            len(self._vocabulary)
        )
        word_ids = vocabulary_ids.to_numpy()[words.codes]
        presence = np.zeros((len(texts), len(self._vocabulary) + 1), np.float32)
        presence[words.owners, word_ids] = 1
        is_candidate = (presence @ self._counts.T >= self._needed) & (
            (1 - presence) @ self._demands.T == 0
        )
        matches = [[] for _ in normalized_texts]
        for row, template in np.argwhere(is_candidate).tolist():
            matches[row] += self._match(
                word_ids[words.offsets[row] : words.offsets[row + 1]], template
            )
        return pa.array(
            map(self._report, matches, raw_texts, normalized_texts), _MATCHES_TYPE
        )

    def _match(self, word_ids: np.ndarray, template: int) -> Iterator[_Match]:
        template_words = self._words[template]
        min_aligned = self._needed[template]
        hit_positions = np.flatnonzero(self._counts[template][word_ids])
        for start, end in _find_dense_spans(
            hit_positions, min_aligned, MAX_SPAN_RATIO * len(template_words)
        ):
            span_words = word_ids[start:end].tolist()
            for starts, windows in _find_candidate_windows(
                span_words, template_words, min_aligned
            ):
                matches = []
                for low, high in windows:
                    if match := self._align(
                        span_words[low:high], start + low, template
                    ):
                        matches.append(match)
                        if match.coverage == 1:
                            break
                if not matches and len(template_words) <= SHORT_TEMPLATE_WORDS:
                    fallback_windows = _filter_windows_by_lcs(
                        span_words, template_words, min_aligned, starts
                    )
                    matches = [
                        self._align(span_words[low:high], start + low, template)
                        for low, high in fallback_windows
                    ]
                yield from filter(None, matches)

    def _align(self, window: list[int], offset: int, template: int) -> _Match | None:
        if not self._required[template].issubset(window):
            return None
        template_words = self._words[template]
        max_width = MAX_SPAN_RATIO * len(template_words)
        positions = [pos for pos, _ in align(window, template_words)]
        ends = [bisect_left(positions, pos + max_width) for pos in positions]
        start, end = max(
            enumerate(ends), key=lambda run: run[1] - run[0], default=(0, 0)
        )
        positions = positions[start:end]
        if len(positions) < self._needed[template] or not self._required[template] <= {
            window[pos] for pos in positions
        }:
            return None
        n_missing = len(template_words) - len(positions)
        n_inserted = positions[-1] + 1 - positions[0] - len(positions)
        cost = n_missing + n_inserted - len(positions)
        return _Match(
            cost,
            offset + positions[0],
            template,
            offset + positions[-1],
            len(positions) / len(template_words),
        )

    def _report(
        self, matches: list[_Match], text: str, normalized_text: str
    ) -> list[tuple[str, float, int, int]]:
        selected = self._choose(matches, text, normalized_text) if matches else []
        boundaries = sorted(
            boundary for *_, start, end in selected for boundary in (start, end)
        )
        declarations = self._fields.read(text) if "licen" in normalized_text else ()
        return [
            declaration
            for declaration in declarations
            if bisect_right(boundaries, declaration.start) % 2 == 0
        ] + selected

    def _is_vetoed(self, template: int, text: str, start: int, end: int) -> bool:
        if not self._allowances[template]:
            return False
        start = _NEGATION_PATTERN.search(
            text, max(start - len("no longer distributed "), 0), start
        ).start()
        counts = Counter(
            _normalize_text(
                text[start : _RESTRICTION_PATTERN.match(text, end).end()]
            ).split()
        )
        return any(
            counts[word] > max_count
            for word, max_count in self._allowances[template].items()
        )

    def _choose(
        self, matches: list[_Match], text: str, normalized_text: str
    ) -> list[tuple[str, float, int, int]]:
        in_word = np.concatenate(
            [
                [False],
                *(
                    code_points != SPACE
                    for code_points in iter_code_point_windows(normalized_text)
                ),
                [False],
            ]
        )
        starts, ends = np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2).T
        # The last entry is a sentinel: it is never assigned and acts as the neighbour of both the first and last word.
        template_by_word = np.full(len(starts) + 1, -1)
        selected = []
        for _, first, template, last, coverage in sorted(matches):
            if template_by_word[first : last + 1].max() < 0 and not self._is_vetoed(
                template, text, starts[first], ends[last]
            ):
                template_by_word[first : last + 1] = template
                if template not in (
                    template_by_word[first - 1],
                    template_by_word[last + 1],
                ):
                    selected.append(
                        (self._licenses[template], coverage, starts[first], ends[last])
                    )
        return selected


def _filter_windows_by_lcs(
    span_words: list[int], template_words: list[int], min_aligned: int, starts: range
) -> Iterator[Window]:
    """Yield windows from ``starts`` whose bit-parallel LCS with the template has at least ``min_aligned`` words."""
    word_masks = defaultdict(int)
    full_mask = 2 ** len(template_words) - 1
    for pos, word in enumerate(template_words):
        word_masks[word] |= 1 << pos
    for start in (start for start in starts if word_masks[span_words[start]]):
        unmatched = full_mask
        for end, word in enumerate(
            span_words[start : start + MAX_SPAN_RATIO * len(template_words)], start + 1
        ):
            matched = unmatched & word_masks[word]
            unmatched = (unmatched + matched | unmatched - matched) & full_mask
            if (
                word_masks[word]
                and len(template_words) - unmatched.bit_count() >= min_aligned
            ):
                yield start, end


def _find_candidate_windows(
    span_words: list[int], template_words: list[int], min_aligned: int
) -> Iterator[tuple[range, list[Window]]]:
    """Yield each template-length block of start positions with its candidate ``(start, end)`` windows, narrowest first.

    The narrowest window has the template's length and is placed where the most bigrams also occur in the template.
    The widest fits any match starting in the block, but may pick up anchors from an adjacent, similar license.
    """
    length = len(template_words)
    template_bigrams = set(pairwise(template_words))
    prefix_sums = list(
        accumulate(
            (bigram in template_bigrams for bigram in pairwise(span_words)), initial=0
        )
    )
    prefix_sums += prefix_sums[-1:] * length
    n_starts = len(span_words) - min_aligned + 1
    margin = math.ceil(MARGIN * length)
    for block in range(0, n_starts, length):
        starts = range(block, min(block + length, n_starts))
        best = max(
            starts, key=lambda pos: prefix_sums[pos + length - 1] - prefix_sums[pos]
        )
        windows = (
            (best, best + length),
            (best - margin, best + length + margin),
            (block, block + (1 + MAX_SPAN_RATIO) * length),
        )
        yield starts, list(
            dict.fromkeys(
                (max(start, 0), min(end, len(span_words))) for start, end in windows
            )
        )


def _find_dense_spans(
    positions: np.ndarray, min_count: int, max_width: int
) -> Iterator[tuple[int, int]]:
    """Merge overlapping windows with ``min_count`` positions within ``max_width`` and yield each ``(start, end)`` span."""
    last_positions = positions[min_count - 1 :]
    first_positions = positions[: len(last_positions)]
    is_dense = last_positions - first_positions < max_width
    first_positions = first_positions[is_dense]
    last_positions = last_positions[is_dense]
    if len(first_positions):
        breaks = np.flatnonzero(first_positions[1:] > last_positions[:-1])
        yield from zip(
            first_positions[[0, *(breaks + 1)]].tolist(),
            (last_positions[[*breaks, -1]] + 1).tolist(),
            strict=True,
        )
