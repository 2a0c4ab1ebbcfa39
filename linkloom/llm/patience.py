"""Alignment of two word sequences using the patience diff algorithm."""

from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Sequence
from itertools import pairwise

Pair = tuple[int, int]


def align(text: Sequence[Hashable], template: Sequence[Hashable]) -> list[Pair]:
    """Return ``(text_pos, template_pos)`` pairs of matching words, strictly increasing in both positions.

    Words that occur exactly once in each sequence are anchors. The longest order-preserving chain of anchors is kept,
    and the gaps around them are aligned the same way, since more words are unique within a gap.
    """
    pairs = []
    gaps = [((-1, -1), (len(text), len(template)))]
    while gaps:
        prev_anchor, next_anchor = gaps.pop()
        text_start, template_start = prev_anchor[0] + 1, prev_anchor[1] + 1
        if text_start == next_anchor[0] or template_start == next_anchor[1]:
            continue
        anchors = _find_anchors(
            text[text_start : next_anchor[0]], template[template_start : next_anchor[1]]
        )
        chain = [
            (text_start + i, template_start + j)
            for i, j in longest_increasing_subsequence(anchors)
        ]
        if chain:
            pairs += chain
            gaps += pairwise([prev_anchor, *chain, next_anchor])
    return sorted(pairs)


def _find_anchors(text: Sequence[Hashable], template: Sequence[Hashable]) -> list[Pair]:
    """Return the position pairs of words that occur exactly once in each sequence, in text order.

    Repetitive text may have none. In that case, fall back to the first occurrences of the least frequent shared words.
    """
    text_counts = Counter(text)
    template_counts = Counter(template)
    pair_counts = {
        word: text_counts[word] * count
        for word, count in template_counts.items()
        if word in text_counts
    }
    min_count = min(pair_counts.values(), default=0)
    text_positions = _get_first_positions(text)
    template_positions = _get_first_positions(template)
    return sorted(
        (text_positions[word], template_positions[word])
        for word, count in pair_counts.items()
        if count == min_count
    )


def _get_first_positions(words: Sequence[Hashable]) -> dict[Hashable, int]:
    return dict(zip(reversed(words), range(len(words) - 1, -1, -1), strict=True))


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Return a longest subsequence of pairs with strictly increasing second elements, using patience sorting."""
    pile_tops, top_indices, predecessors = [], [], []
    for index, (_, value) in enumerate(pairs):
        pile = bisect_left(pile_tops, value)
        predecessors.append(top_indices[pile - 1] if pile else -1)
        pile_tops[pile : pile + 1], top_indices[pile : pile + 1] = [value], [index]
    chain = []
    index = top_indices[-1] if pairs else -1
    while index >= 0:
        chain.append(pairs[index])
        index = predecessors[index]
    return chain[::-1]
