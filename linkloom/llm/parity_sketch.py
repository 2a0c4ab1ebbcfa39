"""Shingle sets and their parity sketches.

A sketch is an array of cells. Each shingle is XORed into the cell selected by its hash. A shingle shared by two sets
affects both sketches identically, so their Hamming distance, the number of cells that differ, is at most the size
of the sets' symmetric difference. Two cell widths are used:

- 64-bit cells serve as join keys. Similar sets differ in at most k cells for a small k, so by the pigeonhole principle
  they agree in at least one of any k + 1. The cell count scales with the set size, in power-of-two size bands.
- 1-bit cells are compared by XOR and popcount, which prunes most candidate pairs before verification.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from linkloom.llm.batches import find_run_starts, sorted_unique
from linkloom.llm.text import Pieces

# Band b covers the set sizes below 2**b that are not covered by a lower band.
MIN_SIZE_BAND = 7
BITS_PER_SHINGLE = 4

# The multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Defines texts as similar if their ``shingle_words``-word shingle sets have a Jaccard index of at least ``threshold``."""

    threshold: float = 0.8
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if not 0.5 <= self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "The threshold must lie between 0.5 and 1, and a shingle must have a word"
            )

    @cached_property
    def _tolerance(self) -> tuple[int, int]:
        """The maximum ratio of symmetric difference to total size for two similar sets, as an exact fraction."""
        threshold = Fraction(self.threshold).limit_denominator(10_000)
        return ((1 - threshold) / (1 + threshold)).as_integer_ratio()

    def allowed_difference(self, total_size: int | np.ndarray) -> int | np.ndarray:
        """Return the largest symmetric difference at which two sets with sizes summing to ``total_size`` are similar."""
        numerator, denominator = self._tolerance
        return total_size * numerator // denominator

    def is_reached_by(self, n_shared: str, total_size: str) -> str:
        """Build a SQL predicate that checks whether two sets sharing ``n_shared`` shingles meet the threshold."""
        numerator, denominator = self._tolerance
        return f"{2 * denominator}L * ({n_shared}) >= {denominator - numerator}L * ({total_size})"

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes.

        ASCII letters are lowercased, and words are split on ASCII whitespace. A text with fewer than ``shingle_words``
        words produces a single shingle, and a text without words produces none.
        """
        words = Pieces.words(pc.ascii_lower(texts))
        vocabulary = words.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)
        padding = self.shingle_words - 1
        padded_hashes = np.zeros(len(words.codes) + padding * len(texts), np.uint64)
        padded_hashes[np.arange(len(words.codes)) + padding * words.owners] = (
            word_hashes[words.codes]
        )
        hashes = np.zeros(len(padded_hashes) - padding, np.uint64)
        for shift in range(self.shingle_words):
            hashes *= _GOLDEN
            hashes += padded_hashes[shift : shift + len(hashes)]
        for multiplier in (_MIX_1, _MIX_2):
            hashes ^= hashes >> 31
            hashes *= multiplier
        starts = words.offsets[:-1] + padding * np.arange(len(texts))
        ends = starts + np.maximum(words.counts - padding, words.counts > 0)
        return [
            sorted_unique(hashes[start:end])
            for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
        ]

    def join_sketches(self, shingles: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield ``(min_overlap, cells)`` for each size band where the set may match. Pairs join in the larger set's band.

        ``cells`` contains the non-empty cells, tagged with their band. Two similar sets joined in that band share at
        least ``min_overlap`` cells. If a set has too few non-empty cells to guarantee an overlap, it also gets the
        band's sentinel cell, as does every similar set that shares no other cell with it.
        """
        size = len(shingles)
        if not size:
            return
        numerator, denominator = self._tolerance
        max_match_size = size * (denominator + numerator) // (denominator - numerator)
        for band in range(_get_size_band(size), _get_size_band(max_match_size) + 1):
            max_band_size = 2**band - 1
            # Use enough cells that even the band's largest sets fill over a third more cells than can differ.
            n_cells = max(
                32, int(2.4 * max_band_size * numerator / (denominator - 2 * numerator))
            )
            cells = np.bitwise_xor.reduceat(
                shingles, find_run_starts((shingles >> 32) * n_cells >> 32)
            )
            min_overlap = len(cells) - self.allowed_difference(
                size + min(max_band_size, max_match_size)
            )
            if min_overlap < 1:
                min_overlap = 1
                cells = np.append(cells, np.uint64(0))
            yield min_overlap, cells + band


def _get_size_band(size: int) -> int:
    return max(size.bit_length(), MIN_SIZE_BAND)


class ShingleSetGroup:
    """Non-empty shingle sets that are compared pairwise within a single task.

    A shingle unique to one set is in every symmetric difference involving that set, so it only needs to be counted.
    Shared shingles are XORed into bit sketches.
    """

    def __init__(self, sets: Sequence[np.ndarray], similarity: SimilarityConfig):
        self._sets, self._similarity = sets, similarity
        self._sizes = np.array([len(shingles) for shingles in sets])
        _, shingle_ids, doc_frequencies = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        is_shared = (doc_frequencies > 1)[shingle_ids]
        set_indices = np.repeat(np.arange(len(sets)), self._sizes)[is_shared]
        self._n_own = self._sizes - np.bincount(set_indices, minlength=len(sets))
        n_bits = 64 * (BITS_PER_SHINGLE * len(shingle_ids) // len(sets) // 64 + 1)
        bits = np.cumsum(doc_frequencies > 1)[shingle_ids[is_shared]] % n_bits
        sketches = np.zeros(len(sets) * n_bits // 64, np.uint64)
        np.bitwise_xor.at(
            sketches,
            (set_indices * n_bits + bits) // 64,
            np.uint64(1) << (bits % 64).astype(np.uint64),
        )
        self._sketches = sketches.reshape(len(sets), -1)

    def plausible(self, query: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidate indices whose sketches don't rule out similarity to the set at index ``query``."""
        max_difference = self._similarity.allowed_difference(
            self._sizes[query] + self._sizes[candidates]
        )
        max_distances = max_difference - self._n_own[query] - self._n_own[candidates]
        candidates = candidates[max_distances >= 0]
        max_distances = max_distances[max_distances >= 0]
        distances = np.bitwise_count(
            self._sketches[candidates] ^ self._sketches[query]
        ).sum(axis=1, dtype=np.int64)
        return candidates[distances <= max_distances]

    def verify(self, query: int, candidate: int) -> float | None:
        """Return the exact Jaccard index of two sets, or ``None`` if it is below the threshold."""
        query_set = self._sets[query]
        candidate_set = self._sets[candidate]
        n_shared = np.count_nonzero(
            query_set.take(query_set.searchsorted(candidate_set), mode="clip")
            == candidate_set
        )
        total_size = len(query_set) + len(candidate_set)
        is_similar = total_size - 2 * n_shared <= self._similarity.allowed_difference(
            total_size
        )
        return n_shared / (total_size - n_shared) if is_similar else None
