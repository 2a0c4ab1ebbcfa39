"""Word-level spaced seeds, implemented with built-in column expressions.

A mask selects words at fixed offsets from a position and skips the rest. The seed is the hash of the selected words,
so substitutions at skipped positions don't change it. Words are lowercased runs of letters and digits.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    broadcast,
    col,
    concat,
    expr,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    shiftright,
    split,
    transform,
    xxhash64,
)

WORD_PATTERN = r"[\p{L}\p{N}\p{M}]+"
STRETCH_WORDS = 1024

_BLOOM_WORD_COLUMNS = [f"bits_{n}" for n in range(4)]


@dataclass(frozen=True)
class SeedFamily:
    """Masks (1 = hashed word), at least one of which matches any ``window`` with up to ``substitutions`` mismatches."""

    masks: Sequence[str] = ("1111111", "1110010111", "10101110011")
    window: int = 13
    substitutions: int = 2

    def __post_init__(self) -> None:
        if self.window > 32 or any(mask.strip("0") != mask for mask in self.masks):
            raise ValueError(
                "A window has at most 32 words, and a mask begins and ends with 1"
            )
        placements = [
            {start + offset for offset in _get_hashed_positions(mask)}
            for mask in self.masks
            for start in range(self.window - len(mask) + 1)
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(positions.isdisjoint(mismatches) for positions in placements):
                raise ValueError(
                    f"No mask survives substitutions at the places {mismatches}"
                )

    @property
    def n_needed(self) -> int:
        """Minimum number of matching words required in a window."""
        return self.window - self.substitutions

    @property
    def reach(self) -> int:
        """Maximum distance, in words, from the start of a window to a seed it contains."""
        return self.window - min(map(len, self.masks))

    def context(self) -> Column:
        """Return the ``words`` spanned by all windows containing a seed at ``position``, null-padded out of bounds."""
        return array(
            *(
                expr(f"get(words, position + {offset})")
                for offset in range(-self.reach, self.window)
            )
        )

    def extensions(self, mask: str) -> list[list[int]]:
        """List every set of context positions that covers the mask and could be a window's full set of matches."""
        hashed_positions = {
            self.reach + offset for offset in _get_hashed_positions(mask)
        }
        windows = [
            frozenset(range(start, start + self.window))
            for start in range(self.reach + 1)
        ]
        match_sets = {
            window.difference(mismatches)
            for window in windows
            if window >= hashed_positions
            for n_mismatches in range(self.substitutions + 1)
            for mismatches in combinations(window - hashed_positions, n_mismatches)
        }
        return sorted(map(sorted, match_sets))

    def agreement(self, context: str, other: str) -> Column:
        """Return a bitmask of the positions where two contexts have the same word."""
        positions = range(self.reach + self.window)
        return expr(
            " | ".join(
                f"if({context}[{i}] = {other}[{i}], {1 << i}L, 0L)" for i in positions
            )
        )

    def most_in_a_window(self, match_bits: Column) -> Column:
        """Return the maximum number of matching words in any window of a context."""
        windows = (
            shiftright(match_bits, start).bitwiseAND(2**self.window - 1)
            for start in range(self.reach + 1)
        )
        return greatest(lit(0), *map(bit_count, windows))


def split_into_chunks(
    texts: DataFrame, key: str, window: int, with_breaks: bool = False
) -> DataFrame:
    """Split each text's hashed ``words`` into bounded-size rows that overlap so every window fits within one row.

    ``breaks`` flags whether a line break precedes each word, with one extra entry for the position after the last.
    """
    text = lower("text")
    array_cols = {
        "words": transform(
            regexp_extract_all(text, lit(WORD_PATTERN), 0), lambda word: xxhash64(word)
        )
    }
    if with_breaks:
        separators = split(concat(lit("\n"), text, lit("\n")), WORD_PATTERN)
        array_cols["breaks"] = transform(
            separators, lambda separator: separator.contains("\n")
        )
    lengths = {"words": STRETCH_WORDS + window - 1, "breaks": STRETCH_WORDS + window}
    slices = ", ".join(
        f"'{name}', slice({name}, start + 1, {lengths[name]})" for name in array_cols
    )
    return texts.withColumns(array_cols).selectExpr(
        key,
        "size(words) AS n_words",
        f"""inline(transform(sequence(0, greatest(size(words) - 1, 0), {STRETCH_WORDS}),
                             start -> named_struct('start', start, {slices})))""",
    )


def with_seeds(chunks: DataFrame, masks: Sequence[str]) -> DataFrame:
    """Explode into one row per ``position`` and index of each ``mask`` that fits there, with ``span`` and ``seed``."""
    min_span = min(map(len, masks))

    def build_stack_row(mask_index: int, mask: str) -> str:
        hash_args = ", ".join(
            f"get(words, position + {offset})" for offset in _get_hashed_positions(mask)
        )
        return f"{mask_index}, {len(mask)}, xxhash64({mask_index}, {hash_args})"

    stack_rows = ", ".join(
        build_stack_row(mask_index, mask) for mask_index, mask in enumerate(masks)
    )
    return (
        chunks.filter(f"size(words) >= {min_span}")
        .selectExpr("*", f"explode(sequence(0, size(words) - {min_span})) AS position")
        .selectExpr("*", f"stack({len(masks)}, {stack_rows}) AS (mask, span, seed)")
        .filter("position + span <= size(words)")
    )


def bloom_filter_seeds(
    seeds: DataFrame, target_seeds: DataFrame, n_cells: int
) -> DataFrame:
    """Keep rows whose ``seed`` may be in ``target_seeds``, using a broadcast Bloom filter of at most ``n_cells`` rows.

    A seed sets two bits in each of its cell's four 64-bit words. At 14 seeds per cell, the false positive rate is 0.1%.
    """
    cell = expr(f"pmod(seed, {n_cells:d})")
    bitmasks = {
        word_col: " | ".join(
            f"shiftleft(1L, int(shiftright(xxhash64(seed), {12 * i + shift}) & 63))"
            for shift in (0, 6)
        )
        for i, word_col in enumerate(_BLOOM_WORD_COLUMNS)
    }
    bloom_filter = target_seeds.groupBy(cell.alias("cell")).agg(
        *(
            expr(f"bit_or({bitmask}) AS {word_col}")
            for word_col, bitmask in bitmasks.items()
        )
    )
    all_bits_set = expr(
        " AND ".join(
            f"(({bitmask}) & ~{word_col}) = 0" for word_col, bitmask in bitmasks.items()
        )
    )
    return seeds.join(
        broadcast(bloom_filter), (cell == col("cell")) & all_bits_set, "left_semi"
    )


def _get_hashed_positions(mask: str) -> list[int]:
    return [position for position, bit in enumerate(mask) if bit == "1"]
