"""Split texts into NumPy arrays of words, lines and code points."""

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WINDOW_CHARS = 2**18
SPACE = ord(" ")

# Lowercases ASCII letters, maps other ASCII bytes to a space, and leaves non-ASCII bytes unchanged.
_TERM_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else SPACE for byte in range(256)
).lower()


@dataclass(frozen=True)
class Pieces:
    """The non-empty words or lines of a batch of texts, dictionary-encoded so each distinct value is processed once.

    Text ``n`` consists of ``vocabulary[code]`` for each code in ``codes[offsets[n]:offsets[n + 1]]``.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def words(cls, texts: pa.Array) -> "Pieces":
        """Split texts on ASCII whitespace."""
        return cls._encode(pc.ascii_split_whitespace(texts))

    @classmethod
    def terms(cls, texts: pa.Array) -> "Pieces":
        """Split texts into runs of lowercased ASCII letters and non-ASCII characters. Texts must not be null."""
        _, offsets, data = texts.buffers()
        cleaned = pa.py_buffer(data.to_pybytes().translate(_TERM_TRANSLATION_TABLE))
        return cls.words(
            pa.Array.from_buffers(
                texts.type, len(texts), [None, offsets, cleaned], offset=texts.offset
            )
        )

    @classmethod
    def lines(cls, texts: pa.Array) -> "Pieces":
        """Split texts on line feeds."""
        return cls._encode(pc.split_pattern(texts, "\n"))

    @classmethod
    def _encode(cls, lists: pa.ListArray) -> "Pieces":
        encoded = pc.dictionary_encode(lists.flatten())
        codes = encoded.indices.to_numpy()
        offsets = lists.offsets.to_numpy()
        empty_idx = np.flatnonzero(codes == pc.index(encoded.dictionary, "").as_py())
        return cls(
            encoded.dictionary,
            np.delete(codes, empty_idx),
            offsets - np.searchsorted(empty_idx, offsets),
        )

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of pieces in each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each piece belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def sum_per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, one integer per vocabulary entry, over the pieces of each text."""
        prefix_sums = np.concatenate(
            [[0], np.cumsum(values[self.codes], dtype=np.int64)]
        )
        return np.diff(prefix_sums[self.offsets])


def iter_code_point_windows(text: str, overlap: int = 0) -> Iterator[np.ndarray]:
    """Yield a text's code points in bounded windows that overlap by ``overlap`` characters."""
    for start in range(0, len(text) - overlap, WINDOW_CHARS):
        yield np.frombuffer(
            text[start : start + WINDOW_CHARS + overlap].encode("utf-32-le"), "<u4"
        )


@cache
def categories() -> np.ndarray:
    """Return the Unicode general category of every code point, such as ``b"Lu"``."""
    return np.fromiter(
        map(unicodedata.category, map(chr, range(sys.maxunicode + 1))), "S2"
    )


@cache
def folding(kept: str) -> np.ndarray:
    """Build a table mapping each code point to lowercase if its major category is in ``kept``, else to a space."""
    table = np.full(sys.maxunicode + 1, SPACE, "<u4")
    code_points = np.flatnonzero(
        np.isin(categories().astype("S1"), [major.encode() for major in kept])
    )
    table[code_points] = [
        ord(chr(code_point).lower()[0]) for code_point in code_points.tolist()
    ]
    return table
