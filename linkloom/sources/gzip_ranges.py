"""Task-level helpers to find a deflate block in a range of a gzip file and decompress from it.

Blocks are not byte-aligned, so positions are bit offsets. A block may contain back-references into the sliding
``window``, the preceding 32 KiB of uncompressed data.
"""

import io
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from urllib.parse import quote

import numpy as np
from pyarrow.fs import FileSystem

WINDOW_BYTES = 2**15
TRAILER_BYTES = 8

_RAW, _GZIP = -15, 31
_CHUNK_BYTES = 2**16
_BUFFER_BYTES = 2**20

# zlib needs byte-aligned input. This empty block has an odd bit length, so repeating it can pad to any bit offset.
_EMPTY_BLOCK = 0x1FABA820000000000881E004
_EMPTY_BLOCK_BITS = 95

# The terminator decompresses to the sentinel only when it follows the end of a block and three zero bits.
_SENTINEL = b"end of range" * 4
_RANGE_TERMINATOR = b"\x00\x00\xff\xff" + zlib.compress(_SENTINEL)[2:-4]


class BlockBoundaryError(ValueError):
    """A range does not end on a deflate block boundary."""


def open_file(path: str) -> io.BufferedReader:
    """Open a qualified Hadoop path for random-access reads."""
    fs, fs_path = FileSystem.from_uri(quote(path, safe="/:@"))
    return io.BufferedReader(fs.open_input_file(fs_path), _BUFFER_BYTES)


def guess_start(path: str, first_byte: int, end_byte: int) -> int | None:
    """Return the bit offset of the first plausible dynamic Huffman block in a byte range, or None."""
    with open_file(path) as file:
        for offset in range(first_byte, end_byte, _CHUNK_BYTES):
            file.seek(offset)
            data = file.read(2 * _CHUNK_BYTES)
            for bit in _find_candidate_headers(
                data, min(_CHUNK_BYTES, end_byte - offset)
            ):
                try:
                    zlib.decompressobj(_RAW, bytes(WINDOW_BYTES)).decompress(
                        _pad_with_empty_blocks(data[bit // 8 :], bit % 8)
                    )
                except zlib.error:
                    continue
                return 8 * offset + bit
    return None


def _find_candidate_headers(data: bytes, n_bytes: int) -> list[int]:
    """Return bit offsets with a dynamic Huffman block type and a complete code length code (RFC 1951, 3.2.7)."""
    bits = np.unpackbits(
        np.frombuffer(data, np.uint8), count=8 * n_bytes + 80, bitorder="little"
    )
    triples = bits[:-2] | bits[1:-1] << 1 | bits[2:] << 2
    starts = np.flatnonzero(triples[: 8 * n_bytes] >> 1 == 2)[:, None]
    n_code_lengths = 4 + triples[starts + 13] + 8 * bits[starts + 16]
    code_lengths = triples[starts + 17 + 3 * np.arange(19)] * (
        np.arange(19) < n_code_lengths
    )
    return starts[((128 >> code_lengths) % 128).sum(axis=1) == 128, 0].tolist()


def _pad_with_empty_blocks(data: bytes, bit_offset: int) -> bytes:
    """Replace the bits before ``bit_offset`` with empty deflate blocks, preserving byte alignment."""
    prefix = data[0] >> bit_offset
    n_blocks = -bit_offset % 8
    for _ in range(n_blocks):
        prefix = prefix << _EMPTY_BLOCK_BITS | _EMPTY_BLOCK
    return (
        prefix.to_bytes((n_blocks * _EMPTY_BLOCK_BITS + 8 - bit_offset) // 8, "little")
        + data[1:]
    )


@dataclass
class Unzipping:
    """A decompression pass from bit ``start`` to bit ``stop`` or EOF. The attributes below are updated as it runs.

    Attributes:
        window: The most recent 32 KiB of decompressed data.
        n_bytes: The number of decompressed bytes.
        sums: CRC-32 and length of the output from the first gzip member and, if there are several, from the last.
        trailer: The trailer of a member that started before the range. zlib verifies the other trailers.
        is_cut: Whether the file is truncated partway through a member.
    """

    path: str
    start: int
    stop: int | None
    window: bytes
    n_bytes: int = 0
    sums: list[tuple[int, int]] = field(default_factory=lambda: [(0, 0)])
    trailer: bytes = b""
    is_cut: bool = False

    def finished(self) -> "Unzipping":
        """Decompress the whole range, discarding the output, and return ``self``."""
        for _ in self.texts():
            pass
        return self

    def texts(self) -> Iterator[bytes]:
        """Yield the decompressed data in chunks of bounded size."""
        inflater = (
            zlib.decompressobj(_RAW, self.window)
            if self.start
            else zlib.decompressobj(_GZIP)
        )
        n_trailer_bytes = TRAILER_BYTES if self.start else 0
        with open_file(self.path) as file:
            for data in self._chunks(file):
                while data:
                    if not inflater.eof:
                        yield self._noted(inflater.decompress(data))
                        data = inflater.unused_data
                    elif n_missing := n_trailer_bytes - len(self.trailer):
                        self.trailer, data = (
                            self.trailer + data[:n_missing],
                            data[n_missing:],
                        )
                    else:
                        inflater, self.sums[1:] = zlib.decompressobj(_GZIP), [(0, 0)]
            if self.stop is None:
                self.is_cut = not inflater.eof or len(self.trailer) < n_trailer_bytes
                return
            n_bits = self.stop % 8
            padded_tail = (file.read(1)[0] % 2**n_bits).to_bytes(
                (n_bits + 10) // 8, "little"
            )
        try:
            decompressed = inflater.decompress(padded_tail + _RANGE_TERMINATOR)
        except zlib.error as error:
            raise BlockBoundaryError(self.stop) from error
        if not decompressed.endswith(_SENTINEL):
            raise BlockBoundaryError(self.stop)
        yield self._noted(decompressed.removesuffix(_SENTINEL))

    def _chunks(self, file: io.BufferedReader) -> Iterator[bytes]:
        file.seek(self.start // 8)
        yield _pad_with_empty_blocks(file.read(1), self.start % 8)
        while data := file.read(
            min(_CHUNK_BYTES, self.stop // 8 - file.tell())
            if self.stop
            else _CHUNK_BYTES
        ):
            yield data

    def _noted(self, chunk: bytes) -> bytes:
        crc, n_bytes = self.sums[-1]
        self.sums[-1] = zlib.crc32(chunk, crc), n_bytes + len(chunk)
        self.window = (self.window + chunk[-WINDOW_BYTES:])[-WINDOW_BYTES:]
        self.n_bytes += len(chunk)
        return chunk


def crc32_combine(first_crc: int, second_crc: int, n_second_bytes: int) -> int:
    """Compute the CRC-32 of two concatenated byte strings from their individual checksums."""

    def multiply_mod_poly(left: int, right: int) -> int:
        product = 0
        for bit in reversed(range(32)):
            product ^= right * (left >> bit & 1)
            right = right >> 1 ^ 0xEDB88320 * (right & 1)
        return product

    # CRCs are bit-reflected polynomials (lowest power in the highest bit). Each appended byte multiplies by x ** 8.
    power = 1 << 23
    for bit in range(n_second_bytes.bit_length()):
        if n_second_bytes >> bit & 1:
            first_crc = multiply_mod_poly(first_crc, power)
        power = multiply_mod_poly(power, power)
    return first_crc ^ second_crc
