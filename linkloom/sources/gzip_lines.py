"""Read lines from a large gzip file in parallel. No index is required, and single-stream files are supported.

Four Spark jobs run over ranges of the file. The first finds a candidate block boundary in each range. The second
validates the boundaries and traces which bytes in each range's last 32 KiB are back-references to earlier data, so
the sliding windows can be resolved in sequence. The third verifies the checksums, and the fourth reads the lines.
"""

import logging
import math
import struct
import zlib
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from gzip import BadGzipFile
from itertools import accumulate, pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from linkloom.shipping import ship_library
from linkloom.sources import filesystem
from linkloom.sources.gzip_ranges import (
    TRAILER_BYTES,
    WINDOW_BYTES,
    BlockBoundaryError,
    Unzipping,
    guess_start,
    crc32_combine,
    open_file,
)
from linkloom.sources.lines import BYTE_ORDER_MARK

log = logging.getLogger(__name__)

ZIPPED_BYTES_PER_TASK = 16 * 2**20

_RANGES_SCHEMA = "start BIGINT, window BINARY, first_byte BIGINT, end_byte BIGINT"
_LINES_SCHEMA = pa.schema({"value": pa.binary(), "tick": pa.int64()})


class TruncatedStreamError(EOFError):
    """A gzip file ends before its compressed stream is complete."""


def should_read_in_ranges(spark: SparkSession, path: str) -> bool:
    """Return whether a qualified path is a single gzip file that needs more than two tasks and that Arrow can open."""
    files = filesystem.describe_files(spark, path) if path.endswith(".gz") else []
    if (
        len(files) != 1
        or not path.endswith(f"/{files[0][0]}")
        or files[0][1] <= 2 * ZIPPED_BYTES_PER_TASK
    ):
        return False
    try:
        open_file(path).close()
    except (OSError, pa.ArrowException) as error:
        log.warning(
            "One task unzips all of %s, since Arrow can't open it: %s", path, error
        )
        return False
    return True


def read_in_ranges(
    spark: SparkSession, path: str, with_place: bool = False, up_to_break: bool = False
) -> DataFrame:
    """Read a gzip file's lines with the ``read_lines`` schema, using one partition per range.

    A truncated file raises ``TruncatedStreamError`` eagerly. With ``up_to_break``, its readable lines are returned.
    """
    ship_library(spark)
    ranges = _plan_ranges(spark, path)
    results = _parallel_starmap(spark, partial(_checksum_range, path), ranges)
    _verify_checksums(path, results)
    if results[-1].is_cut and not up_to_break:
        raise TruncatedStreamError(f"The compressed stream of {path} ends early")
    spans = pairwise(accumulate((result.n_bytes for result in results), initial=0))
    rows = [
        (start, window, *span)
        for (start, _, window), span in zip(ranges, spans, strict=True)
    ]
    ranges_df = spark.createDataFrame(
        spark.sparkContext.parallelize(rows, len(rows)), _RANGES_SCHEMA
    )
    lines_df = ranges_df.mapInArrow(
        partial(_read_line_batches, path), "value BINARY, tick BIGINT"
    )
    columns = [expr("validate_utf8(string(value)) AS line_text")]
    if with_place:
        columns.append(
            F.struct(
                lit(path).alias("file_path"), expr("0L AS block_start"), "tick"
            ).alias("place")
        )
    return lines_df.select(columns)


def _parallel_starmap(
    spark: SparkSession, function: Callable[..., Any], arguments: Sequence[tuple]
) -> list[Any]:
    return (
        spark.sparkContext.parallelize(arguments, len(arguments))
        .map(lambda args: function(*args))
        .collect()
    )


def _plan_ranges(spark: SparkSession, path: str) -> list[tuple[int, int | None, bytes]]:
    """Compute the start bit, stop bit and initial sliding window of each range."""
    [(_, size, _)] = filesystem.describe_files(spark, path)
    step = min(
        ZIPPED_BYTES_PER_TASK, math.ceil(size / spark.sparkContext.defaultParallelism)
    )
    candidates = _parallel_starmap(
        spark,
        partial(guess_start, path),
        list(pairwise([*range(step, size, step), size])),
    )
    bounds = [0, *filter(None, candidates), None]
    traces = {}
    ranges = []
    window = np.full(WINDOW_BYTES, ord("\n"), np.uint8)
    while len(bounds) > 1:
        span = tuple(bounds[:2])
        if span not in traces:
            untraced = [pair for pair in pairwise(bounds) if pair not in traces]
            traces.update(
                zip(
                    untraced,
                    _parallel_starmap(
                        spark, partial(_trace_back_references, path), untraced
                    ),
                    strict=True,
                )
            )
        trace = traces.pop(span)
        if isinstance(trace, BlockBoundaryError):
            del bounds[1]
        elif isinstance(trace, str):
            raise BadGzipFile(f"{path} is damaged: {trace}")
        else:
            ranges.append((*span, window.tobytes()))
            window = np.concatenate([np.arange(256, dtype=np.uint8), window])[trace]
            del bounds[0]
    return ranges


def _trace_back_references(
    path: str, start: int, stop: int | None
) -> np.ndarray | BlockBoundaryError | str:
    """Encode each byte of a range's final window as a literal value, or as 256 plus its offset in the initial window.

    The range is decompressed with two probe windows that differ at every byte and together encode the offset. Errors
    are returned rather than raised, because they only matter once the range's start is validated.
    """
    high, low = np.divmod(np.arange(WINDOW_BYTES) + 256, 256)
    try:
        results = [
            Unzipping(path, start, stop, probe.astype(np.uint8).tobytes()).finished()
            for probe in (low, low + high)
        ]
    except BlockBoundaryError as error:
        return error
    except zlib.error as error:
        return str(error)
    first_window, second_window = (
        np.frombuffer(result.window, np.uint8) for result in results
    )
    return (second_window - first_window).astype(np.uint16) << 8 | first_window


def _checksum_range(
    path: str, start: int, stop: int | None, window: bytes
) -> Unzipping:
    result = Unzipping(path, start, stop, window).finished()
    result.window = b""
    return result


def _verify_checksums(path: str, results: Sequence[Unzipping]) -> None:
    """Verify the CRC-32 and length of gzip members that span multiple ranges."""
    crc = n_bytes = 0
    for result in results:
        (first_crc, n_first_bytes), *remaining_checksums = result.sums
        crc = crc32_combine(crc, first_crc, n_first_bytes)
        n_bytes = n_bytes + n_first_bytes
        if len(result.trailer) == TRAILER_BYTES and result.trailer != struct.pack(
            "<II", crc, n_bytes % 2**32
        ):
            raise BadGzipFile(f"{path} is damaged: its checksum is wrong")
        if remaining_checksums:
            [(crc, n_bytes)] = remaining_checksums


def _read_line_batches(
    path: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for range_row in batch.to_pylist():
            yield from _read_range_lines(path, **range_row)


def _read_range_lines(
    path: str, start: int, window: bytes, first_byte: int, end_byte: int
) -> Iterator[pa.RecordBatch]:
    """Yield the lines that start in a range, with their uncompressed offsets. The last may extend past the range."""
    offset = first_byte - 1
    for lines in _iter_complete_lines(Unzipping(path, start, None, window)):
        values, offsets = [], []
        for line in lines:
            text = line if offset else line.removeprefix(BYTE_ORDER_MARK.encode())
            if text and first_byte <= offset < end_byte:
                values.append(text.rstrip(b"\r\n"))
                offsets.append(offset)
            offset += len(line)
        yield pa.record_batch([values, offsets], schema=_LINES_SCHEMA)
        if offset >= end_byte:
            return


def _iter_complete_lines(decompressor: Unzipping) -> Iterator[list[bytes]]:
    """Yield batches of lines, keeping their line endings.

    The first line starts with the window's last byte, so it belongs to an earlier range.
    """
    pending = [decompressor.window[-1:]]
    for chunk in decompressor.texts():
        pending.append(chunk)
        if b"\n" in chunk or b"\r" in chunk:
            *lines, remainder = b"".join(pending).splitlines(keepends=True)
            pending = [remainder]
            yield lines
    lines = b"".join(pending).splitlines(keepends=True)
    yield [
        line
        for line in lines
        if line.endswith((b"\n", b"\r")) or not decompressor.is_cut
    ]
