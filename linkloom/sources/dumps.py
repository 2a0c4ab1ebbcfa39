"""Find and read dump files stored as ``<root>/<table>/<wiki>-<date>-<table>.sql[.gz]``.

A dump is either a single file or a directory of that name containing part files ordered by name.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    monotonically_increasing_id,
    octet_length,
    regexp_extract,
    struct,
    when,
    zeroifnull,
)

from linkloom.functions.dump_syntax import is_insert_statement
from linkloom.sources import filesystem, gzip_lines
from linkloom.sources.lines import read_lines

TRAILER_PREFIX = "-- Dump completed"

_DUMP_PATH_PATTERN = r"/([^/]+)/([^/]+)-([^/-]+)-\1\.sql(?:\.gz)?(?:/[^/]+)?$"
_TABLE, _WIKI, _DATE = 1, 2, 3
_DECOMPRESSOR_PACKAGES = ("org.apache.hadoop.io.compress.", "java.util.zip.")


class MissingDumpError(FileNotFoundError):
    """The requested dump was not found under the data root."""


class TruncatedDumpError(EOFError):
    """A dump's compressed stream is truncated, for example by an interrupted download."""


class UnfinishedDumpError(EOFError):
    """A dump is fully readable but doesn't end with the trailer."""


@dataclass(frozen=True)
class Dump:
    """The location of the dump for one table and date."""

    table: str
    date: str
    path: str


def list_dumps(
    spark: SparkSession, root: str, wiki: str, table: str = "*", date: str = "*"
) -> list[Dump]:
    """List a wiki's dumps by table and date, preferring gzip over an uncompressed copy because it has a checksum."""
    dump_paths = {}
    for path in filesystem.glob(spark, f"{root}/{table}/{wiki}-{date}-{table}.sql*"):
        match = re.search(_DUMP_PATH_PATTERN, path)
        if match and match[_WIKI] == wiki:
            dump_paths[match[_TABLE], match[_DATE]] = path
    return [Dump(*key, path) for key, path in sorted(dump_paths.items())]


def find_dump(spark: SparkSession, root: str, wiki: str, table: str, date: str) -> Dump:
    """Return the dump for a table and date, or raise ``MissingDumpError``."""
    dumps = list_dumps(spark, root, wiki, table, date)
    if not dumps:
        raise MissingDumpError(
            f"No dump {wiki}-{date}-{table}.sql or .sql.gz in {root}/{table}"
        )
    return dumps[0]


def read_dump(spark: SparkSession, dump: Dump, with_place: bool = False) -> DataFrame:
    """Read a dump's lines with the ``read_lines`` schema, partitioned for parallel parsing.

    The lines are repartitioned if decompression produces too few partitions.
    """
    lines_df = _read_lines_from_dumps(spark, [dump], with_place)
    if not dump.path.endswith(".gz"):
        return lines_df
    n_bytes = sum(size for _, size, _ in filesystem.describe_files(spark, dump.path))
    n_partitions = max(
        spark.sparkContext.defaultParallelism,
        n_bytes // gzip_lines.ZIPPED_BYTES_PER_TASK,
    )
    if (
        2 * (len(lines_df.inputFiles()) or lines_df.rdd.getNumPartitions())
        >= n_partitions
    ):
        return lines_df
    return lines_df.repartition(n_partitions, monotonically_increasing_id())


def read_dated_lines(spark: SparkSession, dumps: list[Dump]) -> DataFrame:
    """Read multiple dumps into a DataFrame of ``line_text``, ``place`` and ``dump_date``."""
    lines_df = _read_lines_from_dumps(spark, dumps, with_place=True)
    return lines_df.withColumn(
        "dump_date", regexp_extract("place.file_path", _DUMP_PATH_PATTERN, _DATE)
    )


def _read_lines_from_dumps(
    spark: SparkSession, dumps: list[Dump], with_place: bool, up_to_break: bool = False
) -> DataFrame:
    """Read and union the dumps' lines. Spark can't split gzip files, so large ones are read in ranges."""
    large_gzip_paths = [
        dump.path
        for dump in dumps
        if gzip_lines.should_read_in_ranges(spark, dump.path)
    ]
    other_paths = [dump.path for dump in dumps if dump.path not in large_gzip_paths]
    dfs = [
        gzip_lines.read_in_ranges(spark, path, with_place, up_to_break)
        for path in large_gzip_paths
    ]
    if other_paths or not large_gzip_paths:
        dfs.append(read_lines(spark, other_paths, with_place, up_to_break))
    return reduce(DataFrame.union, dfs)


def last_line_marker() -> Column:
    """Build a ``(place, is_trailer)`` struct, null for empty lines, whose max describes the last non-empty line."""
    line = col("line_text")
    return when(
        line != "", struct("place", line.startswith(TRAILER_PREFIX).alias("is_trailer"))
    )


@contextmanager
def noticing_breaks(spark: SparkSession, dump: Dump) -> Iterator[None]:
    """Raise ``TruncatedDumpError`` if the block fails because the dump's compressed stream is truncated.

    Only the decompressor can detect this, since a stream missing just its checksum still yields every line. Other
    failures, such as unreachable storage, don't indicate a bad file and propagate unchanged.
    """
    message = f"The compressed stream of {dump.path} ends early; download it again"
    if any(
        name.endswith(".gz") and not size
        for name, size, _ in filesystem.describe_files(spark, dump.path)
    ):
        raise TruncatedDumpError(message)
    try:
        yield
    except gzip_lines.TruncatedStreamError as error:
        raise TruncatedDumpError(message) from error
    except Py4JJavaError as error:
        cause = error.java_exception
        while cause.getCause() is not None:
            cause = cause.getCause()
        is_eof_error = cause.getClass().getName() == "java.io.EOFException"
        if is_eof_error and cause.getStackTrace()[0].getClassName().startswith(
            _DECOMPRESSOR_PACKAGES
        ):
            raise TruncatedDumpError(message) from error
        raise


def describe_dump(spark: SparkSession, dump: Dump) -> dict[str, Any]:
    """Return a dump's size statistics and ``complete`` flag. For a truncated dump, only readable lines are counted."""

    def compute_stats(up_to_break: bool) -> dict[str, Any]:
        stats_df = _read_lines_from_dumps(
            spark, [dump], with_place=True, up_to_break=up_to_break
        ).agg(
            count("*").alias("n_lines"),
            count_if(is_insert_statement(col("line_text"))).alias("n_statements"),
            zeroifnull(F.sum(octet_length("line_text"))).alias("n_bytes"),
            zeroifnull(F.max(octet_length("line_text"))).alias("longest_line"),
            F.max(last_line_marker())["is_trailer"].eqNullSafe(True).alias("complete"),
        )
        return stats_df.first().asDict()

    try:
        with noticing_breaks(spark, dump):
            return compute_stats(up_to_break=False)
    except TruncatedDumpError:
        return compute_stats(up_to_break=True) | {"complete": False}
