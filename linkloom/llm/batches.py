"""Run NumPy and Arrow code over size-limited batches of text on the executors."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_type

from linkloom.shipping import ship_library

CHUNK_BYTES = 2 * 2**20

# By default Spark sends Python 64 MiB batches, and each worker holds several copies in memory, plus the results.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 * 2**20


def configure_text_processing(spark: SparkSession) -> None:
    """Ship the library to executors and set the Arrow batch size to ``BATCH_BYTES`` unless already configured."""
    ship_library(spark)
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def sanitize_text(text: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD so that Python can decode the text."""
    return coalesce(make_valid_utf8(text), lit(""))


def map_texts(
    text: Column | str,
    func: Callable[..., pa.Array],
    return_type: pa.DataType,
    chunk_bytes: int = CHUNK_BYTES,
    beside: Sequence[Column | str] = (),
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF that returns one value per row.

    ``func`` receives chunks of complete texts, about ``chunk_bytes`` each, followed by the extra columns in
    ``beside``. Null texts are passed as empty strings, and invalid UTF-8 is replaced with U+FFFD.
    """
    configure_text_processing(SparkSession.active())

    @arrow_udf(from_arrow_type(return_type))
    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        chunks = (
            func(*(column[row_slice] for column in columns))
            for row_slice in _chunks(columns[0], chunk_bytes)
        )
        values = pa.concat_arrays([pa.array([], return_type), *chunks])
        pa.default_memory_pool().release_unused()
        return values

    # Mark the UDF nondeterministic so the optimizer doesn't re-evaluate it for each filter or field that uses it.
    return apply_in_chunks.asNondeterministic()(sanitize_text(text), *beside)


def _chunks(texts: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    chunk_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // chunk_bytes
    )
    for start, end in pairwise([*find_run_starts(chunk_ids), len(texts)]):
        yield slice(start, end)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start.nonzero()[0]


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order; several times faster than ``np.unique`` on short arrays."""
    values = np.sort(values)
    return values[find_run_starts(values)]


def to_list_array(rows: Sequence[np.ndarray], dtype: type) -> pa.ListArray:
    """Convert NumPy arrays to an Arrow list array with one list per input array."""
    offsets = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(
        offsets,
        np.concatenate([np.empty(0, dtype), *rows], dtype=dtype, casting="unsafe"),
    )
