"""Store intermediate results in the cluster's shared directory, where they survive executor loss.

There are two ways to truncate lineage. ``checkpoint`` is cheaper and suits the state of iterative
algorithms. ``materialize`` writes Parquet, so downstream steps can prune columns and Spark has
accurate size statistics when choosing a join strategy.
"""

import posixpath
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linkloom.sources import filesystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
MAX_CONCURRENT_ACTIONS = 32

_owned_scratch_paths: list[str] = []
_table_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_shared_dir(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``, which must be set outside local mode."""
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if configured_dir and not (
        current_dir and _is_child_path(current_dir, configured_dir)
    ):
        sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="linkloom-"))
    return sc.getCheckpointDir()


def _is_child_path(uri: str, parent: str) -> bool:
    """Check whether a fully qualified URI is a child of ``parent``, which may be relative or omit the scheme."""
    return posixpath.normpath(posixpath.dirname(uri)).endswith(
        posixpath.normpath(parent)
    )


def _make_unique_path(spark: SparkSession, prefix: str) -> str:
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if set, otherwise a unique path in the shared directory."""
    return out_dir or _make_unique_path(spark, "output")


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory for an intermediate result, and register it for cleanup."""
    path = _make_unique_path(spark, prefix)
    _owned_scratch_paths.append(path)
    return path


@contextmanager
def removing_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the intermediate tables that this process created inside the block.

    Results may still read from those tables, so write or collect them inside the block. Published
    outputs are never deleted.
    """
    initial_count = len(_owned_scratch_paths)
    try:
        yield
    finally:
        while len(_owned_scratch_paths) > initial_count:
            filesystem.remove(spark, _owned_scratch_paths.pop())


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete shuffle files after each action instead of waiting for garbage collection.

    If each step of a job writes a table, peak shuffle disk usage is that of the largest step, not all steps combined.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and return a DataFrame backed by a reliable checkpoint."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and return a DataFrame backed by a scratch Parquet table."""
    path = make_scratch_path(rows.sparkSession, "table")
    rows.write.parquet(path)
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _table_paths[materialized_df] = path
    return materialized_df


def materialize_partitioned(rows: DataFrame, *partition_cols: str) -> DataFrame:
    """Materialize ``rows`` partitioned by the given boolean columns, so filters on them can prune partitions."""
    path = make_scratch_path(rows.sparkSession, "table")
    rows.write.partitionBy(*partition_cols).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path).select(rows.columns)


def drop_materialized(*tables: DataFrame) -> None:
    """Delete tables that will not be read again. DataFrames not returned by ``materialize`` are ignored."""
    for table in tables:
        if path := _table_paths.pop(table, None):
            filesystem.remove(table.sparkSession, path)


@contextmanager
def materialized_briefly(
    rows: DataFrame, spark: SparkSession | None = None
) -> Iterator[DataFrame]:
    """Yield ``rows`` as a temporary Parquet table, read with ``spark`` or their own session and deleted on exit."""
    spark = spark or rows.sparkSession
    path = _make_unique_path(spark, "table")
    try:
        rows.write.parquet(path)
        yield spark.read.schema(rows.schema).parquet(path)
    finally:
        filesystem.remove(spark, path)


def checkpoint_with_metrics(rows: DataFrame, *agg_exprs: str) -> tuple[Any, ...]:
    """Checkpoint ``rows`` and compute SQL aggregates in the same pass, returning ``(df, *metrics)``."""
    return _persist_with_metrics(checkpoint, rows, agg_exprs)


def materialize_with_metrics(rows: DataFrame, *agg_exprs: str) -> tuple[Any, ...]:
    """Materialize ``rows`` and compute SQL aggregates in the same pass, returning ``(df, *metrics)``."""
    return _persist_with_metrics(materialize, rows, agg_exprs)


def _persist_with_metrics(
    persist_fn: Callable[[DataFrame], DataFrame | None],
    rows: DataFrame,
    agg_exprs: tuple[str, ...],
) -> tuple[Any, ...]:
    observation = Observation()
    metrics = [
        expr(f"{agg_expr} AS metric_{i}") for i, agg_expr in enumerate(agg_exprs)
    ]
    persisted_df = persist_fn(rows.observe(observation, *metrics))
    metric_values = observation.get
    return persisted_df, *(metric_values[f"metric_{i}"] for i in range(len(agg_exprs)))


class AppendOnlyTable:
    """An append-only Parquet table in the shared directory, read in a single scan regardless of the number of appends."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = make_scratch_path(spark, "table")
        self._parts: list[DataFrame] = []

    def append(self, rows: DataFrame) -> None:
        """Append ``rows``, which must have the same columns as the first batch."""
        path = f"{self._folder}/{len(self._parts)}"
        rows.write.parquet(path)
        self._parts.append(self._spark.read.schema(rows.schema).parquet(path))

    def append_with(self, rows: DataFrame, *agg_exprs: str) -> tuple[Any, ...]:
        """Append ``rows`` and return SQL aggregates computed over them in the same pass."""
        return _persist_with_metrics(self.append, rows, agg_exprs)[1:]

    def newest(self) -> DataFrame:
        """Return the most recently appended batch."""
        return self._parts[-1]

    def whole(self) -> DataFrame:
        """Return all rows appended so far."""
        return self._spark.read.schema(self.newest().schema).parquet(
            self._folder, recursiveFileLookup=True
        )


def create_small_df(
    spark: SparkSession, rows: Sequence[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, which gives Spark size statistics and needs no Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so one with low parallelism doesn't leave the cluster idle."""
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(min(len(actions), MAX_CONCURRENT_ACTIONS)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def running_beside(spark: SparkSession, action: Callable[[], Any]) -> Iterator[Future]:
    """Run a Spark action in a background thread and yield a future for its result."""
    with ThreadPoolExecutor(1) as pool:
        yield pool.submit(inheritable_thread_target(spark)(action))
