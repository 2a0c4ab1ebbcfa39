"""Helpers to stream files from the landing directory and merge them into stored tables exactly once.

Each run processes all available files and stops, so it can be scheduled as often as data freshness
requires. The checkpoint is stored alongside the output, and the next run resumes from it.

None of the streaming jobs set a watermark. The feeds may deliver or redeliver a change days late, and
dropping late data would make the counts wrong. Use the RocksDB state store, as the CLI does, to keep
the state off-heap.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from linkloom.sources import filesystem
from linkloom.sources.tables import TABLE_SCHEMAS
from linkloom.sources.upserts import Draft, UpsertStore
from linkloom.sources.versions import COMPLETE_MARKER, list_complete_versions
from linkloom.workspace import materialized_briefly

MAX_BYTES_PER_BATCH = 64 * 2**30


def read_landing_stream(spark: SparkSession, landing_dir: str, table: str) -> DataFrame:
    """Read the Parquet files under ``<landing_dir>/<table>`` recursively as a stream."""
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxBytesPerTrigger=MAX_BYTES_PER_BATCH
    )
    return reader.schema(TABLE_SCHEMAS[table]).parquet(f"{landing_dir}/{table}")


def read_new_files(
    spark: SparkSession, landing_dir: str, table: str, store_path: str
) -> DataFrame:
    """Read files newer than the store's latest version as a batch DataFrame that can be scanned for hot keys."""
    reader = spark.read.options(recursiveFileLookup=True)
    if versions := list_complete_versions(spark, store_path):
        published_at = filesystem.get_modification_time(
            spark, f"{versions[-1].path}/{COMPLETE_MARKER}"
        )
        reader = reader.options(
            modifiedAfter=f"{published_at:%Y-%m-%dT%H:%M:%S}", timeZone="UTC"
        )
    return reader.schema(TABLE_SCHEMAS[table]).parquet(f"{landing_dir}/{table}")


def merge_stream(
    stream: DataFrame,
    store: UpsertStore,
    merge_fn: Callable[[Draft, DataFrame], None],
    output_mode: str = "append",
) -> None:
    """Apply ``merge_fn`` to each available micro-batch and publish each result as one version of ``store``.

    Writes are idempotent: a batch replayed after a crash is a no-op if its version is already published.
    """
    spark = stream.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Even a replayed batch must be evaluated once so the stream can commit its state.
        with materialized_briefly(batch_df, spark) as materialized_df:
            store.merge(
                f"batch{batch_id}", lambda draft: merge_fn(draft, materialized_df)
            )

    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .trigger(availableNow=True)
    )
    writer.option(
        "checkpointLocation", f"{store.path}/_stream"
    ).start().awaitTermination()
