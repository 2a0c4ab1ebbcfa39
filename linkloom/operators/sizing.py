"""Size estimates for partitioning and broadcast decisions."""

import re
import sys

from pyspark.sql import DataFrame, SparkSession

ROWS_PER_TASK = 500_000

_TARGET_BYTES_PER_TASK = 32 * 2**20


def estimate_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``: file sizes for stored tables, an overestimate after joins."""
    statistics = df._jdf.queryExecution().optimizedPlan().stats()
    try:
        return int(statistics.sizeInBytes())
    except ValueError:
        # Each join in a long loop multiplies the estimate, until it exceeds Python's digit limit for parsing integers.
        return sys.maxsize


def broadcast_limit(spark: SparkSession) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold`` in bytes."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", threshold.strip().lower()
    ).groups()
    return int(number) * 1024 ** ("kmgtp".index(unit) + 1 if unit else 0)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the session's broadcast threshold."""
    return estimate_bytes(df) <= broadcast_limit(df.sparkSession)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def choose_partition_count(spark: SparkSession, n_rows: int) -> int:
    """Return a partition count that uses every core and bounds the rows each task must group or sort in memory."""
    return max(spark.sparkContext.defaultParallelism, n_rows // ROWS_PER_TASK + 1)


def repartition_for_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a stored table before expensive per-row work if its files are too few and small to use every core."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    if (
        estimate_bytes(df) >= n_cores * _TARGET_BYTES_PER_TASK
        or len(df.inputFiles()) >= n_cores
    ):
        return df
    return df.repartition(n_cores)
