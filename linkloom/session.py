"""Spark session setup for the CLI."""

from pyspark.sql import SparkSession

# Defaults for all jobs. Sizing, such as the number of shuffle partitions, is left to the cluster configuration.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session, with ``settings`` extending and overriding the defaults."""
    conf = {**SESSION_DEFAULTS, **(settings or {})}
    return SparkSession.builder.appName("linkloom").config(map=conf).getOrCreate()
