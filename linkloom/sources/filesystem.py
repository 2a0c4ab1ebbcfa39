"""File operations missing from the DataFrame API, for any Hadoop file system Spark is configured to use."""

from contextlib import closing
from datetime import datetime, timezone

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def get_modification_time(spark: SparkSession, path: str) -> datetime:
    """Return a file's modification time in UTC."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return datetime.fromtimestamp(
        fs.getFileStatus(hadoop_path).getModificationTime() / 1000, timezone.utc
    )


def describe_files(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Return the name, size and modification time of a file, or of each file in a directory, sorted by name."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    statuses = fs.listStatus(hadoop_path)
    return sorted(
        (status.getPath().getName(), status.getLen(), status.getModificationTime())
        for status in statuses
    )


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths matching a Hadoop glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, failing if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.create(hadoop_path, False).close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory. Intended only for directories created by the current run."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)
