"""Text file readers for plain lines, strict CSV and ``key,value`` lines."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    monotonically_increasing_id,
    validate_utf8,
    when,
)
from pyspark.sql.types import StructType

from linkloom.functions.barrier import evaluate_once
from linkloom.functions.delimited import (
    split_csv_fields,
    parse_csv_values,
    matches_schema,
    split_key_value,
)

BYTE_ORDER_MARK = "\ufeff"

# Write one file per task so that the first line of each file can be identified.
TEXT_WRITE_OPTIONS = {"maxRecordsPerFile": "0"}

_POSITION_SQL = """struct(
    _metadata.file_path AS file_path,
    _metadata.file_block_start AS block_start,
    monotonically_increasing_id() AS tick
) AS place"""


def escape_leading_bom(line: Column, is_first: Column | None = None) -> Column:
    """Escape a leading byte-order mark so the line survives a write/read round trip.

    Readers strip one U+FEFF from the start of a file, so a first line that starts with one gets an extra copy.
    By default, the first row of each partition is assumed to start a file.
    """
    is_first = (
        monotonically_increasing_id() % 2**33 == 0 if is_first is None else is_first
    )
    return when(
        is_first & line.startswith(BYTE_ORDER_MARK), concat(lit(BYTE_ORDER_MARK), line)
    ).otherwise(line)


def read_lines(
    spark: SparkSession,
    paths: Sequence[str],
    with_place: bool = False,
    up_to_break: bool = False,
) -> DataFrame:
    """Read lines from files or directories into ``line_text``. Invalid UTF-8 fails the job.

    ``with_place`` adds a ``place`` struct that identifies the source file and sorts in file order. Corrupt or truncated
    files also fail the job, regardless of session config, unless ``up_to_break`` is set to keep their readable lines.
    """
    columns = ["validate_utf8(value) AS line_text"]
    if with_place:
        columns.append(_POSITION_SQL)
    reader = spark.read.schema("value STRING").option("ignoreCorruptFiles", up_to_break)
    return reader.text(list(paths)).selectExpr(*columns)


def read_csv_lines(
    spark: SparkSession, paths: Sequence[str], schema: str
) -> tuple[DataFrame, DataFrame]:
    """Read headerless CSV files, returning the typed rows and the non-empty lines that don't match ``schema``.

    Each line is parsed as one record, so an unclosed quote never affects subsequent lines.
    """
    fields = StructType.fromDDL(schema)
    line = col("line_text")
    lines_df = read_lines(spark, paths).filter(line != "")
    split_df = lines_df.withColumn(
        "texts", evaluate_once(split_csv_fields(line, fields))
    )
    valid = matches_schema(col("texts"), fields)
    return split_df.filter(valid).select(
        parse_csv_values(col("texts"), fields)
    ), split_df.filter(~valid).select(line)


def read_key_values(
    spark: SparkSession, path: str, partition_columns: Sequence[str] = ()
) -> DataFrame:
    """Split each line into ``key`` and ``value`` at the last comma, skipping lines without one.

    ``partition_columns`` declares Hive-style partition columns in DDL form, such as ``run_id BIGINT`` for
    directories named ``run_id=7``.
    """
    lines_df = spark.read.schema(", ".join(["value STRING", *partition_columns])).text(
        path
    )
    line = validate_utf8("value")
    return lines_df.filter(line.contains(",")).select(
        *lines_df.columns[1:], *split_key_value(line)
    )
