"""Parse dump lines into validated INSERT statements, tuples and typed rows.

Every function takes a DataFrame with a ``line_text`` column and passes its other columns through.
Statements are parsed atomically: if any part is malformed, none of its tuples becomes a row.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    posexplode,
    posexplode_outer,
    split,
    when,
)
from pyspark.sql.types import StructType

from linkloom.functions import dump_syntax
from linkloom.functions.barrier import evaluate_once


class MalformedDumpError(ValueError):
    """Raised when a job in strict mode encounters truncated or malformed statements."""


def check_statements(lines: DataFrame, schema: StructType) -> DataFrame:
    """Return one table's INSERT statements with their ``tuples`` and rejection ``reason`` (null if valid)."""
    return check_lines(
        lines.filter(dump_syntax.is_insert_statement(col("line_text"))), schema
    )


def check_lines(
    lines: DataFrame, schema: StructType, text_col: str = "line_text"
) -> DataFrame:
    """Validate like ``check_statements``, but keep non-INSERT lines, with null ``tuples`` and ``reason``."""
    line = col(text_col)
    is_insert = dump_syntax.is_insert_statement(line)
    with_tuples = lines.withColumn(
        "tuples",
        evaluate_once(when(is_insert, dump_syntax.extract_tuples(line, schema))),
    )
    reason = dump_syntax.rejection_reason(line, col("tuples"), schema)
    return with_tuples.withColumn("reason", when(is_insert, reason))


def filter_rejected(validated: DataFrame) -> DataFrame:
    """Return the statements that failed validation, with their ``reason``."""
    return validated.filter("reason IS NOT NULL").drop("tuples")


def find_rejected_statements(
    lines: DataFrame, schemas: Mapping[str, StructType]
) -> DataFrame:
    """Return malformed statements and their ``reason``, validating each against the schema of its ``dump_table``."""
    line = col("line_text")

    def build_rejection_reason(table: str, schema: StructType) -> Column:
        reason = dump_syntax.rejection_reason(
            line, dump_syntax.extract_tuples(line, schema), schema
        )
        return when(col("dump_table") == table, reason)

    reason = coalesce(
        *(build_rejection_reason(table, schema) for table, schema in schemas.items())
    )
    return filter_rejected(
        lines.filter(dump_syntax.is_insert_statement(line)).withColumn(
            "reason", evaluate_once(reason)
        )
    )


def split_tuples(validated: DataFrame) -> DataFrame:
    """Explode accepted statements into one row per tuple, with its index ``tuple_no`` and its ``tuple_text``."""
    accepted = validated.filter("reason IS NULL").drop("line_text", "reason")
    return accepted.select(
        "*", posexplode_outer("tuples").alias("tuple_no", "tuple_text")
    ).drop("tuples")


def tuples_or_rejects(validated: DataFrame) -> DataFrame:
    """Return one row per accepted tuple (``tuple_text``) and per rejected statement (``line_text``, ``reason``)."""
    return validated.selectExpr(
        "if(reason IS NULL, NULL, line_text) AS line_text", "reason", "tuples"
    ).selectExpr(
        "line_text",
        "reason",
        "explode_outer(if(reason IS NULL, tuples, NULL)) AS tuple_text",
    )


def decode_tuples(tuples: DataFrame, schema: StructType) -> DataFrame:
    """Replace ``tuple_text`` with the schema's typed columns, matching fields by position."""
    passthrough_cols = [name for name in tuples.columns if name != "tuple_text"]
    fields = evaluate_once(
        dump_syntax.split_tuple_fields(col("tuple_text"), col("pieces"), schema)
    )
    parsed_cols = [
        dump_syntax.parse_field_value(expr(f"fields[{index}]"), field).alias(field.name)
        for index, field in enumerate(schema)
    ]
    return (
        tuples.withColumn("pieces", split("tuple_text", ","))
        .withColumn("fields", fields)
        .select(*passthrough_cols, *parsed_cols)
    )


def parse_rows(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse one table's well-formed INSERT statements into typed rows."""
    return decode_tuples(split_tuples(check_statements(lines, schema)), schema)


def compare_declared_columns(
    dump_lines: DataFrame, schemas: Mapping[str, StructType]
) -> DataFrame:
    """Compare each dump's declared columns with the expected schema.

    Tuples are read by position, so any ``status`` other than ``ok`` means that values would be read
    into the wrong columns.
    """
    dump_keys = ["dump_date", "dump_table"]
    # Lines that declare no column are grouped under an empty name, so dumps with no declarations are still reported.
    column_names = (
        dump_lines.filter(col("dump_table").isin(*schemas))
        .groupBy(
            *dump_keys,
            dump_syntax.extract_declared_column(col("line_text")).alias("column_name"),
        )
        .agg(F.min("line_id").alias("first_line"))
    )
    declared = column_names.filter("column_name != ''").selectExpr(
        *dump_keys,
        "column_name",
        "row_number() OVER (PARTITION BY dump_date, dump_table ORDER BY first_line) - 1L AS declared_position",
    )
    expected_names = coalesce(
        *(
            when(col("dump_table") == table, lit(schema.names))
            for table, schema in schemas.items()
        )
    )
    expected = (
        column_names.select(dump_keys)
        .distinct()
        .select(*dump_keys, posexplode(expected_names).alias("place", "column_name"))
    )
    return declared.join(expected, [*dump_keys, "column_name"], "full").selectExpr(
        *dump_keys,
        "column_name",
        "declared_position",
        "CAST(place AS BIGINT) AS expected_position",
        """CASE WHEN declared_position IS NULL THEN 'missing'
                WHEN place IS NULL THEN 'extra'
                WHEN declared_position != place THEN 'moved'
                ELSE 'ok' END AS status""",
    )
