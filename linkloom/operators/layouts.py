"""Schema evolution for dumps: align columns that have changed over time to one target schema by name.

A statement's columns come from its INSERT column list, falling back to those declared in its file and then to the
schema. Column layouts are stored as data rather than in the query plan, so any number can be read in one pass.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_position,
    coalesce,
    col,
    count,
    create_map,
    explode,
    expr,
    lit,
    size,
    transform,
    when,
)
from pyspark.sql.types import StructType

from linkloom.functions import dump_syntax
from linkloom.functions.barrier import evaluate_once
from linkloom.operators.joins import lookup_join
from linkloom.operators.statements import check_lines


def get_declared_columns(lines: DataFrame) -> DataFrame:
    """Return the distinct ``declared`` column names per ``dump_date``, ordered by first occurrence (``place``)."""
    return (
        lines.select(
            "dump_date",
            "place",
            dump_syntax.extract_declared_column(col("line_text")).alias("name"),
        )
        .filter("name != ''")
        .groupBy("dump_date", "name")
        .agg(F.min("place").alias("place"))
        .groupBy("dump_date")
        .agg(expr("sort_array(collect_list(struct(place, name))).name AS declared"))
    )


def validate_by_column_name(
    lines: DataFrame, declared_columns: DataFrame, schema: StructType
) -> DataFrame:
    """Validate INSERT statements against the schema, matching columns by name.

    Returns each statement's ``dump_date`` and ``columns``, with ``tuples`` if it is valid or ``line_text`` and
    ``reason`` if it is rejected. Tuples are reordered to match the schema: unknown columns are dropped and missing
    ones are filled with ``NULL``. In addition to the standard rejection reasons, ``columns`` marks a layout with a
    duplicate column name or a missing non-nullable column.
    """
    line = col("line_text")
    columns = col("columns")
    schema_columns = lit(schema.names)
    insert_columns = dump_syntax.extract_insert_columns(line)
    positions = transform(
        schema_columns, lambda name: array_position(columns, name).cast("int")
    )
    aligned_line = when(columns == schema_columns, line).otherwise(
        dump_syntax.reorder_fields(line, size(columns), col("places"))
    )
    statements = (
        lookup_join(
            lines.filter(dump_syntax.is_insert_statement(line)),
            declared_columns,
            "dump_date",
            "left",
        )
        .withColumn(
            "columns",
            evaluate_once(
                coalesce(
                    when(size(insert_columns) > 0, insert_columns),
                    "declared",
                    schema_columns,
                )
            ),
        )
        .withColumn("places", evaluate_once(positions))
        .withColumn("restated", evaluate_once(aligned_line))
    )
    required_columns = lit([field.name for field in schema if not field.nullable]).cast(
        "array<string>"
    )
    has_invalid_columns = (array_distinct(columns) != columns) | (
        size(array_except(required_columns, columns)) > 0
    )
    validated = check_lines(statements, schema, "restated")
    return validated.withColumn(
        "reason", when(has_invalid_columns, "columns").otherwise(col("reason"))
    ).selectExpr(
        "dump_date",
        "columns",
        "if(reason IS NULL, tuples, NULL) AS tuples",
        "if(reason IS NULL, NULL, line_text) AS line_text",
        "reason",
    )


def column_changes(validated: DataFrame, schema: StructType) -> DataFrame:
    """Count, per date and column, the accepted statements where the column was ``filled`` with null or ``dropped``."""
    schema_columns = lit(schema.names)
    changes = create_map(
        lit("filled"),
        array_except(schema_columns, "columns"),
        lit("dropped"),
        array_except("columns", schema_columns),
    )
    return (
        validated.filter("reason IS NULL")
        .select("dump_date", explode(changes).alias("change", "names"))
        .withColumn("column_name", explode("names"))
        .groupBy("dump_date", "column_name", "change")
        .agg(count("*").alias("n_statements"))
    )
