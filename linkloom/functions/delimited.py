"""Column expressions for comma-separated lines."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    length,
    lit,
    regexp_extract,
    replace,
    substring,
    substring_index,
    when,
)
from pyspark.sql.types import IntegralType, StringType, StructField, StructType

_ANY_FIELD = r'("(?:[^"]++|"")*+"|(?!")[^,]*+)'
_INTEGER = r"(?:[+-]?[0-9]++)?"
_INTEGER_FIELD = f'("{_INTEGER}"|{_INTEGER})'


def split_csv_fields(line: Column, schema: StructType) -> Column:
    """Split a line into raw fields. Return null unless it has exactly the schema's fields, properly quoted.

    Spark's CSV reader is more lenient: it repairs stray quotes, which would hide malformed lines.
    """
    pattern = "^" + ",".join(map(_field_pattern, schema)) + r"\z"
    raw_fields = [regexp_extract(line, pattern, i + 1) for i in range(len(schema))]
    return when(line.rlike(pattern), array(*raw_fields))


def parse_csv_values(raw_fields: Column, schema: StructType) -> list[Column]:
    """Parse the output of ``split_csv_fields`` into typed columns. Empty fields, quoted or not, become null."""
    return [
        _unquote(raw_fields[i]).try_cast(field.dataType).alias(field.name)
        for i, field in enumerate(schema)
    ]


def matches_schema(raw_fields: Column, schema: StructType) -> Column:
    """Check that the output of ``split_csv_fields`` is non-null and each field is empty or castable to its type."""
    is_valid = raw_fields.isNotNull()
    for i, field in enumerate(schema):
        if field.dataType != StringType():
            text = _unquote(raw_fields[i])
            is_valid &= text.isNull() | text.try_cast(field.dataType).isNotNull()
    return is_valid


def split_key_value(line: Column) -> list[Column]:
    """Split a line into ``key`` and ``value`` at the last comma, since keys may contain commas."""
    value = substring_index(line, ",", -1)
    key = substring(line, 1, length(line) - length(value) - 1)
    return [key.alias("key"), value.alias("value")]


def _unquote(text: Column) -> Column:
    unquoted = replace(substring(text, 2, length(text) - 2), lit('""'), lit('"'))
    return (
        when(text.isin("", '""'), None)
        .when(text.startswith('"'), unquoted)
        .otherwise(text)
    )


def _field_pattern(field: StructField) -> str:
    return _INTEGER_FIELD if isinstance(field.dataType, IntegralType) else _ANY_FIELD
