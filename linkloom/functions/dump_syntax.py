"""Column expressions that validate and parse the ``INSERT`` statements of a MySQL dump.

A statement is one line of up to a megabyte. Every repeated group in these patterns is possessive, which
keeps the regex engine from backtracking over tuples and from using a stack frame for each.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    concat_ws,
    element_at,
    get,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    substring,
    substring_index,
    transform,
    when,
)
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

STATEMENT_PREFIX = "INSERT INTO"

# MySQL escape sequences for control characters. Any other escaped character is taken literally.
CONTROL_ESCAPES = {"0": "\x00", "b": "\b", "n": "\n", "r": "\r", "t": "\t", "Z": "\x1a"}

_INTEGER_BITS = {IntegerType(): 32, LongType(): 64}
_STATEMENT_HEADER = r"^(?>.*? VALUES )"
_QUOTED = r"'[^'\\]*(?:\\.[^'\\]*)*+'"
_ANY_FIELD = rf"(?>{_QUOTED}|[^',()]+)"
_ANY_FIELDS = f"{_ANY_FIELD}(?:,{_ANY_FIELD})*+"
_COLUMN_NAME = "`([^`]+)`"


def is_insert_statement(line: Column) -> Column:
    """Check whether a dump line is an ``INSERT`` statement, as opposed to a comment or a table definition."""
    return line.startswith(STATEMENT_PREFIX)


def extract_declared_column(line: Column) -> Column:
    """Return the column name declared on a table definition line, or an empty string if there is none."""
    return regexp_extract(line, f"^  {_COLUMN_NAME}", 1)


def extract_insert_columns(statement: Column) -> Column:
    """Return the names in a statement's explicit column list, or an empty array if it has none."""
    header = substring_index(statement, " VALUES ", 1)
    column_list = regexp_extract(
        header, rf"\(\s*+{_COLUMN_NAME}(?:\s*+,\s*+{_COLUMN_NAME})*+\s*+\)", 0
    )
    return regexp_extract_all(column_list, lit(_COLUMN_NAME), 1)


def reorder_fields(statement: Column, n_fields: Column, positions: Column) -> Column:
    """Rewrite a statement so each tuple has the fields at the 1-based ``positions``, with ``NULL`` for position 0.

    Errors are preserved: malformed input yields an empty tuple, and a tuple whose field count differs from
    ``n_fields`` gets an extra field.
    """

    def reorder_tuple(fields: Column) -> Column:
        selected = transform(
            positions, lambda pos: coalesce(get(fields, pos - 1), lit("NULL"))
        )
        extra_field = when(size(fields) != n_fields, "NULL")
        return when(size(fields) > 0, concat_ws(",", selected, extra_field)).otherwise(
            ""
        )

    tuples = transform(
        transform(_scan_tuples(statement, _ANY_FIELDS), _fields), reorder_tuple
    )
    return concat(
        lit(f"{STATEMENT_PREFIX} VALUES ("), array_join(tuples, "),("), lit(");")
    )


def extract_tuples(statement: Column, schema: StructType) -> Column:
    """Extract the raw text inside each tuple of a statement.

    The same pass validates the statement. On the first error, the rest of the line is consumed and
    an empty string is emitted as the last element.
    """
    return _scan_tuples(statement, ",".join(_field_pattern(field) for field in schema))


def rejection_reason(statement: Column, tuples: Column, schema: StructType) -> Column:
    """Return the first check a statement fails (``syntax``, ``field_count`` or ``bad_value``), or null if it is valid.

    ``tuples`` is the output of ``extract_tuples``. Only malformed statements are rescanned, to classify the error.
    """
    field_count_pattern = ",".join([_ANY_FIELD] * len(schema))
    return (
        when(element_at(tuples, -1) != "", None)
        .when(statement.rlike(_statement_pattern(field_count_pattern)), "bad_value")
        .when(statement.rlike(_statement_pattern(_ANY_FIELDS)), "field_count")
        .otherwise("syntax")
    )


def split_tuple_fields(tuple_text: Column, parts: Column, schema: StructType) -> Column:
    """Split a well-formed tuple into raw fields, still quoted and escaped.

    ``parts`` is the tuple split on every comma, and is returned as is unless a value contains a comma.
    """
    return when(size(parts) == len(schema), parts).otherwise(_fields(tuple_text))


def parse_field_value(text: Column, field: StructField) -> Column:
    """Parse a raw field into a typed value. Unquoted ``NULL`` becomes null, and quoted text is unescaped."""
    if field.dataType in _INTEGER_BITS:
        return when(text != "NULL", text.cast(field.dataType))
    unquoted = substring(text, 2, length(text) - 2)
    return (
        when(text == "NULL", None)
        .when(~text.startswith("'"), text)
        .when(text.contains("\\"), _unescape(unquoted))
        .otherwise(unquoted)
        .cast(field.dataType)
    )


def _scan_tuples(statement: Column, fields_pattern: str) -> Column:
    pattern = (
        rf"(?s)(?:(?!^)|{_STATEMENT_HEADER})\(({fields_pattern})\)(?:,(?!\z)|;\z)|.+"
    )
    return regexp_extract_all(statement, lit(pattern), 1)


def _fields(tuple_text: Column) -> Column:
    return regexp_extract_all(tuple_text, lit(f"(?s){_ANY_FIELD}"), 0)


def _unescape(text: Column) -> Column:
    # Insert a pipe after each escaped backslash so it can't form an escape sequence with the next character.
    text = replace(text, lit("\\\\"), lit("\\\\|"))
    for letter, character in CONTROL_ESCAPES.items():
        text = replace(text, lit("\\" + letter), lit(character))
    return regexp_replace(text, r"(?s)\\(?:(\\)\||(.))", "$1$2")


def _statement_pattern(fields_pattern: str) -> str:
    return rf"(?s){_STATEMENT_HEADER}\({fields_pattern}\)(?:,\({fields_pattern}\))*+;\z"


def _field_pattern(field: StructField) -> str:
    bits = _INTEGER_BITS.get(field.dataType)
    if bits is None:
        return _ANY_FIELD if field.nullable else f"(?!NULL[,)]){_ANY_FIELD}"
    bound = 2 ** (bits - 1)
    alternatives = [
        _number_range_pattern(bound - 1),
        "-" + _number_range_pattern(bound),
    ]
    if field.nullable:
        alternatives.append("NULL")
    return f"(?>(?:{'|'.join(alternatives)})(?=[,)]))"


def _number_range_pattern(limit: int) -> str:
    """Build a regex for integers from 0 to ``limit``: fewer digits, a lower digit after a shared prefix, or equal."""
    digits = str(limit)
    shorter_pattern = f"[0-9]{{1,{len(digits) - 1}}}"
    lower_patterns = [
        f"{digits[:i]}[0-{int(digit) - 1}][0-9]{{{len(digits) - i - 1}}}"
        for i, digit in enumerate(digits)
        if digit != "0"
    ]
    return f"0*?(?:{'|'.join([shorter_pattern, *lower_patterns, digits])})"
