"""Helpers for passing input columns through an operator without name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

ROW_COLUMN = "row"


def as_column(value: Column | str) -> Column:
    """Convert a column name or expression to a Column."""
    return col(value) if isinstance(value, str) else value


def pack(df: DataFrame, **working_cols: Column) -> DataFrame:
    """Nest all input columns in one struct to avoid name collisions, and add the working columns alongside it."""
    return df.select(
        struct("*").alias(ROW_COLUMN),
        *(column.alias(name) for name, column in working_cols.items())
    )


def unpack(packed: DataFrame, *result_cols: str) -> DataFrame:
    """Restore the input columns and append ``result_cols``, which replace any input columns with the same names."""
    input_cols = [
        name
        for name in packed.schema[ROW_COLUMN].dataType.names
        if name.lower() not in result_cols
    ]
    return packed.select(
        *(col(ROW_COLUMN)[name].alias(name) for name in input_cols), *result_cols
    )
