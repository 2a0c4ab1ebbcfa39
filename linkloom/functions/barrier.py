"""Optimizer barrier that prevents an expensive expression from being evaluated more than once per row."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def evaluate_once(expr: Column) -> Column:
    """Wrap an expression in a single-row generator. Use the result as a top-level column.

    Predicate pushdown inlines a plain column's expression at every reference in a filter. Filters on a
    generator's output are not pushed down.
    """
    return explode(array(expr))
