"""Exact lookups in the numbered dictionary, by title or by position."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from linkloom.operators.joins import lookup_join
from linkloom.operators.ordering import number_rows, sort_rows
from linkloom.workspace import checkpoint, materialize

NOT_FOUND_POSITION = -1
NUMBERED_SCHEMA = "position BIGINT, title STRING, page_id BIGINT, n_lines BIGINT"


def number_dictionary(dictionary: DataFrame) -> DataFrame:
    """Sort the dictionary by title and id, adding each row's ``position`` and the total row count ``n_lines``.

    When stored as Parquet, this sort order lets a filter on title or position skip nearly every row group.
    """
    return number_rows(
        sort_rows(checkpoint(dictionary), ["title", "page_id"]), total="n_lines"
    )


def get_row_at(numbered_dictionary: DataFrame, position: int) -> DataFrame:
    """Return the row at ``position``, if any. Negative positions count from the end."""
    target_position = lit(position) if position >= 0 else col("n_lines") + position
    return numbered_dictionary.filter(col("position") == target_position).select(
        "title", "page_id", "position"
    )


def lookup_title(numbered_dictionary: DataFrame, title: str) -> DataFrame:
    """Return one row with the title's first ``page_id`` and ``position``, or null and -1 if it is not found."""
    return numbered_dictionary.filter(col("title") == title).select(
        lit(title).alias("title"),
        expr("min(page_id) AS page_id"),
        expr(f"coalesce(min(position), {NOT_FOUND_POSITION}) AS position"),
    )


def lookup_batches(numbered_dictionary: DataFrame, lookups: DataFrame) -> DataFrame:
    """Resolve each lookup within its optional inclusive position bounds, keeping unmatched lookups.

    ``batch_high`` is the highest matched position in the batch, or its highest upper bound if nothing
    matched. A title's rows are contiguous, so matching needs only their first and last positions,
    regardless of how many duplicates the title has on either side of the join.
    """
    first_row = numbered_dictionary.select("n_lines").first()
    last_position = first_row.n_lines - 1 if first_row else NOT_FOUND_POSITION
    title_ranges = numbered_dictionary.groupBy("title").agg(
        expr("min(position) AS span_low"), expr("max(position) AS span_high")
    )
    lookup_positions = materialize(
        lookup_join(lookups, title_ranges, "title", "left").selectExpr(
            "lookup_id",
            "batch_id",
            f"coalesce(high_position, {last_position}) AS high",
            "greatest(span_low, low_position) AS candidate",
            "if(candidate <= span_high AND candidate <= high, candidate, NULL) AS position",
        )
    )
    batch_bounds = lookup_positions.groupBy("batch_id").agg(
        expr("coalesce(max(position), max(high)) AS batch_high")
    )
    results = lookup_join(
        lookup_positions,
        numbered_dictionary.select("position", "page_id"),
        "position",
        "left",
    )
    return lookup_join(results, batch_bounds, "batch_id").selectExpr(
        "lookup_id",
        "batch_id",
        "page_id",
        f"coalesce(position, {NOT_FOUND_POSITION}) AS position",
        "batch_high",
    )
