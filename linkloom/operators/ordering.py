"""Sorting, row numbering and window functions that never move a whole table or group into a single task."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    zeroifnull,
)

from linkloom.workspace import checkpoint

SLICE_COLUMN = "_slice"


def sort_rows(df: DataFrame, sort_cols: Sequence[str]) -> DataFrame:
    """Sort rows globally, comparing strings by their UTF-8 bytes and keeping duplicates.

    Ties are broken by input order so that a large group of equal rows spreads over several partitions.
    ``df`` must come from files or a checkpoint, so that a retried task reads it in the same order.
    """
    return (
        df.withColumn("_arrival", monotonically_increasing_id())
        .orderBy(*sort_cols, "_arrival")
        .drop("_arrival")
    )


def number_rows(
    df: DataFrame, split_id: Column | None = None, total: str | None = None
) -> DataFrame:
    """Prepend a consecutive, zero-based ``position`` column to already sorted rows, without shuffling them.

    ``split_id`` identifies and orders contiguous ranges of rows within a partition; it defaults to
    the partition id. ``total`` names an optional extra column for the row count.
    """
    split_id = spark_partition_id() if split_id is None else split_id
    with_row_ids = checkpoint(
        df.withColumns({"_piece": split_id, "_tick": monotonically_increasing_id()})
    )
    # One row per partition or file split, which bounds both the window and the broadcast.
    split_offsets = (
        with_row_ids.groupBy("_piece")
        .agg(expr("count(*) AS size"), expr("min(_tick) AS first_tick"))
        .selectExpr(
            "_piece",
            "sum(size) OVER (ORDER BY _piece) - size - first_tick AS _shift",
            "sum(size) OVER () AS _total",
        )
    )
    extra_cols = [f"_total AS {total}"] if total else []
    return with_row_ids.join(broadcast(split_offsets), "_piece").selectExpr(
        "_tick + _shift AS position", *df.columns, *extra_cols
    )


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each key's last row by ``order_by`` (nulls first). Hot keys are pre-aggregated before the shuffle."""
    value_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    last_rows = df.groupBy(*keys).agg(
        expr(f"max(struct({', '.join([*order_by, *value_cols])})) AS last")
    )
    return last_rows.selectExpr(
        *(name if name in keys else f"last.{name}" for name in df.columns)
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: str, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group by the SQL ``order_by`` clause, with a one-based ``rank``.

    Spark also applies the rank limit before the shuffle, so each task sends at most ``k`` rows for
    a hot key.
    """
    rank = expr(
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by})"
    )
    return (
        df.withColumn("rank", rank)
        .filter(f"rank <= {k}")
        .withColumn("rank", col("rank").cast("long"))
    )


def top_rows(df: DataFrame, order_by: Sequence[Column], k: int) -> DataFrame:
    """Return the overall top ``k`` rows by ``order_by``, with a one-based ``rank``."""
    rank = row_number().over(Window.orderBy(*order_by)).cast("long")
    return df.orderBy(*order_by).limit(k).withColumn("rank", rank)


@dataclass(frozen=True)
class SlicedWindow:
    """Skew-tolerant window functions over groups of any size.

    ``slice`` range-partitions the rows evenly by ``keys`` and ``order``, which together must be unique.
    The other methods take sliced rows, optionally filtered, apply a regular window within each slice, and
    correct the groups that span a slice boundary. At most one group spans each boundary, so the correction
    table has no more than two rows per slice and is safe to broadcast.
    """

    keys: Sequence[str]
    order: Sequence[str]

    def slice(self, df: DataFrame) -> DataFrame:
        """Range-partition the rows and add the slice id. The checkpoint keeps the sampled range bounds stable."""
        partitioned = df.repartitionByRange(*self.keys, *self.order)
        return checkpoint(partitioned.withColumn(SLICE_COLUMN, spark_partition_id()))

    def with_sums(
        self, sliced: DataFrame, value: Column, before: str, total: str = "total"
    ) -> DataFrame:
        """Add the sum of ``value`` over the group's preceding rows (``before``) and over all its rows (``total``)."""
        full_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
        across_slices = self._across_slices()
        within_slice = self._within_slice()
        corrections = (
            sliced.groupBy(SLICE_COLUMN, *self.keys)
            .agg(F.sum(value).alias("_sum"))
            .select(
                SLICE_COLUMN,
                *self.keys,
                (F.sum("_sum").over(across_slices) - col("_sum")).alias("_before"),
                F.sum("_sum")
                .over(across_slices.rowsBetween(*full_frame))
                .alias("_total"),
                count("*")
                .over(across_slices.rowsBetween(*full_frame))
                .alias("_n_slices"),
            )
            .filter("_n_slices > 1")
        )
        running_sum = F.sum(value).over(
            within_slice.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        sums = {
            before: running_sum - value + zeroifnull("_before"),
            total: coalesce(
                "_total", F.sum(value).over(within_slice.rowsBetween(*full_frame))
            ),
        }
        return (
            self._mend(sliced, corrections)
            .withColumns(sums)
            .drop("_before", "_total", "_n_slices")
        )

    def number(self, df: DataFrame, position: str, total: str) -> DataFrame:
        """Slice ``df`` and add each row's zero-based position within its group, and the group size."""
        return self.with_sums(self.slice(df), lit(1), position, total).drop(
            SLICE_COLUMN
        )

    def with_previous(
        self, sliced: DataFrame, input_col: str, output_col: str
    ) -> DataFrame:
        """Add the lag of ``input_col``, which must not contain nulls. The first row of each group gets null."""
        return self._with_neighbour(sliced, input_col, output_col, lag, max_by)

    def with_next(
        self, sliced: DataFrame, input_col: str, output_col: str
    ) -> DataFrame:
        """Add the lead of ``input_col``, which must not contain nulls. The last row of each group gets null."""
        return self._with_neighbour(sliced, input_col, output_col, lead, min_by)

    def _with_neighbour(
        self,
        sliced: DataFrame,
        input_col: str,
        output_col: str,
        offset_fn: Callable[..., Column],
        boundary_agg: Callable[..., Column],
    ) -> DataFrame:
        corrections = (
            sliced.groupBy(SLICE_COLUMN, *self.keys)
            .agg(boundary_agg(input_col, struct(*self.order)).alias("_outermost"))
            .select(
                SLICE_COLUMN,
                *self.keys,
                offset_fn("_outermost").over(self._across_slices()).alias("_beyond"),
            )
            .filter("_beyond IS NOT NULL")
        )
        adjacent_value = coalesce(
            offset_fn(input_col).over(self._within_slice()), "_beyond"
        )
        return (
            self._mend(sliced, corrections)
            .withColumn(output_col, adjacent_value)
            .drop("_beyond")
        )

    def _mend(self, sliced: DataFrame, corrections: DataFrame) -> DataFrame:
        return sliced.join(broadcast(corrections), [SLICE_COLUMN, *self.keys], "left")

    def _within_slice(self) -> WindowSpec:
        return Window.partitionBy(SLICE_COLUMN, *self.keys).orderBy(*self.order)

    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(SLICE_COLUMN)


def check_run_order(run_lines: DataFrame) -> DataFrame:
    """Check whether each run is sorted, counting the lines that are less than or equal to the previous line."""
    window = SlicedWindow(["run_id"], ["line_id"])
    lagged = window.with_previous(window.slice(run_lines), "line_text", "previous")
    return (
        lagged.groupBy("run_id")
        .agg(
            expr("count(*) AS n_lines"),
            expr("count_if(line_text < previous) AS n_descents"),
            expr("count_if(line_text = previous) AS n_repeats"),
            expr(
                "min(line_id) FILTER (WHERE line_text < previous) AS first_descent_id"
            ),
        )
        .withColumn("is_sorted", expr("n_descents = 0"))
    )
