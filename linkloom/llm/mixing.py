"""Corpus mixing to target weights by iterative proportional fitting (raking).

Targets are specified per attribute, such as source, language and topic, but each document counts towards all of them.
Tokens are therefore aggregated by *cell*, a combination of attribute values. The cell weights are then scaled to
meet each attribute's targets in turn until they converge. A cell's weight, capped at 1, is the sampling probability
of its documents. Sampling is without replacement.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    create_map,
    expr,
    greatest,
    least,
    lit,
    octet_length,
    shiftrightunsigned,
    when,
    xxhash64,
    zeroifnull,
)

from linkloom.llm.rows import as_column, pack, unpack
from linkloom.operators.joins import lookup_join
from linkloom.workspace import materialize, materialize_with_metrics, drop_materialized

# Raking has converged when an iteration reallocates less than this fraction of the token budget.
TOLERANCE = 1e-6

# Maximum number of cells to rake on the driver. Larger inputs are raked in Spark, with the same result.
MOST_LOCAL_CELLS = 200_000

BYTES_PER_TOKEN = 4


@dataclass(frozen=True)
class Marginal:
    """Target distribution of sampled tokens over the values of one attribute, including null.

    If ``weights`` is set, shares are proportional to it and unlisted values get none. Otherwise they are proportional
    to each value's token count raised to ``exponent``: 1 preserves the distribution and 0 makes it uniform. A value
    with fewer tokens than its target is included in full, and the shortfall is redistributed to the other values.
    """

    attribute: Column | str
    weights: Mapping[object, float] | None = None
    exponent: float = 1.0

    def __post_init__(self) -> None:
        if any(weight < 0 for weight in (self.weights or {}).values()):
            raise ValueError("A weight can't be negative")

    def demand(self, value: Column, tokens: Column) -> Column:
        """Return the target weight for an attribute value, given its string form and token count."""
        if self.weights is None:
            return F.pow(tokens, self.exponent)
        entries = [
            (str(name), float(weight))
            for name, weight in self.weights.items()
            if name is not None
        ]
        weight_map = create_map(
            *(lit(item) for entry in entries for item in entry)
        ).cast("map<string, double>")
        return when(value.isNull(), float(self.weights.get(None, 0))).otherwise(
            zeroifnull(weight_map[value])
        )


def mix(
    docs: DataFrame,
    marginals: Sequence[Marginal],
    tokens: Column | str,
    token_share: float,
    id_col: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Add a calibrated sampling ``probability`` and a ``selected`` flag, replacing existing columns with those names.

    In expectation, the selected rows contain ``token_share`` of all tokens and satisfy every marginal. If marginals
    conflict, the last is matched most closely. The random draw depends only on id and seed, so it is stable across
    retries and identical for rows with equal or null ids. Null or negative token counts are treated as 0. Such rows
    are sampled like the rest of their cell, but nothing is selected from a corpus with no tokens. ``docs`` is scanned
    twice. Empty input produces empty output.
    """
    if not marginals or not 0 < token_share <= 1:
        raise ValueError(
            "Give at least one marginal, and a share of tokens above 0 and up to 1"
        )
    packed_docs = pack(
        docs,
        cell=array(
            *(as_column(marginal.attribute).cast("string") for marginal in marginals)
        ),
        tokens=greatest(as_column(tokens).cast("double"), lit(0.0)),
        draw=shiftrightunsigned(xxhash64(lit(f"mix {seed}"), id_col), 11) / 2.0**53,
    )
    cells, n_cells, total_tokens = materialize_with_metrics(
        packed_docs.groupBy("cell").agg(F.sum("tokens").alias("tokens")),
        "count(*)",
        "coalesce(sum(tokens), 0)",
    )
    supplies = [
        _compute_supply_and_demand(cells, axis, marginal)
        for axis, marginal in enumerate(marginals)
    ]
    budget = min(
        token_share * total_tokens,
        *(available_tokens for _, available_tokens in supplies),
    )
    targets = [
        _allocate_token_budget(value_stats, budget) for value_stats, _ in supplies
    ]
    rake = _rake_in_memory if n_cells <= MOST_LOCAL_CELLS else _rake_distributed
    probabilities = rake(
        cells.withColumn("weight", lit(float(token_share))), targets, TOLERANCE * budget
    )
    flagged_docs = lookup_join(packed_docs, probabilities, "cell").withColumn(
        "selected", expr("draw < probability")
    )
    return unpack(flagged_docs, "probability", "selected")


def estimate_tokens(text: Column | str) -> Column:
    """Estimate the token count (0 for null) from UTF-8 length, which unlike whitespace splitting works for any script."""
    return zeroifnull(ceil(octet_length(text) / BYTES_PER_TOKEN))


def _null_safe_join_key(axis: int) -> Column:
    """Return a cell's value for one attribute, wrapped in an array so that nulls match in joins."""
    return F.slice("cell", axis + 1, 1).alias("value")


def _compute_supply_and_demand(
    cells: DataFrame, axis: int, marginal: Marginal
) -> tuple[DataFrame, float]:
    """Return ``(value, tokens, demand)`` rows for one attribute and the total tokens of values with positive demand."""
    value_stats = cells.groupBy(_null_safe_join_key(axis)).agg(
        F.sum("tokens").alias("tokens")
    )
    return materialize_with_metrics(
        value_stats.withColumn(
            "demand", marginal.demand(col("value")[0], col("tokens"))
        ),
        "coalesce(sum(if(demand > 0, tokens, 0)), 0)",
    )


def _allocate_token_budget(value_stats: DataFrame, budget: float) -> DataFrame:
    """Return ``(value, wanted)`` targets by water-filling the budget in proportion to demand, capped at available tokens."""
    level = 0.0
    while True:
        is_exhausted = col("tokens") <= col("demand") * level
        allocated_tokens, remaining_demand = value_stats.agg(
            zeroifnull(F.sum(when(is_exhausted, col("tokens")))),
            F.sum(when(~is_exhausted, col("demand"))),
        ).first()
        if not remaining_demand or (
            budget - allocated_tokens
        ) / remaining_demand <= level * (1 + TOLERANCE):
            return value_stats.select(
                "value", least("tokens", col("demand") * level).alias("wanted")
            )
        level = (budget - allocated_tokens) / remaining_demand


def _rake_in_memory(
    cells: DataFrame, targets: Sequence[DataFrame], tolerance: float
) -> DataFrame:
    """Compute ``(cell, probability)`` on the driver. The caller must check that ``cells`` is small enough to collect."""
    table = cells.toArrow()
    keys = table["cell"].to_pylist()
    tokens = table["tokens"].to_numpy()
    weights = table["weight"].to_numpy()
    axes = []
    for axis, target in enumerate(targets):
        target_tokens = {row.value[0]: row.wanted for row in target.collect()}
        value_to_code = {value: code for code, value in enumerate(target_tokens)}
        axes.append(
            (
                np.array([value_to_code[key[axis]] for key in keys], int),
                np.array(list(target_tokens.values())),
            )
        )
    delta = np.inf
    while delta > tolerance:
        previous_probabilities = np.minimum(weights, 1)
        for value_codes, target_tokens in axes:
            expected_tokens = np.bincount(
                value_codes, tokens * np.minimum(weights, 1), len(target_tokens)
            )
            factors = np.divide(
                target_tokens,
                expected_tokens,
                out=np.zeros(len(target_tokens)),
                where=expected_tokens > 0,
            )
            weights = np.minimum(weights * factors[value_codes], 1 / TOLERANCE)
        delta = tokens @ np.abs(np.minimum(weights, 1) - previous_probabilities)
    return cells.sparkSession.createDataFrame(
        pa.table({"cell": table["cell"], "probability": np.minimum(weights, 1)})
    )


def _rake_distributed(
    cells: DataFrame, targets: Sequence[DataFrame], tolerance: float
) -> DataFrame:
    """Compute ``(cell, probability)`` in Spark for any number of cells, with one aggregation and one join per step."""
    delta, previous_dfs = np.inf, []
    while delta > tolerance:
        cells = cells.withColumn("before", expr("least(weight, 1)"))
        for axis, target in enumerate(targets):
            keyed_cells = cells.select("*", _null_safe_join_key(axis))
            expected_tokens = (
                keyed_cells.groupBy("value")
                .agg(expr("sum(tokens * least(weight, 1)) AS drawn"))
                .join(target, "value")
            )
            factors = materialize(
                expected_tokens.selectExpr(
                    "value", "zeroifnull(try_divide(wanted, drawn)) AS factor"
                )
            )
            scaled_cells = lookup_join(keyed_cells, factors, "value").withColumn(
                "weight", least(expr("weight * factor"), lit(1 / TOLERANCE))
            )
            delta_expr = "sum(tokens * abs(least(weight, 1) - before))"
            cells, delta = materialize_with_metrics(
                scaled_cells.select(cells.columns), delta_expr
            )
            drop_materialized(factors, *previous_dfs)
            previous_dfs = [cells]
    return cells.selectExpr("cell", "least(weight, 1) AS probability")
