"""Ingest a dump into a stage, quarantining malformed statements."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from linkloom.operators import statements
from linkloom.sources.dumps import (
    Dump,
    UnfinishedDumpError,
    last_line_marker,
    noticing_breaks,
    read_dump,
)
from linkloom.sources.stages import Stage, publish
from linkloom.workspace import materialized_briefly, running_beside

log = logging.getLogger(__name__)

QUARANTINE_SCHEMA = "line_text STRING, reason STRING"


def ingest_dump(
    dump: Dump,
    schema: StructType,
    transform: Callable[[DataFrame], DataFrame],
    stage: Stage,
    quarantine_path: str,
    file_format: str = "parquet",
    strict: bool = False,
    complete_only: bool = False,
) -> DataFrame:
    """Apply ``transform`` to a dump's tuples and write the result as a new version of ``stage``.

    The lines are read only once, since decompression may be the one step that can't be parallelized. That pass
    materializes tuples and malformed statements in separate columns, which feed the stage and the quarantine
    respectively. With ``strict``, malformed statements fail the job instead, and nothing is published.
    The same applies to any truncated dump and, with ``complete_only``, to one where that pass finds no final trailer.
    """
    observation = Observation()
    metrics = [expr("count(reason) AS n_rejected")]
    if complete_only:
        metrics.append(F.max(last_line_marker())["is_trailer"].alias("is_finished"))
    validate = statements.check_lines if complete_only else statements.check_statements
    with noticing_breaks(stage.spark, dump):
        validated_df = validate(read_dump(stage.spark, dump, complete_only), schema)
    parsed_df = statements.tuples_or_rejects(
        validated_df.observe(observation, *metrics)
    )
    with noticing_breaks(stage.spark, dump), materialized_briefly(
        parsed_df
    ) as stored_df:
        if complete_only and not observation.get["is_finished"]:
            raise UnfinishedDumpError(f"{dump.path} doesn't end with its trailer")
        if n_rejected := observation.get["n_rejected"]:
            if strict:
                raise statements.MalformedDumpError(
                    f"{dump.path} holds {n_rejected} malformed statements"
                )
            log.warning(
                "%d malformed statements of %s go to %s",
                n_rejected,
                dump.path,
                quarantine_path,
            )
        output_df = transform(
            stored_df.select("tuple_text").filter("tuple_text IS NOT NULL")
        )
        rejected_df = stored_df.select("line_text", "reason").filter(
            "reason IS NOT NULL" if n_rejected else "false"
        )
        with running_beside(
            stage.spark, partial(publish, rejected_df, quarantine_path)
        ) as quarantine_future:
            return stage.write(
                output_df,
                file_format,
                overwrite=True,
                before_publishing=quarantine_future.result,
            )
