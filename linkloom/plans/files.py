"""Jobs that read, export, sort, merge and validate text stages."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from linkloom.operators.dictionary import LINKS_SCHEMA
from linkloom.operators.ordering import check_run_order, sort_rows
from linkloom.sources.lines import read_csv_lines, read_key_values, read_lines
from linkloom.sources.stages import Stage, publish
from linkloom.sources.tables import Tables
from linkloom.workspace import resolve_output_dir, run_concurrently


def scan_csv(
    spark: SparkSession, paths: Sequence[str], out_dir: str, schema: str = LINKS_SCHEMA
) -> DataFrame:
    """Read headerless CSV files with an explicit schema and quarantine lines that don't match it."""
    valid_df, rejected_df = read_csv_lines(spark, paths, schema)
    publish(rejected_df, f"{out_dir}/rejected_lines")
    return valid_df


def scan_runs(spark: SparkSession, runs_dir: str) -> DataFrame:
    """Read ``key,value`` lines from runs stored in ``run_id=<number>`` partition directories."""
    return read_key_values(spark, runs_dir, ["run_id BIGINT"])


def sort_files(
    spark: SparkSession, paths: Sequence[str], out_dir: str, overwrite: bool = False
) -> DataFrame:
    """Sort or merge text files into one stage in byte order and return its lines with their positions.

    Merging sorted runs uses the same range shuffle as sorting, so unsorted runs are also handled
    correctly. Duplicates and empty lines are preserved.
    """
    stage = Stage(spark, f"{out_dir}/sorted_lines", "line_text STRING")
    stage.write(
        sort_rows(read_lines(spark, paths), ["line_text"]), "text", overwrite=overwrite
    )
    return stage.read_numbered()


def sort_order_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verify that each stored run is sorted, since merges and lookups silently miss keys otherwise."""
    return check_run_order(Tables(spark, tables_dir)["run_lines"])


def export_table(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    table: str = "wiki_redirect",
    file_formats: Sequence[str] = ("csv", "parquet"),
    overwrite: bool = False,
) -> DataFrame:
    """Export a table losslessly in each format and return the union of the written copies."""
    source_df = Tables(spark, tables_dir)[table]
    export_dir = resolve_output_dir(spark, out_dir)

    def export_as(file_format: str) -> DataFrame:
        stage = Stage(spark, f"{export_dir}/{table}_{file_format}", source_df.schema)
        exported_df = stage.write(source_df, file_format, overwrite=overwrite)
        return exported_df.select(lit(file_format).alias("file_format"), "*")

    return reduce(
        DataFrame.union,
        run_concurrently(spark, *(partial(export_as, fmt) for fmt in file_formats)),
    )
