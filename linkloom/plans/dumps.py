"""Jobs that validate raw dumps and load them into tables partitioned by dump date."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import product
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StringType, StructField, StructType

from linkloom.operators import layouts, link_reports, statements
from linkloom.operators.sizing import repartition_for_parallelism
from linkloom.sources import filesystem
from linkloom.sources.downloads import LOADED, DownloadLog, try_load_dump
from linkloom.sources.dumps import (
    Dump,
    describe_dump,
    find_dump,
    list_dumps,
    read_dated_lines,
)
from linkloom.sources.ingest import QUARANTINE_SCHEMA, ingest_dump
from linkloom.sources.stages import Stage, publish
from linkloom.sources.tables import DUMP_SCHEMAS, Tables
from linkloom.sources.versions import list_complete_versions
from linkloom.workspace import (
    checkpoint_with_metrics,
    create_small_df,
    materialize,
    materialized_briefly,
    resolve_output_dir,
    run_concurrently,
)

DEFAULT_DUMP_DATE = "20190301"

_SIZES_SCHEMA = "n_lines BIGINT, n_statements BIGINT, n_bytes BIGINT, longest_line BIGINT, complete BOOLEAN"
_STATUS_SCHEMA = "status STRING, n_rows BIGINT, n_rejected BIGINT, reused BOOLEAN"


def read_dump_rows(tables: Tables, table: str, dump_date: str) -> DataFrame:
    """Parse one dump from the ``dump_lines`` table into typed rows with ``line_id`` and ``tuple_no``."""
    lines_df = tables["dump_lines"].filter(
        (col("dump_table") == table) & (col("dump_date") == dump_date)
    )
    return statements.parse_rows(
        repartition_for_parallelism(lines_df.select("line_id", "line_text")),
        DUMP_SCHEMAS[table],
    )


def scan_dumps(
    spark: SparkSession,
    data_root: str,
    wiki: str,
    required_dates: Sequence[str] = (),
    out_dir: str | None = None,
) -> DataFrame:
    """Report size statistics and download completeness for each of a wiki's dump files.

    A truncated gzip file is incomplete. Results are cached in ``out_dir``, so later scans read only changed
    files. If any of the three dumps for a required date is missing, raises an error that names the file.
    """
    for date, table in product(required_dates, DUMP_SCHEMAS):
        find_dump(spark, data_root, wiki, table, date)
    download_log = DownloadLog(
        spark, f"{resolve_output_dir(spark, out_dir)}/scanned_dumps"
    )
    return _process_dumps(
        download_log,
        list_dumps(spark, data_root, wiki),
        partial(describe_dump, spark),
        _SIZES_SCHEMA,
    )


def dump_validation(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Quarantine truncated or malformed statements with their text and reason, or raise in strict mode."""
    lines_df = repartition_for_parallelism(Tables(spark, tables_dir)["dump_lines"])
    rejected_df = statements.find_rejected_statements(lines_df, DUMP_SCHEMAS)
    if strict:
        rejected_df, n_rejected, first_line_id = checkpoint_with_metrics(
            rejected_df, "count(*)", "min(line_id)"
        )
        if n_rejected:
            raise statements.MalformedDumpError(
                f"{n_rejected} malformed statements, from line {first_line_id} on"
            )
    return publish(
        rejected_df, f"{resolve_output_dir(spark, out_dir)}/rejected_statements"
    ).drop("line_text")


def dump_schema_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare each dump's declared columns with the schema used to parse its tuples."""
    return statements.compare_declared_columns(
        Tables(spark, tables_dir)["dump_lines"], DUMP_SCHEMAS
    )


def heavy_link_targets(
    spark: SparkSession,
    tables_dir: str,
    dump_date: str = DEFAULT_DUMP_DATE,
    min_share: float = 0.002,
) -> DataFrame:
    """Find the most frequent link targets in a raw dump, to detect skewed keys before joining."""
    return link_reports.find_frequent_targets(
        read_dump_rows(Tables(spark, tables_dir), "pagelinks", dump_date), min_share
    )


@dataclass(frozen=True)
class DatedTable:
    """A typed table holding multiple dumps of one wiki table, partitioned by dump date."""

    spark: SparkSession
    path: str
    dump_schema: StructType

    @property
    def schema(self) -> StructType:
        """The dump schema with ``dump_date`` prepended."""
        return StructType([StructField("dump_date", StringType()), *self.dump_schema])

    def rows_of(self, date: str) -> Stage:
        """Return the stage that stores the rows for a date."""
        return Stage(self.spark, f"{self.path}/dump_date={date}", self.schema)

    def quarantine_of(self, date: str) -> Stage:
        """Return the stage that stores the malformed statements for a date."""
        return Stage(self.spark, f"{self.path}/quarantine/{date}", QUARANTINE_SCHEMA)

    def load(
        self, dump: Dump, strict: bool = False, complete_only: bool = False
    ) -> None:
        """Add or overwrite only the dump's date partition. A failed load leaves the partition unchanged."""

        def decode_with_date(tuples_df: DataFrame) -> DataFrame:
            return statements.decode_tuples(
                tuples_df.withColumn("dump_date", lit(dump.date)), self.dump_schema
            )

        stage = self.rows_of(dump.date)
        quarantine_path = self.quarantine_of(dump.date).path
        ingest_dump(
            dump,
            self.dump_schema,
            decode_with_date,
            stage,
            quarantine_path,
            strict=strict,
            complete_only=complete_only,
        )

    def withdraw(self, date: str) -> None:
        """Soft-delete a date's previously loaded data by superseding it with an empty version."""
        for stage in filter(
            Stage.is_finished, (self.rows_of(date), self.quarantine_of(date))
        ):
            stage.write(stage.read().limit(0), overwrite=True)

    def read(self) -> DataFrame:
        """Read the latest complete version of each date partition."""
        partition_dirs = filesystem.glob(self.spark, f"{self.path}/dump_date=*")
        partition_versions = [
            list_complete_versions(self.spark, partition_dir)
            for partition_dir in partition_dirs
        ]
        return self.spark.read.schema(self.schema).parquet(
            *(versions[-1].path for versions in partition_versions if versions)
        )


def load_snapshots(
    spark: SparkSession,
    data_root: str,
    wiki: str,
    table: str,
    out_dir: str,
    date: str = "*",
    strict: bool = False,
) -> DataFrame:
    """Load a table's dumps for one or all dates into a date-partitioned table and return the full table."""
    dated_table = DatedTable(spark, f"{out_dir}/{table}_by_date", DUMP_SCHEMAS[table])
    for dump in list_dumps(spark, data_root, wiki, table, date):
        dated_table.load(dump, strict)
    return dated_table.read()


def load_downloads(
    spark: SparkSession, data_root: str, wiki: str, out_dir: str
) -> DataFrame:
    """Load each fully downloaded dump into a date-partitioned table and report the status of every file.

    ``status`` is ``broken`` if the gzip stream is truncated, ``unfinished`` if the trailer is missing, and ``loaded``
    otherwise. Only loaded files contribute rows to ``<out_dir>/<table>_downloaded`` and malformed statements to
    the quarantine. Rerun after downloading again: unchanged files are marked ``reused`` and are not read.
    """

    def load_dump(dump: Dump) -> dict[str, Any]:
        dated_table = _get_downloaded_table(spark, out_dir, dump.table)
        status = try_load_dump(partial(dated_table.load, dump, complete_only=True))
        stages_by_metric = {
            "n_rows": dated_table.rows_of(dump.date),
            "n_rejected": dated_table.quarantine_of(dump.date),
        }
        if status == LOADED:
            return {"status": status} | {
                metric: stage.read().count()
                for metric, stage in stages_by_metric.items()
            }
        dated_table.withdraw(dump.date)
        return {"status": status} | dict.fromkeys(stages_by_metric, 0)

    dumps = [
        dump
        for dump in list_dumps(spark, data_root, wiki)
        if dump.table in DUMP_SCHEMAS
    ]
    return _process_dumps(
        DownloadLog(spark, f"{out_dir}/downloads"), dumps, load_dump, _STATUS_SCHEMA
    )


def read_downloaded_rows(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """Read a date-partitioned table written by ``load_downloads``."""
    return _get_downloaded_table(spark, out_dir, table).read()


def load_by_column_names(
    spark: SparkSession,
    data_root: str,
    wiki: str,
    table: str,
    out_dir: str,
    target_schema: str | None = None,
) -> DataFrame:
    """Load a table's dumps for all dates into one typed table, handling schema evolution.

    Fields are matched by the column names in each dump or statement. ``target_schema`` is a DDL string such as
    ``page_id BIGINT NOT NULL, page_title STRING`` and defaults to the table's standard schema. Dumps without a
    trailer are also loaded. Writes ``rows``, ``quarantine`` and per-date ``column_changes`` under
    ``<out_dir>/<table>_evolved``.
    """
    schema = StructType.fromDDL(target_schema) if target_schema else DUMP_SCHEMAS[table]
    evolved_dir = f"{out_dir}/{table}_evolved"
    # A table definition can appear anywhere in a file, so this takes two passes. Materialize to decompress only once.
    with materialized_briefly(
        read_dated_lines(spark, list_dumps(spark, data_root, wiki, table))
    ) as lines_df:
        declared_columns_df = materialize(
            layouts.get_declared_columns(lines_df).coalesce(1)
        )
        with materialized_briefly(
            layouts.validate_by_column_name(
                repartition_for_parallelism(lines_df), declared_columns_df, schema
            )
        ) as validated_df:
            rejected_df = statements.filter_rejected(validated_df).select(
                "dump_date", "line_text", "reason"
            )
            run_concurrently(
                spark,
                partial(publish, rejected_df, f"{evolved_dir}/quarantine"),
                partial(
                    publish,
                    layouts.column_changes(validated_df, schema),
                    f"{evolved_dir}/column_changes",
                ),
            )
            tuples_df = validated_df.selectExpr(
                "dump_date", "explode(tuples) AS tuple_text"
            )
            return publish(
                statements.decode_tuples(tuples_df, schema),
                f"{evolved_dir}/rows",
                partition_by=["dump_date"],
            )


def _get_downloaded_table(spark: SparkSession, out_dir: str, table: str) -> DatedTable:
    return DatedTable(spark, f"{out_dir}/{table}_downloaded", DUMP_SCHEMAS[table])


def _process_dumps(
    download_log: DownloadLog,
    dumps: Sequence[Dump],
    process_dump: Callable[[Dump], Mapping[str, Any]],
    result_schema: str,
) -> DataFrame:
    """Return one result row per dump. Each dump is read in a separate Spark job to isolate failures."""
    schema = f"dump_date STRING, dump_table STRING, {result_schema}"
    column_names = StructType.fromDDL(schema).names
    entries = run_concurrently(
        download_log.spark,
        *(partial(download_log.settle, dump, process_dump) for dump in dumps),
    )
    return create_small_df(
        download_log.spark,
        [[entry[name] for name in column_names] for entry in entries],
        schema,
    )
