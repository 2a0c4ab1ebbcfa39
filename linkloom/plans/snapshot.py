"""The snapshot job, which builds a title dictionary and edge list from the three dumps for a date.

Any stage can be built by name. Its dependencies are built first, and independent stages run concurrently.
Completed stages are reused, so rerunning an interrupted job resumes it. A stage is only invalidated when an
upstream stage has been replaced, or when output from a non-strict run does not satisfy strict mode.
"""

import logging
import threading
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from linkloom.graph.paths import find_requested_paths
from linkloom.operators import dictionary, statements
from linkloom.operators.dictionary import EDGES_SCHEMA, LINKS_SCHEMA, TITLES_SCHEMA
from linkloom.operators.lookups import NUMBERED_SCHEMA, number_dictionary
from linkloom.operators.ordering import sort_rows
from linkloom.sources.downloads import LOADED, DownloadLog, try_load_dump
from linkloom.sources.dumps import Dump, find_dump, list_dumps
from linkloom.sources.ingest import QUARANTINE_SCHEMA, ingest_dump
from linkloom.sources.stages import CountedStage, Stage, publish
from linkloom.sources.tables import DUMP_SCHEMAS, Tables, dump_schema
from linkloom.wiki import open_graph
from linkloom.workspace import create_small_df, run_concurrently

log = logging.getLogger(__name__)

DUMPED_TABLES = tuple(DUMP_SCHEMAS)
LINK_GRAPH_STAGES = (
    "direct_pages",
    "redirect_pages",
    "redirect_targets",
    "resolved_redirects",
    "title_dictionary",
    "content_links",
    "edges",
)
_GRAPH_EXTRACT_STAGES = {
    "page": "content_pages",
    "redirect": "redirect_targets",
    "pagelinks": "content_links",
}
_ANSWERS_SCHEMA = "request_id BIGINT, dump_date STRING, status STRING, hops BIGINT, page_ids ARRAY<BIGINT>, titles ARRAY<STRING>"


@dataclass(frozen=True)
class SnapshotConfig:
    """Input and output settings for a snapshot job.

    Attributes:
        data_root: Directory containing ``<table>/<wiki>-<date>-<table>.sql[.gz]``.
        wiki: Wiki name used in the dump file names.
        date: Snapshot date in ``yyyyMMdd`` format.
        out_dir: Output directory, with one subdirectory of stages per snapshot.
        namespace: Namespace whose pages make up the graph.
        strict: Fail on a malformed statement instead of quarantining it.
        stage_format: ``parquet``, or ``csv`` for headerless files that other tools can read.
        column_names: Column names in tuple order, for each table that differs from the standard schema.
        stage_paths: Output path overrides, keyed by stage name.
        complete_only: Fail on a dump with no trailer instead of loading partial data.
    """

    data_root: str
    wiki: str
    date: str
    out_dir: str
    namespace: int = dictionary.CONTENT_NAMESPACE
    strict: bool = False
    stage_format: str = "parquet"
    column_names: Mapping[str, Sequence[str]] = field(default_factory=dict)
    stage_paths: Mapping[str, str] = field(default_factory=dict)
    complete_only: bool = False

    @property
    def snapshot_dir(self) -> str:
        """The directory for this snapshot's stages, unique per wiki, date and namespace."""
        return f"{self.out_dir}/{self.wiki}-{self.date}-ns{self.namespace}"


@dataclass(frozen=True)
class _StageSpec:
    """Definition of a stage, computed from the tuples of ``dump_table`` or the upstream stages in ``needs``."""

    schema: StructType | str
    compute: Callable[..., DataFrame]
    needs: Sequence[str] = ()
    dump_table: str | None = None
    file_format: str | None = None


def _sort_by_title(df: DataFrame) -> DataFrame:
    return sort_rows(df, ["title", "page_id"])


_DERIVED_STAGES = {
    "direct_pages": _StageSpec(
        TITLES_SCHEMA,
        lambda pages_df: _sort_by_title(dictionary.direct_pages(pages_df)),
        ["content_pages"],
    ),
    "redirect_pages": _StageSpec(
        TITLES_SCHEMA,
        lambda pages_df: _sort_by_title(dictionary.redirect_pages(pages_df)),
        ["content_pages"],
    ),
    "resolved_redirects": _StageSpec(
        TITLES_SCHEMA,
        dictionary.resolved_redirects,
        ["redirect_pages", "redirect_targets", "direct_pages"],
    ),
    "resolution_rate": _StageSpec(
        "total BIGINT, resolved BIGINT, rate DOUBLE",
        dictionary.resolution_rate,
        ["redirect_pages", "resolved_redirects"],
    ),
    "title_dictionary": _StageSpec(
        TITLES_SCHEMA,
        lambda articles_df, resolved_df: _sort_by_title(articles_df.union(resolved_df)),
        ["direct_pages", "resolved_redirects"],
    ),
    "numbered_dictionary": _StageSpec(
        NUMBERED_SCHEMA, number_dictionary, ["title_dictionary"], file_format="parquet"
    ),
    "edges": _StageSpec(
        EDGES_SCHEMA, dictionary.edges, ["content_links", "title_dictionary"]
    ),
}


class SnapshotJob:
    """Builds the stages of one snapshot."""

    def __init__(self, spark: SparkSession, config: SnapshotConfig):
        self.spark = spark
        self.config = config
        self._recipes = {
            **self._dump_stages(),
            **self._loaded_tables(),
            **_DERIVED_STAGES,
        }
        self._locks = {name: threading.Lock() for name in self._recipes}

    def stage(self, name: str) -> CountedStage:
        """Return the named stage, whether or not it has been built."""
        if name not in self._recipes:
            raise ValueError(
                f"Unknown stage {name!r}; choose from {sorted(self._recipes)}"
            )
        path = self.config.stage_paths.get(name, f"{self.config.snapshot_dir}/{name}")
        return CountedStage(self.spark, path, self._recipes[name].schema)

    def quarantine(self, name: str) -> Stage:
        """Return the quarantine for statements rejected while ingesting the named stage's dump."""
        return Stage(
            self.spark,
            f"{self.config.snapshot_dir}/quarantine/{name}",
            QUARANTINE_SCHEMA,
        )

    def build(self, name: str, replace: bool = False) -> DataFrame:
        """Return a stage's stored rows, building it first if it is not reusable or ``replace`` is set."""
        stage = self.stage(name)
        spec = self._recipes[name]
        file_format = spec.file_format or self.config.stage_format
        with self._locks[name]:
            if not replace and self._is_reusable(name):
                return stage.read()
            log.info("Building %s", stage.path)
            if spec.dump_table is None:
                input_dfs = self.build_all(spec.needs)
                input_versions = [
                    self.stage(dependency).current() for dependency in spec.needs
                ]
                return stage.write(
                    spec.compute(*input_dfs),
                    file_format,
                    overwrite=True,
                    made_from=input_versions,
                )
            config = self.config
            dump = find_dump(
                self.spark, config.data_root, config.wiki, spec.dump_table, config.date
            )
            schema = self._schema(dump.table)
            quarantine_path = self.quarantine(name).path
            return ingest_dump(
                dump,
                schema,
                spec.compute,
                stage,
                quarantine_path,
                file_format,
                config.strict,
                config.complete_only,
            )

    def build_all(self, names: Sequence[str]) -> list[DataFrame]:
        """Build the named stages concurrently."""
        return run_concurrently(
            self.spark, *(partial(self.build, name) for name in names)
        )

    def _is_reusable(self, name: str) -> bool:
        """Return whether a stage is complete and still valid. Deleted upstream stages don't invalidate it."""
        stage = self.stage(name)
        spec = self._recipes[name]
        if not stage.is_finished():
            return False
        if spec.dump_table and self.config.strict:
            quarantine = self.quarantine(name)
            return quarantine.is_finished() and quarantine.read().isEmpty()
        return all(
            stage.is_made_from(versions[-1]) and self._is_reusable(dependency)
            for dependency in spec.needs
            if (versions := self.stage(dependency).versions())
        )

    def _schema(self, table: str) -> StructType:
        return dump_schema(table, self.config.column_names.get(table))

    def _extract(
        self, table: str, transform: Callable[[DataFrame, int], DataFrame], schema: str
    ) -> _StageSpec:
        def compute(tuples_df: DataFrame) -> DataFrame:
            return transform(
                statements.decode_tuples(tuples_df, self._schema(table)),
                self.config.namespace,
            )

        return _StageSpec(schema, compute, dump_table=table)

    def _dump_stages(self) -> dict[str, _StageSpec]:
        specs = {
            "content_pages": self._extract(
                "page",
                dictionary.content_pages,
                f"{TITLES_SCHEMA}, is_redirect BOOLEAN",
            ),
            "redirect_targets": self._extract(
                "redirect",
                dictionary.redirect_targets,
                "redirect_id BIGINT, target_title STRING",
            ),
            "content_links": self._extract(
                "pagelinks", dictionary.content_links, LINKS_SCHEMA
            ),
        }
        for table in DUMP_SCHEMAS:
            decode = partial(statements.decode_tuples, schema=self._schema(table))
            specs[f"{table}_rows"] = _StageSpec(
                self._schema(table), decode, dump_table=table
            )
            specs[f"{table}_tuples"] = _StageSpec(
                "tuple_text STRING",
                lambda tuples_df: tuples_df,
                dump_table=table,
                file_format="text",
            )
        return specs

    def _loaded_tables(self) -> dict[str, _StageSpec]:
        deduplicate_redirects = partial(
            dictionary.unique_redirects, namespace=self.config.namespace
        )
        return {
            "wiki_page": _StageSpec(
                self._schema("page"), dictionary.unique_pages, ["page_rows"]
            ),
            "wiki_redirect": _StageSpec(
                self._schema("redirect"), deduplicate_redirects, ["redirect_rows"]
            ),
            "wiki_pagelinks": self._dump_stages()["pagelinks_rows"],
        }


def build_stage(
    spark: SparkSession, config: SnapshotConfig, stage: str, replace: bool = False
) -> DataFrame:
    """Build the named stage and its dependencies; ``replace`` rebuilds the stage even if it is complete."""
    return SnapshotJob(spark, config).build(stage, replace)


def link_graph(spark: SparkSession, config: SnapshotConfig) -> DataFrame:
    """Write a snapshot's sorted dictionary and edge list, and return the edges."""
    return SnapshotJob(spark, config).build("edges")


def newest_snapshot_paths(
    spark: SparkSession, data_root: str, wiki: str, requests_dir: str, out_dir: str
) -> DataFrame:
    """Build the graph for the latest fully downloaded snapshot and write the results of all path requests.

    ``requests_dir`` contains the ``path_requests`` table. Dates with a missing, broken or unfinished dump are
    skipped, and the result is empty if no snapshot is complete. Each dump is decompressed once, during
    extraction, and a rerun reads only new or changed dumps.
    """
    empty_df = create_small_df(spark, [], _ANSWERS_SCHEMA)
    dumps = [
        dump
        for dump in list_dumps(spark, data_root, wiki)
        if dump.table in _GRAPH_EXTRACT_STAGES
    ]
    for date in sorted({dump.date for dump in dumps}, reverse=True):
        job = SnapshotJob(
            spark, SnapshotConfig(data_root, wiki, date, out_dir, complete_only=True)
        )
        snapshot_dumps = [dump for dump in dumps if dump.date == date]
        if len(snapshot_dumps) == len(_GRAPH_EXTRACT_STAGES) and _extract_downloads(
            job, snapshot_dumps
        ):
            job.build_all(["direct_pages", "edges"])
            snapshot_dir = job.config.snapshot_dir
            paths_df = find_requested_paths(
                open_graph(spark, snapshot_dir),
                Tables(spark, requests_dir)["path_requests"],
            )
            return publish(
                paths_df.withColumn("dump_date", lit(date)).select(empty_df.columns),
                f"{snapshot_dir}/answers",
            )
    log.warning("%s holds no complete snapshot of %s", data_root, wiki)
    return empty_df


def _extract_downloads(job: SnapshotJob, dumps: Sequence[Dump]) -> bool:
    """Extract new or changed dumps and return whether all dumps are complete."""

    def extract_dump(dump: Dump) -> dict[str, str]:
        return {
            "status": try_load_dump(
                partial(job.build, _GRAPH_EXTRACT_STAGES[dump.table], replace=True)
            )
        }

    download_log = DownloadLog(job.spark, f"{job.config.snapshot_dir}/downloads")
    entries = run_concurrently(
        job.spark, *(partial(download_log.settle, dump, extract_dump) for dump in dumps)
    )
    return all(entry["status"] == LOADED for entry in entries)


def resume(
    spark: SparkSession,
    config: SnapshotConfig,
    stages: Sequence[str] = LINK_GRAPH_STAGES,
) -> DataFrame:
    """Build the named stages as needed, and report each one's ``n_rows`` and whether it was ``reused``."""
    job = SnapshotJob(spark, config)
    versions_before = {name: job.stage(name).versions() for name in stages}
    job.build_all(stages)
    report = [
        (
            name,
            job.stage(name).count(),
            job.stage(name).versions() == versions_before[name],
        )
        for name in stages
    ]
    return create_small_df(spark, report, "stage STRING, n_rows BIGINT, reused BOOLEAN")


def resolve_redirects(spark: SparkSession, config: SnapshotConfig) -> DataFrame:
    """Write each redirect's title with its target article ID, and log the resolution rate."""
    job = SnapshotJob(spark, config)
    resolved_df = job.build("resolved_redirects")
    stats = job.build("resolution_rate").first()
    log.info(
        "Resolved %d of %d redirect pages (rate %s)",
        stats.resolved,
        stats.total,
        stats.rate,
    )
    return resolved_df


def title_dictionary(spark: SparkSession, config: SnapshotConfig) -> DataFrame:
    """Write the dictionary sorted by title and return it with each row's position in the output files."""
    job = SnapshotJob(spark, config)
    job.build("title_dictionary")
    return job.stage("title_dictionary").read_numbered()


def split_pages(spark: SparkSession, config: SnapshotConfig) -> DataFrame:
    """Write articles and redirect pages as two sorted stages, and return their union with row positions."""
    job = SnapshotJob(spark, config)

    def build_numbered_pages(page_type: str) -> DataFrame:
        job.build(f"{page_type}_pages")
        return (
            job.stage(f"{page_type}_pages")
            .read_numbered()
            .select(lit(page_type).alias("stage"), "*")
        )

    direct_df, redirects_df = run_concurrently(
        spark,
        partial(build_numbered_pages, "direct"),
        partial(build_numbered_pages, "redirect"),
    )
    return direct_df.union(redirects_df)


def extract_redirect_targets(spark: SparkSession, config: SnapshotConfig) -> DataFrame:
    """Write the redirect rows whose target is in the configured namespace."""
    return SnapshotJob(spark, config).build("redirect_targets")


def extract_content_links(spark: SparkSession, config: SnapshotConfig) -> DataFrame:
    """Write the links between content pages, replacing any previous extract once the write completes."""
    return SnapshotJob(spark, config).build("content_links", replace=True)


def extract_tuples(
    spark: SparkSession, config: SnapshotConfig, tables: Sequence[str] = DUMPED_TABLES
) -> DataFrame:
    """Write each named table's dump as a text stage with one tuple per line."""
    tuple_dfs = SnapshotJob(spark, config).build_all(
        [f"{table}_tuples" for table in tables]
    )
    tagged_dfs = (
        df.select(lit(table).alias("dump_table"), "*")
        for table, df in zip(tables, tuple_dfs, strict=True)
    )
    return reduce(DataFrame.union, tagged_dfs)


def load_table(spark: SparkSession, config: SnapshotConfig, table: str) -> DataFrame:
    """Write one table's dump as typed rows, preserving all columns and duplicates."""
    return SnapshotJob(spark, config).build(f"{table}_rows")


def load_wiki(spark: SparkSession, config: SnapshotConfig) -> DataFrame:
    """Write the three tables that downstream jobs read, with pages and redirects deduplicated."""
    return resume(spark, config, [f"wiki_{table}" for table in DUMPED_TABLES])
