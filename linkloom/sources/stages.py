"""Stages: versioned tables stored as Parquet, headerless CSV or text and published atomically."""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.types import StringType, StructType

from linkloom.operators.ordering import number_rows
from linkloom.sources import filesystem
from linkloom.sources.lines import (
    BYTE_ORDER_MARK,
    TEXT_WRITE_OPTIONS,
    escape_leading_bom,
)
from linkloom.sources.versions import Version, list_complete_versions, new_version

_SOURCE_MARKER = "_MADE_FROM_"
_COUNT_MARKER = "_ROWS_"

_CSV_DIALECT = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# The CSV writer quotes a first field that starts with the comment character. Using U+FEFF as that character keeps
# it from starting a file, where readers would strip it as a byte-order mark.
_WRITE_OPTIONS = {
    "parquet": {},
    "text": TEXT_WRITE_OPTIONS,
    "csv": {**_CSV_DIALECT, "comment": BYTE_ORDER_MARK},
}

# Null is written as an empty field and the empty string as "". The reader converts every field matching
# nullValue to null, so use a sentinel that can't collide with a stored value.
_READ_OPTIONS = {
    "parquet": {},
    "text": {"lineSep": "\n"},
    "csv": {**_CSV_DIALECT, "nullValue": uuid.uuid4().hex},
}

# Part numbers can exceed five digits in very large outputs, so compare them numerically.
_FILE_POSITION_SQL = """struct(
    CAST(split_part(_metadata.file_name, '-', 2) AS INT), _metadata.file_name, _metadata.file_block_start
)"""


class StageExistsError(FileExistsError):
    """The stage already has a complete version and ``overwrite`` is not set."""


class UnfinishedStageError(FileNotFoundError):
    """The stage has no complete version."""


@dataclass(frozen=True)
class Stage:
    """A versioned table. Reads use the latest complete version, in the format it was written in."""

    spark: SparkSession
    path: str
    schema: StructType | str

    def versions(self) -> list[Version]:
        """List the complete versions, oldest first. All but the last are superseded."""
        return list_complete_versions(self.spark, self.path)

    def is_finished(self) -> bool:
        """Return whether the stage has a complete version."""
        return bool(self.versions())

    def is_made_from(self, source: Version) -> bool:
        """Return whether the current version was derived from the given upstream version."""
        return filesystem.exists(
            self.spark, f"{self.current().path}/{_SOURCE_MARKER}{source.name}"
        )

    def write(
        self,
        rows: DataFrame,
        file_format: str = "parquet",
        *,
        overwrite: bool = False,
        partition_by: Sequence[str] | None = None,
        made_from: Sequence[Version] = (),
        before_publishing: Callable[[], object] | None = None,
    ) -> DataFrame:
        """Write ``rows`` as a new version and return a DataFrame backed by the written files.

        The previous version stays readable until the new one is complete. The ``before_publishing`` hook runs after
        the files are written and can raise to abort publishing. ``made_from`` is recorded as the version's lineage.
        """
        if file_format not in _WRITE_OPTIONS:
            raise ValueError(
                f"Unknown format {file_format!r}; choose from {sorted(_WRITE_OPTIONS)}"
            )
        existing_versions = self.versions()
        if existing_versions and not overwrite:
            raise StageExistsError(f"{self.path} is already written")
        if file_format == "text":
            rows = rows.withColumn(rows.columns[0], escape_leading_bom(rows[0]))
        with new_version(
            self.spark, self.path, file_format, existing_versions
        ) as version:
            rows.write.save(
                version.path,
                file_format,
                partitionBy=partition_by,
                **_WRITE_OPTIONS[file_format],
            )
            for source in made_from:
                filesystem.touch(
                    self.spark, f"{version.path}/{_SOURCE_MARKER}{source.name}"
                )
            if before_publishing:
                before_publishing()
        return self._load(version)

    def current(self) -> Version:
        """Return the latest complete version, or raise ``UnfinishedStageError`` if there is none."""
        versions = self.versions()
        if not versions:
            raise UnfinishedStageError(f"{self.path} holds no complete output")
        return versions[-1]

    def read(self) -> DataFrame:
        """Read the current version."""
        return self._load(self.current())

    def read_numbered(self) -> DataFrame:
        """Read the current version with a zero-based ``position`` column in file order, without re-sorting."""
        return number_rows(self.read(), expr(_FILE_POSITION_SQL))

    def read_or_write(
        self, compute: Callable[[], DataFrame], file_format: str = "parquet"
    ) -> DataFrame:
        """Read the stage, computing and writing it first if it has no complete version."""
        return self.read() if self.is_finished() else self.write(compute(), file_format)

    def _load(self, version: Version) -> DataFrame:
        options = _READ_OPTIONS[version.label]
        if version.label == "csv":
            # Only string columns can contain line breaks. Without them, leave multiLine off so files stay splittable.
            fields = (
                StructType.fromDDL(self.schema)
                if isinstance(self.schema, str)
                else self.schema
            )
            options = {
                **options,
                "multiLine": any(field.dataType == StringType() for field in fields),
            }
        return self.spark.read.load(version.path, version.label, self.schema, **options)


class CountedStage(Stage):
    """A stage that records its row count in a marker file on write. Concurrent writers are not supported."""

    def write(
        self, rows: DataFrame, file_format: str = "parquet", **options: Any
    ) -> DataFrame:
        """Write with ``Stage.write``, counting the rows in the same pass."""
        observation = Observation()
        stored_df = super().write(
            rows.observe(observation, F.count("*").alias("n_rows")),
            file_format,
            **options,
        )
        filesystem.touch(
            self.spark,
            f"{self.current().path}/{_COUNT_MARKER}{observation.get['n_rows']}",
        )
        return stored_df

    def count(self) -> int:
        """Return the current version's row count, scanning the data only if the count marker is missing."""
        version = self.current()
        markers = filesystem.glob(self.spark, f"{version.path}/{_COUNT_MARKER}*")
        return (
            int(markers[0].rpartition(_COUNT_MARKER)[2])
            if markers
            else self._load(version).count()
        )


def publish(
    rows: DataFrame, path: str, partition_by: Sequence[str] | None = None
) -> DataFrame:
    """Write ``rows`` as a new Parquet version of ``path`` and return a DataFrame backed by the written files."""
    stored_df = Stage(rows.sparkSession, path, rows.schema).write(
        rows, overwrite=True, partition_by=partition_by
    )
    return stored_df.select(rows.columns) if partition_by else stored_df
