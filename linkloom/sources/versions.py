"""Versioned directories with atomic publishing.

Each write attempt goes to its own subdirectory, ``v<number>-<label>-<token>``, and becomes visible only
once its completion marker exists. Nothing is renamed or deleted, so publishing is also atomic on object
stores, and a failed attempt can't corrupt published data or expose partial output to readers.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from linkloom.sources import filesystem

COMPLETE_MARKER = "_COMPLETE"

_COMPLETE_VERSION_PATTERN = re.compile(
    rf"(?P<path>.*/v(?P<number>\d+)-(?P<label>[^/]+)-\w+)/{COMPLETE_MARKER}"
)


@dataclass(frozen=True, order=True)
class Version:
    """A published version, stored in its own subdirectory."""

    number: int
    label: str
    path: str

    @property
    def name(self) -> str:
        """The subdirectory name, unique to each write attempt."""
        return self.path.rpartition("/")[2]


def list_complete_versions(spark: SparkSession, folder: str) -> list[Version]:
    """List the published versions in ``folder``, oldest first."""
    markers = filesystem.glob(spark, f"{folder}/v*/{COMPLETE_MARKER}")
    matches = filter(None, map(_COMPLETE_VERSION_PATTERN.fullmatch, markers))
    return sorted(
        Version(int(match["number"]), match["label"], match["path"])
        for match in matches
    )


@contextmanager
def new_version(
    spark: SparkSession, folder: str, label: str, earlier: list[Version]
) -> Iterator[Version]:
    """Yield the next version after ``earlier`` and publish it if the block exits without an error."""
    number = earlier[-1].number + 1 if earlier else 1
    version = Version(
        number, label, f"{folder}/v{number:06d}-{label}-{uuid.uuid4().hex[:12]}"
    )
    yield version
    filesystem.touch(spark, f"{version.path}/{COMPLETE_MARKER}")
