"""Track the status of downloaded dumps to avoid reprocessing unchanged files."""

import hashlib
import json
import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from linkloom.sources import filesystem
from linkloom.sources.dumps import TruncatedDumpError, Dump, UnfinishedDumpError
from linkloom.sources.versions import list_complete_versions, new_version

log = logging.getLogger(__name__)

LOADED = "loaded"
BROKEN = "broken"
UNFINISHED = "unfinished"

_STATUS_FILE = "status.json"


@dataclass(frozen=True)
class DownloadLog:
    """A per-job log of dump statuses, each stored as a JSON line in ``<path>/<table>/<date>/<version>``.

    Files are fingerprinted by name, size and modification time. An entry is retained for every processed download.
    """

    spark: SparkSession
    path: str

    def settle(
        self, dump: Dump, read: Callable[[Dump], Mapping[str, Any]]
    ) -> dict[str, Any]:
        """Return the dump's log entry with a ``reused`` flag, calling ``read`` only if the file is new or changed."""
        status_dir = f"{self.path}/{dump.table}/{dump.date}"
        # Fingerprint before reading, so an in-progress download is detected as changed on the next run.
        files = filesystem.describe_files(self.spark, dump.path)
        fingerprint = hashlib.sha256(json.dumps(files).encode()).hexdigest()
        existing_versions = list_complete_versions(self.spark, status_dir)
        if existing_versions:
            entry = json.loads(
                filesystem.read_bytes(
                    self.spark, f"{existing_versions[-1].path}/{_STATUS_FILE}"
                )
            )
            if entry["fingerprint"] == fingerprint:
                return entry | {"reused": True}
        entry = {
            "dump_date": dump.date,
            "dump_table": dump.table,
            "fingerprint": fingerprint,
            **read(dump),
        }
        with new_version(self.spark, status_dir, "json", existing_versions) as version:
            filesystem.write_bytes(
                self.spark,
                f"{version.path}/{_STATUS_FILE}",
                f"{json.dumps(entry)}\n".encode(),
            )
        return entry | {"reused": False}


def try_load_dump(load: Callable[[], object]) -> str:
    """Try to load a dump that must be complete, returning ``LOADED``, ``BROKEN`` or ``UNFINISHED``."""
    try:
        load()
    except (TruncatedDumpError, UnfinishedDumpError) as error:
        log.warning("%s", error)
        return BROKEN if isinstance(error, TruncatedDumpError) else UNFINISHED
    return LOADED
