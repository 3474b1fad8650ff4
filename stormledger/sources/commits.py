"""Atomic commits on a plain file system.

A job writes its data to a new subdirectory and then commits a small versioned JSON record that lists the
active subdirectories. Readers use the latest record. A job that fails before committing leaves no visible
changes, and retrying it can't duplicate rows. Earlier data is never overwritten or deleted.
"""

import json
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession

from stormledger.errors import ConcurrentWriteError
from stormledger.sources.files import Folder

COMMITS_FOLDER = "commits"
DATA_FOLDER = "data"


class Commit(NamedTuple):
    """A commit log entry. Version 0 with an empty record represents a directory with no commits."""

    version: int
    record: dict


class VersionedFolder(Folder):
    """A directory with a commit log, supporting one writer at a time and any number of readers."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.spark = spark

    def _record_name(self, version: int) -> str:
        return f"{COMMITS_FOLDER}/{version:010d}.json"

    def _latest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no listing is needed."""
        version, step = 0, 1
        while step:
            if self.exists(self._record_name(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version

    def latest(self) -> Commit:
        version = self._latest_version()
        return Commit(
            version,
            json.loads(self.read_text(self._record_name(version))) if version else {},
        )

    def new_data_folder(self) -> str:
        """Return a unique relative path to write to. Readers ignore it until a commit references it."""
        return f"{DATA_FOLDER}/{uuid4().hex}"

    def commit(self, record: dict, base_commit: Commit) -> None:
        """Commit ``record`` as the next version, failing if ``base_commit`` is no longer the latest."""
        try:
            self.write_text(
                self._record_name(base_commit.version + 1), json.dumps(record, indent=1)
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.path} changed while this job was writing to it"
            ) from error
