"""Publish output to a stable path for downstream consumers."""

import posixpath
from collections.abc import Iterator
from contextlib import contextmanager
from fnmatch import fnmatchcase

from pyspark.sql import SparkSession

from stormledger.sources.commits import VersionedFolder
from stormledger.sources.files import Folder

HISTORY_FOLDER = "_history"


class PublishTarget(Folder):
    """A directory whose entries are replaced as a group. Replaced entries are archived under ``_history``.

    New entries are staged first, and the few renames that swap them in are committed to a write-ahead log.
    A failure before that commit changes nothing. After it, the next run or :meth:`finish` completes the renames.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.history = VersionedFolder(spark, self / HISTORY_FOLDER)

    @contextmanager
    def replacing(self, *patterns: str) -> Iterator[Folder]:
        """Yield a staging directory. On success, its entries replace all existing ones that match ``patterns``.

        All old entries are archived before any new one is published. Entries that match the last pattern are
        archived first and published last.
        """
        self.finish()
        base_commit = self.history.latest()
        work_dir = f"{HISTORY_FOLDER}/{self.history.new_data_folder()}"
        self.make(f"{work_dir}/replaced")
        yield Folder(self.history.spark, self / f"{work_dir}/new")
        archive_moves = [
            (name, f"{work_dir}/replaced/{name}")
            for name in self._matching(".", patterns)
        ]
        publish_moves = [
            (f"{work_dir}/new/{name}", name)
            for name in self._matching(f"{work_dir}/new", patterns)
        ]
        self.history.commit(
            {"moves": [*reversed(archive_moves), *publish_moves]}, base_commit
        )
        self.finish()

    def finish(self) -> None:
        """Apply any committed renames that are still pending."""
        latest = self.history.latest()
        if moves := latest.record.get("moves"):
            for source, target in moves:
                if not self.exists(target):
                    self.make(posixpath.dirname(target))
                    self.move(source, target)
            self.history.commit({}, latest)

    def _matching(self, parent: str, patterns: tuple[str, ...]) -> list[str]:
        return [
            posixpath.join(folder, name)
            for folder, name_pattern in map(posixpath.split, patterns)
            for name in self.names(f"{parent}/{folder}")
            if fnmatchcase(name, name_pattern)
        ]
