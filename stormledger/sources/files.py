"""Hadoop FileSystem helpers for paths and small files. Table data is never read or written here."""

import re
from collections.abc import Iterator
from contextlib import closing, contextmanager
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat ``path`` literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def list_matching_files(
    spark: SparkSession, path: str, suffixes: tuple[str, ...]
) -> list[str]:
    """List the non-hidden files at ``path`` (a directory or a single file) that end in one of ``suffixes``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    files = (
        status.getPath().toString()
        for status in fs.listStatus(hadoop_path)
        if status.isFile()
    )
    return sorted(
        file
        for file in files
        if file.endswith(suffixes) and file.rpartition("/")[2][0] not in "._"
    )


def read_head(spark: SparkSession, path: str, max_bytes: int) -> bytes:
    """Read up to ``max_bytes`` from the start of a file, decompressing it if its name ends in ``.gz``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        if not (path.endswith(".gz") and stream.available()):
            return bytes(stream.readNBytes(max_bytes))
        try:
            with closing(
                getattr(spark._jvm, "java.util.zip.GZIPInputStream")(stream)
            ) as gzip_stream:
                return bytes(gzip_stream.readNBytes(max_bytes))
        except Py4JJavaError as error:
            raise ValueError(
                f"{path} can't be unpacked: {error.java_exception.getMessage()}"
            ) from error


class Folder:
    """A directory on a local disk, HDFS or an object store. Names are paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system, root = _resolve_hadoop_path(spark, path)
        self.path = self._system.makeQualified(root).toString()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def _at(self, name: str):
        return self._hadoop_path(self / name)

    def exists(self, name: str) -> bool:
        return self._system.exists(self._at(name))

    def names(self, name: str) -> list[str]:
        """List a subdirectory, skipping hidden and marker files. Return an empty list if it doesn't exist."""
        if not self.exists(name):
            return []
        entries = (
            status.getPath().getName()
            for status in self._system.listStatus(self._at(name))
        )
        return sorted(entry for entry in entries if not entry.startswith((".", "_")))

    def make(self, name: str) -> None:
        self._system.mkdirs(self._at(name))

    @contextmanager
    def drafts(self) -> Iterator[str]:
        """Create a staging subdirectory, yield its name, and delete it on exit."""
        name = f"drafts-{uuid4().hex}"
        self.make(name)
        try:
            yield name
        finally:
            self._system.delete(self._at(name), True)

    def make_temporary(self) -> str:
        """Create a subdirectory that is deleted when the application exits, and return its path."""
        name = f"temporary-{uuid4().hex}"
        self.make(name)
        self._system.deleteOnExit(self._at(name))
        return self / name

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, raising ``FileExistsError`` rather than overwriting."""
        if self.exists(target):
            raise FileExistsError(self / target)
        if not self._system.rename(self._at(source), self._at(target)):
            raise OSError(f"could not move {self / source} to {self / target}")

    def read_text(self, name: str) -> str:
        with closing(self._system.open(self._at(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, name: str, text: str) -> None:
        """Write a new file under a hidden temporary name and rename it, so readers never see a partial write."""
        parent, slash, _ = name.rpartition("/")
        temp_name = f"{parent}{slash}.{uuid4().hex}.tmp"
        try:
            with closing(self._system.create(self._at(temp_name), False)) as stream:
                stream.write(text.encode())
            self.move(temp_name, name)
        except FileExistsError:
            self._system.delete(self._at(temp_name), False)
            raise
