"""Helpers for small metadata files on any Hadoop-compatible file system."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed with the session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._as_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._as_path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified_path(self) -> str:
        """Return the absolute path with its scheme, as Spark reports it for the files inside."""
        return self._fs.makeQualified(self._path).toString()

    def is_folder(self) -> bool:
        """Return True if the path is a directory rather than a single file."""
        return self._fs.getFileStatus(self._path).isDirectory()

    def size(self) -> int:
        """Return the total size in bytes of all files at or under the path."""
        return self._fs.getContentSummary(self._path).getLength()

    def modified_at(self) -> int:
        """Return the path's modification time in epoch milliseconds."""
        return self._fs.getFileStatus(self._path).getModificationTime()

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to this directory."""
        statuses = self._fs.globStatus(self._as_path(self._path, pattern)) or []
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        )

    def remove_at_exit(self) -> None:
        """Delete the directory on application exit. Intended for temp directories this run created."""
        self._fs.deleteOnExit(self._path)

    def names(self) -> list[str]:
        """Return the sorted non-hidden entry names, or an empty list if the directory is missing."""
        if not self._fs.exists(self._path):
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_text(self, name: str) -> str:
        """Read the entire contents of a small text file."""
        stream = self._fs.open(self._as_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a text file. Raise ``FileExistsError`` rather than overwrite one."""
        temp_path = self._as_path(self._path, f"_{uuid4().hex}")
        target_path = self._as_path(self._path, name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(f"another run has written {target_path.toString()}")
