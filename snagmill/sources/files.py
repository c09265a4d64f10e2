"""Hadoop file system operations that DataFrame readers and writers don't provide."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class FileSystem:
    """Wrapper around the Hadoop file system that contains ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including the scheme, as Spark reports it."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._system.getFileStatus(self._path(path)).isDirectory()

    def size(self, path: str) -> int:
        return self._system.getFileStatus(self._path(path)).getLen()

    def glob(self, directory: str, pattern: str) -> list[str]:
        """Return the paths under ``directory`` that match ``pattern``."""
        statuses = (
            self._system.globStatus(self._path(f"{escape_glob(directory)}/{pattern}"))
            or []
        )
        return [status.getPath().toString() for status in statuses]

    def has_match(self, directory: str, pattern: str) -> bool:
        """Return whether `glob` would match any path, without fetching the paths."""
        return bool(
            self._system.globStatus(self._path(f"{escape_glob(directory)}/{pattern}"))
        )

    def write_text(self, path: str, text: str) -> None:
        """Write a small UTF-8 file. Fails if the file already exists."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def make_temporary_folder(self, path: str) -> None:
        """Create a new directory that is deleted recursively when the application exits."""
        if self.exists(path):
            raise FileExistsError(path)
        self.make_folder(path)
        self._system.deleteOnExit(self._path(path))

    def remove(self, path: str) -> None:
        self._system.delete(self._path(path), True)
