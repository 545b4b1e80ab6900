"""Directory and small-file operations using Spark's Hadoop FileSystem API."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper for the Hadoop file system at ``location``, using the session's credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def absolute(self, path: str) -> str:
        """Fully qualify ``path``, since the catalog resolves relative paths against its root."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def make_temporary(self, prefix: str) -> str:
        """Create a temporary directory with path prefix ``prefix``, deleted on application exit."""
        temp_dir = f"{prefix}-{uuid.uuid4().hex}"
        self.make_folder(temp_dir)
        self._system.deleteOnExit(self._path(temp_dir))
        return temp_dir

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[str]:
        """Like ``make_temporary``, but delete the directory when the context exits."""
        temp_dir = self.make_temporary(prefix)
        try:
            yield temp_dir
        finally:
            self._system.delete(self._path(temp_dir), True)
            self._system.cancelDeleteOnExit(self._path(temp_dir))

    def last_match(self, pattern: str) -> str | None:
        """Return the base name of the last glob match in sort order, or None if nothing matches."""
        matches = self._system.globStatus(self._path(pattern))
        return matches[-1].getPath().getName() if matches else None

    def read_text(self, path: str) -> str:
        return self.read_bytes(path).decode()

    def read_bytes(self, path: str) -> bytes:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write a new file, failing if ``path`` already exists."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move(self, source: str, target: str) -> None:
        """Rename directory ``source`` to ``target``; raise FileExistsError if ``target`` exists."""
        source_path = self._path(source)
        target_path = self._path(target)
        self._system.mkdirs(target_path.getParent())
        if self.exists(target):
            raise FileExistsError(target)
        if not self._system.rename(source_path, target_path):
            raise OSError(f"could not rename {source} to {target}")
        # If a concurrent writer created the target, Hadoop moves the source *into* it.
        if self.exists(f"{target}/{source_path.getName()}"):
            raise FileExistsError(target)
