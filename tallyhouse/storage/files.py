"""Utilities for small marker files on any Hadoop file system: local, HDFS or an object store."""

from __future__ import annotations

from collections.abc import Iterator
from copy import copy

from pyspark.sql import SparkSession


class SharedPath:
    """A file or directory on one of the session's Hadoop file systems."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._path.getFileSystem(hadoop_conf)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> SharedPath:
        child = copy(self)
        child._path = self._path.suffix(f"/{name}")
        return child

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def remove(self) -> None:
        """Delete this directory recursively. Use only on a directory the caller just created."""
        self._system.delete(self._path, True)

    def child_names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        )

    def matching_files(self) -> Iterator[tuple[str, tuple[str, ...], int]]:
        """Recursively list this glob's files as (URI, path parts relative to the match, size)."""
        stack = [(entry, ()) for entry in self._system.globStatus(self._path) or ()]
        while stack:
            entry, path_parts = stack.pop()
            path = entry.getPath()
            if entry.isDirectory():
                children = self._system.listStatus(path)
                stack += [
                    (child, (*path_parts, child.getPath().getName()))
                    for child in children
                ]
            else:
                yield path.toUri().toString(), path_parts or (
                    path.getName(),
                ), entry.getLen()

    def check_replaceable(self) -> None:
        """Raise ``FileExistsError`` if this path contains anything but Spark output files."""
        unknown = [
            name
            for name in self.child_names()
            if not name.startswith(("part-", "_", "."))
        ]
        if unknown:
            raise FileExistsError(
                f"Will not replace {self}: {unknown[0]} is not a job output"
            )

    def write_text(self, text: str) -> None:
        stream = self._system.create(self._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()
