"""Manage folders and small JSON files on any file system that Spark is configured to access."""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from functools import cached_property
from typing import Any

from pyspark.sql import SparkSession


def unique_name(prefix: str) -> str:
    """Append a random suffix to `prefix` to avoid name collisions between runs."""
    return f"{prefix}_{uuid.uuid4().hex[:16]}"


class Folder:
    """A folder on HDFS, an object store or a local disk. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._is_temporary = False

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def qualified(self) -> Folder:
        """Return this folder with a fully qualified path, including the scheme."""
        return Folder(self.spark, self._fs.makeQualified(self._hadoop_path).toString())

    def shares_file_system(self, other: Folder) -> bool:
        return self._fs.getUri().equals(other._fs.getUri())

    def exists(self) -> bool:
        return self._fs.exists(self._hadoop_path)

    def size_bytes(self) -> int:
        return self._fs.getContentSummary(self._hadoop_path).getLength()

    def modified_millis(self, name: str) -> int:
        """Return an entry's modification time, as reported by the file system."""
        return self._fs.getFileStatus((self / name)._hadoop_path).getModificationTime()

    def create(self) -> Folder:
        self._fs.mkdirs(self._hadoop_path)
        return self

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries; empty if the folder does not exist."""
        return sorted(status.getPath().getName() for status in self._visible_entries())

    def children(self) -> list[Folder]:
        return [self / name for name in self.names()]

    def count(self) -> int:
        """Count the non-hidden entries without fetching their names from the JVM."""
        return len(self._visible_entries())

    def temporary_child(self, prefix: str) -> Folder:
        """Create a subfolder that is deleted when the Spark application exits."""
        child = (self / unique_name(prefix)).create()
        self._fs.deleteOnExit(child._hadoop_path)
        child._is_temporary = True
        return child

    def release(self) -> None:
        """Delete a folder created by `temporary_child` without waiting for application exit."""
        if not self._is_temporary:
            raise PermissionError(f"{self.path} is no temporary folder of this run")
        self._fs.delete(self._hadoop_path, True)
        self._fs.cancelDeleteOnExit(self._hadoop_path)

    def read_json(self, name: str) -> Any:
        stream = self._fs.open((self / name)._hadoop_path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_json(self, name: str, content: Any) -> None:
        """Write a JSON file atomically. An existing file is never overwritten."""
        temp_file = self / unique_name("_draft")
        target_file = self / name
        stream = self._fs.create(temp_file._hadoop_path, False)
        try:
            stream.write(json.dumps(content, indent=1).encode())
        finally:
            stream.close()
        if target_file.exists() or not self._fs.rename(
            temp_file._hadoop_path, target_file._hadoop_path
        ):
            raise FileExistsError(f"{target_file.path} was written by another run")

    def _visible_entries(self) -> Sequence:
        if not self.exists():
            return []
        visible_filter = self._java("org.apache.hadoop.fs.GlobFilter")("[^_.]*")
        return self._fs.listStatus(self._hadoop_path, visible_filter)

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)

    @cached_property
    def _hadoop_path(self):
        return self._java("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _fs(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())
