"""Manage folders and small metadata files on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession


class Location:
    """A file or folder, accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, posixpath.join(self.path, name))

    @property
    def name(self) -> str:
        return self._path.getName()

    @property
    def uri(self) -> str:
        """The normalized, fully qualified URI of this path."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        return self.exists() and self._files.getFileStatus(self._path).isDirectory()

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._files.getContentSummary(self._path).getLength()

    def file_count(self) -> int:
        """Count the files under this folder recursively."""
        return self._files.getContentSummary(self._path).getFileCount()

    def names(self) -> list[str]:
        """Return the sorted entry names of this folder, excluding those that Spark treats as hidden."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def new_folder(self, prefix: str, temporary: bool = False) -> Location:
        """Create a uniquely named subfolder. If ``temporary``, it is deleted when the application exits."""
        folder = self / f"{prefix}-{uuid.uuid4().hex}"
        folder._files.mkdirs(folder._path)
        if temporary:
            folder._files.deleteOnExit(folder._path)
        return folder

    @contextmanager
    def passing_folder(self, prefix: str) -> Iterator[Location]:
        """Yield a uniquely named temporary subfolder, and delete it when the context exits."""
        folder = self.new_folder(prefix)
        try:
            yield folder
        finally:
            folder._files.delete(folder._path, True)

    def move_to(self, target: Location) -> None:
        """Rename this file or folder, failing if ``target`` already exists."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def read_json(self) -> Any:
        stream = self._files.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create(self, content: bytes) -> None:
        """Create this file, failing if it already exists."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def create_json(self, content: Any) -> None:
        """Create this JSON file atomically by renaming a hidden temp file, so readers never see a partial write."""
        temp_file = (
            Location(self.spark, posixpath.dirname(self.path))
            / f"_draft-{uuid.uuid4().hex}"
        )
        temp_file.create(json.dumps(content, indent=1, sort_keys=True).encode())
        temp_file.move_to(self)


class CommitLog:
    """A folder of versioned JSON commits, where the highest version is the current one.

    Data is written first and then referenced in a new commit, which makes it visible to readers atomically.
    """

    def __init__(self, folder: Location) -> None:
        self.folder = folder

    def latest(self) -> tuple[int, Any]:
        """Return the version and content of the latest commit, or ``(0, None)`` if the log is empty."""
        names = self.folder.names()
        if not names:
            return 0, None
        return (
            int(names[-1].removesuffix(".json")),
            (self.folder / names[-1]).read_json(),
        )

    def add(self, content: Any, after: int) -> None:
        """Commit version ``after + 1``, failing if it already exists.

        This is not a lock. On file systems where rename overwrites its target, two concurrent writers can both succeed.
        """
        (self.folder / f"{after + 1:010d}.json").create_json(content)
