"""Paths on any file system accessible to the Spark session."""

import json
import uuid
from contextlib import closing
from functools import cached_property
from os import PathLike

from pyspark.sql import SparkSession

from edgemeter.errors import InvalidArgumentError


class Location:
    """A file or folder path. Handles only marker files and listings; Spark does the data I/O."""

    def __init__(self, spark: SparkSession, path: str | PathLike) -> None:
        if not path:
            raise InvalidArgumentError("a folder is required, but none was given")
        self.spark = spark
        self.path = str(path)

    def __str__(self) -> str:
        return self.path

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def _hadoop_path(self):
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified, percent-encoded URI, including the scheme."""
        return (
            self._file_system.makeQualified(self._hadoop_path).toUri().toASCIIString()
        )

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def matches_anything(self) -> bool:
        """Return whether the path, interpreted as a glob, matches any file or folder."""
        return bool(self._file_system.globStatus(self._hadoop_path))

    def has_subfolders(self) -> bool:
        return (
            self._file_system.getContentSummary(self._hadoop_path).getDirectoryCount()
            > 1
        )

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, skipping hidden entries as Spark does."""
        if not self.exists():
            return []
        entries = self._file_system.listStatus(self._hadoop_path)
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_json(self) -> dict | None:
        """Read this JSON marker file, or return None if it does not exist."""
        if not self.exists():
            return None
        with closing(self._file_system.open(self._hadoop_path)) as stream:
            return json.loads(stream.readAllBytes())

    def write_json(self, content: dict) -> None:
        """Create this JSON marker file atomically. An existing file is never overwritten."""
        folder = Location(self.spark, self._hadoop_path.getParent().toString())
        staging_path = (folder / f"_draft-{uuid.uuid4().hex}")._hadoop_path
        with closing(self._file_system.create(staging_path, False)) as stream:
            stream.write(json.dumps(content, indent=1).encode())
        if self.exists() or not self._file_system.rename(
            staging_path, self._hadoop_path
        ):
            raise FileExistsError(f"{self} has been written by another job")

    def move_to(self, target: "Location") -> None:
        """Move this file to `target`, which must not already exist."""
        self._file_system.mkdirs(target._hadoop_path.getParent())
        if target.exists() or not self._file_system.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise FileExistsError(f"{self} cannot become {target}")

    def make_temporary_folder(self, prefix: str) -> "Location":
        """Create a uniquely named subfolder that is deleted when the application exits."""
        folder = self / f"{prefix}-{uuid.uuid4().hex}"
        self._file_system.mkdirs(folder._hadoop_path)
        self._file_system.deleteOnExit(folder._hadoop_path)
        return folder
