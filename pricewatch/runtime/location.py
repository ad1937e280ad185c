"""Paths on any file system Spark supports, used only for metadata operations and small marker files."""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or folder accessed through the session's Hadoop connectors and credentials."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def uri(self) -> str:
        """The fully qualified URI, including its scheme, which resolves the same way on every node."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def make_folder(self) -> Location:
        self._file_system.mkdirs(self._hadoop_path)
        return self

    def glob(self, pattern: str) -> list[Location]:
        """Return the locations under this folder that match a glob pattern, sorted by path."""
        matches = self._file_system.globStatus((self / pattern)._hadoop_path) or []
        return [
            Location(self.spark, path)
            for path in sorted(m.getPath().toString() for m in matches)
        ]

    def last(self, pattern: str) -> Location | None:
        """Return the last ``glob`` match, if any, without fetching the other paths from the JVM."""
        matches = self._file_system.globStatus((self / pattern)._hadoop_path)
        return (
            Location(self.spark, matches[-1].getPath().toString()) if matches else None
        )

    def rename(self, target: Location) -> None:
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"Could not rename {self.path} to {target.path}")

    def read_text(self) -> str:
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str, overwrite: bool = False) -> None:
        """Write a small text file, skipping the checksum file on mounted storage so other programs can edit it."""
        checksum_fs_class = getattr(
            self.spark._jvm, "org.apache.hadoop.fs.ChecksumFileSystem"
        )._java_lang_class
        fs = (
            self._file_system.getRawFileSystem()
            if checksum_fs_class.isInstance(self._file_system)
            else self._file_system
        )
        stream = fs.create(self._hadoop_path, overwrite)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())


class OwnedFolder(Location):
    """A folder created by the current run. Only this class and ``OwnedFile`` support deletion."""

    @classmethod
    def create(cls, location: Location) -> OwnedFolder:
        if location.exists():
            raise FileExistsError(location.path)
        return cls(location.spark, location.make_folder().path)

    def inside(self, name: str) -> OwnedFolder:
        if ".." in name.split("/"):
            raise ValueError(f"{name} leads out of {self.path}")
        return OwnedFolder(self.spark, (self / name).path)

    def remove(self) -> None:
        self._file_system.delete(self._hadoop_path, True)

    def remove_at_exit(self) -> None:
        self._file_system.deleteOnExit(self._hadoop_path)


class OwnedFile(Location):
    """A small file created atomically by the current run."""

    @classmethod
    def create(cls, location: Location, text: str) -> OwnedFile:
        if location.exists():
            raise FileExistsError(location.path)
        temp_file = Location(
            location.spark, f"{location.path}.{uuid.uuid4().hex}.partial"
        )
        temp_file.write_text(text)
        temp_file.rename(location)
        return cls(location.spark, location.path)

    def remove(self) -> None:
        self._file_system.delete(self._hadoop_path, False)
