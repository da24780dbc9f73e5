"""Hadoop FileSystem helpers for file operations that the DataFrame API doesn't provide."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A directory on shared storage, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path_class = getattr(spark.sparkContext._jvm, "org.apache.hadoop.fs.Path")
        location = self._path_class(path)
        self._files = location.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self._location = self._files.makeQualified(location)
        self.uri: str = self._location.toString()

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries, excluding hidden files."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName()
            for entry in self._files.listStatus(self._location)
        )
        return sorted(name for name in names if not name.startswith("."))

    def holds(self, name: str) -> bool:
        return self._files.exists(self._path_class(self._location, name))

    def data_bytes(self) -> int:
        """Return the recursive size of the directory in bytes, excluding checksum files."""
        return self._files.getContentSummary(self._location).getLength()

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._path_class(self._location, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a text file by writing to a temporary file and renaming it."""
        temp_path = self._path_class(self._location, f".draft-{uuid.uuid4().hex}")
        target_path = self._path_class(self._location, name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.uri}/{name} was made by another writer")

    def create_temporary_folder(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        temp_dir = self._create_folder(prefix)
        self._files.deleteOnExit(temp_dir)
        return temp_dir.toString()

    @contextmanager
    def passing_folder(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subdirectory that is deleted when the `with` block exits."""
        temp_dir = self._create_folder(prefix)
        try:
            yield temp_dir.toString()
        finally:
            self._files.delete(temp_dir, True)

    def _create_folder(self, prefix: str) -> JavaObject:
        subdir = self._path_class(self._location, f"{prefix}-{uuid.uuid4().hex}")
        if self._files.exists(subdir) or not self._files.mkdirs(subdir):
            raise OSError(f"Can't make a new folder in {self.uri}")
        return subdir
