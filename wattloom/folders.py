"""Folder operations on the cluster's configured file system."""

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """Hadoop FileSystem wrapper for listing a folder and managing small control files."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = self._new_path(location)
        self._files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(path)
        self.uri: str = self._path.toString()

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self._spark, f"{self.uri}/{name}")

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths matching a glob, or an empty list if the folder does not exist."""
        return sorted(
            map(self._relative, self._files.globStatus(self._child(pattern)) or ())
        )

    def has(self, name: str) -> bool:
        """Return whether `name` exists in this folder."""
        return self._files.exists(self._child(name))

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Write a small file atomically, raising `FileExistsError` if it already exists."""
        temp_path = self._child(f"{name}.{uuid.uuid4().hex}.draft")
        target_path = self._child(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.uri}/{name} was published by another run")

    def make_temporary(self, name: str) -> "TemporaryFolder":
        """Create a subfolder that is deleted on application exit. It must not already exist."""
        child_path = self._child(name)
        if self._files.exists(child_path) or not self._files.mkdirs(child_path):
            raise FileExistsError(f"cannot create {self.uri}/{name} as a new folder")
        self._files.deleteOnExit(child_path)
        return TemporaryFolder(self._spark, f"{self.uri}/{name}")

    def _relative(self, status: JavaObject) -> str:
        return status.getPath().toString()[len(self.uri) + 1 :]

    def _child(self, name: str) -> JavaObject:
        return self._new_path(self._path, name)


class TemporaryFolder(Folder):
    """A temporary folder owned by this application, created by `Folder.make_temporary`."""

    def remove(self) -> None:
        """Delete the folder now rather than on application exit."""
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)
