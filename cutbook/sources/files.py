"""File and directory operations on any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


class Location:
    """A path on HDFS, an object store or the local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __eq__(self, other: object) -> bool:
        return isinstance(other, Location) and self.path == other.path

    def __hash__(self) -> int:
        return hash(self.path)

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    @property
    def literal(self) -> str:
        """The path with glob characters escaped for Spark's readers."""
        return re.sub(r"([\\*?\[\]{}])", r"\\\1", self.path)

    def uri(self) -> str:
        """Return the fully qualified path, including its scheme."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        fs, path = self._resolve()
        return fs.exists(path)

    def is_folder(self) -> bool:
        """Return whether this path is a directory."""
        fs, path = self._resolve()
        return fs.isDirectory(path)

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def make_folder(self) -> None:
        """Create the directory and its parents if they do not exist."""
        fs, path = self._resolve()
        fs.mkdirs(path)

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        fs, path = self._resolve()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def last_bytes(self, num_bytes: int) -> bytes:
        """Read the last `num_bytes` bytes, or the whole file if it is shorter."""
        fs, path = self._resolve()
        stream = fs.open(path)
        try:
            stream.seek(max(0, fs.getFileStatus(path).getLen() - num_bytes))
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a small UTF-8 file."""
        temp_file = Location(self.spark, f"{self.path}.{uuid.uuid4().hex}.draft")
        fs, path = temp_file._resolve()
        stream = fs.create(path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.rename(self)

    def rename(self, target: Location) -> None:
        """Rename this file or directory, failing if the target already exists."""
        if target.exists():
            raise FileExistsError(target.path)
        fs, path = self._resolve()
        if not fs.rename(path, target._resolve()[1]):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def remove(self) -> None:
        """Recursively delete this path. Intended for scratch directories created by this run."""
        fs, path = self._resolve()
        fs.delete(path, True)

    def _resolve(self):
        """Return the Hadoop FileSystem and Path objects for this location."""
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
