"""File utilities for any file system that Spark can access."""

import json
from typing import Any

from pyspark.sql import SparkSession


class Location:
    """A path on a Hadoop file system: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self}/{name}")

    @property
    def name(self) -> str:
        return self._path.getName()

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the file system scheme."""
        return self._fs.makeQualified(self._path).toUri().toASCIIString()

    @property
    def parent(self) -> "Location":
        return Location(
            self.spark, self._fs.makeQualified(self._path).getParent().toString()
        )

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_empty_folder(self) -> bool:
        return not self._fs.listStatusIterator(self._path).hasNext()

    def child_names(self) -> list[str]:
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def make_folder(self) -> None:
        if not self._fs.mkdirs(self._path):
            raise OSError(f"cannot create {self}")

    def move_to(self, target: "Location") -> None:
        """Rename this file or folder, failing if the target already exists."""
        if target.exists():
            raise FileExistsError(f"{target} exists already")
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"cannot move {self} to {target}")

    def make_temporary_folder(self) -> None:
        """Create a new folder that is deleted when the application exits."""
        if self.exists():
            raise FileExistsError(f"{self} exists already")
        self.make_folder()
        self._fs.deleteOnExit(self._path)

    def remove_temporary_folder(self) -> None:
        """Delete this folder now; fail unless this application created it as a temporary folder."""
        if not self._fs.cancelDeleteOnExit(self._path):
            raise ValueError(f"{self} is not a temporary folder of this application")
        self._fs.delete(self._path, True)

    def write_bytes(self, content: bytes) -> None:
        """Write a small file, failing if it already exists."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def write_json(self, content: Any) -> None:
        self.write_bytes(json.dumps(content, indent=1).encode())

    def read_json(self) -> Any:
        stream = self._fs.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()
