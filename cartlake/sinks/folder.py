"""Access to small metadata files stored alongside the data, on any file system Spark is configured for."""

import json
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on a local disk, HDFS or an object store. This is the only class that uses the Hadoop API."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path, including the scheme."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.getFileStatus(self._path).isFile()

    def names(self) -> list[str]:
        """List entry names non-recursively. Return an empty list if the directory does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._files.listStatus(self._path)
        ]

    def n_bytes(self) -> int:
        return self._files.getContentSummary(self._path).getLength()

    def holds(self, name: str) -> bool:
        return self._files.exists(self._new_path(self._path, name))

    def read_json(self, name: str) -> dict:
        stream = self._files.open(self._new_path(self._path, name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def create_json(self, name: str, value: dict) -> None:
        """Create a JSON file atomically by writing a hidden temporary file and renaming it."""
        target_path = self._new_path(self._path, name)
        temp_path = self._new_path(target_path.getParent(), f".{uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(value).encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(
                f"cannot create {target_path.toString()}; is another job writing here?"
            )

    def move_to(self, path: str) -> None:
        """Move the directory to ``path``, whose parent must already exist."""
        target_path = self._new_path(path)
        if self._files.exists(target_path) or not self._files.rename(
            self._path, target_path
        ):
            raise FileExistsError(
                f"cannot move {self.qualified()} to {path}; is another job writing here?"
            )

    def remove(self) -> None:
        """Delete the directory recursively. Only use on directories the library created in this application."""
        self._files.delete(self._path, True)

    def create_until_exit(self) -> None:
        """Create the directory, which must not already exist, and register it for deletion on application exit."""
        if self.exists():
            raise FileExistsError(self.qualified())
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)
