"""File utilities built on the Hadoop FileSystem API, so they work on any storage Spark supports."""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Folder:
    """A directory on cluster storage. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._gateway = spark.sparkContext._gateway
        self._hadoop = self._gateway.jvm.org.apache.hadoop.fs
        self._new_path = self._hadoop.Path
        self._conf = spark._jsc.hadoopConfiguration()
        root = self._new_path(path)
        self._fs = root.getFileSystem(self._conf)
        self.path: str = self._fs.makeQualified(root).toString()

    def _at(self, name: str):
        return self._new_path(f"{self.path}/{name}")

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._at(name))

    def is_file(self, name: str = "") -> bool:
        return self._fs.isFile(self._at(name))

    def create(self) -> None:
        self._fs.mkdirs(self._at(""))

    def names(self, name: str = "") -> list[str]:
        """Return the sorted entry names in a subdirectory, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._at(name))
        )

    def modified_at(self, name: str) -> float:
        """Return the modification time of a file or directory, in seconds since the Unix epoch."""
        return self._fs.getFileStatus(self._at(name)).getModificationTime() / 1000

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._fs.getContentSummary(self._at(name)).getLength()

    def data_file_sizes(self, name: str) -> list[int]:
        """Return the size in bytes of each Parquet file in a subdirectory."""
        statuses = self._fs.listStatus(
            self._at(name), self._hadoop.GlobFilter("*.parquet")
        )
        return [status.getLen() for status in statuses]

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._at(name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> bool:
        """Atomically create a text file. Return False if it already exists with different content."""
        temp_path = self._at(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        # Unlike FileSystem, FileContext rejects a rename onto an existing file on every storage backend.
        context = self._hadoop.FileContext.getFileContext(self._fs.getUri(), self._conf)
        try:
            context.rename(
                temp_path,
                self._at(name),
                self._gateway.new_array(self._hadoop.Options.Rename, 0),
            )
        except Py4JJavaError:
            self._fs.delete(temp_path, False)
            if not self.exists(name):
                raise
            # A rename can succeed and still report a failure if the response is lost.
            return self.read_text(name) == text
        return True

    def remove(self, name: str) -> None:
        """Recursively delete a subdirectory that the caller created during this run."""
        self._fs.delete(self._at(name), True)

    def remove_at_exit(self, name: str) -> None:
        """Mark a subdirectory that the caller created during this run for deletion on application exit."""
        self._fs.deleteOnExit(self._at(name))
