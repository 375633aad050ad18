"""File utilities that work on any file system supported by Spark."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class HadoopPath:
    """A file or directory accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._system = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self._spark, f"{self.path}/{name}")

    def absolute(self) -> str:
        """Return the fully qualified URI, including the scheme, so other applications can resolve it."""
        return self._system.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._hadoop_path)

    def modified(self) -> float:
        """Return the last modification time in epoch seconds."""
        return (
            self._system.getFileStatus(self._hadoop_path).getModificationTime() / 1000
        )

    def is_file(self) -> bool:
        return self._system.isFile(self._hadoop_path)

    def children(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._system.listStatus(self._hadoop_path)
        )

    def size(self) -> int:
        """Return the total size in bytes of this file or directory tree."""
        return self._system.getContentSummary(self._hadoop_path).getLength()

    def read_text(self) -> str:
        stream = self._system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a text file in this directory, never overwriting an existing file."""
        temp_path = self / f".{uuid.uuid4().hex}.draft"
        target_path = self / name
        stream = self._system.create(temp_path._hadoop_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if target_path.exists() or not self._system.rename(
            temp_path._hadoop_path, target_path._hadoop_path
        ):
            raise FileExistsError(f"{target_path.path} was written by another job")

    def discard(self) -> None:
        """Recursively delete this path. Use only on uniquely named paths that the caller has just written."""
        self._system.delete(self._hadoop_path, True)
