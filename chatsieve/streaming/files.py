"""The few calls to a file system that Spark's readers and writers do not offer."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Folder:
    """A folder on any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._home = self._path(path)
        self._files = self._home.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        """What the folder holds; nothing if it does not exist."""
        return [f.getPath().getName() for f in self._files.listStatus(self._home)] if self._files.exists(self._home) else []

    def complete(self, name: str) -> bool:
        """True once Spark has finished writing the table ``name`` in the folder."""
        return self._files.exists(self._path(self._home, f"{name}/_SUCCESS"))

    def delete(self, name: str) -> None:
        self._files.delete(self._path(self._home, name), True)
