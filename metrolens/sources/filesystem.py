"""Hadoop FileSystem helpers for operations that DataFrame readers and writers do not provide."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class StoragePath:
    """A path on the local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def make_folder(self) -> StoragePath:
        """Create the directory and its parents if the path does not exist."""
        if not self.exists() and not self._system.mkdirs(self._path):
            raise OSError(f"could not create {self.path}")
        return self

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths matching a glob pattern. All paths are fetched from the JVM in one call."""
        depth = pattern.count("/") + 1
        jvm = self.spark._jvm
        matches = self._system.globStatus(
            StoragePath(self.spark, f"{escape_glob(self.path)}/{pattern}")._path
        )
        if not matches:
            return []
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(matches)
        joined_paths = (
            getattr(jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        return sorted(
            "/".join(path.split("/")[-depth:]) for path in joined_paths.split("\0")
        )

    def rename(self, target: StoragePath) -> None:
        if target.exists() or not self._system.rename(self._path, target._path):
            raise OSError(f"could not rename {self.path} to {target.path}")


class ManagedPath(StoragePath):
    """A file or directory created by this run. The library never deletes any other path."""

    def remove(self) -> None:
        self._system.delete(self._path, True)

    def remove_on_exit(self) -> None:
        self._system.deleteOnExit(self._path)
