"""Partitioned Parquet archives that support frequent appends and occasional repair, compaction and expiry."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from metrolens.sources.filesystem import StoragePath, ManagedPath
from metrolens.sources.folders import (
    build_partition_filter,
    partition_values,
    read_parquet,
    restore_empty_partition_values,
)
from metrolens.sources.tables import VersionedTable

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Archive:
    """A partitioned table with one row per ``key``.

    Appends write plain files to the partition directories, readable by any Parquet reader. Rewritten partitions move to
    a ``VersionedTable`` in the same directory that is visible only through ``read``, so a direct Parquet read never
    returns duplicates. An appended row's ``after_revision`` determines whether a rewrite has superseded it. Superseded
    files written by this instance are deleted; ``superseded`` lists the rest. Only one job may append at a time, and
    only one may write to a given partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        partition_by: Sequence[str],
        key: Sequence[str],
    ):
        self._folder = StoragePath(spark, folder)
        self._rewritten = VersionedTable(spark, folder, schema, partition_by)
        self._partition_by = list(partition_by)
        self._key = list(key)
        self._own_loads: dict[int, str] = {}
        self.schema = self._rewritten.schema

    def read(self) -> DataFrame:
        """Return all current rows, both rewritten and appended."""
        rewritten_df = self._rewritten.read()
        if not self._has_appended_rows():
            return rewritten_df
        appended_df = self._appended()
        if self._rewritten.latest_revision() >= 0:
            appended_df = self._join_later_revisions(appended_df, "left_anti")
        return rewritten_df.unionByName(appended_df.select(*self.schema.names))

    def read_around(self, df: DataFrame) -> DataFrame:
        """Read the archive, pruned to the partition values in ``df`` plus null partitions."""
        distinct_values = df.agg(*map(partition_values, self._partition_by)).first()
        archived_df = self.read()
        for column, values in zip(self._partition_by, distinct_values):
            archived_df = archived_df.where(
                build_partition_filter(column, values) | F.col(column).isNull()
            )
        return archived_df

    def append(self, df: DataFrame, one_file_each: bool = False) -> None:
        """Append rows with new keys. Rerunning a complete or partially failed load creates no duplicates.

        ``one_file_each`` writes one file per partition and suits partitions of bounded size. Otherwise each task writes
        its own rows without repartitioning.
        """
        if self._folder.find("[!.]*"):
            key_conditions = [
                F.col(f"new.{name}") == F.col(f"old.{name}") for name in self._key
            ]
            is_archived = [*self._same_partition("new", "old"), *key_conditions]
            df = df.alias("new").join(
                self.read_around(df).alias("old"), is_archived, "left_anti"
            )
        if one_file_each:
            df = df.repartition(
                self._folder.spark.sparkContext.defaultParallelism, *self._partition_by
            )
        revision = self._rewritten.latest_revision()
        attempt_id = uuid.uuid4().int % (1 << 31)
        # Use a separate staging directory per attempt, so files left by a killed job are neither committed nor deleted.
        options = {
            "mapreduce.output.basename": self._own_loads.setdefault(
                revision, f"part-{uuid.uuid4().hex}"
            ),
            "mapreduce.job.application.attempt.id": attempt_id,
            "mapreduce.fileoutputcommitter.cleanup.skipped": True,
        }
        writer = df.select(
            *self.schema.names, F.lit(revision).cast("long").alias("after_revision")
        ).write
        writer.options(**options).parquet(
            self._folder.path, mode="append", partitionBy=self._partition_by
        )
        ManagedPath(
            self._folder.spark, f"{self._folder.path}/_temporary/{attempt_id}"
        ).remove()

    def rewrite(self, df: DataFrame, emptied: Iterable[str] = ()) -> None:
        """Atomically overwrite the partitions in ``df`` and truncate the partition directories in ``emptied``."""
        self._rewritten.replace(df, emptied=emptied)
        self._rewritten.tidy()
        latest_revisions = self._rewritten.newest_revisions()
        partition_glob = "/".join(f"{name}=*" for name in self._partition_by)
        for revision, file_prefix in self._own_loads.items():
            for path in self._folder.find(f"{partition_glob}/{file_prefix}-*.parquet"):
                if latest_revisions.get(path.rpartition("/")[0], -1) > revision:
                    ManagedPath(
                        self._folder.spark, f"{self._folder.path}/{path}"
                    ).remove()

    def superseded(self) -> list[str]:
        """List superseded files and directories from earlier runs that are safe to delete."""
        files = []
        if self._has_appended_rows() and self._rewritten.latest_revision() >= 0:
            superseded_df = self._join_later_revisions(self._appended(), "inner")
            files = sorted(
                superseded_df.select("newest._folder", "appended._file")
                .distinct()
                .collect()
            )
        return [
            *(f"{self._folder.path}/{folder}/{name}" for folder, name in files),
            *self._rewritten.superseded(),
        ]

    def _has_appended_rows(self) -> bool:
        return bool(self._folder.find(f"{self._partition_by[0]}=*"))

    def _same_partition(self, left: str, right: str) -> list[Column]:
        return [
            F.col(f"{left}.{name}").eqNullSafe(F.col(f"{right}.{name}"))
            for name in self._partition_by
        ]

    def _appended(self) -> DataFrame:
        """Read all appended rows, including superseded ones, with their ``after_revision`` and source ``_file``."""
        schema = StructType(list(self.schema)).add("after_revision", "long")
        df = read_parquet(self._folder.spark, self._folder.path, schema)
        file_name = F.col("_metadata.file_name")
        # Legacy files lack the column: they either encode the revision in the file name or predate the first revision.
        revision = F.coalesce(
            "after_revision",
            F.regexp_extract(file_name, r"^after(\d+)-", 1).try_cast("long"),
            F.lit(-1),
        )
        return restore_empty_partition_values(
            df.withColumns({"after_revision": revision, "_file": file_name}),
            self._partition_by,
        )

    def _join_later_revisions(self, appended_df: DataFrame, how: str) -> DataFrame:
        """Join each appended row to its partition's latest revision, matching only if that revision supersedes it."""
        is_superseded = [
            *self._same_partition("appended", "newest"),
            F.col("after_revision") < F.col("_revision"),
        ]
        return appended_df.alias("appended").join(
            F.broadcast(self._newest_revisions()).alias("newest"), is_superseded, how
        )

    def _newest_revisions(self) -> DataFrame:
        """Return one row per rewritten partition with its values, relative ``_folder`` and latest ``_revision``."""
        revisions = self._rewritten.newest_revisions()
        columns = {"_folder": pa.array(list(revisions), pa.string())}
        columns["_revision"] = pa.array(list(revisions.values()), pa.int64())
        for level, name in enumerate(self._partition_by):
            values = (
                unquote(folder.split("/")[level].partition("=")[2])
                for folder in revisions
            )
            columns[name] = pa.array(
                [None if value == _NULL_PARTITION else value for value in values],
                pa.string(),
            )
        typed_columns = {
            name: F.col(name).cast(self.schema[name].dataType)
            for name in self._partition_by
        }
        revisions_df = self._folder.spark.createDataFrame(
            pa.table(columns)
        ).withColumns(typed_columns)
        return restore_empty_partition_values(revisions_df, self._partition_by)
