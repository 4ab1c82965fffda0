"""Append-only Parquet directories with idempotent writes."""

from __future__ import annotations

import uuid
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from metrolens.sources.filesystem import StoragePath, ManagedPath, escape_glob


def append_idempotent(
    df: DataFrame,
    folder: str,
    write_name: str,
    partition_by: Sequence[str] = (),
    subfolders: Collection[str] = (),
) -> bool:
    """Write ``df`` to the subdirectory ``write_name`` unless it exists. Return whether ``df`` was evaluated.

    Data is written to a hidden staging directory and then renamed, so the commit is atomic. An empty DataFrame produces
    no output unless ``subfolders`` lists directories that must be created.
    """
    parent = StoragePath(df.sparkSession, folder)
    target = parent / write_name
    if target.exists():
        return False
    staging_dir = ManagedPath(
        df.sparkSession, f"{parent.path}/.unfinished-{uuid.uuid4().hex}"
    )
    try:
        observation = Observation()
        df.observe(observation, F.count("*").alias("rows")).write.parquet(
            staging_dir.path, partitionBy=list(partition_by)
        )
        for subfolder in subfolders:
            (staging_dir / subfolder).make_folder()
        if subfolders or observation.get["rows"]:
            staging_dir.rename(target)
    finally:
        staging_dir.remove()
    return True


def read_folder(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read all rows that ``append_idempotent`` wrote to the directory."""
    return read_parquet(spark, folder, schema, recursiveFileLookup=True)


def read_parquet(
    spark: SparkSession, folder: str, schema: StructType | str, **options: object
) -> DataFrame:
    """Read a job's Parquet output, or return an empty DataFrame if the path does not exist yet."""
    if not StoragePath(spark, folder).exists():
        return empty_dataframe(spark, schema)
    return spark.read.schema(schema).options(**options).parquet(escape_glob(folder))


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame that the optimizer recognises as an empty relation."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(1)
        .select(F.lit(None).cast(struct_type).alias("row"))
        .select("row.*")
        .limit(0)
    )


def restore_empty_partition_values(
    df: DataFrame, partition_by: Sequence[str]
) -> DataFrame:
    """Restore empty-string partition values, which Spark reads back as null. Only valid for non-nullable columns."""
    return df.fillna("", list(partition_by)) if partition_by else df


def partition_values(column: str) -> Column:
    """Aggregate a partition column's distinct values as strings, so dates of any year can be collected safely."""
    return F.collect_set(F.col(column).cast("string"))


def build_partition_filter(column: str, values: Collection[str]) -> Column:
    """Build a partition-pruning predicate from the result of ``partition_values``."""
    return F.col(column).cast("string").isin(list(values))


class AppendOnlyTable:
    """A partitioned table with one record per ``key``. A record's partition value never changes."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        partition_by: str,
        key: Sequence[str] = ("seq",),
    ):
        self.folder = StoragePath(spark, folder)
        self.schema = StructType.fromDDL(schema)
        self.partition_by = partition_by
        self.key = list(key)

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        df = read_parquet(self.folder.spark, self.folder.path, self.schema)
        return (
            df
            if partitions is None
            else df.where(build_partition_filter(self.partition_by, partitions))
        )

    def add(self, df: DataFrame, partitions: Collection[str]) -> None:
        """Append rows with new keys. Only ``partitions``, the partition values in ``df``, are scanned for existing keys.

        Rerunning a complete or partially failed load creates no duplicates.
        """
        new_df = df.join(self.read(partitions), self.key, "left_anti").select(
            *self.schema.names
        )
        writer = new_df.hint("rebalance", self.partition_by).write
        writer.parquet(self.folder.path, mode="append", partitionBy=self.partition_by)
