"""Versioned Parquet tables with atomic partition overwrites."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from metrolens.sources.filesystem import StoragePath, ManagedPath, escape_glob
from metrolens.sources.folders import (
    append_idempotent,
    build_partition_filter,
    empty_dataframe,
    partition_values,
    restore_empty_partition_values,
)
from metrolens.sources.scratch import stage


class VersionedTable:
    """A table stored as ``_revisions/revision=N/<partition path>``. Reads use each partition's latest revision.

    Overwriting a partition in place loses data if the job fails between the delete and the rename, so each write adds a
    revision containing only the affected partitions. ``tidy`` then deletes superseded directories written by this
    instance. Those from earlier runs are retained and listed by ``superseded``. Only one job may write at a time, and
    partition columns must not be null. The leading underscore hides the revisions from direct Parquet reads, which
    would otherwise union them all.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.folder = StoragePath(spark, folder) / "_revisions"
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition_by = list(partition_by)
        self._own_revisions: set[int] = set()

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding revision ``before``."""
        latest_paths = [
            self._path(revisions[-1], partition)
            for partition, revisions in self._history(before).items()
        ]
        if not latest_paths:
            return empty_dataframe(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option(
            "basePath", self.folder.path
        )
        df = reader.parquet(*map(escape_glob, latest_paths))
        return restore_empty_partition_values(df, self.partition_by).select(
            *self.schema.names
        )

    def replace(
        self, rows: DataFrame, revision: int | None = None, emptied: Iterable[str] = ()
    ) -> None:
        """Overwrite the partitions in ``rows`` and truncate those whose relative paths are in ``emptied``.

        The write is skipped if the revision exists, so passing a micro-batch ID makes retries idempotent.
        """
        if revision is None:
            revision = self.latest_revision() + 1
        rows = rows.select(*self.schema.names)
        emptied = list(emptied) if self.partition_by else [""]
        if append_idempotent(
            rows, self.folder.path, f"revision={revision}", self.partition_by, emptied
        ):
            self._own_revisions.add(revision)

    def merge(
        self, rows: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Upsert ``rows``: overwrite the affected partitions with ``merge_fn`` applied to their existing and new rows."""
        if self.latest_revision() >= 0:
            staged = stage(
                rows,
                **{column: partition_values(column) for column in self.partition_by},
            )
            existing_df = self.read()
            for column, values in staged.measures.items():
                existing_df = existing_df.where(build_partition_filter(column, values))
            if len(self.partition_by) > 1:
                existing_df = existing_df.join(
                    staged.rows.select(*self.partition_by).distinct(),
                    self.partition_by,
                    "left_semi",
                )
            rows = staged.rows.unionByName(existing_df.select(*rows.columns))
        self.replace(merge_fn(rows))

    def latest_revision(self) -> int:
        """Return the latest revision number, or -1 for a new table."""
        return max(map(_parse_revision, self.folder.find("revision=*")), default=-1)

    def newest_revisions(self) -> dict[str, int]:
        """Return each partition's latest revision, keyed by relative partition path."""
        return {
            partition: revisions[-1] for partition, revisions in self._history().items()
        }

    def superseded(self) -> list[str]:
        """List superseded directories that are safe to delete."""
        return [
            self._path(revision, partition)
            for revision, partition in self._superseded()
        ]

    def tidy(self, before: int | None = None) -> None:
        """Delete superseded directories written by this instance, retaining those needed by ``read(before)``."""
        cleaned_revisions = set()
        for revision, partition in self._superseded(before):
            if revision in self._own_revisions:
                ManagedPath(self.spark, self._path(revision, partition)).remove()
                cleaned_revisions.add(revision)
        if cleaned_revisions:
            for revision in cleaned_revisions.difference(*self._history().values()):
                ManagedPath(self.spark, self._path(revision, "")).remove()
                self._own_revisions.remove(revision)

    def _superseded(self, before: int | None = None) -> list[tuple[int, str]]:
        history = self._history(before)
        return [
            (revision, partition)
            for partition, revisions in history.items()
            for revision in revisions[:-1]
        ]

    def _history(self, before: int | None = None) -> dict[str, list[int]]:
        """Return each partition's revisions, oldest first."""
        pattern = "/".join(f"{column}=*" for column in ["revision", *self.partition_by])
        history: dict[str, list[int]] = {}
        for path in sorted(self.folder.find(pattern), key=_parse_revision):
            if before is None or _parse_revision(path) < before:
                history.setdefault(path.partition("/")[2], []).append(
                    _parse_revision(path)
                )
        return history

    def _path(self, revision: int, partition: str) -> str:
        return f"{self.folder.path}/revision={revision}/{partition}".rstrip("/")


def write_revision(
    rows: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` as the next revision of the table at ``folder`` and return the updated snapshot."""
    table = VersionedTable(rows.sparkSession, folder, rows.schema, partition_by)
    table.replace(rows)
    return table.read()


def _parse_revision(path: str) -> int:
    return int(path.partition("/")[0].removeprefix("revision="))
