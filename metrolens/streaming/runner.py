"""Utilities for starting and supervising streaming jobs.

Every job takes ``every``: a trigger interval such as ``"10 seconds"`` to keep running, or ``None`` to process all
available data and stop.
"""

from __future__ import annotations

import traceback
import zlib
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType

from metrolens.operators.relational import union_all
from metrolens.sources.filesystem import StoragePath, ManagedPath, escape_glob
from metrolens.sources.folders import append_idempotent
from metrolens.sources.scratch import is_local, scratch_scope, stage
from metrolens.sources.tables import VersionedTable

_DELTAS_PER_SNAPSHOT = 16
_SPARK_DEFAULT_PARTITIONS = 200
# For state that grows with the feed and must be stored on disk.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class MicroBatch:
    """A job's micro-batch. ``writer`` identifies the job and its progress folder, and is stable across restarts."""

    rows: DataFrame
    number: int
    writer: str

    @property
    def name(self) -> str:
        """An idempotency key that is unique across all jobs' batches and unchanged when Spark retries this batch."""
        return f"{self.writer}-{self.number:010d}"


class StreamingJob(StreamingQuery):
    """A streaming query annotated with its job kind and source topics."""

    def __init__(self, query: StreamingQuery, kind: str, topics: Sequence[str]):
        super().__init__(query._jsq)
        self.kind = kind
        self.topics = tuple(topics)


class StateStore:
    """Named state tables persisted between micro-batches, stored alongside the job's checkpoint.

    Spark's arbitrary stateful operators pass all rows for a key to one Python call, which a backlog with a hot route
    or sensor would overwhelm. Storing state in tables lets a job use the same skew-resistant operators as a batch query.
    """

    def __init__(self, spark: SparkSession, progress: str, **schemas: str):
        self._schemas = {
            name: StructType.fromDDL(schema) for name, schema in schemas.items()
        }
        packed_schema = StructType(
            [StructField(name, schema) for name, schema in self._schemas.items()]
        )
        self._table = VersionedTable(spark, f"{progress}/memory", packed_schema)

    def recall(self, batch: MicroBatch) -> dict[str, DataFrame]:
        """Load the state tables as of the end of the previous batch."""
        return self._unpacked(self._saved(batch.number))

    def latest(self) -> dict[str, DataFrame]:
        """Load the latest full snapshot of the state tables, for inspection outside the job."""
        return self._unpacked(self._table.read())

    def keep(self, batch: MicroBatch, **tables: DataFrame) -> None:
        """Save all state tables in one atomic write."""
        self._table.replace(self._packed(tables), batch.number)
        self._table.tidy(before=batch.number)

    def _saved(self, before_batch_id: int) -> DataFrame:
        return self._table.read(before_batch_id)

    def _unpacked(self, packed_df: DataFrame) -> dict[str, DataFrame]:
        return {
            name: packed_df.where(F.col(name).isNotNull()).select(f"{name}.*")
            for name in self._schemas
        }

    def _packed(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        struct_cols = {
            name: F.struct(*schema.names).alias(name)
            for name, schema in self._schemas.items()
        }
        return union_all(
            tables[name].select(struct_col) for name, struct_col in struct_cols.items()
        )


class KeyedStateStore(StateStore):
    """An incremental state store in which each micro-batch writes a delta of only the keys it changed.

    Every table must have the ``key`` column, and a saved key must retain a row in at least one table. A full snapshot
    is written every ``_DELTAS_PER_SNAPSHOT`` batches to bound the number of folders read when loading state.
    """

    def __init__(self, spark: SparkSession, progress: str, key: str, **schemas: str):
        super().__init__(spark, progress, **schemas)
        self._key = F.coalesce(*(F.col(name)[key] for name in schemas))
        self._changes = StoragePath(spark, f"{progress}/memory/_changes")
        self._own_changes: set[int] = set()

    def keep(self, batch: MicroBatch, **tables: DataFrame) -> None:
        """Upsert state, replacing all rows for each key present in ``tables``."""
        if (batch.number + 1) % _DELTAS_PER_SNAPSHOT:
            delta_df = self._packed(tables).withColumn(
                "batch", F.lit(batch.number).cast("long")
            )
            if append_idempotent(delta_df, self._changes.path, str(batch.number)):
                self._own_changes.add(batch.number)
            return
        changed_df = stage(self._packed(tables)).rows
        changed_keys_df = changed_df.select(self._key.alias("key"))
        unchanged_df = self._saved(batch.number).join(
            changed_keys_df, self._key == F.col("key"), "anti"
        )
        self._table.replace(unchanged_df.unionByName(changed_df), batch.number)
        self._table.tidy(before=batch.number)
        for batch_id in [
            batch_id
            for batch_id in self._own_changes
            if batch_id < batch.number - _DELTAS_PER_SNAPSHOT
        ]:
            ManagedPath(
                self._changes.spark, f"{self._changes.path}/{batch_id}"
            ).remove()
            self._own_changes.remove(batch_id)

    def _saved(self, before_batch_id: int) -> DataFrame:
        snapshot_df = super()._saved(before_batch_id)
        delta_folders = (
            self._changes / str(batch_id)
            for batch_id in range(
                before_batch_id - before_batch_id % _DELTAS_PER_SNAPSHOT,
                before_batch_id,
            )
        )
        delta_paths = [
            escape_glob(folder.path) for folder in delta_folders if folder.exists()
        ]
        if not delta_paths:
            return snapshot_df
        snapshot_df = snapshot_df.withColumn("batch", F.lit(-1).cast("long"))
        deltas_df = snapshot_df.sparkSession.read.schema(snapshot_df.schema).parquet(
            *delta_paths
        )
        latest_versions_df = deltas_df.groupBy(self._key.alias("key")).agg(
            F.max("batch").alias("newest")
        )
        is_superseded = (self._key == F.col("key")) & (F.col("batch") < F.col("newest"))
        return (
            snapshot_df.unionByName(deltas_df)
            .join(latest_versions_df, is_superseded, "anti")
            .drop("batch")
        )


def start_job(
    stream_df: DataFrame,
    process_batch: Callable[[MicroBatch], None],
    name: str,
    progress: str,
    every: str | None,
    topics: Sequence[str] = (),
    output_mode: str = "append",
    defaults: Mapping[str, str] | None = None,
) -> StreamingJob:
    """Start a checkpointed query that calls ``process_batch`` for each micro-batch in a dedicated scheduler pool.

    ``topics`` lists the stream's source topics. ``defaults`` are query settings that the session may override.
    """
    spark = stream_df.sparkSession

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark.sparkContext.setLocalProperty("spark.scheduler.pool", name)
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        try:
            with scratch_scope(spark):
                process_batch(MicroBatch(batch_df, batch_id, f"{name}-{query_id}"))
        except Py4JJavaError as error:
            # Spark detects a query stop from the error's first two lines. Matching the full trace overflows the stack.
            error_header = "".join(traceback.format_exception_only(error)).splitlines()[
                :2
            ]
            if "java.lang.InterruptedException" in error_header[-1]:
                raise InterruptedError("\n".join(error_header)) from None
            raise

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(run_batch)
        .trigger(**trigger)
    )
    # Spark requires unique names for active queries, and one session may run the same job for several sets of topics.
    named_writer = writer.queryName(f"{name}@{zlib.crc32(progress.encode()):08x}")
    with _session_defaults(spark, defaults or {}):
        return StreamingJob(
            named_writer.option("checkpointLocation", f"{progress}/checkpoint").start(),
            name,
            topics,
        )


def start_queries(query_generator: Iterable[StreamingQuery]) -> list[StreamingQuery]:
    """Consume a generator that starts queries. If one fails to start, stop those already started."""
    queries = []
    try:
        for query in query_generator:
            queries.append(query)
    except BaseException:
        for query in queries:
            query.stop()
        raise
    return queries


def get_state_partition_settings(spark: SparkSession) -> dict[str, str]:
    """Return the setting for the default state partition count, which is fixed once a query has a checkpoint.

    Local mode uses one partition per core. A cluster uses at least Spark's default, since its executors may not have
    registered yet.
    """
    min_partitions = 1 if is_local(spark) else _SPARK_DEFAULT_PARTITIONS
    return {
        "spark.sql.shuffle.partitions": str(
            max(min_partitions, spark.sparkContext.defaultParallelism)
        )
    }


def run_with_noop_sink(batch: MicroBatch) -> None:
    """Run a retried batch whose output is already written. Spark updates its own state only if the batch is run."""
    batch.rows.write.format("noop").mode("append").save()


def finish(*queries: StreamingQuery, on_tick: Callable[[], None] | None = None) -> None:
    """Wait until all queries have processed their backlog. If one fails, stop the rest and raise its error."""
    _await_queries(queries, until=all, on_tick=on_tick)


def supervise(
    *queries: StreamingQuery, on_tick: Callable[[], None] | None = None
) -> None:
    """Wait until any query terminates, then stop the rest. ``on_tick`` is called about once a second."""
    _await_queries(queries, until=any, on_tick=on_tick)


def _await_queries(
    queries: tuple[StreamingQuery, ...],
    until: Callable,
    on_tick: Callable[[], None] | None = None,
) -> None:
    try:
        while not until(
            [query.awaitTermination(1 / len(queries)) for query in queries]
        ):
            if on_tick:
                on_tick()
    finally:
        for query in queries:
            query.stop()


@contextmanager
def _session_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys. A streaming query copies the session config when it starts."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
