"""Independent consumers of the traffic feed, so that a slow or stopped consumer never delays the other."""

from __future__ import annotations

import math
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from metrolens.feeds import TRAFFIC_SIGNALS
from metrolens.operators.decoding import is_well_formed
from metrolens.operators.relational import deduplicate_keep_last, join_lookup, union_all
from metrolens.sources.dataset import TABLE_SCHEMAS
from metrolens.sources.folders import append_idempotent, read_folder
from metrolens.sources.scratch import stage
from metrolens.sources.topics import read_topic, stream_topic
from metrolens.streaming.runner import StateStore, MicroBatch, start_job

PRIORITIES = ("high", "standard")

_READER_PARTITION_KEYS = ["priority", "topic_partition"]
_SAMPLE_SCHEMA = f"{TABLE_SCHEMAS['consumer_offsets']}, lag BIGINT, last_seq BIGINT, oldest_unread_at TIMESTAMP"


def start_reader(
    spark: SparkSession,
    priority: str,
    source: str,
    folder: str,
    progress: str,
    every: str | None = None,
) -> StreamingQuery:
    """Consume the feed and write per-partition counts. Each priority has its own checkpoint and scheduler pool."""
    if priority not in PRIORITIES:
        raise ValueError(f"priority must be one of {PRIORITIES}, got {priority!r}")
    offset_store = _positions(spark, progress, priority)

    def process_batch(batch: MicroBatch) -> None:
        records_df = batch.rows.withColumn("priority", F.lit(priority))
        counts_df = records_df.groupBy(*_READER_PARTITION_KEYS).agg(
            F.count("*").alias("records"),
            F.count_if(~is_well_formed(TRAFFIC_SIGNALS)).alias("malformed"),
            F.max("seq").alias("last_seq"),
        )
        counts_df = stage(counts_df).rows
        append_idempotent(counts_df, folder, batch.name)
        offsets_df = offset_store.recall(batch)["positions"].unionByName(
            counts_df.select("topic_partition", "last_seq")
        )
        offset_store.keep(
            batch,
            positions=deduplicate_keep_last(
                offsets_df, ["topic_partition"], by="last_seq"
            ),
        )

    stream_df = stream_topic(spark, source)
    return start_job(
        stream_df,
        process_batch,
        f"{priority}_reader",
        f"{progress}/{priority}",
        every,
        [source],
    )


def _positions(spark: SparkSession, progress: str, priority: str) -> StateStore:
    return StateStore(
        spark,
        f"{progress}/{priority}",
        positions="topic_partition INT, last_seq BIGINT",
    )


def sample_lag(
    spark: SparkSession,
    source: str,
    progress: str,
    output: str,
    sampled_at: datetime | None = None,
) -> None:
    """Append a sample of per-partition consumer lag for both readers, in the schema used by the lag reports.

    Positions come from the readers' persisted state, so the readers need not be running. Offsets are record counts and
    ignore gaps in ``seq``. At most one sample is written for each second.
    """
    epoch_second = math.floor((sampled_at or datetime.now(UTC)).timestamp())
    committed_df = union_all(
        _positions(spark, progress, priority)
        .latest()["positions"]
        .withColumnRenamed("last_seq", priority)
        for priority in PRIORITIES
    )
    positions_df = committed_df.groupBy("topic_partition").agg(
        *(F.max(priority).alias(priority) for priority in PRIORITIES)
    )

    def build_lag_struct(priority: str) -> Column:
        is_read = F.coalesce(F.col("seq") <= F.col(priority), F.lit(False))
        return F.struct(
            F.lit(f"signals-{priority}").alias("consumer_group"),
            F.count_if(is_read).alias("committed_offset"),
            F.count("*").alias("end_offset"),
            F.count_if(~is_read).alias("lag"),
            F.max(priority).alias("last_seq"),
            F.min(F.when(~is_read, F.col("arrived_at"))).alias("oldest_unread_at"),
        )

    sample_df = (
        join_lookup(read_topic(spark, source), positions_df, "topic_partition")
        .groupBy("topic_partition")
        .agg(F.array(*map(build_lag_struct, PRIORITIES)).alias("readers"))
        .select("topic_partition", F.inline("readers"))
        .withColumns(
            {
                "sampled_at": F.timestamp_seconds(F.lit(epoch_second)),
                "topic": F.lit(TRAFFIC_SIGNALS.name),
            }
        )
    )
    append_idempotent(
        sample_df.select(*StructType.fromDDL(_SAMPLE_SCHEMA).names),
        output,
        f"sample={epoch_second}",
    )


def read_lag_samples(spark: SparkSession, folder: str) -> DataFrame:
    return read_folder(spark, folder, _SAMPLE_SCHEMA)


def read_consumption(spark: SparkSession, folder: str) -> DataFrame:
    """Return cumulative record counts and the last consumed ``seq`` for each reader and partition."""
    schema = "priority STRING, topic_partition INT, records BIGINT, malformed BIGINT, last_seq BIGINT"
    return (
        read_folder(spark, folder, schema)
        .groupBy(*_READER_PARTITION_KEYS)
        .agg(
            *(F.sum(name).alias(name) for name in ("records", "malformed")),
            F.max("last_seq").alias("last_seq"),
        )
    )
