"""Read and write topics of keyed JSON records.

A topic location is either a Parquet file or directory matching ``RECORD_SCHEMA``, or ``kafka://<brokers>/<topic>``.
Kafka locations require Spark's Kafka connector on the classpath and accept connector options as a query string, e.g.
``?failOnDataLoss=false``. Records with the same key are ordered by ``seq``.
"""

from __future__ import annotations

import math
from datetime import datetime
from urllib.parse import parse_qsl

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolens.sources.filesystem import StoragePath, escape_glob
from metrolens.sources.folders import append_idempotent

RECORD_SCHEMA = "seq BIGINT, topic_partition INT, record_key STRING, payload STRING, arrived_at TIMESTAMP"
RECORD_COLUMNS = ("seq", "topic_partition", "record_key", "payload", "arrived_at")
FOLDER_TOPIC_PARTITIONS = 12
SEQ_SLOTS = 32
WRITER_SLOTS = 4
MAX_BATCH_BYTES_SETTING = "spark.metrolens.maxBytesPerTrigger"

_KAFKA_SCHEME = "kafka://"
_MAX_KAFKA_PARTITIONS = 1 << 16
_DEFAULT_BATCH_BYTES = 64 << 30
_MAX_TASKS = 1 << 22


def is_kafka(location: str) -> bool:
    return location.startswith(_KAFKA_SCHEME)


def create_topic(spark: SparkSession, location: str) -> None:
    """Create a file-based topic's directory so it is readable while empty. Kafka topics are managed by the broker."""
    if not is_kafka(location):
        StoragePath(spark, location).make_folder()


def read_topic(
    spark: SparkSession,
    location: str,
    since: datetime | None = None,
    until: datetime | None = None,
) -> DataFrame:
    """Batch-read a topic, optionally filtered to arrivals in ``[since, until)``. The filter is pushed down."""
    if is_kafka(location):
        records_df = from_kafka(
            spark.read.format("kafka")
            .options(**build_kafka_read_options(location, since, until))
            .load()
        )
    else:
        records_df = (
            spark.read.schema(RECORD_SCHEMA)
            .option("recursiveFileLookup", True)
            .parquet(escape_glob(location))
        )
    if since is not None:
        records_df = records_df.where(F.col("arrived_at") >= since)
    return (
        records_df if until is None else records_df.where(F.col("arrived_at") < until)
    )


def stream_topic(
    spark: SparkSession, location: str, *, divisible: bool = False
) -> DataFrame:
    """Read a topic as a stream, starting from its earliest record.

    By default the whole backlog forms one micro-batch, so none of it is treated as late data. Set ``divisible`` if the
    job's output is independent of batch boundaries. A file-based backlog is then split into batches sized by
    ``MAX_BATCH_BYTES_SETTING``, so progress is checkpointed incrementally.

    Query progress includes observed metrics named after the location: each batch's ``first_seq``, and its ``last_seqs``
    indexed by partition number modulo ``SEQ_SLOTS``.
    """
    slot_expr = f"pmod(topic_partition, {SEQ_SLOTS})"
    last_seqs = ", ".join(
        f"max(if({slot_expr} = {slot}, seq, NULL))" for slot in range(SEQ_SLOTS)
    )
    seq_metrics = F.min("seq").alias("first_seq"), F.expr(
        f"array({last_seqs}) AS last_seqs"
    )
    if is_kafka(location):
        records_df = from_kafka(
            spark.readStream.format("kafka")
            .options(**build_kafka_read_options(location))
            .load()
        )
        return records_df.observe(location, *seq_metrics)
    pattern = escape_glob(location)
    if StoragePath(spark, location).is_file():
        # The streaming file source rejects a single file path, but accepts a glob that matches only that file.
        parent, separator, file_name = pattern.rpartition("/")
        pattern = f"{parent}{separator}{{{file_name}}}"
    reader = spark.readStream.schema(RECORD_SCHEMA).option("recursiveFileLookup", True)
    if divisible:
        reader = reader.option(
            "maxBytesPerTrigger",
            spark.conf.get(MAX_BATCH_BYTES_SETTING, str(_DEFAULT_BATCH_BYTES)),
        )
    return reader.parquet(pattern).observe(location, *seq_metrics)


def as_records(
    df: DataFrame,
    seq: Column,
    key: Column,
    payload: Column,
    *extra_cols: Column | str,
    arrived_at: Column | None = None,
) -> DataFrame:
    """Convert rows to topic records. ``arrived_at`` defaults to now; only file-based topics store ``extra_cols``."""
    key = key.cast("string")
    return df.select(
        seq.cast("long").alias("seq"),
        F.pmod(F.hash(key), FOLDER_TOPIC_PARTITIONS).alias("topic_partition"),
        key.alias("record_key"),
        payload.alias("payload"),
        (F.current_timestamp() if arrived_at is None else arrived_at).alias(
            "arrived_at"
        ),
        *extra_cols,
    )


def next_seq(spark: SparkSession, location: str) -> int:
    """Return the next ``seq`` for a file-based topic, or 0 for Kafka, which assigns its own offsets."""
    if is_kafka(location) or not StoragePath(spark, location).find("[!._]*"):
        return 0
    return (
        read_topic(spark, location)
        .agg(F.coalesce(F.max("seq") + 1, F.lit(0)))
        .first()[0]
    )


def generate_seq(
    spark: SparkSession, location: str, write_prefix: str, lane: int = 0
) -> Column:
    """Generate a unique ``seq`` per row, greater than any in earlier writes whose names start with ``write_prefix``.

    Concurrent writers to the same topic must each use a distinct ``lane``, a slot index below ``WRITER_SLOTS``.
    """
    previous_writes = (
        []
        if is_kafka(location)
        else StoragePath(spark, location).find(f"{escape_glob(write_prefix)}-*")
    )
    base_offset = (
        next_seq(
            spark, f"{location}/{previous_writes[-1]}" if previous_writes else location
        )
        // WRITER_SLOTS
        + 1
    )
    row_in_task = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    return (
        base_offset + row_in_task * _MAX_TASKS + F.spark_partition_id()
    ) * WRITER_SLOTS + lane


def publish(
    records_df: DataFrame, location: str, write_name: str, *, ordered: bool = True
) -> bool:
    """Append records to a topic unless the write is already committed. Return whether they were evaluated.

    File-based writes are exactly-once per ``write_name``. Kafka writes are at-least-once and preserve per-key ordering
    unless ``ordered`` is false.
    """
    if not is_kafka(location):
        return append_idempotent(records_df, location, write_name)
    to_kafka(records_df, ordered).write.format("kafka").options(
        **build_kafka_write_options(location)
    ).save()
    return True


def build_kafka_read_options(
    location: str, since: datetime | None = None, until: datetime | None = None
) -> dict[str, str]:
    topic, options = _parse_kafka_location(location)
    range_options = {"startingOffsets": "earliest"}
    if since is not None:
        start_ms = str(math.floor(since.timestamp() * 1000))
        range_options = {
            "startingTimestamp": start_ms,
            "startingOffsetsByTimestampStrategy": "latest",
        }
    if until is not None:
        range_options["endingTimestamp"] = str(math.ceil(until.timestamp() * 1000))
    return {"subscribe": topic, **range_options, **options}


def build_kafka_write_options(location: str) -> dict[str, str]:
    topic, options = _parse_kafka_location(location)
    return {
        "topic": topic,
        "kafka.acks": "all",
        "kafka.compression.type": "lz4",
        **options,
    }


def from_kafka(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka source rows to records. ``seq`` is unique within the topic and follows each partition's offsets."""
    return kafka_df.select(
        (F.col("offset") * _MAX_KAFKA_PARTITIONS + F.col("partition")).alias("seq"),
        F.col("partition").alias("topic_partition"),
        F.col("key").cast("string").alias("record_key"),
        F.col("value").cast("string").alias("payload"),
        F.col("timestamp").alias("arrived_at"),
    )


def to_kafka(records_df: DataFrame, ordered: bool = True) -> DataFrame:
    """Convert records to Kafka sink rows.

    Kafka preserves per-key ordering only if one task sends all records for a key, so ``ordered`` repartitions by key.
    Otherwise each task sends its own records, avoiding a shuffle that a hot key could skew.
    """
    if ordered:
        records_df = records_df.repartition(
            F.coalesce("record_key", F.col("seq").cast("string"))
        ).sortWithinPartitions("seq")
    return records_df.selectExpr("record_key AS key", "payload AS value")


def _parse_kafka_location(location: str) -> tuple[str, dict[str, str]]:
    address, _, query_string = location.removeprefix(_KAFKA_SCHEME).partition("?")
    brokers, _, topic = address.partition("/")
    if not brokers or not topic:
        raise ValueError(f"expected kafka://<brokers>/<topic>, got kafka://{address}")
    return topic, {"kafka.bootstrap.servers": brokers, **dict(parse_qsl(query_string))}
