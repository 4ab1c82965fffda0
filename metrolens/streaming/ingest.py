"""Raw feed validation: valid records pass through unchanged, and each error goes to the dead-letter queue (DLQ)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from metrolens.feeds import VALIDATED_FEEDS, Feed
from metrolens.operators.relational import union_all
from metrolens.operators.validation import (
    build_envelope_json,
    explode_errors,
    extract_original_payload,
    validate,
)
from metrolens.sources.folders import read_folder
from metrolens.sources.scratch import stage
from metrolens.sources.topics import (
    RECORD_COLUMNS,
    RECORD_SCHEMA,
    as_records,
    create_topic,
    generate_seq,
    publish,
    stream_topic,
)
from metrolens.streaming.runner import MicroBatch, start_job

_WRITER_SLOT_BY_FEED = {
    feed.name: slot for slot, feed in enumerate(VALIDATED_FEEDS, start=1)
}


def start_ingest(
    spark: SparkSession,
    feed: Feed,
    source: str,
    clean: str,
    dead_letters: str,
    progress: str,
    every: str | None = None,
) -> StreamingQuery:
    """Route the ``source`` topic's records to the ``clean`` topic or to ``dead_letters``, which feeds may share."""
    create_topic(spark, clean)
    create_topic(spark, dead_letters)

    def route_batch(batch: MicroBatch) -> None:
        publish(validate_and_route(batch, feed, dead_letters), clean, batch.name)

    records = stream_topic(spark, source, divisible=True)
    return start_job(
        records, route_batch, f"{feed.name}_ingest", progress, every, [source]
    )


def validate_and_route(
    batch: MicroBatch, feed: Feed, dead_letters: str, *decoded_columns: str
) -> DataFrame:
    """Parse the batch once, publish its errors to the DLQ, and return its valid records with ``decoded_columns``."""
    validated = stage(
        validate(batch.rows, feed).select(
            *RECORD_COLUMNS, *decoded_columns, "well_formed", "errors"
        )
    ).rows
    seq = generate_seq(
        validated.sparkSession,
        dead_letters,
        batch.writer,
        _WRITER_SLOT_BY_FEED.get(feed.name, 0),
    )
    envelope = build_envelope_json(feed, failed_at=F.current_timestamp())
    source_seq = F.col("seq").alias("source_seq")
    dlq_records = as_records(
        explode_errors(validated),
        seq,
        F.col("record_key"),
        envelope,
        source_seq,
        "error_no",
    )
    publish(dlq_records, dead_letters, batch.name, ordered=False)
    return validated.where("size(errors) = 0").select(*RECORD_COLUMNS, *decoded_columns)


def read_routing_outcomes(
    spark: SparkSession, clean: str, dead_letters: str
) -> DataFrame:
    """Read each input record's outcome from both topics: one row per error, or one with ``error_no`` 0 if valid."""
    accepted = read_folder(spark, clean, RECORD_SCHEMA).selectExpr(
        "seq", "0 AS error_no", "record_key", "payload"
    )
    rejected = read_folder(
        spark, dead_letters, f"{RECORD_SCHEMA}, source_seq BIGINT, error_no INT"
    ).select(
        *(F.col("source_seq").alias("seq"), "error_no", "record_key"),
        extract_original_payload("payload").alias("payload"),
        F.json_tuple("payload", "error_type", "error_reason").alias(
            "error_type", "error_reason"
        ),
    )
    return union_all([accepted, rejected])
