"""Repair and replay of events from the dead-letter queue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from metrolens.feeds import VALIDATED_FEEDS
from metrolens.functions.times import utc_date
from metrolens.operators.dead_letters import (
    RECOVERED_EVENT_KEY,
    envelopes,
    letter_id,
    recover_events,
)
from metrolens.operators.relational import deduplicate_keep_first, union_all
from metrolens.sources.folders import (
    AppendOnlyTable,
    append_idempotent,
    partition_values,
)
from metrolens.sources.scratch import stage
from metrolens.sources.topics import as_records, publish, stream_topic
from metrolens.streaming.runner import MicroBatch, start_job

_QUOTED_NUMBER_CANDIDATE_PATTERN = r'"(?:[0-9.-]++|\\u00..)++"'
_LEDGER_SCHEMA = (
    "seq BIGINT, original_topic STRING, device_id STRING, event_time TIMESTAMP, repaired_fields STRING, "
    "batch STRING, event_date DATE"
)


def start_remediation(
    spark: SparkSession,
    dead_letters: str,
    folder: str,
    progress: str,
    every: str | None = None,
) -> StreamingQuery:
    """Replay each repairable event once to ``<folder>/replay/<feed>``, and quarantine all other records.

    An event has one envelope per error, and envelopes may be redelivered. A ledger of recovered envelopes deduplicates
    replays across batches. Each batch reads only the ledger partitions for its own event dates.
    """
    ledger = _ledger(spark, folder)

    def process_batch(batch: MicroBatch) -> None:
        # Filter before parsing, since few records contain a quoted number.
        envelopes_df = envelopes(
            batch.rows.where(F.col("payload").rlike(_QUOTED_NUMBER_CANDIDATE_PATTERN))
        )
        repaired_df = union_all(
            recover_events(envelopes_df, feed) for feed in VALIDATED_FEEDS
        )
        staged = stage(
            repaired_df.withColumn("event_date", utc_date("event_time")),
            dates=partition_values("event_date"),
        )
        recovered_df = staged.rows
        event_dates = staged.measures["dates"]
        replayed_df = ledger.read(event_dates).where(F.col("batch") != batch.name)
        new_events_df = deduplicate_keep_first(recovered_df, RECOVERED_EVENT_KEY).join(
            replayed_df, RECOVERED_EVENT_KEY, "left_anti"
        )
        for feed in VALIDATED_FEEDS:
            feed_events_df = new_events_df.where(F.col("original_topic") == feed.name)
            records_df = as_records(
                feed_events_df, F.col("seq"), F.col("record_key"), F.col("payload")
            )
            publish(records_df, f"{folder}/replay/{feed.name}", batch.name)
        unrecoverable_df = batch.rows.withColumn("letter_id", letter_id()).join(
            recovered_df, "letter_id", "left_anti"
        )
        append_idempotent(
            unrecoverable_df.drop("letter_id"), f"{folder}/quarantine", batch.name
        )
        ledger.add(recovered_df.withColumn("batch", F.lit(batch.name)), event_dates)

    return start_job(
        stream_topic(spark, dead_letters),
        process_batch,
        "remediation",
        progress,
        every,
        [dead_letters],
    )


def read_recovered_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per replayed event, with its envelope count and the fields repaired in its first envelope."""
    return (
        _ledger(spark, folder)
        .read()
        .groupBy(*RECOVERED_EVENT_KEY)
        .agg(
            F.min("seq").alias("first_seq"),
            F.count("*").alias("envelopes"),
            F.min_by("repaired_fields", "seq").alias("repaired_fields"),
        )
    )


def _ledger(spark: SparkSession, folder: str) -> AppendOnlyTable:
    return AppendOnlyTable(
        spark,
        f"{folder}/ledger",
        _LEDGER_SCHEMA,
        "event_date",
        key=["seq", *RECOVERED_EVENT_KEY],
    )
