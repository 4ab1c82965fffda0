"""Ward energy summaries: window updates are published to a live topic, and closed windows are archived."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from metrolens.functions.times import ISO_SECONDS, MINUTE, utc_date
from metrolens.jobs.energy_archive import EnergyArchive
from metrolens.operators.energy import (
    SUMMARY_FIELDS,
    SUMMARY_SCHEMA,
    aggregate_ward_windows,
)
from metrolens.operators.readings import METER_READING_FIELDS, parse_meter_readings
from metrolens.operators.relational import deduplicate_keep_last
from metrolens.sources.scratch import stage
from metrolens.sources.topics import (
    as_records,
    create_topic,
    generate_seq,
    publish,
    read_topic,
    stream_topic,
)
from metrolens.streaming.runner import (
    MicroBatch,
    run_with_noop_sink,
    start_job,
    start_queries,
    get_state_partition_settings,
)
from metrolens.streaming.watermarks import true_times, with_watermark

WATERMARK_DELAY_SECONDS = 45 * MINUTE
WATERMARK_DELAY = f"{WATERMARK_DELAY_SECONDS} seconds"


def start_energy_job(
    spark: SparkSession,
    source: str,
    summaries: str,
    archive: str,
    progress: str,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Start both queries, each with its own checkpoint. ``supervise`` stops both when either terminates."""
    outputs = {
        "live": (start_live_summaries, summaries),
        "archive": (start_archiving, archive),
    }
    return start_queries(
        start_query(spark, source, target, f"{progress}/{name}", every)
        for name, (start_query, target) in outputs.items()
    )


def start_live_summaries(
    spark: SparkSession,
    source: str,
    summaries: str,
    progress: str,
    every: str | None = None,
    lateness: str = WATERMARK_DELAY,
) -> StreamingQuery:
    """Publish each window's summary, keyed by ward, whenever it is updated."""
    create_topic(spark, summaries)

    def publish_batch(batch: MicroBatch) -> None:
        seq = generate_seq(spark, summaries, batch.writer)
        records = as_records(batch.rows, seq, F.col("ward_id"), build_summary_json())
        if not publish(records, summaries, batch.name):
            run_with_noop_sink(batch)

    windows = _windows(spark, source, lateness)
    return start_job(
        windows,
        publish_batch,
        "ward_summaries",
        progress,
        every,
        [source],
        "update",
        get_state_partition_settings(spark),
    )


def start_archiving(
    spark: SparkSession,
    source: str,
    archive: str,
    progress: str,
    every: str | None = None,
    lateness: str = WATERMARK_DELAY,
) -> StreamingQuery:
    """Append every window exactly once, when it closes, to Parquet partitioned by ward and date."""
    table = EnergyArchive(spark, archive)

    def append_batch(batch: MicroBatch) -> None:
        if (closed_windows := stage(batch.rows)).count:
            table.append(closed_windows.rows)

    windows = _windows(spark, source, lateness)
    return start_job(
        windows,
        append_batch,
        "ward_archive",
        progress,
        every,
        [source],
        "append",
        get_state_partition_settings(spark),
    )


def _windows(spark: SparkSession, source: str, lateness: str) -> DataFrame:
    readings = parse_meter_readings(stream_topic(spark, source)).select(
        *METER_READING_FIELDS
    )
    windows = true_times(
        aggregate_ward_windows(with_watermark(readings, lateness)),
        "window_start",
        "window_end",
    )
    return windows.withColumn("date", utc_date("window_start"))


def build_summary_json() -> Column:
    """Build the JSON payload for a window summary, with timestamps in whole seconds."""
    return F.to_json(
        F.struct(*SUMMARY_FIELDS), {"timestampFormat": ISO_SECONDS, "timeZone": "UTC"}
    )


def read_summaries(spark: SparkSession, summaries: str) -> DataFrame:
    """Return the latest summary for each ward and window."""
    records = read_topic(spark, summaries)
    updates = records.select(
        "seq", F.inline(F.array(F.from_json("payload", SUMMARY_SCHEMA)))
    )
    return deduplicate_keep_last(updates, ["ward_id", "window_start"]).select(
        *SUMMARY_FIELDS
    )


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    """Read the archived windows with all repairs applied."""
    return EnergyArchive(spark, archive).read()
