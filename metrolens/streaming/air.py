"""Streaming jobs for the air quality feed: health advisories and deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from metrolens.functions.times import ISO_MILLIS
from metrolens.operators.air import POLLUTANTS, WINDOW_MINUTES, advisories
from metrolens.operators.readings import air_readings
from metrolens.operators.relational import deduplicate_keep_last
from metrolens.sources.csv_files import read_zone_profile
from metrolens.sources.folders import append_idempotent, read_folder
from metrolens.sources.topics import (
    RECORD_SCHEMA,
    as_records,
    create_topic,
    generate_seq,
    publish,
    stream_topic,
)
from metrolens.streaming.runner import (
    ROCKSDB_STATE_SETTINGS,
    MicroBatch,
    run_with_noop_sink,
    start_job,
    get_state_partition_settings,
)
from metrolens.streaming.watermarks import true_times, with_watermark

WATERMARK_DELAY = "20 minutes"
ADVISORY_FIELDS = {
    "zone": "STRING",
    "profile_line": "BIGINT",
    "zone_name": "STRING",
    "population": "INT",
    "number_of_schools": "INT",
    "window_start": "TIMESTAMP",
    "window_end": "TIMESTAMP",
    "rolling_avg_aqi": "DOUBLE",
    "readings": "BIGINT",
    "advisory_level": "STRING",
}
_READING_SCHEMA = "sensor_id STRING, zone STRING, event_time TIMESTAMP, pm25 DOUBLE, pm10 DOUBLE, no2 DOUBLE, aqi DOUBLE"


def start_advisories(
    spark: SparkSession,
    source: str,
    zone_profile_csv: str,
    topic: str,
    progress: str,
    every: str | None = None,
    lateness: str = WATERMARK_DELAY,
) -> StreamingQuery:
    """Publish an advisory, keyed by zone, for each window update with an unhealthy mean AQI. Nothing is retracted."""
    create_topic(spark, topic)
    zone_profile = read_zone_profile(spark, zone_profile_csv)
    readings = air_readings(stream_topic(spark, source)).where("zone IS NOT NULL")
    windows = (
        with_watermark(
            readings.select("zone", "event_time", "aqi", "arrived_at"), lateness
        )
        .groupBy(
            "zone", F.window("event_time", f"{WINDOW_MINUTES} minutes", "1 minute")
        )
        .agg(
            F.avg("aqi").alias("rolling_avg_aqi"),
            F.count("*").alias("readings"),
            F.max("arrived_at").alias("last_arrival"),
        )
        .withColumns(
            {"window_start": F.col("window.start"), "window_end": F.col("window.end")}
        )
        .transform(true_times, "window_start", "window_end")
    )

    def publish_batch(batch: MicroBatch) -> None:
        payload = F.to_json(
            F.struct(*ADVISORY_FIELDS),
            {"timestampFormat": ISO_MILLIS, "timeZone": "UTC"},
        )
        unhealthy_windows = advisories(batch.rows, zone_profile)
        seq = generate_seq(spark, topic, batch.writer)
        records = as_records(
            unhealthy_windows, seq, F.col("zone"), payload, "last_arrival"
        )
        if not publish(records, topic, batch.name):
            run_with_noop_sink(batch)

    return start_job(
        windows,
        publish_batch,
        "health_advisories",
        progress,
        every,
        [source],
        "update",
        get_state_partition_settings(spark),
    )


def read_advisory_log(spark: SparkSession, folder: str) -> DataFrame:
    """Read every published advisory update. ``last_arrival`` is the latest arrival time among its readings."""
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in ADVISORY_FIELDS.items()
    )
    records = read_folder(spark, folder, f"{RECORD_SCHEMA}, last_arrival TIMESTAMP")
    return records.select(
        "seq", "last_arrival", F.inline(F.array(F.from_json("payload", schema)))
    )


def read_advisories(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest advisory for each profile line and window."""
    return deduplicate_keep_last(
        read_advisory_log(spark, folder), ["profile_line", "window_start"]
    ).select(*ADVISORY_FIELDS)


def start_deduplication(
    spark: SparkSession,
    source: str,
    folder: str,
    progress: str,
    every: str | None = None,
    lateness: str | None = None,
) -> StreamingQuery:
    """Deduplicate air readings and append them to a Parquet folder, however far apart the duplicates arrive.

    By default, state is kept on disk indefinitely. Set ``lateness``, such as ``"90 days"``, to add a watermark that
    evicts older state and drops readings that arrive later than that.
    """
    records = stream_topic(spark, source, divisible=lateness is None)
    readings = air_readings(records).select(
        "sensor_id", "zone", "event_time", *POLLUTANTS, "aqi"
    )
    # Streaming dropDuplicates shuffles all duplicates to one task. Partial aggregation merges them before the shuffle.
    new_readings = (
        (with_watermark(readings, lateness) if lateness else readings)
        .withColumn("batch_time", F.current_timestamp())
        .groupBy(*readings.columns)
        .agg(F.min("batch_time").alias("first_seen"))
        .where(F.col("first_seen") == F.current_timestamp())
        .drop("first_seen")
    )

    def append_batch(batch: MicroBatch) -> None:
        if not append_idempotent(
            true_times(batch.rows, "event_time") if lateness else batch.rows,
            folder,
            batch.name,
        ):
            run_with_noop_sink(batch)

    state_settings = ROCKSDB_STATE_SETTINGS | get_state_partition_settings(spark)
    return start_job(
        new_readings,
        append_batch,
        "air_deduplication",
        progress,
        every,
        [source],
        "update",
        state_settings,
    )


def read_distinct_readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_folder(spark, folder, _READING_SCHEMA)
