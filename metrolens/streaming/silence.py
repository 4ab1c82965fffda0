"""Inactivity alerts for meters and air sensors that have stopped sending valid readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from metrolens.feeds import AIR_QUALITY, SMART_METERS, Feed
from metrolens.functions.times import HOUR, MICROS
from metrolens.operators.readings import air_readings, parse_meter_readings
from metrolens.operators.relational import find_inactivity_gaps, union_all
from metrolens.sources.folders import append_idempotent, read_folder
from metrolens.sources.scratch import stage
from metrolens.sources.topics import stream_topic
from metrolens.streaming.runner import StateStore, MicroBatch, start_job

INACTIVITY_TIMEOUT_SECONDS = 2 * HOUR

_DEVICE_KEYS = ["feed", "device_id"]
_ALERT_SCHEMA = "feed STRING, device_id STRING, last_seen TIMESTAMP, resumed_at TIMESTAMP, withdrawn BOOLEAN"
_FEED_NAMES = (SMART_METERS.name, AIR_QUALITY.name)


def start_silence_alerts(
    spark: SparkSession,
    meters: str,
    air: str,
    folder: str,
    progress: str,
    every: str | None = None,
    seconds: int = INACTIVITY_TIMEOUT_SECONDS,
) -> StreamingQuery:
    """Alert when a feed's event time is more than ``seconds`` past a device's last reading, and again when it resumes.

    If late readings show that the device was active, its alert is emitted again as ``withdrawn``. Late readings older
    than the device's last known reading are ignored.
    """
    state_store = StateStore(
        spark,
        progress,
        devices="feed STRING, device_id STRING, known_at TIMESTAMP, alerted BOOLEAN",
    )

    def process_batch(batch: MicroBatch) -> None:
        state_df = state_store.recall(batch)["devices"]
        heartbeats_df = batch.rows.unionByName(
            state_df.selectExpr(*_DEVICE_KEYS, "known_at AS event_time")
        )
        last_seen_micros = F.unix_micros("last_seen")
        staged_gaps = stage(
            find_inactivity_gaps(heartbeats_df, _DEVICE_KEYS, seconds)
            .join(state_df, _DEVICE_KEYS, "left")
            .where("coalesce(last_seen >= known_at, true)"),
            **{
                name: F.max(F.when(F.col("feed") == name, last_seen_micros))
                for name in _FEED_NAMES
            },
        )
        feed_max_micros = F.coalesce(
            *(
                F.when(F.col("feed") == name, staged_gaps.measures[name]).cast("long")
                for name in _FEED_NAMES
            )
        )
        is_timed_out = feed_max_micros - last_seen_micros > seconds * MICROS
        has_resumed = F.col("resumed_at").isNotNull()
        updates_df = staged_gaps.rows.where(
            has_resumed
            | (is_timed_out & F.expr("(alerted AND last_seen = known_at) IS NOT TRUE"))
        )
        previous_alerts_df = state_df.where("alerted").selectExpr(
            *_DEVICE_KEYS, "known_at AS last_seen", "true AS withdrawn"
        )
        withdrawn_df = previous_alerts_df.join(
            staged_gaps.rows, [*_DEVICE_KEYS, "last_seen"], "left_anti"
        )
        alerts_df = updates_df.selectExpr(
            *_DEVICE_KEYS, "last_seen", "resumed_at", "false AS withdrawn"
        )
        append_idempotent(union_all([alerts_df, withdrawn_df]), folder, batch.name)
        new_state_df = staged_gaps.rows.where(~has_resumed).withColumns(
            {"known_at": F.col("last_seen"), "alerted": is_timed_out}
        )
        state_store.keep(batch, devices=new_state_df)

    meter_heartbeats_df = _extract_heartbeats(
        parse_meter_readings(stream_topic(spark, meters)), SMART_METERS
    )
    sensor_heartbeats_df = _extract_heartbeats(
        air_readings(stream_topic(spark, air)), AIR_QUALITY
    )
    return start_job(
        meter_heartbeats_df.unionByName(sensor_heartbeats_df),
        process_batch,
        "silence_alerts",
        progress,
        every,
        [meters, air],
    )


def _extract_heartbeats(readings_df: DataFrame, feed: Feed) -> DataFrame:
    identified_df = readings_df.where(F.col(feed.device).isNotNull())
    return identified_df.select(
        F.lit(feed.name).alias("feed"),
        F.col(feed.device).alias("device_id"),
        "event_time",
    )


def read_inactivity_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per inactivity gap. ``resumed_at`` is null while the device is still inactive."""
    grouped_alerts = read_folder(spark, folder, _ALERT_SCHEMA).groupBy(
        *_DEVICE_KEYS, "last_seen"
    )
    gaps_df = grouped_alerts.agg(
        F.max("resumed_at").alias("resumed_at"),
        F.bool_or("withdrawn").alias("withdrawn"),
    )
    return gaps_df.where("withdrawn IS NOT TRUE").drop("withdrawn")
