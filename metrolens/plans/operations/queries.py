"""Queries on the platform's consumers and jobs."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from metrolens.feeds import DEVICE_FEEDS
from metrolens.functions.times import DAY, MICROS, period_number
from metrolens.jobs.archive import OUTPUT_RETENTION_DAYS, TopicArchive
from metrolens.jobs.reports import write_lag_series
from metrolens.operators import consumers
from metrolens.operators.relational import union_all
from metrolens.sources.dataset import Dataset
from metrolens.sources.folders import read_folder
from metrolens.sources.replay import TopicReplay
from metrolens.sources.scratch import scratch_path, stage
from metrolens.sources.topics import read_topic
from metrolens.streaming.city import CitySettings, count_output_records, run_city
from metrolens.streaming.energy import start_live_summaries
from metrolens.streaming.incidents import start_incident_detection
from metrolens.streaming.monitor import JobMonitor
from metrolens.streaming.readers import (
    PRIORITIES,
    read_consumption,
    read_lag_samples,
    sample_lag,
    start_reader,
)
from metrolens.streaming.runner import finish, start_queries


def consumer_lag_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each consumer group's total lag at every sample time as CSV."""
    return write_lag_series(
        _load_consumer_offsets(spark, data_dir), scratch_path(spark, "lag-series")
    )


def consumer_lag_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the lag of the high-priority and standard traffic consumer groups into one column each."""
    column_by_group = {"signals-high": "high_lag", "signals-standard": "standard_lag"}
    return consumers.pivot_lag_by_group(
        _load_consumer_offsets(spark, data_dir), column_by_group
    )


def consumer_lag_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each consumer group's mean, peak and final lag."""
    return consumers.lag_summary(_load_consumer_offsets(spark, data_dir))


def consumer_stalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find partitions where a consumer group's offset stopped advancing despite a backlog."""
    return consumers.detect_stalls(_load_consumer_offsets(spark, data_dir))


def consumer_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how long each consumer group needs to clear its lag at its recent rates."""
    return consumers.catch_up_times(_load_consumer_offsets(spark, data_dir))


def traffic_priority_readers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the traffic feed to both consumers in three batches. The standard one misses the second and catches up."""
    run_dir = scratch_path(spark, "readers")
    replay = TopicReplay.in_parts(
        Dataset(spark, data_dir).topic("traffic_signals"), parts=3
    )
    for remaining_batches in replay:
        active_priorities = ("high",) if remaining_batches == 1 else PRIORITIES
        queries = (
            start_reader(
                spark,
                priority,
                replay.topic,
                f"{run_dir}/consumed",
                f"{run_dir}/progress",
            )
            for priority in active_priorities
        )
        finish(*start_queries(queries))
    return read_consumption(spark, f"{run_dir}/consumed")


def reader_partition_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the traffic feed by day, and sample both consumers' lag when only the high-priority one has caught up."""
    records = Dataset(spark, data_dir).topic("traffic_signals")
    run_dir = scratch_path(spark, "reader-lag")
    daily_max_seqs = sorted(
        records.groupBy(period_number("arrived_at", DAY)).agg(F.max("seq")).collect()
    )
    replay = TopicReplay(
        records,
        F.coalesce(
            *(F.when(F.col("seq") <= max_seq, day) for day, max_seq in daily_max_seqs),
            F.lit(0),
        ),
    )
    paths = replay.topic, f"{run_dir}/consumed", f"{run_dir}/progress"
    for day, _ in daily_max_seqs:
        replay.deliver(day)
        finish(start_reader(spark, "high", *paths))
        midnight = datetime.fromtimestamp((day + 1) * DAY, UTC)
        sample_lag(
            spark, replay.topic, f"{run_dir}/progress", f"{run_dir}/samples", midnight
        )
        finish(start_reader(spark, "standard", *paths))
    return read_lag_samples(spark, f"{run_dir}/samples")


def city_jobs_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run validation, enrichment, summaries, advisories and incident detection together, and count output records."""
    return count_output_records(spark, _run_all_jobs(Dataset(spark, data_dir)))


def output_topic_retention(
    spark: SparkSession, data_dir: str, days_ahead: Sequence[int] = (0, 29, 89, 364)
) -> DataFrame:
    """Archive the four output topics and apply retention at each ``days_ahead`` offset from the latest feed arrival."""
    dataset = Dataset(spark, data_dir)
    settings = _run_all_jobs(dataset)
    archive = TopicArchive(spark, scratch_path(spark, "output-archive"))
    archive.add(
        {
            name: read_topic(spark, settings.output_of(name))
            for name in OUTPUT_RETENTION_DAYS
        }
    )
    feed_records = union_all(dataset.topic(feed.name) for feed in DEVICE_FEEDS)
    max_arrival_micros = feed_records.agg(
        F.coalesce(F.unix_micros(F.max("arrived_at")), F.lit(0))
    ).first()[0]
    topics = spark.range(1).select(
        F.explode(F.lit(list(OUTPUT_RETENTION_DAYS))).alias("topic")
    )

    def apply_retention(offset_days: int) -> DataFrame:
        by_day = union_all(
            [
                topics,
                archive.retention_report(
                    archive.expire(max_arrival_micros + offset_days * DAY * MICROS)
                ),
            ]
        )
        counts = (
            F.coalesce(F.sum(name), F.lit(0)).alias(name)
            for name in ("kept_records", "expired_records")
        )
        by_topic = by_day.groupBy("topic", F.lit(offset_days).alias("days_ahead"))
        return stage(
            by_topic.agg(*counts, F.min("oldest_kept_at").alias("oldest_kept_at"))
        ).rows

    return union_all(map(apply_retention, days_ahead))


def live_job_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a job on each of the four feeds, and sample its throughput, backlog and alert latency from start to end."""
    dataset = Dataset(spark, data_dir)
    run_dir = scratch_path(spark, "monitored")
    source_paths = (
        dataset.path("air_quality"),
        dataset.path("traffic_signals"),
        dataset.path("bus_gps"),
    )

    def start_jobs() -> Iterator[StreamingQuery]:
        yield from start_incident_detection(
            spark,
            *source_paths,
            f"{run_dir}/incidents",
            f"{run_dir}/detectors",
            end_of_input=True,
        )
        yield start_live_summaries(
            spark,
            dataset.path("smart_meters"),
            f"{run_dir}/summaries",
            f"{run_dir}/energy",
        )

    queries = start_queries(start_jobs())
    monitor = JobMonitor(spark, queries, f"{run_dir}/incidents")
    initial_snapshot = stage(monitor.snapshot()).rows
    finish(
        *queries, on_tick=lambda: monitor.check(f"{run_dir}/health", every_seconds=10)
    )
    return union_all(
        [
            initial_snapshot,
            read_folder(spark, f"{run_dir}/health", initial_snapshot.schema),
            stage(monitor.snapshot()).rows,
        ]
    )


def _run_all_jobs(dataset: Dataset) -> CitySettings:
    run_dir = scratch_path(dataset.spark, "city")
    settings = CitySettings(
        bus_gps=dataset.path("bus_gps"),
        air_quality=dataset.path("air_quality"),
        smart_meters=dataset.path("smart_meters"),
        traffic_signals=dataset.path("traffic_signals"),
        route_changes=dataset.path("route_changes"),
        timetable_csv=dataset.as_csv("route_schedule"),
        zone_profile_csv=dataset.as_csv("zone_profile"),
        output=f"{run_dir}/output",
        progress=f"{run_dir}/progress",
        end_of_input=True,
    )
    run_city(dataset.spark, settings)
    return settings


def _load_consumer_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).table("consumer_offsets")
