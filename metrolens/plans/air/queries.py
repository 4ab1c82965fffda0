"""Queries on the air-quality feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from metrolens.functions.times import HOUR, period_start
from metrolens.operators import air
from metrolens.operators.readings import air_readings
from metrolens.sources.dataset import Dataset
from metrolens.sources.replay import TopicReplay
from metrolens.sources.scratch import scratch_path
from metrolens.streaming.air import (
    ADVISORY_FIELDS,
    read_advisories,
    read_advisory_log,
    read_distinct_readings,
    start_advisories,
    start_deduplication,
)
from metrolens.streaming.runner import finish

_DELIVERY_SECONDS = 12 * HOUR


def health_advisory_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the air feed into health advisories and return the latest state of each."""
    dataset = Dataset(spark, data_dir)
    run_dir = scratch_path(spark, "advisories")
    profile_csv = dataset.as_csv("zone_profile")
    finish(
        start_advisories(
            spark,
            dataset.path("air_quality"),
            profile_csv,
            f"{run_dir}/advisories",
            f"{run_dir}/progress",
        )
    )
    return read_advisories(spark, f"{run_dir}/advisories")


def advisory_update_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the advisory job on 12-hour batches, restarting for each, and return every published update."""
    dataset = Dataset(spark, data_dir)
    run_dir = scratch_path(spark, "advisory-log")
    profile_csv = dataset.as_csv("zone_profile")
    replay = TopicReplay.by_arrival(dataset.topic("air_quality"), _DELIVERY_SECONDS)
    for _ in replay:
        finish(
            start_advisories(
                spark,
                replay.topic,
                profile_csv,
                f"{run_dir}/log",
                f"{run_dir}/progress",
            )
        )
    return read_advisory_log(spark, f"{run_dir}/log").select(
        period_start("last_arrival", _DELIVERY_SECONDS).alias("delivery_start"),
        *("zone", "profile_line", "window_start", "rolling_avg_aqi", "readings"),
    )


def air_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the air feed in a streaming job and return the distinct readings."""
    source_path = Dataset(spark, data_dir).path("air_quality")
    run_dir = scratch_path(spark, "distinct-air")
    finish(
        start_deduplication(
            spark, source_path, f"{run_dir}/readings", f"{run_dir}/progress"
        )
    )
    return read_distinct_readings(spark, f"{run_dir}/readings")


def rolling_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's mean AQI over ten-minute windows that slide every minute."""
    return air.rolling_aqi(_load_air_readings(spark, data_dir))


def advisory_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute advisories from historical air readings, with the population and schools affected."""
    zone_profile = Dataset(spark, data_dir).table("zone_profile")
    return air.advisories(rolling_aqi(spark, data_dir), zone_profile).select(
        *ADVISORY_FIELDS
    )


def advisory_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping advisories into episodes and compute the duration and population exposure of each."""
    return air.advisory_episodes(
        rolling_aqi(spark, data_dir), Dataset(spark, data_dir).table("zone_profile")
    )


def pollution_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly pollution levels per zone, with trailing 24-hour means."""
    return air.pollution_trend(_load_air_readings(spark, data_dir))


def sensor_peer_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sensors that are biased high or low relative to the others in their zone."""
    return air.peer_bias(_load_air_readings(spark, data_dir))


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sensors that report identical values in consecutive readings."""
    return air.stuck_runs(_load_air_readings(spark, data_dir))


def _load_air_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return air_readings(Dataset(spark, data_dir).topic("air_quality"))
