"""Rolling averages, advisories, emergency alerts and sensor checks computed from air quality readings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metrolens.functions.times import (
    HOUR,
    MINUTE,
    period_number,
    period_start,
    add_seconds,
    truncate_to_millis,
)
from metrolens.operators.readings import all_not_null_sql
from metrolens.operators.relational import deduplicate_keep_last
from metrolens.operators.timeline import Timeline, greatest
from metrolens.sources.scratch import StagedTable

# City thresholds: a ten-minute mean AQI above 150 triggers an advisory; one reading above 300 triggers an emergency.
WINDOW_MINUTES = 10
ADVISORY_AQI = 150
ADVISORY_LEVEL = "UNHEALTHY"
EMERGENCY_AQI = 300

POLLUTANTS = ("pm25", "pm10", "no2")


def rolling_aqi(readings: DataFrame, minutes: int = WINDOW_MINUTES) -> DataFrame:
    """Compute the mean AQI and reading count per zone over sliding windows with a one-minute slide.

    Readings are pre-aggregated by zone and minute before being exploded into their windows.
    """
    per_minute = (
        readings.where("zone IS NOT NULL")
        .groupBy("zone", period_number("event_time", MINUTE).alias("minute"))
        .agg(F.sum("aqi").alias("aqi_sum"), F.count("*").alias("readings"))
    )
    exploded = per_minute.withColumn(
        "first_minute", F.explode(F.sequence(F.col("minute") - (minutes - 1), "minute"))
    )
    start = F.timestamp_seconds(F.col("first_minute") * MINUTE)
    return exploded.groupBy(
        "zone",
        start.alias("window_start"),
        add_seconds(start, minutes * MINUTE).alias("window_end"),
    ).agg(
        (F.sum("aqi_sum") / F.sum("readings")).alias("rolling_avg_aqi"),
        F.sum("readings").alias("readings"),
    )


def advisories(
    windows: DataFrame, zone_profile: DataFrame, threshold: float = ADVISORY_AQI
) -> DataFrame:
    """Return windows whose mean AQI is strictly above the threshold, with one row per matching zone profile row."""
    return (
        windows.where(F.col("rolling_avg_aqi") > threshold)
        .join(zone_profile.withColumnRenamed("line_no", "profile_line"), "zone")
        .withColumn("advisory_level", F.lit(ADVISORY_LEVEL))
    )


def current_zones(zone_profile: DataFrame) -> DataFrame:
    """Deduplicate the profile by zone, keeping the row with the highest ``line_no``."""
    return deduplicate_keep_last(zone_profile, ["zone"], by="line_no").drop("line_no")


def advisory_episodes(
    windows: DataFrame, zone_profile: DataFrame, threshold: float = ADVISORY_AQI
) -> DataFrame:
    """Merge each zone's overlapping or adjacent advisories into episodes and compute exposure in person-minutes."""
    zone_window = Window.partitionBy("zone").orderBy("window_start")
    is_new_episode = F.coalesce(
        F.col("window_start") > F.lag("window_end").over(zone_window), F.lit(True)
    )
    episodes = (
        windows.where(F.col("rolling_avg_aqi") > threshold)
        .withColumn("episode", F.count_if(is_new_episode).over(zone_window))
        .groupBy("zone", "episode")
        .agg(
            F.min("window_start").alias("episode_start"),
            F.max("window_end").alias("episode_end"),
            F.count("*").alias("advisories"),
            F.max("rolling_avg_aqi").alias("peak_avg_aqi"),
        )
        .drop("episode")
    )
    duration_minutes = period_number("episode_end", MINUTE) - period_number(
        "episode_start", MINUTE
    )
    return episodes.join(current_zones(zone_profile), "zone").select(
        *episodes.columns,
        "number_of_schools",
        (duration_minutes * F.col("population")).alias("person_minutes"),
    )


def emergency_candidates(
    readings: DataFrame, threshold: float = EMERGENCY_AQI
) -> DataFrame:
    """Return readings above the threshold that have a sensor ID, with event times truncated to milliseconds."""
    return readings.where(
        (F.col("aqi") > threshold) & F.col("sensor_id").isNotNull()
    ).select(
        "seq",
        "sensor_id",
        "zone",
        truncate_to_millis("event_time").alias("event_time"),
        "aqi",
        "arrived_at",
    )


def filter_in_order_candidates(
    candidates: DataFrame | StagedTable, arrival_order: Sequence[str] = ("seq",)
) -> DataFrame:
    """Keep candidates whose event time is later than that of every earlier arrival from the same sensor."""
    arrivals = Timeline.of(candidates, ["sensor_id"], arrival_order).before(
        last_alert=greatest(F.col("event_time"))
    )
    return arrivals.rows.where("last_alert IS NULL OR event_time > last_alert").drop(
        "last_alert"
    )


def emergencies(readings: DataFrame, threshold: float = EMERGENCY_AQI) -> DataFrame:
    """Return readings above the threshold that are newer than their sensor's last alert. Duplicates do not alert."""
    return filter_in_order_candidates(emergency_candidates(readings, threshold))


def pollution_trend(readings: DataFrame) -> DataFrame:
    """Compute hourly AQI per zone, with pollutant means over the last 24 clock hours and the AQI 24 hours earlier."""
    hourly = (
        readings.where("zone IS NOT NULL")
        .groupBy("zone", period_start("event_time", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("readings"),
            F.avg("aqi").alias("mean_aqi"),
            F.max("aqi").alias("peak_aqi"),
            *(F.sum(name).alias(name) for name in POLLUTANTS),
        )
        .withColumn("hour", period_number("hour_start", HOUR))
    )
    zone_window = Window.partitionBy("zone").orderBy("hour")

    def rolling_sum_24h(col_name: str) -> Column:
        return F.sum(col_name).over(zone_window.rangeBetween(-23, 0))

    return hourly.select(
        *("zone", "hour_start", "readings", "mean_aqi", "peak_aqi"),
        *(
            (rolling_sum_24h(name) / rolling_sum_24h("readings")).alias(f"{name}_24h")
            for name in POLLUTANTS
        ),
        F.max("mean_aqi")
        .over(zone_window.rangeBetween(-24, -24))
        .alias("previous_day_aqi"),
    )


def peer_bias(readings: DataFrame, min_sensors: int = 3) -> DataFrame:
    """Compute the average ratio of each sensor's hourly mean AQI to the exact median across its zone's sensors.

    Only hours with at least ``min_sensors`` sensors and a positive median are included.
    """
    hourly_means = (
        readings.where(all_not_null_sql("zone", "sensor_id"))
        .groupBy("zone", period_number("event_time", HOUR).alias("hour"), "sensor_id")
        .agg(F.avg("aqi").alias("level"))
    )
    sorted_means = Timeline.of(hourly_means, ["zone", "hour"], ["level", "sensor_id"])
    peers = sorted_means.with_middle("lower", "upper", of="sensors")
    zone_median = (F.col("lower") + F.col("upper")) / 2
    return (
        peers.rows.where((F.col("sensors") >= min_sensors) & (zone_median > 0))
        .groupBy("zone", "sensor_id")
        .agg(
            F.count("*").alias("hours_compared"),
            F.avg(F.col("level") / zone_median).alias("mean_ratio"),
        )
    )


def stuck_runs(readings: DataFrame, min_readings: int = 5) -> DataFrame:
    """Find runs of consecutive readings in which all four of a sensor's values are unchanged.

    Readings are deduplicated by sensor and event time, keeping the last arrival, so resends do not extend a run.
    """
    value_cols = [*POLLUTANTS, "aqi"]
    sensor_df = readings.where("sensor_id IS NOT NULL").select(
        "seq", "sensor_id", "event_time", *value_cols
    )
    timeline = Timeline.of(
        deduplicate_keep_last(sensor_df, ["sensor_id", "event_time"]).drop("seq"),
        ["sensor_id"],
        ["event_time"],
    )
    return (
        timeline.runs_of_equal("run", *value_cols)
        .rows.groupBy("sensor_id", "run")
        .agg(
            F.min("event_time").alias("stuck_from"),
            F.max("event_time").alias("stuck_until"),
            F.count("*").alias("readings"),
            F.max("aqi").alias("aqi"),
        )
        .where(F.col("readings") >= min_readings)
        .drop("run")
    )
