"""Zone-level aggregations that combine air-quality and traffic data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrolens.functions.times import (
    HOUR,
    MINUTE,
    period_number,
    period_start,
    add_seconds,
)
from metrolens.operators.air import current_zones, emergencies
from metrolens.operators.relational import union_all
from metrolens.operators.timeline import Timeline, greatest, total
from metrolens.operators.traffic import DEFAULT_GRIDLOCK, find_gridlock_triggers, waits
from metrolens.sources.scratch import stage

POST_ALERT_WINDOW_SECONDS = 30 * MINUTE


def _aggregate_hourly(df: DataFrame, **aggregates: Column) -> DataFrame:
    grouped = df.where("zone IS NOT NULL").groupBy(
        "zone", period_start("event_time", HOUR).alias("hour_start")
    )
    return grouped.agg(*(expr.alias(name) for name, expr in aggregates.items()))


def summarise_zones_hourly(
    air_readings: DataFrame, signal_readings: DataFrame, zone_profile: DataFrame
) -> DataFrame:
    """Aggregate air-quality, traffic and alert metrics for each zone and hour with an air or signal reading."""
    staged_air = stage(
        air_readings.select(
            "seq", "sensor_id", "zone", "event_time", "aqi", "arrived_at"
        )
    )
    staged_signals = stage(waits(signal_readings))
    hourly_dfs = [
        _aggregate_hourly(
            staged_air.rows, air_readings=F.count("*"), mean_aqi=F.avg("aqi")
        ),
        _aggregate_hourly(
            staged_signals.rows,
            signal_readings=F.count("*"),
            mean_wait_sec=F.avg("avg_wait_sec"),
        ),
        _aggregate_hourly(emergencies(staged_air.rows), emergencies=F.count("*")),
        _aggregate_hourly(
            find_gridlock_triggers(staged_signals, DEFAULT_GRIDLOCK),
            gridlocks=F.count("*"),
        ),
    ]
    metric_columns = [name for df in hourly_dfs for name in df.columns[2:]]
    return (
        union_all(hourly_dfs)
        .groupBy("zone", "hour_start")
        .agg(*(F.max(name).alias(name) for name in metric_columns))
        .fillna(0, ["air_readings", "signal_readings", "emergencies", "gridlocks"])
        .join(current_zones(zone_profile), "zone", "left")
        .select("zone", "hour_start", "zone_name", "population", *metric_columns)
    )


def compute_traffic_air_correlation(
    signal_readings: DataFrame,
    air_readings: DataFrame,
    max_lag_hours: int = 3,
    min_pairs: int = 6,
) -> DataFrame:
    """Compute the Pearson correlation between each zone's hourly mean wait and AQI 0 to ``max_lag_hours`` later."""

    def has_variance(column: str) -> Column:
        return F.round(F.min(column), 6) < F.round(F.max(column), 6)

    lagged_waits = (
        _aggregate_hourly(signal_readings, wait=F.avg("avg_wait_sec"))
        .withColumn("lag_hours", F.explode(F.sequence(F.lit(0), F.lit(max_lag_hours))))
        .withColumn(
            "hour_start",
            add_seconds("hour_start", F.col("lag_hours").cast("long") * HOUR),
        )
    )
    pearson = F.try_divide(
        F.covar_pop("wait", "aqi"), F.stddev_pop("wait") * F.stddev_pop("aqi")
    )
    return (
        lagged_waits.join(
            _aggregate_hourly(air_readings, aqi=F.avg("aqi")), ["zone", "hour_start"]
        )
        .groupBy("zone", "lag_hours")
        .agg(
            F.count("*").alias("pairs"),
            F.when(has_variance("wait") & has_variance("aqi"), pearson).alias(
                "correlation"
            ),
        )
        .where(F.col("pairs") >= min_pairs)
    )


def aggregate_aqi_by_event_time(air_readings: DataFrame) -> DataFrame:
    """Compute the reading count, AQI sum and peak AQI for each zone and event time."""
    return (
        air_readings.where("zone IS NOT NULL")
        .groupBy("zone", "event_time")
        .agg(
            F.min("seq").alias("seq"),
            F.count("*").alias("readings"),
            F.sum("aqi").alias("aqi_sum"),
            F.max("aqi").alias("aqi_peak"),
        )
    )


def aggregate_aqi_after_alerts(
    alerts: DataFrame,
    aqi_stats: DataFrame,
    window_seconds: int = POST_ALERT_WINDOW_SECONDS,
) -> DataFrame:
    """Compute the zone's reading count, mean AQI and peak AQI in the ``window_seconds`` after each gridlock alert.

    Zone is a low-cardinality join key, so a range join would pair every alert with thousands of readings. Instead,
    rows are bucketed into periods as long as the window. Each window spans the end of one period and the start of the
    next, so running aggregates in both directions cover it with two rows per alert. Both window bounds are inclusive.
    """
    start_role, reading_role, end_role = 0, 1, 2
    alert_columns = ["seq", "junction_id", "zone", "event_time"]
    boundaries = alerts.select(
        *alert_columns,
        F.explode(F.array(F.lit(start_role), F.lit(end_role))).alias("role"),
    )
    sort_time = F.when(
        F.col("role") == end_role, add_seconds("event_time", window_seconds)
    ).otherwise(F.col("event_time"))
    combined = union_all(
        [boundaries, aqi_stats.withColumn("role", F.lit(reading_role))]
    )
    bucketed = combined.withColumns(
        {"moment": sort_time, "period": period_number(sort_time, window_seconds)}
    )
    aggregates = {
        "count": total(F.col("readings")),
        "sum": total(F.col("aqi_sum")),
        "peak": greatest(F.col("aqi_peak")),
    }
    timeline = (
        Timeline.of(bucketed, ["zone", "period"], ["moment", "role", "seq"])
        .before(
            **{f"{name}_before": aggregate for name, aggregate in aggregates.items()}
        )
        .after(**{f"{name}_after": aggregate for name, aggregate in aggregates.items()})
    )

    def get_partial_aggregate(name: str) -> Column:
        return F.when(F.col("role") == start_role, F.col(f"{name}_after")).otherwise(
            F.col(f"{name}_before")
        )

    return (
        timeline.rows.where(F.col("role") != reading_role)
        .groupBy(*alert_columns)
        .agg(
            F.sum(get_partial_aggregate("count")).alias("air_readings"),
            F.try_divide(
                F.sum(get_partial_aggregate("sum")),
                F.sum(get_partial_aggregate("count")),
            ).alias("mean_aqi"),
            F.max(get_partial_aggregate("peak")).alias("peak_aqi"),
        )
    )
