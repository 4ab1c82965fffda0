"""Air quality index (AQI) models. The last day with a reading is held out and never used for training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metrolens.feeds import AIR_QUALITY
from metrolens.functions.times import HOUR, period_number
from metrolens.models.fitting import Regression, clamp, day_start, latest_day
from metrolens.operators.air import POLLUTANTS
from metrolens.operators.relational import union_all
from metrolens.operators.validation import validate
from metrolens.sources.scratch import stage

MAX_AQI = 500.0

# AQI grows sublinearly with concentration, and saturates well before a concentration of 1,000.
AQI_FROM_POLLUTANTS = Regression(
    features=[
        template.format(f"least({name}, 1000)")
        for name in POLLUTANTS
        for template in ("{}", "sqrt({})")
    ],
    label="aqi",
)

# Levels are log-scaled, so the model predicts a relative change and defaults to no change when it has no signal.
NEXT_HOUR_CHANGE = Regression(
    features=[
        "last_hour.late_level - last_hour.level",
        "last_hour.final_level - last_hour.level",
        "last_hour.sensor_level - last_hour.level",
        "coalesce(last_hour.level - level_before, 0)",
        "last_hour.level - usual_level",
        "coalesce(last_hour.wait_level - usual_wait_level, 0)",
    ],
    label="level - last_hour.level",
    ridge=0.005,
)


def impute_aqi(records: DataFrame, model_folder: str) -> DataFrame:
    """Predict AQI from pollutants for the held-out day (``test``) and for rows where it is null (``imputed``)."""
    only_aqi_missing = F.col("errors.error_type") == F.array(F.lit("NULL_AQI"))
    usable_df = validate(records, AIR_QUALITY).where(
        (F.size("errors") == 0) | only_aqi_missing
    )
    has_aqi = F.col("aqi").isNotNull()
    staged = stage(
        usable_df.select("seq", "event_time", "aqi", *POLLUTANTS),
        day=latest_day(F.when(has_aqi, F.col("event_time"))),
    )
    is_train = has_aqi & (F.col("event_time") < day_start(staged.measures["day"]))
    AQI_FROM_POLLUTANTS.fit(staged.rows.where(is_train), model_folder)
    return AQI_FROM_POLLUTANTS.predict(
        staged.rows.where(~is_train), model_folder
    ).select(
        "seq",
        F.when(has_aqi, "test").otherwise("imputed").alias("role"),
        "aqi",
        clamp(F.col("prediction"), 0.0, MAX_AQI).alias("predicted_aqi"),
    )


def forecast_next_hour(
    air_readings: DataFrame, signal_readings: DataFrame, model_folder: str
) -> DataFrame:
    """Forecast each zone's mean AQI for every hour of the held-out day, using the preceding hours."""
    zone_window = Window.partitionBy("zone").orderBy("hour")

    def aggregate_lagged(aggregate: Column, max_lag: int, min_lag: int) -> Column:
        return aggregate.over(zone_window.rangeBetween(-max_lag, -min_lag))

    hourly_metrics = F.struct(
        "aqi", "level", "late_level", "final_level", "sensor_level", "wait_level"
    )
    features_df = _hourly_zone_features(air_readings, signal_readings).select(
        *("zone", "aqi", "level"),
        F.timestamp_seconds(F.col("hour") * HOUR).alias("hour_start"),
        aggregate_lagged(F.first(hourly_metrics), 1, 1).alias("last_hour"),
        aggregate_lagged(F.first("level"), 2, 2).alias("level_before"),
        aggregate_lagged(F.avg("level"), 48, 1).alias("usual_level"),
        aggregate_lagged(F.avg("wait_level"), 48, 1).alias("usual_wait_level"),
    )
    staged = stage(features_df.where("aqi IS NOT NULL"), day=latest_day("hour_start"))
    examples = staged.rows.where("zone IS NOT NULL AND last_hour.aqi IS NOT NULL")
    is_train = F.col("hour_start") < day_start(staged.measures["day"])
    NEXT_HOUR_CHANGE.fit(examples.where(is_train), model_folder)
    return NEXT_HOUR_CHANGE.predict(examples.where(~is_train), model_folder).select(
        "zone",
        "hour_start",
        F.col("aqi").alias("actual_aqi"),
        F.col("last_hour.aqi").alias("previous_aqi"),
        clamp(
            F.expr("expm1(last_hour.level + coalesce(prediction, 0))"), 0.0, MAX_AQI
        ).alias("predicted_aqi"),
    )


def _hourly_zone_features(
    air_readings: DataFrame, signal_readings: DataFrame
) -> DataFrame:
    """Aggregate per zone and hour: mean AQI, log AQI weighted by reading, sensor or recency, and log signal wait."""
    zone_hour = ["zone", period_number("event_time", HOUR).alias("hour")]
    recency_weight = F.exp(3 * F.pmod(F.unix_seconds("event_time"), HOUR) / HOUR)
    sensor_stats = air_readings.groupBy(*zone_hour, "sensor_id").agg(
        F.count("*").alias("readings"),
        F.sum("aqi").alias("aqi_sum"),
        F.sum(recency_weight).alias("recency"),
        F.sum(recency_weight * F.col("aqi")).alias("recent_sum"),
        F.max_by("aqi", F.struct("event_time", "seq")).alias("final_aqi"),
    )
    grouped_waits = signal_readings.where(
        F.col("avg_wait_sec").between(0, HOUR)
    ).groupBy(*zone_hour)
    return (
        union_all(
            [sensor_stats, grouped_waits.agg(F.avg("avg_wait_sec").alias("wait"))]
        )
        .groupBy("zone", "hour")
        .agg(
            F.expr("sum(aqi_sum) / sum(readings) AS aqi"),
            F.expr("log1p(sum(aqi_sum) / sum(readings)) AS level"),
            F.expr("log1p(sum(recent_sum) / sum(recency)) AS late_level"),
            F.expr("log1p(avg(final_aqi)) AS final_level"),
            F.expr("log1p(avg(aqi_sum / readings)) AS sensor_level"),
            F.expr("log1p(max(wait)) AS wait_level"),
        )
    )
