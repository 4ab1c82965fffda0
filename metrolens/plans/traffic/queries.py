"""Queries on the traffic-signal feed, including joins with air quality data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from metrolens.feeds import TRAFFIC_SIGNALS
from metrolens.operators import traffic, zones
from metrolens.operators.decoding import decode
from metrolens.operators.readings import air_readings, signal_readings
from metrolens.sources.dataset import Dataset
from metrolens.sources.scratch import scratch_path
from metrolens.streaming.incidents import read_post_alert_aqi, start_gridlock_aftermath
from metrolens.streaming.runner import finish


def json_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw traffic records into typed columns. A mistyped field becomes null without affecting the others."""
    decoded_df = decode(
        Dataset(spark, data_dir).topic("traffic_signals"), TRAFFIC_SIGNALS
    )
    return decoded_df.select(
        "seq", "well_formed", *TRAFFIC_SIGNALS.fields, "event_time"
    )


def gridlock_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each gridlock episode, from its first long wait until it clears."""
    return traffic.gridlock_episodes(_load_signal_readings(spark, data_dir))


def signal_wait_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of signal wait time per zone and hour of day."""
    return traffic.estimate_wait_quantiles(_load_signal_readings(spark, data_dir))


def junction_wait_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a regression of wait time on vehicle count for each junction."""
    return traffic.fit_wait_regressions(_load_signal_readings(spark, data_dir))


def gridlock_air_stream_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both feeds and join each gridlock alert to its zone's air quality over the next 30 minutes."""
    dataset = Dataset(spark, data_dir)
    run_dir = scratch_path(spark, "aftermath")
    sources = dataset.path("traffic_signals"), dataset.path("air_quality")
    finish(
        start_gridlock_aftermath(
            spark, *sources, f"{run_dir}/alerts", f"{run_dir}/progress"
        )
    )
    return read_post_alert_aqi(spark, f"{run_dir}/alerts")


def zone_situation_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the control room's hourly summary of air quality, traffic and alerts per zone."""
    dataset = Dataset(spark, data_dir)
    air_df = air_readings(dataset.topic("air_quality"))
    return zones.summarise_zones_hourly(
        air_df, _load_signal_readings(spark, data_dir), dataset.table("zone_profile")
    )


def traffic_air_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lagged correlation between traffic and air quality for each zone."""
    air_df = air_readings(Dataset(spark, data_dir).topic("air_quality"))
    return zones.compute_traffic_air_correlation(
        _load_signal_readings(spark, data_dir), air_df
    )


def _load_signal_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return signal_readings(Dataset(spark, data_dir).topic("traffic_signals"))
