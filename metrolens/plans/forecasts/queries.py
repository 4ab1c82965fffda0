"""Queries that train a model on the feeds and apply it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from metrolens.models import air, buses, shapes, traffic
from metrolens.operators.readings import (
    air_readings,
    parse_bus_pings,
    parse_meter_readings,
    signal_readings,
)
from metrolens.sources.dataset import Dataset
from metrolens.sources.scratch import scratch_path
from metrolens.sources.tables import write_revision


def aqi_imputation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model to predict AQI from pollutant levels, and impute it for records where only AQI is missing."""
    return air.impute_aqi(
        Dataset(spark, data_dir).topic("air_quality"),
        scratch_path(spark, "index-model"),
    )


def zone_aqi_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each zone's air quality one hour ahead."""
    dataset = Dataset(spark, data_dir)
    readings = air_readings(dataset.topic("air_quality")), signal_readings(
        dataset.topic("traffic_signals")
    )
    return air.forecast_next_hour(*readings, scratch_path(spark, "air-forecast-model"))


def gridlock_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict whether a junction will raise a gridlock alert within its next five cycles."""
    readings = signal_readings(Dataset(spark, data_dir).topic("traffic_signals"))
    return traffic.gridlock_risk(readings, scratch_path(spark, "gridlock-model"))


def bus_eta_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a bus's travel time for its next kilometre."""
    return buses.predict_travel_time(
        parse_bus_pings(Dataset(spark, data_dir).topic("bus_gps")),
        scratch_path(spark, "eta-model"),
    )


def route_shape_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each route's path and stop sequence from noisy GPS traces."""
    return shapes.route_shapes(
        parse_bus_pings(Dataset(spark, data_dir).topic("bus_gps"))
    )
