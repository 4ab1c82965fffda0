"""Queries on bus movements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from metrolens.operators import network, proximity, service
from metrolens.operators.readings import parse_bus_pings
from metrolens.sources.dataset import Dataset
from metrolens.sources.scratch import scratch_path
from metrolens.streaming.fleet import (
    read_positions,
    read_runs,
    start_position_table,
    start_run_sessions,
)
from metrolens.streaming.runner import finish


def latest_bus_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the bus feed into a table of the latest position per bus and route."""
    source_path = Dataset(spark, data_dir).path("bus_gps")
    run_dir = scratch_path(spark, "positions")
    finish(
        start_position_table(
            spark, source_path, f"{run_dir}/table", f"{run_dir}/progress"
        )
    )
    return read_positions(spark, f"{run_dir}/table")


def bus_run_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise the bus stream into runs, with their duration, distance, speed and peak occupancy."""
    source_path = Dataset(spark, data_dir).path("bus_gps")
    run_dir = scratch_path(spark, "runs")
    finish(
        start_run_sessions(spark, source_path, f"{run_dir}/runs", f"{run_dir}/progress")
    )
    return read_runs(spark, f"{run_dir}/runs")


def bus_pair_proximity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each ping with the other buses on its route last seen within 200 metres."""
    return proximity.compute_pair_proximity(_load_bus_pings(spark, data_dir))


def bus_nearest_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance from each ping to the nearest active bus on the same route."""
    return proximity.compute_nearest_gaps(_load_bus_pings(spark, data_dir))


def gps_jump_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find impossible position jumps caused by faulty GPS receivers or two vehicles sharing an ID."""
    return service.find_position_jumps(_load_bus_pings(spark, data_dir))


def accident_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pings of all nearby buses around the time of each sudden stop."""
    return service.find_pings_near_sudden_stops(_load_bus_pings(spark, data_dir))


def bus_platoons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster closely spaced buses into platoons, per route and minute."""
    return network.find_platoons(_load_bus_pings(spark, data_dir))


def congestion_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge adjacent grid cells with low bus speeds into congestion regions."""
    return network.find_congestion_regions(_load_bus_pings(spark, data_dir))


def bus_stop_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer bus stop locations from the positions of stationary buses."""
    return network.infer_bus_stops(_load_bus_pings(spark, data_dir))


def stop_headways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute headway regularity and passenger wait time per route and stop."""
    return network.stop_headways(_load_bus_pings(spark, data_dir))


def hub_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute travel times to locations within a 15-minute ride of each district's busiest hub."""
    return network.compute_hub_travel_times(_load_bus_pings(spark, data_dir))


def _load_bus_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_bus_pings(Dataset(spark, data_dir).topic("bus_gps"))
