"""Queries that detect incidents or report on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolens.operators import air, bunching, incidents, traffic
from metrolens.operators.readings import air_readings, parse_bus_pings, signal_readings
from metrolens.sources.dataset import Dataset
from metrolens.sources.replay import TopicReplay
from metrolens.sources.scratch import scratch_path, stage
from metrolens.sources.topics import create_topic
from metrolens.streaming.incidents import (
    read_incidents,
    read_notifications,
    start_incident_detection,
    start_notifications,
    start_strict_bunching,
)
from metrolens.streaming.runner import finish


def aqi_emergency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect pollution emergencies in historical data: a sensor's new reading with AQI above 300."""
    return air.emergencies(
        air_readings(Dataset(spark, data_dir).topic("air_quality"))
    ).drop("arrived_at")


def traffic_gridlock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect gridlocks in historical data: a junction's third consecutive wait above 180 seconds."""
    return traffic.gridlocks(
        signal_readings(Dataset(spark, data_dir).topic("traffic_signals"))
    ).drop("arrived_at")


def bus_bunching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bunching in historical data: a pair of buses that stays within 200 metres for five minutes."""
    return bunching.bunching_alerts(
        parse_bus_pings(Dataset(spark, data_dir).topic("bus_gps"))
    ).drop("seq")


def incident_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of historical incidents of all three types."""
    dataset = Dataset(spark, data_dir)
    return _detect_historical_incidents(
        dataset, parse_bus_pings(dataset.topic("bus_gps"))
    ).drop("seq", "arrived_at", "route_id")


def incident_detection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the air, traffic and bus feeds through the detectors and return the published incidents."""
    topic_path = _run_streaming_detection(Dataset(spark, data_dir))
    return read_incidents(spark, topic_path).drop(
        "detected_at", "detection_latency_ms", "route_id"
    )


def incident_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream incidents into notifications, throttled to at most one per entity per 30 minutes."""
    topic_path = _run_streaming_detection(Dataset(spark, data_dir))
    run_dir = scratch_path(spark, "notifications")
    finish(
        start_notifications(spark, topic_path, f"{run_dir}/sent", f"{run_dir}/progress")
    )
    return read_notifications(spark, f"{run_dir}/sent")


def bus_bunching_late_drop(
    spark: SparkSession, data_dir: str, num_batches: int = 3
) -> DataFrame:
    """Detect bunching as a live job would, restarting for each batch and dropping pings over 30 seconds late."""
    run_dir = scratch_path(spark, "live-bunching")
    create_topic(spark, f"{run_dir}/incidents")
    replay = TopicReplay.in_parts(
        Dataset(spark, data_dir).topic("bus_gps"), num_batches
    )
    for remaining_batches in replay:
        output_paths = f"{run_dir}/incidents", f"{run_dir}/progress"
        finish(
            start_strict_bunching(
                spark, replay.topic, *output_paths, end_of_input=not remaining_batches
            )
        )
    return read_incidents(spark, f"{run_dir}/incidents").select(
        *bunching.PAIR_KEY, "event_time", "distance_metres"
    )


def checkpoint_resume(
    spark: SparkSession, data_dir: str, num_batches: int = 3
) -> DataFrame:
    """Run all three detectors as a scheduled job would, resuming from checkpoints for each batch."""
    dataset = Dataset(spark, data_dir)
    run_dir = scratch_path(spark, "resumed")
    replays = [
        TopicReplay.in_parts(dataset.topic(feed), num_batches)
        for feed in ("air_quality", "traffic_signals", "bus_gps")
    ]
    paths = (
        *(replay.topic for replay in replays),
        f"{run_dir}/incidents",
        f"{run_dir}/progress",
    )
    for batch_index in range(num_batches):
        for replay in replays:
            replay.deliver(batch_index)
        finish(
            *start_incident_detection(
                spark, *paths, end_of_input=batch_index == num_batches - 1
            )
        )
    published_incidents = read_incidents(spark, f"{run_dir}/incidents")
    return published_incidents.select(
        "incident_type", "entity_id", "zone", "event_time", "aqi", "avg_wait_sec"
    )


def incident_latency_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the detection latency caused by the feeds themselves."""
    detections = _load_incidents_with_detection_time(Dataset(spark, data_dir))
    return detections.select(
        "incident_type",
        "entity_id",
        "event_time",
        "detected_at",
        "detection_latency_ms",
    )


def incident_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the incident topic's payloads from historical data, using the earliest possible detection times."""
    payload_exprs = (
        F.when(
            F.col("incident_type") == incident_type,
            incidents.build_incident_json(incident_type),
        )
        for incident_type in incidents.DETAIL_FIELDS
    )
    return _load_incidents_with_detection_time(Dataset(spark, data_dir)).select(
        "incident_type", F.coalesce(*payload_exprs).alias("payload")
    )


def incident_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the sensors, junctions and routes that raise the most incidents each day."""
    return incidents.rank_hotspots(incident_union(spark, data_dir))


def _detect_historical_incidents(dataset: Dataset, pings: DataFrame) -> DataFrame:
    readings = air_readings(dataset.topic("air_quality")), signal_readings(
        dataset.topic("traffic_signals")
    )
    return incidents.all_incidents(*readings, pings)


def _load_incidents_with_detection_time(dataset: Dataset) -> DataFrame:
    required_columns = (
        "seq",
        "route_id",
        "bus_id",
        "event_time",
        "lat",
        "lon",
        "arrived_at",
    )
    pings = stage(
        parse_bus_pings(dataset.topic("bus_gps")).select(*required_columns)
    ).rows
    return incidents.add_earliest_detection_time(
        _detect_historical_incidents(dataset, pings), pings
    )


def _run_streaming_detection(dataset: Dataset) -> str:
    """Run the detectors over the feeds' backlog and return the path of the incident topic."""
    run_dir = scratch_path(dataset.spark, "incidents")
    source_paths = (
        dataset.path("air_quality"),
        dataset.path("traffic_signals"),
        dataset.path("bus_gps"),
    )
    finish(
        *start_incident_detection(
            dataset.spark,
            *source_paths,
            f"{run_dir}/incidents",
            f"{run_dir}/progress",
            end_of_input=True,
        )
    )
    return f"{run_dir}/incidents"
