"""Queries on the timetable, its changelog and the enrichment of bus records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from metrolens.feeds import BUS_GPS
from metrolens.jobs.routes import (
    RouteTable,
    publish_timetable,
    read_published_changelog,
    store_route_history,
)
from metrolens.operators import routes, service
from metrolens.operators.readings import parse_bus_pings
from metrolens.operators.validation import valid_records
from metrolens.sources.dataset import Dataset
from metrolens.sources.scratch import scratch_path
from metrolens.streaming.enrichment import (
    read_enriched,
    start_enrichment,
    start_live_enrichment,
)
from metrolens.streaming.runner import finish

_ENRICHED_COLUMNS = (
    *(
        "seq",
        "lookup_key",
        "bus_id",
        "route_id",
        "lat",
        "lon",
        "speed_kmh",
        "occupancy_pct",
        "event_time",
    ),
    *routes.SCHEDULE_COLUMNS,
    "schedule_match",
)


def route_schedule_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the timetable CSV to a keyed changelog and return the published records."""
    changelog_path = scratch_path(spark, "changelog")
    publish_timetable(
        spark, Dataset(spark, data_dir).as_csv("route_schedule"), changelog_path
    )
    return read_published_changelog(spark, changelog_path)


def route_table_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the timetable, upsert the changelog into it, and return each route's current row."""
    dataset = Dataset(spark, data_dir)
    table = RouteTable(spark, scratch_path(spark, "routes"))
    table.load_timetable(dataset.table("route_schedule"))
    table.apply_changes(dataset.topic("route_changes"))
    return table.read()


def route_schedule_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each route's schedule versions with their validity intervals (SCD Type 2)."""
    dataset = Dataset(spark, data_dir)
    output_path = scratch_path(spark, "route-history")
    return store_route_history(
        dataset.table("route_schedule"), dataset.topic("route_changes"), output_path
    )


def bus_ingest_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw bus records through validation and the route lookup, and return the enriched records."""
    dataset = Dataset(spark, data_dir)
    run_dir = scratch_path(spark, "enrichment")
    source_paths = (
        dataset.path("bus_gps"),
        dataset.as_csv("route_schedule"),
        dataset.path("route_changes"),
    )
    finish(
        start_enrichment(
            spark,
            *source_paths,
            f"{run_dir}/enriched",
            f"{run_dir}/dlq",
            f"{run_dir}/progress",
        )
    )
    return read_enriched(spark, f"{run_dir}/enriched").select(*_ENRICHED_COLUMNS)


def route_enrichment_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bus records and route changes, enriching each record with the schedule as of its arrival time."""
    dataset = Dataset(spark, data_dir)
    run_dir = scratch_path(spark, "live-enrichment")
    source_paths = (
        dataset.path("bus_gps"),
        dataset.as_csv("route_schedule"),
        dataset.path("route_changes"),
    )
    finish(
        start_live_enrichment(
            spark, *source_paths, f"{run_dir}/enriched", f"{run_dir}/progress"
        )
    )
    enriched = read_enriched(spark, f"{run_dir}/enriched")
    return enriched.select(
        "seq", "lookup_key", "change_seq", *routes.SCHEDULE_COLUMNS, "schedule_match"
    )


def route_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join valid historical bus records to each route's current schedule."""
    dataset = Dataset(spark, data_dir)
    records = valid_records(dataset.topic("bus_gps"), BUS_GPS)
    return routes.enrich(
        records, routes.build_schedule_lookup(_load_current_routes(dataset))
    ).select(*_ENRICHED_COLUMNS)


def route_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the timetable with the bus feed."""
    dataset = Dataset(spark, data_dir)
    return routes.coverage(
        valid_records(dataset.topic("bus_gps"), BUS_GPS), _load_route_versions(dataset)
    )


def route_service_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report bus count, speed and occupancy per route and hour."""
    dataset = Dataset(spark, data_dir)
    return service.aggregate_hourly_service(
        parse_bus_pings(dataset.topic("bus_gps")), _load_current_routes(dataset)
    )


def schedule_adherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each route's scheduled arrival with the nearest run end time for each day."""
    dataset = Dataset(spark, data_dir)
    return service.schedule_adherence(
        parse_bus_pings(dataset.topic("bus_gps")), _load_current_routes(dataset)
    )


def _load_route_versions(dataset: Dataset) -> DataFrame:
    return routes.union_route_versions(
        dataset.table("route_schedule"), dataset.topic("route_changes")
    )


def _load_current_routes(dataset: Dataset) -> DataFrame:
    return routes.current_routes(_load_route_versions(dataset))
