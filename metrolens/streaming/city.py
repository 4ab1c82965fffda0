"""Orchestration of the city's core streaming jobs from a single configuration."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from metrolens.feeds import AIR_QUALITY, BUS_GPS
from metrolens.operators.relational import union_all
from metrolens.sources.topics import read_topic
from metrolens.streaming.air import read_advisories, start_advisories
from metrolens.streaming.energy import read_summaries, start_energy_job
from metrolens.streaming.enrichment import start_enrichment
from metrolens.streaming.incidents import start_incident_detection
from metrolens.streaming.ingest import start_ingest
from metrolens.streaming.monitor import JobMonitor
from metrolens.streaming.runner import finish, start_queries, supervise


@dataclass(frozen=True)
class CitySettings:
    """Paths of the raw topics and the two CSV files, and the output and checkpoint roots shared by all jobs."""

    bus_gps: str
    air_quality: str
    smart_meters: str
    traffic_signals: str
    route_changes: str
    timetable_csv: str
    zone_profile_csv: str
    output: str
    progress: str
    every: str | None = None
    end_of_input: bool = False

    def output_of(self, name: str) -> str:
        return f"{self.output}/{name}"

    def progress_of(self, job_name: str) -> str:
        return f"{self.progress}/{job_name}"


def run_city(spark: SparkSession, settings: CitySettings) -> None:
    """Run all jobs. In live mode, they run concurrently under a monitor until one terminates.

    Validation processes its backlog first, so that downstream jobs do not treat those records as late.
    """
    finish(*start_queries(_start_validation_jobs(spark, replace(settings, every=None))))
    if settings.every is None:
        finish(*start_queries(_start_analysis_jobs(spark, settings)))
        return
    queries = start_queries(
        chain(
            _start_validation_jobs(spark, settings),
            _start_analysis_jobs(spark, settings),
        )
    )
    monitor = JobMonitor(spark, queries, settings.output_of("incidents"))
    supervise(*queries, on_tick=lambda: monitor.check(settings.output_of("job_health")))


def _start_validation_jobs(
    spark: SparkSession, settings: CitySettings
) -> Iterator[StreamingQuery]:
    for feed, source in (
        (BUS_GPS, settings.bus_gps),
        (AIR_QUALITY, settings.air_quality),
    ):
        clean_topic = settings.output_of(feed.name)
        checkpoint_dir = settings.progress_of(feed.name)
        yield start_ingest(
            spark,
            feed,
            source,
            clean_topic,
            settings.output_of("dlq"),
            checkpoint_dir,
            settings.every,
        )


def _start_analysis_jobs(
    spark: SparkSession, settings: CitySettings
) -> Iterator[StreamingQuery]:
    output_path = settings.output_of
    checkpoint_path = settings.progress_of
    trigger_interval = settings.every
    air_topic = output_path(AIR_QUALITY.name)
    bus_topic = output_path(BUS_GPS.name)
    source_topics = air_topic, settings.traffic_signals, bus_topic
    yield from start_incident_detection(
        spark,
        *source_topics,
        output_path("incidents"),
        checkpoint_path("incidents"),
        trigger_interval,
        end_of_input=settings.end_of_input,
    )
    yield start_enrichment(
        spark,
        bus_topic,
        settings.timetable_csv,
        settings.route_changes,
        output_path("bus_gps_enriched"),
        dead_letters=None,
        progress=checkpoint_path("enrichment"),
        every=trigger_interval,
    )
    yield start_advisories(
        spark,
        air_topic,
        settings.zone_profile_csv,
        output_path("health_advisories"),
        checkpoint_path("advisories"),
        trigger_interval,
    )
    yield from start_energy_job(
        spark,
        settings.smart_meters,
        output_path("ward_energy_summary"),
        output_path("ward_energy_archive"),
        checkpoint_path("energy"),
        trigger_interval,
    )


def count_output_records(spark: SparkSession, settings: CitySettings) -> DataFrame:
    """Count the records in each output. A window that was published several times counts once."""
    topics = ("air_quality", "bus_gps", "dlq", "bus_gps_enriched", "incidents")
    outputs = {name: read_topic(spark, settings.output_of(name)) for name in topics}
    outputs["ward_energy_summary"] = read_summaries(
        spark, settings.output_of("ward_energy_summary")
    )
    outputs["health_advisories"] = read_advisories(
        spark, settings.output_of("health_advisories")
    )
    return union_all(
        df.agg(F.lit(name).alias("output_name"), F.count("*").alias("records"))
        for name, df in outputs.items()
    )
