"""Command-line interface: ``python -m metrolens <command> --help``.

Each command is a function whose first parameter is the SparkSession; the remaining parameters become CLI options.
Returned streaming queries are run, and a returned DataFrame has its first rows printed.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import signal
import threading
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from metrolens.feeds import DEVICE_FEEDS, VALIDATED_FEEDS, Feed
from metrolens.functions.times import MICROS
from metrolens.jobs import meters, reports, routes
from metrolens.jobs.archive import RETENTION_DAYS, TopicArchive
from metrolens.jobs.energy_archive import EnergyArchive
from metrolens.operators import profiling
from metrolens.plans.catalog import discover_queries
from metrolens.session import build_session
from metrolens.sources.archives import Archive
from metrolens.sources.csv_files import read_timetable
from metrolens.sources.topics import read_topic
from metrolens.streaming import (
    air,
    energy,
    enrichment,
    fleet,
    incidents,
    ingest,
    readers,
    remediation,
    silence,
)
from metrolens.streaming.city import CitySettings, run_city
from metrolens.streaming.runner import finish, supervise

_LOG = logging.getLogger(__name__)


def run_query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> DataFrame | None:
    """Run a built-in query on a directory of tables, and show the result or write it to a new Parquet directory."""
    result = discover_queries()[name](spark, data_dir)
    return result if output is None else result.write.parquet(output)


def city(
    spark: SparkSession,
    bus_gps: str,
    air_quality: str,
    smart_meters: str,
    traffic_signals: str,
    route_changes: str,
    timetable_csv: str,
    zone_profile_csv: str,
    output: str,
    progress: str,
    every: str | None = None,
    end_of_input: bool = False,
) -> None:
    """Run validation, enrichment, energy summaries, advisories and incident detection together."""
    topics = bus_gps, air_quality, smart_meters, traffic_signals, route_changes
    run_city(
        spark,
        CitySettings(
            *topics,
            timetable_csv,
            zone_profile_csv,
            output,
            progress,
            every,
            end_of_input,
        ),
    )


def head(spark: SparkSession, source: str, records: int = 10) -> None:
    """Print the first records of a topic."""
    profiling.get_first_records(read_topic(spark, source), records).show(
        records, truncate=False
    )


def error_report(
    spark: SparkSession,
    dead_letters: str,
    output: str,
    duration: int = 300,
    start: datetime | None = None,
) -> DataFrame:
    """Write dead-letter error types as CSV, per window of ``duration`` seconds or for the window at ``start``."""
    dead_letters_df = read_topic(
        spark, dead_letters, start, start and start + timedelta(seconds=duration)
    )
    return reports.write_error_report(dead_letters_df, output, duration, start)


def lag_series(spark: SparkSession, offsets: str, output: str) -> DataFrame:
    """Write each consumer group's total lag over time as CSV, from a Parquet table of offset samples."""
    return reports.write_lag_series(spark.read.parquet(offsets), output)


def active_devices(
    spark: SparkSession, feed_name: str, source: str, folder: str
) -> DataFrame:
    """Store a feed's hourly device sketches, and estimate active device counts for all stored feeds."""
    return profiling.active_devices(
        reports.store_device_sketches({feed_name: read_topic(spark, source)}, folder)
    )


def route_table(
    spark: SparkSession, timetable_csv: str, changelog: str, folder: str
) -> DataFrame:
    """Upsert the timetable and changelog into the current routes table."""
    table = routes.RouteTable(spark, folder)
    table.load_timetable(read_timetable(spark, timetable_csv))
    table.apply_changes(read_topic(spark, changelog))
    return table.read()


def route_history(
    spark: SparkSession, timetable_csv: str, changelog: str, folder: str
) -> DataFrame:
    """Store the schedule history of every route."""
    return routes.store_route_history(
        read_timetable(spark, timetable_csv), read_topic(spark, changelog), folder
    )


def land_meters(spark: SparkSession, source: str, table: str, quarantine: str) -> None:
    """Load meter records into a typed landing table and quarantine invalid records."""
    meters.MeterLandingTable(spark, table, quarantine).load(read_topic(spark, source))


def merge_corrections(spark: SparkSession, source: str, folder: str) -> None:
    """Merge meter records into the corrected readings table."""
    meters.CorrectedReadings(spark, folder).merge(read_topic(spark, source))


def backfill_energy(
    spark: SparkSession, source: str, folder: str, since: datetime | None = None
) -> None:
    """Backfill the ward energy archive with late-arriving readings.

    The first backfill reads the whole topic. Later runs read records that arrived on or after the UTC date of ``since``.
    """
    archive = EnergyArchive(spark, folder)
    day_start = since and since.astimezone(UTC).replace(
        hour=0, minute=0, second=0, microsecond=0
    )
    archive.repair(
        read_topic(spark, source, day_start if archive.has_been_repaired else None)
    )
    _log_superseded_paths(archive.table)


def compact_energy(spark: SparkSession, folder: str, last_settled_date: date) -> None:
    """Compact small files in the ward energy archive, up to and including the given date."""
    archive = EnergyArchive(spark, folder)
    archive.compact(F.lit(last_settled_date))
    _log_superseded_paths(archive.table)


def archive_topics(
    spark: SparkSession,
    topic_name: list[str],
    source: list[str],
    folder: str,
    now: datetime | None = None,
) -> DataFrame:
    """Archive topics and expire records past their retention. ``now`` defaults to the latest arrival time."""
    archive = TopicArchive(spark, folder)
    archive.add(
        {
            name: read_topic(spark, location)
            for name, location in zip(topic_name, source, strict=True)
        }
    )
    report = archive.retention_report(
        archive.expire(now and round(now.timestamp() * MICROS))
    )
    _log_superseded_paths(archive.table)
    return report


def _log_superseded_paths(table: Archive) -> None:
    for path in table.superseded():
        _LOG.warning("written by an earlier run and no longer needed: %s", path)


COMMANDS: dict[str, Callable] = {
    "city": city,
    "ingest": ingest.start_ingest,
    "enrich": enrichment.start_enrichment,
    "enrich-as-of-arrival": enrichment.start_live_enrichment,
    "ward-energy": energy.start_energy_job,
    "advisories": air.start_advisories,
    "deduplicate-air": air.start_deduplication,
    "incidents": incidents.start_incident_detection,
    "bunching": incidents.start_strict_bunching,
    "notifications": incidents.start_notifications,
    "gridlock-aftermath": incidents.start_gridlock_aftermath,
    "bus-positions": fleet.start_position_table,
    "bus-runs": fleet.start_run_sessions,
    "silences": silence.start_silence_alerts,
    "read-traffic": readers.start_reader,
    "remediate": remediation.start_remediation,
    "publish-timetable": routes.publish_timetable,
    "route-table": route_table,
    "route-history": route_history,
    "land-meters": land_meters,
    "merge-corrections": merge_corrections,
    "backfill-energy": backfill_energy,
    "compact-energy": compact_energy,
    "archive": archive_topics,
    "error-report": error_report,
    "sample-lag": readers.sample_lag,
    "lag-series": lag_series,
    "active-devices": active_devices,
    "head": head,
    "query": run_query,
}


def _parse_utc_time(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _get_validated_feed(name: str) -> Feed:
    feeds = {feed.name: feed for feed in VALIDATED_FEEDS}
    if name not in feeds:
        raise argparse.ArgumentTypeError(f"choose from {', '.join(feeds)}")
    return feeds[name]


_ARGPARSE_OPTIONS = {
    "str": {"type": str},
    "list[str]": {"nargs": "+"},
    "int": {"type": int},
    "bool": {"action": "store_true"},
    "date": {"type": date.fromisoformat},
    "datetime": {"type": _parse_utc_time},
    "Feed": {"type": _get_validated_feed},
}
_HELP = {
    "end_of_input": "no more pings will ever come, so make the last checks of the routes that have gone quiet",
    "every": 'keep running, with a micro-batch at this interval, such as "10 seconds"; otherwise stop when up to date',
    "progress": "folder in which the job saves its progress, to resume from after a stop",
    "source": "input topic: a Parquet file or folder, or kafka://<brokers>/<topic>",
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="metrolens", description="City telemetry on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    choices = {
        "name": list(discover_queries()),
        "priority": readers.PRIORITIES,
        "topic_name": list(RETENTION_DAYS),
        "feed_name": [feed.name for feed in DEVICE_FEEDS],
    }
    subparsers.add_parser("queries", help="List the ready-made queries.")
    for name, handler in COMMANDS.items():
        description = inspect.getdoc(handler)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for param in list(inspect.signature(handler).parameters.values())[1:]:
            required = param.default is inspect.Parameter.empty
            subparser.add_argument(
                f"--{param.name.replace('_', '-')}",
                required=required,
                default=None if required else param.default,
                help=_HELP.get(param.name),
                **({"choices": choices[param.name]} if param.name in choices else {}),
                **_ARGPARSE_OPTIONS[param.annotation.removesuffix(" | None")],
            )
    return parser


def _stop_on_signal(spark: SparkSession) -> None:
    """Stop streaming queries on SIGINT or SIGTERM. Uses a new thread, as the interrupted one is already in a JVM call."""

    def stop_queries() -> None:
        for query in spark.streams.active:
            query.stop()

    for signal_number in (signal.SIGINT, signal.SIGTERM):
        signal.signal(
            signal_number, lambda *_: threading.Thread(target=stop_queries).start()
        )


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    if command == "queries":
        print(
            "\n".join(
                f"{name:30}{inspect.getdoc(query)}"
                for name, query in discover_queries().items()
            )
        )
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    spark = build_session(f"metrolens {command}")
    if options.get("every"):
        _stop_on_signal(spark)
    result = COMMANDS[command](spark, **options)
    if isinstance(result, DataFrame):
        result.show(truncate=False)
    elif result is not None:
        queries = [result] if isinstance(result, StreamingQuery) else result
        (supervise if options["every"] else finish)(*queries)
