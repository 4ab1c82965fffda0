"""Platform monitoring reports. Each function writes a report and returns the persisted result."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame

from metrolens.feeds import DEVICE_FEEDS
from metrolens.operators import profiling
from metrolens.operators.consumers import lag_totals
from metrolens.operators.dead_letters import REPORT_SECONDS, error_report
from metrolens.operators.relational import union_all
from metrolens.sources.csv_files import read_csv, write_csv
from metrolens.sources.tables import write_revision


def write_error_report(
    dead_letters: DataFrame,
    folder: str,
    seconds: int = REPORT_SECONDS,
    start: datetime | None = None,
) -> DataFrame:
    """Write the error type distribution as CSV, for every window or only the one beginning at ``start``."""
    if seconds <= 0:
        raise ValueError(f"a period must last at least one second, got {seconds}")
    return _read_back_report(
        error_report(dead_letters, seconds, start).orderBy("window_start", "row_no"),
        folder,
    )


def write_lag_series(offsets: DataFrame, folder: str) -> DataFrame:
    """Write each reader group's total lag over time as CSV with the header ``timestamp_utc,group,total_lag``."""
    series = lag_totals(offsets).orderBy("sampled_at", "consumer_group")
    return _read_back_report(
        series.toDF("timestamp_utc", "group", "total_lag"), folder
    ).toDF(*series.columns)


def store_device_sketches(
    feed_records: Mapping[str, DataFrame], folder: str
) -> DataFrame:
    """Store hourly device sketches for the given feeds, preserving existing sketches for other feeds."""
    feeds = [feed for feed in DEVICE_FEEDS if feed.name in feed_records]
    events = union_all(
        profiling.extract_event_times(feed_records[feed.name], feed) for feed in feeds
    )
    return write_revision(
        profiling.build_hourly_device_sketches(events), folder, partition_by=["feed"]
    )


def _read_back_report(report: DataFrame, folder: str) -> DataFrame:
    write_csv(report, folder)
    return read_csv(report.sparkSession, folder, report.schema)
