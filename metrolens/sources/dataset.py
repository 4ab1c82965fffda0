"""Access to a data directory that stores the city's topics and tables as ``<name>.parquet``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from metrolens.sources.csv_files import TIMETABLE_FIELDS, ZONE_PROFILE_FIELDS, write_csv
from metrolens.sources.filesystem import escape_glob
from metrolens.sources.scratch import scratch_path
from metrolens.sources.topics import read_topic

TOPICS = (
    "bus_gps",
    "air_quality",
    "smart_meters",
    "traffic_signals",
    "route_changes",
    "dead_letters",
)
TABLE_SCHEMAS = {
    "route_schedule": f"line_no BIGINT, {TIMETABLE_FIELDS}",
    "zone_profile": f"line_no BIGINT, {ZONE_PROFILE_FIELDS}",
    "consumer_offsets": (
        "sampled_at TIMESTAMP, consumer_group STRING, topic STRING, topic_partition INT, "
        "committed_offset BIGINT, end_offset BIGINT"
    ),
}


@dataclass(frozen=True)
class Dataset:
    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{str(self.folder).rstrip('/')}/{name}.parquet"

    def topic(self, name: str) -> DataFrame:
        return read_topic(self.spark, self.path(name))

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            escape_glob(self.path(name))
        )

    def as_csv(self, name: str) -> str:
        """Export a table to scratch storage as CSV, the input format the jobs expect, and return the path."""
        path = scratch_path(self.spark, name)
        write_csv(self.table(name), path)
        return path
