"""Jobs that publish the timetable and maintain the route table and its history."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolens.feeds import ROUTE_CHANGES
from metrolens.operators import routes
from metrolens.operators.decoding import decode
from metrolens.operators.timeline import Timeline
from metrolens.sources.csv_files import read_timetable
from metrolens.sources.folders import read_folder
from metrolens.sources.scratch import stage
from metrolens.sources.tables import VersionedTable, write_revision
from metrolens.sources.topics import RECORD_SCHEMA, as_records, next_seq, publish

_ROUTE_BUCKETS = 8


def publish_timetable(spark: SparkSession, timetable_csv: str, changelog: str) -> None:
    """Publish each timetable row with a route ID to the changelog as an upsert, in file order."""
    timetable = stage(
        read_timetable(spark, timetable_csv).where("route_id IS NOT NULL"),
        first=F.min("line_no"),
    )
    seq = (
        F.col("line_no")
        - (timetable.measures["first"] or 0)
        + next_seq(spark, changelog)
    )
    records = as_records(
        timetable.rows, seq, F.col("route_id"), routes.build_change_json(), "line_no"
    )
    publish(records, changelog, f"timetable-{uuid.uuid4().hex}")


def read_published_changelog(spark: SparkSession, changelog: str) -> DataFrame:
    """Read and decode the changelog directory, adding a 1-based ``version`` number per key."""
    records = decode(
        read_folder(spark, changelog, f"{RECORD_SCHEMA}, line_no BIGINT"), ROUTE_CHANGES
    )
    projected = records.select(
        "seq", "line_no", "record_key", "payload", *routes.SCHEDULE_COLUMNS
    )
    versioned = Timeline.of(projected, ["record_key"], ["seq"]).numbered("version")
    return versioned.rows.select(
        "line_no", "record_key", "version", "payload", *routes.SCHEDULE_COLUMNS
    )


class RouteTable:
    """Table holding the current version of each route. Loads are idempotent and order-independent."""

    def __init__(self, spark: SparkSession, folder: str):
        self._table = VersionedTable(
            spark, folder, f"{routes.VERSION_SCHEMA}, bucket INT", ["bucket"]
        )

    def load_timetable(self, timetable: DataFrame) -> None:
        self._upsert(routes.parse_timetable_versions(timetable))

    def apply_changes(self, changelog: DataFrame) -> None:
        self._upsert(routes.parse_changelog_versions(changelog))

    def read(self) -> DataFrame:
        return self._table.read().select(
            "route_id", *routes.SCHEDULE_COLUMNS, "change_seq"
        )

    def _upsert(self, versions: DataFrame) -> None:
        bucketed = versions.withColumn(
            "bucket", F.pmod(F.hash("route_id"), _ROUTE_BUCKETS)
        )
        self._table.merge(bucketed, routes.current_routes)
        self._table.tidy()


def store_route_history(
    timetable: DataFrame, changelog: DataFrame, folder: str
) -> DataFrame:
    """Rebuild the route schedule history table and return the persisted result."""
    return write_revision(routes.route_history(timetable, changelog), folder)
