"""Bus fleet tracking: latest positions and sessionisation of pings into runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from metrolens.functions.times import MINUTE
from metrolens.operators import service
from metrolens.operators.readings import parse_bus_pings
from metrolens.operators.relational import deduplicate_keep_last, join_lookup
from metrolens.sources.folders import append_idempotent, read_folder
from metrolens.sources.scratch import stage
from metrolens.sources.tables import VersionedTable
from metrolens.sources.topics import stream_topic
from metrolens.streaming.runner import StateStore, MicroBatch, start_job

_POSITION_SCHEMA = (
    "route_id STRING, bus_id STRING, seq BIGINT, event_time TIMESTAMP, "
    "lat DOUBLE, lon DOUBLE, speed_kmh DOUBLE, occupancy_pct DOUBLE, bucket INT"
)
_POSITION_BUCKETS = 16
_PING_FIELDS = (
    *service.VEHICLE_KEYS,
    "seq",
    "event_time",
    "arrived_at",
    "lat",
    "lon",
    "speed_kmh",
    "occupancy_pct",
)
_RUN_SCHEMA = (
    "bus_id STRING, route_id STRING, run_start TIMESTAMP, run_end TIMESTAMP, pings BIGINT, "
    "distance_metres DOUBLE, mean_speed_kmh DOUBLE, peak_occupancy_pct DOUBLE"
)


def start_position_table(
    spark: SparkSession,
    source: str,
    folder: str,
    progress: str,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert the latest ping per bus and route into a table. The highest ``seq`` is kept, so replays are idempotent."""
    table = _get_position_table(spark, folder)

    def get_latest_pings(pings: DataFrame) -> DataFrame:
        return deduplicate_keep_last(pings, service.VEHICLE_KEYS)

    def upsert_batch(batch: MicroBatch) -> None:
        pings = parse_bus_pings(batch.rows).withColumn(
            "bucket", F.pmod(F.hash(*service.VEHICLE_KEYS), _POSITION_BUCKETS)
        )
        table.merge(
            get_latest_pings(pings.select(*table.schema.names)), get_latest_pings
        )
        table.tidy(before=table.latest_revision())

    return start_job(
        stream_topic(spark, source, divisible=True),
        upsert_batch,
        "bus_positions",
        progress,
        every,
        [source],
    )


def read_positions(spark: SparkSession, folder: str) -> DataFrame:
    return _get_position_table(spark, folder).read().drop("bucket")


def _get_position_table(spark: SparkSession, folder: str) -> VersionedTable:
    return VersionedTable(spark, folder, _POSITION_SCHEMA, ["bucket"])


def start_run_sessions(
    spark: SparkSession,
    source: str,
    folder: str,
    progress: str,
    every: str | None = None,
    lateness_seconds: int = 20 * MINUTE,
) -> StreamingQuery:
    """Sessionise each bus's pings into runs. Finished runs are appended once, and open runs are kept in a table.

    Each bus has its own watermark per route: its latest event time, capped at the ping's arrival time, minus
    ``lateness_seconds``. This prevents clock skew from causing any bus's pings to be dropped. Pings behind the
    watermark are written to the ``late`` subfolder. The part of an open run before the watermark is one row in state.
    """
    watermark_schema = "bus_id STRING, route_id STRING, settled_until BIGINT"
    state_store = StateStore(
        spark, progress, stretches=service.SEGMENT_SCHEMA, clocks=watermark_schema
    )
    open_runs = _get_open_runs_table(spark, folder)
    segment_end_seconds = F.unix_seconds("last.event_time")
    watermark = F.col("settled_until")
    is_late = F.coalesce(F.unix_seconds("event_time") < watermark, F.lit(False))

    def sessionise_batch(batch: MicroBatch) -> None:
        state = state_store.recall(batch)
        pings = (
            parse_bus_pings(batch.rows)
            .select(*_PING_FIELDS)
            .join(state["clocks"], service.VEHICLE_KEYS, "left")
        )
        new_pings = stage(pings, late=F.count_if(is_late))
        if new_pings.measures["late"]:
            append_idempotent(
                new_pings.rows.where(is_late).select(*_PING_FIELDS),
                f"{folder}/late",
                batch.name,
            )
        ping_watermark = (
            F.unix_seconds(F.least("event_time", "arrived_at")) - lateness_seconds
        )
        candidate_watermarks = new_pings.rows.select(
            *service.VEHICLE_KEYS, ping_watermark.alias("settled_until")
        ).unionByName(state["clocks"])
        watermarks = stage(
            candidate_watermarks.groupBy(*service.VEHICLE_KEYS).agg(
                F.max(watermark).alias("settled_until")
            )
        )

        on_time_segments = service.stretches(
            new_pings.rows.where(~is_late)
        ).unionByName(state["stretches"])
        segments = stage(
            join_lookup(on_time_segments, watermarks, service.VEHICLE_KEYS)
        )
        merged_segments = service.merge_segments(
            segments.view(segments.rows.where(segment_end_seconds < watermark))
        )
        before_watermark = stage(
            join_lookup(merged_segments, watermarks, service.VEHICLE_KEYS)
        ).rows
        is_finished = segment_end_seconds + service.RUN_GAP_SECONDS < watermark
        open_segments = stage(
            before_watermark.where(~is_finished).unionByName(
                segments.rows.where(segment_end_seconds >= watermark)
            )
        )
        append_idempotent(
            service.summarise_runs(before_watermark.where(is_finished)),
            f"{folder}/finished",
            batch.name,
        )
        open_runs.replace(service.summarise_runs(service.merge_segments(open_segments)))
        open_runs.tidy(before=open_runs.latest_revision())
        state_store.keep(batch, stretches=open_segments.rows, clocks=watermarks.rows)

    return start_job(
        stream_topic(spark, source),
        sessionise_batch,
        "bus_runs",
        progress,
        every,
        [source],
    )


def read_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Read both finished and open runs."""
    return read_folder(spark, f"{folder}/finished", _RUN_SCHEMA).unionByName(
        _get_open_runs_table(spark, folder).read()
    )


def _get_open_runs_table(spark: SparkSession, folder: str) -> VersionedTable:
    return VersionedTable(spark, f"{folder}/open", _RUN_SCHEMA)
