"""Bus service metrics from pings: runs, schedule adherence, crowding and position anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrolens.functions.geo import distance_metres
from metrolens.functions.times import (
    HOUR,
    MINUTE,
    period_number,
    period_start,
    add_seconds,
    seconds_between,
    start_of_date,
    utc_date,
)
from metrolens.operators.relational import (
    deduplicate_keep_first,
    join_lookup,
    find_inactivity_gaps,
)
from metrolens.operators.spatial import SpatialGrid
from metrolens.operators.timeline import Timeline, adjacent_row
from metrolens.sources.scratch import StagedTable, stage

RUN_GAP_SECONDS = 10 * MINUTE
VEHICLE_KEYS = ["bus_id", "route_id"]
_GPS_FIX_TYPE = "STRUCT<event_time: TIMESTAMP, seq: BIGINT, lat: DOUBLE, lon: DOUBLE>"
SEGMENT_SCHEMA = (
    "bus_id STRING, route_id STRING, event_time TIMESTAMP, seq BIGINT, lat DOUBLE, lon DOUBLE, "
    f"last {_GPS_FIX_TYPE}, pings BIGINT, metres DOUBLE, speed_sum DOUBLE, peak_occupancy_pct DOUBLE"
)


def stretches(pings: DataFrame) -> DataFrame:
    """Convert each ping to a run segment, which has a first and a ``last`` GPS fix and mergeable aggregates."""
    fix_columns = "event_time, seq, lat, lon"
    return pings.selectExpr(
        *VEHICLE_KEYS,
        *fix_columns.split(", "),
        f"struct({fix_columns}) AS last",
        "1L AS pings",
        "0D AS metres",
        "speed_kmh AS speed_sum",
        "occupancy_pct AS peak_occupancy_pct",
    )


def sessionize_segments(
    segments: DataFrame | StagedTable, gap_seconds: int = RUN_GAP_SECONDS
) -> Timeline:
    """Add each segment's ``run`` number and ``step_metres``, its distance from the previous segment in that run."""
    timeline = Timeline.of(segments, VEHICLE_KEYS, ["event_time", "seq"]).before(
        previous=adjacent_row("last")
    )
    is_new_run = F.coalesce(
        F.col("event_time") > add_seconds("previous.last.event_time", gap_seconds),
        F.lit(True),
    )
    distance = F.when(is_new_run, 0.0).otherwise(
        distance_metres("previous.last.lat", "previous.last.lon", "lat", "lon")
    )
    return timeline.runs("run", is_new_run).with_columns(step_metres=distance)


def merge_segments(
    segments: DataFrame | StagedTable, gap_seconds: int = RUN_GAP_SECONDS
) -> DataFrame:
    """Merge the segments of each bus and route into one segment per run. Segments must not overlap in time."""
    return (
        sessionize_segments(segments, gap_seconds)
        .rows.groupBy(*VEHICLE_KEYS, "run")
        .agg(
            F.min(F.struct("event_time", "seq", "lat", "lon")).alias("first"),
            F.max("last").alias("last"),
            F.sum("pings").alias("pings"),
            F.sum(F.col("metres") + F.col("step_metres")).alias("metres"),
            F.sum("speed_sum").alias("speed_sum"),
            F.max("peak_occupancy_pct").alias("peak_occupancy_pct"),
        )
        .select(
            *VEHICLE_KEYS,
            "first.*",
            "last",
            "pings",
            "metres",
            "speed_sum",
            "peak_occupancy_pct",
        )
    )


def summarise_runs(merged_segments: DataFrame) -> DataFrame:
    """Select the output columns for complete runs."""
    return merged_segments.selectExpr(
        *VEHICLE_KEYS,
        "event_time AS run_start",
        "last.event_time AS run_end",
        "pings",
        "metres AS distance_metres",
        "speed_sum / pings AS mean_speed_kmh",
        "peak_occupancy_pct",
    )


def aggregate_hourly_service(
    pings: DataFrame, current_routes: DataFrame, crowded_pct: float = 90
) -> DataFrame:
    """Aggregate bus counts, speed and crowding per route and hour, and add the current route name."""
    hourly_stats = pings.groupBy(
        "route_id", period_start("event_time", HOUR).alias("hour_start")
    ).agg(
        F.count("*").alias("pings"),
        F.count_distinct("bus_id").alias("buses"),
        F.avg("speed_kmh").alias("mean_speed_kmh"),
        F.avg("occupancy_pct").alias("mean_occupancy_pct"),
        F.count_if(F.col("occupancy_pct") >= crowded_pct).alias("crowded_pings"),
    )
    enriched = hourly_stats.join(
        current_routes.select("route_id", "route_name"), "route_id", "left"
    )
    return enriched.select(
        "route_id", "hour_start", "route_name", *hourly_stats.columns[2:]
    )


def schedule_adherence(
    pings: DataFrame, current_routes: DataFrame, gap_seconds: int = RUN_GAP_SECONDS
) -> DataFrame:
    """Find the run end closest to the scheduled arrival per route and day. Skip routes with unparseable times."""
    scheduled_time = F.col("scheduled_arrival_time")
    is_valid_time = scheduled_time.rlike(r"\A([01]\d|2[0-3]):[0-5]\d:[0-5]\d\z")
    second_of_day = F.unix_seconds(
        F.concat(F.lit("1970-01-01T"), scheduled_time, F.lit("Z")).try_cast("timestamp")
    )
    timetable = current_routes.where(is_valid_time).select(
        "route_id", second_of_day.alias("second_of_day")
    )
    arrivals = find_inactivity_gaps(pings, VEHICLE_KEYS, gap_seconds).select(
        *VEHICLE_KEYS,
        F.col("last_seen").alias("actual_at"),
        utc_date("last_seen").alias("date"),
    )
    deviation = F.abs(F.unix_micros("actual_at") - F.unix_micros("scheduled_at"))
    return (
        join_lookup(arrivals, timetable, "route_id", "inner")
        .withColumn(
            "scheduled_at", add_seconds(start_of_date("date"), F.col("second_of_day"))
        )
        .groupBy("route_id", "date", "scheduled_at")
        .agg(
            F.count("*").alias("runs"),
            F.min(F.struct(deviation, "actual_at", "bus_id")).alias("nearest"),
        )
        .select(
            "route_id",
            "date",
            "scheduled_at",
            "runs",
            "nearest.bus_id",
            "nearest.actual_at",
        )
        .withColumn(
            "delay_seconds",
            F.unix_seconds("actual_at") - F.unix_seconds("scheduled_at"),
        )
    )


def moves(pings: DataFrame) -> DataFrame:
    """Pair each ping with the bus's ``previous`` ping on any route (null for the first) and compute the distance."""
    fix_columns = ["seq", "event_time", "lat", "lon"]
    timeline = Timeline.of(
        pings.select("bus_id", *fix_columns), ["bus_id"], ["event_time", "seq"]
    )
    tracks = timeline.before(previous=adjacent_row(*fix_columns))
    return tracks.rows.withColumn(
        "distance_metres", distance_metres("previous.lat", "previous.lon", "lat", "lon")
    )


def find_position_jumps(
    pings: DataFrame, min_metres: float = 200, max_kmh: float = 160
) -> DataFrame:
    """Find position changes longer than ``min_metres`` that are instantaneous or faster than ``max_kmh``."""
    kmh = F.try_divide(
        F.col("distance_metres") * 3.6,
        seconds_between("previous.event_time", "event_time"),
    )
    return (
        moves(pings)
        .select(
            "seq",
            F.expr("previous.seq AS previous_seq"),
            "bus_id",
            "distance_metres",
            kmh.alias("implied_kmh"),
        )
        .where(F.col("distance_metres") > min_metres)
        .where(F.col("implied_kmh").isNull() | (F.col("implied_kmh") > max_kmh))
    )


def find_pings_near_sudden_stops(
    pings: DataFrame,
    min_prior_kmh: float = 45,
    max_stop_seconds: int = 60,
    radius_metres: float = 500,
    window_seconds: int = 5 * MINUTE,
) -> DataFrame:
    """Find pings within ``radius_metres`` and ``window_seconds`` of each sudden stop, joining only nearby grid cubes."""
    projected = pings.select(
        "seq", "bus_id", "route_id", "event_time", "lat", "lon", "speed_kmh"
    )
    deduped = stage(deduplicate_keep_first(projected, ["bus_id", "event_time"]))
    tracks = Timeline.of(deduped, ["bus_id"], ["event_time"]).before(
        previous=adjacent_row("event_time", "speed_kmh")
    )
    stops = (
        tracks.rows.where(
            (F.col("speed_kmh") == 0) & (F.col("previous.speed_kmh") >= min_prior_kmh)
        )
        .where(
            F.col("event_time") <= add_seconds("previous.event_time", max_stop_seconds)
        )
        .selectExpr(
            *(
                f"{name} AS stop_{name}"
                for name in ("seq", "bus_id", "event_time", "lat", "lon")
            )
        )
    )
    grid = SpatialGrid(radius_metres, radii_per_side=2)
    stop_period = period_number("stop_event_time", window_seconds)
    exploded_stops = grid.reach(stops, "stop_lat", "stop_lon").withColumn(
        "period", F.explode(F.sequence(stop_period - 1, stop_period + 1))
    )
    return (
        grid.home(deduped.rows)
        .withColumn("period", period_number("event_time", window_seconds))
        .join(exploded_stops, ["cube", "period"])
        .select(
            *("stop_seq", "seq", "stop_bus_id", "bus_id", "route_id", "speed_kmh"),
            seconds_between("stop_event_time", "event_time").alias("offset_seconds"),
            distance_metres("stop_lat", "stop_lon", "lat", "lon").alias(
                "distance_metres"
            ),
        )
        .where(
            (F.abs("offset_seconds") <= window_seconds)
            & (F.col("distance_metres") <= radius_metres)
        )
    )
