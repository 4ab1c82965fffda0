"""Road network analytics derived from bus pings: platoons, congestion, stops and reachability."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrolens.functions.geo import grid_cell_index
from metrolens.functions.times import HOUR, MINUTE, period_start, seconds_between
from metrolens.operators.graphs import connected_components, shortest_paths
from metrolens.operators.proximity import PROXIMITY_METRES
from metrolens.operators.relational import (
    deduplicate_keep_first,
    deduplicate_keep_last,
    join_lookup,
    find_inactivity_gaps,
)
from metrolens.operators.service import VEHICLE_KEYS, moves
from metrolens.operators.spatial import find_dense_points, cluster_points
from metrolens.operators.timeline import Timeline, nearest, adjacent_row
from metrolens.sources.scratch import StagedTable, stage

# A cell ID packs the row and column so that IDs sort by row, then column, with room for neighbour offsets.
_GRID_ROW_STRIDE = 1 << 20
_GRID_OFFSET = _GRID_ROW_STRIDE // 2
_DISTRICT_SIDE_CELLS = 64


def _encode_cell_id(lat_col: str, lon_col: str) -> Column:
    return (
        (grid_cell_index(lat_col).cast("long") + _GRID_OFFSET) * _GRID_ROW_STRIDE
        + grid_cell_index(lon_col)
        + _GRID_OFFSET
    )


def _decode_cell_id(cell_id_col: str, prefix: str) -> list[Column]:
    return [
        F.expr(
            f"int({cell_id_col} DIV {_GRID_ROW_STRIDE} - {_GRID_OFFSET}) AS {prefix}_y"
        ),
        F.expr(
            f"int({cell_id_col} % {_GRID_ROW_STRIDE} - {_GRID_OFFSET}) AS {prefix}_x"
        ),
    ]


def _get_district_id(cell_id_col: str) -> Column:
    """Return the ID of the first cell in the 64 by 64 district that contains the given cell."""
    return F.col(cell_id_col).bitwiseAND(
        ~((_DISTRICT_SIDE_CELLS - 1) * (_GRID_ROW_STRIDE + 1))
    )


def find_platoons(
    pings: DataFrame, radius_metres: float = PROXIMITY_METRES
) -> DataFrame:
    """Group buses into platoons per route and minute by transitively linking those within ``radius_metres``."""
    snapshot_keys = ["route_id", "minute_start"]
    bucketed_pings = pings.select(
        *("seq", "route_id", "bus_id", "event_time", "lat", "lon"),
        period_start("event_time", MINUTE).alias("minute_start"),
    )
    last_positions = deduplicate_keep_last(
        bucketed_pings, [*snapshot_keys, "bus_id"], by=F.struct("event_time", "seq")
    ).drop("event_time")
    clustered = cluster_points(
        last_positions, radius_metres, within=snapshot_keys
    ).where("cluster IS NOT NULL")
    members = stage(clustered.select(*snapshot_keys, "bus_id", "cluster")).rows
    platoons = members.groupBy("cluster").agg(
        F.min("bus_id").alias("platoon_id"), F.count("*").alias("platoon_size")
    )
    return join_lookup(members, platoons, "cluster").drop("cluster")


def find_congestion_regions(
    pings: DataFrame, slow_kmh: float = 15, min_pings: int = 5
) -> DataFrame:
    """Find grid cells where most moving pings are below ``slow_kmh`` and group them into 8-connected regions."""
    congested_cells = stage(
        pings.where("speed_kmh > 0")
        .groupBy(_encode_cell_id("lat", "lon").alias("node"))
        .agg(
            F.count("*").alias("moving_pings"),
            F.count_if(F.col("speed_kmh") < slow_kmh).alias("slow_pings"),
        )
        .where(
            (F.col("moving_pings") >= min_pings)
            & F.expr("2 * slow_pings > moving_pings")
        )
    ).rows
    forward_neighbours = F.array(
        *(
            F.col("node") + offset
            for offset in (
                1,
                _GRID_ROW_STRIDE - 1,
                _GRID_ROW_STRIDE,
                _GRID_ROW_STRIDE + 1,
            )
        )
    )
    edges = congested_cells.select(
        F.col("node").alias("a"),
        F.explode(forward_neighbours).alias("b"),
        _get_district_id("node").alias("neighbourhood"),
    ).join(congested_cells.select(F.col("node").alias("b")), "b")
    labelled_cells = congested_cells.join(
        connected_components(edges), "node", "left"
    ).withColumn("component", F.coalesce("component", "node"))
    regions = labelled_cells.groupBy("component").agg(
        F.min("node").alias("region"), F.count("*").alias("region_cells")
    )
    return join_lookup(labelled_cells, regions, "component").select(
        *_decode_cell_id("node", "cell"),
        "moving_pings",
        "slow_pings",
        *_decode_cell_id("region", "region"),
        "region_cells",
    )


def cluster_stationary_pings(
    pings: DataFrame, radius_metres: float = 25, min_pings: int = 5
) -> DataFrame:
    """Return deduplicated stationary pings in dense areas, labelled with their ``cluster``."""
    stationary_pings = pings.where("speed_kmh = 0").select(
        "seq", "bus_id", "route_id", "event_time", "lat", "lon"
    )
    dense_points = find_dense_points(
        deduplicate_keep_first(stationary_pings, ["bus_id", "event_time"]),
        radius_metres,
        min_pings,
    )
    return cluster_points(dense_points, radius_metres).withColumn(
        "cluster", F.coalesce("cluster", "seq")
    )


def infer_bus_stops(
    pings: DataFrame, radius_metres: float = 25, min_pings: int = 5
) -> DataFrame:
    """Infer bus stops from clusters of stationary pings and count the buses and routes that use each."""
    return (
        cluster_stationary_pings(pings, radius_metres, min_pings)
        .groupBy("cluster")
        .agg(
            F.min("seq").alias("stop_id"),
            F.avg("lat").alias("lat"),
            F.avg("lon").alias("lon"),
            F.count("*").alias("pings"),
            F.count_distinct("bus_id").alias("buses"),
            F.count_distinct("route_id").alias("routes"),
        )
        .drop("cluster")
    )


def stop_headways(
    pings: DataFrame,
    visit_gap_seconds: int = 2 * MINUTE,
    max_headway_seconds: int = HOUR,
) -> DataFrame:
    """Compute headway statistics per inferred stop, route and direction.

    A departure is a bus's stationary ping at a stop with no further one there within ``visit_gap_seconds``. Its heading
    points to the bus's next moving ping. ``direction`` is 1 for the stop's most common of eight headings and the two
    adjacent ones, 2 for the others, and null if the bus has no moving ping within that time.

    A headway is the time between consecutive departures. Gaps over ``max_headway_seconds`` are counted as
    ``service_breaks`` instead. ``mean_wait_seconds`` is the expected wait for a passenger arriving at random: half the
    mean headway if buses are evenly spaced, and longer as bunching increases.
    """
    tracks = stage(
        pings.select("seq", *VEHICLE_KEYS, "event_time", "lat", "lon", "speed_kmh")
    )
    stationary_pings = stage(cluster_stationary_pings(tracks.rows)).rows
    stop_keys = ["cluster", "route_id"]
    direction_keys = ["cluster", "route_id", "direction"]
    visit_ends = find_inactivity_gaps(
        stationary_pings, [*stop_keys, "bus_id"], visit_gap_seconds
    ).selectExpr(*stop_keys, "bus_id", "last_seen AS event_time")
    departures = stationary_pings.join(visit_ends, visit_ends.columns).join(
        _compute_headings(tracks, visit_gap_seconds), "seq"
    )
    departures = stage(
        departures.select(*stop_keys, "bus_id", "event_time", "heading")
    ).rows
    modal_headings = (
        departures.where("heading IS NOT NULL")
        .groupBy(*stop_keys, "heading")
        .count()
        .groupBy(*stop_keys)
    )
    modal_headings = modal_headings.agg(
        F.min_by("heading", F.struct(-F.col("count"), "heading")).alias("usual")
    )
    direction = 1 + F.expr("pmod(heading - usual + 1, 8) > 2").cast("int")
    with_direction = join_lookup(departures, modal_headings, stop_keys).withColumn(
        "direction", direction
    )

    timeline = Timeline.of(
        with_direction, direction_keys, ["event_time", "bus_id"]
    ).before(ahead=adjacent_row("event_time"))
    gap_seconds = seconds_between("ahead.event_time", "event_time")
    headway = F.when(gap_seconds <= max_headway_seconds, gap_seconds)
    headway_stats = (
        timeline.rows.where("ahead IS NOT NULL")
        .groupBy(*direction_keys)
        .agg(
            F.count(headway).alias("headways"),
            F.avg(headway).alias("mean_headway_seconds"),
            F.min(headway).alias("shortest_headway_seconds"),
            F.try_divide(F.sum(headway * headway), 2 * F.sum(headway)).alias(
                "mean_wait_seconds"
            ),
            F.count_if(gap_seconds > max_headway_seconds).alias("service_breaks"),
        )
    )
    stops = stationary_pings.groupBy("cluster").agg(F.min("seq").alias("stop_id"))
    return headway_stats.join(stops, "cluster").select(
        "stop_id", *headway_stats.columns[1:]
    )


def _compute_headings(tracks: StagedTable, max_gap_seconds: int) -> DataFrame:
    """Compute the compass octant (0-7, clockwise from north) from each stationary ping to the bus's next moving ping."""
    moving_position = F.when(
        F.col("speed_kmh") > 0, F.struct("event_time", "lat", "lon")
    )
    with_next_moving = (
        Timeline.of(tracks, VEHICLE_KEYS, ["event_time", "seq"])
        .after(onward=nearest(moving_position))
        .rows
    )
    bearing_sql = (
        "degrees(atan2((onward.lon - lon) * cos(radians(lat)), onward.lat - lat))"
    )
    is_within_gap = (
        seconds_between("event_time", "onward.event_time") <= max_gap_seconds
    )
    heading = F.when(is_within_gap, F.expr(f"pmod(floor({bearing_sql} / 45 + 0.5), 8)"))
    return with_next_moving.where("speed_kmh = 0").select(
        "seq", heading.alias("heading")
    )


def compute_hub_travel_times(
    pings: DataFrame,
    max_travel_ms: int = 900_000,
    max_move_metres: float = 1000,
    max_move_ms: int = 90_000,
) -> DataFrame:
    """Compute the shortest travel time to each cell reachable from any hub within ``max_travel_ms``.

    A hub is a district's busiest cell. Edges are weighted by the median observed move duration.
    """
    duration_ms = F.unix_millis("event_time") - F.unix_millis("previous.event_time")
    is_plausible = (F.col("distance_metres") <= max_move_metres) & duration_ms.between(
        1, max_move_ms
    )
    cell_moves = stage(
        moves(pings).select(
            "seq",
            _encode_cell_id("previous.lat", "previous.lon").alias("node"),
            _encode_cell_id("lat", "lon").alias("next_node"),
            F.when(is_plausible, duration_ms).alias("cost"),
        )
    ).rows
    transitions = cell_moves.where("cost IS NOT NULL AND node != next_node")
    by_duration = Timeline.of(
        transitions, ["node", "next_node"], ["cost", "seq"]
    ).numbered("position", of="moves")
    edges = by_duration.rows.where("position = (moves + 1) DIV 2").select(
        _get_district_id("node").alias("region"),
        "node",
        _get_district_id("next_node").alias("next_region"),
        "next_node",
        "cost",
    )
    hubs = (
        cell_moves.groupBy("next_node")
        .count()
        .groupBy(_get_district_id("next_node").alias("region"))
        .agg(
            F.min_by("next_node", F.struct(-F.col("count"), "next_node")).alias("node")
        )
    )
    reachable_cells = shortest_paths(edges, hubs, max_travel_ms)
    return reachable_cells.select(
        *_decode_cell_id("node", "cell"), F.col("cost").alias("travel_ms")
    )
