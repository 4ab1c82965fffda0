"""Proximity joins between each bus ping and the last known positions of the other buses on its route.

A ping's ``turn`` is its row number within the route, ordered by event time in whole milliseconds and then by ``seq``.
A position is valid from its own turn until the same bus's next one. A route may have a very large fleet, so to avoid a
cross join, pings are joined only to positions that are both nearby and valid around their turn.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrolens.functions.geo import EARTH_RADIUS_METRES, distance_metres
from metrolens.operators.relational import join_lookup, union_all
from metrolens.operators.spatial import SpatialGrid
from metrolens.operators.timeline import Timeline, adjacent_row
from metrolens.sources.scratch import StagedTable, stage

PROXIMITY_METRES = 200.0
ACTIVE_WINDOW_MS = 90_000

_BLOCK_BITS = 4
_BLOCKS_PER_POSITION = 4
_PERIOD_KEYS = ["period", "route_id"]
_RADIUS_STEP = 8
_INITIAL_RADIUS_METRES = 4096.0
_MIN_RADIUS_METRES = 1.0
_TICK_MS = 5_000


def positions(pings: DataFrame) -> DataFrame:
    """Select the ping columns needed for proximity joins, with event time as epoch milliseconds in ``ms``."""
    return pings.select(
        "seq",
        "route_id",
        "bus_id",
        F.unix_millis("event_time").alias("ms"),
        "lat",
        "lon",
    )


def add_validity_intervals(
    route_positions: DataFrame | StagedTable, look_back: bool = True
) -> StagedTable:
    """Add each position's ``turn``, the route's total ``turns``, and the interval end (``end_turn`` and ``end_ms``).

    If ``look_back`` is set, also add the bus's ``previous`` position. The maximum event time is recorded as the
    ``last_ms`` metric.
    """
    by_route = Timeline.of(route_positions, ["route_id"], ["ms", "seq"]).numbered(
        "turn", of="turns"
    )
    by_bus = by_route.regrouped(["bus_id"], ["turn"]).folded(
        after={"next": adjacent_row("turn", "ms")},
        before={"previous": adjacent_row("ms", "lat", "lon")} if look_back else {},
    )
    end_cols = {
        "end_turn": F.expr("coalesce(next.turn, turns + 1)"),
        "end_ms": F.col("next.ms"),
    }
    return stage(by_bus.rows.withColumns(end_cols).drop("next"), last_ms=F.max("ms"))


def _get_candidate_positions(intervals: DataFrame) -> DataFrame:
    """Return positions that are valid during another bus's turn, prefixing all columns but ``route_id`` with ``other_``."""
    columns = ("seq", "bus_id", "ms", "lat", "lon", "turn", "end_turn", "end_ms")
    return intervals.where("end_turn > turn + 1").selectExpr(
        "route_id", *(f"{name} AS other_{name}" for name in columns)
    )


def _is_position_current() -> Column:
    return F.expr("other_turn < turn AND turn < other_end_turn")


def find_nearby_pairs(
    intervals: DataFrame, radius_metres: float = PROXIMITY_METRES
) -> DataFrame:
    """Return one row per ping and other bus on its route last seen within ``radius_metres``, regardless of age.

    ``until_turn`` and ``until_ms`` mark the next report from either bus; ``until_ms`` is null if there is none. ``opens``
    is true if the pair was not in range just before the ping, and ``age_before_ms`` is the age of the older of their two
    positions at that point.

    Validity intervals range from one turn to unbounded, so the range join uses multi-level binning. Each position is
    indexed under the few blocks it overlaps, with a block size of 16, 256, 4096... turns chosen by interval length, and
    each ping probes one block of every size. This bounds the number of candidates per ping and nearby bus, however
    often that bus reports or its pings are redelivered.
    """

    def build_block_bits_sql(length_sql: str) -> str:
        level_sql = (
            f"ceil(log2(({length_sql}) / {_BLOCKS_PER_POSITION}) / {_BLOCK_BITS})"
        )
        return f"int({_BLOCK_BITS} * greatest({level_sql}, 1))"

    def add_join_key(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "slot", F.xxhash64("route_id", "cube", "bits", "block")
        ).drop("cube", "bits", "block")

    grid = SpatialGrid(radius_metres)
    indexed_positions = add_join_key(
        grid.reach(_get_candidate_positions(intervals), "other_lat", "other_lon")
        .withColumn("bits", F.expr(build_block_bits_sql("other_end_turn - other_turn")))
        .withColumn(
            "block",
            F.expr(
                "explode(sequence((other_turn + 1) >> bits, (other_end_turn - 1) >> bits))"
            ),
        )
    )
    probe_pings = add_join_key(
        grid.home(intervals)
        .withColumn(
            "bits",
            F.expr(
                f"explode(sequence({_BLOCK_BITS}, {build_block_bits_sql('turns')}, {_BLOCK_BITS}))"
            ),
        )
        .withColumn("block", F.expr("turn >> bits"))
    )
    distance = distance_metres("lat", "lon", "other_lat", "other_lon")
    was_in_range = (
        distance_metres("previous.lat", "previous.lon", "other_lat", "other_lon")
        <= radius_metres
    )
    return (
        probe_pings.join(indexed_positions, ["slot", "route_id"])
        .where(_is_position_current() & (distance <= radius_metres))
        .select(
            "seq",
            "other_seq",
            "route_id",
            F.least("bus_id", "other_bus_id").alias("bus_id_1"),
            F.greatest("bus_id", "other_bus_id").alias("bus_id_2"),
            distance.alias("distance_metres"),
            F.expr("ms - other_ms AS age_ms"),
            "turn",
            "ms",
            F.least("end_turn", "other_end_turn").alias("until_turn"),
            F.least("end_ms", "other_end_ms").alias("until_ms"),
            (~F.coalesce(was_in_range, F.lit(False))).alias("opens"),
            (F.col("ms") - F.least("previous.ms", "other_ms")).alias("age_before_ms"),
        )
    )


def compute_pair_proximity(
    pings: DataFrame, radius_metres: float = PROXIMITY_METRES
) -> DataFrame:
    """Pair each ping with the other buses on its route that were last seen within ``radius_metres``."""
    nearby_pairs = find_nearby_pairs(
        add_validity_intervals(positions(pings)).rows, radius_metres
    )
    return nearby_pairs.select(
        "seq",
        "other_seq",
        "route_id",
        "bus_id_1",
        "bus_id_2",
        "distance_metres",
        "age_ms",
    )


def compute_nearest_gaps(
    pings: DataFrame, window_ms: int = ACTIVE_WINDOW_MS, crowd: int = 128
) -> DataFrame:
    """For each ping, find the nearest other bus on its route that reported within ``window_ms``, at any distance.

    Time is bucketed into periods of ``window_ms``. If a route has at most ``crowd`` pings or positions in a period, they
    are compared directly. Denser periods use a grid search whose radius expands until few pings remain unmatched.
    """
    intervals = add_validity_intervals(positions(pings), look_back=False).rows
    ping_period = F.floor(F.col("ms") / window_ms)
    unmatched_pings = intervals.drop("end_turn", "end_ms").withColumn(
        "period", ping_period
    )
    valid_until_ms = F.least("other_end_ms", F.col("other_ms") + window_ms)
    valid_periods = F.sequence(
        F.floor(F.col("other_ms") / window_ms), F.floor(valid_until_ms / window_ms)
    )
    candidates = _get_candidate_positions(intervals).withColumn(
        "period", F.explode(valid_periods)
    )
    ping_keys = ["seq", "route_id", "bus_id"]

    results, radius = [], 0.0
    while (
        radius < math.pi * EARTH_RADIUS_METRES
        and (
            dense_periods := _find_dense_periods(unmatched_pings, candidates, crowd)
        ).count
    ):
        results.append(
            _find_nearest_position(
                join_lookup(unmatched_pings, dense_periods, _PERIOD_KEYS, "left_anti"),
                candidates,
                window_ms,
                keep=ping_keys,
            )
        )
        candidates = stage(
            join_lookup(candidates, dense_periods, _PERIOD_KEYS, "left_semi")
        ).rows
        if radius:
            radius *= _RADIUS_STEP
        elif (radius := _choose_search_radius(candidates, crowd)) == _MIN_RADIUS_METRES:
            candidates = stage(_prune_dominated_positions(candidates, window_ms)).rows
            radius = _choose_search_radius(candidates, crowd)

        grid = SpatialGrid(radius, radii_per_side=4)
        probe_pings = grid.home(
            join_lookup(unmatched_pings, dense_periods, _PERIOD_KEYS, "left_semi")
        )
        indexed_positions = grid.reach(candidates, "other_lat", "other_lon")
        search_results = stage(
            _find_nearest_position(
                probe_pings,
                indexed_positions,
                window_ms,
                [*ping_keys, "ms", "lat", "lon", "turn"],
                radius,
            )
        ).rows
        results.append(search_results.where("best IS NOT NULL"))
        unmatched_pings = (
            search_results.where("best IS NULL")
            .drop("best")
            .withColumn("period", ping_period)
        )
    results.append(
        _find_nearest_position(unmatched_pings, candidates, window_ms, keep=ping_keys)
    )
    return union_all(results).select(
        *ping_keys, "best.nearest_bus_id", "best.gap_metres"
    )


def _find_dense_periods(
    pings: DataFrame, candidates: DataFrame, crowd: int
) -> StagedTable:
    combined = union_all(
        [
            pings.select(*_PERIOD_KEYS, "seq"),
            candidates.select(*_PERIOD_KEYS, "other_seq"),
        ]
    )
    period_sizes = combined.groupBy(*_PERIOD_KEYS).agg(
        F.least(F.count("seq"), F.count("other_seq")).alias("size")
    )
    return stage(period_sizes.where(F.col("size") > crowd).drop("size"))


def _find_nearest_position(
    pings: DataFrame,
    candidates: DataFrame,
    window_ms: int,
    keep: list[str],
    radius: float | None = None,
) -> DataFrame:
    """Return the nearest active position in each ping's period as ``best``, or null if there is none.

    If ``radius`` is given, both inputs must have a ``cube`` column.
    """
    join_keys = [*_PERIOD_KEYS, "cube"] if radius else _PERIOD_KEYS
    distance = distance_metres("lat", "lon", "other_lat", "other_lon")
    keys_match = F.expr(" AND ".join(f"{name} = other_{name}" for name in join_keys))
    join_condition = (
        keys_match
        & _is_position_current()
        & (F.col("ms") - F.col("other_ms") <= window_ms)
    )
    renamed_candidates = candidates.withColumnsRenamed(
        {name: f"other_{name}" for name in join_keys}
    ).hint("shuffle_merge")
    candidate_struct = F.struct(
        distance.alias("gap_metres"), F.col("other_bus_id").alias("nearest_bus_id")
    )
    return (
        pings.join(
            renamed_candidates,
            join_condition & (distance <= radius) if radius else join_condition,
            "left",
        )
        .groupBy(*keep)
        .agg(
            F.min(F.when(F.col("other_bus_id").isNotNull(), candidate_struct)).alias(
                "best"
            )
        )
    )


def _prune_dominated_positions(candidates: DataFrame, window_ms: int) -> DataFrame:
    """Prune candidates at coordinates shared by many buses, such as a depot or (0, 0), which no grid can split.

    Ties are broken by lowest bus ID, so a position can be the nearest match only during a tick in which no bus with a
    lower ID stays at the same coordinates throughout.
    """
    valid_until_ms = F.least("other_end_ms", F.col("other_ms") + window_ms)
    first_tick = F.floor(F.col("other_ms") / _TICK_MS)
    last_tick = F.floor(valid_until_ms / _TICK_MS)
    ticks = candidates.withColumn("tick", F.explode(F.sequence(first_tick, last_tick)))
    location_keys = [*_PERIOD_KEYS, "other_lat", "other_lon", "tick"]
    fully_covered_ticks = ticks.where(
        (first_tick < F.col("tick")) & (F.col("tick") < last_tick)
    )
    min_bus_ids = fully_covered_ticks.groupBy(*location_keys).agg(
        F.min("other_bus_id").alias("least_id"), F.count("*").alias("staying")
    )
    with_min_bus_id = join_lookup(
        ticks, min_bus_ids.where("staying > 1"), location_keys
    )
    return (
        with_min_bus_id.where("least_id IS NULL OR other_bus_id <= least_id")
        .select(*candidates.columns)
        .distinct()
    )


def _choose_search_radius(candidates: DataFrame, crowd: int) -> float:
    """Return the largest search radius at which a position's grid cube holds at most ``crowd`` positions on average."""
    radius = _INITIAL_RADIUS_METRES
    while radius > _MIN_RADIUS_METRES:
        cube_counts = (
            SpatialGrid(radius, radii_per_side=4)
            .home(candidates, "other_lat", "other_lon")
            .groupBy(*_PERIOD_KEYS, "cube")
            .count()
        )
        if (
            cube_counts.agg(F.sum(F.pow("count", 2)) / F.sum("count")).first()[0]
            <= crowd
        ):
            break
        radius /= _RADIUS_STEP
    return radius
