"""Infer each route's path and stops from noisy GPS pings.

Every run is resampled at a fixed distance interval, and a route's runs are ranked by spatial coverage. A sample is
dropped if it retraces an earlier one from the same run or a higher-ranked run. An out-and-back section is therefore kept
once, while loops, branches and alternative return paths are kept in full, from whichever runs contain them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrolens.functions.geo import distance_metres, distance_sql
from metrolens.functions.times import MINUTE, seconds_between
from metrolens.operators import service
from metrolens.operators.decoding import with_columns_no_pushdown
from metrolens.operators.relational import deduplicate_keep_last, join_lookup
from metrolens.operators.spatial import SpatialGrid
from metrolens.operators.timeline import Timeline, nearest, adjacent_row, total
from metrolens.sources.scratch import StagedTable, stage

_RUN_KEY = [*service.VEHICLE_KEYS, "run"]
_MAX_METRES_PER_SECOND = 160 / 3.6
# Maximum gap between pings to interpolate across; beyond it, the path the bus took is unknown.
_TRACED_SECONDS = 2 * MINUTE


def route_shapes(
    pings: DataFrame, spacing_metres: float = 100, min_stop_fraction: float = 0.3
) -> DataFrame:
    """Return each route's path as numbered points, with its stops numbered in order.

    Each ping is snapped to the nearest reference point within ``spacing_metres``, and each output point is the centroid
    of its pings. A point is a stop if at least ``min_stop_fraction`` of the runs that pass it are stationary there; its
    position then comes from the stationary pings only. ``stretch_no`` increments at each discontinuity: once for a
    branch, and many times for a route code with no single path, such as one for shuttles. ``coverage`` is the fraction
    of the route's pings that were snapped.
    """
    tracks = stage(_clean_tracks(pings)).rows
    snapped = _snap_to_reference_points(
        tracks,
        _select_reference_points(
            _resample_tracks(tracks, spacing_metres), spacing_metres
        ),
        spacing_metres,
    )

    point_key = ["route_id", "metres_along", "stretch_no"]
    sum_exprs = {
        "pings": "1",
        "lat": "lat",
        "lon": "lon",
        "stands": "if(stands, 1, NULL)",
    }
    sum_exprs |= {
        f"stand_{axis}": f"if(stands, {axis}, NULL)" for axis in ("lat", "lon")
    }
    visits = snapped.groupBy(*point_key, "bus_id", "run").agg(
        *(F.sum(F.expr(expr)).alias(name) for name, expr in sum_exprs.items())
    )
    is_stop = F.count("stands") >= min_stop_fraction * F.count("*")

    def average_coordinate(axis: str) -> Column:
        stationary_mean = F.try_divide(F.sum(f"stand_{axis}"), F.sum("stands"))
        return (
            F.when(is_stop, stationary_mean)
            .otherwise(F.sum(axis) / F.sum("pings"))
            .alias(axis)
        )

    points = visits.groupBy(*point_key).agg(
        average_coordinate("lat"),
        average_coordinate("lon"),
        F.sum("pings").alias("pings"),
        F.count("*").alias("runs"),
        is_stop.alias("is_stop"),
    )
    # Pings at a stop between two reference points are split across both, so the two points share a stop number.
    last_stop_distance = distance_metres("last_stop.lat", "last_stop.lon", "lat", "lon")
    preceding_aggs = {
        "earlier": total(F.lit(1)),
        "last_stop": nearest(F.when(F.col("is_stop"), F.struct("lat", "lon"))),
    }
    path = (
        Timeline.of(points, ["route_id"], ["metres_along"])
        .folded(before=preceding_aggs, overall={"votes": total(F.col("pings"))})
        .runs(
            "stop_no",
            F.col("is_stop")
            & F.coalesce(last_stop_distance > spacing_metres / 2, F.lit(True)),
        )
    )
    return join_lookup(
        path.rows, tracks.groupBy("route_id").count(), "route_id"
    ).selectExpr(
        *(
            "route_id",
            "earlier + 1 AS point_no",
            "stretch_no",
            "metres_along",
            "lat",
            "lon",
            "pings",
            "runs",
        ),
        "if(is_stop, stop_no, NULL) AS stop_no",
        "votes / count AS coverage",
    )


def _clean_tracks(pings: DataFrame) -> DataFrame:
    """Deduplicate pings, drop outliers that neither adjacent ping could reach, and split into runs with distances.

    All steps share one timeline, so a typical vehicle's pings are shuffled only once.
    """
    fix_cols = ("event_time", "lat", "lon")
    order_by = ["event_time", "seq"]
    positions = pings.select(
        "seq",
        *service.VEHICLE_KEYS,
        *fix_cols,
        (F.col("speed_kmh") == 0).alias("stands"),
    )
    ordered = Timeline.of(positions, service.VEHICLE_KEYS, order_by).before(
        before=adjacent_row("event_time")
    )
    deduplicated = ordered.where(
        F.expr("before.event_time IS DISTINCT FROM event_time")
    ).regrouped([], order_by)
    with_neighbours = deduplicated.folded(
        before={"before": adjacent_row(*fix_cols)},
        after={"after": adjacent_row(*fix_cols)},
    )

    def is_reachable(
        neighbour: str, max_gap_seconds: int = service.RUN_GAP_SECONDS
    ) -> Column:
        seconds = F.abs(seconds_between(f"{neighbour}.event_time", "event_time"))
        metres = distance_metres(f"{neighbour}.lat", f"{neighbour}.lon", "lat", "lon")
        return F.coalesce(
            (seconds <= max_gap_seconds) & (metres <= seconds * _MAX_METRES_PER_SECOND),
            F.lit(False),
        )

    valid_pings = with_neighbours.where(
        is_reachable("before") | is_reachable("after")
    ).regrouped([], order_by)
    runs = valid_pings.before(before=adjacent_row(*fix_cols)).runs(
        "run", ~is_reachable("before")
    )
    step = F.when(
        is_reachable("before", _TRACED_SECONDS),
        distance_metres("before.lat", "before.lon", "lat", "lon"),
    )
    steps = runs.with_columns(step_metres=step.otherwise(0.0)).regrouped(
        ["run"], order_by
    )
    return steps.before(earlier_metres=total(F.col("step_metres"))).rows.selectExpr(
        *(*_RUN_KEY, "lat", "lon", "stands", "step_metres", "earlier_metres"),
        "struct(before.lat, before.lon) AS before",
    )


def _resample_tracks(tracks: DataFrame, spacing_metres: float) -> StagedTable:
    """Sample runs every ``spacing_metres``, with sample index ``mark`` and the run's 1-based ``rank`` in its route."""
    start_index, end_index = (
        F.ceil(F.expr(expr) / spacing_metres)
        for expr in ("earlier_metres", "earlier_metres + step_metres")
    )
    fraction = f"(mark * {spacing_metres} - earlier_metres) / step_metres"
    samples = (
        tracks.where(start_index < end_index)
        .withColumn("mark", F.explode(F.sequence(start_index, end_index - 1)))
        .selectExpr(
            *_RUN_KEY,
            "mark",
            f"before.lat + {fraction} * (lat - before.lat) AS lat",
            f"before.lon + {fraction} * (pmod(lon - before.lon + 180, 360) - 180) AS lon",
        )
    )
    cells_by_run = (
        SpatialGrid(spacing_metres, radii_per_side=3).home(samples).groupBy(*_RUN_KEY)
    )
    extents = cells_by_run.agg((-F.count_distinct("cube")).alias("smallness"))
    ranks = (
        Timeline.of(extents, ["route_id"], ["smallness", "bus_id", "run"])
        .numbered("rank")
        .rows
    )
    return stage(
        join_lookup(samples, ranks, _RUN_KEY).select(
            "route_id", "rank", "mark", "lat", "lon"
        )
    )


def _select_reference_points(samples: StagedTable, spacing_metres: float) -> DataFrame:
    """Return the samples that do not retrace an earlier one, in path order."""
    # Compare only the first sample in each fine grid cell, so the cost per road is independent of the number of runs.
    binned = (
        SpatialGrid(spacing_metres / 4, radii_per_side=1)
        .home(samples.rows)
        .withColumnRenamed("cube", "spot")
    )
    first_per_cell = stage(
        deduplicate_keep_last(
            binned, ["route_id", "spot"], by=F.struct(-F.col("rank"), -F.col("mark"))
        )
    ).rows
    grid = SpatialGrid(spacing_metres, radii_per_side=4)
    distance = distance_metres("lat", "lon", "other.lat", "other.lon")
    neighbours = grid.reach(first_per_cell).select(
        "route_id", "cube", F.struct("rank", "mark", "lat", "lon").alias("other")
    )
    is_predecessor = F.expr("other.mark = mark - 1") & (distance > spacing_metres / 2)
    retraces = F.expr("other.rank < rank") | (
        F.expr("other.rank = rank AND other.mark < mark") & ~is_predecessor
    )
    cell_overlaps = (
        grid.home(first_per_cell)
        .join(neighbours, ["route_id", "cube"])
        .where(distance <= spacing_metres)
        .groupBy("route_id", "cube", "spot", F.struct("rank", "mark").alias("first"))
        .agg(
            F.bool_or(retraces).alias("retraces"),
            F.expr("min(if(other.rank = 1, other.mark, NULL)) AS beside"),
        )
    )
    candidate_cells = cell_overlaps.where("NOT retraces OR beside IS NOT NULL").drop(
        "cube"
    )
    flagged_samples = (
        join_lookup(binned, candidate_cells, ["route_id", "spot"], "inner")
        .withColumn("retraces", F.expr("retraces OR first != struct(rank, mark)"))
        .selectExpr(
            *("route_id", "rank", "mark", "retraces"),
            *(f"if(retraces, NULL, {axis}) AS {axis}" for axis in ("lat", "lon")),
            "if(retraces AND (rank > 1 OR beside < mark - 3), beside, NULL) AS anchor",
        )
        .where("NOT retraces OR anchor IS NOT NULL")
    )

    # Order each segment by the samples where it diverges from and rejoins the top-ranked run. Insert it into the gap
    # that it bridges, prepend it if it extends the start of the path, and otherwise append it.
    anchor = nearest(F.col("anchor"))
    run_timeline = Timeline.of(flagged_samples, ["route_id", "rank"], ["mark"])
    anchored = run_timeline.folded(before={"left": anchor}, after={"met": anchor}).rows
    bridges_gap = "rank > 1 AND abs(left - met) <= 4"
    diverges_at_start = "left <= 1 AND (rank = 1 OR coalesce(met, 0) <= 1)"
    merges_at_start = "rank > 1 AND left IS NULL AND met <= 1"
    reference_points = anchored.where("NOT retraces").selectExpr(
        *("route_id", "lat", "lon"),
        f"CASE WHEN {diverges_at_start} OR {merges_at_start} THEN -rank WHEN rank = 1 THEN mark"
        f" WHEN {bridges_gap} THEN greatest(left, met) - 0.5D ELSE double('inf') END AS place",
        "rank",
        f"if({diverges_at_start} OR {bridges_gap} AND met < left, -mark, mark) AS step",
    )
    ordered = Timeline.of(reference_points, ["route_id"], ["place", "rank", "step"])
    path = ordered.before(
        metres_along=total(F.lit(float(spacing_metres))),
        last=adjacent_row("lat", "lon"),
    )
    is_new_segment = F.coalesce(
        distance_metres("last.lat", "last.lon", "lat", "lon") > 3 * spacing_metres,
        F.lit(True),
    )
    return path.runs("stretch_no", is_new_segment).rows.selectExpr(
        "route_id", "metres_along", "stretch_no", "lat AS guide_lat", "lon AS guide_lon"
    )


def _snap_to_reference_points(
    tracks: DataFrame, reference_points: DataFrame, spacing_metres: float
) -> DataFrame:
    """Return pings that have a reference point in range, with the nearest one's ``metres_along`` and ``stretch_no``."""
    # Reference points are spaced out, so each cell has few. Collecting them into one row avoids join fan-out.
    grid = SpatialGrid(spacing_metres, radii_per_side=4)
    point_list = F.collect_list(
        F.struct("guide_lat", "guide_lon", "metres_along", "stretch_no")
    ).alias("guides")
    points_by_cell = (
        grid.reach(reference_points, "guide_lat", "guide_lon")
        .groupBy("route_id", "cube")
        .agg(point_list)
    )
    distance = distance_sql("lat", "lon", "guide.guide_lat", "guide.guide_lon")
    candidates = f"transform(guides, guide -> struct({distance} AS metres, guide.metres_along, guide.stretch_no))"
    joined = grid.home(tracks).join(
        stage(points_by_cell).rows.hint("shuffle_merge"), ["route_id", "cube"]
    )
    snapped = with_columns_no_pushdown(
        joined, F.array_min(F.expr(candidates)).alias("choice")
    )
    return snapped.where(F.col("choice.metres") <= spacing_metres).select(
        *_RUN_KEY, "lat", "lon", "stands", "choice.*"
    )
