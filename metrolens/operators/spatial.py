"""Radius search and clustering using equi-joins on a spatial grid to avoid cross joins."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrolens.functions.geo import distance_metres, to_ecef
from metrolens.operators.graphs import connected_components
from metrolens.operators.relational import join_lookup, union_all
from metrolens.sources.scratch import stage

_AXES = ("x", "y", "z")
# The grid only generates candidates; this margin stops rounding from dropping one that passes the exact distance check.
_RADIUS_MARGIN = 1.001
_FINE_BITS = 14
_BITS_PER_SPLIT = 2
_MAX_DIRECT_COMPARISONS = 1024


@dataclass(frozen=True)
class SpatialGrid:
    """A grid of cubes for finding points within ``radius`` metres of each other.

    Join ``home`` of one table to ``reach`` of the other on ``cube``: every pair within the radius matches exactly once.
    Wider cubes mean less row replication in ``reach`` but more candidates for the exact distance check to reject.
    """

    radius: float
    radii_per_side: int = 8

    def home(
        self, df: DataFrame, lat_col: str = "lat", lon_col: str = "lon"
    ) -> DataFrame:
        """Add the ``cube`` join key, identifying the cube that contains each point."""
        position = to_ecef(lat_col, lon_col, self.radius * self.radii_per_side)
        return df.withColumn("cube", F.xxhash64(*map(F.floor, position.values())))

    def reach(
        self, df: DataFrame, lat_col: str = "lat", lon_col: str = "lon"
    ) -> DataFrame:
        """Replicate each row to every cube within the radius: at most eight, and about two with the default width."""
        position = to_ecef(lat_col, lon_col, self.radius * self.radii_per_side)
        return _explode_to_nearby_cubes(
            df, list(position.values()), _RADIUS_MARGIN / self.radii_per_side
        )


def _explode_to_nearby_cubes(
    df: DataFrame, position: Sequence[Column], radius_in_cubes: float
) -> DataFrame:
    axis_cols = [f"_cube_{axis}" for axis in _AXES]
    df = df.withColumns(dict(zip(axis_cols, position)))
    for name in axis_cols:
        cube_indices = F.expr(
            f"sequence(floor({name} - {radius_in_cubes!r}D), floor({name} + {radius_in_cubes!r}D))"
        )
        df = df.withColumn(name, F.explode(cube_indices))
    # The planner's size estimate ignores the ``explode`` fan-out, so without the hint it would broadcast this table.
    return (
        df.withColumn("cube", F.xxhash64(*axis_cols))
        .drop(*axis_cols)
        .hint("shuffle_merge")
    )


def find_dense_points(points: DataFrame, radius: float, at_least: int) -> DataFrame:
    """Return points (``seq``, ``lat``, ``lon``) with ``at_least`` or more points in the radius, including themselves.

    If a cell holds enough points, all of them qualify without distance checks. Neighbours are counted only for points
    in sparse cells. Few of those fit around any one location, so the cost stays linear however dense the data is.
    """
    indexed_points = stage(
        _with_fine_position(points, radius).withColumn("cell", _box(0))
    ).rows
    dense_cells = (
        indexed_points.groupBy("cell")
        .agg(F.count("*").alias("in_cell"))
        .where(F.col("in_cell") >= at_least)
    )
    flagged_points = join_lookup(indexed_points, dense_cells, "cell")
    grid = SpatialGrid(radius, radii_per_side=4)
    candidates = grid.home(indexed_points).select(
        "cube", F.col("lat").alias("other_lat"), F.col("lon").alias("other_lon")
    )
    neighbour_counts = (
        grid.reach(flagged_points.where("in_cell IS NULL"))
        .join(candidates, "cube")
        .where(distance_metres("lat", "lon", "other_lat", "other_lon") <= radius)
        .groupBy(*points.columns)
        .count()
    )
    dense_cell_points = flagged_points.where("in_cell IS NOT NULL").select(
        *points.columns
    )
    return dense_cell_points.unionByName(
        neighbour_counts.where(F.col("count") >= at_least).drop("count")
    )


def cluster_points(
    points: DataFrame, radius: float, within: Sequence[str] = ()
) -> DataFrame:
    """Add a ``cluster`` ID shared by points (``seq``, ``lat``, ``lon``) connected by hops of at most ``radius``.

    The ID is null for isolated points. Only points with equal values in the ``within`` columns are connected.
    Cells are small enough that all points in one are connected, so the graph has one node per cell rather than per
    point (Gan and Tao, "DBSCAN revisited", 2015).
    """
    indexed = stage(_with_fine_position(points, radius)).rows
    cells = stage(_compute_bounding_boxes(indexed, within, depth=0)).rows
    edges = _build_cell_edges(indexed, cells, within, radius)
    components = connected_components(edges).withColumnRenamed("node", "first_seq")
    labels = (
        cells.join(components, "first_seq", "left")
        .where("component IS NOT NULL OR points > 1")
        .select(*within, "box", F.coalesce("component", "first_seq").alias("cluster"))
    )
    return join_lookup(
        indexed.withColumn("box", _box(0)), labels, [*within, "box"]
    ).select(*points.columns, "cluster")


def _build_cell_edges(
    points: DataFrame, cells: DataFrame, within: Sequence[str], radius: float
) -> DataFrame:
    """Build edges between cells that have a pair of points within the radius.

    A pair of boxes is linked if their representative points are within the radius, and pruned if their bounds are too
    far apart. Of the rest, small pairs are compared point by point and large ones are subdivided for another pass.
    """
    pairs = _pair_neighbouring_cells(cells, within)
    edges = []
    depth = 0
    edge_cols = ["a", "b", "neighbourhood"]
    in_radius = (
        distance_metres("left.lat", "left.lon", "right.lat", "right.lon") <= radius
    )
    while True:
        can_split = depth + _BITS_PER_SPLIT <= _FINE_BITS
        should_split = F.lit(can_split) & (
            F.expr("double(left.points) * right.points") > _MAX_DIRECT_COMPARISONS
        )
        pair_status = (
            F.when(in_radius, "linked").when(should_split, "split").otherwise("compare")
        )
        classified = stage(
            pairs.where(_bounds_within_radius()).select(
                *within,
                *edge_cols,
                F.col("left.box").alias("left_box"),
                F.col("right.box").alias("right_box"),
                pair_status.alias("verdict"),
            ),
            to_split=F.count_if(F.col("verdict") == "split"),
        )
        box_points = points.select(*within, _box(depth).alias("box"), "lat", "lon")
        matches = _expand_box_pairs(
            classified.rows.where("verdict = 'compare'"), box_points, within, "box"
        ).where(in_radius)
        edges += [
            classified.rows.where("verdict = 'linked'").select(*edge_cols),
            matches.select(*edge_cols).distinct(),
        ]
        if not classified.measures["to_split"]:
            return union_all(edges)

        edges = [stage(union_all(edges).distinct()).rows]
        unresolved = classified.rows.where("verdict = 'split'").join(
            edges[0], ["a", "b"], "left_anti"
        )
        parents = unresolved.select(
            *within, F.explode(F.array("left_box", "right_box")).alias("parent")
        )
        parent_points = points.withColumn("parent", _box(depth)).join(
            parents, [*within, "parent"], "left_semi"
        )
        depth += _BITS_PER_SPLIT
        pairs = _expand_box_pairs(
            unresolved,
            stage(
                _compute_bounding_boxes(parent_points, [*within, "parent"], depth)
            ).rows,
            within,
            "parent",
        )


def _expand_box_pairs(
    pairs: DataFrame, children: DataFrame, within: Sequence[str], box_col: str
) -> DataFrame:
    """Join both boxes of each pair to their points or sub-boxes, as the structs ``left`` and ``right``."""
    for side in ("left", "right"):
        keyed = children.select(
            *within,
            F.col(box_col).alias(f"{side}_box"),
            F.struct(*children.columns).alias(side),
        )
        pairs = pairs.join(keyed, [*within, f"{side}_box"])
    return pairs


def _pair_neighbouring_cells(cells: DataFrame, within: Sequence[str]) -> DataFrame:
    """Return unique candidate pairs: all cells at most two apart on every axis, plus some that are farther apart."""
    cells_per_side = 16
    position = [F.expr(f"(box.{axis} + 0.5D) / {cells_per_side}") for axis in _AXES]
    summary = F.struct(*(column for column in cells.columns if column not in within))
    neighbourhood = F.xxhash64(
        *within, *(F.shiftright(f"box.{axis}", 8) for axis in _AXES)
    )
    left = cells.select(
        *within,
        F.xxhash64(*map(F.floor, position)).alias("cube"),
        F.col("first_seq").alias("a"),
        neighbourhood.alias("neighbourhood"),
        summary.alias("left"),
    )
    right = _explode_to_nearby_cubes(cells, position, 2 / cells_per_side).select(
        *within, "cube", F.col("first_seq").alias("b"), summary.alias("right")
    )
    return left.join(right, [*within, "cube"]).where("a < b")


def _with_fine_position(points: DataFrame, radius: float) -> DataFrame:
    """Add integer ``x``, ``y`` and ``z`` whose high bits identify a cell with a diagonal just under the radius."""
    unit = radius / math.sqrt(3) / _RADIUS_MARGIN / (1 << _FINE_BITS)
    return points.withColumns(
        {axis: F.floor(value) for axis, value in to_ecef("lat", "lon", unit).items()}
    )


def _box(depth: int) -> Column:
    """Return a point's box coordinates: its cell at depth 0, and finer subdivisions at greater depths."""
    return F.struct(
        *(F.shiftright(axis, _FINE_BITS - depth).alias(axis) for axis in _AXES)
    )


def _compute_bounding_boxes(
    points: DataFrame, keys: Sequence[str], depth: int
) -> DataFrame:
    """Compute the point count, bounds and first point of each non-empty box."""
    return points.groupBy(*keys, _box(depth).alias("box")).agg(
        F.count("*").alias("points"),
        F.min("seq").alias("first_seq"),
        F.min_by("lat", "seq").alias("lat"),
        F.min_by("lon", "seq").alias("lon"),
        *(
            F.expr(f"{bound}({axis}) AS {bound}_{axis}")
            for axis in _AXES
            for bound in ("min", "max")
        ),
    )


def _bounds_within_radius() -> Column:
    gaps = (
        f"greatest(left.min_{axis} - right.max_{axis}, right.min_{axis} - left.max_{axis}, 0)"
        for axis in _AXES
    )
    radius_in_units = math.sqrt(3) * _RADIUS_MARGIN * (1 << _FINE_BITS)
    return (
        F.expr(" + ".join(f"pow({gap}, 2)" for gap in gaps))
        <= (radius_in_units * _RADIUS_MARGIN) ** 2
    )
