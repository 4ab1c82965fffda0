"""Test reachability, connected components, shortest paths and spatial clustering against brute force."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from metrolens.functions.geo import distance_metres
from metrolens.operators.graphs import (
    connected_components,
    find_reachable_nodes,
    shortest_paths,
)
from metrolens.operators.spatial import SpatialGrid, find_dense_points, cluster_points
from tests import brute_force
from tests.builders import METRES_PER_DEGREE
from tests.comparison import assert_same_rows


def collect_groups(df, label_col: str, member_col: str) -> set[frozenset]:
    return {
        frozenset(members)
        for _, members in df.groupBy(label_col)
        .agg(F.collect_list(member_col))
        .collect()
    }


def test_traversal_begins_only_at_start_nodes(spark):
    edges = [("long", n, n + 2, n == 0) for n in range(41)] + [
        ("idle", 0, 2, False),
        ("short", 5, 6, True),
    ]
    edges_df = spark.createDataFrame(
        edges, "key STRING, node INT, next_node INT, is_start BOOLEAN"
    )
    assert_same_rows(
        find_reachable_nodes(edges_df, ["key"]),
        [("short", 6), *(("long", n) for n in range(2, 43, 2))],
    )


def test_connected_components_on_path_star_and_random_graphs(strained):
    rng = random.Random(3)
    edges = list(itertools.pairwise(rng.sample(range(200), 200))) + [
        (-1, n) for n in range(-60, -1)
    ]
    edges += [(rng.randrange(300, 420), rng.randrange(300, 420)) for _ in range(70)]
    rows = [(a, b, rng.randrange(5)) for a, b in rng.sample(edges, len(edges))]
    components_df = connected_components(
        strained.createDataFrame(rows, "a BIGINT, b BIGINT, neighbourhood INT")
    )
    assert collect_groups(components_df, "component", "node") == brute_force.components(
        itertools.chain(*edges), edges
    )


def test_shortest_paths_cross_regions_with_inclusive_limit(spark):
    rng = random.Random(4)
    edges = [
        (src, (src + rng.randint(-9, 9)) % 120, rng.randint(1, 9))
        for src in range(120)
        for _ in range(3)
    ]
    min_costs = {0: 0, 60: 0}
    for src, dst, cost in edges * 120:
        if src in min_costs and min_costs[src] + cost < min_costs.get(dst, 21):
            min_costs[dst] = min_costs[src] + cost
    schema = (
        "region BIGINT, node BIGINT, next_region BIGINT, next_node BIGINT, cost BIGINT"
    )
    edges_df = spark.createDataFrame(
        [(src // 20, src, dst // 20, dst, cost) for src, dst, cost in edges], schema
    )
    sources_df = spark.createDataFrame([(0, 0), (3, 60)], "region BIGINT, node BIGINT")
    assert 20 in min_costs.values() and len(min_costs) < 120
    assert_same_rows(shortest_paths(edges_df, sources_df, limit=20), min_costs.items())


def test_distance_metres_handles_edge_cases(spark):
    point_pairs = [
        (0, 0, 0.001, 0),
        (0, 179.9995, 0, -179.9995),
        (90, 0, 90, 77),
        (10, 20, -10, -160),
        (0, 0, None, 0),
    ]
    rows = [
        tuple(None if value is None else float(value) for value in row)
        for row in point_pairs
    ]
    pairs_df = spark.createDataFrame(rows, "a DOUBLE, b DOUBLE, c DOUBLE, d DOUBLE")
    distances = [
        row[0]
        for row in pairs_df.select(
            F.round(distance_metres("a", "b", "c", "d"))
        ).collect()
    ]
    assert distances == [111, 111, 0, round(180 * METRES_PER_DEGREE), None]


@pytest.fixture(scope="module")
def points() -> list[dict]:
    """Return sparse points at the pole and antimeridian, plus dense clusters just over and just under 25 m apart."""
    rng = random.Random(5)
    coords = [(90 - rng.uniform(0, 0.0009), rng.uniform(-180, 180)) for _ in range(60)]
    coords += [
        (rng.uniform(0, 0.0012), (rng.uniform(-0.001, 0.001) + 360) % 360 - 180)
        for _ in range(60)
    ]
    for north in (0, 26.7, 53.9, 82, 108.5):
        coords += [
            (
                (north + rng.uniform(-1, 1)) / METRES_PER_DEGREE,
                10 + rng.uniform(0, 2e-5),
            )
            for _ in range(120)
        ]
    return [
        {"seq": seq, "lat": lat, "lon": lon}
        for seq, (lat, lon) in enumerate(coords + coords[-1:] * 50)
    ]


@pytest.fixture(scope="module")
def close_pairs(points) -> list[tuple[int, int]]:
    return [
        (a["seq"], b["seq"])
        for a in points
        for b in points
        if brute_force.metres(a, b) <= 25
    ]


def test_grid_join_matches_each_close_pair_once(spark, points, close_pairs):
    points_df = spark.createDataFrame(points).select("seq", "lat", "lon")
    grid = SpatialGrid(25, radii_per_side=2)
    candidates_df = grid.home(points_df).join(
        grid.reach(points_df).toDF("other", "other_lat", "other_lon", "cube"), "cube"
    )
    close_pairs_df = candidates_df.where(
        distance_metres("lat", "lon", "other_lat", "other_lon") <= 25
    )
    assert_same_rows(close_pairs_df.select("seq", "other"), close_pairs)


def test_dense_points_match_brute_force(spark, points, close_pairs):
    expected = [
        (seq,)
        for seq, num_neighbours in Counter(seq for seq, _ in close_pairs).items()
        if num_neighbours >= 5
    ]
    assert len(expected) < len(points)
    assert_same_rows(
        find_dense_points(spark.createDataFrame(points), 25, at_least=5).select("seq"),
        expected,
    )


def test_clusters_match_connected_components(spark, points, close_pairs):
    clusters_df = cluster_points(spark.createDataFrame(points), 25)
    expected = brute_force.components(range(len(points)), close_pairs)
    singletons = {group for group in expected if len(group) == 1}
    assert (
        collect_groups(clusters_df.where("cluster IS NOT NULL"), "cluster", "seq")
        == expected - singletons
    )
    assert_same_rows(
        clusters_df.where("cluster IS NULL").select("seq"), map(tuple, singletons)
    )
