"""Test boundary conditions of the incident rules in batch mode and across streaming restarts."""

from __future__ import annotations

import json
import random

import pytest
from pyspark.sql import functions as F

from metrolens.operators import air as air_rules
from metrolens.operators import traffic
from metrolens.operators.bunching import PAIR_KEY, bunching_alerts
from metrolens.operators.proximity import compute_nearest_gaps
from metrolens.operators.readings import air_readings, parse_bus_pings, signal_readings
from metrolens.sources.folders import empty_dataframe
from metrolens.sources.topics import read_topic
from metrolens.streaming.detectors import (
    BunchingDetector,
    EmergencyDetector,
    GridlockDetector,
)
from metrolens.streaming.incidents import (
    read_incidents,
    start_detector,
    start_incident_detection,
    start_strict_bunching,
)
from metrolens.streaming.runner import finish
from tests import brute_force
from tests.builders import (
    FolderTopicWriter,
    air,
    time_at,
    make_ping,
    records,
    make_signal_reading,
)
from tests.comparison import assert_same_rows
from tests.sessions import delete_last_commit

ALERT_COLUMNS = [*PAIR_KEY, "event_time", "distance_metres"]
AQI_READINGS = [
    (0, 300),
    (10, 301),
    (10.0004, 400),
    (5, 450),
    (20, 90),
    (15, 302),
    (15, 302),
    (16, 303),
]
AIR_EVENTS = [air(second, aqi) for second, aqi in AQI_READINGS]
EXPECTED_AIR_ALERTS = [(time_at(10), 301.0), (time_at(15), 302.0), (time_at(16), 303.0)]
WAIT_TIMES = [181, 181, 180, 190, None, 205, 215, 220, 220, 220, 220, -1, 181, 182, 183]
EXPECTED_GRIDLOCK_ALERTS = [(time_at(6), 215.0), (time_at(14), 183.0)]


def test_emergencies_require_reading_newer_than_last_alert(spark):
    events = [*AIR_EVENTS, air(30, 480, sensor=None), air(31, 501)]
    alerts_df = air_rules.emergencies(air_readings(records(spark, events)))
    assert_same_rows(alerts_df.select("event_time", "aqi"), EXPECTED_AIR_ALERTS)


def test_gridlock_alerts_only_on_third_consecutive_breach(spark):
    readings_df = signal_readings(
        records(
            spark,
            [
                make_signal_reading(second, wait)
                for second, wait in enumerate(WAIT_TIMES)
            ],
        )
    )
    assert_same_rows(
        traffic.gridlocks(readings_df).select("event_time", "avg_wait_sec"),
        EXPECTED_GRIDLOCK_ALERTS,
    )


def test_bunching_boundary_conditions(spark):
    def make_pair_pings(
        route: str, until: int = 360, since: int = 0, **gap: float
    ) -> list[dict]:
        times = range(since, until + 1, 30)
        return [
            make_ping(t, bus, route=route, **offset)
            for t in times
            for bus, offset in (("B-2", {}), ("B-10", gap))
        ]

    def make_single_bus_pings(route: str, since: int, until: int) -> list[dict]:
        return [make_ping(t, "B-2", route=route) for t in range(since, until + 1, 30)]

    events = [
        *make_pair_pings("inside", north=199.9),
        *make_pair_pings("outside", north=200.1),
        *make_pair_pings("east", east=55.6),
        *make_pair_pings("90 s old", until=210),
        *make_pair_pings("91 s old", until=180)
        + [make_ping(209, "B-10", route="91 s old")]
        + make_single_bus_pings("91 s old", 210, 330),
        *make_pair_pings("parts in time", until=300)
        + [make_ping(330, "B-2", north=900, route="parts in time")],
        *make_pair_pings("parts late", until=300)
        + [make_ping(330.001, "B-2", north=900, route="parts late")],
        *make_pair_pings("rearmed", until=0)
        + make_single_bus_pings("rearmed", 30, 1200)
        + make_pair_pings("rearmed", since=1230, until=1800),
        *make_pair_pings("rejoins")
        + [make_ping(390, "B-2", north=900, route="rejoins")]
        + make_pair_pings("rejoins", since=420, until=1500),
        *make_pair_pings("input ends", since=2000, until=2330),
    ]
    expected = [
        ("inside", 300, 199.9),
        ("east", 300, 55.6),
        ("90 s old", 300, 0.0),
        ("parts late", 300, 0.0),
    ]
    expected += [("rearmed", 1380, 0.0), ("rejoins", 300, 0.0), ("rejoins", 720, 0.0)]
    expected_rows = [
        (route, "B-10", "B-2", time_at(second), metres)
        for route, second, metres in expected
    ]
    assert sorted(brute_force.bunching(events)) == sorted(expected_rows)
    assert_same_rows(
        bunching_alerts(parse_bus_pings(records(spark, events))).select(*ALERT_COLUMNS),
        expected_rows,
    )


def generate_fleet_events(
    seed: int, num_buses: int = 6, max_steps: int = 70
) -> list[dict]:
    """Generate slightly out-of-order pings, with duplicates and reporting gaps, for buses that bunch and separate."""
    rng, arrivals = random.Random(seed), []
    for route, fleet_size in (("R1", num_buses), ("R2", 2), ("R3", 3)):
        for bus in range(fleet_size):
            time, north = 0, rng.uniform(0, 300)
            for _ in range(rng.randint(max_steps // 3, max_steps)):
                time += rng.choices([30, 0, 15, 120, 450], [30, 1, 2, 3, 2])[0]
                north = rng.uniform(0, 450) if rng.random() < 0.05 else north
                arrivals += [
                    (
                        time + rng.choices([0, 25, 200], [20, 4, 1])[0],
                        make_ping(time, f"B{bus}", north, route=route),
                    )
                ]
    return [
        event
        for _, event in sorted(
            arrivals + rng.sample(arrivals, 10), key=lambda item: item[0]
        )
    ]


@pytest.mark.parametrize("seed", [1, 2])
def test_bunching_matches_brute_force(strained, seed):
    events = generate_fleet_events(seed)
    assert len(brute_force.bunching(events)) > 10
    assert_same_rows(
        bunching_alerts(parse_bus_pings(records(strained, events))).select(
            *ALERT_COLUMNS
        ),
        brute_force.bunching(events),
    )


def test_nearest_gaps_in_dense_clusters_match_brute_force(spark):
    rng = random.Random(6)
    max_offsets = [0] * 12 + [3] * 10 + [400] * 10 + [90_000] * 8
    events = [
        make_ping(
            time + rng.randrange(3),
            f"B{bus}",
            rng.uniform(0, max_offset),
            rng.uniform(0, max_offset),
        )
        for bus, max_offset in enumerate(max_offsets)
        for time in rng.sample(range(0, 330, 30), 5)
    ]
    gaps_df = compute_nearest_gaps(
        parse_bus_pings(records(spark, events)), crowd=4
    ).withColumn("gap_metres", F.round("gap_metres", 3))
    assert_same_rows(
        gaps_df,
        [
            (*row[:4], row[4] and round(row[4], 3))
            for row in brute_force.nearest_gaps(events)
        ],
    )


def run_detectors_with_restarts(spark, base_dir, batches):
    """Restart the stream for each (detector, events) pair and yield all incidents published so far.

    The second batch is replayed to simulate a crash before its commit.
    """
    writer = FolderTopicWriter(base_dir / "in")
    topic = str(base_dir / "incidents")
    progress_dir = base_dir / "progress"
    for batch_index, (detector, events) in enumerate(batches):
        writer.deliver(events)
        finish(start_detector(spark, detector, writer.path, topic, str(progress_dir)))
        if batch_index == 1:
            delete_last_commit(progress_dir)
            finish(
                start_detector(spark, detector, writer.path, topic, str(progress_dir))
            )
        yield read_incidents(spark, topic)


def test_emergencies_across_restarts(spark, tmp_path):
    *_, incidents_df = run_detectors_with_restarts(
        spark,
        tmp_path,
        [
            (EmergencyDetector(), AIR_EVENTS[start:end])
            for start, end in ((0, 2), (2, 6), (6, 8))
        ],
    )
    assert_same_rows(incidents_df.select("event_time", "aqi"), EXPECTED_AIR_ALERTS)


def test_gridlock_tracks_consecutive_breaches_across_restarts(spark, tmp_path):
    events = [
        make_signal_reading(second, wait) for second, wait in enumerate(WAIT_TIMES)
    ]
    batches = events[:5], events[5:8], events[8:14], events[14:]
    *_, incidents_df = run_detectors_with_restarts(
        spark, tmp_path, [(GridlockDetector(), batch) for batch in batches]
    )
    assert_same_rows(
        incidents_df.select("event_time", "avg_wait_sec"), EXPECTED_GRIDLOCK_ALERTS
    )


def test_streaming_bunching_is_independent_of_batch_boundaries(spark, tmp_path):
    events = generate_fleet_events(7)
    boundaries = [0, 60, 130, 145, 290, len(events)]
    batches = [
        (
            BunchingDetector(
                strict=True, patience_ms=0 if end == len(events) else None
            ),
            events[start:end],
        )
        for start, end in zip(boundaries, boundaries[1:])
    ]
    *_, incidents_df = run_detectors_with_restarts(spark, tmp_path, batches)
    expected = brute_force.bunching(brute_force.drop_late_pings(events))
    assert sorted(expected) != sorted(brute_force.bunching(events))
    assert_same_rows(incidents_df.select(*ALERT_COLUMNS), expected)


def test_idle_route_alerts_once_when_other_routes_advance_event_time(spark, tmp_path):
    bunched_pings = [make_ping(time, bus) for time in range(0, 301, 30) for bus in "AB"]
    resumed_pings = [
        make_ping(100, "A", north=900),
        *(make_ping(time, bus) for time in (320, 400, 800) for bus in "AB"),
    ]
    batches = [bunched_pings, [make_ping(391, "C", route="R2")], resumed_pings]
    runs = run_detectors_with_restarts(
        spark, tmp_path, [(BunchingDetector(), events) for events in batches]
    )
    counts = [incidents_df.count() for incidents_df in runs]
    assert counts == [0, 1, 1]


@pytest.mark.parametrize("strict", [False, True])
def test_idle_route_is_flushed_only_at_end_of_input(spark, tmp_path, strict):
    """On R1, a ping six seconds out of order separates the buses in time to prevent an alert. R3 stays idle."""
    writer = FolderTopicWriter(tmp_path / "in")
    empty_topic = FolderTopicWriter(tmp_path / "idle").path
    output_dirs = str(tmp_path / "incidents"), str(tmp_path / "progress")

    def detect_bunched_routes(end_of_input: bool = False) -> list[str]:
        if strict:
            finish(
                start_strict_bunching(
                    spark, writer.path, *output_dirs, end_of_input=end_of_input
                )
            )
        else:
            finish(
                *start_incident_detection(
                    spark,
                    empty_topic,
                    empty_topic,
                    writer.path,
                    *output_dirs,
                    end_of_input=end_of_input,
                )
            )
        return [
            incident.entity_id
            for incident in read_incidents(spark, output_dirs[0]).collect()
        ]

    bunched_pings = [
        make_ping(time, bus, route=route)
        for time in range(0, 301, 30)
        for bus in "AB"
        for route in ("R1", "R3")
    ]
    writer.deliver([*bunched_pings, make_ping(331, "C", route="R2")])
    assert detect_bunched_routes() == []
    writer.deliver([make_ping(325, "A", north=900), make_ping(-3600, "B")])
    assert detect_bunched_routes() == []
    assert detect_bunched_routes(end_of_input=True) == ["R3"]
    late_df = spark.read.option("recursiveFileLookup", True).parquet(
        str(next(tmp_path.rglob("late")))
    )
    assert_same_rows(late_df.select("route_id", "bus_id"), [("R1", "B")])


def test_batch_writes_state_only_for_affected_routes(spark, tmp_path):
    all_route_pings = [
        make_ping(0, bus, route=route) for bus in "AB" for route in ("R1", "R2", "R3")
    ]
    list(
        run_detectors_with_restarts(
            spark,
            tmp_path,
            [
                (BunchingDetector(), events)
                for events in (all_route_pings, [make_ping(30, "A")])
            ],
        )
    )
    state_changes_df = spark.read.parquet(
        str(tmp_path / "progress" / "memory" / "_changes" / "1")
    )
    route_id_col = F.coalesce(
        *(f"{table}.route_id" for table in BunchingDetector.memory)
    )
    assert_same_rows(state_changes_df.select(route_id_col).distinct(), [("R1",)])


def test_evicts_stale_positions_from_state(spark):
    detector = BunchingDetector(forget_after_ms=600_000)
    empty_state = {
        name: empty_dataframe(spark, schema) for name, schema in detector.memory.items()
    }
    events = [
        make_ping(0, "gone"),
        make_ping(500, "idle"),
        *(make_ping(time, "active") for time in (940, 970, 1000)),
    ]
    _, new_state = detector.step(records(spark, events), empty_state)
    assert_same_rows(
        new_state["positions"].select("seq", "bus_id"),
        [(2, "idle"), (4, "active"), (5, "active")],
    )


def test_published_payloads_for_all_incident_types(spark, tmp_path):
    latitudes = {"A": 12.97, "B": 12.9705}
    bunched_pings = [
        make_ping(time, bus, lat=lat, lon=77.5)
        for time in range(0, 361, 30)
        for bus, lat in latitudes.items()
    ]
    future_readings = [
        make_signal_reading(0, wait, timestamp="2999-01-01T00:00:00Z")
        for wait in (190, 205, 215)
    ]
    feeds = (
        FolderTopicWriter(tmp_path / "air").deliver([air(0.289, 325)]),
        FolderTopicWriter(tmp_path / "traffic").deliver(future_readings),
        FolderTopicWriter(tmp_path / "bus").deliver(bunched_pings),
    )
    topic = str(tmp_path / "incidents")
    paths = *(feed.path for feed in feeds), topic, str(tmp_path / "progress")
    finish(*start_incident_detection(spark, *paths, end_of_input=True))
    payloads = [json.loads(row.payload) for row in read_topic(spark, topic).collect()]
    assert read_topic(spark, topic).select("seq").distinct().count() == 3
    emergency, bunching, gridlock = sorted(
        payloads, key=lambda incident: incident["incident_type"]
    )
    assert all(
        list(fields) == sorted(fields)
        for incident in payloads
        for fields in (incident, incident["details"])
    )
    assert emergency["details"] == {"aqi": 325, "threshold": 300}
    assert emergency["event_time"] == "2026-03-01T08:00:00.289000Z"
    assert gridlock["details"] == {"avg_wait_sec": 215, "consecutive_cycles": 3}
    assert gridlock["detection_latency_ms"] == 0
    assert (bunching["zone"], bunching["entity_id"], bunching["event_time"]) == (
        None,
        "R1",
        "2026-03-01T08:05:00Z",
    )
    assert bunching["details"] == {
        "bus_id_1": "A",
        "bus_id_2": "B",
        "distance_metres": 55.6,
        "duration_seconds": 300,
        "route_id": "R1",
    }
