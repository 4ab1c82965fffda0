"""Tests for report queries on small synthetic inputs with hand-computed expected values."""

from __future__ import annotations

from datetime import date

import pyarrow.parquet as pq
import pytest

from metrolens.plans.catalog import discover_queries
from tests.builders import (
    TABLE_ARROW_SCHEMAS,
    air,
    time_at,
    make_meter_reading,
    make_ping,
    make_record_table,
    build_arrow_table,
)
from tests.cities import write_empty_dataset
from tests.comparison import assert_same_rows

MINUTE, HOUR, DAY = 60, 3600, 86400


@pytest.fixture
def query(spark, tmp_path):
    def run_query(name: str, **tables: list):
        write_empty_dataset(tmp_path)
        for table, rows in tables.items():
            arrow_table = (
                build_arrow_table(rows, TABLE_ARROW_SCHEMAS[table])
                if table in TABLE_ARROW_SCHEMAS
                else make_record_table(rows)
            )
            pq.write_table(arrow_table, tmp_path / f"{table}.parquet")
        return discover_queries()[name](spark, str(tmp_path))

    return run_query


def test_headways_are_grouped_by_direction_and_long_gaps_are_counted(query):
    def make_departure_pings(second: int, bus: str, north: int) -> list[dict]:
        return [
            make_ping(second - 30, bus, speed_kmh=0),
            make_ping(second, bus, speed_kmh=0),
            make_ping(second + 30, bus, north),
        ]

    northbound = [(0, "A"), (600, "B"), (600 + HOUR, "C"), (601 + 2 * HOUR, "D")]
    pings = [
        event
        for second, bus in northbound
        for event in make_departure_pings(second, bus, 200)
    ]
    pings += [
        *make_departure_pings(300, "E", -200),
        *make_departure_pings(300 + 2 * HOUR, "F", -200),
    ]
    mean_wait = (600**2 + 3600**2) / (2 * 4200)
    expected = [
        (1, "R1", 1, 2, 2100.0, 600.0, mean_wait, 1),
        (1, "R1", 2, 0, None, None, None, 1),
    ]
    assert_same_rows(query("stop_headways", bus_gps=pings), expected)


def test_late_reading_is_dropped_once_watermark_reaches_window_end(query):
    readings = [
        make_meter_reading(HOUR, 1),
        make_meter_reading(15 * MINUTE - 1, 2),
        make_meter_reading(15 * MINUTE, 4),
        make_meter_reading(45 * MINUTE, 8),
    ]
    losses = [(5, 2, 6.0), (45, 1, 2.0), (360, 0, 0.0), (1440, 0, 0.0)]
    assert_same_rows(
        query("late_energy_loss", smart_meters=readings),
        [("W1", 4, 15.0, *loss) for loss in losses],
    )


def test_catch_up_estimate_requires_lag_decrease_in_last_two_minutes(query):
    samples = {
        "gaining": [(-1, 0, 9000), (0, 100, 1000), (120, 700, 1240), (130, None, 1300)],
        "level": [(0, 0, 50), (10, 20, 70)],
        "done": [(0, 5, 5)],
    }
    offsets = [
        (time_at(second), group, "t", 0, *offset_pair)
        for group, rows in samples.items()
        for second, *offset_pair in rows
    ]
    expected = [
        ("gaining", 540, 2.0, 5.0, 180.0),
        ("level", 50, 2.0, 2.0, None),
        ("done", 0, None, None, 0.0),
    ]
    assert_same_rows(query("consumer_catch_up", consumer_offsets=offsets), expected)


def test_stall_requires_three_distinct_samples_with_known_lag(query):
    partitions = [
        [(0, 5, 6), (8, 5, 9), (HOUR, 5, 8), (HOUR + 8, 6, 9)],
        [(0, 5, 6), (8, 5, 6), (8, 5, 6)],
        [
            (0, 5, 6),
            (8, 5, 6),
            (16, 5, None),
            (24, 5, 6),
            (32, 5, 6),
            (40, 5, 5),
            (48, 5, 6),
        ],
    ]
    offsets = [
        (time_at(second), "g", "t", partition, *offset_pair)
        for partition, rows in enumerate(partitions)
        for second, *offset_pair in rows
    ]
    assert_same_rows(
        query("consumer_stalls", consumer_offsets=offsets),
        [("g", "t", 0, time_at(0), time_at(HOUR), 3, 5, 4)],
    )


def test_nearest_arrival_ties_break_by_earliest_time_then_lowest_bus_id(query):
    schedule = [(1, "R1", None, None, "08:30:00"), (2, "R2", None, None, "24:00:00")]
    pings = [
        make_ping(1739.5, "V-9"),
        make_ping(1139.5, "V-10"),
        make_ping(1739.5, "V-10"),
        make_ping(1860.5, "A"),
        make_ping(2461, "A"),
    ]
    result_df = query(
        "schedule_adherence",
        route_schedule=schedule,
        bus_gps=[*pings, make_ping(0, "B", route="R2")],
    )
    assert_same_rows(
        result_df,
        [("R1", date(2026, 3, 1), time_at(1800), 4, "V-10", time_at(1739.5), -61)],
    )


def test_tied_wards_share_a_rank_and_earliest_peak_is_selected(query):
    readings = [
        make_meter_reading(900, 2),
        make_meter_reading(899, 2, None),
        make_meter_reading(0, 4, ward="W2"),
        make_meter_reading(0, 1, ward="W3"),
    ]
    readings += [make_meter_reading(DAY, 3), make_meter_reading(2 * DAY, 5, ward="W2")]
    day1, day2, day3 = (date(2026, 3, day) for day in (1, 2, 3))
    expected = [
        ("W1", day1, 4.0, 1, time_at(0), 2.0, 1, None),
        ("W2", day1, 4.0, 1, time_at(0), 4.0, 1, None),
        ("W3", day1, 1.0, 1, time_at(0), 1.0, 3, None),
        ("W1", day2, 3.0, 1, time_at(DAY), 3.0, 1, 4.0),
        ("W2", day3, 5.0, 1, time_at(2 * DAY), 5.0, 1, None),
    ]
    assert_same_rows(query("ward_energy_daily", smart_meters=readings), expected)


def test_adjacent_advisories_merge_into_one_episode(query):
    """The sliding windows containing a reading span from 9 minutes before it to 10 minutes after."""
    zones = [
        (1, "NORTH", "Old", 5, 1),
        (2, "NORTH", "New", 100, None),
        (3, "SOUTH", "South", None, 2),
    ]
    readings = [
        air(0, 151),
        air(19 * MINUTE, 200),
        air(39 * MINUTE, 160),
        air(2 * HOUR, 150),
    ]
    readings += [air(0, 300, zone="SOUTH"), air(0, 300, zone="UNLISTED")]
    expected = [
        ("NORTH", time_at(-9 * MINUTE), time_at(29 * MINUTE), 20, 200.0, None, 3800),
        ("NORTH", time_at(30 * MINUTE), time_at(49 * MINUTE), 10, 160.0, None, 1900),
        ("SOUTH", time_at(-9 * MINUTE), time_at(10 * MINUTE), 10, 300.0, 2, None),
    ]
    assert_same_rows(
        query("advisory_episodes", air_quality=readings, zone_profile=zones), expected
    )
