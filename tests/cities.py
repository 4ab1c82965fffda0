"""Synthetic city datasets for tests: one empty, and one that combines all edge cases.

The edge-case dataset contains deliberately corrupted payloads. Each feed is skewed so that one device produces about a
third of the records, and one record is duplicated many times.
"""

from __future__ import annotations

import json
import math
import random
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq

from metrolens.sources.dataset import TOPICS
from tests.builders import (
    METRES_PER_DEGREE,
    RECORD_ARROW_SCHEMA,
    START,
    TABLE_ARROW_SCHEMAS,
    air,
    time_at,
    make_meter_reading,
    make_ping,
    serialize_event,
    make_signal_reading,
    build_arrow_table,
)

SECONDS_PER_HOUR = 3600
ZONES = ["NORTH", "NORTH", "NORTH", "SÖDER", "north", "NOWHERE", "", None]
WARDS = ["W1", "W1", "W1", "W/2", " W1", "w1", "007", "Ö%20:=", ""]
TEXTS = [
    "Plain",
    "",
    None,
    ' pad, "quoted" ',
    "two\nlines",
    "two\r\nlines",
    "back\\slash",
    "広場",
    "#hash",
    "null",
]
EDGE_CASE_TIMESTAMPS = [
    *(
        "2000-01-01T00:00:00Z",
        "1969-12-31T23:59:59.9995Z",
        "1970-01-01T00:00:00+05:30",
        "2026-03-01 09:00:00.5",
    ),
    *("2026-03-01T14:30:00+05:30", "2026-02-30T00:00:00Z", "2026-03-01T24:00:00Z"),
    *("0001-01-01T00:00:00", "2026-03-01", " 2026-03-01T09:00:00Z"),
    *(
        "2026-03-01T09:00:00+18:01",
        "2026-03-01T09:00:00.1234567Z",
        "2026-03-01T09:00:00Z\n",
        "",
        1772355600,
        None,
    ),
]
EDGE_CASE_VALUES = [
    None,
    "12",
    True,
    False,
    [1.5],
    {"lat": 1},
    -1,
    0,
    90,
    100,
    160,
    180,
    500,
    501,
    "",
]
# Near the equator, across the date line and over the pole.
BASE_COORDINATES = [(0.001, -0.001), (-33.0, 179.9995), (89.9985, 10.0)]


def write_empty_dataset(folder: Path) -> str:
    for name, schema in {
        **dict.fromkeys(TOPICS, RECORD_ARROW_SCHEMA),
        **TABLE_ARROW_SCHEMAS,
    }.items():
        pq.write_table(schema.empty_table(), folder / f"{name}.parquet")
    return str(folder)


def write_edge_case_dataset(folder: Path, seed: int = 0) -> str:
    rng = random.Random(seed)
    feeds = {
        "bus_gps": (_generate_gps_events(rng), "route_id"),
        "air_quality": (_generate_air_quality_events(rng), "sensor_id"),
        "smart_meters": (_generate_meter_events(rng), "meter_id"),
        "traffic_signals": (_generate_signal_events(rng), "junction_id"),
    }
    tables = {
        name: build_arrow_table(
            _assign_offsets(rng, _simulate_delivery(rng, *feed)), RECORD_ARROW_SCHEMA
        )
        for name, feed in feeds.items()
    }
    tables["route_changes"] = build_arrow_table(
        _assign_offsets(rng, _generate_route_changes(rng)), RECORD_ARROW_SCHEMA
    )
    tables["dead_letters"] = build_arrow_table(
        _assign_offsets(rng, _generate_dead_letters(rng)), RECORD_ARROW_SCHEMA
    )
    rows_by_table = {
        "route_schedule": _generate_timetable(rng),
        "zone_profile": _generate_zone_profile(rng),
        "consumer_offsets": _generate_offsets(rng),
    }
    tables |= {
        name: build_arrow_table(rng.sample(rows, len(rows)), TABLE_ARROW_SCHEMAS[name])
        for name, rows in rows_by_table.items()
    }
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def _generate_gps_events(rng: random.Random) -> list[dict]:
    events = []
    for route, bus_count, location_index in [
        ("R1", 7, 0),
        ("R2", 3, 1),
        ("R3", 3, 2),
        ("", 2, 0),
        ("r1", 2, 0),
    ]:
        lat, lon = BASE_COORDINATES[location_index]
        for bus in rng.sample(
            ["B-2", "B-10", "B|3", "b-2", "Bö", "", "B-7"], bus_count
        ):
            for day in range(2):
                seconds = day * 24 * SECONDS_PER_HOUR + rng.randrange(0, 120, 30)
                north = rng.uniform(0, 250)
                east = rng.uniform(0, 99)
                for _ in range(90 if bus == "B-2" else 26):
                    seconds += rng.choices(
                        [30, 0, 0.0004, 60, 90, 150, 400, 600, 601],
                        [40, 2, 1, 4, 3, 3, 2, 1, 1],
                    )[0]
                    speed = rng.choice([0, 0, 0, 5, 10, 14.9, 45, 60])
                    north += rng.gauss(0, 3 + speed * 2) - north * speed / 400
                    east += rng.gauss(0, 3 + speed) - east * speed / 400
                    degrees_east = (
                        east / METRES_PER_DEGREE / math.cos(math.radians(lat))
                    )
                    position = {
                        "lat": round(min(lat + north / METRES_PER_DEGREE, 90), 7),
                        "lon": round((lon + degrees_east + 180) % 360 - 180, 7),
                    }
                    measurements = {
                        "speed_kmh": speed,
                        "occupancy_pct": rng.choice([0, 35.5, 90, 100]),
                    }
                    events.append(
                        make_ping(seconds, bus, route=route, **position, **measurements)
                    )
    return events


def _generate_air_quality_events(rng: random.Random) -> list[dict]:
    events = []
    for sensor_index, zone in enumerate([*ZONES, "NORTH", "NORTH"]):
        seconds, aqi = 0, 100
        while seconds < 30 * SECONDS_PER_HOUR:
            seconds += rng.choice(
                [60, 300, 600]
                if sensor_index == 0
                else [900, 1800, 1800, 3600, 7200, 7200.000001]
            )
            aqi = (
                aqi
                if rng.random() < 0.6
                else rng.choice([20, 149.5, 150, 150.5, 220, 300, 301, 480])
            )
            events.append(air(seconds, aqi, f"S{sensor_index}", zone, pm25=aqi / 2))
    return events


def _generate_meter_events(rng: random.Random) -> list[dict]:
    events = []
    for meter_index, ward in enumerate([*WARDS, *["W1"] * 9]):
        seconds, voltage = 0, 230
        while seconds < 42 * SECONDS_PER_HOUR:
            intervals = [
                1800,
                SECONDS_PER_HOUR,
                3 * SECONDS_PER_HOUR,
                25 * SECONDS_PER_HOUR,
                26 * SECONDS_PER_HOUR,
            ]
            seconds += (
                450
                if meter_index == 0
                else rng.choices(intervals, [20, 90, 4, 1, 1])[0]
            )
            voltage = (
                voltage
                if rng.random() < 0.5
                else rng.choice([0, 206.5, 207, 230, 253, 253.5])
            )
            if seconds < 42 * SECONDS_PER_HOUR:
                events.append(
                    make_meter_reading(
                        seconds,
                        rng.randint(-2, 24) / 8,
                        f"M{meter_index}",
                        ward,
                        voltage=voltage,
                    )
                )
    return events + [
        {**event, "kwh_reading": 9.5, "ward_id": rng.choice(WARDS)}
        for event in rng.sample(events, 30)
    ]


def _generate_signal_events(rng: random.Random) -> list[dict]:
    events = []
    for junction_index, zone in enumerate(ZONES):
        seconds, wait_seconds = 0, 60
        while seconds < 30 * SECONDS_PER_HOUR:
            seconds += (
                rng.choice([120, 600.0007])
                if junction_index == 0
                else rng.choice([120, 1800, 3600])
            )
            wait_seconds = (
                wait_seconds
                if rng.random() < 0.4
                else rng.choice([-1, 30, 90.25, 180, 180.5, 200, 260])
            )
            events.append(
                make_signal_reading(
                    seconds,
                    wait_seconds,
                    f"J{junction_index}",
                    zone,
                    vehicle_count=rng.choice([-1, 0, 20, 45, 80]),
                )
            )
    return events


def _simulate_delivery(
    rng: random.Random, events: list[dict], key_field: str
) -> list[tuple]:
    """Return (arrival time, key, payload) tuples with simulated delays, duplicates and corruption."""
    messages = []
    for event in [*events, *rng.sample(events, 25), *[events[len(events) // 3]] * 60]:
        seconds = (datetime.fromisoformat(event["timestamp"]) - START).total_seconds()
        delay = rng.choices(
            [0, -2, 20, 31, 900, 14 * SECONDS_PER_HOUR], [80, 3, 8, 3, 3, 3]
        )[0]
        key = rng.choices([event[key_field], None, "", "R2"], [94, 2, 2, 2])[0]
        messages.append(
            (
                seconds + delay,
                key,
                (
                    _corrupt_payload(rng, event)
                    if rng.random() < 0.15
                    else serialize_event(event)
                ),
            )
        )
    return messages


def _corrupt_payload(rng: random.Random, event: dict) -> str | None:
    payload = serialize_event(event)
    field = rng.choice(sorted(event))
    malformed_payloads = [
        *(
            None,
            "",
            "null",
            "{}",
            f"[{payload}]",
            payload[:-9],
            f"{payload} x",
            payload * 2,
            f"{payload}]",
            f"{payload[:-1]},}}",
        ),
        *(
            f'{payload[:-1]},"{field}":1}}',
            f'{payload[:-1]},"x":NaN}}',
            f'{payload[:-1]},"x":{{"a":1,"a":1}}}}',
        ),
    ]
    return rng.choice(
        [
            rng.choice(malformed_payloads),
            serialize_event({**event, field: rng.choice(EDGE_CASE_VALUES)}),
            serialize_event(
                {
                    **event,
                    **{
                        name: rng.choice(EDGE_CASE_VALUES)
                        for name in rng.sample(sorted(event), 3)
                    },
                }
            ),
            serialize_event({**event, "timestamp": rng.choice(EDGE_CASE_TIMESTAMPS)}),
            serialize_event(
                {name: value for name, value in event.items() if name != field}
            ),
            serialize_event(
                {
                    **event,
                    "terminal": "stray",
                    "Zone": {"z": [1, None], "a": '"event":'},
                    "é": 1e-30,
                }
            ),
            " "
            + json.dumps(dict(reversed(event.items())), indent=1, ensure_ascii=False)
            + "\n",
        ]
    )


def _assign_offsets(rng: random.Random, messages: list[tuple]) -> list[tuple]:
    """Assign non-contiguous offsets in approximate arrival order and return the rows in random order."""
    sorted_messages = sorted(
        messages, key=lambda message: message[0] + rng.uniform(0, 5)
    )
    rows = [
        (3 * i - 50, rng.choice([0, 0, 1, 2]), key, payload, time_at(seconds))
        for i, (seconds, key, payload) in enumerate(sorted_messages)
    ]
    return rng.sample(rows, len(rows))


def _generate_schedule(rng: random.Random) -> tuple:
    arrival_times = ["08:15:00"] * 4 + ["23:59:59", "24:00:00", "8:15", None]
    return rng.choice(TEXTS), rng.choice(TEXTS[:3]), rng.choice(arrival_times)


def _generate_timetable(rng: random.Random) -> list[tuple]:
    routes = ["R1", "R1", "R2", "R9", "", None, *(f"X{i % 12}" for i in range(30))]
    return [
        (2 * line_no, route, *_generate_schedule(rng))
        for line_no, route in enumerate(routes)
    ]


def _generate_route_changes(rng: random.Random) -> list[tuple]:
    messages, schedule = [], _generate_schedule(rng)
    for _ in range(120):
        schedule = schedule if rng.random() < 0.5 else _generate_schedule(rng)
        change = dict(
            zip(
                ["route_id", "route_name", "terminal", "scheduled_arrival_time"],
                ["R2", *schedule],
            )
        )
        key = rng.choice(["R1", "R1", "R1", "R1", "R3", "R8", "", None])
        seconds = rng.randrange(60, 1500, 30)
        messages.append(
            (
                seconds,
                key,
                (
                    _corrupt_payload(rng, change)
                    if rng.random() < 0.3
                    else serialize_event(change)
                ),
            )
        )
    return messages


def _generate_dead_letters(rng: random.Random) -> list[tuple]:
    messages = []
    for i in range(260):
        event_by_topic = {
            "air_quality": air(i % 9),
            "bus_gps": make_ping(i % 7, "B-2"),
            "x": air(0),
        }
        topic, event = rng.choice(list(event_by_topic.items()))
        for field in rng.sample(sorted(event), 2):
            if rng.random() < 0.7:
                event[field] = rng.choice(
                    ["12", "12.50", "007", "-3", "1e1", "12.", " 12", "999", "١٢", None]
                )
        error_type = rng.choice(
            ["NULL_AQI", "NULL_AQI", "null_aqi", "TOTAL", "UNKNOWN", None, 7, *TEXTS]
        )
        envelope = {
            "original_topic": topic,
            "original_key": "k",
            "error_type": error_type,
            "event": event,
        }
        seconds = rng.choice(
            [
                0,
                299.999,
                300,
                -89 * 24 * SECONDS_PER_HOUR
                + rng.randrange(0, 90 * SECONDS_PER_HOUR, 3 * SECONDS_PER_HOUR),
            ]
        )
        messages.append(
            (
                seconds,
                "k",
                (
                    _corrupt_payload(rng, envelope)
                    if rng.random() < 0.15
                    else serialize_event(envelope)
                ),
            )
        )
    return messages


def _generate_zone_profile(rng: random.Random) -> list[tuple]:
    zones = ["NORTH", "SÖDER", "NORTH", None, "", "EMPTY"]
    populations = [2_000_000_000, None]
    return [
        (line_no, zone, rng.choice(TEXTS), populations[line_no % 2], line_no or None)
        for line_no, zone in enumerate(zones)
    ]


def _generate_offsets(rng: random.Random) -> list[tuple]:
    rows = []
    for consumer_group, partition, sample_count in [
        ("signals-high", 0, 150),
        ("signals-standard", 0, 60),
        ("", 0, 30),
        ("", 1, 30),
    ]:
        for sample_index in rng.sample(range(sample_count + 9), sample_count):
            committed_offset = 5_000_000_000 + sample_index // 5
            end_offset = rng.choices(
                [
                    committed_offset + 7,
                    committed_offset + 9,
                    committed_offset,
                    committed_offset - 1,
                    None,
                ],
                [10, 10, 1, 1, 1],
            )[0]
            rows.append(
                (
                    time_at(8 * sample_index),
                    consumer_group,
                    "t",
                    partition,
                    rng.choices([committed_offset, None], [20, 1])[0],
                    end_offset,
                )
            )
    return rows + rng.sample(rows, 20)
