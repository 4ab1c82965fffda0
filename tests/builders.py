"""Builders for synthetic test records. All IDs, locations and readings are fictional."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

START = datetime(2026, 3, 1, 8, tzinfo=UTC)
METRES_PER_DEGREE = 6_371_000 * math.pi / 180

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
RECORD_ARROW_SCHEMA = pa.schema(
    {
        "seq": pa.int64(),
        "topic_partition": pa.int32(),
        "record_key": pa.string(),
        "payload": pa.string(),
    }
).append(pa.field("arrived_at", _TIMESTAMP_TYPE))
TABLE_ARROW_SCHEMAS = {
    "route_schedule": pa.schema(
        {"line_no": pa.int64()}
        | dict.fromkeys(
            ["route_id", "route_name", "terminal", "scheduled_arrival_time"],
            pa.string(),
        )
    ),
    "zone_profile": pa.schema(
        {"line_no": pa.int64(), "zone": pa.string(), "zone_name": pa.string()}
        | {"population": pa.int32(), "number_of_schools": pa.int32()}
    ),
    "consumer_offsets": pa.schema(
        {
            "sampled_at": _TIMESTAMP_TYPE,
            "consumer_group": pa.string(),
            "topic": pa.string(),
            "topic_partition": pa.int32(),
        }
        | {"committed_offset": pa.int64(), "end_offset": pa.int64()}
    ),
}


def time_at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def iso_time_at(seconds: float) -> str:
    return time_at(seconds).isoformat().replace("+00:00", "Z")


def air(
    seconds: float,
    aqi: object = 100,
    sensor: str | None = "S1",
    zone: str | None = "NORTH",
    **overrides: object,
) -> dict:
    measurements = {"pm25": 40.5, "pm10": 70.0, "no2": 20.0, "aqi": aqi}
    return {
        "sensor_id": sensor,
        "zone": zone,
        **measurements,
        "timestamp": iso_time_at(seconds),
        **overrides,
    }


def make_ping(
    seconds: float,
    bus: str | None,
    north: float = 0,
    east: float = 0,
    route: str = "R1",
    **overrides: object,
) -> dict:
    """Build a bus GPS ping offset by ``north`` and ``east`` metres from latitude 0, longitude 0."""
    position = {"lat": north / METRES_PER_DEGREE, "lon": east / METRES_PER_DEGREE}
    measurements = {"speed_kmh": 20.0, "occupancy_pct": 50.0}
    return {
        "bus_id": bus,
        "route_id": route,
        **position,
        **measurements,
        "timestamp": iso_time_at(seconds),
        **overrides,
    }


def make_meter_reading(
    seconds: float,
    kwh: object = 1.0,
    meter_id: str | None = "M1",
    ward: str = "W1",
    **overrides: object,
) -> dict:
    measurements = {"kwh_reading": kwh, "voltage": 230.0, "power_factor": 0.875}
    return {
        "meter_id": meter_id,
        "ward_id": ward,
        **measurements,
        "timestamp": iso_time_at(seconds),
        **overrides,
    }


def make_signal_reading(
    seconds: float,
    wait_seconds: object,
    junction: str = "J1",
    zone: str | None = "NORTH",
    **overrides: object,
) -> dict:
    measurements = {
        "avg_wait_sec": wait_seconds,
        "vehicle_count": 30,
        "signal_phase": "GO",
    }
    return {
        "junction_id": junction,
        "zone": zone,
        **measurements,
        "timestamp": iso_time_at(seconds),
        **overrides,
    }


def serialize_event(event: dict | str | None) -> str | None:
    return (
        json.dumps(event, sort_keys=True, separators=(",", ":"))
        if isinstance(event, dict)
        else event
    )


def make_record(
    event: dict | str | None,
    key: str | None = "key",
    arrived: float = 0,
    partition: int = 0,
) -> tuple:
    return partition, key, serialize_event(event), time_at(arrived)


def make_record_table(events: Iterable, first_seq: int = 1) -> pa.Table:
    """Build an Arrow table from events or ``make_record`` tuples, given in arrival order."""
    rows = [
        (seq, *(e if isinstance(e, tuple) else make_record(e)))
        for seq, e in enumerate(events, start=first_seq)
    ]
    return build_arrow_table(rows, RECORD_ARROW_SCHEMA)


def build_arrow_table(rows: Iterable[tuple], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def records(spark: SparkSession, events: Iterable, first_seq: int = 1) -> DataFrame:
    return spark.createDataFrame(make_record_table(events, first_seq))


class FolderTopicWriter:
    """Appends batches of test records to a folder-backed topic."""

    def __init__(self, folder: Path):
        folder.mkdir()
        self.path = str(folder)
        self._next_seq = 1

    def deliver(self, events: Iterable) -> FolderTopicWriter:
        table = make_record_table(events, self._next_seq)
        temp_path = Path(self.path, ".unfinished")
        pq.write_table(table, temp_path)
        temp_path.rename(temp_path.with_name(f"{self._next_seq:08d}.parquet"))
        self._next_seq += len(table)
        return self
