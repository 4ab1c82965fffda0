"""Schemas and validation rules for each feed."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

TEXT = "string"
NUMBER = "double"


@dataclass(frozen=True)
class ValidationRule:
    """A rule that a record passes only if the SQL predicate ``holds`` is true for its decoded fields."""

    error_type: str
    reason: str
    holds: str


@dataclass(frozen=True)
class Feed:
    """Schema for a topic of JSON objects. Fields not listed in ``optional`` are required.

    For ``nullable`` fields, rules can use ``<field>_is_null`` to distinguish a JSON null from a type mismatch.
    """

    name: str
    fields: Mapping[str, str]
    device: str | None = None
    optional: tuple[str, ...] = ()
    nullable: tuple[str, ...] = ()
    rules: tuple[ValidationRule, ...] = ()

    @property
    def required(self) -> list[str]:
        return [field for field in self.fields if field not in self.optional]

    @property
    def numbers(self) -> list[str]:
        return [
            field for field, data_type in self.fields.items() if data_type == NUMBER
        ]


# The field names, error types and reasons below are part of the wire format that downstream consumers rely on.
_VALID_TIMESTAMP_RULE = ValidationRule(
    "INVALID_TIMESTAMP", "timestamp must be ISO-8601", "event_time IS NOT NULL"
)

AIR_QUALITY = Feed(
    "air_quality",
    {
        "sensor_id": TEXT,
        "zone": TEXT,
        "pm25": NUMBER,
        "pm10": NUMBER,
        "no2": NUMBER,
        "aqi": NUMBER,
        "timestamp": TEXT,
    },
    device="sensor_id",
    nullable=("aqi",),
    rules=(
        ValidationRule("NULL_AQI", "AQI value is null", "NOT aqi_is_null"),
        ValidationRule(
            "AQI_OUT_OF_RANGE",
            "AQI must be between 0 and 500",
            "aqi BETWEEN 0 AND 500 OR aqi_is_null",
        ),
        ValidationRule(
            "POLLUTANT_OUT_OF_RANGE", "pm25 must be non-negative", "pm25 >= 0"
        ),
        ValidationRule(
            "POLLUTANT_OUT_OF_RANGE", "pm10 must be non-negative", "pm10 >= 0"
        ),
        ValidationRule(
            "POLLUTANT_OUT_OF_RANGE", "no2 must be non-negative", "no2 >= 0"
        ),
        _VALID_TIMESTAMP_RULE,
    ),
)

BUS_GPS = Feed(
    "bus_gps",
    {
        "bus_id": TEXT,
        "route_id": TEXT,
        "lat": NUMBER,
        "lon": NUMBER,
        "speed_kmh": NUMBER,
        "occupancy_pct": NUMBER,
        "timestamp": TEXT,
    },
    device="bus_id",
    rules=(
        ValidationRule(
            "IMPOSSIBLE_GPS",
            "Latitude must be between -90 and 90",
            "lat BETWEEN -90 AND 90",
        ),
        ValidationRule(
            "IMPOSSIBLE_GPS",
            "Longitude must be between -180 and 180",
            "lon BETWEEN -180 AND 180",
        ),
        ValidationRule(
            "SPEED_OUT_OF_RANGE",
            "speed_kmh must be between 0 and 160",
            "speed_kmh BETWEEN 0 AND 160",
        ),
        ValidationRule(
            "OCCUPANCY_OUT_OF_RANGE",
            "occupancy_pct must be between 0 and 100",
            "occupancy_pct BETWEEN 0 AND 100",
        ),
        _VALID_TIMESTAMP_RULE,
    ),
)

SMART_METERS = Feed(
    "smart_meters",
    {
        "meter_id": TEXT,
        "ward_id": TEXT,
        "kwh_reading": NUMBER,
        "voltage": NUMBER,
        "power_factor": NUMBER,
        "timestamp": TEXT,
    },
    device="meter_id",
)

TRAFFIC_SIGNALS = Feed(
    "traffic_signals",
    {
        "junction_id": TEXT,
        "zone": TEXT,
        "vehicle_count": NUMBER,
        "avg_wait_sec": NUMBER,
        "signal_phase": TEXT,
        "cycle_number": NUMBER,
        "timestamp": TEXT,
    },
    device="junction_id",
    optional=("cycle_number",),
)

ROUTE_CHANGES = Feed(
    "route_changes",
    {
        "route_id": TEXT,
        "route_name": TEXT,
        "terminal": TEXT,
        "scheduled_arrival_time": TEXT,
    },
)

DEVICE_FEEDS = (BUS_GPS, AIR_QUALITY, SMART_METERS, TRAFFIC_SIGNALS)
VALIDATED_FEEDS = (AIR_QUALITY, BUS_GPS)
