"""Parse and filter each feed's records into usable readings. Supports both batch and streaming DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame

from metrolens.feeds import AIR_QUALITY, BUS_GPS, SMART_METERS, TRAFFIC_SIGNALS
from metrolens.operators.decoding import decode
from metrolens.operators.validation import valid_records

METER_READING_FIELDS = (
    "ward_id",
    "event_time",
    "kwh_reading",
    "voltage",
    "power_factor",
)


def all_not_null_sql(*columns: str) -> str:
    """Build a SQL predicate that requires all of the columns to be non-null."""
    return " AND ".join(f"{column} IS NOT NULL" for column in columns)


def air_readings(records: DataFrame) -> DataFrame:
    """Return valid air-quality records. The sensor ID and zone may be null."""
    return valid_records(records, AIR_QUALITY)


def parse_bus_pings(records: DataFrame) -> DataFrame:
    """Return valid bus records with a non-null ``bus_id`` and ``route_id``."""
    return valid_records(records, BUS_GPS).where(all_not_null_sql("bus_id", "route_id"))


def parse_meter_readings(records: DataFrame) -> DataFrame:
    """Return meter records with a non-null ward, event time and all three measurements.

    Value ranges are not validated, and the meter ID may be null.
    """
    return decode(records, SMART_METERS).where(all_not_null_sql(*METER_READING_FIELDS))


def signal_readings(records: DataFrame) -> DataFrame:
    """Return traffic records with a non-null junction, event time and average wait. Value ranges are not validated."""
    return decode(records, TRAFFIC_SIGNALS).where(
        all_not_null_sql("junction_id", "event_time", "avg_wait_sec")
    )
