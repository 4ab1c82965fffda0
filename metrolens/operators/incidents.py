"""Common incident schema for the three detectors, with JSON serialization and reporting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrolens.functions.payloads import merge_json, wrap_raw_json, to_sorted_json
from metrolens.functions.times import format_iso, utc_date, truncate_to_millis
from metrolens.operators.air import EMERGENCY_AQI, emergencies
from metrolens.operators.bunching import DEFAULT_BUNCHING, BunchingRule, bunching_alerts
from metrolens.operators.relational import top_per_group, union_all
from metrolens.operators.timeline import Timeline, least
from metrolens.operators.traffic import DEFAULT_GRIDLOCK, GridlockRule, gridlocks
from metrolens.sources.scratch import stage

# Incident types and the detail fields published for each.
AQI_EMERGENCY = "AQI_EMERGENCY"
TRAFFIC_GRIDLOCK = "TRAFFIC_GRIDLOCK"
BUS_BUNCHING = "BUS_BUNCHING"
DETAIL_FIELDS = {
    AQI_EMERGENCY: {"aqi": "double", "threshold": "int"},
    TRAFFIC_GRIDLOCK: {"avg_wait_sec": "double", "consecutive_cycles": "int"},
    BUS_BUNCHING: {
        "bus_id_1": "string",
        "bus_id_2": "string",
        "route_id": "string",
        "distance_metres": "double",
        "duration_seconds": "int",
    },
}

_DETAILS_SCHEMA = ", ".join(
    f"{name}: {data_type}"
    for fields in DETAIL_FIELDS.values()
    for name, data_type in fields.items()
)
_PUBLISHED_SCHEMA = (
    "incident_type STRING, entity_id STRING, zone STRING, event_time TIMESTAMP, detected_at TIMESTAMP, "
    f"detection_latency_ms BIGINT, details STRUCT<{_DETAILS_SCHEMA}>"
)


def from_emergencies(alerts: DataFrame, threshold: int = EMERGENCY_AQI) -> DataFrame:
    return _as_incidents(
        alerts.withColumn("threshold", F.lit(threshold)), AQI_EMERGENCY, "sensor_id"
    )


def from_gridlocks(
    alerts: DataFrame, rule: GridlockRule = DEFAULT_GRIDLOCK
) -> DataFrame:
    return _as_incidents(
        alerts.withColumn("consecutive_cycles", F.lit(rule.cycles)),
        TRAFFIC_GRIDLOCK,
        "junction_id",
    )


def from_bunching(
    alerts: DataFrame, rule: BunchingRule = DEFAULT_BUNCHING
) -> DataFrame:
    literal_cols = {
        "zone": F.lit(None).cast("string"),
        "arrived_at": F.lit(None).cast("timestamp"),
        "duration_seconds": F.lit(rule.duration_ms // 1000),
    }
    return _as_incidents(alerts.withColumns(literal_cols), BUS_BUNCHING, "route_id")


def _as_incidents(alerts: DataFrame, incident_type: str, entity_col: str) -> DataFrame:
    key_cols = [
        F.lit(incident_type).alias("incident_type"),
        F.col(entity_col).alias("entity_id"),
    ]
    return alerts.select(
        "seq",
        "arrived_at",
        *key_cols,
        "zone",
        "event_time",
        *DETAIL_FIELDS[incident_type],
    )


def all_incidents(
    air_readings: DataFrame, signal_readings: DataFrame, pings: DataFrame
) -> DataFrame:
    """Detect all incidents in historical data. Detail columns of other incident types are null."""
    return union_all(
        [
            from_emergencies(emergencies(air_readings)),
            from_gridlocks(gridlocks(signal_readings)),
            from_bunching(bunching_alerts(pings)),
        ]
    )


def add_detection_latency(incidents: DataFrame, at: Column) -> DataFrame:
    """Add ``detected_at`` and the detection latency, clamped to 0 when a device's clock runs ahead."""
    latency_ms = F.greatest(
        F.unix_millis("detected_at") - F.unix_millis("event_time"), F.lit(0)
    )
    return incidents.withColumn("detected_at", truncate_to_millis(at)).withColumn(
        "detection_latency_ms", latency_ms
    )


def build_incident_json(incident_type: str) -> Column:
    """Build the JSON payload for an incident type, with sorted keys, explicit nulls and nested detail fields.

    Requires the columns added by ``add_detection_latency``.
    """
    details_json = to_sorted_json(
        **{name: F.col(name) for name in DETAIL_FIELDS[incident_type]}
    )
    common_fields = {
        name: F.col(name)
        for name in ("incident_type", "entity_id", "zone", "detection_latency_ms")
    }
    timestamp_fields = {
        name: format_iso(name) for name in ("event_time", "detected_at")
    }
    return merge_json(
        wrap_raw_json("details", details_json),
        to_sorted_json(**common_fields, **timestamp_fields),
    )


def decode_incidents(records: DataFrame) -> DataFrame:
    """Decode records from the incident topic and flatten ``details`` into columns."""
    incidents = records.select(
        F.inline(F.array(F.from_json("payload", _PUBLISHED_SCHEMA)))
    )
    return incidents.select("*", "details.*").drop("details")


def add_earliest_detection_time(
    incidents: DataFrame, pings: DataFrame, rule: BunchingRule = DEFAULT_BUNCHING
) -> DataFrame:
    """Add the earliest time at which each incident could have been detected from the feeds.

    This is the arrival time of the triggering reading or, for bunching, the earliest arrival of any ping whose event
    time is after the bunching check.
    """
    staged_incidents = stage(incidents).rows
    is_bunching = F.col("incident_type") == BUS_BUNCHING
    bunching_checks = (
        staged_incidents.where(is_bunching)
        .withColumn("ms", F.unix_millis("event_time") + rule.settle_ms)
        .drop("arrived_at")
    )
    arrivals = (
        union_all(
            [
                pings.select(F.unix_millis("event_time").alias("ms"), "arrived_at"),
                bunching_checks.select("ms"),
            ]
        )
        .groupBy("ms")
        .agg(
            F.min("arrived_at").alias("first_arrival"),
            F.bool_or(F.col("arrived_at").isNull()).alias("has_check"),
        )
    )
    next_arrivals = (
        Timeline.of(arrivals, [], ["ms"])
        .after(arrived_at=least(F.col("first_arrival")))
        .rows
    )
    bunching_incidents = bunching_checks.join(
        next_arrivals.where("has_check").select("ms", "arrived_at"), "ms"
    ).drop("ms")
    return add_detection_latency(
        staged_incidents.where(~is_bunching).unionByName(bunching_incidents),
        at=F.col("arrived_at"),
    )


def rank_hotspots(incidents: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top entities by incident count per type and day, with their share of that group's total."""
    group_keys = ["incident_type", "date"]
    entity_counts = stage(
        incidents.groupBy(
            "incident_type", utc_date("event_time").alias("date"), "entity_id"
        ).agg(
            F.count("*").alias("incidents"),
            F.min("event_time").alias("first_at"),
            F.max("event_time").alias("last_at"),
        )
    ).rows
    daily_totals = entity_counts.groupBy(*group_keys).agg(
        F.sum("incidents").alias("total")
    )
    return (
        top_per_group(
            entity_counts,
            group_keys,
            [F.desc("incidents"), "entity_id"],
            top_n,
            rank="hotspot_rank",
        )
        .join(daily_totals, group_keys)
        .selectExpr(
            *group_keys,
            "hotspot_rank",
            "entity_id",
            "incidents",
            "incidents / total AS share",
            "first_at",
            "last_at",
        )
    )
