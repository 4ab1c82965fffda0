"""Stateful micro-batch detectors for the three incident types.

Each detector keeps in state the few past readings that can still affect an alert, orders them before the new readings,
and applies the same operator as a batch query over historical data. ``is_new`` distinguishes new rows from state rows.
State is recomputed and saved only for the sensors, junctions and routes affected by a batch.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import ClassVar, Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrolens.operators import air, bunching, incidents, proximity, traffic
from metrolens.operators.readings import air_readings, parse_bus_pings, signal_readings
from metrolens.operators.relational import (
    deduplicate_keep_last,
    join_lookup,
    top_per_group,
)
from metrolens.operators.timeline import Timeline, greatest
from metrolens.sources.scratch import StagedTable, stage

_ARRIVAL_ORDER = ["is_new", "seq"]
_PAIR_SCHEMA = "route_id STRING, bus_id_1 STRING, bus_id_2 STRING"

StateTables = dict[str, DataFrame]


class Detector(Protocol):
    incident_type: ClassVar[str]
    key: ClassVar[str]
    memory: ClassVar[dict[str, str]]

    def step(
        self, records: DataFrame, state: StateTables
    ) -> tuple[DataFrame, StateTables]:
        """Return the new incidents and the complete updated state of each ``key`` that changed."""


def _union_with_state(
    new_rows: DataFrame, state_rows: DataFrame, key: str
) -> StagedTable:
    """Union the new rows with the state rows for the same keys, flagging each row with ``is_new``."""
    staged = stage(new_rows.withColumn("is_new", F.lit(True)))
    matching_state = state_rows.join(
        staged.rows.select(key).distinct(), key, "left_semi"
    )
    return staged.view(
        staged.rows.unionByName(matching_state.withColumn("is_new", F.lit(False)))
    )


@dataclass(frozen=True)
class EmergencyDetector:
    """Detects AQI emergencies, keeping each sensor's latest alert in state."""

    threshold: int = air.EMERGENCY_AQI

    incident_type: ClassVar[str] = incidents.AQI_EMERGENCY
    key: ClassVar[str] = "sensor_id"
    memory: ClassVar[dict[str, str]] = {
        "alerts": "seq BIGINT, sensor_id STRING, zone STRING, event_time TIMESTAMP, aqi DOUBLE, arrived_at TIMESTAMP"
    }

    def step(
        self, records: DataFrame, state: StateTables
    ) -> tuple[DataFrame, StateTables]:
        candidates = air.emergency_candidates(air_readings(records), self.threshold)
        alerts = air.filter_in_order_candidates(
            _union_with_state(candidates, state["alerts"], self.key), _ARRIVAL_ORDER
        )
        latest_alerts = deduplicate_keep_last(alerts, ["sensor_id"], by="event_time")
        return incidents.from_emergencies(alerts.where("is_new"), self.threshold), {
            "alerts": latest_alerts
        }


@dataclass(frozen=True)
class GridlockDetector:
    """Detects gridlock, keeping each junction's last ``rule.cycles`` wait times in state.

    That is enough to complete a streak across batches and to recognise one that has already alerted.
    """

    rule: traffic.GridlockRule = traffic.DEFAULT_GRIDLOCK

    incident_type: ClassVar[str] = incidents.TRAFFIC_GRIDLOCK
    key: ClassVar[str] = "junction_id"
    memory: ClassVar[dict[str, str]] = {
        "waits": (
            "seq BIGINT, junction_id STRING, zone STRING, event_time TIMESTAMP, avg_wait_sec DOUBLE, "
            "arrived_at TIMESTAMP"
        )
    }

    def step(
        self, records: DataFrame, state: StateTables
    ) -> tuple[DataFrame, StateTables]:
        waits = _union_with_state(
            traffic.waits(signal_readings(records)), state["waits"], self.key
        )
        alerts = traffic.find_gridlock_triggers(waits, self.rule, _ARRIVAL_ORDER).where(
            "is_new"
        )
        latest_first = [F.desc(column) for column in _ARRIVAL_ORDER]
        latest_waits = top_per_group(
            waits.rows, ["junction_id"], latest_first, self.rule.cycles, rank="age"
        )
        return incidents.from_gridlocks(alerts, self.rule), {"waits": latest_waits}


@dataclass(frozen=True)
class BunchingDetector:
    """Detects bus bunching in event-time order, tolerating pings that are up to ``disorder_ms`` out of order.

    Each route has a watermark, ``settled_ms``: its latest ping time minus ``disorder_ms``. The state holds each bus's
    position as of the watermark, the pings after the watermark, and the pairs that were close at the watermark.
    Pings that arrive behind the watermark are excluded and returned in the ``late`` table. A backlog is sorted as a
    whole unless ``strict`` is set, which evaluates lateness in arrival order so that batch boundaries have no effect.

    An idle route's watermark never advances, so its checks fire once any route's pings are ``patience_ms`` past them.
    With ``None`` they wait for the route's own watermark. Positions never expire unless ``forget_after_ms`` sets a TTL.
    """

    rule: bunching.BunchingRule = bunching.DEFAULT_BUNCHING
    disorder_ms: int = 30_000
    patience_ms: int | None = 60_000
    strict: bool = False
    forget_after_ms: int | None = None

    incident_type: ClassVar[str] = incidents.BUS_BUNCHING
    key: ClassVar[str] = "route_id"
    memory: ClassVar[dict[str, str]] = {
        "positions": "seq BIGINT, route_id STRING, bus_id STRING, ms BIGINT, lat DOUBLE, lon DOUBLE",
        "routes": "route_id STRING, settled_ms BIGINT, next_check_ms BIGINT",
        "pairs": f"{_PAIR_SCHEMA}, seq BIGINT, armed_ms BIGINT, alerted BOOLEAN",
        "early_alerts": f"{_PAIR_SCHEMA}, check_ms BIGINT",
    }

    def step(
        self, records: DataFrame, state: StateTables
    ) -> tuple[DataFrame, StateTables]:
        new_positions = self._judged(
            proximity.positions(parse_bus_pings(records)), state["routes"]
        )
        max_event_ms = self._clock(new_positions, state["routes"])
        idle_cutoff_ms = F.lit(
            None if max_event_ms is None else max_event_ms - self.patience_ms
        )
        on_time_positions = new_positions.rows.where("NOT is_late").drop("is_late")
        overdue_routes = state["routes"].where(F.col("next_check_ms") < idle_cutoff_ms)
        affected_routes = (
            on_time_positions.select(self.key)
            .union(overdue_routes.select(self.key))
            .distinct()
        )
        state = {
            name: df.join(affected_routes, self.key, "left_semi")
            for name, df in state.items()
        }

        positions = proximity.add_validity_intervals(
            new_positions.view(on_time_positions.unionByName(state["positions"]))
        )
        latest_positions = positions.rows.where("turn = turns")
        watermarks = stage(
            latest_positions.select(
                "route_id", (F.col("ms") - self.disorder_ms).alias("settled_ms")
            )
        )

        # Two positions restored from state reproduce the encounter that was active when they were saved.
        encounters = stage(
            bunching.candidate_encounters(positions.rows, self.rule)
            .join(state["pairs"], [*bunching.PAIR_KEY, "seq"], "left")
            .withColumns(
                {
                    "armed_ms": F.coalesce("armed_ms", "ms"),
                    "alerted": F.expr("alerted IS TRUE"),
                }
            )
        )
        checks = join_lookup(
            bunching.evaluate_checks(encounters, self.rule), watermarks, "route_id"
        )

        is_due = F.col("check_ms") < F.greatest("settled_ms", idle_cutoff_ms)
        next_checks = (
            checks.where(F.col("fresh") & ~is_due)
            .groupBy(self.key)
            .agg(F.min("check_ms").alias("next_check_ms"))
        )
        alert_key = [*bunching.PAIR_KEY, "check_ms"]
        new_alerts = checks.where(F.col("fresh") & is_due).join(
            state["early_alerts"], alert_key, "left_anti"
        )
        emitted_alerts = new_alerts.select(*alert_key).unionByName(
            state["early_alerts"]
        )

        updated_state = {
            "positions": self._positions_to_keep(
                join_lookup(positions.rows, watermarks, "route_id")
            ),
            "routes": watermarks.rows.join(next_checks, self.key, "left"),
            "pairs": self._pairs_when_settled(
                join_lookup(encounters.rows, watermarks, "route_id"), checks
            ),
            "early_alerts": join_lookup(emitted_alerts, watermarks, "route_id").where(
                "check_ms >= settled_ms"
            ),
        }
        if new_positions.measures["late"]:
            updated_state["late"] = new_positions.rows.where("is_late").drop("is_late")
        return (
            incidents.from_bunching(
                bunching.checks_to_alerts(new_alerts, self.rule), self.rule
            ),
            updated_state,
        )

    def _judged(self, new_positions: DataFrame, route_state: DataFrame) -> StagedTable:
        """Flag new positions with ``is_late``. A late position is never the latest, so it cannot advance event time."""
        flagged = new_positions
        watermark_ms = F.col("settled_ms")
        if self.strict:
            flagged = (
                Timeline.of(new_positions, [self.key], ["seq"])
                .before(latest_ms=greatest(F.col("ms")))
                .rows
            )
            watermark_ms = F.greatest(
                watermark_ms, F.col("latest_ms") - self.disorder_ms
            )
        is_late = F.coalesce(F.col("ms") < watermark_ms, F.lit(False)).alias("is_late")
        flagged = flagged.join(route_state, self.key, "left").select(
            *new_positions.columns, is_late
        )
        return stage(flagged, late=F.count_if("is_late"), last_ms=F.max("ms"))

    def _clock(self, new_positions: StagedTable, route_state: DataFrame) -> int | None:
        """Return the maximum event time across all routes, or ``None`` if the idle timeout is disabled."""
        if self.patience_ms is None:
            return None
        return route_state.agg(
            F.greatest(
                F.max("settled_ms") + self.disorder_ms,
                F.lit(new_positions.measures["last_ms"]),
            )
        ).first()[0]

    def _positions_to_keep(self, positions: DataFrame) -> DataFrame:
        if self.forget_after_ms is not None:
            positions = positions.where(
                F.col("ms") >= F.col("settled_ms") - self.forget_after_ms
            )
        return positions.where("end_ms IS NULL OR end_ms > settled_ms")

    @staticmethod
    def _pairs_when_settled(encounters: DataFrame, checks: DataFrame) -> DataFrame:
        """Return the active encounter and latest timer state of each pair that is close at the watermark."""
        active_encounters = encounters.where(
            "ms <= settled_ms AND coalesce(until_ms > settled_ms, true)"
        )
        timers = checks.where("ms <= settled_ms").selectExpr(
            *bunching.PAIR_KEY,
            "turn",
            "armed_ms",
            "alerted OR (fresh AND check_ms < settled_ms) AS alerted",
        )
        return active_encounters.select(*bunching.PAIR_KEY, "seq").join(
            deduplicate_keep_last(timers, bunching.PAIR_KEY, by="turn"),
            bunching.PAIR_KEY,
        )
