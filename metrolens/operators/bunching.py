"""Bus bunching detection: two buses on the same route that stay close together for several minutes.

When a pair comes into proximity, its timer is armed with a five-minute deadline; separating resets it. Thirty seconds
after the deadline, an armed pair is checked and disarmed. If both positions are fresh, an alert fires and further
alerts are suppressed until the buses separate. If either is stale, the pair's next encounter re-arms the timer.

Pings are not processed sequentially. Instead, an as-of lookup evaluates the check for every encounter that could arm
the timer. The checks that actually run are those reachable from an opening encounter via retries of stale checks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrolens.operators.graphs import find_reachable_nodes
from metrolens.operators.proximity import (
    PROXIMITY_METRES,
    find_nearby_pairs,
    positions,
    add_validity_intervals,
)
from metrolens.operators.timeline import Timeline, greatest, nearest
from metrolens.sources.scratch import StagedTable, materialize_and_clean_up, stage

PAIR_KEY = ["route_id", "bus_id_1", "bus_id_2"]


@dataclass(frozen=True)
class BunchingRule:
    metres: float = PROXIMITY_METRES
    duration_ms: int = 300_000
    max_position_age_ms: int = 90_000
    settle_ms: int = 30_000


DEFAULT_BUNCHING = BunchingRule()


def bunching_alerts(
    pings: DataFrame, rule: BunchingRule = DEFAULT_BUNCHING
) -> DataFrame:
    """Return all bunching alerts in a ping history. A check runs only if a later ping exists on any route."""

    def build_alerts() -> DataFrame:
        history = add_validity_intervals(positions(pings))
        checks = evaluate_checks(stage(candidate_encounters(history.rows, rule)), rule)
        return checks_to_alerts(
            checks.where(F.col("check_ms") < F.lit(history.measures["last_ms"])), rule
        )

    return materialize_and_clean_up(pings.sparkSession, build_alerts)


def candidate_encounters(
    position_intervals: DataFrame, rule: BunchingRule
) -> DataFrame:
    """Return encounters that can arm a pair's timer or be observed by a check. Duplicate pings can do neither.

    ``may_arm`` is true if the encounter starts a period of proximity or follows a gap long enough for a stale check.
    """
    may_arm = F.col("opens") | (
        F.col("age_before_ms") > rule.max_position_age_ms + rule.settle_ms
    )
    encounters = find_nearby_pairs(position_intervals, rule.metres).withColumn(
        "may_arm", may_arm
    )
    return encounters.where("may_arm OR NOT until_ms <=> ms").drop(
        "other_seq", "age_before_ms"
    )


def evaluate_checks(encounters: StagedTable, rule: BunchingRule) -> DataFrame:
    """Return the check result for each encounter that arms its pair's timer. ``fresh`` indicates an alert.

    Encounters carried over from an earlier micro-batch may include the pair's ``armed_ms`` and ``alerted`` state.
    """
    candidates = stage(
        _candidate_checks(encounters, rule),
        retries=F.count(F.when(F.col("opens"), F.col("retry_turn"))),
    )
    initial_checks = candidates.rows.where("opens")
    if not candidates.measures["retries"]:
        return initial_checks
    retry_edges = candidates.rows.where("retry_turn IS NOT NULL").selectExpr(
        *PAIR_KEY, "turn AS node", "retry_turn AS next_node", "opens AS is_start"
    )
    retry_keys = find_reachable_nodes(retry_edges, PAIR_KEY).withColumnRenamed(
        "node", "turn"
    )
    return initial_checks.unionByName(
        candidates.rows.join(retry_keys, [*PAIR_KEY, "turn"], "left_semi")
    )


def _candidate_checks(encounters: StagedTable, rule: BunchingRule) -> DataFrame:
    """Evaluate the check for each ``may_arm`` encounter, assuming it armed the timer.

    For a stale check, ``retry_turn`` identifies the next opportunity to re-arm.
    """
    default_cols = (
        {}
        if "armed_ms" in encounters.rows.columns
        else {"armed_ms": F.col("ms"), "alerted": F.lit(False)}
    )
    is_check = F.col("is_check")
    check_ms = F.greatest(F.col("armed_ms") + rule.duration_ms + rule.settle_ms, "ms")
    events = (
        encounters.rows.withColumns(default_cols)
        .withColumn(
            "is_check", F.expr("explode(if(may_arm, array(false, true), array(false)))")
        )
        .withColumn("moment_ms", F.when(is_check, check_ms).otherwise(F.col("ms")))
    )
    state = F.struct(
        "until_turn", "until_ms", "distance_metres", F.expr("ms - age_ms AS older_ms")
    )
    timeline = Timeline.of(
        encounters.view(events, copies=2), PAIR_KEY, ["moment_ms", "is_check", "turn"]
    ).before(
        in_force=nearest(F.when(~is_check, state)),
        opening_turn=greatest(F.when(~is_check & F.col("opens"), F.col("turn"))),
    )
    is_armed = F.expr(
        "NOT alerted AND opening_turn <= turn AND coalesce(in_force.until_ms > moment_ms, true)"
    )
    is_fresh = (
        F.col("in_force.older_ms")
        >= F.col("armed_ms") + rule.duration_ms - rule.max_position_age_ms
    )
    return timeline.rows.where(is_check).select(
        *PAIR_KEY,
        *(
            "seq",
            "turn",
            "ms",
            "opens",
            "armed_ms",
            "alerted",
            "in_force.distance_metres",
        ),
        F.col("moment_ms").alias("check_ms"),
        (is_armed & is_fresh).alias("fresh"),
        F.when(is_armed & ~is_fresh, F.col("in_force.until_turn")).alias("retry_turn"),
    )


def checks_to_alerts(checks: DataFrame, rule: BunchingRule) -> DataFrame:
    """Return one alert per fresh check. ``event_time`` is the deadline, and ``seq`` comes from the arming ping."""
    return checks.where("fresh").select(
        "seq",
        *PAIR_KEY,
        F.timestamp_millis(F.col("armed_ms") + rule.duration_ms).alias("event_time"),
        F.round("distance_metres", 1).alias("distance_metres"),
    )
