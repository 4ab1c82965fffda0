"""Gridlock detection and wait time statistics from traffic signal readings."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrolens.functions.times import hour_of_day, truncate_to_millis
from metrolens.operators.relational import top_per_group
from metrolens.operators.timeline import Timeline, count_of
from metrolens.sources.scratch import StagedTable


@dataclass(frozen=True)
class GridlockRule:
    """Gridlock thresholds for a junction: by default, three consecutive waits above 180 seconds, in arrival order."""

    wait_seconds: float = 180
    cycles: int = 3

    @property
    def breached(self) -> Column:
        return F.col("avg_wait_sec") > self.wait_seconds


DEFAULT_GRIDLOCK = GridlockRule()


def waits(readings: DataFrame) -> DataFrame:
    """Select the gridlock alert columns, truncating the event time to milliseconds."""
    return readings.select(
        "seq",
        "junction_id",
        "zone",
        truncate_to_millis("event_time").alias("event_time"),
        "avg_wait_sec",
        "arrived_at",
    )


def assign_breach_runs(
    readings: DataFrame | StagedTable,
    rule: GridlockRule,
    arrival_order: Sequence[str] = ("seq",),
) -> DataFrame:
    """Add a ``run`` number that groups a junction's consecutive breaches with the reading that ends them."""
    return (
        Timeline.of(readings, ["junction_id"], arrival_order)
        .before(run=count_of(~rule.breached))
        .rows
    )


def find_gridlock_triggers(
    readings: DataFrame | StagedTable,
    rule: GridlockRule,
    arrival_order: Sequence[str] = ("seq",),
) -> DataFrame:
    """Return the reading at which each run reaches ``rule.cycles`` breaches. Later breaches do not trigger again."""
    breaches = assign_breach_runs(readings, rule, arrival_order).where(rule.breached)
    first_breaches = top_per_group(
        breaches, ["junction_id", "run"], arrival_order, rule.cycles, rank="cycle"
    )
    return first_breaches.where(F.col("cycle") == rule.cycles).drop("run", "cycle")


def gridlocks(readings: DataFrame, rule: GridlockRule = DEFAULT_GRIDLOCK) -> DataFrame:
    """Find all gridlock alerts in a batch of historical readings."""
    return find_gridlock_triggers(waits(readings), rule)


def gridlock_episodes(
    readings: DataFrame, rule: GridlockRule = DEFAULT_GRIDLOCK
) -> DataFrame:
    """Summarise each gridlock episode, from its first breach to the reading that clears it."""
    projected = readings.select(
        "seq", "junction_id", "zone", "event_time", "avg_wait_sec", "vehicle_count"
    )
    start_fields = F.struct(
        F.col("seq").alias("first_seq"),
        "junction_id",
        "zone",
        F.col("event_time").alias("started_at"),
    )
    breach_vehicles = F.when(
        rule.breached & (F.col("vehicle_count") >= 0), F.col("vehicle_count")
    ).otherwise(0.0)
    return (
        assign_breach_runs(projected, rule)
        .groupBy("junction_id", "run")
        .agg(
            F.min(start_fields).alias("opening"),
            F.max(F.when(~rule.breached, F.col("event_time"))).alias("cleared_at"),
            F.count_if(rule.breached).alias("cycles"),
            F.max("avg_wait_sec").alias("peak_wait_sec"),
            F.sum(breach_vehicles).alias("vehicles"),
        )
        .where(F.col("cycles") >= rule.cycles)
        .select("opening.*", "cleared_at", "cycles", "peak_wait_sec", "vehicles")
    )


def estimate_wait_quantiles(
    readings: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate p50, p90 and p99 wait times per zone and hour of day, using sketches that merge across tasks."""
    quantiles = F.percentile_approx(
        "avg_wait_sec", [0.5, 0.9, 0.99], round(1 / rank_error)
    )
    return (
        readings.where("zone IS NOT NULL AND avg_wait_sec >= 0")
        .groupBy("zone", hour_of_day("event_time").alias("hour_of_day"))
        .agg(F.count("*").alias("readings"), quantiles.alias("waits"))
        .selectExpr(
            "*",
            "waits[0] AS p50_wait_sec",
            "waits[1] AS p90_wait_sec",
            "waits[2] AS p99_wait_sec",
        )
        .drop("waits")
    )


def fit_wait_regressions(readings: DataFrame, min_readings: int = 10) -> DataFrame:
    """Fit a linear regression of wait time on vehicle count per junction, using moments that merge across tasks."""

    def has_variance(column: str) -> Column:
        return F.min(column) < F.max(column)

    regression_cols = ("avg_wait_sec", "vehicle_count")
    return (
        readings.where("vehicle_count >= 0 AND avg_wait_sec >= 0")
        .groupBy("junction_id")
        .agg(
            F.count("*").alias("readings"),
            F.regr_slope(*regression_cols).alias("slope"),
            F.regr_intercept(*regression_cols).alias("intercept"),
            F.when(has_variance("avg_wait_sec"), F.regr_r2(*regression_cols)).alias(
                "r_squared"
            ),
            has_variance("vehicle_count").alias("has_line"),
        )
        .where(F.col("has_line") & (F.col("readings") >= min_readings))
        .drop("has_line")
    )
