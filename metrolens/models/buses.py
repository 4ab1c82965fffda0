"""Predict a bus's travel time over its next kilometre from GPS pings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrolens.functions.times import HOUR, seconds_between
from metrolens.models.fitting import (
    Regression,
    clamp,
    daily_cycle,
    day_start,
    latest_day,
)
from metrolens.operators import service
from metrolens.operators.timeline import Timeline, count_of, least, adjacent_row, total
from metrolens.sources.scratch import stage

_RUN_KEY = [*service.VEHICLE_KEYS, "run"]
_TYPICAL_KMH = 20

# Running averages start from priors for speed and the fraction of moving pings, so they are defined at the first ping.
_RUN_KMH = f"(earlier_kmh + speed_kmh + {_TYPICAL_KMH}) / (earlier_moving + int(speed_kmh > 0) + 1)"
_RECENT_KMH = f"(speed_kmh + previous_kmh + {_RUN_KMH} / 2) / (int(speed_kmh > 0) + int(previous_kmh > 0) + 0.5)"
LOG_TRAVEL_SECONDS = Regression(
    features=[
        "log1p(speed_kmh)",
        "speed_kmh > 0",
        f"log1p({_RUN_KMH})",
        f"log1p({_RECENT_KMH})",
        "(earlier_moving + 8) / (earlier_pings + 10)",
        "occupancy_pct",
        *daily_cycle("event_time", harmonics=2),
    ],
    # GPS jumps produce near-zero travel times; clip the label so these outliers do not skew the fit.
    label="log(least(greatest(actual_seconds, 30), 1800))",
)


def predict_travel_time(
    pings: DataFrame, model_folder: str, metres: float = 1000
) -> DataFrame:
    """Return the predicted and actual seconds to travel ``metres`` further along the run for each ping on the last day.

    The model is trained on pings whose target distance was reached before the last day began.
    """
    segments = stage(service.stretches(pings), day=latest_day("event_time"))
    run_timeline = (
        service.sessionize_segments(segments)
        .with_columns(
            speed_kmh=F.col("speed_sum"), occupancy_pct=F.col("peak_occupancy_pct")
        )
        .regrouped(["run"], ["event_time", "seq"])
        .before(
            earlier_metres=total(F.col("step_metres")),
            earlier_kmh=total(F.col("speed_kmh")),
            earlier_moving=count_of(F.col("speed_kmh") > 0),
            earlier_pings=total(F.lit(1)),
            earlier=adjacent_row("speed_kmh"),
        )
    )
    features = stage(
        run_timeline.rows.selectExpr(
            *_RUN_KEY,
            *(
                "seq",
                "event_time",
                "speed_kmh",
                "occupancy_pct",
                "earlier_kmh",
                "earlier_moving",
                "earlier_pings",
            ),
            "coalesce(earlier.speed_kmh, 0) AS previous_kmh",
            "earlier_metres + step_metres AS mileage",
        )
    )
    # Forward as-of join: emit each ping at its own mileage and at its target, then match each target to the next ping.
    pings_and_targets = features.rows.selectExpr(
        "*", "explode(array(true, false)) AS is_ping"
    ).withColumn(
        "mileage", F.col("mileage") + F.when(F.col("is_ping"), 0.0).otherwise(metres)
    )
    arrivals = Timeline.of(
        features.view(pings_and_targets, copies=2),
        _RUN_KEY,
        ["mileage", "is_ping", "seq"],
    ).after(reached_at=least(F.when(F.col("is_ping"), F.col("event_time"))))
    reached_targets = arrivals.rows.where(
        "NOT is_ping AND reached_at IS NOT NULL"
    ).drop("mileage", "is_ping")
    examples = stage(
        reached_targets.withColumn(
            "actual_seconds", seconds_between("event_time", "reached_at")
        )
    ).rows

    holdout_start = day_start(segments.measures["day"])
    LOG_TRAVEL_SECONDS.fit(
        examples.where(F.col("reached_at") < holdout_start), model_folder
    )
    seconds = F.coalesce(F.exp("prediction"), F.lit(metres * 3.6 / _TYPICAL_KMH))
    return LOG_TRAVEL_SECONDS.predict(
        examples.where(F.col("event_time") >= holdout_start), model_folder
    ).select(
        "seq",
        "bus_id",
        "route_id",
        "actual_seconds",
        clamp(seconds, 0.0, float(HOUR)).alias("predicted_seconds"),
    )
