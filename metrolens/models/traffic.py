"""Gridlock risk prediction for junctions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrolens.models.fitting import Classifier, clamp, day_start, latest_day
from metrolens.operators.timeline import Timeline, greatest, least, adjacent_row
from metrolens.operators.traffic import DEFAULT_GRIDLOCK, GridlockRule
from metrolens.sources.scratch import stage


def gridlock_risk(
    readings: DataFrame,
    model_dir: str,
    horizon: int = 5,
    rule: GridlockRule = DEFAULT_GRIDLOCK,
) -> DataFrame:
    """Predict the probability of an alert within a junction's next ``horizon`` readings.

    Readings from the latest day are held out and scored. To avoid leakage, the model trains only on readings whose
    entire label horizon arrived before the junction's first reading of that day.
    """
    staged = stage(
        readings.select("seq", "junction_id", "event_time", "avg_wait_sec"),
        day=latest_day("event_time"),
    )
    position = F.col("position")
    is_held_out = F.col("event_time") >= day_start(staged.measures["day"])
    timeline = (
        Timeline.of(staged, ["junction_id"], ["seq"])
        .with_columns(
            wait=clamp(F.col("avg_wait_sec") / rule.wait_seconds, 0.0, 2.0),
            held_out=is_held_out,
        )
        .numbered("position")
        .before(
            last_calm=greatest(F.when(~rule.breached, position)),
            previous=adjacent_row("wait"),
        )
        .with_columns(
            breaches=F.when(
                rule.breached, position - F.coalesce("last_calm", F.lit(0))
            ).otherwise(0)
        )
        .regrouped([], ["position"])
        .after(next_alert=least(F.when(F.col("breaches") == rule.cycles, position)))
        .overall(
            last_position=greatest(position),
            first_held_out=least(F.when(F.col("held_out"), position)),
        )
    )
    examples = stage(
        timeline.rows.where(position + horizon <= F.col("last_position")).selectExpr(
            *("seq", "junction_id", "held_out", "breaches", "wait"),
            "coalesce(previous.wait, wait) AS previous_wait",
            f"coalesce(next_alert <= position + {horizon}, false) AS gridlock_follows",
            f"coalesce(position + {horizon} < first_held_out, true) AS for_training",
        )
    ).rows

    # A run of breaches alerts at most once, so long waits only increase the risk before the alert fires.
    alerted_sql = f"breaches >= {rule.cycles}"
    breach_features = [f"breaches = {count}" for count in range(1, rule.cycles)]
    wait_features = [
        f"if({alerted_sql}, 0, {wait_col})" for wait_col in ("wait", "previous_wait")
    ]
    model = Classifier(
        [*breach_features, alerted_sql, *wait_features], label="gridlock_follows"
    )
    model.fit(examples.where("for_training"), model_dir)
    predictions = model.predict(examples.where("held_out"), model_dir)
    return predictions.selectExpr(
        "seq", "junction_id", "gridlock_follows", "coalesce(prediction, 0D) AS risk"
    )
