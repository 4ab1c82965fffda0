"""Energy consumption per ward. Duplicate, corrected and negative meter readings are included unless noted."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metrolens.functions.times import MINUTE, period_number, period_start, utc_date
from metrolens.operators.meters import final_readings
from metrolens.operators.relational import top_per_group, union_all
from metrolens.operators.timeline import Timeline, greatest
from metrolens.sources.scratch import stage

WINDOW_SECONDS = 15 * MINUTE
SUMMARY_FIELDS = {
    "ward_id": "STRING",
    "window_start": "TIMESTAMP",
    "window_end": "TIMESTAMP",
    "total_kwh_consumed": "DOUBLE",
    "avg_power_factor": "DOUBLE",
    "peak_voltage": "DOUBLE",
}
SUMMARY_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in SUMMARY_FIELDS.items())
# The last digits of a floating-point sum depend on summation order, so sums are rounded before comparison.
_COMPARED_DECIMALS = 6


def aggregate_ward_windows(
    readings: DataFrame, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Compute total energy, mean power factor and peak voltage per ward and tumbling window.

    Supports both batch DataFrames and watermarked streams.
    """
    return (
        readings.groupBy("ward_id", F.window("event_time", f"{window_seconds} seconds"))
        .agg(
            F.sum("kwh_reading").alias("total_kwh_consumed"),
            F.avg("power_factor").alias("avg_power_factor"),
            F.max("voltage").alias("peak_voltage"),
            F.count("*").alias("readings"),
        )
        .select(
            "ward_id",
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            *("total_kwh_consumed", "avg_power_factor", "peak_voltage", "readings"),
            utc_date("window.start").alias("date"),
        )
    )


def daily_ward_summary(readings: DataFrame) -> DataFrame:
    """Compute each ward's daily total, meter count, peak window, citywide rank and previous day's total."""
    keys = ["ward_id", "date"]
    bucketed = readings.withColumns(
        {
            "date": utc_date("event_time"),
            "window_start": period_start("event_time", WINDOW_SECONDS),
        }
    )
    subtotals = bucketed.groupingSets(
        [[*keys, "window_start"], [*keys, "meter_id"]],
        *keys,
        "window_start",
        "meter_id",
    ).agg(F.sum("kwh_reading").alias("kwh"))
    is_window = F.col("window_start").isNotNull()
    peak_order = F.when(
        is_window,
        F.struct(F.round("kwh", _COMPARED_DECIMALS), -F.unix_seconds("window_start")),
    )
    daily_totals = subtotals.groupBy(*keys).agg(
        F.sum(F.when(is_window, F.col("kwh"))).alias("total_kwh"),
        F.count("meter_id").alias("meters"),
        F.max_by("window_start", peak_order).alias("peak_window_start"),
        F.max_by("kwh", peak_order).alias("peak_window_kwh"),
    )
    rank_window = Window.partitionBy("date").orderBy(
        F.round("total_kwh", _COMPARED_DECIMALS).desc()
    )
    previous_day_window = (
        Window.partitionBy("ward_id").orderBy(F.unix_date("date")).rangeBetween(-1, -1)
    )
    return daily_totals.withColumns(
        {
            "city_rank": F.rank().over(rank_window),
            "previous_day_kwh": F.max("total_kwh").over(previous_day_window),
        }
    )


def audit_rollup(readings: DataFrame) -> DataFrame:
    """Compare reported energy with energy after deduplication and corrections, by ward and day, with subtotals.

    Readings with a null ``meter_id`` cannot be matched to other readings, so they are never superseded.
    """
    reported = stage(
        readings.select("seq", "meter_id", "event_time", "ward_id", "kwh_reading")
    ).rows
    audited = final_readings(reported, "ward_id", "kwh_reading").unionByName(
        reported.where("meter_id IS NULL")
    )

    def aggregate_daily(df: DataFrame, count_alias: str, kwh_alias: str) -> DataFrame:
        grouped = df.groupBy("ward_id", utc_date("event_time").alias("date"))
        return grouped.agg(
            F.count("*").alias(count_alias), F.sum("kwh_reading").alias(kwh_alias)
        )

    totals = union_all(
        [
            aggregate_daily(reported, "all", "all_kwh"),
            aggregate_daily(audited, "standing", "standing_kwh"),
        ]
    ).fillna(0)
    level = F.get(
        F.array(*map(F.lit, ["ward_day", "ward", "day", "city"])),
        F.grouping_id().cast("int"),
    )
    return (
        totals.cube("ward_id", "date")
        .agg(
            level.alias("level"),
            F.sum("all").alias("readings"),
            (F.sum("all") - F.sum("standing")).alias("superseded"),
            F.sum("all_kwh").alias("reported_kwh"),
            F.sum("standing_kwh").alias("audited_kwh"),
        )
        .select(
            "level",
            "ward_id",
            "date",
            "readings",
            "superseded",
            "reported_kwh",
            "audited_kwh",
        )
    )


def top_meters(readings: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` meters by consumption per ward and day, after deduplication and corrections."""
    per_meter = (
        final_readings(readings, "ward_id", "kwh_reading", "power_factor")
        .groupBy("ward_id", utc_date("event_time").alias("date"), "meter_id")
        .agg(
            F.sum("kwh_reading").alias("total_kwh"),
            F.avg("power_factor").alias("avg_power_factor"),
        )
    )
    sort_cols = [F.round("total_kwh", _COMPARED_DECIMALS).desc(), "meter_id"]
    return top_per_group(
        per_meter, ["ward_id", "date"], sort_cols, top_n, rank="meter_rank"
    ).select(
        "ward_id", "date", "meter_rank", "meter_id", "total_kwh", "avg_power_factor"
    )


def late_data_losses(
    readings: DataFrame, watermark_delays_minutes: Sequence[int] = (5, 45, 360, 1440)
) -> DataFrame:
    """Compute the readings and energy per ward that a streaming aggregation would drop for each watermark delay.

    A reading is dropped if its window ends at or before the watermark: the maximum event time of all earlier arrivals,
    minus the delay.
    """
    projected = readings.select("seq", "ward_id", "event_time", "kwh_reading")
    arrivals = (
        Timeline.of(projected, [], ["seq"])
        .before(clock=greatest(F.col("event_time")))
        .rows
    )
    lateness_seconds = (
        F.unix_seconds("clock")
        - (period_number("event_time", WINDOW_SECONDS) + 1) * WINDOW_SECONDS
    )

    def aggregate_losses(delay_minutes: int) -> Column:
        is_dropped = lateness_seconds >= delay_minutes * MINUTE
        return F.struct(
            F.lit(delay_minutes).alias("allowance_minutes"),
            F.count_if(is_dropped).alias("lost_readings"),
            F.sum(F.when(is_dropped, F.col("kwh_reading")).otherwise(0.0)).alias(
                "lost_kwh"
            ),
        )

    per_ward = arrivals.groupBy("ward_id").agg(
        F.count("*").alias("readings"),
        F.sum("kwh_reading").alias("total_kwh"),
        F.array(*map(aggregate_losses, watermark_delays_minutes)).alias("losses"),
    )
    return per_ward.select("ward_id", "readings", "total_kwh", F.inline("losses"))
