"""Queries on the smart-meter feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolens.functions.times import (
    HOUR,
    hour_of_day,
    add_seconds,
    start_of_date,
    utc_date,
)
from metrolens.jobs.energy_archive import PARTITION_COLUMNS, EnergyArchive
from metrolens.jobs.meters import CorrectedReadings, MeterLandingTable
from metrolens.operators import energy
from metrolens.operators.readings import METER_READING_FIELDS, parse_meter_readings
from metrolens.sources.dataset import Dataset
from metrolens.sources.replay import TopicReplay, bucket_by_seq_range
from metrolens.sources.scratch import scratch_path, stage
from metrolens.streaming.energy import (
    WATERMARK_DELAY_SECONDS,
    read_archive,
    read_summaries,
    start_archiving,
    start_energy_job,
)
from metrolens.streaming.runner import finish
from metrolens.streaming.silence import read_inactivity_alerts, start_silence_alerts


def ward_energy_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate historical meter readings per ward and 15-minute window."""
    return energy.aggregate_ward_windows(_load_meter_readings(spark, data_dir))


def ward_energy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the meter feed into live and archived ward summaries, and flag the archived windows."""
    source_path = Dataset(spark, data_dir).path("smart_meters")
    run_dir = scratch_path(spark, "ward-energy")
    finish(
        *start_energy_job(
            spark,
            source_path,
            f"{run_dir}/summaries",
            f"{run_dir}/archive",
            f"{run_dir}/progress",
        )
    )
    join_keys = ["ward_id", "window_start"]
    closed_windows = read_archive(spark, f"{run_dir}/archive").select(
        *join_keys, F.lit(True).alias("closed")
    )
    return (
        read_summaries(spark, f"{run_dir}/summaries")
        .join(closed_windows, join_keys, "left")
        .withColumns(
            {"date": utc_date("window_start"), "archived": F.col("closed").isNotNull()}
        )
        .drop("closed")
    )


def ward_energy_late_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive ward windows from 12-hour batches, restarting for each; late readings for closed windows are dropped."""
    run_dir = scratch_path(spark, "ward-archive")
    replay = TopicReplay.by_arrival(
        Dataset(spark, data_dir).topic("smart_meters"), 12 * HOUR
    )
    for _ in replay:
        finish(
            start_archiving(
                spark, replay.topic, f"{run_dir}/archive", f"{run_dir}/progress"
            )
        )
    return read_archive(spark, f"{run_dir}/archive").drop("window_end", "date")


def meter_feed_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the meter feed into a typed landing table and a quarantine table, and return the rows of both."""
    run_dir = scratch_path(spark, "landing")
    landing_table = MeterLandingTable(
        spark, f"{run_dir}/readings", f"{run_dir}/quarantine"
    )
    landing_table.load(Dataset(spark, data_dir).topic("smart_meters"))
    return landing_table.read()


def ward_energy_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the records that arrived before the last day, backfill the rest, and return each window's outcome."""
    dataset = Dataset(spark, data_dir)
    max_arrival_date = (
        dataset.topic("smart_meters").agg(utc_date(F.max("arrived_at"))).first()[0]
    )
    cutoff_date = F.lit(max_arrival_date).cast("date")
    records = dataset.topic("smart_meters")
    is_before_cutoff = F.col("arrived_at") < start_of_date(cutoff_date)
    archive = EnergyArchive(spark, scratch_path(spark, "ward-backfill"))
    archive.repair(records.where(is_before_cutoff))
    previous_counts = stage(
        archive.read().selectExpr("ward_id", "window_start", "readings AS old_readings")
    ).rows
    archive.repair(records.where(~is_before_cutoff))
    backfilled = archive.read().join(
        previous_counts, ["ward_id", "window_start"], "left"
    )
    return backfilled.selectExpr(
        *(
            "ward_id",
            "window_start",
            "date",
            "total_kwh_consumed",
            "avg_power_factor",
            "peak_voltage",
        ),
        "CASE WHEN old_readings IS NULL THEN 'inserted' WHEN old_readings < readings THEN 'updated' ELSE 'kept' END"
        " AS outcome",
    )


def energy_archive_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive closed ward windows in four batches, compact completed days, and report statistics per partition."""
    readings = stage(
        _load_meter_readings(spark, data_dir).select(*METER_READING_FIELDS),
        last=F.unix_micros(F.max("event_time")),
    )
    watermark = add_seconds(
        F.timestamp_micros(F.lit(readings.measures["last"]).cast("long")),
        -WATERMARK_DELAY_SECONDS,
    )
    closed_windows = stage(
        energy.aggregate_ward_windows(readings.rows).where(
            F.col("window_end") <= watermark
        )
    ).rows
    archive = EnergyArchive(spark, scratch_path(spark, "ward-compaction"))
    for batch_index in range(4):
        archive.append(
            closed_windows.where(
                F.floor(hour_of_day("window_start") / 6) == batch_index
            )
        )
    files_before = stage(
        archive.file_counts().withColumnRenamed("files", "files_before")
    ).rows

    last_complete_date = F.date_sub(utc_date(watermark), 1)
    archive.compact(last_complete_date)
    by_partition = archive.read().groupBy(
        *PARTITION_COLUMNS, (F.col("date") <= last_complete_date).alias("settled")
    )
    aggregates = F.sum("total_kwh_consumed").alias("total_kwh"), F.max(
        "peak_voltage"
    ).alias("peak_voltage")
    files_after = archive.file_counts().withColumnRenamed("files", "files_after")
    return (
        by_partition.agg(F.count("*").alias("windows"), *aggregates)
        .join(files_before, PARTITION_COLUMNS)
        .join(files_after, PARTITION_COLUMNS)
    )


def meter_correction_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the meter feed into a table in two batches, with corrections replacing earlier values."""
    dataset = Dataset(spark, data_dir)
    table = CorrectedReadings(spark, scratch_path(spark, "corrections"))
    seq_bucket = bucket_by_seq_range(dataset.topic("smart_meters"), parts=2)
    for batch_index in range(2):
        table.merge(dataset.topic("smart_meters").where(seq_bucket == batch_index))
    return table.read()


def ward_energy_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ward's daily consumption, peak 15-minute window and citywide rank."""
    return energy.daily_ward_summary(_load_meter_readings(spark, data_dir))


def energy_audit_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare reported energy with energy after deduplication and corrections, with subtotals."""
    return energy.audit_rollup(_load_meter_readings(spark, data_dir))


def late_energy_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much of each ward's energy the live summaries would drop under different watermark delays."""
    return energy.late_data_losses(_load_meter_readings(spark, data_dir))


def top_meters_per_ward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten meters by consumption per ward and day."""
    return energy.top_meters(_load_meter_readings(spark, data_dir))


def device_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the meter and air feeds, and alert when a device sends no usable reading for over two hours."""
    dataset = Dataset(spark, data_dir)
    run_dir = scratch_path(spark, "silences")
    source_paths = dataset.path("smart_meters"), dataset.path("air_quality")
    finish(
        start_silence_alerts(
            spark, *source_paths, f"{run_dir}/alerts", f"{run_dir}/progress"
        )
    )
    return read_inactivity_alerts(spark, f"{run_dir}/alerts")


def _load_meter_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_meter_readings(Dataset(spark, data_dir).topic("smart_meters"))
