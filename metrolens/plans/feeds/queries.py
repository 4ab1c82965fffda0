"""Queries on the raw feeds: validation, the dead-letter queue (DLQ), profiling and archiving."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolens.feeds import AIR_QUALITY, BUS_GPS, DEVICE_FEEDS, VALIDATED_FEEDS, Feed
from metrolens.jobs.archive import RAW_RETENTION_DAYS, TopicArchive
from metrolens.jobs.reports import store_device_sketches, write_error_report
from metrolens.operators import dead_letters, profiling, validation
from metrolens.operators.relational import union_all
from metrolens.sources.dataset import TOPICS, Dataset
from metrolens.sources.scratch import scratch_path
from metrolens.streaming.ingest import read_routing_outcomes, start_ingest
from metrolens.streaming.remediation import read_recovered_events, start_remediation
from metrolens.streaming.runner import finish


def air_quality_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the air feed through validation and return each record's routing outcome."""
    return _ingest(Dataset(spark, data_dir), AIR_QUALITY)


def bus_gps_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the bus feed through validation and return each record's routing outcome."""
    return _ingest(Dataset(spark, data_dir), BUS_GPS)


def _ingest(dataset: Dataset, feed: Feed) -> DataFrame:
    run_dir = scratch_path(dataset.spark, "ingest")
    finish(
        start_ingest(
            dataset.spark,
            feed,
            dataset.path(feed.name),
            f"{run_dir}/clean",
            f"{run_dir}/dlq",
            f"{run_dir}/progress",
        )
    )
    return read_routing_outcomes(dataset.spark, f"{run_dir}/clean", f"{run_dir}/dlq")


def validate_air_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the stored air records without routing them, and return their typed fields and error types."""
    return _dry_run_validation(Dataset(spark, data_dir), AIR_QUALITY)


def validate_bus_gps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the stored bus records without routing them, and return their typed fields and error types."""
    return _dry_run_validation(Dataset(spark, data_dir), BUS_GPS)


def _dry_run_validation(dataset: Dataset, feed: Feed) -> DataFrame:
    error_types = F.array_join("errors.error_type", ",").alias("error_types")
    return validation.validate(dataset.topic(feed.name), feed).select(
        "seq", *feed.fields, "event_time", error_types
    )


def dlq_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the DLQ envelopes for the stored air and bus feeds, using arrival time as the failure time."""

    def build_envelopes(feed: Feed) -> DataFrame:
        errors = validation.explode_errors(
            validation.validate(Dataset(spark, data_dir).topic(feed.name), feed)
        )
        payload = validation.build_envelope_json(
            feed, failed_at=F.col("arrived_at")
        ).alias("payload")
        return errors.select(
            F.lit(feed.name).alias("feed"), "seq", "error_no", "record_key", payload
        )

    return union_all(map(build_envelopes, VALIDATED_FEEDS))


def required_fields_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records and devices with missing required fields in all four feeds."""
    dataset = Dataset(spark, data_dir)
    return union_all(
        validation.count_missing_fields(dataset.topic(feed.name), feed)
        for feed in DEVICE_FEEDS
    )


def timestamp_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records and devices with unparseable timestamps, by timestamp format."""
    dataset = Dataset(spark, data_dir)
    return union_all(
        validation.count_unparseable_timestamps(dataset.topic(feed.name), feed)
        for feed in DEVICE_FEEDS
    )


def routing_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile record counts per feed and hour: input should equal valid plus rejected records."""
    dataset = Dataset(spark, data_dir)
    return union_all(
        validation.count_routing_outcomes(dataset.topic(feed.name), feed)
        for feed in VALIDATED_FEEDS
    )


def dlq_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the CSV report of DLQ error types for each five-minute window."""
    return write_error_report(
        Dataset(spark, data_dir).topic("dead_letters"),
        scratch_path(spark, "error-report"),
    )


def dlq_error_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank error types across the full DLQ history."""
    return dead_letters.error_ranking(Dataset(spark, data_dir).topic("dead_letters"))


def dlq_remediation_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay DLQ events whose only error is a number encoded as a string, emitting each event once."""
    run_dir = scratch_path(spark, "remediation")
    finish(
        start_remediation(
            spark,
            Dataset(spark, data_dir).path("dead_letters"),
            f"{run_dir}/out",
            f"{run_dir}/progress",
        )
    )
    return read_recovered_events(spark, f"{run_dir}/out")


def device_reject_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sensors and buses that send invalid records, for maintenance."""
    dataset = Dataset(spark, data_dir)
    return dead_letters.devices_with_invalid_records(
        _load_feed_records(dataset, VALIDATED_FEEDS), dataset.topic("dead_letters")
    )


def topic_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten records of each topic."""
    dataset = Dataset(spark, data_dir)
    first_records = {
        name: profiling.get_first_records(dataset.topic(name).drop("arrived_at"))
        for name in TOPICS
    }
    return union_all(
        df.select(F.lit(name).alias("topic"), "*") for name, df in first_records.items()
    )


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fields and JSON types observed in each feed."""
    dataset = Dataset(spark, data_dir)
    shape_counts = union_all(
        profiling.count_payload_shapes(dataset.topic(feed.name), feed)
        for feed in DEVICE_FEEDS
    )
    return profiling.profile_field_types(shape_counts)


def feed_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure event lateness within each feed's partitions and compare it with the jobs' allowed lateness."""
    dataset = Dataset(spark, data_dir)
    event_times = union_all(
        profiling.extract_event_times(dataset.topic(feed.name), feed)
        for feed in DEVICE_FEEDS
    )
    return profiling.profile_lateness(event_times)


def active_devices_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct active devices per hour, per day and overall, from stored hourly sketches."""
    records_by_feed = _load_feed_records(Dataset(spark, data_dir), DEVICE_FEEDS)
    return profiling.active_devices(
        store_device_sketches(records_by_feed, scratch_path(spark, "device-sketches"))
    )


def heavy_keys_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys that account for 2% or more of a partition and so overload its consumer."""
    dataset = Dataset(spark, data_dir)
    feed_dfs = (
        dataset.topic(feed.name).withColumn("feed", F.lit(feed.name))
        for feed in DEVICE_FEEDS
    )
    return profiling.find_hot_keys(union_all(feed_dfs))


def topic_archive_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the raw topics by day, apply their retention periods, and report retained and expired record counts."""
    dataset = Dataset(spark, data_dir)
    archive = TopicArchive(spark, scratch_path(spark, "archive"))
    archive.add({name: dataset.topic(name) for name in RAW_RETENTION_DAYS})
    return (
        archive.retention_report(archive.expire())
        .withColumnRenamed("date", "arrival_date")
        .drop("oldest_kept_at")
    )


def _load_feed_records(dataset: Dataset, feeds: Iterable[Feed]) -> dict[str, DataFrame]:
    return {feed.name: dataset.topic(feed.name) for feed in feeds}
