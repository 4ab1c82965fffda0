"""Monitoring for streaming jobs: throughput, backlog and alert latency."""

from __future__ import annotations

import logging
import time
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolens.functions.times import add_seconds, seconds_between
from metrolens.operators.incidents import decode_incidents
from metrolens.operators.relational import union_all
from metrolens.sources.folders import append_idempotent
from metrolens.sources.scratch import scratch_scope, stage
from metrolens.sources.topics import SEQ_SLOTS, read_topic
from metrolens.streaming.runner import StreamingJob

_LOG = logging.getLogger(__name__)
_MIN_SEQ = -(1 << 63)


@dataclass(frozen=True)
class MonitorThresholds:
    """Thresholds for the oldest unread record's age (``BEHIND``) and the median alert latency (``SLOW_ALERTS``)."""

    backlog_seconds: float = 120
    alert_latency_ms: int = 120_000
    latency_period_seconds: int = 900


DEFAULT_THRESHOLDS = MonitorThresholds()


@dataclass
class _OffsetTracker:
    """Tracks a job's offset in each topic partition, using the progress reports of completed batches."""

    job: StreamingJob
    topic: str
    last_batch: int = -1
    batches: int = 0
    busy_ms: int = 0
    first_seq: int | None = None
    last_seqs: dict[int, int] = field(default_factory=dict)

    def catch_up(self, spark: SparkSession) -> None:
        """Update offsets and batch metrics from the job's recent progress reports.

        A job that reports progress without reading any records had no input, so it is positioned at the end of the log.
        """
        reports = self.job.recentProgress
        for report in reports:
            metrics = report.observedMetrics.get(self.topic)
            if (
                report.batchId > self.last_batch
                and metrics
                and metrics.first_seq is not None
            ):
                self.last_batch, self.batches = report.batchId, self.batches + 1
                self.busy_ms += report.batchDuration
                self.first_seq = (
                    metrics.first_seq
                    if self.first_seq is None
                    else min(self.first_seq, metrics.first_seq)
                )
                for slot, seq in enumerate(metrics.last_seqs):
                    if seq is not None:
                        self.last_seqs[slot] = max(seq, self.last_seqs.get(slot, seq))
        if reports and self.first_seq is None:
            log_end_seq = F.coalesce(F.max("seq") + 1, F.lit(_MIN_SEQ))
            self.first_seq = read_topic(spark, self.topic).agg(log_end_seq).first()[0]

    def is_recent(self) -> Column:
        """Return a filter that excludes records read by earlier runs, using Parquet predicate pushdown on ``seq``.

        Until the job reports progress, its offset is unknown and the filter matches the whole topic.
        """
        return F.lit(True) if self.first_seq is None else F.col("seq") >= self.first_seq

    def is_read(self) -> Column:
        last_seqs = F.lit([self.last_seqs.get(slot) for slot in range(SEQ_SLOTS)]).cast(
            "array<bigint>"
        )
        return F.coalesce(
            F.col("seq") <= last_seqs[F.pmod("topic_partition", SEQ_SLOTS)],
            F.lit(False),
        )


class JobMonitor:
    """Reports job health by comparing each job's offsets with the records in its source topics."""

    def __init__(
        self,
        spark: SparkSession,
        jobs: Sequence[StreamingJob],
        incidents: str,
        thresholds: MonitorThresholds = DEFAULT_THRESHOLDS,
    ):
        self._spark = spark
        self._incidents = incidents
        self._limits = thresholds
        self._positions = [
            _OffsetTracker(job, topic) for job in jobs for topic in job.topics
        ]
        self._last_check = time.monotonic()

    def snapshot(self) -> DataFrame:
        """Return one row of health metrics per job and source.

        ``status`` is ``FAILED``, ``BEHIND``, ``STARTING``, ``SLOW_ALERTS`` or ``OK``. Throughput covers the job's
        current run, and latency covers recent alerts.
        """
        status = (
            F.when(F.col("failed"), "FAILED")
            .when(F.col("backlog_seconds") > self._limits.backlog_seconds, "BEHIND")
            .when((F.col("batches") == 0) & (F.col("backlog_records") > 0), "STARTING")
            .when(
                F.col("median_latency_ms") > self._limits.alert_latency_ms,
                "SLOW_ALERTS",
            )
            .otherwise("OK")
        )
        health_df = union_all(map(self._load, self._positions)).join(
            self._latencies(), "job", "left"
        )
        return health_df.withColumns(
            {"status": status, "checked_at": F.current_timestamp()}
        ).drop("failed")

    def check(self, folder: str, every_seconds: float = 60) -> None:
        """If ``every_seconds`` have elapsed, append a snapshot to ``folder`` and warn about each unhealthy job."""
        if time.monotonic() - self._last_check < every_seconds:
            return
        with scratch_scope(self._spark):
            snapshot_df = stage(self.snapshot()).rows
            append_idempotent(snapshot_df, folder, f"check-{time.time_ns()}")
            unhealthy_df = snapshot_df.where("status NOT IN ('OK', 'STARTING')")
            for row in unhealthy_df.select(
                "job", "status", "backlog_records", "source"
            ).collect():
                _LOG.warning("%s is %s, with %s records waiting in %s", *row)
        self._last_check = time.monotonic()

    def _load(self, tracker: _OffsetTracker) -> DataFrame:
        tracker.catch_up(self._spark)
        is_read = tracker.is_read()
        backlog_seconds = seconds_between(
            F.min(F.when(~is_read, F.col("arrived_at"))), F.current_timestamp()
        )
        recent_df = read_topic(self._spark, tracker.topic).where(tracker.is_recent())
        return recent_df.agg(
            F.lit(tracker.job.kind).alias("job"),
            F.lit(tracker.topic.partition("?")[0].rpartition("/")[2]).alias("source"),
            F.lit(tracker.job.exception() is not None).alias("failed"),
            F.lit(tracker.batches).alias("batches"),
            F.lit(tracker.busy_ms / max(tracker.batches, 1)).alias("mean_batch_ms"),
            F.count_if(is_read).alias("records"),
            F.try_divide(F.count_if(is_read) * 1000, F.lit(tracker.busy_ms)).alias(
                "records_per_second"
            ),
            F.count_if(~is_read).alias("backlog_records"),
            F.coalesce(backlog_seconds, F.lit(0.0)).alias("backlog_seconds"),
        )

    def _latencies(self) -> DataFrame:
        cutoff = add_seconds(
            F.current_timestamp(), -self._limits.latency_period_seconds
        )
        recent_df = read_topic(self._spark, self._incidents).where(
            F.col("arrived_at") >= cutoff
        )
        return (
            decode_incidents(recent_df)
            .groupBy(F.lower("incident_type").alias("job"))
            .agg(
                F.count("*").alias("alerts"),
                F.percentile_approx("detection_latency_ms", 0.5).alias(
                    "median_latency_ms"
                ),
                F.max("detection_latency_ms").alias("max_latency_ms"),
            )
        )
