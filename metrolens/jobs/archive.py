"""Topic archiving and retention."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolens.functions.times import DAY, MICROS, utc_date
from metrolens.operators.relational import union_all
from metrolens.sources.archives import Archive
from metrolens.sources.scratch import stage
from metrolens.sources.tables import VersionedTable
from metrolens.sources.topics import RECORD_COLUMNS, RECORD_SCHEMA

# Retention period per topic, in days.
RAW_RETENTION_DAYS = {
    "bus_gps": 1,
    "traffic_signals": 7,
    "air_quality": 90,
    "dead_letters": 90,
    "smart_meters": 365,
}
OUTPUT_RETENTION_DAYS = {
    "bus_gps_enriched": 1,
    "incidents": 30,
    "health_advisories": 90,
    "ward_energy_summary": 365,
}
RETENTION_DAYS = RAW_RETENTION_DAYS | OUTPUT_RETENTION_DAYS
# Payload timestamp field used for each topic's retention. Unlisted topics use arrival time.
_TIME_FIELDS = {
    "incidents": "event_time",
    "health_advisories": "window_end",
    "ward_energy_summary": "window_end",
}

_PARTITION_COLUMNS = ["topic", "date"]


class TopicArchive:
    """Archive of unmodified records plus their ``record_time``, partitioned by topic and record date."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        retention_days: Mapping[str, int] = RETENTION_DAYS,
    ):
        schema = f"{RECORD_SCHEMA}, record_time TIMESTAMP, topic STRING, date DATE"
        self.table = Archive(spark, folder, schema, _PARTITION_COLUMNS, ["seq"])
        self._expired_until = VersionedTable(
            spark, f"{folder}/_expiry", "cutoffs MAP<STRING, BIGINT>"
        )
        self._retention_days = retention_days

    def add(self, topics: Mapping[str, DataFrame]) -> None:
        """Append records that are not already archived or expired. Only the matching date partitions are read."""
        if unknown_topics := sorted(topics.keys() - self._retention_days.keys()):
            raise ValueError(f"no retention is set for {', '.join(unknown_topics)}")
        records = union_all(
            df.withColumns({"topic": F.lit(name), "record_time": _record_time(name)})
            for name, df in topics.items()
        )
        if cutoffs := self._cutoffs():
            records = records.where(
                F.coalesce(F.col("record_time") >= _topic_cutoff(cutoffs), F.lit(True))
            )
        self.table.append(records.withColumn("date", utc_date("record_time")))

    def replay(self, topic: str) -> DataFrame:
        """Return the archived records for a topic."""
        return self.table.read().where(F.col("topic") == topic).select(*RECORD_COLUMNS)

    def expire(self, now_micros: int | None = None) -> DataFrame:
        """Delete records past their topic's retention as of ``now_micros``, which defaults to the latest arrival time.

        Fully expired date partitions are dropped, the partition containing the cutoff is rewritten, and the rest are
        untouched. Returns the ``expired_records`` count per topic and date.
        """
        archived = self.table.read()
        if now_micros is None:
            now_micros = archived.agg(F.unix_micros(F.max("arrived_at"))).first()[0]
        cutoff = _topic_cutoff(
            self._cutoffs() if now_micros is None else self._advance_cutoffs(now_micros)
        )
        is_expired = F.col("record_time") < cutoff
        expired_counts = stage(
            archived.where(F.col("date") <= utc_date(cutoff))
            .groupBy(*_PARTITION_COLUMNS)
            .agg(F.count_if(is_expired).alias("expired_records"))
            .where("expired_records > 0"),
            partitions=F.collect_list(
                F.expr("concat('topic=', topic, '/date=', string(date))")
            ),
        )
        if expired_counts.count:
            cutoff_day_rows = archived.where(F.col("date") == utc_date(cutoff)).join(
                expired_counts.rows, _PARTITION_COLUMNS, "left_semi"
            )
            self.table.rewrite(
                cutoff_day_rows.where(~is_expired),
                emptied=expired_counts.measures["partitions"],
            )
        return expired_counts.rows

    def retention_report(self, expired_counts: DataFrame) -> DataFrame:
        """Summarize retained records per topic and date, alongside the counts returned by ``expire``."""
        by_partition = self.table.read().groupBy(*_PARTITION_COLUMNS)
        min_aggs = F.min("seq").alias("first_kept_seq"), F.min("record_time").alias(
            "oldest_kept_at"
        )
        return (
            by_partition.agg(F.count("*").alias("kept_records"), *min_aggs)
            .join(expired_counts, _PARTITION_COLUMNS, "full")
            .fillna(0, ["kept_records", "expired_records"])
            .select(
                *_PARTITION_COLUMNS,
                "kept_records",
                "expired_records",
                "first_kept_seq",
                "oldest_kept_at",
            )
        )

    def _cutoffs(self) -> dict[str, int]:
        """Return the stored retention cutoff for each topic, in epoch microseconds."""
        return (
            self._expired_until.read().first().cutoffs
            if self._expired_until.latest_revision() >= 0
            else {}
        )

    def _advance_cutoffs(self, now_micros: int) -> dict[str, int]:
        stored = self._cutoffs()
        candidates = {
            name: now_micros - days * DAY * MICROS
            for name, days in self._retention_days.items()
        }
        cutoffs = stored | {
            name: max(micros, stored.get(name, micros))
            for name, micros in candidates.items()
        }
        if cutoffs != stored:
            self._expired_until.replace(
                self._expired_until.spark.range(1).select(
                    _to_map_column(cutoffs).alias("cutoffs")
                )
            )
            self._expired_until.tidy()
        return cutoffs


def _record_time(topic: str) -> Column:
    if topic not in _TIME_FIELDS:
        return F.col("arrived_at")
    return F.coalesce(
        F.get_json_object("payload", f"$.{_TIME_FIELDS[topic]}").try_cast("timestamp"),
        "arrived_at",
    )


def _to_map_column(cutoffs: Mapping[str, int]) -> Column:
    return F.create_map(
        *(F.lit(part) for entry in cutoffs.items() for part in entry)
    ).cast("map<string, bigint>")


def _topic_cutoff(cutoffs: Mapping[str, int]) -> Column:
    return F.timestamp_micros(F.try_element_at(_to_map_column(cutoffs), F.col("topic")))
