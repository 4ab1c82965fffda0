"""Audit tables for the smart meter feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolens.feeds import SMART_METERS
from metrolens.functions.times import utc_date
from metrolens.operators.decoding import decode
from metrolens.operators.meters import corrected_readings
from metrolens.operators.readings import (
    METER_READING_FIELDS,
    all_not_null_sql,
    parse_meter_readings,
)
from metrolens.operators.relational import union_all
from metrolens.sources.folders import AppendOnlyTable, partition_values
from metrolens.sources.scratch import stage
from metrolens.sources.tables import VersionedTable

_MEASUREMENTS = "kwh_reading DOUBLE, voltage DOUBLE, power_factor DOUBLE"
_TYPED_FIELDS = (
    f"meter_id STRING, ward_id STRING, {_MEASUREMENTS}, event_time TIMESTAMP"
)


def _readings_table(spark: SparkSession, folder: str) -> AppendOnlyTable:
    return AppendOnlyTable(
        spark, folder, f"seq BIGINT, {_TYPED_FIELDS}, event_date DATE", "event_date"
    )


class MeterLandingTable:
    """Typed table of complete meter records, partitioned by event date. Others are quarantined with their raw payload."""

    def __init__(self, spark: SparkSession, table: str, quarantine: str):
        quarantine_schema = f"seq BIGINT, status STRING, {_TYPED_FIELDS}, record_key STRING, payload STRING, arrival_date DATE"
        self._typed = _readings_table(spark, table)
        self._quarantine = AppendOnlyTable(
            spark, quarantine, quarantine_schema, "arrival_date"
        )

    def load(self, records: DataFrame) -> None:
        """Append records to the typed or quarantine table, skipping any that are already loaded."""
        is_complete = F.expr(all_not_null_sql(*METER_READING_FIELDS))
        classified = decode(records, SMART_METERS).withColumns(
            {
                "status": F.when(is_complete, "complete")
                .when(F.col("well_formed"), "incomplete")
                .otherwise("malformed"),
                "payload": F.when(~is_complete, F.col("payload")),
                "event_date": utc_date("event_time"),
                "arrival_date": utc_date("arrived_at"),
            }
        )
        date_aggs = {
            name: partition_values(name) for name in ("event_date", "arrival_date")
        }
        batch = stage(
            classified.select(*self._quarantine.schema.names, "event_date"), **date_aggs
        )
        self._typed.add(
            batch.rows.where("status = 'complete'"), batch.measures["event_date"]
        )
        self._quarantine.add(
            batch.rows.where("status != 'complete'"), batch.measures["arrival_date"]
        )

    def read(self) -> DataFrame:
        """Return all loaded records with their ``status``: ``complete``, ``incomplete`` or ``malformed``."""
        combined = union_all(
            [
                self._quarantine.read(),
                self._typed.read().withColumn("status", F.lit("complete")),
            ]
        )
        return combined.drop("record_key", "payload", "arrival_date", "event_date")


class CorrectedReadings:
    """Table with one row per meter and event time. Resends are deduplicated and corrections overwrite earlier values.

    It is backed by an append-only ledger of merged readings, so that replayed or overlapping batches are not counted
    as new versions.
    """

    def __init__(self, spark: SparkSession, folder: str):
        schema = (
            f"meter_id STRING, event_time TIMESTAMP, seq BIGINT, ward_id STRING, {_MEASUREMENTS}, "
            "versions BIGINT, first_kwh DOUBLE, event_date DATE"
        )
        self._ledger = _readings_table(spark, f"{folder}/ledger")
        self._table = VersionedTable(
            spark, f"{folder}/readings", schema, ["event_date"]
        )

    def merge(self, records: DataFrame) -> None:
        """Merge a batch, rewriting only the affected event date partitions. Batches may arrive in any order."""
        valid_readings = parse_meter_readings(records).where("meter_id IS NOT NULL")
        readings = valid_readings.withColumn("event_date", utc_date("event_time"))
        batch = stage(
            readings.select(*self._ledger.schema.names),
            dates=partition_values("event_date"),
        )
        self._ledger.add(batch.rows, batch.measures["dates"])
        recomputed = corrected_readings(self._ledger.read(batch.measures["dates"]))
        self._table.replace(
            recomputed.withColumn("event_date", utc_date("event_time")).hint(
                "rebalance", "event_date"
            )
        )
        self._table.tidy()

    def read(self) -> DataFrame:
        return self._table.read().drop("event_date")
