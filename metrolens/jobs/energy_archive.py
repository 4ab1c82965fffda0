"""Archive of windowed ward energy aggregates. The streaming job appends to it; batch jobs backfill and compact it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolens.functions.times import utc_date
from metrolens.operators.energy import SUMMARY_SCHEMA, aggregate_ward_windows
from metrolens.operators.readings import parse_meter_readings
from metrolens.operators.relational import deduplicate_keep_last
from metrolens.sources.archives import Archive
from metrolens.sources.folders import AppendOnlyTable, partition_values
from metrolens.sources.scratch import stage

PARTITION_COLUMNS = ["ward_id", "date"]
_WINDOW_KEY = [*PARTITION_COLUMNS, "window_start"]
_WINDOW_SCHEMA = f"{SUMMARY_SCHEMA}, readings BIGINT, date DATE"
_READING_SCHEMA = (
    "seq BIGINT, ward_id STRING, event_time TIMESTAMP, kwh_reading DOUBLE, voltage DOUBLE, power_factor DOUBLE, "
    "event_date DATE"
)


class EnergyArchive:
    """Archive with one row per ward and window, partitioned by ward and date. A partition has at most 96 rows."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = Archive(
            spark, folder, _WINDOW_SCHEMA, PARTITION_COLUMNS, ["window_start"]
        )
        self._ledger = AppendOnlyTable(
            spark, f"{folder}/_repairs/readings", _READING_SCHEMA, "event_date"
        )
        self._tasks = spark.sparkContext.defaultParallelism

    @property
    def has_been_repaired(self) -> bool:
        return bool(self._ledger.folder.find("event_date=*"))

    def read(self) -> DataFrame:
        return self.table.read()

    def append(self, windows: DataFrame) -> None:
        """Append windows that are not yet archived, writing one file per partition."""
        self.table.append(windows, one_file_each=True)

    def repair(self, records: DataFrame) -> None:
        """Backfill readings regardless of lateness, rewriting only the partitions that gain readings.

        Windows are recomputed from a ledger of all backfilled readings, pruned to the event dates in the input. The
        first backfill therefore needs the whole topic, while later ones can be incremental. Batches may overlap,
        and reruns are idempotent.
        """
        readings = parse_meter_readings(records).withColumn(
            "event_date", utc_date("event_time")
        )
        batch = stage(
            readings.select(*self._ledger.schema.names),
            dates=partition_values("event_date"),
        )
        self._ledger.add(batch.rows, batch.measures["dates"])
        recomputed = stage(
            aggregate_ward_windows(self._ledger.read(batch.measures["dates"]))
        ).rows
        archived = self.table.read_around(recomputed)
        joined = recomputed.join(
            archived.selectExpr(*_WINDOW_KEY, "readings AS archived"),
            _WINDOW_KEY,
            "left",
        )
        stale_partitions = joined.where("readings > coalesce(archived, 0)").select(
            *PARTITION_COLUMNS
        )
        combined = recomputed.unionByName(archived).join(
            stale_partitions, PARTITION_COLUMNS, "left_semi"
        )
        self.table.rewrite(
            deduplicate_keep_last(
                combined.repartition(self._tasks, *PARTITION_COLUMNS),
                _WINDOW_KEY,
                by="readings",
            )
        )

    def compact(self, last_settled_date: Column) -> None:
        """Compact multi-file partitions up to and including ``last_settled_date``, leaving the data unchanged."""
        fragmented = stage(
            self.file_counts().where(
                (F.col("date") <= last_settled_date) & (F.col("files") > 1)
            )
        )
        if fragmented.count:
            rows = self.table.read_around(fragmented.rows).join(
                fragmented.rows, PARTITION_COLUMNS, "left_semi"
            )
            self.table.rewrite(rows.repartition(self._tasks, *PARTITION_COLUMNS))

    def file_counts(self) -> DataFrame:
        """Return the number of active data files per partition, in a ``files`` column."""
        partition_files = self.read().select(
            *PARTITION_COLUMNS, F.input_file_name().alias("file")
        )
        return partition_files.groupBy(*PARTITION_COLUMNS).agg(
            F.count_distinct("file").alias("files")
        )
