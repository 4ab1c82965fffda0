"""Streaming enrichment of the bus feed with route schedules."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from metrolens.feeds import BUS_GPS
from metrolens.functions.payloads import variant_as_string
from metrolens.functions.times import parse_event_time
from metrolens.operators import routes
from metrolens.operators.relational import union_all
from metrolens.operators.validation import valid_records
from metrolens.sources.csv_files import read_timetable
from metrolens.sources.folders import append_idempotent, read_folder
from metrolens.sources.scratch import stage
from metrolens.sources.topics import (
    RECORD_COLUMNS,
    RECORD_SCHEMA,
    as_records,
    create_topic,
    publish,
    stream_topic,
)
from metrolens.streaming.ingest import validate_and_route
from metrolens.streaming.runner import KeyedStateStore, MicroBatch, start_job

_DECODED_COLUMNS = ("route_id", "compact")
_ENRICHED_FIELDS = {
    **BUS_GPS.fields,
    **dict.fromkeys(routes.SCHEDULE_COLUMNS, "string"),
    "schedule_match": "boolean",
}


def start_enrichment(
    spark: SparkSession,
    source: str,
    timetable_csv: str,
    changelog: str,
    enriched: str,
    dead_letters: str | None,
    progress: str,
    every: str | None = None,
) -> StreamingQuery:
    """Validate bus records and enrich the valid ones from the route table as of the start of each micro-batch.

    Each route's latest change is kept in state, so the changelog is read incrementally. ``dead_letters`` can be
    ``None`` if the source has already been validated.
    """
    create_topic(spark, enriched)
    timetable_versions = routes.parse_timetable_versions(
        read_timetable(spark, timetable_csv)
    )
    state_store = _get_route_state_store(spark, progress)

    def enrich_batch(batch: MicroBatch) -> None:
        stored_versions, new_versions = _apply_route_changes(batch, state_store)
        current_routes = routes.current_routes(
            union_all([timetable_versions, stored_versions, new_versions])
        )
        bus_batch = replace(batch, rows=batch.rows.where("NOT is_change"))
        valid_rows = (
            validate_and_route(bus_batch, BUS_GPS, dead_letters, *_DECODED_COLUMNS)
            if dead_letters
            else _select_valid_records(bus_batch.rows)
        )
        _publish_enriched(
            routes.enrich(valid_rows, routes.build_schedule_lookup(current_routes)),
            enriched,
            batch,
        )

    return start_job(
        _stream_with_changelog(spark, source, changelog),
        enrich_batch,
        "bus_enrichment",
        progress,
        every,
        [source],
    )


def start_live_enrichment(
    spark: SparkSession,
    source: str,
    timetable_csv: str,
    changelog: str,
    enriched: str,
    progress: str,
    every: str | None = None,
) -> StreamingQuery:
    """Enrich each valid bus record from the route table as of that record's arrival time.

    The result is the same whether the job is caught up or processing a backlog. The job keeps its own change history,
    so changelog compaction does not affect it. That history is read only for records older than a change in state.
    """
    create_topic(spark, enriched)
    timetable_versions = routes.parse_timetable_versions(
        read_timetable(spark, timetable_csv)
    )
    state_store = _get_route_state_store(spark, progress)
    history_dir = f"{progress}/route-changes"

    def enrich_batch(batch: MicroBatch) -> None:
        stored_versions, new_versions = _apply_route_changes(batch, state_store)
        append_idempotent(new_versions, history_dir, batch.name)
        bus_records = batch.rows.where("NOT is_change")
        versions = [timetable_versions, stored_versions, new_versions]
        if batch.number:
            min_arrival_micros = bus_records.agg(
                F.min(F.unix_micros("arrived_at"))
            ).first()[0]
            changed_after_arrival = stored_versions.where(
                F.unix_micros("changed_at") > F.lit(min_arrival_micros)
            )
            if not changed_after_arrival.isEmpty():
                versions.append(
                    read_folder(spark, history_dir, routes.VERSION_SCHEMA).join(
                        changed_after_arrival, "route_id", "semi"
                    )
                )
        _publish_enriched(
            routes.enrich_as_of_arrival(
                _select_valid_records(bus_records), union_all(versions)
            ),
            enriched,
            batch,
        )

    return start_job(
        _stream_with_changelog(spark, source, changelog),
        enrich_batch,
        "live_bus_enrichment",
        progress,
        every,
        [source],
    )


def _stream_with_changelog(
    spark: SparkSession, source: str, changelog: str
) -> DataFrame:
    """Union the bus and changelog topics into one stream.

    All pending changes are read first, so bus records can be split across micro-batches at any point.
    """
    bus_records = stream_topic(spark, source, divisible=True).withColumn(
        "is_change", F.lit(False)
    )
    return bus_records.unionByName(
        stream_topic(spark, changelog).withColumn("is_change", F.lit(True))
    )


def _get_route_state_store(spark: SparkSession, progress: str) -> KeyedStateStore:
    return KeyedStateStore(spark, progress, "route_id", winners=routes.VERSION_SCHEMA)


def _apply_route_changes(
    batch: MicroBatch, state_store: KeyedStateStore
) -> tuple[DataFrame, DataFrame]:
    """Upsert the batch's route changes into state. Return the previously stored versions and the new versions."""
    stored_versions = state_store.recall(batch)["winners"]
    new_versions = stage(
        routes.parse_changelog_versions(batch.rows.where("is_change"))
    ).rows
    state_store.keep(
        batch,
        winners=routes.current_routes(
            stored_versions.join(new_versions, "route_id", "semi").unionByName(
                new_versions
            )
        ),
    )
    return stored_versions, new_versions


def _select_valid_records(records: DataFrame) -> DataFrame:
    return valid_records(records, BUS_GPS).select(*RECORD_COLUMNS, *_DECODED_COLUMNS)


def _publish_enriched(df: DataFrame, topic: str, batch: MicroBatch) -> None:
    """Publish enriched records, preserving each source record's ``seq`` and arrival time."""
    seq, key, arrived_at = map(F.col, ("seq", "lookup_key", "arrived_at"))
    records = as_records(
        df, seq, key, routes.build_enriched_json(), "change_seq", arrived_at=arrived_at
    )
    publish(records, topic, batch.name, ordered=False)


def read_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the enriched topic. ``change_seq`` identifies the route change used to enrich a record, if any."""
    # A non-string id passes validation and should decode to null. Parsing it as a string would return its JSON text.
    id_columns = ("bus_id", "route_id")
    schema = ", ".join(
        f"`{name}` {'variant' if name in id_columns else data_type}"
        for name, data_type in _ENRICHED_FIELDS.items()
    )
    return (
        read_folder(spark, folder, f"{RECORD_SCHEMA}, change_seq BIGINT")
        .withColumnRenamed("record_key", "lookup_key")
        .select(
            "seq",
            "lookup_key",
            "change_seq",
            F.inline(F.array(F.from_json("payload", schema))),
        )
        .withColumns({name: variant_as_string(F.col(name)) for name in id_columns})
        .withColumn("event_time", parse_event_time(F.col("timestamp")))
    )
