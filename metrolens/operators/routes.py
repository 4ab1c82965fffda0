"""The route table: timetable rows overridden by a changelog, and its joins to bus records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrolens.feeds import ROUTE_CHANGES
from metrolens.functions.payloads import edit_json, inner_json, to_sorted_json
from metrolens.operators.decoding import decode
from metrolens.operators.relational import deduplicate_keep_last, join_lookup
from metrolens.operators.timeline import Timeline, greatest, least, adjacent_row, total
from metrolens.sources.scratch import StagedTable, stage

SCHEDULE_COLUMNS = ("route_name", "terminal", "scheduled_arrival_time")
VERSION_SCHEMA = (
    "route_id STRING, route_name STRING, terminal STRING, scheduled_arrival_time STRING, "
    "line_no BIGINT, change_seq BIGINT, changed_at TIMESTAMP"
)

_MIN_VALID_FROM = -(1 << 63)
# Maps a bus payload key to the fields inserted just before it, so that the keys stay sorted.
_INSERTED_BEFORE = {
    "speed_kmh": ("route_name", "schedule_match", "scheduled_arrival_time"),
    "timestamp": ("terminal",),
}


def parse_timetable_versions(timetable: DataFrame) -> DataFrame:
    """Convert timetable rows with a non-empty route ID to ``VERSION_SCHEMA``."""
    return timetable.where("route_id != ''").selectExpr(
        "route_id",
        *SCHEDULE_COLUMNS,
        "line_no",
        "bigint(NULL) AS change_seq",
        "timestamp(NULL) AS changed_at",
    )


def parse_changelog_versions(records: DataFrame) -> DataFrame:
    """Convert changelog upserts to ``VERSION_SCHEMA``. The record key is the route ID; tombstones are ignored."""
    return (
        decode(records, ROUTE_CHANGES)
        .where("well_formed AND record_key != ''")
        .selectExpr(
            "record_key AS route_id",
            *SCHEDULE_COLUMNS,
            "bigint(NULL) AS line_no",
            "seq AS change_seq",
            "arrived_at AS changed_at",
        )
    )


def union_route_versions(timetable: DataFrame, changelog: DataFrame) -> DataFrame:
    return parse_timetable_versions(timetable).unionByName(
        parse_changelog_versions(changelog)
    )


def _version_precedence() -> Column:
    """Rank changelog versions above timetable rows (nulls sort first), and the latest highest within each source."""
    return F.struct("change_seq", "line_no")


def current_routes(versions: DataFrame) -> DataFrame:
    """Return the latest version of each route. A version replaces the whole row, so its missing fields are null."""
    return deduplicate_keep_last(versions, ["route_id"], by=_version_precedence())


def build_change_json() -> Column:
    """Serialise a timetable row as a changelog payload."""
    return to_sorted_json(**{name: F.col(name) for name in ROUTE_CHANGES.fields})


def route_history(timetable: DataFrame, changelog: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each route's schedule, merging consecutive identical versions."""
    updates = current_routes(parse_timetable_versions(timetable)).unionByName(
        parse_changelog_versions(changelog)
    )
    timeline = Timeline.of(
        updates.withColumn("precedence", _version_precedence()),
        ["route_id"],
        ["precedence"],
    )
    versions = (
        timeline.runs_of_equal("version", *SCHEDULE_COLUMNS)
        .rows.groupBy("route_id", "version", *SCHEDULE_COLUMNS)
        .agg(F.min_by("changed_at", "precedence").alias("valid_from"))
    )
    with_next = Timeline.of(versions, ["route_id"], ["version"]).after(
        next=adjacent_row("valid_from")
    )
    return with_next.rows.selectExpr(
        *versions.columns, "next.valid_from AS valid_to", "next IS NULL AS is_current"
    )


def with_lookup_key(bus_records: DataFrame) -> DataFrame:
    """Add the route join key: the record key, or the payload's ``route_id`` if the key is null or empty."""
    return bus_records.withColumn(
        "lookup_key", F.expr("coalesce(nullif(record_key, ''), route_id)")
    )


def build_schedule_lookup(versions: DataFrame) -> DataFrame:
    """Build the lookup table for enrichment joins. JSON is serialised here, once per version rather than per ping."""
    fields = {name: F.col(name) for name in SCHEDULE_COLUMNS} | {
        "schedule_match": F.lit(True)
    }
    fragments = [
        inner_json(to_sorted_json(**{name: fields[name] for name in names}))
        for names in _INSERTED_BEFORE.values()
    ]
    schedule = F.struct(
        "change_seq", "line_no", *SCHEDULE_COLUMNS, F.array(*fragments).alias("inserts")
    )
    return versions.select(
        F.col("route_id").alias("lookup_key"), "changed_at", schedule.alias("schedule")
    )


def _unpacked(df: DataFrame) -> DataFrame:
    fields = (
        f"schedule.{name}" for name in ("change_seq", *SCHEDULE_COLUMNS, "inserts")
    )
    return df.selectExpr("*", *fields, "schedule IS NOT NULL AS schedule_match").drop(
        "schedule", "changed_at"
    )


def enrich(
    bus_records: DataFrame, current_schedules: DataFrame | StagedTable
) -> DataFrame:
    """Add the schedule and a match flag to each bus record. Expects ``build_schedule_lookup`` of the current routes."""
    return _unpacked(
        join_lookup(with_lookup_key(bus_records), current_schedules, "lookup_key")
    )


def enrich_as_of_arrival(bus_records: DataFrame, versions: DataFrame) -> DataFrame:
    """Like ``enrich``, but as a point-in-time join using only the changes received by each record's arrival time.

    The time from a route's first change to its last is split into as many buckets as the route has versions. A record
    is joined only to the validity intervals in its bucket: two on average, however often the route changes.
    """
    schedules = build_schedule_lookup(versions).select(
        "lookup_key",
        F.coalesce(F.unix_micros("changed_at"), F.lit(_MIN_VALID_FROM)).alias("since"),
        F.coalesce("schedule.change_seq", "schedule.line_no").alias("number"),
        "schedule",
    )
    change_time = F.nullif("since", F.lit(_MIN_VALID_FROM))
    timeline = Timeline.of(schedules, ["lookup_key"], ["since", "number"]).folded(
        before={"best_before": greatest(F.col("schedule"))},
        after={"next": adjacent_row("since")},
        overall={
            "first_change": least(change_time),
            "last_change": greatest(change_time),
            "versions": total(F.lit(1)),
        },
    )
    intervals = stage(
        timeline.rows.withColumn(
            "schedule", F.greatest("schedule", "best_before")
        ).drop("best_before")
    ).rows

    def bucket_sql(micros: str) -> str:
        clamped_offset = (
            f"greatest(least({micros}, last_change), first_change) - first_change"
        )
        return f"coalesce(({clamped_offset}) DIV ((last_change - first_change) DIV versions + 1), 0)"

    buckets = f"explode(sequence({bucket_sql('since')}, {bucket_sql('next.since')})) AS bucket"
    bucketed = stage(
        intervals.selectExpr(
            "lookup_key AS route", buckets, "since", "next.since AS until", "schedule"
        )
    ).rows
    bucket_params = intervals.where("next IS NULL").select(
        "lookup_key", "first_change", "last_change", "versions"
    )
    records = with_lookup_key(bus_records)
    arrival = "unix_micros(arrived_at)"
    valid_at_arrival = f"since <= {arrival} AND coalesce({arrival} < until, true)"
    joined = records.join(bucket_params, "lookup_key", "left").join(
        bucketed,
        F.expr(
            f"lookup_key = route AND bucket = {bucket_sql(arrival)} AND {valid_at_arrival}"
        ),
        "left",
    )
    return _unpacked(joined.select(*records.columns, "schedule"))


def build_enriched_json() -> Column:
    """Build the enriched payload, with sorted keys: all original fields, including unknown ones, plus the schedule.

    Numbers keep their original text representation.
    """
    added_fields = [*SCHEDULE_COLUMNS, "schedule_match"]
    schedule = F.create_map(
        *(
            part
            for name in added_fields
            for part in (F.lit(name), F.col(name).cast("variant"))
        )
    )

    def with_schedule(original: Column) -> Column:
        return F.map_concat(
            F.map_filter(original, lambda name, _: ~name.isin(added_fields)), schedule
        )

    # A compact payload is already sorted and has no quotes inside values, so string replacement is safe.
    spliced = F.col("payload")
    for index, (next_field, names) in enumerate(_INSERTED_BEFORE.items()):
        unmatched_json = ",".join(
            f'"{name}":{"false" if name == "schedule_match" else "null"}'
            for name in names
        )
        fragment = F.coalesce(F.get("inserts", index), F.lit(unmatched_json))
        key = f'"{next_field}":'
        spliced = F.replace(spliced, F.lit(key), F.concat(fragment, F.lit(f",{key}")))
    return F.when(F.col("compact"), spliced).otherwise(
        edit_json(F.col("payload"), with_schedule)
    )


def coverage(bus_records: DataFrame, versions: DataFrame) -> DataFrame:
    """Reconcile the timetable with the feed, labelling each route ``served``, ``unserved`` or ``unscheduled``."""
    is_key_mismatch = ~F.col("route_id").eqNullSafe(F.col("lookup_key"))
    route_stats = (
        with_lookup_key(bus_records)
        .where("lookup_key != ''")
        .groupBy("lookup_key")
        .agg(
            F.count("*").alias("records"),
            F.count_distinct("bus_id").alias("buses"),
            F.count_if(is_key_mismatch).alias("key_mismatches"),
            F.max("event_time").alias("last_seen"),
        )
        .withColumnRenamed("lookup_key", "route_id")
    )
    scheduled_routes = versions.select(
        "route_id", F.lit(True).alias("scheduled")
    ).distinct()
    service_status = F.when(F.col("records").isNull(), "unserved").otherwise("served")
    status = F.when(F.col("scheduled"), service_status).otherwise("unscheduled")
    return (
        scheduled_routes.join(route_stats, "route_id", "full")
        .select(
            "route_id",
            status.alias("status"),
            "records",
            "buses",
            "key_mismatches",
            "last_seen",
        )
        .fillna(0)
    )
