"""Data profiling for the raw topics: field types, lateness, device cardinality and hot keys."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metrolens.feeds import NUMBER, Feed
from metrolens.functions.payloads import json_type, members, parse_strict_object
from metrolens.functions.times import DAY, HOUR, period_start
from metrolens.operators.decoding import compact_layouts, decode, has_layout
from metrolens.operators.relational import join_lookup
from metrolens.operators.timeline import Timeline, greatest, total
from metrolens.sources.scratch import stage

# Allowed lateness for the bus detector, the advisories and the energy summaries, respectively.
LATENESS_THRESHOLDS_MS = {
    "over_30_sec": 30_000,
    "over_20_min": 1_200_000,
    "over_45_min": 2_700_000,
}

_PARTITION_KEYS = ["feed", "topic_partition"]
# 2^14 buckets take at most 16 KB and give a standard error of 0.8%.
_SKETCH_BITS = 14


def get_first_records(records: DataFrame, n: int = 10) -> DataFrame:
    """Return the topic's first ``n`` records, numbered in ``record_no``.

    The cutoff subquery reads only ``seq``. Parquet statistics then let the scan skip nearly all of the topic's payloads.
    """
    cutoff_seq = (
        records.select("seq").orderBy("seq").limit(n).agg(F.max("seq")).scalar()
    )
    first_records = records.where(F.col("seq") <= cutoff_seq).orderBy("seq").limit(n)
    return first_records.select(
        F.row_number().over(Window.orderBy("seq")).alias("record_no"), *records.columns
    )


def count_payload_shapes(records: DataFrame, feed: Feed) -> DataFrame:
    """Count payloads by ``shape``: the list of top-level field names and JSON types, or null if malformed."""

    def build_field_struct(name: Column, field_type: Column) -> Column:
        return F.struct(name.alias("field_name"), field_type.alias("json_type"))

    shape = F.transform(
        F.map_entries(members(parse_strict_object("payload"))),
        lambda entry: build_field_struct(entry.key, json_type(entry.value)),
    )
    # Compact payloads have a known shape, so skip parsing them.
    for layout in compact_layouts(feed):
        known_fields = [
            build_field_struct(
                F.lit(name),
                F.lit("number" if feed.fields[name] == NUMBER else "string"),
            )
            for name in layout
        ]
        shape = F.when(has_layout(feed, layout), F.array(*known_fields)).otherwise(
            shape
        )
    return records.groupBy(F.lit(feed.name).alias("feed"), shape.alias("shape")).agg(
        F.count("*").alias("records"), F.min("seq").alias("first_seq")
    )


def profile_field_types(shape_counts: DataFrame) -> DataFrame:
    """Compute the count and share of each field and JSON type per feed from ``count_payload_shapes`` output."""
    valid_shapes = stage(shape_counts).rows.where("shape IS NOT NULL")
    return (
        valid_shapes.select("feed", "records", "first_seq", F.inline("shape"))
        .groupBy("feed", "field_name", "json_type")
        .agg(F.sum("records").alias("records"), F.min("first_seq").alias("first_seq"))
        .join(
            valid_shapes.groupBy("feed").agg(F.sum("records").alias("payloads")), "feed"
        )
        .withColumn("share", F.col("records") / F.col("payloads"))
        .drop("payloads")
    )


def extract_event_times(records: DataFrame, feed: Feed) -> DataFrame:
    """Return all records that have an event time, including invalid ones, with their ``feed`` and ``device_id``."""
    return (
        decode(records, feed, only=[feed.device, "timestamp"])
        .where("event_time IS NOT NULL")
        .withColumns({"feed": F.lit(feed.name), "device_id": F.col(feed.device)})
        .select(*_PARTITION_KEYS, "seq", "device_id", "event_time")
    )


def profile_lateness(
    events: DataFrame, thresholds_ms: Mapping[str, int] = LATENESS_THRESHOLDS_MS
) -> DataFrame:
    """Compute lateness statistics per partition, measuring each record against the maximum event time seen before it."""
    arrivals = events.select(
        *_PARTITION_KEYS, "seq", F.unix_millis("event_time").alias("ms")
    )
    with_running_max = (
        Timeline.of(arrivals, _PARTITION_KEYS, ["seq"])
        .before(latest_ms=greatest(F.col("ms")))
        .rows
    )
    histogram = with_running_max.groupBy(
        *_PARTITION_KEYS, F.expr("greatest(latest_ms - ms, 0) AS disorder")
    ).count()
    count = F.col("count")
    lateness_ms = F.col("disorder")
    by_lateness = Timeline.of(histogram, _PARTITION_KEYS, ["disorder"])
    cumulative_counts = by_lateness.folded(
        before={"below": total(count)}, overall={"size": total(count)}
    )

    def count_late_records(threshold_ms: int) -> Column:
        return F.sum(F.when(lateness_ms > threshold_ms, count).otherwise(0))

    return cumulative_counts.rows.groupBy(*_PARTITION_KEYS).agg(
        F.sum(count).alias("records"),
        count_late_records(0).alias("out_of_order"),
        *(
            count_late_records(threshold_ms).alias(name)
            for name, threshold_ms in thresholds_ms.items()
        ),
        F.min(
            F.when(100 * (F.col("below") + count) >= 99 * F.col("size"), lateness_ms)
        ).alias("p99_disorder_ms"),
        F.max(lateness_ms).alias("max_disorder_ms"),
    )


def build_hourly_device_sketches(events: DataFrame) -> DataFrame:
    """Compute the record count and a HyperLogLog sketch of device IDs per feed and hour."""
    # Hash the IDs first, because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("device_id"), _SKETCH_BITS)
    return (
        events.where("device_id IS NOT NULL")
        .groupBy("feed", period_start("event_time", HOUR).alias("hour_start"))
        .agg(F.count("*").alias("records"), sketch.alias("sketch"))
    )


def active_devices(sketches: DataFrame) -> DataFrame:
    """Estimate distinct device counts per hour, per day and overall by merging the hourly sketches."""
    grains = {
        "hour": F.col("hour_start"),
        "day": period_start("hour_start", DAY),
        "all": F.lit(None).cast("timestamp"),
    }
    periods = F.array(
        *(
            F.struct(F.lit(name).alias("grain"), grains[name].alias("period_start"))
            for name in grains
        )
    )
    return (
        sketches.select("*", F.inline(periods))
        .groupBy("feed", "grain", "period_start")
        .agg(
            F.sum("records").alias("records"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("devices"),
        )
    )


def find_hot_keys(records: DataFrame, min_share: float = 0.02) -> DataFrame:
    """Find keys that account for at least ``min_share`` of the keyed records in a ``feed``'s partition.

    Keys are devices and routes, so map-side aggregation leaves few rows and exact counts cost no more than a sketch.
    """
    key_counts = (
        records.where("record_key != ''")
        .groupBy(*_PARTITION_KEYS, "record_key")
        .count()
    )
    staged_counts = stage(
        key_counts.withColumnRenamed("count", "estimated_records")
    ).rows
    partition_sizes = staged_counts.groupBy(*_PARTITION_KEYS).agg(
        F.sum("estimated_records").alias("partition_records")
    )
    return join_lookup(staged_counts, partition_sizes, _PARTITION_KEYS).where(
        F.col("estimated_records") / F.col("partition_records") >= min_share
    )
