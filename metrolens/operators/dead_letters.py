"""Error reporting and event recovery for the dead-letter topic."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metrolens.feeds import VALIDATED_FEEDS, Feed
from metrolens.functions.payloads import (
    members,
    variant_map_to_json,
    parse_strict_object,
    variant_as_string,
    string_field_sql,
)
from metrolens.functions.times import period_start, add_seconds
from metrolens.operators.decoding import with_columns_no_pushdown, decode
from metrolens.operators.relational import union_all
from metrolens.operators.timeline import Timeline
from metrolens.operators.validation import is_valid, valid_records

REPORT_SECONDS = 300
UNKNOWN = "UNKNOWN"
TOTAL = "TOTAL"
RECOVERED_EVENT_KEY = ["original_topic", "device_id", "event_time"]

_NUMERIC_STRING_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"


def envelopes(records: DataFrame) -> DataFrame:
    """Parse dead-letter envelopes into their string fields and a VARIANT ``event``, dropping malformed records."""
    parsed = with_columns_no_pushdown(
        records, parse_strict_object("payload").alias("document")
    ).where("document IS NOT NULL")
    return parsed.selectExpr(
        "*",
        *(
            f"{string_field_sql('document', name)} AS {name}"
            for name in ("original_topic", "original_key", "error_reason")
        ),
        f"coalesce({string_field_sql('document', 'error_type')}, '{UNKNOWN}') AS error_type",
        "variant_get(document, '$.event') AS event",
    ).drop("document")


def error_report(
    records: DataFrame,
    window_seconds: int = REPORT_SECONDS,
    start: datetime | None = None,
) -> DataFrame:
    """Report each error type's count and percentage per arrival window, most frequent first, followed by a total row.

    If ``start`` is given, only the window starting at that time is reported, even if it is empty.
    """
    window_start = period_start("arrived_at", window_seconds)
    if start is not None:
        window_start = F.lit(start)
        arrived_at = F.col("arrived_at")
        records = records.where(
            (arrived_at >= window_start)
            & (arrived_at < add_seconds(window_start, window_seconds))
        )
    counts = (
        envelopes(records)
        .withColumn("window_start", window_start)
        .groupingSets(
            [["window_start", "error_type"], ["window_start"]],
            "window_start",
            "error_type",
        )
        .agg(F.count("*").alias("envelopes"), F.min("seq").alias("first_seq"))
    )
    is_total = F.col("error_type").isNull()
    if start is not None:
        # A global aggregation returns one row even when the input is empty.
        total = counts.where(is_total).agg(
            F.coalesce(F.sum("envelopes"), F.lit(0)).alias("envelopes")
        )
        counts = union_all(
            [counts.where(~is_total), total.withColumn("window_start", window_start)]
        )
    period_window = Window.partitionBy("window_start")
    rank_window = period_window.orderBy(
        is_total, F.desc("envelopes"), "first_seq", "error_type"
    )
    return counts.withColumn("total", F.max("envelopes").over(period_window)).select(
        "window_start",
        F.lit(window_seconds).alias("duration_seconds"),
        F.row_number().over(rank_window).alias("row_no"),
        F.coalesce("error_type", F.lit(TOTAL)).alias("error_type"),
        "envelopes",
        _percentage("envelopes", "total").alias("percentage"),
    )


def _percentage(count: str, total: str) -> Column:
    """Compute a percentage rounded half to even at two decimal places.

    Uses integer arithmetic because doubles cannot reliably detect exact ties.
    """
    hundredths = f"(10000 * {count} DIV {total})"
    twice_remainder = f"2 * (10000 * {count} % {total})"
    should_round_up = f"{twice_remainder} + {hundredths} % 2 > {total}"
    return F.expr(
        f"if({total} = 0, 0D, ({hundredths} + int({should_round_up})) / 100D)"
    )


def error_ranking(records: DataFrame) -> DataFrame:
    """Rank all error types by descending count, breaking ties by first occurrence."""
    counts = (
        envelopes(records)
        .groupBy("error_type")
        .agg(
            F.count("*").alias("envelopes"),
            F.min("seq").alias("first_seq"),
            F.max("arrived_at").alias("last_arrived_at"),
        )
    )
    sort_cols = ["rarity", "first_seq", "error_type"]
    ranked = Timeline.of(
        counts.withColumn("rarity", -F.col("envelopes")), [], sort_cols
    ).numbered("rank")
    return ranked.rows.select(
        "error_type", F.expr("int(rank) AS error_rank"), *counts.columns[1:]
    )


def letter_id() -> Column:
    """Build a composite key for a dead letter. ``seq`` is not unique when multiple feeds write to one directory."""
    return F.struct("seq", F.xxhash64("payload").alias("payload_hash"))


def recover_events(dead_letters: DataFrame, feed: Feed) -> DataFrame:
    """Recover the feed's dead-lettered events that pass validation after casting numeric strings to numbers.

    Expects the output of ``envelopes``. Returns decoded records with their original key and ``repaired_fields``.
    """

    def is_repairable(name: Column, value: Column) -> Column:
        return name.isin(feed.numbers) & variant_as_string(value).rlike(
            _NUMERIC_STRING_PATTERN
        )

    def repair_value(name: Column, value: Column) -> Column:
        return F.when(
            is_repairable(name, value),
            variant_as_string(value).try_cast("double").cast("variant"),
        ).otherwise(value)

    fields = members(F.col("event"))
    candidates = with_columns_no_pushdown(
        dead_letters.where(F.col("original_topic") == feed.name),
        F.array_join(
            F.sort_array(F.map_keys(F.map_filter(fields, is_repairable))), ","
        ).alias("repaired_fields"),
    ).where("repaired_fields != ''")
    repaired_records = with_columns_no_pushdown(
        candidates.withColumns(
            {"letter_id": letter_id(), "record_key": F.col("original_key")}
        ).drop("payload"),
        variant_map_to_json(F.transform_values(fields, repair_value)).alias("payload"),
    )
    return (
        valid_records(repaired_records, feed)
        .withColumnRenamed(feed.device, "device_id")
        .where("device_id IS NOT NULL")
        .select(
            "seq",
            "letter_id",
            *RECOVERED_EVENT_KEY,
            "record_key",
            "payload",
            "repaired_fields",
        )
    )


def devices_with_invalid_records(
    records_by_feed: Mapping[str, DataFrame], dead_letter_records: DataFrame
) -> DataFrame:
    """Return the sensors and buses that have invalid records in their feed or in the dead-letter history.

    ``records_by_feed`` is keyed by feed name.
    """
    current_dfs = [
        decode(records_by_feed[feed.name], feed).select(
            F.lit(feed.name).alias("feed"),
            F.col(feed.device).alias("device_id"),
            "arrived_at",
            is_valid(feed).alias("valid"),
        )
        for feed in VALIDATED_FEEDS
    ]
    device_ids = (
        F.when(
            F.col("feed") == feed.name, F.expr(string_field_sql("event", feed.device))
        )
        for feed in VALIDATED_FEEDS
    )
    history_df = (
        envelopes(dead_letter_records)
        .withColumnRenamed("original_topic", "feed")
        .select("feed", F.coalesce(*device_ids).alias("device_id"), "arrived_at")
    )
    record_count = F.count("valid")
    rejected_count = F.count_if(~F.col("valid"))
    return (
        union_all([*current_dfs, history_df])
        .where("device_id IS NOT NULL")
        .groupBy("feed", "device_id")
        .agg(
            record_count.alias("records"),
            rejected_count.alias("rejected_records"),
            F.try_divide(rejected_count, record_count).alias("reject_share"),
            F.count_if(F.col("valid").isNull()).alias("earlier_envelopes"),
            F.max(F.when(F.expr("valid IS NOT TRUE"), F.col("arrived_at"))).alias(
                "last_rejected_at"
            ),
        )
        .where("last_rejected_at IS NOT NULL")
    )
