"""Validate decoded records against a feed's rules and wrap failures in dead-letter envelopes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrolens.feeds import Feed
from metrolens.functions.payloads import merge_json, wrap_raw_json, to_sorted_json
from metrolens.functions.times import HOUR, format_iso, period_start
from metrolens.operators.decoding import decode

# Errors common to all feeds. Either one short-circuits validation, so no further rules are checked.
MALFORMED_JSON = ("MALFORMED_JSON", "Payload is not a JSON object")
MISSING_FIELD = ("MISSING_FIELD", "Missing fields: ")

_IS_COMPLETE_SQL = "well_formed AND absent_fields = ''"


def is_valid(feed: Feed) -> Column:
    """Return whether a decoded record passes validation. Never null."""
    return F.expr(
        " AND ".join(
            [_IS_COMPLETE_SQL, *(f"({rule.holds}) IS TRUE" for rule in feed.rules)]
        )
    )


def errors(feed: Feed) -> Column:
    """Return a decoded record's errors in rule order, as an array of (``error_type``, ``error_reason``) structs."""

    def build_error(error_type: str, reason: Column | str) -> Column:
        return F.array(
            F.struct(
                F.lit(error_type).alias("error_type"),
                F.lit(reason).alias("error_reason"),
            )
        )

    no_errors = F.array().cast(
        "array<struct<error_type: string, error_reason: string>>"
    )
    rule_errors = [
        F.when(F.expr(rule.holds), no_errors).otherwise(
            build_error(rule.error_type, rule.reason)
        )
        for rule in feed.rules
    ]
    missing_reason = F.concat(F.lit(MISSING_FIELD[1]), "absent_fields")
    return (
        F.when(is_valid(feed), no_errors)
        .when(~F.col("well_formed"), build_error(*MALFORMED_JSON))
        .when(
            F.col("absent_fields") != "", build_error(MISSING_FIELD[0], missing_reason)
        )
        .otherwise(F.concat(no_errors, *rule_errors))
    )


def validate(records: DataFrame, feed: Feed) -> DataFrame:
    """Decode the records and add an ``errors`` column."""
    return decode(records, feed).withColumn("errors", errors(feed))


def valid_records(records: DataFrame, feed: Feed) -> DataFrame:
    """Decode the records and keep those that pass validation."""
    return decode(records, feed).where(is_valid(feed))


def explode_errors(validated: DataFrame) -> DataFrame:
    """Explode ``errors`` into one row per error, numbered from 1 in ``error_no``. Valid records produce no rows."""
    exploded = validated.select("*", F.posexplode("errors").alias("_index", "_error"))
    return exploded.select(
        "*", (F.col("_index") + 1).alias("error_no"), "_error.*"
    ).drop("errors", "_index", "_error")


def build_envelope_json(feed: Feed, failed_at: Column) -> Column:
    """Build the dead-letter envelope for a row from ``explode_errors``.

    Its ``event`` field holds the payload verbatim: as an object, or as a JSON string if the payload is malformed.
    """
    event = F.when(F.col("well_formed"), wrap_raw_json("event", F.col("payload")))
    return merge_json(
        to_sorted_json(
            error_type=F.col("error_type"), error_reason=F.col("error_reason")
        ),
        event.otherwise(to_sorted_json(event=F.col("payload"))),
        to_sorted_json(
            original_topic=F.lit(feed.name),
            original_key=F.col("record_key"),
            failed_at=format_iso(failed_at),
        ),
    )


def extract_original_payload(envelope_col: str) -> Column:
    """Extract the rejected payload from a dead-letter envelope produced by ``build_envelope_json``."""
    event = F.regexp_extract(envelope_col, r'(?s)","event":(.*),"failed_at":"', 1)
    is_string_or_null = event.startswith('"') | (event == "null")
    return F.when(is_string_or_null, F.try_parse_json(event).cast("string")).otherwise(
        event
    )


def count_routing_outcomes(records: DataFrame, feed: Feed) -> DataFrame:
    """Count input, valid and rejected records, and the resulting dead-letter envelopes, per arrival hour."""
    error_count = F.size("errors")
    return (
        validate(records, feed)
        .groupBy(
            F.lit(feed.name).alias("feed"),
            period_start("arrived_at", HOUR).alias("hour_start"),
        )
        .agg(
            F.count("*").alias("input_records"),
            F.count_if(is_valid(feed)).alias("valid_records"),
            F.count_if(error_count > 0).alias("rejected_records"),
            F.sum(error_count).alias("envelopes"),
        )
    )


def count_missing_fields(records: DataFrame, feed: Feed) -> DataFrame:
    """Count well-formed payloads for each combination of missing required fields."""
    return _count_errors(
        decode(records, feed).where("absent_fields != ''"), feed, F.col("absent_fields")
    )


def count_unparseable_timestamps(records: DataFrame, feed: Feed) -> DataFrame:
    """Count unparseable timestamps by ``form``: the text with digits masked as 9, or null if there is no text."""
    pattern = F.regexp_replace("timestamp", "[0-9]", "9").alias("form")
    return _count_errors(
        decode(records, feed).where("well_formed AND event_time IS NULL"), feed, pattern
    )


def _count_errors(
    invalid_records: DataFrame, feed: Feed, group_key: Column
) -> DataFrame:
    return invalid_records.groupBy(F.lit(feed.name).alias("feed"), group_key).agg(
        F.count("*").alias("records"),
        F.count_distinct(feed.device).alias("devices"),
        F.min("seq").alias("first_seq"),
    )
