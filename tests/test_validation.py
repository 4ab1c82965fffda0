"""Tests for payload decoding and validation. The corrupted payloads are synthetic."""

from __future__ import annotations

import json
from dataclasses import replace
from datetime import datetime

from pyspark.sql import functions as F

from metrolens.feeds import (
    AIR_QUALITY,
    BUS_GPS,
    SMART_METERS,
    TRAFFIC_SIGNALS,
    ValidationRule,
)
from metrolens.operators.decoding import decode
from metrolens.operators.readings import parse_bus_pings
from metrolens.operators.validation import (
    build_envelope_json,
    explode_errors,
    extract_original_payload,
    validate,
)
from tests.builders import (
    air,
    time_at,
    make_meter_reading,
    make_ping,
    serialize_event,
    make_record,
    records,
    make_signal_reading,
)
from tests.comparison import assert_same_rows


def assert_error_types(spark, feed, cases):
    rows = (
        validate(records(spark, [event for event, _ in cases]), feed)
        .orderBy("seq")
        .collect()
    )
    assert [[error.error_type for error in row.errors] for row in rows] == [
        expected for _, expected in cases
    ]


def test_air_rules_have_inclusive_bounds_and_accumulate_errors_in_order(spark):
    multi_error_event = air(0, None, pm25=-0.1, pm10="12", no2=True, timestamp="soon")
    cases = [
        (air(0, 175), []),
        (air(0, 0, pm25=0), []),
        (air(0, 500, sensor=None, zone=None), []),
        (air(0, None), ["NULL_AQI"]),
        (air(0, 501), ["AQI_OUT_OF_RANGE"]),
        (air(0, "175"), ["AQI_OUT_OF_RANGE"]),
        (air(0, True), ["AQI_OUT_OF_RANGE"]),
        (
            serialize_event(air(0, no2=7)).replace(":7,", ":1e400,"),
            ["POLLUTANT_OUT_OF_RANGE"],
        ),
        (
            multi_error_event,
            ["NULL_AQI", *["POLLUTANT_OUT_OF_RANGE"] * 3, "INVALID_TIMESTAMP"],
        ),
    ]
    assert_error_types(spark, AIR_QUALITY, cases)


def test_bus_rules(spark):
    cases = [
        (make_ping(0, "B", lat=-90, lon=180, speed_kmh=160, occupancy_pct=100), []),
        (make_ping(0, "B", lat=91), ["IMPOSSIBLE_GPS"]),
        (
            make_ping(0, "B", lat=None, lon=-180.01),
            ["IMPOSSIBLE_GPS", "IMPOSSIBLE_GPS"],
        ),
        (
            make_ping(0, "B", speed_kmh=160.5, occupancy_pct=-1),
            ["SPEED_OUT_OF_RANGE", "OCCUPANCY_OUT_OF_RANGE"],
        ),
    ]
    assert_error_types(spark, BUS_GPS, cases)


def test_missing_fields_produce_one_error_and_suppress_others(spark):
    event = {
        name: value
        for name, value in make_ping(0, "B", lat=91).items()
        if name not in ("lon", "route_id")
    }
    errors = validate(records(spark, [event]), BUS_GPS).first().errors
    assert [tuple(error) for error in errors] == [
        ("MISSING_FIELD", "Missing fields: route_id, lon")
    ]


def test_payload_must_be_a_single_strict_json_object(spark):
    valid = serialize_event(air(0))
    malformed = [
        None,
        "",
        "null",
        "7",
        f"[{valid}]",
        valid[:-1],
        valid + valid,
        f"{valid},{valid}",
        f"{valid} x",
        f"{valid}]",
    ]
    malformed += [
        valid[:-1] + suffix
        for suffix in (
            ",}",
            ',"aqi":1}',
            ',"x":NaN}',
            ',"x":{"a":1,"a":2}}',
            ',"x":01}',
        )
    ]
    malformed += [valid.replace('"', "'"), valid.replace("S1", "S\t1")]
    well_formed = [f" \n{valid}\t", valid.replace("aqi", "\\u0061qi")]
    cases = [(text, ["MALFORMED_JSON"]) for text in malformed] + [
        (text, []) for text in well_formed
    ]
    assert_error_types(spark, AIR_QUALITY, cases)


def test_feed_supports_custom_rules(spark):
    rule = ValidationRule("FINE_OVER_COARSE", "pm25 exceeds pm10", "pm25 <= pm10")
    strict_feed = replace(AIR_QUALITY, rules=(*AIR_QUALITY.rules, rule))
    assert_error_types(
        spark, strict_feed, [(air(0), []), (air(0, pm25=99), ["FINE_OVER_COARSE"])]
    )


def test_event_times_are_utc_in_any_session_time_zone(strained):
    expected_utc = datetime(2026, 7, 18, 10)
    valid_timestamps = {
        "2026-07-18T10:00:00Z": expected_utc,
        "2026-07-18 10:00:00": expected_utc,
        "2026-07-18T15:30:00+05:30": expected_utc,
        "2026-07-17T16:00:00.25-18:00": expected_utc.replace(microsecond=250_000),
    }
    invalid_timestamps = [
        "2026",
        "2026-7-18T10:00:00",
        "10:00:00",
        " 2026-07-18T10:00:00Z",
        "2026-07-18T10:00:00 UTC",
    ]
    invalid_timestamps += [
        "2026-02-29T10:00:00Z",
        "2026-07-18T10:00:60Z",
        "2026-07-18T10:00Z",
        "2026-07-18T10:00:00+18:01",
    ]
    cases = valid_timestamps | dict.fromkeys(invalid_timestamps)
    decoded_df = decode(
        records(strained, [make_meter_reading(0, timestamp=text) for text in cases]),
        SMART_METERS,
    )
    assert_same_rows(decoded_df.select("timestamp", "event_time"), cases.items())


def test_compact_fast_path_matches_json_parser(spark):
    events = [
        make_signal_reading(0, 0.1),
        make_signal_reading(1.5, -0.0, "Jö{,}", "", cycle_number=12),
        make_signal_reading(2, 123456789.123456789),
    ]
    payloads = [
        json.dumps(event, sort_keys=True, separators=(",", ":"), ensure_ascii=False)
        for event in events
    ]
    decoded_df = decode(
        records(spark, [*payloads, *(f" {text}" for text in payloads)]), TRAFFIC_SIGNALS
    ).orderBy("seq")
    rows = decoded_df.select(
        "compact", F.struct(*TRAFFIC_SIGNALS.fields, "event_time").alias("fields")
    ).collect()
    assert [row.compact for row in rows] == [True] * 3 + [False] * 3
    assert [row.fields for row in rows[:3]] == [row.fields for row in rows[3:]]
    assert [row.fields.cycle_number for row in rows[:3]] == [None, 12, None]


def test_dead_letter_envelope_round_trips_original_payload(spark):
    adversarial_payload = json.dumps(
        air(0, 215.0, pm25=-1, note='","event":1,"failed_at":"'), indent=1
    )
    payloads = [adversarial_payload, '{"cut":"of', "null", '"text"', "", None]
    rejected_df = explode_errors(
        validate(
            records(spark, [make_record(text, key=None) for text in payloads]),
            AIR_QUALITY,
        )
    )
    dead_letters_df = rejected_df.withColumn(
        "letter", build_envelope_json(AIR_QUALITY, failed_at=F.lit(time_at(0.5)))
    )
    rows = (
        dead_letters_df.orderBy("seq")
        .select("letter", extract_original_payload("letter").alias("back"))
        .collect()
    )
    assert [row.back for row in rows] == payloads
    assert [json.loads(row.letter)["event"] for row in rows[1:]] == payloads[1:]
    assert list(json.loads(rows[0].letter).items()) == [
        ("error_reason", "pm25 must be non-negative"),
        ("error_type", "POLLUTANT_OUT_OF_RANGE"),
        ("event", json.loads(adversarial_payload)),
        ("failed_at", "2026-03-01T08:00:00.500000Z"),
        ("original_key", None),
        ("original_topic", "air_quality"),
    ]


def test_filters_do_not_reparse_payload(spark, sample_data, capsys):
    raw_df = spark.read.parquet(str(sample_data / "sf0.001" / "bus_gps.parquet"))
    parse_bus_pings(raw_df).where("lat > 0 AND seq > 5").select("bus_id").explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    assert plan.count("parseJson") == plan.count("split(") == 1
    assert (
        "GreaterThan(seq,5)" in plan
        and "ReadSchema: struct<seq:bigint,payload:string>" in plan
    )
    assert "Python" not in plan and "Exchange" not in plan
