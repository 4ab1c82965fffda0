"""Tests for streaming jobs across multiple input batches, with a stop and restart between batches."""

from __future__ import annotations

import json
import threading
import time
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from metrolens.feeds import AIR_QUALITY, BUS_GPS
from metrolens.sources.folders import read_folder
from metrolens.sources.scratch import scratch_path
from metrolens.sources.topics import (
    MAX_BATCH_BYTES_SETTING,
    publish,
    read_topic,
    stream_topic,
)
from metrolens.streaming import air as air_jobs
from metrolens.streaming import (
    energy,
    enrichment,
    fleet,
    incidents,
    readers,
    remediation,
    silence,
)
from metrolens.streaming.city import CitySettings, count_output_records, run_city
from metrolens.streaming.detectors import EmergencyDetector
from metrolens.streaming.ingest import read_routing_outcomes, start_ingest
from metrolens.streaming.monitor import JobMonitor, MonitorThresholds
from metrolens.streaming.runner import (
    KeyedStateStore,
    MicroBatch,
    finish,
    start_job,
    get_state_partition_settings,
    supervise,
)
from tests.builders import (
    FolderTopicWriter,
    air,
    time_at,
    make_meter_reading,
    make_ping,
    make_record,
    make_signal_reading,
    iso_time_at,
)
from tests.comparison import assert_same_rows
from tests.sessions import delete_last_commit

MINUTE, HOUR = 60, 3600


@pytest.fixture
def inbox(tmp_path) -> FolderTopicWriter:
    return FolderTopicWriter(tmp_path / "in")


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def progress(tmp_path) -> str:
    return str(tmp_path / "progress")


@pytest.fixture
def timetable(tmp_path) -> str:
    path = tmp_path / "timetable.csv"
    lines = [
        "route_id,route_name,terminal,scheduled_arrival_time",
        "R1,Old,Pier,08:00:00",
        "R1,Line,Dock,08:15:00",
    ]
    path.write_text("\n".join(lines))
    return str(path)


@pytest.fixture
def zone_profile(tmp_path) -> str:
    path = tmp_path / "zones.csv"
    path.write_text(
        "zone,zone_name,population,number_of_schools\nNORTH,North End,1200,3\n"
    )
    return str(path)


def payloads(spark, topic: str) -> list[dict]:
    return [
        json.loads(row.payload)
        for row in read_topic(spark, topic).orderBy("seq").collect()
    ]


def test_ingest_writes_records_exactly_once(spark, inbox, out, progress):
    def run_ingest() -> None:
        finish(
            start_ingest(
                spark, AIR_QUALITY, inbox.path, f"{out}/clean", f"{out}/dlq", progress
            )
        )

    inbox.deliver([air(0), air(1, None, pm10=-1)])
    run_ingest()
    delete_last_commit(Path(progress))
    inbox.deliver([air(0)])
    run_ingest()
    routed_df = read_routing_outcomes(spark, f"{out}/clean", f"{out}/dlq").select(
        "seq", "error_no", "error_type"
    )
    assert_same_rows(
        routed_df,
        [
            (1, 0, None),
            (2, 1, "NULL_AQI"),
            (2, 2, "POLLUTANT_OUT_OF_RANGE"),
            (3, 0, None),
        ],
    )


def test_byte_limit_splits_backlog_into_micro_batches(spark, inbox, out, progress):
    session = spark.newSession()
    session.conf.set(MAX_BATCH_BYTES_SETTING, 1)
    inbox.deliver([air(0)]).deliver([air(1)])
    finish(
        start_ingest(
            session, AIR_QUALITY, inbox.path, f"{out}/clean", f"{out}/dlq", progress
        )
    )
    assert len(list(Path(out, "clean").iterdir())) == 2 and payloads(
        spark, f"{out}/clean"
    ) == [air(0), air(1)]


def test_ingest_resumes_mid_backlog_after_failure(spark, inbox, out, progress):
    session = spark.newSession()
    session.conf.set(MAX_BATCH_BYTES_SETTING, 1)
    inbox.deliver([air(0)]).deliver([air(1)])
    second_file = Path(inbox.path, "00000002.parquet")
    original_bytes = second_file.read_bytes()
    time.sleep(0.1)
    second_file.write_text("deliberately unreadable for this test")
    with pytest.raises(StreamingQueryException):
        finish(
            start_ingest(
                session, AIR_QUALITY, inbox.path, f"{out}/clean", f"{out}/dlq", progress
            )
        )
    assert payloads(spark, f"{out}/clean") == [air(0)]
    second_file.write_bytes(original_bytes)
    finish(
        start_ingest(
            session, AIR_QUALITY, inbox.path, f"{out}/clean", f"{out}/dlq", progress
        )
    )
    assert payloads(spark, f"{out}/clean") == [air(0), air(1)]


def test_byte_limit_does_not_drop_backlog_records_as_late(
    spark, tmp_path, out, progress, zone_profile
):
    session = spark.newSession()
    session.conf.set(MAX_BATCH_BYTES_SETTING, 1)
    meter_topic, air_topic, bus_topic, signal_topic = (
        FolderTopicWriter(tmp_path / name)
        for name in ("meters", "air", "buses", "signals")
    )
    for start in (9 * HOUR, 6 * HOUR, 0):
        meter_topic.deliver([make_meter_reading(start)])
        air_topic.deliver([air(start, 200)])
        bus_topic.deliver(
            make_ping(start + second, f"{bus}{start}", start)
            for second in range(0, 361, 30)
            for bus in "AB"
        )
    feed_paths = air_topic.path, signal_topic.path, bus_topic.path
    finish(
        energy.start_live_summaries(
            session, meter_topic.path, f"{out}/wards", f"{progress}/wards"
        ),
        air_jobs.start_advisories(
            session, air_topic.path, zone_profile, f"{out}/zones", f"{progress}/zones"
        ),
        *incidents.start_incident_detection(
            session, *feed_paths, f"{out}/incidents", progress, end_of_input=True
        ),
    )
    for topic, expected_count in {"wards": 3, "zones": 30, "incidents": 3}.items():
        published_df = read_topic(spark, f"{out}/{topic}")
        assert (
            published_df.count()
            == published_df.select("seq").distinct().count()
            == expected_count
        )


def test_keyed_state_store_returns_latest_value_per_key(spark, progress):
    state_store = KeyedStateStore(
        spark, progress, "name", values="name STRING, value INT"
    )
    expected = {}
    for batch_id in range(35):
        batch = MicroBatch(spark.range(0), batch_id, "job")
        key = f"key {batch_id % 20}"
        if batch_id in (1, 15, 16, 21, 32, 34):
            assert_same_rows(state_store.recall(batch)["values"], expected.items())
        expected[key] = batch_id
        state_store.keep(
            batch,
            values=spark.range(1).select(
                F.lit(key).alias("name"), F.lit(batch_id).alias("value")
            ),
        )
    assert len(list(Path(progress, "memory", "_changes").iterdir())) < 20


def test_cluster_uses_200_state_partitions_before_executors_register():
    cluster_session = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn", defaultParallelism=2)
    )
    assert get_state_partition_settings(cluster_session) == {
        "spark.sql.shuffle.partitions": "200"
    }


def test_enrichment_preserves_unknown_fields_and_nulls_and_sorts_keys(
    spark, tmp_path, inbox, out, progress, timetable
):
    extra_fields_ping = make_ping(
        0, None, route="R9", terminal="stray", link={"z": None, "a": [1]}
    )
    inbox.deliver(
        [
            make_record(extra_fields_ping, key="R1"),
            make_record(make_ping(0, "B", route="R9"), key=""),
            make_ping(0, "B", lat=91),
        ]
    )
    input_paths = inbox.path, timetable, FolderTopicWriter(tmp_path / "changes").path
    finish(
        enrichment.start_enrichment(
            spark, *input_paths, f"{out}/enriched", f"{out}/dlq", progress
        )
    )
    matched, unmatched = payloads(spark, f"{out}/enriched")
    schedule = {
        "route_name": "Line",
        "terminal": "Dock",
        "scheduled_arrival_time": "08:15:00",
    }
    assert matched == {**extra_fields_ping, **schedule, "schedule_match": True}
    assert unmatched == {
        **make_ping(0, "B", route="R9"),
        **dict.fromkeys(schedule),
        "schedule_match": False,
    }
    assert all(
        list(fields) == sorted(fields)
        for fields in (matched, matched["link"], unmatched)
    )
    assert [
        dead_letter["error_type"] for dead_letter in payloads(spark, f"{out}/dlq")
    ] == ["IMPOSSIBLE_GPS"]


def test_live_enrichment_persists_route_table_and_output_is_append_only(
    spark, tmp_path, inbox, out, progress, timetable
):
    changes_topic = FolderTopicWriter(tmp_path / "changes")
    batches = [
        ([], [0]),
        ([make_record({"route_name": "New"}, "R1", 20)], [19, 20]),
        ([make_record(None, "R1", 30)], [5, 40]),
    ]
    for new_changes, arrival_times in batches:
        if new_changes:
            changes_topic.deliver(new_changes)
        inbox.deliver(
            make_record(make_ping(0, "B"), "R1", arrival_time)
            for arrival_time in arrival_times
        )
        finish(
            enrichment.start_live_enrichment(
                spark, inbox.path, timetable, changes_topic.path, out, progress
            )
        )
    actual_df = enrichment.read_enriched(spark, out).select(
        "seq", "route_name", "terminal"
    )
    original = ("Line", "Dock")
    updated = ("New", None)
    assert_same_rows(
        actual_df,
        [(1, *original), (2, *original), (3, *updated), (4, *original), (5, *updated)],
    )


def test_energy_windows_accept_late_readings_until_closed(spark, inbox, out, progress):
    batches = [
        [
            make_meter_reading(0, 1),
            make_meter_reading(15 * MINUTE, 2),
            make_meter_reading(HOUR - 1, 4),
        ],
        [make_meter_reading(1, 8), make_meter_reading(HOUR, 16)],
        [make_meter_reading(2, 32)],
    ]
    for events in batches:
        inbox.deliver(events)
        finish(
            *energy.start_energy_job(
                spark, inbox.path, f"{out}/live", f"{out}/archive", progress
            )
        )
    live_df = energy.read_summaries(spark, f"{out}/live").select(
        "window_start", "total_kwh_consumed"
    )
    assert_same_rows(
        live_df,
        [
            (time_at(0), 9.0),
            (time_at(15 * MINUTE), 2.0),
            (time_at(45 * MINUTE), 4.0),
            (time_at(HOUR), 16.0),
        ],
    )
    assert_same_rows(
        energy.read_archive(spark, f"{out}/archive").select(*live_df.columns),
        [(time_at(0), 9.0)],
    )
    assert Path(out, "archive", "ward_id=W1", "date=2026-03-01").is_dir()
    assert "2026-03-01T08:00:00Z" in [
        summary["window_start"] for summary in payloads(spark, f"{out}/live")
    ]


def test_both_energy_queries_stop_when_either_terminates(spark, inbox, out, progress):
    queries = energy.start_energy_job(
        spark, inbox.path, f"{out}/live", f"{out}/archive", progress, every="1 second"
    )
    supervise(*queries, on_tick=queries[1].stop)
    assert not any(query.isActive for query in queries)


def test_failed_job_stops_other_queries_and_deletes_its_scratch_tables(
    spark, inbox, out, progress
):
    scratch_paths = []

    def write_and_fail(batch) -> None:
        scratch_paths.append(scratch_path(spark, "doomed"))
        batch.rows.write.parquet(scratch_paths[0])
        raise RuntimeError("made-up failure")

    inbox.deliver([make_signal_reading(0, 1)])
    healthy_query = readers.start_reader(
        spark, "high", inbox.path, out, progress, every="1 second"
    )
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        finish(
            healthy_query,
            start_job(
                stream_topic(spark, inbox.path),
                write_and_fail,
                "failing",
                f"{progress}/failing",
                None,
            ),
        )
    assert (
        not healthy_query.isActive
        and not Path(scratch_paths[0].removeprefix("file:")).exists()
    )


def test_stopping_mid_batch_causes_no_error_or_data_loss(spark, inbox, out, progress):
    batch_started = threading.Event()

    def copy_batch(batch) -> None:
        sleep_ms = 0 if batch_started.is_set() else 20_000
        delayed_df = batch.rows.withColumn(
            "nap", F.expr(f"reflect('java.lang.Thread', 'sleep', {sleep_ms}L)")
        )
        batch_started.set()
        publish(delayed_df, out, batch.name)

    inbox.deliver([air(0)])
    query = start_job(
        stream_topic(spark, inbox.path), copy_batch, "copy", progress, None
    )
    assert batch_started.wait(60)
    time.sleep(2)
    query.stop()
    assert query.exception() is None and not list(Path(out).glob("copy-*"))
    finish(
        start_job(stream_topic(spark, inbox.path), copy_batch, "copy", progress, None)
    )
    assert payloads(spark, out) == [air(0)]


def test_advisories_are_updated_but_never_retracted(
    spark, inbox, out, progress, zone_profile
):
    batches = [
        [air(0, 200), air(0, 400, zone="UNKNOWN")],
        [air(1, 160)],
        [air(2, 90), air(HOUR, 150)],
        [air(3, 500)],
    ]
    for events in batches:
        inbox.deliver(events)
        finish(
            air_jobs.start_advisories(spark, inbox.path, zone_profile, out, progress)
        )
    updates = [
        update
        for update in payloads(spark, out)
        if update["window_start"] == "2026-03-01T08:00:00.000Z"
    ]
    assert [(update["rolling_avg_aqi"], update["readings"]) for update in updates] == [
        (200, 1),
        (180, 2),
    ]
    assert (
        updates[0].items()
        >= {
            "zone_name": "North End",
            "population": 1200,
            "advisory_level": "UNHEALTHY",
        }.items()
    )
    assert air_jobs.read_advisories(spark, out).count() == 10


def test_replayed_batch_preserves_open_window_state(spark, inbox, out, progress):
    session = spark.newSession()
    session.conf.set("spark.sql.streaming.noDataMicroBatches.enabled", False)
    inbox.deliver([make_meter_reading(0, 1)])
    finish(energy.start_live_summaries(session, inbox.path, out, progress))
    delete_last_commit(Path(progress))
    inbox.deliver([make_meter_reading(1, 2)])
    finish(energy.start_live_summaries(session, inbox.path, out, progress))
    assert [summary["total_kwh_consumed"] for summary in payloads(spark, out)] == [1, 3]


@pytest.mark.parametrize(
    ("lateness", "old_readings"),
    [(None, [(time_at(-2 * HOUR), 100.0)]), ("1 hour", [])],
)
def test_deduplicates_across_restarts(
    spark, inbox, out, progress, lateness, old_readings
):
    duplicate_json = json.dumps(
        air(0, 100.0, zone=None, timestamp="2026-03-01T09:00:00+01:00", extra=1)
    )
    for events in [
        [air(0, zone=None)] * 2,
        [duplicate_json, air(0, 101, zone=None), air(-2 * HOUR)],
    ]:
        inbox.deliver(events)
        finish(
            air_jobs.start_deduplication(
                spark, inbox.path, out, progress, lateness=lateness
            )
        )
    actual_df = air_jobs.read_distinct_readings(spark, out).select("event_time", "aqi")
    assert_same_rows(
        actual_df, [(time_at(0), 100.0), (time_at(0), 101.0), *old_readings]
    )


def test_position_table_upserts_in_arrival_order_and_ignores_replays(
    spark, inbox, out, progress
):
    for events in [
        [make_ping(60, "A"), make_ping(60, "B"), make_ping(60, "A", route="R2")],
        [make_ping(30, "A"), make_ping(90, "B", lat=91)],
    ]:
        inbox.deliver(events)
        finish(fleet.start_position_table(spark, inbox.path, out, progress))
    finish(
        fleet.start_position_table(
            spark, f"{inbox.path}/00000001.parquet", out, f"{progress}-replay"
        )
    )
    actual_df = fleet.read_positions(spark, out).select(
        "route_id", "bus_id", "event_time"
    )
    assert_same_rows(
        actual_df,
        [("R1", "A", time_at(30)), ("R1", "B", time_at(60)), ("R2", "A", time_at(60))],
    )


def test_run_sessions_continue_across_restarts_and_accept_late_pings(
    spark, inbox, out, progress
):
    def make_northbound_pings(*minutes: int) -> list[tuple]:
        return [
            make_record(
                make_ping(minute * MINUTE, "A", north=minute * 100), arrived=2 * HOUR
            )
            for minute in minutes
        ]

    detour_ping = make_ping(35 * MINUTE, "A", north=2500)
    for events in [
        make_northbound_pings(0, 10, 20, 30, 40),
        [detour_ping, *make_northbound_pings(5, 50)],
        make_northbound_pings(61, 120),
    ]:
        inbox.deliver(events)
        finish(fleet.start_run_sessions(spark, inbox.path, out, progress))
    actual_df = fleet.read_runs(spark, out).select(
        "run_start", "run_end", "pings", "distance_metres"
    )
    single_ping_runs = [
        (time_at(minute * MINUTE), time_at(minute * MINUTE), 1, 0.0)
        for minute in (61, 120)
    ]
    assert_same_rows(
        actual_df, [(time_at(0), time_at(50 * MINUTE), 7, 6000.0), *single_ping_runs]
    )
    assert_same_rows(
        read_folder(spark, f"{out}/late", "event_time TIMESTAMP"),
        [(time_at(5 * MINUTE),)],
    )


def test_clock_skew_does_not_drop_on_time_pings(spark, inbox, out, progress):
    on_time_pings = [
        make_record(make_ping(minute * MINUTE, bus), arrived=minute * MINUTE)
        for minute in range(19)
        for bus in "AB"
    ]
    for events in [[make_ping(24 * HOUR, "A")], on_time_pings]:
        inbox.deliver(events)
        finish(fleet.start_run_sessions(spark, inbox.path, out, progress))
    assert_same_rows(
        fleet.read_runs(spark, out).select("bus_id", "pings"),
        [("A", 1), ("A", 19), ("B", 19)],
    )


def test_inactivity_alert_is_emitted_once_before_device_resumes(
    spark, tmp_path, inbox, out, progress
):
    air_topic = FolderTopicWriter(tmp_path / "air").deliver([air(0)])

    def process_events(*events: dict):
        inbox.deliver(events)
        finish(
            silence.start_silence_alerts(
                spark, inbox.path, air_topic.path, out, progress
            )
        )
        return silence.read_inactivity_alerts(spark, out).select(
            "device_id", "last_seen", "resumed_at"
        )

    assert_same_rows(
        process_events(
            make_meter_reading(0), make_meter_reading(2 * HOUR, meter_id="M2")
        ),
        [],
    )
    assert_same_rows(
        process_events(make_meter_reading(2 * HOUR + 1, meter_id="M2")),
        [("M1", time_at(0), None)],
    )
    assert_same_rows(
        process_events(
            make_meter_reading(3 * HOUR, kwh=None), make_meter_reading(-5 * HOUR)
        ),
        [("M1", time_at(0), None)],
    )
    assert_same_rows(
        process_events(make_meter_reading(4 * HOUR)),
        [("M1", time_at(0), time_at(4 * HOUR))],
    )
    assert spark.read.option("recursiveFileLookup", True).parquet(out).count() == 2


def test_inactivity_alert_is_retracted_when_late_readings_fill_gap(
    spark, tmp_path, inbox, out, progress
):
    air_topic = FolderTopicWriter(tmp_path / "air")
    alert_counts = []
    for events in [
        [make_meter_reading(0), make_meter_reading(3 * HOUR, meter_id="M2")],
        [make_meter_reading(HOUR), make_meter_reading(2 * HOUR)],
    ]:
        inbox.deliver(events)
        finish(
            silence.start_silence_alerts(
                spark, inbox.path, air_topic.path, out, progress
            )
        )
        alert_counts.append(silence.read_inactivity_alerts(spark, out).count())
    assert alert_counts == [1, 0]


def test_notification_cooldown_persists_across_restarts(spark, inbox, out, progress):
    for minutes in [(0, 0, 20), (29, 30, 45), (25, 59, 60, 75, 90, 200)]:
        event_times = [iso_time_at(minute * MINUTE) for minute in minutes]
        inbox.deliver(
            {"incident_type": "T", "entity_id": "E", "event_time": event_time}
            for event_time in event_times
        )
        finish(incidents.start_notifications(spark, inbox.path, out, progress))
    expected = [(0, 4, 29), (30, 4, 59), (60, 2, 75), (90, 1, 90), (200, 1, 200)]
    actual_df = incidents.read_notifications(spark, out)
    assert_same_rows(
        actual_df,
        [
            (
                "T",
                "E",
                time_at(sent_minute * MINUTE),
                count,
                time_at(last_minute * MINUTE),
            )
            for sent_minute, count, last_minute in expected
        ],
    )


def test_gridlock_alerts_join_air_readings_from_earlier_and_later_batches(
    spark, tmp_path, inbox, out, progress
):
    air_topic = FolderTopicWriter(tmp_path / "air")
    batches = [
        (
            [make_signal_reading(0, 200), make_signal_reading(30, 200)],
            [air(59, 1), air(60, 100)],
        ),
        ([make_signal_reading(60, 200)], [air(600, 300), air(600, 7, zone="SOUTH")]),
        (
            [make_signal_reading(2 * HOUR, 10)],
            [air(1860, 200), air(1860.000001, 9), air(2 * HOUR)],
        ),
        ([make_signal_reading(2 * HOUR, 10)], [air(700, 500)]),
    ]
    for signal_readings, air_readings in batches:
        inbox.deliver(signal_readings)
        air_topic.deliver(air_readings)
        finish(
            incidents.start_gridlock_aftermath(
                spark, inbox.path, air_topic.path, out, progress
            )
        )
    assert_same_rows(
        incidents.read_post_alert_aqi(spark, out),
        [(3, "J1", "NORTH", time_at(60), 3, 200.0, 300.0)],
    )


def test_stopped_reader_does_not_block_others_and_is_reported_as_lagging(
    spark, tmp_path, inbox, out, progress, caplog
):
    def read_consumer_stats():
        return readers.read_consumption(spark, out).select(
            "priority", "records", "malformed", "last_seq"
        )

    inbox.deliver([make_signal_reading(0, 1), "cut off"])
    high_reader = readers.start_reader(
        spark, "high", inbox.path, out, progress, every="1 second"
    )
    standard_reader = readers.start_reader(
        spark, "standard", inbox.path, out, progress, every="1 second"
    )
    monitor = JobMonitor(
        spark,
        [high_reader, standard_reader],
        FolderTopicWriter(tmp_path / "incidents").path,
    )
    try:
        standard_reader.processAllAvailable()
        high_reader.processAllAvailable()
        standard_reader.stop()
        inbox.deliver([make_signal_reading(1, 1)])
        deadline = time.monotonic() + 60
        while (
            sum(report.numInputRows for report in high_reader.recentProgress) < 3
            and time.monotonic() < deadline
        ):
            time.sleep(0.2)
    finally:
        high_reader.stop()
        standard_reader.stop()
    assert_same_rows(read_consumer_stats(), [("high", 3, 1, 3), ("standard", 2, 1, 2)])
    health_df = monitor.snapshot().select("job", "records", "backlog_records", "status")
    assert_same_rows(
        health_df, [("high_reader", 3, 0, "OK"), ("standard_reader", 2, 1, "BEHIND")]
    )
    monitor.check(str(tmp_path / "health"), every_seconds=0)
    assert (
        "standard_reader is BEHIND" in caplog.text and "high_reader" not in caplog.text
    )

    finish(readers.start_reader(spark, "standard", inbox.path, out, progress))
    assert_same_rows(read_consumer_stats(), [("high", 3, 1, 3), ("standard", 3, 1, 3)])


def test_monitor_detects_stalled_failed_and_slow_jobs(spark, inbox, out, progress):
    unblock_event = threading.Event()

    def block_and_fail(batch) -> None:
        unblock_event.wait(120)
        raise RuntimeError("made-up failure")

    def get_health(query, **thresholds: float) -> tuple:
        snapshot_df = JobMonitor(
            spark, [query], out, MonitorThresholds(**thresholds)
        ).snapshot()
        return tuple(snapshot_df.select("status", "backlog_records").first())

    inbox.deliver([air(0, 400), air(1)])
    finish(
        detector_query := incidents.start_detector(
            spark, EmergencyDetector(), inbox.path, out, progress
        )
    )
    assert get_health(detector_query, alert_latency_ms=-1) == ("SLOW_ALERTS", 0)
    finish(
        restarted_query := incidents.start_detector(
            spark, EmergencyDetector(), inbox.path, out, progress
        )
    )
    assert get_health(restarted_query, alert_latency_ms=10**15) == ("OK", 0)

    stalled_query = start_job(
        stream_topic(spark, inbox.path),
        block_and_fail,
        "stuck",
        f"{progress}/stuck",
        None,
        [inbox.path],
    )
    stalled_health = get_health(stalled_query, backlog_seconds=1e12), get_health(
        stalled_query, backlog_seconds=-1e12
    )
    unblock_event.set()
    with pytest.raises(StreamingQueryException):
        finish(stalled_query)
    assert (*stalled_health, get_health(stalled_query)) == (
        ("STARTING", 2),
        ("BEHIND", 2),
        ("FAILED", 2),
    )


def test_monitor_reports_backlog_for_job_idle_since_restart(
    spark, inbox, out, progress
):
    inbox.deliver([air(0, 400), air(1)])
    for _ in range(2):
        finish(
            query := incidents.start_detector(
                spark, EmergencyDetector(), inbox.path, out, progress
            )
        )
    monitor = JobMonitor(
        spark,
        [query],
        out,
        MonitorThresholds(backlog_seconds=0, alert_latency_ms=10**15),
    )
    assert_same_rows(
        monitor.snapshot().select("status", "backlog_records"), [("OK", 0)]
    )
    inbox.deliver([air(2), air(3), air(4)])
    assert_same_rows(
        monitor.snapshot().select("status", "backlog_records"), [("BEHIND", 3)]
    )


def test_recovered_event_is_replayed_once(spark, inbox, out, progress):
    def make_dead_letter(event: dict) -> dict:
        return {
            "original_topic": "air_quality",
            "original_key": "sender",
            "event": event,
        }

    repairable = make_dead_letter(air(0, "120", pm10="70.50", extra=None))
    for events in [
        [
            repairable,
            repairable,
            make_dead_letter(air(1, "900")),
            make_dead_letter(air(2)),
        ],
        [repairable, "cut off"],
    ]:
        inbox.deliver(events)
        finish(remediation.start_remediation(spark, inbox.path, out, progress))
    assert payloads(spark, f"{out}/replay/air_quality") == [
        air(0, 120, pm10=70.5, extra=None)
    ]
    assert read_topic(spark, f"{out}/replay/air_quality").first().record_key == "sender"
    assert_same_rows(
        read_topic(spark, f"{out}/quarantine").select("seq"), [(3,), (4,), (6,)]
    )
    assert_same_rows(
        remediation.read_recovered_events(spark, out),
        [("air_quality", "S1", time_at(0), 1, 3, "aqi,pm10")],
    )


def test_shared_dead_letter_queue_retains_records_from_all_feeds(
    spark, tmp_path, out, progress
):
    for feed, event in (
        (AIR_QUALITY, air(0, "120")),
        (BUS_GPS, make_ping(0, "A", lat=91)),
    ):
        source_path = FolderTopicWriter(tmp_path / feed.name).deliver([event]).path
        finish(
            start_ingest(
                spark,
                feed,
                source_path,
                f"{out}/{feed.name}",
                f"{out}/dlq",
                f"{progress}/{feed.name}",
            )
        )
    finish(
        remediation.start_remediation(
            spark, f"{out}/dlq", out, f"{progress}/remediation"
        )
    )
    assert payloads(spark, f"{out}/replay/air_quality") == [air(0, 120)]
    assert [
        dead_letter["error_type"]
        for dead_letter in payloads(spark, f"{out}/quarantine")
    ] == ["IMPOSSIBLE_GPS"]


def test_city_pipeline_rerun_is_idempotent(
    spark, tmp_path, out, progress, timetable, zone_profile
):
    events_by_feed = {
        "bus": [make_ping(0, "A"), make_ping(0, "A", lat=91, lon=181)],
        "air": [air(0, 320), air(0, None)],
        "meters": [make_meter_reading(0)],
        "signals": [make_signal_reading(second, 200) for second in range(3)],
    }
    topic_paths = [
        FolderTopicWriter(tmp_path / name).deliver(events_by_feed[name]).path
        for name in events_by_feed
    ]
    settings = CitySettings(
        *topic_paths,
        FolderTopicWriter(tmp_path / "changes").path,
        timetable,
        zone_profile,
        out,
        progress,
    )
    expected = {"air_quality": 1, "bus_gps": 1, "dlq": 3, "bus_gps_enriched": 1}
    expected |= {"ward_energy_summary": 1, "health_advisories": 10, "incidents": 2}
    for _ in range(2):
        run_city(spark, settings)
        assert_same_rows(count_output_records(spark, settings), expected.items())
