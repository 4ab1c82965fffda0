"""Tests for file I/O, topics and the batch jobs that maintain tables."""

from __future__ import annotations

import json
import random
from pathlib import Path
from types import SimpleNamespace

import pytest

from metrolens.jobs.meters import CorrectedReadings, MeterLandingTable
from metrolens.jobs.routes import (
    RouteTable,
    publish_timetable,
    read_published_changelog,
)
from metrolens.sources import topics
from metrolens.sources.csv_files import read_timetable, write_csv
from metrolens.sources.scratch import (
    materialize_and_clean_up,
    get_checkpoint_dir,
    stage,
)
from metrolens.sources.tables import VersionedTable
from tests.builders import (
    TABLE_ARROW_SCHEMAS,
    time_at,
    make_meter_reading,
    make_record,
    records,
    build_arrow_table,
)
from tests.comparison import assert_same_rows, to_sorted_rows

SECONDS_PER_DAY = 86400


def list_data_files(folder: Path, path_filter: str = "") -> set[Path]:
    return {path for path in folder.rglob("*.parquet") if path_filter in str(path)}


@pytest.fixture
def timetable(tmp_path) -> str:
    path = tmp_path / "time[table].csv"
    lines = [
        "terminal,route_id,route_name,scheduled_arrival_time",
        '"",R1," a, ""b""\nc",8:15',
        ",R1,,",
        "x,,y,z",
    ]
    path.write_bytes("\r\n".join(lines).encode())
    return str(path)


def test_read_timetable_distinguishes_null_from_empty_and_adds_line_numbers(
    spark, timetable
):
    expected = [
        (1, "R1", ' a, "b"\nc', "", "8:15"),
        (2, "R1", None, None, None),
        (3, None, "y", "x", "z"),
    ]
    assert_same_rows(read_timetable(spark, timetable), expected)


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    rng = random.Random(11)

    def generate_cell() -> str | None:
        return (
            None
            if rng.random() < 0.2
            else "".join(rng.choices("a ,\"'\\#\n\r\t\0é😀", k=rng.randrange(5)))
        )

    arrow_table = build_arrow_table(
        [
            (
                line_no,
                generate_cell(),
                generate_cell(),
                generate_cell(),
                generate_cell(),
            )
            for line_no in range(2000)
        ],
        TABLE_ARROW_SCHEMAS["route_schedule"],
    )
    write_csv(spark.createDataFrame(arrow_table), str(tmp_path / "lines"))
    assert_same_rows(
        read_timetable(spark, str(tmp_path / "lines")), to_sorted_rows(arrow_table)
    )


def test_publish_timetable_appends_to_changelog(spark, tmp_path, timetable):
    changelog_path = str(tmp_path / "changelog")
    for _ in range(2):
        publish_timetable(spark, timetable, changelog_path)
    rows = read_published_changelog(spark, changelog_path).orderBy("version").collect()
    assert [(row.version, row.line_no) for row in rows] == [
        (1, 1),
        (2, 2),
        (3, 1),
        (4, 2),
    ]
    assert list(json.loads(rows[1].payload)) == [
        "route_id",
        "route_name",
        "scheduled_arrival_time",
        "terminal",
    ]


def test_kafka_record_conversion_and_options(spark):
    schema = (
        "key BINARY, value BINARY, partition INT, offset BIGINT, timestamp TIMESTAMP"
    )
    rows = [
        (b"k", b"second", 2, 8, time_at(1)),
        (b"k", b"first", 2, 7, time_at(0)),
        (None, None, 0, 7, time_at(0)),
    ]
    records_df = topics.from_kafka(spark.createDataFrame(rows, schema))
    assert (
        records_df.columns == list(topics.RECORD_COLUMNS)
        and records_df.select("seq").distinct().count() == 3
    )
    assert [row.value for row in topics.to_kafka(records_df).collect() if row.key] == [
        "first",
        "second",
    ]
    assert topics.build_kafka_read_options(
        "kafka://a:9092,b:9092/air?failOnDataLoss=false"
    ) == {
        "failOnDataLoss": "false",
        "kafka.bootstrap.servers": "a:9092,b:9092",
        "subscribe": "air",
        "startingOffsets": "earliest",
    }
    assert (
        "Exchange"
        not in topics.to_kafka(records_df, ordered=False)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    range_options = topics.build_kafka_read_options(
        "kafka://a:9092/dlq", time_at(0), time_at(300)
    )
    assert (
        int(range_options["startingTimestamp"])
        == time_at(0).timestamp() * 1000
        == int(range_options["endingTimestamp"]) - 300_000
    )
    assert "startingOffsets" not in range_options
    with pytest.raises(ValueError, match="expected kafka://"):
        topics.build_kafka_write_options("kafka://a:9092")


def test_staging_uses_checkpoint_dir_and_requires_one_on_a_cluster(spark):
    checkpoint_dir = get_checkpoint_dir(spark).removeprefix("file:")
    assert all(
        checkpoint_dir in path for path in stage(spark.range(3)).rows.inputFiles()
    )
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=cluster_context))


def test_materialized_result_is_readable_after_staging_cleanup(spark):
    staged_files = []

    def build_doubled_ids():
        staged_df = stage(spark.range(3)).rows
        staged_files.extend(
            Path(path.removeprefix("file:")) for path in staged_df.inputFiles()
        )
        return staged_df.selectExpr("2 * id AS twice")

    assert_same_rows(
        materialize_and_clean_up(spark, build_doubled_ids), [(0,), (2,), (4,)]
    )
    assert staged_files and not any(path.exists() for path in staged_files)


def test_versioned_table_cleanup_only_deletes_revisions_from_current_run(
    spark, tmp_path
):
    def open_table() -> VersionedTable:
        return VersionedTable(spark, str(tmp_path), "value INT, part STRING", ["part"])

    def make_df(*rows: tuple):
        return spark.createDataFrame(rows, "value INT, part STRING")

    open_table().replace(make_df((1, "a/b"), (1, ""), (1, "007")))
    previous_run_files = list_data_files(tmp_path)
    table = open_table()
    table.replace(make_df((2, "")))
    table.replace(make_df((3, "")))
    table.replace(make_df((99, "")), revision=2)
    assert_same_rows(table.read(before=2), [(1, "a/b"), (2, ""), (1, "007")])
    table.tidy()
    assert_same_rows(table.read(), [(1, "a/b"), (3, ""), (1, "007")])
    assert (
        previous_run_files <= list_data_files(tmp_path)
        and not (tmp_path / "_revisions" / "revision=1").exists()
    )
    assert [Path(folder).parent.name for folder in table.superseded()] == ["revision=0"]


def test_route_table_loads_are_idempotent_and_order_independent(
    spark, tmp_path, timetable
):
    changes_df = records(
        spark,
        [
            make_record({"terminal": "Dock"}, "R1"),
            make_record(None, "R1"),
            make_record({}, "R2"),
            make_record({}, ""),
        ],
    )
    table = RouteTable(spark, str(tmp_path / "routes"))
    table.apply_changes(changes_df)
    table.load_timetable(read_timetable(spark, timetable))
    table.apply_changes(changes_df)
    assert_same_rows(
        table.read(), [("R1", None, "Dock", None, 1), ("R2", None, None, None, 3)]
    )


def test_landing_table_deduplicates_overlapping_loads(spark, tmp_path):
    events = [
        make_meter_reading(0),
        make_meter_reading(0, "1.5"),
        "cut off",
        make_meter_reading(SECONDS_PER_DAY, meter_id=None),
    ]
    landing_table = MeterLandingTable(
        spark, str(tmp_path / "typed"), str(tmp_path / "quarantine")
    )
    landing_table.load(records(spark, events[:3]))
    landing_table.load(records(spark, events))
    expected_statuses = [
        (1, "complete"),
        (2, "incomplete"),
        (3, "malformed"),
        (4, "complete"),
    ]
    assert_same_rows(landing_table.read().select("seq", "status"), expected_statuses)
    partition_dirs = {path.parent.name for path in list_data_files(tmp_path / "typed")}
    assert partition_dirs == {"event_date=2026-03-01", "event_date=2026-03-02"}
    assert (
        spark.read.parquet(str(tmp_path / "quarantine"))
        .where("payload = 'cut off'")
        .count()
        == 1
    )


def test_merged_corrections_are_independent_of_batch_boundaries(spark, tmp_path):
    readings_df = records(
        spark,
        [
            make_meter_reading(0, 1),
            make_meter_reading(0, 1),
            make_meter_reading(0, 3, ward="W2"),
            make_meter_reading(0, None),
            make_meter_reading(SECONDS_PER_DAY, 5),
        ],
    )
    table = CorrectedReadings(spark, str(tmp_path))
    for batch_filter in ("seq >= 2", "seq <= 2", "seq <= 2"):
        table.merge(readings_df.where(batch_filter))
    actual_df = table.read().select(
        "seq", "ward_id", "kwh_reading", "versions", "first_kwh"
    )
    assert_same_rows(actual_df, [(3, "W2", 3.0, 3, 1.0), (5, "W1", 5.0, 1, 5.0)])
