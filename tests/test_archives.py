"""Test the ward energy window and topic archives, within a single run and across runs."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from metrolens import cli
from metrolens.jobs.archive import TopicArchive
from metrolens.jobs.energy_archive import EnergyArchive
from metrolens.sources.archives import Archive
from metrolens.streaming.energy import read_archive, start_archiving
from metrolens.streaming.runner import finish
from tests.builders import (
    FolderTopicWriter,
    time_at,
    make_meter_reading,
    make_record,
    records,
    iso_time_at,
)
from tests.comparison import assert_same_rows, to_sorted_rows

HOUR, DAY = 3600, 86400


def list_data_files(directory: Path, path_contains: str = "") -> set[Path]:
    return {path for path in directory.rglob("*.parquet") if path_contains in str(path)}


@pytest.fixture
def live(spark, tmp_path):
    """Provide a function that streams events into the archive at ``tmp_path / "wards"`` and returns the topic path."""
    writer = FolderTopicWriter(tmp_path / "in")

    def publish_and_archive(*events) -> str:
        writer.deliver(events)
        finish(
            start_archiving(
                spark, writer.path, str(tmp_path / "wards"), str(tmp_path / "progress")
            )
        )
        return writer.path

    return publish_and_archive


def test_repair_rewrites_only_affected_partitions(spark, tmp_path):
    archive = EnergyArchive(spark, str(tmp_path))
    archive.repair(
        records(
            spark,
            [
                make_meter_reading(0, 1),
                make_meter_reading(HOUR, 2),
                make_meter_reading(0, 4, ward="W2"),
            ],
        )
    )
    unaffected_files = list_data_files(tmp_path, "ward_id=W2/date=2026-03-01")
    listings = []
    for _ in range(2):
        archive.repair(
            records(
                spark,
                [
                    make_meter_reading(1, 8),
                    make_meter_reading(2 * HOUR, 16),
                    make_meter_reading(DAY, 32, ward="W2"),
                ],
                first_seq=4,
            )
        )
        actual_df = archive.read().select("total_kwh_consumed", "readings")
        assert_same_rows(
            actual_df, [(9.0, 2), (2.0, 1), (4.0, 1), (16.0, 1), (32.0, 1)]
        )
        listings.append(list_data_files(tmp_path))
    assert (
        unaffected_files
        and unaffected_files == list_data_files(tmp_path, "ward_id=W2/date=2026-03-01")
        and listings[0] == listings[1]
    )


def test_backfill_repairs_streaming_archive(spark, tmp_path, live):
    archive_dir = str(tmp_path / "wards")
    live(make_meter_reading(0, 1), make_meter_reading(2 * HOUR, 2))
    cli.backfill_energy(
        spark,
        live(make_record(make_meter_reading(1, 8), arrived=DAY)),
        archive_dir,
        since=time_at(DAY),
    )
    live(make_meter_reading(4 * HOUR, 4), make_meter_reading(6 * HOUR))
    actual_df = read_archive(spark, archive_dir).select(
        "window_start", "total_kwh_consumed"
    )
    assert_same_rows(
        actual_df,
        [(time_at(0), 9.0), (time_at(2 * HOUR), 2.0), (time_at(4 * HOUR), 4.0)],
    )
    raw_df = spark.read.parquet(archive_dir)
    assert raw_df.count() == raw_df.select("window_start").distinct().count()


def test_compaction_of_settled_days_is_idempotent_and_streaming_resumes(
    spark, tmp_path, live
):
    def open_energy_archive() -> EnergyArchive:
        return EnergyArchive(spark, str(tmp_path / "wards"))

    for hour in (0, 2, 24, 26, 28):
        live(make_meter_reading(hour * HOUR, ward=" a/B"))
    rows_before = to_sorted_rows(open_energy_archive().read())
    listings = []
    for _ in range(2):
        open_energy_archive().compact(F.lit(date(2026, 3, 1)))
        listings.append(list_data_files(tmp_path / "wards"))
    assert_same_rows(open_energy_archive().read(), rows_before)
    assert (
        listings[0] == listings[1]
        and len(open_energy_archive().table.superseded()) == 2
    )
    live(make_meter_reading(30 * HOUR, ward=" a/B"))
    assert_same_rows(
        open_energy_archive().file_counts(),
        [(" a/B", date(2026, 3, 1), 1), (" a/B", date(2026, 3, 2), 3)],
    )


def test_retention_drops_or_trims_only_partitions_with_expired_records(spark, tmp_path):
    records_df = records(
        spark,
        [make_record("any", arrived=second) for second in (0, DAY - 1, DAY, 2 * DAY)],
    )
    archive = TopicArchive(spark, str(tmp_path))
    archive.add({"bus_gps": records_df.where("seq < 3"), "air_quality": records_df})
    archive.add({"bus_gps": records_df})
    unaffected_files = list_data_files(tmp_path, "air_quality") | list_data_files(
        tmp_path, "2026-03-03"
    )
    assert_same_rows(
        archive.expire(),
        [("bus_gps", date(2026, 3, 1), 1), ("bus_gps", date(2026, 3, 2), 1)],
    )
    assert_same_rows(
        archive.replay("bus_gps"), to_sorted_rows(records_df.where("seq >= 3"))
    )
    remaining_files = list_data_files(tmp_path)
    assert unaffected_files <= remaining_files and not list_data_files(
        tmp_path, "bus_gps/date=2026-03-01"
    )

    reopened_archive = TopicArchive(spark, str(tmp_path))
    reopened_archive.add({"bus_gps": records_df})
    assert (
        reopened_archive.expire().isEmpty()
        and list_data_files(tmp_path) == remaining_files
    )


def test_hourly_runs_store_each_record_once(spark, tmp_path):
    writer = FolderTopicWriter(tmp_path / "in")
    for hour in range(4):
        writer.deliver([make_record("any", arrived=hour * HOUR)] * 10)
        cli.archive_topics(spark, ["bus_gps"], [writer.path], str(tmp_path / "archive"))
    assert (
        spark.read.parquet(
            *map(str, list_data_files(tmp_path / "archive", "topic="))
        ).count()
        == 40
    )


def test_output_topic_expires_by_event_time_and_unknown_topic_is_rejected(
    spark, tmp_path
):
    archive = TopicArchive(spark, str(tmp_path))
    incidents_df = records(
        spark,
        [
            make_record({"event_time": iso_time_at(second)}, arrived=9 * DAY)
            for second in (-0.001, 0)
        ],
    )
    archive.add({"incidents": incidents_df})
    archive.expire(now_micros=int(time_at(30 * DAY).timestamp()) * 1_000_000)
    assert_same_rows(archive.replay("incidents").select("seq"), [(2,)])
    with pytest.raises(ValueError, match="no retention is set for gossip"):
        archive.add({"gossip": incidents_df})


def open_archive(spark, archive_dir: Path) -> Archive:
    return Archive(
        spark,
        str(archive_dir),
        "id INT, ward STRING, day DATE",
        ["ward", "day"],
        ["id"],
    )


def build_ward_df(
    spark, *ids: int, ward: str = "W1", day: date | None = date(2026, 3, 1)
):
    return spark.createDataFrame(
        [(row_id, ward, day) for row_id in ids], "id INT, ward STRING, day DATE"
    ).coalesce(1)


@pytest.mark.parametrize(
    "partition", [{"ward": " a/B+%41=é"}, {"ward": "", "day": None}]
)
def test_current_revision_is_independent_of_file_names(spark, tmp_path, partition):
    open_archive(spark, tmp_path).append(build_ward_df(spark, 1, 2, **partition))
    open_archive(spark, tmp_path).rewrite(build_ward_df(spark, 2, **partition))
    files_before = list_data_files(tmp_path)
    open_archive(spark, tmp_path).append(build_ward_df(spark, 2, 3, **partition))
    (appended_file,) = list_data_files(tmp_path) - files_before
    appended_file.rename(appended_file.with_name("restored.parquet"))
    assert_same_rows(
        open_archive(spark, tmp_path).read(),
        to_sorted_rows(build_ward_df(spark, 2, 3, **partition)),
    )
    assert open_archive(spark, tmp_path).superseded() == list(
        map(str, files_before - list_data_files(tmp_path, "_revisions"))
    )


def test_reads_legacy_files_with_revision_in_name(spark, tmp_path):
    open_archive(spark, tmp_path).rewrite(build_ward_df(spark, 1))
    partition_dir = tmp_path / "ward=W1" / "day=2026-03-01"
    for row_id, revision in [(2, -1), (3, 0)]:
        build_ward_df(spark, row_id).select("id").write.parquet(
            str(partition_dir), mode="append"
        )
        next(partition_dir.glob("part-*")).rename(
            partition_dir / f"after{revision}-load-0.parquet"
        )
    assert_same_rows(open_archive(spark, tmp_path).read().select("id"), [(1,), (3,)])


def test_temp_files_from_interrupted_append_are_neither_committed_nor_deleted(
    spark, tmp_path
):
    pending_dir = tmp_path / "_temporary" / "0" / "task_202603010000_0001_m_000000"
    build_ward_df(spark, 1).write.parquet(str(pending_dir), partitionBy=["ward", "day"])
    open_archive(spark, tmp_path).append(build_ward_df(spark, 1, 2))
    assert_same_rows(open_archive(spark, tmp_path).read().select("id"), [(1,), (2,)])
    assert list_data_files(pending_dir) and list(
        (tmp_path / "_temporary").iterdir()
    ) == [pending_dir.parent]
