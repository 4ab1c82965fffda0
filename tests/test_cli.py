"""Test the command-line interface end to end."""

from __future__ import annotations

import pytest

from metrolens import cli
from metrolens.jobs.energy_archive import EnergyArchive
from metrolens.jobs.meters import CorrectedReadings, MeterLandingTable
from metrolens.plans.catalog import discover_queries
from metrolens.streaming.incidents import read_incidents
from tests.builders import (
    FolderTopicWriter,
    air,
    make_meter_reading,
    make_ping,
    make_record,
    iso_time_at,
)
from tests.comparison import assert_same_rows

SECONDS_PER_DAY = 86400


@pytest.fixture
def run(spark, capsys):
    def run_command(name: str, /, **options: object) -> str:
        flags = [
            arg
            for key, value in options.items()
            for arg in (f"--{key.replace('_', '-')}", str(value))
        ]
        cli.main([name, *flags])
        assert not spark.streams.active
        return capsys.readouterr().out

    return run_command


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit):
        cli.main([command, "--help"])
    assert f"metrolens {command}" in capsys.readouterr().out


def test_lists_queries_and_writes_query_output(run, spark, sample_data, tmp_path):
    assert [line.split()[0] for line in run("queries").splitlines()] == list(
        discover_queries()
    )
    run(
        "query",
        name="topic_head",
        data_dir=sample_data / "sf0.001",
        output=tmp_path / "head",
    )
    assert spark.read.parquet(str(tmp_path / "head")).count() == 60


def test_streaming_command_processes_backlog_and_stops(run, tmp_path):
    source = (
        FolderTopicWriter(tmp_path / "in").deliver([air(0, 123), air(0, None)]).path
    )
    output_dirs = {
        name: tmp_path / name for name in ("clean", "dead_letters", "progress")
    }
    run("ingest", feed="air_quality", source=source, **output_dirs)
    stdout = run("head", source=output_dirs["clean"])
    assert '"aqi":123' in stdout and "null" not in stdout


def test_bunching_drops_late_ping_in_backlog(run, spark, tmp_path):
    bunched_pings = [make_ping(time, bus) for time in range(0, 421, 30) for bus in "AB"]
    source = (
        FolderTopicWriter(tmp_path / "in")
        .deliver([*bunched_pings, make_ping(200, "A", north=900)])
        .path
    )
    run(
        "bunching",
        source=source,
        topic=tmp_path / "incidents",
        progress=tmp_path / "progress",
    )
    assert read_incidents(spark, str(tmp_path / "incidents")).count() == 1


def test_published_timetable_updates_route_table_and_history(run, tmp_path):
    for name in ("Old", "New"):
        (tmp_path / name).write_text(
            f"route_id,route_name,terminal,scheduled_arrival_time\nR1,{name},Dock,08:00:00\n"
        )
    run(
        "publish-timetable",
        timetable_csv=tmp_path / "New",
        changelog=tmp_path / "changes",
    )
    inputs = {"timetable_csv": tmp_path / "Old", "changelog": tmp_path / "changes"}
    table_output = run("route-table", **inputs, folder=tmp_path / "table")
    history_output = run("route-history", **inputs, folder=tmp_path / "history")
    assert "New" in table_output and "Old" not in table_output
    assert "New" in history_output and "Old" in history_output


def test_meter_commands_populate_tables(run, spark, tmp_path):
    writer = FolderTopicWriter(tmp_path / "in").deliver(
        [make_meter_reading(0, 1), "made-up garbage"]
    )
    landing_dir, quarantine_dir, corrected_dir, archive_dir = (
        str(tmp_path / name) for name in ("typed", "rejects", "corrected", "wards")
    )
    run("backfill-energy", source=writer.path, folder=archive_dir)
    writer.deliver([make_record(make_meter_reading(0, 2), arrived=SECONDS_PER_DAY)])
    run(
        "backfill-energy",
        source=writer.path,
        folder=archive_dir,
        since=iso_time_at(SECONDS_PER_DAY + 60),
    )
    run("compact-energy", folder=archive_dir, last_settled_date="2026-03-01")
    run("land-meters", source=writer.path, table=landing_dir, quarantine=quarantine_dir)
    run("merge-corrections", source=writer.path, folder=corrected_dir)
    assert_same_rows(
        EnergyArchive(spark, archive_dir).read().select("total_kwh_consumed"), [(3.0,)]
    )
    assert_same_rows(
        CorrectedReadings(spark, corrected_dir)
        .read()
        .select("kwh_reading", "versions"),
        [(2.0, 2)],
    )
    assert MeterLandingTable(spark, landing_dir, quarantine_dir).read().count() == 3
    assert "|all " in run(
        "active-devices",
        feed_name="smart_meters",
        source=writer.path,
        folder=tmp_path / "sketches",
    )


def test_archive_logs_but_keeps_expired_partitions_from_earlier_runs(
    run, tmp_path, caplog
):
    writer = FolderTopicWriter(tmp_path / "in")
    for day in (0, 3):
        writer.deliver([make_record(make_ping(0, "A"), arrived=day * SECONDS_PER_DAY)])
        run(
            "archive",
            topic_name="bus_gps",
            source=writer.path,
            folder=tmp_path / "archive",
        )
    expired_partition = tmp_path / "archive" / "topic=bus_gps" / "date=2026-03-01"
    assert str(expired_partition) in caplog.text and list(
        expired_partition.glob("*.parquet")
    )


def test_lag_report_includes_sampled_lag(run, tmp_path):
    writer = FolderTopicWriter(tmp_path / "in").deliver(["any"] * 3)
    progress_dir = tmp_path / "progress"
    run(
        "read-traffic",
        priority="high",
        source=writer.path,
        folder=tmp_path / "read",
        progress=progress_dir,
    )
    writer.deliver([make_record("any", partition=1), "any"])
    for _ in range(2):
        run(
            "sample-lag",
            source=writer.path,
            progress=progress_dir,
            output=tmp_path / "samples",
            sampled_at=iso_time_at(0),
        )
    report = run(
        "lag-series", offsets=tmp_path / "samples", output=tmp_path / "report"
    ).replace(" ", "")
    assert "|signals-high|2|" in report and "|signals-standard|5|" in report
