"""Tests for reports, approximate aggregations and the CLI."""

from __future__ import annotations

import math
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from metrolens import cli
from metrolens.operators import consumers, profiling
from metrolens.operators.dead_letters import error_report
from metrolens.plans.feeds.queries import active_devices_approx, heavy_keys_approx
from metrolens.plans.traffic.queries import signal_wait_quantiles_approx
from tests.builders import (
    TABLE_ARROW_SCHEMAS,
    FolderTopicWriter,
    time_at,
    make_record,
    records,
    iso_time_at,
    build_arrow_table,
)
from tests.comparison import assert_same_rows, to_sorted_rows, run_reference_sql


def read_csv_lines(folder: Path) -> list[str]:
    return [
        line
        for path in sorted(folder.glob("*.csv"))
        for line in path.read_text().splitlines()
    ]


def build_dead_letters(arrival_time: float, **error_counts: int) -> list[tuple]:
    return [
        make_record({"error_type": error_type}, arrived=arrival_time)
        for error_type, count in error_counts.items()
        for _ in range(count)
    ]


def test_error_report_rounds_each_percentage_half_to_even(spark):
    events = build_dead_letters(0, C=8, B=11, A=56) + build_dead_letters(
        300, Y=1, X=1, Z=3, W=27
    )
    expected = [(1, "A", 74.67), (2, "B", 14.67), (3, "C", 10.67), (4, "TOTAL", 100.0)]
    expected += [
        (1, "W", 84.38),
        (2, "Z", 9.38),
        (3, "Y", 3.12),
        (4, "X", 3.12),
        (5, "TOTAL", 100.0),
    ]
    assert_same_rows(
        error_report(records(spark, events)).select(
            "row_no", "error_type", "percentage"
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("start", "rows"),
    [
        (10, ["1,A,2,50.0", "2,UNKNOWN,2,50.0", "3,TOTAL,4,100.0"]),
        (500, ["1,TOTAL,0,0.0"]),
    ],
)
def test_error_report_for_a_single_period(spark, tmp_path, start, rows):
    untyped_errors = [make_record({}, arrived=69)] * 2
    dlq_topic = FolderTopicWriter(tmp_path / "in").deliver(
        [
            *build_dead_letters(9, B=1),
            *build_dead_letters(10, A=2),
            *untyped_errors,
            *build_dead_letters(70, B=1),
        ]
    )
    period_args = ["--duration", "60", "--start", iso_time_at(start)]
    cli_args = [
        "--dead-letters",
        dlq_topic.path,
        "--output",
        str(tmp_path / "out"),
        *period_args,
    ]
    cli.main(["error-report", *cli_args])
    header = "window_start,duration_seconds,row_no,error_type,envelopes,percentage"
    assert read_csv_lines(tmp_path / "out") == [
        header,
        *(f"{iso_time_at(start)},60,{row}" for row in rows),
    ]


def test_lag_series_and_summary(spark, tmp_path):
    lags = [101, 101, 18, None, -5]
    rows = [
        (time_at(8 * n), "g", "t", 0, 1000, lag and 1000 + lag)
        for n, lag in enumerate(lags)
    ]
    pq.write_table(
        build_arrow_table(rows + rows[:1], TABLE_ARROW_SCHEMAS["consumer_offsets"]),
        tmp_path / "offsets.parquet",
    )
    cli.main(
        [
            "lag-series",
            "--offsets",
            str(tmp_path / "offsets.parquet"),
            "--output",
            str(tmp_path / "out"),
        ]
    )
    expected_lines = [
        f"{iso_time_at(8 * n)},g,{lag}" for n, lag in enumerate([101, 101, 18, 0, 0])
    ]
    assert read_csv_lines(tmp_path / "out") == [
        "timestamp_utc,group,total_lag",
        *expected_lines,
    ]
    summary_df = consumers.lag_summary(
        spark.read.parquet(str(tmp_path / "offsets.parquet"))
    )
    assert_same_rows(summary_df, [("g", 5, 44.0, 101, time_at(0), 0)])


def test_device_estimates_are_within_five_percent(spark, sample_data):
    dataset_path = str(sample_data / "sf0.01")
    approx_rows = to_sorted_rows(active_devices_approx(spark, dataset_path))
    exact_rows = to_sorted_rows(run_reference_sql("exact_active_devices", dataset_path))
    assert [row[:4] for row in approx_rows] == [row[:4] for row in exact_rows]
    assert all(
        abs(approx[4] - exact[4]) <= max(2, 0.05 * exact[4])
        for approx, exact in zip(approx_rows, exact_rows)
    )


def test_device_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    events_df = spark.range(600_000).selectExpr(
        "'f' AS feed",
        "string(id % 250000) AS device_id",
        "timestamp(id / 100) AS event_time",
    )
    sketches_df = profiling.build_hourly_device_sketches(events_df)
    assert sketches_df.agg(F.max(F.length("sketch"))).first()[0] < 17_000
    assert profiling.active_devices(sketches_df).where(
        "grain = 'all'"
    ).first().devices == pytest.approx(250_000, rel=0.05)


def test_heavy_hitter_estimates_are_within_error_bounds(spark, sample_data):
    dataset_path = str(sample_data / "sf0.1")
    approx_counts = {
        row[:3]: row[3:]
        for row in to_sorted_rows(heavy_keys_approx(spark, dataset_path))
    }
    exact_counts = {
        row[:3]: row[3:]
        for row in to_sorted_rows(run_reference_sql("exact_key_counts", dataset_path))
    }
    assert approx_counts and all(
        key in approx_counts
        for key, (count, total) in exact_counts.items()
        if count >= 0.02 * total
    )
    for key, (estimate, total) in approx_counts.items():
        assert (
            total == exact_counts[key][1]
            and exact_counts[key][0] >= 0.01 * total
            and abs(estimate - exact_counts[key][0]) <= 0.01 * total
        )


def test_wait_quantile_rank_error_is_within_half_a_percent(spark, sample_data):
    dataset_path = str(sample_data / "sf0.1")
    exact_waits = {
        (zone, hour): waits
        for zone, hour, waits in to_sorted_rows(
            run_reference_sql("sorted_waits", dataset_path)
        )
    }
    approx_rows = to_sorted_rows(signal_wait_quantiles_approx(spark, dataset_path))
    assert {row[:2] for row in approx_rows} == set(exact_waits)
    for zone, hour, n, *estimates in approx_rows:
        waits = exact_waits[zone, hour]
        assert n == len(waits)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(math.floor((quantile - 0.005) * n), 1)
            max_rank = min(math.ceil((quantile + 0.005) * n), n)
            assert waits[min_rank - 1] <= estimate <= waits[max_rank - 1]
