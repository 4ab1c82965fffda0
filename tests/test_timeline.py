"""Tests that Timeline matches standard window functions while splitting hot keys across tasks."""

from __future__ import annotations

import random
import statistics

import pytest
from pyspark.sql import functions as F

from metrolens.operators.timeline import (
    Timeline,
    greatest,
    least,
    nearest,
    adjacent_row,
    total,
)
from tests.comparison import assert_same_rows


@pytest.fixture(scope="module")
def series() -> dict[str | None, list[tuple[int, int | None]]]:
    rng = random.Random(1)
    sizes = {"hot": 300, None: 200, "single": 1, **{f"cold{i}": 5 for i in range(20)}}
    return {
        key: [
            (n, rng.randint(-9, 9) if rng.random() < 0.3 and not 20 < n < 220 else None)
            for n in range(size)
        ]
        for key, size in sizes.items()
    }


def table(session, rows_by_key):
    rows = [(key, *row) for key in rows_by_key for row in rows_by_key[key]]
    return session.createDataFrame(
        random.Random(2).sample(rows, len(rows)), "key STRING, n INT, value INT"
    )


@pytest.mark.parametrize("session_name", ["spark", "strained"])
def test_aggregates_over_preceding_and_following_rows(request, session_name, series):
    input_df = table(request.getfixturevalue(session_name), series)
    value_col = F.col("value")
    aggregates = dict(
        sum=total(value_col),
        max=greatest(value_col),
        min=least(value_col),
        near=nearest(value_col),
        row=adjacent_row("n"),
    )
    timeline = (
        Timeline.of(input_df, ["key"], ["n"])
        .before(
            **{f"{name}_before": aggregate for name, aggregate in aggregates.items()}
        )
        .after(**{f"{name}_after": aggregate for name, aggregate in aggregates.items()})
    )

    def aggregate_frame(rows_nearest_first: list[tuple]) -> tuple:
        values = [value for _, value in rows_nearest_first if value is not None]
        extremes = max(values, default=None), min(values, default=None)
        return (
            sum(values),
            *extremes,
            values[0] if values else None,
            rows_nearest_first[0][0] if rows_nearest_first else None,
        )

    expected = [
        (key, n, *aggregate_frame(rows[:n][::-1]), *aggregate_frame(rows[n + 1 :]))
        for key, rows in series.items()
        for n, _ in rows
    ]
    columns = [
        f"{name}_{direction}{'.n' * (name == 'row')}"
        for direction in ("before", "after")
        for name in aggregates
    ]
    assert timeline.has_hot_keys == (session_name == "strained")
    assert_same_rows(timeline.rows.select("key", "n", *columns), expected)


def test_runs_of_equal_values_span_slice_boundaries(strained, series):
    runs_df = (
        Timeline.of(table(strained, series), ["key"], ["n"])
        .runs_of_equal("run", "value")
        .rows
    )
    expected = [
        (key, n, 1 + sum(rows[i][1] != rows[i - 1][1] for i in range(1, n + 1)))
        for key, rows in series.items()
        for n, _ in rows
    ]
    assert_same_rows(runs_df.select("key", "n", "run"), expected)


def test_lower_and_upper_medians_are_exact(strained, series):
    medians_df = (
        Timeline.of(table(strained, series), ["key"], ["n"])
        .with_middle("lower", "upper")
        .rows
    )
    positions_by_key = {key: range(len(rows)) for key, rows in series.items()}
    expected = [
        (key, statistics.median_low(positions), statistics.median_high(positions))
        for key, positions in positions_by_key.items()
    ]
    assert_same_rows(medians_df.select("key", "lower", "upper").distinct(), expected)


def test_single_series_is_distributed_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 32)
    numbered_df = (
        Timeline.of(session.range(600_000), [], ["id"]).numbered("position").rows
    )
    all_positions_correct = F.bool_and(F.expr("position = id + 1"))
    partition_stats = (
        numbered_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), all_positions_correct)
        .collect()
    )
    assert all(is_correct for _, _, is_correct in partition_stats)
    assert max(row_count for _, row_count, _ in partition_stats) < 600_000 / 3


def test_independent_aggregates_share_single_pass_over_hot_keys(strained, series):
    value_col = F.col("value")
    aggregates = dict(
        before={"sum": total(value_col)},
        after={"next": adjacent_row("n")},
        overall={"max": greatest(value_col)},
    )
    aggregated_df = (
        Timeline.of(table(strained, series).where("key = 'hot'"), [], ["n"])
        .folded(**aggregates)
        .rows
    )
    scans = [
        line
        for line in aggregated_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .splitlines()
        if "FileScan" in line
    ]
    assert len([scan for scan in scans if "_cuts" not in scan]) == 2


def test_previous_row_lookup_skips_slices_emptied_by_filter(strained):
    timeline = Timeline.of(
        strained.range(200).selectExpr("0 AS key", "id"), ["key"], ["id"]
    )
    filtered_df = (
        timeline.where(F.col("id") % 50 == 0).before(last=adjacent_row("id")).rows
    )
    assert timeline.has_hot_keys
    assert sorted(filtered_df.select("id", "last.id").collect()) == [
        (0, None),
        (50, 0),
        (100, 50),
        (150, 100),
    ]
