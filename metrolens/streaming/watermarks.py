"""Watermarks that support pre-epoch event times from devices whose clocks were reset.

Spark initializes every watermark to 1970-01-01, so it drops older events even in a query's first batch. A device whose
clock resets to local midnight on that date in a time zone ahead of UTC sends such timestamps. Event times are therefore
shifted forward by 2,000 years before stateful operators and shifted back in their output. The query's progress reports
show the shifted times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from metrolens.functions.times import DAY, add_seconds

# Five full 400-year Gregorian cycles, so that only the first digit of the year changes.
_SHIFT_SECONDS = 5 * 146_097 * DAY


def with_watermark(readings_df: DataFrame, delay_threshold: str) -> DataFrame:
    """Shift and watermark ``event_time``. Call ``true_times`` on the stateful operator's output to undo the shift."""
    shifted_df = readings_df.withColumn(
        "event_time", add_seconds("event_time", _SHIFT_SECONDS)
    )
    return shifted_df.withWatermark("event_time", delay_threshold)


def true_times(rows: DataFrame, *columns: str) -> DataFrame:
    return rows.withColumns(
        {column: add_seconds(column, -_SHIFT_SECONDS) for column in columns}
    )
