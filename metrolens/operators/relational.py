"""Shared relational helpers, designed to tolerate key skew."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampType

from metrolens.functions.times import period_number, add_seconds
from metrolens.sources.scratch import StagedTable, stage

_FIXED_WIDTH_TYPES = (NumericType, TimestampType, DateType, BooleanType)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_lookup(
    df: DataFrame,
    lookup: DataFrame | StagedTable,
    on: str | list[str],
    how: str = "left",
) -> DataFrame:
    """Join a DataFrame to a derived lookup table that has one row per key.

    The lookup is staged first, so Spark broadcasts it only if its measured size is under the session's threshold.
    Otherwise both sides are plain shuffles, the only plan in which adaptive query execution can split a skewed key.
    """
    return df.join(
        (lookup if isinstance(lookup, StagedTable) else stage(lookup)).rows, on, how
    )


def deduplicate_keep_last(
    df: DataFrame, keys: Sequence[str], by: Column | str = "seq"
) -> DataFrame:
    """Keep the row with the highest ``by`` for each key. Map-side aggregation drops duplicates before the shuffle."""
    value_cols = [column for column in df.columns if column not in keys]
    if all(
        isinstance(field.dataType, _FIXED_WIDTH_TYPES)
        for field in df.select(by, *value_cols).schema
    ):
        # Spark uses hash aggregation only if every buffer is fixed-width. Otherwise it falls back to sort aggregation.
        return df.groupBy(*keys).agg(
            *(F.max_by(column, by).alias(column) for column in value_cols)
        )
    return (
        df.groupBy(*keys)
        .agg(F.max_by(F.struct(*value_cols), by).alias("_row"))
        .select(*keys, "_row.*")
    )


def deduplicate_keep_first(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the row with the lowest ``seq`` for each key."""
    return deduplicate_keep_last(df, keys, by=F.bitwise_not("seq"))


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank: str,
) -> DataFrame:
    """Return the top ``n`` rows per group, numbered in ``rank``. Each map task applies the limit before the shuffle."""
    return df.withColumn(
        rank, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    ).where(F.col(rank) <= n)


def find_inactivity_gaps(
    df: DataFrame, keys: Sequence[str], gap_seconds: int
) -> DataFrame:
    """Find gaps longer than ``gap_seconds`` per key, from ``last_seen`` to ``resumed_at`` (null after the last event).

    Such a gap cannot fit inside a period of that length, so each period is reduced to its first and last event times
    before sorting.
    """
    period_bounds = df.groupBy(
        *keys, period_number("event_time", gap_seconds).alias("period")
    ).agg(
        F.min("event_time").alias("first_seen"), F.max("event_time").alias("last_seen")
    )
    resumed_at = F.lead("first_seen").over(Window.partitionBy(*keys).orderBy("period"))
    return period_bounds.select(
        *keys, "last_seen", resumed_at.alias("resumed_at")
    ).where(
        F.col("resumed_at").isNull()
        | (F.col("resumed_at") > add_seconds("last_seen", gap_seconds))
    )
