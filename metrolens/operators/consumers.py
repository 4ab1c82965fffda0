"""Consumer group lag metrics, computed from samples of each partition's committed and end offsets."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrolens.operators.relational import join_lookup
from metrolens.operators.timeline import Timeline

PARTITION_KEY = ["consumer_group", "topic", "topic_partition"]


def partition_lags(offsets: DataFrame) -> DataFrame:
    """Deduplicate the samples and add ``lag``, which is null if the offsets are missing or inconsistent."""
    offset_diff = F.try_subtract("end_offset", "committed_offset")
    return offsets.distinct().withColumn("lag", F.when(offset_diff >= 0, offset_diff))


def lag_totals(offsets: DataFrame) -> DataFrame:
    """Sum the lag per consumer group and sample time, defaulting to 0 if every lag is null."""
    total_lag = F.coalesce(F.sum("lag"), F.lit(0)).alias("total_lag")
    return (
        partition_lags(offsets).groupBy("sampled_at", "consumer_group").agg(total_lag)
    )


def pivot_lag_by_group(
    offsets: DataFrame, group_to_column: Mapping[str, str]
) -> DataFrame:
    """Pivot total lag to one numbered row per sample time. ``group_to_column`` names each group's output column."""
    totals = lag_totals(
        offsets.where(F.col("consumer_group").isin(list(group_to_column)))
    )
    lag_cols = [
        F.max(F.when(F.col("consumer_group") == group, F.col("total_lag"))).alias(
            column
        )
        for group, column in group_to_column.items()
    ]
    samples = Timeline.of(
        totals.groupBy("sampled_at").agg(*lag_cols), [], ["sampled_at"]
    ).numbered("sample_no")
    return samples.rows.select("sampled_at", "sample_no", *group_to_column.values())


def lag_summary(offsets: DataFrame) -> DataFrame:
    """Compute the mean, peak and final lag for each consumer group."""
    return (
        lag_totals(offsets)
        .groupBy("consumer_group")
        .agg(
            F.count("*").alias("samples"),
            F.avg("total_lag").alias("mean_lag"),
            F.max("total_lag").alias("peak_lag"),
            F.min_by("sampled_at", F.struct(-F.col("total_lag"), "sampled_at")).alias(
                "peak_at"
            ),
            F.max_by("total_lag", "sampled_at").alias("final_lag"),
        )
    )


def detect_stalls(offsets: DataFrame, min_samples: int = 3) -> DataFrame:
    """Find runs of consecutive samples in which a partition has positive lag and an unchanged committed offset."""
    samples = partition_lags(offsets).select(
        *PARTITION_KEY,
        "sampled_at",
        "lag",
        F.when(F.col("lag") > 0, F.col("committed_offset")).alias("stuck_at"),
    )
    return (
        Timeline.of(samples, PARTITION_KEY, ["sampled_at"])
        .runs_of_equal("run", "stuck_at")
        .rows.where("stuck_at IS NOT NULL")
        .groupBy(*PARTITION_KEY, "run")
        .agg(
            F.min("sampled_at").alias("stalled_from"),
            F.max("sampled_at").alias("stalled_until"),
            F.count("*").alias("samples"),
            F.max("stuck_at").alias("committed_offset"),
            F.max("lag").alias("peak_lag"),
        )
        .where(F.col("samples") >= min_samples)
        .drop("run")
    )


def catch_up_times(offsets: DataFrame, lookback_seconds: int = 120) -> DataFrame:
    """Estimate each consumer group's recent write and read rates, and the time to clear its lag at those rates.

    Rates are measured between the first and last samples in each partition's final ``lookback_seconds``, ignoring
    samples with null lag. The catch-up time is null for a lagging group whose lag is not decreasing.
    """
    valid_samples = (
        partition_lags(offsets)
        .where("lag IS NOT NULL")
        .withColumn("second", F.unix_seconds("sampled_at"))
    )
    latest_times = valid_samples.groupBy(*PARTITION_KEY).agg(
        F.max("second").alias("final_second")
    )

    def offset_rate(column: str) -> Column:
        return F.try_divide(
            F.max_by(column, "second") - F.min_by(column, "second"),
            F.max("second") - F.min("second"),
        )

    partition_rates = (
        join_lookup(valid_samples, latest_times, PARTITION_KEY)
        .where(F.col("second") >= F.col("final_second") - lookback_seconds)
        .groupBy(*PARTITION_KEY)
        .agg(
            F.max_by("lag", "second").alias("lag"),
            offset_rate("end_offset").alias("written_per_second"),
            offset_rate("committed_offset").alias("read_per_second"),
        )
    )
    net_rate = F.round(F.col("read_per_second") - F.col("written_per_second"), 6)
    return (
        partition_rates.groupBy("consumer_group")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("lag", "written_per_second", "read_per_second")
            )
        )
        .withColumn(
            "catch_up_seconds",
            F.when(F.col("lag") == 0, 0.0).when(net_rate > 0, F.col("lag") / net_rate),
        )
    )
