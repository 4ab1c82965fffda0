"""Replay stored records to a streaming job in their original arrival batches."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrolens.functions.times import period_number
from metrolens.sources.filesystem import StoragePath
from metrolens.sources.scratch import scratch_path


class TopicReplay:
    """Replays records into an initially empty scratch ``topic``, one batch per iteration.

    Records are copied once, unchanged, and each batch is delivered by renaming its directory. Each iteration yields the
    number of remaining batches.
    """

    def __init__(self, records_df: DataFrame, batch_id: Column):
        replay_dir = StoragePath(
            records_df.sparkSession, scratch_path(records_df.sparkSession, "replay")
        )
        self._waiting = replay_dir / "waiting"
        self._delivered = (replay_dir / "topic").make_folder()
        self.topic = self._delivered.path
        records_df.withColumn("delivery", batch_id).write.parquet(
            self._waiting.path, partitionBy="delivery"
        )

    @classmethod
    def by_arrival(cls, records_df: DataFrame, window_seconds: int) -> TopicReplay:
        """Create a replay with one batch per non-empty ``arrived_at`` window."""
        return cls(records_df, period_number("arrived_at", window_seconds))

    @classmethod
    def in_parts(cls, records_df: DataFrame, parts: int) -> TopicReplay:
        """Create a replay whose batches cover equal-width ``seq`` ranges."""
        return cls(records_df, bucket_by_seq_range(records_df, parts))

    def deliver(self, batch_id: int) -> None:
        """Move the given batch into the topic. An empty batch is a no-op."""
        if (pending_dir := self._waiting / f"delivery={batch_id}").exists():
            pending_dir.rename(self._delivered / f"delivery-{batch_id}")

    def __iter__(self) -> Iterator[int]:
        batch_ids = sorted(
            int(name.removeprefix("delivery="))
            for name in self._waiting.find("delivery=*")
        )
        for num_delivered, batch_id in enumerate(batch_ids, start=1):
            self.deliver(batch_id)
            yield len(batch_ids) - num_delivered


def bucket_by_seq_range(records_df: DataFrame, parts: int) -> Column:
    """Split the ``seq`` range into ``parts`` equal-width buckets and return each record's zero-based bucket index."""
    min_seq, max_seq = records_df.agg(
        F.coalesce(F.min("seq"), F.lit(0)), F.coalesce(F.max("seq"), F.lit(0))
    ).first()
    lower_bounds = [
        min_seq + (max_seq - min_seq + 1) * bucket // parts
        for bucket in range(1, parts)
    ]
    return sum(
        ((F.col("seq") >= bound).cast("int") for bound in lower_bounds), F.lit(0)
    )
