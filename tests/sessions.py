from __future__ import annotations

from pathlib import Path

from pyspark.sql import SparkSession

from metrolens.operators.graphs import EDGES_PER_CHUNK_SETTING
from metrolens.operators.timeline import MAX_SLICES_SETTING, MIN_SLICE_ROWS_SETTING


def create_stress_session(spark: SparkSession) -> SparkSession:
    """Create a session that exercises large-input code paths on a few hundred rows, in a time zone far from UTC."""
    session = spark.newSession()
    settings = {
        MIN_SLICE_ROWS_SETTING: 2,
        MAX_SLICES_SETTING: 120,
        EDGES_PER_CHUNK_SETTING: 40,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 40,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


def delete_last_commit(progress_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch's output and committing it."""
    max(
        (progress_dir / "checkpoint" / "commits").glob("[0-9]*"),
        key=lambda commit: int(commit.name),
    ).unlink()
