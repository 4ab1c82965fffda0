"""Intermediate tables, stored in the cluster's shared checkpoint directory so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from metrolens.sources.filesystem import ManagedPath

_RUN_NAME = f"metrolens-{uuid.uuid4().hex}"
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


@dataclass(frozen=True)
class StagedTable:
    """A materialized table with its row count and any other metrics observed during the write."""

    rows: DataFrame
    count: int
    measures: Mapping[str, Any]

    def view(self, rows: DataFrame, copies: int = 1) -> StagedTable:
        """Wrap a cheaply derived DataFrame without materializing it. ``copies`` is the maximum fan-out per row."""
        return StagedTable(rows, self.count * copies, {})


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="metrolens-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this run's scratch directory, which is deleted when the application exits."""
    parent = _scope.get()
    if parent is None:
        run_dir = ManagedPath(
            spark, f"{get_checkpoint_dir(spark).rstrip('/')}/{_RUN_NAME}"
        )
        run_dir.make_folder()
        run_dir.remove_on_exit()
        parent = run_dir.path
    return f"{parent}/{prefix}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the data this thread staged in the block, so long-running jobs do not accumulate it."""
    scope_dir = ManagedPath(spark, scratch_path(spark, "scope"))
    token = _scope.set(scope_dir.path)
    try:
        yield
    finally:
        _scope.reset(token)
        scope_dir.remove()


def stage(rows: DataFrame, **measures: Column) -> StagedTable:
    """Eagerly materialize ``rows`` as a scratch Parquet table.

    This truncates the lineage, enables column pruning downstream, and gives the planner an accurate size for choosing
    join strategies. ``measures`` are aggregates of bounded size that are observed during the write.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, "table")
    observation = Observation()
    measure_exprs = [measure.alias(name) for name, measure in measures.items()]
    rows.observe(
        observation, F.count(F.lit(1)).alias("_count"), *measure_exprs
    ).write.parquet(path)
    metrics = dict(observation.get)
    return StagedTable(
        spark.read.schema(rows.schema).parquet(path), metrics.pop("_count"), metrics
    )


def materialize_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` as a scratch table and delete the intermediate tables it staged."""
    path = scratch_path(spark, "result")
    with scratch_scope(spark):
        result_df = compute()
        result_df.write.parquet(path)
    return spark.read.schema(result_df.schema).parquet(path)
