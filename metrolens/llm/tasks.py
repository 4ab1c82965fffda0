"""Helpers for running array code on size-bounded batches in Spark tasks and aggregating per-partition counts."""

from __future__ import annotations

import gc
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from metrolens.llm.arrays import run_offsets
from metrolens.sources.scratch import StagedTable, stage

Batches = Iterable[pa.RecordBatch]

_SLICE_BYTES = 2 << 20
_CELLS_PER_CHUNK = 1 << 16
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialise(rows: DataFrame, **measures: Column) -> StagedTable:
    """Stage the rows in the shared folder with shuffle file cleanup enabled, since those files are never read again."""
    conf = rows.sparkSession.conf
    previous_setting = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return stage(rows, **measures)
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_setting)


def release_memory() -> None:
    """Free the closures, broadcasts and unused Arrow pool memory left by earlier tasks in this reused worker."""
    gc.collect()
    pa.default_memory_pool().release_unused()


def slices(batches: Batches, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Split batches into slices that hold about 2 MB of ``column``, or a single larger value."""
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch[column]).fill_null(0).to_numpy(), dtype=np.int64
        )
        for start, end in pairwise(run_offsets(cumulative_bytes // _SLICE_BYTES)):
            yield batch.slice(start, end - start)


def map_slices(
    rows: DataFrame,
    map_fn: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    column: str = "text",
) -> DataFrame:
    return rows.mapInArrow(lambda batches: map(map_fn, slices(batches, column)), schema)


def rebatch_by_key(
    batches: Batches, keys: Sequence[str], rows: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted input to about ``rows`` rows per batch, never splitting a key. Callers must limit rows per key."""
    pending = None
    for batch in batches:
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        key_starts = run_offsets(*(pending[key].to_numpy() for key in keys))[:-1]
        split_offsets = key_starts[run_offsets(key_starts // rows)[:-1]]
        for start, end in pairwise(split_offsets):
            yield pending.slice(start, end - start)
        pending = pending.slice(split_offsets.max(initial=0))
    if pending is not None and len(pending):
        yield pending


def sum_partition_arrays(
    rows: DataFrame, count_fn: Callable[[Batches], np.ndarray], size: int
) -> np.ndarray:
    """Apply ``count_fn`` to each partition and sum the resulting integer arrays of length ``size`` element-wise.

    The arrays are summed chunk by chunk on the executors, so only the total is collected to the driver.
    """

    def encode_chunk(start: int, values: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "start": [start],
                "cells": [zlib.compress(values.astype("<i8").tobytes(), 1)],
            }
        )

    def decode_chunk(compressed: bytes) -> np.ndarray:
        return np.frombuffer(zlib.decompress(compressed), "<i8")

    def emit_chunks(batches: Batches) -> Iterator[pa.RecordBatch]:
        counts = count_fn(batches)
        for start in range(0, size, _CELLS_PER_CHUNK):
            if (chunk := counts[start : start + _CELLS_PER_CHUNK]).any():
                yield encode_chunk(start, chunk)

    def sum_chunks(batches: Batches) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for start, compressed in zip(batch["start"].to_pylist(), batch["cells"]):
                sums[start] = sums.get(start, 0) + decode_chunk(compressed.as_py())
        return (encode_chunk(start, values) for start, values in sums.items())

    schema = "start BIGINT, cells BINARY"
    total = np.zeros(size, np.int64)
    for start, compressed in (
        rows.mapInArrow(emit_chunks, schema)
        .repartition("start")
        .mapInArrow(sum_chunks, schema)
        .collect()
    ):
        total[start : start + _CELLS_PER_CHUNK] = decode_chunk(compressed)
    return total
