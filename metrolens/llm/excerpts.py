"""Candidate selection and span removal shared by the two passage deduplication algorithms.

Each window of words has an anchor, or minimizer: its n-gram with the smallest hash (Roberts et al., "Reducing storage
requirements for biological sequence comparison", 2004). Identical windows have the same anchor, and adjacent windows
usually do too. An excerpt is a run of windows with the same anchor. Only excerpts whose anchor occurs more than once
are shuffled, partitioned by anchor, so all duplicates of a window reach the same task and most text is not shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrolens.llm.arrays import (
    lengths_to_offsets,
    find_sorted,
    ngram_hashes,
    merge_spans,
    concat_ranges,
    run_offsets,
    sliding_reduce,
    to_list_array,
)
from metrolens.llm.tasks import Batches, map_slices, materialise, slices, rebatch_by_key
from metrolens.llm.words import KEY_COLUMNS, KEY_FIELDS, Words, document_key

SKEW_THRESHOLD_SETTING = "spark.metrolens.llm.crowdedAnchor"
_DEFAULT_SKEW_THRESHOLD = 512
_PHRASE_WORDS = 10
_BLOCK_EXCERPTS = 1024
_MAX_CACHED_WINDOWS = 1 << 20
_RESULT_FIELDS = "doc_id BIGINT, n_words BIGINT, n_removed BIGINT, spans ARRAY<STRUCT<start: BIGINT, end: BIGINT>>, text STRING"


@dataclass(frozen=True)
class ExcerptBlock:
    """A block of excerpts that contains every occurrence of its windows exactly once.

    Excerpts are sorted by anchor, then by the suffix starting at the anchor. ``anchors`` are indices into ``words``.
    """

    words: np.ndarray
    bounds: np.ndarray
    anchors: np.ndarray


# Takes a block and a window size; returns the starts and ends of spans covering exactly its duplicate windows.
SearchFn = Callable[[ExcerptBlock, int], tuple[np.ndarray, np.ndarray]]


def remove_repeats(docs: DataFrame, window_size: int, search_fn: SearchFn) -> DataFrame:
    """Remove repeated passages from each document.

    Returns ``doc_id``, ``n_words``, ``n_removed``, the removed ``spans`` as word offsets, and the remaining ``text``.
    """
    if window_size < 1:
        raise ValueError("a window needs at least one word")
    skew_threshold = int(
        docs.sparkSession.conf.get(SKEW_THRESHOLD_SETTING, str(_DEFAULT_SKEW_THRESHOLD))
    )
    texts = docs.select(*document_key(), F.col("doc_id").cast("long"), "text")

    def join_to_texts(items: DataFrame) -> DataFrame:
        fields = [name for name in items.columns if name not in KEY_COLUMNS]
        items_by_doc = items.groupBy(*KEY_COLUMNS).agg(
            F.collect_set(F.struct(*fields)).alias("items")
        )
        return texts.join(items_by_doc.hint("shuffle_hash"), KEY_COLUMNS, "left")

    # Sort for determinism: a retried task must send each row to the same partition as the first attempt.
    with_runs = join_to_texts(
        _find_shared_runs(texts, window_size, skew_threshold)
    ).sortWithinPartitions(*KEY_COLUMNS)
    excerpts = with_runs.mapInArrow(
        lambda batches: _extract_excerpts(batches, window_size),
        f"{KEY_FIELDS}, anchor BIGINT, start BIGINT, length BIGINT, lead_in STRING, suffix STRING",
    )
    sorted_excerpts = excerpts.repartition("anchor").sortWithinPartitions(
        "anchor", "suffix"
    )
    spans = sorted_excerpts.mapInArrow(
        lambda batches: _search_blocks(batches, window_size, search_fn),
        f"{KEY_FIELDS}, start BIGINT, length BIGINT",
    )
    return map_slices(join_to_texts(spans), _remove_spans, _RESULT_FIELDS)


def _find_shared_runs(
    texts: DataFrame, window_size: int, skew_threshold: int
) -> DataFrame:
    """Return the runs of windows whose anchor occurs more than once, flagging skewed anchors as ``crowded``."""
    schema = (
        f"{KEY_FIELDS}, anchor BIGINT, start BIGINT, windows BIGINT, lead_in BIGINT"
    )
    runs = materialise(
        map_slices(texts, lambda batch: _find_anchored_runs(batch, window_size), schema)
    ).rows
    shared_anchors = materialise(runs.groupBy("anchor").count().where("count > 1")).rows
    return (
        runs.join(shared_anchors, "anchor")
        .withColumn("crowded", F.col("count") > skew_threshold)
        .drop("count")
    )


def _find_anchored_runs(batch: pa.RecordBatch, window_size: int) -> pa.RecordBatch:
    words = Words.of(batch["text"])
    ngram_size = min(_PHRASE_WORDS, (window_size + 1) // 2)
    hashes = ngram_hashes(words.hashes(), ngram_size)
    # Pack the position into the low 32 bits so that ties in the high 32 bits resolve to the leftmost n-gram.
    packed = (hashes >> 32 << 32) | np.arange(len(hashes), dtype=np.uint64)
    starts = words.window_starts(window_size)
    anchors = (
        sliding_reduce(packed, window_size - ngram_size + 1, np.minimum)[starts]
        & 0xFFFFFFFF
    ).astype(np.int64)
    offsets = run_offsets(anchors)
    starts = starts[offsets[:-1]]
    anchors = anchors[offsets[:-1]]
    keys, local_starts = _locate_positions(batch, words.bounds, starts)
    runs = {
        "anchor": hashes[anchors].view(np.int64),
        "start": local_starts,
        "windows": np.diff(offsets),
    }
    return pa.record_batch({**keys, **runs, "lead_in": anchors - starts})


def _extract_excerpts(batches: Batches, window_size: int) -> Iterator[pa.RecordBatch]:
    """Convert runs to excerpts. Output rows with null text are spans already known to be duplicates.

    A hot anchor would skew one partition, so each of its windows becomes a separate excerpt keyed by its own hash.
    These windows are deduplicated map-side: duplicates within a task skip the search, and one copy is shuffled so that
    it can match copies from other tasks.
    """
    known_duplicates = np.empty(0, np.int64)
    for batch in slices(batch.filter(batch["items"].is_valid()) for batch in batches):
        words = Words.of(batch["text"])
        runs = _flatten_items(batch, words.bounds)
        yield _build_excerpt_batch(
            batch, words, {k: v[~runs["crowded"]] for k, v in runs.items()}, window_size
        )
        if not runs["crowded"].any():
            continue
        starts = concat_ranges(
            runs["start"][runs["crowded"]], runs["windows"][runs["crowded"]]
        )
        hashes = ngram_hashes(words.hashes(), window_size)[starts].view(np.int64)
        distinct, first, inverse, counts = np.unique(
            hashes, return_index=True, return_inverse=True, return_counts=True
        )
        is_new = ~find_sorted(known_duplicates, distinct)[1]
        new_starts = starts[first[is_new]]
        sizes = {
            "windows": np.ones_like(new_starts),
            "lead_in": np.zeros_like(new_starts),
        }
        yield _build_excerpt_batch(
            batch,
            words,
            {"anchor": distinct[is_new], "start": new_starts, **sizes},
            window_size,
        )
        duplicate_starts = starts[(~is_new | (counts > 1))[inverse]]
        span_starts, span_ends = merge_spans(
            duplicate_starts, duplicate_starts + window_size
        )
        keys, local_starts = _locate_positions(batch, words.bounds, span_starts)
        salted_keys = keys["key_id"].to_numpy() + span_starts
        null_text = pa.nulls(len(local_starts), pa.string())
        spans = {
            "anchor": salted_keys,
            "start": local_starts,
            "length": span_ends - span_starts,
        }
        yield pa.record_batch(
            {**keys, **spans, "lead_in": null_text, "suffix": null_text}
        )
        known_duplicates = np.union1d(
            known_duplicates[:_MAX_CACHED_WINDOWS], distinct[counts > 1]
        )


def _build_excerpt_batch(
    batch: pa.RecordBatch, words: Words, runs: dict[str, np.ndarray], window_size: int
) -> pa.RecordBatch:
    starts = runs["start"]
    lengths = runs["windows"] + window_size - 1
    prefix_lens = runs["lead_in"]
    keys, local_starts = _locate_positions(batch, words.bounds, starts)
    # The trailing space keeps suffixes with the same leading words adjacent when Spark sorts them as strings.
    suffixes = pc.binary_join_element_wise(
        words.slices(starts + prefix_lens, lengths - prefix_lens).joined(), "", " "
    )
    texts = {"lead_in": words.slices(starts, prefix_lens).joined(), "suffix": suffixes}
    return pa.record_batch(
        {
            **keys,
            "anchor": runs["anchor"],
            "start": local_starts,
            "length": lengths,
            **texts,
        }
    )


def _search_blocks(
    batches: Batches, window_size: int, search_fn: SearchFn
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, ["anchor"], _BLOCK_EXCERPTS):
        known_spans = batch.filter(batch["suffix"].is_null())
        yield pa.record_batch(
            {name: known_spans[name] for name in (*KEY_COLUMNS, "start", "length")}
        )
        batch = batch.filter(batch["suffix"].is_valid())
        words = Words.of(
            pc.binary_join_element_wise(batch["lead_in"], batch["suffix"], " ")
        )
        anchors = words.bounds[:-1] + Words.of(batch["lead_in"]).counts
        starts, ends = merge_spans(
            *search_fn(
                ExcerptBlock(words.numbered()[0], words.bounds, anchors), window_size
            )
        )
        keys, local_starts = _locate_positions(
            batch, words.bounds, starts, [*KEY_COLUMNS, "start"]
        )
        yield pa.record_batch(
            {
                **keys,
                "start": keys["start"].to_numpy() + local_starts,
                "length": ends - starts,
            }
        )


def _remove_spans(batch: pa.RecordBatch) -> pa.RecordBatch:
    words = Words.of(batch["text"])
    matches = _flatten_items(batch, words.bounds)
    # Shift positions by their row index so that adjacent spans merge only within a row.
    rows = np.searchsorted(words.bounds, matches["start"], "right") - 1
    starts, ends = merge_spans(
        matches["start"] + rows, matches["start"] + rows + matches["length"] + 1
    )
    padded_offsets = words.bounds + np.arange(len(words.bounds))
    rows = np.searchsorted(padded_offsets, starts, "right") - 1
    lengths = ends - starts - 1
    keep_mask = np.ones(len(words.flat), bool)
    keep_mask[concat_ranges(starts - rows, lengths)] = False
    remaining_words = words.where(keep_mask)
    local_starts = starts - padded_offsets[rows]
    spans = pa.StructArray.from_arrays(
        [local_starts, local_starts + lengths], ["start", "end"]
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_words": words.counts,
            "n_removed": words.counts - remaining_words.counts,
            "spans": to_list_array(
                spans, lengths_to_offsets(np.bincount(rows, minlength=len(batch)))
            ),
            "text": remaining_words.joined(),
        }
    )


def _flatten_items(batch: pa.RecordBatch, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Flatten the ``items`` column into one array per field, with ``start`` relative to the batch's first word."""
    items = batch["items"].flatten()
    fields = {
        field.name: items.field(field.name).to_numpy(zero_copy_only=False)
        for field in items.type
    }
    counts = batch["items"].value_lengths().fill_null(0).to_numpy()
    return {**fields, "start": fields["start"] + np.repeat(offsets[:-1], counts)}


def _locate_positions(
    batch: pa.RecordBatch,
    offsets: np.ndarray,
    positions: np.ndarray,
    columns: list[str] = KEY_COLUMNS,
) -> tuple[dict[str, pa.Array], np.ndarray]:
    """Map batch-relative word positions to their rows' ``columns`` values and row-relative positions."""
    rows = np.searchsorted(offsets, positions, "right") - 1
    return {name: batch[name].take(rows) for name in columns}, positions - offsets[rows]
