"""A smoothed unigram model, used as a baseline for language model scores."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrolens.llm.arrays import (
    lengths_to_offsets,
    find_sorted,
    row_indices,
    to_list_array,
)
from metrolens.llm.tasks import map_slices, materialise
from metrolens.llm.words import KEY_COLUMNS, KEY_FIELDS, WordSpans, document_key

SMOOTHING = 0.1


def unigram_scores(
    docs: DataFrame, held_out: Column, max_broadcast_words: int = 1 << 20
) -> DataFrame:
    """Score each document with a unigram model trained on the rows where ``held_out`` is not true.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens`` and ``base_score``.
    Tokens are the ASCII-lowercased words, counted by 64-bit hash, plus one end-of-document token. The score is the
    log10 probability under additive smoothing, with one extra class for out-of-vocabulary (OOV) words. At most
    ``max_broadcast_words`` counts are broadcast; the rest are looked up with a join.

    A null or empty text has only the end token. Duplicate rows are each counted and scored, a null ``doc_id`` passes
    through, and empty input returns no rows. Texts are never truncated, and other columns are ignored regardless of
    their names. The ``document_key`` columns are included for joining results back to the input.
    """
    held_out = F.coalesce(held_out, F.lit(False)).alias("held_out")
    keyed_docs = docs.select(
        *document_key(), F.col("doc_id").cast("long"), "text", held_out
    )
    train_df = keyed_docs.where(~F.col("held_out")).select("text")
    partial_counts = map_slices(train_df, _count, "word BIGINT, count BIGINT")
    word_counts = partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    cutoffs = [1 << power for power in range(48)]
    counts = materialise(
        word_counts,
        words=F.sum("count"),
        **{f"from_{n}": F.count_if(F.col("count") >= n) for n in cutoffs},
    )
    min_count = next(
        cutoff
        for cutoff in cutoffs
        if not (counts.measures[f"from_{cutoff}"] or 0) > max_broadcast_words
    )
    common = counts.rows.where(F.col("count") >= min_count).toArrow().sort_by("word")
    broadcast_counts = docs.sparkSession.sparkContext.broadcast(
        (common["word"].to_numpy(), common["count"].to_numpy())
    )

    def score_common_words(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = WordSpans.of(pc.ascii_lower(batch["text"]))
        hashes, word_ids = np.unique(words.hashes().view(np.int64), return_inverse=True)
        indices, is_common = find_sorted(broadcast_counts.value[0], hashes)
        gains = np.zeros(len(hashes))
        gains[is_common] = np.log10(
            broadcast_counts.value[1][indices[is_common]] / SMOOTHING + 1
        )
        is_rare = ~is_common[word_ids]
        gain = np.bincount(
            row_indices(words.bounds), gains[word_ids], len(batch)
        ).astype(float)
        rare_hashes = to_list_array(
            hashes[word_ids[is_rare]], lengths_to_offsets(is_rare)[words.bounds]
        )
        score_columns = {
            "n_words": np.diff(words.bounds),
            "gain": gain,
            "rare": rare_hashes,
        }
        return pa.record_batch(
            {
                **{name: batch[name] for name in (*KEY_COLUMNS, "doc_id")},
                **score_columns,
            }
        )

    # A token's gain is its log probability minus that of an OOV token.
    schema = (
        f"{KEY_FIELDS}, doc_id BIGINT, n_words BIGINT, gain DOUBLE, rare ARRAY<BIGINT>"
    )
    scored_df = map_slices(keyed_docs, score_common_words, schema)
    scored_df = materialise(
        scored_df.withColumns(
            {"row": F.monotonically_increasing_id(), "n_rare": F.size("rare")}
        )
    ).rows
    rare_df = scored_df.select("row", F.explode("rare").alias("word"))
    rare_df = rare_df.join(
        counts.rows.where(F.col("count") < min_count).hint("shuffle_hash"), "word"
    )
    rare_df = rare_df.groupBy("row").agg(
        F.count("*").alias("rare_known"),
        F.sum(F.log10(F.col("count") / SMOOTHING + 1)).alias("rare_gain"),
    )

    num_end_tokens = train_df.count()
    num_tokens = (counts.measures["words"] or 0) + num_end_tokens
    vocab_size = counts.count + (num_end_tokens > 0)
    oov_log_prob = math.log10(SMOOTHING / (num_tokens + SMOOTHING * (vocab_size + 1)))
    gain = (
        F.col("gain")
        + F.coalesce("rare_gain", F.lit(0))
        + math.log10(num_end_tokens / SMOOTHING + 1)
    )
    return scored_df.join(rare_df, "row", "left").select(
        "doc_id",
        (F.col("n_words") + 1).alias("n_tokens"),
        (
            F.col("n_words")
            - F.col("n_rare")
            + F.coalesce("rare_known", F.lit(0))
            + int(num_end_tokens > 0)
        ).alias("n_known"),
        F.lit(num_tokens).cast("long").alias("train_tokens"),
        (gain + (F.col("n_words") + 1) * oov_log_prob).alias("base_score"),
        *KEY_COLUMNS,
    )


def _count(batch: pa.RecordBatch) -> pa.RecordBatch:
    hashes, counts = np.unique(
        WordSpans.of(pc.ascii_lower(batch["text"])).hashes().view(np.int64),
        return_counts=True,
    )
    return pa.record_batch({"word": hashes, "count": counts})
