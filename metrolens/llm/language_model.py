"""Train a small self-attention language model on a corpus's subword ids and score every text with it.

A softmax over the whole vocabulary would cost a thousand times more than the rest of the network, so the output is
factored (Goodman, "Classes for fast maximum entropy training", 2001). The network predicts the next subword's class.
Its output bias and the within-class distribution come from subword bigram counts over all training texts. Bigrams of
two frequent subwords are broadcast. All other (rare) bigrams stay in a DataFrame and are joined in.

Training runs in passes. In each pass, every task starts from the shared weights and runs gradient descent on windows
from its own partition, and the results are averaged (Zinkevich et al., "Parallelized stochastic gradient descent",
2010). The size of everything collected or broadcast depends only on the config and the vocabulary.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrolens.llm.arrays import (
    lengths_to_offsets,
    from_binary,
    to_binary,
    to_list_array,
)
from metrolens.llm.attention import STRIDE, Adam, Pass, Weights, Windows, init_weights
from metrolens.llm.subwords import Vocabulary, append_end_token
from metrolens.llm.tasks import (
    Batches,
    map_slices,
    release_memory,
    materialise,
    slices,
    sum_partition_arrays,
)
from metrolens.llm.words import KEY_COLUMNS, KEY_FIELDS, document_key

# The symbol bigram table is broadcast, and takes 256 MB at this limit.
_MAX_SYMBOLS = 8192
_SCORING_BATCH_SIZE = 256
_TRAINING_BATCH_SIZE = 128
_ROW_COLUMNS = ["doc_id", "held_out", *KEY_COLUMNS]
_ROW_FIELDS = f"doc_id BIGINT, held_out BOOLEAN, {KEY_FIELDS}"
# Weights and gains are summed as fixed-point integers, so the result does not depend on task completion order.
_FIXED_POINT_SCALE = 1 << 20


@dataclass(frozen=True)
class TrainingConfig:
    """Model and training hyperparameters.

    The ``symbols - 1`` most frequent subwords each get an embedding, and the rest share one. Every subword has its own
    bigram counts and its own bias for the next subword, regardless of ``symbols``.

    Each training window is assigned to exactly one of the ``passes``, so together they make up one epoch.
    """

    symbols: int = 2048
    classes: int = 16
    passes: int = 4
    learning_rate: float = 0.02
    seed: int = 0

    def __post_init__(self) -> None:
        if not 1 <= self.classes <= self.symbols <= _MAX_SYMBOLS:
            raise ValueError(f"a model needs 1 <= classes <= symbols <= {_MAX_SYMBOLS}")


class _CountTables(NamedTuple):
    """Unigram and bigram statistics. Subwords are indexed by frequency rank, and ``class_given_last`` is a natural log.

    Bigrams use Witten-Bell smoothing: the more distinct successors a subword has, the more likely an unseen one is. An
    unseen successor has probability ``backoff[prev_rank] * share[next_rank]``. A bigram's gain is the natural log of
    the ratio of its smoothed probability to that backoff probability.
    """

    rank_of_id: np.ndarray
    share: np.ndarray
    novelty: np.ndarray
    backoff: np.ndarray
    class_of_rank: np.ndarray
    class_given_last: np.ndarray
    common_gains: np.ndarray


def attention_scores(
    docs: DataFrame,
    held_out: Column,
    config: TrainingConfig = TrainingConfig(),
    vocabulary_path: str | None = None,
) -> DataFrame:
    """Train the model on the rows where ``held_out`` is false or null, then score every row.

    Returns one row per input row: ``doc_id``, ``held_out``, ``n_subwords``, ``score`` (the log10 probability of the
    whole text) and ``perplexity``, plus the ``document_key`` columns for joining back to the input.

    An end token is appended to every text and counts as a subword, so a null or empty text consists of only that token.
    Duplicate rows are each counted and scored, identical texts get the same score, and a null ``doc_id`` passes
    through. Subword frequency ties are broken by id. Without training rows all subwords are equally likely. Empty input
    returns no rows. Texts are never truncated, and other columns are ignored regardless of their names.
    """
    spark = docs.sparkSession
    vocabulary = Vocabulary.load(spark, vocabulary_path)
    dtype = "<u2" if vocabulary.size < 1 << 16 else "<u4"

    def encode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, offsets = append_end_token(
            *vocabulary.encode(batch["text"]), vocabulary.size
        )
        return batch.select(_ROW_COLUMNS).append_column(
            "ids", to_binary(ids.astype(dtype), offsets)
        )

    held_out = F.coalesce(held_out, F.lit(False)).alias("held_out")
    rows = docs.select(F.col("doc_id").cast("long"), held_out, *document_key(), "text")
    encoded = materialise(
        map_slices(rows, encode_batch, f"{_ROW_FIELDS}, ids BINARY")
    ).rows
    train_df = encoded.where(~F.col("held_out")).select("ids")
    n_ids = vocabulary.size + 1
    tables, rare_counts = _count(train_df, dtype, n_ids, config)
    broadcast_tables = spark.sparkContext.broadcast(tuple(tables))
    weights = _train(train_df, dtype, broadcast_tables, config)

    def score_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        count_tables = _CountTables(*broadcast_tables.value)
        ids, offsets = from_binary(batch["ids"], dtype)
        ranks = count_tables.rank_of_id[ids]
        log_prob_sums = np.add.reduceat(
            _log_probabilities(count_tables, weights, ranks, offsets),
            offsets[:-1],
            dtype=float,
        )
        is_rare, pairs = _find_rare_pairs(ranks, len(count_tables.common_gains), n_ids)
        score_columns = {
            "n_subwords": np.diff(offsets),
            "total": log_prob_sums,
            "rare": to_list_array(pairs, lengths_to_offsets(is_rare)[offsets]),
        }
        return pa.record_batch(
            {**{name: batch[name] for name in _ROW_COLUMNS}, **score_columns}
        )

    scored = map_slices(
        encoded,
        score_batch,
        f"{_ROW_FIELDS}, n_subwords BIGINT, total DOUBLE, rare ARRAY<BIGINT>",
        "ids",
    )
    scored = materialise(scored.withColumn("row", F.monotonically_increasing_id())).rows
    rare_pairs = scored.select("row", F.explode("rare").alias("pair"))
    rare_pairs = rare_pairs.join(
        _compute_rare_pair_gains(rare_counts, broadcast_tables).hint("shuffle_hash"),
        "pair",
    )
    gains = rare_pairs.groupBy("row").agg(
        (F.sum("gain") / _FIXED_POINT_SCALE).alias("gain")
    )
    total_log_prob = F.col("total") + F.coalesce("gain", F.lit(0))
    scored = scored.join(gains, "row", "left").select(
        *_ROW_COLUMNS, "n_subwords", (total_log_prob / math.log(10)).alias("score")
    )
    return scored.withColumn(
        "perplexity", F.pow(10, -F.col("score") / F.col("n_subwords"))
    )


def _texts(batches: Batches, dtype: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    return (from_binary(batch["ids"], dtype) for batch in slices(batches, "ids"))


def _find_rare_pairs(
    ranks: np.ndarray, size: int, n_ids: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the bigrams with a subword outside the ``size - 1`` most frequent, and their integer keys."""
    prev_ranks = np.roll(ranks, 1)
    is_rare = np.maximum(prev_ranks, ranks) >= size - 1
    return is_rare, prev_ranks[is_rare].astype(np.int64) * n_ids + ranks[is_rare]


def _count(
    train_df: DataFrame, dtype: str, n_ids: int, config: TrainingConfig
) -> tuple[_CountTables, DataFrame]:
    """Count training unigrams and bigrams. Return the count tables and the ``count`` of each rare ``pair``."""
    size = min(config.symbols, n_ids)

    def count_ids(batches: Batches) -> np.ndarray:
        return sum(
            (np.bincount(ids, minlength=n_ids) for ids, _ in _texts(batches, dtype)),
            np.zeros(n_ids, np.int64),
        )

    id_counts = sum_partition_arrays(train_df, count_ids, n_ids)
    id_of_rank = np.argsort(-id_counts, kind="stable")
    rank_of_id = np.argsort(id_of_rank).astype(np.int32)

    def count_pairs(batches: Batches) -> np.ndarray:
        release_memory()
        counts = np.zeros((2, size * size), np.int64)
        for ids, _ in _texts(batches, dtype):
            symbols = np.minimum(rank_of_id[ids], size - 1)
            for table, distance in zip(counts, (1, STRIDE // 2)):
                np.add.at(table, np.roll(symbols, distance) * size + symbols, 1)
        return counts.ravel()

    def count_rare_pairs(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, _ = from_binary(batch["ids"], dtype)
        unique_pairs, counts = np.unique(
            _find_rare_pairs(rank_of_id[ids], size, n_ids)[1], return_counts=True
        )
        return pa.record_batch({"pair": unique_pairs, "count": counts})

    bigram_counts, skipgram_counts = sum_partition_arrays(
        train_df, count_pairs, 2 * size * size
    ).reshape(2, size, size)
    # The last symbol represents all rare subwords, whose bigrams are counted individually instead.
    bigram_counts[-1] = bigram_counts[:, -1] = 0
    partial_counts = map_slices(
        train_df, count_rare_pairs, "pair BIGINT, count BIGINT", "ids"
    )
    rare_counts = materialise(
        partial_counts.groupBy("pair").agg(F.sum("count").alias("count"))
    ).rows

    unigram_probs = (id_counts[id_of_rank] + 0.1) / (id_counts + 0.1).sum()
    symbol_of_rank = np.minimum(np.arange(n_ids), size - 1)
    class_of_rank = _cluster_symbols(
        skipgram_counts, np.bincount(symbol_of_rank, unigram_probs), config.classes
    )[symbol_of_rank]
    class_counts, distinct_counts = _count_successors(
        bigram_counts, rare_counts, class_of_rank, config.classes
    )
    pseudocounts = distinct_counts + 1
    normaliser = class_counts.sum(axis=1) + pseudocounts
    smoothed = class_counts + np.outer(
        pseudocounts, np.bincount(class_of_rank, unigram_probs, config.classes)
    )
    class_given_last = np.log(smoothed / normaliser[:, None] + 1e-30).astype(np.float32)
    common_gains = np.log1p(
        bigram_counts / np.outer(pseudocounts[:size], unigram_probs[:size]),
        dtype=np.float32,
    )
    return (
        _CountTables(
            rank_of_id,
            unigram_probs,
            pseudocounts,
            pseudocounts / normaliser,
            class_of_rank,
            class_given_last,
            common_gains,
        ),
        rare_counts,
    )


def _count_successors(
    common_counts: np.ndarray,
    rare_counts: DataFrame,
    class_of_rank: np.ndarray,
    classes: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each subword's successor counts by class and its number of distinct successors."""
    n_ids = len(class_of_rank)
    size = len(common_counts)

    def count_partition(batches: Batches) -> np.ndarray:
        counts = np.zeros((n_ids, classes + 1), np.int64)
        for batch in batches:
            prev_ranks, next_ranks = np.divmod(batch["pair"].to_numpy(), n_ids)
            np.add.at(
                counts,
                (prev_ranks, class_of_rank[next_ranks]),
                batch["count"].to_numpy(),
            )
            np.add.at(counts, (prev_ranks, classes), 1)
        return counts.ravel()

    totals = sum_partition_arrays(
        rare_counts, count_partition, n_ids * (classes + 1)
    ).reshape(n_ids, classes + 1)
    class_counts = totals[:, :-1]
    distinct_counts = totals[:, -1]
    for class_id in range(classes):
        class_counts[:size, class_id] += common_counts[
            :, class_of_rank[:size] == class_id
        ].sum(axis=1)
    distinct_counts[:size] += (common_counts > 0).sum(axis=1)
    return class_counts, distinct_counts


def _compute_rare_pair_gains(rare_counts: DataFrame, shared: Broadcast) -> DataFrame:
    """Return the ``gain`` of each rare ``pair`` as a fixed-point integer."""

    def compute_gains(batches: Batches) -> Iterator[pa.RecordBatch]:
        tables = _CountTables(*shared.value)
        for batch in batches:
            prev_ranks, next_ranks = np.divmod(
                batch["pair"].to_numpy(), len(tables.share)
            )
            gain = np.log1p(
                batch["count"].to_numpy()
                / (tables.novelty[prev_ranks] * tables.share[next_ranks])
            )
            yield pa.record_batch(
                {
                    "pair": batch["pair"],
                    "gain": np.rint(gain * _FIXED_POINT_SCALE).astype(np.int64),
                }
            )

    return rare_counts.mapInArrow(compute_gains, "pair BIGINT, gain BIGINT")


def _cluster_symbols(
    skipgram_counts: np.ndarray, symbol_probs: np.ndarray, classes: int
) -> np.ndarray:
    """Cluster symbols by their longer-range context, since that is what attention can distinguish.

    Uses spherical k-means, with centroids initialised from the most frequent symbols.
    """
    points = np.sqrt(skipgram_counts.T + symbol_probs, dtype=np.float32)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    centroids = points[:classes]
    for _ in range(10):
        labels = (points @ centroids.T).argmax(axis=1)
        centroids = (np.eye(len(centroids))[labels].T * symbol_probs).astype(
            np.float32
        ) @ points
        centroids /= np.linalg.norm(centroids, axis=1, keepdims=True) + 1e-30
    return labels


def _iter_training_batches(
    batches: Batches,
    dtype: str,
    tables: _CountTables,
    pass_idx: int,
    config: TrainingConfig,
) -> Iterator[Windows]:
    """Yield minibatches of windows for one pass. All passes shuffle a slice identically and take disjoint subsets."""
    for ids, offsets in _texts(batches, dtype):
        windows = Windows.of(tables.rank_of_id[ids], offsets)
        order = np.random.default_rng([config.seed, zlib.crc32(ids)]).permutation(
            len(windows.inputs)
        )
        yield from windows.take(order[pass_idx :: config.passes]).batches(
            _TRAINING_BATCH_SIZE
        )


def _train(
    train_df: DataFrame, dtype: str, shared: Broadcast, config: TrainingConfig
) -> Weights:
    weights = init_weights(
        len(_CountTables(*shared.value).common_gains), config.classes, config.seed
    )
    for pass_idx in range(config.passes):

        def train_partition(
            batches: Batches,
            initial_weights: Weights = weights,
            pass_idx: int = pass_idx,
        ) -> np.ndarray:
            """Train on one partition. Return its fixed-point weights times its step count, followed by that count."""
            tables = _CountTables(*shared.value)
            optimiser = Adam(
                initial_weights, config.learning_rate * (1 - pass_idx / config.passes)
            )
            for minibatch in _iter_training_batches(
                batches, dtype, tables, pass_idx, config
            ):
                forward = Pass(optimiser.weights, tables.class_given_last, minibatch)
                optimiser.step(
                    forward.gradient(tables.class_of_rank[minibatch.targets])
                )
            flat_weights = np.concatenate(
                [values.ravel() for values in optimiser.weights.values()]
            )
            return (
                np.append(
                    np.rint(flat_weights * _FIXED_POINT_SCALE).astype(np.int64), 1
                )
                * optimiser.steps
            )

        end_offsets = np.cumsum([values.size for values in weights.values()])
        *sums, (steps,) = np.split(
            sum_partition_arrays(train_df, train_partition, int(end_offsets[-1]) + 1),
            end_offsets,
        )
        if steps:
            means = (
                (total / (steps * _FIXED_POINT_SCALE)).astype(np.float32)
                for total in sums
            )
            weights = {
                name: mean.reshape(values.shape)
                for (name, values), mean in zip(weights.items(), means)
            }
    return weights


def _log_probabilities(
    tables: _CountTables, weights: Weights, ranks: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the natural log probability of each subword, excluding the gains of rare bigrams."""
    size = len(tables.common_gains)
    classes = tables.class_given_last.shape[1]
    # For an unseen bigram, the within-class log probability is this term plus the target's unigram log probability.
    log_backoff = (
        np.log(tables.backoff, dtype=np.float32)[:, None] - tables.class_given_last
    )
    unigram_log_probs = np.log(tables.share, dtype=np.float32)
    log_probs = []
    for minibatch in Windows.of(ranks, offsets).batches(_SCORING_BATCH_SIZE):
        prev_ranks = minibatch.inputs[:, STRIDE:].ravel()
        targets = minibatch.targets.ravel()
        target_classes = tables.class_of_rank.take(targets)
        class_log_probs = Pass(
            weights, tables.class_given_last, minibatch
        ).log_probabilities(target_classes)
        gains = tables.common_gains.take(
            np.minimum(prev_ranks, size - 1) * size + np.minimum(targets, size - 1)
        )
        within_class_log_probs = (
            log_backoff.take(prev_ranks * classes + target_classes)
            + unigram_log_probs.take(targets)
            + gains
        )
        log_probs.append(
            (class_log_probs + within_class_log_probs)[minibatch.is_real.ravel()]
        )
    return np.concatenate(log_probs)
