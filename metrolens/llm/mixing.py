"""Mix sources to target weights using systematic sampling.

A source's documents are mapped to consecutive intervals, each with a length equal to the document's expected number of
copies. The intervals are shifted by a single random offset, and a document is sampled once for every integer in its
interval (Madow, "On the theory of systematic sampling, II", 1949). Each document therefore gets its expected number of
copies, rounded down or up.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrolens.llm.words import text_or_empty, split_words
from metrolens.operators.relational import join_lookup
from metrolens.operators.timeline import Timeline, total
from metrolens.sources.scratch import stage

# Fixed-point scale for copy counts, so that sums do not depend on how the rows are partitioned.
_PARTS = 1 << 24
# Rows may contain full texts, so even a modestly sized source is split across tasks.
_MIN_SLICE_DOCUMENTS = 128


@dataclass(frozen=True)
class MixConfig:
    """Source weights and size limits for a data mix.

    ``weights`` maps sources to weights, and omitted sources get 0. If it is a sequence, the weights are assigned
    cyclically to the sources in code point order, nulls last. The total word budget is ``budget`` times the input word
    count. Each source is capped at ``max_epochs`` times its own word count, and any excess is redistributed to the
    other sources by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: float = 1.0
    seed: int = 0

    def __post_init__(self) -> None:
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not all(
            0 <= value < math.inf for value in (*weights, self.budget, self.max_epochs)
        ):
            raise ValueError(
                "weights, budget and max_epochs must be finite and not negative"
            )
        if not any(weights):
            raise ValueError("a mix needs a weight above 0")


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute how many copies of each document the mix should contain.

    Returns one row per input row: ``doc_id``, ``source``, ``size`` in words, the ``source_size`` and ``target`` of its
    source, and ``copies``.

    Documents are sorted by size, so a source misses its target by at most the size of its largest document. Ties are
    broken by a hash of the id and text, so results are reproducible regardless of input partitioning. A null source is
    treated as a separate source, a null or empty text has size 0, and a source with no words gets no copies. Duplicate
    rows and rows with a null id each count as a document. Empty input returns no rows. Texts are never truncated, and
    other columns are ignored regardless of their names.
    """
    return _add_copy_counts(docs, config).select(
        "doc_id", "source", "size", "source_size", "target", "copies"
    )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row, with all its columns, repeated by the number of copies that ``plan_mix`` assigns it."""
    with_copies = _add_copy_counts(docs, config, F.struct("*").alias("row"))
    return with_copies.select(
        "row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    ).select("row.*")


def _add_copy_counts(
    docs: DataFrame, config: MixConfig, *passthrough_cols: Column
) -> DataFrame:
    # Wrap the source in a struct to make the join key null-safe.
    group_key = F.struct("source").alias("group")
    size = F.size(split_words(text_or_empty())).cast("long").alias("size")
    tiebreaker = F.xxhash64(F.lit(config.seed), "doc_id", "text").alias("luck")
    staged_docs = stage(
        docs.select(
            "doc_id",
            group_key,
            size,
            tiebreaker,
            F.monotonically_increasing_id().alias("serial"),
            *passthrough_cols,
        )
    )
    sources = _allocate_targets(
        staged_docs.rows.groupBy("group").agg(F.sum("size").alias("source_size")),
        config,
    )

    # The expected copy count is constant within a source, so its prefix sum is that value times a running row count.
    by_size = Timeline.of(
        staged_docs, ["group"], ["size", "luck", "serial"], _MIN_SLICE_DOCUMENTS
    )
    ranked = by_size.before(earlier=total(F.lit(1))).rows
    expected_copies = F.round(
        F.coalesce(F.try_divide("target", "source_size"), F.lit(0)) * _PARTS
    ).cast("long")
    interval_start = (
        F.pmod(F.xxhash64(F.lit(config.seed), "group"), F.lit(_PARTS))
        + F.col("earlier") * expected_copies
    )
    copies = F.floor((interval_start % _PARTS + expected_copies) / _PARTS)
    return join_lookup(ranked, sources, "group").withColumns(
        {"source": F.col("group.source"), "copies": copies}
    )


def _allocate_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add each source's ``target`` by water-filling.

    Raises the words per unit of weight until the budget is fully allocated or every weighted source is capped.
    """
    weighted = stage(
        _assign_weights(sources, config.weights),
        words=F.sum("source_size"),
        weight=F.sum("weight"),
    )
    budget = config.budget * (weighted.measures["words"] or 0)
    word_cap = F.col("source_size") * float(config.max_epochs)
    words_per_weight = 0.0
    n_capped = 0
    capped_words = 0.0
    uncapped_weight = weighted.measures["weight"]
    while uncapped_weight:
        words_per_weight = max(
            words_per_weight, (budget - capped_words) / uncapped_weight
        )
        is_capped = F.col("weight") * words_per_weight > word_cap
        totals = (
            F.count_if(is_capped),
            F.sum(F.when(is_capped, word_cap)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        )
        prev_n_capped, (n_capped, capped_words, uncapped_weight) = (
            n_capped,
            weighted.rows.agg(*totals).first(),
        )
        if n_capped == prev_n_capped:
            break
    return weighted.rows.select(
        "group",
        "source_size",
        F.least(F.col("weight") * words_per_weight, word_cap).alias("target"),
    )


def _assign_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    source = F.col("group.source")
    if isinstance(weights, Mapping):
        weight_cases = (
            F.when(source.eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*weight_cases, F.lit(0.0)))
    with_sort_keys = sources.withColumns(
        {"unnamed": source.isNull(), "name": F.coalesce(source, F.lit(""))}
    )
    ranked = Timeline.of(with_sort_keys, [], ["unnamed", "name"]).numbered("rank").rows
    weight_idx = ((F.col("rank") - 1) % len(weights)).cast("int")
    return ranked.select(
        "group",
        "source_size",
        F.lit([float(weight) for weight in weights])[weight_idx].alias("weight"),
    )
