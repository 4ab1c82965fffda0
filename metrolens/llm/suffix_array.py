"""Deduplication of long passages with a sparse suffix array (Grabowski and Raniszewski, 2015).

Only suffixes that start at minimisers, about one in twenty, are indexed. Spark sorts them, so each partition is a
contiguous range of the suffix array. Matches are extended to the right by comparing adjacent suffixes. They are then
extended to the left word by word, across whole LCP intervals, since the neighbour with the longest match to the right
may not have the longest match overall.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from metrolens.llm.excerpts import ExcerptBlock, remove_repeats


def remove_repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Remove every passage of at least ``min_words`` words that occurs more than once in the input.

    Returns, per input row: ``doc_id``, ``n_words``, ``n_removed``, the removed ``spans`` as end-exclusive word offsets,
    and the remaining words, joined by spaces, as ``text``. Words are compared exactly, and whitespace is ignored.

    All occurrences are removed, even within one document, so no tie-breaking is needed. Duplicate rows match each
    other. Texts shorter than ``min_words`` keep all their words, and a null text becomes empty. ``doc_id`` may be null
    or non-unique. Empty input returns no rows. Texts are never truncated, and other columns are ignored regardless of
    their names.
    """
    return remove_repeats(docs, min_words, extended_matches)


def lcp_array(block: ExcerptBlock) -> np.ndarray:
    """Return the length, in words, of the longest common prefix (LCP) of each suffix and its predecessor."""
    lcp = np.zeros(len(block.anchors), np.int64)
    lengths = block.bounds[1:] - block.anchors
    matching, depth = np.arange(1, len(lcp)), 0
    while len(matching):
        matching = matching[
            np.minimum(lengths[matching], lengths[matching - 1]) > depth
        ]
        current = block.anchors[matching] + depth
        previous = block.anchors[matching - 1] + depth
        matching = matching[block.words[current] == block.words[previous]]
        depth += 1
        lcp[matching] = depth
    return lcp


def extended_matches(
    block: ExcerptBlock, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the span around each anchor covered by matches whose left and right extensions total ``min_words``."""
    lcp = lcp_array(block)
    num_suffixes = len(lcp)
    starts = block.anchors.copy()
    ends = block.anchors.copy()
    # Active suffixes have at least ``left_length`` preceding words. Equal context IDs mean those words are identical.
    active = np.arange(num_suffixes)
    context_ids = np.zeros(num_suffixes, np.int64)
    left_length = 0
    while len(active):
        interval_ids = np.cumsum(lcp < min_words - left_length)[active]
        _, group_ids, sizes = np.unique(
            interval_ids * num_suffixes + context_ids,
            return_inverse=True,
            return_counts=True,
        )
        matched = active[sizes[group_ids] > 1]
        starts[matched] = block.anchors[matched] - left_length
        ends[matched] = np.maximum(ends[matched], starts[matched] + min_words)

        left_length += 1
        in_bounds = block.anchors[active] - left_length >= block.bounds[active]
        active = active[in_bounds]
        words = block.words[block.anchors[active] - left_length].astype(np.int64)
        context_ids = np.unique(
            words * num_suffixes + context_ids[in_bounds], return_inverse=True
        )[1]
    return starts[ends > starts], ends[ends > starts]
