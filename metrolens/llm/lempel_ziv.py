"""Substring deduplication by relative Lempel-Ziv parsing (Kuruppu, Puglisi and Zobel, 2010).

The corpus serves as its own reference. It is partitioned into blocks by anchor, and each document excerpt is sent to
every block that could contain a long match for it. There it is parsed greedily into factors: the longest runs of words
that also occur elsewhere in the block. A factor at least one window long is a duplicate span. A duplicate can also
straddle two factors, so the windows that cross each factor boundary are checked as well.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from metrolens.llm.arrays import merge_spans, row_indices, concat_ranges
from metrolens.llm.excerpts import ExcerptBlock, remove_repeats


def remove_duplicate_substrings(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove every run of ``window`` consecutive words that occurs more than once in the input.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed``, the removed ``spans`` as word positions with
    exclusive ends, and the remaining words, joined by spaces, as ``text``. Words are compared exactly, and differences
    in whitespace are ignored.

    All occurrences are removed, including those within one document, so no tie-breaking is needed. Duplicate rows count
    as copies of each other. A text shorter than the window keeps all its words, and a null text becomes empty.
    ``doc_id`` may be null or non-unique. Empty input returns no rows. Texts are never truncated, and other columns are
    ignored regardless of their names.
    """
    return remove_repeats(docs, window, duplicate_spans)


class ReferenceIndex:
    """A suffix array over a block, used to find the longest run of words from a position that also occurs elsewhere."""

    def __init__(self, block: ExcerptBlock):
        # Terminate each excerpt with a unique sentinel so that no match extends past its end.
        sentinels = block.words.max(initial=0) + np.arange(1, len(block.bounds))
        self._places = np.arange(len(block.words)) + row_indices(block.bounds)
        self._levels = [
            np.insert(block.words.astype(np.int64), block.bounds[1:], sentinels)
        ]
        size = len(self._levels[0])
        # Prefix doubling: level i ranks the suffixes by their first 2^i words.
        while 1 << (len(self._levels) - 1) < np.diff(block.bounds).max(initial=0):
            ranks = self._levels[-1]
            prefix_length = 1 << (len(self._levels) - 1)
            self._levels.append(
                np.unique(
                    ranks * (size + 1) + np.roll(ranks, -prefix_length),
                    return_inverse=True,
                )[1]
            )
        self._suffixes = np.argsort(self._levels[-1])
        self._rank = np.empty(size, np.int64)
        self._rank[self._suffixes] = np.arange(size)

    def longest_match(self, positions: np.ndarray) -> np.ndarray:
        """Return the length in words of the longest match at each position.

        A suffix's longest match is always with one of its two neighbours in the suffix array.
        """
        suffixes = self._places[positions]
        neighbours = self._suffixes.take(
            self._rank[suffixes] + np.array([[-1], [1]]), mode="wrap"
        )
        match_lengths = np.zeros_like(neighbours)
        for level, ranks in reversed(list(enumerate(self._levels))):
            match_lengths += (
                ranks[suffixes + match_lengths] == ranks[neighbours + match_lengths]
            ) * (1 << level)
        return match_lengths.max(axis=0)


def factorise(
    block: ExcerptBlock, reference: ReferenceIndex
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of the greedy factors of all excerpts. An unmatched word is its own factor."""
    cursors = block.bounds[:-1]
    ends = block.bounds[1:]
    is_boundary = np.zeros(len(block.words) + 1, bool)
    is_boundary[block.bounds] = True
    while len(cursors):
        cursors = cursors + np.maximum(reference.longest_match(cursors), 1)
        is_boundary[cursors] = True
        cursors, ends = cursors[cursors < ends], ends[cursors < ends]
    boundaries = np.flatnonzero(is_boundary)
    return boundaries[:-1], boundaries[1:]


def duplicate_spans(block: ExcerptBlock, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the merged spans of factors of at least ``window`` words and duplicate windows across factor boundaries."""
    reference = ReferenceIndex(block)
    starts, ends = factorise(block, reference)
    long_factors = np.flatnonzero(ends - starts >= window)
    long_factors = long_factors[reference.longest_match(starts[long_factors]) >= window]

    last_window_start = (
        block.bounds[np.searchsorted(block.bounds, starts, "right")] - window
    )
    first_crossing = np.maximum(starts, ends - window + 1)
    crossing_starts = concat_ranges(
        first_crossing,
        np.maximum(np.minimum(ends - 1, last_window_start) - first_crossing + 1, 0),
    )
    crossing_starts = crossing_starts[
        reference.longest_match(crossing_starts) >= window
    ]
    return merge_spans(
        np.concatenate([starts[long_factors], crossing_starts]),
        np.concatenate([ends[long_factors], crossing_starts + window]),
    )
