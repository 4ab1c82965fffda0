"""An R-tree over count vectors that generates candidate pairs of similar sets without comparing their elements.

Each set's elements are hashed into buckets, and its bucket counts form a point. In each bucket, two sets share at most
the smaller count, so the sum of the element-wise minima is an upper bound on their overlap. The same sum against the
upper corner of a bounding box bounds the overlap with every set inside it (Zhang, Li, Wang et al., "An efficient
framework for exact set similarity search using tree structure indexes", 2017).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_LEAF_POINTS = 16
_FAN_OUT = 4
_GROUPS_PER_COORDINATE = 8
_PAIRS_PER_STEP = 256


def is_similar(overlap, size_sum, threshold_pct: int):
    """Check whether two sets of combined size ``size_sum`` meet the Jaccard threshold. Accepts arrays or columns."""
    return (100 + threshold_pct) * overlap >= threshold_pct * size_sum


@dataclass(frozen=True)
class TreeNode:
    """An R-tree node. A leaf has no ``children``."""

    members: np.ndarray
    upper_corner: np.ndarray
    least_size: int
    children: tuple[TreeNode, ...]


class CountTree:
    """An R-tree bulk-loaded top-down by splitting each node along the dimension with the widest range.

    Fewer buckets make the search faster, while more give a tighter bound. The tree therefore sums eight buckets per
    dimension, then filters the resulting candidate pairs again using the full ``counts``.
    """

    def __init__(self, counts: np.ndarray, members: np.ndarray):
        self._counts = counts
        self._points = counts.reshape(len(counts), _GROUPS_PER_COORDINATE, -1).sum(
            axis=1, dtype=np.int32
        )
        self._sizes = self._points.sum(axis=1, dtype=np.int64)
        self._root = self._pack(members)

    def _pack(self, members: np.ndarray) -> TreeNode:
        points, children = self._points[members], ()
        if len(members) > _LEAF_POINTS:
            sorted_members = members[
                np.argsort(points[:, np.ptp(points, axis=0).argmax()], kind="stable")
            ]
            n_children = min(_FAN_OUT, -(-len(members) // _LEAF_POINTS))
            children = tuple(
                map(self._pack, np.array_split(sorted_members, n_children))
            )
        return TreeNode(
            members, points.max(axis=0), self._sizes[members].min(), children
        )

    def search(
        self, probes: np.ndarray, threshold_pct: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the probe indices, member indices and similarity upper bounds of all candidate pairs."""
        empty = np.empty(0, np.int64)
        probes, members = map(
            np.concatenate,
            zip((empty, empty), *self._descend(self._root, probes, threshold_pct)),
        )
        overlap = np.empty(len(probes), np.int64)
        size_sums = self._sizes[probes] + self._sizes[members]
        for start in range(0, len(probes), _PAIRS_PER_STEP):
            chunk = slice(start, start + _PAIRS_PER_STEP)
            overlap[chunk] = np.minimum(
                self._counts[probes[chunk]], self._counts[members[chunk]]
            ).sum(1, np.uint32)
        is_candidate = is_similar(overlap, size_sums, threshold_pct)
        return (
            probes[is_candidate],
            members[is_candidate],
            (overlap / (size_sums - overlap))[is_candidate],
        )

    def _descend(
        self, node: TreeNode, probes: np.ndarray, threshold_pct: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        overlap = np.minimum(self._points[probes], node.upper_corner).sum(
            axis=1, dtype=np.int64
        )
        probes = probes[
            is_similar(
                overlap,
                self._sizes[probes] + np.maximum(node.least_size, overlap),
                threshold_pct,
            )
        ]
        if not len(probes):
            return
        for child in node.children:
            yield from self._descend(child, probes, threshold_pct)
        if not node.children:
            overlap = np.minimum(
                self._points[probes, None], self._points[node.members]
            ).sum(axis=2, dtype=np.int64)
            size_sums = self._sizes[probes, None] + self._sizes[node.members]
            rows, columns = np.nonzero(is_similar(overlap, size_sums, threshold_pct))
            yield probes[rows], node.members[columns]
