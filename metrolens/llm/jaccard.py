"""Exact Jaccard similarity self-join on word shingles, using count vectors indexed in R-trees.

1. Each distinct shingle set is mapped to a point: a vector of its shingle counts per hash bucket.
2. A single tree cannot span a cluster, so the points are partitioned into overlapping cells, one for each of a set's
   rarest shingles. Similar sets must share one of those (prefix filtering; Chaudhuri, Ganti and Kaushik, 2006), so
   they have at least one cell in common.
3. Each cell's tree prunes pairs by their count vectors, and the remaining candidates are verified on the full sets.

A thousand near duplicates form half a million similar pairs, but about a thousand edges are enough to connect them, so
the search runs in two passes. The first keeps only the best candidate for each point. The second searches all pairs
that are still in different components. Both passes split large cells into tiles.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrolens.llm.arrays import (
    lengths_to_offsets,
    ngram_hashes,
    row_indices,
    concat_ranges,
    run_offsets,
    to_list_array,
)
from metrolens.llm.count_tree import CountTree, is_similar
from metrolens.llm.tasks import (
    Batches,
    map_slices,
    materialise,
    slices,
    sum_partition_arrays,
    rebatch_by_key,
)
from metrolens.llm.words import KEY_COLUMNS, Words, document_key
from metrolens.operators.decoding import with_columns_no_pushdown
from metrolens.operators.graphs import connected_components
from metrolens.sources.folders import empty_dataframe
from metrolens.sources.scratch import StagedTable, materialize_and_clean_up

TILE_SETTING = "spark.metrolens.llm.tilePoints"
_DEFAULT_TILE_POINTS = 256
_GROUPS = 2048
_SKETCH_CELLS = 1 << 21
_TILE_ROWS_PER_BLOCK = 4096
_TILE = ["cell", "probe_part", "member_part"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if their ``shingle_words``-word shingle sets have a Jaccard similarity of at least ``percent``."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the similarity must lie between 1 and 100 percent"
            )


def near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the component) and
    ``component_size``.

    A-Z are lower-cased, and a text shorter than the shingle width yields one shingle. A null or wordless text has no
    shingles and matches nothing. The similarity threshold is inclusive. Duplicate rows match like any other copies.
    Rows with a null id are included, and ``component_id`` is null only if all ids in the component are null. Empty
    input returns no rows. Shingles are compared by 64-bit hashes. Texts are never truncated, and other columns are
    ignored regardless of their names.
    """
    return _assign_components(docs, config).select(
        "doc_id", "n_shingles", "component_id", "component_size"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each of the ``near_duplicate_groups``, with all its columns.

    Rows with the same id and text are deduplicated to one.
    """
    leader_keys = materialize_and_clean_up(
        docs.sparkSession,
        lambda: _assign_components(docs, config)
        .where("node = leader")
        .select(*KEY_COLUMNS),
    )
    rows = docs.select(*document_key(), F.struct("*").alias("row"))
    return (
        rows.join(leader_keys.hint("shuffle_hash"), KEY_COLUMNS, "left_semi")
        .dropDuplicates(KEY_COLUMNS)
        .select("row.*")
    )


def similar_pairs(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs as two DataFrames, using the matching rules of ``near_duplicate_groups``.

    Documents with identical shingle sets form an equivalence class. The first DataFrame has each row's ``doc_id`` and
    ``class_id``. The second has each matching pair of distinct classes: ``class_a``, ``class_b`` and their ``jaccard``
    similarity. Class ids are arbitrary numbers. Unlike grouping, listing the pairs of n near duplicates costs O(n^2).
    """
    join = _SimilarityJoin(docs, config)
    empty_labels = empty_dataframe(docs.sparkSession, "node BIGINT, component BIGINT")
    edges = join.links(
        _build_cross_component_tiles(join.cells, empty_labels, join.tile_points),
        best_only=False,
    ).rows
    classes = join.classes.selectExpr("doc_id", "first AS class_id")
    return classes, edges.selectExpr("a AS class_a", "b AS class_b", "jaccard")


class _SimilarityJoin:
    """Self-join of the distinct shingle sets, partitioned into ``cells``.

    ``classes`` maps each row to the ``first`` node with the same set.
    """

    def __init__(self, docs: DataFrame, config: SimilarityConfig):
        self._similarity = config
        self._texts = docs.select(*document_key(), F.col("doc_id").cast("long"), "text")
        self._rows = _compute_set_features(self._texts, config)
        non_empty = self._rows.where("n_shingles > 0")
        first_nodes = materialise(
            non_empty.groupBy("digest").agg(F.min("node").alias("first"))
        ).rows
        points = non_empty.join(
            first_nodes.select(F.col("first").alias("node")).hint("shuffle_hash"),
            "node",
            "left_semi",
        )
        self.classes = self._rows.join(first_nodes, "digest", "left").withColumn(
            "first", F.coalesce("first", "node")
        )
        self.cells = _assign_cells(points, config)
        self.tile_points = int(
            docs.sparkSession.conf.get(TILE_SETTING, str(_DEFAULT_TILE_POINTS))
        )

    def links(self, tiles: DataFrame, best_only: bool) -> StagedTable:
        """Find candidate pairs in each tile and verify them, building shingle sets only for the candidate documents."""
        pairs = materialise(
            _find_candidate_pairs(
                tiles.join(self._rows.select("node", "counts"), "node"),
                self._similarity,
                best_only,
            )
        )
        if not pairs.count:
            return pairs.view(
                empty_dataframe(
                    tiles.sparkSession,
                    "a BIGINT, b BIGINT, jaccard DOUBLE, neighbourhood BIGINT",
                )
            )
        candidate_rows = self._rows.join(
            pairs.rows.select(F.explode(F.array("a", "b")).alias("node")).distinct(),
            "node",
        )
        candidate_texts = self._texts.join(
            candidate_rows.select(*KEY_COLUMNS, "node").hint("shuffle_hash"),
            KEY_COLUMNS,
        ).dropDuplicates(KEY_COLUMNS)
        return materialise(
            _verify_pairs(
                pairs.rows,
                _shingle_sets(candidate_texts, self._similarity),
                self._similarity,
            )
        )

    def components(self) -> DataFrame:
        """Return the ``component`` of every ``node`` that has at least one match."""
        best_edges = self.links(
            _build_hub_tiles(self.cells, self.tile_points), best_only=True
        ).rows
        labels = materialise(connected_components(best_edges)).rows
        cross_edges = self.links(
            _build_cross_component_tiles(self.cells, labels, self.tile_points),
            best_only=False,
        )
        return (
            materialise(connected_components(best_edges.union(cross_edges.rows))).rows
            if cross_edges.count
            else labels
        )


def _assign_components(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    join = _SimilarityJoin(docs, config)
    labels = join.components().selectExpr("node AS first", "component AS label")
    labelled = join.classes.join(labels, "first", "left").withColumn(
        "label", F.coalesce("label", "first")
    )
    labelled = materialise(
        labelled.select(*KEY_COLUMNS, "doc_id", "node", "n_shingles", "label")
    ).rows
    components = labelled.groupBy("label").agg(
        F.min("doc_id").alias("component_id"),
        F.count("*").alias("component_size"),
        F.min_by("node", F.struct(F.isnull("doc_id"), *KEY_COLUMNS)).alias("leader"),
    )
    return labelled.join(materialise(components).rows, "label")


@dataclass(frozen=True)
class _ShingleSets:
    """Each text's distinct shingles as sorted hashes, with their lengths in bytes."""

    shingles: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> _ShingleSets:
        words = Words.of(texts, lower=True)
        # Pad the end of every text so that one shorter than the shingle width still yields a shingle.
        padded_offsets = words.bounds + (width - 1) * np.arange(len(words.bounds))
        positions = concat_ranges(padded_offsets[:-1], words.counts)
        hashes = np.zeros(padded_offsets[-1], np.uint64)
        lengths = np.zeros(padded_offsets[-1], np.int64)
        hashes[positions], lengths[positions] = (
            words.hashes(),
            pc.binary_length(words.flat).to_numpy(),
        )
        shingles = ngram_hashes(hashes, width)
        byte_offsets = lengths_to_offsets(lengths)
        counts = np.maximum(words.counts - width + 1, words.counts > 0)
        order = np.concatenate(
            [
                start + shingles[start : start + count].argsort()
                for start, count in zip(padded_offsets, counts)
            ]
        )
        distinct = run_offsets(
            row_indices(lengths_to_offsets(counts)), shingles[order]
        )[:-1]
        starts = order[distinct]
        offsets = distinct.searchsorted(lengths_to_offsets(counts))
        return cls(
            shingles[starts],
            byte_offsets[starts + width] - byte_offsets[starts],
            offsets,
        )

    @property
    def sketch_cells(self) -> np.ndarray:
        return (self.shingles % _SKETCH_CELLS).astype(np.int64)


def _compute_set_features(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Give each row a unique ``node`` id and compute its set size, ``digest``, count vector and rarest shingles."""

    def build_sketch(batches: Batches) -> np.ndarray:
        sketch = np.zeros(_SKETCH_CELLS, np.int64)
        for batch in slices(batches):
            np.add.at(
                sketch,
                _ShingleSets.of(batch["text"], config.shingle_words).sketch_cells,
                1,
            )
        return sketch

    # Any fixed shingle order gives exact results, but putting rare shingles first keeps cells small. A fixed-size
    # frequency sketch sorts common shingles last. Within a tier, longer shingles come first as they tend to be rarer.
    sketch = sum_partition_arrays(texts.select("text"), build_sketch, _SKETCH_CELLS)
    frequency_tiers = np.log2(np.maximum(sketch / (sketch.mean() + 4), 1)).astype(
        np.uint8
    )
    broadcast_tiers = texts.sparkSession.sparkContext.broadcast(frequency_tiers)

    def extract_features(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = _ShingleSets.of(batch["text"], config.shingle_words)
        sizes = np.diff(sets.bounds)
        row_idx = row_indices(sets.bounds)
        tier = broadcast_tiers.value[sets.sketch_cells]
        sort_key = (row_idx << 6 | tier) << 8 | 255 - np.minimum(sets.lengths, 255)
        prefix_lengths = np.minimum(sizes, sizes * (100 - config.percent) // 100 + 1)
        prefix_shingles = sets.shingles[
            sort_key.argsort(kind="stable")[
                concat_ranges(sets.bounds[:-1], prefix_lengths)
            ]
        ]
        buckets_by_row = np.split(sets.sketch_cells % _GROUPS, sets.bounds[1:-1])
        digests = [
            xxhash.xxh3_128_digest(sets.shingles[start:end].tobytes())
            for start, end in pairwise(sets.bounds)
        ]
        features = {
            "n_shingles": sizes,
            "n_rare": np.bincount(row_idx[tier == 0], minlength=len(batch)),
            "digest": pa.array(digests, pa.binary()),
            "counts": pa.array(
                [
                    _packed(np.bincount(buckets, minlength=_GROUPS))
                    for buckets in buckets_by_row
                ],
                pa.binary(),
            ),
            "cells": to_list_array(
                prefix_shingles.view(np.int64), lengths_to_offsets(prefix_lengths)
            ),
        }
        return pa.record_batch(
            {**{name: batch[name] for name in (*KEY_COLUMNS, "doc_id")}, **features}
        )

    schema = (
        "key_id BIGINT, key_text INT, doc_id BIGINT, "
        "n_shingles BIGINT, n_rare BIGINT, digest BINARY, counts BINARY, cells ARRAY<BIGINT>"
    )
    return materialise(
        map_slices(texts, extract_features, schema).withColumn(
            "node", F.monotonically_increasing_id()
        )
    ).rows


def _packed(counts: np.ndarray) -> bytes:
    """Serialise a count vector in the narrowest dtype that fits and compress it, since most counts are 0 or 1."""
    return zlib.compress(
        counts.astype(np.min_scalar_type(counts.max()).newbyteorder("<")).tobytes(), 1
    )


def _unpacked(packed: bytes) -> np.ndarray:
    buffer = zlib.decompress(packed)
    return np.frombuffer(buffer, f"<u{len(buffer) // _GROUPS}")


def _assign_cells(points: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return one row per ``cell`` and member ``node``, with the cell's ``size`` and ``hub``.

    Single-point cells are dropped, as are the many two-point cells whose sets differ too much in size to match. Near
    duplicates share many cells, so cells with identical members are deduplicated. The hub is the node with the fewest
    rare shingles, which makes it the most likely to match the others.
    """
    entries = points.select(
        "node", "n_shingles", "n_rare", F.explode("cells").alias("cell")
    )
    member_aggs = {
        "size": F.count("*"),
        "smallest": F.min("n_shingles"),
        "largest": F.max("n_shingles"),
        "checksum": F.bit_xor(F.xxhash64("node")),
    }
    hub = F.min_by("node", F.col("n_rare") + F.hash("node") / 2**33).alias("hub")
    cells = entries.groupBy("cell").agg(
        hub, *(expr.alias(name) for name, expr in member_aggs.items())
    )
    passes_size_filter = is_similar(
        F.col("smallest"), F.col("smallest") + F.col("largest"), config.percent
    )
    candidate_cells = cells.where(
        (F.col("size") > 2) | ((F.col("size") == 2) & passes_size_filter)
    )
    distinct_cells = materialise(
        candidate_cells.groupBy(*member_aggs, "hub")
        .agg(F.min("cell").alias("cell"))
        .select("cell", "size", "hub")
    )
    return materialise(
        entries.drop("n_shingles").join(
            distinct_cells.rows.hint("shuffle_hash"), "cell"
        )
    ).rows


def _shingle_sets(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def build_sets(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = _ShingleSets.of(batch["text"], config.shingle_words)
        return pa.record_batch(
            {
                "node": batch["node"],
                "shingles": to_list_array(sets.shingles.view(np.int64), sets.bounds),
            }
        )

    return materialise(
        map_slices(
            texts.select("node", "text"),
            build_sets,
            "node BIGINT, shingles ARRAY<BIGINT>",
        )
    ).rows


def _parts(count_col: str, tile_points: int) -> tuple[Column, Column]:
    """Hash-partition nodes into parts of about ``tile_points``. Return the node's part id and an array of all part ids."""
    n_parts = F.ceil(F.col(count_col) / tile_points)
    return F.pmod(F.xxhash64("node"), n_parts), F.sequence(F.lit(0), n_parts - 1)


def _build_hub_tiles(cells: DataFrame, tile_points: int) -> DataFrame:
    """Split each cell into tiles and replicate its hub to all of them. Each point starts as its own component."""
    node_part, all_parts = _parts("size", tile_points)
    tiled = cells.withColumn(
        "member_part",
        F.explode(
            F.when(F.expr("node = hub"), all_parts).otherwise(F.array(node_part))
        ),
    )
    role_columns = {
        "probe_part": F.col("member_part"),
        "probes": F.lit(True),
        "indexed": F.lit(True),
    }
    return tiled.withColumns({**role_columns, "component": F.col("node")})


def _build_cross_component_tiles(
    cells: DataFrame, labels: DataFrame, tile_points: int
) -> DataFrame:
    """Build tiles that compare every point in a cell with the points outside the cell's largest component."""
    labelled = cells.join(labels, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    labelled = materialise(labelled).rows
    component_sizes = labelled.groupBy("cell", "component").count()
    cell_stats = component_sizes.groupBy("cell").agg(
        F.max_by("component", "count").alias("largest"),
        (F.sum("count") - F.max("count")).alias("outsiders"),
    )
    entries = labelled.join(materialise(cell_stats.where("outsiders > 0")).rows, "cell")
    (probe_part, all_probe_parts), (member_part, all_member_parts) = _parts(
        "outsiders", tile_points
    ), _parts("size", tile_points)
    members = entries.withColumn("probe_part", F.explode(all_probe_parts)).withColumn(
        "member_part", member_part
    )
    probe_entries = entries.where("component != largest")
    probes = probe_entries.withColumn("probe_part", probe_part).withColumn(
        "member_part", F.explode(all_member_parts)
    )
    tiled = members.withColumn("probes", F.lit(False)).unionByName(
        probes.withColumn("probes", F.lit(True))
    )
    return tiled.withColumn("indexed", ~F.col("probes"))


def _find_candidate_pairs(
    tiles: DataFrame, config: SimilarityConfig, best_only: bool
) -> DataFrame:
    """Search each tile's tree for candidate pairs ``a``, ``b`` from different components.

    With ``best_only``, each point keeps only its best candidate among the points that sort before it by ``n_rare``.
    """

    def search_tile(tile: dict[str, np.ndarray]) -> np.ndarray:
        if not tile["indexed"].any():
            return np.empty((2, 0), np.int64)
        tree = CountTree(tile["counts"], np.flatnonzero(tile["indexed"]))
        probes, members, upper_bound = tree.search(
            np.flatnonzero(tile["probes"]), config.percent
        )
        selected = np.flatnonzero(
            tile["component"][probes] != tile["component"][members]
        )
        if best_only:
            selected = selected[members[selected] < probes[selected]]
            selected = selected[
                np.lexsort(
                    (members[selected], -upper_bound[selected], probes[selected])
                )
            ]
            selected = selected[run_offsets(probes[selected])[:-1]]
        return np.sort(
            [tile["node"][probes[selected]], tile["node"][members[selected]]], axis=0
        )

    def search_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_key(batches, _TILE, _TILE_ROWS_PER_BLOCK):
            columns = {
                name: block[name].to_numpy(zero_copy_only=False)
                for name in block.schema.names
            }
            columns["counts"] = np.array(
                [_unpacked(packed) for packed in columns["counts"]]
            )
            tile_ranges = pairwise(run_offsets(*(columns.pop(name) for name in _TILE)))
            pairs = [
                search_tile(
                    {name: values[start:end] for name, values in columns.items()}
                )
                for start, end in tile_ranges
            ]
            yield pa.record_batch(list(np.hstack(pairs)), ["a", "b"])

    sorted_tiles = tiles.repartition(*_TILE).sortWithinPartitions(
        *_TILE, "n_rare", F.hash("node")
    )
    search_input = sorted_tiles.select(
        *_TILE, "node", "component", "probes", "indexed", "counts"
    )
    return search_input.mapInArrow(search_partition, "a BIGINT, b BIGINT").distinct()


def _verify_pairs(
    pairs: DataFrame, sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    joined = pairs.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b")
    with_overlap = with_columns_no_pushdown(
        joined, F.size(F.array_intersect("left", "right")).cast("long").alias("overlap")
    )
    overlap = F.col("overlap")
    total_size = F.size("left").cast("long") + F.size("right")
    matches = with_overlap.where(is_similar(overlap, total_size, config.percent))
    # Similar sets usually share their minimum hash, so this key co-locates a component's edges.
    neighbourhood = F.get("left", 0).alias("neighbourhood")
    return matches.select(
        "a", "b", (overlap / (total_size - overlap)).alias("jaccard"), neighbourhood
    )
