"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from metrolens.llm import queries
from metrolens.llm.count_tree import CountTree
from metrolens.llm.jaccard import (
    TILE_SETTING,
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)
from metrolens.operators.graphs import EDGES_PER_CHUNK_SETTING
from tests.llm.corpora import (
    collect_sorted,
    documents,
    apply_random_edits,
    sort_rows,
    generate_edge_case_rows,
    generate_text,
    words,
)

COLUMNS = ("doc_id", "n_shingles", "component_id", "component_size")


def build_shingle_sets(rows: list[tuple], width: int) -> list[set[str]]:
    tokenized = (words(text, lower=True) for _, text in rows)
    return [
        {
            " ".join(tokens[i : i + width])
            for i in range(max(len(tokens) - width + 1, bool(tokens)))
        }
        for tokens in tokenized
    ]


def find_similar_pairs(
    sets: list[set[str]], threshold_percent: int
) -> list[tuple[int, int]]:
    pairs = (
        (a, b, len(sets[a] & sets[b])) for a, b in combinations(range(len(sets)), 2)
    )
    return [
        (a, b)
        for a, b, overlap in pairs
        if overlap
        and 100 * overlap >= threshold_percent * (len(sets[a]) + len(sets[b]) - overlap)
    ]


def brute_force_components(
    rows: list[tuple], similarity: SimilarityConfig
) -> list[tuple]:
    sets = build_shingle_sets(rows, similarity.shingle_words)
    components = [{n} for n in range(len(rows))]
    for a, b in find_similar_pairs(sets, similarity.percent):
        for member in (merged := components[a] | components[b]):
            components[member] = merged
    min_doc_ids = [
        min((rows[n][0] for n in component if rows[n][0] is not None), default=None)
        for component in components
    ]
    return sort_rows(
        (row[0], len(sets[n]), min_doc_ids[n], len(components[n]))
        for n, row in enumerate(rows)
    )


def generate_near_duplicates() -> list[tuple]:
    """Generate copies above and below the threshold, a chain of cumulative edits, and texts sharing a long passage."""
    rng = random.Random(3)
    texts, original, chain_text, passage = (
        [],
        generate_text(rng, 150),
        generate_text(rng, 120),
        generate_text(rng, 60),
    )
    texts += [apply_random_edits(rng, original, rng.randrange(1, 5)) for _ in range(60)]
    texts += [chain_text := apply_random_edits(rng, chain_text, 1) for _ in range(25)]
    texts += [
        f"{generate_text(rng, rng.randrange(2, 14))} {passage}" for _ in range(40)
    ]
    texts += [
        " ".join(rng.choice("ab") for _ in range(rng.randrange(1, 12)))
        for _ in range(40)
    ]
    texts += ["Two WORDS", "two words", "É é", "é é"]
    rng.shuffle(texts)
    return [*enumerate(texts), *generate_edge_case_rows()]


@pytest.mark.parametrize(
    "similarity, tile_points",
    [(SimilarityConfig(3, 90), 4), (SimilarityConfig(5, 80), 256)],
)
def test_components_match_brute_force(spark, similarity, tile_points):
    session = spark.newSession()
    session.conf.set(TILE_SETTING, tile_points)
    rows = generate_near_duplicates()
    groups_df = near_duplicate_groups(documents(session, rows), similarity)
    assert collect_sorted(groups_df, *COLUMNS) == brute_force_components(
        rows, similarity
    )


def test_merges_component_with_edges_split_across_tasks(spark):
    session = spark.newSession()
    session.conf.set(EDGES_PER_CHUNK_SETTING, 5)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 5)
    rng = random.Random(5)
    original = generate_text(rng, 300)
    rows = list(
        enumerate(
            [
                *(apply_random_edits(rng, original, 1) for _ in range(20)),
                *[original] * 5,
                generate_text(rng, 50),
            ]
        )
    )
    groups_df = near_duplicate_groups(documents(session, rows))
    assert collect_sorted(groups_df, *COLUMNS) == brute_force_components(
        rows, SimilarityConfig()
    )


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    session = spark.newSession()
    session.conf.set(TILE_SETTING, 20)
    rows = list(enumerate(text for _, text in generate_near_duplicates()))
    classes_df, pairs_df = similar_pairs(documents(session, rows))
    class_by_doc = dict(classes_df.collect())
    sets = build_shingle_sets(rows, 5)
    expected = {
        (
            *sorted((class_by_doc[a], class_by_doc[b])),
            len(sets[a] & sets[b]) / len(sets[a] | sets[b]),
        )
        for a, b in find_similar_pairs(sets, 80)
    }
    assert all((a == b) == (jaccard == 1) for a, b, jaccard in expected)
    assert collect_sorted(pairs_df, "*") == sort_rows(
        pair for pair in expected if pair[2] < 1
    )


def test_similarity_threshold_is_inclusive(spark):
    rows = [
        (1, "a b c d e f g h i j"),
        (2, "a b c d e f g h i"),
        (3, "k l m n o p q r s"),
        (4, "k l m n o p q r"),
    ]
    groups_df = near_duplicate_groups(documents(spark, rows), SimilarityConfig(1, 90))
    assert collect_sorted(groups_df, "doc_id", "component_id") == [
        (1, 1),
        (2, 1),
        (3, 3),
        (4, 4),
    ]


def test_deduplication_keeps_one_row_per_group(spark):
    rng = random.Random(4)
    text = generate_text(rng, 200)
    other_text = generate_text(rng, 50)
    rows = [
        (7, text),
        (3, apply_random_edits(rng, text, 1)),
        (None, text),
        (8, other_text),
        (8, other_text),
        (9, None),
        (10, None),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted(deduplicated_df, "doc_id", "text") == sort_rows(
        [rows[1], rows[3], rows[5], rows[6]]
    )


def test_empty_table(spark):
    assert near_duplicate_groups(documents(spark, [])).count() == 0


def test_count_tree_search_matches_brute_force():
    rng = np.random.default_rng(0)
    points = rng.poisson(3, (12, 32))[rng.integers(0, 12, 300)]
    points += rng.poisson(0.2, points.shape)
    indices = np.arange(len(points))
    probes, members, _ = CountTree(points, indices).search(indices, 90)
    meets_threshold = 100 * np.minimum(points[:, None], points).sum(
        2
    ) >= 90 * np.maximum(points[:, None], points).sum(2)
    assert sorted(zip(probes, members)) == list(zip(*np.nonzero(meets_threshold)))


def test_sample_corpus(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    expected = brute_force_components(
        collect_sorted(queries.read_table(spark, data_dir), "doc_id", "text"),
        SimilarityConfig(3, 90),
    )
    assert (
        collect_sorted(queries.near_duplicate_components(spark, data_dir), *COLUMNS)
        == expected
    )
