"""Test both substring deduplication operators against a brute-force count of every window."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from metrolens.llm import queries
from metrolens.llm.arrays import lengths_to_offsets
from metrolens.llm.excerpts import SKEW_THRESHOLD_SETTING, ExcerptBlock
from metrolens.llm.lempel_ziv import (
    ReferenceIndex,
    duplicate_spans,
    factorise,
    remove_duplicate_substrings,
)
from metrolens.llm.suffix_array import remove_repeated_passages
from tests.llm.corpora import (
    collect_sorted,
    documents,
    apply_random_edits,
    sort_rows,
    generate_edge_case_rows,
    generate_text,
    words,
)
from tests.sessions import create_stress_session

OPERATORS = [remove_duplicate_substrings, remove_repeated_passages]


def compute_duplicate_masks(token_lists: list[list], window: int) -> list[list[bool]]:
    counts = Counter(
        tuple(tokens[i : i + window])
        for tokens in token_lists
        for i in range(len(tokens) - window + 1)
    )
    masks = [[False] * len(tokens) for tokens in token_lists]
    for tokens, mask in zip(token_lists, masks):
        for i in range(len(tokens) - window + 1):
            if counts[tuple(tokens[i : i + window])] > 1:
                mask[i : i + window] = [True] * window
    return masks


def brute_force_deduplicate(rows: list[tuple], window: int) -> list[tuple]:
    token_lists = [words(text) for _, text in rows]
    results = []
    for (doc_id, _), tokens, mask in zip(
        rows, token_lists, compute_duplicate_masks(token_lists, window)
    ):
        runs = [
            list(run)
            for removed, run in groupby(range(len(tokens)), mask.__getitem__)
            if removed
        ]
        deduplicated_text = " ".join(
            word for word, removed in zip(tokens, mask) if not removed
        )
        results.append(
            (
                doc_id,
                len(tokens),
                sum(mask),
                [(run[0], run[-1] + 1) for run in runs],
                deduplicated_text,
            )
        )
    return sort_rows(results)


def collect_results(df) -> list[tuple]:
    return sort_rows(
        (*row[:3], list(map(tuple, row.spans)), row.text) for row in df.collect()
    )


def build_block(token_lists: list[list[int]]) -> ExcerptBlock:
    offsets = lengths_to_offsets([len(tokens) for tokens in token_lists])
    return ExcerptBlock(np.concatenate(token_lists), offsets, offsets[:-1])


@pytest.mark.parametrize("operator", OPERATORS)
@pytest.mark.parametrize("crowd", [3, 512])
def test_injected_duplicates_and_edge_cases_match_brute_force(spark, operator, crowd):
    rng = random.Random(1)
    passage = generate_text(rng, 90).split()
    original = generate_text(rng, 400)
    texts = [
        *(apply_random_edits(rng, original, num_edits) for num_edits in range(8)),
        *(
            f"{generate_text(rng, 20)}\n{' '.join(passage[rng.randrange(30) : rng.randrange(50, 90)])} x{n}"
            for n in range(30)
        ),
        " ".join(passage[:34]),
        "\t\n".join(passage[:35]),
        "again " * 35,
        "more " * 36,
        "tick tock " * 3000,
    ]
    rows = [*enumerate(texts), *generate_edge_case_rows()]
    session = spark.newSession()
    session.conf.set(SKEW_THRESHOLD_SETTING, crowd)
    session.conf.set(
        "spark.sql.execution.arrow.maxRecordsPerBatch", 4 if crowd == 3 else 10_000
    )
    assert collect_results(
        operator(documents(session, rows), 35)
    ) == brute_force_deduplicate(rows, 35)


@pytest.mark.parametrize("operator", OPERATORS)
@pytest.mark.parametrize("window, letters", [(1, 3000), (6, 4), (13, 2)])
def test_random_duplicates_in_small_vocabulary_match_brute_force(
    strained, operator, window, letters
):
    rng = random.Random(window)
    rows = [
        (n, " ".join(str(rng.randrange(letters)) for _ in range(rng.randrange(40))))
        for n in range(70)
    ]
    expected = brute_force_deduplicate(rows, window)
    assert 0 < sum(row[2] for row in expected) < sum(row[1] for row in expected)
    assert collect_results(operator(documents(strained, rows), window)) == expected


@pytest.mark.parametrize("operator", OPERATORS)
def test_empty_table(spark, operator):
    assert operator(documents(spark, [])).count() == 0


def test_full_text_is_shuffled_once(spark, sample_data):
    deduplicated_df = remove_duplicate_substrings(
        queries.read_table(create_stress_session(spark), str(sample_data / "sf0.001"))
    )
    deduplicated_df.collect()
    assert re.search(
        r"ReusedExchange \[.*text",
        deduplicated_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_factorisation_is_greedy():
    block = build_block([[1, 2, 3, 4], [3, 4, 5, 6], [1, 2, 3, 4, 5, 6, 7]])
    factors = [
        (start, end)
        for start, end in zip(*factorise(block, ReferenceIndex(block)))
        if start >= 8
    ]
    assert factors == [(8, 12), (12, 14), (14, 15)]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.integers(0, 2), min_size=1, max_size=20), min_size=1, max_size=6
    ),
    st.integers(1, 8),
)
def test_duplicate_spans_match_brute_force_masks(token_lists, window):
    mask = np.zeros(sum(map(len, token_lists)), bool)
    for start, end in zip(*duplicate_spans(build_block(token_lists), window)):
        mask[start:end] = True
    assert mask.tolist() == sum(compute_duplicate_masks(token_lists, window), [])


@pytest.mark.parametrize(
    "query, window",
    [(queries.duplicate_substrings, 35), (queries.repeated_passages, 50)],
)
def test_sample_corpus_matches_brute_force(spark, sample_data, query, window):
    data_dir = str(sample_data / "sf0.01")
    expected = brute_force_deduplicate(
        collect_sorted(queries.read_table(spark, data_dir), "doc_id", "text"), window
    )
    expected_digests = sort_rows(
        (*row[:3], hashlib.sha256(row[4].encode()).hexdigest()) for row in expected
    )
    assert (
        collect_sorted(
            query(spark, data_dir), "doc_id", "n_words", "n_removed", "kept_sha256"
        )
        == expected_digests
    )
