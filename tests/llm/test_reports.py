"""Test that the built-in reports return one row per input row on edge-case data."""

from __future__ import annotations

from collections import Counter

import pytest

from metrolens.llm import queries
from tests.llm.corpora import documents, generate_edge_case_rows, words

ROWS = generate_edge_case_rows(3000)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    rows = [(*row, [None, "a"][i % 2]) for i, row in enumerate(ROWS)]
    documents(spark, rows, "source STRING").coalesce(2).write.parquet(
        str(path / "documents.parquet")
    )
    return str(path)


@pytest.mark.parametrize(
    ("report", "n_words"),
    [
        (queries.language_model_scores, "n_tokens - 1"),
        (queries.duplicate_substrings, "n_words"),
        (queries.repeated_passages, "n_words"),
        (queries.source_mix, "size"),
        (queries.quality_verdicts, "n_words"),
    ],
)
def test_preserves_rows_with_null_and_duplicate_ids(spark, folder, report, n_words):
    actual = report(spark, folder).selectExpr("doc_id", n_words).collect()
    assert Counter(map(tuple, actual)) == Counter(
        (doc_id, len(words(text))) for doc_id, text in ROWS
    )
