"""Test fingerprint similarity estimates against the exact generalised Jaccard similarity."""

from __future__ import annotations

import random
import statistics
from collections import Counter

from pyspark.sql import functions as F

from metrolens.llm import fingerprints as module
from metrolens.llm.fingerprints import fingerprints, estimate_similarity
from tests.llm.corpora import (
    collect_sorted,
    documents,
    generate_edge_case_rows,
    generate_text,
)


def test_collision_rate_matches_generalised_jaccard_similarity(spark):
    """Both texts in a pair contain the same terms and differ only in term frequency."""
    rng, rows, expected = random.Random(5), [], {}
    for pair_id in range(300):
        terms = [f"w{pair_id}x{n}" for n in range(rng.randrange(2, 40))]
        left, right = (
            Counter({term: int(rng.paretovariate(0.8)) % 200 + 1 for term in terms})
            for _ in range(2)
        )
        expected[pair_id] = (left & right).total() / (left | right).total()
        rows += [
            (pair_id, " ".join(left.elements()), 0),
            (pair_id, " ".join(right.elements()), 1),
        ]
    fingerprints_df = fingerprints(
        documents(spark, rows, "side INT"), ["doc_id", "side"]
    )
    estimates_df = fingerprints_df.groupBy("doc_id").agg(
        estimate_similarity(F.min("fingerprint"), F.max("fingerprint"))
    )
    std_errors = {
        pair_id: (jaccard * (1 - jaccard) / 64) ** 0.5
        for pair_id, jaccard in expected.items()
    }
    z_scores = [
        (estimate - expected[pair_id]) / std_errors[pair_id]
        for pair_id, estimate in estimates_df.collect()
        if std_errors[pair_id]
    ]
    assert abs(statistics.mean(z_scores)) < 0.2
    assert 0.8 < statistics.stdev(z_scores) < 1.2


def test_pruning_draws_does_not_change_fingerprints(spark, monkeypatch):
    rng = random.Random(6)
    docs_df = documents(
        spark, [(n, generate_text(rng, rng.randrange(1, 900), 300)) for n in range(60)]
    )
    with_pruning = collect_sorted(
        fingerprints(docs_df, samples=16), "doc_id", "fingerprint"
    )
    monkeypatch.setattr(module, "_HOPELESS", 10**9)
    assert (
        collect_sorted(fingerprints(docs_df, samples=16), "doc_id", "fingerprint")
        == with_pruning
    )


def test_edge_case_rows(spark):
    rows = [*generate_edge_case_rows(), (1, "b a A"), (2, "a\n\ta  B"), (3, "a b")]
    actual = collect_sorted(
        fingerprints(documents(spark, rows)), "doc_id", "fingerprint"
    )
    assert len(actual) == len(set(rows))
    assert {len(fingerprint) for _, fingerprint in actual} == {256}
    by_id = dict(actual)
    assert by_id[-5] == by_id[-4] == by_id[-3] != by_id[-2]
    assert by_id[1] == by_id[2] != by_id[3]


def test_empty_table(spark):
    assert fingerprints(documents(spark, [])).count() == 0


def test_plan_has_one_shuffle_and_no_python_udfs(spark):
    docs_df = spark.range(3).selectExpr("id % 2 AS doc_id", "string(id) AS text")
    plan = fingerprints(docs_df)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan
