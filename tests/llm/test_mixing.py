"""Test source mixing against hand-computed targets and the guarantees of systematic sampling."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from metrolens.llm import queries
from metrolens.llm.mixing import MixConfig, mix_sources, plan_mix
from tests.llm.corpora import collect_sorted, documents, generate_edge_case_rows


def corpus(spark):
    rng = random.Random(10)
    sources = ["hot"] * 6 + ["a", "B", "é", None]
    return documents(
        spark,
        [(n, "w " * rng.randrange(60), rng.choice(sources)) for n in range(400)],
        "source STRING",
    )


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    """Of the 1,500-word budget, B is capped at 20 first and b at 600 next, leaving 880 for a total weight of 4."""
    sizes = {"B": 10, "a": 350, "b": 300, None: 340}
    docs_df = documents(
        spark,
        [(n, "w " * size, name) for n, (name, size) in enumerate(sizes.items())],
        "source STRING",
    )
    targets = dict(
        plan_mix(docs_df, MixConfig((3, 1, 8), 1.5, 2))
        .select("source", "target")
        .collect()
    )
    assert targets == pytest.approx({"B": 20, "a": 220, "b": 600, None: 660})


def test_named_weights_with_unreachable_budget(spark):
    docs_df = documents(
        spark,
        [(1, "w w", "a"), (2, "w", None), (3, "w", "unlisted"), (4, "", "b")],
        "source STRING",
    )
    plan_df = plan_mix(
        docs_df, MixConfig({"a": 1, "b": 1, None: 2}, budget=100, max_epochs=3)
    )
    assert collect_sorted(plan_df, "doc_id", "target", "copies") == [
        (1, 6, 3),
        (2, 3, 3),
        (3, 0, 0),
        (4, 0, 0),
    ]


def assert_near_targets(plan_df) -> None:
    rows = plan_df.collect()
    for source in {row.source for row in rows}:
        source_rows = [row for row in rows if row.source == source]
        expected_copies = source_rows[0].target / source_rows[0].source_size
        assert source_rows[0].source_size == sum(row.size for row in source_rows)
        assert {row.copies for row in source_rows} <= {
            math.floor(expected_copies),
            math.ceil(expected_copies),
        }
        assert (
            abs(
                sum(row.copies for row in source_rows)
                - expected_copies * len(source_rows)
            )
            < 1.001
        )
        assert abs(
            sum(row.copies * row.size for row in source_rows) - source_rows[0].target
        ) <= max(row.size for row in source_rows)


def test_plan_is_independent_of_skew_handling_and_partitioning(spark, strained):
    plan_df = plan_mix(corpus(spark), queries.TRAINING_MIX)
    assert_near_targets(plan_df)
    stress_plan_df = plan_mix(corpus(strained).repartition(7), queries.TRAINING_MIX)
    assert collect_sorted(stress_plan_df, "doc_id", "copies") == collect_sorted(
        plan_df, "doc_id", "copies"
    )


def test_edge_case_rows_are_emitted_as_planned(spark):
    rows = [
        (*row, [None, "a"][i % 2]) for i, row in enumerate(generate_edge_case_rows())
    ]
    docs_df = documents(spark, rows, "source STRING")
    plan_rows = plan_mix(docs_df, queries.TRAINING_MIX).collect()
    mixed_df = mix_sources(docs_df, queries.TRAINING_MIX)
    assert len(plan_rows) == len(rows) and mixed_df.dtypes == docs_df.dtypes
    sampled_rows = collect_sorted(mixed_df, "doc_id", "text", "source")
    assert set(sampled_rows) <= set(rows)
    assert Counter(row[0] for row in sampled_rows) == Counter(
        row.doc_id for row in plan_rows for _ in range(row.copies)
    )


def test_empty_table(spark):
    assert (
        mix_sources(documents(spark, [], "source STRING"), queries.TRAINING_MIX).count()
        == 0
    )


def test_sample_corpus(spark, sample_data):
    mix_df = queries.source_mix(spark, str(sample_data / "sf0.01"))
    assert_near_targets(mix_df)
    assert mix_df.selectExpr("sum(taken) / sum(size)").first()[0] == pytest.approx(
        1.5, rel=0.03
    )
