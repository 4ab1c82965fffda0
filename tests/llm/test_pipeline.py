"""Test the corpus pipeline stage by stage and end to end."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline
from metrolens.sources.scratch import stage
from tests.llm.corpora import (
    collect_sorted,
    documents,
    apply_random_edits,
    generate_edge_case_rows,
    generate_text,
)

FIELDS = "lang STRING, source STRING, n_chars BIGINT"


def test_each_stage_produces_expected_output(spark, tmp_path):
    rng = random.Random(20)
    clean_texts = [generate_text(rng, 150) for _ in range(30)]
    # The email address and the low-quality text are synthetic test data.
    dirty_texts = [
        clean_texts[0],
        apply_random_edits(rng, clean_texts[1], 1),
        generate_text(rng, 80).upper(),
        f"{generate_text(rng, 80)} kim@example.org",
    ]
    texts = [*enumerate([*clean_texts, *dirty_texts]), *generate_edge_case_rows(3000)]
    rows = [
        (doc_id, text, None, ["a", "b", None][n % 3], None)
        for n, (doc_id, text) in enumerate(texts)
    ]
    documents(spark, rows, FIELDS).write.parquet(str(tmp_path / "documents.parquet"))

    stage_dfs = [spark.read.parquet(str(tmp_path / "documents.parquet"))]
    for _, transform in corpus_pipeline.STAGES:
        stage_dfs.append(stage(transform(spark, stage_dfs[-1], str(tmp_path))).rows)
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    filtered_ids, deduplicated_ids, redacted_ids, mixed_ids = (
        Counter(row.doc_id for row in df.collect()) for df in stage_dfs[1:-1]
    )
    assert filtered_ids == Counter([*range(32), 33, None, None, *[10**6] * 3, 2**62])
    assert (
        filtered_ids - deduplicated_ids == Counter([30, 31, 10**6])
        and redacted_ids == deduplicated_ids
    )
    redacted_row = stage_dfs[3].where("doc_id = 33").first()
    assert redacted_row.text.endswith(" [EMAIL]") and redacted_row.n_chars == len(
        redacted_row.text
    )
    assert (
        mixed_ids.total() > redacted_ids.total()
        and mixed_ids <= redacted_ids + redacted_ids
    )
    assert (
        Counter(piece.doc_id for piece in stage_dfs[-1].where("start = 0").collect())
        == mixed_ids
    )

    columns = ("doc_id", "start", "ids")
    assert collect_sorted(
        corpus_pipeline.run(spark, str(tmp_path)), *columns
    ) == collect_sorted(stage_dfs[-1], *columns)


def test_empty_table(spark, tmp_path):
    documents(spark, [], FIELDS).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
