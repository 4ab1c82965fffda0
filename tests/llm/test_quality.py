"""Test quality rules: counts against a pure-Python reference, each threshold, and agreement with labels."""

from __future__ import annotations

import random
import re
from collections import Counter

from metrolens.llm import queries
from metrolens.llm.quality import RULES, QualityRule, assess_quality, filter_by_quality
from tests.llm.corpora import (
    collect_sorted,
    documents,
    sort_rows,
    generate_edge_case_rows,
    generate_text,
    words,
)

COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def compute_expected_counts(doc_id: int | None, text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        doc_id,
        len(tokens),
        sum(map(len, tokens)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_python_reference(spark):
    rng = random.Random(8)
    texts = ["a " * 8, "a " * 9, "x\nx\r\nx\n \n \n\nx", "<#*$%&|>^"]
    texts += [
        "".join(rng.choice(["a ", "b ", "a\n"]) for _ in range(rng.randrange(60)))
        for _ in range(80)
    ]
    rows = [*enumerate(texts), *generate_edge_case_rows(), (99, "to and fro " * 20_000)]
    assert collect_sorted(
        assess_quality(documents(spark, rows)), *COUNT_COLUMNS
    ) == sort_rows(compute_expected_counts(*row) for row in rows)


def test_each_rule_rejects_violating_text(spark):
    rng = random.Random(9)
    clean_text = generate_text(rng, 100)
    lines = [generate_text(rng, 6) for _ in range(20)]
    # Synthetic texts, each constructed to violate the named rule.
    violations = {
        "too_short": generate_text(rng, 19),
        "repeated_passages": f"{clean_text} {clean_text}",
        "odd_word_length": " ".join(word * 4 for word in clean_text.split()),
        "symbols": clean_text.replace(" ", " #", 20),
        "few_letters": clean_text.replace(" ", "123456 "),
        "shouting": clean_text.upper(),
        "no_stop_words": re.sub("the|of|and", "zzz", clean_text),
        "stutter": " ".join(f"{word} {word}" for word in clean_text.split()),
        "duplicate_lines": "\n".join(f"{line}\nmenu\nback" for line in lines),
        "bullet_lines": "\n".join(f"• {line}" for line in lines),
        "ellipsis_lines": "\n".join(f"{line}..." for line in lines),
    }
    assert list(violations) == [rule.name for rule in RULES]
    docs_df = documents(
        spark,
        list(enumerate([*violations.values(), clean_text, generate_text(rng, 20)])),
    )
    failed_rules = dict(
        assess_quality(docs_df).select("doc_id", "failed_rules").collect()
    )
    assert all(name in failed_rules[doc_id] for doc_id, name in enumerate(violations))
    assert filter_by_quality(docs_df).columns == docs_df.columns
    assert collect_sorted(filter_by_quality(docs_df), "doc_id") == [
        (len(violations),),
        (len(violations) + 1,),
    ]


def test_metric_equal_to_threshold_passes(spark):
    def build_text_with_repeats(num_words: int) -> str:
        passage = " ".join(f"r{n}" for n in range(9))
        return f"{passage} {' '.join(f'w{n}' for n in range(num_words - 18))} {passage}"

    docs_df = documents(
        spark, [(59, build_text_with_repeats(59)), (60, build_text_with_repeats(60))]
    )
    assert collect_sorted(
        filter_by_quality(docs_df, [QualityRule("repeats", "repeat_share", high=0.3)]),
        "doc_id",
    ) == [(60,)]
    assert filter_by_quality(docs_df, []).count() == 2


def test_empty_table(spark):
    assert assess_quality(documents(spark, [])).count() == 0


def test_sample_corpus(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    quality_df = queries.quality_verdicts(spark, data_dir)
    expected_counts = [
        compute_expected_counts(*row)
        for row in queries.read_table(spark, data_dir)
        .select("doc_id", "text")
        .collect()
    ]
    expected_rows = sort_rows(
        (*row, row[1] < 20 or 100 * row[5] > 30 * row[1]) for row in expected_counts
    )
    assert collect_sorted(quality_df, *COUNT_COLUMNS, "base_failed") == expected_rows
    labelled_df = quality_df.join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    ).where("NOT base_failed")
    assert labelled_df.selectExpr("avg(int(kept = (quality = 1)))").first()[0] > 0.98
    plan = quality_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Exchange|Python|Arrow", plan)
