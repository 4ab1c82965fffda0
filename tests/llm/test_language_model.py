"""Test the attention layer against a loop-based reference, held-out scoring, and the unigram baseline."""

from __future__ import annotations

import math
import random
import tracemalloc
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from metrolens.llm import language_model, queries
from metrolens.llm.arrays import lengths_to_offsets
from metrolens.llm.attention import STRIDE, Pass, Windows, init_weights
from metrolens.llm.language_model import TrainingConfig, attention_scores
from metrolens.llm.subwords import Vocabulary
from metrolens.llm.unigrams import unigram_scores
from tests.llm.corpora import documents, generate_edge_case_rows, generate_text, words

SYMBOLS = 7


@pytest.fixture
def network():
    rng = np.random.default_rng(0)
    shapes = {
        name: values.shape for name, values in init_weights(SYMBOLS, SYMBOLS, 0).items()
    }
    weights = {name: rng.normal(0, 0.3, shape) for name, shape in shapes.items()}
    texts = [
        np.append(rng.integers(1, SYMBOLS, length), 0) for length in (0, 15, 16, 50)
    ]
    windows = Windows.of(
        np.concatenate(texts), lengths_to_offsets([len(text) for text in texts])
    )
    return weights, rng.normal(0, 1, (SYMBOLS, SYMBOLS)), texts, windows


def test_scores_each_token_once_with_causal_attention_within_document(network):
    weights, bias, texts, windows = network
    expected = []
    for text in texts:
        for i, target in enumerate(text):
            context = [0, *text[:i]][max(0, i - i % STRIDE - STRIDE) :]
            inputs = weights["embedding"][context]
            scores = (
                inputs @ weights["key"] @ (inputs[-1] @ weights["query"])
                - np.arange(len(context))[::-1] / 8
            )
            state = (
                inputs[-1]
                + np.exp(scores) / np.exp(scores).sum() @ inputs @ weights["value"]
            )
            logits = (
                np.maximum(state @ weights["hidden"], 0) @ weights["output"]
                + bias[context[-1]]
            )
            expected.append(logits[target] - np.log(np.exp(logits).sum()))
    actual = Pass(weights, bias, windows).log_probabilities(windows.targets)[
        windows.is_real.ravel()
    ]
    assert actual == pytest.approx(expected, rel=1e-5)


def test_gradient_matches_finite_differences(network):
    weights, bias, _, windows = network

    def compute_loss(perturbed_weights: dict) -> float:
        return (
            -Pass(perturbed_weights, bias, windows)
            .log_probabilities(windows.targets)[windows.is_real.ravel()]
            .mean()
        )

    for name, gradient in (
        Pass(weights, bias, windows).gradient(windows.targets).items()
    ):
        step = np.random.default_rng(1).normal(0, 1e-6, gradient.shape)
        loss_delta = compute_loss(
            {**weights, name: weights[name] + step}
        ) - compute_loss({**weights, name: weights[name] - step})
        assert loss_delta / 2 == pytest.approx((gradient * step).sum(), rel=1e-4)


def test_gradient_peak_memory_is_bounded():
    symbols = np.random.default_rng(2).integers(0, SYMBOLS, 128 * STRIDE)
    windows = Windows.of(symbols, lengths_to_offsets([len(symbols)]))
    forward_pass = Pass(
        init_weights(SYMBOLS, SYMBOLS, 0),
        np.zeros((SYMBOLS, SYMBOLS), np.float32),
        windows,
    )
    tracemalloc.start()
    forward_pass.gradient(windows.targets)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 2 << 20


def test_attention_outperforms_bigram_model(spark):
    """Each text repeats one animal, always after the same word, so predicting it needs more than bigram context."""
    rng = random.Random(16)
    docs_df = documents(
        spark,
        [
            (n, f"the {rng.choice(['cat', 'dog', 'fox', 'owl'])} " * 100)
            for n in range(800)
        ],
    )

    def compute_held_out_perplexity(passes: int) -> float:
        scores_df = attention_scores(
            docs_df,
            F.col("doc_id") % 10 == 0,
            TrainingConfig(symbols=16, passes=passes),
        )
        return scores_df.where("held_out").agg(F.avg("perplexity")).first()[0]

    assert (
        compute_held_out_perplexity(passes=0)
        > 2
        > 1.2
        > compute_held_out_perplexity(passes=3)
    )


@pytest.mark.parametrize("texts", [10, 1500])
def test_each_training_subword_is_used_in_one_gradient_step(spark, monkeypatch, texts):
    trained_subword_count = spark.sparkContext.accumulator(0)

    class CountingPass(Pass):
        def gradient(self, classes: np.ndarray) -> dict:
            trained_subword_count.add(int(self._windows.is_real.sum()))
            return super().gradient(classes)

    monkeypatch.setattr(language_model, "Pass", CountingPass)
    docs_df = documents(spark, [(n, "the cat " * (200 + n % 97)) for n in range(texts)])
    scores_df = attention_scores(
        docs_df, F.col("doc_id") % 10 == 0, TrainingConfig(symbols=16)
    )
    assert (
        trained_subword_count.value
        == scores_df.where("NOT held_out").agg(F.sum("n_subwords")).first()[0]
    )


@pytest.mark.parametrize("symbols", [1, 16, 2048])
def test_bigram_counts_cover_full_vocabulary(spark, symbols):
    """An untrained network reduces to the bigram model, regardless of how many subwords have an embedding."""
    rng = random.Random(20)
    vocabulary = Vocabulary.load(spark)
    texts = [
        "zebra crossing",
        *(generate_text(rng, rng.randrange(60)) for _ in range(50)),
    ]
    ids, offsets = vocabulary.encode(pa.array(texts))
    eos_id = vocabulary.size
    bigrams_by_doc = [
        list(pairwise([eos_id, *ids[start:stop].tolist(), eos_id]))
        for start, stop in pairwise(offsets)
    ]
    bigram_counts = Counter(
        bigram
        for n, bigrams in enumerate(bigrams_by_doc)
        if n % 5
        for bigram in bigrams
    )
    unigram_counts = Counter(prev for prev, _ in bigram_counts.elements())
    distinct_successors = Counter(prev for prev, _ in bigram_counts)

    def compute_probability(prev: int, subword: int) -> float:
        unigram_prob = (unigram_counts[subword] + 0.1) / (
            unigram_counts.total() + 0.1 * (eos_id + 1)
        )
        backoff_weight = distinct_successors[prev] + 1
        return (bigram_counts[prev, subword] + backoff_weight * unigram_prob) / (
            unigram_counts[prev] + backoff_weight
        )

    config = TrainingConfig(symbols=symbols, classes=min(symbols, 4), passes=0)
    scores_df = attention_scores(
        documents(spark, list(enumerate(texts))), F.col("doc_id") % 5 == 0, config
    )
    expected = [
        sum(math.log10(compute_probability(*bigram)) for bigram in bigrams)
        for bigrams in bigrams_by_doc
    ]
    assert [row.score for row in sorted(scores_df.collect())] == pytest.approx(
        expected, rel=1e-5
    )


def test_held_out_text_is_excluded_from_training(spark):
    docs_df = documents(spark, [(1, "the cat"), (2, None)])
    scores = attention_scores(
        docs_df, F.lit(True), TrainingConfig(symbols=64, passes=1)
    ).collect()
    assert [row.perplexity for row in scores] == pytest.approx(
        [Vocabulary.load(spark).size + 1] * 2, rel=1e-4
    )


def test_edge_case_rows_are_scored(spark):
    rows = generate_edge_case_rows()
    scores = attention_scores(
        documents(spark, rows), F.col("doc_id") % 2 == 1, TrainingConfig(symbols=256)
    ).collect()
    assert Counter(row.doc_id for row in scores) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert all(-math.inf < row.score < 0 for row in scores)
    blank_rows = [row for row in scores if row.doc_id in (-5, -4, -3)]
    assert [(row.n_subwords, row.score) for row in blank_rows] == [
        (1, pytest.approx(blank_rows[0].score))
    ] * 3


def assert_frequency_scores(actual: list, rows: list[tuple], is_held_out) -> None:
    tokenized = [[*words(text, lower=True), None] for _, text in rows]
    counts = Counter(
        token
        for (doc_id, _), tokens in zip(rows, tokenized)
        if not is_held_out(doc_id)
        for token in tokens
    )
    total = counts.total()
    smoothed_total = total + 0.1 * (len(counts) + 1)
    expected = []
    for (doc_id, _), tokens in zip(rows, tokenized):
        score = sum(
            math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens
        )
        expected.append(
            (
                doc_id,
                len(tokens),
                sum(token in counts for token in tokens),
                total,
                score,
            )
        )
    actual, expected = (
        sorted(results, key=lambda row: (repr(row[:4]), row[4]))
        for results in (actual, expected)
    )
    assert [row[:4] for row in actual] == [row[:4] for row in expected]
    assert [row[4] for row in actual] == pytest.approx(
        [row[4] for row in expected], rel=1e-9
    )


@pytest.mark.parametrize("common_words", [0, 20, 10**6])
def test_unigram_scores_match_reference(spark, common_words):
    rng = random.Random(17)
    rows = [
        *((n, generate_text(rng, rng.randrange(80), 20_000)) for n in range(60)),
        *generate_edge_case_rows(5000),
    ]
    actual = unigram_scores(
        documents(spark, rows), F.col("doc_id") % 3 == 0, common_words
    ).collect()
    assert_frequency_scores(
        actual, rows, lambda doc_id: doc_id is not None and doc_id % 3 == 0
    )


def test_empty_table(spark):
    assert unigram_scores(documents(spark, []), F.lit(False)).collect() == []
    assert (
        attention_scores(
            documents(spark, []), F.lit(False), TrainingConfig(symbols=64)
        ).collect()
        == []
    )


def test_sample_corpus(spark, sample_data):
    def is_held_out(doc_id: int) -> bool:
        return zlib.crc32(str(doc_id).encode()) % 10 == 0

    data_dir = str(sample_data / "sf0.01")
    scores = queries.language_model_scores(spark, data_dir).collect()
    rows = queries.read_table(spark, data_dir).select("doc_id", "text").collect()
    assert all(row.held_out == is_held_out(row.doc_id) for row in scores)
    assert_frequency_scores([(row[0], *row[2:6]) for row in scores], rows, is_held_out)
    assert np.median([row.perplexity for row in scores if row.held_out]) < 200
