"""Test that sequence packing round-trips every example and respects all sequence limits."""

from __future__ import annotations

import os
import random
import string
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from metrolens.llm import queries, subwords
from metrolens.llm.packing import SequenceLimits, Piece, fill_sequences, pack
from metrolens.llm.subwords import DEFAULT_VOCABULARY, Vocabulary
from metrolens.llm.words import WordSpans
from tests.llm.corpora import documents, generate_edge_case_rows, generate_text, words


def get_vocabulary_path(name: str = DEFAULT_VOCABULARY) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(get_vocabulary_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def validate_and_collect_sequences(pieces: list, limits: SequenceLimits) -> list[list]:
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sum(
            previous.length for previous in sequences[piece.sequence_id]
        )
        sequences[piece.sequence_id].append(piece)
    for sequence in sequences.values():
        assert (
            sum(piece.length for piece in sequence) <= limits.tokens
            and len(sequence) <= limits.segments
        )
        assert sum(piece.loss_tokens for piece in sequence) <= limits.loss_tokens
    return list(sequences.values())


@pytest.mark.parametrize("name", [DEFAULT_VOCABULARY, "byte_bpe_50k.json"])
def test_encoding_matches_reference_tokenizer(spark, monkeypatch, name):
    monkeypatch.setattr(subwords, "_REMEMBERED_IDS", 500)
    rng = random.Random(11)
    parts = [
        " ",
        "\n",
        "\x0b",
        " ",
        "́",
        "e",
        "Σ",
        "'s",
        "42",
        "?!",
        "日本",
        "😀",
        "\x1c",
        "<|endoftext|>",
    ]
    tokenizer = Tokenizer.from_file(get_vocabulary_path(name))
    vocabulary = Vocabulary.load(spark, get_vocabulary_path(name))
    for _ in range(20):
        texts = [
            None,
            *("".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(10)),
        ]
        ids, offsets = vocabulary.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [row.tolist() for row in np.split(ids, offsets[1:-1])] == expected


def test_fast_path_matches_reference_tokenizer(ids_of):
    tokenizer = Tokenizer.from_file(get_vocabulary_path())
    assert subwords._StemEncoder.fitting(tokenizer)
    rng = random.Random(12)
    encoder = subwords._Encoder(tokenizer.to_str())
    alphabet = [
        *map(chr, range(0x20, 0x180)),
        *"etaoinTHÉßü" * 80,
        *" .,;:!?  " * 30,
        "'s",
        "\u0301",
    ]
    for count in (0, 1, 300, 300):
        texts = [
            "".join(rng.choices(alphabet, k=rng.randrange(200))) for _ in range(count)
        ]
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        assert [
            ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        ] == list(map(ids_of, texts))


def test_cached_stem_with_punctuation_is_not_reencoded(monkeypatch, ids_of):
    encoder = subwords._Encoder(Tokenizer.from_file(get_vocabulary_path()).to_str())
    suffixes = [
        first + second
        for first in string.punctuation
        for second in ("", *string.punctuation)
    ]
    encoder.encode(pa.array(["zebra", *suffixes]))
    encode_words = encoder._encode_words
    cache_misses = []
    monkeypatch.setattr(
        encoder,
        "_encode_words",
        lambda batch: cache_misses.extend(batch.to_pylist()) or encode_words(batch),
    )
    text = " ".join(f"Zebra{suffix}" for suffix in suffixes)
    assert encoder.encode(pa.array([text]))[0].tolist() == ids_of(text)
    assert [word for word in cache_misses if "zebra" in word.lower()] == []


def test_encoding_short_text_does_not_copy_word_cache():
    encoder = subwords._Encoder(Tokenizer.from_file(get_vocabulary_path()).to_str())
    encoder.encode(
        pa.array([generate_text(random.Random(14), 60_000, vocabulary=10**6)])
    )
    tracemalloc.start()
    encoder.encode(pa.array(["some new words"]))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 1 << 20


def test_cache_slot_collisions_do_not_change_token_ids(monkeypatch, ids_of):
    monkeypatch.setattr(subwords, "_WORD_SLOT_BITS", 3)
    monkeypatch.setattr(subwords, "_STEM_SLOT_BITS", 4)
    rng = random.Random(15)
    encoder = subwords._Encoder(Tokenizer.from_file(get_vocabulary_path()).to_str())
    for text in (generate_text(rng, 100, vocabulary=60) for _ in range(10)):
        assert encoder.encode(pa.array([text]))[0].tolist() == ids_of(text)


def test_word_spans_match_reference_and_hash_without_collisions():
    similar_words = [
        f"{'a' * length}{suffix}"
        for length in range(70)
        for suffix in ("a", "b", "\x00")
    ]
    texts = [
        *(text for _, text in generate_edge_case_rows(500)),
        " ".join(similar_words),
        "\n".join(reversed(similar_words)),
    ]
    spans = WordSpans.of(pa.array(["left out", *texts]).slice(1))
    all_words = spans.take(np.arange(len(spans.starts))).to_pylist()
    hashes = spans.hashes()
    assert [
        all_words[start:end] for start, end in zip(spans.bounds, spans.bounds[1:])
    ] == list(map(words, texts))
    assert len(set(all_words)) == len(set(hashes)) == len(set(zip(all_words, hashes)))


def test_round_trip_with_token_segment_and_loss_limits(spark, ids_of):
    rng = random.Random(12)
    limits = SequenceLimits(tokens=128, segments=5, loss_tokens=70)
    rows = [
        (
            n,
            generate_text(rng, rng.randrange(25)),
            generate_text(rng, rng.randrange(50)),
        )
        for n in range(300)
    ]
    rows += [(*row, None) for row in generate_edge_case_rows(20_000)]
    pieces = pack(
        documents(spark, rows, "question STRING"), limits, prompt="question"
    ).collect()
    validate_and_collect_sequences(pieces, limits)
    actual = Counter(
        (
            piece.doc_id,
            piece.doc_tokens,
            piece.start + i,
            int(token),
            i >= piece.length - piece.loss_tokens,
        )
        for piece in pieces
        for i, token in enumerate(np.frombuffer(piece.ids, "<u4"))
    )
    expected = Counter()
    for doc_id, text, question in rows:
        ids, prompt_length = [*ids_of(question), *ids_of(text), 1], len(
            ids_of(question)
        )
        expected.update(
            (doc_id, len(ids), i, token, i >= prompt_length)
            for i, token in enumerate(ids)
        )
    assert actual == expected


def test_pairs_pieces_with_complementary_loss_token_counts():
    """Packing by length alone would pair the pieces with few loss tokens, and the others would need a sequence each."""
    pieces = [
        Piece(doc_id, 0, 50, loss_tokens, 50, b"")
        for doc_id, loss_tokens in enumerate([10, 10, 40, 40])
    ]
    sequences = fill_sequences(pieces, SequenceLimits(tokens=100, loss_tokens=50))
    assert [[piece.doc_id for piece in sequence] for sequence in sequences] == [
        [2, 0],
        [3, 1],
    ]


def test_packs_input_larger_than_pool_capacity():
    rng = random.Random(13)
    pieces = [
        Piece(doc_id, 0, length := rng.randrange(1, 1500), length, length, b"")
        for doc_id in range(6000)
    ]
    sequences = list(fill_sequences(pieces, SequenceLimits()))
    assert sorted(piece for sequence in sequences for piece in sequence) == pieces
    assert sum(piece.length for piece in pieces) > 0.99 * 2048 * len(sequences)


def test_empty_table(spark):
    assert pack(documents(spark, [])).count() == 0


def test_sample_corpus(spark, sample_data, ids_of):
    data_dir = str(sample_data / "sf0.01")
    ids_by_doc = {
        row.doc_id: [*ids_of(row.text), 1]
        for row in queries.read_table(spark, data_dir).collect()
    }
    pieces = queries.packed_sequences(spark, data_dir).collect()
    packed_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        token_ids = ids_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            packed_lengths[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            np.array(token_ids[piece.start : piece.start + piece.length], "<u4")
        )
        packed_lengths[piece.doc_id] += piece.length
    assert packed_lengths == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert packed_lengths.total() > 0.99 * 2048 * len(
        validate_and_collect_sequences(pieces, SequenceLimits())
    )
