"""Encode text as subword token ids using a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import os
import re
import string
from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from metrolens.llm.arrays import lengths_to_offsets, concat_ranges
from metrolens.llm.tasks import release_memory
from metrolens.llm.words import WordSpans

DEFAULT_VOCABULARY = "word_bpe_49k.json"
_REMEMBERED_IDS = 8_000_000
_WORD_SLOT_BITS = 20
_STEM_SLOT_BITS = 22
_TEXTS_PER_CALL = 4096
_WHITE_SPACE_PROBE = " One  two,\tthree's\n\n4 (5) .\r\nsix "
# A plain word is a run of ASCII or Latin-1 letters with optional trailing punctuation.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PUNCTUATION = string.punctuation


@dataclass(frozen=True)
class Vocabulary:
    """A vocabulary broadcast to the executors. Its size depends only on the file, not on the corpus."""

    size: int
    _shipped: Broadcast

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> Vocabulary:
        """Load the vocabulary on the driver and broadcast it. The default file is read from ``TOKENIZER_DIR``."""
        tokenizer = Tokenizer.from_file(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return cls(
            tokenizer.get_vocab_size(),
            spark.sparkContext.broadcast({"definition": tokenizer.to_str()}),
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, without special tokens, and the offsets delimiting each text."""
        # Workers reuse broadcast values across tasks, so storing the encoder here preserves its word cache.
        worker_state = self._shipped.value
        if "encoder" not in worker_state:
            release_memory()
            worker_state["encoder"] = _Encoder(worker_state["definition"])
        return worker_state["encoder"].encode(texts)


class _StemEncoder:
    """Encodes lowercase stems directly with the tokenizer's model, as they need no normalisation or pre-tokenization.

    This is several times faster than the full pipeline. End-of-word tokens mark the boundaries between stems.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._model = tokenizer.model
        # The byte-level model represents each byte as one character.
        [(alphabet, _)] = pre_tokenizers.ByteLevel(
            add_prefix_space=False, use_regex=False
        ).pre_tokenize_str(_LETTERS)
        self._characters = np.full(256, ord(" "), "<u2")
        self._characters[list(_LETTERS.encode())] = list(map(ord, alphabet))
        suffix = self._model.end_of_word_suffix
        self._word_ends = np.array(
            [
                id_
                for token, id_ in tokenizer.get_vocab().items()
                if token.endswith(suffix)
            ]
        )

    @classmethod
    def fitting(cls, tokenizer: Tokenizer) -> _StemEncoder | None:
        """Return a stem encoder, or None if the tokenizer is incompatible.

        A compatible tokenizer encodes a plain word as its lowercase stem's ids followed by its punctuation's ids.
        """

        def encode_text(text: str) -> list[int]:
            return tokenizer.encode(text, add_special_tokens=False).ids

        if not getattr(tokenizer.model, "end_of_word_suffix", None):
            return None
        encoder = cls(tokenizer)
        stem_ids = encoder.encode([_LETTERS.lower()])[0].tolist()
        is_compatible = all(
            encode_text(_LETTERS + p) == stem_ids + encode_text(p)
            for p in ("", _PUNCTUATION, *_PUNCTUATION)
        )
        return encoder if is_compatible else None

    def encode(self, stems: list[str]) -> tuple[np.ndarray, np.ndarray]:
        mapped = (
            self._characters.take(np.frombuffer(" ".join(stems).encode(), np.uint8))
            .tobytes()
            .decode("utf-16-le")
        )
        tokens = chain.from_iterable(map(self._model.tokenize, mapped.split()))
        ids = np.fromiter(map(attrgetter("id"), tokens), np.uint32)
        return ids, np.append(0, np.flatnonzero(np.isin(ids, self._word_ends)) + 1)


def _split_stems_and_punctuation(words: pa.Array) -> pa.Array:
    """Rewrite each plain word as its lowercase stem, a space and its punctuation. Other words are unchanged."""
    is_plain = pc.match_substring_regex(
        words, f"^[{_LETTERS}]+[{re.escape(_PUNCTUATION)}]*$"
    )
    stems = pc.utf8_lower(pc.ascii_rtrim(words, _PUNCTUATION))
    punctuation = pc.utf8_ltrim(words, _LETTERS)
    return pc.if_else(
        is_plain, pc.binary_join_element_wise(stems, punctuation, " "), words
    )


class _WordCache:
    """A direct-mapped cache of token ids for recently seen words, with constant-time lookup and insertion.

    A word's hash selects its slot, evicting any previous entry. Each slot stores the hash and a location, which packs
    the start offset and length of the word's ids into the high and low halves of a 64-bit integer.
    """

    def __init__(self, slot_bits: int, id_dtype: np.dtype):
        self._shift = 64 - slot_bits
        self._slots = np.zeros((1 << slot_bits, 2), np.int64)
        self._ids, self._used = np.empty(0, id_dtype), 0

    def encode(
        self,
        texts: pa.Array,
        encode_words: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]],
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the texts' token ids and offsets. Cache misses are deduplicated and passed to ``encode_words``."""
        if self._used > _REMEMBERED_IDS:
            self._slots[:], self._used = 0, 0
        words = WordSpans.of(texts)
        hashes = words.hashes()
        slots = (hashes >> self._shift).view(np.int64)
        hashes = hashes.view(np.int64)
        cached_hashes, locations = self._slots.take(slots, axis=0).T
        misses = np.flatnonzero((cached_hashes != hashes) | (locations == 0))
        new_hashes, inverse = np.unique(hashes[misses], return_inverse=True)
        new_indices = np.empty(len(new_hashes), np.int64)
        new_indices[inverse] = misses
        inserted = self._add(*encode_words(words.take(new_indices)))
        self._slots[slots[new_indices]], locations[misses] = (
            np.column_stack([new_hashes, inserted]),
            inserted[inverse],
        )
        lengths = locations & 0xFFFFFFFF
        return (
            self._ids.take(concat_ranges(locations >> 32, lengths)),
            lengths_to_offsets(lengths)[words.bounds],
        )

    def _add(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        start, self._used = self._used, self._used + len(ids)
        if self._used > len(self._ids):
            self._ids = np.resize(self._ids, self._used * 5 // 4)
        self._ids[start : self._used] = ids
        return (start + offsets[:-1]) << 32 | np.diff(offsets)


class _Encoder:
    """Encodes texts, caching ids per word if the tokenizer drops whitespace and so encodes words independently.

    When the tokenizer allows it, "Word", "word" and "word," share one cached stem.
    """

    def __init__(self, definition: str):
        # Disable tokenizer parallelism because each Spark task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        text_ids, word_ids = (
            self._encode_each(texts)[0]
            for texts in ([_WHITE_SPACE_PROBE], _WHITE_SPACE_PROBE.split())
        )
        self._drops_white_space = np.array_equal(text_ids, word_ids)
        self._stems = _StemEncoder.fitting(self._tokenizer)
        id_dtype = np.min_scalar_type(max(self._tokenizer.get_vocab().values()))
        self._known_words = _WordCache(_WORD_SLOT_BITS, id_dtype)
        self._known_stems = _WordCache(_STEM_SLOT_BITS, id_dtype)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not self._drops_white_space:
            return self._encode_each(texts.fill_null("").to_pylist())
        ids, offsets = self._known_words.encode(texts, self._encode_by_stem)
        return ids.astype(np.uint32), offsets

    def _encode_by_stem(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return self._known_stems.encode(
            _split_stems_and_punctuation(words) if self._stems else words,
            self._encode_words,
        )

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not self._stems:
            return self._encode_each(words.to_pylist())
        is_stem = pc.match_substring_regex(words, f"^[{_LETTERS.lower()}]+$").to_numpy(
            zero_copy_only=False
        )
        stem_ids, stem_offsets = self._stems.encode(
            words.filter(is_stem).to_numpy(zero_copy_only=False).tolist()
        )
        other_ids, other_offsets = self._encode_each(words.filter(~is_stem).to_pylist())
        starts, lengths = np.empty((2, len(words)), np.int64)
        starts[is_stem], starts[~is_stem] = stem_offsets[:-1], other_offsets[:-1] + len(
            stem_ids
        )
        lengths[is_stem], lengths[~is_stem] = np.diff(stem_offsets), np.diff(
            other_offsets
        )
        return np.concatenate([stem_ids, other_ids])[
            concat_ranges(starts, lengths)
        ], lengths_to_offsets(lengths)

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        batches = (
            texts[start : start + _TEXTS_PER_CALL]
            for start in range(0, len(texts), _TEXTS_PER_CALL)
        )
        rows = [
            row.ids
            for batch in batches
            for row in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
        ]
        return np.fromiter(chain.from_iterable(rows), np.uint32), lengths_to_offsets(
            np.fromiter(map(len, rows), np.int64)
        )


def append_end_token(
    ids: np.ndarray, offsets: np.ndarray, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Append ``end_id`` to each text and return the updated token ids and offsets."""
    return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
