"""Word tokenisation and hashing, for Spark columns and for Arrow arrays inside a task."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from metrolens.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
    to_binary,
    to_list_array,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Join key for matching results back to a document's text.
KEY_COLUMNS = ["key_id", "key_text"]
KEY_FIELDS = "key_id BIGINT, key_text INT"

_LONG_WORD_BYTES = 48
_EIGHT_SPACES = np.full(8, ord(" "), np.uint8)
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def document_key() -> list[Column]:
    """Build ``KEY_COLUMNS``, which identify a text even if ``doc_id`` is null or non-unique. Equal rows share a key."""
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")).alias(
            KEY_COLUMNS[0]
        ),
        F.hash("text").alias(KEY_COLUMNS[1]),
    ]


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def split_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. In an array function Spark would recompute it per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def hash_words(words: pa.Array) -> np.ndarray:
    word_bytes = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )


@dataclass(frozen=True)
class Words:
    """The words of several texts in one flat array. Text ``i`` is ``flat[bounds[i] : bounds[i + 1]]``."""

    flat: pa.Array
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, lower: bool = False) -> Words:
        """Split the texts on whitespace, optionally lowercasing ASCII letters first."""
        texts = pc.fill_null(texts, "")
        tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
        is_word = pc.binary_length(tokens.values).to_numpy() > 0
        return cls(
            tokens.values.filter(is_word),
            lengths_to_offsets(is_word)[tokens.offsets.to_numpy()],
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words and return their indices and the vocabulary."""
        encoded = self.flat.dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def hashes(self) -> np.ndarray:
        word_ids, vocabulary = self.numbered()
        return hash_words(vocabulary)[word_ids]

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start offset of every sliding window of ``width`` words that fits within one text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))

    def slices(self, starts: np.ndarray, lengths: np.ndarray) -> Words:
        return Words(
            self.flat.take(concat_ranges(starts, lengths)), lengths_to_offsets(lengths)
        )

    def where(self, mask: np.ndarray) -> Words:
        return Words(self.flat.filter(mask), lengths_to_offsets(mask)[self.bounds])

    def joined(self) -> pa.Array:
        """Join each text's words with single spaces."""
        return pc.binary_join(
            to_list_array(self.flat.cast(pa.string()), self.bounds), " "
        )


@dataclass(frozen=True)
class WordSpans:
    """The same tokens as ``Words``, as byte spans of the texts. Hashing them in place is much faster than copying."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> WordSpans:
        _, offsets, values = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", " "
        ).buffers()
        offsets = np.frombuffer(offsets, np.int32, len(texts) + 1)
        data = np.concatenate(
            [
                _EIGHT_SPACES[:1],
                np.frombuffer(values, np.uint8, offsets[-1]),
                _EIGHT_SPACES,
            ]
        )
        is_whitespace = (data == 0x20) | (data - 0x09 <= 0x0D - 0x09)
        boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1])
        starts = boundaries[::2].copy()
        return cls(
            data[1:], starts, boundaries[1::2] - starts, starts.searchsorted(offsets)
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of every word, reading eight bytes at a time."""
        # The XOR maps spaces to zero. Words contain no spaces, so zero-padding a word's last chunk is unambiguous.
        chunks = np.ndarray(len(self.data) - 7, "<u8", self.data ^ 0x20, strides=1)
        hashes = splitmix64(
            chunks[self.starts] & _PREFIX_BYTE_MASKS.take(self.lengths, mode="clip")
        )
        pending = np.flatnonzero(self.lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining_bytes = self.lengths[pending] - offset
            next_chunks = chunks[
                self.starts[pending] + offset
            ] & _PREFIX_BYTE_MASKS.take(remaining_bytes, mode="clip")
            hashes[pending] = splitmix64(hashes[pending] + next_chunks)
            pending = pending[remaining_bytes > 8]
        long_words = zip(self.starts[pending], self.lengths[pending])
        hashes[pending] = [
            xxhash.xxh3_64_intdigest(self.data[start : start + length])
            for start, length in long_words
        ]
        return hashes

    def take(self, indices: np.ndarray) -> pa.Array:
        lengths = self.lengths[indices]
        return to_binary(
            self.data[concat_ranges(self.starts[indices], lengths)],
            lengths_to_offsets(lengths),
        ).cast(pa.string())
