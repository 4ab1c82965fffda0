"""Pack examples into training sequences using vector bin packing.

Each piece consumes three resources: tokens, one segment and loss tokens. Sequences are filled one at a time by greedily
picking the piece whose demand vector has the largest dot product with the remaining capacity (Panigrahy, Talwar, Uyeda
and Wieder, "Heuristics for vector bin packing", 2011). Each partition is packed independently from a bounded pool, so
no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import astuple, dataclass
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from metrolens.llm.subwords import Vocabulary, append_end_token
from metrolens.llm.tasks import Batches, slices

_POOL_PIECES = 2048
_SEQUENCES_PER_BATCH = 512
_SEQUENCES_PER_TASK = 1 << 33
_INTEGER_COLUMNS = (
    "sequence_id",
    "offset",
    "doc_id",
    "start",
    "length",
    "loss_tokens",
    "doc_tokens",
)
_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in _INTEGER_COLUMNS), ("ids", pa.binary())]
)


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for a single sequence."""

    tokens: int = 2048
    segments: int = 128
    loss_tokens: int = 2048

    def __post_init__(self) -> None:
        if min(astuple(self)) < 1:
            raise ValueError("every limit must be at least 1")


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    length: int
    loss_tokens: int
    doc_tokens: int
    ids: bytes


def pack(
    examples: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    *,
    prompt: str | None = None,
    end_id: int = 1,
    vocabulary_path: str | None = None,
) -> DataFrame:
    """Pack examples and return one row per piece, with its ``sequence_id``, ``offset`` and the ``Piece`` fields.

    An example consists of the token ids of the optional ``prompt`` column, then those of ``text``, then ``end_id``.
    Prompt tokens are masked from the loss, so only the last ``loss_tokens`` tokens of a piece contribute to it. An
    example is split only if it cannot fit in an empty sequence. ``ids`` holds little-endian unsigned 32-bit integers.
    Sequence ids are unique but not consecutive.

    A null or empty text encodes to just ``end_id``, and a null prompt is treated as empty. Rows are not deduplicated,
    and a null ``doc_id`` passes through. Ties between pieces go to the earlier one. Empty input returns no rows. Texts
    are never truncated, and other columns are ignored regardless of their names.
    """
    vocabulary = Vocabulary.load(examples.sparkSession, vocabulary_path)

    def iter_pieces(batches: Batches) -> Iterator[Piece]:
        for batch in slices(slices(batches, "prompt")):
            prompt_ids, prompt_offsets = vocabulary.encode(batch["prompt"])
            ids, offsets = append_end_token(*vocabulary.encode(batch["text"]), end_id)
            rows = zip(
                batch["doc_id"].to_pylist(),
                np.split(prompt_ids, prompt_offsets[1:]),
                np.split(ids, offsets[1:]),
            )
            for doc_id, prefix, target in rows:
                yield from _split_example(
                    doc_id,
                    np.concatenate([prefix, target]).astype("<u4"),
                    len(prefix),
                    limits,
                )

    def pack_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        first_id = TaskContext.get().partitionId() * _SEQUENCES_PER_TASK
        sequences = enumerate(fill_sequences(iter_pieces(batches), limits), first_id)
        while chunk := list(islice(sequences, _SEQUENCES_PER_BATCH)):
            rows = [
                row
                for sequence_id, sequence in chunk
                for row in _iter_sequence_rows(sequence_id, sequence)
            ]
            yield pa.record_batch(
                [list(column) for column in zip(*rows)], schema=_SCHEMA
            )

    prompt_col = F.col(prompt) if prompt else F.lit("")
    input_df = examples.select(
        F.col("doc_id").cast("long"), "text", prompt_col.alias("prompt")
    )
    return input_df.mapInArrow(pack_partition, from_arrow_schema(_SCHEMA))


def fill_sequences(
    pieces: Iterable[Piece], limits: SequenceLimits
) -> Iterator[list[Piece]]:
    """Greedily pack pieces into sequences, refilling the pool after each one to keep many candidates available."""
    pending = iter(pieces)
    capacity = np.array(astuple(limits), float)
    pool: list[Piece | None] = [None] * _POOL_PIECES
    demands = np.zeros((3, _POOL_PIECES))
    free_slots: Iterable[int] = range(_POOL_PIECES)
    while True:
        for slot, piece in zip(free_slots, pending):
            pool[slot], demands[:, slot] = piece, (piece.length, 1, piece.loss_tokens)
        if not demands[1].any():
            return
        # Normalise demand and remaining capacity by the limits, and weight each resource by the pool's total demand.
        weights = demands.sum(axis=1) / capacity**3
        remaining, free_slots = capacity.copy(), []
        while remaining.all():
            scores = ((remaining * weights) @ demands) * (
                (demands[0] <= remaining[0]) & (demands[2] <= remaining[2])
            )
            best_slot = scores.argmax()
            if not scores[best_slot]:
                break
            remaining -= demands[:, best_slot]
            demands[:, best_slot] = 0
            free_slots.append(best_slot)
        yield [pool[slot] for slot in free_slots]


def _split_example(
    doc_id: int | None, ids: np.ndarray, prompt_tokens: int, limits: SequenceLimits
) -> Iterator[Piece]:
    start = 0
    while start < len(ids):
        loss_start = max(start, prompt_tokens)
        end = min(len(ids), start + limits.tokens, loss_start + limits.loss_tokens)
        yield Piece(
            doc_id,
            start,
            end - start,
            max(end - loss_start, 0),
            len(ids),
            ids[start:end].tobytes(),
        )
        start = end


def _iter_sequence_rows(sequence_id: int, sequence: list[Piece]) -> Iterator[tuple]:
    offset = 0
    for piece in sequence:
        yield sequence_id, offset, *piece
        offset += piece.length
