"""Detect personal data (PII) using weak supervision (Ratner et al., "Data programming", 2016).

Email addresses, IPv4 addresses, card numbers and international phone numbers are identified by format alone. Labelers
vote on the remaining, ambiguous candidates. Expectation-maximisation estimates each labeler's reliability from their
agreement across the corpus. The resulting soft labels train a span classifier, which also uses hint features that no
labeler sees.

Candidates with the same votes and hints are equivalent in both steps, so the corpus is aggregated into a single
fixed-size count table.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from metrolens.llm.pii_labelers import (
    CERTAIN_RULES,
    AMBIGUOUS_RULES,
    LABELERS,
    Candidate,
    find_candidates,
)
from metrolens.llm.tasks import Batches, sum_partition_arrays

KINDS = tuple(dict.fromkeys(rule.kind for rule in (*CERTAIN_RULES, *AMBIGUOUS_RULES)))
_NUM_HINTS = 3
# A candidate's profile: the index of the matching rule, each labeler's vote shifted to 0..2, and its binary hints.
PROFILE_SHAPE = (len(AMBIGUOUS_RULES), *[3] * len(LABELERS), *[2] * _NUM_HINTS)
# The patterns are broad, so a candidate is rarely PII when every labeler abstains.
_NO_VOTE_PROBABILITY = 0.1
_PRIOR_VOTES = 50
_SPANS_TYPE = pa.list_(
    pa.struct(
        dict(
            kind=pa.string(),
            start=pa.int64(),
            end=pa.int64(),
            certain=pa.bool_(),
            probability=pa.float64(),
        )
    )
)


class Span(NamedTuple):
    """A detected PII span. Offsets are in code points, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int
    certain: bool = True
    probability: float = 1.0


@dataclass(frozen=True)
class SpanModel:
    """Estimated labeler reliabilities and the classifier's PII probability for every profile."""

    reliabilities: dict[str, float]
    probabilities: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame) -> SpanModel:
        """Fit the model on all candidates in ``docs``. If there are none, reliabilities stay at their priors."""

        def count_profiles(batches: Batches) -> np.ndarray:
            counts = np.zeros(math.prod(PROFILE_SHAPE), np.int64)
            for batch in batches:
                for _, _, candidates in _scan_texts(batch["text"]):
                    np.add.at(counts, [profile for _, profile in candidates], 1)
            return counts

        return cls.from_counts(
            sum_partition_arrays(
                docs.select("text"), count_profiles, math.prod(PROFILE_SHAPE)
            )
        )

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> SpanModel:
        profiles = np.indices(PROFILE_SHAPE).reshape(len(PROFILE_SHAPE), -1).T
        votes = profiles[:, 1:-_NUM_HINTS] - 1
        observed = counts > 0
        reliabilities, labels = estimate_reliabilities(
            votes[observed], counts[observed]
        )
        rule_one_hot = np.eye(len(AMBIGUOUS_RULES))[profiles[:, 0]]
        hints = profiles[:, -_NUM_HINTS:]
        features = np.column_stack([votes, ~votes.any(axis=1), rule_one_hot, hints])
        prior_weights = np.zeros(features.shape[1])
        prior_weights[: len(LABELERS) + 1] = _logit(
            np.append(reliabilities, _NO_VOTE_PROBABILITY)
        )
        weights = _logistic_regression(
            features[observed], labels, counts[observed], prior_weights
        )
        names = (labeler.name for labeler in LABELERS)
        return cls(
            dict(zip(names, reliabilities.tolist())),
            _sigmoid(features @ weights).astype(np.float32),
        )

    def spans(self, texts: pa.Array) -> Iterator[tuple[int, list[Span]]]:
        """Yield row indices with spans sorted by start and kind, keeping the most probable of overlapping candidates."""
        for row, spans, candidates in _scan_texts(texts):
            covered = set()
            for candidate, profile in sorted(
                candidates, key=lambda pair: -self.probabilities[pair[1]]
            ):
                probability = float(self.probabilities[profile])
                if probability > 0.5 and covered.isdisjoint(
                    range(candidate.start, candidate.end)
                ):
                    covered.update(range(candidate.start, candidate.end))
                    spans.append(
                        Span(
                            candidate.rule.kind,
                            candidate.start,
                            candidate.end,
                            False,
                            probability,
                        )
                    )
            yield row, sorted(
                spans, key=lambda span: (span.start, KINDS.index(span.kind))
            )


def find_personal_data(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans``, an array of structs with the ``Span`` fields.

    If no model is given, one is fitted on ``docs``. Certain spans are always reported, even when two kinds overlap,
    and ambiguous spans never overlap them. Spans with the same start are ordered by ``KINDS``. A null or empty text has
    no spans. Duplicate rows get identical results, a null ``doc_id`` passes through, and empty input returns no rows.
    Texts are never truncated, and other columns are ignored regardless of their names.
    """
    model = model or SpanModel.fit(docs)

    def detect_spans(texts: pa.Array) -> pa.Array:
        spans_by_row = dict(model.spans(texts))
        return pa.array(
            [spans_by_row.get(row, []) for row in range(len(texts))], _SPANS_TYPE
        )

    spans_udf = F.arrow_udf(detect_spans, from_arrow_type(_SPANS_TYPE))
    return docs.select("doc_id", spans_udf("text").alias("spans"))


def redact_personal_data(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Replace each span detected by ``find_personal_data`` with a placeholder for its kind, such as ``[EMAIL]``.

    All rows and columns are preserved. Overlapping spans are merged and take the kind of the first. A null text stays
    null.
    """
    model = model or SpanModel.fit(docs)

    def redact_batch(texts: pa.Array) -> pa.Array:
        redacted = {
            row: _redact_spans(texts[row].as_py(), spans)
            for row, spans in model.spans(texts)
            if spans
        }
        mask = np.isin(np.arange(len(texts)), list(redacted))
        return pc.replace_with_mask(
            texts, mask, pa.array(redacted.values(), texts.type)
        )

    return docs.withColumn("text", F.arrow_udf(redact_batch, "string")("text"))


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray, steps: int = 100
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeler's accuracy when it does not abstain, and the PII probability for each row of votes.

    Assumes that labelers make independent errors and are no worse than chance.
    """
    prior = reliabilities = np.array([labeler.trust for labeler in LABELERS])
    for _ in range(steps):
        posterior = _sigmoid(votes @ _logit(reliabilities))
        correct = (counts * posterior) @ (votes > 0) + (counts * (1 - posterior)) @ (
            votes < 0
        )
        reliabilities = np.clip(
            (correct + _PRIOR_VOTES * prior) / (counts @ (votes != 0) + _PRIOR_VOTES),
            0.55,
            0.995,
        )
    return reliabilities, np.where(
        votes.any(axis=1), _sigmoid(votes @ _logit(reliabilities)), _NO_VOTE_PROBABILITY
    )


def _logistic_regression(
    features: np.ndarray, labels: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit soft labels with Newton's method. An L2 penalty keeps weights unconstrained by the data at their prior."""
    weights = prior.copy()
    for _ in range(30):
        predicted = _sigmoid(features @ weights)
        gradient = features.T @ (counts * (predicted - labels)) + weights - prior
        hessian = (
            features.T * (counts * predicted * (1 - predicted))
        ) @ features + np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1.0, np.abs(step).max())
    return weights


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-values))


def _logit(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))


def _scan_texts(
    texts: pa.Array,
) -> Iterator[tuple[int, list[Span], list[tuple[Candidate, int]]]]:
    """Yield the index, certain spans and (candidate, profile) pairs of each row matching any pattern, in row order."""
    # Prefilter with Arrow's linear-time regex engine so that Python only searches the few matching texts.
    patterns_by_row = defaultdict(set)
    for pattern in (
        *(rule.trigger for rule in CERTAIN_RULES),
        *(rule.pattern for rule in AMBIGUOUS_RULES),
    ):
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, pattern)
        ).to_pylist():
            patterns_by_row[row].add(pattern)
    for row, patterns in sorted(patterns_by_row.items()):
        text = texts[row].as_py()
        certain = [
            Span(rule.kind, *bounds)
            for rule in CERTAIN_RULES
            if rule.trigger in patterns
            for bounds in rule.find(text)
        ]
        covered = {
            position for span in certain for position in range(span.start, span.end)
        }
        rule_indices = (
            index
            for index, rule in enumerate(AMBIGUOUS_RULES)
            if rule.pattern in patterns
        )
        candidates = (
            candidate
            for index in rule_indices
            for candidate in find_candidates(index, text)
        )
        eligible = (
            candidate
            for candidate in candidates
            if covered.isdisjoint(range(candidate.start, candidate.end))
        )
        yield row, certain, [
            (candidate, _encode_profile(candidate, bool(certain)))
            for candidate in eligible
        ]


def _encode_profile(candidate: Candidate, has_certain_spans: bool) -> int:
    is_assigned = candidate.before.rstrip(" \"'").endswith((":", "="))
    is_quoted = candidate.before.endswith(("'", '"')) and candidate.after.startswith(
        candidate.before[-1]
    )
    votes = (labeler.vote(candidate) + 1 for labeler in LABELERS)
    return np.ravel_multi_index(
        (candidate.source, *votes, is_assigned, is_quoted, has_certain_spans),
        PROFILE_SHAPE,
    )


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
