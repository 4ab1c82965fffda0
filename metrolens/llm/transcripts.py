"""Parse raw chat transcripts into turns, and render turns as training text.

A hidden Markov model labels each line of a transcript. The hidden state is the speaker's role and whether the line
starts a turn. The observation is the line's speaker marker, if any, and a few layout features. Viterbi decoding can
therefore infer roles when markers are missing or are personal names, and ignore markers that are only quoted. The model
starts from hand-set priors and is re-estimated from its own decoded paths, so it needs no labels.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from metrolens.llm.tasks import Batches, materialise, sum_partition_arrays

ROLES = ("system", "user", "assistant")
# Common speaker labels for each role.
SPEAKER_ALIASES = {
    "system": "context developer instructions sys system".split(),
    "user": "client customer human instruction me prompt q question user".split(),
    "assistant": "a agent ai answer assistant bot chatbot model response".split(),
}
_NAME = r"([^\W\d_][\w'-]{0,19}(?: [\w'-]{1,20})?)"
# Supported marker styles: heading, bold text, brackets, tag and plain label.
_MARKERS = [
    re.compile(pattern)
    for pattern in (
        rf"#{{1,6}} ?{_NAME}(?:: ?|\s*$)",
        rf"\*\*{_NAME}(?::\*\*|\*\*:) ?",
        rf"\[{_NAME}\]:?(?: |$)",
        rf"<\|?{_NAME}\|?> ?",
        rf"{_NAME}:(?: |$)",
    )
]
_ROLE_OF_SPEAKER = {
    name: ROLES.index(role) for role, names in SPEAKER_ALIASES.items() for name in names
}
# Marker feature values after the three roles: two named participants, an unrecognised label, and no marker.
_FIRST_PERSON, _STRAY, _UNMARKED = 3, 5, 6
# Cardinality of each feature: marker, follows a blank line, length bucket, ends with a question mark.
_FEATURE_SIZES = (7, 2, 4, 2)
_FEATURE_OFFSETS = np.cumsum([0, *_FEATURE_SIZES[:-1]])
# State 2r starts a turn of role r, and state 2r + 1 continues it. An extra transition row holds the start state.
_NUM_STATES = 2 * len(ROLES)
_PRIOR_LINES = 200
_TURNS_TYPE = pa.list_(pa.struct({"role": pa.string(), "text": pa.string()}))


class TranscriptLines(NamedTuple):
    """A transcript's lines with their marker end offsets and feature indices, plus its named participants."""

    texts: list[str]
    marker_ends: list[int]
    features: np.ndarray
    people: list[str]

    @classmethod
    def of(cls, transcript: str, user: str | None = None) -> TranscriptLines:
        """Extract per-line features. ``user`` is the user's name and defaults to the first named participant."""
        texts = re.split(r"\r?\n", transcript.strip())
        markers, in_code_block = [], False
        for text in texts:
            markers.append(
                None
                if in_code_block
                else next(filter(None, (style.match(text) for style in _MARKERS)), None)
            )
            in_code_block ^= text.count("```") % 2 == 1
        # Assume one marker style per transcript: the first line's, or else the one that matches the most role labels.
        style_counts = Counter()
        for marker in filter(None, markers):
            style_counts[marker.re] += marker[1].lower() in _ROLE_OF_SPEAKER
        style = (
            markers[0].re
            if markers[0]
            else max(style_counts, key=style_counts.get, default=None)
        )
        names = [
            marker[1].lower() if marker and marker.re is style else None
            for marker in markers
        ]
        # Without user or assistant labels, treat the two most frequent other names as the participants.
        has_roles = not set(names).isdisjoint(
            SPEAKER_ALIASES["user"] + SPEAKER_ALIASES["assistant"]
        )
        name_counts = Counter(
            name
            for name in names
            if name and name not in _ROLE_OF_SPEAKER and not has_roles
        )
        people = sorted(
            (name for name, _ in name_counts.most_common(2)), key=names.index
        )
        if user and not has_roles:
            people = [
                user.lower(),
                *(
                    name
                    for name, _ in name_counts.most_common(2)
                    if name != user.lower()
                ),
            ][:2]
        marker_ids = {
            **_ROLE_OF_SPEAKER,
            **{name: _FIRST_PERSON + index for index, name in enumerate(people)},
        }
        features = [
            (
                marker_ids.get(name, _STRAY if marker else _UNMARKED),
                not previous_text.strip(),
                sum(len(text.strip()) > length for length in (0, 40, 200)),
                text.rstrip().endswith("?"),
            )
            for text, previous_text, marker, name in zip(
                texts, ["", *texts], markers, names
            )
        ]
        return cls(
            texts,
            [marker.end() if marker else 0 for marker in markers],
            np.array(features) + _FEATURE_OFFSETS,
            people,
        )


@dataclass(frozen=True)
class TurnModel:
    """Hidden Markov model of speaker turns, stored as transition and emission log probabilities."""

    transitions: np.ndarray
    emissions: np.ndarray

    @classmethod
    def fit(
        cls, transcripts: DataFrame, passes: int = 2, user: Column | None = None
    ) -> TurnModel:
        """Fit on every row's ``text`` by Viterbi training: decode, count transitions and emissions, and repeat."""
        shape = (_NUM_STATES + 1, _NUM_STATES + sum(_FEATURE_SIZES))
        model = cls.from_counts(np.zeros(shape))
        train_df = transcripts.select("text", F.lit(user).cast("string").alias("user"))
        for _ in range(passes):

            def count_partition(
                batches: Batches, current_model: TurnModel = model
            ) -> np.ndarray:
                counts = np.zeros(shape, np.int64)
                for batch in batches:
                    for text, user_name in zip(
                        batch["text"].to_pylist(), batch["user"].to_pylist()
                    ):
                        if not _has_words(text):
                            continue
                        features = TranscriptLines.of(text, user_name).features
                        path = current_model.best_path(features)
                        np.add.at(counts, (np.append(_NUM_STATES, path[:-1]), path), 1)
                        np.add.at(counts, (path[:, None], _NUM_STATES + features), 1)
                return counts.ravel()

            model = cls.from_counts(
                sum_partition_arrays(
                    train_df, count_partition, shape[0] * shape[1]
                ).reshape(shape)
            )
        return model

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> TurnModel:
        """Build a model from a matrix with one row per state: transition counts followed by emission counts."""

        def estimate_log_probs(observed: np.ndarray, prior: np.ndarray) -> np.ndarray:
            # The prior's weight grows with the data, so a huge corpus in one style cannot rule out other styles.
            total = observed.sum(axis=1, keepdims=True)
            prior_weight = _PRIOR_LINES + total / 10
            return np.log(
                (observed + prior_weight * prior / prior.sum(axis=1, keepdims=True))
                / (total + prior_weight)
            )

        transition_prior, emission_priors = _prior_odds()
        emission_counts = np.split(
            counts[:_NUM_STATES, _NUM_STATES:], _FEATURE_OFFSETS[1:], axis=1
        )
        return cls(
            estimate_log_probs(counts[:, :_NUM_STATES], transition_prior),
            np.hstack(list(map(estimate_log_probs, emission_counts, emission_priors))),
        )

    def best_path(self, features: np.ndarray) -> np.ndarray:
        """Return the most likely state sequence using the Viterbi algorithm. Ties resolve to the lower state."""
        emission_scores = self.emissions.T[features].sum(axis=1)
        scores = self.transitions[_NUM_STATES] + emission_scores[0]
        backpointers = np.zeros(emission_scores.shape, np.int8)
        for line in range(1, len(emission_scores)):
            candidates = scores[:, None] + self.transitions[:_NUM_STATES]
            scores, backpointers[line] = candidates.max(axis=0) + emission_scores[
                line
            ], candidates.argmax(axis=0)
        path = [scores.argmax()]
        for previous_states in backpointers[:0:-1]:
            path.append(previous_states[path[-1]])
        return np.array(path[::-1], np.int64)

    def turns(
        self, transcript: str | None, user: str | None = None
    ) -> list[tuple[str, str]]:
        if not _has_words(transcript):
            return []
        lines = TranscriptLines.of(transcript, user)
        turns = []
        for text, marker_end, state in zip(
            lines.texts, lines.marker_ends, self.best_path(lines.features)
        ):
            role, is_continuation = divmod(state, 2)
            if is_continuation and turns and turns[-1][0] == role:
                turns[-1][1].append(text)
            else:
                turns.append((role, [text[marker_end:]]))
        return [(ROLES[role], "\n".join(texts).strip()) for role, texts in turns]


def parse_transcripts(
    transcripts: DataFrame, model: TurnModel | None = None, user: Column | None = None
) -> DataFrame:
    """Parse each row's ``text`` into a ``turns`` column of ``role`` and ``text`` structs, replacing any existing one.

    If no model is given, one is fitted on the input. Markers and surrounding whitespace are stripped from each turn. A
    null or blank transcript has no turns. Rows are parsed independently, so duplicate rows get identical results and
    nulls in other columns pass through. Empty input returns no rows. There is no limit on line count or line length.

    When speakers are labelled by name, ``user`` gives the user's name. If null, the first named participant is used.
    """
    model = model or TurnModel.fit(transcripts, user=user)

    def parse_turns(texts: pa.Array, users: pa.Array) -> pa.Array:
        return pa.array(
            list(map(model.turns, texts.to_pylist(), users.to_pylist())), _TURNS_TYPE
        )

    turns = F.arrow_udf(parse_turns, from_arrow_type(_TURNS_TYPE))(
        "text", F.lit(user).cast("string")
    )
    return transcripts.withColumn("turns", turns)


def with_user_names(parts: DataFrame) -> DataFrame:
    """Add the ``user`` column for ``parse_transcripts`` to multi-part conversations (``conv_id``, ``part``, ``text``).

    A later part may start with either speaker, so every part gets the first participant named in the whole
    conversation. The value is null if no speaker is labelled by name, and for single-part conversations, which do not
    need it. Null IDs are treated as one conversation. An existing ``user`` column is replaced; others pass through.
    """

    def get_first_speaker(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                next(iter(TranscriptLines.of(text or "").people), None)
                for text in texts.to_pylist()
            ],
            pa.string(),
        )

    # Wrap the join key in a struct to make the joins null-safe.
    keyed = parts.drop("user").select(
        F.struct("conv_id").alias("id"), F.struct("*").alias("row")
    )
    multi_part = keyed.join(
        keyed.groupBy("id").count().where("count > 1"), "id", "left_semi"
    )
    speakers = multi_part.select(
        "id",
        "row.part",
        F.arrow_udf(get_first_speaker, "string")("row.text").alias("user"),
    )
    users = speakers.groupBy("id").agg(
        F.min_by("user", F.when(F.col("user").isNotNull(), F.col("part"))).alias("user")
    )
    return keyed.join(materialise(users).rows, "id", "left").select("row.*", "user")


def render_chat(turns: Column) -> Column:
    """Render turns as ChatML. Delimiters inside a turn's text are escaped with a space to prevent injection."""

    def render_turn(turn: Column) -> Column:
        text = F.regexp_replace(turn["text"], r"<\|(im_start|im_end)\|>", "<| $1|>")
        return F.concat(
            F.lit("<|im_start|>"),
            turn["role"],
            F.lit("\n"),
            text,
            F.lit("<|im_end|>\n"),
        )

    return F.concat_ws("", F.transform(turns, render_turn))


def _has_words(text: str | None) -> bool:
    return bool(text) and not text.isspace()


def _prior_odds() -> tuple[np.ndarray, list[np.ndarray]]:
    """Return unnormalised transition and emission priors, assuming speakers alternate and most turns have a marker."""
    next_role_odds = [[1, 40, 2], [0.5, 2, 50], [0.5, 25, 1]]
    transitions = np.full((_NUM_STATES + 1, _NUM_STATES), 1e-9)
    transitions[:, 0::2] = [*np.repeat(next_role_odds, 2, axis=0), [10, 85, 5]]
    transitions[np.arange(_NUM_STATES), np.arange(_NUM_STATES) | 1] = 60

    def build_emission_prior(
        start_odds: list[list[float]], continuation_odds: list[list[float]]
    ) -> np.ndarray:
        prior = np.empty((_NUM_STATES, len(start_odds[0])))
        prior[0::2], prior[1::2] = start_odds, continuation_odds
        return prior

    marker_odds = [
        [90, 0.01, 0.01, 0.1, 0.1, 1, 2],
        [0.01, 70, 0.01, 20, 0.2, 3, 2],
        [0.01, 0.01, 70, 0.2, 20, 3, 2],
    ]
    return transitions, [
        build_emission_prior(marker_odds, [[0.02, 0.02, 0.02, 0.05, 0.05, 4, 95]]),
        build_emission_prior([[40, 60]], [[85, 15]]),
        build_emission_prior([[0.001, 30, 40, 30]], [[25, 20, 30, 25]]),
        build_emission_prior(
            [[95, 5], [60, 40], [92, 8]], [[97, 3], [80, 20], [95, 5]]
        ),
    ]
