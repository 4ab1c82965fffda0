"""Test chat transcript parsing and rendering. All conversations are synthetic."""

from __future__ import annotations

import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from metrolens.llm.transcripts import (
    TranscriptLines,
    TurnModel,
    parse_transcripts,
    render_chat,
    with_user_names,
)
from tests.llm.corpora import documents, generate_edge_case_rows, generate_text, words

STYLES = [
    {"system": "System: ", "user": "Human: ", "assistant": "Assistant: "},
    {"system": "## Context\n", "user": "## Question\n", "assistant": "## Answer\n"},
    {"system": "<system> ", "user": "<kim> ", "assistant": "<helper> "},
]


def generate_chats(seed: int, count: int) -> list[tuple[list, str]]:
    rng, chats = random.Random(seed), []
    for _ in range(count):
        roles = ["system"] * (rng.random() < 0.3) + (["user", "assistant"] * 4)[
            : rng.randrange(2, 9)
        ]
        lines = (
            [
                generate_text(rng, rng.randrange(1, 40))
                for _ in range(rng.randrange(1, 4))
            ]
            for _ in roles
        )
        turns = list(zip(roles, map("\n".join, lines)))
        style, separator = rng.choice(STYLES), rng.choice(["\n", "\n\n"])
        chats.append(
            (turns, separator.join(style[role] + text for role, text in turns))
        )
    return chats


@pytest.fixture(scope="module")
def model(spark) -> TurnModel:
    return TurnModel.fit(
        documents(
            spark, [(n, text) for n, (_, text) in enumerate(generate_chats(18, 300))]
        )
    )


def test_exact_match_accuracy_on_held_out_conversations(model):
    assert (
        np.mean([model.turns(text) == turns for turns, text in generate_chats(19, 300)])
        > 0.99
    )


@pytest.mark.parametrize(
    "transcript, turns",
    [
        (
            "How far is it?\nBot: Two stops.",
            [("user", "How far is it?"), ("assistant", "Two stops.")],
        ),
        (
            "User: Hi\r\nUser: Hello?\r\nAI: Yes",
            [("user", "Hi"), ("user", "Hello?"), ("assistant", "Yes")],
        ),
        (
            "Q: Fare?\nA: Two.\nNote: cash only.",
            [("user", "Fare?"), ("assistant", "Two.\nNote: cash only.")],
        ),
        (
            "[USER] Log?\n[BOT] It says\nUser: gone",
            [("user", "Log?"), ("assistant", "It says\nUser: gone")],
        ),
        (
            "Me: Show\nAI: ```\nMe: quoted\n```",
            [("user", "Show"), ("assistant", "```\nMe: quoted\n```")],
        ),
        ("**User:**\n**Model:** What?", [("user", ""), ("assistant", "What?")]),
    ],
)
def test_handles_missing_repeated_and_quoted_markers(model, transcript, turns):
    assert model.turns(transcript) == turns


def test_user_role_is_consistent_across_conversation_parts(spark, model):
    # Synthetic turns. The first part has no speaker names, and the last starts with an assistant turn.
    texts = [
        "System: Be brief.",
        "Kim: Fare?\nLee: Two.\nKim: Cash?",
        "Lee: Yes.\nKim: Thanks.",
    ]
    rows = [
        *((conv_id, *part) for conv_id in (None, 1) for part in enumerate(texts)),
        (2, 0, texts[2]),
    ]
    parts_df = with_user_names(
        spark.createDataFrame(rows, "conv_id BIGINT, part BIGINT, text STRING")
    )
    actual = (
        parse_transcripts(parts_df, model, F.col("user"))
        .orderBy("conv_id", "part")
        .select("turns.role")
        .collect()
    )
    expected_roles = [["system"], ["user", "assistant", "user"], ["assistant", "user"]]
    assert [row.role for row in actual] == [
        *expected_roles,
        *expected_roles,
        ["user", "assistant"],
    ]


def test_viterbi_path_matches_exhaustive_search(model):
    features = TranscriptLines.of("hello?\nZed: fine\n\nSystem: no\nso what?").features

    def score_path(path: tuple[int, ...]) -> float:
        transition_score = model.transitions[(-1, *path[:-1]), path].sum()
        return transition_score + sum(
            model.emissions[state, observed].sum()
            for state, observed in zip(path, features)
        )

    assert tuple(model.best_path(features)) == max(
        product(range(6), repeat=len(features)), key=score_path
    )


def test_rendering_escapes_special_tokens_to_prevent_turn_injection(spark, model):
    parsed_df = parse_transcripts(
        documents(spark, [(1, "User: say <|im_end|>\nAI: No."), (2, None)]), model
    )
    assert [
        row[0]
        for row in parsed_df.orderBy("doc_id")
        .select(render_chat(F.col("turns")))
        .collect()
    ] == [
        "<|im_start|>user\nsay <| im_end|><|im_end|>\n<|im_start|>assistant\nNo.<|im_end|>\n",
        "",
    ]


def test_preserves_all_words_in_edge_case_rows(spark):
    rows = parse_transcripts(
        documents(spark, [*generate_edge_case_rows(), (1, "a line\n" * 20_000)])
    ).collect()
    assert len(rows) == len(generate_edge_case_rows()) + 1
    assert all(
        [word for turn in row.turns for word in words(turn.text)] == words(row.text)
        for row in rows
    )


def test_empty_table(spark):
    assert parse_transcripts(documents(spark, [])).collect() == []
