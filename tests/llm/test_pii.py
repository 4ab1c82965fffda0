"""Test PII detection and redaction. All names, numbers, addresses and credentials here are synthetic."""

from __future__ import annotations

import hashlib
import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from metrolens.llm import queries
from metrolens.llm.pii import (
    PROFILE_SHAPE,
    SpanModel,
    estimate_reliabilities,
    find_personal_data,
    redact_personal_data,
)
from metrolens.llm.pii_labelers import LABELERS
from tests.llm.corpora import (
    collect_sorted,
    documents,
    sort_rows,
    generate_edge_case_rows,
    generate_text,
)

PII_CASES = {
    "write to ann.lee+x@mail.example.org today": "write to [EMAIL] today",
    "contact: ann [at] gmail [dot] com": "contact: [EMAIL]",
    "😀 from 192.0.2.44.": "😀 from [IP].",
    "from 2001:db8::8a2e:370:7334 again": "from [IP] again",
    "paid with 4111 1111 1111 1111": "paid with [CARD]",
    "my card 4532 7153 3790 1240": "my card [CARD]",
    "ring +1 (202) 555-0143": "ring [PHONE]",
    "call (202) 555-0143 now": "call [PHONE] now",
    "SSN 219-09-9999": "SSN [NATIONAL_ID]",
    "to GB82 WEST 1234 5698 7654 32, thanks": "to [IBAN], thanks",
    'token = "9f8e7d6c5b4a39281706f5e4d3c2b1a098765432"': 'token = "[SECRET]"',
    "password: tr0ub4dor": "password: [SECRET]",
    "signed by Laura Quillfeather": "signed by [NAME]",
    "lives at 12 Quince Street": "lives at [ADDRESS]",
    "born on 1984-03-07": "born on [BIRTH_DATE]",
}
NON_PII_TEXTS = [
    "commit 9f8e7d6c5b4a39281706f5e4d3c2b1a098765432",
    "order 4532715337901240 has shipped",
    "version 300.1.2.3 came out on 2021-04-05 at 10:30:00",
    "Licensed under the Apache License, Version 2.0.",
    'password = "changeme123"',
    "a Donaudampfschifffahrtsgesellschaft key Donaudampfschifffahrtsgesellschaft",
    "between 1990-1995 2000 people came",
]


def certain_spans(text: str) -> list[tuple[str, int, int]]:
    def get_digits(match: str) -> list[int]:
        return [int(char) for char in match if char.isdigit()]

    def is_luhn_valid(match: str) -> bool:
        return (
            sum(get_digits(match)[::-2])
            + sum(sum(divmod(2 * digit, 10)) for digit in get_digits(match)[-2::-2])
        ) % 10 == 0

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda match: 12 <= len(get_digits(match)) <= 19 and is_luhn_valid(match),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 9 <= len(get_digits(match)) <= 15,
        ),
    }
    spans = [
        (kind, *m.span())
        for kind, (pattern, is_valid) in detectors.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_certain_spans_match_regex_reference():
    rng = random.Random(14)
    parts = [
        "a",
        "_",
        "@",
        "@b.c",
        ".",
        ".",
        "-",
        " ",
        "+",
        "(",
        "é",
        "7",
        "255",
        "0256",
        "1.2",
        "4111",
        "0000",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(20_000)]
    spans_by_row = dict(
        SpanModel.from_counts(np.zeros(math.prod(PROFILE_SHAPE))).spans(pa.array(texts))
    )
    expected = list(map(certain_spans, texts))
    assert {span[0] for spans in expected for span in spans} == {
        "email",
        "ip",
        "card",
        "phone",
    }
    assert [
        [span[:3] for span in spans_by_row.get(row, []) if span.certain]
        for row in range(len(texts))
    ] == expected


def test_model_fitted_on_one_corpus_redacts_another(spark):
    rng = random.Random(15)
    corpus = [
        (
            n,
            f"{generate_text(rng, 9)} {rng.choice([*PII_CASES, *NON_PII_TEXTS])} {generate_text(rng, 9)}",
        )
        for n in range(600)
    ]
    model = SpanModel.fit(documents(spark, corpus))
    redacted_df = redact_personal_data(
        documents(spark, list(enumerate([*PII_CASES, *NON_PII_TEXTS]))), model
    )
    assert [row.text for row in redacted_df.orderBy("doc_id").collect()] == [
        *PII_CASES.values(),
        *NON_PII_TEXTS,
    ]


def test_estimates_labeler_reliabilities_without_ground_truth():
    rng = np.random.default_rng(0)
    expected = np.array([0.6, 0.9, 0.7, 0.97, 0.8, 0.65])
    shape = (40_000, len(LABELERS))
    true_labels = rng.choice([-1, 1], (shape[0], 1))
    votes = np.where(rng.random(shape) < expected, true_labels, -true_labels) * (
        rng.random(shape) < 0.6
    )
    reliabilities, soft_labels = estimate_reliabilities(votes, np.ones(shape[0]))
    assert reliabilities == pytest.approx(expected, abs=0.02)
    assert ((soft_labels > 0.5) == (true_labels[:, 0] > 0)).mean() > (
        (votes.sum(axis=1) > 0) == (true_labels[:, 0] > 0)
    ).mean()


def test_edge_case_rows(spark):
    long_text = "1" * 100_000 + ".1.1.1 " + "x" * 100_000
    non_pii_rows = [*generate_edge_case_rows(), (1, long_text)]
    docs_df = documents(
        spark,
        [*non_pii_rows, (2, f"{long_text} a@b.c"), (3, "a@1.2.3.4"), (3, "a@1.2.3.4")],
    )
    redacted_df = redact_personal_data(docs_df)
    assert redacted_df.columns == docs_df.columns
    expected = [
        *non_pii_rows,
        (2, f"{long_text} [EMAIL]"),
        (3, "[EMAIL]"),
        (3, "[EMAIL]"),
    ]
    assert collect_sorted(redacted_df, "doc_id", "text") == sort_rows(expected)
    overlapping_spans = find_personal_data(docs_df).where("doc_id = 3").first().spans
    assert [span[:3] for span in overlapping_spans] == [("email", 0, 9), ("ip", 2, 9)]


def test_empty_table(spark):
    assert find_personal_data(documents(spark, [])).collect() == []


def test_sample_corpus(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    rows = (
        queries.personal_data(spark, data_dir)
        .join(queries.read_table(spark, data_dir), "doc_id", "right")
        .collect()
    )
    for row in rows:
        spans = certain_spans(row.text)
        serialized_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        ]
        secret_spans = [
            f"secret:{m.start(1)}:{m.end(1)}"
            for m in re.finditer(r'token = "(\w+)"', row.text)
        ]
        assert {*serialized_spans, *secret_spans} <= set(row.spans.split(","))
        assert re.search("[0-9]", row.text) or not row.spans
