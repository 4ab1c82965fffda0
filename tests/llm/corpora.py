"""Small synthetic corpora and edge-case rows that every operator must handle."""

from __future__ import annotations

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Row = tuple[int | None, str | None]

# Column names used by the operators, which could collide with input columns.
CLASHING_NAMES = """
    anchor cell col copies count group held_out ids items kept key_0 key_id key_text length n_words node prompt row
    sample size spans start target turns weight
""".split()
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER if lower else {})
    )


def generate_text(rng: random.Random, num_words: int, vocabulary: int = 5000) -> str:
    """Generate a text of synthetic words, with about 25% stop words."""

    def generate_word() -> str:
        if rng.random() < 0.25:
            return rng.choice(["the", "of", "and"])
        return "".join(
            "ba de fi go hu ka lé mo nü pi".split()[int(digit)]
            for digit in str(rng.randrange(vocabulary))
        )

    return " ".join(generate_word() for _ in range(num_words))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    tokens = text.split()
    for _ in range(num_edits):
        tokens[rng.randrange(len(tokens))] = f"edit{rng.randrange(10**9)}"
    return " ".join(tokens)


def generate_edge_case_rows(long_text_words: int = 60_000) -> list[Row]:
    """Generate rows covering nulls, blanks, whitespace variants, duplicate rows and IDs, and very long texts."""
    rng = random.Random(7)
    duplicate_text = generate_text(rng, 70)
    return [
        (-5, None),
        (-4, ""),
        (-3, " \t\n\x0b\x0c\r "),
        (-2, "One"),
        (-1, " ONE\ttwo\x0bthree still one\r\n\n𝔘nicode\x00 İ\x1c. "),
        (None, generate_text(rng, 60)),
        (None, generate_text(rng, 60)),
        (None, None),
        (10**6, duplicate_text),
        (10**6, duplicate_text),
        (10**6, generate_text(rng, 80)),
        (2**62, generate_text(rng, long_text_words)),
        (2**62 + 1, "x" * 300_000),
    ]


def documents(
    spark: SparkSession, rows: list[tuple], extra_fields: str = ""
) -> DataFrame:
    """Create a DataFrame of ``doc_id``, ``text`` and ``extra_fields``, plus columns to expose name collisions."""
    df = spark.createDataFrame(
        rows, f"doc_id BIGINT, text STRING{extra_fields and ', '}{extra_fields}"
    )
    return df.withColumns({name: F.lit("extra") for name in CLASHING_NAMES})


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows(map(tuple, df.select(*columns).collect()))


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=repr)
