"""Quality rules: a table of thresholds, compiled into one projection of built-in functions."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrolens.llm.words import WORD_PATTERN, bind, text_or_empty, split_words

REPEAT_WINDOW = 8

# The commonest function words of English, German, French and Spanish, a language to a line.
STOP_WORDS = frozenset("""
    a and are as at be by for from have in is it not of on that the this to was with
    als auf das dem den der des die ein eine für im in ist mit nicht sich und von zu
    au dans de des du en est et la le les par pas pour que qui sur un une
    al con de del el en es la las los no para por que se un una y
    """.split())

# What a rule can test: a count, and the count that it is divided by, if any.
MEASURES = {
    "words": ("n_words", None),
    "word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "letter_share": ("n_letters", "word_chars"),
    "capital_share": ("n_capitals", "n_letters"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "stutter_share": ("n_stutters", "n_words"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "bullet_line_share": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_share": ("n_ellipsis_lines", "n_lines"),
}


@dataclass(frozen=True)
class QualityRule:
    """A text of ``from_words`` words or more fails if its measure is below ``low`` or above ``high``."""

    name: str
    measure: str
    low: float = float("-inf")
    high: float = float("inf")
    from_words: int = 0

    def __post_init__(self) -> None:
        if self.measure not in MEASURES:
            raise ValueError(
                f"rule {self.name} tests {self.measure!r}, which is none of {', '.join(MEASURES)}"
            )
        if not self.low <= self.high:
            raise ValueError(
                f"rule {self.name} would reject every text, as its low is above its high"
            )

    def fails(self, counts: Column) -> Column:
        """A ratio over nothing is undefined, and fails no rule."""
        count, per = MEASURES[self.measure]
        value = F.try_divide(counts[count], counts[per]) if per else counts[count]
        return (counts["n_words"] >= self.from_words) & F.coalesce(
            ~value.between(self.low, self.high), F.lit(False)
        )


BASE_RULES = (
    QualityRule("too_short", "words", low=20),
    QualityRule("repeated_passages", "repeat_share", high=0.3),
)
RULES = (
    *BASE_RULES,
    QualityRule("odd_word_length", "word_length", low=2.5, high=12),
    QualityRule("symbols", "symbols_per_word", high=0.1),
    QualityRule("few_letters", "letter_share", low=0.6),
    QualityRule("shouting", "capital_share", high=0.5),
    QualityRule("no_stop_words", "stop_word_share", low=0.02, from_words=50),
    QualityRule("stutter", "stutter_share", high=0.3),
    QualityRule("duplicate_lines", "duplicate_line_share", high=0.5),
    QualityRule("bullet_lines", "bullet_line_share", high=0.9),
    QualityRule("ellipsis_lines", "ellipsis_line_share", high=0.5),
)


def assess_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Per row: ``doc_id``, the counts behind ``MEASURES``, its ``failed_rules`` and whether it is ``kept``.

    Each row is judged alone and on its whole text, so repeated rows get equal results, a null ``doc_id`` passes through
    and an empty table gives no rows. A null or empty text has counts of 0. A measure exactly at a threshold passes.
    Languages other than those of ``STOP_WORDS`` need their own ``stop_words``. Other columns are ignored, whatever
    their names.
    """
    return docs.select(
        "doc_id", F.inline(F.array(_assessment_column(rules, stop_words)))
    )


def filter_by_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """The rows that ``assess_quality`` keeps, with all their columns."""
    return docs.where(_assessment_column(rules, stop_words)["kept"])


def _assessment_column(
    rules: Sequence[QualityRule], stop_words: Collection[str]
) -> Column:
    def judged(counts: Column) -> Column:
        names = F.array(
            *(F.when(rule.fails(counts), rule.name) for rule in rules)
        ).cast("array<string>")
        failed = F.array_compact(names)
        return counts.withField("failed_rules", failed).withField(
            "kept", F.size(failed) == 0
        )

    text = text_or_empty()
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    parts = F.struct(split_words(text).alias("words"), lines.alias("lines"))
    return bind(
        bind(
            parts, lambda part: _counts(text, part["words"], part["lines"], stop_words)
        ),
        judged,
    )


def _counts(
    text: Column, words: Column, lines: Column, stop_words: Collection[str]
) -> Column:
    def characters(members: str) -> Column:
        return F.length(F.regexp_replace(text, f"[^{members}]+", ""))

    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": characters("#*$%&|<>"),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": F.size(lines),
        "n_letters": F.length(text)
        - F.length(F.regexp_replace(text, r"[\p{L}\p{M}]+", "")),
        "n_capitals": characters(r"\p{Lu}"),
        "n_stop_words": F.size(
            F.filter(words, lambda word: F.lower(word).isin(sorted(stop_words)))
        ),
        "n_stutters": F.size(
            F.filter(words, lambda word, at: word == F.get(words, at - 1))
        ),
        "n_bullet_lines": F.size(
            F.filter(lines, lambda line: line.rlike(r"^\s*+[-*•‣◦]\s"))
        ),
        "n_ellipsis_lines": F.size(
            F.filter(lines, lambda line: line.rlike(r"(\.\.\.|…)\s*+$"))
        ),
    }
    return F.struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _count_repeated_words(words: Column) -> Column:
    """Words in a window that occurs twice. Hashes clear most texts cheaply; the others are compared word for word."""

    def windows(values: Column, describe) -> Column:
        starts = F.sequence(F.lit(1), F.size(values) - (REPEAT_WINDOW - 1))
        return F.transform(
            starts, lambda start: describe(F.slice(values, start, REPEAT_WINDOW), start)
        )

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(window: Column, at: Column) -> Column:
            return window["text"].isin(
                F.get(ordered, at - 1)["text"], F.get(ordered, at + 1)["text"]
            )

        return F.sort_array(F.filter(ordered, has_twin)["start"])

    def covered(starts: Column) -> Column:
        added = F.transform(
            starts,
            lambda start, at: F.least(
                start - F.get(starts, at - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(added, F.lit(0), lambda total, more: total + more)

    hashes = F.transform(words, lambda word: F.xxhash64(word))
    hashed = bind(
        hashes, lambda values: windows(values, lambda window, _: F.xxhash64(window))
    )
    spelled = windows(
        words,
        lambda window, at: F.struct(
            F.concat_ws(" ", window).alias("text"), at.alias("start")
        ),
    )
    return (
        F.when(F.size(words) <= REPEAT_WINDOW, 0)
        .when(
            F.size(F.array_distinct(hashed)) == F.size(words) - (REPEAT_WINDOW - 1), 0
        )
        .otherwise(bind(bind(F.sort_array(spelled), repeated_starts), covered))
    )
