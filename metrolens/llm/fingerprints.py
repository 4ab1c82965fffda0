"""Weighted MinHash document fingerprints, computed using only built-in Spark functions.

Each text is a bag of words weighted by term frequency. Each sample of a fingerprint selects a term and a quantised
weight level (Ioffe, "Improved consistent sampling, weighted minhash and L1 sketching", 2010). The probability that two
texts match on a sample equals their generalised Jaccard similarity: the sum of the per-term minimum weights divided by
the sum of the maximum weights.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrolens.llm.words import bind, text_or_empty, split_words

_DIGITS = 4
_SAMPLE_BITS = 4 * _DIGITS
_SAMPLE_MASK = (1 << _SAMPLE_BITS) - 1
# A sample's minimum draw is exponentially distributed, with the text's total weight as its rate. Draws guaranteed to
# exceed this multiple of the mean are pruned. This alters one sample in nine million, far fewer than collide by chance.
_HOPELESS = 16


def fingerprints(
    docs: DataFrame, keys: Sequence[str] = ("doc_id",), samples: int = 64
) -> DataFrame:
    """Return the ``keys`` columns and a ``fingerprint`` of four hex digits per sample, derived only from the text.

    Fingerprints ignore case, whitespace and word order. All null, empty and wordless texts share one fingerprint. Rows
    with the same keys and text are deduplicated, and keys may be null. Ties between draws resolve to the smaller hex
    value. Empty input produces no rows. Texts are never truncated, and other columns are ignored regardless of their
    names.
    """
    if samples < 1:
        raise ValueError("a fingerprint needs at least one sample")
    group_cols = [*(f"key_{i}" for i in range(len(keys))), "text_hash"]
    hashes = F.sort_array(
        F.transform(
            split_words(F.lower(text_or_empty())), lambda word: F.xxhash64(word)
        )
    )
    texts = docs.select(
        *keys,
        F.xxhash64(text_or_empty()),
        F.inline(F.array(bind(hashes, _sorted_hash_runs))),
    )
    texts = texts.toDF(*group_cols, "hashes", "starts")
    terms = texts.select("*", F.posexplode("starts").alias("run", "start")).select(
        *group_cols,
        F.get("hashes", "start").alias("term"),
        (
            F.coalesce(F.get("starts", F.col("run") + 1), F.size("hashes"))
            - F.col("start")
        ).alias("weight"),
        (_HOPELESS / F.size("hashes")).alias("hopeless"),
        (F.col("run") == 0).alias("is_first"),
    )
    draws = terms.withColumn("sample", F.explode(F.lit(list(range(samples)))))
    entries = _add_sample_entries(_prune_draws(draws)).select(
        *group_cols, "sample", "entry"
    )
    minhashes = [
        F.min(F.when(F.col("sample") == sample, F.col("entry")))
        for sample in range(samples)
    ]
    digits = F.transform(
        F.array(*minhashes),
        lambda entry: F.lpad(F.hex(entry.bitwiseAND(_SAMPLE_MASK)), _DIGITS, "0"),
    )
    result = entries.groupBy(*group_cols).agg(
        F.lower(F.concat_ws("", digits)).alias("fingerprint")
    )
    return result.drop("text_hash").toDF(*keys, "fingerprint")


def estimate_similarity(left: Column, right: Column) -> Column:
    """Estimate generalised Jaccard similarity as the fraction of matching samples in two fingerprints."""
    samples = (
        F.regexp_extract_all(fingerprint, F.lit("." * _DIGITS), 0)
        for fingerprint in (left, right)
    )
    matches = F.filter(
        F.zip_with(*samples, lambda x, y: x == y), lambda is_match: is_match
    )
    return F.array_size(matches) * _DIGITS / F.length(left)


def _sorted_hash_runs(hashes: Column) -> Column:
    """Return the sorted word hashes and the start of each run of equal values. Empty arrays get a placeholder hash."""

    def with_run_starts(values: Column) -> Column:
        indices = F.sequence(F.lit(0), F.size(values) - 1)
        starts = F.filter(
            indices, lambda i: ~F.get(values, i).eqNullSafe(F.get(values, i - 1))
        )
        return F.struct(values.alias("hashes"), starts.alias("starts"))

    return bind(
        F.when(F.size(hashes) > 0, hashes).otherwise(F.array(F.lit(0).cast("long"))),
        with_run_starts,
    )


def _uniform_pair(bits: Column) -> tuple[Column, Column]:
    """Split a 64-bit hash into two independent uniform values in the open interval (0, 1)."""
    return (F.shiftrightunsigned(bits, 32) + 0.5) * 2.0**-32, (
        bits.bitwiseAND(0xFFFFFFFF) + 0.5
    ) * 2.0**-32


def _ln(value: Column) -> Column:
    # Spark's ``ln`` uses the JVM's StrictMath, which makes it several times slower than ``log10``.
    return F.log10(value) * math.log(10)


def _prune_draws(draws: DataFrame) -> DataFrame:
    """Drop draws above the cutoff, using a lower bound that needs no logarithm. The first term is always kept."""
    seeded = draws.withColumn(
        "bits", F.xxhash64(F.col("term").bitwiseXOR(F.col("sample")))
    )
    u1, u2 = _uniform_pair(F.col("bits"))
    lower_bound = (1 - u1) * F.when(F.col("weight") == 1, 1.0).otherwise(u2)
    return seeded.where(
        (lower_bound < F.col("hopeless") * F.col("weight")) | F.col("is_first")
    )


def _add_sample_entries(draws: DataFrame) -> DataFrame:
    """Add an ``entry`` column that sorts by draw and holds a hash of the term and its level in the low bits.

    The algorithm needs c and r from Gamma(2, 1) and a uniform beta. The sum of two exponentials is Gamma(2, 1), and
    the ratio of either one to the sum is uniform and independent of the sum. With this construction, the draw for a
    term of weight 1 is the first exponential, ``-ln(u1)``, and every draw is at least ``-ln(u1) * u2 / weight``.
    """
    u1, u2 = _uniform_pair(F.col("bits"))
    u3, _ = _uniform_pair(F.xxhash64("bits"))
    c, r, beta, level = map(F.col, ("c", "r", "beta", "level"))
    log_draw = F.col("ln_c") - r * (level - beta + 1)
    sample_hash = F.xxhash64("term", "sample", level).bitwiseAND(_SAMPLE_MASK)
    return (
        draws.withColumns({"c_part": -_ln(u1), "r_part": -_ln(u2)})
        .withColumn("c", F.col("c_part") - _ln(u3))
        .withColumn("ln_c", _ln(c))
        .withColumn("r", F.col("ln_c") - _ln(F.col("c_part")) + F.col("r_part"))
        .withColumn("beta", F.col("r_part") / r)
        .withColumn(
            "level",
            F.when(F.col("weight") == 1, 0).otherwise(
                F.floor(_ln(F.col("weight")) / r + beta)
            ),
        )
        .withColumn(
            "entry",
            F.shiftleft(F.floor(log_draw * 2.0**36), _SAMPLE_BITS).bitwiseOR(
                sample_hash
            ),
        )
    )
