"""Predefined reports that run each operator with production settings on a data directory's ``documents`` table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolens.llm.jaccard import SimilarityConfig, near_duplicate_groups
from metrolens.llm.language_model import attention_scores
from metrolens.llm.lempel_ziv import remove_duplicate_substrings
from metrolens.llm.mixing import MixConfig, plan_mix
from metrolens.llm.packing import pack
from metrolens.llm.pii import find_personal_data
from metrolens.llm.pii_labelers import CERTAIN_RULES
from metrolens.llm.quality import BASE_RULES, assess_quality
from metrolens.llm.suffix_array import remove_repeated_passages
from metrolens.llm.unigrams import unigram_scores
from metrolens.llm.words import KEY_COLUMNS
from metrolens.sources.dataset import Dataset
from metrolens.sources.filesystem import escape_glob

TRAINING_MIX = MixConfig(weights=(3, 1, 2), budget=1.5, max_epochs=2)


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(escape_glob(Dataset(spark, data_dir).path(name)))


def duplicate_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing 35-word windows that are duplicated in the corpus."""
    return _summarise_removals(remove_duplicate_substrings(read_table(spark, data_dir)))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing passages of at least 50 words that are duplicated in the corpus."""
    return _summarise_removals(remove_repeated_passages(read_table(spark, data_dir)))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    plan = plan_mix(read_table(spark, data_dir), TRAINING_MIX)
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under the unigram and self-attention models, with a 10% holdout.

    The output has one row per input row, even with duplicate ids. Rows with a null id are never held out.
    """
    docs = read_table(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    unigram_df = unigram_scores(docs, held_out)
    attention_df = attention_scores(docs, held_out)
    return unigram_df.join(
        attention_df.drop("doc_id").dropDuplicates(KEY_COLUMNS), KEY_COLUMNS
    ).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "n_subwords",
        "perplexity",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and token id checksum."""
    checksum = F.crc32("ids").alias("ids_crc32")
    pieces = pack(read_table(spark, data_dir))
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "loss_tokens",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of those identified by format alone."""

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(certain_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    certain_spans = F.filter("spans", lambda span: span["certain"])
    return find_personal_data(read_table(spark, data_dir)).select(
        "doc_id",
        *(count_spans(rule.kind) for rule in CERTAIN_RULES),
        F.sha2(_format_spans(certain_spans, "kind", "start", "end"), 256).alias(
            "base_sha256"
        ),
        _format_spans(F.col("spans"), "kind", "start", "end").alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, whether it is too short or repetitive, and the result of all quality rules."""
    base_failed = F.arrays_overlap(
        "failed_rules", F.lit([rule.name for rule in BASE_RULES])
    ).alias("base_failed")
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    failed_rules = F.concat_ws(",", "failed_rules").alias("failed_rules")
    return assess_quality(read_table(spark, data_dir)).select(
        "doc_id", *count_cols, base_failed, "kept", failed_rules
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return connected components of near-duplicate documents, at 90% Jaccard similarity on three-word shingles."""
    return near_duplicate_groups(
        read_table(spark, data_dir), SimilarityConfig(shingle_words=3, percent=90)
    )


def _summarise_removals(deduplicated_df: DataFrame) -> DataFrame:
    spans = _format_spans(F.col("spans"), "start", "end").alias("spans")
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2("text", 256).alias("kept_sha256"),
        spans,
    )


def _format_spans(spans: Column, *fields: str) -> Column:
    return F.concat_ws(
        ",",
        F.transform(
            spans, lambda span: F.concat_ws(":", *(span[field] for field in fields))
        ),
    )
