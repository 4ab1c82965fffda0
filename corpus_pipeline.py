"""Pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <data folder> <output folder>

Each stage's output is materialized as Parquet in the shared checkpoint directory and read back by the next stage.
Stages process the full text; the underlying operators define how nulls, ties and duplicate rows are handled. All stages
except the last pass extra columns through unchanged, regardless of name. Empty input produces empty output.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolens.llm.jaccard import drop_near_duplicates
from metrolens.llm.mixing import mix_sources
from metrolens.llm.packing import pack
from metrolens.llm.pii import redact_personal_data
from metrolens.llm.quality import filter_by_quality
from metrolens.llm.queries import TRAINING_MIX, read_table
from metrolens.session import build_session
from metrolens.sources.scratch import materialize_and_clean_up


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule. Null and empty texts count as too short."""
    return filter_by_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the lowest ID per near-duplicate cluster. Texts without words never count as duplicates."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with type placeholders and recompute ``n_chars``. No rows are dropped, and null text stays null."""
    return redact_personal_data(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice to match the target source weights. Copies keep the original ID."""
    return mix_sources(docs, TRAINING_MIX)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including copies, and pack the chunks into sequences. Empty text yields one EOS token."""
    return pack(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("personal_data", redact),
    ("source_mix", mix),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Empty input produces empty output."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_and_clean_up(spark, partial(stage, spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a folder's documents.parquet into packed training sequences."
    )
    parser.add_argument("data_dir")
    parser.add_argument("output")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.data_dir).write.parquet(
        arguments.output
    )
