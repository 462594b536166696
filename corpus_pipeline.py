"""Turns raw documents into training tokens, stage by stage.

    corpus_pipeline.run(spark, "/data/tables")

Toxic documents go, then all but one of each group of near copies, then those
with benchmark passages; secrets are masked, and what is left is encoded.  Every
stage is written as Parquet to the cluster's checkpoint folder before the next.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from fillgauge.llm import bpe, decontamination, secrets, similarity, toxicity
from fillgauge.llm.storage import checkpoint_folder


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that a classifier trained on the labelled ones doesn't call toxic."""
    return toxicity.drop_toxic(docs, toxicity.fit_from_labels(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its word 5-grams."""
    return similarity.drop_similar(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that hold no passage of a benchmark item."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def with_masked_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials masked."""
    return secrets.mask_secrets(docs)


def as_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document and where each token begins, as little-endian 32-bit integers."""
    return bpe.encode(docs, bpe.default_tokenizer())


STAGES = [
    ("toxicity", without_toxic),
    ("near copies", without_near_copies),
    ("benchmark passages", without_benchmark),
    ("secrets", with_masked_secrets),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents and returns the last one's result."""
    folder = f"{checkpoint_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (name, stage) in enumerate(STAGES):
        out = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(out)
        docs = spark.read.parquet(out)
    return docs
