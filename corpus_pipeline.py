"""Prepares a document corpus for training a language model.

Toxic documents go, of each group of near duplicates one stays, documents that hold
benchmark texts go, secrets are masked, and what is left is encoded as subword pieces.

``STAGES`` lists the steps in order. Each takes a session, the documents that the step
before kept, and the folder with the other tables, and works on all of them. Every
result is written as Parquet before the next step reads it, so a lost executor never
costs more than one step's tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from drillyard.llm import decontaminate, pieces, secrets, simhash, toxicity
from drillyard.session import save_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that score 0.3 or more for toxicity. The model is trained on
    the labelled documents among ``docs``."""
    return toxicity.drop_toxic(docs, toxicity.fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the smallest doc_id of each group of fingerprints two bits apart at most."""
    return simhash.keep_one_of_each(docs, shingle=3, max_bits=2)


def remove_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents with ten consecutive words of a benchmark item."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces secrets in the texts; every document stays."""
    return secrets.redact_secrets(docs, secrets.train_ratios(secrets.samples_by_rules(docs)))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id, pieces and lossless for every document that is left."""
    return pieces.encode_documents(docs, pieces.load_vocabulary(pieces.default_model()))


STAGES = [
    ("toxicity", remove_toxic),
    ("near duplicates", remove_near_duplicates),
    ("benchmark texts", remove_benchmark_texts),
    ("secrets", mask_secrets),
    ("pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the encoded corpus."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = save_table(stage(spark, docs, sf_dir), f"corpus/{name.replace(' ', '_')}")
    return docs
