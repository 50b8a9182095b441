"""Prepare a corpus for training: from raw documents to packed sequences.

``run`` applies the stages to the ``documents`` table of a folder. Each stage takes what
the one before it kept, and its output is written to the cluster's shared folder before
the next begins, so a lost executor never sends work back beyond the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantdns.llm import mixing, packing, quality, secrets, simhash
from tenantdns.llm.common import stored, words


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or unlike their language."""
    # Numbered names keep the input's other columns apart from those of the judgement.
    numbered = docs.toDF(*[c if c.lower() in ("text", "lang") else f"input_{i}" for i, c in enumerate(docs.columns)])
    judged = quality.judge_quality(stored(quality.with_features(numbered), "pipeline-features"))
    return judged.where("quality.kept").select(*numbered.columns).toDF(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    return simhash.one_of_each(docs, shingle=4, most_bits=4)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask passwords, tokens and keys inside the texts."""
    return secrets.mask_secrets(docs, secrets.train(secrets.labelled_findings(spark)))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin documents so that sources reach their target weights."""
    return mixing.mix_sources(docs, F.size(words(F.col("text"))))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Say which training sequence holds each piece of each document, and where."""
    return packing.pack_documents(docs, "doc_id", F.size(words(F.col("text"))))


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_near_duplicates),
    ("secret scan", hide_secrets),
    ("source mix", mix_to_weights),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, sf_dir)
