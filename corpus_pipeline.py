"""Prepare documents for language-model training: filter, de-duplicate, mix and shard.

Each stage takes the session, the documents that the stage before it kept, and the
folder with the other tables (``labels`` and ``benchmark``). Run all with :func:`run`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chairside.llm import decontamination, mixing, near_dedup, sharding, toxicity
from chairside.sources.workspace import stored


def harmless(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Documents without significant toxic passages, learned from all labels."""
    return toxicity.without_toxic(docs, spark.read.parquet(f"{path}/labels.parquet"))


def distinct(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id."""
    return near_dedup.without_near_duplicates(docs)


def uncontaminated(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Documents of which less than a twentieth is benchmark text."""
    return decontamination.without_contaminated(docs, spark.read.parquet(f"{path}/benchmark.parquet"))


def mixed(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Sources in their target shares; a document comes once for each pass that takes words of it."""
    return mixing.mixed_documents(docs)


def sharded(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """The documents with their shard, each below the byte limit."""
    return sharding.assign_shards(docs)


STAGES = [
    ("toxicity", harmless),
    ("near_duplicates", distinct),
    ("decontamination", uncontaminated),
    ("source_mix", mixed),
    ("sharding", sharded),
]


def run(spark: SparkSession, path: str) -> DataFrame:
    """All stages on the documents below ``path``; what each stage keeps is written before the next."""
    docs = spark.read.parquet(f"{path}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, path), f"corpus-{name}")
    return STAGES[-1][1](spark, docs, path)
