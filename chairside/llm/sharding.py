"""Shards of documents below a byte limit, by extendible hashing.

A document belongs to the shard whose name begins the bits of its id's hash. The
directory starts with as many bits as the whole input needs; then only shards over the
limit are split on one more bit, with their documents alone being counted again. So the
work is in proportion to the documents, and adding documents splits only full shards.
"""

from __future__ import annotations

from math import log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside.llm.texts import documents
from chairside.sources.workspace import stored

#: Bytes of text that a shard holds at most.
SHARD_BYTES = 64 * 1024 * 1024


def hash_bits() -> Column:
    """The 64 bits of the hash of a document's id, as text."""
    return F.lpad(F.bin(F.xxhash64("doc_id")), 64, "0")


def shard_directory(docs: DataFrame, limit: int = SHARD_BYTES) -> tuple[DataFrame, int]:
    """``prefix`` and its ``shards`` (``shard``, ``shard_bytes``), and the length of the prefixes.

    Null texts have no bytes. Rows of one ``doc_id`` stay together: a shard of a single
    id is not split, even if it exceeds the limit.
    """
    sizes = stored(docs.select(hash_bits().alias("bits"), F.coalesce(F.octet_length("text"), F.lit(0)).alias("bytes")),
                   "document-sizes")
    total = sizes.agg(F.sum("bytes")).first()[0] or 0
    first = depth = max(0, int(log2(max(1, total / limit))))
    shards, rest = None, sizes
    while True:
        buckets = stored(rest.groupBy(F.substring("bits", 1, depth).alias("shard"))
                         .agg(F.sum("bytes").alias("shard_bytes"), (F.min("bits") < F.max("bits")).alias("several")),
                         "shard-sizes")
        full = (F.col("shard_bytes") > limit) & F.col("several")
        fitting = buckets.where(~full).select("shard", "shard_bytes")
        shards = fitting if shards is None else shards.unionByName(fitting)
        split = buckets.where(full).select("shard")
        if split.isEmpty():
            break
        rest = (rest.withColumn("shard", F.substring("bits", 1, depth)).join(split, "shard", "left_semi")
                .select("bits", "bytes"))
        depth += 1
    return (shards.groupBy(F.substring("shard", 1, first).alias("prefix"))
            .agg(F.collect_list(F.struct("shard", "shard_bytes")).alias("shards"))), first


def assign_shards(docs: DataFrame, limit: int = SHARD_BYTES) -> DataFrame:
    """``docs`` with ``shard`` and ``shard_bytes``; rows of a shard lie in one partition.

    Columns of these names are replaced. An empty table stays empty.
    """
    directory, length = shard_directory(docs, limit)
    kept = docs.drop("shard", "shard_bytes")
    prefix, found = "_prefix_of_document", "_shards_of_prefix"
    directory = directory.select(F.col("prefix").alias(prefix), F.col("shards").alias(found))
    own = F.filter(found, lambda s: F.startswith(hash_bits(), s.shard))[0]
    return (kept.withColumn(prefix, F.substring(hash_bits(), 1, length)).repartition(prefix)
            .join(directory, prefix)
            .select(*(F.col(f"`{c}`") for c in kept.columns), own["shard"].alias("shard"),
                    own["shard_bytes"].alias("shard_bytes")))


def document_shards(spark: SparkSession, path: str) -> DataFrame:
    """The shard of every document, with the document's and the shard's bytes of text."""
    docs = documents(spark, path).select("doc_id", "text")
    return assign_shards(docs).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("bytes"), "shard", "shard_bytes")
