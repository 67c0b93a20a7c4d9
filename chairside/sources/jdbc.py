"""Reading clinic tables from, and appending bills to, a relational database over JDBC.

The caller supplies the URL, credentials and driver class in ``properties``;
nothing is hard-coded. Reads are split into parallel partitions by a list of
``predicates`` (one partition each), which suits string keys such as the
clinic's ids: for example, one predicate per hash bucket of the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chairside.sources.schema import table
from chairside.sources.tables import conform


def key_bucket_predicates(key: str, buckets: int, bucket_expr: str = "MOD(CRC32({key}), {n})") -> list[str]:
    """One WHERE clause per hash bucket of ``key``; ``bucket_expr`` is database-specific SQL."""
    expr = bucket_expr.format(key=key, n=buckets)
    return [f"{expr} = {i}" for i in range(buckets)]


def read_jdbc(spark: SparkSession, url: str, name: str, properties: dict[str, str],
              predicates: list[str] | None = None, source_table: str | None = None) -> DataFrame:
    """Read table ``name`` (stored as ``source_table`` if named differently), conformed to its schema."""
    df = spark.read.jdbc(url, source_table or name, predicates=predicates, properties=properties)
    renamed = df.toDF(*[c.lower() for c in df.columns])
    return conform(renamed, name)


def append_jdbc(bills: DataFrame, url: str, properties: dict[str, str], target: str = "billing_info") -> None:
    """Append new bills, in declared column order, to the database table ``target``."""
    bills.select(*table("billing_info").column_names).write.jdbc(url, target, mode="append",
                                                                 properties=properties)
