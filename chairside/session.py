"""Spark settings the jobs are designed for.

The jobs rely on adaptive query execution: it coalesces small shuffle partitions,
splits skewed join partitions (a visit, patient, doctor or contact number that
holds a large share of the rows) and turns joins into broadcasts when a side
turns out small at run time. ``cluster_conf`` sizes the initial shuffle
partitions from the expected shuffle volume so each task's share fits in memory.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

MB = 1024 * 1024


def cluster_conf(shuffle_bytes: int | None = None, target_partition_bytes: int = 256 * MB) -> dict[str, str]:
    """Settings for a cluster run; ``shuffle_bytes`` is the largest expected shuffle.

    With 100 TB of input and the widest job shuffling about a fifth of it, this
    asks for ~80,000 initial partitions of 256 MB, which AQE then coalesces where
    the data is smaller.
    """
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(target_partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes // 2),
        "spark.sql.session.timeZone": "UTC",
    }
    if shuffle_bytes:
        conf["spark.sql.shuffle.partitions"] = str(max(1, -(-shuffle_bytes // target_partition_bytes)))
    return conf


def spark_session(app_name: str = "chairside", conf: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with :func:`cluster_conf` (plus ``conf`` overrides)."""
    builder = SparkSession.builder.appName(app_name)
    for key, value in {**cluster_conf(), **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
