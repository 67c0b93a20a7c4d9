"""Revenue totals that keep up with billing runs without counting earlier bills again.

Each run leaves its sums per payment model, a handful of rows, and totals are added up
from those. A run that is delivered again, unchanged or corrected, replaces its own sums
in one step; until then, and if it stops on the way, the earlier ones count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chairside.operators.billing import normalized_model
from chairside.sources import runs

AMOUNTS = {"gross_revenue": "gross_amount", "insurance_revenue": "insurance_amount", "patient_revenue": "patient_amount"}
SUMS = "payment_model string, bills long, gross_revenue decimal(20,2), insurance_revenue decimal(20,2), patient_revenue decimal(20,2)"


def _added_up(rows: DataFrame, bills, amounts: dict[str, str]) -> DataFrame:
    return rows.groupBy("payment_model").agg(bills.alias("bills"), *(F.sum(c).cast("decimal(20,2)").alias(name) for name, c in amounts.items()))


def take_in_run(bills: DataFrame, place: str, run: str) -> None:
    """Count the ``bills`` of billing run ``run`` in the totals at ``place``, instead of what it held before."""
    runs.append_run(_added_up(bills.withColumn("payment_model", normalized_model()), F.count(F.lit(1)), AMOUNTS), place, run)


def revenue_so_far(spark: SparkSession, place: str) -> DataFrame:
    """Bills and revenue per payment model over the runs in force; later runs don't change a frame once opened."""
    return _added_up(runs.read_runs(spark, place, T.StructType.fromDDL(SUMS)), F.sum("bills"), dict(zip(AMOUNTS, AMOUNTS)))
