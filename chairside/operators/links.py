"""Join building blocks shared by the reports, audits and billing.

``treatment_info`` may hold exact copies of a row, and a row may be copied very many
times. Every job counts copies once. They are collapsed by a per-``tid`` aggregation
whose partial step runs before the shuffle, so however many copies a row has, each map
task sends one of them; the result comes out hash-partitioned and sorted by ``tid``,
ready for a join on it. Spark itself chooses each join by the sizes of its sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unique_treatments(treatments: DataFrame, *columns: str) -> DataFrame:
    """One row per ``tid`` with ``columns`` (all columns when none are named).

    Rows sharing a ``tid`` are exact copies, so each column's minimum over the
    copies is the row's value; the minimum is partially aggregated map-side.
    """
    keep = [c for c in (columns or treatments.columns) if c != "tid"]
    return treatments.groupBy("tid").agg(*[F.min(c).alias(c) for c in keep])
