"""Grouping on text labels, ignoring case and trailing spaces.

Labels typed by hand come in case and padding variants, so ``'Oakridge'``,
``'oakridge'`` and ``'Oakridge  '`` are one group. Leading spaces
and accents still matter. A group is shown by its smallest stored variant in
binary (byte) order, which is Spark's native string order.

Grouping is done in two steps: a hash aggregation on the raw labels (fixed-width
buffers, map-side partial aggregation, skew-proof), then a fold of that small
result on the folded key. Aggregating ``min(label)`` directly over the fact rows
would force a sort-based aggregation over the full data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(c: Column | str) -> Column:
    """Comparison key of a label: lower case, trailing spaces removed."""
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(F.rtrim(c))


_MERGE = {"count": F.sum, "sum": F.sum, "min": F.min, "max": F.max}


def group_labels(
    df: DataFrame,
    labels: Sequence[str],
    measures: dict[str, tuple[str, Column | None]],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Aggregate ``df`` per folded label group (and per exact ``keys``).

    ``measures`` maps an output name to ``(kind, expression)`` with kind one of
    ``count`` (rows; expression ignored, or counts non-NULL values when given),
    ``sum``, ``min`` or ``max``. Output columns: ``keys``, ``labels`` (each shown
    by its smallest variant), then the measures.
    """
    first = []
    for name, (kind, expr) in measures.items():
        if kind == "count":
            first.append((F.count(expr) if expr is not None else F.count(F.lit(1))).alias(name))
        elif kind in _MERGE:
            first.append(_MERGE[kind](expr).alias(name))
        else:
            raise ValueError(f"unknown measure kind {kind}")
    raw = df.groupBy(*keys, *labels).agg(*first)
    folded = [fold(label).alias(f"_fold_{i}") for i, label in enumerate(labels)]
    merged = raw.groupBy(*keys, *folded).agg(
        *[F.min(label).alias(label) for label in labels],
        *[_MERGE[kind](F.col(name)).alias(name) for name, (kind, _) in measures.items()],
    )
    return merged.select(*keys, *labels, *measures.keys())
