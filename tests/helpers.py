"""Builders for small invented tables used by the tests."""

import contextlib
import datetime as dt
import io
from decimal import Decimal

from chairside.sources.schema import TABLE_NAMES, table
from chairside.sources.tables import ClinicTables

D = Decimal


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def make_db(spark, **rows) -> ClinicTables:
    """A bundle built from lists of dicts (missing columns are NULL, missing tables empty)."""
    frames = {}
    for name in TABLE_NAMES:
        spec = table(name)
        data = [tuple(r.get(c) for c in spec.column_names) for r in rows.get(name, [])]
        frames[name] = spark.createDataFrame(data, spec.schema)
    return ClinicTables(**frames)


def plan_text(df) -> str:
    """The physical plan of ``df`` as printed by ``explain``."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()
