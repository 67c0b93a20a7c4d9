"""The bills table: the stored bills, and a run for each billing job.

A billing run is added as a whole (see :mod:`chairside.sources.runs`) and never touches
earlier ones, so existing bills are neither changed nor repriced. A run that stops on the
way leaves nothing visible; the next one prices the same treatments again, because new
bills are always found by an anti join against everything already stored.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside.sources import runs
from chairside.sources.runs import RUN_COLUMN
from chairside.sources.schema import table

SEED_RUN = "seed"


def new_run_id(prefix: str = "run") -> str:
    """A sortable, unique billing run id."""
    return f"{prefix}-{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:8]}"


def start_bills_table(bills: DataFrame, path: str) -> None:
    """Create a bills table at ``path`` holding ``bills`` as its first (seed) run."""
    append_run(bills, path, SEED_RUN)


def adopt_bills(spark: SparkSession, stored: str, path: str) -> None:
    """Create a bills table at ``path`` that reads its first bills from Parquet where they lie."""
    runs.adopt_run(spark, stored, path, SEED_RUN)


def read_bills(spark: SparkSession, path: str, with_run: bool = False) -> DataFrame:
    """All bills of the table at ``path``, with the declared bill columns."""
    df = runs.read_runs(spark, path, table("billing_info").schema)
    return df if with_run else df.drop(RUN_COLUMN)


def read_run(spark: SparkSession, path: str, run_id: str) -> DataFrame:
    """Bills written by one run (partition-pruned read)."""
    return read_bills(spark, path, with_run=True).where(F.col(RUN_COLUMN) == run_id).drop(RUN_COLUMN)


def append_run(bills: DataFrame, path: str, run_id: str, replaces: bool = False) -> None:
    """Add ``bills`` as run ``run_id``; written again, as a replayed micro-batch is, it counts once.

    With ``replaces`` they take the place of all earlier bills: readers of ``path`` see
    the old bills until the run is complete, and only the new ones from then on.
    """
    runs.append_run(bills.select(*table("billing_info").column_names), path, run_id, replaces)


def append_bills(bills: DataFrame, path: str, run_id: str | None = None) -> str:
    """Append ``bills`` to the bills table at ``path`` as a new run; returns the run id."""
    run_id = run_id or new_run_id()
    append_run(bills, path, run_id)
    return run_id
