"""Publishing tables: every job writes to a new folder and never overwrites its input."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame

from chairside.sources.schema import TABLE_NAMES
from chairside.sources.tables import ClinicTables


def write_table(df: DataFrame, path: str, name: str) -> None:
    """Write one table as ``{path}/{name}.parquet``; fails if it already exists."""
    df.write.mode("errorifexists").parquet(f"{path.rstrip('/')}/{name}.parquet")


def write_frames(frames: dict[str, DataFrame], path: str) -> None:
    """Write independent tables below ``path`` as concurrent Spark jobs.

    Each write is its own job; submitting them together lets the scheduler fill
    the cluster with the tasks of several small tables at once. The first failure
    is raised after all writes have finished.
    """
    if len(frames) <= 1:
        for name, df in frames.items():
            write_table(df, path, name)
        return
    with ThreadPoolExecutor(max_workers=len(frames)) as pool:
        futures = [pool.submit(write_table, df, path, name) for name, df in frames.items()]
    for f in futures:
        f.result()


def write_tables(db: ClinicTables, path: str, names: tuple[str, ...] = TABLE_NAMES) -> None:
    """Write the named tables of ``db`` below ``path``, one folder each, concurrently."""
    write_frames({name: db.get(name) for name in names}, path)
