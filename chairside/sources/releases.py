"""Releases of all clinic tables together, found from one fixed place.

A release is a line in the list below that place: it names the folders of each of the
nine tables. Tables are written first, each run in a new folder, and the line last, as
one file that appears at once. Readers take the newest line, so they see all tables of
one release, and what a stopped run left behind is in none. A reader keeps its release
while newer ones come.
"""

from __future__ import annotations

import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside.sources.schema import TABLE_NAMES, table
from chairside.sources.tables import ClinicTables

_LIST = "number long, at long, folders map<string,array<string>>"


def newest_release(spark: SparkSession, place: str) -> tuple[int, dict[str, list[str]]]:
    """Number and folders of the release in use at ``place``; 0 and none before the first."""
    try:
        lines = spark.read.schema(_LIST).parquet(f"{place.rstrip('/')}/_releases")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0, {}
    line = lines.orderBy(F.desc("number"), F.desc("at")).first()
    return (line.number, line.folders) if line else (0, {})


def open_release(spark: SparkSession, place: str) -> ClinicTables:
    """The nine tables of the release in use at ``place``."""
    number, folders = newest_release(spark, place)
    if not number:
        raise FileNotFoundError(f"no release at {place}")
    return ClinicTables(**{name: spark.read.schema(table(name).schema).parquet(*folders[name]) for name in TABLE_NAMES})


def release(spark: SparkSession, place: str, folders: dict[str, list[str]], after: int) -> int:
    """Put the tables in ``folders`` to use in one step; returns the release's number.

    ``after`` is the release that they were made from. If another one came since, nothing
    is released, as its changes would be lost.
    """
    missing = set(TABLE_NAMES) - set(folders)
    if missing:
        raise ValueError(f"a release needs all tables; missing: {', '.join(sorted(missing))}")
    if newest_release(spark, place)[0] != after:
        raise RuntimeError(f"release {after} at {place} has been followed by another one")
    named = F.map_from_arrays(F.array(*map(F.lit, folders)), F.array(*(F.array(*map(F.lit, own)) for own in folders.values())))
    (spark.range(0, 1, 1, 1).select(F.lit(after + 1).cast("long").alias("number"), F.lit(time.time_ns()).alias("at"), named.alias("folders"))
     .write.mode("append").parquet(f"{place.rstrip('/')}/_releases"))
    return after + 1
