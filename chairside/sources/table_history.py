"""Earlier versions of tables that arrive as full extracts.

For each extract only the rows that are new, changed or gone are kept, as one run (see
:mod:`chairside.sources.runs`), so an extract is taken in as a whole or not at all and
storage grows with the changes. A row is known by the table's first column.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chairside.sources import runs
from chairside.sources.schema import table


def _changes(spark: SparkSession, place: str, name: str) -> DataFrame:
    """``key, row, day``: what each extract changed; ``row`` is null where the row was gone."""
    schema = StructType().add("key", "string").add("row", table(name).schema)
    return runs.read_runs(spark, f"{place.rstrip('/')}/{name}", schema).select("key", "row", F.to_date(runs.RUN_COLUMN).alias("day"))


def take_in_extract(extract: DataFrame, place: str, name: str, day: dt.date) -> bool:
    """Take in the full ``extract`` of table ``name`` of ``day``; false if that day's was taken in before.

    Extracts come in order of their days. Rows without a key are left out, and of several
    rows with one key the smallest counts.
    """
    spark, columns = extract.sparkSession, table(name).column_names
    taken = runs.finished_runs(spark, f"{place.rstrip('/')}/{name}")
    if day.isoformat() in taken:
        return False
    if taken and day.isoformat() < max(taken):
        raise ValueError(f"{name}: the extract of {day} comes after that of {max(taken)}")
    new = (extract.where(F.col(columns[0]).isNotNull()).groupBy(F.col(columns[0]).cast("string").alias("key"))
           .agg(F.min(F.struct(*columns)).alias("row")))
    old = _changes(spark, place, name).groupBy("key").agg(F.max_by("row", "day").alias("old"))
    changed = new.join(old, "key", "full_outer").where(~F.col("row").eqNullSafe(F.col("old")))
    runs.append_run(changed.select("key", "row"), f"{place.rstrip('/')}/{name}", day.isoformat())
    return True


def versions(spark: SparkSession, place: str, name: str) -> DataFrame:
    """All versions of the rows of table ``name``: ``key_value, version, valid_from, valid_to`` and its columns.

    ``valid_to`` is the day of the first extract without that version, null while it is current.
    """
    by_day = Window.partitionBy("key").orderBy("day")
    return (_changes(spark, place, name).withColumn("valid_to", F.lead("day").over(by_day))
            .withColumn("version", F.count("row").over(by_day).cast("int")).where("row is not null")
            .select(F.col("key").alias("key_value"), "version", F.col("day").alias("valid_from"), "valid_to", "row.*"))


def as_of(spark: SparkSession, place: str, name: str, day: dt.date) -> DataFrame:
    """Table ``name`` as the newest extract up to ``day`` had it."""
    then = F.lit(day)
    return (versions(spark, place, name).where((F.col("valid_from") <= then) & (F.col("valid_to").isNull() | (F.col("valid_to") > then)))
            .select(*table(name).column_names))
