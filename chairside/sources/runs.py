"""Tables that grow by whole runs.

Each run writes a new folder, then adds one line to the table's list of finished runs.
Readers open only what that list names, so a run appears as a whole or not at all, and
what a stopped run left behind is never read. If a run is written again, its newest
folder counts. A run that replaces the table hides all runs before it at once.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Collection

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

RUN_COLUMN = "run"
_LIST = "run string, folder string, at long, replaces boolean"


def _finish(spark: SparkSession, path: str, run: str, folder: str, replaces: bool = False) -> None:
    line = (F.lit(run).alias("run"), F.lit(folder).alias("folder"), F.lit(time.time_ns()).alias("at"),
            F.lit(replaces).alias("replaces"))
    spark.range(0, 1, 1, 1).select(*line).write.mode("append").parquet(f"{path}/_finished")


def finished_runs(spark: SparkSession, path: str) -> dict[str, str]:
    """The runs that readers see, with their folders: one entry for each job that wrote one."""
    try:
        lines = spark.read.schema(_LIST).parquet(f"{path.rstrip('/')}/_finished").collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    folders: dict[str, str] = {}
    for line in sorted(lines, key=lambda line: line["at"]):
        if line["replaces"]:
            folders.clear()
        folders[line["run"]] = line["folder"]
    return folders


def append_run(rows: DataFrame, path: str, run: str, replaces: bool = False) -> None:
    """Add ``rows`` as run ``run``; with ``replaces``, in place of all that the table held."""
    path = path.rstrip("/")
    folder = f"{path}/{RUN_COLUMN}={run}/attempt={uuid.uuid4().hex}"
    rows.write.parquet(folder)
    _finish(rows.sparkSession, path, run, folder, replaces)


def adopt_run(spark: SparkSession, stored: str, path: str, run: str) -> None:
    """Make the Parquet table at ``stored`` a run of the table at ``path``, without copying it."""
    _finish(spark, path.rstrip("/"), run, stored)


def read_runs(spark: SparkSession, path: str, schema: StructType, without: Collection[str] = ()) -> DataFrame:
    """The rows of all finished runs but those in ``without``, with the run in column ``run``."""
    path, columns = path.rstrip("/"), schema.names
    folders = {run: folder for run, folder in finished_runs(spark, path).items() if run not in without}
    own = [folder for folder in folders.values() if folder.startswith(f"{path}/")]
    full = StructType([*schema.fields]).add(RUN_COLUMN, "string")
    found = (spark.read.schema(StructType([*full.fields]).add("attempt", "string")).option("basePath", path).parquet(*own)
             .select(*columns, RUN_COLUMN) if own else spark.createDataFrame([], full))
    for run, folder in folders.items():
        if folder not in own:
            found = found.unionByName(spark.read.schema(schema).parquet(folder).withColumn(RUN_COLUMN, F.lit(run)))
    return found
