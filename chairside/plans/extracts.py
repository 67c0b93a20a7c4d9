"""Loading CSV extracts as they are: what parses is loaded, the rest is set aside cell by cell."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chairside.plans.publish import EXTRACTS, QUARANTINE
from chairside.sources import sinks
from chairside.sources.csv import load_csv, parse_failures, typed
from chairside.sources.schema import table
from chairside.sources.tables import read_table


def load_extracts(spark: SparkSession, source: str, out: str, names: tuple[str, ...] = EXTRACTS) -> DataFrame:
    """Load ``{source}/{table}.csv`` as typed tables below ``out`` and report on every column.

    An empty cell is NULL; other text stays as it is, line breaks and outer spaces included.
    A row with a cell that isn't of its declared type goes to ``_quarantine.parquet`` with
    ``table_name, key_value, column_name, raw_value``, a line for each such cell. No other
    rule is checked, and repeated rows stay. Returns ``table_name, column_name, rows_loaded,
    values_loaded, bad_cells, smallest, largest`` of the loaded values.
    """
    tables, bad = {}, []
    for name in names:
        raw = load_csv(spark, f"{source.rstrip('/')}/{name}.csv", name, raw=True, multi_line=True)
        raw = raw.select(*(F.nullif(F.col(c), F.lit("")).alias(c) for c in raw.columns))
        failures = F.transform(parse_failures(raw, name), lambda failure: failure.column_name)
        tables[name] = typed(raw.where(F.size(failures) == 0), name)
        cells = F.map_from_arrays(F.array(*map(F.lit, raw.columns)), F.array(*raw.columns))
        bad.append(raw.select(F.lit(name).alias("table_name"), F.col(table(name).key).alias("key_value"), F.explode(failures).alias("column_name"), cells.alias("cells"))
                   .select("table_name", "key_value", "column_name", F.col("cells")[F.col("column_name")].alias("raw_value")))
    sinks.write_frames(tables | {QUARANTINE: reduce(DataFrame.unionByName, bad)}, out)
    set_aside = spark.read.parquet(f"{out}/{QUARANTINE}.parquet").groupBy("table_name", "column_name").agg(F.count(F.lit(1)).alias("bad_cells"))
    return (reduce(DataFrame.unionByName, (column_profile(read_table(spark, out, name), name) for name in names))
            .join(set_aside, ["table_name", "column_name"], "left")
            .select("table_name", "column_name", "rows_loaded", "values_loaded", F.coalesce("bad_cells", F.lit(0)).cast("long").alias("bad_cells"), "smallest", "largest"))


def column_profile(rows: DataFrame, name: str) -> DataFrame:
    """Rows, values, smallest and largest value of each column of table ``name``, counted in one pass."""
    columns = table(name).columns
    text = lambda value, c: value.cast("decimal(38,2)" if isinstance(c.dtype, T.DecimalType) else "string").cast("string")
    measures = [F.struct(F.lit(c.name).alias("column_name"), F.count(c.name).alias("values_loaded"),
                         text(F.min(c.name), c).alias("smallest"), text(F.max(c.name), c).alias("largest")) for c in columns]
    return (rows.agg(F.count(F.lit(1)).alias("rows_loaded"), F.array(*measures).alias("columns"))
            .select(F.lit(name).alias("table_name"), "rows_loaded", F.inline("columns")))
