"""Key, column-rule and reference checks, run as jobs over whole tables.

Parquet files enforce no keys, so repeated keys, broken column rules and
dangling references are found here, each as one distributed pass per table
driven by the declared metadata in :mod:`chairside.sources.schema`.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chairside.sources.schema import REFERENCES, TABLES, Table, table
from chairside.sources.tables import ClinicTables

# Id columns are free-length strings; their declared widths are not checked.
ID_COLUMNS = frozenset({"pid", "insid", "cid", "did", "tid", "tcid", "docid", "bid"})


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _text(c: str) -> Column:
    return F.col(c).cast("string")


def duplicate_keys(db: ClinicTables) -> DataFrame:
    """Non-NULL values occurring in more than one row of a primary or unique key.

    Nearly all keys are different, so each must be held while it is counted. They are dealt
    out to the session's full number of shuffle partitions: sorted ids compress so well that
    Spark would otherwise merge many partitions into one task.
    """
    keys = _union([db.get(spec.name).where(F.col(key).isNotNull())
                   .select(F.lit(spec.name).alias("table_name"), F.lit(key).alias("column_name"), _text(key).alias("key_value"))
                   for spec in TABLES for key in (spec.key, *spec.unique)])
    key = ("table_name", "column_name", "key_value")
    parts = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return keys.repartition(parts, *key).groupBy(*key).agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") > 1)


def rule_checks(spec: Table) -> Column:
    """Array of ``struct(column_name, rule)`` for every declared rule a row breaks."""
    checks = []
    for c in spec.columns:
        if c.not_null:
            checks.append(F.when(F.col(c.name).isNull(),
                                 F.struct(F.lit(c.name).alias("column_name"), F.lit("not_null").alias("rule"))))
        if c.width is not None and c.name not in ID_COLUMNS:
            checks.append(F.when(F.length(c.name) > c.width,
                                 F.struct(F.lit(c.name).alias("column_name"), F.lit("too_long").alias("rule"))))
    return F.array_compact(F.array(*checks))


def _violations(db: ClinicTables) -> DataFrame:
    """One row per broken rule per input row (repeated rows repeat)."""
    found = []
    for spec in TABLES:
        df = db.get(spec.name)
        found.append(df.select(_text(spec.key).alias("key_value"),
                               F.explode(rule_checks(spec)).alias("v"))
                     .select(F.lit(spec.name).alias("table_name"), "key_value",
                             "v.column_name", "v.rule"))
    return _union(found)


def column_violations(db: ClinicTables) -> DataFrame:
    """Distinct ``table_name, key_value, column_name, rule`` for every broken column rule."""
    return _violations(db).distinct()


def _orphans(db: ClinicTables) -> DataFrame:
    """Child rows whose non-NULL foreign key matches no parent key (repeated rows repeat)."""
    found = []
    for ref in REFERENCES:
        child = db.get(ref.child)
        parent_key = table(ref.parent).key
        child_key = table(ref.child).key
        parents = db.get(ref.parent).select(F.col(parent_key).alias(ref.column)).where(
            F.col(ref.column).isNotNull())
        found.append(child.where(F.col(ref.column).isNotNull())
                     .join(parents, ref.column, "left_anti")
                     .select(F.lit(ref.child).alias("table_name"), _text(child_key).alias("key_value"),
                             F.lit(ref.column).alias("column_name"),
                             _text(ref.column).alias("missing_value")))
    return _union(found)


def orphan_rows(db: ClinicTables) -> DataFrame:
    """Distinct dangling references on all nine foreign keys."""
    return _orphans(db).distinct()


def _rule_break_counts(db: ClinicTables) -> DataFrame:
    """``table_name, check, column_name, n_rows`` for every broken column rule.

    One global aggregation per table counts each (rule, column) at once -- a single
    scan with no shuffle -- and the one-row result is unpivoted into rows.
    """
    frames = []
    for spec in TABLES:
        counts = []
        for c in spec.columns:
            if c.not_null:
                counts.append(F.count_if(F.col(c.name).isNull()).alias(f"not_null__{c.name}"))
            if c.width is not None and c.name not in ID_COLUMNS:
                counts.append(F.count_if(F.length(c.name) > c.width).alias(f"too_long__{c.name}"))
        wide = db.get(spec.name).agg(*counts)
        long = wide.unpivot([], wide.columns, "rule_column", "n_rows")
        parts = F.split("rule_column", "__", 2)
        frames.append(long.where(F.col("n_rows") > 0).select(
            F.lit(spec.name).alias("table_name"), parts[0].alias("check"), parts[1].alias("column_name"),
            "n_rows"))
    return _union(frames)


def data_quality_summary(db: ClinicTables) -> DataFrame:
    """Counts of key repeats, rule breaks and orphans per (table_name, check, column_name)."""
    dup = (duplicate_keys(db).groupBy("table_name", "column_name")
           .agg(F.sum("n_rows").alias("n_rows"))
           .select("table_name", F.lit("duplicate_key").alias("check"), "column_name", "n_rows"))
    rules = _rule_break_counts(db)
    orphans = (_orphans(db).groupBy("table_name", "column_name")
               .agg(F.count(F.lit(1)).alias("n_rows"))
               .select("table_name", F.lit("orphan").alias("check"), "column_name", "n_rows"))
    return (dup.unionByName(rules).unionByName(orphans)
            .select("table_name", "check", "column_name", F.col("n_rows").cast("long").alias("n_rows")))
