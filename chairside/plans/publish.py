"""Jobs that publish tables: loading, cleaning, purging, re-keying, repairing references.

Every job reads the clinic tables under ``path``, writes its results to a fresh
folder below the cluster's shared folder (see :mod:`chairside.sources.workspace`),
and returns a DataFrame read back from what it wrote. Inputs are never changed.
The ``publish_*`` functions take the output folder explicitly; the
``(spark, path)`` jobs pick a fresh one.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside.operators import audit, cascade, cleaning, integrity, merging
from chairside.sources import sinks
from chairside.sources.csv import load_csv, parse_failures, typed
from chairside.sources.schema import TABLES, references_from, table
from chairside.sources.tables import ClinicTables, load_tables, read_table
from chairside.sources.workspace import fresh_path

QUARANTINE = "_quarantine"
CHANGES = "_changes"


# Loading ------------------------------------------------------------------------------------

def publish_loaded_tables(spark: SparkSession, source: str, out: str) -> DataFrame:
    """Read the raw tables, quarantine rule-breaking rows, write accepted rows once each.

    Returns ``table_name, rows_read, rows_rejected, rows_repeated, rows_written``.
    Quarantined rows land in ``{out}/_quarantine.parquet`` as
    ``table_name, key_value, column_name, rule``.
    """
    db = load_tables(spark, source)
    return _publish_checked(spark, {spec.name: db.get(spec.name).withColumn("_rules", integrity.rule_checks(spec))
                                    for spec in TABLES}, out)


#: Tables that other systems deliver as CSV; bills are made here.
EXTRACTS = tuple(spec.name for spec in TABLES if spec.name != "billing_info")


def publish_csv_extracts(spark: SparkSession, source: str, out: str, names: tuple[str, ...] = EXTRACTS,
                         multi_line: bool = False) -> DataFrame:
    """Load the extracts ``{source}/{table}.csv`` as :func:`publish_loaded_tables` loads tables.

    A value that is no number or date where one is declared breaks the rule
    ``unparseable``, and its row is quarantined.
    """
    flagged = {}
    for name in names:
        raw = load_csv(spark, f"{source.rstrip('/')}/{name}.csv", name, raw=True, multi_line=multi_line)
        others = F.filter(integrity.rule_checks(table(name)),  # an unparseable value isn't missing, too
                          lambda rule: ~F.exists("_unparsed", lambda bad: bad.column_name == rule.column_name))
        flagged[name] = (typed(raw, name, parse_failures(raw, name).alias("_unparsed"))
                         .withColumn("_rules", F.concat("_unparsed", others)).drop("_unparsed"))
    return _publish_checked(spark, flagged, out)


def _publish_checked(spark: SparkSession, tables: dict[str, DataFrame], out: str) -> DataFrame:
    """Write rows with an empty ``_rules`` once each, the others to the quarantine; return the counts."""
    accepted, quarantine, parts = {}, [], []
    for spec in map(table, tables):
        flagged, broken = tables[spec.name], F.size("_rules") > 0
        accepted[spec.name] = flagged.where(~broken).drop("_rules").dropDuplicates()
        quarantine.append(flagged.where(broken).select(
            F.lit(spec.name).alias("table_name"), F.col(spec.key).cast("string").alias("key_value"),
            F.explode("_rules").alias("v")).select("table_name", "key_value", "v.column_name", "v.rule"))
        parts.append((spec.name, flagged.agg(F.count(F.lit(1)).alias("rows_read"),
                                             F.count_if(broken).alias("rows_rejected"))))
    accepted[QUARANTINE] = reduce(DataFrame.unionByName, quarantine)
    sinks.write_frames(accepted, out)
    parts += [(name, _count(read_table(spark, out, name), "rows_written")) for name in tables]
    counts = _stack_counts(parts, ("rows_read", "rows_rejected", "rows_written"))
    return counts.select("table_name", "rows_read", "rows_rejected",
                         (F.col("rows_read") - F.col("rows_rejected") - F.col("rows_written")).alias("rows_repeated"),
                         "rows_written")


def _stack_counts(parts: list[tuple[str, DataFrame]], columns: tuple[str, ...]) -> DataFrame:
    """``table_name`` plus ``columns``, from one-row count frames stacked per table.

    Each part is ``(table_name, frame)`` where the frame is a one-row aggregate
    holding some of ``columns``; missing columns count 0. The rows are stacked and
    summed per table, so no join is needed to put one table's counts side by side.
    """
    stacked = reduce(DataFrame.unionByName, [
        df.select(F.lit(name).alias("table_name"),
                  *[(F.col(c) if c in df.columns else F.lit(0)).cast("long").alias(c) for c in columns])
        for name, df in parts])
    return stacked.groupBy("table_name").agg(*[F.sum(c).cast("long").alias(c) for c in columns])


def _count(df: DataFrame, column: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(column))


def load_clinic_tables(spark: SparkSession, path: str) -> DataFrame:
    return publish_loaded_tables(spark, path, fresh_path(spark, "clinic_tables"))


# Cleaning -----------------------------------------------------------------------------------

def publish_cleaned_tables(db: ClinicTables, out: str) -> DataFrame:
    """Write the cleaned tables and the change list below ``out``; return the change list."""
    spark = db.patient_info.sparkSession
    removed = cleaning.dedupe_removals(db, materialize=True)
    sinks.write_tables(cleaning.clean(db, removed, saved=True), out)
    sinks.write_table(cleaning.cleaning_changes(db, removed), out, CHANGES)
    return spark.read.parquet(f"{out}/{CHANGES}.parquet")


def clean_clinic_data(spark: SparkSession, path: str) -> DataFrame:
    return publish_cleaned_tables(load_tables(spark, path), fresh_path(spark, "cleaned"))


# Merging patients -----------------------------------------------------------------------------

def publish_merged_patients(db: ClinicTables, out: str) -> DataFrame:
    """Merge repeated registrations; write the three changed tables and the change list, which is returned."""
    spark = db.patient_info.sparkSession
    sinks.write_table(merging.merge_changes(db), out, CHANGES)
    changes = spark.read.parquet(f"{out}/{CHANGES}.parquet")
    sinks.write_tables(merging.merge_patients(db, changes), out, merging.MERGED)
    return changes


def merge_duplicate_patients(spark: SparkSession, path: str) -> DataFrame:
    return publish_merged_patients(load_tables(spark, path), fresh_path(spark, "merged"))


# Retention purge ----------------------------------------------------------------------------

PURGE_CUTOFF = dt.date(2020, 1, 1)


def publish_purge(db: ClinicTables, out: str, cutoff: dt.date = PURGE_CUTOFF) -> DataFrame:
    """Delete visits dated before ``cutoff`` with their diagnoses, treatments and bills.

    Writes the four affected tables below ``out`` and returns the removed
    ``table_name, key_value`` pairs.
    """
    spark = db.patient_info.sparkSession
    old = db.consultation_info.where(F.col("visit_date") < F.lit(cutoff)).select("cid")
    removed = cascade.removed_keys(db, "consultation_info", old, materialize=True)
    sinks.write_tables(cascade.apply_removals(db, removed, saved=True), out, tuple(removed))
    gone = reduce(DataFrame.unionByName, [
        keys.select(F.lit(name).alias("table_name"), F.col(table(name).key).cast("string").alias("key_value"))
        for name, keys in removed.items()])
    sinks.write_table(gone, out, CHANGES)  # each table's removed keys are distinct
    return spark.read.parquet(f"{out}/{CHANGES}.parquet")


def purge_visits_before(spark: SparkSession, path: str) -> DataFrame:
    return publish_purge(load_tables(spark, path), fresh_path(spark, "purged"))


# Re-keying patients ---------------------------------------------------------------------------

def patient_rekey_mapping(db: ClinicTables) -> DataFrame:
    """``old_key, new_key``: each pid becomes 'Q' followed by the pid without its first character."""
    pid = F.col("pid")
    return db.patient_info.select(pid.alias("old_key"),
                                  F.concat(F.lit("Q"), pid.substr(F.lit(2), F.length(pid))).alias("new_key"))


def publish_rekeyed(db: ClinicTables, mapping: DataFrame, out: str) -> DataFrame:
    """Rename patient ids by ``mapping`` and rewrite every reference; write the three tables.

    Rejects colliding mappings before anything is written. Returns one row per
    changed cell: ``table_name, key_value, column_name, old_value, new_value``.
    """
    spark = db.patient_info.sparkSession
    cascade.check_key_mapping(db, "patient_info", mapping)
    m = mapping.select("old_key", "new_key").where(F.col("old_key") != F.col("new_key"))
    touched = ("patient_info", *[r.child for r in cascade.references_to("patient_info")])
    sinks.write_tables(cascade.cascade_update(db, "patient_info", mapping), out, touched)
    frames = [m.join(db.patient_info.select(F.col("pid").alias("old_key")), "old_key", "left_semi")
              .select(F.lit("patient_info").alias("table_name"), F.col("new_key").alias("key_value"),
                      F.lit("pid").alias("column_name"), F.col("old_key").alias("old_value"),
                      F.col("new_key").alias("new_value"))]
    for ref in cascade.references_to("patient_info"):
        child = db.get(ref.child)
        frames.append(child.join(m.withColumnRenamed("old_key", ref.column), ref.column)
                      .select(F.lit(ref.child).alias("table_name"),
                              F.col(table(ref.child).key).alias("key_value"),
                              F.lit(ref.column).alias("column_name"),
                              F.col(ref.column).alias("old_value"), F.col("new_key").alias("new_value")))
    sinks.write_table(reduce(DataFrame.unionByName, frames).distinct(), out, CHANGES)
    return spark.read.parquet(f"{out}/{CHANGES}.parquet")


def rekey_patients(spark: SparkSession, path: str) -> DataFrame:
    db = load_tables(spark, path)
    return publish_rekeyed(db, patient_rekey_mapping(db), fresh_path(spark, "rekeyed"))


# Referential repair ---------------------------------------------------------------------------

def publish_consistent_tables(spark: SparkSession, db: ClinicTables, out: str) -> DataFrame:
    """Delete every row with a dangling reference, and everything depending on it.

    Tables are handled level by level along the references, each against the
    *written* survivors of its parents, so one pass reaches the fixed point and
    every level starts from a short plan. Returns ``table_name, rows_before, rows_after``.
    """
    survivors: dict[str, DataFrame] = {}
    depth: dict[str, int] = {}
    for spec in TABLES:
        depth[spec.name] = 1 + max((depth[r.parent] for r in references_from(spec.name)), default=-1)
    for level in sorted(set(depth.values())):
        names = [spec.name for spec in TABLES if depth[spec.name] == level]
        frames = {}
        for name in names:
            kept = db.get(name)
            for ref in references_from(name):
                parents = survivors[ref.parent].select(F.col(table(ref.parent).key).alias(ref.column))
                # Rows without a reference stay, and keep out of the join, where they would meet in one task.
                kept = (kept.where(F.col(ref.column).isNotNull()).join(parents, ref.column, "left_semi")
                        .unionByName(kept.where(F.col(ref.column).isNull())))
            frames[name] = kept.select(*table(name).column_names)
        # Tables of one level depend only on lower levels, so they are written together.
        sinks.write_frames(frames, out)
        for name in names:
            survivors[name] = read_table(spark, out, name)
    parts = ([(spec.name, _count(db.get(spec.name), "rows_before")) for spec in TABLES]
             + [(spec.name, _count(survivors[spec.name], "rows_after")) for spec in TABLES])
    return _stack_counts(parts, ("rows_before", "rows_after")).select("table_name", "rows_before", "rows_after")


def drop_orphans_cascade(spark: SparkSession, path: str) -> DataFrame:
    return publish_consistent_tables(spark, load_tables(spark, path), fresh_path(spark, "consistent"))


# Billing exceptions ---------------------------------------------------------------------------

def publish_billing_exceptions(db: ClinicTables, out: str) -> DataFrame:
    """Write the combined billing exceptions list for follow-up and return it."""
    spark = db.patient_info.sparkSession
    sinks.write_table(audit.billing_exceptions(db), out, "billing_exceptions")
    return spark.read.parquet(f"{out}/billing_exceptions.parquet")


def billing_exceptions(spark: SparkSession, path: str) -> DataFrame:
    return publish_billing_exceptions(load_tables(spark, path), fresh_path(spark, "exceptions"))

