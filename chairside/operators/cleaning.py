"""Cleaning: patient de-duplication with cascade, blank text to NULL, one spelling fix.

De-duplication looks only at the contact number: relatives sharing a phone, or
patients whose number is the empty string, count as duplicates, and the removed
patient's policies, visits, diagnoses, treatments and bills are deleted, not
merged.
:func:`chairside.operators.cascade.delete_impact` previews that loss.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chairside.operators.cascade import apply_removals, removed_keys
from chairside.sources.schema import table
from chairside.sources.tables import ClinicTables
from chairside.sources.workspace import stored

# Text columns whose blank values become NULL.
BLANK_COLUMNS = {
    "patient_info": ("address",),
    "diagnosis_info": ("investigation",),
    "treatment_info": ("prescription",),
}
# Lower-cased, trimmed forms the cleaning step looks at. Only the blank one becomes
# NULL; placeholders are merely trimmed unless null_placeholders is set.
BLANK_FORMS = ("", "na", "n/a", "unknown")
# Known spellings of one chief complaint and its canonical form.
COMPLAINT_VARIANTS = ("receeding gums", "receding gums")
COMPLAINT_CANONICAL = "Receding Gums"


def duplicate_patients(db: ClinicTables) -> DataFrame:
    """``pid, kept_pid, contact_no`` for every patient that repeats an earlier contact number.

    The lowest ``pid`` (string order) of each non-NULL number is kept. The minimum
    per number is written before it is joined back on the number, so that Spark can
    split the join at a number that very many patients share.
    """
    p = db.patient_info.where(F.col("contact_no").isNotNull()).select("pid", "contact_no")
    kept = stored(p.groupBy("contact_no").agg(F.min("pid").alias("kept_pid")), "kept-patients")
    return (p.join(kept, "contact_no").where(F.col("pid") != F.col("kept_pid"))
            .select("pid", "kept_pid", "contact_no"))


def dedupe_patients(db: ClinicTables) -> ClinicTables:
    """Remove duplicate patients (see :func:`duplicate_patients`) and their whole history."""
    return apply_removals(db, dedupe_removals(db))


def blank_to_null(c: Column | str, null_placeholders: bool = False) -> Column:
    """Trim a blank or placeholder value; NULL if blank (or, optionally, a placeholder)."""
    c = F.col(c) if isinstance(c, str) else c
    trimmed = F.trim(c)
    target = F.lit(None).cast("string") if null_placeholders else F.nullif(trimmed, F.lit(""))
    return F.when(F.lower(trimmed).isin(*BLANK_FORMS), target).otherwise(c)


def blanks_to_null(df: DataFrame, columns: Iterable[str], null_placeholders: bool = False) -> DataFrame:
    """Apply :func:`blank_to_null` to ``columns`` of ``df``."""
    for c in columns:
        df = df.withColumn(c, blank_to_null(c, null_placeholders))
    return df


def standardized(c: Column | str, variants: Iterable[str] = COMPLAINT_VARIANTS,
                 canonical: str = COMPLAINT_CANONICAL) -> Column:
    """``canonical`` where the trimmed, lower-cased value is one of ``variants``."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(F.lower(F.trim(c)).isin(*variants), F.lit(canonical)).otherwise(c)


def standardize_values(df: DataFrame, column: str, variants: Iterable[str] = COMPLAINT_VARIANTS,
                       canonical: str = COMPLAINT_CANONICAL) -> DataFrame:
    return df.withColumn(column, standardized(column, variants, canonical))


def clean_text(db: ClinicTables) -> ClinicTables:
    """Blank fields to NULL and the complaint spelling fix, without removing any row."""
    changes = {name: blanks_to_null(db.get(name), cols) for name, cols in BLANK_COLUMNS.items()}
    changes["consultation_info"] = standardize_values(db.consultation_info, "chief_complaint")
    return db.with_tables(**changes)


def dedupe_removals(db: ClinicTables, materialize: bool = False) -> dict[str, DataFrame]:
    """Keys removed from each table by patient de-duplication and its cascade."""
    return removed_keys(db, "patient_info", duplicate_patients(db).select("pid"), materialize)


def clean(db: ClinicTables, removed: dict[str, DataFrame] | None = None, saved: bool = False) -> ClinicTables:
    """De-duplicate patients with cascade, then clean text. Idempotent.

    ``removed`` may pass key sets already computed by :func:`dedupe_removals`, ``saved``
    if they were materialized.
    """
    return clean_text(apply_removals(db, dedupe_removals(db) if removed is None else removed, saved))


def clean_patients_and_visits(db: ClinicTables) -> ClinicTables:
    """Patients and visits exactly as :func:`clean` leaves them; other tables as stored.

    The cascade removes a diagnosis exactly when its visit is removed, a treatment
    when its diagnosis is, and a bill when its treatment is. Reports that reach
    diagnoses, treatments and bills only by joining them to a kept visit therefore
    give the same answer on this bundle as on the fully cleaned one, without the
    semi and anti joins over the three largest tables.
    """
    removed = removed_keys(db, "patient_info", duplicate_patients(db).select("pid"),
                           through=("insurance_info", "consultation_info"))
    return clean_text(apply_removals(db, removed)).with_tables(
        diagnosis_info=db.diagnosis_info, treatment_info=db.treatment_info)


def cleaning_changes(db: ClinicTables, removed: dict[str, DataFrame] | None = None) -> DataFrame:
    """What :func:`clean` changes: ``table_name, key_value, column_name, new_value``.

    One row per removed row (``column_name`` and ``new_value`` NULL) and one per
    changed cell of a kept row; ``key_value`` is the row's first column.
    """
    removed = dedupe_removals(db) if removed is None else removed
    frames = []  # removed keys are distinct; only changed cells can repeat
    for name, keys in removed.items():
        frames.append(keys.select(F.lit(name).alias("table_name"),
                                  F.col(keys.columns[0]).cast("string").alias("key_value"),
                                  F.lit(None).cast("string").alias("column_name"),
                                  F.lit(None).cast("string").alias("new_value")))
    kept = apply_removals(db, removed)
    cells = [(name, col, blank_to_null(col)) for name, cols in BLANK_COLUMNS.items() for col in cols]
    cells.append(("consultation_info", "chief_complaint", standardized("chief_complaint")))
    for name, col, expr in cells:
        df = kept.get(name)
        frames.append(df.select(F.col(table(name).key).cast("string").alias("key_value"),
                                F.col(col).alias("old"), expr.alias("new"))
                      .where(~F.col("old").eqNullSafe(F.col("new")))
                      .select(F.lit(name).alias("table_name"), "key_value",
                              F.lit(col).alias("column_name"), F.col("new").alias("new_value")).distinct())
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
