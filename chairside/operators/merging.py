"""Repeated registrations of one person, merged without losing their history.

Registrations are one person's if phone number, birth date and both names agree and none
is missing; names compare ignoring case and trailing spaces. The lowest patient id stays.
Patient, policy and visit ids must be unique in their tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chairside.functions.labels import fold
from chairside.sources.tables import ClinicTables
from chairside.sources.workspace import stored

#: Tables that a merge changes.
MERGED = ("patient_info", "insurance_info", "consultation_info")


def merged_registrations(db: ClinicTables) -> DataFrame:
    """``pid, new_pid`` for each registration of a person who has several, the kept one included."""
    person = ["contact_no", "dob", "first", "last"]
    known = (db.patient_info.select("pid", "contact_no", "dob", fold("first_name").alias("first"), fold("last_name").alias("last"))
             .dropna(subset=person).where(F.col("contact_no").rlike(r"\S")))
    kept = stored(known.groupBy(*person).agg(F.min("pid").alias("new_pid"), F.count(F.lit(1)).alias("n"))
                  .where("n > 1").drop("n"), "merged-persons")
    return known.join(kept, person).select("pid", "new_pid")


def merge_changes(db: ClinicTables) -> DataFrame:
    """``table_name, key_value, old_pid, new_pid`` for each removed registration and each moved visit or policy.

    A person keeps one policy, the first by old patient id and policy id; the others
    belong to nobody afterwards, and the visits that they cover still name them.
    """
    members = stored(merged_registrations(db), "merged-registrations")
    removed = members.where("pid <> new_pid")
    policies = db.insurance_info.select("insid", "pid").join(members, "pid")
    first = policies.groupBy("new_pid").agg(F.min(F.struct("pid", "insid")).alias("p")).select("p.insid", F.col("new_pid").alias("owner"))
    policies = policies.join(first, "insid", "left").where("not pid <=> owner").select("insid", "pid", "owner")
    visits = db.consultation_info.select("cid", "pid").join(removed, "pid").select("cid", "pid", "new_pid")

    def named(name: str, rows: DataFrame) -> DataFrame:
        return rows.toDF("key_value", "old_pid", "new_pid").select(F.lit(name).alias("table_name"), "*")

    return (named("patient_info", removed.select("pid", F.col("pid").alias("old"), "new_pid"))
            .unionByName(named("insurance_info", policies)).unionByName(named("consultation_info", visits)))


def merge_patients(db: ClinicTables, changes: DataFrame) -> ClinicTables:
    """``db`` after ``changes``: removed registrations are gone, visits and policies have their new patient."""
    def changed(name: str, key: str) -> DataFrame:
        return changes.where(F.col("table_name") == name).select(F.col("key_value").alias(key), F.lit(True).alias("_moved"), "new_pid")

    def moved(name: str, key: str) -> DataFrame:
        rows = db.get(name)
        pid = F.when(F.col("_moved"), F.col("new_pid")).otherwise(F.col("pid"))
        return rows.join(changed(name, key), key, "left").withColumn("pid", pid).select(*rows.columns)

    return db.with_tables(patient_info=db.patient_info.join(changed("patient_info", "pid"), "pid", "left_anti").select(*db.patient_info.columns),
                          insurance_info=moved("insurance_info", "insid"), consultation_info=moved("consultation_info", "cid"))
