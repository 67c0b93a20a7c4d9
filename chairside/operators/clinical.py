"""Clinical reports: patients, visits, diagnoses, treatments and doctors.

Every report is a pure function of a :class:`~chairside.sources.tables.ClinicTables`
bundle returning a lazy DataFrame. Fact tables are pre-aggregated on the key of
the next join wherever the answer allows, so later shuffles move per-key partial
results instead of raw rows and a hot key never lands whole in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chairside.functions.labels import group_labels
from chairside.functions.numbers import percent, round_ratio
from chairside.functions.people import AGE_BANDS_HYPHEN, REPORT_DATE, age_band
from chairside.operators.links import unique_treatments
from chairside.sources.tables import ClinicTables

LONG = T.LongType()


def patient_count(db: ClinicTables) -> DataFrame:
    """Number of registered patient rows, duplicates by contact number included."""
    return db.patient_info.agg(F.count(F.lit(1)).alias("total_patients"))


def patients_by_gender(db: ClinicTables) -> DataFrame:
    """Patients per gender label group; NULL gender is a group of its own."""
    return group_labels(db.patient_info, ["gender"], {"patient_count": ("count", None)})


def patients_by_age(db: ClinicTables, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Patients per age band on ``as_of`` (bands written with an en dash)."""
    return (db.patient_info
            .groupBy(age_band("dob", as_of).alias("age_group"))
            .agg(F.count(F.lit(1)).alias("patients"))
            .orderBy("age_group"))


def _patients_per_address(patients: DataFrame) -> DataFrame:
    return (group_labels(patients.where(F.col("address").isNotNull()), ["address"],
                         {"patient_count": ("count", None)})
            .orderBy(F.desc("patient_count"), F.asc("address")))


def patients_by_location(db: ClinicTables) -> DataFrame:
    """Patients per non-NULL address group, largest first."""
    return _patients_per_address(db.patient_info)


def visits_by_month(db: ClinicTables) -> DataFrame:
    """Visits per ``MM-YYYY`` label, ordered as text; undated visits form a NULL group."""
    return (db.consultation_info
            .groupBy(F.date_format("visit_date", "MM-yyyy").alias("month"))
            .agg(F.count(F.lit(1)).alias("visits"))
            .orderBy(F.asc_nulls_first("month")))


def treatments_per_visit(db: ClinicTables) -> DataFrame:
    """Mean number of distinct treatments per visit, over visits with at least one."""
    per_did = _treatments_per_diagnosis(db)
    per_cid = (per_did.join(db.diagnosis_info.select("did", "cid"), "did")
               .groupBy("cid").agg(F.sum("n").alias("n")))
    per_visit = per_cid.join(db.consultation_info.select("cid"), "cid", "left_semi")
    return per_visit.agg(
        round_ratio(F.sum("n"), F.count(F.lit(1)), 2, T.DecimalType(14, 2), scale=0)
        .alias("avg_treatments"))


def _top_complaints(visits: DataFrame, n: int) -> DataFrame:
    grouped = group_labels(visits.where(F.col("chief_complaint").isNotNull()),
                           ["chief_complaint"], {"freq": ("count", None)})
    return (grouped
            .select(F.nullif(F.trim("chief_complaint"), F.lit("")).alias("chief_complaint"), "freq")
            .orderBy(F.desc("freq"), F.asc_nulls_first("chief_complaint"))
            .limit(n))


def top_complaints(db: ClinicTables, n: int = 5) -> DataFrame:
    """The ``n`` most frequent chief-complaint groups; the label is shown trimmed."""
    return _top_complaints(db.consultation_info, n)


def diagnosis_frequency(db: ClinicTables) -> DataFrame:
    """Diagnosis rows per diagnosis label group, largest first."""
    return (group_labels(db.diagnosis_info, ["diagnosis"], {"cases": ("count", None)})
            .orderBy(F.desc("cases"), F.asc_nulls_first("diagnosis")))


def _treatments_per_diagnosis(db: ClinicTables) -> DataFrame:
    """``did, n``: distinct treatments per diagnosis id.

    A distinct count is planned as a map-side partial aggregation on
    ``(did, tid)`` and one shuffle by ``did``, which the next join on ``did`` reuses.
    """
    return (db.treatment_info.where(F.col("did").isNotNull())
            .groupBy("did").agg(F.count_distinct("tid").alias("n")))


def _diagnosis_pairs(diagnoses: DataFrame, db: ClinicTables) -> DataFrame:
    """Diagnoses with ``pairs`` (treatments, or 1 when none) and ``treated`` counts.

    A diagnosis paired with each of its treatments, or once with none, gives
    ``max(n, 1)`` pairs of which ``n`` are treated -- computed without expanding rows.
    """
    n = F.coalesce(F.col("n"), F.lit(0))
    return (diagnoses.join(_treatments_per_diagnosis(db), "did", "left")
            .withColumn("pairs", F.greatest(n, F.lit(1)))
            .withColumn("treated", n))


def treatment_rate_by_diagnosis(db: ClinicTables) -> DataFrame:
    """Share of diagnosis-treatment pairs that have a treatment, per diagnosis label."""
    pairs = _diagnosis_pairs(db.diagnosis_info.select("did", "diagnosis"), db)
    grouped = group_labels(pairs, ["diagnosis"], {
        "total_cases": ("sum", F.col("pairs")), "treated_cases": ("sum", F.col("treated"))})
    return (grouped
            .select("diagnosis", F.col("total_cases").cast(LONG).alias("total_cases"),
                    F.col("treated_cases").cast(LONG).alias("treated_cases"),
                    percent(F.col("treated_cases"), F.col("total_cases")).alias("treatment_rate_pct"))
            .orderBy(F.desc("treatment_rate_pct"), F.asc_nulls_first("diagnosis")))


def patient_funnel(db: ClinicTables) -> DataFrame:
    """Patients reaching each stage: registered, visited, diagnosed, treated.

    Stage flags are rolled up visit by visit and then per patient, so each step
    shuffles one row per key rather than the joined fact rows.
    """
    treated_dids = (db.treatment_info.where(F.col("did").isNotNull())
                    .select("did").distinct().withColumn("t", F.lit(1)))
    per_visit = (db.diagnosis_info.where(F.col("cid").isNotNull()).select("cid", "did")
                 .join(treated_dids, "did", "left")
                 .groupBy("cid").agg(F.max(F.coalesce("t", F.lit(0))).alias("treated")))
    per_patient = (db.consultation_info.where(F.col("pid").isNotNull()).select("pid", "cid")
                   .join(per_visit, "cid", "left")
                   .groupBy("pid").agg(
                       F.max(F.col("treated").isNotNull().cast("int")).alias("diagnosed"),
                       F.max(F.coalesce("treated", F.lit(0))).alias("treated"),
                       F.lit(1).alias("visited")))
    return (db.patient_info.select("pid").join(per_patient, "pid", "left")
            .agg(F.count(F.lit(1)).alias("total_patients"),
                 F.count_if(F.col("visited") == 1).alias("patients_with_visits"),
                 F.count_if(F.col("diagnosed") == 1).alias("patients_with_diagnosis"),
                 F.count_if(F.col("treated") == 1).alias("patients_with_treatment")))


def _dated_treatment_delays(db: ClinicTables) -> DataFrame:
    """``tcid, delay`` for distinct dated treatments linked to a diagnosis and its visit."""
    treatments = unique_treatments(
        db.treatment_info.where(F.col("treatment_date").isNotNull()), "did", "treatment_date", "tcid")
    linked = (treatments
              .join(db.diagnosis_info.select("did", "cid"), "did")
              .join(db.consultation_info.select("cid", "visit_date"), "cid"))
    return linked.select("tcid", F.datediff("treatment_date", "visit_date").alias("delay"))


def _delays_per_tcid(db: ClinicTables) -> DataFrame:
    return _dated_treatment_delays(db).groupBy("tcid").agg(
        F.count(F.lit(1)).alias("cases"),
        F.sum("delay").cast(LONG).alias("delay_sum"),
        F.count("delay").alias("delay_n"),
        F.max("delay").alias("delay_max"),
        F.min("delay").alias("delay_min"))


def days_to_treatment(db: ClinicTables) -> DataFrame:
    """Mean visit-to-treatment days per procedure-name group (1 dp), longest first."""
    per_tcid = _delays_per_tcid(db).join(
        db.treatment_costs.select("tcid", "treatment"), "tcid")
    grouped = group_labels(per_tcid, ["treatment"], {
        "total_cases": ("sum", F.col("cases")),
        "delay_sum": ("sum", F.col("delay_sum")),
        "delay_n": ("sum", F.col("delay_n"))})
    return (grouped
            .select("treatment",
                    round_ratio(F.col("delay_sum"), F.col("delay_n"), 1, T.DecimalType(12, 1),
                                scale=0).alias("avg_days_to_treatment"),
                    F.col("total_cases").cast(LONG).alias("total_cases"))
            .orderBy(F.desc_nulls_last("avg_days_to_treatment"), F.asc_nulls_first("treatment")))


def diagnosis_by_age_gender(db: ClinicTables, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Diagnosis rows per (age band on ``as_of``, gender group, diagnosis group)."""
    per_patient = (db.diagnosis_info.select("cid", "diagnosis")
                   .join(db.consultation_info.select("cid", "pid"), "cid")
                   .groupBy("pid", "diagnosis").agg(F.count(F.lit(1)).alias("n")))
    rows = (per_patient.join(db.patient_info.select("pid", "dob", "gender"), "pid")
            .withColumn("age_group", age_band("dob", as_of, AGE_BANDS_HYPHEN)))
    grouped = group_labels(rows, ["gender", "diagnosis"], {"cases": ("sum", F.col("n"))},
                           keys=["age_group"])
    return (grouped.select("age_group", "gender", "diagnosis", F.col("cases").cast(LONG).alias("cases"))
            .orderBy("age_group", F.asc_nulls_first("gender"), F.desc("cases"),
                     F.asc_nulls_first("diagnosis")))


def _doctor_case_groups(db: ClinicTables) -> DataFrame:
    """``doctor_name, department, total_cases`` over doctors with a known department."""
    per_doc = (db.diagnosis_info.where(F.col("docid").isNotNull())
               .groupBy("docid").agg(F.count(F.lit(1)).alias("n")))
    depts = db.dept_info.select("deptid", F.col("name").alias("department"))
    doctors = (db.doctor_info.select("docid", F.col("name").alias("doctor_name"), "deptid")
               .join(depts, "deptid")
               .join(per_doc, "docid", "left"))
    grouped = group_labels(doctors, ["doctor_name", "department"],
                           {"total_cases": ("sum", F.coalesce(F.col("n"), F.lit(0)))})
    return grouped.withColumn("total_cases", F.col("total_cases").cast(LONG))


def doctor_workload(db: ClinicTables, min_cases: int = 2) -> DataFrame:
    """Cases per (doctor name, department) group, for groups with at least ``min_cases``."""
    return (_doctor_case_groups(db).where(F.col("total_cases") >= min_cases)
            .select("department", "doctor_name", "total_cases")
            .orderBy(F.desc("total_cases"), F.asc_nulls_first("department"),
                     F.asc_nulls_first("doctor_name")))


def idle_doctors(db: ClinicTables) -> DataFrame:
    """(doctor name, department) groups none of whose doctors has a diagnosis."""
    return (_doctor_case_groups(db).where(F.col("total_cases") == 0)
            .select("doctor_name", "department"))


def treatment_rate_by_doctor(db: ClinicTables) -> DataFrame:
    """Share of treated diagnosis-treatment pairs per (doctor name, diagnosis label).

    Pairs are summed per ``(docid, diagnosis)`` before doctors are joined, so the
    doctor join sees one row per doctor and label, not one per diagnosis.
    """
    pairs = (_diagnosis_pairs(db.diagnosis_info.where(F.col("docid").isNotNull())
                              .select("did", "docid", "diagnosis"), db)
             .groupBy("docid", "diagnosis").agg(F.sum("pairs").alias("pairs"),
                                                F.sum("treated").alias("treated"))
             .join(db.doctor_info.select("docid", F.col("name").alias("doctor_name")), "docid"))
    grouped = group_labels(pairs, ["doctor_name", "diagnosis"], {
        "total_cases": ("sum", F.col("pairs")), "treated_cases": ("sum", F.col("treated"))})
    return (grouped
            .select("doctor_name", "diagnosis",
                    F.col("total_cases").cast(LONG).alias("total_cases"),
                    F.col("treated_cases").cast(LONG).alias("treated_cases"),
                    percent(F.col("treated_cases"), F.col("total_cases")).alias("treatment_rate_pct"))
            .orderBy(F.desc("treatment_rate_pct"), F.asc_nulls_first("doctor_name"),
                     F.asc_nulls_first("diagnosis")))


def treatment_delay_stats(db: ClinicTables) -> DataFrame:
    """Delay count, mean (2 dp), max and min per catalog procedure id, longest mean first."""
    per_tcid = _delays_per_tcid(db).join(
        db.treatment_costs.select("tcid", "treatment"), "tcid")
    return (per_tcid
            .select("tcid", "treatment",
                    F.col("cases").alias("total_cases"),
                    round_ratio(F.col("delay_sum"), F.col("delay_n"), 2, T.DecimalType(12, 2),
                                scale=0).alias("avg_delay_days"),
                    F.col("delay_max").cast("int").alias("max_delay_days"),
                    F.col("delay_min").cast("int").alias("min_delay_days"))
            .orderBy(F.desc_nulls_last("avg_delay_days"), "tcid"))
