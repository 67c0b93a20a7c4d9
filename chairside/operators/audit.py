"""Audits of clinical records and stored bills.

Each audit filters first (anti joins, predicates on the bill or treatment) and
attaches descriptive columns -- patient names, procedure names -- last, so the
wide joins only see the rows that are reported.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chairside.functions.labels import group_labels
from chairside.functions.numbers import round_ratio
from chairside.functions.people import patient_name
from chairside.operators.billing import expected_shares
from chairside.operators.links import unique_treatments
from chairside.sources.tables import ClinicTables


def _patients(db: ClinicTables) -> DataFrame:
    return db.patient_info.select("pid", patient_name().alias("patient_name"))


def _catalog(db: ClinicTables) -> DataFrame:
    return db.treatment_costs.select("tcid", "treatment")


def _to_patient(rows: DataFrame, db: ClinicTables) -> DataFrame:
    """Follow ``did`` to the diagnosis, ``cid`` to the visit and ``pid`` to the patient."""
    return (rows.join(db.diagnosis_info.select("did", "cid"), "did")
            .join(db.consultation_info.select("cid", "pid"), "cid")
            .join(_patients(db), "pid"))


def _linked_bills(bills: DataFrame, db: ClinicTables, *treatment_columns: str) -> DataFrame:
    """Bills joined to their (distinct) treatment row, keeping ``treatment_columns``."""
    treatments = unique_treatments(db.treatment_info, "did", "tcid", *treatment_columns)
    return bills.join(treatments, "tid")


def untreated_diagnoses(db: ClinicTables) -> DataFrame:
    """Diagnoses of known patients' visits that no treatment refers to."""
    treated = db.treatment_info.where(F.col("did").isNotNull()).select("did")
    untreated = db.diagnosis_info.join(treated, "did", "left_anti")
    doctors = db.doctor_info.select("docid", F.col("name").alias("doctor_name"))
    rows = (untreated.join(db.consultation_info.select("cid", "pid", "visit_date"), "cid")
            .join(_patients(db), "pid")
            .join(doctors, "docid", "left"))
    return (rows.select("pid", "patient_name", "diagnosis", F.col("notes").alias("diagnosis_notes"),
                        "doctor_name", "visit_date")
            .orderBy("pid", F.asc_nulls_first("diagnosis")))


def unbilled_treatments(db: ClinicTables) -> DataFrame:
    """Treatments of known patients with no bill, whatever kept billing from pricing them."""
    treatments = unique_treatments(db.treatment_info, "treatment_date", "did", "tcid")
    unbilled = treatments.join(db.billing_info.select("tid"), "tid", "left_anti")
    rows = _to_patient(unbilled.join(_catalog(db), "tcid"), db)
    return rows.select("tid", "treatment", "treatment_date", "pid", "patient_name")


def duplicate_bills(db: ClinicTables) -> DataFrame:
    """Treatments billed more than once, with all their bids (sorted, comma-joined).

    Treatments with several bills are found by a partially aggregated count first;
    bill ids are gathered only for those.
    """
    counts = (db.billing_info.groupBy("tid").agg(F.count(F.lit(1)).alias("billing_count"))
              .where(F.col("billing_count") > 1))
    bids = (db.billing_info.select("tid", "bid").join(counts.select("tid"), "tid", "left_semi")
            .groupBy("tid").agg(F.array_join(F.array_sort(F.collect_list("bid")), ",")
                                .alias("duplicate_bids")))
    rows = _to_patient(_linked_bills(counts.join(bids, "tid"), db), db)
    return rows.select("tid", "billing_count", "duplicate_bids", "pid", "patient_name")


def billed_before_treatment(db: ClinicTables) -> DataFrame:
    """Bills dated before the treatment they charge for."""
    bills = _linked_bills(db.billing_info.select("bid", "tid", "billing_date"), db, "treatment_date")
    early = bills.where(F.col("billing_date") < F.col("treatment_date"))
    rows = _to_patient(early.join(_catalog(db), "tcid"), db)
    return rows.select("bid", "tid", "treatment", "billing_date", "treatment_date", "pid", "patient_name")


def paid_without_coverage(db: ClinicTables) -> DataFrame:
    """Bills with an insurer amount although the visit's policy covers 0%."""
    paid = db.billing_info.where(F.col("insurance_amount") > 0).select("bid", "tid", "insurance_amount")
    linked = (_linked_bills(paid, db)
              .join(db.diagnosis_info.select("did", "cid"), "did")
              .join(db.consultation_info.select("cid", "pid", "insid"), "cid"))
    uncovered = db.insurance_info.where(F.col("coverage_percentage") == 0).select(
        "insid", F.col("company").alias("insurance_company"), "payment_model", "coverage_percentage")
    rows = (linked.join(uncovered, "insid")
            .join(_patients(db), "pid")
            .join(_catalog(db), "tcid"))
    return rows.select("bid", "pid", "patient_name", "treatment", "insurance_company", "payment_model",
                       "coverage_percentage", "insurance_amount")


def nonpositive_patient_amounts(db: ClinicTables) -> DataFrame:
    """Bills where the patient owes nothing or less, full coverage included."""
    owed = db.billing_info.where(F.col("patient_amount") <= 0).select(
        "bid", "tid", "patient_amount", "gross_amount")
    rows = _to_patient(_linked_bills(owed, db).join(_catalog(db), "tcid"), db)
    return (rows.select("bid", "tid", "pid", "patient_name", "treatment", "patient_amount", "gross_amount")
            .orderBy("bid"))


def billing_exceptions(db: ClinicTables) -> DataFrame:
    """All billing audit findings as ``rule, tid, bid`` (``bid`` NULL for unbilled treatments).

    The rules are those of the five audits above -- ``unbilled``,
    ``duplicate_bill``, ``billed_before_treatment``, ``paid_without_coverage``,
    ``nonpositive_patient_amount`` -- found in one pass: distinct treatments are
    left-joined to their bills and bill counts on ``tid`` (one shared
    partitioning), walked once through diagnosis, visit and patient, and each rule
    becomes a flag on the joined row.
    """
    treatments = unique_treatments(db.treatment_info, "treatment_date", "did", "tcid")
    bills = db.billing_info.select("tid", "bid", "billing_date", "insurance_amount", "patient_amount")
    per_tid = db.billing_info.groupBy("tid").agg(F.count(F.lit(1)).alias("n_bills"))
    policies = db.insurance_info.select("insid", "coverage_percentage")
    catalog = db.treatment_costs.select("tcid", F.lit(True).alias("_catalog"))
    rows = (treatments.join(bills, "tid", "left").join(per_tid, "tid", "left")
            .join(db.diagnosis_info.select("did", "cid"), "did")
            .join(db.consultation_info.select("cid", "pid", "insid"), "cid")
            .join(db.patient_info.select("pid"), "pid", "left_semi")
            .join(policies, "insid", "left")
            .join(catalog, "tcid", "left"))
    billed = F.col("bid").isNotNull()
    priced = billed & F.col("_catalog").isNotNull()
    rules = F.array(
        F.when(~billed & F.col("_catalog").isNotNull(), F.lit("unbilled")),
        F.when(billed & (F.col("n_bills") > 1), F.lit("duplicate_bill")),
        F.when(priced & (F.col("billing_date") < F.col("treatment_date")), F.lit("billed_before_treatment")),
        F.when(priced & (F.col("coverage_percentage") == 0) & (F.col("insurance_amount") > 0),
               F.lit("paid_without_coverage")),
        F.when(priced & (F.col("patient_amount") <= 0), F.lit("nonpositive_patient_amount")),
    )
    return (rows.select(F.explode(F.array_compact(rules)).alias("rule"), "tid", "bid")
            .distinct())


def billing_reconciliation(db: ClinicTables) -> DataFrame:
    """Every disagreement between a stored bill and the current catalog, policy and rules.

    Checks, one output row each: ``unlinked`` (treatment, diagnosis, visit, policy
    or catalog row missing), ``treatment_cost``, ``gross_amount``,
    ``insurance_amount``, ``patient_amount``, ``payment_model`` and
    ``billing_date`` (before the treatment, more than 7 days after, or the
    treatment undated). The stored fee allocation is not checked.
    """
    treatments = unique_treatments(db.treatment_info, "did", "tcid", "treatment_date")
    policies = db.insurance_info.select("insid", F.col("payment_model").alias("policy_model"),
                                        "coverage_percentage", "discount_percentage",
                                        F.lit(True).alias("_policy"))
    catalog = db.treatment_costs.select(
        "tcid", F.col("treatment_cost").alias("catalog_cost"), F.lit(True).alias("_catalog"))
    rows = (db.billing_info
            .join(treatments, "tid", "left")
            .join(db.diagnosis_info.select("did", "cid"), "did", "left")
            .join(db.consultation_info.select("cid", "insid", F.lit(True).alias("_visit")), "cid", "left")
            .join(policies, "insid", "left")
            .join(catalog, "tcid", "left"))
    rows = expected_shares(rows)
    linked = (F.col("did").isNotNull() & F.col("cid").isNotNull() & F.col("_visit").isNotNull()
              & F.col("_policy").isNotNull() & F.col("_catalog").isNotNull())
    # A bill without its treatment has a NULL did after the left join, so `linked` covers it.
    lag = F.datediff("billing_date", "treatment_date")
    checks = F.array(
        F.when(~linked, F.lit("unlinked")),
        F.when(linked & ~F.col("treatment_cost").eqNullSafe(F.col("catalog_cost")), F.lit("treatment_cost")),
        F.when(linked & ~F.col("gross_amount").eqNullSafe(
            F.col("treatment_cost") + F.col("consultation_fee")), F.lit("gross_amount")),
        F.when(linked & ~F.col("insurance_amount").eqNullSafe(F.col("expected_insurance")),
               F.lit("insurance_amount")),
        F.when(linked & ~F.col("patient_amount").eqNullSafe(F.col("expected_patient")),
               F.lit("patient_amount")),
        F.when(linked & ~F.col("payment_model").eqNullSafe(F.col("policy_model")), F.lit("payment_model")),
        F.when(linked & (F.col("treatment_date").isNull() | (lag < 0) | (lag > 7)), F.lit("billing_date")),
    )
    return (rows.select("bid", "tid", F.explode(F.array_compact(checks)).alias("check"))
            .distinct())


def policy_mismatch_visits(db: ClinicTables) -> DataFrame:
    """Visits billed to a policy that belongs to another patient.

    A visit reaches a patient both directly and through its policy, and nothing in
    the schema forces the two to agree. Lists visits whose policy exists and names
    a patient (not a group policy) other than the visit's own patient.
    """
    policies = db.insurance_info.where(F.col("pid").isNotNull()).select(
        "insid", F.col("pid").alias("policy_pid"))
    visits = db.consultation_info.where(F.col("pid").isNotNull()).select("cid", "pid", "insid", "visit_date")
    return (visits.join(policies, "insid")
            .where(F.col("pid") != F.col("policy_pid"))
            .select("cid", "visit_date", "pid", "insid", "policy_pid"))


def billing_lag_stats(db: ClinicTables) -> DataFrame:
    """Days from treatment to bill per payment-model group: bills, mean (2 dp), min and max.

    Bills are joined exactly to their (distinct) treatment; bills of undated
    treatments count in ``bills`` but not in the day statistics.
    """
    lag = F.datediff("billing_date", "treatment_date")
    rows = (db.billing_info.select("tid", "billing_date", "payment_model")
            .join(unique_treatments(db.treatment_info, "treatment_date"), "tid")
            .withColumn("lag", lag))
    grouped = group_labels(rows, ["payment_model"], {
        "bills": ("count", None), "lag_sum": ("sum", F.col("lag")), "lag_n": ("count", F.col("lag")),
        "min_lag": ("min", F.col("lag")), "max_lag": ("max", F.col("lag"))})
    return (grouped.select("payment_model", F.col("bills").cast("long").alias("bills"),
                           round_ratio(F.col("lag_sum"), F.col("lag_n"), 2, T.DecimalType(12, 2), scale=0)
                           .alias("avg_lag_days"),
                           F.col("min_lag").cast("int").alias("min_lag_days"),
                           F.col("max_lag").cast("int").alias("max_lag_days"))
            .orderBy(F.desc("bills"), F.asc_nulls_first("payment_model")))


def _mentions(text: str, *words: str) -> Column:
    return reduce(and_, (F.lower(text).contains(word) for word in words))


def allergy_conflicts(db: ClinicTables) -> DataFrame:
    """Penicillins prescribed to patients with a penicillin allergy on record.

    A visit records the allergy in its medical history or in the notes of one of its
    diagnoses. "No allergy to penicillin" counts as well: staff review each row. Only visits
    that record one and treatments that prescribe a penicillin are joined.
    """
    noted = db.diagnosis_info.where(_mentions("notes", "allerg", "penicillin")).select("cid").distinct().withColumn("noted", F.lit(True))
    visits = db.consultation_info.where("pid is not null")
    allergic = (visits.select("cid", "pid", "visit_date", _mentions("medical_history", "allerg", "penicillin").alias("told"))
                .join(noted, "cid", "left").where("told or noted").groupBy("pid").agg(F.min("visit_date").alias("recorded_on")))
    prescribed = db.treatment_info.where(_mentions("prescription", "penicillin") | _mentions("prescription", "amoxicillin"))
    return (unique_treatments(prescribed, "did", "treatment_date", "prescription").join(db.diagnosis_info.select("did", "cid"), "did")
            .join(visits.select("cid", "pid"), "cid").join(allergic, "pid")
            .select("tid", "pid", "treatment_date", "prescription", "recorded_on", (F.col("recorded_on") <= F.col("treatment_date")).alias("known_before")))
