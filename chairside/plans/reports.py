"""Report and audit jobs: read the clinic tables stored under ``path`` and answer one question.

Each job has the signature ``job(spark, path) -> DataFrame`` and returns a lazy
DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside.operators import audit, billing, cascade, cleaning, clinical, histories, identity, integrity, payments, revenue, sequences
from chairside.sources.tables import load_tables


def _db(spark: SparkSession, path: str):
    return load_tables(spark, path)


# Clinical reports.
def patient_count(spark: SparkSession, path: str) -> DataFrame:
    return clinical.patient_count(_db(spark, path))


def patients_by_gender(spark: SparkSession, path: str) -> DataFrame:
    return clinical.patients_by_gender(_db(spark, path))


def patients_by_age(spark: SparkSession, path: str) -> DataFrame:
    return clinical.patients_by_age(_db(spark, path))


def patients_by_location(spark: SparkSession, path: str) -> DataFrame:
    return clinical.patients_by_location(_db(spark, path))


def visits_by_month(spark: SparkSession, path: str) -> DataFrame:
    return clinical.visits_by_month(_db(spark, path))


def treatments_per_visit(spark: SparkSession, path: str) -> DataFrame:
    return clinical.treatments_per_visit(_db(spark, path))


def top_complaints(spark: SparkSession, path: str) -> DataFrame:
    return clinical.top_complaints(_db(spark, path))


def diagnosis_frequency(spark: SparkSession, path: str) -> DataFrame:
    return clinical.diagnosis_frequency(_db(spark, path))


def treatment_rate_by_diagnosis(spark: SparkSession, path: str) -> DataFrame:
    return clinical.treatment_rate_by_diagnosis(_db(spark, path))


def patient_funnel(spark: SparkSession, path: str) -> DataFrame:
    return clinical.patient_funnel(_db(spark, path))


def days_to_treatment(spark: SparkSession, path: str) -> DataFrame:
    return clinical.days_to_treatment(_db(spark, path))


def diagnosis_by_age_gender(spark: SparkSession, path: str) -> DataFrame:
    return clinical.diagnosis_by_age_gender(_db(spark, path))


def doctor_workload(spark: SparkSession, path: str) -> DataFrame:
    return clinical.doctor_workload(_db(spark, path))


def treatment_rate_by_doctor(spark: SparkSession, path: str) -> DataFrame:
    return clinical.treatment_rate_by_doctor(_db(spark, path))


def idle_doctors(spark: SparkSession, path: str) -> DataFrame:
    return clinical.idle_doctors(_db(spark, path))


def treatment_delay_stats(spark: SparkSession, path: str) -> DataFrame:
    return clinical.treatment_delay_stats(_db(spark, path))


# Revenue reports.
def revenue_totals(spark: SparkSession, path: str) -> DataFrame:
    return revenue.revenue_totals(_db(spark, path))


def revenue_mix(spark: SparkSession, path: str) -> DataFrame:
    return revenue.revenue_mix(_db(spark, path))


def revenue_by_payment_model(spark: SparkSession, path: str) -> DataFrame:
    return revenue.revenue_by_payment_model(_db(spark, path))


def bill_range_by_payment_model(spark: SparkSession, path: str) -> DataFrame:
    return revenue.bill_range_by_payment_model(_db(spark, path))


def bill_amount_quantiles(spark: SparkSession, path: str) -> DataFrame:
    return revenue.bill_amount_quantiles(_db(spark, path))


def revenue_by_treatment(spark: SparkSession, path: str) -> DataFrame:
    return revenue.revenue_by_treatment(_db(spark, path))


def top_treatments(spark: SparkSession, path: str) -> DataFrame:
    return revenue.top_treatments(_db(spark, path))


def revenue_by_patient(spark: SparkSession, path: str) -> DataFrame:
    return revenue.revenue_by_patient(_db(spark, path))


def extreme_bills(spark: SparkSession, path: str) -> DataFrame:
    return revenue.extreme_bills(_db(spark, path))


def approx_patients_by_month(spark: SparkSession, path: str) -> DataFrame:
    return revenue.approx_patients_by_month(_db(spark, path))


def revenue_by_month(spark: SparkSession, path: str) -> DataFrame:
    return revenue.revenue_by_month(_db(spark, path))


def doctor_revenue(spark: SparkSession, path: str) -> DataFrame:
    return revenue.doctor_revenue(_db(spark, path))


# Audits.
def untreated_diagnoses(spark: SparkSession, path: str) -> DataFrame:
    return audit.untreated_diagnoses(_db(spark, path))


def unbilled_treatments(spark: SparkSession, path: str) -> DataFrame:
    return audit.unbilled_treatments(_db(spark, path))


def duplicate_bills(spark: SparkSession, path: str) -> DataFrame:
    return audit.duplicate_bills(_db(spark, path))


def billed_before_treatment(spark: SparkSession, path: str) -> DataFrame:
    return audit.billed_before_treatment(_db(spark, path))


def paid_without_coverage(spark: SparkSession, path: str) -> DataFrame:
    return audit.paid_without_coverage(_db(spark, path))


def nonpositive_patient_amounts(spark: SparkSession, path: str) -> DataFrame:
    return audit.nonpositive_patient_amounts(_db(spark, path))


def policy_mismatch_visits(spark: SparkSession, path: str) -> DataFrame:
    return audit.policy_mismatch_visits(_db(spark, path))


def billing_lag_stats(spark: SparkSession, path: str) -> DataFrame:
    return audit.billing_lag_stats(_db(spark, path))


def billing_reconciliation(spark: SparkSession, path: str) -> DataFrame:
    return audit.billing_reconciliation(_db(spark, path))


def unbilled_billable_treatments(spark: SparkSession, path: str) -> DataFrame:
    return billing.unbilled_billable_treatments(_db(spark, path))


# Integrity checks and dry runs.
def duplicate_keys(spark: SparkSession, path: str) -> DataFrame:
    return integrity.duplicate_keys(_db(spark, path))


def column_violations(spark: SparkSession, path: str) -> DataFrame:
    return integrity.column_violations(_db(spark, path))


def orphan_rows(spark: SparkSession, path: str) -> DataFrame:
    return integrity.orphan_rows(_db(spark, path))


def data_quality_summary(spark: SparkSession, path: str) -> DataFrame:
    return integrity.data_quality_summary(_db(spark, path))


def duplicate_patients(spark: SparkSession, path: str) -> DataFrame:
    return cleaning.duplicate_patients(_db(spark, path))


def dedupe_loss_preview(spark: SparkSession, path: str) -> DataFrame:
    """Rows per table that contact-number de-duplication would delete; changes nothing."""
    db = _db(spark, path)
    return cascade.delete_impact(db, "patient_info", cleaning.duplicate_patients(db).select("pid"))


def department_delete_check(spark: SparkSession, path: str) -> DataFrame:
    """Rows per table before and after deleting the lowest-numbered department; changes nothing."""
    db = _db(spark, path)
    first = db.dept_info.agg(F.min("deptid").alias("deptid"))
    return cascade.delete_impact(db, "dept_info", first)


# Reports on cleaned tables (cleaned in the plan, nothing written). Each reaches
# diagnoses, treatments and bills only through a kept visit, so cleaning patients
# and visits gives the answer of the full cleaning.
def cleaned_patient_funnel(spark: SparkSession, path: str) -> DataFrame:
    return clinical.patient_funnel(cleaning.clean_patients_and_visits(_db(spark, path)))


def cleaned_patients_by_location(spark: SparkSession, path: str) -> DataFrame:
    return clinical.patients_by_location(cleaning.clean_patients_and_visits(_db(spark, path)))


def cleaned_top_complaints(spark: SparkSession, path: str) -> DataFrame:
    return clinical.top_complaints(cleaning.clean_patients_and_visits(_db(spark, path)))


def cleaned_revenue_by_patient(spark: SparkSession, path: str) -> DataFrame:
    return revenue.revenue_by_patient(cleaning.clean_patients_and_visits(_db(spark, path)))


# Identity resolution.
def patient_identity_clusters(spark: SparkSession, path: str) -> DataFrame:
    return identity.patient_identity_clusters(_db(spark, path))


# Receivables.
def _payments(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(f"{path.rstrip('/')}/payments.parquet")


def unpaid_patient_balance(spark: SparkSession, path: str) -> DataFrame:
    return payments.unpaid_patient_balance(_db(spark, path), _payments(spark, path))


def insurer_collection_rates(spark: SparkSession, path: str) -> DataFrame:
    return payments.insurer_collection_rates(_db(spark, path), _payments(spark, path))


# Care over time, and revenue with subtotals.
def allergy_conflicts(spark: SparkSession, path: str) -> DataFrame:
    return audit.allergy_conflicts(_db(spark, path))


def treatment_sequences(spark: SparkSession, path: str) -> DataFrame:
    return sequences.treatment_sequences(_db(spark, path))


def untreated_over_time(spark: SparkSession, path: str) -> DataFrame:
    return histories.untreated_over_time(_db(spark, path))


def care_episodes(spark: SparkSession, path: str) -> DataFrame:
    return histories.care_episodes(_db(spark, path))


def revenue_subtotals(spark: SparkSession, path: str) -> DataFrame:
    return revenue.revenue_subtotals(_db(spark, path))
