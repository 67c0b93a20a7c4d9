"""Billing: one bill per treatment, split between insurer and patient.

The pricing rules:

* A treatment is billable when its diagnosis, that diagnosis's visit, the visit's
  policy and its catalog row all exist, and its date, the policy's payment model
  and the visit's fee are known. Exact copies of a treatment row give one bill.
* Within a visit the unbilled treatment with the earliest ``(treatment_date, tid)``
  carries the visit's consultation fee; the others carry 0.
  ``gross = catalog cost + allocated fee``.
* The payment model, stripped of outer white space and lower-cased, decides the
  split: ``copay`` -- the insurer pays ``gross * coverage / 100`` and the patient
  the rest of the *unrounded* share; ``dental discount`` -- the patient pays
  ``gross * (1 - discount / 100)`` and the insurer nothing; anything else -- the
  patient pays gross. Each share is rounded to cents separately, half to even.
* ``bid`` is ``'B' + tid``; the billing date lies 0-7 days after the treatment,
  the lag being a hash of ``tid`` so that a retried task writes the same date.
* The payment model is stored as spelled on the policy.

Pricing is one lazy plan: joins, an anti join against existing bills, a
per-visit minimum and a projection. Jobs that write bills first checkpoint the
billable rows, which fee allocation reads twice. No treatment row passes
through the driver.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chairside.functions.numbers import cents_half_even
from chairside.operators.links import unique_treatments
from chairside.sources.tables import ClinicTables
from chairside.sources.workspace import ensure_checkpoint_dir

BILL_COLUMNS = ("bid", "tid", "billing_date", "treatment_cost", "consultation_fee",
                "gross_amount", "insurance_amount", "patient_amount", "payment_model")
BILLABLE_COLUMNS = ("tid", "treatment_date", "cid", "treatment_cost", "consultation_fee",
                    "payment_model", "coverage_percentage", "discount_percentage")

PRICE = T.DecimalType(8, 2)
AMOUNT = T.DecimalType(10, 2)
HUNDREDTH = Decimal("0.01")


def billable_treatments(db: ClinicTables, billed: DataFrame | None = None) -> DataFrame:
    """Distinct billable treatments with everything pricing needs (``BILLABLE_COLUMNS``).

    With ``billed`` (bills, or any frame with a ``tid`` column) treatments that
    already have a bill are dropped first: the copies are removed and the anti
    join done on one shuffle by ``tid``, before the joins move the rows again.
    """
    dated = db.treatment_info.where(F.col("treatment_date").isNotNull()).select(
        "tid", "treatment_date", "did", "tcid")
    if billed is None:
        treatments = unique_treatments(dated)
    else:
        treatments = skip_billed(unique_treatments(dated), billed)
    visits = (db.consultation_info.where(F.col("consultation_fee").isNotNull())
              .select("cid", "insid", "consultation_fee"))
    policies = (db.insurance_info.where(F.col("payment_model").isNotNull())
                .select("insid", "payment_model", "coverage_percentage", "discount_percentage"))
    catalog = db.treatment_costs.select("tcid", "treatment_cost")
    rows = (treatments
            .join(db.diagnosis_info.select("did", "cid"), "did")
            .join(visits, "cid")
            .join(policies, "insid")
            .join(catalog, "tcid"))
    return rows.select(*BILLABLE_COLUMNS)


def skip_billed(rows: DataFrame, bills: DataFrame) -> DataFrame:
    """Drop rows whose ``tid`` already has a bill, so a rerun adds nothing."""
    return rows.join(bills.select("tid"), "tid", "left_anti")


def billed_visits(db: ClinicTables, bills: DataFrame | None = None) -> DataFrame:
    """``cid`` of visits that already have a bill for any of their treatments."""
    bills = db.billing_info if bills is None else bills
    tids = bills.select("tid").distinct()
    return (tids.join(unique_treatments(db.treatment_info, "did"), "tid")
            .join(db.diagnosis_info.select("did", "cid"), "did")
            .select("cid").distinct())


def allocate_visit_fee(rows: DataFrame, charged_visits: DataFrame | None = None) -> DataFrame:
    """Give each visit's fee to its earliest ``(treatment_date, tid)`` row; 0 to the rest.

    Visits listed in ``charged_visits`` (column ``cid``) were charged before and get 0
    on every row. The carrier is found with a per-visit minimum (partially
    aggregated before the shuffle, so a visit with very many treatments is no
    hotspot) and joined back on the unique ``tid``. Adds ``gross_amount``.
    """
    candidates = rows
    if charged_visits is not None:
        candidates = rows.join(charged_visits.select("cid"), "cid", "left_anti")
    carriers = (candidates.groupBy("cid")
                .agg(F.min(F.struct("treatment_date", "tid")).alias("first"))
                .select(F.col("first.tid").alias("tid"), F.lit(True).alias("_carrier")))
    fee = F.when(F.col("_carrier"), F.col("consultation_fee")).otherwise(F.lit(0)).cast(PRICE)
    return (rows.join(carriers, "tid", "left")
            .withColumn("consultation_fee", fee)
            .withColumn("gross_amount", (F.col("treatment_cost") + F.col("consultation_fee")).cast(AMOUNT))
            .drop("_carrier"))


def normalized_model(c: Column | str = "payment_model") -> Column:
    """Payment model with outer white space removed, lower-cased."""
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def payment_shares(gross: Column, model: Column, coverage: Column, discount: Column) -> tuple[Column, Column]:
    """Insurer and patient shares of ``gross`` under the pricing rules, rounded half to even."""
    m = normalized_model(model)
    covered = gross * F.coalesce(coverage, F.lit(0)) * F.lit(HUNDREDTH)
    discounted = gross - gross * F.coalesce(discount, F.lit(0)) * F.lit(HUNDREDTH)
    insurance = F.when(m == "copay", covered).otherwise(F.lit(0))
    patient = (F.when(m == "copay", gross - covered)
               .when(m == "dental discount", discounted)
               .otherwise(gross))
    return cents_half_even(insurance, AMOUNT), cents_half_even(patient, AMOUNT)


def split_payment(rows: DataFrame) -> DataFrame:
    """Add ``insurance_amount`` and ``patient_amount`` from gross and the policy."""
    insurance, patient = payment_shares(F.col("gross_amount"), F.col("payment_model"),
                                        F.col("coverage_percentage"), F.col("discount_percentage"))
    return rows.withColumn("insurance_amount", insurance).withColumn("patient_amount", patient)


def default_lag(tid: Column | str = "tid") -> Column:
    """0-7 days derived from ``md5(tid)``: stable across retries and engines."""
    t = F.col(tid) if isinstance(tid, str) else tid
    return (F.conv(F.substring(F.md5(t), 1, 8), 16, 10).cast("bigint") % 8).cast("int")


def stamp_bills(rows: DataFrame, lag_days: int | Column | None = None) -> DataFrame:
    """Add ``bid`` ('B' + tid) and ``billing_date`` (treatment date + lag); keep bill columns."""
    lag = default_lag() if lag_days is None else (
        F.lit(lag_days) if isinstance(lag_days, int) else lag_days)
    return (rows.withColumn("bid", F.concat(F.lit("B"), F.col("tid")))
            .withColumn("billing_date", F.date_add(F.col("treatment_date"), lag))
            .select(*BILL_COLUMNS))


def price_bills(rows: DataFrame, charged_visits: DataFrame | None = None,
                lag_days: int | Column | None = None, materialize: bool = False) -> DataFrame:
    """Turn billable rows into bills: allocate fees, split, stamp.

    Fee allocation reads ``rows`` twice (for the per-visit minimum and for the
    bills). With ``materialize`` the rows are computed once and saved as a
    reliable checkpoint in the shared folder, so the join chain behind them is
    not run twice; jobs that write bills use it.
    """
    if materialize:
        ensure_checkpoint_dir(rows.sparkSession)
        rows = rows.checkpoint()
    return stamp_bills(split_payment(allocate_visit_fee(rows, charged_visits)), lag_days)


def new_bills(db: ClinicTables, fee_scope: str = "run", lag_days: int | Column | None = None,
              materialize: bool = False) -> DataFrame:
    """Bills for every billable treatment that has none yet.

    ``fee_scope="run"`` charges a visit's fee to the earliest treatment billed in
    this run, even if the visit was billed before. ``fee_scope="visit"`` charges it
    at most once across runs: visits that already have a bill carry no fee.
    """
    if fee_scope not in ("run", "visit"):
        raise ValueError("fee_scope must be 'run' or 'visit'")
    rows = billable_treatments(db, db.billing_info)
    charged = billed_visits(db) if fee_scope == "visit" else None
    return price_bills(rows, charged, lag_days, materialize)


def rebuilt_bills(db: ClinicTables, lag_days: int | Column | None = None,
                  materialize: bool = False) -> DataFrame:
    """Bills for every billable treatment as if none had been billed."""
    return price_bills(billable_treatments(db), None, lag_days, materialize)


def unbilled_billable_treatments(db: ClinicTables) -> DataFrame:
    """The billing backlog: billable treatments without a bill, with their pricing inputs."""
    return billable_treatments(db, db.billing_info)


def expected_shares(bills: DataFrame) -> DataFrame:
    """Add ``expected_insurance`` and ``expected_patient`` for stored gross and policy columns."""
    insurance, patient = payment_shares(F.col("gross_amount"), F.col("policy_model"),
                                        F.col("coverage_percentage"), F.col("discount_percentage"))
    return bills.withColumn("expected_insurance", insurance).withColumn("expected_patient", patient)
