"""Receivables: what patients and insurers have paid of their bills, and what is open.

``payments`` holds ``payment_id, bid, payer, payment_date, amount``. Rows of one
``payment_id`` are copies and count once, negative amounts are refunds, and a payment
without an amount counts as 0. Payments are summed per bill before any join, and bills
per treatment, diagnosis and visit on the way up, so that each shuffle moves sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chairside.functions.labels import group_labels
from chairside.functions.numbers import percent
from chairside.operators.links import unique_treatments
from chairside.sources.tables import ClinicTables

TOTAL = T.DecimalType(20, 2)


def paid_per_bill(payments: DataFrame, payer: str) -> DataFrame:
    """``bid, paid``: the sum of one payer's payments for each bill that has any."""
    own = F.lower(F.regexp_replace("payer", r"^\s+|\s+$", "")) == payer
    return (payments.where(own & F.col("bid").isNotNull()).select("payment_id", "bid", "amount").distinct()
            .groupBy("bid").agg(F.coalesce(F.sum("amount"), F.lit(0)).cast(TOTAL).alias("paid")))


def _per_visit(db: ClinicTables, bills: DataFrame, sums: list[str], keys: tuple[str, ...] = ()) -> DataFrame:
    """``sums`` of bills with a ``tid``, per visit ``cid`` and ``keys``."""
    total = [F.sum(c).alias(c) for c in sums]
    per_did = (bills.groupBy("tid", *keys).agg(*total).join(unique_treatments(db.treatment_info, "did"), "tid")
               .groupBy("did", *keys).agg(*total))
    return per_did.join(db.diagnosis_info.select("did", "cid"), "did").groupBy("cid", *keys).agg(*total)


def unpaid_patient_balance(db: ClinicTables, payments: DataFrame) -> DataFrame:
    """``pid, month, billed, paid, unpaid``: the patients' shares of the bills of each month.

    Payments count for the month of their bill. Settled months stay with 0 unpaid, and
    overpaid ones are negative. Bills that lead to no registered patient are left out.
    """
    bills = (db.billing_info.select("bid", "tid", F.date_format("billing_date", "MM-yyyy").alias("month"),
                                    F.col("patient_amount").alias("billed"))
             .join(paid_per_bill(payments, "patient"), "bid", "left").fillna(0, "paid"))
    per_pid = (_per_visit(db, bills, ["billed", "paid"], ("month",))
               .join(db.consultation_info.select("cid", "pid"), "cid")
               .groupBy("pid", "month").agg(F.sum("billed").cast(TOTAL).alias("billed"), F.sum("paid").cast(TOTAL).alias("paid")))
    return (per_pid.join(db.patient_info.select("pid"), "pid", "left_semi")
            .select("pid", "month", "billed", "paid", (F.col("billed") - F.col("paid")).cast(TOTAL).alias("unpaid")))


def insurer_collection_rates(db: ClinicTables, payments: DataFrame) -> DataFrame:
    """``company, bills, billed, collected, collection_rate_pct, open_bills`` per insurance company.

    Bills with an insurer's share count for the company of their visit's policy. A bill is
    open while the insurer has paid less than that share.
    """
    paid = F.coalesce("paid", F.lit(0).cast(TOTAL))
    bills = (db.billing_info.where("insurance_amount > 0").select("bid", "tid", "insurance_amount")
             .join(paid_per_bill(payments, "insurer"), "bid", "left")
             .select("tid", F.lit(1).cast("long").alias("bills"), F.col("insurance_amount").alias("billed"),
                     paid.alias("collected"), (paid < F.col("insurance_amount")).cast("long").alias("open_bills")))
    measures = ["bills", "billed", "collected", "open_bills"]
    per_policy = (_per_visit(db, bills, measures).join(db.consultation_info.select("cid", "insid"), "cid")
                  .groupBy("insid").agg(*[F.sum(c).alias(c) for c in measures]))
    named = per_policy.join(db.insurance_info.select("insid", F.col("company").alias("company")), "insid")
    return (group_labels(named, ["company"], {c: ("sum", F.col(c)) for c in measures})
            .select("company", "bills", F.col("billed").cast(TOTAL).alias("billed"),
                    F.col("collected").cast(TOTAL).alias("collected"),
                    percent(F.col("collected"), F.col("billed"), scale=2).alias("collection_rate_pct"), "open_bills"))
