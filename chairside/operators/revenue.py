"""Revenue reports over stored bills.

All amounts are exact decimals. Every bill row counts, second bills for one
treatment included. Per-patient and per-procedure reports roll the bills up
hop by hop along the reference chain (treatment, diagnosis, visit, patient), so
each shuffle moves partial sums keyed by the next join key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chairside.functions.labels import fold, group_labels
from chairside.functions.numbers import mean, percent
from chairside.functions.people import patient_name
from chairside.operators.links import unique_treatments
from chairside.sources.tables import ClinicTables

LONG = T.LongType()
TOTAL = T.DecimalType(20, 2)
AVG = T.DecimalType(14, 2)


def revenue_totals(db: ClinicTables) -> DataFrame:
    """Sums of gross, insurer and patient amounts; NULLs when there are no bills."""
    b = db.billing_info
    return b.agg(F.sum("gross_amount").cast(TOTAL).alias("total_gross_revenue"),
                 F.sum("insurance_amount").cast(TOTAL).alias("insurance_revenue"),
                 F.sum("patient_amount").cast(TOTAL).alias("patient_revenue"))


def revenue_mix(db: ClinicTables) -> DataFrame:
    """Insurer and patient sums as exact percentages of the gross sum (2 dp)."""
    sums = db.billing_info.agg(F.sum("gross_amount").alias("g"), F.sum("insurance_amount").alias("i"),
                               F.sum("patient_amount").alias("p"))
    return sums.select(percent(F.col("i"), F.col("g"), scale=2).alias("insurance_revenue_pct"),
                       percent(F.col("p"), F.col("g"), scale=2).alias("patient_revenue_pct"))


def _by_model(bills: DataFrame) -> DataFrame:
    grouped = group_labels(bills, ["payment_model"], {
        "total_bills": ("count", None),
        "gross_revenue": ("sum", F.col("gross_amount")),
        "insurance_revenue": ("sum", F.col("insurance_amount")),
        "patient_revenue": ("sum", F.col("patient_amount"))})
    return (grouped
            .select("payment_model", F.col("total_bills").cast(LONG).alias("total_bills"),
                    F.col("gross_revenue").cast(TOTAL).alias("gross_revenue"),
                    F.col("insurance_revenue").cast(TOTAL).alias("insurance_revenue"),
                    F.col("patient_revenue").cast(TOTAL).alias("patient_revenue"),
                    mean(F.col("gross_revenue"), F.col("total_bills"), 2, AVG).alias("avg_bill_amount"))
            .orderBy(F.desc("gross_revenue"), F.asc_nulls_first("payment_model")))


def revenue_by_payment_model(db: ClinicTables) -> DataFrame:
    """Bill count, sums and exact mean gross per payment-model group, highest gross first."""
    return _by_model(db.billing_info)


def bill_range_by_payment_model(db: ClinicTables) -> DataFrame:
    """Largest and smallest gross bill per payment-model group."""
    return group_labels(db.billing_info, ["payment_model"], {
        "max_bill": ("max", F.col("gross_amount")), "min_bill": ("min", F.col("gross_amount"))})


def bill_amount_quantiles(db: ClinicTables, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of gross bill amount per payment-model group.

    Uses Spark's mergeable quantile sketch (partial per partition, merged after the
    shuffle), whose rank error is at most ``1/accuracy`` of the group size.
    """
    b = db.billing_info
    q = F.percentile_approx("gross_amount", [0.5, 0.9, 0.99], accuracy)
    grouped = b.groupBy(fold("payment_model").alias("_k")).agg(
        F.min("payment_model").alias("payment_model"),
        F.count(F.lit(1)).alias("n_bills"),
        q.alias("q"))
    amount = T.DecimalType(10, 2)
    return grouped.select("payment_model", "n_bills",
                          F.col("q")[0].cast(amount).alias("p50"),
                          F.col("q")[1].cast(amount).alias("p90"),
                          F.col("q")[2].cast(amount).alias("p99"))


def _bills_per_tcid(db: ClinicTables) -> DataFrame:
    """Bill count and gross sum per catalog id, over bills linked to a treatment."""
    per_tid = db.billing_info.groupBy("tid").agg(F.count(F.lit(1)).alias("n"),
                                                 F.sum("gross_amount").alias("gross"))
    treatments = unique_treatments(db.treatment_info, "tcid")
    return (per_tid.join(treatments, "tid")
            .groupBy("tcid").agg(F.sum("n").alias("n"), F.sum("gross").alias("gross")))


def _revenue_per_name(db: ClinicTables) -> DataFrame:
    per_tcid = _bills_per_tcid(db).join(
        db.treatment_costs.select("tcid", "treatment"), "tcid")
    return group_labels(per_tcid, ["treatment"], {"n": ("sum", F.col("n")),
                                                  "gross": ("sum", F.col("gross"))})


def revenue_by_treatment(db: ClinicTables) -> DataFrame:
    """Bills, gross revenue and exact mean gross per procedure-name group, highest first."""
    return (_revenue_per_name(db)
            .select("treatment", F.col("n").cast(LONG).alias("times_performed"),
                    F.col("gross").cast(TOTAL).alias("total_revenue"),
                    mean(F.col("gross"), F.col("n"), 2, AVG).alias("avg_revenue_per_treatment"))
            .orderBy(F.desc("total_revenue"), F.asc_nulls_first("treatment")))


def top_treatments(db: ClinicTables, n: int = 5) -> DataFrame:
    """The ``n`` procedure-name groups with the highest billed gross."""
    return (_revenue_per_name(db)
            .select("treatment", F.col("gross").cast(TOTAL).alias("revenue"))
            .orderBy(F.desc("revenue"), F.asc_nulls_first("treatment"))
            .limit(n))


def bills_per_patient(db: ClinicTables) -> DataFrame:
    """``pid, n, gross, insurance, patient`` for bills linked through tid, did, cid and pid."""
    per_tid = db.billing_info.groupBy("tid").agg(
        F.count(F.lit(1)).alias("n"), F.sum("gross_amount").alias("gross"),
        F.sum("insurance_amount").alias("insurance"), F.sum("patient_amount").alias("patient"))
    sums = [F.sum(c).alias(c) for c in ("n", "gross", "insurance", "patient")]
    per_did = (per_tid.join(unique_treatments(db.treatment_info, "did"), "tid")
               .groupBy("did").agg(*sums))
    per_cid = (per_did.join(db.diagnosis_info.select("did", "cid"), "did")
               .groupBy("cid").agg(*sums))
    per_pid = (per_cid.join(db.consultation_info.select("cid", "pid"), "cid")
               .groupBy("pid").agg(*sums))
    return per_pid


def revenue_by_patient(db: ClinicTables) -> DataFrame:
    """Bills and amounts per patient, highest billed first."""
    patients = db.patient_info.select("pid", patient_name().alias("patient_name"))
    return (bills_per_patient(db).join(patients, "pid")
            .select("pid", "patient_name", F.col("n").cast(LONG).alias("total_treatments"),
                    F.col("gross").cast(TOTAL).alias("total_billed"),
                    F.col("insurance").cast(TOTAL).alias("insurance_revenue"),
                    F.col("patient").cast(TOTAL).alias("patient_expense"))
            .orderBy(F.desc("total_billed"), "pid"))


def extreme_bills(db: ClinicTables) -> DataFrame:
    """The highest and the lowest gross bill; ties go to the lowest bid."""
    b = db.billing_info.select("bid", "gross_amount")
    high = b.orderBy(F.desc("gross_amount"), "bid").limit(1).select(
        F.lit("Highest Bill").alias("category"), "bid", "gross_amount")
    low = b.orderBy(F.asc("gross_amount"), "bid").limit(1).select(
        F.lit("Lowest Bill").alias("category"), "bid", "gross_amount")
    return high.unionByName(low)


def approx_patients_by_month(db: ClinicTables, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct patients per ``YYYY-MM`` of visit date (HyperLogLog++).

    Each month keeps one mergeable sketch per task, so the cost does not grow with
    the number of visits; it grows with the sketch size, which quadruples each time
    ``rsd`` halves. At the default the sketch is about 13 KB per month and task and
    measured errors stay within 2.5% even for months of a few hundred patients.
    """
    v = db.consultation_info.where(F.col("visit_date").isNotNull() & F.col("pid").isNotNull())
    return (v.groupBy(F.date_format("visit_date", "yyyy-MM").alias("month"))
            .agg(F.approx_count_distinct("pid", rsd).cast(LONG).alias("patients"))
            .orderBy("month"))



def revenue_by_month(db: ClinicTables) -> DataFrame:
    """Bills, gross, insurer and patient sums per billing month ``YYYY-MM``, in month order."""
    b = db.billing_info
    return (b.groupBy(F.date_format("billing_date", "yyyy-MM").alias("month"))
            .agg(F.count(F.lit(1)).alias("bills"),
                 F.sum("gross_amount").cast(TOTAL).alias("gross_revenue"),
                 F.sum("insurance_amount").cast(TOTAL).alias("insurance_revenue"),
                 F.sum("patient_amount").cast(TOTAL).alias("patient_revenue"))
            .orderBy(F.asc_nulls_first("month")))


def doctor_revenue(db: ClinicTables) -> DataFrame:
    """Bills and billed gross per (doctor name, department) group, highest first.

    Bills are linked through their treatment to the diagnosing doctor and the
    doctor's department; sums are rolled up per treatment, then per diagnosis, then
    per doctor before the names are attached.
    """
    per_tid = db.billing_info.groupBy("tid").agg(F.count(F.lit(1)).alias("n"),
                                                 F.sum("gross_amount").alias("gross"))
    per_did = (per_tid.join(unique_treatments(db.treatment_info, "did"), "tid")
               .groupBy("did").agg(F.sum("n").alias("n"), F.sum("gross").alias("gross")))
    per_doc = (per_did.join(db.diagnosis_info.select("did", "docid"), "did")
               .groupBy("docid").agg(F.sum("n").alias("n"), F.sum("gross").alias("gross")))
    depts = db.dept_info.select("deptid", F.col("name").alias("department"))
    doctors = (db.doctor_info.select("docid", F.col("name").alias("doctor_name"), "deptid")
               .join(depts, "deptid").join(per_doc, "docid"))
    grouped = group_labels(doctors, ["doctor_name", "department"],
                           {"bills": ("sum", F.col("n")), "gross": ("sum", F.col("gross"))})
    return (grouped.select("doctor_name", "department", F.col("bills").cast(LONG).alias("bills"),
                           F.col("gross").cast(TOTAL).alias("gross_revenue"))
            .orderBy(F.desc("gross_revenue"), F.asc_nulls_first("doctor_name"),
                     F.asc_nulls_first("department")))


def revenue_subtotals(db: ClinicTables) -> DataFrame:
    """Bills and revenue by month, department and payment model, with all subtotals and the grand total.

    A column that is summed over is NULL and flagged, so bills without a department stay
    apart. Bills are added up before each join and once more before the subtotals are formed.
    """
    amounts = {"gross_revenue": "gross_amount", "insurance_revenue": "insurance_amount", "patient_revenue": "patient_amount"}
    sums = [F.sum(c).alias(c) for c in ("bills", *amounts)]
    bills = db.billing_info.groupBy("tid", F.date_format("billing_date", "MM-yyyy").alias("month"), "payment_model").agg(
        F.count(F.lit(1)).alias("bills"), *(F.sum(c).alias(name) for name, c in amounts.items()))
    doctors = db.doctor_info.select("docid", "deptid").join(db.dept_info.select("deptid", F.col("name").alias("department")), "deptid")
    rows = (bills.join(unique_treatments(db.treatment_info, "did"), "tid", "left").groupBy("did", "month", "payment_model").agg(*sums)
            .join(db.diagnosis_info.select("did", "docid"), "did", "left").groupBy("docid", "month", "payment_model").agg(*sums)
            .join(doctors.select("docid", "department"), "docid", "left")
            .groupBy("month", "department", F.lower(F.regexp_replace("payment_model", r"^\s+|\s+$", "")).alias("payment_model")).agg(*sums))
    flags = {"all_months": "month", "all_departments": "department", "all_models": "payment_model"}
    return (rows.cube(*flags.values()).agg(*((F.grouping(c) == 1).alias(flag) for flag, c in flags.items()), *sums)
            .select(*flags.values(), *flags, "bills", *(F.col(c).cast(TOTAL).alias(c) for c in amounts)))
