"""Properties of whole jobs on the sf0.01 tables: reruns, restarts, partitioning, plans."""

import os

import pytest
from pyspark.sql import functions as F

from chairside.operators import clinical, revenue
from chairside.plans import billing_runs, reports
from chairside.sources import bills as store
from chairside.sources.tables import load_tables
from chairside.sources.workspace import fresh_path
from tests.helpers import plan_text


def test_second_billing_run_appends_nothing(spark, sf001):
    db = load_tables(spark, sf001)
    path = fresh_path(spark, "test_bills")
    store.start_bills_table(db.billing_info, path)
    first = billing_runs.bill_new_treatments(spark, db, path)
    n_first = first.count()
    assert n_first > 0
    assert first.select("tid").distinct().count() == n_first
    second = billing_runs.bill_new_treatments(spark, db, path)
    assert second.count() == 0
    assert store.read_bills(spark, path).count() == db.billing_info.count() + n_first


def test_visit_fee_is_charged_once_across_runs(spark, sf001):
    db = load_tables(spark, sf001)
    path = fresh_path(spark, "test_bills_visit")
    store.start_bills_table(db.billing_info, path)
    new = billing_runs.bill_new_treatments(spark, db, path, fee_scope="visit")
    charged = new.where(F.col("consultation_fee") > 0).join(
        db.treatment_info.select("tid", "did").distinct(), "tid").join(
        db.diagnosis_info.select("did", "cid"), "did")
    assert charged.groupBy("cid").count().where(F.col("count") > 1).count() == 0


def test_results_do_not_depend_on_partitioning(spark, sf001):
    db = load_tables(spark, sf001)
    spread = db.with_tables(**{name: df.repartition(13) for name, df in db.items()})
    for report in (clinical.treatment_rate_by_doctor, revenue.revenue_by_patient, clinical.days_to_treatment):
        assert sorted(map(repr, report(db).collect())) == sorted(map(repr, report(spread).collect()))


def test_report_plans_stay_in_the_jvm_without_cross_joins(spark, sf001):
    jobs = [name for name in dir(reports) if not name.startswith("_")
            and callable(getattr(reports, name)) and getattr(reports, name).__module__ == reports.__name__]
    assert len(jobs) > 40
    for name in jobs:
        plan = plan_text(getattr(reports, name)(spark, sf001))
        for operator in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "NestedLoopJoin"):
            assert operator not in plan, (name, operator)


def test_catalog_scan_is_pruned_and_broadcast(spark, sf001):
    plan = plan_text(reports.revenue_by_treatment(spark, sf001))
    assert "BroadcastHashJoin" in plan
    assert "ReadSchema: struct<tcid:string,treatment:string>" in plan


@pytest.mark.parametrize("name", ["approx_patients_by_month"])
def test_approximate_distinct_within_five_percent(spark, sf001, name):
    db = load_tables(spark, sf001)
    exact = {r["month"]: r["n"] for r in db.consultation_info
             .where(F.col("visit_date").isNotNull() & F.col("pid").isNotNull())
             .groupBy(F.date_format("visit_date", "yyyy-MM").alias("month"))
             .agg(F.countDistinct("pid").alias("n")).collect()}
    approx = {r["month"]: r["patients"] for r in getattr(reports, name)(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_bill_quantiles_within_one_percent_rank(spark, sf001):
    db = load_tables(spark, sf001)
    got = reports.bill_amount_quantiles(spark, sf001).collect()
    from chairside.functions.labels import fold
    bills = db.billing_info.withColumn("k", fold("payment_model"))
    for row in got:
        group = bills.where(fold(F.lit(row["payment_model"])).eqNullSafe(F.col("k")))
        n = row["n_bills"]
        assert group.count() == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = row[col]
            below = group.where(F.col("gross_amount") < v).count()
            at_most = group.where(F.col("gross_amount") <= v).count()
            assert below <= (q + 0.01) * n and at_most >= (q - 0.01) * n


def test_checkpoint_dir_comes_from_the_session(spark):
    path = fresh_path(spark, "x")
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    assert path.startswith(configured.rstrip("/")) and not os.path.exists(path)


def test_a_massively_copied_treatment_row_counts_once(spark, sf001):
    db = load_tables(spark, sf001)
    hot = db.treatment_info.where(F.col("tid") == "T0000000001")
    copies = hot.select("*", F.explode(F.array_repeat(F.lit(1), 50_000)).alias("_copy")).drop("_copy")
    skewed = db.with_tables(treatment_info=db.treatment_info.unionByName(copies))
    for report in (clinical.treatments_per_visit, revenue.revenue_by_patient, clinical.treatment_rate_by_diagnosis):
        assert sorted(map(repr, report(db).collect())) == sorted(map(repr, report(skewed).collect()))
    plan = plan_text(revenue.revenue_by_patient(skewed))
    # The copies collapse in a partial aggregation that runs before any shuffle of treatments.
    assert "partial_min(did" in plan


def test_filters_reach_the_parquet_scan(spark, sf001):
    plan = plan_text(reports.unbilled_billable_treatments(spark, sf001))
    assert "PushedFilters: [IsNotNull(treatment_date)" in plan
    assert "PushedFilters: [IsNotNull(payment_model)" in plan
