"""Report semantics on small invented tables: label folding, ages, rates, names, empty inputs."""

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from chairside.functions.numbers import round_ratio
from chairside.functions.people import AGE_BANDS_HYPHEN, age_band
from chairside.operators import audit, clinical, revenue
from tests.helpers import D, day, make_db


def test_labels_fold_case_and_trailing_spaces_but_not_leading(spark):
    # Invented town names.
    db = make_db(spark, patient_info=[{"pid": "P1", "address": "Oak"}, {"pid": "P2", "address": "oak "},
                                      {"pid": "P3", "address": " Oak"}, {"pid": "P4", "address": None}])
    rows = [tuple(r) for r in clinical.patients_by_location(db).collect()]
    assert rows == [("Oak", 2), (" Oak", 1)]


def test_blank_addresses_form_one_group_shown_as_empty(spark):
    db = make_db(spark, patient_info=[{"pid": "P1", "address": ""}, {"pid": "P2", "address": "   "},
                                      {"pid": "P3", "address": "N/A"}, {"pid": "P4", "address": " N/A "}])
    rows = {r["address"]: r["patient_count"] for r in clinical.patients_by_location(db).collect()}
    assert rows == {"": 2, "N/A": 1, " N/A ": 1}


def test_age_bands_are_inclusive_and_null_is_oldest(spark):
    as_of = dt.date(2024, 6, 1)
    births = {"a17": "2006-06-02", "a18": "2006-06-01", "a35": "1988-06-02", "a36": "1988-06-01",
              "a55": "1968-06-02", "a56": "1968-06-01"}
    rows = [(k, dt.date.fromisoformat(v)) for k, v in births.items()] + [("none", None)]
    df = spark.createDataFrame(rows, "k string, dob date").select("k", age_band("dob", as_of).alias("b"))
    got = {r["k"]: r["b"] for r in df.collect()}
    assert got == {"a17": "<18", "a18": "18–35", "a35": "18–35", "a36": "36–55", "a55": "36–55",
                   "a56": "56+", "none": "56+"}
    leap = spark.createDataFrame([(dt.date(2004, 2, 29),)], "dob date").select(
        age_band("dob", dt.date(2022, 2, 28), AGE_BANDS_HYPHEN).alias("b"))
    assert leap.first()["b"] == "<18"


def test_treatment_rate_counts_pairs(spark):
    db = make_db(spark,
                 diagnosis_info=[{"did": "D1", "diagnosis": "Caries"}, {"did": "D2", "diagnosis": "caries"}],
                 treatment_info=[{"tid": "T1", "did": "D1", "tcid": "C"}, {"tid": "T2", "did": "D1", "tcid": "C"},
                                 {"tid": "T2", "did": "D1", "tcid": "C"}])
    row = clinical.treatment_rate_by_diagnosis(db).first()
    assert (row["diagnosis"], row["total_cases"], row["treated_cases"], row["treatment_rate_pct"]) == \
        ("Caries", 3, 2, D("66.67"))


def test_namesake_doctors_merge(spark):
    # Invented doctor names.
    db = make_db(spark, dept_info=[{"deptid": 1, "name": "Surgery"}],
                 doctor_info=[{"docid": "A", "name": "Dr.Q", "deptid": 1}, {"docid": "B", "name": "Dr.Q", "deptid": 1},
                              {"docid": "C", "name": "Dr.Z", "deptid": 1}, {"docid": "E", "name": "Dr.Y", "deptid": 7}],
                 diagnosis_info=[{"did": "D1", "docid": "A"}, {"did": "D2", "docid": "A"}])
    assert [tuple(r) for r in clinical.doctor_workload(db).collect()] == [("Surgery", "Dr.Q", 2)]
    assert [tuple(r) for r in clinical.idle_doctors(db).collect()] == [("Dr.Z", "Surgery")]


def test_patient_name_is_null_when_a_part_is_null(spark):
    db = make_db(spark, patient_info=[{"pid": "P1", "first_name": "Ana", "last_name": None}],
                 consultation_info=[{"cid": "C1", "pid": "P1"}],
                 diagnosis_info=[{"did": "D1", "cid": "C1", "diagnosis": "Caries"}])
    row = audit.untreated_diagnoses(db).first()
    assert row["pid"] == "P1" and row["patient_name"] is None


def test_revenue_reports_without_bills(spark):
    db = make_db(spark)
    assert tuple(revenue.revenue_totals(db).first()) == (None, None, None)
    assert tuple(revenue.revenue_mix(db).first()) == (None, None)
    assert revenue.extreme_bills(db).count() == 0


def test_extreme_bills_ties_and_single_bill(spark):
    bill = {"tid": "T", "billing_date": day("2024-01-01"), "treatment_cost": D(1), "consultation_fee": D(0),
            "insurance_amount": D(0), "patient_amount": D(1), "payment_model": "x"}
    db = make_db(spark, billing_info=[dict(bill, bid="B2", gross_amount=D(7)), dict(bill, bid="B1", gross_amount=D(7)),
                                      dict(bill, bid="B3", gross_amount=D(2))])
    got = {r["category"]: r["bid"] for r in revenue.extreme_bills(db).collect()}
    assert got == {"Highest Bill": "B1", "Lowest Bill": "B3"}
    one = make_db(spark, billing_info=[dict(bill, bid="B9", gross_amount=D(3))])
    assert sorted(r["bid"] for r in revenue.extreme_bills(one).collect()) == ["B9", "B9"]


def test_top_complaints_shows_trimmed_label_and_breaks_ties_by_label(spark):
    visits = ([{"cid": f"A{i}", "chief_complaint": "Pain"} for i in range(3)]
              + [{"cid": "B1", "chief_complaint": "  "}, {"cid": "B2", "chief_complaint": ""}]
              + [{"cid": f"C{i}", "chief_complaint": label} for i, label in enumerate("ZYXWV")]
              + [{"cid": "N", "chief_complaint": None}])
    rows = [tuple(r) for r in clinical.top_complaints(make_db(spark, consultation_info=visits)).collect()]
    assert rows == [("Pain", 3), (None, 2), ("V", 1), ("W", 1), ("X", 1)]


def test_round_ratio_is_exact_half_away_from_zero(spark):
    df = spark.createDataFrame([(1, 8), (-1, 8), (23, 160), (2, 3), (5, 0)], "n long, d long")
    out = df.select(round_ratio(F.col("n"), F.col("d"), 2, T.DecimalType(10, 2), scale=0).alias("r"))
    assert [r["r"] for r in out.collect()] == [D("0.13"), D("-0.13"), D("0.14"), D("0.67"), None]
    pct = spark.createDataFrame([(23, 160)], "a long, b long").select(
        round_ratio(F.col("a"), F.col("b"), 2, T.DecimalType(10, 2), scale=0, times=100).alias("p"))
    assert pct.first()["p"] == D("14.38")
