"""Each job with answer SQL returns exactly what DuckDB computes from the same tables."""

import datetime as dt
import decimal
import os

import duckdb
import pytest

from chairside.answers import answer_sql
from chairside.plans import billing_runs, clinic_release, publish, reports, research
from chairside.sources.schema import TABLE_NAMES
from chairside.streaming import billing_stream, payment_stream

JOB_MODULES = (reports, research, publish, clinic_release, billing_runs, billing_stream, payment_stream)
# Reports whose rows come out in a stated order, and the columns that state it.
ORDERED = {
    "billed_by_payment_model": ("gross_revenue", "payment_model"),
    "billing_lag_stats": ("bills", "payment_model"),
    "cleaned_patients_by_location": ("patient_count", "address"),
    "cleaned_revenue_by_patient": ("total_billed", "pid"),
    "cleaned_top_complaints": ("freq", "chief_complaint"),
    "days_to_treatment": ("avg_days_to_treatment", "treatment"),
    "diagnosis_frequency": ("cases", "diagnosis"),
    "doctor_workload": ("total_cases",),
    "nonpositive_patient_amounts": ("bid",),
    "patients_by_age": ("age_group",),
    "patients_by_location": ("patient_count", "address"),
    "revenue_by_month": ("month",),
    "revenue_by_patient": ("total_billed", "pid"),
    "revenue_by_payment_model": ("gross_revenue", "payment_model"),
    "revenue_by_treatment": ("total_revenue", "treatment"),
    "top_complaints": ("freq", "chief_complaint"),
    "top_treatments": ("revenue", "treatment"),
    "treatment_delay_stats": ("avg_delay_days", "tcid"),
    "treatment_rate_by_diagnosis": ("treatment_rate_pct", "diagnosis"),
    "untreated_diagnoses": ("pid", "diagnosis"),
    "visits_by_month": ("month",),
}


def job(name):
    for module in JOB_MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    return v


def _rows(rows):
    return [tuple(_norm(x) for x in r) for r in rows]


def _sort_key(row):
    return tuple((x is not None, str(x) if isinstance(x, (dt.date, decimal.Decimal)) else x) for x in row)


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    for name in (*TABLE_NAMES, "payments"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(sf001, name)}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(answer_sql()))
def test_job_matches_answer_sql(spark, sf001, duck, name):
    expected = _rows(duck.execute(answer_sql()[name]).fetchall())
    df = job(name)(spark, sf001)
    got = _rows(df.collect())
    assert len(got) == len(expected)
    assert sorted(got, key=_sort_key) == sorted(expected, key=_sort_key)
    keys = [df.columns.index(column) for column in ORDERED.get(name, ())]
    assert [[row[k] for k in keys] for row in got] == [[row[k] for k in keys] for row in expected]
