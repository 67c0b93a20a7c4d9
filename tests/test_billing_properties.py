"""Properties of pricing and of billing runs: exact shares, restarts and replays."""

from decimal import ROUND_HALF_EVEN, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chairside.operators import billing
from chairside.sources import bills as store
from chairside.sources.tables import load_tables
from chairside.sources.workspace import fresh_path
from chairside.plans import billing_runs
from chairside.streaming.billing_stream import bill_batch, seed_billed_visits

CENT = Decimal("0.01")


def expected_shares(gross, model, coverage, discount):
    """The pricing rules written with Python decimals."""
    m = (model or "").strip().lower()
    if m == "copay":
        insurer = gross * coverage / 100
        return insurer.quantize(CENT, ROUND_HALF_EVEN), (gross - insurer).quantize(CENT, ROUND_HALF_EVEN)
    if m == "dental discount":
        return Decimal("0.00"), (gross * (1 - discount / 100)).quantize(CENT, ROUND_HALF_EVEN)
    return Decimal("0.00"), gross.quantize(CENT, ROUND_HALF_EVEN)


cents = st.integers(min_value=0, max_value=99_999_999).map(lambda c: Decimal(c).scaleb(-2))
percents = st.integers(min_value=0, max_value=10_000).map(lambda c: Decimal(c).scaleb(-2))
models = st.sampled_from(["Copay", " COPAY ", "copay\t", "Dental Discount", "dental discount ",
                          "Direct reimbursement", "Capitation"])


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(cents, models, percents, percents), min_size=1, max_size=40))
def test_split_matches_decimal_rules(spark, rows):
    df = spark.createDataFrame(
        [(i, g, m, c, d) for i, (g, m, c, d) in enumerate(rows)],
        "i int, gross_amount decimal(10,2), payment_model string, "
        "coverage_percentage decimal(5,2), discount_percentage decimal(5,2)")
    got = {r["i"]: (r["insurance_amount"], r["patient_amount"]) for r in billing.split_payment(df).collect()}
    for i, (g, m, c, d) in enumerate(rows):
        assert got[i] == expected_shares(g, m, c, d)
        if m.strip().lower() == "copay":
            assert abs(got[i][0] + got[i][1] - g) <= CENT


def test_restart_after_partial_run_adds_the_rest_once(spark, sf001):
    db = load_tables(spark, sf001)
    path = fresh_path(spark, "test_restart")
    store.start_bills_table(db.billing_info, path)
    complete = billing.new_bills(db).collect()
    # A run that stopped after writing part of its bills.
    part = spark.createDataFrame(complete[: len(complete) // 3], billing.new_bills(db).schema)
    store.append_bills(part, path)
    rest = billing_runs.bill_new_treatments(spark, db, path)
    stored = store.read_bills(spark, path)
    assert stored.count() == db.billing_info.count() + len(complete)
    assert stored.groupBy("tid").count().where("count > 1").count() == \
        db.billing_info.groupBy("tid").count().where("count > 1").count()
    assert rest.count() == len(complete) - part.count()


def test_replayed_micro_batch_writes_the_same_bills(spark, sf001):
    db = load_tables(spark, sf001)
    work = fresh_path(spark, "test_replay")
    bills_path, visits_path = f"{work}/bills", f"{work}/billed_visits"
    store.start_bills_table(db.billing_info, bills_path)
    seed_billed_visits(db, visits_path)
    batch = db.treatment_info.where(F.col("tid") < "T0000010000")
    bill_batch(db, bills_path, visits_path, batch, 0)
    first = sorted(map(tuple, store.read_bills(spark, bills_path).collect()))
    bill_batch(db, bills_path, visits_path, batch, 0)
    assert sorted(map(tuple, store.read_bills(spark, bills_path).collect())) == first
    bill_batch(db, bills_path, visits_path, db.treatment_info, 1)
    stored = store.read_bills(spark, bills_path)
    new = stored.count() - db.billing_info.count()
    assert new == billing.unbilled_billable_treatments(db).count()
