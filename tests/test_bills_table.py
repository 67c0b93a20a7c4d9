"""The bills table: runs appear as a whole, and a rebuild replaces all bills at once."""

from chairside.plans import billing_runs
from chairside.sources import bills as store
from chairside.sources.workspace import fresh_path
from tests.helpers import D, day, make_db


def _clinic(spark):
    """Two treatments of one invented visit, whose fee is 40."""
    return make_db(
        spark,
        patient_info=[dict(pid="P1")],
        treatment_costs=[dict(tcid="TC1", treatment="Scaling", treatment_cost=D("100.00"))],
        insurance_info=[dict(insid="I1", pid="P1", payment_model="Cash", coverage_percentage=D(0), discount_percentage=D(0))],
        consultation_info=[dict(cid="C1", pid="P1", insid="I1", visit_date=day("2024-01-01"), consultation_fee=D("40.00"))],
        diagnosis_info=[dict(did="D1", cid="C1")],
        treatment_info=[dict(tid=t, did="D1", tcid="TC1", treatment_date=day("2024-01-02")) for t in ("T1", "T2")])


def _amounts(spark, path):
    return sorted((b["tid"], b["gross_amount"]) for b in store.read_bills(spark, path).collect())


def test_what_a_stopped_run_left_is_not_read(spark):
    db, path = _clinic(spark), fresh_path(spark, "test_bills")
    assert _amounts(spark, path) == []
    billing_runs.bill_new_treatments(spark, db, path)
    complete = _amounts(spark, path)
    assert complete == [("T1", D("140.00")), ("T2", D("100.00"))]

    for scope in ("run", "visit"):
        path = fresh_path(spark, "test_bills")
        half = store.read_bills(spark, path).schema
        rows = [("BT1", "T1", day("2024-01-02"), D(100), D(40), D(140), D(0), D(140), "Cash")]
        spark.createDataFrame(rows, half).write.parquet(f"{path}/run=stopped/attempt=1")
        billing_runs.bill_new_treatments(spark, db, path, fee_scope=scope)
        assert _amounts(spark, path) == complete


def test_a_rebuild_replaces_all_bills_at_once(spark):
    db, path = _clinic(spark), fresh_path(spark, "test_rebuild")
    billing_runs.bill_new_treatments(spark, db, path)
    before = store.read_bills(spark, path)
    dearer = db.with_tables(treatment_costs=make_db(
        spark, treatment_costs=[dict(tcid="TC1", treatment="Scaling", treatment_cost=D("200.00"))]).treatment_costs)
    billing_runs.publish_rebuilt_bills(spark, dearer, path)
    assert _amounts(spark, path) == [("T1", D("240.00")), ("T2", D("200.00"))]
    # A reader that opened the table before still gets all it saw then.
    assert sorted(b["gross_amount"] for b in before.collect()) == [D("100.00"), D("140.00")]


def test_stored_bills_are_read_where_they_lie(spark, sf001):
    path = fresh_path(spark, "test_adopted")
    stored = f"{sf001}/billing_info.parquet"
    store.adopt_bills(spark, stored, path)
    assert list(store.read_bills(spark, path, with_run=True).select("run").distinct().collect()) == [("seed",)]
    assert store.read_bills(spark, path).count() == spark.read.parquet(stored).count()
