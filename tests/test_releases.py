"""Releases of all tables: one step, one place, and nothing lost when a run stops."""

import pytest

from chairside.plans import clinic_release
from chairside.sources import releases
from chairside.sources.workspace import fresh_path
from tests.helpers import D, day, make_db


def clinic(spark):
    """Two registrations under one number, each with a treated visit; the kept one is billed for one of two treatments."""
    visit = {"consultation_fee": D("50.00"), "visit_date": day("2024-01-02"), "chief_complaint": "receeding gums"}
    return make_db(
        spark,
        patient_info=[{"pid": "P1", "contact_no": "5", "address": " "}, {"pid": "P2", "contact_no": "5"}],
        insurance_info=[{"insid": f"I{i}", "pid": f"P{i}", "payment_model": "Copay", "coverage_percentage": D("80"), "discount_percentage": D("0")} for i in (1, 2)],
        consultation_info=[{"cid": f"C{i}", "pid": f"P{i}", "insid": f"I{i}", **visit} for i in (1, 2)],
        diagnosis_info=[{"did": f"D{i}", "cid": f"C{i}"} for i in (1, 2)],
        treatment_costs=[{"tcid": "K", "treatment": "Filling", "treatment_cost": D("100.00")}],
        treatment_info=[{"tid": t, "did": d, "tcid": "K", "treatment_date": day("2024-01-03")} for t, d in (("T1", "D1"), ("T2", "D1"), ("T2", "D1"), ("T3", "D2"))],
        billing_info=[{"bid": b, "tid": t, "gross_amount": D("1.00")} for b, t in (("B1", "T1"), ("B3", "T3"), ("B9", "gone"))])


def bills(frame):
    return sorted((r.bid, r.gross_amount, r.is_new) for r in frame.collect())


OLD = [("B1", D("1.00"), False), ("B9", D("1.00"), False)]
NEW = [*OLD[:1], ("BT2", D("150.00"), True), *OLD[1:]]


def test_cleaned_and_billed_tables_go_live_together(spark):
    place = fresh_path(spark, "test-releases")
    with pytest.raises(FileNotFoundError):
        releases.open_release(spark, place)
    assert bills(clinic_release.release_clinic_tables(spark, place, clinic(spark))) == sorted(NEW)
    db = releases.open_release(spark, place)
    assert [(r.pid, r.address) for r in db.patient_info.collect()] == [("P1", None)]
    assert [r.chief_complaint for r in db.consultation_info.collect()] == ["Receding Gums"]
    assert {r.bid for r in db.billing_info.collect()} == {"B1", "B9", "BT2"}
    # On its own release, the job finds nothing to do.
    again = clinic_release.release_clinic_tables(spark, place)
    assert {r.is_new for r in again.collect()} == {False} and again.count() == 3
    assert releases.newest_release(spark, place)[0] == 1


def test_a_stopped_run_leaves_the_release_in_use(spark, monkeypatch):
    place = fresh_path(spark, "test-releases")
    clinic_release.release_clinic_tables(spark, place, clinic(spark))
    reader = releases.open_release(spark, place)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(clinic_release, "release", stop)
        with pytest.raises(KeyboardInterrupt):
            clinic_release.release_clinic_tables(spark, place, make_db(spark, dept_info=[{"deptid": 1, "name": "New"}]))
    assert releases.newest_release(spark, place)[0] == 1
    assert releases.open_release(spark, place).patient_info.count() == 1
    clinic_release.release_clinic_tables(spark, place, make_db(spark, dept_info=[{"deptid": 1, "name": "New"}]))
    assert releases.open_release(spark, place).patient_info.count() == 0
    assert reader.patient_info.count() == 1  # a reader keeps the release it opened


def test_a_release_that_was_overtaken_is_refused(spark):
    place = fresh_path(spark, "test-releases")
    clinic_release.release_clinic_tables(spark, place, clinic(spark))
    folders = releases.newest_release(spark, place)[1]
    with pytest.raises(RuntimeError):
        releases.release(spark, place, folders, 0)
    with pytest.raises(ValueError):
        releases.release(spark, place, {"patient_info": ["x"]}, 1)
