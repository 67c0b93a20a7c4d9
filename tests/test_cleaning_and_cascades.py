"""De-duplication, blank handling, cascades and key updates on small invented tables."""

import pytest
from pyspark.sql import functions as F

from chairside.operators import cascade, cleaning, integrity
from chairside.plans import publish
from chairside.sources.workspace import fresh_path
from tests.helpers import D, make_db, plan_text

# Invented patients: P10 and P9 share a phone number; two patients have none.
PATIENTS = [{"pid": "P10", "contact_no": "555-0100", "address": "  "},
            {"pid": "P9", "contact_no": "555-0100", "address": " N/A "},
            {"pid": "P3", "contact_no": None, "address": " Elm "},
            {"pid": "P4", "contact_no": None, "address": "unknown"}]


def _history(spark):
    return make_db(
        spark, patient_info=PATIENTS,
        insurance_info=[{"insid": "I9", "pid": "P9"}, {"insid": "I3", "pid": "P3"}],
        consultation_info=[{"cid": "C9", "pid": "P9", "insid": "I9", "chief_complaint": " receeding gums"},
                           {"cid": "C3", "pid": "P3", "insid": "I9", "chief_complaint": "Pain"},
                           {"cid": "C4", "pid": "P4", "insid": None, "chief_complaint": "RECEDING GUMS "},
                           {"cid": "CN", "pid": None, "insid": None}],
        diagnosis_info=[{"did": "D9", "cid": "C9"}, {"did": "D3", "cid": "C3"}, {"did": "D4", "cid": "C4"},
                        {"did": "DN", "cid": None}],
        treatment_info=[{"tid": "T9", "did": "D9", "tcid": "X"}, {"tid": "T3", "did": "D3", "tcid": "X"},
                        {"tid": "T4", "did": "D4", "tcid": "X", "prescription": ""}],
        billing_info=[{"bid": "B3", "tid": "T3"}, {"bid": "B4", "tid": "T4"}])


def _keys(df, col):
    return sorted(r[col] for r in df.collect())


def test_lowest_pid_in_string_order_is_kept(spark):
    rows = [tuple(r) for r in cleaning.duplicate_patients(_history(spark)).collect()]
    assert rows == [("P9", "P10", "555-0100")]


def test_dedupe_cascades_through_policies_used_by_other_patients(spark):
    clean = cleaning.dedupe_patients(_history(spark))
    assert _keys(clean.patient_info, "pid") == ["P10", "P3", "P4"]
    # C3 belongs to P3 but uses P9's policy, so it goes with its diagnosis, treatment and bill.
    assert _keys(clean.consultation_info, "cid") == ["C4", "CN"]
    assert _keys(clean.diagnosis_info, "did") == ["D4", "DN"]
    assert _keys(clean.treatment_info, "tid") == ["T4"]
    assert _keys(clean.billing_info, "bid") == ["B4"]


def test_blank_text_rules(spark):
    cleaned = cleaning.clean_text(_history(spark))
    got = {r["pid"]: r["address"] for r in cleaned.patient_info.collect()}
    assert got == {"P10": None, "P9": "N/A", "P3": " Elm ", "P4": "unknown"}
    complaints = {r["cid"]: r["chief_complaint"] for r in cleaned.consultation_info.collect()}
    assert complaints["C9"] == complaints["C4"] == "Receding Gums" and complaints["C3"] == "Pain"
    assert cleaned.treatment_info.where(F.col("tid") == "T4").first()["prescription"] is None


def test_cleaning_is_idempotent(spark):
    once = cleaning.clean(_history(spark))
    assert cleaning.cleaning_changes(once).count() == 0


def test_delete_impact_counts_every_table(spark):
    db = _history(spark)
    got = {r["table_name"]: (r["rows_before"], r["rows_after"])
           for r in cascade.delete_impact(db, "patient_info", spark.createDataFrame([("P9",)], "pid string"))
           .collect()}
    assert got["consultation_info"] == (4, 2) and got["billing_info"] == (2, 1)
    assert got["dept_info"] == (0, 0) and len(got) == 9


def test_key_update_rewrites_references_and_rejects_collisions(spark):
    db = _history(spark)
    mapping = spark.createDataFrame([("P3", "Q3"), ("P9", "Q9")], "old_key string, new_key string")
    cascade.check_key_mapping(db, "patient_info", mapping)
    moved = cascade.cascade_update(db, "patient_info", mapping)
    assert _keys(moved.patient_info, "pid") == ["P10", "P4", "Q3", "Q9"]
    assert {r["cid"]: r["pid"] for r in moved.consultation_info.collect()} == \
        {"C9": "Q9", "C3": "Q3", "C4": "P4", "CN": None}
    merging = spark.createDataFrame([("P3", "Q"), ("P9", "Q")], "old_key string, new_key string")
    with pytest.raises(cascade.KeyCollision):
        cascade.check_key_mapping(db, "patient_info", merging)
    onto_kept = spark.createDataFrame([("P3", "P4")], "old_key string, new_key string")
    with pytest.raises(cascade.KeyCollision):
        cascade.check_key_mapping(db, "patient_info", onto_kept)


def test_repaired_tables_have_no_orphans(spark):
    db = _history(spark).with_tables(
        diagnosis_info=_history(spark).diagnosis_info.unionByName(
            spark.createDataFrame([("DX", None, None, "C404", None, None)], _history(spark).diagnosis_info.schema)),
        treatment_info=_history(spark).treatment_info.unionByName(
            spark.createDataFrame([("TX", None, None, "DX", "X")], _history(spark).treatment_info.schema)))
    out = fresh_path(spark, "test_repair")
    stats = {r["table_name"]: (r["rows_before"], r["rows_after"])
             for r in publish.publish_consistent_tables(spark, db, out).collect()}
    # Treatments point at catalog id X, which does not exist, so all of them go, and their bills.
    assert stats["treatment_info"] == (4, 0) and stats["billing_info"] == (2, 0)
    assert stats["diagnosis_info"] == (5, 4)
    from chairside.sources.tables import load_tables
    repaired = load_tables(spark, out)
    assert integrity.orphan_rows(repaired).count() == 0


def test_reports_on_cleaned_patients_and_visits_match_full_cleaning(spark):
    from chairside.operators import clinical, revenue

    db = _history(spark).with_tables(billing_info=spark.createDataFrame(
        [("B3", "T3", None, None, None, D(1), D(1), D(0), "x"), ("B4", "T4", None, None, None, D(2), D(1), D(1), "x")],
        _history(spark).billing_info.schema))
    full, reduced = cleaning.clean(db), cleaning.clean_patients_and_visits(db)
    for report in (clinical.patient_funnel, revenue.revenue_by_patient, clinical.top_complaints,
                   clinical.patients_by_location):
        assert sorted(map(repr, report(full).collect())) == sorted(map(repr, report(reduced).collect()))


def test_cascade_delete_follows_both_paths_to_a_visit(spark):
    db = _history(spark)
    gone = cascade.cascade_delete(db, "patient_info", spark.createDataFrame([("P9",)], "pid string"))
    assert _keys(gone.insurance_info, "insid") == ["I3"]
    assert _keys(gone.consultation_info, "cid") == ["C4", "CN"]
    assert _keys(gone.diagnosis_info, "did") == ["D4", "DN"]
    assert _keys(gone.billing_info, "bid") == ["B4"]
    assert integrity.orphan_rows(gone).where(F.col("table_name") == "consultation_info").count() == 0


@pytest.mark.parametrize("words", [1, 1 << 20])
def test_rows_without_a_removed_key_stay(spark, monkeypatch, words):
    monkeypatch.setattr(cascade, "MARK_WORDS", words)  # one word: nearly every row looks like a removed one
    rows = spark.createDataFrame([(f"K{i % 900}", i) for i in range(1000)] + [(None, -1)], "k string, n int")
    keys = spark.createDataFrame([(f"K{i}",) for i in range(0, 2000, 3)], "k string")
    left = cascade.without_keys(rows, keys, "k")
    assert left.columns == ["k", "n"]
    assert sorted(r.n for r in left.collect()) == [-1] + [i for i in range(1000) if i % 900 % 3]
    assert cascade.without_keys(rows, keys.limit(0), "k").count() == 1001


def test_repeated_keys_are_counted_in_all_shuffle_partitions(spark):
    db = make_db(spark, dept_info=[{"deptid": 1}, {"deptid": 1}, {"deptid": 2}],
                 insurance_info=[{"insid": "I1", "pid": "P"}, {"insid": "i1", "pid": "P"}, {"insid": "I2"}, {"insid": "I3"}],
                 billing_info=[{"bid": "1", "tid": "T"}] * 3)
    found = integrity.duplicate_keys(db)
    assert sorted(map(tuple, found.collect())) == [
        ("billing_info", "bid", "1", 3), ("billing_info", "tid", "T", 3), ("dept_info", "deptid", "1", 2), ("insurance_info", "pid", "P", 2)]
    assert "REPARTITION_BY_NUM" in plan_text(found)  # small partitions aren't merged into one task


def test_cleaning_by_saved_keys_gives_the_same_tables(spark):
    db = _history(spark)
    usual = cleaning.clean(db)
    for name, rows in cleaning.clean(db, cleaning.dedupe_removals(db, materialize=True), saved=True).items():
        assert sorted(map(str, rows.collect())) == sorted(map(str, usual.get(name).collect()))
