"""Merging patients: small tables made up for the test, with the rows expected after it."""

import datetime as dt

from chairside.operators import merging
from chairside.sources.schema import TABLES
from chairside.sources.tables import ClinicTables


def test_history_moves_to_the_kept_registration(spark):
    born = dt.date(1980, 1, 2)
    rows = {
        "patient_info": ("pid string, first_name string, last_name string, dob date, contact_no string",
                         [("P1", "Ann", "Lee", born, "5"), ("P2", "ANN ", "lee", born, "5"), ("P3", "Bob", "Lee", born, "5"),
                          ("P4", "Ann", "Lee", born, " "), ("P5", "Ann", "Lee", born, " "), ("P6", "Ann", "Lee", None, "5")]),
        "insurance_info": ("insid string, pid string", [("I1", "P2"), ("I2", "P2"), ("I3", "P3"), ("I4", None)]),
        "consultation_info": ("cid string, pid string, insid string", [("C1", "P2", "I2"), ("C2", "P1", None), ("C3", None, "I4")]),
    }
    frames = {spec.name: spark.createDataFrame([], spec.schema) for spec in TABLES}
    db = ClinicTables(**frames | {name: spark.createDataFrame(data, schema) for name, (schema, data) in rows.items()})
    changes = merging.merge_changes(db)
    assert sorted(map(str, map(tuple, changes.collect()))) == sorted(map(str, [
        ("patient_info", "P2", "P2", "P1"), ("insurance_info", "I1", "P2", "P1"),
        ("insurance_info", "I2", "P2", None), ("consultation_info", "C1", "P2", "P1")]))
    merged = merging.merge_patients(db, changes)
    assert {r.pid for r in merged.patient_info.collect()} == {"P1", "P3", "P4", "P5", "P6"}
    assert {r.insid: r.pid for r in merged.insurance_info.collect()} == {"I1": "P1", "I2": None, "I3": "P3", "I4": None}
    assert {r.cid: (r.pid, r.insid) for r in merged.consultation_info.collect()} == {
        "C1": ("P1", "I2"), "C2": ("P1", None), "C3": (None, "I4")}
