"""Misspelled registrations are linked, relatives with one phone are not."""

import numpy as np

from chairside.operators import record_linkage as linkage
from chairside.sources.schema import table
from tests.helpers import day, make_db


def person(pid, first, last, dob, phone, town="Elm"):
    return {"pid": pid, "first_name": first, "last_name": last, "dob": dob and day(dob), "contact_no": phone, "gender": "F", "address": town}


def invented(n=60):
    """Different people, each with values of their own, so that agreement says something."""
    letters = lambda i: "".join(chr(97 + (i * k) % 26) for k in (3, 5, 7, 11, 17))
    return [person(f"A{i:03}", letters(i), letters(i + 500), f"{1950 + i % 50}-0{1 + i % 9}-1{i % 9}", f"555-{i:04}", f"Town {i % 7}") for i in range(n)]


def test_copies_are_linked_and_relatives_are_not(spark):
    rows = invented() + [
        person("B1", "Annabel", "Robertson", "1980-02-03", "1"), person("B1X", "annabel ", "Rbertson", "1980-02-03", None),
        person("B2", "Gregory", "Robertson", "1982-02-03", "1"),  # a relative with the same phone
        person("B3", "Annabella", "Robertson", "2010-05-06", "1"),  # and one with nearly the same name
        person("C1", "Margaret", "Ellison", "1970-01-01", "2"), person("C1X", "Margare", "Ellison", None, "2"),
        person("D1", None, None, None, None), person("D2", "", " ", None, "")]
    found, weights = linkage.linked_registrations(make_db(spark, patient_info=rows).patient_info)
    assert {r.pid: r.person_id for r in found.collect()} == {"B1": "B1", "B1X": "B1", "C1": "C1", "C1X": "C1"}
    weighed = {(r.key, r.column_name): (r.agreement, r.disagreement) for r in weights.collect()}
    assert weighed["birth", "last_name"][0] > 0 > weighed["birth", "last_name"][1]


def test_a_common_phone_does_not_form_all_pairs(spark):
    rows = [person(f"P{i:04}", "Annabel", f"Name{i}", None, "000") for i in range(1000)]
    pairs = linkage.compared_pairs(linkage.comparable(make_db(spark, patient_info=rows).patient_info))
    assert 0 < pairs.count() <= 4000


def test_rates_are_recovered_from_counted_patterns():
    rng = np.random.default_rng(4)
    same = rng.random(20_000) < 0.3
    levels = np.where(same[:, None], rng.random((20_000, 3)) < [0.9, 0.8, 0.95], rng.random((20_000, 3)) < [0.1, 0.2, 0.05]).astype(int)
    patterns, counts = np.unique(levels, axis=0, return_counts=True)
    share, agree = linkage.fitted(patterns, counts.astype(float), np.array([0.1, 0.2, 0.05]))
    assert abs(share - 0.3) < 0.02 and np.allclose(agree, [0.9, 0.8, 0.95], atol=0.03)


def test_no_patients(spark):
    found, weights = linkage.linked_registrations(spark.createDataFrame([], table("patient_info").schema))
    assert found.collect() == [] and weights.collect() == []
