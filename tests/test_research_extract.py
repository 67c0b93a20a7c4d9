"""De-identified histories on a few rows, and on the given tables."""

from chairside.operators import pseudonyms
from chairside.plans import research
from tests.helpers import day, make_db


def clinic(spark):
    """Five patients of one kind, four of another, all treated."""
    people = [(f"P{i}", day(f"198{i}-01-01"), "f" if i % 2 else "F", " Elm " if i % 2 else "elm") for i in range(5)]
    people += [(f"R{i}", None, None, None) for i in range(4)]
    return make_db(
        spark, patient_info=[dict(zip(("pid", "dob", "gender", "address"), person)) for person in people],
        consultation_info=[{"cid": f"C{p[0]}", "pid": p[0], "visit_date": day("2024-01-10")} for p in people],
        diagnosis_info=[{"did": f"D{p[0]}", "cid": f"C{p[0]}", "diagnosis": "Caries "} for p in people],
        treatment_costs=[{"tcid": "K", "treatment": "Filling"}],
        treatment_info=[{"tid": f"T{p[0]}", "did": f"D{p[0]}", "tcid": "K", "treatment_date": day("2024-01-08")} for p in people] * 2
        + [{"tid": "X", "did": "DP0", "tcid": "K"}])


def test_rare_patients_are_left_out(spark):
    rows = pseudonyms.research_extract(clinic(spark), b"made up for this test").collect()
    assert len(rows) == 6 and len({r.patient_key for r in rows}) == 5
    assert {tuple(r)[1:6] for r in rows} == {(1980, "F", "elm", "Caries ", "Filling")}
    assert sorted((r.days_from_visit for r in rows), key=str) == [-2] * 5 + [None]
    kept = pseudonyms.shared_traits(clinic(spark).patient_info, least=4)
    assert kept.count() == 9  # null traits are traits, too


def test_keys_need_the_secret(spark):
    keys = [{r.patient_key for r in pseudonyms.research_extract(clinic(spark), secret).collect()} for secret in (b"one", b"one", b"two")]
    assert keys[0] == keys[1] and not keys[0] & keys[2]
    frame = pseudonyms.research_extract(clinic(spark), b"hidden-from-plans")
    assert "hidden-from-plans" not in frame._jdf.queryExecution().toString()


def test_given_tables(spark, sf001):
    rows = research.research_extract(spark, sf001)
    assert rows.count() > 1000 and rows.columns == ["patient_key", "birth_decade", "gender", "address", "diagnosis", "treatment", "days_from_visit"]
