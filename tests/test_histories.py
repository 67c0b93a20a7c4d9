"""Waiting cases, episodes of care, subtotals and label suggestions on small invented tables."""

from itertools import product

from chairside.operators import histories, label_variants, revenue
from tests.helpers import D, day, make_db


def test_share_untreated_by_hand(spark):
    visits = [("C1", "2024-01-01"), ("C2", "2024-01-01"), ("C3", "2024-01-06"), ("C4", "2024-01-01"), ("C5", None)]
    db = make_db(
        spark, consultation_info=[{"cid": c, "visit_date": d and day(d)} for c, d in visits],
        diagnosis_info=[{"did": f"D{c[-1]}", "cid": c, "diagnosis": x} for (c, _), x in zip(visits, ["Caries", "caries  ", "Caries", "Caries", "Caries"])],
        treatment_info=[{"tid": "T1", "did": "D1", "treatment_date": day("2024-01-03")}, {"tid": "T2", "did": "D2", "treatment_date": day("2024-01-11")},
                        {"tid": "T3", "did": "D2", "treatment_date": day("2024-01-12")}, {"tid": "T4", "did": "D4"}])
    # D3 was watched for six days, D4 has an undated treatment and D5 no visit date.
    rows = sorted(map(tuple, histories.untreated_over_time(db).collect()), key=lambda r: r[1])
    assert rows == [("Caries", 2, 3, 1, 1 - 1 / 3), ("Caries", 10, 1, 1, 0.0)]


def test_episodes_part_after_ninety_days(spark):
    visits = [("C1", "P", "2024-01-01"), ("C2", "P", "2024-06-30"), ("C3", "P", None), ("C4", None, "2024-01-01")]
    db = make_db(
        spark, consultation_info=[{"cid": c, "pid": p, "visit_date": d and day(d)} for c, p, d in visits],
        diagnosis_info=[{"did": f"D{i}", "cid": f"C{i}"} for i in (1, 3, 4)],
        treatment_info=[{"tid": "T1", "did": "D1", "treatment_date": day("2024-03-31")}] * 2 + [{"tid": "T3", "did": "D3", "treatment_date": day("2024-09-29")}],
        billing_info=[{"bid": b, "tid": t, "gross_amount": D("10.00")} for b, t in (("B1", "T1"), ("B2", "T1"), ("B3", "gone"))])
    # 90 days join two contacts, 91 part them; an undated visit's treatment counts.
    assert sorted(map(tuple, histories.care_episodes(db).collect())) == [
        ("P", 1, day("2024-01-01"), day("2024-03-31"), 1, 1, D("20.00")), ("P", 2, day("2024-06-30"), day("2024-06-30"), 1, 0, D("0.00")),
        ("P", 3, day("2024-09-29"), day("2024-09-29"), 0, 1, D("0.00"))]


def test_missing_departments_stay_apart_from_subtotals(spark):
    bill = lambda b, t: {"bid": b, "tid": t, "billing_date": day("2024-01-01"), "payment_model": " COPAY ", **dict.fromkeys(("gross_amount", "insurance_amount", "patient_amount"), D("1.00"))}
    db = make_db(
        spark, dept_info=[{"deptid": 1, "name": "Surgery"}], doctor_info=[{"docid": "X", "deptid": 1}], diagnosis_info=[{"did": "D", "docid": "X"}],
        treatment_info=[{"tid": "T", "did": "D"}] * 2, billing_info=[bill("B1", "T"), bill("B2", "gone"), bill("B3", "gone")])
    rows = revenue.revenue_subtotals(db).collect()
    assert len(rows) == 12 and all(r.gross_revenue == r.bills for r in rows)
    found = {(r.department, r.all_departments): r.bills for r in rows if r.all_months and r.all_models}
    assert found == {("Surgery", False): 1, (None, False): 2, (None, True): 3}


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_suggestions_equal_a_search_of_all_pairs(spark):
    labels = {"".join(letters): 1 + (7 * i) % 5 for i, letters in enumerate(product("aé", "ab", "abc", "ab", "ab", ["", "a", "bb"]))} | {"unlike others": 9}
    rows = [("address", label, n) for label, n in labels.items()] + [("company", "aaaaa", 99)]
    wanted = {}
    for label, n in labels.items():
        near = [(edits(label, other), -m, other.encode()) for other, m in labels.items() if m > n and edits(label, other) <= 2]
        if near:
            wanted[label] = min(near)[2].decode()
    found = label_variants.suggested_spellings(spark.createDataFrame(rows, "column_name string, label string, n_rows long")).collect()
    assert len(found) == len(wanted) and {r.label: r.suggestion for r in found} == wanted
