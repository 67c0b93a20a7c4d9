"""Allergy conflicts and common orders of procedures on small invented histories."""

import random
from itertools import combinations

import pytest

from chairside.operators import audit, sequences
from tests.helpers import day, make_db


def test_allergy_conflicts_by_hand(spark):
    # Invented records: P1 tells of the allergy late, P2's is in a diagnosis note, P3's words stand in two texts.
    db = make_db(
        spark, consultation_info=[
            {"cid": "C1", "pid": "P1", "visit_date": day("2024-01-01")},
            {"cid": "C2", "pid": "P1", "visit_date": day("2024-03-01"), "medical_history": "ALLERGIC to Penicillin"},
            {"cid": "C3", "pid": "P2"}, {"cid": "C4", "pid": "P3", "medical_history": "allergy"}, {"cid": "C5", "medical_history": "penicillin allergy"}],
        diagnosis_info=[{"did": "D1", "cid": "C1"}, {"did": "D2", "cid": "C3", "notes": "no penicillin allergy"}, {"did": "D2b", "cid": "C3", "notes": "Penicillin: allergy"},
                        {"did": "D3", "cid": "C4", "notes": "penicillin"}, {"did": "D5", "cid": "C5"}],
        treatment_info=[{"tid": "T1", "did": "D1", "treatment_date": day("2024-02-01"), "prescription": "AMOXICILLIN 500"}] * 2
        + [{"tid": "T2", "did": "D1", "treatment_date": day("2024-03-01"), "prescription": "Penicillin V"}, {"tid": "T3", "did": "D1", "prescription": "Ibuprofen"}]
        + [{"tid": f"T{i}", "did": f"D{j}", "treatment_date": day("2024-02-01"), "prescription": "penicillin"} for i, j in ((4, 2), (5, 3), (6, 5))])
    assert sorted((r.tid, r.pid, r.recorded_on, r.known_before) for r in audit.allergy_conflicts(db).collect()) == [
        ("T1", "P1", day("2024-03-01"), False), ("T2", "P1", day("2024-03-01"), True), ("T4", "P2", None, None)]


def within(short, long):
    rest = iter(long)
    return all(name in rest for name in short)


def brute_force(rows, pct):
    histories = {}
    for pid, name, on in rows:
        histories.setdefault(pid, {}).setdefault(on, set()).add(name)
    counts = {}
    for days in histories.values():
        own = set()
        for n in range(2, len(days) + 1):
            for chosen in combinations(sorted(days), n):
                grown = [()]
                for on in chosen:
                    grown = [(*steps, name) for steps in grown for name in days[on]]
                own.update(grown)
        for steps in own:
            counts[steps] = counts.get(steps, 0) + 1
    common = {steps: n for steps, n in counts.items() if 100 * n >= pct * len(histories)}
    return {s: n for s, n in common.items() if not any(m == n and len(o) > len(s) and within(s, o) for o, m in common.items())}


@pytest.mark.parametrize("seed, pct", [(1, 5), (2, 20), (3, 60)])
def test_sequences_equal_brute_force(spark, seed, pct):
    rng = random.Random(seed)
    rows = [(f"P{rng.randrange(30)}", rng.choice("abcd"), day(f"2024-01-0{rng.randint(1, 6)}")) for _ in range(130)]
    rows += [(f"Q{i}", name, day(f"2024-02-0{n}")) for i in range(8) for n, name in enumerate("xyxz", 1)]
    found = sequences.common_sequences(spark.createDataFrame(sorted(set(rows)), "pid string, name string, day date"), pct).collect()
    wanted = brute_force(set(rows), pct)
    assert len(found) == len(wanted) and {tuple(r.steps): r.patients for r in found} == wanted


def test_names_merge_and_days_order(spark):
    db = make_db(
        spark, treatment_costs=[{"tcid": "A", "treatment": " Filling"}, {"tcid": "B", "treatment": "FILLING"}, {"tcid": "C", "treatment": "Crown"}, {"tcid": "D", "treatment": " "}],
        consultation_info=[{"cid": "C", "pid": "P"}, {"cid": "N"}], diagnosis_info=[{"did": "D", "cid": "C"}, {"did": "N", "cid": "N"}],
        treatment_info=[{"tid": f"T{i}", "did": "D", "tcid": c, "treatment_date": d and day(d)} for i, (c, d) in enumerate(
            [("A", "2024-01-01"), ("C", "2024-01-01"), ("B", "2024-01-02"), ("C", None), ("D", "2024-01-03")])]
        + [{"tid": "T9", "did": "N", "tcid": "C", "treatment_date": day("2024-01-09")}])
    assert sorted(map(tuple, sequences.treatment_sequences(db).collect())) == [("crown > filling", 2, 1), ("filling > filling", 2, 1)]
    assert sequences.treatment_sequences(make_db(spark)).collect() == []


def test_only_steps_that_can_be_common_are_tried(spark):
    frame = lambda *found: spark.createDataFrame([(list(steps),) for steps in found], "steps array<string>")
    longer = lambda *found: {"".join(r.steps): sorted(r.names) for r in sequences.possible_steps(frame(*found), len(found[0])).collect()}
    assert longer("a", "b") == {"a": ["a", "b"], "b": ["a", "b"]}
    assert longer("ab", "bc", "bd", "dd") == {"ab": ["c", "d"], "bd": ["d"], "dd": ["d"]}
