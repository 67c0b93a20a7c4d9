"""Connected components of patients linked by phone or e-mail, checked against union-find."""

from chairside.operators.identity import patient_identity_clusters
from chairside.sources.tables import load_tables
from tests.helpers import make_db


def brute_force(patients):
    parent = {p["pid"]: p["pid"] for p in patients}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for p in patients:
        keys = []
        if p.get("contact_no") not in (None, ""):
            keys.append(("phone", p["contact_no"]))
        mail = (p.get("email") or "").strip(" ").lower()
        if p.get("email") is not None and mail:
            keys.append(("email", mail))
        for k in keys:
            if k in owner:
                a, b = find(owner[k]), find(p["pid"])
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                owner[k] = p["pid"]
    groups = {}
    for p in patients:
        groups.setdefault(find(p["pid"]), []).append(p["pid"])
    return {pid: (min(g), len(g)) for g in groups.values() if len(g) > 1 for pid in g}


def test_long_chain_and_mixed_links(spark):
    # Invented contacts: a chain alternating phone and e-mail links, plus edge cases.
    patients = []
    for i in range(12):
        # Pairs (0,1), (2,3), ... share a phone; pairs (1,2), (3,4), ... share an e-mail
        # written with different case and outer spaces.
        patients.append({"pid": f"P{i:02d}", "contact_no": f"ph{i // 2}",
                         "email": f"M{(i + 1) // 2}@x.example " if i % 2 else f" m{(i + 1) // 2}@X.example"})
    patients += [{"pid": "Z1", "contact_no": "", "email": None}, {"pid": "Z2", "contact_no": "", "email": "  "},
                 {"pid": "Z3", "contact_no": None, "email": "solo@x.example"}]
    got = {r["pid"]: (r["cluster_id"], r["cluster_size"])
           for r in patient_identity_clusters(make_db(spark, patient_info=patients)).collect()}
    assert got == brute_force(patients)
    assert got["P11"] == ("P00", 12) and "Z1" not in got and "Z3" not in got


def test_matches_union_find_on_sample_tables(spark, sf001):
    db = load_tables(spark, sf001)
    patients = [r.asDict() for r in db.patient_info.select("pid", "contact_no", "email").collect()]
    got = {r["pid"]: (r["cluster_id"], r["cluster_size"]) for r in patient_identity_clusters(db).collect()}
    assert got == brute_force(patients)
