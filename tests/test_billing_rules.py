"""Pricing rules of the billing job on small invented tables."""

from chairside.operators import audit, billing
from tests.helpers import D, day, make_db, plan_text

CATALOG = [{"tcid": "TC1", "treatment": "Scaling", "treatment_cost": D("100.01")},
           {"tcid": "TC2", "treatment": "Filling", "treatment_cost": D("100.03")},
           {"tcid": "TC3", "treatment": "Crown", "treatment_cost": D("200.00")}]


def _db(spark, policies, visits, treatments, diagnoses=None, bills=(), patients=None):
    diagnoses = diagnoses or [{"did": f"D{v['cid']}", "cid": v["cid"], "diagnosis": "Caries"} for v in visits]
    patients = patients or [{"pid": "P1", "first_name": "Ana", "last_name": "Ruiz"}]
    return make_db(spark, treatment_costs=CATALOG, insurance_info=policies, consultation_info=visits,
                   diagnosis_info=diagnoses, treatment_info=treatments, billing_info=list(bills),
                   patient_info=patients)


def _bills(df):
    return {r["tid"]: r for r in df.collect()}


def test_half_cent_shares_round_half_to_even_separately(spark):
    policies = [{"insid": "I1", "payment_model": "Copay", "coverage_percentage": D(50),
                 "discount_percentage": D(0), "pid": "P1"}]
    visits = [{"cid": "C1", "pid": "P1", "insid": "I1", "consultation_fee": D(0), "visit_date": day("2024-01-01")},
              {"cid": "C2", "pid": "P1", "insid": "I1", "consultation_fee": D(0), "visit_date": day("2024-01-01")}]
    treatments = [{"tid": "T1", "did": "DC1", "tcid": "TC1", "treatment_date": day("2024-01-02")},
                  {"tid": "T2", "did": "DC2", "tcid": "TC2", "treatment_date": day("2024-01-02")}]
    bills = _bills(billing.new_bills(_db(spark, policies, visits, treatments)))
    assert (bills["T1"]["insurance_amount"], bills["T1"]["patient_amount"]) == (D("50.00"), D("50.00"))
    assert (bills["T2"]["insurance_amount"], bills["T2"]["patient_amount"]) == (D("50.02"), D("50.02"))


def test_fee_goes_to_earliest_then_lowest_tid(spark):
    policies = [{"insid": "I1", "payment_model": " COPAY ", "coverage_percentage": D(0),
                 "discount_percentage": D(0)}]
    visits = [{"cid": "C1", "pid": "P1", "insid": "I1", "consultation_fee": D(40)}]
    treatments = [{"tid": "T9", "did": "DC1", "tcid": "TC3", "treatment_date": day("2024-01-05")},
                  {"tid": "T2", "did": "DC1", "tcid": "TC3", "treatment_date": day("2024-01-05")},
                  {"tid": "T1", "did": "DC1", "tcid": "TC3", "treatment_date": day("2024-01-06")},
                  {"tid": "T0", "did": "DC1", "tcid": "TC3", "treatment_date": None}]
    bills = _bills(billing.new_bills(_db(spark, policies, visits, treatments)))
    assert set(bills) == {"T9", "T2", "T1"}  # the undated treatment is not billed
    assert bills["T2"]["consultation_fee"] == D(40)
    assert bills["T9"]["consultation_fee"] == bills["T1"]["consultation_fee"] == D(0)
    # A copay at 0% leaves the patient paying gross; the model is stored as written.
    assert bills["T2"]["insurance_amount"] == D(0) and bills["T2"]["patient_amount"] == D("240.00")
    assert bills["T2"]["payment_model"] == " COPAY "
    assert bills["T2"]["bid"] == "BT2"


def test_discount_and_unknown_models(spark):
    policies = [{"insid": "I1", "payment_model": "dental Discount", "coverage_percentage": D(0),
                 "discount_percentage": D(25)},
                {"insid": "I2", "payment_model": "Capitation", "coverage_percentage": D(80),
                 "discount_percentage": D(10)}]
    visits = [{"cid": "C1", "pid": "P1", "insid": "I1", "consultation_fee": D(0)},
              {"cid": "C2", "pid": "P1", "insid": "I2", "consultation_fee": D(0)}]
    treatments = [{"tid": "T1", "did": "DC1", "tcid": "TC3", "treatment_date": day("2024-01-05")},
                  {"tid": "T2", "did": "DC2", "tcid": "TC3", "treatment_date": day("2024-01-05")}]
    bills = _bills(billing.new_bills(_db(spark, policies, visits, treatments)))
    assert (bills["T1"]["insurance_amount"], bills["T1"]["patient_amount"]) == (D(0), D("150.00"))
    assert (bills["T2"]["insurance_amount"], bills["T2"]["patient_amount"]) == (D(0), D("200.00"))


def test_uninsured_visit_is_not_billed_but_listed_as_unbilled(spark):
    policies = [{"insid": "I1", "payment_model": "Copay", "coverage_percentage": D(50), "discount_percentage": D(0)}]
    visits = [{"cid": "C1", "pid": "P1", "insid": None, "consultation_fee": D(10)}]
    treatments = [{"tid": "T1", "did": "DC1", "tcid": "TC3", "treatment_date": day("2024-01-05")}]
    db = _db(spark, policies, visits, treatments)
    assert billing.new_bills(db).count() == 0
    assert [r["tid"] for r in audit.unbilled_treatments(db).collect()] == ["T1"]


def test_fee_scope_run_charges_again_and_visit_scope_does_not(spark):
    policies = [{"insid": "I1", "payment_model": "Copay", "coverage_percentage": D(50), "discount_percentage": D(0)}]
    visits = [{"cid": "C1", "pid": "P1", "insid": "I1", "consultation_fee": D(40)}]
    first = [{"tid": "T1", "did": "DC1", "tcid": "TC3", "treatment_date": day("2024-01-05")}]
    db = _db(spark, policies, visits, first)
    old = billing.new_bills(db).collect()
    assert old[0]["consultation_fee"] == D(40)
    later = first + [{"tid": "T2", "did": "DC1", "tcid": "TC3", "treatment_date": day("2024-01-09")}]
    db2 = _db(spark, policies, visits, later, bills=[r.asDict() for r in old])
    assert _bills(billing.new_bills(db2, fee_scope="run"))["T2"]["consultation_fee"] == D(40)
    assert _bills(billing.new_bills(db2, fee_scope="visit"))["T2"]["consultation_fee"] == D(0)


def test_billing_lag_is_stable_and_within_a_week(spark):
    policies = [{"insid": "I1", "payment_model": "Copay", "coverage_percentage": D(50), "discount_percentage": D(0)}]
    visits = [{"cid": f"C{i}", "pid": "P1", "insid": "I1", "consultation_fee": D(5)} for i in range(40)]
    treatments = [{"tid": f"T{i}", "did": f"DC{i}", "tcid": "TC3", "treatment_date": day("2024-03-01")}
                  for i in range(40)]
    db = _db(spark, policies, visits, treatments)
    one = {r["tid"]: r["billing_date"] for r in billing.new_bills(
        db.with_tables(treatment_info=db.treatment_info.coalesce(1))).collect()}
    many = {r["tid"]: r["billing_date"] for r in billing.new_bills(
        db.with_tables(treatment_info=db.treatment_info.repartition(8))).collect()}
    assert one == many
    lags = {(d - day("2024-03-01")).days for d in one.values()}
    assert lags <= set(range(8)) and len(lags) > 1


def test_repeated_treatment_rows_give_one_bill(spark):
    policies = [{"insid": "I1", "payment_model": "Copay", "coverage_percentage": D(50), "discount_percentage": D(0)}]
    visits = [{"cid": "C1", "pid": "P1", "insid": "I1", "consultation_fee": D(5)}]
    row = {"tid": "T1", "did": "DC1", "tcid": "TC3", "treatment_date": day("2024-01-05")}
    bills = billing.new_bills(_db(spark, policies, visits, [row, dict(row)]))
    assert bills.count() == 1


def test_reconciliation_flags_each_disagreement(spark):
    policies = [{"insid": "I1", "payment_model": "Copay", "coverage_percentage": D(50), "discount_percentage": D(0)}]
    visits = [{"cid": "C1", "pid": "P1", "insid": "I1", "consultation_fee": D(0)}]
    treatments = [{"tid": "T1", "did": "DC1", "tcid": "TC3", "treatment_date": day("2024-01-05")},
                  {"tid": "T2", "did": "DC1", "tcid": "TC3", "treatment_date": day("2024-01-05")}]
    good = {"bid": "BT1", "tid": "T1", "billing_date": day("2024-01-06"), "treatment_cost": D(200),
            "consultation_fee": D(0), "gross_amount": D(200), "insurance_amount": D(100),
            "patient_amount": D(100), "payment_model": "Copay"}
    bad = dict(good, bid="BT2", tid="T2", billing_date=day("2024-01-04"), treatment_cost=D(190),
               insurance_amount=D(1), payment_model="copay")
    orphan = dict(good, bid="BX", tid="T404")
    db = _db(spark, policies, visits, treatments, bills=[good, bad, orphan])
    found = {(r["bid"], r["check"]) for r in audit.billing_reconciliation(db).collect()}
    assert found == {("BT2", "treatment_cost"), ("BT2", "gross_amount"), ("BT2", "insurance_amount"),
                     ("BT2", "payment_model"), ("BT2", "billing_date"), ("BX", "unlinked")}


def test_no_python_udf_or_cartesian_product_in_billing_plan(spark):
    policies = [{"insid": "I1", "payment_model": "Copay", "coverage_percentage": D(50), "discount_percentage": D(0)}]
    visits = [{"cid": "C1", "pid": "P1", "insid": "I1", "consultation_fee": D(5)}]
    treatments = [{"tid": "T1", "did": "DC1", "tcid": "TC3", "treatment_date": day("2024-01-05")}]
    plan = plan_text(billing.new_bills(_db(spark, policies, visits, treatments)))
    assert "BatchEvalPython" not in plan and "CartesianProduct" not in plan
