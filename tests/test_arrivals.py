"""Revenue totals over runs that are replaced, and versions of tables that arrive as full extracts."""

import pytest

from chairside.plans.running_revenue import revenue_so_far, take_in_run
from chairside.sources import table_history
from chairside.sources.workspace import fresh_path
from tests.helpers import D, day, make_db

DAYS = [day(f"2024-0{month}-01") for month in (1, 2, 3, 4)]


def bills(spark, *rows):
    return make_db(spark, billing_info=[{"bid": str(i), "payment_model": model, "gross_amount": D(gross), "insurance_amount": D("1.00"), "patient_amount": D("2.00")}
                                        for i, (model, gross) in enumerate(rows)]).billing_info


def totals(frame):
    return sorted((r.payment_model, r.bills, r.gross_revenue) for r in frame.collect())


def test_a_run_replaces_its_earlier_version(spark):
    place = fresh_path(spark, "test-revenue")
    assert totals(revenue_so_far(spark, place)) == []
    take_in_run(bills(spark, ("Copay", "10.00"), (" COPAY ", "5.00")), place, "a")
    take_in_run(bills(spark, ("copay", "1.00"), ("HMO", "7.00")), place, "b")
    before = revenue_so_far(spark, place)
    take_in_run(bills(spark, ("copay", "1.00"), ("HMO", "7.00")), place, "b")
    assert totals(revenue_so_far(spark, place)) == totals(before) == [("copay", 3, D("16.00")), ("hmo", 1, D("7.00"))]
    broken = bills(spark, ("HMO", "8.00")).selectExpr("* except (gross_amount)", "cast(raise_error('stopped') as decimal(10,2)) as gross_amount")
    with pytest.raises(Exception, match="stopped"):
        take_in_run(broken, place, "b")
    assert totals(revenue_so_far(spark, place)) == totals(before)
    take_in_run(bills(spark), place, "b")
    assert totals(revenue_so_far(spark, place)) == [("copay", 2, D("15.00"))]
    assert totals(before) == [("copay", 3, D("16.00")), ("hmo", 1, D("7.00"))]


def test_versions_by_hand(spark):
    place, name = fresh_path(spark, "test-history"), "dept_info"
    rows = lambda *named: make_db(spark, dept_info=[{"deptid": key, "name": text} for key, text in named]).dept_info
    extracts = [rows((1, "Surgery"), (2, None), (3, "x")), rows((1, "surgery"), (3, "x")), rows((1, "surgery"), (2, None), (3, "x"), (3, "x"), (4, "")), rows()]
    for extract, on in zip(extracts[:3], DAYS):
        assert table_history.take_in_extract(extract, place, name, on)
        assert not table_history.take_in_extract(extract, place, name, on)
    found = sorted(tuple(r)[:5] for r in table_history.versions(spark, place, name).select("key_value", "version", "valid_from", "valid_to", "name").collect())
    a, b, c, d = DAYS
    assert found == [("1", 1, a, b, "Surgery"), ("1", 2, b, None, "surgery"), ("2", 1, a, b, None), ("2", 2, c, None, None), ("3", 1, a, None, "x"), ("4", 1, c, None, "")]
    for extract, on in zip(extracts[:3], DAYS):
        assert sorted(map(str, table_history.as_of(spark, place, name, on).collect())) == sorted(map(str, extract.distinct().collect()))
    assert table_history.as_of(spark, place, name, day("2023-12-31")).isEmpty()
    with pytest.raises(ValueError):
        table_history.take_in_extract(extracts[0], place, name, day("2024-01-15"))
    with pytest.raises(Exception, match="stopped"):
        table_history.take_in_extract(extracts[0].selectExpr("deptid", "raise_error('stopped') as name"), place, name, d)
    assert sorted(tuple(r)[:5] for r in table_history.versions(spark, place, name).select("key_value", "version", "valid_from", "valid_to", "name").collect()) == found
    table_history.take_in_extract(extracts[3], place, name, d)
    assert table_history.as_of(spark, place, name, d).isEmpty()
