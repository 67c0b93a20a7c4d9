"""Building a table bundle from frames with missing or extra columns."""

import pytest

from chairside.sources.schema import TABLE_NAMES, table
from chairside.sources.tables import conform, tables_from
from tests.helpers import D


def test_conform_fills_defaults_and_rejects_missing_required_columns(spark):
    policies = spark.createDataFrame([("I1", "Copay", "extra")], "insid string, payment_model string, note string")
    row = conform(policies, "insurance_info").first()
    assert row["coverage_percentage"] == D("0.00") and row["discount_percentage"] == D("0.00")
    assert row["pid"] is None and "note" not in row.asDict()
    with pytest.raises(ValueError):
        conform(spark.createDataFrame([("X",)], "company string"), "insurance_info")


def test_tables_from_casts_every_table_to_its_declared_schema(spark):
    frames = {name: spark.createDataFrame([], table(name).schema) for name in TABLE_NAMES}
    frames["dept_info"] = spark.createDataFrame([("7", "Surgery")], "deptid string, name string")
    db = tables_from(frames)
    assert db.dept_info.schema == table("dept_info").schema
    assert db.dept_info.first()["deptid"] == 7
