"""CSV extracts: positional binding, byte-order mark, CRLF, quoted commas, raw checks."""

import os
import tempfile

from pyspark.sql import functions as F

from chairside.plans.extracts import load_extracts
from chairside.plans.publish import EXTRACTS, publish_csv_extracts
from chairside.sources.csv import load_csv, parse_failures, typed
from chairside.sources.schema import table
from chairside.sources.tables import read_table
from chairside.sources.workspace import fresh_path
from tests.helpers import D, day

# Invented extract rows; the header names differ from the declared columns on purpose.
PATIENTS = (
    "﻿PID,First_Name,Last_Name,DOB ,Gender,Address,contactno,Email\r\n"
    "P001,Ana,Ruiz,1990-04-02,F,\"Elm, North\",555-0100,ana@example.org\r\n"
    "P002,Bo,,1985-13-40,M,,555-0101,\r\n"
)
CATALOG = (
    "﻿TCID,Treatment,CDTCode,Cost\r\n"
    "TC1,Scaling,D1110,160.00\r\n"
    "0,N/A,,0\r\n"
    "TC9,Implant,D6010,123456789.00\r\n"
)


def _write(text):
    folder = tempfile.mkdtemp(prefix="csv-test-")
    path = os.path.join(folder, "extract.csv")
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)
    return path


def test_raw_read_binds_by_position_and_reports_bad_values(spark):
    raw = load_csv(spark, _write(PATIENTS), "patient_info", raw=True)
    assert raw.columns[0] == "pid" and raw.columns[3] == "dob"
    rows = {r["pid"]: r for r in raw.collect()}
    assert rows["P001"]["address"] == "Elm, North"
    assert rows["P002"]["last_name"] is None and rows["P002"]["email"] is None
    bad = raw.select("pid", F.explode(parse_failures(raw, "patient_info")).alias("v")).collect()
    assert [(r["pid"], r["v"]["column_name"], r["v"]["rule"]) for r in bad] == [("P002", "dob", "unparseable")]
    converted = {r["pid"]: r["dob"] for r in typed(raw, "patient_info").collect()}
    assert converted == {"P001": day("1990-04-02"), "P002": None}


def test_typed_read_keeps_placeholders_and_flags_overflow_in_raw_mode(spark):
    path = _write(CATALOG)
    raw = load_csv(spark, path, "treatment_costs", raw=True)
    bad = raw.select("tcid", F.explode(parse_failures(raw, "treatment_costs")).alias("v")).collect()
    assert [(r["tcid"], r["v"]["column_name"]) for r in bad] == [("TC9", "treatment_cost")]
    ok = load_csv(spark, path, "treatment_costs").where(F.col("tcid") != "TC9")
    rows = {r["tcid"]: (r["treatment"], r["treatment_cost"]) for r in ok.collect()}
    assert rows == {"TC1": ("Scaling", D("160.00")), "0": ("N/A", D("0.00"))}


def test_extracts_load_as_typed_tables_with_a_quarantine(spark):
    source = tempfile.mkdtemp(prefix="csv-test-")
    for name in EXTRACTS:  # invented extracts: a header and one row of short values for each table
        values = {"DateType": "2024-01-02", "StringType": "x", "DecimalType": "1", "IntegerType": "1"}
        columns = table(name).columns
        with open(os.path.join(source, f"{name}.csv"), "w", encoding="utf-8", newline="") as f:
            rows = [",".join(values[type(c.dtype).__name__] for c in columns)] * 2
            f.write("\r\n".join([",".join(c.name for c in columns), *rows, ""]))
    with open(os.path.join(source, "patient_info.csv"), "w", encoding="utf-8", newline="") as f:
        f.write(PATIENTS)
    with open(os.path.join(source, "treatment_costs.csv"), "w", encoding="utf-8", newline="") as f:
        f.write(CATALOG)
    out = fresh_path(spark, "test_extracts")
    counts = {r["table_name"]: tuple(r)[1:] for r in publish_csv_extracts(spark, source, out).collect()}
    assert counts == {name: (2, 0, 1, 1) for name in EXTRACTS} | {"patient_info": (2, 1, 0, 1), "treatment_costs": (3, 1, 0, 2)}
    bad = spark.read.parquet(f"{out}/_quarantine.parquet").collect()
    assert sorted(map(tuple, bad)) == [("patient_info", "P002", "dob", "unparseable"),
                                       ("treatment_costs", "TC9", "treatment_cost", "unparseable")]
    assert [r["dob"] for r in read_table(spark, out, "patient_info").collect()] == [day("1990-04-02")]


def test_cells_keep_their_text_and_bad_ones_are_set_aside(spark):
    source = tempfile.mkdtemp(prefix="csv-test-")
    # Invented rows with doubled quotes, a line break, outer spaces, an empty quoted cell and a bad date.
    with open(os.path.join(source, "patient_info.csv"), "w", encoding="utf-8", newline="") as f:
        f.write('﻿ID,First,Last,DOB ,G,Town,Phone,Mail\r\n'
                'P1,"Say ""hi"", you","two\nlines",2001-02-03,F,  Elm ,"",é\\\r\n'
                'P1,"Say ""hi"", you","two\nlines",2001-02-03,F,  Elm ,"",é\\\r\n'
                'P2,N/A,,13th May,,,,\r\n')
    out = fresh_path(spark, "test_extracts")
    report = {r.column_name: tuple(r)[2:] for r in load_extracts(spark, source, out, ("patient_info",)).collect()}
    rows = read_table(spark, out, "patient_info").collect()
    assert [tuple(r) for r in rows] == [("P1", 'Say "hi", you', "two\nlines", day("2001-02-03"), "F", "  Elm ", None, "é\\")] * 2
    assert [tuple(r) for r in spark.read.parquet(f"{out}/_quarantine.parquet").collect()] == [("patient_info", "P2", "dob", "13th May")]
    assert report["dob"] == (2, 2, 1, "2001-02-03", "2001-02-03") and report["contact_no"] == (2, 0, 0, None, None)
