"""Declared shape of the nine clinic tables.

Everything that depends on the schema -- typed reads, column rule checks, key
checks, orphan checks and cascades -- is driven by the metadata below, so a
table or reference is described exactly once.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    not_null: bool = False
    width: int | None = None  # declared str(n) width; None = unchecked


@dataclass(frozen=True)
class Table:
    name: str
    columns: tuple[Column, ...]
    unique: tuple[str, ...] = field(default=())  # extra unique keys besides the first column

    @property
    def key(self) -> str:
        """Primary key: always the first column."""
        return self.columns[0].name

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(f"{self.name} has no column {name}")


@dataclass(frozen=True)
class Reference:
    """A foreign key: child.column points at parent's primary key."""

    child: str
    column: str
    parent: str


S = T.StringType()
D = T.DateType()
I = T.IntegerType()
PCT = T.DecimalType(5, 2)
PRICE = T.DecimalType(8, 2)
AMOUNT = T.DecimalType(10, 2)


def _id(name: str) -> Column:
    # Ids are strings of free length: the declared widths are too narrow for real volumes.
    return Column(name, S, not_null=False)


def _pk(name: str, dtype: T.DataType = S) -> Column:
    return Column(name, dtype, not_null=True)


# Tables in a topological order of their references: every parent precedes its children.
TABLES: tuple[Table, ...] = (
    Table("patient_info", (
        _pk("pid"),
        Column("first_name", S, width=20),
        Column("last_name", S, width=20),
        Column("dob", D),
        Column("gender", S, width=1),
        Column("address", S, width=20),
        Column("contact_no", S, width=15),
        Column("email", S, width=30),
    )),
    Table("dept_info", (
        _pk("deptid", I),
        Column("name", S, width=25),
        Column("specialization", S, width=15),
    )),
    Table("treatment_costs", (
        _pk("tcid"),
        Column("treatment", S, width=40),
        Column("cdtcode", S, width=6),
        Column("treatment_cost", PRICE, not_null=True),
    )),
    Table("insurance_info", (
        _pk("insid"),
        Column("company", S, width=25),
        Column("ins_category", S, width=15),
        Column("payment_model", S, width=25),
        Column("coverage_percentage", PCT, not_null=True),
        Column("discount_percentage", PCT, not_null=True),
        Column("plan", S, width=15),
        _id("pid"),
    ), unique=("pid",)),
    Table("consultation_info", (
        _pk("cid"),
        Column("visit_date", D),
        _id("pid"),
        _id("insid"),
        Column("consultation_fee", PRICE, not_null=True),
        Column("visit_type", S, width=25),
        Column("chief_complaint", S, width=25),
        Column("medical_history", S, width=25),
    )),
    Table("doctor_info", (
        _pk("docid"),
        Column("name", S, width=15),
        Column("deptid", I),
    )),
    Table("diagnosis_info", (
        _pk("did"),
        Column("investigation", S, width=20),
        Column("diagnosis", S, width=40),
        _id("cid"),
        _id("docid"),
        Column("notes", S),
    )),
    Table("treatment_info", (
        _pk("tid"),
        Column("treatment_date", D),
        Column("prescription", S, width=50),
        _id("did"),
        Column("tcid", S, not_null=True),
    )),
    Table("billing_info", (
        _pk("bid"),
        Column("tid", S, not_null=True),
        Column("billing_date", D, not_null=True),
        Column("treatment_cost", PRICE, not_null=True),
        Column("consultation_fee", PRICE, not_null=True),
        Column("gross_amount", AMOUNT, not_null=True),
        Column("insurance_amount", AMOUNT, not_null=True),
        Column("patient_amount", AMOUNT, not_null=True),
        Column("payment_model", S, not_null=True, width=25),
    ), unique=("tid",)),
)

TABLE_NAMES: tuple[str, ...] = tuple(t.name for t in TABLES)
TABLES_BY_NAME: dict[str, Table] = {t.name: t for t in TABLES}

# The nine references, all declared ON DELETE CASCADE ON UPDATE CASCADE.
REFERENCES: tuple[Reference, ...] = (
    Reference("insurance_info", "pid", "patient_info"),
    Reference("consultation_info", "pid", "patient_info"),
    Reference("consultation_info", "insid", "insurance_info"),
    Reference("doctor_info", "deptid", "dept_info"),
    Reference("diagnosis_info", "cid", "consultation_info"),
    Reference("diagnosis_info", "docid", "doctor_info"),
    Reference("treatment_info", "did", "diagnosis_info"),
    Reference("treatment_info", "tcid", "treatment_costs"),
    Reference("billing_info", "tid", "treatment_info"),
)


def table(name: str) -> Table:
    return TABLES_BY_NAME[name]


def references_from(child: str) -> list[Reference]:
    return [r for r in REFERENCES if r.child == child]


def references_to(parent: str) -> list[Reference]:
    return [r for r in REFERENCES if r.parent == parent]
