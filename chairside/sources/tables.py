"""The nine clinic tables as one immutable bundle of DataFrames."""

from __future__ import annotations

from dataclasses import dataclass, fields, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside.sources.schema import TABLE_NAMES, table


@dataclass(frozen=True)
class ClinicTables:
    """One DataFrame per clinic table. Operators return new bundles; nothing is mutated."""

    patient_info: DataFrame
    dept_info: DataFrame
    treatment_costs: DataFrame
    insurance_info: DataFrame
    consultation_info: DataFrame
    doctor_info: DataFrame
    diagnosis_info: DataFrame
    treatment_info: DataFrame
    billing_info: DataFrame

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)

    def with_tables(self, **changes: DataFrame) -> "ClinicTables":
        return replace(self, **changes)

    def items(self) -> list[tuple[str, DataFrame]]:
        return [(f.name, getattr(self, f.name)) for f in fields(self)]


def conform(df: DataFrame, name: str) -> DataFrame:
    """Project ``df`` onto the declared columns of table ``name``, casting each one.

    A missing nullable column becomes NULL; the two policy percentages default to 0 as
    declared. A missing NOT NULL column without a default is an error.
    """
    spec = table(name)
    present = set(df.columns)
    cols = []
    for c in spec.columns:
        if c.name in present:
            cols.append(F.col(c.name).cast(c.dtype).alias(c.name))
        elif c.name in ("coverage_percentage", "discount_percentage"):
            cols.append(F.lit(0).cast(c.dtype).alias(c.name))
        elif not c.not_null:
            cols.append(F.lit(None).cast(c.dtype).alias(c.name))
        else:
            raise ValueError(f"{name}: required column {c.name} is missing")
    return df.select(*cols)


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one table from ``{path}/{name}.parquet`` with its declared schema (no inference)."""
    return spark.read.schema(table(name).schema).parquet(f"{path.rstrip('/')}/{name}.parquet")


def load_tables(spark: SparkSession, path: str) -> ClinicTables:
    """Read all nine tables stored as ``{path}/{table}.parquet``."""
    return ClinicTables(**{n: read_table(spark, path, n) for n in TABLE_NAMES})


def tables_from(frames: dict[str, DataFrame]) -> ClinicTables:
    """Build a bundle from DataFrames keyed by table name, conforming each one."""
    return ClinicTables(**{n: conform(frames[n], n) for n in TABLE_NAMES})
