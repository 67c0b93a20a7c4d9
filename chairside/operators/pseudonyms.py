"""De-identified treatment histories.

A patient appears under a key that only the holder of a secret can work out from the
patient's id, with the decade of birth, gender and address. Patients who share these
three with too few others are left out, since they could be recognised by them.
"""

from __future__ import annotations

import hmac
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chairside.operators.links import unique_treatments
from chairside.sources.tables import ClinicTables

#: Patients with the same traits, at least.
SHARED = 5
TRAITS = ("birth_decade", "gender", "address")


def pseudonym(ids: Column, secret: bytes) -> Column:
    """A keyed hash of each id. The secret travels with the function, so that no plan or log shows it."""
    def keyed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = hmac.new(secret, digestmod="sha256")
        for batch in batches:
            keys = []
            for value in batch:
                digest = own.copy()
                digest.update(value.encode())
                keys.append(digest.hexdigest())
            yield pd.Series(keys, dtype=object)

    return F.pandas_udf(keyed, "string")(ids)


def shared_traits(patients: DataFrame, least: int = SHARED) -> DataFrame:
    """``pid`` and traits of the patients whose traits occur in at least ``least`` rows; null is a value."""
    own = patients.select("pid", (F.floor(F.year("dob") / 10) * 10).cast("int").alias("birth_decade"),
                          F.upper("gender").alias("gender"), F.lower(F.trim("address")).alias("address"))
    # Rare traits are looked up, not common ones, so rows of a very common group meet nothing.
    rare = own.groupBy(*TRAITS).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") < least).select(*(F.col(t).alias(f"rare_{t}") for t in TRAITS))
    same = [F.col(t).eqNullSafe(F.col(f"rare_{t}")) for t in TRAITS]
    return own.join(rare, same[0] & same[1] & same[2], "left_anti")


def research_extract(db: ClinicTables, secret: bytes) -> DataFrame:
    """One row per treatment of the patients who stay, with days from the visit to the treatment."""
    patients = shared_traits(db.patient_info).withColumn("patient_key", pseudonym(F.col("pid"), secret))
    return (unique_treatments(db.treatment_info, "did", "tcid", "treatment_date")
            .join(db.diagnosis_info.select("did", "diagnosis", "cid"), "did")
            .join(db.consultation_info.select("cid", "pid", "visit_date"), "cid")
            .join(patients, "pid").join(db.treatment_costs.select("tcid", "treatment"), "tcid")
            .select("patient_key", *TRAITS, "diagnosis", "treatment", F.datediff("treatment_date", "visit_date").alias("days_from_visit")))
