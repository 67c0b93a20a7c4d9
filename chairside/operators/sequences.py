"""Orders in which procedures commonly follow each other in patients' histories."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chairside.operators.billing import normalized_model as normalized
from chairside.operators.links import unique_treatments
from chairside.sources.tables import ClinicTables
from chairside.sources.workspace import stored

#: Percentage of patients who must have a sequence for it to be common.
COMMON_PCT = 5


def procedure_days(db: ClinicTables) -> DataFrame:
    """``pid, name, day``: the days on which each patient had each procedure, once each."""
    names = db.treatment_costs.select("tcid", normalized("treatment").alias("name")).where("name != ''")
    return (unique_treatments(db.treatment_info.where("treatment_date is not null"), "did", "tcid", "treatment_date")
            .join(names, "tcid").join(db.diagnosis_info.select("did", "cid"), "did")
            .join(db.consultation_info.where("pid is not null").select("cid", "pid"), "cid")
            .select("pid", "name", F.col("treatment_date").alias("day")).distinct())


def possible_steps(common: DataFrame, size: int) -> DataFrame:
    """``steps, names``: the procedures that may follow each of the ``common`` sequences of ``size`` steps.

    The longer sequence can only be common if it is so without its first step, too.
    """
    endings = (common.groupBy(F.slice("steps", 1, size - 1).alias("middle"))
               .agg(F.collect_list(F.element_at("steps", -1)).alias("names")))
    return common.select("steps", F.slice("steps", 2, size).alias("middle")).join(endings, "middle").select("steps", "names")


def common_sequences(days: DataFrame, pct: int = COMMON_PCT) -> DataFrame:
    """``steps, patients`` of the closed common sequences of ``days``; ``steps`` lists their names.

    Sequences grow by one step a pass. Each patient's row of a sequence keeps the earliest
    day on which it can end, and any later day of a procedure extends it. Only sequences that
    are common go on, so a patient has at most one row for each of them, however long the
    history. One is dropped if a sequence of one more step contains it and has as many
    patients; if any longer one does, one of that length does, too.
    """
    days = stored(days, "procedure-days")
    least = days.select("pid").distinct().count() * pct / 100
    common = lambda rows: rows.groupBy("steps").agg(F.count(F.lit(1)).alias("patients")).where(F.col("patients") >= least)
    history = stored(days.groupBy("pid", "name").agg(F.sort_array(F.collect_list("day")).alias("days"))
                     .groupBy("pid").agg(F.collect_list(F.struct("name", "days")).alias("history")), "patient-histories")
    rows = days.groupBy("pid", F.array("name").alias("steps")).agg(F.min("day").alias("day"))
    found = []
    while not (kept := stored(common(rows), "common-sequences")).isEmpty():
        found.append(kept)
        longer = stored(possible_steps(kept, len(found)), "possible-steps")
        rows = stored(rows.join(longer.select("steps"), "steps", "left_semi"), "sequence-ends")
        possible = F.filter("history", lambda of: F.array_contains("names", of["name"]))
        following = F.transform(possible, lambda of: F.struct(of["name"], F.get(F.filter(of["days"], lambda d: d > F.col("day")), F.lit(0)).alias("next")))
        rows = (rows.join(history, "pid").join(longer, "steps").select("pid", "steps", F.explode(following).alias("then")).where("then.next is not null")
                .select("pid", F.concat("steps", F.array("then.name")).alias("steps"), F.col("then.next").alias("day")))
    if len(found) < 2:
        return kept
    sequences = stored(reduce(DataFrame.unionByName, found[1:]), "sequences")
    shorter = F.transform(F.sequence(F.lit(1), F.size("steps")), lambda i: F.concat(F.slice("steps", 1, i - 1), F.slice("steps", i + 1, F.size("steps"))))
    return sequences.join(sequences.select(F.explode(shorter).alias("steps"), "patients"), ["steps", "patients"], "left_anti")


def treatment_sequences(db: ClinicTables, pct: int = COMMON_PCT) -> DataFrame:
    """``sequence, steps, patients``: orders of procedures that at least ``pct`` percent of the treated patients had.

    Each step is on a later day than the one before; other procedures may lie between.
    """
    return common_sequences(procedure_days(db), pct).select(F.array_join("steps", " > ").alias("sequence"), F.size("steps").alias("steps"), "patients")
