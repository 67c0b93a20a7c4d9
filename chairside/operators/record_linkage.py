"""People registered more than once, found in spite of misspelled names and missing values.

Registrations are compared if they share one of two keys: phone and the beginning of the
first name, or birth date, first name and the initial of the last name. How much the
other columns' agreement and disagreement weigh follows from the data: how often two
random registrations agree is counted, and how often two of one person do is fitted by
expectation-maximisation to the counted patterns. Within a key each registration meets a
few others, not all, so the number of pairs grows with the rows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chairside.operators.components import connected_components
from chairside.sources.workspace import stored

NAMES = ("first_name", "last_name")
COMPARED = (*NAMES, "dob", "contact_no", "email", "gender", "address")
#: Columns that registrations of one key share, which therefore say nothing more.
KEYS = {"phone": ("contact_no", "first_name"), "birth": ("dob", "first_name")}
#: Pairs are of one person from this probability on.
LEAST = 0.9
AGREE, DISAGREE, MISSING = 1, 0, -1


def comparable(patients: DataFrame) -> DataFrame:
    """``pid`` and the compared columns as text, without case and outer spaces; blanks are null."""
    return patients.select("pid", *(F.nullif(F.lower(F.trim(F.col(c).cast("string"))), F.lit("")).alias(c) for c in COMPARED))


def _level(a: Column, b: Column, column: str) -> Column:
    same = F.levenshtein(a[column], b[column]) <= 1 if column in NAMES else a[column] == b[column]
    return F.when(same, AGREE).when(~same, DISAGREE).otherwise(MISSING).alias(column)


def compared_pairs(people: DataFrame) -> DataFrame:
    """``a, b, key`` and how each column compares, for pairs that share a key and have no two birth dates."""
    row = F.struct("pid", *COMPARED)
    values = {"phone": F.struct("contact_no", F.left("first_name", F.lit(3))), "birth": F.struct("dob", "first_name", F.left("last_name", F.lit(1)))}
    keyed = people.select(row.alias("row"), F.explode(F.array(*(
        F.when(F.col(columns[0]).isNotNull() & F.col("first_name").isNotNull(), F.struct(F.lit(key).alias("key"), values[key].cast("string").alias("value")))
        for key, columns in KEYS.items()))).alias("shared")).where("shared is not null").select("row", "shared.key", "shared.value")
    order = F.xxhash64("row.pid")
    met = (keyed.groupBy("key", "value").agg(F.array_distinct(F.array(F.min("row"), F.max("row"), F.min_by("row", order), F.max_by("row", order))).alias("met"))
           .where(F.size("met") > 1))
    pairs = keyed.join(met, ["key", "value"]).select("key", "row", F.explode("met").alias("other")).where("row.pid <> other.pid")
    a, b = F.least("row", "other"), F.greatest("row", "other")
    return (pairs.select("key", a.alias("a"), b.alias("b"))
            .select(F.col("a.pid").alias("a"), F.col("b.pid").alias("b"), "key", *(_level(F.col("a"), F.col("b"), c) for c in COMPARED))
            .distinct().where(F.col("dob") != DISAGREE))


def chance_agreement(people: DataFrame) -> dict[str, float]:
    """How often two random registrations agree in each column."""
    values = people.select(F.explode(F.array(*(F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in COMPARED))).alias("v")).select("v.*")
    counts = values.where("value is not null").groupBy("column", "value").agg(F.count(F.lit(1)).cast("double").alias("n"))
    return dict(map(tuple, counts.groupBy("column").agg(F.sum(F.col("n") * F.col("n")) / F.sum("n") / F.sum("n")).collect()))


def fitted(levels: np.ndarray, counts: np.ndarray, chance: np.ndarray, rounds: int = 100) -> tuple[float, np.ndarray]:
    """Share of pairs of one person, and how often these agree in each column, from counted patterns."""
    share, agree = 0.5, np.full(levels.shape[1], 0.9)
    known = levels != MISSING
    for _ in range(rounds):
        odds = np.log(share) - np.log(1 - share) + _evidence(levels, agree, chance).sum(axis=1)
        same = counts / (1 + np.exp(-odds))
        share = float(np.clip(same.sum() / counts.sum(), 0.001, 0.999))
        # One made-up pair that agrees and one that doesn't keep the rates off 0 and 1.
        agree = ((same[:, None] * (levels == AGREE)).sum(axis=0) + 1) / ((same[:, None] * known).sum(axis=0) + 2)
    return share, agree


def _evidence(levels: np.ndarray, agree: np.ndarray, chance: np.ndarray) -> np.ndarray:
    return np.where(levels == AGREE, np.log(agree / chance), np.where(levels == DISAGREE, np.log((1 - agree) / (1 - chance)), 0))


def column_weights(people: DataFrame, pairs: DataFrame) -> DataFrame:
    """``key, column_name, agreement, disagreement``: what each adds to the logarithm of the odds.

    The line without a column is what a pair starts with. The driver sees no more than the
    patterns, of which there are a few hundred.
    """
    spark, chance = people.sparkSession, chance_agreement(people)
    patterns = pairs.groupBy("key", *COMPARED).count().collect()
    lines = []
    for key, shared in KEYS.items():
        own = [row for row in patterns if row.key == key]
        columns = [c for c in COMPARED if c not in shared]
        if not own:
            continue
        by_chance = np.clip([chance.get(c, 0.5) for c in columns], 1e-9, 0.999)
        share, agree = fitted(np.array([[row[c] for c in columns] for row in own]), np.array([row["count"] for row in own], float), by_chance)
        lines.append((key, None, *[float(np.log(share / (1 - share)))] * 2))
        weighed = (_evidence(np.full((1, len(columns)), level), agree, by_chance)[0].tolist() for level in (AGREE, DISAGREE))
        lines += list(zip([key] * len(columns), columns, *weighed))
    return spark.createDataFrame(lines, "key string, column_name string, agreement double, disagreement double")


def linked_registrations(patients: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Registrations of people found more than once, and the weights that decided.

    The first has ``pid``, ``person_id`` (the person's lowest pid) and ``match_probability``
    of the registration's surest link. Two known birth dates are never one person's.
    """
    people = comparable(patients)
    pairs = stored(compared_pairs(people), "registration-pairs")
    weights = column_weights(people, pairs)
    odds: dict[str, Column] = {}
    for line in weights.collect():
        weight = F.lit(line.agreement)
        if line.column_name:
            weight = F.when(F.col(line.column_name) == AGREE, line.agreement).when(F.col(line.column_name) == DISAGREE, line.disagreement).otherwise(0.0)
        odds[line.key] = odds.get(line.key, F.lit(0.0)) + weight
    total = F.coalesce(*(F.when(F.col("key") == key, own) for key, own in odds.items()), F.lit(-99.0))
    links = stored(pairs.withColumn("probability", 1 / (1 + F.exp(-total))).where(F.col("probability") >= LEAST).select("a", "b", "probability"), "registration-links")
    surest = (links.select(F.explode(F.array("a", "b")).alias("node"), "probability").groupBy("node").agg(F.max("probability").alias("match_probability")))
    found = connected_components(links).join(surest, "node")
    return found.select(F.col("node").alias("pid"), F.col("component").alias("person_id"), "match_probability"), weights
