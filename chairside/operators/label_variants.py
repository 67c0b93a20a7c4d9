"""Suggested spellings for mistyped labels, from the labels themselves.

Two labels within two edits of each other have a text in common that arises by leaving
out up to two characters of each. Labels are therefore looked up by these shortened
texts, and only those that share one are compared, never all with all.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chairside.operators.billing import normalized_model as normalized
from chairside.operators.links import unique_treatments
from chairside.sources.tables import ClinicTables

#: Where labels are typed by hand.
LABELS = {"address": "patient_info", "company": "insurance_info", "chief_complaint": "consultation_info", "medical_history": "consultation_info",
          "diagnosis": "diagnosis_info", "prescription": "treatment_info", "treatment": "treatment_costs"}
#: Shorter labels are left out: too many words are within two edits of them.
SHORTEST = 5


def label_counts(db: ClinicTables) -> DataFrame:
    """``column_name, label, n_rows``: labels in lower case without outer white space."""
    counts = []
    for column, name in LABELS.items():
        rows = unique_treatments(db.treatment_info, column) if name == "treatment_info" else db.get(name)
        raw = rows.groupBy(column).agg(F.count(F.lit(1)).alias("n_rows"))
        counts.append(raw.select(F.lit(column).alias("column_name"), normalized(column).alias("label"), "n_rows"))
    return (reduce(DataFrame.unionByName, counts).where(F.length("label") >= SHORTEST)
            .groupBy("column_name", "label").agg(F.sum("n_rows").alias("n_rows")))


def shortened(text: Column) -> Column:
    """Every text that arises by leaving out one character."""
    return F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.concat(F.left(text, i - 1), F.substr(text, i + 1)))


def suggested_spellings(counts: DataFrame) -> DataFrame:
    """``column_name, label, n_rows, suggestion`` for labels with a more frequent one within two edits.

    The suggestion needs the fewest edits; of equals it is the most frequent, then the first.
    """
    once = F.transform(F.array(shortened(F.col("label"))), lambda own: F.concat(F.array("label"), own, F.flatten(F.transform(own, shortened))))[0]
    found = counts.select("column_name", "label", "n_rows", F.explode(F.array_distinct(F.transform(once, lambda text: F.xxhash64(text)))).alias("text"))
    # Only a label with several rows can be more frequent than another.
    right = found.where("n_rows > 1").select("column_name", "text", F.col("label").alias("other"), F.col("n_rows").alias("rows_of_other"))
    pairs = (found.join(right, ["column_name", "text"]).where("n_rows < rows_of_other")
             .select("column_name", "label", "n_rows", "other", "rows_of_other").distinct()
             .withColumn("edits", F.levenshtein("label", "other")).where("edits <= 2"))
    best = F.min(F.struct("edits", -F.col("rows_of_other"), "other"))
    return pairs.groupBy("column_name", "label", "n_rows").agg(best.alias("best")).select("column_name", "label", "n_rows", F.col("best.other").alias("suggestion"))
