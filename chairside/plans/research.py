"""Extracts for research: treatment histories of patients who can't be recognised."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession

from chairside.operators import pseudonyms
from chairside.sources.tables import load_tables

#: The setting with the clinic's secret; Spark hides settings with this word in its logs.
SECRET = "spark.chairside.pseudonym.secret"


def research_extract(spark: SparkSession, path: str) -> DataFrame:
    """De-identified treatments of the tables below ``path``.

    Set ``spark.chairside.pseudonym.secret`` to give a patient the same key in all extracts.
    Without it, each extract has keys of its own, which can't be linked.
    """
    secret = spark.conf.get(SECRET, None)
    return pseudonyms.research_extract(load_tables(spark, path), secret.encode() if secret else secrets.token_bytes(32))
