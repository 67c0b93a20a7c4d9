"""One release of cleaned and fully billed clinic tables, live in a single step."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside.operators import billing, cleaning
from chairside.sources import sinks
from chairside.sources.releases import newest_release, open_release, release
from chairside.sources.schema import TABLE_NAMES, table
from chairside.sources.tables import ClinicTables, load_tables
from chairside.sources.workspace import shared_dir

NEW_BILLS = "new_bills"


def release_clinic_tables(spark: SparkSession, place: str, db: ClinicTables | None = None) -> DataFrame:
    """Clean ``db``, bill what is unbilled after that, and release all nine tables at ``place``.

    Without ``db`` the release in use is taken further; if there is nothing to clean or to
    bill, it stays in use. Returns the released bills with ``is_new`` for those made now.
    """
    number, folders = newest_release(spark, place)
    again = db is None
    db = open_release(spark, place) if again else db
    out = f"{place.rstrip('/')}/tables/{number + 1:09d}-{uuid.uuid4().hex}"
    removed = cleaning.dedupe_removals(db, materialize=True)
    cleaned = again and cleaning.cleaning_changes(db, removed).isEmpty()
    if not cleaned:
        sinks.write_tables(cleaning.clean(db, removed, saved=True), out)
        db = load_tables(spark, out)
        folders = {name: [f"{out}/{name}.parquet"] for name in TABLE_NAMES}
    sinks.write_table(billing.new_bills(db, materialize=True), out, NEW_BILLS)
    new = read_table_as(spark, f"{out}/{NEW_BILLS}.parquet")
    if not (cleaned and new.isEmpty()):
        release(spark, place, folders | {"billing_info": [*folders["billing_info"], f"{out}/{NEW_BILLS}.parquet"]}, number)
    return (db.billing_info.withColumn("is_new", F.lit(False))
            .unionByName(new.withColumn("is_new", F.lit(True))))


def read_table_as(spark: SparkSession, folder: str, name: str = "billing_info") -> DataFrame:
    """The rows in ``folder`` with the declared columns of table ``name``."""
    return spark.read.schema(table(name).schema).parquet(folder)


def place_of(spark: SparkSession, path: str) -> str:
    """Where releases made from the tables below ``path`` are found, run after run."""
    return f"{shared_dir(spark)}/releases/{hashlib.sha256(path.rstrip('/').encode()).hexdigest()[:16]}"


def publish_clinic_release(spark: SparkSession, path: str) -> DataFrame:
    """Release the tables below ``path``, cleaned and billed; see :func:`release_clinic_tables`."""
    return release_clinic_tables(spark, place_of(spark, path), load_tables(spark, path))
