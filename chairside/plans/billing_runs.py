"""Billing jobs: append new bills to a bills table, or rebuild it.

A bills table is a folder managed by :mod:`chairside.sources.bills`. The
``(spark, path)`` jobs start a bills table in the shared folder that reads the stored
``billing_info`` of ``path`` where it lies, and add only their own bills.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chairside.operators import billing, revenue
from chairside.sources import bills as store
from chairside.sources.tables import ClinicTables, load_tables
from chairside.sources.workspace import fresh_path


def bill_new_treatments(spark: SparkSession, db: ClinicTables, bills_path: str,
                        fee_scope: str = "run", run_id: str | None = None) -> DataFrame:
    """Price billable treatments without a bill in ``bills_path`` and append them as one run.

    ``db.billing_info`` is ignored: the bills table itself says what is billed, so a
    second run, or a rerun after a failed one, appends nothing twice. Returns the
    bills this run appended, read back from the table.
    """
    run_id = run_id or store.new_run_id()
    current = db.with_tables(billing_info=store.read_bills(spark, bills_path))
    store.append_run(billing.new_bills(current, fee_scope, materialize=True), bills_path, run_id)
    return store.read_run(spark, bills_path, run_id)


def _started_table(spark: SparkSession, path: str) -> str:
    bills_path = fresh_path(spark, "bills")
    store.adopt_bills(spark, f"{path.rstrip('/')}/billing_info.parquet", bills_path)
    return bills_path


def generate_billing(spark: SparkSession, path: str) -> DataFrame:
    """New bills for unbilled billable treatments, fee charged once per run and visit."""
    db = load_tables(spark, path)
    return bill_new_treatments(spark, db, _started_table(spark, path), fee_scope="run")


def generate_billing_visit_fee(spark: SparkSession, path: str) -> DataFrame:
    """New bills, charging each visit's fee at most once across runs."""
    db = load_tables(spark, path)
    return bill_new_treatments(spark, db, _started_table(spark, path), fee_scope="visit")


def billed_by_payment_model(spark: SparkSession, path: str) -> DataFrame:
    """Run billing, then report bills and revenue per payment model over all bills."""
    db = load_tables(spark, path)
    bills_path = _started_table(spark, path)
    bill_new_treatments(spark, db, bills_path, fee_scope="run")
    return revenue.revenue_by_payment_model(
        db.with_tables(billing_info=store.read_bills(spark, bills_path)))


def publish_rebuilt_bills(spark: SparkSession, db: ClinicTables, bills_path: str) -> DataFrame:
    """Price every billable treatment from scratch and replace all bills at ``bills_path``.

    Readers of ``bills_path`` see the old bills until all new ones are written, and only
    the new ones from then on. A rebuild that stops on the way changes nothing.
    """
    store.append_run(billing.rebuilt_bills(db, materialize=True), bills_path, store.new_run_id("rebuild"), replaces=True)
    return store.read_bills(spark, bills_path)


def rebuild_billing(spark: SparkSession, path: str) -> DataFrame:
    return publish_rebuilt_bills(spark, load_tables(spark, path), _started_table(spark, path))
