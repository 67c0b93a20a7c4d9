"""Payments in any order and batching, with late copies and a restart, against sums made by hand."""

import random

import pytest

from chairside.sources.workspace import fresh_path
from chairside.streaming import payment_stream
from tests.helpers import D, day, make_db

TODAY = day("2024-05-01")
# Invented payments: instalments, a refund, an overpayment, and some that fit no bill.
PAYMENTS = [
    (1, "B1", "Patient", TODAY, D("30.00")), (2, "B1", " PATIENT ", None, D("20.00")), (3, "B1", "patient", TODAY, D("-5.00")),
    (4, "B1", "Insurer", TODAY, D("100.00")), (5, "B2", "insurer\t", TODAY, D("10.00")),
    (6, None, "Patient", TODAY, D("1.00")), (7, "b1", "Patient", TODAY, D("1.00")), (8, "B1", "Patient", TODAY, None),
    (9, "B1", "Bank", TODAY, D("1.00")), (10, "B2", None, TODAY, D("1.00")),
]
OPEN = {("B1", D("45.00"), D("100.00"), D("5.00"), D("-20.00")), ("B2", D("0.00"), D("10.00"), D("50.00"), D("70.00")),
        ("B3", D("0.00"), D("0.00"), D("50.00"), D("80.00"))}
ASIDE = [(6, "no bill named"), (7, "unknown bill"), (8, "no amount"), (9, "unknown payer"), (10, "unknown payer")]


@pytest.mark.parametrize("seed", [1, 2])
def test_any_order_batching_and_restart(spark, seed):
    bills = make_db(spark, billing_info=[{"bid": f"B{i}", "tid": "T", "patient_amount": D("50.00"), "insurance_amount": D("80.00")} for i in (1, 2, 3)]).billing_info
    rng = random.Random(seed)
    rows = PAYMENTS * 2 + rng.choices(PAYMENTS, k=5)
    rng.shuffle(rows)
    inbox, place = fresh_path(spark, "test-inbox"), fresh_path(spark, "test-payments")

    def arrive(some):
        spark.createDataFrame(some, payment_stream.PAYMENTS).coalesce(1).write.mode("append").parquet(inbox)

    arrive(rows[:8])
    arrive(rows[8:12])
    for later in (rows[12:], rows[:3], []):
        payment_stream.start_posting(spark, inbox, bills, place, files_per_batch=1).awaitTermination()
        if later:
            arrive(later)
    assert {tuple(r) for r in payment_stream.open_amounts(bills, place).collect()} == OPEN
    assert sorted((r.payment_id, r.reason) for r in payment_stream.set_aside(spark, place).collect()) == ASIDE


def test_a_replayed_batch_counts_once(spark):
    bills = make_db(spark, billing_info=[{"bid": f"B{i}", "tid": "T", "patient_amount": D("50.00"), "insurance_amount": D("80.00")} for i in (1, 2, 3)]).billing_info
    place = fresh_path(spark, "test-payments")
    payment_stream.index_bills(bills, place)
    batch = spark.createDataFrame(PAYMENTS, payment_stream.PAYMENTS)
    payment_stream.post_batch(batch, 0, place)
    payment_stream.post_batch(batch, 0, place)
    assert {tuple(r) for r in payment_stream.open_amounts(bills, place).collect()} == OPEN
    assert len(payment_stream.set_aside(spark, place).collect()) == len(ASIDE)
