"""The streaming biller: one bill per treatment, each visit's fee once, safe restarts."""

import os

from pyspark.sql import functions as F

from chairside.operators import billing
from chairside.sources import bills as store
from chairside.sources.schema import table
from chairside.sources.tables import load_tables
from chairside.sources.workspace import fresh_path
from chairside.sources.runs import finished_runs
from chairside.streaming import billing_stream
from chairside.streaming.billing_stream import seed_billed_visits, start_stream_billing, streamed_bills


def _landing(spark, db, path, parts):
    """Split the treatment rows into ``parts`` files, each tid repeated in two files."""
    t = db.treatment_info
    chunks = t.withColumn("_part", F.abs(F.hash("tid")) % parts)
    for i in range(parts):
        rows = chunks.where((F.col("_part") == i) | (F.col("_part") == (i + 1) % parts)).drop("_part")
        rows.coalesce(1).write.parquet(os.path.join(path, f"batch{i}"))


def test_stream_bills_each_tid_once_and_each_fee_once(spark, sf001):
    db = load_tables(spark, sf001)
    work = fresh_path(spark, "test_stream")
    landing = f"{work}/landing"
    _landing(spark, db, landing, 4)
    bills_path = f"{work}/bills"
    store.start_bills_table(db.billing_info, bills_path)
    source = f"{landing}/*"
    q = start_stream_billing(spark, lambda: db, source, bills_path, f"{work}/checkpoint", bytes_per_batch=1)
    q.awaitTermination()
    new = streamed_bills(spark, bills_path)
    expected = {r["tid"] for r in billing.unbilled_billable_treatments(db).select("tid").collect()}
    got = [r["tid"] for r in new.select("tid").collect()]
    assert len(got) == len(set(got)) and set(got) == expected
    # Fees: visits billed before the run charge nothing; the others exactly once.
    linked = new.join(db.treatment_info.select("tid", "did").distinct(), "tid").join(
        db.diagnosis_info.select("did", "cid"), "did")
    assert linked.where(F.col("consultation_fee") > 0).groupBy("cid").count().where("count > 1").count() == 0
    assert new.where(F.col("gross_amount") != F.col("treatment_cost") + F.col("consultation_fee")).count() == 0

    # A restart from the same checkpoint with nothing new appends nothing.
    before = store.read_bills(spark, bills_path).count()
    q2 = start_stream_billing(spark, lambda: db, source, bills_path, f"{work}/checkpoint", bytes_per_batch=1)
    q2.awaitTermination()
    assert store.read_bills(spark, bills_path).count() == before
    assert table("billing_info").column_names == new.columns


def test_restart_with_new_files_bills_each_treatment_once(spark, sf001):
    db = load_tables(spark, sf001)
    work = fresh_path(spark, "test_stream_restart")
    staged = f"{work}/staged"
    _landing(spark, db, staged, 4)
    landing = f"{work}/landing"
    bills_path = f"{work}/bills"
    store.start_bills_table(db.billing_info, bills_path)
    checkpoint = f"{work}/checkpoint"

    def land(parts):
        for i in parts:
            spark.read.parquet(f"{staged}/batch{i}").write.parquet(f"{landing}/batch{i}")

    land([0, 1])
    start_stream_billing(spark, lambda: db, f"{landing}/*", bills_path, checkpoint).awaitTermination()
    first = streamed_bills(spark, bills_path).count()
    land([2, 3])
    start_stream_billing(spark, lambda: db, f"{landing}/*", bills_path, checkpoint).awaitTermination()
    new = streamed_bills(spark, bills_path)
    tids = [r["tid"] for r in new.select("tid").collect()]
    expected = {r["tid"] for r in billing.unbilled_billable_treatments(db).select("tid").collect()}
    assert 0 < first < len(tids)
    assert len(tids) == len(set(tids)) and set(tids) == expected
    linked = new.join(db.treatment_info.select("tid", "did").distinct(), "tid").join(
        db.diagnosis_info.select("did", "cid"), "did")
    assert linked.where(F.col("consultation_fee") > 0).groupBy("cid").count().where("count > 1").count() == 0


def test_an_interrupted_seed_is_written_again(spark, sf001):
    visits = fresh_path(spark, "test_seed")
    # What a first start leaves that stopped while it wrote.
    spark.range(1).select(F.lit("C0").alias("cid")).write.parquet(f"{visits}/run=seed/attempt=stopped")
    assert finished_runs(spark, visits) == {}
    seed_billed_visits(load_tables(spark, sf001), visits)
    assert list(finished_runs(spark, visits)) == ["seed"]


def test_a_small_batch_opens_few_parts_of_the_first_bills(spark):
    first = spark.range(2000).select(F.concat(F.lit("T"), "id").alias("tid"))
    place = fresh_path(spark, "test_parts")
    folder = billing_stream._keep_in_parts(first, place, "seed")
    batch = spark.createDataFrame([("T5",), ("T5",), ("new",)], "tid string")
    known = billing_stream._known(batch, "tid", folder, place, "stream-1")
    assert known.count() < 40
    assert [r.tid for r in batch.join(known, "tid", "left_anti").collect()] == ["new"]
