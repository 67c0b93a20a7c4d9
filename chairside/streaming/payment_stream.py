"""Open amounts of every bill, kept current while payments arrive on a stream.

Payments that were seen before, however long ago, are known by their ids, which Spark
keeps as the stream's state, dealt by hash. A micro-batch looks up its bills in an index
that is split by hash as well and opens only the parts it needs. It writes the sums it
posts to each bill and the payments it sets aside as one run each; a replayed micro-batch
writes the same runs again, which then count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chairside.operators.billing import normalized_model as normalized
from chairside.sources import runs
from chairside.sources.tables import read_table
from chairside.sources.workspace import fresh_path, stored

COLUMNS = ("payment_id", "bid", "payer", "payment_date", "amount")
PAYMENTS = "payment_id long, bid string, payer string, payment_date date, amount decimal(10,2)"
ASIDE = f"{PAYMENTS}, reason string"
POSTED = "bid string, patient_paid decimal(20,2), insurer_paid decimal(20,2)"
TOTAL = T.DecimalType(20, 2)
#: Parts of the index of bills.
PARTS = 256


def _part() -> Column:
    return F.pmod(F.xxhash64("bid"), F.lit(PARTS)).cast("int").alias("part")


def index_bills(bills: DataFrame, place: str) -> None:
    """Write the ids of ``bills`` in parts by hash, unless an earlier start has done so."""
    spark = bills.sparkSession
    if not runs.finished_runs(spark, f"{place}/bills"):
        folder = fresh_path(spark, "bill-index")
        bills.select("bid", _part()).repartition("part").write.partitionBy("part").parquet(folder)
        runs.adopt_run(spark, folder, f"{place}/bills", "index")


def judged(payments: DataFrame, known: DataFrame) -> DataFrame:
    """``payments`` with the ``reason`` to set each one aside, or null for those to post."""
    payer = normalized("payer")
    reason = (F.when(F.col("bid").isNull(), "no bill named").when(F.col("known").isNull(), "unknown bill")
              .when(F.col("amount").isNull(), "no amount").when(F.coalesce(~payer.isin("patient", "insurer"), F.lit(True)), "unknown payer"))
    return payments.join(known.select("bid", F.lit(True).alias("known")), "bid", "left").select(*COLUMNS, reason.alias("reason"))


def post_batch(payments: DataFrame, batch_id: int, place: str) -> None:
    """Post one micro-batch of payments not seen before."""
    spark = payments.sparkSession
    payments = stored(payments.select(*COLUMNS), "payments")
    parts = [row.part for row in payments.where("bid is not null").select(_part()).distinct().collect()]  # no more than PARTS numbers
    (index,) = runs.finished_runs(spark, f"{place}/bills").values()
    found = stored(judged(payments, spark.read.schema("bid string, part int").parquet(index).where(F.col("part").isin(parts))), "judged-payments")
    paid = lambda payer: F.coalesce(F.sum(F.when(normalized("payer") == payer, F.col("amount"))), F.lit(0)).cast(TOTAL).alias(f"{payer}_paid")
    run = f"batch-{batch_id:012d}"
    runs.append_run(found.where("reason is not null"), f"{place}/aside", run)
    runs.append_run(found.where("reason is null").groupBy("bid").agg(paid("patient"), paid("insurer")), f"{place}/posted", run)


def start_posting(spark: SparkSession, payments_path: str, bills: DataFrame, place: str, files_per_batch: int = 1000, available_now: bool = True):
    """Post the payments that arrive below ``payments_path``; returns the ``StreamingQuery``.

    Everything is kept at ``place``, and a later start goes on from there. Rows of one
    ``payment_id`` are copies; without an id, only equal rows are. With ``available_now``
    the query ends when all files are read.
    """
    place = place.rstrip("/")
    index_bills(bills, place)
    row = F.when(F.col("payment_id").isNull(), F.xxhash64("bid", "payer", "payment_date", "amount"))
    stream = (spark.readStream.schema(PAYMENTS).option("maxFilesPerTrigger", files_per_batch).parquet(payments_path)
              .withColumn("_row", row).dropDuplicates(["payment_id", "_row"]))
    writer = (stream.writeStream.foreachBatch(lambda batch, batch_id: post_batch(batch, batch_id, place))
              .option("checkpointLocation", f"{place}/checkpoint"))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")).start()


def open_amounts(bills: DataFrame, place: str) -> DataFrame:
    """What is paid and still open of each of ``bills``, by patient and insurer; overpaid amounts are negative."""
    posted = runs.read_runs(bills.sparkSession, f"{place.rstrip('/')}/posted", T.StructType.fromDDL(POSTED))
    sums = posted.groupBy("bid").agg(*(F.sum(name).cast(TOTAL).alias(name) for name in ("patient_paid", "insurer_paid")))
    paid = {payer: F.coalesce(f"{payer}_paid", F.lit(0).cast(TOTAL)) for payer in ("patient", "insurer")}
    return (bills.select("bid", "patient_amount", "insurance_amount").join(sums, "bid", "left")
            .select("bid", paid["patient"].alias("patient_paid"), paid["insurer"].alias("insurer_paid"),
                    (F.col("patient_amount") - paid["patient"]).cast(TOTAL).alias("patient_open"),
                    (F.col("insurance_amount") - paid["insurer"]).cast(TOTAL).alias("insurer_open")))


def set_aside(spark: SparkSession, place: str) -> DataFrame:
    """Payments that fit no bill, with the ``reason``; each comes once."""
    return runs.read_runs(spark, f"{place.rstrip('/')}/aside", T.StructType.fromDDL(ASIDE)).drop(runs.RUN_COLUMN)


def post_payments(spark: SparkSession, path: str) -> DataFrame:
    """Stream the payments below ``path`` and return the open amounts of all bills."""
    place = fresh_path(spark, "payments-posted")
    bills = read_table(spark, path, "billing_info")
    # A pattern that fits only the table's own name: a stream then takes a single file, too.
    start_posting(spark, f"{path.rstrip('/')}/payments.parque[t]", bills, place).awaitTermination()
    return open_amounts(bills, place)
