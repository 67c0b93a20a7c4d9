"""Billing treatments as they arrive on a stream.

Treatment rows stream in from a folder of Parquet files; diagnoses, visits,
policies and the catalog are opened anew for each micro-batch, as they then stand.
State lives in two tables: the bills table and a compact table of billed visit
ids, seeded once from the stored bills when the stream starts. Each micro-batch

1. joins its treatment rows to the static tables (billable rows only),
2. drops tids already billed -- the seed bills and every earlier micro-batch --
   which also absorbs repeated and replayed rows,
3. charges a visit's fee only if the visit is not in the billed-visit table, on
   its earliest ``(treatment_date, tid)`` row in the batch,
4. writes its bills as run ``stream-<batch id>`` of the bills table and then the
   visits it billed as the same run of the visit table; if the batch is replayed
   after a failure, only its newest run counts.

Steps 2 and 3 read the state without the current batch's runs, so a replay
recomputes exactly the same bills. Together with Spark's checkpointed offsets
this gives each tid exactly one bill and each visit its fee once. The ids of the first
bills and of their visits, by far the most, are kept in parts by hash; a micro-batch opens
only the parts that its own ids fall into, so a small one reads little of them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chairside.operators import billing
from chairside.sources import bills as store
from chairside.sources import runs
from chairside.sources.schema import table
from chairside.sources.tables import ClinicTables, load_tables
from chairside.sources.workspace import ensure_checkpoint_dir, fresh_path

STREAM_PREFIX = "stream-"
#: Parts of the ids known before the stream started.
PARTS = 256
#: Each micro-batch joins diagnoses, visits and policies, so it should be large.
BATCH_BYTES = 64 * 1024**3


def _batch_run(batch_id: int) -> str:
    return f"{STREAM_PREFIX}{batch_id:012d}"


def _part(column: str) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(PARTS)).cast("int").alias("part")


def _keep_in_parts(ids: DataFrame, path: str, run: str) -> str:
    """Write the one column of ``ids`` in parts as run ``run`` of the table at ``path``; returns the folder."""
    folder = fresh_path(ids.sparkSession, "billed-ids")
    ids.select("*", _part(*ids.columns)).repartition("part").write.partitionBy("part").parquet(folder)
    runs.adopt_run(ids.sparkSession, folder, path, run)
    return folder


def _known(rows: DataFrame, column: str, parts_folder: str | None, path: str, run: str) -> DataFrame:
    """Ids in ``column`` of the table at ``path`` that may be among those of ``rows``, without what ``run`` wrote."""
    spark = rows.sparkSession
    later = runs.read_runs(spark, path, StructType().add(column, "string"), (run, store.SEED_RUN) if parts_folder else (run,)).select(column)
    if not parts_folder:
        return later
    parts = [row.part for row in rows.select(_part(column)).distinct().collect()]  # no more than PARTS numbers
    return spark.read.schema(f"{column} string, part int").parquet(parts_folder).where(F.col("part").isin(parts)).select(column).union(later)


def seed_billed_visits(db: ClinicTables, visits_path: str) -> None:
    """Write the ids of visits that already have a bill, as the seed of the visit table."""
    _keep_in_parts(billing.billed_visits(db), visits_path, store.SEED_RUN)


def _first_bills(spark: SparkSession, bills_path: str, index_path: str) -> str | None:
    """Folder with the treatment ids of the first bills in parts; made anew if other bills took their place."""
    first = runs.finished_runs(spark, bills_path).get(store.SEED_RUN)
    if first is None:
        return None
    return (runs.finished_runs(spark, index_path).get(first)
            or _keep_in_parts(spark.read.schema("tid string").parquet(first), index_path, first))


def bill_batch(db: ClinicTables, bills_path: str, visits_path: str,
               batch: DataFrame, batch_id: int) -> None:
    """Bill one micro-batch of treatment rows into the bills table at ``bills_path``."""
    spark = batch.sparkSession
    ensure_checkpoint_dir(spark)
    run = _batch_run(batch_id)
    billed = _known(batch, "tid", _first_bills(spark, bills_path, f"{visits_path.rstrip('/')}_first_bills"), bills_path, run)
    rows = billing.billable_treatments(db.with_tables(treatment_info=batch), billed).checkpoint()
    charged = _known(rows, "cid", runs.finished_runs(spark, visits_path).get(store.SEED_RUN), visits_path, run)
    store.append_run(billing.price_bills(rows, charged), bills_path, run)
    runs.append_run(rows.select("cid").distinct(), visits_path, run)


def start_stream_billing(spark: SparkSession, open_tables: Callable[[], ClinicTables], treatments_path: str,
                         bills_path: str, checkpoint: str, bytes_per_batch: int = BATCH_BYTES,
                         available_now: bool = True, visits_path: str | None = None):
    """Start the streaming biller; returns the ``StreamingQuery``.

    ``treatments_path`` is a Parquet file or folder of treatment rows;
    ``checkpoint`` holds the stream's offsets and, unless ``visits_path`` is given,
    the billed-visit table. With ``available_now`` the query processes what is
    there in micro-batches of about ``bytes_per_batch`` of files, one at least, then
    stops. ``open_tables`` opens the clinic tables; it is called for each micro-batch,
    since an open table doesn't show files that are added later.
    """
    visits_path = visits_path or f"{checkpoint.rstrip('/')}/billed_visits"
    if store.SEED_RUN not in runs.finished_runs(spark, visits_path):  # the first start, or it stopped on the way
        seed_billed_visits(open_tables(), visits_path)
    stream = (spark.readStream.schema(table("treatment_info").schema)
              .option("maxBytesPerTrigger", bytes_per_batch)
              .parquet(treatments_path))
    writer = (stream.writeStream
              .foreachBatch(lambda batch, batch_id: bill_batch(open_tables(), bills_path, visits_path, batch, batch_id))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def streamed_bills(spark: SparkSession, bills_path: str) -> DataFrame:
    """Bills written by the streaming biller."""
    return (store.read_bills(spark, bills_path, with_run=True)
            .where(F.col(store.RUN_COLUMN).startswith(STREAM_PREFIX)).drop(store.RUN_COLUMN))


def stream_billing(spark: SparkSession, path: str) -> DataFrame:
    """Stream ``treatment_info`` under ``path`` through the biller and return the new bills."""
    work = fresh_path(spark, "stream_billing")
    bills_path = f"{work}/bills"
    store.adopt_bills(spark, f"{path.rstrip('/')}/billing_info.parquet", bills_path)
    # A glob naming the table exactly: the file source then accepts a table stored as
    # a single Parquet file as well as a folder of files.
    source = f"{path.rstrip('/')}/treatment_info.parque[t]"
    query = start_stream_billing(spark, lambda: load_tables(spark, path), source, bills_path, f"{work}/checkpoint")
    query.awaitTermination()
    return streamed_bills(spark, bills_path)
