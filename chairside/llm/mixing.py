"""A mix of sources with chosen shares, in blocks of equal length.

Each source's documents, one after another, form a stream of words that is cut into
blocks. A source with a larger target than its size passes through its blocks again,
each time in another order. Its places in the mix are drawn from all places at random,
so the sources' counts in an output shard are a multinomial draw, given that their sums
meet the targets. Orders and places come from pseudorandom permutations of indexes:
nothing is sorted, and every run makes the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chairside.llm.texts import documents
from chairside.sources.workspace import stored

#: Words of a block.
BLOCK = 512
#: Blocks of an output shard.
SHARD_BLOCKS = 4096
#: Weights of the sources in order of their names, over and over.
WEIGHTS = (3, 1, 2)
#: The mix has so many times the words of its sources ...
VOLUME = 1.5
#: ... and no source or document more than so many times its own.
REPEATS = 2
#: Documents whose sizes are added up in one task.
LANE = 20_000
#: Slots that one row stands for at first, and such rows that one task lays out.
CHUNK, CHUNKS = 10_000, 64
_WORD = r"[^\x20\x09-\x0D]+"


def permuted(index: Column, size: Column, *key: Column) -> Column:
    """The place of ``index`` in an order of 0 to ``size`` - 1 chosen by ``key``.

    Each round pairs every index with another and swaps or keeps the pair by a hash, so
    it is a permutation for any size.
    """
    size = F.greatest(size, F.lit(1))

    def swap(at: Column, turn: Column) -> Column:
        other = F.pmod(F.pmod(F.xxhash64(*key, turn), size) - at, size)
        return F.when(F.xxhash64(*key, turn, F.greatest(at, other)) % 2 == 0, at).otherwise(other)

    return F.aggregate(F.sequence(F.lit(1), F.lit(24)), index.cast("long"), swap)


def source_targets(sizes: DataFrame) -> DataFrame:
    """``source``, its number ``no``, ``source_size`` and ``target``, from documents' sizes.

    What sources can't take of their share by weight goes to the others, by weight.
    """
    by_name, every = Window.orderBy(F.col("source").asc_nulls_last()), Window.partitionBy()
    by_room = Window.orderBy(F.col("most") / F.col("weight"), "no").rowsBetween(Window.unboundedPreceding, -1)
    before = lambda column: F.coalesce(F.sum(column).over(by_room), F.lit(0))
    total = F.sum("source_size").over(every) * VOLUME
    weights = F.sum("weight").over(every)
    full = F.col("most") * (weights - before("weight")) <= F.col("weight") * (total - before("most"))
    left = total - F.sum(F.when(F.col("full"), F.col("most")).otherwise(0)).over(every)
    open_weight = F.sum(F.when(F.col("full"), 0).otherwise(F.col("weight"))).over(every)
    return (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("no", F.row_number().over(by_name) - 1)
            .withColumn("weight", F.element_at(F.array(*map(F.lit, WEIGHTS)), F.col("no") % len(WEIGHTS) + 1))
            .withColumn("most", F.col("source_size") * REPEATS).withColumn("full", full)
            .withColumn("target", F.when(F.col("full"), F.col("most").cast("double"))
                        .otherwise(F.col("weight") * left / F.greatest(open_weight, F.lit(1))))
            .select("source", "no", "source_size", "target"))


def document_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source``, ``size`` in words; rows of one id count once, the one with the largest hash."""
    rows = docs.select("doc_id", F.struct(F.xxhash64("text", "source").alias("hash"), "source",
                                          F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0))
                                          .cast("long").alias("size")).alias("row"))
    return rows.groupBy("doc_id").agg(F.max("row").alias("row")).select("doc_id", "row.*")


def _pieces(sizes: DataFrame) -> DataFrame:
    """Which words of which documents are in each block of a source."""
    lanes = sizes.count() // LANE + 1
    sizes = sizes.where("size > 0").withColumn("lane", F.pmod(F.xxhash64("doc_id"), F.lit(lanes)))
    totals = sizes.groupBy("no", "lane").agg(F.sum("size").alias("lane_size"))
    before = Window.partitionBy("no").orderBy("lane").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("no", "lane").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("no", "lane", F.coalesce(F.sum("lane_size").over(before), F.lit(0)).alias("lane_start"))
    begin, end = F.greatest("start", F.col("block") * BLOCK), F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * BLOCK)
    return (sizes.withColumn("start", F.coalesce(F.sum("size").over(within), F.lit(0))).join(starts, ["no", "lane"])
            .withColumn("start", F.col("start") + F.col("lane_start"))
            .withColumn("block", F.explode(F.sequence(F.expr(f"start div {BLOCK}"), F.expr(f"(start + size - 1) div {BLOCK}"))))
            .select("no", "block", "doc_id", (begin - F.col("block") * BLOCK).alias("at"),
                    (begin - F.col("start")).alias("first_word"), (end - begin).alias("words")))


def _slots(sources: DataFrame) -> DataFrame:
    """The places of the mix: which block of which source each takes, and how many of its words."""
    passes, rest = F.expr("wanted div source_size"), F.expr("wanted % source_size")
    sources = (sources.where("source_size > 0").withColumn("wanted", F.round("target").cast("long"))
               .withColumn("blocks", F.ceil(F.col("source_size") / BLOCK)).withColumn("whole", F.expr(f"source_size div {BLOCK}"))
               .withColumn("slots", passes * F.col("blocks") + F.ceil(rest / BLOCK))
               .withColumn("all_slots", F.sum("slots").over(Window.partitionBy()))
               .withColumn("first_slot", F.sum("slots").over(Window.orderBy("no")) - F.col("slots")).where("slots > 0"))
    turn, at = F.expr("slot div blocks"), F.col("slot") % F.col("blocks")
    block = F.when(at < F.col("whole"), permuted(at, F.col("whole"), F.col("no"), turn)).otherwise(F.col("whole"))
    place = permuted(F.col("first_slot") + F.col("slot"), F.col("all_slots"), F.lit("place"))
    parts = sources.agg(F.sum(F.expr(f"slots div {CHUNK} + 1"))).first()[0] or 1
    return (sources.withColumn("chunk", F.explode(F.sequence(F.lit(0), F.expr(f"(slots - 1) div {CHUNK}"))))
            .repartition(-(-parts // CHUNKS), "no", "chunk")
            .withColumn("slot", F.explode(F.sequence(F.col("chunk") * CHUNK, F.least((F.col("chunk") + 1) * CHUNK, "slots") - 1)))
            .select("no", block.alias("block"), turn.alias("turn"), place.alias("place"),
                    F.least(F.lit(BLOCK), F.col("wanted") - turn * F.col("source_size") - at * BLOCK).alias("taken")))


def mix_sources(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The mix's pieces, and its documents.

    Pieces have ``shard``, ``slot`` (within the shard), ``turn`` (the pass through the
    source), ``doc_id``, ``first_word`` (from 0) and ``words``. Documents have
    ``doc_id``, ``source``, ``size``, ``source_size`` and ``target``. A source without
    words takes no part; a null source is one of its own, named last.
    """
    sizes = stored(document_sizes(docs), "document-sizes")
    sources = stored(source_targets(sizes), "source-targets")
    sizes = (sizes.join(sources.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")))
             .drop("name"))
    words = F.least("words", F.col("taken") - F.col("at"))
    # The slots grow with the documents, though their plan looks tiny: they must not be broadcast.
    pieces = (_slots(sources).hint("merge").join(_pieces(sizes), ["no", "block"]).where(F.col("taken") > F.col("at"))
              .select(F.expr(f"place div {SHARD_BLOCKS}").alias("shard"), (F.col("place") % SHARD_BLOCKS).alias("slot"),
                      "turn", "doc_id", "first_word", words.alias("words")))
    return pieces, sizes.select("doc_id", "source", "hash", "size", "source_size", "target")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix as documents: each turn's words of a document, with the columns of ``docs``.

    A document that a turn takes whole keeps its text; else its words are joined by
    single spaces. ``n_chars`` is counted anew. Different texts count apart even without
    a ``doc_id`` or with the same; rows alike in id, text and source count as one.
    """
    docs = docs.withColumn("_row", F.xxhash64("doc_id", "text", "source"))
    pieces, sizes = mix_sources(docs.select(F.col("_row").alias("doc_id"), "text", "source"))
    turns = (pieces.groupBy("doc_id", "turn")
             .agg(F.sum("words").alias("_words"), F.array_sort(F.collect_list(F.struct("first_word", "words"))).alias("_ranges"))
             .join(sizes.select("doc_id", F.col("size").alias("_size")), "doc_id").withColumnRenamed("doc_id", "_row"))
    one = docs.withColumn("_copy", F.row_number().over(Window.partitionBy("_row").orderBy("doc_id"))).where("_copy = 1")
    every = F.regexp_extract_all("text", F.lit(_WORD), F.lit(0))
    cut = F.transform(F.array(every), lambda own: F.array_join(F.flatten(
        F.transform("_ranges", lambda r: F.slice(own, (r.first_word + 1).cast("int"), r.words.cast("int")))), " "))[0]
    text = F.when(F.col("_words") == F.col("_size"), F.col("text")).otherwise(cut)
    found = one.join(turns, "_row").withColumn("text", text).drop("_row", "_copy")
    return (found.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else found).select(*(name for name in docs.columns if name != "_row"))


def source_mix(spark: SparkSession, path: str) -> DataFrame:
    """How many words of every document the mix takes, beside its source's size and target."""
    pieces, sizes = mix_sources(documents(spark, path))
    taken = pieces.groupBy("doc_id").agg(F.sum("words").alias("taken"))
    return (sizes.join(taken, "doc_id", "left")
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")))
