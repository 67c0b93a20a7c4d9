"""Benchmark passages in training documents, through a positional inverted index.

The index is cut by documents into shards, each with the sorted positions of its terms,
and stored in the cluster's shared folder: any number of benchmarks can be searched in
it. A search takes the benchmark in blocks of bounded size. In each shard, a phrase is
looked up from its rarest term: that term's positions, moved back by its offset in the
phrase, are intersected with the next rarest term's, until none or the phrase is left.
Phrases with a term that the shard lacks cost one lookup. Reworded copies are found from
the item's rarest terms too: wherever most of its terms stand together, one of these does.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chairside.llm.texts import documents, id_and_text, plain_words, word_hashes
from chairside.sources.workspace import stored

#: Words of a phrase that must match exactly; an item of fewer is one phrase.
PHRASE = 13
#: Words of a shard of the index, but for a longer document, which has its own.
SHARD_WORDS = 500_000
#: Characters of a benchmark that are searched for at once.
BLOCK_CHARS = 8_000_000
#: Words of a proximity match have so large a share of the item's terms within the item's length before and after.
NEAR_SHARE = 0.8


def build_index(docs: DataFrame, shard_words: int = SHARD_WORDS) -> DataFrame:
    """A row for each shard: its documents, and its terms with their positions.

    ``terms`` are sorted 64-bit hashes, ``ends`` where each term's part of ``positions``
    ends; positions count a shard's words, with a gap after each document. Null and
    empty texts are documents without words; repeated rows are indexed one by one.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = StructType.fromDDL(f"docs array<struct<doc_id:{id_type},start:long,n_words:long>>, "
                                "terms binary, ends binary, positions binary")
    fields = to_arrow_schema(schema)

    def shard(own: list[dict], hashes: list[np.ndarray]) -> pa.RecordBatch:
        terms = np.concatenate(hashes)
        at = np.concatenate([np.arange(len(h), dtype=np.int64) + d["start"] for d, h in zip(own, hashes)])
        order = np.argsort(terms, kind="stable")
        terms = terms[order]
        last = np.flatnonzero(np.append(terms[1:] != terms[:-1], True)) if len(terms) else np.zeros(0, np.int64)
        row = {"docs": own, "terms": terms[last].tobytes(), "ends": (last + 1).astype(np.uint32).tobytes(),
               "positions": at[order].astype(np.uint32).tobytes()}
        return pa.RecordBatch.from_pylist([row], schema=fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, hashes, start = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = word_hashes(plain_words(text.as_py()))
                if own and start + len(words) > shard_words:
                    yield shard(own, hashes)
                    own, hashes, start = [], [], 0
                own.append({"doc_id": doc_id, "start": start, "n_words": len(words)})
                hashes.append(words)
                start += len(words) + PHRASE
        if own:
            yield shard(own, hashes)

    return id_and_text(docs).mapInArrow(run, schema)


@dataclass(frozen=True)
class Postings:
    """One shard's terms and positions."""

    terms: np.ndarray
    ends: np.ndarray
    positions: np.ndarray

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each word's positions begin and end; nothing for unknown words."""
        at = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
        starts = np.where(at > 0, self.ends[at - 1], 0)
        return starts, np.where(self.terms[at] == words, self.ends[at], starts)

    def phrase(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Positions where a phrase begins, given where its words' positions begin and end."""
        found = None
        for offset in np.argsort(ends - starts, kind="stable"):
            moved = self.positions[starts[offset]:ends[offset]].astype(np.int64) - int(offset)
            found = moved if found is None else found[_within(moved, found, 0)]
            if not len(found):
                break
        return found


def _within(values: np.ndarray, wanted: np.ndarray, span: int) -> np.ndarray:
    """Which of ``wanted`` have one of the sorted ``values`` within ``span``."""
    return _between(values, wanted - span, wanted + span)


def _between(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Which of the ranges from ``low`` to ``high``, both inclusive, have one of the sorted ``values``."""
    at = np.searchsorted(values, low)
    return (at < len(values)) & (values[np.minimum(at, len(values) - 1)] <= high) if len(values) else np.zeros(len(low), bool)


def _crowded(at: np.ndarray, terms: list[np.ndarray], lacking: int, span: int, bounds: np.ndarray) -> np.ndarray:
    """Those of ``at`` with all but ``lacking`` of the ``terms`` within ``span`` words in their document."""
    own = np.searchsorted(bounds, at, "right")
    low, high = np.maximum(at - span, bounds[own - 1]), np.minimum(at + span, bounds[own] - 1)
    missed = np.zeros(len(at), np.int64)
    for positions in terms:
        missed += ~_between(positions, low, high)
        left = missed <= lacking
        if not left.all():
            at, low, high, missed = at[left], low[left], high[left], missed[left]
        if not len(at):
            break
    return at


def _near(terms: list[np.ndarray], size: int, bounds: np.ndarray) -> Iterator[tuple[int, int]]:
    """``(start, end)`` of the proximity matches of an item of ``size`` words, given its terms' positions."""
    terms = sorted(terms, key=len)
    lacking = len(terms) - int(np.ceil(NEAR_SHARE * len(terms)))
    if not len(terms[lacking]):
        return
    # Of so many terms, one at least is in each match.
    seeds = _crowded(np.unique(np.concatenate(terms[:lacking + 1])), terms, lacking, 2 * size, bounds)
    if len(seeds):
        places = np.unique(np.concatenate([positions[_within(seeds, positions, size)] for positions in terms]))
        places = _crowded(places, terms, lacking, size, bounds)
        own = np.searchsorted(bounds, places, "right")
        for run in np.split(places, np.flatnonzero((np.diff(places) > size) | (np.diff(own) > 0)) + 1):
            if len(run):
                yield int(run[0]), int(run[-1]) + 1


def _matches(postings: Postings, items: list[tuple[str, np.ndarray]],
             bounds: np.ndarray) -> Iterator[tuple[str, int, int, bool]]:
    """``(item, start, end, exact)`` of each item's matches in the shard, overlapping phrases joined.

    ``bounds`` has where each document starts, and a last one behind all words.
    """
    sizes = [len(words) for _, words in items]
    all_starts, all_ends = postings.find(np.concatenate([words for _, words in items]))
    first = 0
    for (item, words), size in zip(items, sizes):
        starts, ends = all_starts[first:first + size], all_ends[first:first + size]
        first += size
        present, length = ends > starts, min(PHRASE, size)
        missing = np.concatenate([[0], np.cumsum(~present)])
        found = []
        for i in np.flatnonzero(missing[length:] == missing[:-length]):
            found.append(postings.phrase(starts[i:i + length], ends[i:i + length]))
        places = np.unique(np.concatenate(found)) if found else np.zeros(0, np.int64)
        runs = np.split(places, np.flatnonzero(np.diff(places) > length) + 1) if len(places) else []
        for run in runs:
            yield item, int(run[0]), int(run[-1]) + length, True
        _, one = np.unique(words, return_index=True)
        if present[one].mean() < NEAR_SHARE:
            continue
        terms = [postings.positions[a:b].astype(np.int64) for a, b in zip(starts[one], ends[one])]
        if runs:  # words of exact matches don't match again
            begin, end = (np.array([run[i] for run in runs]) for i in (0, -1))
            behind = np.append(end + length, 0)  # the last is for words before all matches
            terms = [x[x >= behind[np.searchsorted(begin, x, "right") - 1]] for x in terms]
        for start, end in _near(terms, size, bounds):
            yield item, start, end, False


def search_index(index: DataFrame, items: list[tuple[str, str]]) -> DataFrame:
    """A row for each indexed document: ``shard``, ``doc_id``, ``start``, ``n_words``, ``matches``.

    ``items`` are names and texts of one block. A match has ``item``, its first word
    ``start`` and ``end`` (exclusive), and ``exact``: whether phrases of the item stand
    there, or only most of its terms close together. Words of an item's exact matches
    don't count for its other matches.
    """
    wanted = [(name, words) for name, text in items if len(words := word_hashes(plain_words(text.encode())))]
    id_type = index.schema["docs"].dataType.elementType["doc_id"].dataType.simpleString()
    schema = StructType.fromDDL(f"doc_id {id_type}, shard long, start long, n_words long, "
                                "matches array<struct<item:string,start:long,end:long,exact:boolean>>")
    fields = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                own = row["docs"]
                starts = np.array([d["start"] for d in own])
                postings = Postings(np.frombuffer(row["terms"], np.uint64),
                                    np.frombuffer(row["ends"], np.uint32).astype(np.int64),
                                    np.frombuffer(row["positions"], np.uint32))
                matches: list[list[dict]] = [[] for _ in own]
                bounds = np.append(starts, own[-1]["start"] + own[-1]["n_words"] + 1)
                for item, a, b, exact in _matches(postings, wanted, bounds) if wanted and len(postings.terms) else ():
                    i = int(np.searchsorted(starts, a, "right")) - 1
                    a, b = a - own[i]["start"], b - own[i]["start"]
                    matches[i].append({"item": item, "start": a, "end": b, "exact": exact})
                yield pa.RecordBatch.from_pylist(
                    [d | {"shard": row["shard"], "matches": m} for d, m in zip(own, matches)], schema=fields)

    return index.select("shard", "docs", "terms", "ends", "positions").mapInArrow(run, schema)


def find_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words`` and ``matches`` with the items of ``benchmark`` for each document.

    Items without words match nothing; items of one ``item_id`` count as one, and a null
    ``item_id`` is named by the empty string.
    """
    index = stored(build_index(docs).withColumn("shard", F.monotonically_increasing_id()), "benchmark-index")
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"),
                             F.coalesce("text", F.lit("")).alias("text"))
    n = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0] // BLOCK_CHARS + 1
    block = F.pmod(F.xxhash64("item", "text"), F.lit(n))
    found = None
    for i in range(n):
        part = search_index(index, [tuple(x) for x in items.where(block == i).toLocalIterator()])
        found = part if found is None else found.unionByName(part)
    return (found.groupBy("shard", "start").agg(F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"),
                                                F.flatten(F.collect_list("matches")).alias("matches"))
            .select("doc_id", "n_words", "matches"))


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Exact benchmark matches of each document, and whether they make it contaminated.

    ``n_hit`` counts the words inside matches, ``n_items`` the items, whose sorted names
    are hashed in ``items_sha256``. From a twentieth of hit words, a document counts as
    ``contaminated``. Proximity matches change none of these; ``near`` has them, sorted.
    """
    exact = F.array_sort(F.transform(F.filter("matches", lambda m: m.exact), lambda m: F.struct(m.start, m.end)))
    covered = F.aggregate(
        "ranges", F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("upto")),
        lambda done, r: F.struct((done.n + F.greatest(r.end - F.greatest(r.start, done.upto), F.lit(0))).alias("n"),
                                 F.greatest(r.end, done.upto).alias("upto")), lambda done: done.n)
    near = F.array_sort(F.array_distinct(F.transform(F.filter("matches", lambda m: ~m.exact),
                                                     lambda m: F.struct(m["item"].alias("item"), m.start.alias("start"), m.end.alias("end")))))
    names = F.array_sort(F.array_distinct(F.transform(F.filter("matches", lambda m: m.exact), lambda m: m["item"])))
    return (find_benchmark(docs, benchmark).withColumn("ranges", exact).withColumn("names", names)
            .select("doc_id", "n_words", covered.alias("n_hit"), F.size("names").cast("long").alias("n_items"),
                    F.sha2(F.array_join("names", ","), 256).alias("items_sha256"), near.alias("near"))
            .withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))
            .select("doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated", "near"))


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` less the contaminated ones, each row judged by its own text whatever its ``doc_id``."""
    rows = docs.withColumn("_row", F.xxhash64("text"))
    found = contamination(rows.select(F.col("_row").alias("doc_id"), "text"), benchmark)
    return rows.join(stored(found.where("contaminated").select(F.col("doc_id").alias("_row")), "contaminated"), "_row", "left_anti").drop("_row")


def benchmark_contamination(spark: SparkSession, path: str) -> DataFrame:
    """Benchmark passages in every document."""
    return contamination(documents(spark, path), spark.read.parquet(f"{path}/benchmark.parquet"))
