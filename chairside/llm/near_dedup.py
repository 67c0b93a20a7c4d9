"""Near-duplicate documents: groups linked by shared runs of five words.

Documents with equal sets of word runs are one class from the start. Classes that share
a band of their MinHash signatures are candidates. Sketches of the sets are compared a
batch of bins at a time, and a pair is dropped once the matches so far leave it too small
a chance of being similar enough: its similarity, with a flat prior, is about normally
distributed around the share of matches, the closer the more of both sets was compared.
Survivors are checked on full sets.

Large groups never turn into all their pairs. First each class meets only a few members
of its buckets, and groups join like trees: each takes its most promising links to other
groups, tries more if they fail, and stops when none is left. Then the few buckets that
still hold several groups are compared in full, block against block, and only what joins
two groups leaves the comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from chairside.llm.texts import GOLDEN, documents, map_texts, mixed, shingle_hashes, spaced_words, word_hashes
from chairside.operators.components import connected_components
from chairside.sources.workspace import stored

#: Words in a row that are compared.
SHINGLE = 5
#: Linked documents share so many hundredths of all their word runs.
SIMILAR = 75
#: Bands of the signature, and values in each: similar pairs miss all bands five times in a million.
BANDS, ROWS = 32, 4
#: Bins of a sketch, bins compared before each decision, and the chance of similarity below which a pair is dropped.
BINS, BATCH, MISS = 512, 64, 1e-5
#: Orders of the ids by which a bucket's first members are chosen for all others to meet.
ORDERS = (0, 0x5DEECE66D1234567, 0x2545F4914F6CDD1D, 0x1B873593CC9E2D51)
#: Members of a bucket that are compared with as many others at once, and about how many word runs these have at most.
BLOCK, BLOCK_RUNS = 256, 1_000_000
#: Parts in which a group's pairs are ranked, and how many times more of them each turn checks.
PARTS, MORE = 64, 256
#: Links that one task merges into groups at a time.
MERGED = 1_000_000

_SIZE = BANDS * ROWS
_FACTORS = np.random.default_rng(7).integers(0, 2**32, (2, _SIZE), np.uint32) | np.uint32(1)

_WIDTH = NormalDist().inv_cdf(1 - MISS)


def runs_of(text: bytes | None) -> np.ndarray:
    """Sorted distinct hashes of a text's word runs; of all its words when they are fewer."""
    return np.unique(shingle_hashes(word_hashes(spaced_words(text, lower=True)), SHINGLE))


def signature(runs: np.ndarray) -> np.ndarray:
    """For each of the signature's hash functions, the smallest value of any run."""
    low = np.full(_SIZE, 2**32 - 1, np.uint32)
    values = (runs >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(values), 512):  # few enough at once for a processor's cache
        low = np.minimum(low, (values[i:i + 512, None] * _FACTORS[0] + _FACTORS[1]).min(axis=0))
    return low.astype(np.uint64)


def sketch(runs: np.ndarray) -> np.ndarray:
    """One byte for each bin of hash values: of the smallest that is in the set, or 0."""
    at = np.searchsorted(runs, np.arange(BINS, dtype=np.uint64) * np.uint64(2**64 // BINS))
    filled = at < np.append(at[1:], len(runs))
    return np.where(filled, runs[np.minimum(at, len(runs) - 1)] % np.uint64(255) + np.uint64(1), np.uint64(0)).astype(np.uint8)


def _signed(text: bytes | None) -> tuple:
    runs = runs_of(text)
    if not len(runs):
        return 0, None, None, None
    bands = np.arange(BANDS, dtype=np.uint64)
    for column in signature(runs).reshape(BANDS, ROWS).T:
        bands = mixed((bands ^ column) * GOLDEN)
    return len(runs), xxh3_128_digest(runs.tobytes()), sketch(runs).tobytes(), bands.view(np.int64).tolist()


def promising(one: np.ndarray, other: np.ndarray, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
    """Share of equal bins of each pair of sketches, 0 for pairs dropped on the way."""
    t = SIMILAR / 100
    matches, used = np.zeros(len(one)), np.zeros(len(one))
    union = (size + other_size) / (1 + t)
    left = np.flatnonzero(np.minimum(size, other_size) >= t * np.maximum(size, other_size))
    for n in range(0, BINS, BATCH):
        a, b = one[left, n:n + BATCH], other[left, n:n + BATCH]
        matches[left] += ((a == b) & (a > 0)).sum(axis=1)
        used[left] += ((a > 0) | (b > 0)).sum(axis=1)
        seen = np.maximum(used[left], 1)
        spread = np.sqrt(t * (1 - t) / seen * np.maximum(0, 1 - seen / union[left]))
        left = left[matches[left] + 1 >= (t - _WIDTH * spread) * seen]
    found = np.zeros(len(one))
    found[left] = np.maximum(matches[left], 0.5) / np.maximum(used[left], 1)
    return found


def _sketches(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, BINS)


def _shared_buckets(classes: DataFrame) -> DataFrame:
    """``bucket, doc`` of buckets with several members, and in ``firsts`` the first in several orders."""
    bands = classes.select("doc", F.explode("bands").alias("bucket"))
    first = [F.min(F.col("doc").bitwiseXOR(F.lit(order))).bitwiseXOR(F.lit(order)) for order in ORDERS]
    firsts = stored(bands.groupBy("bucket").agg(F.array_distinct(F.array(*first)).alias("firsts"), F.count(F.lit(1)).alias("n"))
                    .where("n > 1").select("bucket", "firsts"), "near-buckets")
    return stored(bands.join(firsts, "bucket"), "near-members")


def _pairs_with_first(classes: DataFrame, shared: DataFrame) -> DataFrame:
    """``a, b, likely`` for classes and the first members of their buckets."""
    pairs = (shared.select("doc", F.explode("firsts").alias("first")).where("doc <> first")
             .select(F.greatest("doc", "first").alias("a"), F.least("doc", "first").alias("b")).distinct())
    own = classes.select("doc", "n_shingles", "sketch")
    both = pairs.join(own.toDF("a", "size", "one"), "a").join(own.toDF("b", "other_size", "other"), "b")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            likely = promising(_sketches(batch.column(2)), _sketches(batch.column(3)), *(c.to_numpy() for c in batch.columns[4:]))
            rows = pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(likely)], names=["a", "b", "likely"])
            yield rows.filter(pa.array(likely > 0))

    return (both.select("a", "b", "one", "other", "size", "other_size")
            .mapInArrow(compare, "a long, b long, likely double"))


def _links_between_groups(docs: DataFrame, classes: DataFrame, shared: DataFrame, groups: DataFrame) -> DataFrame:
    """``a, b``: groups with similar members that share a bucket.

    Members of a bucket are compared in blocks, with their full sets at hand. A pair of
    blocks returns fewer links than it has groups, however many pairs are similar.
    """
    members = (shared.select("doc", "bucket").join(groups.toDF("doc", "group"), "doc", "left")
               .withColumn("group", F.coalesce("group", "doc")).join(classes.select("doc", "n_shingles"), "doc"))
    alike = [F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("doc").cast("decimal(20,0)")).alias("sum"), F.min("doc").alias("least")]
    parts = F.ceil(F.greatest(F.first("n") / BLOCK, F.first("runs") / BLOCK_RUNS)).alias("parts")
    # Buckets with the same members count as one.
    several = stored(members.groupBy("bucket").agg(F.min("group").alias("x"), F.max("group").alias("y"), F.sum("n_shingles").alias("runs"), *alike)
                     .where("x < y").groupBy("n", "sum", "least").agg(F.min("bucket").alias("bucket"), parts).select("bucket", "parts"), "near-buckets")
    held = stored(members.join(several, "bucket").select("bucket", "doc", "group", F.pmod(F.xxhash64("doc"), "parts").alias("part")), "near-members")
    own = _word_runs(docs, held.select("doc")).toDF("doc", "runs").join(classes.select("doc", "sketch"), "doc")
    blocks = stored(held.join(own, "doc").groupBy("bucket", "part")
                    .agg(F.collect_list(F.struct("doc", "group", "sketch", "runs")).alias("members")), "near-blocks")
    both = (blocks.select("bucket", F.col("part").alias("p"), F.col("members").alias("one"))
            .join(blocks.select("bucket", F.col("part").alias("q"), F.col("members").alias("other")), "bucket").where("p <= q"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for one, other in zip(batch.column(0), batch.column(1)):
                (g, s, a), (h, t, b) = ((x.field("group").to_numpy(), _sketches(x.field("sketch")), [np.frombuffer(r.as_buffer(), np.uint64) for r in x.field("runs")])
                                        for x in (one.values, other.values))
                n, m = (np.array([len(own) for own in x]) for x in (a, b))
                i, j = np.nonzero(g[:, None] != h[None, :])
                likely = promising(s[i], t[j], n[i], m[j]) > 0
                i, j = i[likely], j[likely]
                common = in_common(a, b)[i, j] if len(i) else np.zeros(0)
                similar = 100 * common >= SIMILAR * (n[i] + m[j] - common)
                nodes, root = stars(g[i[similar]], h[j[similar]])
                joined = nodes != root
                yield pa.RecordBatch.from_arrays([pa.array(nodes[joined], pa.int64()), pa.array(root[joined], pa.int64())], names=["a", "b"])

    return both.select("one", "other").mapInArrow(compare, "a long, b long").distinct()


def in_common(one: list[np.ndarray], other: list[np.ndarray]) -> np.ndarray:
    """How many values each of the sorted sets ``one`` shares with each of the ``other``."""
    sides = [np.concatenate(side) for side in (one, other)]
    known = np.intersect1d(*map(np.unique, sides), True)
    places = []
    for side, values in zip((one, other), sides):
        at = np.minimum(np.searchsorted(known, values), max(0, len(known) - 1))
        row = np.repeat(np.arange(len(side)), [len(own) for own in side])
        both = known[at] == values if len(known) else np.zeros(len(values), bool)
        at, row = at[both], row[both]
        order = np.argsort(at, kind="stable")
        places.append((at[order], row[order], len(side)))
    total = np.zeros((len(one), len(other)))
    for start in range(0, len(known), 4096):  # a bounded table of zeros and ones at a time
        tables = []
        for at, row, size in places:
            own = slice(*np.searchsorted(at, [start, start + 4096]))
            table = np.zeros((size, 4096), np.float32)
            table[row[own], at[own] - start] = 1
            tables.append(table)
        total += tables[0] @ tables[1].T
    return total


def _word_runs(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The word runs of the documents that ``chosen`` names."""
    chosen = stored(chosen.toDF("doc_id").distinct(), "near-involved")
    return stored(map_texts(docs.join(chosen, "doc_id", "left_semi"), "runs binary", lambda text: (runs_of(text).tobytes(),)), "word-runs")


def _confirmed(pairs: DataFrame, runs: DataFrame) -> DataFrame:
    """``a, b`` of the pairs that are similar enough by their full sets of word runs."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for one, other in zip(batch.column(2), batch.column(3)):
                one, other = (np.frombuffer(x.as_buffer(), np.uint64) for x in (one, other))
                both = len(np.intersect1d(one, other, True))
                kept.append(100 * both >= SIMILAR * (len(one) + len(other) - both))
            yield pa.RecordBatch.from_arrays(batch.columns[:2], names=["a", "b"]).filter(pa.array(kept, pa.bool_()))

    return (pairs.select("a", "b").join(runs.toDF("a", "one"), "a").join(runs.toDF("b", "other"), "b")
            .select("a", "b", "one", "other").mapInArrow(check, "a long, b long"))


def stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct nodes of the links ``a, b``, and the smallest node that each is connected with."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends.reshape(2, -1)
    root = np.arange(len(nodes))
    while len(a):
        a, b = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        a, b = a[a < b], b[a < b]
        np.minimum.at(root, b, a)
        while (root[root] != root).any():
            root = root[root]
    return nodes, nodes[root]


def _groups(links: DataFrame) -> DataFrame:
    """``node, component`` of links ``a, b``.

    Each task first merges the links it reads, a bounded number at a time, so that only
    groups spread over several such portions take part in the search between tasks.
    """
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in batches:
            held.append(batch)
            rows += batch.num_rows
            if rows >= MERGED:
                yield merged_links(held)
                held, rows = [], 0
        if rows:
            yield merged_links(held)

    def merged_links(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        found = stars(*(np.concatenate([batch.column(i).to_numpy() for batch in held]) for i in (0, 1)))
        return pa.RecordBatch.from_arrays([pa.array(ends) for ends in found], names=["a", "b"])

    links = stored(links, "near-links")
    portions = links.coalesce(links.count() // MERGED + 1)
    return stored(connected_components(stored(portions.mapInArrow(merge, "a long, b long"), "near-stars")), "near-groups")


def _linked(docs: DataFrame, pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """``groups`` after joining those that similar ``pairs`` link.

    Each turn checks the most promising pairs of each group with others, ``MORE`` times as
    many as in the turn before, until no unchecked pair joins two groups. A group's pairs
    are ranked in several parts, so that none is too large for one task.
    """
    pairs = stored(pairs, "near-pairs")
    involved = pairs.select(F.explode(F.array("a", "b")))
    best = Window.partitionBy("of_a", F.pmod(F.xxhash64("a"), F.lit(PARTS))).orderBy(F.desc("likely"), "b", "a")
    runs, tries = None, 1
    while True:
        for end in ("a", "b"):
            own = groups.toDF(end, "group")
            pairs = pairs.join(own, end, "left").withColumn(f"of_{end}", F.coalesce("group", end)).drop("group")
        pairs = stored(pairs.where("of_a <> of_b").withColumn("rank", F.row_number().over(best)), "near-pairs")
        if pairs.isEmpty():
            return groups
        if runs is None:
            runs = _word_runs(docs, involved)
        groups = _groups(groups.toDF("a", "b").unionByName(_confirmed(pairs.where(F.col("rank") <= tries), runs)))
        pairs = pairs.where(F.col("rank") > tries).select("a", "b", "likely")
        tries *= MORE


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    ``component_id`` is the smallest id among all documents that links lead to, and
    ``kept`` marks the document with that id. Words are lower-cased from A to Z. Null
    texts and texts without words are linked with nothing. Rows of one ``doc_id`` are
    compared and answered one by one.
    """
    signed = stored(map_texts(docs, "n_shingles long, same binary, sketch binary, bands array<long>", _signed),
                    "signatures")
    classes = stored(signed.where("n_shingles > 0").groupBy("same")
                     .agg(F.min("doc_id").cast("long").alias("doc"), F.first("n_shingles").alias("n_shingles"),
                          F.first("sketch").alias("sketch"), F.first("bands").alias("bands")), "near-classes")
    alone = classes.select(F.col("doc").alias("node"), F.col("doc").alias("component")).where("false")
    shared = _shared_buckets(classes)
    groups = _linked(docs, _pairs_with_first(classes, shared), alone)
    groups = _groups(groups.toDF("a", "b").unionByName(_links_between_groups(docs, classes, shared, groups)))
    component = F.coalesce("component", "doc", "doc_id")
    return (signed.join(classes.select("same", "doc"), "same", "left")
            .join(groups.toDF("doc", "component"), "doc", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept")))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` less all but one of each group: the one with the smallest ``doc_id``.

    Different texts under one ``doc_id`` are judged one by one, and so are texts without
    an id, which stay if no document with an id is in their group. Rows with the same
    ``doc_id`` and text count as one.
    """
    rows = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    groups = near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text")).select(F.col("doc_id").alias("_row"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "_row"))
    kept = stored(rows.select("_row", "doc_id").distinct().join(groups.distinct(), "_row")
                  .groupBy("component_id").agg(first.alias("first")).select("first._row"), "near-kept")
    copies = Window.partitionBy("_row").orderBy("doc_id")
    return (rows.join(kept, "_row", "left_semi").withColumn("_copy", F.row_number().over(copies))
            .where("_copy = 1").drop("_row", "_copy"))


def near_duplicate_documents(spark: SparkSession, path: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(documents(spark, path))
