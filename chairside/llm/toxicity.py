"""Toxic passages: the runs of words that score highest against ordinary text.

A word's weight is its log-odds between toxic and other documents, with a Dirichlet
prior in proportion to the word's count in the whole corpus, so that rare words don't
get large weights by chance. A word without a weight of its own takes that of its
longest known beginning, so that endings don't hide it; all others share one slightly
negative weight. One pass over a text finds all its maximal-scoring segments. The
best score that chance gives in n ordinary words grows as log(n) (the extreme-value
distribution); a segment counts by how far it exceeds that, and a curve fitted to
labelled documents turns the best segment's excess into a probability.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache
from math import exp, log

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside.llm.texts import documents, id_and_text, map_texts, plain_words
from chairside.sources.workspace import stored

#: At most so many labelled documents are learned from: those with the smallest hashes of their ids.
SAMPLE = 10_000
#: At most so many words and beginnings of words get a weight.
WORDS = 5_000
#: Twice the log-likelihood that a word's own rates must gain over one common rate.
SIGNIFICANT = 40.0
#: Smaller weights say more about a text's language or subject than about its toxicity.
LEAST_WEIGHT = 1.5
#: Lengths of the beginnings, in UTF-8 bytes; shorter words count whole.
BEGINNINGS = range(4, 9)
#: Words that the prior counts for.
PRIOR = 20_000.0
#: Passages are reported if chance gives less than so many as good ones in an ordinary text of that length.
EXPECTED = 0.05
#: Documents count as toxic from this score.
TOXIC = 0.7


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of words, ``rest`` for all others, the offset of chance scores, and the curve."""

    weights: dict[bytes, float]
    rest: float = -0.01
    offset: float = 0.0
    slope: float = 1.0
    middle: float = 5.0

    @cached_property
    def known(self) -> frozenset[bytes]:
        return frozenset(self.weights)

    def segments(self, words: list[bytes]) -> list[tuple[int, int, float]]:
        """All maximal-scoring segments, ``(start, end, score)``."""
        return segments([(i, self.weights[entry]) for i, entry in known_words(words, self.known)], self.rest)

    def excess(self, score: float, n_words: int) -> float:
        """How far a segment's score lies above the best that chance gives in so many words."""
        return score - self.offset - log(max(n_words, 1))

    def score(self, words: list[bytes]) -> tuple[float, list[tuple[int, int, float]]]:
        """The probability that a text is toxic, and its significant passages with their excess."""
        found = [(a, b, self.excess(s, len(words))) for a, b, s in self.segments(words)]
        best = max((x for _, _, x in found), default=self.excess(0.0, len(words)))
        return self.probability(best), [x for x in found if x[2] > -log(EXPECTED)]

    def probability(self, excess: float) -> float:
        return 1 / (1 + exp(-max(-50.0, min(50.0, self.slope * (excess - self.middle)))))


@lru_cache(maxsize=4)
def _shortest(known: frozenset[bytes]) -> frozenset[bytes]:
    return frozenset(word[:BEGINNINGS[0]] for word in known)


def known_words(words: list[bytes], known: frozenset[bytes]) -> list[tuple[int, bytes]]:
    """Positions of words that are known, or begin so, with the longest that is known."""
    first, short = BEGINNINGS[0], _shortest(known)
    found = []
    for i, word in enumerate(words):
        if word[:first] in short:
            entry = word if word in known else next((word[:n] for n in reversed(BEGINNINGS) if word[:n] in known), None)
            if entry is not None:
                found.append((i, entry))
    return found


def segments(weights: list[tuple[int, float]], rest: float) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments, ``(start, end, score)``, in linear time.

    ``weights`` has positions and weights in order; positions between weigh ``rest``.
    Each segment on the stack remembers the nearest earlier one that begins at a lower
    running total; only those can be joined with what follows.
    """
    stack: list[tuple[int, int, float, float, int]] = []  # start, end, total before, total after, nearest lower
    total, at = 0.0, 0
    for i, weight in weights:
        before = total + rest * (i - at)
        total, at = before + weight, i + 1
        if total <= before:
            continue
        start, after = i, total
        lower = len(stack) - 1
        while True:
            while lower >= 0 and stack[lower][2] >= before:
                lower = stack[lower][4]
            if lower < 0 or stack[lower][3] >= after:
                break
            start, _, before, _, below = stack[lower]
            del stack[lower:]
            lower = below
        stack.append((start, i + 1, before, after, lower))
    return [(start, end, after - before) for start, end, before, after, _ in stack]


def _word_counts(labelled: DataFrame) -> DataFrame:
    """``word`` or beginning of words, and its count in the texts labelled 1 and 0.

    A word counts once after each word that precedes it, so copies don't count again.
    """
    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = set()
            for text, toxic in zip(batch.column(0), batch.column(1).to_pylist()):
                words = plain_words(text.as_py())
                seen.update((word, before, toxic) for before, word in zip([b"", *words], words))
            columns = list(zip(*seen)) or [(), (), ()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.binary()), pa.array(columns[1], pa.binary()), pa.array(columns[2], pa.int32())],
                names=["word", "before", "toxic"])

    beginnings = F.array(*(F.substring("word", 1, n) for n in BEGINNINGS), "word")
    return (labelled.select(F.col("text").cast("binary").alias("text"), F.col("toxic").cast("int").alias("toxic"))
            .mapInArrow(pairs, "word binary, before binary, toxic int").distinct()
            .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("other"))
            .withColumn("word", F.explode(F.array_distinct(beginnings)))
            .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"),
                                 F.max(F.octet_length("word")).alias("size")))


def _corpus_counts(docs: DataFrame, words: frozenset[bytes]) -> dict[bytes | None, int]:
    """How often each of ``words`` is met in all documents; under None, the count of all words."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(1):
                own = plain_words(text.as_py())
                counts[None] += len(own)
                counts.update(entry for _, entry in known_words(own, words))
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())],
                                         names=["word", "n"])

    sums = id_and_text(docs).mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n"))
    return {None if word is None else bytes(word): n for word, n in sums.toLocalIterator()}


def learn_toxicity(docs: DataFrame, labels: DataFrame, usable: Column | None = None,
                   sample: int = SAMPLE) -> ToxicityModel:
    """Learn from the ``labels`` (``doc_id``, ``toxic`` 0 or 1) that ``usable`` allows.

    Null labels are ignored, and a document labelled twice counts as toxic if either
    label says so. Without labels of both kinds nothing is toxic.
    """
    chosen = (labels.where(F.col("toxic").isin(0, 1) & (F.lit(True) if usable is None else usable))
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # bounded by ``sample``
    counts = stored(_word_counts(labelled), "word-counts")
    n1, n0 = counts.where(F.col("size") <= BEGINNINGS[0]).agg(F.sum("toxic"), F.sum("other")).first()
    if not n1 or not n0:
        return ToxicityModel({})
    common = (F.col("toxic") + F.col("other")) / (n1 + n0)
    gain = 2 * sum(F.when(F.col(c) > 0, F.col(c) * F.log(F.col(c) / (common * n))).otherwise(0.0)
                   for c, n in (("toxic", n1), ("other", n0)))
    likely = {bytes(w): (y1, y0) for w, y1, y0 in
              counts.where((gain > SIGNIFICANT) & (F.col("toxic") / n1 > F.col("other") / n0))
              .orderBy(gain.desc(), "word").limit(WORDS).select("word", "toxic", "other").toLocalIterator()}
    corpus = _corpus_counts(docs, frozenset(likely))
    weights, rest1, rest0 = {}, n1, n0
    for word, (y1, y0) in likely.items():
        prior = PRIOR * corpus.get(word, 1) / corpus[None]
        odds = log((y1 + prior) / (n1 + PRIOR - y1 - prior)) - log((y0 + prior) / (n0 + PRIOR - y0 - prior))
        if odds > LEAST_WEIGHT:
            weights[word] = odds
            if len(word) <= BEGINNINGS[0]:  # longer ones are counted in it
                rest1, rest0 = rest1 - y1, rest0 - y0
    rest = min(-1e-4, log((rest1 + 1) / (n1 + 1)) - log((rest0 + 1) / (n0 + 1)))
    return _calibrated(ToxicityModel(weights, rest), labelled)


def _calibrated(model: ToxicityModel, labelled: DataFrame) -> ToxicityModel:
    """Fit the offset to the texts labelled 0 and the curve to all labelled texts."""
    def best(text: bytes | None) -> tuple[int, float]:
        words = plain_words(text)
        return len(words), max((s for _, _, s in model.segments(words)), default=0.0)

    scored = map_texts(labelled, "n_words long, best double", best).join(
        F.broadcast(labelled.select("doc_id", "toxic").distinct()), "doc_id")  # bounded by the sample
    found = np.array([(n, s, t) for n, s, t in scored.select("n_words", "best", "toxic").toLocalIterator()], float)
    if not len(found):
        return model
    size, score, toxic = np.maximum(found[:, 0], 1), found[:, 1], found[:, 2]
    # exp(score) of the best of n chance segments is in proportion to n: the mode of the extreme-value law.
    gaps = (score - np.log(size))[toxic == 0]
    offset = float(np.mean(gaps)) - 0.5772 if len(gaps) else 0.0
    excess = score - offset - np.log(size)
    a, b = 0.0, 0.0  # of log-odds a + b * excess, by Newton's steps with a slight pull to 0
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a + b * excess, -30, 30)))
        w, e = p * (1 - p), toxic - p
        h = np.array([[w.sum(), (w * excess).sum()], [(w * excess).sum(), (w * excess ** 2).sum()]]) + 0.1 * np.eye(2)
        step = np.linalg.solve(h, [e.sum() - 0.1 * a, (e * excess).sum() - 0.1 * b])
        a, b = a + step[0], b + step[1]
    b = max(b, 1e-3)
    return ToxicityModel(model.weights, model.rest, offset, float(b), float(-a / b))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``passages``: significant ones, as word ranges with their excess.

    Only texts count. Null and empty texts get the score of a text without toxic
    words; repeated rows are scored one by one.
    """
    return map_texts(docs, "score double, passages array<struct<start:int,end:int,excess:double>>",
                     lambda text: model.score(plain_words(text)))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` less those that score ``TOXIC`` or more, learned from ``labels``."""
    model = learn_toxicity(docs, labels)

    @F.pandas_udf("boolean")
    def toxic(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: model.score(plain_words(text))[0] >= TOXIC).astype(bool)

    return docs.where(~toxic(F.coalesce(F.col("text"), F.lit("")).cast("binary")))


def toxicity_scores(spark: SparkSession, path: str) -> DataFrame:
    """Toxicity of every document; a third of the labels is held out of learning.

    ``held_out`` marks that third, ``predicted`` is 1 from a score of ``TOXIC``.
    """
    docs, labels = documents(spark, path), spark.read.parquet(f"{path}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    return (score_toxicity(docs, learn_toxicity(docs, labels, ~held_out))
            .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"),
                    "passages"))
