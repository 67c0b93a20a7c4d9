"""Language of whole texts, from which languages' filters hold their n-grams.

Each language has a Bloom filter of the n-grams that are usual in it. The filters are
bit-sliced: row r holds bit r of every language's filter, so a few rows tell all
languages that hold an n-gram. A text's n-grams are counted by language, less the
share that a filter as full as that one answers wrongly, and the largest count wins.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside.llm.texts import GOLDEN, documents, map_texts, mixed
from chairside.sources.workspace import stored

#: Bytes of an n-gram, in UTF-8.
LENGTH = 5
#: At most about so many documents of each language are learned from, dealt out by the hash of their ids.
SAMPLE = 10_000
#: An n-gram is usual in a language if so large a share of its texts have it ...
USUAL = 0.01
#: ... and no other language has it so many times as often.
RATIO = 3
#: Rows that tell about one n-gram.
PROBES = 4
UNKNOWN = "und"

# Lower-cases A-Z and turns every other ASCII character but a-z into a space.
_LETTERS = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(0x100)).lower()


def ngrams(text: bytes | None) -> np.ndarray:
    """All n-grams of a text's words, set apart by single spaces, as integers; none without a letter."""
    words = text.translate(_LETTERS).split() if text else []
    if not any(map(_has_letter, words)):
        return np.zeros(0, np.uint64)
    data = np.frombuffer(b" " + b" ".join(words) + b" " * LENGTH, np.uint8).astype(np.uint64)
    grams = np.zeros(len(data) - LENGTH, np.uint64)
    for i in range(LENGTH):
        grams = (grams << np.uint64(8)) | data[i:i + len(grams)]
    return grams


def _has_letter(word: bytes) -> bool:
    return word.isalpha() or any(map(str.isalpha, word.decode("utf-8", "ignore")))


@dataclass(frozen=True)
class LanguageFilters:
    """``rows`` of bits, one bit for each of ``languages``, and how full each filter is."""

    languages: list[str]
    rows: np.ndarray
    full: np.ndarray

    @staticmethod
    def of(grams: dict[str, np.ndarray]) -> "LanguageFilters":
        languages = sorted(grams)
        largest = max((len(g) for g in grams.values()), default=1)
        bits = np.zeros((1 << max(10, (16 * largest - 1).bit_length()), len(languages)), np.uint8)
        for i, language in enumerate(languages):
            for rows in _probes(grams[language], len(bits)):
                bits[rows, i] = 1
        return LanguageFilters(languages, np.packbits(bits, axis=1), bits.mean(axis=0))

    def counts(self, grams: np.ndarray) -> np.ndarray:
        """How many of ``grams`` each language holds, less the expected false answers."""
        found = np.bitwise_and.reduce([self.rows[rows] for rows in _probes(grams, len(self.rows))])
        held = np.unpackbits(found, axis=1, count=len(self.languages)).sum(axis=0)
        wrong = self.full ** PROBES
        return np.maximum(held - len(grams) * wrong, 0) / (1 - wrong)


def _probes(grams: np.ndarray, size: int) -> Iterator[np.ndarray]:
    hashes = mixed(grams * GOLDEN)
    step = (hashes >> np.uint64(32)) | np.uint64(1)
    return ((hashes + np.uint64(i) * step) & np.uint64(size - 1) for i in range(PROBES))


def _text_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``gram`` and the number of texts that have it; the number of all texts under a null gram."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = defaultdict(list)
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if len(own := ngrams(text.as_py())):
                    grams[lang].append(np.unique(own))
            for lang, own in grams.items():
                values, counts = np.unique(np.concatenate(own), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * (len(values) + 1)), pa.array([*values.tolist(), None], pa.int64()),
                     pa.array([*counts.tolist(), len(own)], pa.int64())], names=["lang", "gram", "n"])

    return (docs.select("lang", F.col("text").cast("binary").alias("text"))
            .mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")))


def learn_languages(docs: DataFrame, usable: Column | None = None, sample: int = SAMPLE) -> LanguageFilters:
    """Filters of all values of ``lang`` among the documents that ``usable`` allows.

    Null values of ``lang`` and texts without letters teach nothing. About ``sample``
    texts of each language are read, or all if it has fewer, so that rare languages get
    filters in large corpora too. A filter holds at most the mean text's number of
    n-grams over ``USUAL``, however many texts there are.
    """
    usable = F.col("lang").isNotNull() & (F.lit(True) if usable is None else usable)
    labelled = docs.select("doc_id", "lang", "text").where(usable & F.col("text").rlike(r"\p{L}"))
    sizes = labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("size"))
    chosen = (labelled.join(F.broadcast(sizes), "lang")  # a row for each language
              .where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) * F.col("size") < sample * 1_000_000))
    counts = stored(_text_counts(chosen), "ngram-counts")
    texts = counts.where("gram is null").select("lang", F.col("n").alias("texts"))
    shares = (counts.where("gram is not null").join(F.broadcast(texts), "lang")  # a row for each language
              .withColumn("share", F.col("n") / F.col("texts")).where(F.col("share") >= USUAL))
    highest = shares.groupBy("gram").agg(F.max("share").alias("highest"))
    usual = shares.join(highest, "gram").where(F.col("share") * RATIO >= F.col("highest"))
    grams: dict[str, list[int]] = {row.lang: [] for row in texts.toLocalIterator()}
    for lang, gram in usual.select("lang", "gram").toLocalIterator():
        grams[lang].append(gram)
    return LanguageFilters.of({lang: np.array(own, np.uint64) for lang, own in grams.items()})


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score``, the language's share of all languages' counts.

    Only texts count. Null texts and texts without a letter are ``und`` with score 0, as
    all are without filters; a text whose n-grams no language holds gets the first
    language with score 0, and so does the first of equal counts with its own.
    """
    def identify(text: bytes | None) -> tuple[str, float]:
        grams = ngrams(text)
        if not len(grams) or not filters.languages:
            return UNKNOWN, 0.0
        counts = filters.counts(grams)
        best = int(np.argmax(counts))
        return filters.languages[best], float(counts[best] / max(counts.sum(), 1e-9))

    return map_texts(docs, "lang_pred string, score double", identify)


def document_languages(spark: SparkSession, path: str) -> DataFrame:
    """Predicted language of every document; a fifth of the documents is held out of learning."""
    docs = documents(spark, path)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    return (identify_languages(docs, learn_languages(docs, ~held_out))
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))
