"""Passages of twenty words and more that stand earlier in the corpus, and texts without them.

Every window of twenty words is keyed by the smallest hash of five words in a row within
it. Equal windows have equal keys, and neighbouring windows mostly share theirs, so they
travel together as one row. The rows of a key are read in the order of the corpus: a
window that was seen before is repeated. Rows without an equal key or a repeat of their
own, most of them, cost nothing more. Whatever is repeated is judged on the original texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chairside.llm.texts import documents, id_and_text, shingle_hashes, spaced_words, word_hashes
from chairside.sources.workspace import stored

#: Words of a window, and words in a row whose hashes make the keys.
WINDOW, KEY = 20, 5
#: Bytes of a window's hash; only windows with the same key, another 64 bits, are compared.
WIDTH = 8


def window_keys(words: np.ndarray) -> np.ndarray:
    """The smallest hash of ``KEY`` words in a row within each window."""
    low, have, need = shingle_hashes(words, KEY), 1, WINDOW - KEY + 1
    while have < need:
        step = min(have, need - have)
        low, have = np.minimum(low[:-step], low[step:]), have + step
    return low


def _keyed_windows(docs: DataFrame) -> DataFrame:
    """``key``, ``doc_id``, ``start``, hashes of consecutive windows of one key, and whether the document has one ``again``."""
    schema = StructType.fromDDL(f"key long, doc_id {docs.schema['doc_id'].dataType.simpleString()}, start int, windows binary, again boolean")
    fields = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, rows, starts, sizes, hashes, agains = [], [], [], [], [], []
            for row, text in enumerate(batch.column(1)):
                words = word_hashes(spaced_words(text.as_py()))
                if len(words) < WINDOW:
                    continue
                own = window_keys(words)
                first = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
                keys.append(own[first])
                starts.append(first)
                sizes.append(np.diff(np.append(first, len(own))))
                rows.append(np.full(len(first), row))
                windows = shingle_hashes(words, WINDOW)
                order = np.argsort(windows)
                same = np.flatnonzero(windows[order[1:]] == windows[order[:-1]])
                again = np.zeros(len(windows), bool)
                again[order[same]] = again[order[same + 1]] = True
                agains.append(np.logical_or.reduceat(again, first))
                hashes.append(windows.view(np.uint8))
            if keys:
                ends = np.concatenate([[0], np.cumsum(np.concatenate(sizes)) * WIDTH]).astype(np.int32)
                windows = pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(np.concatenate(hashes))])
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys).view(np.int64)), batch.column(0).take(pa.array(np.concatenate(rows))),
                                                  pa.array(np.concatenate(starts), pa.int32()), windows, pa.array(np.concatenate(agains))], schema=fields)

    return docs.mapInArrow(run, schema)


def repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``start``, ``end``: words of windows that also start earlier in the corpus.

    Earlier is a smaller ``doc_id``, or an earlier start in the same document. Passages may
    overlap. Equal windows at one place in several rows of a ``doc_id`` count as one. Rows
    without a ``doc_id`` have no place in the corpus: they repeat nothing and keep their words.
    """
    schema = StructType.fromDDL(f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, start int, end int")
    fields = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, seen = None, {}

        def note(row: int, batch: pa.RecordBatch, found: list | None) -> None:
            doc_id, start, windows = (batch.column(i)[row].as_py() for i in (1, 2, 3))
            last = None
            for i in range(len(windows) // WIDTH):
                place = (doc_id, start + i)
                if seen.setdefault(windows[i * WIDTH:(i + 1) * WIDTH], place) != place and found is not None:
                    if last is not None and last[2] == start + i - 1 + WINDOW:
                        last[2] += 1
                    else:
                        found.append(last := [doc_id, start + i, start + i + WINDOW])

        for batch in batches:
            keys = batch.column(0).to_numpy()
            as_before = np.append(keys[:1] == key if key is not None else np.zeros(min(1, len(keys)), bool), keys[1:] == keys[:-1])
            with_next = np.append(as_before[1:], True)  # the last row's key may go on in the next batch
            found: list[list] = []
            for row in np.flatnonzero(as_before | with_next | batch.column(4).to_numpy(zero_copy_only=False)).tolist():
                if not as_before[row]:
                    seen.clear()
                note(row, batch, found)
            if len(keys):
                key = keys[-1]
            columns = list(zip(*found)) or [(), (), ()]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, fields)], schema=fields)

    return (_keyed_windows(id_and_text(docs.where("doc_id is not null"))).repartition("key").sortWithinPartitions("key", "doc_id", "start")
            .mapInArrow(run, schema))


def without_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept_text``: the words outside repeated passages.

    Null texts have no words. Words are joined by single spaces.
    """
    passages = stored(repeated_passages(docs).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("passages")), "repeats")
    schema = StructType.fromDDL(f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, n_removed long, kept_text binary")
    fields = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, found in zip(*(c.to_pylist() for c in batch.columns)):
                words = spaced_words(text)
                removed = bytearray(len(words))
                for passage in found or ():
                    removed[passage["start"]:passage["end"]] = b"\1" * (min(passage["end"], len(words)) - min(passage["start"], len(words)))
                kept = b" ".join(w for w, gone in zip(words, removed) if not gone) if found else b" ".join(words)
                rows.append((doc_id, len(words), sum(removed), kept))
            columns = list(zip(*rows)) or [()] * len(fields)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, fields)], schema=fields)

    return id_and_text(docs).join(passages, "doc_id", "left").select("doc_id", "text", "passages").mapInArrow(run, schema)


def passage_removal(spark: SparkSession, path: str) -> DataFrame:
    """Words of every document that repeat earlier passages, and a hash of the others."""
    return without_repeats(documents(spark, path)).select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
