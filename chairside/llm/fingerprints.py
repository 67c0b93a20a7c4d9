"""Fingerprints of whole texts that tell how much of one text another contains.

A fingerprint keeps every hash of five words in a row that lies below a fixed fraction
of all hashes, so long texts keep more, and a short text can be compared with a long
one: both are cut at the same threshold. The smallest hashes are kept in any case, for
texts that would else keep next to none. Fingerprints of parts merge into the whole's.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chairside.llm.texts import documents, id_and_text, plain_words, shingle_hashes, word_hashes

#: Words in a row that are hashed together.
SHINGLE = 5
#: Hashes below this are all kept: an eighth.
THRESHOLD = np.uint64(2**61)
#: So many of the smallest hashes are kept in any case.
LEAST = 32
#: Documents whose neighbours are found in one task.
GROUP = 20_000


def _kept(hashes: np.ndarray) -> np.ndarray:
    hashes = np.unique(hashes)
    return hashes[:max(LEAST, int(np.searchsorted(hashes, THRESHOLD)))]


def _packed(hashes: np.ndarray) -> str:
    return base64.b64encode(hashes.astype("<u8").tobytes()).decode()


def _unpacked(fingerprint: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(fingerprint), "<u8")


def fingerprint(text: bytes | None) -> str:
    """The fingerprint of a text; equal texts have equal ones, texts without words the empty one."""
    return _packed(_kept(shingle_hashes(word_hashes(plain_words(text)), SHINGLE)))


def merged(fingerprints: list[str]) -> str:
    """The fingerprint of all texts together, as if no words in a row crossed from one to the next."""
    return _packed(_kept(np.concatenate([_unpacked(f) for f in fingerprints])))


def likeness(one: str, other: str) -> float:
    """About which share of the smaller text's word runs the other has, too; 1 if both have none."""
    a, b = _unpacked(one), _unpacked(other)
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    # A fingerprint is complete up to the threshold, or its last hash if that is larger, or altogether.
    upto = min(np.uint64(2**64 - 1) if len(x) < LEAST else max(x[-1], THRESHOLD) for x in (a, b))
    a, b = a[a <= upto], b[b <= upto]
    return len(np.intersect1d(a, b, True)) / max(1, min(len(a), len(b)))


def with_next(docs: DataFrame, group: int = GROUP) -> DataFrame:
    """``docs`` (``doc_id`` and text bytes) laid out so that the next smaller id follows.

    Each partition holds whole groups of neighbouring ids in descending order. A group
    ends with a copy, marked ``peek``, of the document that comes after it; after the
    smallest id come rows without one, then the largest. The driver only holds two numbers for each group.
    """
    n = docs.count() // group + 1
    bounds = docs.agg(F.percentile_approx("doc_id", [i / n for i in range(n + 1)], 10 * n + 1000)).first()[0] or []
    bounds = np.unique(np.array(bounds[1:-1], np.int64))
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def dealt(make):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids = batch.column(0).fill_null(-2**63).to_numpy(zero_copy_only=False)
                yield from make(batch, ids, np.searchsorted(bounds, ids, "right"))
        return run

    def tops(batch, ids, groups):
        yield pa.RecordBatch.from_arrays([pa.array(groups, pa.int32()), pa.array(ids, pa.int64())], names=["own", "id"])

    top = dict(docs.select("doc_id").mapInArrow(dealt(tops), "own int, id long").groupBy("own").agg(F.max("id")).collect())
    order = sorted(top)
    before = dict(zip(order, [*order[1:], *order[:1]]))  # the group that a group's largest document comes after

    schema = StructType.fromDDL(f"doc_id {id_type}, text binary, own int, peek boolean")
    fields = to_arrow_schema(schema)

    def copies(batch, ids, groups):
        first = np.array([top[g] == i for g, i in zip(groups.tolist(), ids.tolist())], bool)
        for rows, own, peek in ((batch, groups, False), (batch.filter(pa.array(first)), [before[g] for g in groups[first].tolist()], True)):
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(own, pa.int32()), pa.array([peek] * rows.num_rows)], schema=fields)

    return docs.mapInArrow(dealt(copies), schema).repartition("own").sortWithinPartitions("own", "peek", F.desc("doc_id"), "text")


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of each text and of an edit of it, and how alike they and the next text's are.

    The edit replaces the last half of the text's characters by as many from the start
    of the next document's, in descending ``doc_id``. Null texts count as empty. Rows of
    one ``doc_id`` follow each other in the order of their texts.
    """
    schema = StructType.fromDDL(f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_chars long, edited_sha256 string, "
                                "fingerprint string, edited_fingerprint string, near_edited double, near_next double")
    fields = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = []
            for doc_id, text, own, peek in zip(*(c.to_pylist() for c in batch.columns)):
                chars, print_ = (text or b"").decode("utf-8", "replace"), fingerprint(text)
                if held and held[0] == own:
                    _, before, kept, its = held
                    half = len(kept) // 2
                    edited = (kept[:len(kept) - half] + chars[:half]).encode()
                    new = fingerprint(edited)
                    rows.append((before, len(kept), hashlib.sha256(edited).hexdigest(), its, new, likeness(its, new), likeness(its, print_)))
                held = None if peek else (own, doc_id, chars, print_)
            columns = list(zip(*rows)) or [()] * len(fields)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, fields)], schema=fields)

    return with_next(id_and_text(docs)).mapInArrow(run, schema)


def document_fingerprints(spark: SparkSession, path: str) -> DataFrame:
    """Fingerprints of every document and of an edit of it, with their likeness."""
    return fingerprint_edits(documents(spark, path))
