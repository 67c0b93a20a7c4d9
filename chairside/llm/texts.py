"""Words, hashes and per-document mapping shared by the corpus operators.

Texts travel to Python as UTF-8 bytes, one Arrow batch at a time, so a task never
holds more than a batch of whole texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

# Lower-cases A-Z and turns every ASCII character but letters and digits into a space.
_WORD_BYTES = bytes(ord(chr(b).lower()) if chr(b).isalnum() or b >= 0x80 else 0x20 for b in range(0x80)) + bytes(range(0x80, 0x100))
_LOWER_BYTES = bytes(range(0x100)).lower()

GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def plain_words(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased."""
    return text.translate(_WORD_BYTES).split() if text else []


def spaced_words(text: bytes | None, lower: bool = False) -> list[bytes]:
    """Runs of anything but space, tab, line feed, vertical tab, form feed and carriage return."""
    if not text:
        return []
    return (text.translate(_LOWER_BYTES) if lower else text).split()


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over their range; a bijection."""
    x = values ^ (values >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` words; of the whole sequence when it is shorter."""
    if not len(hashes):
        return hashes
    length = min(length, len(hashes))
    count = len(hashes) - length + 1
    total = np.full(count, length, np.uint64)
    for i in range(length):
        total = (total ^ hashes[i:i + count]) * GOLDEN
        total ^= total >> np.uint64(29)
    return mixed(total)


def map_texts(docs: DataFrame, columns: str, per_text: Callable[[bytes | None], tuple]) -> DataFrame:
    """``doc_id`` and, in ``columns``, what ``per_text`` returns for each document's text."""
    schema = StructType.fromDDL(f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {columns}")
    fields = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(zip(*(per_text(text.as_py()) for text in batch.column(1)))) or [()] * (len(fields) - 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(values, field.type) for values, field in zip(found, list(fields)[1:]))],
                schema=fields)

    return id_and_text(docs).mapInArrow(run, schema)


def id_and_text(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the text as UTF-8 bytes; other columns are left behind."""
    return docs.select("doc_id", F.col("text").cast("binary").alias("text"))


def documents(spark, path: str) -> DataFrame:
    """The table of documents below ``path``."""
    return spark.read.parquet(f"{path.rstrip('/')}/documents.parquet")
