"""Documents packed into as few training sequences of equal length as they fit in.

Texts become token ids, each followed by an end token. Only documents longer than a
sequence are cut. Pieces are dealt at random to groups of bounded size; each group is
packed on its own, largest piece first into the fullest sequence with room for it. Then
a local search works on the sequences that are not full: it moves a piece, or exchanges
one for one or two for one, whenever that raises the sum of squared fills, and so drains
the emptiest sequences until they are gone. A group wastes less than one sequence more
than a packing of all pieces at once, one of some thousands.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from chairside.llm.texts import documents, id_and_text
from chairside.sources.workspace import stored

#: Tokens of a sequence, and the token after each document.
LENGTH, END = 4096, 1
TOKENIZER = "word_bpe_49k.json"
#: Pieces that are packed together.
GROUP = 20_000
#: Bytes of text that are tokenized at once, and distinct words whose tokens a process remembers.
PORTION, WORDS = 4_000_000, 500_000


class WordTokens:
    """Token ids of texts, word by word.

    This holds for tokenizers whose tokens never cross white space, which they drop. Each
    distinct word is tokenized once and remembered, up to ``WORDS`` of them at a time.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.closes = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.closes[[i for token, i in self.tokenizer.get_vocab().items() if suffix and token.endswith(suffix)]] = True
        self.forget()

    def forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.ids, self.ends = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def __call__(self, texts: list[bytes | None]) -> list[np.ndarray]:
        """The ids of each text; a null text has none."""
        if len(self.known) > WORDS:
            self.forget()
        before, known = len(self.known), self.known
        words = [[known.setdefault(word, len(known)) for word in (text or b"").split()] for text in texts]
        new = [word.decode("utf-8", "replace") for word in islice(known, before, None)]
        if new:
            found = self._of_words(new)
            self.ids = np.concatenate([self.ids, *found])
            self.ends = np.append(self.ends, self.ends[-1] + np.cumsum([len(ids) for ids in found]))
        return [self._joined(np.array(own, np.int64)) for own in words]

    def _of_words(self, words: list[str]) -> list[np.ndarray]:
        """Ids of each word. Letters with closing marks are tokenized many at a time, which is faster."""
        cores = [word.rstrip(".,;:!?") for word in words]
        plain = [i for i, core in enumerate(cores) if core.isalpha()]
        found: list = [None] * len(words)
        for at in range(0, len(plain), 5000):
            parts = [plain[i:i + 100] for i in range(at, min(at + 5000, len(plain)), 100)]
            for part, encoding in zip(parts, self.tokenizer.encode_batch_fast(["\n".join(words[i] for i in part) for part in parts], add_special_tokens=False)):
                ids = np.array(encoding.ids, np.uint32)
                closed = np.flatnonzero(self.closes[ids])
                last = np.cumsum([1 + (words[i] != cores[i]) for i in part])  # letters close once, and marks after them once
                if len(closed) == last[-1]:
                    for i, own in zip(part, np.split(ids, closed[last - 1][:-1] + 1)):
                        found[i] = own
        rest = [i for i, ids in enumerate(found) if ids is None]
        for at in range(0, len(rest), 5000):
            part = rest[at:at + 5000]
            for i, encoding in zip(part, self.tokenizer.encode_batch_fast([words[i] for i in part], add_special_tokens=False)):
                found[i] = np.array(encoding.ids, np.uint32)
        return found

    def _joined(self, words: np.ndarray) -> np.ndarray:
        starts, sizes = self.ends[words], self.ends[words + 1] - self.ends[words]
        shift = starts - np.cumsum(sizes) + sizes
        return self.ids[np.repeat(shift, sizes) + np.arange(sizes.sum())]


@lru_cache(maxsize=1)
def word_tokens(path: str) -> WordTokens:
    """One for each process and file, so that later tasks know the words of earlier ones."""
    return WordTokens(path)


def _portions(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Parts of a batch of ids and texts, of about ``PORTION`` bytes or one text each."""
    sizes = np.cumsum([len(text.as_buffer() or b"") if text.is_valid else 0 for text in batch.column(1)])
    start = 0
    while start < batch.num_rows:
        done = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, done + PORTION)))
        yield batch.slice(start, end - start)
        start = end


def document_pieces(docs: DataFrame, tokenizer: str, length: int = LENGTH, end: int = END) -> DataFrame:
    """``doc_id``, ``piece`` (from 0), ``start``, ``length`` and ``ids`` (32 bits each, lowest byte first).

    A document's tokens and its ``end`` token are cut every ``length`` tokens. An empty or
    null text is one piece with the end token alone. ``tokenizer`` names a file that all
    machines can read.
    """
    schema = StructType.fromDDL(f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, piece int, start long, length long, ids binary")
    fields = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = word_tokens(tokenizer)
        for batch in batches:
            for part in _portions(batch):
                rows = []
                for row, ids in enumerate(tokens(part.column(1).to_pylist())):
                    ids = np.append(ids, np.uint32(end)).astype("<u4")
                    rows += [(row, piece, start, min(length, len(ids) - start), ids[start:start + length].tobytes())
                             for piece, start in enumerate(range(0, len(ids), length))]
                row, *columns = zip(*rows)
                yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(row)), *(pa.array(c, f.type) for c, f in zip(columns, list(fields)[1:]))],
                                                 schema=fields)

    return id_and_text(docs).mapInArrow(run, schema)


def best_fit(sizes: np.ndarray, length: int) -> list[list[int]]:
    """Pieces of each sequence: the largest first, each into the fullest sequence with room for it."""
    packed: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(length)]
    rooms = 0  # bit r is set if a sequence with room for r tokens is open
    for piece in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[piece])
        enough = rooms >> size
        if enough:
            room = size + (enough & -enough).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, at = length, len(packed)
            packed.append([])
        packed[at].append(piece)
        if room > size:
            by_room[room - size].append(at)
            rooms |= 1 << (room - size)
    return packed


def _best_exchange(giver: int, size: np.ndarray, owner: np.ndarray, fill: np.ndarray, length: int) -> tuple | None:
    """Pieces to give, the sequence to take them and the piece it returns, or None if nothing raises the squares."""
    own = np.flatnonzero(owner == giver)
    own = own[np.unique(size[own], return_index=True)[1]].tolist()
    others = np.flatnonzero((owner != giver) & (fill[owner] < length))
    takers = np.flatnonzero((fill > 0) & (fill < length))
    takers = takers[takers != giver]
    # A taker returns one of its pieces, or none.
    taker = np.append(owner[others], takers)
    returned = np.append(size[others], np.zeros(len(takers), np.int64))
    best, found = 0, None
    for given in [(piece,) for piece in own] + list(combinations(own, 2)):
        gain = size[list(given)].sum() - returned
        rise = np.where((gain > 0) & (gain <= length - fill[taker]), gain * (fill[taker] + gain - fill[giver]), 0)
        at = int(rise.argmax()) if len(rise) else 0
        if len(rise) and rise[at] > best:
            best, found = rise[at], (given, int(taker[at]), int(others[at]) if at < len(others) else None)
    return found


def drained(packed: list[list[int]], sizes: np.ndarray, length: int) -> list[list[int]]:
    """The same pieces in fewer sequences, where exchanges between those that aren't full can empty some."""
    fills = np.array([sizes[own].sum() for own in packed])
    spare = len(packed) - -(-int(sizes.sum()) // length)
    open_ = np.flatnonzero(fills < length)
    if spare <= 0 or len(open_) < 2:
        return packed
    pieces = np.concatenate([packed[i] for i in open_]).astype(np.int64)
    owner = np.repeat(np.arange(len(open_)), [len(packed[i]) for i in open_])
    size, fill, gone = sizes[pieces], fills[open_].copy(), -1
    while gone and spare:
        gone = 0
        for giver in np.argsort(fill, kind="stable").tolist():
            while 0 < fill[giver] < length and spare and (found := _best_exchange(giver, size, owner, fill, length)):
                given, taker, back = found
                gain = size[list(given)].sum() - (size[back] if back is not None else 0)
                owner[list(given)] = taker
                if back is not None:
                    owner[back] = giver
                fill[taker] += gain
                fill[giver] -= gain
                if not fill[giver]:
                    gone, spare = gone + 1, spare - 1
    order = np.argsort(owner, kind="stable")
    again = np.split(pieces[order], np.cumsum(np.bincount(owner, minlength=len(fill)))[:-1])
    return [own for own, whole in zip(packed, fills == length) if whole] + [own.tolist() for own in again if len(own)]


def pack_documents(docs: DataFrame, tokenizer: str, length: int = LENGTH, end: int = END, ids: bool = False) -> DataFrame:
    """Each piece of each document with its ``sequence_id`` and its ``offset`` there.

    Returns ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``, and the token
    ids themselves if asked for. Every row is packed on its own, whatever its ``doc_id``.
    """
    pieces = document_pieces(docs, tokenizer, length, end).withColumn("ids_crc32", F.crc32("ids")).withColumn("_key", F.monotonically_increasing_id())
    pieces = stored(pieces if ids else pieces.drop("ids"), "pieces")
    groups = pieces.count() // GROUP + 1

    def pack(table: pa.Table) -> pa.Table:
        group, sizes = table.column("group")[0].as_py(), table.column("length").to_numpy()
        packed = drained(best_fit(sizes, length), sizes, length)
        order = np.concatenate(packed)
        sequence = np.repeat(np.arange(len(packed)), [len(own) for own in packed])
        before = np.cumsum(sizes[order]) - sizes[order]
        first = np.append(True, sequence[1:] != sequence[:-1])
        return pa.table({"_key": table.column("_key").take(pa.array(order)), "sequence_id": group * 2**32 + sequence,
                         "offset": before - before[first][sequence]})

    # Sorted by key, a group packs alike whenever it is packed again.
    places = (pieces.select(F.pmod(F.xxhash64("_key"), F.lit(groups)).alias("group"), "_key", "length")
              .groupBy("group").applyInArrow(lambda table: pack(table.sort_by("_key")), "_key long, sequence_id long, offset long"))
    return pieces.join(places, "_key").drop("_key")


def sequences(docs: DataFrame, tokenizer: str, length: int = LENGTH, end: int = END) -> DataFrame:
    """``sequence_id`` and its token ``ids`` (32 bits each, lowest byte first), ready for training."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda ids, part: F.concat(ids, part.ids))
    return pack_documents(docs, tokenizer, length, end, ids=True).groupBy("sequence_id").agg(joined.alias("ids"))


def packed_documents(spark: SparkSession, path: str, tokenizer: str | None = None) -> DataFrame:
    """All documents below ``path``, packed; by default with a tokenizer from the folder ``$TOKENIZER_DIR``."""
    return pack_documents(documents(spark, path), tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
