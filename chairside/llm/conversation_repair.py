"""Conversations repaired at the least cost: an optional system turn, then user and assistant in turn.

Turns may be kept, given to the other speaker or deleted, and empty ones inserted. A
conversation's turns are put in order over all machines and cut into blocks, so that one of
any length is shared out. Each block knows from costs after it, found from the end on, which
edits are cheapest. Among these, edits are ranked by the letters of the audit that begins
with them: first by one letter, then, following pointers of doubled length, by two, four and
so on. The ranks choose where a block's audit begins and the pointers spell it out. Last,
each conversation is read once, in order, and only its current turn is held.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chairside.sources.workspace import stored

#: Turns of a block; a power of two.
BLOCK = 4096
#: What has been said: nothing, a system turn, a user turn, an assistant turn; and what follows each when it is put right.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = np.array([USER, USER, ASSISTANT, USER])
NAMES = {USER: "user", ASSISTANT: "assistant"}
#: Edits in the order of their letters, and what they cost.
DELETE, INSERT, KEEP, REROLE = range(4)
LETTERS = "DIKR"
COSTS = {DELETE: 4, INSERT: 3, KEEP: 0, REROLE: 3}
#: A turn that stays although its end is missing costs more.
CUT_OFF = 3
#: Faults of a turn, the first that holds.
SOUND, TRUNCATED, BLANK, DUPLICATE = range(4)
#: First letters of roles; all others count as one more.
INITIALS = "sua"

_SPACE = " \t\n\x0b\f\r"
_NEVER = 2**40


def _edits() -> tuple[np.ndarray, np.ndarray]:
    """Cost of each edit, and what has been said after it, by kind of turn (initial and fault) and what was said before."""
    cost, to = np.full((16, 4, 4), _NEVER), np.zeros((16, 4, 4), np.int64)
    for kind in range(16):
        initial, fault = divmod(kind, 4)
        extra = CUT_OFF if fault == TRUNCATED else 0
        for said in range(4):
            cost[kind, said, DELETE], to[kind, said, DELETE] = COSTS[DELETE], said
            cost[kind, said, INSERT], to[kind, said, INSERT] = COSTS[INSERT], FOLLOWS[said]
            if fault in (BLANK, DUPLICATE):
                continue
            cost[kind, said, REROLE], to[kind, said, REROLE] = COSTS[REROLE] + extra, FOLLOWS[said]
            own = initial + 1
            if own == FOLLOWS[said] or (own, said) == (SYSTEM, START):
                cost[kind, said, KEEP], to[kind, said, KEEP] = COSTS[KEEP] + extra, own
    return cost, to


_COST, _TO = _edits()
_ROW_EDITS = [DELETE, KEEP, REROLE]


def _with_inserts(costs: np.ndarray) -> np.ndarray:
    for _ in range(2):
        costs = np.minimum(costs, COSTS[INSERT] + costs[:, FOLLOWS])
    return costs


#: What it costs to end a conversation: it may be empty, or end with the assistant.
_END = _with_inserts(np.array([[0, _NEVER, _NEVER, 0]]))[0]


def costs_to_go(kinds: np.ndarray, sizes: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Least cost from before each turn on, by what was said, for blocks of ``sizes`` turns with costs ``after`` them."""
    costs = np.empty((kinds.shape[1] + 1, len(kinds), 4), np.int64)
    costs[-1] = after
    rows = np.arange(len(kinds))[:, None, None]
    for i in range(kinds.shape[1] - 1, -1, -1):
        cost, to = (table[kinds[:, i]][:, :, _ROW_EDITS] for table in (_COST, _TO))
        costs[i] = np.where((i < sizes)[:, None], _with_inserts((cost + costs[i + 1][rows, to]).min(axis=2)), after)
    return costs.transpose(1, 0, 2)


def least_audits(kinds: np.ndarray, sizes: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, list[list[str]]]:
    """What has been said after each block, and its cheapest, then least audit, for each thing said before it."""
    costs = costs_to_go(kinds, sizes, after)
    blocks, places = costs.shape[:2]
    block, place, said, edit = np.nonzero(np.ones((blocks, places - 1, 4, 4), bool) & (np.arange(places - 1) < sizes[:, None])[:, :, None, None])
    kind = kinds[block, place]
    to, then = _TO[kind, said, edit], place + (edit != INSERT)
    best = _COST[kind, said, edit] + costs[block, then, to] == costs[block, place, said]
    block, place, said, edit, to, then = (x[best] for x in (block, place, said, edit, to, then))
    # Edits of one node have different letters and come in their order, so the first begins the node's least audit.
    node = (block * places + place) * 4 + said
    first = np.full(blocks * places * 4, len(node))
    first[node[::-1]] = np.arange(len(node))[::-1]
    nothing = len(node)
    pointer = np.append(np.where(then < sizes[block], first[(block * places + then) * 4 + to], nothing), nothing)
    rank, pointers = np.append(edit + 1, 0), [pointer]
    while (pointer != nothing).any():
        rank = np.unique(rank * (nothing + 2) + rank[pointer], return_inverse=True)[1]
        pointer = pointer[pointer]
        pointers.append(pointer)
    # The edit with the least rank begins the audit, and pointers of every length lead on.
    by_rank = np.argsort(rank[:-1], kind="stable")[::-1]
    least = np.zeros(blocks * places * 4, np.int64)
    least[node[by_rank]] = by_rank
    path = least[(np.arange(blocks)[:, None] * places * 4 + np.arange(4)).ravel()][:, None]
    for pointer in pointers[:-1]:
        path = np.concatenate([path, pointer[path]], axis=1)
    lengths = (path != nothing).sum(axis=1)
    last = path[np.arange(len(path)), lengths - 1]
    letters = np.append(np.frombuffer(LETTERS.encode(), np.uint8)[edit], 0).astype(np.uint8)[path]
    audits = [row[:length].tobytes().decode() for row, length in zip(letters, lengths)]
    return to[last].reshape(-1, 4), [audits[i:i + 4] for i in range(0, len(audits), 4)]


def _alike(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Row numbers, turns' kinds and sizes of blocks of about the same size."""
    ends, flat = column.offsets.to_numpy(), column.values.to_numpy()
    sizes = np.diff(ends)
    for power in np.unique(np.ceil(np.log2(sizes))):
        rows = np.flatnonzero(np.ceil(np.log2(sizes)) == power)
        for own in np.array_split(rows, -(-int(sizes[rows].sum()) // (64 * BLOCK))):
            at = np.minimum(np.arange(sizes[own].max()), sizes[own][:, None] - 1)
            yield own, flat[ends[:-1][own][:, None] + at], sizes[own]


def _ordered(turns: DataFrame) -> DataFrame:
    """``turns`` with ``place``, their order in the whole table, and ``initial``, ``fault`` (but for duplicates) and ``said``."""
    role, text = (F.coalesce(name, F.lit(" ")) for name in ("role", "text"))
    last = F.right(F.rtrim("text", F.lit(_SPACE)), F.lit(1))
    # Rows alike in all else may be spread over several tasks by their number.
    order = ["conv_id", "turn", "role", F.left("text", F.lit(100)), "_row"]
    rows = turns.select("conv_id", F.col("turn").alias("turn"), role.alias("role"), text.alias("text"), F.monotonically_increasing_id().alias("_row"))
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return stored(rows.select(
        "conv_id", "turn", "role", "text", F.monotonically_increasing_id().alias("place"),
        (F.array_position(F.array(*map(F.lit, INITIALS)), F.left("role", F.lit(1))) - 1).alias("initial"), F.md5(F.concat_ws("\n", F.length("role"), "role", "text")).alias("said"),
        F.when(last == "", BLANK).when(F.instr(F.lit(".!?"), last) == 0, TRUNCATED).otherwise(SOUND).alias("fault")), "ordered-turns")


def _blocks(rows: DataFrame) -> DataFrame:
    """``conv_id``, ``block`` and its turns' ``kinds``, with duplicates marked."""
    first = rows.groupBy("conv_id", "said").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    fault = F.when(F.col("first").isNull() & (F.col("fault") != BLANK), DUPLICATE).otherwise(F.col("fault"))
    initial = F.when(F.col("initial") < 0, len(INITIALS)).otherwise(F.col("initial"))
    return (rows.select("conv_id", "place", "initial", "fault").join(first, "place", "left")
            .groupBy("conv_id", _block()).agg(F.array_sort(F.collect_list(F.struct("place", (initial * 4 + fault).cast("int").alias("kind")))).alias("kinds"))
            .withColumn("kinds", F.col("kinds.kind")))


def _block() -> Column:
    return F.expr(f"place div {BLOCK}").alias("block")


def _mapped(frame: DataFrame, new: str, per_batch) -> DataFrame:
    """``frame`` with the columns ``new``, which ``per_batch`` returns as lists."""
    schema = StructType(frame.schema.fields + StructType.fromDDL(new).fields)
    fields = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state: dict = {}
        for batch in batches:
            if batch.num_rows:
                added = per_batch(batch, state)
                yield pa.RecordBatch.from_arrays([*batch.columns, *(pa.array(c, f.type) for c, f in zip(added, list(fields)[batch.num_columns:]))], schema=fields)

    return frame.mapInArrow(run, schema)


def _crossing_costs(batch: pa.RecordBatch, _state: dict) -> list:
    """What it costs to cross each block from each thing said before to each said after."""
    found = [None] * batch.num_rows
    for rows, kinds, sizes in _alike(batch.column("kinds")):
        ends = np.tile(np.where(np.eye(4, dtype=bool), 0, _NEVER), (len(rows), 1))
        costs = costs_to_go(np.repeat(kinds, 4, axis=0), np.repeat(sizes, 4), ends)[:, 0].reshape(-1, 4, 4).transpose(0, 2, 1)
        for row, own in zip(rows.tolist(), costs):
            found[row] = own.ravel().tolist()
    return [found]


def _costs_after(batch: pa.RecordBatch, state: dict) -> list:
    """Costs after each block; a conversation's blocks come from its last to its first."""
    found = []
    for conv_id, crossing in zip(batch.column("conv_id").to_pylist(), batch.column("crossing").to_pylist()):
        if not state or state["conv_id"] != conv_id:
            state.update(conv_id=conv_id, after=_END)
        found.append(state["after"].tolist())
        state["after"] = (np.array(crossing).reshape(4, 4) + state["after"]).min(axis=1)
    return [found]


def _audits(batch: pa.RecordBatch, _state: dict) -> list:
    ends, audits = [None] * batch.num_rows, [None] * batch.num_rows
    after = np.array(batch.column("after").to_pylist())
    for rows, kinds, sizes in _alike(batch.column("kinds")):
        for row, end, audit in zip(rows.tolist(), *least_audits(kinds, sizes, after[rows])):
            ends[row], audits[row] = end.tolist(), audit
    return [ends, audits]


class _Reader:
    """One conversation while its blocks and turns come by in order."""

    def __init__(self, conv_id):
        self.conv_id, self.said, self.audit, self.letters = conv_id, START, [], iter(())
        self.first = self.last = self.initial = None
        self.turns = self.illegal = self.cost = 0
        self.faults = np.zeros(4, np.int64)
        self.lines, self.hash = 0, hashlib.sha256()

    def open_block(self, kinds: list[int], ends: list[int], audits: list[str]) -> None:
        initials = [*([] if self.initial is None else [self.initial]), *(kind // 4 for kind in kinds)]
        legal = {(0, 1), (1, 2), (2, 1)}  # system and user, user and assistant, assistant and user
        self.illegal += sum(pair not in legal for pair in zip(initials, initials[1:]))
        self.initial = initials[-1]
        self.faults += np.bincount(np.array(kinds) % 4, minlength=4)
        self.letters, self.kinds = iter(audits[self.said]), iter(kinds)
        self.audit.append(audits[self.said])
        self.end = ends[self.said]

    def line(self, role: str, text: str) -> tuple[str, str]:
        self.hash.update(("\n" * bool(self.lines) + f"{role}:{text}").encode())
        self.lines += 1
        return role, text

    def insert(self) -> tuple[str, str]:
        self.said = int(FOLLOWS[self.said])
        self.cost += COSTS[INSERT]
        return self.line(NAMES[self.said], "")

    def turn(self, turn: int | None, role: str, text: str) -> Iterator[tuple[str, str]]:
        """The repaired turns that take the place of this one."""
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.turns = turn, self.turns + 1
        while (letter := next(self.letters)) == "I":
            yield self.insert()
        edit, kind = LETTERS.index(letter), next(self.kinds)
        self.cost += int(_COST[kind, self.said, edit])
        self.said = int(_TO[kind, self.said, edit])
        if edit != DELETE:
            yield self.line(NAMES[self.said] if edit == REROLE else role, text)

    def close(self) -> Iterator[tuple[str, str]]:
        """Turns missing at the end."""
        while self.said in (SYSTEM, USER):
            self.audit.append("I")
            yield self.insert()

    def report(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return (self.conv_id, gaps, *(int(self.faults[fault]) for fault in (BLANK, DUPLICATE, TRUNCATED)),
                self.illegal, self.cost, "".join(self.audit), self.hash.hexdigest())


def _read(turns: DataFrame, conversations: DataFrame | None, columns: str, per_turn: bool) -> DataFrame:
    rows = _ordered(turns)
    blocks = _mapped(_blocks(rows), "crossing array<long>", _crossing_costs)
    blocks = _mapped(blocks.repartition("conv_id").sortWithinPartitions("conv_id", F.desc("block")), "after array<long>", _costs_after)
    blocks = _mapped(blocks.select("conv_id", "block", "kinds", "after").repartition("conv_id", "block"), "ends array<int>, audits array<string>", _audits)
    parts = (rows.select("conv_id", _block(), "place", "turn", "role", "text")
             .unionByName(blocks.select("conv_id", "block", "kinds", "ends", "audits"), True))
    if conversations is not None:
        parts = parts.unionByName(conversations.select("conv_id").distinct(), True)
    schema = StructType.fromDDL(f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, {columns}")
    fields = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, found = None, []

        def note(lines: Iterator[tuple[str, str]]) -> None:
            for line in lines:
                if per_turn:
                    found.append((reader.conv_id, reader.lines - 1, *line))

        def finish() -> None:
            note(reader.close())
            if not per_turn:
                found.append(reader.report())

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(list(zip(*rows)) or [()] * len(fields), fields)], schema=fields)

        for batch in batches:
            for conv_id, block, place, turn, role, text, kinds, ends, audits in zip(*(c.to_pylist() for c in batch.columns)):
                if reader is None or reader.conv_id != conv_id:
                    if reader is not None:
                        finish()
                    reader = _Reader(conv_id)
                if place is not None:
                    note(reader.turn(turn, role, text))
                elif block is not None:
                    reader.open_block(kinds, ends, audits)
            yield batch_of(found)
            found = []
        if reader is not None:
            finish()
            yield batch_of(found)

    # A conversation's own mark comes first, then each block before its turns.
    return (parts.select("conv_id", "block", "place", "turn", "role", "text", "kinds", "ends", "audits")
            .repartition("conv_id").sortWithinPartitions("conv_id", "block", "place").mapInArrow(run, schema))


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """What is wrong with each conversation, and the cheapest repair.

    ``turns`` have ``conv_id, turn, role, text``. Turns of one number come in the order of
    role and text, those without a number first; a missing role or text counts as one space.
    Rows without a ``conv_id`` are one conversation. Counts are of the turns as they came:
    ``gaps`` in the numbers, each turn's first fault (``blank``, a ``duplicate`` of an
    earlier role and text, ``truncated`` before its end) and ``illegal`` neighbours. The
    ``audit`` has a letter for each edit: D, I, K and R for deleted, inserted, kept and given
    to another speaker; of equally cheap ones it is the least. ``repaired_sha256`` is of the
    repaired ``role:text`` lines. Each ``conv_id`` of ``conversations`` is reported, also
    those without turns.
    """
    return _read(turns, conversations, "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string", False)


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id``, ``turn`` from 0, ``role`` and ``text``."""
    return _read(turns, None, "turn long, role string, text string", True)
