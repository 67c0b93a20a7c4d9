"""Text that repeats itself at once: runs of a phrase three times in a row and more.

A run is a stretch of words that equals itself some words further on, its period. Short
periods are found by comparing the text with itself at each such distance, at sparse
places that every long enough run covers. For longer ones, each scale hashes as many
words in a row as its longest period and picks the smallest hash of every window: within
a run, the choice repeats at the period's distance. Equal neighbours among the chosen
places are seeds, which are extended word by word to the whole run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chairside.llm.texts import GOLDEN, id_and_text, mixed, spaced_words, word_hashes

#: A run has at least so many words, and so many periods.
WORDS, PERIODS = 24, 3
#: Periods up to this are compared directly.
SHORT = 16
#: Words of short texts that are searched together.
PORTION = 200_000

_PLACE = np.uint64(2**20 - 1)  # low bits of a hash that tell places in a window apart


def _same_upto(words: np.ndarray, start: int, lag: int, step: int) -> int:
    """How many words from ``start`` on, forwards or backwards, equal those ``lag`` further on."""
    most = len(words) - lag - start if step > 0 else start + 1
    done, size = 0, 64
    while done < most:
        size = min(2 * size, most - done)
        at = slice(start + done, start + done + size) if step > 0 else slice(start - done - size + 1, start - done + 1)
        same = (words[at] == words[at.start + lag:at.stop + lag])[::step]
        if not same.all():
            return done + int(same.argmin())
        done += size
    return done


def _short_lags(words: np.ndarray) -> Iterator[tuple[int, int]]:
    """``place, lag`` of at least one seed in every run of a short period, by lag and place."""
    for lag in range(1, min(SHORT, len(words) - 1) + 1):
        # A run's words equal later ones at so many places in a row; four of these are looked at.
        step = (max(WORDS, PERIODS * lag) - lag) // 4
        same = words[:-lag:step] == words[lag::step]
        four = np.flatnonzero(same[:-3] & same[1:-2] & same[2:-1] & same[3:])
        yield from ((place * step, lag) for place in four.tolist())


def _window_minima(values: np.ndarray, size: int) -> np.ndarray:
    """Places of the smallest value of each window of ``size``, each place once."""
    places = np.arange(len(values), dtype=np.uint64)
    low, have = (values & ~_PLACE) | (places & _PLACE), 1
    while have < size:
        step = min(have, size - have)
        low, have = np.minimum(low[:-step], low[step:]), have + step
    low = low[np.append(True, low[1:] != low[:-1])[:len(low)]], np.flatnonzero(np.append(True, low[1:] != low[:-1])[:len(low)])
    chosen = low[1] + ((low[0] - low[1].astype(np.uint64)) & _PLACE).astype(np.int64)
    return np.unique(chosen)


def _long_lags(words: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    """As before, for longer periods; texts of ``sizes`` words follow each other, the longest first."""
    powers = np.full(len(words), GOLDEN)
    powers[:1] = 1
    powers = np.cumprod(powers)
    inverses = np.full(len(words), np.uint64(pow(int(GOLDEN), -1, 2**64)))
    inverses[:1] = 1
    inverses = np.cumprod(inverses)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers)])
    shortest, ends = SHORT + 1, np.cumsum(sizes)
    while (long := int((sizes > PERIODS * shortest).sum())):  # each text has a mark of its own at the end
        longest = shortest * 4 // 3
        upto = int(ends[long - 1])
        # Hashes of ``longest`` words: within a run, equal ones are whole periods apart.
        hashes = mixed((sums[longest:upto + 1] - sums[:upto + 1 - longest]) * inverses[:upto + 1 - longest])
        # A window and the one a period later both fit in a run of three periods.
        places = _window_minima(hashes, PERIODS * shortest - shortest - longest + 1)
        order = np.argsort(hashes[places], kind="stable")
        places, values = places[order], hashes[places[order]]
        lags = np.diff(places)
        seeds = (values[1:] == values[:-1]) & (lags >= shortest) & (lags <= longest)
        places, lags = places[:-1][seeds], lags[seeds]
        order = np.lexsort((places, lags))
        yield from zip(places[order].tolist(), lags[order].tolist())
        shortest = longest + 1


def _runs(words: np.ndarray, sizes: np.ndarray) -> list[tuple[int, int, int]]:
    """``start, length, period`` of all runs in texts that follow each other, the longest first."""
    found: dict[tuple[int, int], int] = {}
    for seeds in (_short_lags(words), _long_lags(words, sizes)):
        last, end = 0, 0
        for place, lag in seeds:
            if lag == last and place < end:
                continue  # in the stretch that was found last
            start = place + 1 - _same_upto(words, place, lag, -1)
            length = place - start + _same_upto(words, place, lag, 1) + lag
            last, end = lag, start + length - lag
            if length >= max(WORDS, PERIODS * lag):
                # The smallest period counts; its multiples lead to the same stretch.
                found[start, length] = min(lag, found.get((start, length), lag))
    return sorted((start, length, period) for (start, length), period in found.items())


def runs_of(texts: list[np.ndarray]) -> list[list[tuple[int, int, int]]]:
    """``start, length, period`` of all runs in each text, given as its words' hashes."""
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    # A mark that occurs once follows each text, so that no run goes on in the next.
    marks = mixed(np.arange(1, len(texts) + 1, dtype=np.uint64) * GOLDEN)
    sizes = np.array([len(texts[i]) + 1 for i in order])
    words = np.concatenate([part for k, i in enumerate(order) for part in (texts[i], marks[k:k + 1])])
    starts = np.cumsum(sizes) - sizes
    found: list[list] = [[] for _ in texts]
    for start, length, period in _runs(words, sizes):
        k = int(np.searchsorted(starts, start, "right")) - 1
        found[order[k]].append((start - int(starts[k]), length, period))
    return [sorted(own, key=lambda run: (run[0], run[2])) for own in found]


def _portions(texts: list[list[bytes]]) -> Iterator[range]:
    start, size = 0, 0
    for i, words in enumerate(texts):
        size += len(words)
        if size >= PORTION or i + 1 == len(texts):
            yield range(start, i + 1)
            start, size = i + 1, 0


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, the document's ``runs``, its ``strongest`` one and its ``collapsed`` text.

    Runs have ``start`` (a word's number from 0), ``length`` and ``period``; they are as long
    as they can be and come by start, then period. The strongest has most periods; of equal
    ones, the first with the shortest period. It is null without runs. The collapsed text
    keeps each run's first period and all words outside of runs, joined by single spaces.
    A null text has no words. Every row is answered on its own.
    """
    run_type = "struct<start: long, length: long, period: long>"
    schema = StructType.fromDDL(f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, runs array<{run_type}>, strongest {run_type}, collapsed binary")
    fields = to_arrow_schema(schema)
    named = lambda run: dict(zip(("start", "length", "period"), run))

    def answer(words: list[bytes], runs: list[tuple[int, int, int]]) -> tuple:
        dropped = np.zeros(len(words), bool)
        best = None
        for run in runs:
            start, length, period = run
            dropped[start + period:start + length] = True
            if best is None or length * best[2] > best[1] * period:
                best = run
        kept = words if best is None else [words[i] for i in np.flatnonzero(~dropped).tolist()]
        return [named(run) for run in runs], best and named(best), b" ".join(kept)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [spaced_words(text.as_py()) for text in batch.column(1)]
            for portion in _portions(texts):
                own = [texts[i] for i in portion]
                columns = zip(*map(answer, own, runs_of([word_hashes(words) for words in own])))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(portion.start, len(own)), *(pa.array(c, f.type) for c, f in zip(columns, list(fields)[1:]))],
                                                 schema=fields)

    return id_and_text(docs).mapInArrow(search, schema)


def run_digests(docs: DataFrame) -> DataFrame:
    """Each document's number of runs, its strongest one, and hashes of all runs and of the collapsed text."""
    line = lambda run: F.concat_ws(",", *(run[name].cast("string") for name in ("start", "length", "period")))
    best = F.col("strongest")
    return periodic_runs(docs).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), best.start.alias("start"), best.length.alias("length"), best.period.alias("period"),
        F.expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", lambda run: F.concat(line(run), F.lit("\n"))), "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
