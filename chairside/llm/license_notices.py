"""Short license notices in whole texts, found even when misspelled.

A notice with at most k edits, cut into k + 1 pieces, keeps one piece unchanged. So
each piece is searched for exactly, and only around its occurrences does the regex
library match the notice with bounded errors. A notice's leading words of three
letters or fewer must match exactly: one edit turns "mit" into "it".

Both run on a text's words, lower-cased and joined by single spaces, and matches
begin and end at words, so punctuation and line breaks inside a notice don't matter.
"""

from __future__ import annotations

import re
from bisect import bisect
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside.llm.texts import documents, map_texts, plain_words

_WORD = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")
_COLUMNS = ("n_words long, notices array<struct<label:string,notice:string,start:int,end:int,"
            "first_word:int,errors:int>>")


@dataclass(frozen=True)
class Notice:
    """A notice's words in lower case, its license and the number of edits it may have."""

    text: str
    label: str
    errors: int = 0

    @cached_property
    def fixed(self) -> str:
        """The leading short words, which must match exactly."""
        return re.match(r"(?:\w{1,3}(?: |$))*", self.text)[0]

    @cached_property
    def pieces(self) -> list[tuple[int, str]]:
        """``errors + 1`` pieces of what may be edited, with their offsets in the notice."""
        begin, size, n = len(self.fixed), len(self.text) - len(self.fixed), self.errors + 1
        cuts = [begin + size * i // n for i in range(n + 1)]
        return [(a, self.text[a:b]) for a, b in zip(cuts, cuts[1:])] if self.errors else [(0, self.text)]

    @cached_property
    def pattern(self) -> regex.Pattern:
        body = regex.escape(self.text[len(self.fixed):], literal_spaces=True)
        return regex.compile(f"(?b)(?<= ){self.fixed}(?:{body}){{e<={self.errors}}}(?= )")


NOTICES = (
    Notice("gnu general public license", "gpl", 3),
    Notice("apache license", "apache", 2),
    Notice("cc by", "cc-by"),
    Notice("mit license", "mit", 1),
    Notice("gnu lesser general public license", "lgpl", 3),
    Notice("mozilla public license", "mpl", 2),
    Notice("creative commons attribution", "cc-by", 3),
    Notice("redistribution and use in source and binary forms", "bsd", 5),
    Notice("permission is hereby granted free of charge to any person obtaining a copy", "mit", 7),
)


def places(words: str, notice: Notice) -> list[tuple[int, int, int]]:
    """``(start, end, errors)`` of a notice in ``words``, which begin and end with a space."""
    found: dict[int, tuple[int, int, int]] = {}
    size, k = len(notice.text), notice.errors
    seeds = []
    for offset, piece in notice.pieces:
        at = words.find(piece)
        while at >= 0:
            seeds.append(at - offset)
            at = words.find(piece, at + 1)
    for start in dict.fromkeys(seeds):
        if start > 0 and words[start - 1] == " " and words.startswith(notice.text + " ", start):
            found[start] = (start, start + size, 0)
    if k:
        exact = sorted(found)
        for start in sorted(set(seeds) - set(exact)):
            near = bisect(exact, start - size)
            if near < len(exact) and exact[near] < start + size:  # edits of an exact notice
                continue
            begin = max(0, start - k - 1)
            if m := notice.pattern.search(words[begin:start + size + k + 1]):
                found.setdefault(begin + m.start(), (begin + m.start(), begin + m.end(), sum(m.fuzzy_counts)))
    kept: list[tuple[int, int, int]] = []
    for place in sorted(found.values()):
        if kept and place[2] and place[0] < kept[-1][1]:  # the same edited notice, met from another piece
            continue
        kept.append(place)
    return kept


def notices_in(text: bytes | None, notices: tuple[Notice, ...] = NOTICES) -> tuple[int, list[tuple]]:
    """The number of words and every notice, with its span in the text's characters."""
    words = plain_words(text)
    joined = (b" " + b" ".join(words) + b" ").decode("utf-8", "replace")
    placed = [(*place, notice) for notice in notices for place in places(joined, notice)]
    if not placed:
        return len(words), []
    spaces = np.flatnonzero(np.frombuffer(joined.encode("utf-32-le"), np.uint32) == ord(" "))
    before = lambda column: np.searchsorted(spaces, [place[column] for place in placed]).tolist()
    found = [(first - 1, last, errors, notice) for first, last, (_, _, errors, notice) in zip(before(0), before(1), placed)]
    spans = [m.span() for m in _WORD.finditer(text.decode("utf-8", "replace"))]
    return len(words), [(notice.label, notice.text, spans[first][0], spans[last - 1][1], first, errors)
                        for first, last, errors, notice in sorted(found, key=lambda x: x[:3])]


def find_notices(docs: DataFrame, notices: tuple[Notice, ...] = NOTICES) -> DataFrame:
    """Every license notice of each document.

    Returns ``doc_id``, ``n_words`` and ``notices``: an array of ``label``, ``notice``,
    ``start`` and ``end`` (characters of the text, end exclusive), ``first_word``
    (from 0) and ``errors``. A null or empty text has no words and no notices; repeated
    rows are answered one by one; columns but ``doc_id`` and ``text`` are ignored.
    """
    return map_texts(docs, _COLUMNS, lambda text: notices_in(text, notices))


#: A plain mention of a license is one of these, spelled exactly.
PLAIN = ("gnu general public license", "apache license", "cc by", "mit license")


def license_scan(spark: SparkSession, path: str) -> DataFrame:
    """Licenses named in each document: plain mentions, and labels that tolerate misspellings.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` describe the plain
    mentions; ``labels`` adds edited and longer notices. ``score`` is 1 for an exact
    notice, less the more edits the best one has, and 0 without any.
    """
    def labels(notices: str):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(notices, lambda n: n.label))), ",")

    def words(notices: str):
        return F.transform(notices, lambda n: n.first_word.cast("long"))

    return (find_notices(documents(spark, path))
            .withColumn("plain", F.filter("notices", lambda n: (n.errors == 0) & n.notice.isin(*PLAIN)))
            .select("doc_id", "n_words", F.size("plain").cast("long").alias("n_base"),
                    F.array_min(words("plain")).alias("first_word"), F.array_max(words("plain")).alias("last_word"),
                    labels("plain").alias("base_labels"), labels("notices").alias("labels"),
                    F.coalesce(F.array_max(F.transform("notices", lambda n: 1 / (1 + n.errors))), F.lit(0.0))
                    .alias("score")))
