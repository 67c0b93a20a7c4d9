"""Edits and neighbours against a sorted list, likeness against whole sets of word runs."""

import hashlib

import numpy as np

from chairside.llm import fingerprints as fp
from chairside.llm.texts import plain_words


def compared(spark, docs):
    got = fp.fingerprint_edits(spark.createDataFrame(docs, "doc_id long, text string, own int, peek int")).collect()
    texts = [(i, t or "") for i, t, *_ in sorted(docs, key=lambda d: (d[0] is None, -(d[0] or 0), d[1] is not None, (d[1] or "").encode()))]
    expected = []
    for (i, text), (_, after) in zip(texts, texts[1:] + texts[:1]):
        half = len(text) // 2
        expected.append((i, len(text), hashlib.sha256((text[:len(text) - half] + after[:half]).encode()).hexdigest(), fp.fingerprint(text.encode())))
    key = lambda row: (row[0] is None, row[0] or 0, row[1:4])
    assert sorted((tuple(r)[:4] for r in got), key=key) == sorted(expected, key=key)
    assert all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in got)


def test_odd_rows(spark):
    compared(spark, [(i, t, 1, 2) for i, t in enumerate([None, "", "é😀x", "a b c d e f g h", "a b c d e f g h", "." * 9, "w " * 60_000])]
             + [(3, "again", 1, 2), (-7, "far below", 0, 0), (None, "no id", 0, 0), (None, "none either", 0, 0)])
    compared(spark, [(5, "only one", 0, 0)])
    compared(spark, [])


def test_given_documents(spark, sf001):
    compared(spark, [(r.doc_id, r.text, 0, 0) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()])


def test_likeness_estimates_containment():
    rng = np.random.default_rng(1)
    words = [f"w{x}" for x in rng.integers(0, 10**6, 40_000)]
    runs = lambda ws: {tuple(ws[i:i + 5]) for i in range(len(ws) - 4)}
    for size, shift in ((2_000, 1_000), (4_000, 400), (20_000, 0), (300, 39_850)):
        a, b = words, words[shift:shift + size] + [f"x{x}" for x in range(size // 2)]
        text = lambda ws: fp.fingerprint(" ".join(ws).encode())
        true = len(runs(a) & runs(b)) / min(len(runs(a)), len(runs(b)))
        assert abs(fp.likeness(text(a), text(b)) - true) < 0.12
    halves = fp.merged([fp.fingerprint(" ".join(words[:20_002]).encode()), fp.fingerprint(" ".join(words[19_998:]).encode())])
    assert halves == fp.fingerprint(" ".join(words).encode()) and plain_words(b"A-b") == [b"a", b"b"]
