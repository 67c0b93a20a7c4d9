"""Repeated passages against a table of every window's first place."""

import re

from chairside.llm import repeated_passages


def brute_force(docs):
    first, texts = {}, {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in docs}
    windows = [(i, k, tuple(texts[i][k:k + 20])) for i in sorted(texts) for k in range(len(texts[i]) - 19)]
    gone = {i: set() for i in texts}
    for i, k, window in windows:
        if first.setdefault(window, (i, k)) != (i, k):
            gone[i].update(range(k, k + 20))
    return sorted((i, len(words), len(gone[i]), " ".join(w for k, w in enumerate(words) if k not in gone[i])) for i, words in texts.items())


def compared(spark, docs):
    frame = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, start int, key string")
    got = sorted((r.doc_id, r.n_words, r.n_removed, r.kept_text.decode()) for r in repeated_passages.without_repeats(frame).collect())
    assert got == brute_force(docs)
    return {r[0]: r[2] for r in got}


def test_odd_rows(spark):
    words = [f"w{i}" for i in range(90)]
    line = lambda a, b: " ".join(words[a:b])
    docs = [(9, line(0, 50)), (3, "Start " + line(10, 40) + "\n\tend é"), (4, line(0, 19)), (5, line(0, 20)), (6, None), (7, ""), (8, "same " * 70),
            (1, line(60, 90) + " x " + line(60, 90)), (10, "same " * 70), (11, line(30, 50) + " y"), (2, "long " + " ".join(map(str, range(50_000))))]
    removed = compared(spark, docs)
    assert removed[3] == 0 and removed[1] == 30 and removed[5] == 0 and removed[9] == 40 and removed[10] == 70


def test_empty_table(spark):
    assert compared(spark, []) == {}


def test_rows_of_one_id_are_not_repeats_of_each_other(spark):
    text = " ".join(map(str, range(30)))
    frame = spark.createDataFrame([(1, text), (1, text), (2, text)], "doc_id long, text string")
    assert sorted((r.doc_id, r.n_removed) for r in repeated_passages.without_repeats(frame).collect()) == [(1, 0), (1, 0), (2, 30)]


def test_given_documents(spark, sf001):
    docs = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()]
    assert sum(compared(spark, docs).values()) > 0


def test_many_documents_that_repeat_only_themselves(spark):
    docs = [(i, f"a{i} b{i} c{i} d{i} e{i} " * 5) for i in range(40)] + [(99, "k1 k2 k3 k4 k5 x " * 9 + "k1 k2 k3 k4 k5 y " * 3 + "k1 k2 k3 k4 k5 x " * 9)]
    removed = compared(spark, docs)
    assert all(removed[i] == 20 for i in range(40)) and removed[99] > 0


def test_rows_without_an_id_keep_their_words(spark):
    text = " ".join(map(str, range(30)))
    frame = spark.createDataFrame([(None, text), (None, text), (2, text)], "doc_id long, text string")
    assert [r.n_removed for r in repeated_passages.without_repeats(frame).collect()] == [0, 0, 0]
