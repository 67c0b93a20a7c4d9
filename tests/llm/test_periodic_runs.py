"""Periodic runs against a search of every lag and every stretch."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from chairside.llm import periodic_runs
from chairside.llm.texts import word_hashes


def brute_force(words):
    """All longest stretches of a period, three periods and 24 words long, by their smallest period."""
    found = {}
    for lag in range(1, len(words) // 3 + 1):
        start = 0
        while start + lag < len(words):
            end = start
            while end + lag < len(words) and words[end] == words[end + lag]:
                end += 1
            if end - start + lag >= max(24, 3 * lag):
                found.setdefault((start, end - start + lag), lag)
            start = end + 1
    return sorted(((a, n, p) for (a, n), p in found.items()), key=lambda run: (run[0], run[2]))


def collapsed(words, runs):
    return b" ".join(w for i, w in enumerate(words) if not any(a + p <= i < a + n for a, n, p in runs))


def found(texts):
    return periodic_runs.runs_of([word_hashes(words) for words in texts])


@settings(max_examples=150, deadline=None)
@given(st.lists(st.tuples(st.lists(st.sampled_from([b"a", b"b", b"c", b"d"]), min_size=1, max_size=40), st.integers(1, 9)), max_size=8))
def test_repeated_phrases(parts):
    words = [w for phrase, times in parts for w in phrase * times]
    assert found([words]) == [brute_force(words)]


def test_long_periods_and_many_texts_at_once():
    rng = random.Random(5)
    texts = []
    for period in [*range(1, 60), 64, 97, 127, 128, 129, 200, 333, 500]:
        phrase = [b"%d" % rng.randrange(9) for _ in range(period)]
        body = phrase * (3 + period % 3) + phrase[:period // 3]
        texts.append([b"%d" % rng.randrange(50) for _ in range(rng.randrange(40))] + body[:rng.choice([3 * period, len(body)])] + [b"end"] * rng.randrange(3))
    texts += [[], [b"one"], [b"x"] * 23, [b"x"] * 24]
    answers = found(texts)
    assert answers == [brute_force(words) for words in texts]
    assert sum(map(bool, answers)) > 50


def test_rows(spark):
    same = "go on " * 20 + "then stop"
    rows = [(1, same), (1, same), (2, None), (3, ""), (None, "na " * 30), (4, "\t no run here \n"), (5, "a b " * 40_000 + "c")]
    frame = spark.createDataFrame([(*row, [1], "x") for row in rows], "doc_id long, text string, runs array<int>, collapsed string")
    answers = periodic_runs.periodic_runs(frame).collect()
    key = lambda row: (row[0] or 0, row[1])
    wanted = []
    for doc_id, text in rows:
        words = (text or "").encode().split()
        runs = brute_force(words) if len(words) < 1000 else [(0, 80_000, 2)]
        wanted.append((doc_id, runs, b"a b c" if len(words) > 1000 else collapsed(words, runs)))
    assert sorted(((r.doc_id, [tuple(run) for run in r.runs], bytes(r.collapsed)) for r in answers), key=key) == sorted(wanted, key=key)
    digests = {r.doc_id: r for r in periodic_runs.run_digests(frame).collect()}
    assert (digests[1].n_runs, digests[1].start, digests[1].length, digests[1].period, digests[1].exponent_milli) == (1, 0, 40, 2, 20_000)
    assert digests[2].n_runs == 0 and digests[2].start is None and digests[2].exponent_milli is None
    assert digests[2].runs_sha256 == digests[2].collapsed_sha256 == digests[3].runs_sha256


def test_the_strongest_run_is_the_first_of_equals():
    texts = [[b"a"] * 24 + [b"x"] + [b"b"] * 24]
    assert found(texts) == [[(0, 24, 1), (25, 24, 1)]]


def test_empty_table(spark):
    assert periodic_runs.run_digests(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_given_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where("length(text) < 8000")
    texts = {r.doc_id: (r.text or "").encode().split() for r in docs.collect()}
    for row in periodic_runs.periodic_runs(docs).collect():
        assert [tuple(run) for run in row.runs] == brute_force(texts[row.doc_id])
