"""Benchmark matches against a brute-force search of every phrase in every document."""

import hashlib
import re

from chairside.llm import decontamination


def brute_force(text, items):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    own, hit, names, near = words(text), set(), set(), set()
    for name, item in items:
        item = words(item)
        n = min(13, len(item))
        exact, terms = set(), set(item)
        phrases = {tuple(item[i:i + n]) for i in range(len(item) - n + 1)} if n else set()
        for i in range(len(own) - n + 1):
            if tuple(own[i:i + n]) in phrases:
                exact.update(range(i, i + n))
                names.add("" if name is None else str(name))
        hit |= exact
        free = [w if w in terms and i not in exact else None for i, w in enumerate(own)]
        places = [i for i, w in enumerate(free) if w and 5 * len({*free[max(0, i - len(item)):i + len(item) + 1]} - {None}) >= 4 * len(terms)]
        starts = [i for k, i in enumerate(places) if not k or i - places[k - 1] > len(item)]
        ends = [i + 1 for k, i in enumerate(places) if k + 1 == len(places) or places[k + 1] - i > len(item)]
        near.update(("" if name is None else str(name), a, b) for a, b in zip(starts, ends))
    return (len(own), len(hit), len(names), hashlib.sha256(",".join(sorted(names)).encode()).hexdigest(),
            bool(hit) and 20 * len(hit) >= len(own), sorted(near))


def compared(spark, docs, items):
    got = decontamination.contamination(
        spark.createDataFrame(docs, "doc_id long, text string, item string, start int"),
        spark.createDataFrame(items, "item_id int, text string")).collect()
    assert sorted(tuple(r) for r in got) == sorted((d[0], *brute_force(d[1], items)) for d in docs)
    return {r.doc_id: r for r in got}


def test_phrases_in_odd_rows(spark):
    long = " ".join(f"w{i % 40}" for i in range(40))
    items = [(1, long), (2, "Short item, here"), (3, ""), (4, None), (None, "no name at all"), (1, "short ITEM here"),
             (10, "same same same same same same same same same same same same same same")]
    docs = [(1, long), (2, "x " * 400 + " ".join(long.split()[5:19])), (3, " ".join(long.split()[:12])), (4, None), (5, ""),
            (6, "a short--item\nhere and short item"), (7, "same " * 40), (7, "same " * 40), (8, "Été " + long.upper()),
            (9, "no name"), (10, "at all no name at all"), (11, "short item"), (12, "here " + "word " * 30_000)]
    got = compared(spark, [(*d, "extra", 5) for d in docs], items)
    assert got[1].contaminated and got[2].n_hit == 14 and not got[2].contaminated


def test_empty_tables(spark):
    compared(spark, [], [(1, "a b c")])
    assert not compared(spark, [(1, "a b c", "", 0)], [])[1].contaminated


def test_terms_close_together_are_reported_apart(spark):
    docs = spark.createDataFrame([(1, "delta filler beta alpha words gamma epsilon")], "doc_id long, text string")
    found = decontamination.find_benchmark(
        docs, spark.createDataFrame([(1, "alpha beta gamma delta epsilon")], "item_id int, text string")).first()
    assert [m.exact for m in found.matches] == [False]


def test_exact_copies_hide_no_reworded_ones(spark):
    item = [f"w{i}" for i in range(40)]
    reworded = ["new" if i % 6 == 0 else w for i, w in enumerate(item)]
    other = ["new" if i % 6 == 3 else w for i, w in enumerate(item)]
    docs = [(1, item), (2, reworded), (3, other), (4, item + ["x"] * 50 + reworded), (5, item[:20:2]), (6, item[20::2]),
            (7, item[1:20:2]), (8, item[21::2])]
    got = compared(spark, [(i, " ".join(words), "", 0) for i, words in docs], [(1, " ".join(item))])
    assert {i for i, r in got.items() if r.near} == {2, 3, 4} and {i for i, r in got.items() if r.n_hit} == {1, 4}


def test_given_documents(spark, sf001):
    docs = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()]
    items = [tuple(r) for r in spark.read.parquet(f"{sf001}/benchmark.parquet").select("item_id", "text").collect()]
    got = decontamination.benchmark_contamination(spark, sf001).collect()
    assert sorted(tuple(r) for r in got) == sorted((d, *brute_force(t, items)) for d, t in docs)
    assert any(r.contaminated for r in got)


def test_each_row_is_judged_by_its_own_text(spark):
    docs = spark.createDataFrame([(None, "g h"), (None, "clean text"), (3, "g h"), (3, "clean too")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "g h")], "item_id int, text string")
    assert sorted(r.text for r in decontamination.without_contaminated(docs, items).collect()) == ["clean text", "clean too"]
