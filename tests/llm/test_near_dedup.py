"""Near-duplicate groups against a comparison of all pairs on full sets."""

import random
import re

from chairside.llm import near_dedup


def brute_force(docs):
    sets = []
    for i, text in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        n = min(5, len(words))
        sets.append((i, {tuple(words[k:k + n]) for k in range(len(words) - n + 1)} if n else set()))
    parent = {i: i for i, _ in docs}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    by_run = {}
    for k, (_, own) in enumerate(sets):
        for run in own:
            by_run.setdefault(run, []).append(k)
    for k, (i, own) in enumerate(sets):
        for m in {m for run in own for m in by_run[run] if m < k}:
            both = len(own & sets[m][1])
            if 100 * both >= 75 * (len(own) + len(sets[m][1]) - both):
                a, b = sorted((find(i), find(sets[m][0])))
                parent[b] = a
    return sorted((i, len(own), find(i), find(i) == i) for i, own in sets)


def compared(spark, docs):
    frame = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, doc long, same string")
    got = sorted(tuple(r) for r in near_dedup.near_duplicates(frame).collect())
    assert got == brute_force(docs)
    return {r[0]: r[2] for r in got}


def test_copies_chains_and_odd_rows(spark):
    rng = random.Random(3)
    word = lambda: f"w{rng.randrange(10**6)}"
    docs, text = [], [word() for _ in range(60)]
    docs += [(100 - i, " ".join(text[2 * i:2 * i + 40])) for i in range(10)]  # a chain: only neighbours are alike
    base = [word() for _ in range(80)]
    for i in range(200, 320):  # edits of one text: many pairs lie near the threshold
        own = list(base)
        for at in rng.sample(range(80), 2):
            own[at] = word()
        docs.append((i, " ".join(own)))
    docs += [(i, None) for i in range(3)] + [(i, " \t") for i in range(3, 6)] + [(6, "Two words"), (7, "two  WORDS"), (8, "two")]
    docs += [(i, "the same text again and again " * 3) for i in range(400, 430)]
    docs += [(500, " ".join(map(str, range(30_000)))), (501, " ".join(map(str, range(29_000))))]
    groups = compared(spark, docs)
    assert groups[100] == groups[91] == 91 and groups[7] == 6 and groups[501] == 500 and groups[429] == 400


def test_groups_merged_in_small_portions(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "MERGED", 7)
    rng = random.Random(4)
    links = [(k + 1, k) for k in range(40)] + [(900, k) for k in range(100, 130)] + [
        (rng.randrange(200, 260), rng.randrange(200, 260)) for _ in range(35)] + [(950, 950)]
    component = {node: node for link in links for node in link}
    for _ in component:
        for a, b in links:
            component[a] = component[b] = min(component[a], component[b])
    found = near_dedup._groups(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted(map(tuple, found)) == sorted(component.items())


def test_unique_texts_stay_whatever_their_ids(spark):
    text = lambda name: " ".join(f"{name}{i}" for i in range(30))
    rows = [(1, text("a")), (2, text("a") + " end"), (2, text("b")), (2, text("c")), (2, text("c")), (None, text("d")),
            (None, text("e")), (None, text("a")), (3, text("e")), (4, None), (5, "")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, source string")
    found = near_dedup.without_near_duplicates(docs)
    kept = [(1, text("a")), (2, text("b")), (2, text("c")), (None, text("d")), (3, text("e")), (4, None), (5, "")]
    assert found.columns == docs.columns
    assert sorted(map(repr, found.select("doc_id", "text").toLocalIterator())) == sorted(
        map(repr, spark.createDataFrame(kept, "doc_id long, text string").toLocalIterator()))


def test_empty_table(spark):
    compared(spark, [])


def test_given_documents(spark, sf001):
    docs = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()]
    assert len(set(compared(spark, docs).values())) < len(docs)


def test_pairs_at_the_threshold_survive_batches():
    import numpy as np

    rng = np.random.default_rng(5)
    for size in (7, 70, 700, 7_000):
        kept = []
        for _ in range(300):
            runs = rng.integers(0, 2**64, size, np.uint64)
            one, other = np.sort(runs[:size * 7 // 8]), np.sort(runs[size - size * 7 // 8:])
            sizes = np.array([len(one)]), np.array([len(other)])
            similar = 100 * len(np.intersect1d(one, other)) >= 75 * size
            found = near_dedup.promising(near_dedup.sketch(one)[None], near_dedup.sketch(other)[None], *sizes)[0]
            kept.append(found > 0 or not similar)
            assert near_dedup.promising(near_dedup.sketch(one)[None], near_dedup.sketch(np.sort(rng.integers(0, 2**64, len(one), np.uint64)))[None],
                                        sizes[0], sizes[0])[0] == 0 or size < 70
        assert all(kept)
