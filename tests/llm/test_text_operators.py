"""License notices, source mixes, shards, toxicity and languages on small and odd rows."""

import itertools
import re
from collections import Counter

from pyspark.sql import functions as F

from chairside.llm import language, license_notices, mixing, sharding, toxicity

ODD = [(1, None, None), (2, "", "a"), (3, "... 12", "a"), (4, "é😀 word", None), (4, "é😀 word", None), (5, "w " * 40_000, "b")]


def frame(spark, rows):
    return spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, source string, size int, score string")


def test_plain_notices_match_a_search_of_word_runs(spark):
    texts = ["MIT license, mit-LICENSE mit licence", "the GNU General\nPublic License v3; CC BY 4.0", "limit license", "Apache  License" * 3,
             "gnu genral public license", "it license"]
    rows = ODD + [(10 + i, t, "s") for i, t in enumerate(texts)]
    for (_, text, _), found in zip(rows, license_notices.find_notices(frame(spark, rows)).collect()):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        plain = sorted((i, p) for p in license_notices.PLAIN for i in range(len(words)) if words[i:i + len(p.split())] == p.split())
        assert found.n_words == len(words)
        assert sorted((n.first_word, n.notice) for n in found.notices if not n.errors and n.notice in license_notices.PLAIN) == plain
    edited = license_notices.notices_in(b"See the GNU Genral Public License.")[1]
    assert [(n[0], n[2], n[3], n[5]) for n in edited] == [("gpl", 8, 33, 1)]
    assert license_notices.notices_in(b"it license")[1] == []


def test_mix_meets_targets(spark):
    rows = [(i, "w " * (i % 90), f"s{i % 4}" if i % 5 else None) for i in range(10, 400)] + ODD
    for own in (rows, []):
        pieces, sizes = mixing.mix_sources(frame(spark, own))
        taken = Counter()
        for r in pieces.collect():
            taken[r.doc_id] += r.words
        docs = sizes.collect()
        assert all(taken[d.doc_id] <= 2 * d["size"] for d in docs)
        for source in {d.source for d in docs}:
            of = [d for d in docs if d.source == source]
            assert abs(sum(taken[d.doc_id] for d in of) - of[0].target) <= 1
            assert of[0].source_size == sum(d["size"] for d in of) and of[0].target <= 2 * of[0].source_size


def test_permutations_use_every_index_once(spark):
    for n in (1, 2, 7, 1000):
        found = [r[0] for r in spark.range(n).select(mixing.permuted(F.col("id"), F.lit(n), F.lit("key"))).collect()]
        assert sorted(found) == list(range(n)) and (n < 1000 or found != list(range(n)))


def test_shards_fit_and_keep_all_rows(spark):
    rows = [(i, "x" * (i % 50), "s") for i in range(10, 600)] + ODD[:5]
    found = sharding.assign_shards(frame(spark, rows), 2_000).collect()
    assert sorted((r.doc_id, r.text or "") for r in found) == sorted((i, t or "") for i, t, _ in rows)
    sizes = Counter()
    for r in found:
        sizes[r.shard] += len((r.text or "").encode())
    assert all(sizes[r.shard] == r.shard_bytes <= 2_000 for r in found)
    assert not any(a != b and b.startswith(a) for a, b in itertools.product(sizes, sizes))
    assert sharding.assign_shards(frame(spark, [])).collect() == []


def test_segments_are_the_best_ones():
    for pattern in itertools.product((-2.0, -1.0, 1.0, 3.0), repeat=6):
        best = max(sum(pattern[a:b]) for a in range(6) for b in range(a + 1, 7))
        found = toxicity.segments(list(enumerate(pattern)), -1.0)
        assert (max(s for _, _, s in found) if found else 0.0) == max(best, 0.0)
        assert all(abs(sum(pattern[a:b]) - s) < 1e-9 for a, b, s in found)


def test_toxic_and_foreign_texts(spark):
    # Invented insult "grumblewort" among invented words; two invented languages.
    rows = [(i, " ".join(f"{'lor' if i % 2 else 'zuk'}{(i * k) % 97}em" for k in range(40)) + (f" x{i} grumblewort y{i} grumblewort" if i % 3 == 0 else ""), "s")
            for i in range(100, 400)]
    docs = frame(spark, rows + ODD)
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i, *_ in rows] + [(1, None), (2, 0)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, labels)).collect()}
    assert all((scores[i] >= toxicity.TOXIC) == (i % 3 == 0) for i, *_ in rows) and scores[1] == scores[2] < toxicity.TOXIC
    named = docs.withColumn("lang", F.when(F.col("doc_id") >= 100, F.when(F.col("doc_id") % 2 == 1, "lo").otherwise("zu")))
    found = {r.doc_id: r.lang_pred for r in language.identify_languages(named, language.learn_languages(named)).collect()}
    assert all(found[i] == ("lo" if i % 2 else "zu") for i, *_ in rows) and found[1] == found[2] == found[3] == "und"
    empty = named.where("false")
    assert language.identify_languages(named, language.learn_languages(empty)).count() == len(rows) + len(ODD)


def test_short_words_can_be_toxic(spark):
    # Invented insult "gwo" among invented words.
    rows = [(i, " ".join(f"lor{(i * k) % 97}em" for k in range(40)) + (f" x{i} gwo y{i} gwo" if i % 3 == 0 else f" x{i} y{i}"), "s")
            for i in range(300)]
    docs = frame(spark, rows + [(1000, "ordinary " * 100_000, "s")])
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i, *_ in rows], "doc_id long, toxic int")
    kept = toxicity.without_toxic(docs, labels).select("doc_id").toLocalIterator()
    assert {r.doc_id for r in kept} == {i for i, *_ in rows if i % 3} | {1000}


def test_rare_languages_are_learned_in_large_corpora(spark):
    # Three invented languages, one of them with three texts among hundreds, and one label with mostly empty texts.
    text = lambda start, i: " ".join(f"{start}{(i * k) % 97}em" for k in range(40))
    rows = [(i, text("lor" if i % 2 else "zuk", i), "lo" if i % 2 else "zu") for i in range(600)]
    rows += [(1000 + i, text("bhy", i + 1), "by") for i in range(3)]
    rows += [(2000 + i, text("wix", i + 1) if i < 3 else "12 ...", "wi") for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language.identify_languages(docs, language.learn_languages(docs, sample=20)).where("lang_pred <> 'und'").collect()
    assert {r.doc_id: r.lang_pred for r in found} == {i: lang for i, own, lang in rows if own != "12 ..."}


def test_a_mix_keeps_texts_with_missing_or_repeated_ids(spark):
    rows = [(None, f"words of text {i}", "a") for i in range(5)] + [(7, f"other words {i}", "a") for i in range(5)]
    mix = mixing.mixed_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {r.text for r in mix} >= {text for _, text, _ in rows}


def test_very_many_notices_in_one_text():
    n, found = license_notices.notices_in(b"Under the MIT License. " * 40_000)
    assert n == 160_000 and [f[4] for f in found] == list(range(2, 160_000, 4))
