"""Packing against plain tokenizing, and against the best packing of few pieces."""

import os
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from chairside.llm import packing


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def fewest(sizes, length):
    """The least number of sequences over all ways to deal the pieces."""
    best = len(sizes)
    for ways in product(range(len(sizes)), repeat=len(sizes)):
        if max(np.bincount(ways, sizes)) <= length:
            best = min(best, len(set(ways)))
    return best


def check_whole(packed, sizes, length):
    assert sorted(i for own in packed for i in own) == list(range(len(sizes)))
    assert all(0 < sizes[own].sum() <= length for own in packed)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 50), min_size=1, max_size=60))
def test_exchanges_keep_every_piece_and_never_need_more(sizes):
    sizes = np.array(sizes)
    first = packing.best_fit(sizes, 50)
    packed = packing.drained(first, sizes, 50)
    check_whole(packed, sizes, 50)
    assert len(packed) <= len(first)


def test_exchanges_empty_a_sequence_that_best_fit_leaves():
    sizes = np.array([33, 45, 12, 43, 44, 59, 20, 28, 12])
    first = packing.best_fit(sizes, 100)
    packed = packing.drained(first, sizes, 100)
    check_whole(packed, sizes, 100)
    assert (len(first), len(packed)) == (4, 3)


def test_few_pieces_need_about_as_few_sequences_as_possible():
    rng, spare = np.random.default_rng(3), 0
    for _ in range(40):
        sizes = rng.integers(2, 8, 6)
        packed = packing.drained(packing.best_fit(sizes, 10), sizes, 10)
        check_whole(packed, sizes, 10)
        spare += len(packed) - fewest(sizes, 10)
    assert 0 <= spare <= 1


def compared(spark, rows, tokenizer, length):
    encode = Tokenizer.from_file(tokenizer).encode
    frame = spark.createDataFrame([(*row, 7, "x") for row in rows], "doc_id long, text string, length int, ids string")
    found = packing.pack_documents(frame, tokenizer, length, ids=True).collect()
    wanted = []
    for doc_id, text in rows:
        ids = [*encode(text or "", add_special_tokens=False).ids, 1]
        wanted += [(doc_id or -1, k, at, ids[at:at + length]) for k, at in enumerate(range(0, len(ids), length))]
    assert sorted((r.doc_id or -1, r.piece, r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in found) == sorted(wanted)
    places = {}
    for r in found:
        assert r.length == len(r.ids) // 4
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for own in places.values():
        ends = np.cumsum([n for _, n in sorted(own)])
        assert [at for at, _ in sorted(own)] == [0, *ends[:-1]] and ends[-1] <= length
    return len(places), sum(r.length for r in found)


def test_odd_rows(spark, tokenizer):
    rows = [(1, None), (2, ""), (3, "A small text, isn't it?"), (3, "A small text, isn't it?"), (None, "no id"), (4, "\x00 \x1f <|endoftext|> x y Σας ΣΑΣ é ́a"),
            (5, "word " * 5000), (6, "x" * 3000), (7, "日本語 123,456 \t\r\n ")]
    compared(spark, rows, tokenizer, 64)


def test_words_tokenized_together_are_told_apart(tokenizer):
    words = ["Is", "it?!", "isn't", "İİ", "e\u0301a.", "ß;", "naïve...", "x1", "日本", "ﬁn", "ǅ,", "'s", "a.b", "...", "ªº", "Σ"] * 30
    encode = Tokenizer.from_file(tokenizer).encode
    ids = packing.WordTokens(tokenizer)([w.encode() for w in words] + [" ".join(words).encode()])
    assert [own.tolist() for own in ids] == [encode(w, add_special_tokens=False).ids for w in [*words, " ".join(words)]]


def test_given_documents_fill_their_sequences(spark, sf001, tokenizer):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()]
    n, tokens = compared(spark, rows, tokenizer, 4096)
    assert n <= -(-tokens // 4096) + 1


def test_groups_are_packed_apart(spark, tokenizer, monkeypatch):
    monkeypatch.setattr(packing, "GROUP", 20)
    n, tokens = compared(spark, [(i, "word " * (i % 9)) for i in range(200)], tokenizer, 16)
    assert n <= -(-tokens // 16) + 11


def test_sequences_hold_the_tokens_in_order(spark, tokenizer):
    frame = spark.createDataFrame([(1, "a b c"), (2, "d")], "doc_id long, text string")
    (row,) = packing.sequences(frame, tokenizer, 8).collect()
    assert len(row.ids) == 24 and np.frombuffer(row.ids, "<u4").tolist().count(1) == 2


def test_empty_table(spark, tokenizer):
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string"), tokenizer).collect() == []
