"""Repeated passages against a plain count of all windows."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from shopflow.llm import repeated_passages
from shopflow.llm.repeated_passages import kept_digests, without_repeated_passages
from shopflow.llm.word_index import WordIndex


def plain(texts, width=35):
    split = [(t or "").encode().split() for t in texts]
    counts = Counter(tuple(w[i:i + width]) for w in split for i in range(len(w) - width + 1))
    out = []
    for words in split:
        gone = set()
        for i in range(len(words) - width + 1):
            if counts[tuple(words[i:i + width])] > 1:
                gone.update(range(i, i + width))
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone)
        out.append((len(words), len(gone), hashlib.sha256(kept).hexdigest()))
    return out


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    words = lambda n, kinds=5000: [f"w{rng.randrange(kinds)}" for _ in range(n)]
    shared = [words(n) for n in (34, 35, 36, 60, 61, 90, 400)]
    out = [" ".join(words(rng.randint(0, 80)) + rng.choice(shared) + words(rng.randint(0, 80))) for _ in range(80)]
    edited = shared[-1][:]
    for i in range(20, 400, 43):
        edited[i] = "edited"
    same = " ".join(words(50))
    return out + [" ".join(edited), same, same, "\t\n".join(same.split()), same.upper(),
                  "a b " * 60, "x " * 36, "y " * 35, " ".join(words(500, 2)), "z " * 34, "", None, " \n", "é 很 " * 40,
                  " ".join(words(30_000, 40_000))]


@pytest.mark.parametrize("shared, shard", [(20_000, 1_000_000), (2, 500)])
def test_equals_plain_windows(spark, monkeypatch, texts, shared, shard):
    monkeypatch.setattr(repeated_passages, "SHARED_ANCHOR", shared)
    monkeypatch.setattr(repeated_passages, "SHARD_WORDS", shard)
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    found = {r.doc_id: tuple(r)[1:] for r in kept_digests(docs).collect()}
    assert [found[i] for i in range(len(texts))] == plain(texts)


def test_other_columns_and_repeated_rows(spark):
    text = " ".join(f"w{i}" for i in range(40))
    rows = [(1, text, "a"), (1, text, "a"), (None, text, "b"), (3, f"{text} and more", None), (3, "short", "c")]
    found = without_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string, n_removed string")).collect()
    assert sorted((r.text, r.kept_text, r.n_words, r.n_removed) for r in found) == sorted(
        [(text, "", 40, 40)] * 3 + [(f"{text} and more", "and more", 42, 40), ("short", "short", 1, 0)])
    assert without_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_index_finds_the_longest_repeated_stretch():
    rng = np.random.default_rng(3)
    for _ in range(20):
        passages = [rng.integers(0, 3, rng.integers(1, 12)) for _ in range(6)]
        weights = rng.integers(1, 3, 6)
        index = WordIndex(np.concatenate(passages), np.array([len(p) for p in passages]), weights)
        count = lambda part: sum(int(w) for p, w in zip(passages, weights) for i in range(len(p)) if list(p[i:i + len(part)]) == part)
        for start, own in zip(index.starts, passages):
            last = np.arange(len(own))
            found = index.stretch(np.full(len(own), start), start + last) - start
            for end, first in zip(last.tolist(), found.tolist()):
                assert first > end or count(own[first:end + 1].tolist()) >= 2
                assert first == 0 or count(own[first - 1:end + 1].tolist()) < 2
