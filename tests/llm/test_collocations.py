"""Collocations from suffix subtrees against counts of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from shopflow.llm import collocations
from shopflow.llm.collocations import collocations as mined


def plain(rows, least=10, top=2000):
    """The same phrases from counters of all words and phrases."""
    counts, sizes = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        low = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split("[.,;:!?\n\v\f\r]", low):
            words = re.findall("[^ \t]+", piece)
            sizes[lang] += len(words)
            for n in 1, 2, 3:
                counts.update((lang, tuple(words[i:i + n])) for i in range(len(words) - n + 1))
    chosen = {p: a for p, a in counts.items() if a >= least and len(p[1]) > 1}
    out = {}
    for (lang, words), a in chosen.items():
        if any(len(other) == len(words) + 1 and own == lang and words in (other[1:], other[:-1]) and 100 * b >= 50 * a
               for (own, other), b in chosen.items()):
            continue
        cuts = [(10 ** 6 * a * a // (counts[lang, words[:k]] * counts[lang, words[k:]]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        out.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), counts[lang, words[:k]], counts[lang, words[k:]]))
    return sorted((lang, i + 1, p.decode(), -a, left, right, sizes[lang], -s)
                  for lang, found in out.items() for i, (s, a, p, left, right) in enumerate(sorted(found)[:top]))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    words = ["the", "The", "of", "a", "new", "york", "city", "is", "é", "straße", "big", "很"]
    text = lambda: "".join(rng.choice(words[:rng.randint(2, 12)]) + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".\n", "!"])
                           for _ in range(rng.randint(0, 60)))
    odd = [(None, "en"), ("", "en"), ("... ,,", None), ("new york city " * 3000, "en"), ("only once", "xx")]
    return [(text(), rng.choice(["en", "de", None])) for _ in range(150)] + odd


@pytest.mark.parametrize("budget, chunk", [(1_000_000, 2_000_000), (300, 77)])
def test_equals_plain_counts(spark, monkeypatch, rows, budget, chunk):
    monkeypatch.setattr(collocations, "CHUNK", chunk)
    docs = spark.createDataFrame([(*r, "?") for r in rows], "text string, lang string, phrase string")
    for top in 2000, 7:
        assert sorted(map(tuple, mined(docs, top=top, budget=budget).collect())) == plain(rows, top=top)


def test_no_texts(spark):
    docs = spark.createDataFrame([(None, None), ("", "en")], "text string, lang string")
    assert mined(docs).collect() == [] and mined(docs.where("false")).collect() == []
