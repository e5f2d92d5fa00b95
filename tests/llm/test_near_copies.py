"""Near-copy components against all pairs of small documents."""

from __future__ import annotations

import random

import numpy as np

from shopflow.llm import near_copies
from shopflow.llm.groups import connected


def _set(text):
    words = text.encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _components(texts):
    sets, label = {i: _set(t or "") for i, t in texts.items()}, {i: i for i in texts}
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
              and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    for _ in texts:
        for a, b in linked:
            label[a] = label[b] = min(label[a], label[b])
    return label


def _edited(words, edits, rng):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"w{rng.randrange(10**6)}"
    return " ".join(words)


def test_components_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "PART_DOCUMENTS", 16)  # groups are cut as hot ones are
    rng, texts = random.Random(5), {}
    for group in range(12):
        base = [f"v{rng.randrange(500)}" for _ in range(rng.choice([6, 40, 120, 400]))]
        for _ in range(rng.choice([1, 3, 60])):
            texts[len(texts)] = _edited(base, rng.randrange(1 + len(base) // 25), rng)
    texts |= {1000: "Same Few words", 1001: "same few WORDS\n", 1002: "same few", 1003: "", 1004: None, 1005: " "}
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = near_copies.near_copy_components(rows).collect()
    assert {r.doc_id: r.component_id for r in found} == _components(texts)
    assert all(r.kept == (r.doc_id == r.component_id) and r.n_shingles == len(_set(texts[r.doc_id] or "")) for r in found)
    left = {r.doc_id for r in near_copies.without_near_copies(rows).collect()}
    assert left == {r.doc_id for r in found if r.kept}


def test_registers_estimate_similarity():
    rng = np.random.default_rng(3)
    for share in (0.5, 0.75, 0.9):
        same = []
        for _ in range(40):
            union = rng.integers(0, 1 << 63, 400, dtype=np.uint64) * np.uint64(2)
            common = int(share * 400)
            a, b = union[:(400 + common) // 2], np.append(union[:common], union[(400 + common) // 2:])
            same.append((near_copies.registers(np.unique(a)) == near_copies.registers(np.unique(b))).mean())
        assert abs(np.mean(same) - share) < 0.03


def test_connected_chain_and_star(spark):
    chain = [(i, i + 1) for i in range(100, 150)] + [(7, i) for i in range(8, 90)] + [(3, 3)]
    found = {r.id: r.component for r in connected(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(101, 151)} | {i: 7 for i in range(8, 90)}


def test_documents_that_share_an_id(spark):
    x, y = "one two three four five six seven", "another text that nothing else resembles here"
    rows = [(3, x), (5, x), (5, y), (7, y), (None, x), (8, "alone in this table of texts"), (8, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_copies.near_copy_components(docs).where("n_shingles > 0 and doc_id is not null").collect()
    assert {(r.doc_id, r.component_id) for r in found} == {(3, 3), (5, 3), (7, 3), (8, 8)}
    # Texts are kept by what they say, so none is lost with the id of another.
    for more in docs, docs.union(docs.where("doc_id = 8")):
        left = near_copies.without_near_copies(more).collect()
        assert sorted(str(r.text) for r in left if r.text) == sorted([x, y, "alone in this table of texts"])
