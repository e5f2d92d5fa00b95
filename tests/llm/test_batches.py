"""Length buckets, shards and chat repair against brute force and stated laws."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from shopflow.llm import chat_repair, packing, shards


def test_boundaries_are_optimal():
    rng = np.random.default_rng(2)
    for _ in range(20):
        lengths = np.sort(rng.choice(np.arange(1, 60), 9, replace=False))
        counts = rng.integers(1, 30, 9)
        padded = lambda bounds: sum(n * min(b for b in bounds if b >= x) for x, n in zip(lengths, counts))
        best = min(padded((*inner, lengths[-1])) for inner in itertools.combinations(lengths[:-1], 2))
        assert padded(packing.best_boundaries(lengths, counts, 3)) == best


def test_batches_keep_the_budget_and_every_byte(spark, monkeypatch):
    monkeypatch.setattr(packing, "BLOCK_ROWS", 50)
    rng = random.Random(3)
    texts = {i: "é" * rng.choice([0, 3, 30, 200]) + "x" * rng.randrange(90) for i in range(400)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = packing.packed_texts(docs, max_length=128, budget=512, buckets=4).collect()
    joined, batches = {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        joined[r.doc_id] = joined.get(r.doc_id, b"") + bytes(r.content)
        batches.setdefault(r.batch_id, []).append(r)
    assert joined == {i: t.encode() for i, t in texts.items()}
    assert sorted(batches) == list(range(len(batches)))
    for batch in batches.values():
        assert len({r.padded_length for r in batch}) == 1 and max(r.length for r in batch) <= batch[0].padded_length
        assert batch[0].padded_length * len(batch) <= 512 and sorted(r.slot for r in batch) == list(range(len(batch)))


def test_texts_of_equal_length_without_ids_stay_apart(spark):
    texts = [(None, "aaaa"), (None, "bbbb"), (None, "cccc"), (None, "cccc"), (7, "dddd"), (7, "eeee"), (None, None), (None, "")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    rows = corpus_pipeline.pack_batches(spark, docs, "").collect()
    assert sorted((str(r.doc_id), bytes(r.content).decode()) for r in rows) == sorted((str(i), t or "") for i, t in texts)
    assert len({(r.batch_id, r.slot) for r in rows}) == len(texts)


def test_every_shard_matches_the_mixture(spark, monkeypatch):
    monkeypatch.setattr(shards, "BLOCK_ROWS", 60)
    docs = spark.range(1000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"),
                                    F.when(F.col("id") < 600, "hot").when(F.col("id") < 900, "warm").alias("source"))
    rows = shards.interleaved(docs, "source", "doc_id", 10).collect()
    for shard in range(10):
        own = [r for r in rows if r.shard == shard]
        assert sorted(r.slot for r in own) == list(range(100))
        for source, share in (("hot", 60), ("warm", 30), (None, 10)):
            assert abs(sum(r.source == source for r in own) - share) <= 1
    again = shards.interleaved(docs.repartition(7), "source", "doc_id", 10).collect()
    assert sorted((r.doc_id, r.shard, r.slot) for r in rows) == sorted((r.doc_id, r.shard, r.slot) for r in again)


def _least(roles):
    """The least cost by trying every action at every turn."""
    best = np.inf
    open_paths = [(chat_repair.START, 0.0, 0)]
    while open_paths:
        state, cost, at = open_paths.pop()
        if at == len(roles):
            best = min(best, cost + chat_repair.closing(state))
            continue
        for after, (step, _, _) in enumerate(chat_repair.steps(roles[at])[state]):
            if step < np.inf:
                open_paths.append((after, cost + step, at + 1))
    return best


def test_repaired_chats_are_legal_and_cheapest(spark, monkeypatch):
    monkeypatch.setattr(chat_repair, "STRETCH", 3)  # chats are cut as very long ones are
    rng, rows = random.Random(8), []
    for chat in range(60):
        # These turns are made up for the test.
        rows += [(chat, i, rng.choice(["user", "assistant", "system", "User ", "tool", None]), rng.choice(["hi", None, "<|user|>"]))
                 for i in range(rng.randrange(1, 8))]
    found = chat_repair.repaired_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert len(found) == len(rows)
    for chat in {r[0] for r in rows}:
        own = sorted((r for r in found if r.conv_id == chat), key=lambda r: (r.stretch, r.place))
        text = "".join(r.rendered for r in own)
        turns = re.findall(r"<\|(system|user|assistant)\|>\n.*?<\|end\|>\n", text, re.S)
        assert re.fullmatch("s?(ua)+", "".join(t[0] for t in turns)) and text.count("<|end|>") == len(turns)
        roles = [(r[2] or "?").strip().lower() for r in rows if r[0] == chat]
        assert sum(r.cost for r in own) == _least(roles)


def test_turns_of_any_numbers_are_cut_into_small_stretches(spark, monkeypatch):
    monkeypatch.setattr(chat_repair, "STRETCH", 5)
    # These turns are made up for the test: many have no chat, or repeat a turn number or lack it.
    rows = [(None, i % 2, "user", f"hi {i}") for i in range(40)] + [(1, None if i % 3 else 7, "assistant", "hi") for i in range(23)]
    found = chat_repair.repaired_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    for chat, size in ((None, 40), (1, 23)):
        own = sorted((r for r in found if r.conv_id == chat), key=lambda r: (r.stretch, r.place))
        assert [(r.stretch, r.place) for r in own] == [divmod(i, 5) for i in range(size)]
        turns = [r.turn for r in own]
        assert turns == sorted(turns, key=lambda t: (t is None, t))
        assert sum(r.cost for r in own) == min(_cheapest([r[2] for r in rows if r[0] == chat]))


def _cheapest(roles):
    """The cost of each last state, its closing with it."""
    cost = np.array([0, np.inf, np.inf, np.inf])
    for role in roles:
        cost = (cost[:, None] + [[step[0] for step in row] for row in chat_repair.steps(role)]).min(axis=0)
    return cost + [chat_repair.closing(state) for state in range(4)]


def test_odd_chats(spark):
    schema = "conv_id long, turn long, role string, text string, action int, unit string"
    assert chat_repair.repaired_chats(spark.createDataFrame([], schema)).collect() == []
    rows = [(None, None, None, None, 1, "?"), (1, 0, "user", "hi", 1, "?"), (1, 0, "user", "hi", 1, "?")]
    assert len(chat_repair.repaired_chats(spark.createDataFrame(rows, schema)).collect()) == 3


def test_small_sources_are_spread(spark):
    rows = spark.range(2000).selectExpr("id", "concat('s', id) as source")
    counts = {r.shard: r["count"] for r in shards.interleaved(rows, "source", "id", 40).groupBy("shard").count().collect()}
    assert counts == dict.fromkeys(range(40), 50)
    mixed = rows.where("id < 400").union(spark.range(2000, 12000).selectExpr("id", "'large' as source"))
    small = shards.interleaved(mixed, "source", "id", 40).where("source != 'large'").groupBy("shard").count().collect()
    assert len(small) == 40 and max(r["count"] for r in small) < 30
