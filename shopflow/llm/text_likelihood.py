"""Likelihood of texts by prediction by partial matching (PPM) over bytes.

The model is a trie of all byte strings of the training texts up to ``ORDER + 1``
bytes, with their counts. Each byte is predicted from the longest context in the
trie. If it never followed there, an escape leads to the context one byte shorter,
where the symbols already ruled out are excluded; below the empty context all
symbols are equally likely. A text ends with a symbol of its own, so the
probabilities of all texts sum to one.

The trie grows with the training texts, so it is never in one place: its strings
are dealt to units by their contexts, and each unit scores the strings that fall
to it. As a yardstick, each text also gets a smoothed unigram score of its words.
Scores of common strings and words are looked up in bounded broadcast tables; all
others are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.groups import unit_tables
from shopflow.llm.language_id import id_remainder
from shopflow.llm.stores import stored
from shopflow.llm.tables import Lookup, Tally, summed
from shopflow.llm.words import hashed_words, slices

ORDER = 5
#: Strings and words of at least one in so many are broadcast.
STRING_SHARE = 1 << 22
WORD_SHARE = 1 << 21
#: About how many strings of the trie are a unit.
UNIT_STRINGS = 1 << 16
SMOOTHING = 0.1
DISCOUNT = 0.5
#: These bytes occur in no UTF-8 text: what stands before a text, and its end.
_BEFORE, _END = 0xFE, 0xFF
_END_WORD = np.uint64(1)
_TAG = 56


def byte_strings(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each byte and end of each text, it and the ``ORDER`` bytes before it as
    one number, the last byte lowest; and where each text starts in that array."""
    rows = len(offsets) - 1
    stream = np.full(len(data) + (ORDER + 1) * rows, _BEFORE, np.uint8)
    shift = np.repeat(np.arange(rows), np.diff(offsets)) * (ORDER + 1) + ORDER
    stream[np.arange(len(data)) + shift] = data
    ends = offsets[1:] + (ORDER + 1) * np.arange(1, rows + 1) - 1
    stream[ends] = _END
    strings = np.zeros(len(stream), np.uint64)
    for back in range(ORDER, -1, -1):
        strings <<= np.uint64(8)
        strings[back:] |= stream[:len(stream) - back]
    real = np.ones(len(stream), bool)
    real[(np.append(0, ends[:-1] + 1)[:, None] + np.arange(ORDER)).ravel()] = False
    return strings[real], offsets[:-1] + np.arange(rows)


def _order_key(strings: np.ndarray, order: int) -> np.ndarray:
    return (strings & np.uint64((1 << 8 * (order + 1)) - 1)) | np.uint64((order + 1) << _TAG)


@dataclass
class ByteModel:
    """The trie as flat tables; all values are natural logarithms.

    ``first``: of a string whose context is the longest known. ``count``: of a
    string reached by escapes. ``up``: of leaving a context that is the longest
    known, and ``down``: what to take off where the escapes end, one context below.
    """
    strings: np.ndarray
    first: np.ndarray
    count: np.ndarray
    contexts: np.ndarray
    up: np.ndarray
    down: np.ndarray

    def prepared(self) -> ByteModel:
        self.string_at, self.context_at = Lookup(self.strings), Lookup(self.contexts)
        return self

    def score(self, strings: np.ndarray) -> np.ndarray:
        """The log-probability of the last byte of each string after those before it."""
        out = np.zeros(len(strings))
        left = np.arange(len(strings))
        acc, down = np.zeros(len(left)), np.full(len(left), np.nan)
        for order in range(ORDER, -1, -1):
            found = self.string_at.find(_order_key(strings[left], order))
            hit = found >= 0
            at, fresh = found[hit], np.isnan(down[hit])
            out[left[hit]] = np.where(fresh, self.first[at], acc[hit] + self.count[at] - down[hit])
            left, acc, down = left[~hit], acc[~hit], down[~hit]
            node = self.context_at.find(_order_key(strings[left] >> np.uint64(8), order - 1))
            known = node >= 0
            acc = np.where(known & np.isnan(down), self.up[node], acc)
            down = np.where(known, self.down[node], down)
        out[left] = np.where(np.isnan(down), -np.log(256), acc - down)
        return out


def build_model(orders: np.ndarray, strings: np.ndarray, counts: np.ndarray, positions: int) -> ByteModel:
    """The model of all strings of the trie: their order, packed bytes and count.

    An escape weighs as much as what followed its context in training but is not
    in the trie, and takes ``DISCOUNT`` from the count of each symbol that is.
    """
    keys, first, count, contexts, up, down = [], [], [], [], [], []
    previous = None
    for order in range(ORDER + 1):
        own = np.flatnonzero(orders == order)
        own = own[np.argsort(strings[own])]
        string, n = strings[own], counts[own].astype(np.float64)
        if not len(own):
            break
        context, start, back = np.unique(string >> np.uint64(8), return_index=True, return_inverse=True)
        total, kinds = np.add.reduceat(n, start), np.diff(np.append(start, len(own))).astype(np.float64)
        if previous is None:
            lost = np.maximum(positions - total, 0)
            escape, rest = np.zeros(1), np.log(np.maximum(256 - kinds, 1))
            chain = np.zeros(1)
        else:
            low_string, low_n, low_context, low_total, low_kinds, low_lost, low_chain = previous
            same = np.minimum(np.searchsorted(low_string, context), len(low_string) - 1)
            lost = np.where(low_string[same] == context, np.maximum(low_n[same] - total, 0), 0)
            shorter = np.searchsorted(low_string, string & np.uint64((1 << 8 * order) - 1))
            parent = np.searchsorted(low_context, context & np.uint64((1 << 8 * (order - 1)) - 1))
            rest_total = low_total[parent] - np.add.reduceat(low_n[shorter], start)
            leave = low_lost[parent] + DISCOUNT * (low_kinds[parent] - kinds)
            some = leave > 0
            rest = np.where(some, np.log(np.where(some, rest_total + low_lost[parent], 1)), 0)
            escape = np.where(some, np.log(np.where(some, leave, 1)) - rest, 0)
            chain = low_chain[parent] + escape
        keys.append(_order_key(string, order))
        first.append(np.log(n - DISCOUNT) - np.log(total + lost)[back])
        count.append(np.log(n - DISCOUNT))
        contexts.append(_order_key(context, order - 1))
        up.append(np.log(lost + DISCOUNT * kinds) - np.log(total + lost) + chain)
        down.append(rest + chain)
        previous = string, n, context, total, kinds, lost, chain
    join = lambda parts, kind: np.concatenate(parts).astype(kind) if parts else np.zeros(0, kind)
    # One spare value at the end, which position -1 reads.
    return ByteModel(join(keys, np.uint64), join([*first, [0]], np.float32), join([*count, [0]], np.float32),
                     join(contexts, np.uint64), join([*up, [0]], np.float32), join([*down, [0]], np.float32))


def _tallied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words (kind 0) and byte strings (kind 1)."""
    tallies = (Tally(), Tally())

    def rows(kind: int, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), kind, np.int32)), pa.array(keys.view(np.int64)),
                                           pa.array(counts.astype(np.int64))], ["kind", "key", "n"])

    for batch in batches:
        for start, end, data, offsets in slices(batch.column("text")):
            words = np.append(hashed_words(data, offsets)[0], np.full(end - start, _END_WORD))
            for kind, keys in enumerate((words, byte_strings(data, offsets)[0])):
                yield from (rows(kind, *part) for part in tallies[kind].add(keys))
    for kind, tally in enumerate(tallies):
        yield from (rows(kind, *part) for part in tally.rest())


def count_corpus(texts: DataFrame) -> DataFrame:
    """Counts over all of ``text``: ``kind`` (0 word, 1 byte string), ``key`` and ``n``."""
    counted = texts.select("text").mapInArrow(_tallied, "kind int, key long, n long")
    return stored(counted.groupBy("kind", "key").agg(F.sum("n").alias("n")))


class StringScores:
    """The byte model of all counted ``strings`` (``key`` and ``n``), in units.

    What a string of three bytes or more needs to know of the trie are strings with
    the same two bytes before the last, so these two decide its unit. Shorter strings
    are a few ten thousand at most, and every unit has them.
    """

    def __init__(self, strings: DataFrame):
        self.strings = strings
        self.positions, distinct = strings.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
        self.units = -(-max(distinct, 1) // UNIT_STRINGS)
        pairs = strings.groupBy(F.col("key").bitwiseAND(0xFFFF).alias("key")).agg(F.sum("n").alias("n")).toPandas()
        pairs = pairs["key"].to_numpy(np.int64).view(np.uint64), pairs["n"].to_numpy(np.int64)
        self.short = [summed(pairs[0] & np.uint64(0xFF), pairs[1]), summed(*pairs)]

    def of(self, keys: DataFrame) -> DataFrame:
        """The distinct ``key`` of ``keys`` with the log10 probability of its last byte, ``score``."""
        short, positions = self.short, self.positions

        def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for unit in unit_tables(batches):
                key, n = unit.column("key").to_numpy().view(np.uint64), unit.column("n").to_numpy()
                asked, key, n = key[n == 0], key[n > 0], n[n > 0]
                if not len(asked):
                    continue
                levels = short + [summed(key & np.uint64((1 << 8 * (order + 1)) - 1), n) for order in range(2, ORDER + 1)]
                orders = np.repeat(np.arange(len(levels)), [len(level[0]) for level in levels])
                model = build_model(orders, *(np.concatenate(part) for part in zip(*levels)), positions).prepared()
                yield pa.RecordBatch.from_arrays([pa.array(asked.view(np.int64)), pa.array(model.score(asked) / np.log(10))],
                                                 ["key", "score"])

        unit = F.pmod(F.xxhash64(F.shiftright("key", 8).bitwiseAND(0xFFFF)), F.lit(self.units)).alias("unit")
        rows = self.strings.select("key", "n").union(keys.select("key", F.lit(0).cast("long"))).select(unit, "key", "n")
        return rows.repartition("unit").sortWithinPartitions("unit").mapInArrow(scored, "key long, score double")


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """``doc_id`` and all other columns of ``docs`` but ``text``, with the scores of each whole text.

    ``n_tokens`` counts the words and one end, ``n_known`` those that occur in
    ``training``, ``train_tokens`` all of ``training``. ``base_score`` is the unigram
    and ``score`` the byte model's log10 probability. A null text counts as empty.
    Without training texts both models spread their probability evenly.
    """
    counts = count_corpus(training)
    words = counts.where("kind = 0").select("key", "n")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    common = words.where(F.col("n") * WORD_SHARE >= total).toPandas()
    common_keys = common["key"].to_numpy(np.int64).view(np.uint64)
    norm = np.log10(total + SMOOTHING * (distinct + 1))
    common_scores = np.append(np.log10(common["n"].to_numpy() + SMOOTHING) - norm, 0)
    strings = StringScores(counts.where("kind = 1").select("key", "n"))
    frequent = strings.of(strings.strings.where(F.col("n") * STRING_SHARE >= strings.positions)).toPandas()
    shared = docs.sparkSession.sparkContext.broadcast(
        (frequent["key"].to_numpy(np.int64).view(np.uint64), np.append(frequent["score"].to_numpy(float), 0), common_keys, common_scores))

    passed = [c for c in docs.columns if c != "text"]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        string_keys, string_scores, keys, scores = shared.value
        string_at, word_at = Lookup(string_keys), Lookup(keys)
        for batch in batches:
            columns: list[list] = [[], [], [], [], [], [], []]
            for start, end, data, offsets in slices(batch.column("text")):
                found, bounds = hashed_words(data, offsets)
                at = word_at.find(found)
                ends = int(word_at.find(np.array([_END_WORD]))[0])
                known, sums = np.append(0, np.cumsum(at >= 0)), np.append(0, np.cumsum(scores[at]))
                rare, rare_bounds = found[at < 0].view(np.int64), np.append(0, np.cumsum(at < 0))[bounds]
                strings, starts = byte_strings(data, offsets)
                place = string_at.find(strings)
                other, other_bounds = strings[place < 0].view(np.int64), np.append(0, np.cumsum(place < 0))[np.append(starts, len(strings))]
                columns[0].append(np.diff(bounds) + 1)
                columns[1].append(np.diff(known[bounds]) + (ends >= 0))
                columns[2].append(np.diff(sums[bounds]) + (scores[ends] if ends >= 0 else np.log10(SMOOTHING) - norm))
                columns[3].append(np.add.reduceat(string_scores[place], starts))
                columns[4] += [rare[a:b] for a, b in zip(rare_bounds[:-1], rare_bounds[1:])]
                for a, b in zip(other_bounds[:-1], other_bounds[1:]):
                    for column, values in zip(columns[5:], summed(other[a:b])):
                        column.append(values)
            flat = [np.concatenate(c) if c else np.zeros(0) for c in columns[:4]]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in passed), pa.array(flat[0].astype(np.int64)), pa.array(flat[1].astype(np.int64)),
                 pa.array(flat[2].astype(float)), pa.array(flat[3].astype(float)), *(pa.array(c, pa.list_(pa.int64())) for c in columns[4:])],
                [*passed, "n_tokens", "_known", "_base", "score", "_rare", "_key", "_times"])

    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != "text")
    rows = stored(docs.mapInArrow(scored, f"{types}, n_tokens long, _known long, _base double, score double, _rare array<long>, "
                                         "_key array<long>, _times array<long>")
                  .withColumn("_row", F.monotonically_increasing_id()))
    rare = (rows.select("_row", F.explode("_rare").alias("key")).groupBy("_row", "key").agg(F.count("*").alias("times"))
            .join(words, "key", "left")
            .groupBy("_row").agg(F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("_more"),
                                 F.sum(F.col("times") * (F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING) - float(norm))).alias("_rest")))
    others = rows.select("_row", F.inline(F.arrays_zip("_key", "_times"))).withColumnRenamed("_key", "key")
    others = (others.join(strings.of(others.select("key").distinct()), "key")
              .groupBy("_row").agg(F.sum(F.col("_times") * F.col("score")).alias("_others")))
    zero = F.lit(0)
    return (rows.join(rare, "_row", "left").join(others, "_row", "left")
            .select(*passed, "n_tokens", (F.col("_known") + F.coalesce("_more", zero)).alias("n_known"),
                    F.lit(total).cast("long").alias("train_tokens"), (F.col("_base") + F.coalesce("_rest", zero)).alias("base_score"),
                    (rows["score"] + F.coalesce("_others", zero)).alias("score")))


def held_out_likelihoods(docs: DataFrame) -> DataFrame:
    """Scores of all documents by models that never saw a tenth of them."""
    docs = docs.select("doc_id", "text").withColumn("held_out", id_remainder(10) == 0)
    return score_texts(docs, docs.where("not held_out"))
