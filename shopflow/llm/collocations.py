"""Word collocations from suffix subtrees, partitioned by prefix.

Which words belong together is read off a suffix tree of all texts, cut at a depth of
three words. The tree is never in one place. Its first words are its branches: each is
dealt to one of many groups, so that a group has about as many suffixes as a memory
budget allows. A branch over the budget is cut one word deeper, and again if need be, and
its parts are dealt separately. Every group then builds its subtree on its own, and the
count of a phrase is the total of the leaves below it.

Languages have separate trees: a word's key also depends on its text's language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.llm.groups import unit_tables
from shopflow.llm.stores import stored
from shopflow.llm.tables import Tally, summed
from shopflow.llm.words import lowered, mixed, slices, word_spans

LEAST = 10
TOP = 2000
#: A phrase is part of a longer one if that makes up this share of its occurrences.
PART_PERCENT = 50
#: Most suffixes of a branch; groups hold about as many.
BUDGET = 1_000_000
#: Words that a task sorts at a time.
CHUNK = 2_000_000

_BREAKS = np.zeros(256, bool)
_BREAKS[[*b".,;:!?\n\v\f\r"]] = True
_BETWEEN = _BREAKS.copy()
_BETWEEN[[*b" \t"]] = True
_ODD = np.uint64(0x9E3779B97F4A7C15)


class Stream:
    """The words of a slice of texts in a row: their keys, and whether the next word follows in the same piece."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, languages: np.ndarray):
        words, self.starts, self.ends = word_spans(data, offsets, _BETWEEN)
        row = np.searchsorted(offsets, self.starts, "right") - 1
        self.keys = mixed(words ^ languages[row])
        self.rows = row
        broken = np.append(0, np.cumsum(_BREAKS[data]))[self.starts]
        self.linked = np.append((row[1:] == row[:-1]) & (broken[1:] == broken[:-1]), False)[:len(row)]


def _streams(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, Stream]]:
    """First row, bytes and words of each slice of ``text``; ``salt`` is a number for the language."""
    salt = batch.column("salt").to_numpy().view(np.uint64)
    for start, end, data, offsets in slices(batch.column("text"), 4 << 20):
        yield start, data, Stream(data, offsets, salt[start:end])


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words, and once in a task the spelling of each."""
    tally, seen = Tally(), np.zeros(0, np.uint64)

    def counts(keys: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(keys.view(np.int64)), pa.nulls(len(keys), pa.string()), pa.nulls(len(keys), pa.string()),
             pa.array(n.astype(np.int64))], ["key", "lang", "word", "n"])

    for batch in batches:
        for first, data, stream in _streams(batch):
            yield from (counts(*part) for part in tally.add(stream.keys))
            distinct, at = np.unique(stream.keys, return_index=True)
            place = np.searchsorted(seen, distinct)
            new = np.append(seen, 0)[place] != distinct if len(seen) else np.ones(len(distinct), bool)
            if new.any():
                seen, at, low = np.sort(np.concatenate([seen, distinct[new]])), at[new], lowered()[data]
                words = [low[a:b].tobytes() for a, b in zip(stream.starts[at].tolist(), stream.ends[at].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(distinct[new].view(np.int64)), batch.column("lang").take(pa.array(first + stream.rows[at])),
                     pa.array(words, pa.binary()).cast(pa.string()), pa.array(np.zeros(len(at), np.int64))],
                    ["key", "lang", "word", "n"])
    yield from (counts(*part) for part in tally.rest())


def _pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mixed(first * _ODD + second)


def _held(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key is among ``sorted_keys``."""
    if not len(sorted_keys):
        return np.zeros(len(keys), bool)
    return sorted_keys[np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)] == keys


def _large(counts: DataFrame, budget: int) -> np.ndarray:
    """The keys over the budget, sorted: at most one for each ``budget`` words there are."""
    return np.sort(counts.where(F.col("n") > budget).select("key").toPandas()["key"].to_numpy(np.int64).view(np.uint64))


def _pairs_of(large: np.ndarray):
    """Counts of the pairs that begin with one of the ``large`` words."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally = Tally()
        rows = lambda keys, n: pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n.astype(np.int64))], ["key", "n"])
        for batch in batches:
            for _, _, stream in _streams(batch):
                at = np.flatnonzero(stream.linked & _held(large, stream.keys))
                yield from (rows(*part) for part in tally.add(_pair(stream.keys[at], stream.keys[at + 1])))
        yield from (rows(*part) for part in tally.rest())

    return count


def _suffixes(groups: int, large: np.ndarray, large_pairs: np.ndarray):
    """Distinct suffixes of two or three words with their counts, dealt to groups by the
    branch they belong to. One row holds what a chunk of text has for a group."""
    def deal(words: np.ndarray, linked: np.ndarray, own: int) -> pa.RecordBatch:
        # Two more words than ``own`` complete the last suffixes.
        vocabulary, code = np.unique(words, return_inverse=True)
        code = np.append(code + 1, [0, 0]).astype(np.uint64)
        at = np.flatnonzero(linked[:own])
        third = np.where(np.append(linked, False)[at + 1], code[at + 2], 0)
        suffixes, n = summed(code[at] << np.uint64(42) | code[at + 1] << np.uint64(21) | third)
        spelled, low = np.append(np.uint64(0), vocabulary), np.uint64((1 << 21) - 1)
        columns = [spelled[(suffixes >> np.uint64(shift)) & low] for shift in (42, 21, 0)]
        branch, pairs = columns[0].copy(), _held(large, columns[0])
        branch[pairs] = _pair(columns[0][pairs], columns[1][pairs])
        triples = pairs & _held(large_pairs, branch)
        branch[triples] = _pair(branch[triples], columns[2][triples])
        group = (mixed(branch) % np.uint64(groups)).astype(np.int32)
        order = np.argsort(group, kind="stable")
        cuts = np.flatnonzero(np.append(True, np.diff(group[order]) != 0)) if len(order) else order
        ends = pa.array(np.append(cuts, len(order)).astype(np.int32))
        return pa.RecordBatch.from_arrays(
            [pa.array(group[order][cuts]), *(pa.ListArray.from_arrays(ends, pa.array(c[order].view(np.int64))) for c in columns),
             pa.ListArray.from_arrays(ends, pa.array(n[order].astype(np.int32)))], ["group", "first", "second", "third", "n"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for _, _, stream in _streams(batch):
                held.append((stream.keys, stream.linked))
                size += len(stream.keys)
                if size >= CHUNK:
                    yield from chunks(held)
                    held, size = [], 0
        yield from chunks(held)

    def chunks(held: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        if held:
            words, linked = (np.concatenate(x) for x in zip(*held))
            for start in range(0, len(words), CHUNK):
                yield deal(words[start:start + CHUNK + 2], linked[start:start + CHUNK + 2], CHUNK)

    return cut


def _subtrees(least: int, large_pairs: np.ndarray):
    """The phrases of each group that occur often enough. Pairs whose branches were cut
    below them are not ``whole``: other groups hold the rest of their leaves."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in unit_tables(batches):
            first, second, third, n = (group.column(c).combine_chunks().flatten().to_numpy() for c in ("first", "second", "third", "n"))
            order = np.lexsort((third, second, first))
            first, second, third, n = first[order], second[order], third[order], n[order].astype(np.int64)
            pair = np.append(True, (first[1:] != first[:-1]) | (second[1:] != second[:-1]))
            nodes = np.flatnonzero(pair)
            leaves = np.flatnonzero(pair | np.append(True, third[1:] != third[:-1]))
            for at, below in (nodes, np.zeros(len(nodes), np.int64)), (leaves, third[leaves]):
                count = np.add.reduceat(n, at)
                whole = ~_held(large_pairs, _pair(first[at].view(np.uint64), second[at].view(np.uint64)))
                kept = (count >= least) | ~whole
                if at is leaves:  # a pair at the end of a piece is a leaf without a third word
                    whole[:], kept = True, (count >= least) & (below != 0)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c[kept]) for c in (first[at], second[at], below, count, whole)],
                    ["first", "second", "third", "a", "whole"])

    return build


def phrase_counts(docs: DataFrame, least: int = LEAST, budget: int = BUDGET) -> tuple[DataFrame, DataFrame]:
    """All words with their counts (``key``, ``lang``, ``word``, ``n``), and the phrases of two or three
    words that occur at least ``least`` times (``first``, ``second``, ``third``, ``a``; ``third`` is 0 in a pair)."""
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und"))
    texts = docs.select(F.col("text").cast("string").alias("text"), lang.alias("lang"), F.xxhash64(lang).alias("salt"))
    words = stored(texts.mapInArrow(_words, "key long, lang string, word string, n long")
                   .groupBy("key").agg(F.max("lang").alias("lang"), F.max("word").alias("word"), F.sum("n").alias("n")))
    total = words.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    texts = texts.drop("lang")
    large = large_pairs = _large(words, budget)
    if len(large):
        large_pairs = _large(texts.mapInArrow(_pairs_of(large), "key long, n long").groupBy("key").agg(F.sum("n").alias("n")), budget)
    groups = -(-max(total, 1) // budget)
    dealt = texts.mapInArrow(_suffixes(groups, large, large_pairs),
                             "group int, first array<long>, second array<long>, third array<long>, n array<int>")
    found = stored(dealt.repartition(groups, "group").sortWithinPartitions("group")
                   .mapInArrow(_subtrees(least, large_pairs), "first long, second long, third long, a long, whole boolean"))
    parts = found.where("not whole").groupBy("first", "second", "third").agg(F.sum("a").alias("a")).where(F.col("a") >= least)
    return words, found.where("whole").drop("whole").union(parts)


def collocations(docs: DataFrame, least: int = LEAST, top: int = TOP, part_percent: int = PART_PERCENT,
                 budget: int = BUDGET) -> DataFrame:
    """The ``top`` phrases of each language whose words belong together most.

    Reads ``text`` and ``lang`` and ignores other columns. A-Z count as a-z. Words are
    divided by spaces and tabs, and phrases of two or three words do not cross line ends
    or any of ``.,;:!?``. Null texts count as empty, texts without a language as ``und``.
    Of a phrase that occurs ``a`` times, and its first part and the rest ``l`` and ``r``
    times, the ``score`` is the floor of 1000000 a a / (l r), at its lowest cut (ties: the
    shorter first part). Phrases of fewer than ``least`` occurrences are left out, as are those
    that lie in a longer one with ``part_percent`` of their occurrences or more. Returns
    ``lang``, ``rank`` from 1, ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of the language) and ``score``;
    ties go to the more frequent, then to the alphabetically first phrase.
    """
    words, phrases = phrase_counts(docs, least, budget)
    sizes = words.groupBy("lang").agg(F.sum("n").alias("n"))
    known = words.where(F.col("n") >= least)
    spelled = lambda at, *more: known.select(F.col("key").alias(at), F.col("word").alias(f"{at}_word"), F.col("n").alias(f"{at}_n"), *more)
    pairs = phrases.where("third = 0").drop("third")
    triples = phrases.where("third != 0")
    longer = triples.select("first", "second", "a").union(triples.select("second", "third", "a"))
    longer = longer.groupBy("first", "second").agg(F.max("a").alias("longer"))

    def cut(k: int, left: str, right: str) -> Column:
        # The product of three counts can pass 64 bits, but not 38 digits.
        wide = lambda c: f"cast({c} as decimal(15, 0))"
        score = F.expr(f"(cast(1000000 as decimal(7, 0)) * ({wide('a')} * {wide('a')})) div ({wide(left)} * {wide(right)})")
        return F.struct(score.alias("score"), F.lit(k).alias("k"), F.col(left).alias("l"), F.col(right).alias("r"))

    two = (pairs.join(longer, ["first", "second"], "left")
           .where(F.coalesce(100 * F.col("longer") < part_percent * F.col("a"), F.lit(True)))
           .join(spelled("first", "lang"), "first")
           .join(spelled("second"), "second")
           .select("lang", F.concat_ws(" ", "first_word", "second_word").alias("phrase"), "a", cut(1, "first_n", "second_n").alias("cut")))
    three = (triples.join(pairs.withColumnRenamed("a", "start_n"), ["first", "second"])
             .join(pairs.select(F.col("first").alias("second"), F.col("second").alias("third"), F.col("a").alias("rest_n")), ["second", "third"])
             .join(spelled("first", "lang"), "first")
             .join(spelled("second"), "second").join(spelled("third"), "third")
             .select("lang", F.concat_ws(" ", "first_word", "second_word", "third_word").alias("phrase"), "a",
                     F.least(cut(1, "first_n", "rest_n"), cut(2, "start_n", "third_n")).alias("cut")))

    best = [F.desc("cut.score"), F.desc("a"), F.col("phrase")]
    # The best of each of many slices first, so that no task ranks all phrases of a language.
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(256))).orderBy(*best)
    some = two.union(three).withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= top)
    ranked = some.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best))).where(F.col("rank") <= top)
    return ranked.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")

