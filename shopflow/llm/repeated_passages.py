"""Passages that occur more than once in a corpus, word for word.

A window of so many words is repeated if the same words in a row start anywhere else.
Compressed indexes of the texts find such windows by backward search, but no text has to
meet all indexes:

1. The smallest hash of the short sequences inside a window is its anchor. Equal windows
   have equal anchors, and neighbouring windows mostly share theirs: they form a run.
   Equal runs are counted as one passage.
2. Passages whose anchor occurs only once hold no repeated window. The others are dealt to
   shards by their anchors, so windows that could be equal meet in one shard.
3. Each shard builds an index of its passages and streams them through it. The longest
   repeated stretch that ends at a word tells which windows occur elsewhere.

If very many different passages share an anchor, such as a line in every page, their
windows are dealt to shards one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.llm.groups import by_unit, unit_tables
from shopflow.llm.rows import with_computed
from shopflow.llm.stores import stored
from shopflow.llm.word_index import WordIndex
from shopflow.llm.words import mixed, sequence_hashes, slices, word_spans

WINDOW = 35
#: Most windows of a run. An anchor has as many words as fit into a window this often.
RUN = 26
#: About how many words a shard indexes, and how many passages may share an anchor.
SHARD_WORDS = 1_000_000
SHARED_ANCHOR = 20_000

_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_PLACE = ["_key", "_row"]


def _cased_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes, and for each row where its words start and end."""
    words, starts, _ = word_spans(data, offsets, _SPACE, cased=True)
    return words, np.searchsorted(starts, offsets)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` values in a row."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def _runs(width: int):
    """The runs of each text: first window ``at``, number of windows ``n``, ``anchor``, hash of all
    words ``passage``, and ``times``, which is 2 if a run could repeat itself."""
    size = width - RUN + 1

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, _, data, offsets in slices(batch.column("text")):
                words, bounds = _cased_words(data, offsets)
                if len(words) < width:
                    continue
                parts = np.zeros(len(words) - size + 1, np.uint64)
                for i in range(size):
                    parts = parts * np.uint64(0xD6E8FEB86659FD93) + words[i:i + len(parts)]
                parts = mixed(parts)
                anchors = _least(parts, RUN)
                row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
                own = row[:len(anchors)]
                whole = own == row[width - 1:]
                new = np.append(True, (anchors[1:] != anchors[:-1]) | (own[1:] != own[:-1]))
                place = np.arange(len(anchors))
                first = np.flatnonzero(whole & (new | ((place - np.maximum.accumulate(np.where(new, place, 0))) % RUN == 0)))
                if not len(first):
                    continue
                last = np.append(first[1:], len(anchors))
                n = np.append(0, np.cumsum(whole))
                n = n[last] - n[first]
                close = np.zeros(len(parts) + 1, np.int64)
                for apart in range(1, RUN):
                    close[1:len(parts) - apart + 1] |= parts[apart:] == parts[:len(parts) - apart]
                close = np.cumsum(close)
                times = 1 + (close[first + n - 1 + RUN] > close[first])
                at = pa.array(start + own[first])
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).take(at) for c in _PLACE), pa.array((first - bounds[own[first]]).astype(np.int32)),
                     pa.array(n.astype(np.int32)), pa.array(anchors[first].view(np.int64)),
                     pa.array(sequence_hashes(words, first, first + n + width - 1).view(np.int64)), pa.array(times.astype(np.int32))],
                    [*_PLACE, "at", "n", "anchor", "passage", "times"])

    return split


def _spelled(width: int):
    """The word hashes of the wanted passages of each text."""
    names = ["at", "n", "anchor", "passage", "count"]

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = batch.column("wanted")
            ends = wanted.offsets.to_numpy() - wanted.offsets[0].as_py()
            at, n, anchor, passage, count = (wanted.flatten().field(c).to_numpy() for c in names)
            for start, end, data, offsets in slices(batch.column("text")):
                words, bounds = _cased_words(data, offsets)
                mine = slice(ends[start], ends[end])
                first = at[mine] + np.repeat(bounds[:-1], np.diff(ends[start:end + 1]))
                sizes = n[mine] + width - 1
                cuts = np.append(0, np.cumsum(sizes))
                every = np.arange(cuts[-1]) + np.repeat(first - cuts[:-1], sizes)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor[mine]), pa.array(passage[mine]), pa.array(count[mine]), pa.array(n[mine]),
                     pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), pa.array(words[every].view(np.int64)))],
                    ["anchor", "passage", "count", "n", "words"])

    return spell


def _searched(width: int):
    """Repeated windows of the passages of each shard, as a bit mask."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in unit_tables(batches):
            shard = shard.combine_chunks()
            words = shard.column("words").chunk(0)
            n = shard.column("n").to_numpy().astype(np.int64)
            index = WordIndex(words.flatten().to_numpy(), n + width - 1, shard.column("count").to_numpy())
            masks = index.repeated_windows(n, width)
            found = pa.array(masks != 0)
            yield pa.RecordBatch.from_arrays([*(shard.column(c).chunk(0).filter(found) for c in ("anchor", "passage")),
                                              pa.array(masks[masks != 0])], ["anchor", "passage", "mask"])

    return search


def _repeats(texts: DataFrame, width: int) -> DataFrame:
    """For each text with repeated windows, their places: ``repeats`` has the first window
    of each run and a mask of those repeated. ``texts`` has a ``text`` and two keys."""
    runs = stored(texts.mapInArrow(_runs(width), "_key long, _row long, at int, n int, anchor long, passage long, times int"))
    anchors = runs.groupBy("anchor").agg(F.sum("times").alias("times")).where("times > 1")
    runs = stored(runs.drop("times").join(anchors, "anchor", "left_semi"))
    passages = runs.groupBy("anchor", "passage").agg(
        F.count("*").alias("count"), *(F.first(c).alias(c) for c in (*_PLACE, "at", "n")))
    passages = stored(passages.join(passages.groupBy("anchor").agg(F.count("*").alias("sharing")), "anchor"))
    total = passages.agg(F.coalesce(F.sum(F.col("n") + width - 1), F.lit(0))).first()[0]

    def spelled(chosen: DataFrame) -> DataFrame:
        wanted = chosen.groupBy(*_PLACE).agg(F.collect_list(F.struct("at", "n", "anchor", "passage", "count")).alias("wanted"))
        return texts.join(wanted.hint("merge"), _PLACE).select("text", "wanted").mapInArrow(
            _spelled(width), "anchor long, passage long, count long, n int, words array<long>")

    def searched(spelled: DataFrame) -> DataFrame:
        unit = F.pmod(F.xxhash64("anchor"), F.lit(-(-max(total, 1) // SHARD_WORDS)))
        return by_unit(spelled.withColumn("unit", unit), "anchor", "passage", "count", "n", "words").mapInArrow(
            _searched(width), "anchor long, passage long, mask long")

    found = searched(spelled(passages.where(F.col("sharing") <= SHARED_ANCHOR)))
    common = passages.where(F.col("sharing") > SHARED_ANCHOR)
    if common.take(1):
        windows = stored(spelled(common).select("anchor", "passage", "count", F.posexplode(
            F.transform(F.sequence(F.lit(1), F.col("n")), lambda i: F.slice("words", i, width))).alias("window", "words"))
            .withColumn("first", F.xxhash64("words")).withColumn("second", F.xxhash64(F.lit(1), "words")))
        single = windows.groupBy(F.col("first").alias("anchor"), F.col("second").alias("passage")).agg(
            F.sum("count").alias("count"), F.first("words").alias("words")).withColumn("n", F.lit(1))
        single = searched(single).select(F.col("anchor").alias("first"), F.col("passage").alias("second"))
        found = found.union(windows.join(single, ["first", "second"]).groupBy("anchor", "passage").agg(
            F.bit_or(F.expr("shiftleft(1L, window)")).alias("mask")))
    return (runs.join(stored(found), ["anchor", "passage"]).groupBy(*_PLACE)
            .agg(F.collect_set(F.struct("at", "mask")).alias("_repeats")))


def without_repeated_passages(docs: DataFrame, width: int = WINDOW) -> DataFrame:
    """``docs`` with ``kept_text``: the words that no repeated window covers, joined by one space.

    A window is ``width`` words in a row (26 to 86), in the same case and spelling; it is
    repeated if its words also start anywhere else in ``text``, be it in the same document. All
    copies are removed, and windows are judged on the texts as they came. Also adds
    ``n_words`` and ``n_removed``; columns with these names are replaced, all others pass.
    Null texts and those without words become empty. Rows that are equal are copies of each other.
    """
    if not RUN <= width <= 86:
        raise ValueError("windows must have 26 to 86 words")
    text = F.col("text").cast("string")
    keyed = docs.withColumn("_key", F.xxhash64(text)).withColumn("_row", F.xxhash64(text, F.col("doc_id").cast("string"), F.lit(1)))
    # These lists grow with the texts, so they are never broadcast.
    repeats = _repeats(keyed.select(text.alias("text"), *_PLACE), width).hint("merge")
    keyed = keyed.join(repeats, _PLACE, "left").drop(*_PLACE)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        texts, sizes, removed = [], [], []
        for text, repeats in zip(batch.column("text").cast(pa.large_string()).cast(pa.large_binary()), batch.column("_repeats")):
            words = (text.as_py() or b"").split()
            sizes.append(len(words))
            if repeats.is_valid:
                at, mask = (repeats.values.field(c).to_numpy() for c in ("at", "mask"))
                run, window = np.nonzero(mask[:, None] >> np.arange(RUN) & 1)
                change = np.zeros(len(words) + 1, np.int64)
                np.add.at(change, at[run] + window, 1)
                np.add.at(change, at[run] + window + width, -1)
                words = [word for word, covering in zip(words, np.cumsum(change).tolist()) if not covering]
            removed.append(sizes[-1] - len(words))
            texts.append(b" ".join(words))
        return [pa.array(texts, pa.binary()).cast(pa.string()), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64())]

    return with_computed(keyed, {"kept_text": T.StringType(), "n_words": T.LongType(), "n_removed": T.LongType()},
                         compute).drop("_repeats")


def kept_digests(docs: DataFrame) -> DataFrame:
    """How many words every document has and loses, and a digest of what is left."""
    return without_repeated_passages(docs.select("doc_id", "text")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
