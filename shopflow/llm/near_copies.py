"""Near-duplicate documents by HyperMinHash.

Two documents are linked when their sets of five-word shingles have a Jaccard
similarity of 0.75 or more; linked documents form components, of which the
smallest id stays.

1. Each set becomes ``4 * BANDS`` registers of 16 bits: the shingle hashes are
   dealt to as many ranges, and a register keeps the leading-zero count and ten
   mantissa bits of the smallest hash in its range. Empty ranges borrow from a
   fixed random order of the others. Equal sets go on as one.
2. Four registers make a band of 64 bits. Documents that share a band meet in
   units of bounded size, where the share of equal registers, corrected for
   chance collisions, estimates their similarity. Only the links of a spanning
   forest leave a unit, never all pairs.
3. Documents joined by estimates above ``ESTIMATE`` form loose groups. Inside
   these, similarities are counted on the full sets.

At similarity 0.75 a pair misses all bands about once in 10^7, and an estimate is
below ``ESTIMATE`` by more than five standard deviations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.groups import by_unit, connected, pair_units, unit_tables
from shopflow.llm.stores import broadcast_if_small, passing_tables, stored
from shopflow.llm.words import hashed_words, mixed, slices

SHINGLE_WORDS = 5
BANDS = 48
ESTIMATE = 0.5
SIMILAR_PERCENT = 75
#: Most documents and shingles of a part of a group; a unit holds two parts.
PART_DOCUMENTS = 512
PART_SHINGLES = 2_000_000

_REGISTERS = 4 * BANDS
_RANGE = (1 << 64) // _REGISTERS
_EDGES = np.arange(_REGISTERS, dtype=np.uint64) * np.uint64(_RANGE)
_BORROW = np.argsort(np.random.default_rng(7).random((_REGISTERS, _REGISTERS)), axis=1)


def shingle_sets(text: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each row's whole text."""
    for _, _, data, offsets in slices(text):
        words, bounds = hashed_words(data, offsets)
        rolled = np.zeros(max(0, len(words) - SHINGLE_WORDS + 1), np.uint64)
        for i in range(SHINGLE_WORDS):
            rolled = rolled * np.uint64(0xD6E8FEB86659FD93) + words[i:i + len(rolled)]
        rolled = mixed(rolled)
        for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if end - start >= SHINGLE_WORDS:
                yield np.unique(rolled[start:end - SHINGLE_WORDS + 1])
            elif end > start:
                short = np.uint64(end - start)
                for word in words[start:end]:
                    short = mixed(np.array([short ^ word]))[0]
                yield np.array([short])
            else:
                yield np.zeros(0, np.uint64)


def registers(shingles: np.ndarray) -> np.ndarray:
    """The HyperMinHash registers of a sorted, non-empty set."""
    first = np.searchsorted(shingles, _EDGES)
    full = np.append(first[1:], len(shingles)) > first
    # As a double, a number shows its leading zeros as exponent, the bits after them as mantissa.
    low = ((shingles[first[full]] - _EDGES[full]) * np.uint64(_REGISTERS)).astype(np.float64) + 1.0
    bits = low.view(np.uint64) >> np.uint64(42)
    out = np.zeros(_REGISTERS, np.uint16)
    out[full] = (((1087 - (bits >> np.uint64(10))) << np.uint64(10)) | (bits & np.uint64(1023))).astype(np.uint16)
    if not full.all():
        empty = np.flatnonzero(~full)
        out[empty] = out[_BORROW[empty, full[_BORROW[empty]].argmax(axis=1)]]
    return out


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, keys, checks, bands = [], [], [], []
        for shingles in shingle_sets(batch.column("text")):
            sizes.append(len(shingles))
            keys.append(int(shingles.sum(dtype=np.uint64).view(np.int64)))
            checks.append(int(np.bitwise_xor.reduce(mixed(shingles)).view(np.int64)))
            bands.append(registers(shingles).view(np.int64) if len(shingles) else np.zeros(0, np.int64))
        starts = np.concatenate([[0], np.cumsum([len(b) for b in bands])]).astype(np.int32)
        flat = np.concatenate(bands) if bands else np.zeros(0, np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()),
             pa.array(checks, pa.int64()), pa.ListArray.from_arrays(pa.array(starts), pa.array(flat))],
            ["doc_id", "n_shingles", "set_key", "set_check", "bands"])


def _forest(linked: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A link from each document to the smallest one of its component."""
    label = np.arange(len(ids))
    while True:
        low = np.where(linked, label[None, :], len(ids)).min(axis=1)
        low = np.minimum(low, label)
        low = low[low]
        if (low == label).all():
            break
        label = low
    apart = label != np.arange(len(ids))
    return ids[apart], ids[label[apart]]


def _links(ids: np.ndarray, others: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(others, pa.int64())], ["a", "b"])


def _chance(sizes: np.ndarray) -> np.ndarray:
    """For each pair, how often registers of unrelated sets agree."""
    each = np.maximum(sizes / _REGISTERS, 1.0)[:, None]
    zeros = np.arange(40)
    share = (1 - 0.5 ** (zeros + 1)) ** each - np.where(zeros, (1 - 0.5 ** np.maximum(zeros, 1)) ** each, 0)
    return share @ share.T / 1024


def _estimated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for unit in unit_tables(batches):
        ids = unit.column("id").to_numpy()
        if len(ids) < 2:
            continue
        flat = unit.column("bands").combine_chunks().flatten().to_numpy()
        marks = flat.view(np.uint16).reshape(len(ids), _REGISTERS)
        equal = np.zeros((len(ids), len(ids)), np.int32)
        for i in range(len(ids)):
            equal[i] = (marks == marks[i]).sum(axis=1)
        chance = _chance(unit.column("n_shingles").to_numpy())
        yield _links(*_forest((equal / _REGISTERS - chance) / (1 - chance) >= ESTIMATE, ids))


def common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two sets share."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    flat = np.concatenate(sets)
    order = np.argsort(flat, kind="stable")
    flat, owner = flat[order], owner[order]
    new = np.append(True, flat[1:] != flat[:-1])
    column = np.cumsum(new) - 1
    shared = np.bincount(column)[column] > 1
    owner, column = owner[shared], np.cumsum(new[shared]) - 1
    counts, width = np.zeros((len(sets), len(sets)), np.float32), 4096
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        low, high = np.searchsorted(column, [start, start + width])
        has = np.zeros((len(sets), min(width, int(column[high - 1]) - start + 1)), np.float32)
        has[owner[low:high], column[low:high] - start] = 1
        counts += has @ has.T
    return counts.astype(np.int64)


def _confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for unit in unit_tables(batches):
        ids = unit.column("id").to_numpy()
        if len(ids) < 2:
            continue
        sets = [s for chunk in unit.column("text").chunks for s in shingle_sets(chunk)]
        sizes, common = np.array([len(s) for s in sets]), common_counts(sets)
        union = sizes[:, None] + sizes[None, :] - common
        yield _links(*_forest(100 * common >= SIMILAR_PERCENT * union, ids))


def near_copy_components(docs: DataFrame) -> DataFrame:
    """The component of near copies that each document belongs to.

    Reads ``doc_id`` and ``text`` and ignores other columns. Returns a row per
    input row: ``doc_id``, ``n_shingles`` (size of its set), ``component_id``
    (smallest id reachable over links, its own included) and ``kept`` (whether
    that is its own). Texts under five words count as one shingle; null texts and
    texts without words have none and are linked with nothing. Rows that share a
    ``doc_id`` count as one document and get one component, but for those without words.
    Without ``doc_id`` a row has no component and is kept.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sketches = stored(texts.mapInArrow(
        _sketches, "doc_id long, n_shingles long, set_key long, set_check long, bands array<long>"))
    same = ["n_shingles", "set_key", "set_check"]
    classes = stored(sketches.where("n_shingles > 0 and doc_id is not null").groupBy(*same)
                     .agg(F.min("doc_id").alias("id"), F.any_value("bands").alias("bands")))

    banded = classes.select("id", F.posexplode("bands").alias("band", "key"))
    buckets = (banded.groupBy("band", "key")
               .agg(F.count("*").alias("n"), F.sum(F.xxhash64("id").cast("decimal(20,0)")).alias("members"))
               .where("n > 1").groupBy("n", "members")  # the same documents often meet in many bands
               .agg(F.min(F.struct("band", "key")).alias("bucket")))
    met = banded.select("id", F.struct("band", "key").alias("bucket")).join(buckets, "bucket").select("bucket", "n", "id")
    units = pair_units(met.join(classes, "id"), "bucket", F.ceil(F.col("n") / PART_DOCUMENTS), "id")
    loose = connected(by_unit(units, "id", "n_shingles", "bands").mapInArrow(_estimated, "a long, b long"))

    members = loose.union(loose.select("component", "component").distinct()).join(classes.select("id", "n_shingles"), "id")
    sizes = members.groupBy("component").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("s"))
    parts = F.greatest(F.ceil(F.col("n") / PART_DOCUMENTS), F.ceil(F.col("s") / PART_SHINGLES))
    wanted = stored(members.select("id", "component").join(sizes, "component"))
    whole = texts.join(broadcast_if_small(wanted), F.col("id") == F.col("doc_id"))
    units = by_unit(pair_units(whole, "component", parts, "id"), "id", "text")
    links = units.mapInArrow(_confirmed, "a long, b long")
    # Different texts under one id are one document, so it links what their sets are linked with.
    repeated = sketches.where("n_shingles > 0").groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1 and doc_id is not null")
    several = sketches.select("doc_id", *same).join(repeated, "doc_id", "left_semi").join(classes.select("id", *same), same)
    linked = connected(links.union(several.select("doc_id", "id")))

    found = classes.drop("bands").join(linked, "id", "left").select(*same, F.coalesce("component", "id").alias("component_id"))
    return (sketches.drop("bands").join(found, same, "left")
            .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")))
            .select("doc_id", "n_shingles", "component_id",
                    F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept")))


def without_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row left of each component. Every row is judged by its own text,
    whether it shares its ``doc_id`` with others or has none."""
    # Numbers given to rows only hold once they are written.
    rows = stored(docs.withColumn("_copy_row", F.monotonically_increasing_id()))
    with passing_tables(docs.sparkSession):
        found = near_copy_components(rows.select(F.col("_copy_row").alias("doc_id"), "text"))
        copies = stored(found.where("not kept").select(F.col("doc_id").alias("_copy_row")), lasting=True)
    return rows.join(broadcast_if_small(copies), "_copy_row", "left_anti").drop("_copy_row")
