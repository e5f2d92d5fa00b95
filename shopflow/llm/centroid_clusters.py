"""Exact k-means clusters with heap-ordered bounds.

A vector stays with its centroid for as long as the gap between its distances to the
second nearest and to the nearest centroid exceeds what the centroids have moved since
the gap was measured. Every cluster keeps a heap of these gaps, offset by the drift it
had gathered by then. A round pops only the vectors whose gap has expired, measures them
anew against all centroids, and reports by how much the sums of the clusters change.

Vectors are packed into blocks and stored once, in buckets. The heaps of a block are a
small second table in the same buckets, so a round reads the vectors where they lie and
writes only heaps. Vectors and centroids are whole numbers: sums, distances and ties are
exact, whatever the order of the work.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.stores import bucketed_tables, stored

CLUSTERS = 8
ROUNDS = 10
LENGTH = 64
SCALE = 1024
SEED = 3
#: Vectors of a block.
BLOCK = 8192
#: Most buckets of the stored tables; each holds more blocks beyond that.
MOST_BUCKETS = 10_000
#: Components must be smaller, or squared distances of whole numbers pass 64 bits.
LARGEST = 2.0 ** 17
#: Share of a distance that rounding may take from a gap.
_ROUNDING = 1e-9

_HEAPS = "block long, sizes array<int>, gaps array<double>, members array<int>, changes array<long>"


def _whole(batch: pa.RecordBatch, length: int) -> tuple[pa.Array, np.ndarray]:
    """Ids and whole numbers of the vectors that take part."""
    column = batch.column("embedding")
    batch = batch.filter(pc.fill_null(pc.equal(pc.list_value_length(column), length), False))
    values = batch.column("embedding").flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, length)
    usable = np.isfinite(values).all(axis=1)  # nulls have become NaN
    values = values[usable]
    if len(values) and np.abs(values).max() >= LARGEST:
        raise ValueError("components of 2^17 or more: squared distances would pass 64 bits")
    return batch.column("vec_id").filter(pa.array(usable)), np.floor(values * SCALE).astype(np.int32)


def _packed(length: int, clusters: int, seed: int):
    """Blocks of vectors, each one row with a number of its own, and the vectors of each
    block that could be first centroids: ``names`` are the hashes of their ids."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            every_id, every_vector = _whole(batch, length)
            for start in range(0, len(every_id), BLOCK):
                ids, vectors = every_id[start:start + BLOCK], every_vector[start:start + BLOCK]
                # Rows without an id come last: "~" follows all digits and letters.
                names = [hashlib.sha256(f"{seed}:{i}".encode()).hexdigest() if i is not None else "~" for i in ids.to_pylist()]
                last = heapq.nsmallest(clusters, names)[-1]
                first = [i for i, name in enumerate(names) if name <= last]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number], pa.int64()), _one_list(ids), _one_list(vectors.ravel()),
                     _one_list([names[i] for i in first]), pa.array([vectors[first].tolist()], pa.list_(pa.list_(pa.int32())))],
                    ["block", "vec_ids", "vectors", "names", "starts"])
                number += 1

    return pack


def _one_list(values) -> pa.Array:
    """A list column of one row."""
    values = values if isinstance(values, pa.Array) else pa.array(values)
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances of each vector to each centroid."""
    out = np.empty((len(vectors), len(centroids)), np.int64)
    for i, centroid in enumerate(centroids):
        apart = vectors - centroid
        out[:, i] = np.einsum("ij,ij->i", apart, apart)
    return out


class Heaps:
    """The heaps of one block: for each cluster, gaps offset by drift and the vectors they belong to."""

    def __init__(self, heaps: list[list[tuple[float, int]]], rows: int):
        self.heaps, self.rows = heaps, rows

    @classmethod
    def read(cls, sizes: list[int], gaps: list[float], members: list[int]) -> Heaps:
        entries, ends = list(zip(gaps, members)), np.cumsum(sizes).tolist()
        return cls([entries[end - size:end] for size, end in zip(sizes, ends)], len(entries))

    def clusters(self) -> np.ndarray:
        out = np.full(self.rows, -1)
        for cluster, heap in enumerate(self.heaps):
            out[[row for _, row in heap]] = cluster
        return out

    def expired(self, drift: np.ndarray) -> list[int]:
        """Take out the vectors whose gaps the drift of their cluster has used up."""
        out = []
        for heap, limit in zip(self.heaps, drift.tolist()):
            while heap and heap[0][0] <= limit:
                out.append(heapq.heappop(heap)[1])
        return out

    def place(self, rows: list[int], vectors: np.ndarray, centroids: np.ndarray, drift: np.ndarray) -> np.ndarray:
        """Measure ``vectors`` exactly and push them on the heaps of their nearest centroids,
        which are returned. Ties go to the smaller number."""
        squares = _distances(vectors, centroids)
        near = squares.argmin(axis=1)
        if len(centroids) > 1:
            least = np.sqrt(np.partition(squares, 1, axis=1)[:, :2])
            offset = drift[near]
            gaps = least[:, 1] - least[:, 0] + offset - _ROUNDING * (least.sum(axis=1) + offset)
        else:
            gaps = np.full(len(near), np.inf)
        for gap, row, cluster in zip(gaps.tolist(), rows, near.tolist()):
            heapq.heappush(self.heaps[cluster], (gap, row))
        return near


def _changes(vectors: np.ndarray, old: np.ndarray, new: np.ndarray, clusters: int) -> np.ndarray:
    """By how much each cluster's count and sums change; ``old`` is -1 for new vectors."""
    out = np.zeros((clusters, vectors.shape[1] + 1), np.int64)
    for cluster in range(clusters):
        for mine, sign in ((new == cluster) & (old != cluster), 1), ((old == cluster) & (new != cluster), -1):
            out[cluster, 0] += sign * mine.sum()
            out[cluster, 1:] += sign * vectors[mine].sum(axis=0)
    return out


def _assigned(centroids: np.ndarray, drift: np.ndarray):
    """A round over blocks: new heaps, and the changes they bring."""
    k = len(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in range(batch.num_rows):
                value = lambda name: batch.column(name)[block].values.to_numpy(zero_copy_only=False)
                vectors = value("vectors").reshape(-1, centroids.shape[1])
                if "gaps" in batch.schema.names:
                    heaps = Heaps.read(*(value(c).tolist() for c in ("sizes", "gaps", "members")))
                    old = heaps.clusters()
                    rows = heaps.expired(drift)
                else:
                    heaps, rows = Heaps([[] for _ in range(k)], len(vectors)), list(range(len(vectors)))
                    old = np.full(len(rows), -1)
                popped = vectors[rows].astype(np.int64)
                changes = _changes(popped, old[rows], heaps.place(rows, popped, centroids, drift), k)
                entries = [entry for heap in heaps.heaps for entry in heap]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("block").slice(block, 1), _one_list(np.array([len(heap) for heap in heaps.heaps], np.int32)),
                     _one_list(np.array([gap for gap, _ in entries], np.float64)),
                     _one_list(np.array([row for _, row in entries], np.int32)), _one_list(changes.ravel())],
                    ["block", "sizes", "gaps", "members", "changes"])

    return assign


def _measured(centroids: np.ndarray):
    """The cluster of each vector, and its squared distance."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in range(batch.num_rows):
                value = lambda name: batch.column(name)[block].values
                vectors = value("vectors").to_numpy(zero_copy_only=False).reshape(-1, centroids.shape[1])
                near = Heaps.read(*(value(c).to_pylist() for c in ("sizes", "gaps", "members"))).clusters()
                apart = vectors.astype(np.int64) - centroids[near]
                yield pa.RecordBatch.from_arrays(
                    [value("vec_ids"), pa.array(near, pa.int32()), pa.array(np.einsum("ij,ij->i", apart, apart))],
                    ["vec_id", "cluster", "distance"])

    return measure


def clustered(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, length: int = LENGTH,
              seed: int = SEED) -> tuple[DataFrame, list[list[int]]]:
    """Every vector with its cluster, and the final centroids.

    Reads ``vec_id`` and ``embedding`` and ignores other columns. Components count as
    floor(1024 x); vectors of another length than ``length`` and those with null or
    non-finite components are left out, and components of 2^17 or more are an error.
    The first centroids are the vectors whose ids have the smallest hashes. A round
    assigns each vector to its nearest centroid (ties: the smaller number) and moves
    each centroid to the floor of its vectors' mean; one without vectors stays. Rows
    that share an id, or have none, are vectors of their own. Returns ``vec_id``,
    ``cluster`` and ``distance`` (squared) for each vector, as a stored table.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    packed = rows.mapInArrow(_packed(length, clusters, seed), "block long, vec_ids array<long>, vectors array<int>, "
                                                              "names array<string>, starts array<array<int>>")
    with bucketed_tables(spark) as bucketed:
        buckets = min(-(-max(vectors.count(), 1) // BLOCK), MOST_BUCKETS)
        blocks = bucketed(packed, "block", buckets)
        first = (blocks.select(F.inline(F.arrays_zip("names", "starts"))).orderBy("names", "starts").limit(clusters)).collect()
        if not first:
            return spark.createDataFrame([], "vec_id long, cluster int, distance long"), []
        centroids = np.array([r.starts for r in first], np.int64)
        totals, drift = np.zeros((len(centroids), length + 1), object), np.zeros(len(centroids))
        blocks = joined = blocks.drop("names", "starts")
        for turn in range(rounds + 1):
            heaps = bucketed(joined.drop("vec_ids").mapInArrow(_assigned(centroids, drift), _HEAPS), "block", buckets)
            joined = blocks.join(heaps.drop("changes"), "block")
            if turn == rounds:
                break
            changes = heaps.select(F.posexplode("changes").alias("at", "n")).where("n != 0").groupBy("at").agg(F.sum("n").alias("n"))
            for at, n in changes.collect():
                totals[divmod(at, length + 1)] += n
            moved = np.array([[s // row[0] for s in row[1:]] if row[0] else old for row, old in zip(totals, centroids)], np.int64)
            steps = np.sqrt(((moved - centroids) ** 2).sum(axis=1))
            if not steps.any():
                break  # further rounds would change nothing
            # The nearest centroid may have moved away, and any other one closer.
            drift = drift + steps + [np.delete(steps, i).max(initial=0) for i in range(len(steps))]
            centroids = moved
        result = stored(joined.mapInArrow(_measured(centroids), "vec_id long, cluster int, distance long"))
    return result, centroids.tolist()


def cluster_report(vectors: DataFrame) -> DataFrame:
    """Every vector's cluster and distance, with the summed distances of the cluster and
    of all, and a digest of the final centroid."""
    found, centroids = clustered(vectors)
    digests = [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids)]
    sums = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())
    table = [(i, sums.get(i, 0), sum(sums.values()), digest) for i, digest in digests]
    known = found.sparkSession.createDataFrame(table, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(known), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
