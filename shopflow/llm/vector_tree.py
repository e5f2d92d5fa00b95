"""Approximate nearest neighbours with a hierarchical k-means tree.

The tree is fitted on a bounded sample and every vector is indexed under the leaf
it descends to. A query walks the tree best bin first: a priority queue holds the
nodes seen so far by their centre's inner product with the query, and yields leaves
one by one. How many leaves are visited is calibrated on the sample: visits widen
until the wanted share of true neighbours is found. A query whose leaves hold too few
rows by then goes on until they hold enough.

Rows are stored by leaf. Queries that descend to the same leaves travel together, and
only to the parts of the rows that hold leaves they visit. A query's k-th match among
rows that all tasks know bounds its search in every part, so that few matches are passed
on besides the final ones, however many parts there are.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.llm.rows import with_computed
from shopflow.llm.stores import stored
from shopflow.llm.vectors import best, dealt, each_length, matrix, met, ranked_matches, units, usable

NEIGHBOURS = 20
RECALL = 0.95
BRANCHES = 16
DEPTH = 2
#: About how many vectors the tree is fitted on, and how many of them calibrate the visits.
SAMPLE = 20_000
TRIALS = 500
#: Rows and queries of a unit.
UNIT_ROWS = 4096
UNIT_QUERIES = 512
#: About how many components the rows have together that give each query its bound, and
#: how many queries get theirs at once.
KNOWN = 1 << 21
BOUNDED = 256


@dataclass
class VectorTree:
    """Nodes by number, the root being 0; a leaf has no children but a leaf number."""
    centres: np.ndarray
    children: list[np.ndarray]
    leaf: np.ndarray
    visits: int = 1

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf that each vector descends to, by the nearest centre at each node."""
        node = np.zeros(len(vectors), int)
        while (inner := self.leaf[node] < 0).any():
            for parent in np.unique(node[inner]):
                own = np.flatnonzero(node == parent)
                node[own] = self.children[parent][_nearest(vectors[own], self.centres[self.children[parent]])]
        return self.leaf[node]

    def visited(self, query: np.ndarray, held: np.ndarray, wanted: int) -> np.ndarray:
        """For each leaf, whether the query goes there: to ``visits`` leaves, and on
        until they hold ``wanted`` rows; ``held`` has the rows of each."""
        out = np.zeros(len(held), bool)
        for place, leaf in enumerate(self.walk(query)):
            if place >= self.visits and wanted <= 0:
                break
            out[leaf] = True
            wanted -= held[leaf]
        return out

    def walk(self, query: np.ndarray) -> Iterator[int]:
        """Leaves for a query, best bin first."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if self.leaf[node] >= 0:
                yield int(self.leaf[node])
            else:
                below = self.children[node]
                for far, child in zip((-self.centres[below] @ query).tolist(), below.tolist()):
                    heapq.heappush(queue, (far, child))


def _nearest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (vectors @ centres.T - 0.5 * (centres ** 2).sum(axis=1)).argmax(axis=1)


def _split(vectors: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """k-means centres, at most ``BRANCHES`` and none without members."""
    centres = np.unique(vectors[rng.choice(len(vectors), min(BRANCHES, len(vectors)), replace=False)], axis=0)
    for _ in range(12):
        near = _nearest(vectors, centres)
        centres = np.stack([vectors[near == i].mean(axis=0) for i in np.unique(near)])
    return centres[np.unique(_nearest(vectors, centres))]


def fit_tree(sample: np.ndarray, k: int = NEIGHBOURS, recall: float = RECALL) -> VectorTree:
    """A tree over ``sample`` with as many visits as ``recall`` takes there."""
    rng = np.random.default_rng(11)
    centres, children, leaf, leaves = [np.zeros(sample.shape[1])], [np.zeros(0, int)], [-1], 0
    open_nodes = [(0, sample, 0)]
    while open_nodes:
        node, own, depth = open_nodes.pop()
        below = _split(own, rng) if depth < DEPTH and len(own) > BRANCHES else own[:0]
        if len(below) < 2:
            leaf[node], leaves = leaves, leaves + 1
            continue
        near, first = _nearest(own, below), len(centres)
        children[node] = np.arange(first, first + len(below))
        for i, centre in enumerate(below):
            centres.append(centre)
            children.append(np.zeros(0, int))
            leaf.append(-1)
            open_nodes.append((first + i, own[near == i], depth + 1))
    tree = VectorTree(np.stack(centres), children, np.array(leaf))

    at, needed = tree.leaves(sample) if len(sample) else np.zeros(0, int), []
    for trial in rng.choice(len(sample), min(TRIALS, len(sample)), replace=False):
        scores = sample @ sample[trial]
        scores[trial] = -np.inf
        place = np.empty(leaves, int)
        place[list(tree.walk(sample[trial]))] = np.arange(leaves)
        needed.append(place[at[np.argsort(-scores)[:min(k, len(sample) - 1)]]])
    needed = np.sort(np.concatenate(needed)) if needed else np.zeros(0, int)
    while tree.visits < leaves and (needed < tree.visits).sum() < recall * len(needed):
        tree.visits += 1
    return tree


def _scores(queries: np.ndarray, query_ids: np.ndarray, visits: np.ndarray,
            rows: np.ndarray, ids: np.ndarray, leaf: np.ndarray) -> np.ndarray:
    """Inner products of queries with the rows in leaves they visit, other than their own;
    minus infinity elsewhere."""
    scores = np.full((len(queries), len(ids)), -np.inf)
    for number in np.unique(leaf):
        own, who = np.flatnonzero(leaf == number), np.flatnonzero(visits[:, number])
        # Not a matrix product: equal vectors must get equal scores wherever they stand.
        scores[np.ix_(who, own)] = np.einsum("qd,rd->qr", queries[who], rows[own])
    scores[query_ids[:, None] == ids[None, :]] = -np.inf
    return np.fmax(scores, -np.inf)


def _known_rows(index: DataFrame, parts: int, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Vectors, ids and leaves of the first rows of each part, by id."""
    wanted = max(1, KNOWN // width)
    each, step = -(-wanted // parts), -(-parts // wanted)
    some = index.where(F.col("rows_part") % step == 0).select(
        F.slice("rows_embedding", 1, each * width), F.slice("rows_vec_id", 1, each), F.slice("rows_leaf", 1, each)).toArrow()
    flat, ids, leaf = (c.combine_chunks().flatten().to_numpy(zero_copy_only=False) for c in some.columns)
    order = np.argsort(ids, kind="stable")
    return flat.reshape(len(ids), width)[order], ids[order], leaf[order]


def nearest_vectors(vectors: DataFrame, query: str, k: int = NEIGHBOURS, recall: float = RECALL) -> DataFrame:
    """The ``k`` rows with the largest inner product found for each query row.

    Reads ``vec_id`` and ``embedding`` and ignores other columns; ``query`` is a
    condition on ``vec_id``. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``, with ties to smaller ids; a row never matches its own id. Vectors that
    are null or zero, or hold null or non-finite components, take no part; others meet
    those of their own length. Rows that repeat an id are one query, with the smallest
    vector, but candidates each.
    """
    return each_length(usable(vectors, zero=False), lambda rows: _nearest_rows(rows, query, k, recall))


def _nearest_rows(rows: DataFrame, query: str, k: int, recall: float) -> DataFrame:
    """``nearest_vectors`` among usable rows of one length."""
    share = min(1.0, SAMPLE / max(1, rows.count()))
    chosen = F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(1 << 20)) < share * (1 << 20)
    sample = rows.where(chosen).limit(2 * SAMPLE).orderBy("vec_id").toPandas()
    wide = np.stack(sample["embedding"]).astype(float) if len(sample) else np.zeros((0, 1))
    fitted = fit_tree(wide, k, recall)
    shared = rows.sparkSession.sparkContext.broadcast(fitted)

    def indexed(batch: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array(shared.value.leaves(matrix(batch.column("embedding"), batch.num_rows)), pa.int64())]

    def visited(batch: pa.RecordBatch) -> list[pa.Array]:
        # A query's own rows do not count, wherever they are.
        own, queries = batch.column("own").to_pylist(), matrix(batch.column("embedding"), batch.num_rows)
        visits = [shared.value.visited(q, held, k + n) for q, n in zip(queries, own)]
        return [*indexed(batch), pa.array(visits, pa.list_(pa.bool_()))]

    def parts(batch: pa.RecordBatch) -> list[pa.Array]:
        every = [v.values.to_numpy(zero_copy_only=False).reshape(-1, len(held)).any(axis=0) for v in batch.column("queries_visits")]
        return [pa.array([np.unique(np.concatenate([np.arange(first[i], last[i] + 1) for i in np.flatnonzero(leaves & (held > 0))]))
                          for leaves in every], pa.list_(pa.int32()))]

    def bounded(batch: pa.RecordBatch) -> list[pa.Array]:
        # The score and id of the k-th match among the known rows; later ones are not needed.
        rows, ids, leaf = known.value
        least, last = np.full(batch.num_rows, -np.inf), np.full(batch.num_rows, np.iinfo(np.int64).max)
        for start in range(0, batch.num_rows, BOUNDED):
            some = batch.slice(start, BOUNDED)
            scores = _scores(matrix(some.column("embedding"), some.num_rows), some.column("vec_id").to_numpy(),
                             matrix(some.column("visits"), some.num_rows), rows, ids, leaf)
            for i, columns in enumerate(best(scores, ids, k)):
                if len(columns) == k:
                    least[start + i], last[start + i] = scores[i, columns[-1]], ids[columns[-1]]
        return [pa.array(least), pa.array(last)]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for unit in units(batches):
            queries, ids, least = unit.queries_vec_id, unit.rows_vec_id, unit.queries_least
            scores = _scores(unit.queries_embedding, queries, unit.queries_visits, unit.rows_embedding, ids, unit.rows_leaf[:, 0])
            scores[(scores < least) | ((scores == least) & (ids > unit.queries_last))] = -np.inf
            columns = [c[scores[i, c] > -np.inf] for i, c in enumerate(best(scores, ids, k))]
            which, flat = np.repeat(np.arange(len(queries)), [len(c) for c in columns]), np.concatenate(columns)
            yield pa.RecordBatch.from_arrays([pa.array(queries[which]), pa.array(ids[flat]), pa.array(scores[which, flat])],
                                             ["query_id", "vec_id", "score"])

    index = dealt(with_computed(rows, {"leaf": T.LongType()}, indexed), UNIT_ROWS, "rows", near="leaf")
    held, first, last = np.zeros((3, fitted.leaf.max() + 1), int)
    for leaf, *place in (index.select("rows_part", F.explode("rows_leaf").alias("leaf")).groupBy("leaf")
                         .agg(F.count("*"), F.min("rows_part"), F.max("rows_part")).collect()):
        held[leaf], first[leaf], last[leaf] = place
    known = rows.sparkSession.sparkContext.broadcast(_known_rows(index, int(last.max()) + 1, wide.shape[1]))
    asked = rows.where(query).groupBy("vec_id").agg(F.min("embedding").alias("embedding"), F.count("*").alias("own"))
    asked = with_computed(asked, {"leaf": T.LongType(), "visits": T.ArrayType(T.BooleanType())}, visited).drop("own")
    asked = stored(with_computed(asked, {"least": T.DoubleType(), "last": T.LongType()}, bounded))
    asked = with_computed(dealt(asked, UNIT_QUERIES, "queries", near="leaf"), {"parts": T.ArrayType(T.IntegerType())}, parts)
    found = met(index, asked, F.col("parts")).drop("parts")
    return ranked_matches(found.mapInArrow(scored, "query_id long, vec_id long, score double"), k, F.col("score"))
