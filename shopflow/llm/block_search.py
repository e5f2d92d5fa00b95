"""Exact top-k search by block-at-a-time pruning.

Vectors become whole numbers; each dimension is a term. Rows sorted by id form
blocks with a forward index (their values) and, for each term, the largest and the
smallest value in the block. A query adds up these maxima to a bound on any score in
a block, visits blocks from the highest bound down, and stops when the bound falls
below its k-th score so far.

Queries meet all rows in units: a part of the rows with a part of the queries, so no
task holds more than one of each. A query's k-th score among a few rows that all tasks
know bounds its search in every unit from the start.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.llm.rows import with_computed
from shopflow.llm.vectors import dealt, each_length, matrix, met, ranked_matches, units, usable

BEST = 5
SCALE = 256
BLOCK = 64
#: Rows and queries of a unit.
UNIT_ROWS = 4096
UNIT_QUERIES = 1024
#: Rows that give each query its first bound.
FIRST_ROWS = 1024


def search(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray,
           k: int, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of the ``k`` best rows of each query, padded with minus infinity.

    ``ids`` must rise. A row with the query's own id takes no part. Rows that score
    below ``least``, a number for each query, may be missing.
    """
    starts = np.arange(0, len(rows), BLOCK)
    high, low = np.maximum.reduceat(rows, starts), np.minimum.reduceat(rows, starts)
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    order = np.argsort(-bounds, axis=1, kind="stable")
    top, top_ids = np.full((len(queries), k), -np.inf), np.full((len(queries), k), np.iinfo(np.int64).max)
    active = np.arange(len(queries))
    for step in range(len(starts)):
        block = order[active, step]
        hopeful = bounds[active, block] >= np.maximum(top[active, -1], least[active])  # an equal score can have a smaller id
        active, block = active[hopeful], block[hopeful]
        for number in np.unique(block):
            own, span = active[block == number], slice(number * BLOCK, (number + 1) * BLOCK)
            scores = queries[own] @ rows[span].T
            scores[query_ids[own][:, None] == ids[span][None, :]] = -np.inf
            better = scores.max(axis=1) >= np.maximum(top[own, -1], least[own])
            own, scores = own[better], scores[better]
            every = np.hstack([top[own], scores])
            every_ids = np.hstack([top_ids[own], np.broadcast_to(ids[span], scores.shape)])
            keep = np.lexsort((every_ids, -every), axis=1)[:, :k]
            top[own], top_ids[own] = np.take_along_axis(every, keep, 1), np.take_along_axis(every_ids, keep, 1)
    return top, top_ids


def top_matches(vectors: DataFrame, query: str, k: int = BEST) -> DataFrame:
    """The ``k`` rows with the highest inner product of whole-number vectors.

    Reads ``vec_id`` and ``embedding`` and ignores other columns; ``query`` is a
    condition on ``vec_id``. A component x counts as floor(256 x). Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, with ties to smaller ids; a
    row never matches its own id. Rows that repeat an id are one query, with the
    smallest vector, but candidates each. Vectors that are null or hold null or
    non-finite components take no part; others meet those of their own length. Scores
    are exact below 2^53.
    """
    return each_length(usable(vectors, zero=True), lambda rows: _top_rows(rows, query, k))


def _top_rows(rows: DataFrame, query: str, k: int) -> DataFrame:
    """``top_matches`` among usable rows of one length."""
    rows = rows.withColumn("embedding", F.transform("embedding", lambda x: F.floor(x * SCALE).cast("double")))

    index = dealt(rows, UNIT_ROWS, "rows")
    some = index.select(F.slice("rows_vec_id", 1, FIRST_ROWS),
                        F.expr(f"slice(rows_embedding, 1, {FIRST_ROWS} * int(size(rows_embedding) / size(rows_vec_id)))")).first()
    known_ids, flat = (np.array(some[0], np.int64), np.array(some[1], float)) if some else (np.zeros(0, np.int64), np.zeros(0))
    width = len(flat) // max(len(known_ids), 1)
    shared = rows.sparkSession.sparkContext.broadcast((known_ids, flat.reshape(len(known_ids), width)))

    def bounded(batch: pa.RecordBatch) -> list[pa.Array]:
        queries, (ids, known) = matrix(batch.column("embedding"), batch.num_rows), shared.value
        scores = np.hstack([np.full((len(queries), k), -np.inf), queries @ known.T])
        scores[:, k:][batch.column("vec_id").to_numpy()[:, None] == ids[None, :]] = -np.inf
        return [pa.array(np.partition(scores, -k, axis=1)[:, -k])]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for unit in units(batches):
            least = unit.queries_least[:, 0]
            top, top_ids = search(unit.queries_embedding, unit.queries_vec_id, unit.rows_embedding, unit.rows_vec_id, k, least)
            who, at = np.nonzero((top > -np.inf) & (top >= least[:, None]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(unit.queries_vec_id[who]), pa.array(top_ids[who, at]), pa.array(top[who, at].astype(np.int64))],
                ["query_id", "vec_id", "score"])

    asked = rows.where(query).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    queries = dealt(with_computed(asked, {"least": T.DoubleType()}, bounded), UNIT_QUERIES, "queries")
    last = index.agg(F.coalesce(F.max("rows_part"), F.lit(0))).first()[0]
    found = met(index, queries, F.sequence(F.lit(0), F.lit(last)))
    return ranked_matches(found.mapInArrow(scored, "query_id long, vec_id long, score long"), k, F.col("score"))
