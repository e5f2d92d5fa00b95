"""Vectors from list columns as numpy matrices, and the best matches of queries."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.llm.stores import stored


def usable(vectors: DataFrame, zero: bool) -> DataFrame:
    """``vec_id`` and ``embedding`` as doubles, of the rows that can take part.

    Left out are null vectors, empty ones, those with null or non-finite
    components, and unless ``zero`` those of zeros alone.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding"))
    finite = "embedding is not null and size(embedding) > 0 and vec_id is not null and forall(embedding, x -> " \
             "x is not null and not isnan(x) and abs(x) < double('infinity'))"
    rows = rows.where(finite)
    if not zero:
        rows = rows.where("exists(embedding, x -> x != 0)")
    return rows


def each_length(rows: DataFrame, search: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The results of a search among the vectors of each length, as only equal lengths have
    an inner product. A table holds vectors of one length or a few."""
    size = F.size("embedding")
    lengths = sorted(r.n for r in rows.select(size.alias("n")).distinct().collect()) or [0]
    return reduce(DataFrame.union, [search(rows.where(size == F.lit(n))) for n in lengths])


def matrix(column: pa.Array, rows: int) -> np.ndarray:
    """A list column of equal lengths as a matrix."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(rows, len(flat) // max(rows, 1))


def dealt(df: DataFrame, size: int, name: str, near: str | None = None) -> DataFrame:
    """``df`` in even parts of about ``size`` rows, each packed into one row.

    With ``near``, parts are ranges of that column, so equal values share few parts. A part
    is sorted by ``vec_id``. Returns ``{name}_part`` (from 0) and for each column of ``df``
    an array ``{name}_{column}`` with all its values, lists end to end.
    """
    parts = -(-max(df.count(), 1) // size)
    kinds = {f.name: f.dataType.elementType if isinstance(f.dataType, T.ArrayType) else f.dataType for f in df.schema}

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, size):
                part = batch.slice(start, size)
                flat = [part.column(c).flatten() if pa.types.is_list(part.column(c).type) else part.column(c) for c in kinds]
                yield pa.RecordBatch.from_arrays(
                    [part.column("part")[:1], *(pa.ListArray.from_arrays(pa.array([0, len(f)], pa.int32()), f) for f in flat)],
                    [f"{name}_part", *(f"{name}_{c}" for c in kinds)])

    types = ", ".join(f"{name}_{c} array<{kind.simpleString()}>" for c, kind in kinds.items())
    even = df.repartitionByRange(parts, near, F.xxhash64("vec_id")) if near else df.repartition(parts)
    even = even.sortWithinPartitions("vec_id").withColumn("part", F.spark_partition_id())
    return stored(even.mapInArrow(pack, f"{name}_part int, {types}"))


def met(rows: DataFrame, queries: DataFrame, parts: Column) -> DataFrame:
    """Units of a part of ``queries`` with each part of ``rows`` whose number is in ``parts``.

    Rows move once and queries to where they are needed. A merge join holds one part of
    the rows at a time, however many queries come to it.
    """
    return (queries.drop("queries_part").withColumn("rows_part", F.explode(parts))
            .join(rows.hint("merge"), "rows_part").drop("rows_part"))


def units(batches: Iterator[pa.RecordBatch]) -> Iterator[SimpleNamespace]:
    """The arrays of each unit by name; embeddings and other lists have a row for each id."""
    for batch in batches:
        for i in range(batch.num_rows):
            flat = {c: batch.column(c)[i].values.to_numpy(zero_copy_only=False) for c in batch.schema.names}
            yield SimpleNamespace(**{c: v if c.endswith("_vec_id") else v.reshape(len(flat[c.split("_")[0] + "_vec_id"]), -1)
                                     for c, v in flat.items()})


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> Iterator[np.ndarray]:
    """For each row of scores the columns of its ``k`` highest, ties to smaller ids;
    minus infinity takes no part. ``ids`` must rise."""
    cut = np.full(len(scores), -np.inf)
    if scores.shape[1] > k:
        cut = np.partition(scores, scores.shape[1] - k, axis=1)[:, -k]
    for row, low in zip(scores, cut):
        sure = np.flatnonzero(row > low)
        tied = np.flatnonzero(row == low)[:k - len(sure)] if low > -np.inf else sure[:0]
        columns = np.concatenate([sure, tied])
        yield columns[np.lexsort((ids[columns], -row[columns]))]


def ranked_matches(found: DataFrame, k: int, score: Column) -> DataFrame:
    """The ``k`` best of all matches of each query with their rank from 1."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", score.alias("score")))
