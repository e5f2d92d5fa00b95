"""Work on groups of any size: bounded units, exact ranks, linked components."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.llm.stores import stored


def pair_units(df: DataFrame, group: str, parts: Column, member: str) -> DataFrame:
    """Deal each group to units in which every two of its members meet.

    ``parts`` says in how many parts a group is cut. A group of one part is one
    unit; a larger one has a unit for each pair of parts, so no task ever holds
    a whole hot group. Adds ``unit`` (struct of group and the two parts).
    """
    cut = df.withColumn("_n", parts.cast("int")).withColumn("_p", F.pmod(F.xxhash64(member), "_n").cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.greatest("_n", F.lit(1)) - 1))
    return (cut.withColumn("_q", other)
            .withColumn("unit", F.struct(F.col(group).alias("g"), F.least("_p", "_q").alias("a"),
                                         F.greatest("_p", "_q").alias("b")))
            # Members of one part meet in every unit of the part, so its own unit is spare.
            .where("_n = 1 or _p != _q").drop("_n", "_p", "_q"))


def by_unit(df: DataFrame, *columns: str) -> DataFrame:
    """Rows of a unit side by side in one partition, as ``unit_tables`` wants them."""
    return (df.select(F.xxhash64("unit").alias("_u"), "unit", *columns)
            .repartition("_u").sortWithinPartitions("_u", "unit").drop("unit"))


def unit_tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Whole units from batches sorted by their first column; holds one unit at a time."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(0).to_numpy(zero_copy_only=False)
        cuts = [0, *((keys[1:] != keys[:-1]).nonzero()[0] + 1).tolist(), len(keys)]
        for start, end in zip(cuts, cuts[1:]):
            if held and held[-1].column(0)[-1].as_py() != keys[start]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)


def ranked(df: DataFrame, group: list[str], position: Column, order: list[Column], name: str,
           blocks: int) -> DataFrame:
    """Exact row numbers from 0 inside each group, without one task per group.

    ``position`` is a number in [0, 1) that rises with ``order``. Rows are dealt
    to ``blocks`` ranges of it, numbered inside their range, and moved up by the
    counts of the ranges before. ``df`` is read twice.
    """
    # A struct equals another with nulls in the same places, and as the key of both
    # the window and the join it needs one shuffle for the two.
    cut = (df.withColumn("_b", F.least(F.floor(position * blocks), F.lit(blocks - 1)).cast("int"))
           .withColumn("_g", F.struct(F.lit(0).alias("_"), *group)))
    before = Window.partitionBy("_g").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    starts = cut.groupBy("_g", "_b").agg(F.count("*").alias("_c")).select(
        "_g", "_b", F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_before"))
    inside = F.row_number().over(Window.partitionBy("_g", "_b").orderBy(*order))
    return (cut.withColumn("_r", inside).join(starts, ["_g", "_b"])
            .withColumn(name, (F.col("_r") - 1 + F.col("_before")).cast("long"))
            .drop("_b", "_g", "_r", "_before"))


def numbered(df: DataFrame, group: str, order: list[Column], name: str) -> DataFrame:
    """Row numbers from 0 inside each group, for an ``order`` of any values.

    Rows are sorted by ranges of group and order together, so neither a large group
    nor a common value is one task. A row's number is its place in its range, moved
    up by the group's counts in the ranges before. Equal rows are numbered as they come.
    """
    every = [F.col(group), *order, F.col("_row")]
    placed = stored(df.withColumn("_row", F.monotonically_increasing_id()).repartitionByRange(*every).sortWithinPartitions(*every)
                    .drop("_row").withColumn("_at", F.monotonically_increasing_id()))
    # The upper bits of these ids are the range, the lower 33 the place in it.
    cut = placed.withColumn("_b", F.shiftright("_at", 33))
    before = Window.partitionBy(group).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    starts = cut.groupBy(group, "_b").agg(F.min("_at").alias("_first"), F.count("*").alias("_c")).select(
        group, "_b", (F.col("_first") - F.coalesce(F.sum("_c").over(before), F.lit(0))).alias("_start"))
    return cut.join(starts, [group, "_b"]).withColumn(name, F.col("_at") - F.col("_start")).drop("_b", "_at", "_start")


def connected(edges: DataFrame) -> DataFrame:
    """Smallest reachable id for each linked id, by alternating stars.

    ``edges`` has two long columns. Each round points every node at the smallest
    neighbour of its neighbours; the links become stars after a few rounds, even
    along chains. Returns ``id`` and ``component`` for all ids but the smallest
    of each component. Equal ends and nulls link nothing.
    """
    x, y = (F.col(c) for c in edges.columns)
    links = stored(edges.select(F.greatest(x, y).alias("a"), F.least(x, y).alias("b")).where(x != y).distinct())
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == seen or not state[0]:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
        seen = state
        both = links.union(links.select("b", "a"))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(low, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = stored(small.union(low).distinct())
