"""Shards that each hold the same mixture of sources.

The rows of every source are put in a seeded random order. A row's rank divided
by the size of its source is its fractional rank; sorted by it, all sources
progress evenly from 0 to 1, and equal cuts of that order are shards with the
mixture of the whole, whose row counts differ by one at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.llm.groups import ranked
from shopflow.llm.stores import stored

SHARDS = 40
#: About how many rows one task numbers at a time.
BLOCK_ROWS = 20_000


def unit_interval(hashed: Column) -> Column:
    """A 64-bit hash as a number in [0, 1)."""
    return F.shiftrightunsigned(hashed, 11) * F.lit(2.0 ** -53)


def interleaved(rows: DataFrame, source: str, key: str, shards: int = SHARDS, seed: int = 0) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard).

    Rows without a source form a source of their own; rows that share a ``key``
    are ordered by their other columns. Columns named ``shard`` or ``slot`` are
    replaced. An empty table stays empty.
    """
    rows = rows.drop("shard", "slot")
    every = [F.col(c) for c in rows.columns]
    rows = stored(rows.withColumn("_at", unit_interval(F.xxhash64(F.lit(seed), *every)))
                  .withColumn("_tie", F.xxhash64(*every)))
    total = rows.count()
    blocks = -(-max(total, 1) // BLOCK_ROWS)
    sizes = rows.groupBy(F.col(source).alias("_source")).agg(F.count("*").alias("_size"))
    order = [F.col("_at"), F.col(key), F.col("_tie")]
    # Each source starts at a place of its own, so small ones do not all fall into the middle.
    offset = unit_interval(F.xxhash64(F.lit(seed), F.col(source)))
    placed = (ranked(rows, [source], F.col("_at"), order, "_rank", blocks)
              .join(sizes, F.col(source).eqNullSafe(F.col("_source")))
              .withColumn("_part", (F.col("_rank") + offset) / F.col("_size")))
    placed = ranked(placed, [], F.col("_part"), [F.col("_part"), F.col(source), F.col(key), F.col("_tie")], "_place", blocks)
    shard = F.expr(f"_place * {shards} div {max(total, 1)}")
    return (placed.withColumn("shard", shard.cast("int"))
            .withColumn("slot", F.expr(f"_place - (shard * {total}L + {shards - 1}) div {shards}"))
            .drop("_at", "_tie", "_rank", "_source", "_size", "_part", "_place"))


def write_shards(docs: DataFrame, folder: str, shards: int = SHARDS, seed: int = 0) -> None:
    """Whole documents as a new folder with one subfolder per shard, in slot order."""
    (interleaved(docs, "source", "doc_id", shards, seed).repartition(shards, "shard")
     .sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(folder))


def document_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """The shard and slot of every document, with its stored size and checksum.

    ``size`` is the text's UTF-8 bytes and 16 more. The row counts of shards are
    even (``law``); where documents go if a shard is added is not fixed, so
    ``grown_shard`` is null. A null text has no bytes and checksum 0.
    """
    rows = docs.select("doc_id", "source", (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
                       F.coalesce(F.crc32(F.col("text").cast("binary")), F.lit(0)).cast("long").alias("text_crc32"))
    return interleaved(rows, "source", "doc_id", shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
