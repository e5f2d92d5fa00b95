"""Training batches with little padding, from optimal length buckets.

Texts are cut to pieces of at most ``MAX_LENGTH`` tokens, where a token is a
UTF-8 byte and each text ends with one end mark. Dynamic programming over the
histogram of all piece lengths finds the bucket boundaries with the least
padding. Inside a bucket, pieces in random order fill batches up to a budget of
padded tokens.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.groups import ranked
from shopflow.llm.shards import BLOCK_ROWS, unit_interval
from shopflow.llm.stores import stored

MAX_LENGTH = 8192
BUDGET = 65_536
BUCKETS = 16


def best_boundaries(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Boundaries, each the longest length of its bucket, that minimise the padded total.

    ``lengths`` rise; ``counts`` says how often each occurs.
    """
    size, before = len(lengths), np.append(0, np.cumsum(counts)).astype(np.float64)
    cost = np.append(0.0, np.full(size, np.inf))
    steps = []
    for _ in range(min(buckets, size)):
        new, cut = np.full(size + 1, np.inf), np.zeros(size + 1, int)
        for end in range(1, size + 1):
            total = cost[:end] + lengths[end - 1] * (before[end] - before[:end])
            cut[end] = total.argmin()
            new[end] = total[cut[end]]
        cost = new
        steps.append(cut)
    out, end = [], size
    for cut in reversed(steps):
        out.append(int(lengths[end - 1]))
        end = cut[end]
    return out[::-1]


def packed(docs: DataFrame, max_length: int = MAX_LENGTH, budget: int = BUDGET, buckets: int = BUCKETS) -> DataFrame:
    """Every piece of every document with its place in a batch.

    Reads ``doc_id`` and ``text`` and ignores other columns. Returns ``doc_id``,
    ``text_length`` (of the whole text), ``piece`` (from 0), ``start`` (bytes before it),
    ``length`` (tokens; the last piece has the end mark), ``bucket``, ``padded_length``,
    ``batch_id`` (gapless from 0) and ``slot``. A null text counts as empty and is a
    piece of one end mark. No batch exceeds ``budget``.
    """
    size = F.coalesce(F.octet_length(F.col("text").cast("string")), F.lit(0))
    # Texts without an id are spread by what they say.
    sizes = docs.select("doc_id", F.xxhash64("text").alias("_said"), size.alias("_size"))
    return _placed(sizes, ["_said"], max_length, budget, buckets).drop("_said")


def _placed(sizes: DataFrame, key: list[str], max_length: int = MAX_LENGTH, budget: int = BUDGET,
            buckets: int = BUCKETS) -> DataFrame:
    """``packed`` pieces of texts of ``_size`` bytes. The columns of ``key`` tell apart
    rows that share a ``doc_id`` or have none, and are kept."""
    if budget < max_length:
        raise ValueError("a batch must hold a piece of the greatest length")
    nameless = [F.when(F.col("doc_id").isNull(), F.col(c)) for c in key]
    pieces = stored(
        sizes.select("doc_id", *key, (F.col("_size") + 1).cast("long").alias("text_length"))
        .select("*", F.explode(F.expr(f"sequence(0L, (text_length - 1) div {max_length})")).alias("piece"))
        .withColumn("start", F.col("piece") * max_length)
        .withColumn("length", F.least(F.col("text_length") - F.col("start"), F.lit(max_length)))
        .withColumn("_at", unit_interval(F.xxhash64("doc_id", "piece", "length", *nameless))))

    histogram = pieces.groupBy("length").agg(F.count("*").alias("n")).orderBy("length").toPandas()
    lengths, counts = histogram["length"].to_numpy(), histogram["n"].to_numpy()
    bounds = best_boundaries(lengths, counts, buckets) if len(lengths) else [max_length]
    ends = np.searchsorted(lengths, bounds, "right")
    totals = np.diff(np.append(0, np.append(0, np.cumsum(counts))[ends]))
    rows = [budget // b for b in bounds]
    firsts = np.append(0, np.cumsum([-(-int(t) // r) for t, r in zip(totals, rows)]))

    pieces = pieces.withColumn("bucket", sum((F.col("length") > b).cast("int") for b in bounds[:-1]) + F.lit(0))
    order = [F.col(c) for c in ("_at", "doc_id", "piece", "length", *key)]
    placed = ranked(pieces, ["bucket"], F.col("_at"), order, "_place", -(-max(1, int(counts.sum())) // BLOCK_ROWS))
    pick = lambda values: F.element_at(F.array(*[F.lit(int(v)) for v in values]), F.col("bucket") + 1)
    return (placed.withColumn("padded_length", pick(bounds)).withColumn("_rows", pick(rows))
            .withColumn("batch_id", (pick(firsts[:-1]) + F.expr("_place div _rows")).cast("long"))
            .withColumn("slot", F.expr("_place % _rows").cast("int")).drop("_at", "_place", "_rows"))


def packed_texts(docs: DataFrame, **limits: int) -> DataFrame:
    """``packed`` pieces with their ``content``, the bytes of each. Rows may share a
    ``doc_id`` or have none: each is a text of its own."""
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    # Numbers given to rows only hold once they are written.
    texts = stored(docs.select("doc_id", text.alias("_text")).withColumn("_row", F.monotonically_increasing_id()))
    placed = _placed(texts.select("doc_id", "_row", F.octet_length("_text").alias("_size")), ["_row"], **limits)
    return (placed.join(texts.select("_row", "_text"), "_row")
            .withColumn("content", F.expr("substring(_text, cast(start + 1 as int), cast(length as int))")).drop("_row", "_text"))
