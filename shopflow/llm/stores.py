"""Intermediate tables in the cluster's shared folder.

Iterative and reused steps write their rows as Parquet under the session's
``spark.checkpoint.dir`` and read them back. That cuts the lineage, so a lost
executor costs one stage and not the whole job.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rows of a few numbers that make up some 30 MB, which every executor can hold.
SMALL_ROWS = 500_000


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors share. Where none is set, a session on one machine
    gets a new one; on a cluster executors would not see each other's files."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; it must name a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="shopflow-")
        spark.conf.set("spark.checkpoint.dir", folder)
    return folder


_passing: list[list[str]] = []


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that ``stored`` wrote inside the block when it ends. What
    the block is for must be stored with ``lasting``."""
    _passing.append([])
    try:
        yield
    finally:
        jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
        for path in map(jvm.org.apache.hadoop.fs.Path, _passing.pop()):
            path.getFileSystem(conf).delete(path, True)


@contextmanager
def bucketed_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame, str, int], DataFrame]]:
    """A function that stores rows in ``buckets`` by the hash of a column, for the time
    of the block. Two tables with as many buckets are joined on that column where they
    lie, however often: neither is shuffled. Tasks write one file for each bucket they hold."""
    names = []

    def write(df: DataFrame, column: str, buckets: int) -> DataFrame:
        name = f"bucketed_{uuid.uuid4().hex}"
        names.append(name)
        df.write.bucketBy(buckets, column).format("parquet").saveAsTable(name)
        return spark.table(name)

    try:
        yield write
    finally:
        for name in names:
            spark.sql(f"DROP TABLE IF EXISTS {name}")


def stored(df: DataFrame, lasting: bool = False) -> DataFrame:
    """``df`` written once to the shared folder and read back."""
    spark = df.sparkSession
    path = os.path.join(shared_folder(spark), f"table-{uuid.uuid4().hex}")
    if _passing and not lasting:
        _passing[-1].append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """``df``, of a few numbers a row, to be broadcast into a join if its count allows;
    else the join shuffles as usual. Count a stored table, not a long plan."""
    return F.broadcast(df) if df.count() <= SMALL_ROWS else df
