"""An upsert sink for streaming rollups without a table format.

Each micro-batch appends the rows whose totals changed, tagged with the batch
id, to a fresh folder of its own. The current table is, per key, the row of the
highest batch id: replaying a batch after a restart writes rows equal to the
first attempt's, so readers see the same state, and no file is ever deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COLUMN = "_batch_id"
# Readers meet at most so many batches besides the merged rows.
MERGE_EVERY = 50


def write_version(changed: DataFrame, path: str, batch_id: int, keys: Sequence[str] = (),
                  merge_every: int = MERGE_EVERY) -> None:
    """Append one micro-batch's changed rows under ``path``. Given the ``keys``, every so many
    batches the current rows are written as one folder, and readers skip all batches before it."""
    spark = changed.sparkSession
    changed.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint")).write.parquet(f"{path}/batch={batch_id:012d}-{uuid.uuid4().hex}")
    if keys and (batch_id + 1) % merge_every == 0:
        _newest_rows(spark, path, keys).write.parquet(f"{path}/merged={batch_id:012d}-{uuid.uuid4().hex}")


def _folders_to_read(spark: SparkSession, path: str) -> list[str]:
    """The newest complete merged folder, if there is one, and all complete batches after it."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/*=*/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    names = sorted(s.getPath().getParent().getName() for s in found)
    merged = max((n for n in names if n.startswith("merged=")), default=None)
    until = merged.split("=")[1][:12] if merged else ""
    return [f"{path}/{n}" for n in names if n == merged or (n.startswith("batch=") and n.split("=")[1][:12] > until)]


def _newest_rows(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The latest row per key with the batch that wrote it. One aggregation by key; a key's
    versions are few (one per batch that changed it since the last merge)."""
    versions = spark.read.option("recursiveFileLookup", "true").parquet(*_folders_to_read(spark, path))
    values = [c for c in versions.columns if c not in keys]
    return versions.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_v")).select(*keys, "_v.*")


def current_rows(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The latest row per key."""
    return _newest_rows(spark, path, keys).drop(BATCH_COLUMN)


LOAD_COLUMN = "load"
# Most files that a load writes for one day.
FILES_OF_A_DAY = 8


def new_load_id() -> str:
    """Increasing, unique id of one load: UTC time, then a random suffix."""
    return datetime.now(timezone.utc).strftime("%Y%m%d%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def write_snapshot(df: DataFrame, path: str) -> str:
    """Write ``df`` as the newest version of a table. It shows once it is complete, and
    ``df`` may be derived from the version before."""
    folder = f"{path}/{new_load_id()}"
    df.write.parquet(folder)
    return folder


def read_snapshot(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest complete version of a table, or None if there is none."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        return None
    done = [s.getPath().toString() for s in fs.globStatus(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/*/_SUCCESS"))]
    return spark.read.parquet(max(done).removesuffix("/_SUCCESS")) if done else None


def append_partitions(df: DataFrame, path: str, partition: str, first: date | None = None,
                      last: date | None = None, days: Sequence[date] | None = None) -> str:
    """Append ``df`` as a new load, partitioned by the date column ``partition``.

    The load covers the days from ``first`` to ``last`` (open where None), or only
    ``days``. Rows of a day are dealt to a few tasks, so a day has few files. Earlier
    loads stay untouched; ``latest_partitions`` shows each day's newest covering
    load, so a reload replaces its days for readers, emptied ones too. The record
    of the load is written last: a load that was cut short does not show.
    """
    spark, load_id = df.sparkSession, new_load_id()
    dealt = df.repartition(partition, F.pmod(F.xxhash64(*df.columns), F.lit(FILES_OF_A_DAY)))
    dealt.write.partitionBy(partition).parquet(f"{path}/rows/{LOAD_COLUMN}={load_id}")
    covered = [(first, last)] if days is None else [(day, day) for day in days]
    spark.createDataFrame([(load_id, *bounds) for bounds in covered], f"{LOAD_COLUMN} string, first date, last date").coalesce(1).write.mode(
        "append").parquet(f"{path}/loads")
    return load_id


def latest_partitions(spark: SparkSession, path: str, partition: str) -> DataFrame:
    """Rows of the newest complete load that covers each day."""
    rows = spark.read.option("basePath", f"{path}/rows").parquet(f"{path}/rows")
    loads = spark.read.parquet(f"{path}/loads").withColumnRenamed(LOAD_COLUMN, "_newest")
    covers = (F.coalesce(F.col("first") <= F.col(partition), F.lit(True))
              & F.coalesce(F.col("last") >= F.col(partition), F.lit(True)))
    newest = rows.select(partition).distinct().join(loads, covers).groupBy(partition).agg(F.max("_newest").alias("_newest"))
    keep = (rows[partition] == newest[partition]) & (rows[LOAD_COLUMN] == newest["_newest"])
    return rows.join(newest, keep, "left_semi").drop(LOAD_COLUMN)
