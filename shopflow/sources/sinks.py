"""Writing named sets of tables.

A table is published by writing it to a staging folder, renaming that folder to
its final name once Spark has committed it, and then writing a completion marker
beside the tables. Where a rename copies file by file, as on object stores, a
publish that is cut short leaves no marker, and the next run writes the table
anew. Nothing is ever deleted: a replaced or partly copied table is moved aside,
and staging folders of an interrupted run stay where they are.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

MANIFEST_SCHEMA = "table_name string, row_count bigint, error string"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def rename_path(spark: SparkSession, src: str, dst: str) -> None:
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    fs.mkdirs(d.getParent())
    if not fs.rename(s, d):
        raise OSError(f"could not rename {src} to {dst}")


def shared_folder(spark: SparkSession, *parts: str) -> str:
    """A new folder under the cluster's shared checkpoint folder
    (``spark.checkpoint.dir``), for jobs whose caller names no output."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; pass an output folder")
    return "/".join([base.rstrip("/"), "shopflow", *parts, uuid.uuid4().hex])


def publish_table(df: DataFrame, out_dir: str, name: str, fmt: str = "parquet") -> str:
    """Write ``df`` as ``out_dir/name`` through a staging folder."""
    return replace_table(df, out_dir, name, fmt)


def is_complete(spark: SparkSession, out_dir: str, name: str) -> bool:
    """Whether the table was published to its end."""
    return path_exists(spark, f"{out_dir}/_complete/{name}")


def replace_table(df: DataFrame, out_dir: str, name: str, fmt: str = "parquet") -> str:
    """Replace one table of an existing set and leave the others untouched.

    The new version is written first; the old folder is then moved to
    ``_replaced`` and the new one takes its name.
    """
    spark = df.sparkSession
    run = uuid.uuid4().hex
    staging = f"{out_dir}/_staging/{name}-{run}"
    df.write.format(fmt).save(staging)
    final = f"{out_dir}/{name}"
    for old in (f"{out_dir}/_complete/{name}", final):  # the marker goes first and comes last
        if path_exists(spark, old):
            rename_path(spark, old, f"{out_dir}/_replaced/{run}/{old.removeprefix(out_dir).strip('/')}")
    rename_path(spark, staging, final)
    fs, marker = _fs(spark, f"{out_dir}/_complete/{name}")
    fs.create(marker, True).close()
    return final


def write_table_set(spark: SparkSession, tables: dict[str, Callable[[], DataFrame]], out_dir: str,
                    fmt: str = "parquet", parallelism: int = 4) -> DataFrame:
    """Write each named table to ``out_dir/<name>`` and return a manifest.

    Tables with a completion marker are skipped, so a rerun after a stop resumes
    where it left off. A failing table gets a null count and its error message;
    the others still run. Tables are written by concurrent Spark jobs.
    """

    def one(name: str):
        final = f"{out_dir}/{name}"
        try:
            if not is_complete(spark, out_dir, name):
                publish_table(tables[name](), out_dir, name, fmt)
            return (name, spark.read.format(fmt).load(final).count(), None)
        except Exception as exc:  # reported per table in the manifest
            return (name, None, f"{type(exc).__name__}: {exc}")

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        rows = list(pool.map(one, list(tables)))
    return spark.createDataFrame(rows, MANIFEST_SCHEMA)
