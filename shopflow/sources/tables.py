"""A folder of tables, read lazily with declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.sources.schemas import RECORD_TABLES, SCHEMAS


def _exists(spark: SparkSession | None, path: str) -> bool:
    if spark is None:
        return os.path.exists(path)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def table_path(base_dir: str, name: str, spark: SparkSession | None = None) -> str:
    """Location of one table: ``<base>/<name>.parquet`` when present, else the
    folder ``<base>/<name>``. With a session the check goes through the
    cluster's file system, so any storage scheme works."""
    single = f"{base_dir.rstrip('/')}/{name}.parquet"
    return single if _exists(spark, single) else f"{base_dir.rstrip('/')}/{name}"


class Tables:
    """Named tables of one folder. Each read is lazy, so a pipeline only scans
    the columns and row groups its plan needs."""

    def __init__(self, spark: SparkSession, base_dir: str, overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.base_dir = base_dir
        self._overrides = dict(overrides or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name in self._overrides:
            return self._overrides[name]
        reader = self.spark.read
        if name in SCHEMAS:
            reader = reader.schema(SCHEMAS[name])
        return reader.parquet(table_path(self.base_dir, name, self.spark))

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self[name]

    def records(self, kind: str) -> DataFrame:
        """The rows of one source in the record table that holds it."""
        return self[RECORD_TABLES[kind]].where(F.col("kind") == kind)

    def with_table(self, name: str, df: DataFrame) -> "Tables":
        """A copy of this set with one table replaced."""
        return Tables(self.spark, self.base_dir, {**self._overrides, name: df})
