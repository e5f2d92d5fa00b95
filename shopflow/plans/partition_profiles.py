"""Profiles of load partitions: each partition is profiled once, kept, and added up.

A load partition never changes once it has landed, so a daily run reads only the new ones.
The stored profiles tell on which load day a column began to lose its values, and their
sums are the profile of the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.plans.profile import PARTITIONED_TABLES
from shopflow.sources.sinks import shared_folder
from shopflow.sources.tables import Tables
from shopflow.sources.versioned import read_snapshot, write_snapshot

KEY = ("table_name", "log_date", "column_name")


def profile_partitions(rows: DataFrame, table_name: str) -> DataFrame:
    """Rows, nulls and exact distinct values of every column in every load partition.

    Values are counted per partition, column and value first. That step is partial before its
    shuffle and splits common values and large partitions; the second one only adds up.
    """
    columns = [c for c in rows.columns if c != "log_date"]
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns]))
    counted = rows.select("log_date", values.alias("v")).groupBy("log_date", "v.column_name", "v.value").agg(F.count("*").alias("n"))
    return counted.groupBy(F.lit(table_name).alias("table_name"), "log_date", "column_name").agg(
        F.sum("n").alias("row_cnt"), F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("null_cnt"),
        F.count("value").alias("distinct_cnt"))


def update_profiles(t: Tables, path: str, tables: tuple[str, ...] = PARTITIONED_TABLES) -> DataFrame:
    """Profile the load partitions that the stored profiles under ``path`` lack, store them
    with the others, and return all. Profiling again changes nothing."""
    stored, added = read_snapshot(t.spark, path), None
    known = {} if stored is None else {
        r.table_name: r.loads for r in stored.groupBy("table_name").agg(F.collect_set("log_date").alias("loads")).collect()}
    for name in tables:
        # A condition on the partition text reaches the scan, so known partitions are not read.
        new = profile_partitions(t[name].where(~F.col("log_date").isin(known.get(name, []))), name)
        added = new if added is None else added.unionByName(new)
    write_snapshot(added if stored is None else stored.unionByName(added), path)
    return read_snapshot(t.spark, path)


def with_changes(profiles: DataFrame) -> DataFrame:
    """The profiles with each column's share of nulls and how far it moved since the load before."""
    share = F.col("null_cnt") / F.col("row_cnt") * 100
    before = F.lag(share).over(Window.partitionBy("table_name", "column_name").orderBy("log_date"))
    return profiles.select(*KEY, "row_cnt", "null_cnt", "distinct_cnt", share.alias("null_pct"), (share - before).alias("null_pct_change"))


def whole_tables(profiles: DataFrame) -> DataFrame:
    """Rows, nulls and the share of nulls of every column of whole tables, from their partitions' profiles."""
    return profiles.groupBy("table_name", "column_name").agg(
        F.sum("row_cnt").alias("row_cnt"), F.sum("null_cnt").alias("null_cnt")).withColumn(
        "null_pct", F.col("null_cnt") / F.col("row_cnt") * 100)


def run_partition_profiles(spark: SparkSession, base_dir: str, table_name: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Bring the profiles in ``out_dir`` (a new shared folder by default) up to date and return them."""
    tables = PARTITIONED_TABLES if table_name is None else (table_name,)
    return with_changes(update_profiles(Tables(spark, base_dir), out_dir or shared_folder(spark, "partition_profiles"), tables))


# ``{column}`` lists a struct of ``column_name`` and text ``value`` for each column.
PARTITION_PROFILES_SQL = """
WITH v AS (
  SELECT log_date, u.column_name, u.value FROM (SELECT log_date, unnest([{column}]) AS u FROM {table})),
p AS (
  SELECT log_date, column_name, COUNT(*) AS row_cnt, COUNT(*) - COUNT(value) AS null_cnt, COUNT(DISTINCT value) AS distinct_cnt
  FROM v GROUP BY ALL)
SELECT {table_name} AS table_name, log_date, column_name, row_cnt, null_cnt, distinct_cnt, null_cnt / row_cnt * 100 AS null_pct,
  null_cnt / row_cnt * 100 - lag(null_cnt / row_cnt * 100) OVER (PARTITION BY column_name ORDER BY log_date) AS null_pct_change
FROM p
"""
