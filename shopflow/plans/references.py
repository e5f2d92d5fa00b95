"""Which columns refer to which tables, told from their values instead of their names."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.sources.schemas import RECORD_TABLES, SCHEMAS
from shopflow.sources.tables import Tables


def column_references(tables: dict[str, DataFrame]) -> DataFrame:
    """Every whole-number column with the tables whose ``id`` holds some of its values.

    Each distinct value is met once, together with all columns that hold it, so columns are
    not joined with tables pair by pair: one shuffle finds all references. A table with a
    ``kind`` counts as one for each kind. ``orphan_pct`` is the share of the column's distinct
    values that are not among the target's ids; ``target_rank`` orders a column's targets by it.
    """
    held = []
    for name, rows in tables.items():
        table = F.col("kind") if "kind" in rows.columns else F.lit(name)
        columns = [f.name for f in rows.schema if f.dataType.typeName() == "long"]
        values = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns]))
        held.append(rows.select(table.alias("table_name"), values.alias("v")).select("table_name", "v.*").where("value is not null"))
    distinct = reduce(DataFrame.unionByName, held).distinct()
    holders = distinct.groupBy("value").agg(F.collect_list(F.struct("table_name", "column_name")).alias("columns"))
    holders = holders.withColumn("targets", F.filter("columns", lambda c: c["column_name"] == "id"))
    counts = distinct.groupBy("table_name", "column_name").agg(F.count("*").alias("value_cnt"))
    found = (holders.where(F.size("targets") > 0).select(F.explode("columns").alias("c"), "targets")
             .select("c.*", F.explode("targets.table_name").alias("target_table"))
             .where("not (column_name = 'id' and table_name = target_table)")
             .groupBy("table_name", "column_name", "target_table").agg(F.count("*").alias("known")))
    orphans = F.col("value_cnt") - F.col("known")
    rank = F.row_number().over(Window.partitionBy("table_name", "column_name").orderBy("orphan_cnt", "target_table"))
    return found.join(counts, ["table_name", "column_name"]).withColumn("orphan_cnt", orphans).select(
        "table_name", "column_name", "target_table", "value_cnt", "orphan_cnt",
        (F.col("orphan_cnt") / F.col("value_cnt") * 100).alias("orphan_pct"), rank.alias("target_rank"))


def run_column_references(spark: SparkSession, base_dir: str) -> DataFrame:
    """The references among all tables of the folder."""
    t = Tables(spark, base_dir)
    return column_references({name: t[name] for name in [*SCHEMAS, *sorted(set(RECORD_TABLES.values()))]})
