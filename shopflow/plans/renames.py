"""A stored column catalogue that follows columns under new names.

Compared by name alone, a renamed column is one that was dropped and another that was
added, and its annotation is lost. Here the catalogue also keeps a sketch of what each
column holds, so a column is known again by its contents.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.plans.profile import PROFILED_TABLES, infer_column_types, schema_drift, short_type
from shopflow.sources.sinks import shared_folder
from shopflow.sources.tables import Tables
from shopflow.sources.versioned import read_snapshot, write_snapshot

KEYS = ("table_name", "column_name")
# Values that most rows of unrelated columns share, so they tell nothing about a column.
BLANK_TEXT = r"^\s*([+-]?0+(\.0*)?|false|\{\}|\[\])?\s*$"
# A sketch keeps up to 2 ** SKETCH_BITS hashes, 8 bytes each.
SKETCH_BITS = 12
# A column is known again if this share of its values is still in the same rows, and it had so many.
KEPT_SHARE, LEAST_VALUES = 0.5, 10


def column_sketches(name: str, df: DataFrame) -> DataFrame:
    """One row per column: a theta sketch of its values, each taken with its row's key (the table's
    first column). Null, empty, zero and false values are left out.

    With the key, two flags or amounts are alike only if they agree row by row. Sketches are
    gathered in one pass and merged from partial ones: no value is shuffled.
    """
    key, kept = df[df.columns[0]].cast("string"), []
    for i, c in enumerate(df.columns):
        text = df[c].cast("string")
        kept.append(F.theta_sketch_agg(F.when(~text.rlike(BLANK_TEXT), F.xxhash64(key, text)), SKETCH_BITS).alias(f"_{i}"))
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"_{i}").alias("sketch")) for i, c in enumerate(df.columns)]
    return df.agg(*kept).select(F.lit(name).alias("table_name"), F.inline(F.array(*rows)))


def renamed_columns(current: DataFrame, stored: DataFrame) -> DataFrame:
    """Columns of ``current`` that ``stored`` has under another name: ``table_name``, ``column_name``,
    ``renamed_from`` and ``kept_share``, the share of the old column's values that are still in the
    same rows. Both inputs hold sketches; a null sketch matches nothing.

    Only columns that one side lacks are compared, within their table, and two belong together if
    each is the other's best match. Equal matches go to the more similar name, then by name.
    """
    sides = current.select(*KEYS, F.col("sketch").alias("new")).join(stored.select(*KEYS, F.col("sketch").alias("old")), list(KEYS), "full_outer")
    # Catalogue rows: a table has as many as columns.
    lone = sides.where("(new is null) != (old is null)").groupBy("table_name").agg(
        F.collect_list(F.when(F.col("old").isNull(), F.struct("column_name", F.col("new").alias("sketch")))).alias("added"),
        F.collect_list(F.when(F.col("new").isNull(), F.struct("column_name", F.col("old").alias("sketch")))).alias("gone"))
    pairs = lone.select("table_name", F.explode("added").alias("a"), "gone").select("table_name", "a", F.explode("gone").alias("g"))
    values = F.theta_sketch_estimate("g.sketch")
    alike = pairs.where(values >= LEAST_VALUES).select(
        "table_name", F.col("a.column_name").alias("column_name"), F.col("g.column_name").alias("renamed_from"),
        (F.theta_sketch_estimate(F.theta_intersection("a.sketch", "g.sketch")) / values).alias("kept_share")).where(F.col("kept_share") >= KEPT_SHARE)
    best = [F.col("kept_share").desc(), F.levenshtein("column_name", "renamed_from"), "column_name", "renamed_from"]
    for side in KEYS[1], "renamed_from":
        alike = alike.withColumn(f"_{side}", F.row_number().over(Window.partitionBy("table_name", side).orderBy(*best)))
    return alike.where(F.col("_column_name") + F.col("_renamed_from") == 2).select(*KEYS, "renamed_from", "kept_share")


def drift_with_renames(current: DataFrame, stored: DataFrame) -> DataFrame:
    """``schema_drift`` of two catalogues with sketches, in which a renamed column is one row.

    Its ``change`` is RENAMED, also if its type changed too; ``renamed_from`` and ``kept_share``
    tell which column it was, and it keeps that column's annotation.
    """
    renames = renamed_columns(current, stored)
    old = renames.select("table_name", F.col("renamed_from").alias("column_name"), F.col("column_name").alias("_now"))
    drift = schema_drift(current, stored).join(F.broadcast(old), list(KEYS), "left")
    gone = F.col("_now").isNotNull()
    # The old and the new column's rows meet under the new name; the old one's annotation comes first.
    merged = drift.groupBy("table_name", F.coalesce("_now", "column_name").alias("column_name")).agg(
        F.max("old_type").alias("old_type"), F.max("new_type").alias("new_type"), F.min(F.when(~gone, F.col("change"))).alias("change"),
        F.coalesce(F.max(F.when(gone, F.col("annotation"))), F.max(F.when(~gone, F.col("annotation")))).alias("annotation"))
    return merged.join(F.broadcast(renames), list(KEYS), "left").select(
        *KEYS, "renamed_from", "kept_share", "old_type", "new_type",
        F.when(F.col("renamed_from").isNotNull(), "RENAMED").otherwise(F.col("change")).alias("change"), "annotation")


def described_columns(t: Tables, tables: tuple[str, ...] = PROFILED_TABLES) -> DataFrame:
    """The catalogue of the tables as they are: each column's type and sketch."""
    types = reduce(DataFrame.unionByName, [infer_column_types(name, t[name]) for name in tables])
    sketches = reduce(DataFrame.unionByName, [column_sketches(name, t[name]) for name in tables])
    return types.select(*KEYS, short_type(F.col("inferred_type")).alias("short_type")).join(sketches, list(KEYS))


def update_catalogue(t: Tables, path: str, tables: tuple[str, ...] = PROFILED_TABLES) -> DataFrame:
    """Describe the tables, compare them with the catalogue under ``path``, store the new one there
    and return the changes.

    The first run compares with the tables' own ``schema_catalog`` records, which hold types and
    annotations but no sketches. Annotations stay with their columns from run to run.
    """
    catalogue, stored = f"{path}/catalogue", read_snapshot(t.spark, f"{path}/catalogue")
    if stored is None:
        stored = t.records("schema_catalog").select(*KEYS, "short_type", "annotation", F.lit(None).cast("binary").alias("sketch"))
    else:
        stored = stored.where("new_type is not null").withColumnRenamed("new_type", "short_type")
    # The comparison uses the descriptions several times; written, the tables are read for them once.
    current = t.spark.read.parquet(write_snapshot(described_columns(t, tables), f"{path}/described"))
    write_snapshot(drift_with_renames(current, stored).join(current.select(*KEYS, "sketch"), list(KEYS), "left").coalesce(1), catalogue)
    return read_snapshot(t.spark, catalogue).drop("sketch")


def run_catalogue_update(spark: SparkSession, base_dir: str, out_dir: str | None = None, tables: tuple[str, ...] = PROFILED_TABLES) -> DataFrame:
    """Bring the catalogue in ``out_dir`` (a new shared folder by default) up to date and return what changed."""
    return update_catalogue(Tables(spark, base_dir), out_dir or shared_folder(spark, "column_catalogue"), tables)
