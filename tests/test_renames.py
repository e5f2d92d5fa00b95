"""Columns known again by their contents."""

from __future__ import annotations

from pyspark.sql import functions as F

from shopflow.plans import renames
from shopflow.sources.schemas import RECORD_TABLES
from shopflow.sources.tables import Tables


def _sketches(df):
    return renames.column_sketches("a", df)


def test_renamed_columns_by_hand(spark):
    old = spark.range(1, 3001).selectExpr(
        "id", "id % 7 as state", "id % 3 = 0 as gift", "id % 5 = 0 as hidden", "if(id % 50 = 0, id, 0) as fee", "'x' || id as memo",
        "cast(null as string) as void", "if(id < 5, id, null) as rare")
    # Later: new rows, some changed states, other names, and a new flag and a new number that resemble the old ones.
    new = spark.range(1, 4001).selectExpr(
        "id", "if(id % 10 = 0, 9, id % 7) as status", "id % 3 = 0 as is_gift", "id % 5 = 1 as urgent", "if(id % 50 = 1, id, 0) as tax",
        "'x' || id as memo", "cast(null as string) as empty", "if(id < 5, id, null) as seldom")
    found = {r.column_name: (r.renamed_from, round(r.kept_share, 1)) for r in renames.renamed_columns(_sketches(new), _sketches(old)).collect()}
    assert found == {"status": ("state", 0.9), "is_gift": ("gift", 1.0)}


def test_equal_contents_go_to_the_nearest_name(spark):
    old = spark.range(1, 101).selectExpr("id", "id * 2 as total_price", "id * 2 as paid")
    new = spark.range(1, 101).selectExpr("id", "id * 2 as paid_krw", "id * 2 as total_price_krw")
    found = {r.column_name: r.renamed_from for r in renames.renamed_columns(_sketches(new), _sketches(old)).collect()}
    assert found == {"paid_krw": "paid", "total_price_krw": "total_price"}


def test_no_rows_match_nothing(spark):
    none = spark.range(0).selectExpr("id", "id as a")
    assert renames.renamed_columns(_sketches(none.withColumnRenamed("a", "b")), _sketches(none)).count() == 0


def test_annotations_follow_a_column_over_runs(spark, sf_dir, tmp_path):
    catalogue = [{"id": i, "table_name": "stock", "column_name": c, "short_type": s, "annotation": a}
                 for i, (c, s, a) in enumerate([("id", "bigint", "key"), ("grade", "varchar", "made-up note"), ("old", "bool", None)])]
    records = RECORD_TABLES["schema_catalog"]
    t = Tables(spark, sf_dir)
    made = spark.createDataFrame([{"kind": "schema_catalog", **r} for r in catalogue], t[records].schema)
    t = t.with_table(records, made)
    rows = spark.range(1, 101).selectExpr("id", "'g' || id % 9 as grade")

    def run(df):
        changes = renames.update_catalogue(t.with_table("stock", df), str(tmp_path), ("stock",))
        return {r.column_name: (r.change, r.renamed_from, r.annotation) for r in changes.collect()}

    assert run(rows) == {"id": ("UNCHANGED", None, "key"), "grade": ("UNCHANGED", None, "made-up note"), "old": ("DROPPED", None, None)}
    assert run(rows.withColumnRenamed("grade", "level")) == {
        "id": ("UNCHANGED", None, "key"), "level": ("RENAMED", "grade", "made-up note")}
    assert run(rows.select("id", F.col("grade").alias("rank"), F.lit(1).alias("n"))) == {
        "id": ("UNCHANGED", None, "key"), "rank": ("RENAMED", "level", "made-up note"), "n": ("ADDED", None, None)}
