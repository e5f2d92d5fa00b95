"""Loading raw movement files and landed exports into clean, typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.dates import DEFAULT_TZ, in_local_days, local_day
from shopflow.operators.dedup import distinct_ids
from shopflow.plans.catalog import sku_master
from shopflow.sources.files import adjustment_rows
from shopflow.sources.schemas import SCHEMAS
from shopflow.sources.sinks import shared_folder
from shopflow.sources.tables import Tables, table_path


def read_movement_log(spark: SparkSession, path: str) -> DataFrame:
    """Raw movement files read with the declared column types."""
    return spark.read.schema(SCHEMAS["stock_usage"]).parquet(path)


def clean_movements(raw: DataFrame) -> DataFrame:
    """One row per movement id; every other row passes unchanged."""
    return distinct_ids(raw).select(*raw.columns)


def movement_validation(clean: DataFrame) -> DataFrame:
    """Per type: rows, and rows whose ``after_quantity`` is not
    ``before_quantity + delta`` (kept in the table, counted here)."""
    bad = F.col("after_quantity") != F.col("before_quantity") + F.col("delta")
    return clean.groupBy("type").agg(F.count(F.lit(1)).alias("row_cnt"), F.count_if(bad).alias("inconsistent_cnt"))


def load_movement_log(spark: SparkSession, raw_path: str, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write the clean movement table and its validation report under
    ``out_dir``; return both, read back from what was written."""
    clean = clean_movements(read_movement_log(spark, raw_path))
    clean.write.parquet(f"{out_dir}/stock_usage")
    written = spark.read.parquet(f"{out_dir}/stock_usage")
    movement_validation(written).write.parquet(f"{out_dir}/validation")
    return written, spark.read.parquet(f"{out_dir}/validation")


def active_sku_count_approx(t: Tables, start=None, end=None, tz: str = DEFAULT_TZ,
                            relative_error: float = 0.01) -> DataFrame:
    """Approximate distinct SKUs moved per business day and partner: a
    HyperLogLog sketch per group, merged map-side, so no SKU list is shuffled.
    Only SKUs whose row and group are live count."""
    usage = t.stock_usage
    if start is not None or end is not None:
        usage = usage.where(in_local_days("updated_at", start, end, tz))
    owners = sku_master(t.sku, t.sku_group).select("sku_id", "biz_partner_id")
    return usage.select("sku_id", local_day("updated_at", tz).alias("dt")).join(owners, "sku_id").groupBy("dt", "biz_partner_id").agg(
        F.approx_count_distinct("sku_id", relative_error).cast("double").alias("active_sku_cnt_approx"))


def load_adjustments(t: Tables, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write landed stock adjustments as a typed table, and the lines that could
    not be read as a report; return both."""
    for name, rows in zip(("adjustments", "unreadable"), adjustment_rows(t.records("adjustment_export"))):
        rows.write.parquet(f"{out_dir}/{name}")
    return tuple(t.spark.read.parquet(f"{out_dir}/{name}") for name in ("adjustments", "unreadable"))


# Landed search responses: trend series, or found articles and posts.
TREND_BODY = "results array<struct<title: string, data: array<struct<period: string, ratio: double>>>>"
ARTICLE_BODY = ("items array<struct<title: string, link: string, originallink: string, description: string, "
                "cafename: string, postdate: string, pubDate: string>>")


def trend_payload_rows(responses: DataFrame) -> DataFrame:
    """Keyword, day and ratio of every point in the landed trend responses.
    Bodies that are cut off or hold an error message give none."""
    valid = F.when(F.try_parse_json("body").isNotNull(), F.col("body"))
    results = responses.where("source = 'trend'").select(F.explode(F.from_json(valid, TREND_BODY)["results"]).alias("r"))
    points = results.select(F.col("r.title").alias("keyword"), F.explode("r.data").alias("d"))
    return points.select("keyword", F.to_date("d.period").alias("day"), F.col("d.ratio").alias("ratio"))


def article_payload_rows(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One row per article or post in the landed news and community responses, all
    text as it landed, and the responses that could not be read."""
    valid = F.when(F.try_parse_json("body").isNotNull(), F.col("body"))
    found = responses.where("source in ('news', 'community')").withColumn("items", F.from_json(valid, ARTICLE_BODY)["items"])
    item = F.posexplode("items").alias("place", "item")
    rows = found.select("id", "source", "query", item).select(
        F.col("id").alias("response_id"), (F.col("place") + 1).cast("int").alias("position"), "source",
        F.col("query").alias("keyword"), "item.title", "item.link", F.col("item.originallink").alias("original_link"),
        "item.description", F.col("item.cafename").alias("club_name"),
        F.coalesce(F.nullif("item.postdate", F.lit("")), "item.pubDate").alias("published"))
    return rows, found.where("items is null").select(F.col("id").alias("response_id"), "source", "query", "body")


def load_article_payloads(t: Tables, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write the articles and posts of all landed responses as a typed table, and
    the unreadable responses as a report; return both."""
    for name, rows in zip(("articles", "unreadable"), article_payload_rows(t.records("search_response"))):
        rows.write.parquet(f"{out_dir}/{name}")
    return tuple(t.spark.read.parquet(f"{out_dir}/{name}") for name in ("articles", "unreadable"))


# ---------------------------------------------------------------- jobs


def run_adjustment_csv_load(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    return load_adjustments(Tables(spark, base_dir), out_dir or shared_folder(spark, "adjustment_csv_load"))[0]


def run_trend_payload_load(spark: SparkSession, base_dir: str) -> DataFrame:
    return trend_payload_rows(Tables(spark, base_dir).records("search_response"))


def run_article_payload_load(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    return load_article_payloads(Tables(spark, base_dir), out_dir or shared_folder(spark, "article_payload_load"))[0]


def run_movement_log_load(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    clean, _ = load_movement_log(spark, table_path(base_dir, "stock_usage", spark),
                                 out_dir or shared_folder(spark, "movement_log_load"))
    return clean


def run_active_sku_count_approx(spark: SparkSession, base_dir: str, start=None, end=None) -> DataFrame:
    return active_sku_count_approx(Tables(spark, base_dir), start, end)


# ---------------------------------------------------------------- reference SQL (DuckDB)

MOVEMENT_LOG_LOAD_SQL = "SELECT DISTINCT * FROM stock_usage"
