"""Questions of stock planning: how long stock lasts, how many sets can be built, and who
buys again."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.functions.dates import DEFAULT_TZ, as_date, local_day
from shopflow.operators.movements import dated_movements
from shopflow.plans.catalog import live
from shopflow.sources.tables import Tables

COVER_DAYS = 28


def _available(t: Tables) -> DataFrame:
    return t.stock.groupBy("sku_id").agg(F.sum("available_quantity").alias("available_qty"))


def _names(t: Tables) -> DataFrame:
    return live(t.sku).select(F.col("id").alias("sku_id"), F.col("name").alias("sku_nm"))


def stock_cover(t: Tables, as_of: date | str, days: int = COVER_DAYS, tz: str = DEFAULT_TZ) -> DataFrame:
    """How many days the available stock of each live SKU lasts at the pace of its shipments
    in the ``days`` to ``as_of``: 0 without stock, null if none of it was shipped."""
    last = as_date(as_of)
    shipped = (dated_movements(t.stock_usage.where(F.col("type") == "OUTGOING_COMPLETED"), ["sku_id", "delta"],
                               last - timedelta(days=days - 1), last, tz)
               .groupBy("sku_id").agg(F.sum(F.abs("delta")).alias("shipped_qty")))
    rows = _names(t).join(_available(t), "sku_id").join(shipped, "sku_id", "left")
    rows = rows.withColumn("shipped_qty", F.coalesce("shipped_qty", F.lit(0))).withColumn("daily_qty", F.col("shipped_qty") / F.lit(days))
    cover = F.when(F.col("available_qty") <= 0, 0.0).otherwise(F.try_divide("available_qty", "daily_qty"))
    return rows.select("sku_id", "sku_nm", "available_qty", "shipped_qty", "daily_qty", cover.alias("cover_days"))


def buildable_sets(t: Tables) -> DataFrame:
    """How many units of each live BOM parent the components' available stock yields, and
    which component limits it. Each parent is seen alone; components count with their own stock."""
    needs = (t.bundled_sku.groupBy("sku_id", "bundled_sku_id").agg(F.sum("quantity").alias("need")).where("need > 0"))
    stock = _available(t).select(F.col("sku_id").alias("bundled_sku_id"), F.greatest("available_qty", F.lit(0)).alias("has"))
    sets = F.expr("coalesce(has, 0) div need")
    # A parent has a handful of components, so the least pair needs no window.
    least = needs.join(stock, "bundled_sku_id", "left").groupBy("sku_id").agg(F.min(F.struct(sets.alias("n"), "bundled_sku_id")).alias("least"))
    return _names(t).join(least, "sku_id").join(_available(t), "sku_id", "left").select(
        "sku_id", "sku_nm", F.coalesce("available_qty", F.lit(0)).alias("available_qty"), F.col("least.n").alias("buildable_qty"),
        F.col("least.bundled_sku_id").alias("limiting_sku_id"))


def buyer_retention(order_header: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per week of a buyer's first completed order, how many of these buyers order again in
    each later week, and for how much. Orders are summed per buyer and week first."""
    week = F.date_trunc("week", local_day("completed_at", tz)).cast("date")
    orders = order_header.where((F.col("status") == "COMPLETED") & F.col("completed_at").isNotNull())
    buyers = orders.groupBy("user_id", week.alias("week")).agg(F.sum("base_currency_payment_amount").alias("krw"))
    buyers = buyers.withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    later = F.floor(F.datediff("week", "cohort_week") / 7).cast("int")
    weeks = buyers.groupBy("cohort_week", later.alias("weeks_later")).agg(
        F.count("user_id").alias("buyer_cnt"), F.coalesce(F.sum("krw"), F.lit(0)).cast("decimal(18,2)").alias("krw_amount"))
    sizes = weeks.where("weeks_later = 0").select("cohort_week", F.col("buyer_cnt").alias("cohort_size"))
    return weeks.join(sizes, "cohort_week").select(
        "cohort_week", "weeks_later", "buyer_cnt", "cohort_size", (F.col("buyer_cnt") * 100.0 / F.col("cohort_size")).cast("double").alias("retention_pct"),
        "krw_amount")


def run_stock_cover(spark: SparkSession, base_dir: str, as_of: date | str | None = None, days: int = COVER_DAYS) -> DataFrame:
    """Up to the last movement's day by default."""
    t = Tables(spark, base_dir)
    as_of = as_of or t.stock_usage.agg(F.max(local_day("updated_at"))).first()[0] or date(1970, 1, 1)
    return stock_cover(t, as_of, int(days))


def run_buildable_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    return buildable_sets(Tables(spark, base_dir))


def run_buyer_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    return buyer_retention(Tables(spark, base_dir).order_header)


STOCK_COVER_SQL = """
WITH moves AS (
  SELECT DISTINCT id, sku_id, delta, CAST(updated_at + INTERVAL {tz_hours} HOUR AS DATE) AS dt
  FROM stock_usage WHERE type = 'OUTGOING_COMPLETED'),
last AS (SELECT COALESCE(CAST({as_of_day} AS DATE), (SELECT MAX(CAST(updated_at + INTERVAL {tz_hours} HOUR AS DATE)) FROM stock_usage)) AS d),
shipped AS (SELECT sku_id, SUM(abs(delta)) AS q FROM moves, last WHERE dt BETWEEN d - {days} + 1 AND d GROUP BY sku_id),
available AS (SELECT sku_id, SUM(available_quantity) AS q FROM stock GROUP BY sku_id)
SELECT s.id AS sku_id, s.name AS sku_nm, CAST(a.q AS BIGINT) AS available_qty, CAST(COALESCE(o.q, 0) AS BIGINT) AS shipped_qty,
  COALESCE(o.q, 0) / {days} AS daily_qty,
  CASE WHEN a.q <= 0 THEN 0.0 WHEN COALESCE(o.q, 0) = 0 THEN NULL ELSE a.q / (o.q / {days}) END AS cover_days
FROM sku s JOIN available a ON a.sku_id = s.id LEFT JOIN shipped o ON o.sku_id = s.id WHERE s.deleted_at IS NULL
"""

BUILDABLE_SETS_SQL = """
WITH available AS (SELECT sku_id, SUM(available_quantity) AS q FROM stock GROUP BY sku_id),
needs AS (SELECT sku_id, bundled_sku_id, SUM(quantity) AS need FROM bundled_sku GROUP BY ALL HAVING SUM(quantity) > 0),
ranked AS (
  SELECT n.sku_id, bundled_sku_id, floor(greatest(COALESCE(a.q, 0), 0) / need) AS sets,
    row_number() OVER (PARTITION BY n.sku_id ORDER BY floor(greatest(COALESCE(a.q, 0), 0) / need), bundled_sku_id) AS rn
  FROM needs n LEFT JOIN available a ON a.sku_id = n.bundled_sku_id)
SELECT s.id AS sku_id, s.name AS sku_nm, CAST(COALESCE(a.q, 0) AS BIGINT) AS available_qty, CAST(r.sets AS BIGINT) AS buildable_qty,
  r.bundled_sku_id AS limiting_sku_id
FROM ranked r JOIN sku s ON s.id = r.sku_id LEFT JOIN available a ON a.sku_id = s.id WHERE rn = 1 AND s.deleted_at IS NULL
"""

BUYER_RETENTION_SQL = """
WITH o AS (
  SELECT user_id, base_currency_payment_amount AS krw, CAST(date_trunc('week', completed_at + INTERVAL {tz_hours} HOUR) AS DATE) AS week
  FROM order_header WHERE status = 'COMPLETED' AND completed_at IS NOT NULL),
c AS (SELECT user_id, MIN(week) AS cohort_week FROM o GROUP BY user_id),
sizes AS (SELECT cohort_week, COUNT(*) AS cohort_size FROM c GROUP BY cohort_week)
SELECT cohort_week, CAST(date_diff('day', cohort_week, week) / 7 AS INTEGER) AS weeks_later, COUNT(DISTINCT user_id) AS buyer_cnt,
  cohort_size, COUNT(DISTINCT user_id) * 100.0 / cohort_size AS retention_pct, CAST(COALESCE(SUM(krw), 0) AS DECIMAL(18, 2)) AS krw_amount
FROM o JOIN c USING (user_id) JOIN sizes USING (cohort_week) GROUP BY cohort_week, week, cohort_size
"""
