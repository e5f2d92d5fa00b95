"""Where the movement log of a stock is broken: the movement after which rows are missing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.functions.dates import DEFAULT_TZ, in_local_days, local_day
from shopflow.operators.chain import chain_bounds_per_group
from shopflow.plans.ledger import DayBound
from shopflow.sources.tables import Tables


def stock_log_gaps(usage: DataFrame, start: DayBound = None, end: DayBound = None, tz: str = DEFAULT_TZ) -> DataFrame:
    """Each place at which a stock's quantity jumps between two movements.

    Movements of one moment are linked into a chain by their before and after quantities,
    in whatever order they were numbered. A moment must open with what the one before it
    left; where it does not, ``after_movement_id`` is the movement that left ``left_quantity``,
    and ``missing_quantity`` is what unseen movements added up to before ``next_at``.

    Moments are compared inside each stock's day, then days with each other, so a busy
    stock is not sorted in one task.
    """
    rows = usage if start is None and end is None else usage.where(in_local_days("updated_at", start, end, tz))
    rows = rows.select("id", "sku_id", "stock_id", "updated_at", "before_quantity", "after_quantity", local_day("updated_at", tz).alias("dt"))
    moments = chain_bounds_per_group(rows, ["stock_id", "dt", "updated_at"])
    left = F.struct("updated_at", "closing")
    days = moments.groupBy("stock_id", "dt").agg(F.max(left).alias("last")).withColumn(
        "night", F.lag("last").over(Window.partitionBy("stock_id").orderBy("dt")))
    seen = moments.withColumn("before", F.lag(left).over(Window.partitionBy("stock_id", "dt").orderBy("updated_at")))
    seen = seen.join(days.drop("last"), ["stock_id", "dt"]).withColumn("before", F.coalesce("before", "night"))
    gaps = seen.where("before.closing != opening").select(
        "stock_id", F.col("before.updated_at").alias("updated_at"), F.col("before.closing").alias("after_quantity"),
        F.col("updated_at").alias("next_at"), (F.col("opening") - F.col("before.closing")).alias("missing_quantity"))
    last = rows.groupBy("stock_id", "updated_at", "after_quantity").agg(F.max("id").alias("after_movement_id"), F.max("sku_id").alias("sku_id"))
    return gaps.join(last, ["stock_id", "updated_at", "after_quantity"]).select(
        "stock_id", "sku_id", "after_movement_id", F.col("updated_at").alias("after_at"), "next_at",
        F.col("after_quantity").alias("left_quantity"), "missing_quantity")


def run_stock_log_gaps(spark: SparkSession, base_dir: str, start: DayBound = None, end: DayBound = None) -> DataFrame:
    return stock_log_gaps(Tables(spark, base_dir).stock_usage, start, end)
