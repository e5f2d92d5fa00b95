"""Stock at week ends, stored so that a ledger of a past week reads that week and one
balance table instead of all movements since."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.functions.dates import DEFAULT_TZ, as_date, local_day
from shopflow.operators.movements import dated_movements
from shopflow.plans.ledger import DayBound, anchored_stock_ledger
from shopflow.sources.sinks import shared_folder
from shopflow.sources.tables import Tables
from shopflow.sources.versioned import read_snapshot, write_snapshot


def _week_end(day):
    """The Sunday of a day's week."""
    return F.date_add(F.date_trunc("week", day).cast("date"), 6)


def weekly_stock_balances(t: Tables, start: DayBound = None, end: DayBound = None, tz: str = DEFAULT_TZ) -> DataFrame:
    """The stock of every SKU with a stock row at the end of each Sunday in the range (by
    default from the first movement's day to the last one's): the snapshot less all later
    movements. Movements are summed per SKU and week before anything else."""
    if start is None or end is None:
        bounds = t.stock_usage.select(local_day("updated_at", tz).alias("d")).agg(F.min("d"), F.max("d")).first()
        start, end = as_date(start) or bounds[0], as_date(end) or bounds[1]
    physical = t.stock.groupBy("sku_id").agg(F.sum("physical_quantity").alias("physical"))
    first = as_date(start) + timedelta(days=6 - as_date(start).weekday()) if start else None
    if first is None or first > as_date(end):
        return physical.select(F.lit(None).cast("date").alias("week_end"), "sku_id", F.col("physical").alias("quantity")).where("false")
    weeks = (dated_movements(t.stock_usage, ["sku_id", "delta"], first + timedelta(days=1), None, tz)
             .groupBy("sku_id", _week_end(F.col("dt")).alias("week_end")).agg(F.sum("delta").alias("net")))
    grid = physical.withColumn("week_end", F.explode(F.sequence(F.lit(first), F.lit(as_date(end)), F.expr("interval 7 days"))))
    # Movements after the range stand at their own week ends, past the grid.
    rows = grid.join(weeks, ["sku_id", "week_end"], "full").withColumn("net", F.coalesce("net", F.lit(0)))
    later = Window.partitionBy("sku_id").orderBy(F.desc("week_end")).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("later", F.coalesce(F.sum("net").over(later), F.lit(0))).where("physical is not null")
            .select("week_end", "sku_id", (F.col("physical") - F.col("later")).alias("quantity")))


def store_balances(t: Tables, path: str, start: DayBound = None, end: DayBound = None, tz: str = DEFAULT_TZ) -> DataFrame:
    """Write the balances as the newest version of the table under ``path`` and read them back."""
    write_snapshot(weekly_stock_balances(t, start, end, tz).repartition("week_end").sortWithinPartitions("sku_id"), path)
    return read_snapshot(t.spark, path)


def ledger_from_balances(t: Tables, balances: DataFrame, start: date | str, end: date | str, tz: str = DEFAULT_TZ) -> DataFrame:
    """The anchored ledger of a past range, from the last stored balance before it. Equals the
    ledger from the current snapshot, but reads no movement after ``end``."""
    week_end = balances.where(F.col("week_end") < F.lit(as_date(start))).agg(F.max("week_end")).first()[0]
    if week_end is None:
        raise ValueError(f"no stored balance before {start}")
    opening = balances.where(F.col("week_end") == F.lit(week_end)).select("sku_id", "quantity")
    return anchored_stock_ledger(t, start, end, tz=tz, opening=(week_end, opening))


def run_weekly_stock_balances(spark: SparkSession, base_dir: str, start: DayBound = None, end: DayBound = None,
                              out_dir: str | None = None) -> DataFrame:
    """Store the balances in ``out_dir`` (a new shared folder by default) and return them."""
    return store_balances(Tables(spark, base_dir), out_dir or shared_folder(spark, "weekly_balances"), start, end)


WEEKLY_STOCK_BALANCES_SQL = """
WITH moves AS (SELECT DISTINCT id, sku_id, delta, CAST(updated_at + INTERVAL {tz_hours} HOUR AS DATE) AS dt FROM stock_usage),
physical AS (SELECT sku_id, SUM(physical_quantity) AS physical FROM stock GROUP BY sku_id),
bounds AS (
  SELECT greatest(DATE '{start}', (SELECT MIN(dt) FROM moves)) AS lo, least(DATE '{end}', (SELECT MAX(dt) FROM moves)) AS hi),
weeks AS (
  SELECT CAST(d AS DATE) AS week_end FROM bounds, unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS u(d) WHERE dayofweek(d) = 0)
SELECT week_end, p.sku_id, CAST(physical - COALESCE((
    SELECT SUM(delta) FROM moves m WHERE m.sku_id = p.sku_id AND m.dt > w.week_end), 0) AS BIGINT) AS quantity
FROM physical p CROSS JOIN weeks w
"""
