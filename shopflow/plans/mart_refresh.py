"""Keeping the stored sales mart right when rows land late.

Rows that arrive with a later load can change days that were loaded before. Only the days
on which a late row counts are built again, and of these only the ones that really differ
are written. Readers get each day from the newest load that covers it, so they see a day
either as it was or as it is now.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.dates import DEFAULT_TZ, as_date, local_day, yyyymmdd
from shopflow.plans.sales import DayBound, read_sales_mart, sales_mart
from shopflow.sources.sinks import shared_folder
from shopflow.sources.tables import Tables
from shopflow.sources.versioned import append_partitions

# Tables with load partitions, and the time that says on which day of the mart their rows count.
LANDING = {"order_header": "completed_at", "order_bundle": "created_at", "order_line": "created_at"}
LANDING_RECORDS = {"payment": "completed_at", "claim": "created_at", "order_product": "created_at"}

REPORT = "completed_dt date, old_line_cnt long, new_line_cnt long, old_krw_amount decimal(18,2), new_krw_amount decimal(18,2)"


def as_of_load(t: Tables, load: str) -> Tables:
    """The tables as they stood after a load day (``yyyyMMdd``); rows without one are in all."""
    for name in (*LANDING, "sales_record", "shop_record"):
        t = t.with_table(name, t[name].where(F.col("log_date").isNull() | (F.col("log_date") <= load)))
    return t


def touched_days(t: Tables, old_load: str, new_load: str, start: DayBound = None, end: DayBound = None,
                 tz: str = DEFAULT_TZ) -> list[date]:
    """The days on which rows count that landed after ``old_load`` and up to ``new_load``."""
    sources = [(t[name], column) for name, column in LANDING.items()]
    sources += [(t.records(kind), column) for kind, column in LANDING_RECORDS.items()]
    days = None
    for rows, column in sources:
        late = rows.where((F.col("log_date") > old_load) & (F.col("log_date") <= new_load))
        late = late.select(local_day(column, tz).alias("day")).distinct()
        days = late if days is None else days.union(late)
    found = sorted({r.day for r in days.where("day is not null").distinct().collect()})
    return [d for d in found if (start is None or d >= as_date(start)) and (end is None or d <= as_date(end))]


def _fingerprints(mart: DataFrame, side: str) -> DataFrame:
    """Rows, revenue and content of each day. Sums of hashes do not depend on the order of rows."""
    columns = sorted(mart.columns)
    content = [F.sum(F.xxhash64(F.lit(seed), *columns).cast("decimal(20,0)")) for seed in (1, 2)]
    return mart.groupBy("completed_dt").agg(
        F.count("*").alias(f"{side}_line_cnt"), F.coalesce(F.sum("line_krw_amount"), F.lit(0)).cast("decimal(18,2)").alias(f"{side}_krw_amount"),
        F.struct(*content).alias(f"{side}_content"))


def refresh_sales_mart(t: Tables, path: str, old_load: str, new_load: str, start: DayBound = None, end: DayBound = None,
                       tz: str = DEFAULT_TZ) -> DataFrame:
    """Bring the mart under ``path``, built as of ``old_load``, to ``new_load``.

    Returns the changed days with their lines and revenue before and after. Days
    that did not change are neither built (if nothing landed for them) nor written.
    """
    spark = t.spark
    days = touched_days(t, old_load, new_load, start, end, tz)
    if not days:
        return spark.createDataFrame([], REPORT)
    chosen = F.col("completed_dt").isin(days)
    # Days are built in stretches, so that far-off late rows do not widen the scans between them.
    stretches = [[days[0], days[0]]]
    for day in days[1:]:
        if day - stretches[-1][1] > timedelta(days=7):
            stretches.append([day, day])
        stretches[-1][1] = day
    current, new = as_of_load(t, new_load), None
    for first, last in stretches:
        part = sales_mart(current, first, last, tz)
        new = part if new is None else new.unionByName(part)
    new, old = new.where(chosen), read_sales_mart(spark, path).where(chosen)
    report = _fingerprints(old, "old").join(_fingerprints(new, "new"), "completed_dt", "full").where("not old_content <=> new_content")
    zero = {c: F.coalesce(c, F.lit(0)) for c in ("old_line_cnt", "new_line_cnt", "old_krw_amount", "new_krw_amount")}
    # One row a day: what the report says is also what is written.
    rows = report.select("completed_dt", *[v.cast("decimal(18,2)" if "krw" in c else "long").alias(c) for c, v in zero.items()]).collect()
    changed = [r.completed_dt for r in rows]
    if changed:
        append_partitions(new.where(F.col("completed_dt").isin(changed)), path, "completed_dt", days=changed)
    return spark.createDataFrame(rows, REPORT)


def run_sales_mart_refresh(spark: SparkSession, base_dir: str, start: DayBound = None, end: DayBound = None,
                           old_load: str | None = None, new_load: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Refresh the mart under ``out_dir``. By default a mart as of a week before the newest
    load is built in a new shared folder first."""
    t = Tables(spark, base_dir)
    new_load = new_load or t.order_header.agg(F.max("log_date")).first()[0]
    if new_load is None:
        return spark.createDataFrame([], REPORT)
    if old_load is None:
        old_load = yyyymmdd(date(int(new_load[:4]), int(new_load[4:6]), int(new_load[6:])) - timedelta(days=7))
    if out_dir is None:
        out_dir = shared_folder(spark, "sales_mart")
        append_partitions(sales_mart(as_of_load(t, old_load), start, end), out_dir, "completed_dt", as_date(start), as_date(end))
    return refresh_sales_mart(t, out_dir, old_load, new_load, start, end)
