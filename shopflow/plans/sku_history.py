"""The catalogue as it was: a history of every SKU, built from successive extracts.

An extract shows the catalogue on one day. The history keeps, for each stretch of
extracts in which a SKU looked the same, its values and the days on which they were seen.
So an extract can arrive late or again: its day is taken out, the stretches around it are
parted there, its rows are put in, and equal neighbours are joined.

``stock_ledger_as_of_day`` uses it to show past days with the names, codes and partners
of that time.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.functions.dates import DEFAULT_TZ, as_date, local_day
from shopflow.plans.ledger import DayBound, anchored_stock_ledger
from shopflow.sources.sinks import shared_folder
from shopflow.sources.tables import Tables
from shopflow.sources.versioned import read_snapshot, write_snapshot

# What a SKU looks like; a change of any of these starts a new row.
VALUES = ("name", "sku_code", "barcode", "sku_group_id", "price_amount", "currency", "status", "deleted_at")


def _joined(stretches: DataFrame) -> DataFrame:
    """Neighbouring stretches of a SKU with equal values as one. A SKU has few, so its
    window is small; one shuffle by SKU serves the window and the aggregation."""
    by_sku = Window.partitionBy("sku_id").orderBy(F.col("seen")[0])
    values = F.struct(*VALUES)
    new = ~values.eqNullSafe(F.lag(values).over(by_sku))
    number = F.sum(new.cast("int")).over(by_sku.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (stretches.withColumn("_stretch", number).groupBy("sku_id", "_stretch")
            .agg(*[F.first(c).alias(c) for c in VALUES], F.array_sort(F.flatten(F.collect_list("seen"))).alias("seen"))
            .drop("_stretch"))


def stretches_of(extracts: DataFrame) -> DataFrame:
    """The history of many extracts at once: SKU rows with their ``extract_date``."""
    rows = extracts.dropDuplicates(["id", "extract_date"])
    return _joined(rows.select(F.col("id").alias("sku_id"), *VALUES, F.array("extract_date").alias("seen")))


def with_extract(stretches: DataFrame, extract: DataFrame, day: date | str) -> DataFrame:
    """The history with the extract of one day added, or replaced if it is known."""
    at = F.lit(as_date(day))
    sides = F.array(F.filter("seen", lambda d: d < at), F.filter("seen", lambda d: d > at))
    parted = stretches.withColumn("seen", F.explode(sides)).where(F.size("seen") > 0)
    rows = extract.dropDuplicates(["id"]).select(F.col("id").alias("sku_id"), *VALUES, F.array(at).alias("seen"))
    return _joined(parted.unionByName(rows))


def load_extract(spark: SparkSession, path: str, extract: DataFrame, day: date | str) -> None:
    """Add one extract to the history stored under ``path``; the first one starts it.
    Readers see the history before or after, never a part."""
    stored = read_snapshot(spark, path)
    known = stretches_of(extract.withColumn("extract_date", F.lit(as_date(day)))) if stored is None else with_extract(stored, extract, day)
    write_snapshot(known, path)


def sku_history(stretches: DataFrame) -> DataFrame:
    """One row per SKU and period in which it stayed the same. A period starts with the
    first extract that shows it and ends the day before the next one starts; the latest is open."""
    start = F.col("seen")[0]
    following = F.lead(start).over(Window.partitionBy("sku_id").orderBy(start))
    return stretches.select("sku_id", start.alias("valid_from"), F.date_sub(following, 1).alias("valid_to"), *VALUES)


def stock_ledger_as_of_day(t: Tables, history: DataFrame, start: DayBound = None, end: DayBound = None,
                           partner_id: int | None = None, tz: str = DEFAULT_TZ) -> DataFrame:
    """The anchored ledger with each SKU's name, code and partner of the day itself.

    They are null where the history has no live row for the day, or the SKU's group was
    deleted by then. Later renames, moves and deletions change no earlier day. With a
    ``partner_id``, the SKUs that belonged to the partner on the day.
    """
    ledger = anchored_stock_ledger(t, start, end, tz=tz).select("dt", "sku_id", "opening_stock", "net_delta", "closing_stock")
    groups = t.sku_group.select(F.col("id").alias("sku_group_id"), "biz_partner_id", local_day("deleted_at", tz).alias("gone"))
    known = history.where("deleted_at is null").select(
        F.col("sku_id").alias("_sku"), "valid_from", "valid_to", F.col("name").alias("_name"), F.col("sku_code").alias("_code"), "sku_group_id")
    # A SKU has few periods, so the equality carries the join and the range only picks one.
    valid = (F.col("valid_from") <= F.col("dt")) & F.coalesce(F.col("dt") <= F.col("valid_to"), F.lit(True))
    rows = ledger.join(known, (F.col("sku_id") == F.col("_sku")) & valid, "left").join(groups, "sku_group_id", "left")
    live = F.col("biz_partner_id").isNotNull() & F.coalesce(F.col("gone") > F.col("dt"), F.lit(True))
    rows = rows.select("dt", "sku_id", F.when(live, F.col("_name")).alias("sku_nm"), F.when(live, F.col("_code")).alias("sku_code"),
                       F.when(live, F.col("biz_partner_id")).alias("biz_partner_id"), "opening_stock", "net_delta", "closing_stock")
    return rows if partner_id is None else rows.where(F.col("biz_partner_id") == partner_id)


def new_history_folder(spark: SparkSession) -> str:
    """A shared folder for a history whose caller names none."""
    return shared_folder(spark, "sku_history")
