"""Stock ledgers: daily opening stock, movements by type and closing stock.

Several definitions of opening and closing stock are in use and they disagree
on the same data, so each has its own function:

* ``anchored_stock_ledger``  anchored on the current stock snapshot (flagship);
* ``partner_stock_ledger``   the same per business partner;
* ``relative_stock_ledger``  a whole-history balance that starts from zero;
* ``first_last_stock_ledger`` the day's first before- and last after-quantity;
* ``chain_stock_ledger``     the chain rule over before/after quantities,
  with the roll-forward, mismatch report and overview that verify it.

All work on de-duplicated movements (replayed rows share an id) and on the
business day of ``updated_at``. Windows run over per-day aggregates, never over
raw events, so a SKU with a large share of all movements costs one row per day.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.functions.dates import DEFAULT_TZ, as_date, in_local_days, local_day
from shopflow.operators.chain import chain_bounds_per_group
from shopflow.operators.movements import MOVEMENT_TYPES, TYPE_COLUMNS, daily_type_sums, event_order, typed_delta
from shopflow.operators.movements import dated_movements as movements
from shopflow.operators.roles import COMPONENT, PARENT, SINGLE, components, edge_roles
from shopflow.plans.bom import parent_sales_from_shipments
from shopflow.plans.catalog import live_sku_with_partner, sku_master
from shopflow.plans.health import delivered_quantities
from shopflow.functions.jsontext import parse_json_text, variant_string_member
from shopflow.sources.sinks import shared_folder
from shopflow.sources.tables import Tables

DayBound = date | str | None


def daily_movements(usage: DataFrame, start: DayBound = None, end: DayBound = None,
                    tz: str = DEFAULT_TZ) -> DataFrame:
    """Signed totals per business day and SKU: one column per known movement
    type, and ``net_delta`` over every row including unknown types."""
    moves = movements(usage, ["sku_id", "type", "delta"], start, end, tz)
    return daily_type_sums(moves, ["dt", "sku_id"]).select("dt", "sku_id", *TYPE_COLUMNS, "net_delta")


def _balance_columns(key: str, end: DayBound, physical: str) -> tuple[Column, Column, Column]:
    """``closing = physical - net of every later day``: equivalent to opening
    from the snapshot minus later and in-range deltas, then rolling forward."""
    ordered = Window.partitionBy(key).orderBy("dt")
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    upto = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    later = F.sum("net_delta").over(whole) - F.sum("net_delta").over(upto)
    closing = F.col(physical) - later
    in_range = F.lit(True) if end is None else F.col("dt") <= F.lit(as_date(end))
    return closing, in_range, whole


def anchored_stock_ledger(t: Tables, start: DayBound = None, end: DayBound = None,
                          partner_id: int | None = None, sku_id: int | None = None,
                          tz: str = DEFAULT_TZ, opening: tuple[date, DataFrame] | None = None) -> DataFrame:
    """Daily ledger per SKU anchored on the current stock snapshot.

    ``initial = physical - deltas after end - deltas in range``; opening adds
    the net of earlier days in range and closing adds the day's net. Only days
    with movements appear, and only SKUs that have a stock row. ``opening``, a day before
    ``start`` and the ``quantity`` of every ``sku_id`` at its end, takes the place of the
    snapshot; then no movement after ``end`` is read.
    """
    master = sku_master(t.sku, t.sku_group).select("sku_id", "sku_nm", "sku_code", "biz_partner_id", "composition_type")
    usage = t.stock_usage
    if partner_id is not None:
        master = master.where(F.col("biz_partner_id") == F.lit(partner_id))
        usage = usage.join(master.select("sku_id"), "sku_id", "left_semi")
    first, last = (start, None) if opening is None else (opening[0] + timedelta(days=1), end)
    moves = movements(usage, ["sku_id", "type", "delta"], first, last, tz, sku_id)
    daily = daily_type_sums(
        moves, ["sku_id", "dt"],
        extra=[F.sum(typed_delta("OUTGOING_COMPLETED", F.abs("delta"))).alias("_out_abs")],
    )
    if opening is None:
        stock = t.stock if sku_id is None else t.stock.where(F.col("sku_id") == F.lit(sku_id))
        physical = stock.groupBy("sku_id").agg(F.sum("physical_quantity").alias("_physical"))
        closing, in_range, whole = _balance_columns("sku_id", end, "_physical")
    else:
        physical = opening[1].select("sku_id", F.col("quantity").alias("_physical"))
        by_sku, in_range = Window.partitionBy("sku_id"), F.col("dt") >= F.lit(as_date(start))
        whole = by_sku.orderBy("dt").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        closing = F.col("_physical") + F.sum("net_delta").over(by_sku.orderBy("dt").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    is_component = components(t.bundled_sku).withColumn("_component", F.lit(True))
    ledger = (
        daily.join(physical, "sku_id")
        .withColumn("closing_stock", closing)
        .withColumn("_range_out_abs", F.sum(F.when(in_range, F.col("_out_abs")).otherwise(0)).over(whole))
        .where(in_range)
        .join(master, "sku_id", "left")
        .join(edge_roles(t.bundled_sku), "sku_id", "left")
        .join(is_component, "sku_id", "left")
    )
    return ledger.select(
        "dt", "sku_id", "sku_nm", "sku_code", "biz_partner_id", "composition_type",
        F.coalesce("role", F.lit(SINGLE)).alias("bom_type"),
        (F.col("closing_stock") - F.col("net_delta")).alias("opening_stock"),
        *TYPE_COLUMNS, "net_delta", "closing_stock",
        F.when(F.col("_component"), F.col("_range_out_abs")).otherwise(F.lit(0)).cast("bigint").alias("bom_req_qty"),
    )


def partner_stock_ledger(t: Tables, start: DayBound = None, end: DayBound = None,
                         partner_id: int | None = None, tz: str = DEFAULT_TZ) -> DataFrame:
    """Daily ledger per business partner, anchored on the snapshot of all its
    SKUs (idle ones included), with the count of SKUs moved each day."""
    master = sku_master(t.sku, t.sku_group).select("sku_id", "biz_partner_id")
    if partner_id is not None:
        master = master.where(F.col("biz_partner_id") == F.lit(partner_id))
    moves = movements(t.stock_usage, ["sku_id", "type", "delta"], start, None, tz)
    per_sku = daily_type_sums(moves, ["sku_id", "dt"])
    daily = per_sku.join(master, "sku_id").groupBy("biz_partner_id", "dt").agg(
        F.count(F.lit(1)).alias("active_sku_cnt"),
        *[F.sum(c).alias(c) for c in (*TYPE_COLUMNS, "net_delta")],
    )
    physical = t.stock.join(master, "sku_id").groupBy("biz_partner_id").agg(
        F.sum("physical_quantity").alias("_physical"))
    closing, in_range, _ = _balance_columns("biz_partner_id", end, "_physical")
    ledger = daily.join(physical, "biz_partner_id").withColumn("closing", closing).where(in_range)
    totals = [F.col(c).alias(c.replace("_qty", "_total")) for c in TYPE_COLUMNS]
    return ledger.select(
        "dt", "biz_partner_id", "active_sku_cnt",
        (F.col("closing") - F.col("net_delta")).alias("opening_stock_total"),
        *totals, "net_delta", F.col("closing").alias("closing_stock_total"),
    )


def relative_stock_ledger(t: Tables, tz: str = DEFAULT_TZ) -> DataFrame:
    """Whole-history balance per SKU from zero, completed shipments left out.

    The SKU is looked up through ``stock_id``. Movements are first summed per
    stock and day, so the join to ``stock`` sees one row per stock-day and a
    busy stock does not skew it.
    """
    kept = MOVEMENT_TYPES[:2] + MOVEMENT_TYPES[3:]
    moves = movements(t.stock_usage, ["stock_id", "type", "delta"], None, None, tz)
    per_stock = moves.groupBy("stock_id", "dt").agg(*[F.sum(typed_delta(ty)).alias(c) for ty, c in kept])
    owner = t.stock.select(F.col("id").alias("stock_id"), "sku_id")
    cols = [c for _, c in kept]
    daily = per_stock.join(owner, "stock_id", "left").groupBy("dt", "sku_id").agg(*[F.sum(c).alias(c) for c in cols])
    net = sum((F.col(c) for c in cols[1:]), F.col(cols[0]))
    running = Window.partitionBy("sku_id").orderBy("dt").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    names = t.sku.select(F.col("id").alias("sku_id"), F.col("name").alias("sku_nm"), "sku_code", "barcode")
    return (
        daily.withColumn("net_change", net)
        .withColumn("closing_stock", F.sum("net_change").over(running))
        .join(names, "sku_id", "left")
        .select(
            "dt", F.col("sku_id").cast("string").alias("sku_id"), "sku_nm", "sku_code", "barcode",
            (F.col("closing_stock") - F.col("net_change")).alias("opening_stock"),
            *cols, "net_change", "closing_stock",
        )
    )


def first_last_stock_ledger(t: Tables, start: DayBound = None, end: DayBound = None,
                            tz: str = DEFAULT_TZ) -> DataFrame:
    """Daily SKU ledger whose opening is the day's first ``before_quantity`` and
    closing its last ``after_quantity`` across the SKU's stocks, in
    ``(updated_at, id)`` order."""
    moves = movements(t.stock_usage, ["sku_id", "type", "delta", "before_quantity", "after_quantity"], start, end, tz)
    order = event_order()
    kept = MOVEMENT_TYPES[:2] + MOVEMENT_TYPES[3:]
    daily = moves.groupBy("dt", "sku_id").agg(
        F.min_by("before_quantity", order).alias("opening_qty"),
        F.max_by("after_quantity", order).alias("closing_qty"),
        *[F.sum(typed_delta(ty)).alias(c) for ty, c in kept],
        F.sum("delta").alias("net_delta"),
    )
    master = sku_master(t.sku, t.sku_group).select("sku_id", "sku_nm", "sku_code", "biz_partner_id")
    return daily.join(master, "sku_id", "left").select(
        "dt", "sku_id", "sku_nm", "sku_code", "biz_partner_id", "opening_qty",
        *[c for _, c in kept], "net_delta", "closing_qty",
    )


def _dated_rows(usage: DataFrame, columns: list[str], start: DayBound, end: DayBound, tz: str) -> DataFrame:
    """Movement rows with their day, replays included (for order-insensitive
    set rules that copies cannot change)."""
    if start is not None or end is not None:
        usage = usage.where(in_local_days("updated_at", start, end, tz))
    return usage.select(*columns, "updated_at", local_day("updated_at", tz).alias("dt"))


def _bounds_per_sku(rows: DataFrame) -> DataFrame:
    per_stock = chain_bounds_per_group(rows, ["dt", "sku_id", "stock_id"])
    return per_stock.groupBy("dt", "sku_id").agg(
        F.count(F.lit(1)).alias("stock_cnt"),
        F.sum("opening").alias("opening_stock"),
        F.sum("closing").alias("closing_stock"),
    )


def chain_bounds(usage: DataFrame, start: DayBound = None, end: DayBound = None, tz: str = DEFAULT_TZ) -> DataFrame:
    """Chain-rule opening and closing per day and SKU, summed over its stocks."""
    rows = _dated_rows(usage, ["id", "sku_id", "stock_id", "before_quantity", "after_quantity"], start, end, tz)
    return _bounds_per_sku(rows)


def fallback_sku_names(delivery_item: DataFrame) -> DataFrame:
    """A display name per SKU from shipped item snapshots: ``name [option]``
    or ``name``, from the lowest item id whose snapshot has a string name."""
    parsed = delivery_item.select("id", "sku_id", parse_json_text("item_info").alias("_v"))
    name = variant_string_member(F.col("_v"), "name")
    option = variant_string_member(F.col("_v"), "optionName")
    label = F.when(option.isNotNull() & (option != F.lit("")), F.concat(name, F.lit(" ["), option, F.lit("]"))).otherwise(name)
    named = parsed.select("id", "sku_id", label.alias("label")).where(F.col("label").isNotNull())
    return named.groupBy("sku_id").agg(F.min_by("label", F.col("id")).alias("fallback_name"))


LEDGER_COLUMNS = (
    "dt", "sku_id", "is_inferred", "sku_nm", "sku_code", "biz_partner_id", "composition_type", "bom_type",
    "opening_stock", *TYPE_COLUMNS, "net_delta", "closing_stock", "delivered_qty", "bom_req_qty",
)


def chain_stock_ledger(t: Tables, tz: str = DEFAULT_TZ) -> DataFrame:
    """Verification ledger over an extract (all input rows).

    Movement rows carry the type totals, chain-rule bounds, names (with the
    shipped-item fallback), BOM role, delivered quantity and component demand.
    Inferred rows add parent sales implied by single-parent components.

    The movement log is read twice: once de-duplicated for the sums, and once
    as raw rows for the chain rule, which copies cannot change. Component
    demand and inferred sales both come from the per-day sums.
    """
    moves = movements(t.stock_usage, ["sku_id", "type", "delta"], None, None, tz)
    shipped_rows = F.count_if(F.col("type") == F.lit("OUTGOING_COMPLETED")).alias("_shipped_rows")
    daily = daily_type_sums(moves, ["dt", "sku_id"], extra=[shipped_rows])
    rows = _dated_rows(t.stock_usage, ["id", "sku_id", "stock_id", "before_quantity", "after_quantity"],
                       None, None, tz)
    bounds = _bounds_per_sku(rows).drop("stock_cnt")
    skus = live_sku_with_partner(t.sku, t.sku_group).select(
        "sku_id", "sku_nm", "sku_code", "composition_type", "biz_partner_id", F.lit(True).alias("_live"))
    roles = edge_roles(t.bundled_sku)
    demand = daily.groupBy("sku_id").agg(F.abs(F.sum("out_complete_qty")).alias("bom_req_qty")).join(
        components(t.bundled_sku), "sku_id", "left_semi")
    delivered = delivered_quantities(t.delivery, t.delivery_item)
    names = fallback_sku_names(t.delivery_item)
    bom_type = F.when(F.col("_live"), F.coalesce("role", F.lit(SINGLE)))
    moved = (
        daily.join(bounds, ["dt", "sku_id"], "left")
        .join(skus, "sku_id", "left")
        .join(roles, "sku_id", "left")
        .join(names, "sku_id", "left")
        .join(delivered, "sku_id", "left")
        .join(demand, "sku_id", "left")
        .select(
            "dt", "sku_id", F.lit(False).alias("is_inferred"),
            F.coalesce("sku_nm", "fallback_name").alias("sku_nm"), "sku_code", "biz_partner_id",
            "composition_type", bom_type.alias("bom_type"),
            F.coalesce("opening_stock", F.lit(0)).alias("opening_stock"), *TYPE_COLUMNS, "net_delta",
            F.coalesce("closing_stock", F.lit(0)).alias("closing_stock"),
            F.coalesce("delivered_qty", F.lit(0)).alias("delivered_qty"),
            F.coalesce("bom_req_qty", F.lit(0)).alias("bom_req_qty"),
        )
    )
    zero = F.lit(0).cast("bigint")
    sold = -F.col("sales_qty")
    shipped = daily.where(F.col("_shipped_rows") > 0).select("dt", "sku_id", "out_complete_qty")
    inferred = (
        parent_sales_from_shipments(shipped, t.bundled_sku)
        .withColumnRenamed("parent_sku_id", "sku_id")
        .join(skus, "sku_id", "left")
        .select(
            "dt", "sku_id", F.lit(True).alias("is_inferred"), "sku_nm", "sku_code", "biz_partner_id",
            "composition_type", F.lit(PARENT).alias("bom_type"), zero.alias("opening_stock"),
            *[(sold if c == "out_complete_qty" else zero).alias(c) for c in TYPE_COLUMNS],
            sold.alias("net_delta"), zero.alias("closing_stock"), zero.alias("delivered_qty"), zero.alias("bom_req_qty"),
        )
    )
    return moved.unionByName(inferred).select(*LEDGER_COLUMNS)


def _checked_rows(ledger: DataFrame) -> DataFrame:
    """Movement rows that are not BOM parents (a null role is kept)."""
    return ledger.where(~F.col("is_inferred") & (F.col("bom_type").isNull() | (F.col("bom_type") != F.lit(PARENT))))


def daily_rollforward(ledger: DataFrame) -> DataFrame:
    """One row per ledger day, BOM parents excluded, with an opening carried
    forward from the sum of each SKU's first chain-rule opening (every SKU of
    the movement rows, BOM parents included).

    The carry is a running sum over one row per day, seeded by a single extra
    row that holds the initial stock; the window has no partition key, which is
    acceptable because its input is bounded by the number of days.
    """
    per_day = _checked_rows(ledger).groupBy("dt").agg(
        F.count_distinct("sku_id").alias("active_sku_cnt"),
        *[F.sum(c).alias(c.replace("_qty", "_total")) for c in TYPE_COLUMNS],
        F.sum("net_delta").alias("net_delta_total"),
    )
    moved = ledger.where(~F.col("is_inferred"))
    initial = moved.groupBy("sku_id").agg(F.min_by("opening_stock", F.col("dt")).alias("o")).agg(
        F.sum("o").alias("_x"))
    seeded = per_day.withColumn("_x", F.col("net_delta_total")).unionByName(
        initial.select(F.lit(None).cast("date").alias("dt"), "_x"), allowMissingColumns=True)
    before = Window.orderBy(F.col("dt").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    opening = F.coalesce(F.sum("_x").over(before), F.lit(0)).cast("bigint")
    rolled = seeded.withColumn("opening_total", opening).where(F.col("dt").isNotNull())
    closing = F.col("opening_total") + F.col("net_delta_total")
    return rolled.select(
        "dt", "active_sku_cnt", "opening_total", *[c.replace("_qty", "_total") for c in TYPE_COLUMNS],
        "net_delta_total", closing.alias("closing_total"),
        (F.col("opening_total") + F.col("net_delta_total") - closing).alias("check_diff"),
    )


def ledger_mismatches(ledger: DataFrame) -> DataFrame:
    """Non-parent movement rows where opening + net differs from closing."""
    diff = F.col("closing_stock") - F.col("opening_stock") - F.col("net_delta")
    return _checked_rows(ledger).where(diff != 0).select(
        "dt", "sku_id", "opening_stock", "net_delta", "closing_stock", diff.alias("diff"))


def ledger_overview(ledger: DataFrame) -> DataFrame:
    """One row: row count, first and last day, distinct SKUs and SKUs per role."""
    def per_role(role: str) -> Column:
        return F.count_distinct(F.when(F.col("bom_type") == F.lit(role), F.col("sku_id")))

    return ledger.agg(
        F.count(F.lit(1)).alias("ledger_rows"),
        F.min("dt").alias("first_dt"),
        F.max("dt").alias("last_dt"),
        F.count_distinct("sku_id").alias("sku_cnt"),
        per_role(PARENT).alias("parent_sku_cnt"),
        per_role(COMPONENT).alias("component_sku_cnt"),
        per_role(SINGLE).alias("single_sku_cnt"),
    )


def write_chain_ledger_report(t: Tables, out_dir: str, tz: str = DEFAULT_TZ) -> dict[str, DataFrame]:
    """Write the chain ledger, its roll-forward, mismatch report and overview.

    The ledger is written first and the other three read it back, so they do
    not recompute its plan and its lineage is cut at the written table.
    """
    spark = t.spark
    paths = {n: f"{out_dir}/{n}" for n in ("ledger", "daily_rollforward", "ledger_mismatches", "ledger_overview")}
    chain_stock_ledger(t, tz).write.parquet(paths["ledger"])
    ledger = spark.read.parquet(paths["ledger"])
    daily_rollforward(ledger).write.parquet(paths["daily_rollforward"])
    ledger_mismatches(ledger).write.parquet(paths["ledger_mismatches"])
    ledger_overview(ledger).write.parquet(paths["ledger_overview"])
    return {n: spark.read.parquet(p) for n, p in paths.items()}


JOURNAL_TYPES = {  # completed type -> (move type, first detail label; adjustments take their sign label)
    "INCOMING_COMPLETED": ("INBOUND", "PURCHASE_RECEIPT"),
    "OUTGOING_COMPLETED": ("OUTBOUND", "SALE_SHIPMENT"),
    "ADJUSTMENT_COMPLETED": ("ADJUSTMENT", None),
}
VAT_DIVISOR = 1.1  # prices include 10% VAT
VAT_RATE = 0.1


def movement_journal(t: Tables, start: DayBound = None, end: DayBound = None,
                     partner_id: int | None = None, sku_id: int | None = None,
                     tz: str = DEFAULT_TZ) -> DataFrame:
    """Accounting journal of completed inbound, outbound and adjustment
    movements per day, SKU, stock and type, priced from the VAT-inclusive SKU
    price (amounts rounded half away from zero)."""
    usage = t.stock_usage.where(F.col("type").isin(*JOURNAL_TYPES))
    moves = movements(usage, ["sku_id", "stock_id", "type", "delta", "before_quantity", "after_quantity"],
                      start, end, tz, sku_id)
    rows = moves.groupBy("dt", "sku_id", "stock_id", "type").agg(
        F.sum("delta").alias("qty"),
        F.max("before_quantity").alias("before_quantity"),
        F.min("after_quantity").alias("after_quantity"),
    )
    where_stock = t.stock.select(F.col("id").alias("stock_id"), "warehouse_id")
    priced = live_sku_with_partner(t.sku, t.sku_group).where(F.col("biz_partner_id").isNotNull()).select(
        "sku_id", "barcode", "sku_nm", "biz_partner_id", "price_amount")
    j = rows.join(where_stock, "stock_id", "left").join(priced, "sku_id", "left")
    if partner_id is not None:
        j = j.where(F.col("biz_partner_id") == F.lit(partner_id))
    ty = F.col("type")
    adjust = F.when(F.col("qty") >= 0, F.lit("ADJUST_PLUS")).otherwise(F.lit("ADJUST_MINUS"))
    move_type, detail1 = F.lit(None).cast("string"), adjust
    for event, (kind, label) in JOURNAL_TYPES.items():
        move_type = F.when(ty == F.lit(event), F.lit(kind)).otherwise(move_type)
        if label is not None:
            detail1 = F.when(ty == F.lit(event), F.lit(label)).otherwise(detail1)
    detail2 = F.when(ty == F.lit("ADJUSTMENT_COMPLETED"), adjust).otherwise(F.lit("AVAILABLE"))
    p = F.col("price_amount").cast("double")
    q = F.abs(F.col("qty")).cast("double")
    unit = p / F.lit(VAT_DIVISOR)
    return j.select(
        "dt", "sku_id", "stock_id", "barcode", "sku_nm", "biz_partner_id",
        F.lit(None).cast("string").alias("partner_nm"),
        move_type.alias("move_type"), detail1.alias("move_type_detail1"), detail2.alias("move_type_detail2"),
        "qty", "warehouse_id", F.lit(None).cast("string").alias("transfer_no"),
        F.round(unit, 0).alias("unit_price"),
        F.round(unit * q, 0).alias("supply_amount"),
        F.round(unit * q * F.lit(VAT_RATE), 0).alias("vat"),
        F.round(p * q, 0).alias("total_amount"),
        "before_quantity", "after_quantity", F.col("type").alias("event_type"),
    )


def stock_snapshot_reconciliation(t: Tables) -> DataFrame:
    """Per stock row: the snapshot's physical quantity against the
    after-quantity of the stock's latest movement (by ``updated_at``, then
    id), with their difference and a status: MATCH, DRIFT, or NO_MOVEMENT.

    Stocks whose snapshot drifted from the log need a count before the
    anchored ledger can be trusted for them. Latest rows are the same for
    replayed copies, so the log is aggregated raw, partially per task.
    """
    latest = t.stock_usage.groupBy("stock_id").agg(
        F.max_by("after_quantity", event_order()).alias("last_after_quantity"),
        F.max("updated_at").alias("last_movement_at"))
    snap = t.stock.select(F.col("id").alias("stock_id"), "sku_id", "warehouse_id", "physical_quantity",
                          "available_quantity")
    diff = F.col("physical_quantity") - F.col("last_after_quantity")
    status = F.when(F.col("last_after_quantity").isNull(), "NO_MOVEMENT").when(diff == 0, "MATCH").otherwise("DRIFT")
    return snap.join(latest, "stock_id", "left").select(
        "stock_id", "sku_id", "warehouse_id", "physical_quantity", "available_quantity", "last_after_quantity",
        "last_movement_at", diff.alias("diff"), status.alias("status"))


# ---------------------------------------------------------------- jobs


def run_stock_snapshot_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    return stock_snapshot_reconciliation(Tables(spark, base_dir))


def run_daily_movements(spark: SparkSession, base_dir: str, start: DayBound = None, end: DayBound = None) -> DataFrame:
    return daily_movements(Tables(spark, base_dir).stock_usage, start, end)


def run_anchored_stock_ledger(spark: SparkSession, base_dir: str, start: DayBound = None, end: DayBound = None,
                              partner_id: int | None = None, sku_id: int | None = None) -> DataFrame:
    return anchored_stock_ledger(Tables(spark, base_dir), start, end, partner_id, sku_id)


def run_partner_stock_ledger(spark: SparkSession, base_dir: str, start: DayBound = None, end: DayBound = None,
                             partner_id: int | None = None) -> DataFrame:
    return partner_stock_ledger(Tables(spark, base_dir), start, end, partner_id)


def run_relative_stock_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    return relative_stock_ledger(Tables(spark, base_dir))


def run_first_last_stock_ledger(spark: SparkSession, base_dir: str, start: DayBound = None,
                                end: DayBound = None) -> DataFrame:
    return first_last_stock_ledger(Tables(spark, base_dir), start, end)


def run_chain_bounds(spark: SparkSession, base_dir: str, start: DayBound = None, end: DayBound = None) -> DataFrame:
    return chain_bounds(Tables(spark, base_dir).stock_usage, start, end)


def run_chain_stock_ledger(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the ledger, roll-forward, mismatches and overview to ``out_dir`` (a new
    shared folder by default) and return the written ledger."""
    out_dir = out_dir or shared_folder(spark, "chain_stock_ledger")
    return write_chain_ledger_report(Tables(spark, base_dir), out_dir)["ledger"]


def run_daily_rollforward(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_rollforward(chain_stock_ledger(Tables(spark, base_dir)))


def run_ledger_mismatches(spark: SparkSession, base_dir: str) -> DataFrame:
    return ledger_mismatches(chain_stock_ledger(Tables(spark, base_dir)))


def run_ledger_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    return ledger_overview(chain_stock_ledger(Tables(spark, base_dir)))


def run_fallback_sku_names(spark: SparkSession, base_dir: str) -> DataFrame:
    return fallback_sku_names(Tables(spark, base_dir).delivery_item)


def run_movement_journal(spark: SparkSession, base_dir: str, start: DayBound = None, end: DayBound = None,
                         partner_id: int | None = None, sku_id: int | None = None) -> DataFrame:
    return movement_journal(Tables(spark, base_dir), start, end, partner_id, sku_id)


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Plain-SQL statements of the same results, used by the tests. ``{start}``,
# ``{end}``, ``{partner_id}`` and ``{tz_hours}`` are filled by ``render_sql``.

_MOVES = """
moves AS (
  SELECT DISTINCT id, sku_id, stock_id, type, delta, before_quantity, after_quantity, updated_at,
         CAST(updated_at + INTERVAL {tz_hours} HOUR AS DATE) AS dt
  FROM stock_usage
)"""

_TYPE_SUMS = """
  CAST(SUM(CASE WHEN type = 'INCOMING_COMPLETED' THEN delta ELSE 0 END) AS BIGINT) AS incoming_qty,
  CAST(SUM(CASE WHEN type = 'ADJUSTMENT_COMPLETED' THEN delta ELSE 0 END) AS BIGINT) AS adjustment_qty,
  CAST(SUM(CASE WHEN type = 'OUTGOING_COMPLETED' THEN delta ELSE 0 END) AS BIGINT) AS out_complete_qty,
  CAST(SUM(CASE WHEN type = 'OUTGOING_REQUESTED' THEN delta ELSE 0 END) AS BIGINT) AS out_request_qty,
  CAST(SUM(CASE WHEN type = 'OUTGOING_CANCELLED' THEN delta ELSE 0 END) AS BIGINT) AS out_cancel_qty,
  CAST(SUM(delta) AS BIGINT) AS net_delta"""

_MASTER = """
master AS (
  SELECT s.id AS sku_id, s.name AS sku_nm, s.sku_code, s.barcode, s.composition_type, g.biz_partner_id,
         s.price_amount
  FROM sku s JOIN sku_group g ON g.id = s.sku_group_id
  WHERE s.deleted_at IS NULL AND g.deleted_at IS NULL
)"""

DAILY_MOVEMENTS_SQL = "WITH" + _MOVES + """
SELECT dt, sku_id,""" + _TYPE_SUMS + """
FROM moves WHERE dt BETWEEN DATE '{start}' AND DATE '{end}'
GROUP BY dt, sku_id
"""

ANCHORED_STOCK_LEDGER_SQL = "WITH" + _MOVES + "," + _MASTER + """,
physical AS (SELECT sku_id, SUM(physical_quantity) AS physical FROM stock GROUP BY sku_id),
after_end AS (SELECT sku_id, SUM(delta) AS d FROM moves WHERE dt > DATE '{end}' GROUP BY sku_id),
in_range AS (SELECT sku_id, SUM(delta) AS d FROM moves WHERE dt BETWEEN DATE '{start}' AND DATE '{end}' GROUP BY sku_id),
daily AS (
  SELECT dt, sku_id,""" + _TYPE_SUMS + """
  FROM moves WHERE dt BETWEEN DATE '{start}' AND DATE '{end}' GROUP BY dt, sku_id
),
shipped AS (
  SELECT sku_id, SUM(ABS(delta)) AS q FROM moves
  WHERE type = 'OUTGOING_COMPLETED' AND dt BETWEEN DATE '{start}' AND DATE '{end}' GROUP BY sku_id
),
anchored AS (
  SELECT d.*, p.physical - COALESCE(a.d, 0) - COALESCE(r.d, 0) AS initial
  FROM daily d JOIN physical p ON p.sku_id = d.sku_id
  LEFT JOIN after_end a ON a.sku_id = d.sku_id LEFT JOIN in_range r ON r.sku_id = d.sku_id
)
SELECT l.dt, l.sku_id, m.sku_nm, m.sku_code, m.biz_partner_id, m.composition_type,
  CASE WHEN l.sku_id IN (SELECT sku_id FROM bundled_sku) THEN 'BOM_PARENT'
       WHEN l.sku_id IN (SELECT bundled_sku_id FROM bundled_sku) THEN 'BOM_COMPONENT' ELSE 'SINGLE' END AS bom_type,
  CAST(l.initial + COALESCE(SUM(l.net_delta) OVER (PARTITION BY l.sku_id ORDER BY l.dt
       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS opening_stock,
  l.incoming_qty, l.adjustment_qty, l.out_complete_qty, l.out_request_qty, l.out_cancel_qty, l.net_delta,
  CAST(l.initial + SUM(l.net_delta) OVER (PARTITION BY l.sku_id ORDER BY l.dt
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS closing_stock,
  CAST(CASE WHEN l.sku_id IN (SELECT bundled_sku_id FROM bundled_sku) THEN COALESCE(s.q, 0) ELSE 0 END AS BIGINT)
    AS bom_req_qty
FROM anchored l LEFT JOIN master m ON m.sku_id = l.sku_id LEFT JOIN shipped s ON s.sku_id = l.sku_id
WHERE {partner_id} IS NULL OR m.biz_partner_id = {partner_id}
"""

PARTNER_STOCK_LEDGER_SQL = "WITH" + _MOVES + "," + _MASTER + """,
owned AS (SELECT sku_id, biz_partner_id FROM master WHERE {partner_id} IS NULL OR biz_partner_id = {partner_id}),
pmoves AS (SELECT m.*, o.biz_partner_id FROM moves m JOIN owned o ON o.sku_id = m.sku_id),
physical AS (
  SELECT o.biz_partner_id, SUM(s.physical_quantity) AS physical
  FROM stock s JOIN owned o ON o.sku_id = s.sku_id GROUP BY o.biz_partner_id
),
outside AS (
  SELECT biz_partner_id, SUM(delta) AS d FROM pmoves WHERE dt >= DATE '{start}' GROUP BY biz_partner_id
),
daily AS (
  SELECT dt, biz_partner_id, COUNT(DISTINCT sku_id) AS active_sku_cnt,""" + _TYPE_SUMS + """
  FROM pmoves WHERE dt BETWEEN DATE '{start}' AND DATE '{end}' GROUP BY dt, biz_partner_id
),
anchored AS (
  SELECT d.*, p.physical - COALESCE(x.d, 0) AS initial
  FROM daily d JOIN physical p ON p.biz_partner_id = d.biz_partner_id
  LEFT JOIN outside x ON x.biz_partner_id = d.biz_partner_id
)
SELECT dt, biz_partner_id, CAST(active_sku_cnt AS BIGINT) AS active_sku_cnt,
  CAST(initial + COALESCE(SUM(net_delta) OVER (PARTITION BY biz_partner_id ORDER BY dt
       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS opening_stock_total,
  incoming_qty AS incoming_total, adjustment_qty AS adjustment_total, out_complete_qty AS out_complete_total,
  out_request_qty AS out_request_total, out_cancel_qty AS out_cancel_total, net_delta,
  CAST(initial + SUM(net_delta) OVER (PARTITION BY biz_partner_id ORDER BY dt
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS closing_stock_total
FROM anchored
"""

RELATIVE_STOCK_LEDGER_SQL = """
WITH moves AS (
  SELECT DISTINCT u.id, st.sku_id, u.type, u.delta, CAST(u.updated_at + INTERVAL {tz_hours} HOUR AS DATE) AS dt
  FROM stock_usage u LEFT JOIN stock st ON st.id = u.stock_id
),
daily AS (
  SELECT dt, sku_id,
    CAST(SUM(CASE WHEN type = 'INCOMING_COMPLETED' THEN delta ELSE 0 END) AS BIGINT) AS incoming_qty,
    CAST(SUM(CASE WHEN type = 'ADJUSTMENT_COMPLETED' THEN delta ELSE 0 END) AS BIGINT) AS adjustment_qty,
    CAST(SUM(CASE WHEN type = 'OUTGOING_REQUESTED' THEN delta ELSE 0 END) AS BIGINT) AS out_request_qty,
    CAST(SUM(CASE WHEN type = 'OUTGOING_CANCELLED' THEN delta ELSE 0 END) AS BIGINT) AS out_cancel_qty
  FROM moves GROUP BY dt, sku_id
),
netted AS (SELECT *, incoming_qty + adjustment_qty + out_request_qty + out_cancel_qty AS net_change FROM daily)
SELECT n.dt, CAST(n.sku_id AS VARCHAR) AS sku_id, s.name AS sku_nm, s.sku_code, s.barcode,
  CAST(COALESCE(SUM(n.net_change) OVER (PARTITION BY n.sku_id ORDER BY n.dt
       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS opening_stock,
  n.incoming_qty, n.adjustment_qty, n.out_request_qty, n.out_cancel_qty, CAST(n.net_change AS BIGINT) AS net_change,
  CAST(SUM(n.net_change) OVER (PARTITION BY n.sku_id ORDER BY n.dt
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS closing_stock
FROM netted n LEFT JOIN sku s ON s.id = n.sku_id
"""

FIRST_LAST_STOCK_LEDGER_SQL = "WITH" + _MOVES + "," + _MASTER + """,
daily AS (
  SELECT dt, sku_id,
    first(before_quantity ORDER BY updated_at, id) AS opening_qty,
    first(after_quantity ORDER BY updated_at DESC, id DESC) AS closing_qty,
    CAST(SUM(CASE WHEN type = 'INCOMING_COMPLETED' THEN delta ELSE 0 END) AS BIGINT) AS incoming_qty,
    CAST(SUM(CASE WHEN type = 'ADJUSTMENT_COMPLETED' THEN delta ELSE 0 END) AS BIGINT) AS adjustment_qty,
    CAST(SUM(CASE WHEN type = 'OUTGOING_REQUESTED' THEN delta ELSE 0 END) AS BIGINT) AS out_request_qty,
    CAST(SUM(CASE WHEN type = 'OUTGOING_CANCELLED' THEN delta ELSE 0 END) AS BIGINT) AS out_cancel_qty,
    CAST(SUM(delta) AS BIGINT) AS net_delta
  FROM moves WHERE dt BETWEEN DATE '{start}' AND DATE '{end}' GROUP BY dt, sku_id
)
SELECT d.dt, d.sku_id, m.sku_nm, m.sku_code, m.biz_partner_id, d.opening_qty, d.incoming_qty, d.adjustment_qty,
  d.out_request_qty, d.out_cancel_qty, d.net_delta, d.closing_qty
FROM daily d LEFT JOIN master m ON m.sku_id = d.sku_id
"""

_CHAIN_PER_STOCK = """
ranged AS (SELECT * FROM moves WHERE dt BETWEEN DATE '{start}' AND DATE '{end}'),
framed AS (
  SELECT *, MIN(updated_at) OVER g AS t0, MAX(updated_at) OVER g AS t1
  FROM ranged WINDOW g AS (PARTITION BY dt, sku_id, stock_id)
),
open_all AS (
  SELECT dt, sku_id, stock_id, MIN(v) AS v FROM (
    SELECT dt, sku_id, stock_id, before_quantity AS v FROM framed
    EXCEPT SELECT dt, sku_id, stock_id, after_quantity FROM framed) GROUP BY ALL
),
open_first AS (
  SELECT dt, sku_id, stock_id, MIN(v) AS v FROM (
    SELECT dt, sku_id, stock_id, before_quantity AS v FROM framed WHERE updated_at = t0
    EXCEPT SELECT dt, sku_id, stock_id, after_quantity FROM framed WHERE updated_at = t0) GROUP BY ALL
),
close_all AS (
  SELECT dt, sku_id, stock_id, MAX(v) AS v FROM (
    SELECT dt, sku_id, stock_id, after_quantity AS v FROM framed
    EXCEPT SELECT dt, sku_id, stock_id, before_quantity FROM framed) GROUP BY ALL
),
close_last AS (
  SELECT dt, sku_id, stock_id, MAX(v) AS v FROM (
    SELECT dt, sku_id, stock_id, after_quantity AS v FROM framed WHERE updated_at = t1
    EXCEPT SELECT dt, sku_id, stock_id, before_quantity FROM framed WHERE updated_at = t1) GROUP BY ALL
),
ends AS (
  SELECT dt, sku_id, stock_id, first(before_quantity ORDER BY updated_at, id) AS fb,
         first(after_quantity ORDER BY updated_at DESC, id DESC) AS la
  FROM ranged GROUP BY ALL
),
per_stock AS (
  SELECT e.dt, e.sku_id, e.stock_id, COALESCE(oa.v, ofi.v, e.fb) AS o, COALESCE(ca.v, cl.v, e.la) AS c
  FROM ends e
  LEFT JOIN open_all oa USING (dt, sku_id, stock_id) LEFT JOIN open_first ofi USING (dt, sku_id, stock_id)
  LEFT JOIN close_all ca USING (dt, sku_id, stock_id) LEFT JOIN close_last cl USING (dt, sku_id, stock_id)
),
bounds AS (
  SELECT dt, sku_id, CAST(COUNT(*) AS BIGINT) AS stock_cnt, CAST(SUM(o) AS BIGINT) AS opening_stock,
         CAST(SUM(c) AS BIGINT) AS closing_stock
  FROM per_stock GROUP BY dt, sku_id
)"""

CHAIN_BOUNDS_SQL = "WITH" + _MOVES + "," + _CHAIN_PER_STOCK + """
SELECT dt, sku_id, stock_cnt, opening_stock, closing_stock FROM bounds
"""

FALLBACK_SKU_NAMES_SQL = """
WITH valid AS (SELECT id, sku_id, item_info FROM delivery_item WHERE item_info IS NOT NULL AND json_valid(item_info)),
named AS (
  SELECT id, sku_id,
    CASE WHEN json_type(item_info, '$.name') = 'VARCHAR' THEN json_extract_string(item_info, '$.name') END AS name,
    CASE WHEN json_type(item_info, '$.optionName') = 'VARCHAR'
         THEN json_extract_string(item_info, '$.optionName') END AS opt
  FROM valid
)
SELECT sku_id,
  arg_min(CASE WHEN opt IS NOT NULL AND opt <> '' THEN name || ' [' || opt || ']' ELSE name END, id) AS fallback_name
FROM named WHERE name IS NOT NULL GROUP BY sku_id
"""

CHAIN_STOCK_LEDGER_SQL = "WITH" + _MOVES + "," + _CHAIN_PER_STOCK + """,
daily AS (SELECT dt, sku_id,""" + _TYPE_SUMS + """ FROM moves GROUP BY dt, sku_id),
live_sku AS (
  SELECT s.id AS sku_id, s.name AS sku_nm, s.sku_code, s.composition_type, g.biz_partner_id
  FROM sku s LEFT JOIN (SELECT * FROM sku_group WHERE deleted_at IS NULL) g ON g.id = s.sku_group_id
  WHERE s.deleted_at IS NULL
),
fallback AS (""" + FALLBACK_SKU_NAMES_SQL + """),
delivered AS (
  SELECT sku_id, CAST(SUM(quantity) AS BIGINT) AS delivered_qty FROM (
    SELECT DISTINCT i.* FROM delivery_item i JOIN delivery d ON d.id = i.delivery_id WHERE d.status = 'COMPLETED')
  GROUP BY sku_id
),
demand AS (
  SELECT sku_id, CAST(ABS(SUM(delta)) AS BIGINT) AS bom_req_qty FROM moves
  WHERE type = 'OUTGOING_COMPLETED' AND sku_id IN (SELECT bundled_sku_id FROM bundled_sku) GROUP BY sku_id
),
unique_component AS (
  SELECT bundled_sku_id FROM bundled_sku GROUP BY bundled_sku_id HAVING COUNT(DISTINCT sku_id) = 1
),
shipped AS (
  SELECT dt, sku_id, ABS(SUM(delta)) AS shipped FROM moves WHERE type = 'OUTGOING_COMPLETED' GROUP BY dt, sku_id
),
inferred AS (
  SELECT s.dt, b.sku_id, CAST(MAX(round_even(s.shipped / b.quantity, 0)) AS BIGINT) AS sales_qty
  FROM shipped s JOIN bundled_sku b ON b.bundled_sku_id = s.sku_id
  WHERE b.quantity > 0 AND b.bundled_sku_id IN (SELECT bundled_sku_id FROM unique_component)
  GROUP BY s.dt, b.sku_id
)
SELECT d.dt, d.sku_id, FALSE AS is_inferred, COALESCE(l.sku_nm, f.fallback_name) AS sku_nm, l.sku_code,
  l.biz_partner_id, l.composition_type,
  CASE WHEN l.sku_id IS NULL THEN NULL
       WHEN d.sku_id IN (SELECT sku_id FROM bundled_sku) THEN 'BOM_PARENT'
       WHEN d.sku_id IN (SELECT bundled_sku_id FROM bundled_sku) THEN 'BOM_COMPONENT' ELSE 'SINGLE' END AS bom_type,
  COALESCE(b.opening_stock, 0) AS opening_stock, d.incoming_qty, d.adjustment_qty, d.out_complete_qty,
  d.out_request_qty, d.out_cancel_qty, d.net_delta, COALESCE(b.closing_stock, 0) AS closing_stock,
  COALESCE(dv.delivered_qty, 0) AS delivered_qty, COALESCE(dm.bom_req_qty, 0) AS bom_req_qty
FROM daily d
LEFT JOIN bounds b ON b.dt = d.dt AND b.sku_id = d.sku_id
LEFT JOIN live_sku l ON l.sku_id = d.sku_id
LEFT JOIN fallback f ON f.sku_id = d.sku_id
LEFT JOIN delivered dv ON dv.sku_id = d.sku_id
LEFT JOIN demand dm ON dm.sku_id = d.sku_id
UNION ALL
SELECT i.dt, i.sku_id, TRUE, l.sku_nm, l.sku_code, l.biz_partner_id, l.composition_type, 'BOM_PARENT',
  0, 0, 0, -i.sales_qty, 0, 0, -i.sales_qty, 0, 0, 0
FROM inferred i LEFT JOIN live_sku l ON l.sku_id = i.sku_id
"""

# The chain ledger's own reference SQL runs over the whole input.
DAILY_ROLLFORWARD_SQL = "WITH ledger AS (" + CHAIN_STOCK_LEDGER_SQL + "),\n" + """
bounds_all AS (""" + CHAIN_BOUNDS_SQL + """),
initial AS (
  SELECT SUM(o) AS initial FROM (SELECT sku_id, arg_min(opening_stock, dt) AS o FROM bounds_all GROUP BY sku_id)
),
per_day AS (
  SELECT dt, COUNT(DISTINCT sku_id) AS active_sku_cnt,
    SUM(incoming_qty) AS incoming_total, SUM(adjustment_qty) AS adjustment_total,
    SUM(out_complete_qty) AS out_complete_total, SUM(out_request_qty) AS out_request_total,
    SUM(out_cancel_qty) AS out_cancel_total, SUM(net_delta) AS net_delta_total
  FROM ledger WHERE NOT is_inferred AND (bom_type IS NULL OR bom_type <> 'BOM_PARENT') GROUP BY dt
),
rolled AS (
  SELECT p.*, (SELECT COALESCE(initial, 0) FROM initial)
    + COALESCE(SUM(net_delta_total) OVER (ORDER BY dt ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
    AS opening_total
  FROM per_day p
)
SELECT dt, CAST(active_sku_cnt AS BIGINT) AS active_sku_cnt, CAST(opening_total AS BIGINT) AS opening_total,
  CAST(incoming_total AS BIGINT) AS incoming_total, CAST(adjustment_total AS BIGINT) AS adjustment_total,
  CAST(out_complete_total AS BIGINT) AS out_complete_total, CAST(out_request_total AS BIGINT) AS out_request_total,
  CAST(out_cancel_total AS BIGINT) AS out_cancel_total, CAST(net_delta_total AS BIGINT) AS net_delta_total,
  CAST(opening_total + net_delta_total AS BIGINT) AS closing_total, CAST(0 AS BIGINT) AS check_diff
FROM rolled
"""

LEDGER_MISMATCHES_SQL = "WITH ledger AS (" + CHAIN_STOCK_LEDGER_SQL + """)
SELECT dt, sku_id, opening_stock, net_delta, closing_stock, closing_stock - opening_stock - net_delta AS diff
FROM ledger
WHERE NOT is_inferred AND (bom_type IS NULL OR bom_type <> 'BOM_PARENT')
  AND opening_stock + net_delta <> closing_stock
"""

LEDGER_OVERVIEW_SQL = "WITH ledger AS (" + CHAIN_STOCK_LEDGER_SQL + """)
SELECT CAST(COUNT(*) AS BIGINT) AS ledger_rows, MIN(dt) AS first_dt, MAX(dt) AS last_dt,
  CAST(COUNT(DISTINCT sku_id) AS BIGINT) AS sku_cnt,
  CAST(COUNT(DISTINCT CASE WHEN bom_type = 'BOM_PARENT' THEN sku_id END) AS BIGINT) AS parent_sku_cnt,
  CAST(COUNT(DISTINCT CASE WHEN bom_type = 'BOM_COMPONENT' THEN sku_id END) AS BIGINT) AS component_sku_cnt,
  CAST(COUNT(DISTINCT CASE WHEN bom_type = 'SINGLE' THEN sku_id END) AS BIGINT) AS single_sku_cnt
FROM ledger
"""

MOVEMENT_JOURNAL_SQL = "WITH" + _MOVES + "," + _MASTER + """,
grouped AS (
  SELECT dt, sku_id, stock_id, type, CAST(SUM(delta) AS BIGINT) AS qty, MAX(before_quantity) AS before_quantity,
         MIN(after_quantity) AS after_quantity
  FROM moves
  WHERE type IN ('INCOMING_COMPLETED', 'OUTGOING_COMPLETED', 'ADJUSTMENT_COMPLETED')
    AND dt BETWEEN DATE '{start}' AND DATE '{end}'
  GROUP BY ALL
),
priced AS (
  SELECT g.*, m.barcode, m.sku_nm, m.biz_partner_id, CAST(m.price_amount AS DOUBLE) AS p,
         CAST(ABS(g.qty) AS DOUBLE) AS q, st.warehouse_id
  FROM grouped g LEFT JOIN master m ON m.sku_id = g.sku_id LEFT JOIN stock st ON st.id = g.stock_id
)
SELECT dt, sku_id, stock_id, barcode, sku_nm, biz_partner_id, CAST(NULL AS VARCHAR) AS partner_nm,
  CASE type WHEN 'INCOMING_COMPLETED' THEN 'INBOUND' WHEN 'OUTGOING_COMPLETED' THEN 'OUTBOUND' ELSE 'ADJUSTMENT' END
    AS move_type,
  CASE type WHEN 'INCOMING_COMPLETED' THEN 'PURCHASE_RECEIPT' WHEN 'OUTGOING_COMPLETED' THEN 'SALE_SHIPMENT'
       ELSE CASE WHEN qty >= 0 THEN 'ADJUST_PLUS' ELSE 'ADJUST_MINUS' END END AS move_type_detail1,
  CASE WHEN type = 'ADJUSTMENT_COMPLETED' THEN CASE WHEN qty >= 0 THEN 'ADJUST_PLUS' ELSE 'ADJUST_MINUS' END
       ELSE 'AVAILABLE' END AS move_type_detail2,
  qty, warehouse_id, CAST(NULL AS VARCHAR) AS transfer_no,
  round(p / 1.1) AS unit_price, round(p / 1.1 * q) AS supply_amount, round(p / 1.1 * q * 0.1) AS vat,
  round(p * q) AS total_amount, before_quantity, after_quantity, type AS event_type
FROM priced
WHERE {partner_id} IS NULL OR biz_partner_id = {partner_id}
"""

STOCK_SNAPSHOT_RECONCILIATION_SQL = """
WITH latest AS (
  SELECT stock_id, arg_max(after_quantity, (updated_at, id)) AS last_after_quantity,
         MAX(updated_at) AS last_movement_at
  FROM stock_usage GROUP BY stock_id
)
SELECT s.id AS stock_id, s.sku_id, s.warehouse_id, s.physical_quantity, s.available_quantity,
  l.last_after_quantity, l.last_movement_at, s.physical_quantity - l.last_after_quantity AS diff,
  CASE WHEN l.last_after_quantity IS NULL THEN 'NO_MOVEMENT'
       WHEN s.physical_quantity = l.last_after_quantity THEN 'MATCH' ELSE 'DRIFT' END AS status
FROM stock s LEFT JOIN latest l ON l.stock_id = s.id
"""
