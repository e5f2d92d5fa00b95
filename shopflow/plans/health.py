"""SKU health: stock, outbound fulfilment, orders, deliveries and movements
per live SKU, with a risk status and worklists.

The inputs are one extract (no date filter of their own). Each part is a
per-SKU aggregate computed with partial aggregation, and the parts meet in
left joins on ``sku_id`` over one row per SKU.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators.dedup import distinct_ids
from shopflow.operators.roles import SINGLE, components, edge_roles
from shopflow.plans.catalog import live
from shopflow.sources.sinks import shared_folder
from shopflow.sources.tables import Tables

SHORTAGE, PENDING, FULFILLED = "SHORTAGE", "PENDING", "FULFILLED"
VIEWS = ("ALL", PENDING, SHORTAGE, FULFILLED)
REASON_SEPARATOR = " / "


def stock_availability(stock: DataFrame) -> DataFrame:
    """Physical, available and reserved stock per SKU over its warehouses."""
    return stock.groupBy("sku_id").agg(
        F.sum("physical_quantity").alias("physical_qty"),
        F.sum("available_quantity").alias("available_qty"),
        F.sum("reserved_quantity").alias("reserved_qty"),
    )


def _outbound_items(outgoing_item: DataFrame) -> DataFrame:
    return outgoing_item.select(
        "sku_id", "outgoing_id", "quantity", F.coalesce("outgoing_quantity", F.lit(0)).alias("shipped"))


def fulfilment_totals(outgoing_item: DataFrame) -> DataFrame:
    """Instructed, shipped (null as 0) and pending quantity per SKU."""
    return _outbound_items(outgoing_item).groupBy("sku_id").agg(
        F.sum("quantity").alias("instructed_qty"), F.sum("shipped").alias("shipped_qty")
    ).withColumn("pending_qty", F.col("instructed_qty") - F.col("shipped_qty"))


def fulfilment(outgoing_item: DataFrame, outgoing: DataFrame) -> DataFrame:
    """Fulfilment per SKU, with the header statuses of items that shipped
    nothing as a sorted, ``' / '``-joined reason.

    Statuses are made distinct per SKU before they are gathered, so the list
    per SKU is bounded by the number of status values, not by item count.
    """
    totals = fulfilment_totals(outgoing_item)
    headers = outgoing.select(F.col("id").alias("outgoing_id"), "status")
    idle = _outbound_items(outgoing_item).where(F.col("shipped") == 0).select("sku_id", "outgoing_id")
    reasons = (
        idle.join(headers, "outgoing_id").select("sku_id", "status").distinct()
        .groupBy("sku_id").agg(F.array_join(F.array_sort(F.collect_list("status")), REASON_SEPARATOR).alias("r"))
    )
    ratio = F.col("shipped_qty").cast("decimal(20,0)") * F.lit(100) / F.col("instructed_qty").cast("decimal(20,0)")
    pct = F.when(F.col("instructed_qty") == 0, F.lit(0.0)).otherwise(F.bround(ratio, 1).cast("double"))
    return totals.join(reasons, "sku_id", "left").select(
        "sku_id", "instructed_qty", "shipped_qty", "pending_qty", pct.alias("fulfilment_pct"),
        F.coalesce("r", F.lit("")).alias("pending_reason"))


def sku_orders(order_line: DataFrame) -> DataFrame:
    """Ordered quantity and KRW amount (half to even) per SKU, any status."""
    return order_line.groupBy("sku_id").agg(
        F.sum("quantity").alias("order_qty"),
        F.bround(F.sum(F.coalesce("base_currency_amount", F.lit(0))), 0).cast("bigint").alias("order_amount"),
    )


def delivered_quantities(delivery: DataFrame, delivery_item: DataFrame) -> DataFrame:
    """Item quantity per SKU on completed deliveries; replayed items once."""
    done = delivery.where(F.col("status") == F.lit("COMPLETED")).select(F.col("id").alias("delivery_id"))
    items = delivery_item.select("id", "delivery_id", "sku_id", "quantity").join(done, "delivery_id", "left_semi")
    return distinct_ids(items).groupBy("sku_id").agg(F.sum("quantity").alias("delivered_qty"))


PERIOD_TYPES = (  # movement type -> period total column
    ("INCOMING_COMPLETED", "period_incoming"),
    ("OUTGOING_COMPLETED", "period_out_complete"),
    ("ADJUSTMENT_COMPLETED", "period_adjustment"),
)


def period_movements(usage: DataFrame) -> DataFrame:
    """Signed incoming, completed-outgoing and adjustment totals per SKU."""
    rows = distinct_ids(usage.where(F.col("type").isin(*[t for t, _ in PERIOD_TYPES])), ["sku_id", "type", "delta"])
    return rows.groupBy("sku_id").agg(
        *[F.sum(F.when(F.col("type") == t, F.col("delta")).otherwise(0)).alias(c) for t, c in PERIOD_TYPES])


def _status(available, instructed, pending):
    return (
        F.when((pending > 0) & (available < pending), F.lit(SHORTAGE))
        .when(pending > 0, F.lit(PENDING))
        .when(instructed > 0, F.lit(FULFILLED))
        .otherwise(F.lit(""))
    )


def _live_skus(t: Tables) -> DataFrame:
    groups = live(t.sku_group).select(F.col("id").alias("sku_group_id"), "biz_partner_id")
    roles = edge_roles(t.bundled_sku)
    return (
        live(t.sku).join(groups, "sku_group_id", "left").withColumnRenamed("id", "sku_id")
        .join(roles, "sku_id", "left").withColumn("bom_type", F.coalesce("role", F.lit(SINGLE)))
    )


def sku_health_status(t: Tables) -> DataFrame:
    """Per live SKU: BOM role, available stock, fulfilment and risk status."""
    z = F.lit(0)
    rows = (
        _live_skus(t).select("sku_id", "biz_partner_id", "bom_type")
        .join(stock_availability(t.stock).select("sku_id", "available_qty"), "sku_id", "left")
        .join(fulfilment_totals(t.outgoing_item).select("sku_id", "instructed_qty", "pending_qty"), "sku_id", "left")
        .select("sku_id", "biz_partner_id", "bom_type",
                F.coalesce("available_qty", z).alias("available_qty"),
                F.coalesce("instructed_qty", z).alias("instructed_qty"),
                F.coalesce("pending_qty", z).alias("pending_qty"))
    )
    return rows.withColumn("status", _status(F.col("available_qty"), F.col("instructed_qty"), F.col("pending_qty")))


def _in_view(view: str):
    if view == "ALL":
        return F.lit(True)
    if view == PENDING:
        return F.col("pending_qty") > 0
    return F.col("status") == F.lit(view)


def sku_worklists(health: DataFrame) -> DataFrame:
    """The worklists as one labelled table; a SKU can sit in several views."""
    views = F.array(*[F.when(_in_view(v), F.lit(v)) for v in VIEWS])
    return health.select(F.explode(views).alias("view"), "sku_id", "status", "pending_qty").where(
        F.col("view").isNotNull())


def sku_health_counts(health: DataFrame) -> DataFrame:
    """SKUs per worklist (every view, zero counts included) and per BOM role."""
    per_view = health.agg(*[F.count_if(_in_view(v)).alias(v) for v in VIEWS]).select(
        F.explode(F.array(*[F.struct(F.lit(v).alias("value"), F.col(v).alias("sku_cnt")) for v in VIEWS])).alias("s")
    ).select(F.lit("view").alias("dimension"), "s.value", "s.sku_cnt")
    per_role = health.groupBy(F.col("bom_type").alias("value")).agg(F.count(F.lit(1)).alias("sku_cnt")).select(
        F.lit("bom_type").alias("dimension"), "value", "sku_cnt")
    return per_view.unionByName(per_role)


DASHBOARD_COLUMNS = (
    "sku_id", "sku_nm", "sku_code", "biz_partner_id", "composition_type", "bom_type", "status",
    "physical_qty", "available_qty", "reserved_qty", "instructed_qty", "shipped_qty", "pending_qty",
    "fulfilment_pct", "pending_reason", "period_incoming", "period_out_complete", "period_adjustment",
    "order_qty", "order_amount", "delivered_qty", "bom_req_qty",
)


def sku_health_dashboard(t: Tables) -> DataFrame:
    """One row per live SKU with every health figure; absent parts are 0."""
    parts = [
        stock_availability(t.stock),
        fulfilment(t.outgoing_item, t.outgoing),
        period_movements(t.stock_usage),
        sku_orders(t.order_line),
        delivered_quantities(t.delivery, t.delivery_item),
        components(t.bundled_sku).withColumn("_component", F.lit(True)),
    ]
    df = _live_skus(t).select("sku_id", F.col("name").alias("sku_nm"), "sku_code", "biz_partner_id",
                              "composition_type", "bom_type")
    for part in parts:
        df = df.join(part, "sku_id", "left")
    # What BOM shipments draw from a component is what the component itself shipped.
    df = df.withColumn("bom_req_qty", F.when(F.col("_component"), F.abs("period_out_complete")))
    fills = {c: 0 for c in DASHBOARD_COLUMNS[7:] if c not in ("fulfilment_pct", "pending_reason")}
    df = df.fillna(fills).fillna({"fulfilment_pct": 0.0, "pending_reason": ""})
    return df.withColumn("status", _status(F.col("available_qty"), F.col("instructed_qty"),
                                           F.col("pending_qty"))).select(*DASHBOARD_COLUMNS)


def write_sku_health_dashboard(t: Tables, out_dir: str) -> dict[str, str]:
    """Write the full SKU table and the three worklists, each sorted by partner
    and then by pending quantity descending, and the count summary. The SKU table
    is written once and read back for the rest."""
    full = f"{out_dir}/skus"
    order = [F.col("biz_partner_id").asc_nulls_last(), F.col("pending_qty").desc()]
    sku_health_dashboard(t).orderBy(*order).write.parquet(full)
    table = t.spark.read.parquet(full)
    paths = {"skus": full}
    for view in VIEWS[1:]:
        paths[view.lower()] = f"{out_dir}/{view.lower()}"
        table.where(_in_view(view)).orderBy(*order).write.parquet(paths[view.lower()])
    paths["counts"] = f"{out_dir}/counts"
    sku_health_counts(table).write.parquet(paths["counts"])
    return paths


# ---------------------------------------------------------------- jobs


def run_stock_availability(spark: SparkSession, base_dir: str) -> DataFrame:
    return stock_availability(Tables(spark, base_dir).stock)


def run_fulfilment(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return fulfilment(t.outgoing_item, t.outgoing)


def run_sku_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return sku_orders(Tables(spark, base_dir).order_line)


def run_delivered_quantities(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return delivered_quantities(t.delivery, t.delivery_item)


def run_period_movements(spark: SparkSession, base_dir: str) -> DataFrame:
    return period_movements(Tables(spark, base_dir).stock_usage)


def run_sku_health_status(spark: SparkSession, base_dir: str) -> DataFrame:
    return sku_health_status(Tables(spark, base_dir))


def run_sku_worklists(spark: SparkSession, base_dir: str) -> DataFrame:
    return sku_worklists(sku_health_status(Tables(spark, base_dir)))


def run_sku_health_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return sku_health_counts(sku_health_status(Tables(spark, base_dir)))


def run_sku_health_dashboard(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the SKU table, worklists and counts to ``out_dir`` (a new shared folder
    by default) and return the written SKU table."""
    out_dir = out_dir or shared_folder(spark, "sku_health")
    return spark.read.parquet(write_sku_health_dashboard(Tables(spark, base_dir), out_dir)["skus"])


# ---------------------------------------------------------------- reference SQL (DuckDB)

STOCK_AVAILABILITY_SQL = """
SELECT sku_id, CAST(SUM(physical_quantity) AS BIGINT) AS physical_qty,
  CAST(SUM(available_quantity) AS BIGINT) AS available_qty, CAST(SUM(reserved_quantity) AS BIGINT) AS reserved_qty
FROM stock GROUP BY sku_id
"""

# Percent to one decimal, half to even, in exact integer arithmetic.
FULFILMENT_SQL = """
WITH it AS (SELECT sku_id, outgoing_id, quantity, COALESCE(outgoing_quantity, 0) AS shipped FROM outgoing_item),
tot AS (SELECT sku_id, SUM(quantity) AS i, SUM(shipped) AS s FROM it GROUP BY sku_id),
reasons AS (
  SELECT sku_id, string_agg(status, ' / ' ORDER BY status) AS r FROM (
    SELECT DISTINCT it.sku_id, o.status FROM it JOIN outgoing o ON o.id = it.outgoing_id WHERE it.shipped = 0)
  GROUP BY sku_id
),
tenths AS (SELECT *, (s * 1000) // NULLIF(i, 0) AS q, (s * 1000) % NULLIF(i, 0) AS rem FROM tot)
SELECT t.sku_id, CAST(i AS BIGINT) AS instructed_qty, CAST(s AS BIGINT) AS shipped_qty,
  CAST(i - s AS BIGINT) AS pending_qty,
  CASE WHEN i = 0 THEN 0.0
       ELSE (q + CASE WHEN 2 * rem > i THEN 1 WHEN 2 * rem = i THEN q % 2 ELSE 0 END) / 10.0 END AS fulfilment_pct,
  COALESCE(r.r, '') AS pending_reason
FROM tenths t LEFT JOIN reasons r ON r.sku_id = t.sku_id
"""

SKU_ORDERS_SQL = """
SELECT sku_id, CAST(SUM(quantity) AS BIGINT) AS order_qty,
  CAST(round_even(SUM(COALESCE(base_currency_amount, 0)), 0) AS BIGINT) AS order_amount
FROM order_line GROUP BY sku_id
"""

DELIVERED_QUANTITIES_SQL = """
SELECT sku_id, CAST(SUM(quantity) AS BIGINT) AS delivered_qty FROM (
  SELECT DISTINCT i.id, i.sku_id, i.quantity FROM delivery_item i JOIN delivery d ON d.id = i.delivery_id
  WHERE d.status = 'COMPLETED')
GROUP BY sku_id
"""

PERIOD_MOVEMENTS_SQL = """
SELECT sku_id,
  CAST(SUM(CASE WHEN type = 'INCOMING_COMPLETED' THEN delta ELSE 0 END) AS BIGINT) AS period_incoming,
  CAST(SUM(CASE WHEN type = 'OUTGOING_COMPLETED' THEN delta ELSE 0 END) AS BIGINT) AS period_out_complete,
  CAST(SUM(CASE WHEN type = 'ADJUSTMENT_COMPLETED' THEN delta ELSE 0 END) AS BIGINT) AS period_adjustment
FROM (SELECT DISTINCT id, sku_id, type, delta FROM stock_usage
      WHERE type IN ('INCOMING_COMPLETED', 'OUTGOING_COMPLETED', 'ADJUSTMENT_COMPLETED'))
GROUP BY sku_id
"""

SKU_HEALTH_STATUS_SQL = """
WITH live_sku AS (
  SELECT s.id AS sku_id, g.biz_partner_id FROM sku s
  LEFT JOIN (SELECT * FROM sku_group WHERE deleted_at IS NULL) g ON g.id = s.sku_group_id
  WHERE s.deleted_at IS NULL
),
av AS (SELECT sku_id, SUM(available_quantity) AS a FROM stock GROUP BY sku_id),
ft AS (SELECT sku_id, SUM(quantity) AS i, SUM(COALESCE(outgoing_quantity, 0)) AS s FROM outgoing_item GROUP BY sku_id),
base AS (
  SELECT l.sku_id, l.biz_partner_id,
    CASE WHEN l.sku_id IN (SELECT sku_id FROM bundled_sku) THEN 'BOM_PARENT'
         WHEN l.sku_id IN (SELECT bundled_sku_id FROM bundled_sku) THEN 'BOM_COMPONENT' ELSE 'SINGLE' END AS bom_type,
    CAST(COALESCE(av.a, 0) AS BIGINT) AS available_qty, CAST(COALESCE(ft.i, 0) AS BIGINT) AS instructed_qty,
    CAST(COALESCE(ft.i - ft.s, 0) AS BIGINT) AS pending_qty
  FROM live_sku l LEFT JOIN av ON av.sku_id = l.sku_id LEFT JOIN ft ON ft.sku_id = l.sku_id
)
SELECT *, CASE WHEN pending_qty > 0 AND available_qty < pending_qty THEN 'SHORTAGE'
               WHEN pending_qty > 0 THEN 'PENDING' WHEN instructed_qty > 0 THEN 'FULFILLED' ELSE '' END AS status
FROM base
"""

SKU_WORKLISTS_SQL = "WITH health AS (" + SKU_HEALTH_STATUS_SQL + """)
SELECT 'ALL' AS view, sku_id, status, pending_qty FROM health
UNION ALL SELECT 'PENDING', sku_id, status, pending_qty FROM health WHERE pending_qty > 0
UNION ALL SELECT 'SHORTAGE', sku_id, status, pending_qty FROM health WHERE status = 'SHORTAGE'
UNION ALL SELECT 'FULFILLED', sku_id, status, pending_qty FROM health WHERE status = 'FULFILLED'
"""

SKU_HEALTH_COUNTS_SQL = "WITH health AS (" + SKU_HEALTH_STATUS_SQL + """)
SELECT 'view' AS dimension, 'ALL' AS value, CAST(COUNT(*) AS BIGINT) AS sku_cnt FROM health
UNION ALL SELECT 'view', 'PENDING', COUNT(*) FILTER (WHERE pending_qty > 0) FROM health
UNION ALL SELECT 'view', 'SHORTAGE', COUNT(*) FILTER (WHERE status = 'SHORTAGE') FROM health
UNION ALL SELECT 'view', 'FULFILLED', COUNT(*) FILTER (WHERE status = 'FULFILLED') FROM health
UNION ALL SELECT 'bom_type', bom_type, COUNT(*) FROM health GROUP BY bom_type
"""

SKU_HEALTH_DASHBOARD_SQL = "WITH health AS (" + SKU_HEALTH_STATUS_SQL + """),
avail AS (""" + STOCK_AVAILABILITY_SQL + """),
ful AS (""" + FULFILMENT_SQL + """),
per AS (""" + PERIOD_MOVEMENTS_SQL + """),
ords AS (""" + SKU_ORDERS_SQL + """),
dlv AS (""" + DELIVERED_QUANTITIES_SQL + """),
demand AS (
  SELECT sku_id, CAST(ABS(SUM(delta)) AS BIGINT) AS bom_req_qty
  FROM (SELECT DISTINCT id, sku_id, delta FROM stock_usage WHERE type = 'OUTGOING_COMPLETED')
  WHERE sku_id IN (SELECT bundled_sku_id FROM bundled_sku) GROUP BY sku_id
)
SELECT h.sku_id, s.name AS sku_nm, s.sku_code, h.biz_partner_id, s.composition_type, h.bom_type, h.status,
  COALESCE(a.physical_qty, 0) AS physical_qty, COALESCE(a.available_qty, 0) AS available_qty,
  COALESCE(a.reserved_qty, 0) AS reserved_qty, COALESCE(f.instructed_qty, 0) AS instructed_qty,
  COALESCE(f.shipped_qty, 0) AS shipped_qty, COALESCE(f.pending_qty, 0) AS pending_qty,
  COALESCE(f.fulfilment_pct, 0.0) AS fulfilment_pct, COALESCE(f.pending_reason, '') AS pending_reason,
  COALESCE(p.period_incoming, 0) AS period_incoming, COALESCE(p.period_out_complete, 0) AS period_out_complete,
  COALESCE(p.period_adjustment, 0) AS period_adjustment, COALESCE(o.order_qty, 0) AS order_qty,
  COALESCE(o.order_amount, 0) AS order_amount, COALESCE(d.delivered_qty, 0) AS delivered_qty,
  COALESCE(dm.bom_req_qty, 0) AS bom_req_qty
FROM health h JOIN sku s ON s.id = h.sku_id
LEFT JOIN avail a ON a.sku_id = h.sku_id LEFT JOIN ful f ON f.sku_id = h.sku_id
LEFT JOIN per p ON p.sku_id = h.sku_id LEFT JOIN ords o ON o.sku_id = h.sku_id
LEFT JOIN dlv d ON d.sku_id = h.sku_id LEFT JOIN demand dm ON dm.sku_id = h.sku_id
"""
