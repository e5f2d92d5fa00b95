"""Order fulfilment: paid order lines followed to their delivery."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.dates import DEFAULT_TZ, in_local_days, local_day
from shopflow.operators.dedup import distinct_ids
from shopflow.sources.tables import Tables

DayBound = date | str | None


def order_fulfilment_trace(t: Tables, start: DayBound = None, end: DayBound = None, tz: str = DEFAULT_TZ) -> DataFrame:
    """Every live line of the orders paid in a range, with what was instructed,
    shipped and delivered of it, the stage it has reached and, once it is fully
    delivered, the days that took. Documents are summed per line before they are
    joined, so a line with many shipments stays one row."""
    orders = t.order_header.where((F.col("status") == "COMPLETED") & in_local_days("completed_at", start, end, tz)).select(
        F.col("id").alias("order_id"), local_day("completed_at", tz).alias("ordered_dt"))
    bundles = t.order_bundle.select(F.col("id").alias("order_bundle_id"), "order_id")
    lines = t.order_line.where("deleted_at is null").select(
        F.col("id").alias("order_line_id"), "order_bundle_id", "sku_id", "quantity")

    of_lines = F.col("ref_type") == "ORDER_LINE"
    instructed = t.outgoing_item.where(of_lines).groupBy(F.col("ref_id").alias("order_line_id")).agg(
        F.sum("quantity").alias("instructed_qty"), F.sum("outgoing_quantity").alias("shipped_qty"))
    arrived = t.delivery.where(F.col("status") == "COMPLETED").select(
        F.col("id").alias("delivery_id"), local_day("completed_at", tz).alias("day"))
    delivered = (distinct_ids(t.delivery_item.where(of_lines), ["ref_id", "delivery_id", "quantity"]).join(arrived, "delivery_id")
                 .groupBy(F.col("ref_id").alias("order_line_id"))
                 .agg(F.sum("quantity").alias("delivered_qty"), F.max("day").alias("delivered_dt")))

    traced = (orders.join(bundles, "order_id").join(lines, "order_bundle_id").join(instructed, "order_line_id", "left")
              .join(delivered, "order_line_id", "left").fillna(0, ["instructed_qty", "shipped_qty", "delivered_qty"]))
    stage = (F.when(F.col("delivered_qty") >= F.col("quantity"), "DELIVERED")
             .when(F.col("shipped_qty") >= F.col("quantity"), "SHIPPED").when(F.col("shipped_qty") > 0, "PARTLY_SHIPPED")
             .when(F.col("instructed_qty") > 0, "INSTRUCTED").otherwise("OPEN"))
    days = F.when(F.col("stage") == "DELIVERED", F.datediff("delivered_dt", "ordered_dt"))
    return traced.withColumn("stage", stage).select(
        "order_line_id", "order_id", "sku_id", "ordered_dt", "quantity", "instructed_qty", "shipped_qty", "delivered_qty",
        "delivered_dt", "stage", days.alias("days_to_delivery"))


def run_order_fulfilment_trace(spark: SparkSession, base_dir: str, start: DayBound = None, end: DayBound = None) -> DataFrame:
    return order_fulfilment_trace(Tables(spark, base_dir), start, end)


# ---------------------------------------------------------------- reference SQL (DuckDB)

ORDER_FULFILMENT_TRACE_SQL = """
WITH done AS (SELECT id, CAST(completed_at + INTERVAL {tz_hours} HOUR AS DATE) AS day FROM order_header WHERE status = 'COMPLETED'),
out AS (SELECT ref_id, SUM(quantity) AS i, SUM(COALESCE(outgoing_quantity, 0)) AS s FROM outgoing_item
        WHERE ref_type = 'ORDER_LINE' GROUP BY ref_id),
got AS (
  SELECT i.ref_id, SUM(i.quantity) AS q, MAX(CAST(d.completed_at + INTERVAL {tz_hours} HOUR AS DATE)) AS day
  FROM (SELECT DISTINCT ON (id) * FROM delivery_item WHERE ref_type = 'ORDER_LINE') i
  JOIN delivery d ON d.id = i.delivery_id AND d.status = 'COMPLETED' GROUP BY i.ref_id
),
found AS (
  SELECT l.id AS order_line_id, b.order_id, l.sku_id, done.day AS ordered_dt, l.quantity, COALESCE(out.i, 0) AS instructed_qty,
    COALESCE(out.s, 0) AS shipped_qty, COALESCE(got.q, 0) AS delivered_qty, got.day AS delivered_dt
  FROM order_line l JOIN order_bundle b ON b.id = l.order_bundle_id JOIN done ON done.id = b.order_id
  LEFT JOIN out ON out.ref_id = l.id LEFT JOIN got ON got.ref_id = l.id
  WHERE l.deleted_at IS NULL AND done.day BETWEEN DATE '{start}' AND DATE '{end}'
)
SELECT *, CASE WHEN delivered_qty >= quantity THEN 'DELIVERED' WHEN shipped_qty >= quantity THEN 'SHIPPED'
    WHEN shipped_qty > 0 THEN 'PARTLY_SHIPPED' WHEN instructed_qty > 0 THEN 'INSTRUCTED' ELSE 'OPEN' END AS stage,
  CASE WHEN delivered_qty >= quantity THEN date_diff('day', ordered_dt, delivered_dt) END AS days_to_delivery
FROM found
"""
