"""Bill of materials: component demand, BOM lookup, inferred parent sales and
work-order forms.

``bundled_sku`` holds one-hop edges: ``sku_id`` is the parent (an assembled
SKU) and ``bundled_sku_id`` the component, with the units of component per
parent. Only one level is ever exploded. Fact rows are summed per SKU before
they meet the edge table, so a SKU with a huge share of shipments becomes one
row before any join.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.dates import DEFAULT_TZ, in_local_days
from shopflow.operators.dedup import distinct_ids
from shopflow.operators.movements import dated_movements
from shopflow.operators.roles import components
from shopflow.plans.catalog import live, sku_master
from shopflow.sources.tables import Tables

DayBound = date | str | None

# Delivery timestamps a work-order scope may filter on.
SCOPE_DATE_COLUMNS = ("started_at", "completed_at", "created_at")


def _completed_shipments(usage: DataFrame, start: DayBound, end: DayBound, tz: str) -> DataFrame:
    shipped = usage.where(F.col("type") == F.lit("OUTGOING_COMPLETED"))
    return dated_movements(shipped, ["sku_id", "delta"], start, end, tz)


def component_consumption(usage: DataFrame, bundled_sku: DataFrame, start: DayBound = None,
                          end: DayBound = None, tz: str = DEFAULT_TZ) -> DataFrame:
    """Completed outbound quantity per component SKU (absolute values summed)."""
    per_sku = _completed_shipments(usage, start, end, tz).groupBy("sku_id").agg(
        F.sum(F.abs("delta")).alias("bom_req_qty"))
    return per_sku.join(components(bundled_sku), "sku_id", "left_semi")


def single_parent_edges(bundled_sku: DataFrame) -> DataFrame:
    """Edges (``parent_sku_id, sku_id, quantity``) of components that belong to
    exactly one distinct parent; edges with no units are skipped."""
    single_parent = bundled_sku.groupBy("bundled_sku_id").agg(F.count_distinct("sku_id").alias("n")).where(
        F.col("n") == 1)
    return bundled_sku.where(F.col("quantity") > 0).join(single_parent, "bundled_sku_id", "left_semi").select(
        F.col("sku_id").alias("parent_sku_id"), F.col("bundled_sku_id").alias("sku_id"), "quantity")


def parent_sales_from_shipments(daily_shipped: DataFrame, bundled_sku: DataFrame) -> DataFrame:
    """Inferred parent sales from per-day completed shipment totals
    (``dt, sku_id, out_complete_qty``): shipped units divided by units per
    parent, rounded half to even, the largest across the parent's components."""
    shipped = daily_shipped.select("dt", "sku_id", F.abs("out_complete_qty").alias("shipped"))
    units = F.bround(F.col("shipped").cast("decimal(38,0)") / F.col("quantity").cast("decimal(38,0)"), 0)
    return shipped.join(single_parent_edges(bundled_sku), "sku_id").groupBy("dt", "parent_sku_id").agg(
        F.max(units).cast("bigint").alias("sales_qty"))


def inferred_parent_sales(usage: DataFrame, bundled_sku: DataFrame, start: DayBound = None,
                          end: DayBound = None, tz: str = DEFAULT_TZ) -> DataFrame:
    """Daily parent sales implied by components that belong to exactly one
    parent: shipped component units divided by units per parent, rounded half
    to even, and the largest such figure across the parent's components."""
    shipped = _completed_shipments(usage, start, end, tz).groupBy("dt", "sku_id").agg(
        F.sum("delta").alias("out_complete_qty"))
    return parent_sales_from_shipments(shipped, bundled_sku)


def bom_lookup(t: Tables, barcode: str, start: DayBound = None, end: DayBound = None,
               tz: str = DEFAULT_TZ) -> DataFrame:
    """Every BOM edge of the bundles holding ``barcode`` as parent or component,
    with component shipments in range and the parent's confirmed sales."""
    queried = live(t.sku).where(F.col("barcode") == F.lit(barcode)).select(F.col("id").alias("q_id"))
    edges = t.bundled_sku.select(F.col("id").alias("edge_id"), "sku_id", "bundled_sku_id", "quantity")
    as_parent = edges.join(queried, edges.sku_id == queried.q_id, "left_semi").select("sku_id")
    as_component = edges.join(queried, edges.bundled_sku_id == queried.q_id, "left_semi").select("sku_id")
    bundles = edges.join(as_parent.unionByName(as_component).distinct(), "sku_id", "left_semi")
    # Only the bundles' own SKUs are looked up in the movement log and the orders.
    parts = bundles.select(F.col("bundled_sku_id").alias("sku_id")).distinct()
    usage = t.stock_usage.join(parts, "sku_id", "left_semi")
    shipped = _completed_shipments(usage, start, end, tz).groupBy("sku_id").agg(
        F.sum(F.abs("delta")).alias("actual_outgoing"))
    lines = live(t.order_line).where(F.col("status").isin("CONFIRMED", "COMPLETED"))
    lines = lines.join(bundles.select("sku_id").distinct(), "sku_id", "left_semi")
    if end is not None:
        lines = lines.where(in_local_days("created_at", None, end, tz))
    sales = lines.groupBy("sku_id").agg(F.sum("quantity").alias("cumul_sales"))
    master = sku_master(t.sku, t.sku_group)

    def side(prefix: str, key: str) -> DataFrame:
        return master.select(
            F.col("sku_id").alias(key),
            F.coalesce("barcode", "sku_code").alias(f"{prefix}_barcode"),
            F.col("sku_nm").alias(f"{prefix}_sku_nm"),
            F.col("sku_code").alias(f"{prefix}_sku_code"),
            *([F.col("biz_partner_id")] if prefix == "parent" else []),
        )

    unit = F.col("quantity")
    outgoing = F.coalesce("actual_outgoing", F.lit(0))
    return (
        bundles.join(side("parent", "sku_id"), "sku_id", "left")
        .join(side("component", "bundled_sku_id"), "bundled_sku_id", "left")
        .join(shipped.withColumnRenamed("sku_id", "bundled_sku_id"), "bundled_sku_id", "left")
        .join(sales, "sku_id", "left")
        .join(queried.select(F.col("q_id").alias("bundled_sku_id"), F.lit(True).alias("_q")).distinct(),
              "bundled_sku_id", "left")
        .select(
            "edge_id", "biz_partner_id", "parent_barcode", "parent_sku_nm", "parent_sku_code",
            "component_barcode", "component_sku_nm", "component_sku_code",
            unit.alias("unit_qty"),
            F.coalesce("cumul_sales", F.lit(0)).alias("cumul_sales"),
            outgoing.alias("actual_outgoing"),
            F.when(unit > 0, F.expr("coalesce(actual_outgoing, 0) div quantity")).otherwise(F.lit(0)).cast("bigint")
            .alias("implied_parent_sales"),
            F.when(F.col("_q"), F.lit("QUERIED")).otherwise(F.lit("")).alias("note"),
        )
    )


def scoped_delivery_items(t: Tables, partner_id: int | None, start: DayBound, end: DayBound,
                          date_col: str = "started_at", tz: str = DEFAULT_TZ) -> DataFrame:
    """Delivery items of a work-order scope: deliveries of the partner (any
    partner when ``None``) whose business day of ``date_col`` is in range, any
    status; replayed item rows once."""
    if date_col not in SCOPE_DATE_COLUMNS:
        raise ValueError(f"date_col must be one of {SCOPE_DATE_COLUMNS}, not {date_col!r}")
    deliveries = t.delivery.where(in_local_days(date_col, start, end, tz))
    if partner_id is not None:
        deliveries = deliveries.where(F.col("biz_partner_id") == F.lit(partner_id))
    deliveries = deliveries.select(F.col("id").alias("delivery_id"), "biz_partner_id", "warehouse_id")
    items = t.delivery_item.select("id", "delivery_id", "sku_id", "product_id", "quantity")
    return distinct_ids(items.join(deliveries, "delivery_id"))


def _sku_attributes(t: Tables) -> DataFrame:
    return live(t.sku).select(
        F.col("id").alias("sku_id"), "manufacturer_id", F.col("name").alias("sku_name"), "sku_code", "barcode",
        "composition_type")


def outbound_quantities(t: Tables, partner_id: int | None = None, start: DayBound = None, end: DayBound = None,
                        date_col: str = "started_at", tz: str = DEFAULT_TZ) -> DataFrame:
    """Delivered quantity of BOM SKUs and BOM components by partner, warehouse,
    manufacturer, product and SKU."""
    items = scoped_delivery_items(t, partner_id, start, end, date_col, tz)
    per_key = items.groupBy("biz_partner_id", "warehouse_id", "product_id", "sku_id").agg(
        F.sum("quantity").alias("quantity"))
    flagged = _sku_attributes(t).join(
        components(t.bundled_sku).withColumn("_component", F.lit(True)), "sku_id", "left")
    wanted = flagged.where((F.col("composition_type") == F.lit("BOM")) | F.col("_component").isNotNull())
    return per_key.join(wanted, "sku_id").select(
        "biz_partner_id", "warehouse_id", "manufacturer_id", "product_id", "sku_id", "sku_name", "sku_code",
        "barcode", "composition_type", "quantity")


def component_requirements(t: Tables, partner_id: int | None = None, start: DayBound = None, end: DayBound = None,
                           date_col: str = "started_at", tz: str = DEFAULT_TZ) -> DataFrame:
    """Units needed per live component: delivered BOM parents exploded one
    level, plus components delivered directly."""
    per_sku = scoped_delivery_items(t, partner_id, start, end, date_col, tz).groupBy("sku_id").agg(
        F.sum("quantity").alias("q"))
    skus = _sku_attributes(t)
    boms = skus.where(F.col("composition_type") == F.lit("BOM")).select("sku_id")
    edges = t.bundled_sku.select("sku_id", F.col("bundled_sku_id").alias("component_id"), F.col("quantity").alias("per"))
    exploded = per_sku.join(boms, "sku_id").join(edges, "sku_id").select(
        F.col("component_id").alias("sku_id"), (F.col("q") * F.col("per")).alias("q"))
    direct = per_sku.join(skus.select("sku_id"), "sku_id", "left_semi").join(
        components(t.bundled_sku), "sku_id", "left_semi")
    need = exploded.unionByName(direct).groupBy("sku_id").agg(F.sum("q").alias("quantity"))
    return need.join(skus, "sku_id").select("sku_id", "sku_code", "sku_name", "barcode", "quantity")


def production_requirements(t: Tables, partner_id: int | None = None, start: DayBound = None, end: DayBound = None,
                            date_col: str = "started_at", tz: str = DEFAULT_TZ) -> DataFrame:
    """Delivered quantity of each live BOM (assembled) SKU."""
    per_sku = scoped_delivery_items(t, partner_id, start, end, date_col, tz).groupBy("sku_id").agg(
        F.sum("quantity").alias("quantity"))
    boms = _sku_attributes(t).where(F.col("composition_type") == F.lit("BOM"))
    return per_sku.join(boms, "sku_id").select("sku_id", "sku_code", "sku_name", "barcode", "quantity")


# Codes printed on the work-order forms.
ADJUSTMENT_DIRECTION, ADJUSTMENT_REASON = "M", "ETC"
WAREHOUSE_REQUEST_TYPE, PRODUCTION_REQUEST_TYPE = "G", "P"


def stock_adjustment_form(t: Tables, partner_id: int | None = None, start: DayBound = None, end: DayBound = None,
                          date_col: str = "started_at", tz: str = DEFAULT_TZ) -> DataFrame:
    return component_requirements(t, partner_id, start, end, date_col, tz).withColumns(
        {"direction": F.lit(ADJUSTMENT_DIRECTION), "reason": F.lit(ADJUSTMENT_REASON)})


def warehouse_inbound_request(t: Tables, partner_id: int | None = None, start: DayBound = None,
                              end: DayBound = None, date_col: str = "started_at", tz: str = DEFAULT_TZ) -> DataFrame:
    return outbound_quantities(t, partner_id, start, end, date_col, tz).withColumn(
        "type", F.lit(WAREHOUSE_REQUEST_TYPE))


def production_inbound_request(t: Tables, partner_id: int | None = None, start: DayBound = None,
                               end: DayBound = None, date_col: str = "started_at", tz: str = DEFAULT_TZ) -> DataFrame:
    return production_requirements(t, partner_id, start, end, date_col, tz).withColumn(
        "type", F.lit(PRODUCTION_REQUEST_TYPE))


def work_order_forms(t: Tables, partner_id: int | None = None, start: DayBound = None, end: DayBound = None,
                     date_col: str = "started_at", tz: str = DEFAULT_TZ) -> dict[str, DataFrame]:
    """The four work-order forms of one scope, by name."""
    args = (t, partner_id, start, end, date_col, tz)
    return {
        "outbound_quantities": outbound_quantities(*args),
        "stock_adjustment_form": stock_adjustment_form(*args),
        "warehouse_inbound_request": warehouse_inbound_request(*args),
        "production_inbound_request": production_inbound_request(*args),
    }


def work_order_forms_table(forms: dict[str, DataFrame]) -> DataFrame:
    """The forms as one table with a ``form`` column, for review in one place."""
    frames = [df.withColumn("form", F.lit(name)) for name, df in forms.items()]
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def write_work_order_forms(forms: dict[str, DataFrame], out_dir: str) -> None:
    """One folder per form under ``out_dir``."""
    for name, df in forms.items():
        df.write.parquet(f"{out_dir}/{name}")


def default_lookup_barcode(t: Tables) -> str | None:
    """The smallest barcode of a live component SKU: a stable example input for
    the lookup when none is given."""
    comp = components(t.bundled_sku).withColumnRenamed("sku_id", "id")
    row = live(t.sku).join(comp, "id", "left_semi").where(F.col("barcode").isNotNull()).agg(
        F.min("barcode")).first()
    return row[0] if row else None


# ---------------------------------------------------------------- jobs


def run_component_consumption(spark: SparkSession, base_dir: str, start: DayBound = None,
                              end: DayBound = None) -> DataFrame:
    t = Tables(spark, base_dir)
    return component_consumption(t.stock_usage, t.bundled_sku, start, end)


def run_inferred_parent_sales(spark: SparkSession, base_dir: str, start: DayBound = None,
                              end: DayBound = None) -> DataFrame:
    t = Tables(spark, base_dir)
    return inferred_parent_sales(t.stock_usage, t.bundled_sku, start, end)


def run_bom_lookup(spark: SparkSession, base_dir: str, barcode: str | None = None, start: DayBound = None,
                   end: DayBound = None) -> DataFrame:
    t = Tables(spark, base_dir)
    return bom_lookup(t, barcode if barcode is not None else default_lookup_barcode(t), start, end)


def run_outbound_quantities(spark: SparkSession, base_dir: str, partner_id: int | None = None,
                            start: DayBound = None, end: DayBound = None, date_col: str = "started_at") -> DataFrame:
    return outbound_quantities(Tables(spark, base_dir), partner_id, start, end, date_col)


def run_component_requirements(spark: SparkSession, base_dir: str, partner_id: int | None = None,
                               start: DayBound = None, end: DayBound = None, date_col: str = "started_at") -> DataFrame:
    return component_requirements(Tables(spark, base_dir), partner_id, start, end, date_col)


def run_production_requirements(spark: SparkSession, base_dir: str, partner_id: int | None = None,
                                start: DayBound = None, end: DayBound = None, date_col: str = "started_at") -> DataFrame:
    return production_requirements(Tables(spark, base_dir), partner_id, start, end, date_col)


def run_stock_adjustment_form(spark: SparkSession, base_dir: str, partner_id: int | None = None,
                              start: DayBound = None, end: DayBound = None, date_col: str = "started_at") -> DataFrame:
    return stock_adjustment_form(Tables(spark, base_dir), partner_id, start, end, date_col)


def run_warehouse_inbound_request(spark: SparkSession, base_dir: str, partner_id: int | None = None,
                                  start: DayBound = None, end: DayBound = None,
                                  date_col: str = "started_at") -> DataFrame:
    return warehouse_inbound_request(Tables(spark, base_dir), partner_id, start, end, date_col)


def run_production_inbound_request(spark: SparkSession, base_dir: str, partner_id: int | None = None,
                                   start: DayBound = None, end: DayBound = None,
                                   date_col: str = "started_at") -> DataFrame:
    return production_inbound_request(Tables(spark, base_dir), partner_id, start, end, date_col)


def run_work_order_forms(spark: SparkSession, base_dir: str, partner_id: int | None = None,
                         start: DayBound = None, end: DayBound = None, date_col: str = "started_at") -> DataFrame:
    return work_order_forms_table(work_order_forms(Tables(spark, base_dir), partner_id, start, end, date_col))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_MOVES = """
moves AS (
  SELECT DISTINCT id, sku_id, type, delta, CAST(updated_at + INTERVAL {tz_hours} HOUR AS DATE) AS dt
  FROM stock_usage
)"""

COMPONENT_CONSUMPTION_SQL = "WITH" + _MOVES + """
SELECT sku_id, CAST(SUM(ABS(delta)) AS BIGINT) AS bom_req_qty FROM moves
WHERE type = 'OUTGOING_COMPLETED' AND dt BETWEEN DATE '{start}' AND DATE '{end}'
  AND sku_id IN (SELECT bundled_sku_id FROM bundled_sku)
GROUP BY sku_id
"""

INFERRED_PARENT_SALES_SQL = "WITH" + _MOVES + """,
unique_component AS (
  SELECT bundled_sku_id FROM bundled_sku GROUP BY bundled_sku_id HAVING COUNT(DISTINCT sku_id) = 1
),
shipped AS (
  SELECT dt, sku_id, ABS(SUM(delta)) AS shipped FROM moves
  WHERE type = 'OUTGOING_COMPLETED' AND dt BETWEEN DATE '{start}' AND DATE '{end}' GROUP BY dt, sku_id
)
SELECT s.dt, b.sku_id AS parent_sku_id, CAST(MAX(round_even(s.shipped / b.quantity, 0)) AS BIGINT) AS sales_qty
FROM shipped s JOIN bundled_sku b ON b.bundled_sku_id = s.sku_id
WHERE b.quantity > 0 AND b.bundled_sku_id IN (SELECT bundled_sku_id FROM unique_component)
GROUP BY s.dt, b.sku_id
"""

BOM_LOOKUP_SQL = "WITH" + _MOVES + """,
master AS (
  SELECT s.id AS sku_id, s.name AS sku_nm, s.sku_code, s.barcode, g.biz_partner_id
  FROM sku s JOIN sku_group g ON g.id = s.sku_group_id WHERE s.deleted_at IS NULL AND g.deleted_at IS NULL
),
wanted AS (
  SELECT COALESCE({barcode}, (SELECT MIN(barcode) FROM sku WHERE deleted_at IS NULL AND barcode IS NOT NULL
                               AND id IN (SELECT bundled_sku_id FROM bundled_sku))) AS barcode
),
queried AS (SELECT id FROM sku WHERE deleted_at IS NULL AND barcode = (SELECT barcode FROM wanted)),
bundles AS (
  SELECT sku_id FROM bundled_sku
  WHERE sku_id IN (SELECT id FROM queried) OR bundled_sku_id IN (SELECT id FROM queried)
),
edges AS (SELECT * FROM bundled_sku WHERE sku_id IN (SELECT sku_id FROM bundles)),
shipped AS (
  SELECT sku_id, SUM(ABS(delta)) AS q FROM moves
  WHERE type = 'OUTGOING_COMPLETED' AND dt BETWEEN DATE '{start}' AND DATE '{end}' GROUP BY sku_id
),
sales AS (
  SELECT sku_id, SUM(quantity) AS q FROM order_line
  WHERE deleted_at IS NULL AND status IN ('CONFIRMED', 'COMPLETED')
    AND CAST(created_at + INTERVAL {tz_hours} HOUR AS DATE) <= DATE '{end}'
  GROUP BY sku_id
)
SELECT e.id AS edge_id, p.biz_partner_id, COALESCE(p.barcode, p.sku_code) AS parent_barcode,
  p.sku_nm AS parent_sku_nm, p.sku_code AS parent_sku_code, COALESCE(c.barcode, c.sku_code) AS component_barcode,
  c.sku_nm AS component_sku_nm, c.sku_code AS component_sku_code, e.quantity AS unit_qty,
  CAST(COALESCE(sa.q, 0) AS BIGINT) AS cumul_sales, CAST(COALESCE(sh.q, 0) AS BIGINT) AS actual_outgoing,
  CAST(CASE WHEN e.quantity > 0 THEN COALESCE(sh.q, 0) // e.quantity ELSE 0 END AS BIGINT) AS implied_parent_sales,
  CASE WHEN e.bundled_sku_id IN (SELECT id FROM queried) THEN 'QUERIED' ELSE '' END AS note
FROM edges e
LEFT JOIN master p ON p.sku_id = e.sku_id LEFT JOIN master c ON c.sku_id = e.bundled_sku_id
LEFT JOIN shipped sh ON sh.sku_id = e.bundled_sku_id LEFT JOIN sales sa ON sa.sku_id = e.sku_id
"""

_SCOPE = """
scoped AS (
  SELECT id, biz_partner_id, warehouse_id FROM delivery
  WHERE ({partner_id} IS NULL OR biz_partner_id = {partner_id})
    AND CAST({date_col} + INTERVAL {tz_hours} HOUR AS DATE) BETWEEN DATE '{start}' AND DATE '{end}'
),
items AS (
  SELECT DISTINCT i.id, i.sku_id, i.product_id, i.quantity, d.biz_partner_id, d.warehouse_id
  FROM delivery_item i JOIN scoped d ON d.id = i.delivery_id
),
live_sku AS (SELECT * FROM sku WHERE deleted_at IS NULL),
per_sku AS (SELECT sku_id, SUM(quantity) AS q FROM items GROUP BY sku_id)"""

OUTBOUND_QUANTITIES_SQL = "WITH" + _SCOPE + """
SELECT it.biz_partner_id, it.warehouse_id, s.manufacturer_id, it.product_id, it.sku_id, s.name AS sku_name,
  s.sku_code, s.barcode, s.composition_type, CAST(SUM(it.quantity) AS BIGINT) AS quantity
FROM items it JOIN live_sku s ON s.id = it.sku_id
WHERE s.composition_type = 'BOM' OR s.id IN (SELECT bundled_sku_id FROM bundled_sku)
GROUP BY ALL
"""

COMPONENT_REQUIREMENTS_SQL = "WITH" + _SCOPE + """,
exploded AS (
  SELECT b.bundled_sku_id AS sku_id, p.q * b.quantity AS q
  FROM per_sku p JOIN live_sku s ON s.id = p.sku_id JOIN bundled_sku b ON b.sku_id = p.sku_id
  WHERE s.composition_type = 'BOM'
),
direct AS (
  SELECT p.sku_id, p.q FROM per_sku p JOIN live_sku s ON s.id = p.sku_id
  WHERE p.sku_id IN (SELECT bundled_sku_id FROM bundled_sku)
),
need AS (SELECT sku_id, SUM(q) AS q FROM (SELECT * FROM exploded UNION ALL SELECT * FROM direct) GROUP BY sku_id)
SELECT n.sku_id, s.sku_code, s.name AS sku_name, s.barcode, CAST(n.q AS BIGINT) AS quantity
FROM need n JOIN live_sku s ON s.id = n.sku_id
"""

PRODUCTION_REQUIREMENTS_SQL = "WITH" + _SCOPE + """
SELECT p.sku_id, s.sku_code, s.name AS sku_name, s.barcode, CAST(p.q AS BIGINT) AS quantity
FROM per_sku p JOIN live_sku s ON s.id = p.sku_id WHERE s.composition_type = 'BOM'
"""

STOCK_ADJUSTMENT_FORM_SQL = "SELECT *, 'M' AS direction, 'ETC' AS reason FROM (" + COMPONENT_REQUIREMENTS_SQL + ")"
WAREHOUSE_INBOUND_REQUEST_SQL = "SELECT *, 'G' AS type FROM (" + OUTBOUND_QUANTITIES_SQL + ")"
PRODUCTION_INBOUND_REQUEST_SQL = "SELECT *, 'P' AS type FROM (" + PRODUCTION_REQUIREMENTS_SQL + ")"

WORK_ORDER_FORMS_SQL = (
    "SELECT *, 'outbound_quantities' AS form, CAST(NULL AS VARCHAR) AS direction, CAST(NULL AS VARCHAR) AS reason, "
    "CAST(NULL AS VARCHAR) AS type FROM (" + OUTBOUND_QUANTITIES_SQL + ")"
    "\nUNION ALL BY NAME\n"
    "SELECT *, 'stock_adjustment_form' AS form FROM (" + STOCK_ADJUSTMENT_FORM_SQL + ")"
    "\nUNION ALL BY NAME\n"
    "SELECT *, 'warehouse_inbound_request' AS form FROM (" + WAREHOUSE_INBOUND_REQUEST_SQL + ")"
    "\nUNION ALL BY NAME\n"
    "SELECT *, 'production_inbound_request' AS form FROM (" + PRODUCTION_INBOUND_REQUEST_SQL + ")"
)
