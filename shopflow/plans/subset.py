"""Range extracts: the rows of related inventory and order tables that belong
to a business-day range, declared as one rule per table.

"In range" means the business day of a timestamp lies in ``[start, end]``.
Every rule is a filter plus, where a table follows another, a semi-join to the
parent table's selected keys, so each extract is one scan with pushed-down
filters and at most a shuffle of key columns.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.dates import DEFAULT_TZ, in_local_days, log_date_window
from shopflow.functions.jsontext import json_scalar_text
from shopflow.plans.catalog import live
from shopflow.sources.sinks import MANIFEST_SCHEMA, replace_table, shared_folder, write_table_set
from shopflow.sources.tables import Tables

DayBound = date | str | None


class RangeExtract:
    """Subset rules of one range over one table set."""

    def __init__(self, t: Tables, start: DayBound = None, end: DayBound = None, tz: str = DEFAULT_TZ):
        self.t, self.start, self.end, self.tz = t, start, end, tz

    def in_range(self, column: str):
        return in_local_days(column, self.start, self.end, self.tz)

    def _padded(self):
        cond = log_date_window(self.start, self.end, 1)
        return F.lit(True) if cond is None else cond

    # stock ------------------------------------------------------------
    def stock_usage(self) -> DataFrame:
        return self.t.stock_usage.where(self.in_range("created_at"))

    def stock(self) -> DataFrame:
        return self.t.stock.where(self.in_range("created_at"))

    def moved_skus(self) -> DataFrame:
        return self.stock_usage().select("sku_id").distinct()

    def skus(self) -> DataFrame:
        parents = self.t.bundled_sku.select("sku_id")
        keep = self.moved_skus().unionByName(parents).distinct().withColumnRenamed("sku_id", "id")
        return self.t.sku.join(keep, "id", "left_semi")

    def bundled_sku(self) -> DataFrame:
        """Edges whose parent or component moved: two flag joins against the
        distinct moved SKUs, so no edge is duplicated and none is shuffled
        for de-duplication."""
        moved = self.moved_skus()
        parent_moved = moved.select("sku_id", F.lit(True).alias("_p"))
        component_moved = moved.select(F.col("sku_id").alias("bundled_sku_id"), F.lit(True).alias("_c"))
        edges = self.t.bundled_sku.join(parent_moved, "sku_id", "left").join(component_moved, "bundled_sku_id", "left")
        return edges.where(F.col("_p").isNotNull() | F.col("_c").isNotNull()).select(
            "id", "sku_id", "bundled_sku_id", "quantity")

    def adjustments(self) -> DataFrame:
        """Completed stock adjustments, created and last updated in range."""
        return self.t.records("adjustment").where(
            (F.col("status") == F.lit("COMPLETED")) & self.in_range("created_at") & self.in_range("updated_at")
        ).select("id", "warehouse_id", "sku_id", "type", "reason", "adjusted_quantity", "adjusting_quantity",
                 "created_at", "updated_at")

    def inbound_items(self) -> DataFrame:
        """Items of receipts created and completed in range, with the receipt's warehouse."""
        receipts = self.t.records("incoming").where(
            (F.col("status") == F.lit("COMPLETED")) & self.in_range("created_at") & self.in_range("completed_at")
        ).select(F.col("id").alias("incoming_id"), "warehouse_id", "completed_at")
        items = self.t.records("incoming_item").where(self.in_range("created_at"))
        return items.drop("warehouse_id", "completed_at").join(receipts, "incoming_id").select(
            "id", "incoming_id", "warehouse_id", "completed_at", "sku_id", "requested_quantity", "incoming_quantity",
            "damaged_quantity", "missing_quantity", "sale_type", "created_at", "updated_at")

    # outbound ---------------------------------------------------------
    def outgoing(self) -> DataFrame:
        return self.t.outgoing.where(self.in_range("created_at") & self.in_range("updated_at"))

    def outgoing_items(self) -> DataFrame:
        ids = self.outgoing().select(F.col("id").alias("outgoing_id"))
        return self.t.outgoing_item.where(self.in_range("created_at")).join(ids, "outgoing_id", "left_semi").select(
            *self.t.outgoing_item.columns)

    def deliveries(self) -> DataFrame:
        ids = self.t.outgoing.where(self.in_range("created_at")).select(F.col("id").alias("outgoing_id"))
        return self.t.delivery.where(self.in_range("created_at")).join(ids, "outgoing_id", "left_semi").select(
            *self.t.delivery.columns)

    def delivery_items(self) -> DataFrame:
        ids = self.deliveries().select(F.col("id").alias("delivery_id"))
        items = self.t.delivery_item.where(self.in_range("created_at")).join(ids, "delivery_id", "left_semi")
        return items.select(
            *self.t.delivery_item.columns,
            json_scalar_text("item_info", "name").alias("item_name"),
            json_scalar_text("item_info", "optionName").alias("option_name"),
        )

    # orders -----------------------------------------------------------
    def shipped_bundle_ids(self) -> DataFrame:
        return self.t.outgoing.where(
            (F.col("ref_type") == F.lit("ORDER_BUNDLE")) & self.in_range("created_at") & F.col("ref_id").isNotNull()
        ).select(F.col("ref_id").alias("id")).distinct()

    def order_bundles(self) -> DataFrame:
        rows = self.t.order_bundle.where(self._padded() & self.in_range("created_at"))
        return rows.join(self.shipped_bundle_ids(), "id", "left_semi")

    def order_headers(self) -> DataFrame:
        bundles = self.t.order_bundle.join(self.shipped_bundle_ids(), "id", "left_semi")
        orders = bundles.select(F.col("order_id").alias("id")).distinct()
        return self.t.order_header.where(self._padded()).join(orders, "id", "left_semi")

    def order_lines(self) -> DataFrame:
        ids = self.shipped_bundle_ids().withColumnRenamed("id", "order_bundle_id")
        rows = self.t.order_line.where(self._padded() & self.in_range("created_at"))
        return rows.join(ids, "order_bundle_id", "left_semi").select(*self.t.order_line.columns)

    # the extract ------------------------------------------------------
    def tables(self) -> dict[str, Callable[[], DataFrame]]:
        """The twelve extract tables by name, each built on demand."""
        return {
            "stock_usage": self.stock_usage,
            "stock": self.stock,
            "outgoing": self.outgoing,
            "outgoing_item": self.outgoing_items,
            "delivery": self.deliveries,
            "delivery_item": self.delivery_items,
            "order_bundle": self.order_bundles,
            "order_header": self.order_headers,
            "order_line": self.order_lines,
            "sku": self.skus,
            "sku_group": lambda: self.t.sku_group,
            "bundled_sku": self.bundled_sku,
        }

    def strict_skus(self, sku_start: DayBound) -> DataFrame:
        """Live SKUs created since ``sku_start`` (to ``end``) that moved."""
        created = in_local_days("created_at", sku_start, self.end, self.tz)
        moved = self.moved_skus().withColumnRenamed("sku_id", "id")
        return live(self.t.sku).where(created).join(moved, "id", "left_semi")

    def strict_sku_groups(self, sku_start: DayBound) -> DataFrame:
        """Live groups created since ``sku_start`` owning such a SKU."""
        created = in_local_days("created_at", sku_start, self.end, self.tz)
        owners = self.strict_skus(sku_start).select(F.col("sku_group_id").alias("id")).distinct()
        return live(self.t.sku_group).where(created).join(owners, "id", "left_semi")


def subset_row_counts(extract: RangeExtract, sku_start: DayBound = None, parallelism: int = 4) -> DataFrame:
    """Rows each extract table would hold, counted before extracting. SKUs and
    groups use the stricter rule. Each table is its own Spark job, so one
    failure is reported in its row and does not stop the others."""
    builders = extract.tables()
    builders["sku"] = lambda: extract.strict_skus(sku_start)
    builders["sku_group"] = lambda: extract.strict_sku_groups(sku_start)

    def one(name: str):
        try:
            return (name, builders[name]().count(), None)
        except Exception as exc:  # reported per table
            return (name, None, f"{type(exc).__name__}: {exc}")

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        rows = list(pool.map(one, list(builders)))
    return extract.t.spark.createDataFrame(rows, MANIFEST_SCHEMA)


def stock_sample_extract(extract: RangeExtract, out_dir: str) -> DataFrame:
    """Write the twelve tables to ``out_dir/<table>`` and return the manifest.

    Resumable: tables already complete are skipped on a rerun.
    """
    return write_table_set(extract.t.spark, extract.tables(), out_dir)


def bom_extract_refresh(extract: RangeExtract, out_dir: str) -> DataFrame:
    """Recompute the BOM edges of the range extract in ``out_dir``, replace only
    its ``bundled_sku`` table and return it."""
    replace_table(extract.bundled_sku(), out_dir, "bundled_sku")
    return extract.t.spark.read.parquet(f"{out_dir}/bundled_sku")


# ---------------------------------------------------------------- jobs


def _extract(spark: SparkSession, base_dir: str, start: DayBound, end: DayBound) -> RangeExtract:
    return RangeExtract(Tables(spark, base_dir), start, end)


def run_subset_stock_usage(spark, base_dir, start=None, end=None):
    return _extract(spark, base_dir, start, end).stock_usage()


def run_subset_stock(spark, base_dir, start=None, end=None):
    return _extract(spark, base_dir, start, end).stock()


def run_subset_outgoing(spark, base_dir, start=None, end=None):
    return _extract(spark, base_dir, start, end).outgoing()


def run_subset_outgoing_items(spark, base_dir, start=None, end=None):
    return _extract(spark, base_dir, start, end).outgoing_items()


def run_subset_deliveries(spark, base_dir, start=None, end=None):
    return _extract(spark, base_dir, start, end).deliveries()


def run_subset_delivery_items(spark, base_dir, start=None, end=None):
    return _extract(spark, base_dir, start, end).delivery_items()


def run_subset_skus(spark, base_dir, start=None, end=None):
    return _extract(spark, base_dir, start, end).skus()


def run_subset_order_bundles(spark, base_dir, start=None, end=None):
    return _extract(spark, base_dir, start, end).order_bundles()


def run_subset_order_headers(spark, base_dir, start=None, end=None):
    return _extract(spark, base_dir, start, end).order_headers()


def run_subset_order_lines(spark, base_dir, start=None, end=None):
    return _extract(spark, base_dir, start, end).order_lines()


def run_subset_adjustments(spark, base_dir, start=None, end=None):
    return _extract(spark, base_dir, start, end).adjustments()


def run_subset_inbound_items(spark, base_dir, start=None, end=None):
    return _extract(spark, base_dir, start, end).inbound_items()


def run_bom_extract_refresh(spark, base_dir, start=None, end=None, out_dir=None):
    """Refresh the extract in ``out_dir``; by default a new one that holds nothing else."""
    out_dir = out_dir or shared_folder(spark, "bom_extract_refresh")
    return bom_extract_refresh(_extract(spark, base_dir, start, end), out_dir)


def run_subset_row_counts(spark, base_dir, start=None, end=None, sku_start=None):
    return subset_row_counts(_extract(spark, base_dir, start, end), sku_start)


def run_stock_sample_extract(spark, base_dir, start=None, end=None, out_dir=None):
    out_dir = out_dir or shared_folder(spark, "stock_sample_extract")
    return stock_sample_extract(_extract(spark, base_dir, start, end), out_dir)


# ---------------------------------------------------------------- reference SQL (DuckDB)


def _in_range(column: str) -> str:
    return f"CAST({column} + INTERVAL {{tz_hours}} HOUR AS DATE) BETWEEN DATE '{{start}}' AND DATE '{{end}}'"


_PADDED = ("log_date BETWEEN strftime(DATE '{start}' - INTERVAL 1 DAY, '%Y%m%d') "
           "AND strftime(DATE '{end}' + INTERVAL 1 DAY, '%Y%m%d')")
_SHIPPED = ("SELECT ref_id FROM outgoing WHERE ref_type = 'ORDER_BUNDLE' AND "
            + _in_range("created_at"))
_MOVED = "SELECT sku_id FROM stock_usage WHERE " + _in_range("created_at")

SUBSET_STOCK_USAGE_SQL = "SELECT * FROM stock_usage WHERE " + _in_range("created_at")
SUBSET_STOCK_SQL = "SELECT * FROM stock WHERE " + _in_range("created_at")
SUBSET_OUTGOING_SQL = "SELECT * FROM outgoing WHERE " + _in_range("created_at") + " AND " + _in_range("updated_at")
SUBSET_OUTGOING_ITEMS_SQL = (
    "SELECT * FROM outgoing_item WHERE " + _in_range("created_at")
    + " AND outgoing_id IN (" + SUBSET_OUTGOING_SQL.replace("SELECT *", "SELECT id") + ")")
SUBSET_DELIVERIES_SQL = (
    "SELECT * FROM delivery WHERE " + _in_range("created_at")
    + " AND outgoing_id IN (SELECT id FROM outgoing WHERE " + _in_range("created_at") + ")")
SUBSET_DELIVERY_ITEMS_SQL = """
SELECT i.*,
  CASE WHEN json_valid(i.item_info) AND json_type(i.item_info, '$.name') NOT IN ('OBJECT', 'ARRAY', 'NULL')
       THEN CASE WHEN json_type(i.item_info, '$.name') = 'VARCHAR' THEN json_extract_string(i.item_info, '$.name')
                 ELSE CAST(json_extract(i.item_info, '$.name') AS VARCHAR) END END AS item_name,
  CASE WHEN json_valid(i.item_info) AND json_type(i.item_info, '$.optionName') NOT IN ('OBJECT', 'ARRAY', 'NULL')
       THEN CASE WHEN json_type(i.item_info, '$.optionName') = 'VARCHAR'
                 THEN json_extract_string(i.item_info, '$.optionName')
                 ELSE CAST(json_extract(i.item_info, '$.optionName') AS VARCHAR) END END AS option_name
FROM delivery_item i WHERE """ + _in_range("i.created_at") + " AND i.delivery_id IN (" + SUBSET_DELIVERIES_SQL.replace(
    "SELECT *", "SELECT id") + ")"
SUBSET_SKUS_SQL = "SELECT * FROM sku WHERE id IN (" + _MOVED + ") OR id IN (SELECT sku_id FROM bundled_sku)"
SUBSET_ORDER_BUNDLES_SQL = (
    "SELECT * FROM order_bundle WHERE " + _PADDED + " AND " + _in_range("created_at") + " AND id IN (" + _SHIPPED + ")")
SUBSET_ORDER_HEADERS_SQL = (
    "SELECT * FROM order_header WHERE " + _PADDED
    + " AND id IN (SELECT order_id FROM order_bundle WHERE id IN (" + _SHIPPED + "))")
SUBSET_ORDER_LINES_SQL = (
    "SELECT * FROM order_line WHERE " + _PADDED + " AND " + _in_range("created_at")
    + " AND order_bundle_id IN (" + _SHIPPED + ")")
BOM_EXTRACT_REFRESH_SQL = (
    "SELECT id, sku_id, bundled_sku_id, quantity FROM bundled_sku WHERE sku_id IN (" + _MOVED
    + ") OR bundled_sku_id IN (" + _MOVED + ")")
SUBSET_ADJUSTMENTS_SQL = (
    "SELECT id, warehouse_id, sku_id, type, reason, adjusted_quantity, adjusting_quantity, created_at, updated_at "
    "FROM office_record WHERE kind = 'adjustment' AND status = 'COMPLETED' AND "
    + _in_range("created_at") + " AND " + _in_range("updated_at"))

SUBSET_INBOUND_ITEMS_SQL = (
    "SELECT i.id, i.incoming_id, r.warehouse_id, r.completed_at, i.sku_id, i.requested_quantity, i.incoming_quantity, "
    "i.damaged_quantity, i.missing_quantity, i.sale_type, i.created_at, i.updated_at FROM office_record i JOIN "
    "(SELECT id, warehouse_id, completed_at FROM office_record WHERE kind = 'incoming' AND status = 'COMPLETED' AND "
    + _in_range("created_at") + " AND " + _in_range("completed_at") + ") r ON r.id = i.incoming_id "
    "WHERE i.kind = 'incoming_item' AND " + _in_range("i.created_at"))

_EXTRACT_COUNTS = (
    ("stock_usage", SUBSET_STOCK_USAGE_SQL), ("stock", SUBSET_STOCK_SQL), ("outgoing", SUBSET_OUTGOING_SQL),
    ("outgoing_item", SUBSET_OUTGOING_ITEMS_SQL), ("delivery", SUBSET_DELIVERIES_SQL),
    ("delivery_item", SUBSET_DELIVERY_ITEMS_SQL), ("order_bundle", SUBSET_ORDER_BUNDLES_SQL),
    ("order_header", SUBSET_ORDER_HEADERS_SQL), ("order_line", SUBSET_ORDER_LINES_SQL),
)


def _count_rows(pairs) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(NULL AS VARCHAR) AS error "
        f"FROM ({sql})" for name, sql in pairs)


_STRICT_SKUS = (
    "SELECT * FROM sku WHERE deleted_at IS NULL AND " + _in_range("created_at").replace("{start}", "{sku_start}")
    + " AND id IN (" + _MOVED + ")")

STOCK_SAMPLE_EXTRACT_SQL = _count_rows(_EXTRACT_COUNTS + (
    ("sku", SUBSET_SKUS_SQL), ("sku_group", "SELECT * FROM sku_group"), ("bundled_sku", BOM_EXTRACT_REFRESH_SQL)))

SUBSET_ROW_COUNTS_SQL = _count_rows(_EXTRACT_COUNTS + (
    ("sku", _STRICT_SKUS),
    ("sku_group", "SELECT * FROM sku_group WHERE deleted_at IS NULL AND "
     + _in_range("created_at").replace("{start}", "{sku_start}")
     + " AND id IN (SELECT sku_group_id FROM (" + _STRICT_SKUS + "))"),
    ("bundled_sku", BOM_EXTRACT_REFRESH_SQL)))
