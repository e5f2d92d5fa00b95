"""Each pipeline against its plain-SQL statement, run by DuckDB over the same
Parquet files: whole history, a sub-range, and the odd tables (nulls, replayed
rows, repeated keys)."""

from __future__ import annotations

import pytest

from shopflow.plans import bom, catalog, health, ledger, subset
from shopflow.plans.sqltext import render_sql
from tests.rows import assert_same_rows

FEB = {"start": "2026-02-01", "end": "2026-02-28"}
WEEK = {"start": "2026-03-23", "end": "2026-03-29"}

CASES = [
    ("sku_master", catalog.run_sku_master, catalog.SKU_MASTER_SQL, {}),
    ("bom_roles", catalog.run_bom_roles, catalog.BOM_ROLES_SQL, {}),
    ("daily_movements", ledger.run_daily_movements, ledger.DAILY_MOVEMENTS_SQL, {}),
    ("daily_movements_feb", ledger.run_daily_movements, ledger.DAILY_MOVEMENTS_SQL, FEB),
    ("anchored_stock_ledger", ledger.run_anchored_stock_ledger, ledger.ANCHORED_STOCK_LEDGER_SQL,
     {"partner_id": None}),
    ("anchored_stock_ledger_feb_p2", ledger.run_anchored_stock_ledger, ledger.ANCHORED_STOCK_LEDGER_SQL,
     {**FEB, "partner_id": 2}),
    ("partner_stock_ledger", ledger.run_partner_stock_ledger, ledger.PARTNER_STOCK_LEDGER_SQL, {"partner_id": None}),
    ("partner_stock_ledger_feb", ledger.run_partner_stock_ledger, ledger.PARTNER_STOCK_LEDGER_SQL,
     {**FEB, "partner_id": None}),
    ("relative_stock_ledger", ledger.run_relative_stock_ledger, ledger.RELATIVE_STOCK_LEDGER_SQL, {}),
    ("first_last_stock_ledger", ledger.run_first_last_stock_ledger, ledger.FIRST_LAST_STOCK_LEDGER_SQL, FEB),
    # Clocks change in the session's time zone on 8 March.
    ("first_last_stock_ledger_all", ledger.run_first_last_stock_ledger, ledger.FIRST_LAST_STOCK_LEDGER_SQL, {}),
    ("chain_bounds", ledger.run_chain_bounds, ledger.CHAIN_BOUNDS_SQL, {}),
    ("fallback_sku_names", ledger.run_fallback_sku_names, ledger.FALLBACK_SKU_NAMES_SQL, {}),
    ("chain_stock_ledger", ledger.run_chain_stock_ledger, ledger.CHAIN_STOCK_LEDGER_SQL, {}),
    ("daily_rollforward", ledger.run_daily_rollforward, ledger.DAILY_ROLLFORWARD_SQL, {}),
    ("ledger_mismatches", ledger.run_ledger_mismatches, ledger.LEDGER_MISMATCHES_SQL, {}),
    ("ledger_overview", ledger.run_ledger_overview, ledger.LEDGER_OVERVIEW_SQL, {}),
    ("stock_snapshot_reconciliation", ledger.run_stock_snapshot_reconciliation,
     ledger.STOCK_SNAPSHOT_RECONCILIATION_SQL, {}),
    ("movement_journal", ledger.run_movement_journal, ledger.MOVEMENT_JOURNAL_SQL, {"partner_id": None}),
    ("movement_journal_feb_p3", ledger.run_movement_journal, ledger.MOVEMENT_JOURNAL_SQL, {**FEB, "partner_id": 3}),
    ("component_consumption", bom.run_component_consumption, bom.COMPONENT_CONSUMPTION_SQL, {}),
    ("component_consumption_feb", bom.run_component_consumption, bom.COMPONENT_CONSUMPTION_SQL, FEB),
    ("inferred_parent_sales", bom.run_inferred_parent_sales, bom.INFERRED_PARENT_SALES_SQL, FEB),
    ("bom_lookup", bom.run_bom_lookup, bom.BOM_LOOKUP_SQL, {"barcode": None}),
    ("bom_lookup_feb", bom.run_bom_lookup, bom.BOM_LOOKUP_SQL, {**FEB, "barcode": None}),
    ("outbound_quantities", bom.run_outbound_quantities, bom.OUTBOUND_QUANTITIES_SQL, {"partner_id": None}),
    ("outbound_quantities_p2", bom.run_outbound_quantities, bom.OUTBOUND_QUANTITIES_SQL,
     {**FEB, "partner_id": 2, "date_col": "completed_at"}),
    ("component_requirements", bom.run_component_requirements, bom.COMPONENT_REQUIREMENTS_SQL, {"partner_id": None}),
    ("component_requirements_p1", bom.run_component_requirements, bom.COMPONENT_REQUIREMENTS_SQL,
     {**FEB, "partner_id": 1, "date_col": "created_at"}),
    ("production_requirements", bom.run_production_requirements, bom.PRODUCTION_REQUIREMENTS_SQL,
     {"partner_id": None}),
    ("stock_adjustment_form", bom.run_stock_adjustment_form, bom.STOCK_ADJUSTMENT_FORM_SQL, {"partner_id": None}),
    ("warehouse_inbound_request", bom.run_warehouse_inbound_request, bom.WAREHOUSE_INBOUND_REQUEST_SQL,
     {"partner_id": None}),
    ("work_order_forms", bom.run_work_order_forms, bom.WORK_ORDER_FORMS_SQL, {"partner_id": 3}),
    ("production_inbound_request", bom.run_production_inbound_request, bom.PRODUCTION_INBOUND_REQUEST_SQL,
     {"partner_id": 4}),
    ("stock_availability", health.run_stock_availability, health.STOCK_AVAILABILITY_SQL, {}),
    ("fulfilment", health.run_fulfilment, health.FULFILMENT_SQL, {}),
    ("sku_orders", health.run_sku_orders, health.SKU_ORDERS_SQL, {}),
    ("delivered_quantities", health.run_delivered_quantities, health.DELIVERED_QUANTITIES_SQL, {}),
    ("period_movements", health.run_period_movements, health.PERIOD_MOVEMENTS_SQL, {}),
    ("sku_health_status", health.run_sku_health_status, health.SKU_HEALTH_STATUS_SQL, {}),
    ("sku_worklists", health.run_sku_worklists, health.SKU_WORKLISTS_SQL, {}),
    ("sku_health_counts", health.run_sku_health_counts, health.SKU_HEALTH_COUNTS_SQL, {}),
    ("sku_health_dashboard", health.run_sku_health_dashboard, health.SKU_HEALTH_DASHBOARD_SQL, {}),
    ("subset_stock_usage", subset.run_subset_stock_usage, subset.SUBSET_STOCK_USAGE_SQL, {}),
    ("subset_stock_usage_week", subset.run_subset_stock_usage, subset.SUBSET_STOCK_USAGE_SQL, WEEK),
    ("subset_stock", subset.run_subset_stock, subset.SUBSET_STOCK_SQL, {}),
    ("subset_stock_week", subset.run_subset_stock, subset.SUBSET_STOCK_SQL, WEEK),
    ("subset_outgoing", subset.run_subset_outgoing, subset.SUBSET_OUTGOING_SQL, {}),
    ("subset_outgoing_week", subset.run_subset_outgoing, subset.SUBSET_OUTGOING_SQL, WEEK),
    ("subset_outgoing_items", subset.run_subset_outgoing_items, subset.SUBSET_OUTGOING_ITEMS_SQL, {}),
    ("subset_outgoing_items_week", subset.run_subset_outgoing_items, subset.SUBSET_OUTGOING_ITEMS_SQL, WEEK),
    ("subset_deliveries", subset.run_subset_deliveries, subset.SUBSET_DELIVERIES_SQL, {}),
    ("subset_deliveries_week", subset.run_subset_deliveries, subset.SUBSET_DELIVERIES_SQL, WEEK),
    ("subset_delivery_items", subset.run_subset_delivery_items, subset.SUBSET_DELIVERY_ITEMS_SQL, {}),
    ("subset_delivery_items_week", subset.run_subset_delivery_items, subset.SUBSET_DELIVERY_ITEMS_SQL, WEEK),
    ("subset_skus", subset.run_subset_skus, subset.SUBSET_SKUS_SQL, {}),
    ("subset_skus_week", subset.run_subset_skus, subset.SUBSET_SKUS_SQL, WEEK),
    ("subset_order_bundles", subset.run_subset_order_bundles, subset.SUBSET_ORDER_BUNDLES_SQL, {}),
    ("subset_order_bundles_week", subset.run_subset_order_bundles, subset.SUBSET_ORDER_BUNDLES_SQL, WEEK),
    ("subset_order_headers", subset.run_subset_order_headers, subset.SUBSET_ORDER_HEADERS_SQL, {}),
    ("subset_order_headers_week", subset.run_subset_order_headers, subset.SUBSET_ORDER_HEADERS_SQL, WEEK),
    ("subset_order_lines", subset.run_subset_order_lines, subset.SUBSET_ORDER_LINES_SQL, {}),
    ("subset_order_lines_week", subset.run_subset_order_lines, subset.SUBSET_ORDER_LINES_SQL, WEEK),
    ("bom_extract_refresh", subset.run_bom_extract_refresh, subset.BOM_EXTRACT_REFRESH_SQL, {}),
    ("bom_extract_refresh_week", subset.run_bom_extract_refresh, subset.BOM_EXTRACT_REFRESH_SQL, WEEK),
    ("subset_adjustments", subset.run_subset_adjustments, subset.SUBSET_ADJUSTMENTS_SQL, {}),
    ("subset_adjustments_week", subset.run_subset_adjustments, subset.SUBSET_ADJUSTMENTS_SQL, WEEK),
    ("subset_inbound_items", subset.run_subset_inbound_items, subset.SUBSET_INBOUND_ITEMS_SQL, {}),
    ("subset_inbound_items_week", subset.run_subset_inbound_items, subset.SUBSET_INBOUND_ITEMS_SQL, WEEK),]


def _run(spark, duck_cache, base_dir, fn, sql, params):
    got = fn(spark, base_dir, **params)
    con = duck_cache(base_dir)
    rel = con.execute(render_sql(sql, **params))
    cols = [d[0] for d in rel.description]
    assert_same_rows(got, rel.fetchall(), cols)


@pytest.mark.parametrize("name,fn,sql,params", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, duck_cache, sf_dir, name, fn, sql, params):
    _run(spark, duck_cache, sf_dir, fn, sql, params)


@pytest.mark.parametrize("name,fn,sql,params", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, duck_cache, odd_dir, name, fn, sql, params):
    _run(spark, duck_cache, odd_dir, fn, sql, params)
