"""Report writers: every table lands in its own folder and matches the
pipeline it comes from."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from shopflow.plans import bom, health, ledger, subset
from shopflow.sources.tables import Tables
from tests.rows import normalise


def _same(a, b):
    assert normalise(a.collect()) == normalise(b.select(*a.columns).collect())


def test_chain_ledger_report(spark, sf_dir):
    t = Tables(spark, sf_dir)
    out = tempfile.mkdtemp(prefix="report-") + "/chain"
    written = ledger.write_chain_ledger_report(t, out)
    built = ledger.chain_stock_ledger(t)
    _same(written["ledger"], built)
    _same(written["daily_rollforward"], ledger.daily_rollforward(built))
    _same(written["ledger_mismatches"], ledger.ledger_mismatches(built))
    assert written["ledger_overview"].first().ledger_rows == built.count()


def test_sku_health_worklists_are_sorted_views(spark, sf_dir):
    t = Tables(spark, sf_dir)
    out = tempfile.mkdtemp(prefix="report-") + "/health"
    paths = health.write_sku_health_dashboard(t, out)
    full = spark.read.parquet(paths["skus"])
    _same(full, health.sku_health_dashboard(t))
    shortage = spark.read.parquet(paths["shortage"]).collect()
    assert [r.sku_id for r in shortage] == [r.sku_id for r in sorted(
        shortage, key=lambda r: (r.biz_partner_id is None, r.biz_partner_id or 0, -r.pending_qty))]
    assert len(shortage) == full.where(F.col("status") == "SHORTAGE").count()
    counts = {(r.dimension, r.value): r.sku_cnt for r in spark.read.parquet(paths["counts"]).collect()}
    assert counts[("view", "ALL")] == full.count()


def test_work_order_forms_folders(spark, sf_dir):
    t = Tables(spark, sf_dir)
    out = tempfile.mkdtemp(prefix="report-") + "/forms"
    forms = bom.work_order_forms(t, partner_id=2)
    bom.write_work_order_forms(forms, out)
    assert sorted(os.listdir(out)) == sorted(forms)
    for name, df in forms.items():
        _same(spark.read.parquet(f"{out}/{name}"), df)


def test_jobs_write_what_they_report(spark, sf_dir):
    folder = lambda name: f"{tempfile.mkdtemp(prefix='job-')}/{name}"
    ledger_dir, health_dir, extract_dir = folder("ledger"), folder("health"), folder("extract")
    ledger.run_chain_stock_ledger(spark, sf_dir, ledger_dir)
    assert set(os.listdir(ledger_dir)) == {"ledger", "daily_rollforward", "ledger_mismatches", "ledger_overview"}
    written = health.run_sku_health_dashboard(spark, sf_dir, health_dir)
    assert set(os.listdir(health_dir)) == {"skus", "pending", "shortage", "fulfilled", "counts"}
    order = [(r.biz_partner_id is None, r.biz_partner_id, -r.pending_qty) for r in written.coalesce(1).collect()]
    assert len(order) > 100
    edges = subset.run_bom_extract_refresh(spark, sf_dir, "2026-03-01", "2026-03-07", extract_dir)
    assert edges.count() == spark.read.parquet(f"{extract_dir}/bundled_sku").count() > 0
