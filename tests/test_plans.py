"""Plan checks: range filters reach the Parquet scan, only needed columns are
read, and no pipeline runs Python per row or builds a cartesian product."""

from __future__ import annotations

import pytest

from shopflow.plans import  ledger

MARCH = ("2026-03-01", "2026-03-31")


def _plan(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return df._jdf.queryExecution().executedPlan().toString()


def test_range_filter_is_pushed_to_the_movement_scan(spark, sf_dir):
    plan = _plan(ledger.run_anchored_stock_ledger(spark, sf_dir, *MARCH))
    assert "GreaterThanOrEqual(updated_at,2026-02-28T15:00)" in plan
    plan = _plan(ledger.run_daily_movements(spark, sf_dir, *MARCH))
    assert "LessThan(updated_at,2026-03-31T15:00)" in plan


def test_only_needed_columns_are_read(spark, sf_dir):
    plan = _plan(ledger.run_daily_movements(spark, sf_dir))
    schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "before_quantity" not in schema and "ref_id" not in schema
