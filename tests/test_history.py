"""Catalogue history, stored balances, mart refresh and stored profiles: against plain
statements, the laws they keep, and small tables worked out by hand."""

from __future__ import annotations

import random
import tempfile
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from shopflow.plans import (balances, ledger, planning, references, sku_history,
                            stock_gaps)
from shopflow.plans.sqltext import render_sql
from shopflow.sources.bucketed import store_movement_log
from shopflow.sources.tables import Tables
from shopflow.sources.versioned import read_snapshot
from tests.made import at, made_tables
from tests.rows import assert_same_rows, normalise

DAYS = [date(2026, 1, 5) + timedelta(days=7 * i) for i in range(6)]

CASES = [
    ("balances", balances.run_weekly_stock_balances, balances.WEEKLY_STOCK_BALANCES_SQL, {}),
    ("balances_feb", balances.run_weekly_stock_balances, balances.WEEKLY_STOCK_BALANCES_SQL, {"start": "2026-02-01", "end": "2026-02-28"}),
    ("buildable_sets", planning.run_buildable_sets, planning.BUILDABLE_SETS_SQL, {}),
    ("buyer_retention", planning.run_buyer_retention, planning.BUYER_RETENTION_SQL, {}),
]


@pytest.mark.parametrize("name,fn,sql,params", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, duck_cache, sf_dir, odd_dir, folder, name, fn, sql, params):
    base = sf_dir if folder == "sf0.01" else odd_dir
    rel = duck_cache(base).execute(render_sql(sql, **params))
    assert_same_rows(fn(spark, base, **params), rel.fetchall(), [d[0] for d in rel.description])


@pytest.mark.parametrize("as_of,days", [(None, 28), ("2026-02-10", 7)])
def test_stock_cover_matches_sql(spark, duck_cache, sf_dir, as_of, days):
    rel = duck_cache(sf_dir).execute(render_sql(planning.STOCK_COVER_SQL, as_of_day=as_of, days=days))
    assert_same_rows(planning.run_stock_cover(spark, sf_dir, as_of, days), rel.fetchall(), [d[0] for d in rel.description])


def _skus(spark, sf_dir, rows):
    """Made-up SKUs of ``(id, name)``."""
    return made_tables(spark, sf_dir, sku=[{"id": i, "name": n, "sku_group_id": 1} for i, n in rows]).sku


def test_history_is_the_same_in_any_order(spark, sf_dir):
    rng = random.Random(1)
    seen = [[(i, rng.choice(["a", "b", None])) for i in range(5) if rng.random() < 0.8] for _ in DAYS]
    wanted = []
    for sku in range(5):
        periods = []
        for day, rows in zip(DAYS, seen):
            for name in (n for i, n in rows if i == sku):
                if not periods or periods[-1][1] != name:
                    periods.append((day, name))
        ends = [p[0] - timedelta(days=1) for p in periods[1:]] + [None]
        wanted += [(sku, start, end, name) for (start, name), end in zip(periods, ends)]
    path = tempfile.mkdtemp(prefix="history-")
    for i in [3, 0, 5, 1, 4, 2, 3]:
        sku_history.load_extract(spark, path, _skus(spark, sf_dir, seen[i]), DAYS[i])
    read = lambda stretches: normalise(sku_history.sku_history(stretches).select("sku_id", "valid_from", "valid_to", "name").collect())
    assert read(read_snapshot(spark, path)) == normalise(wanted)
    every = [_skus(spark, sf_dir, rows).withColumn("extract_date", F.lit(day)) for day, rows in zip(DAYS, seen)]
    rows = every[0]
    for more in every[1:]:
        rows = rows.union(more)
    assert read(sku_history.stretches_of(rows)) == normalise(wanted)


def test_past_days_show_the_names_of_that_time(spark, sf_dir):
    t = made_tables(
        spark, sf_dir, sku=[{"id": 1, "name": "new", "sku_group_id": 8}],
        sku_group=[{"id": 7, "biz_partner_id": 70}, {"id": 8, "biz_partner_id": 80, "deleted_at": at("01-21 00:00")}],
        stock=[{"id": 5, "sku_id": 1, "physical_quantity": 10}], bundled_sku=[],
        stock_usage=[{"id": i, "sku_id": 1, "type": "X", "delta": 1, "updated_at": at(f"01-{d} 03:00")} for i, d in enumerate(["02", "06", "13", "22"])])
    history = spark.createDataFrame(
        [(1, DAYS[0], DAYS[1] - timedelta(days=1), "old", "C", 7, None), (1, DAYS[1], None, "new", "C", 8, None)],
        "sku_id long, valid_from date, valid_to date, name string, sku_code string, sku_group_id long, deleted_at timestamp_ntz")
    rows = sku_history.stock_ledger_as_of_day(t, history).orderBy("dt").collect()
    assert [(r.dt.day, r.sku_nm, r.biz_partner_id, r.closing_stock) for r in rows] == [
        (2, None, None, 7), (6, "old", 70, 8), (13, "new", 80, 9), (22, None, None, 10)]
    assert [r.dt.day for r in sku_history.stock_ledger_as_of_day(t, history, partner_id=70).collect()] == [6]


@pytest.mark.parametrize("start,end", [("2026-02-09", "2026-02-15"), ("2026-03-05", "2026-03-25")])
def test_ledger_from_balances_equals_the_anchored_one(spark, sf_dir, start, end):
    t = Tables(spark, sf_dir)
    stored = balances.store_balances(t, tempfile.mkdtemp(prefix="balances-"))
    got = balances.ledger_from_balances(t, stored, start, end)
    assert normalise(got.collect()) == normalise(ledger.anchored_stock_ledger(t, start, end).collect())
    with pytest.raises(ValueError):
        balances.ledger_from_balances(t, stored, "2025-01-01", end)


def test_references_by_hand(spark):
    parents = spark.createDataFrame([(1, "x"), (2, "y"), (2, "y")], "id long, name string")
    children = spark.createDataFrame([(10, 1, 2), (11, 2, 9), (12, None, 10), (13, 2, 8)], "id long, parent_id long, ref_id long")
    kinds = spark.createDataFrame([(8, "a", None), (9, "b", 8)], "id long, kind string, ref_id long")
    rows = references.column_references({"p": parents, "c": children, "k": kinds}).collect()
    assert sorted(tuple(r) for r in rows) == [
        ("b", "ref_id", "a", 1, 0, 0.0, 1), ("c", "parent_id", "p", 2, 0, 0.0, 1), ("c", "ref_id", "a", 4, 3, 75.0, 1),
        ("c", "ref_id", "b", 4, 3, 75.0, 2), ("c", "ref_id", "c", 4, 3, 75.0, 3), ("c", "ref_id", "p", 4, 3, 75.0, 4)]


def test_gaps_name_the_movement_before_them(spark):
    # Made-up movements of one stock; the two at 03:00 form a chain against the order of their ids.
    rows = [(1, 9, 5, at("02-01 02:00"), 0, 10), (3, 9, 5, at("02-01 03:00"), 10, 12), (2, 9, 5, at("02-01 03:00"), 12, 11),
            (4, 9, 5, at("02-01 05:00"), 15, 14), (4, 9, 5, at("02-01 05:00"), 15, 14), (5, 9, 5, at("02-03 05:00"), 14, 13),
            (6, 9, 5, at("02-04 05:00"), 10, 9), (7, 9, 6, at("02-04 05:00"), 3, 4)]
    usage = spark.createDataFrame(rows, "id long, sku_id long, stock_id long, updated_at timestamp_ntz, before_quantity long, after_quantity long")
    got = stock_gaps.stock_log_gaps(usage).orderBy("after_at").collect()
    assert [(r.stock_id, r.sku_id, r.after_movement_id, r.next_at, r.left_quantity, r.missing_quantity) for r in got] == [
        (5, 9, 2, at("02-01 05:00"), 11, 4), (5, 9, 5, at("02-04 05:00"), 13, -3)]


def _shuffled(plan: str, table: str) -> bool:
    """Whether an exchange stands above a scan of ``table`` in the text of a plan."""
    above = []
    for line in plan.splitlines():
        depth = len(line) - len(line.lstrip(" :+-*"))
        above = [(d, text) for d, text in above if d < depth] + [(depth, line)]
        if f".{table}[" in line and any("Exchange hash" in text for _, text in above):
            return True
    return False


def test_a_stored_log_is_not_shuffled_again(spark, sf_dir, capsys):
    t = Tables(spark, sf_dir)
    stored = store_movement_log(t, "movements_by_sku", buckets=4)
    for plan in (lambda t: ledger.daily_movements(t.stock_usage), ledger.anchored_stock_ledger):
        plan(stored).explain()
        assert not _shuffled(capsys.readouterr().out, "movements_by_sku")
        assert normalise(plan(stored).collect()) == normalise(plan(t).collect())
    stored.stock_usage.groupBy("type").count().explain()
    assert _shuffled(capsys.readouterr().out, "movements_by_sku")
    spark.sql("DROP TABLE movements_by_sku")
