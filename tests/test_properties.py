"""Properties: the chain rule against a brute-force reading of it on generated
chains; ledger continuity and its anchor; ranges equal the union of days."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shopflow.operators.chain import chain_bounds_per_group
from shopflow.plans import ledger
from shopflow.sources.tables import Tables
from tests.rows import normalise

T0 = datetime(2026, 3, 1, 9, 0, 0)


def brute_force(rows):
    """The chain rule read literally, one group at a time."""
    out = {}
    for g in {r[0] for r in rows}:
        grp = [r for r in rows if r[0] == g]
        order = sorted(grp, key=lambda r: (r[2], r[1]))
        t0, t1 = order[0][2], order[-1][2]

        def diff(sel, left, right):
            return {r[left] for r in sel} - {r[right] for r in sel}

        opening = diff(grp, 3, 4) or diff([r for r in grp if r[2] == t0], 3, 4)
        closing = diff(grp, 4, 3) or diff([r for r in grp if r[2] == t1], 4, 3)
        out[g] = (min(opening) if opening else order[0][3], max(closing) if closing else order[-1][4])
    return out


@st.composite
def movement_groups(draw):
    rows, next_id = [], 1
    for g in range(draw(st.integers(1, 4))):
        level = draw(st.integers(0, 6))
        for _ in range(draw(st.integers(1, 7))):
            delta = draw(st.integers(-3, 3))
            # Timestamps from a handful of values, so ties are common.
            ts = T0 + timedelta(seconds=draw(st.integers(0, 3)))
            before = level if draw(st.booleans()) else draw(st.integers(0, 6))
            rows.append((g, next_id, ts, before, before + delta))
            level, next_id = before + delta, next_id + 1
    return rows


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(movement_groups())
def test_chain_rule_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "g int, id long, updated_at timestamp_ntz, before_quantity long, "
                                     "after_quantity long")
    got = {r.g: (r.opening, r.closing) for r in chain_bounds_per_group(df, ["g"]).collect()}
    assert got == brute_force(rows)


def test_chain_rule_ignores_replayed_rows(spark):
    rows = [(1, 1, T0, 5, 3), (1, 2, T0, 3, 7), (1, 3, T0 + timedelta(seconds=1), 7, 5)]
    schema = "g int, id long, updated_at timestamp_ntz, before_quantity long, after_quantity long"
    once = chain_bounds_per_group(spark.createDataFrame(rows, schema), ["g"]).collect()
    twice = chain_bounds_per_group(spark.createDataFrame(rows + rows[:2], schema), ["g"]).collect()
    assert once == twice


def test_anchored_ledger_is_continuous_and_ends_at_the_snapshot(spark, sf_dir):
    t = Tables(spark, sf_dir)
    rows = ledger.anchored_stock_ledger(t).select("sku_id", "dt", "opening_stock", "net_delta",
                                                  "closing_stock").collect()
    by_sku = {}
    for r in rows:
        by_sku.setdefault(r.sku_id, []).append(r)
    physical = {r.sku_id: r.p for r in t.stock.groupBy("sku_id").agg(F.sum("physical_quantity").alias("p"))
                .collect()}
    for sku, days in by_sku.items():
        days.sort(key=lambda r: r.dt)
        for prev, cur in zip(days, days[1:]):
            assert cur.opening_stock == prev.closing_stock
        assert all(d.opening_stock + d.net_delta == d.closing_stock for d in days)
        assert days[-1].closing_stock == physical[sku]


def test_sub_range_ledger_agrees_with_whole_history(spark, sf_dir):
    t = Tables(spark, sf_dir)
    whole = {(r.dt, r.sku_id): (r.opening_stock, r.closing_stock) for r in ledger.anchored_stock_ledger(t).collect()}
    part = ledger.anchored_stock_ledger(t, "2026-02-10", "2026-02-20").collect()
    assert part and all(whole[(r.dt, r.sku_id)] == (r.opening_stock, r.closing_stock) for r in part)


def test_daily_movements_range_is_union_of_days(spark, sf_dir):
    usage = Tables(spark, sf_dir).stock_usage
    days = [date(2026, 3, 10) + timedelta(days=i) for i in range(3)]
    whole = ledger.daily_movements(usage, days[0], days[-1]).collect()
    parts = [r for d in days for r in ledger.daily_movements(usage, d, d).collect()]
    assert normalise(whole) == normalise(parts)
