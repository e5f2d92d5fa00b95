"""Opening and closing stock from a chain of before/after quantities.

For one group (a stock on one day) let B be the set of ``before_quantity``
values and A the set of ``after_quantity`` values. A movement chain
``b0 -> a0 = b1 -> a1 = b2 ...`` leaves exactly one value of B outside A (the
opening) and one value of A outside B (the closing), whatever the order of tied
timestamps. Opening = min(B - A) and closing = max(A - B). When a set
difference is empty (stock came back to its starting level) the same rule is
applied to the rows at the group's earliest (for opening) or latest (for
closing) timestamp, and failing that the first row's before or the last row's
after, in ``(ts, id)`` order.

The sets are never materialised: every row is stacked into a (before) and an
(after) occurrence and aggregated per ``(group, value)``, keeping the earliest
and latest time the value occurs on each side. A value occurs at the group's
earliest time exactly when its earliest occurrence is that time, so the
restricted differences become min/max over ``(time, value)`` pairs in the next
aggregation per group. Two aggregations, no join back to the rows, and a busy
group spreads over many tasks by value. Identical replayed rows change no set
and no first or last row, so the input need not be de-duplicated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def chain_bounds_per_group(
    rows: DataFrame,
    group: Sequence[str],
    ts: str = "updated_at",
    key: str = "id",
    before: str = "before_quantity",
    after: str = "after_quantity",
) -> DataFrame:
    """``group`` columns plus ``opening`` and ``closing`` per group."""
    group = list(group)
    row_key = F.struct(F.col(ts).alias("ts"), F.col(key).alias("key"))

    def side(value: str, is_before: bool):
        return F.struct(F.col(value).alias("value"), F.lit(is_before).alias("is_b"), F.col(ts).alias("ts"),
                        row_key.alias("rk"))

    stacked = rows.select(*group, F.explode(F.array(side(before, True), side(after, False))).alias("s")).select(
        *group, "s.*")
    b, a = F.col("is_b"), ~F.col("is_b")
    per_value = stacked.groupBy(*group, "value").agg(
        F.min(F.when(b, F.col("ts"))).alias("b_first"),
        F.max(F.when(b, F.col("ts"))).alias("b_last"),
        F.min(F.when(a, F.col("ts"))).alias("a_first"),
        F.max(F.when(a, F.col("ts"))).alias("a_last"),
        F.min(F.when(b, F.col("rk"))).alias("b_row"),
        F.max(F.when(a, F.col("rk"))).alias("a_row"),
    )
    v = F.col("value")
    in_b, in_a = F.col("b_first").isNotNull(), F.col("a_first").isNotNull()
    # At the earliest time t0, a value of B is also in A exactly when its first
    # after-occurrence is its first before-occurrence (both t0); likewise at t1.
    open_candidate = in_b & ~F.col("a_first").eqNullSafe(F.col("b_first"))
    close_candidate = in_a & ~F.col("b_last").eqNullSafe(F.col("a_last"))
    per_group = per_value.groupBy(*group).agg(
        F.min(F.when(in_b & ~in_a, v)).alias("open_all"),
        F.max(F.when(in_a & ~in_b, v)).alias("close_all"),
        F.min("b_first").alias("t0"),
        F.max("a_last").alias("t1"),
        F.min(F.when(open_candidate, F.struct(F.col("b_first").alias("t"), v))).alias("open_at"),
        F.max(F.when(close_candidate, F.struct(F.col("a_last").alias("t"), v))).alias("close_at"),
        F.min(F.when(in_b, F.struct(F.col("b_row").alias("r"), v))).alias("first_row"),
        F.max(F.when(in_a, F.struct(F.col("a_row").alias("r"), v))).alias("last_row"),
    )
    opening_first = F.when(F.col("open_at.t") == F.col("t0"), F.col("open_at.value"))
    closing_last = F.when(F.col("close_at.t") == F.col("t1"), F.col("close_at.value"))
    return per_group.select(
        *group,
        F.coalesce("open_all", opening_first, F.col("first_row.value")).alias("opening"),
        F.coalesce("close_all", closing_last, F.col("last_row.value")).alias("closing"),
    )
