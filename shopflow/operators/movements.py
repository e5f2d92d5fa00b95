"""Signed movement totals by type."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.functions.dates import DEFAULT_TZ, in_local_days, local_day
from shopflow.operators.dedup import distinct_ids

# Known stock movement types and the ledger column each one sums into.
MOVEMENT_TYPES = (
    ("INCOMING_COMPLETED", "incoming_qty"),
    ("ADJUSTMENT_COMPLETED", "adjustment_qty"),
    ("OUTGOING_COMPLETED", "out_complete_qty"),
    ("OUTGOING_REQUESTED", "out_request_qty"),
    ("OUTGOING_CANCELLED", "out_cancel_qty"),
)
TYPE_COLUMNS = tuple(col for _, col in MOVEMENT_TYPES)


def typed_delta(movement_type: str, value: Column | None = None) -> Column:
    """``value`` (default ``delta``) on rows of one type, else 0."""
    value = F.col("delta") if value is None else value
    return F.when(F.col("type") == F.lit(movement_type), value).otherwise(F.lit(0))


def type_sum_columns(types: Sequence[tuple[str, str]] = MOVEMENT_TYPES) -> list[Column]:
    """Conditional sums, one per type, as one aggregation pass."""
    return [F.sum(typed_delta(t)).alias(name) for t, name in types]


def daily_type_sums(moves: DataFrame, keys: Sequence[str], extra: Sequence[Column] = ()) -> DataFrame:
    """Per group: the five type totals and ``net_delta`` over all rows, unknown
    types included. Partial aggregation runs before the shuffle, so a hot key
    costs one row per map task."""
    return moves.groupBy(*keys).agg(
        *type_sum_columns(),
        F.sum("delta").alias("net_delta"),
        *extra,
    )


def event_order() -> Column:
    """A movement's place in time, then by id, as one number. A struct would order
    the same but makes aggregates sort; a number lets them hash."""
    # A difference of zone-less times is the same in every session time zone.
    seconds = F.expr("cast(updated_at - TIMESTAMP_NTZ '1970-01-01 00:00:00' as decimal(20,6))")
    return (seconds * 1_000_000).cast("decimal(17,0)") * F.lit(10 ** 18).cast("decimal(19,0)") + F.col("id")


def dated_movements(usage: DataFrame, columns: Sequence[str], start=None, end=None,
                    tz: str | None = None, sku_id: int | None = None) -> DataFrame:
    """De-duplicated movements whose business day lies in ``[start, end]``,
    with their day as ``dt``.

    Filters run before the de-duplicating shuffle; copies of one id are
    identical, so this only shrinks the shuffle. The range filter compares the
    raw ``updated_at`` with UTC bounds and is pushed into the scan.
    """
    tz = tz or DEFAULT_TZ
    if sku_id is not None:
        usage = usage.where(F.col("sku_id") == F.lit(sku_id))
    if start is not None or end is not None:
        usage = usage.where(in_local_days("updated_at", start, end, tz))
    cols = list(dict.fromkeys([*columns, "updated_at"]))
    return distinct_ids(usage, cols).withColumn("dt", local_day("updated_at", tz))
