"""Business-day arithmetic.

Timestamps are stored as ``timestamp_ntz`` values that hold UTC. Business days
are calendar days in a local zone (Seoul by default). Range filters are written
as half-open UTC ranges on the raw column, so Parquet can skip row groups and
the result does not depend on the session time zone.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

# Business days of the shop are Seoul calendar days.
DEFAULT_TZ = "Asia/Seoul"


def as_date(value: date | str | None) -> date | None:
    """Accept a ``date`` or ``yyyy-MM-dd`` text; ``None`` stays ``None``."""
    if value is None or isinstance(value, date):
        return value
    return date.fromisoformat(str(value))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz_literal(moment: datetime) -> Column:
    """A ``timestamp_ntz`` literal that Catalyst folds and Parquet can push down."""
    return F.lit(moment.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def utc_start_of(day: date | str, tz: str = DEFAULT_TZ) -> datetime:
    """UTC wall-clock moment at which local ``day`` begins in ``tz``."""
    local = datetime.combine(as_date(day), time.min, tzinfo=ZoneInfo(tz))
    return local.astimezone(ZoneInfo("UTC")).replace(tzinfo=None)


def local_day(ts: Column | str, tz: str = DEFAULT_TZ) -> Column:
    """Local calendar date of a zone-less UTC timestamp."""
    return F.to_date(F.convert_timezone(F.lit("UTC"), F.lit(tz), _col(ts)))


def in_local_days(
    ts: Column | str,
    start: date | str | None,
    end: date | str | None,
    tz: str = DEFAULT_TZ,
) -> Column:
    """True when the local day of ``ts`` lies in ``[start, end]``.

    A ``None`` bound is open. Rows without a timestamp have no day and never
    match. The predicate compares the raw column with UTC bounds, which keeps it
    pushable into the scan.
    """
    c = _col(ts)
    cond = c.isNotNull()
    if start is not None:
        cond = cond & (c >= ntz_literal(utc_start_of(start, tz)))
    if end is not None:
        cond = cond & (c < ntz_literal(utc_start_of(as_date(end) + timedelta(days=1), tz)))
    return cond


def yyyymmdd(day: date | str) -> str:
    """``log_date`` partition text of a day."""
    return as_date(day).strftime("%Y%m%d")


def log_date_window(start: date | str | None, end: date | str | None, pad_days: int = 1) -> Column | None:
    """Partition filter ``log_date`` in ``[start - pad, end + pad]`` as text bounds."""
    cond = None
    if start is not None:
        cond = F.col("log_date") >= F.lit(yyyymmdd(as_date(start) - timedelta(days=pad_days)))
    if end is not None:
        hi = F.col("log_date") <= F.lit(yyyymmdd(as_date(end) + timedelta(days=pad_days)))
        cond = hi if cond is None else cond & hi
    return cond


def log_day(log_date: Column | str = "log_date") -> Column:
    """The ``yyyyMMdd`` load partition as a date (null when malformed)."""
    return F.try_to_date(_col(log_date), "yyyyMMdd")
