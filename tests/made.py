"""Tables with a few made-up rows for tests that work a result out by hand."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime

from pyspark.sql import SparkSession

from shopflow.sources.schemas import RECORD_TABLES
from shopflow.sources.tables import Tables


def made_tables(spark: SparkSession, like: str, **rows: list[dict]) -> Tables:
    """Tables of the given rows, all others empty. Names are tables or kinds of
    records; columns that a row leaves out are null. ``like`` is a folder whose
    tables have the columns."""
    real, made = Tables(spark, like), defaultdict(list)
    for name, given in rows.items():
        made[RECORD_TABLES.get(name, name)] += [{"kind": name, **r} if name in RECORD_TABLES else r for r in given]
    t = real
    for name in {"order_header", "order_bundle", "order_line", *RECORD_TABLES.values(), *made}:
        schema = real[name].schema
        t = t.with_table(name, spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in made[name]], schema))
    return t


def at(text: str) -> datetime:
    """A UTC time of ``MM-DD hh:mm`` in 2026."""
    return datetime.strptime(f"2026-{text}", "%Y-%m-%d %H:%M")
