"""The movement log stored in buckets by SKU.

Every ledger sums movements per SKU. Read from files in any order, the log is shuffled
for each of them. Stored in buckets it is shuffled once, when it is written: removing
replayed rows, sums per SKU and day, and joins by SKU then happen where the rows lie.
"""

from __future__ import annotations

from shopflow.operators.dedup import distinct_ids
from shopflow.sources.tables import Tables

BUCKETS = 512


def store_movement_log(t: Tables, table_name: str, buckets: int = BUCKETS) -> Tables:
    """Write the log without replayed rows as a catalogue table in ``buckets`` by ``sku_id``,
    one file each, and return the tables with the stored log in its place. Choose so many
    buckets that each fits one task; a very busy SKU is a bucket of its own size."""
    log = distinct_ids(t.stock_usage, t.stock_usage.columns)
    (log.repartition(buckets, "sku_id").write.bucketBy(buckets, "sku_id").sortBy("sku_id").format("parquet").saveAsTable(table_name))
    return with_movement_log(t, table_name)


def with_movement_log(t: Tables, table_name: str) -> Tables:
    """The tables with a log that ``store_movement_log`` stored before."""
    return t.with_table("stock_usage", t.spark.table(table_name))
