"""Movement rollups maintained from the movement log read as a stream.

Replayed rows share an id and may arrive in different micro-batches, in any
order, days late. De-duplication is a streaming ``dropDuplicates`` on ``id``:
its state store (RocksDB where configured) is partitioned by id hash across
executors and checkpointed, so a restart neither loses nor double-counts rows
and lookups cost per new row, not per table. No watermark is used, because a
late row must still count in its own day; the aggregation state is one row per
group (day and SKU, or stock), far smaller than the log. The state of seen ids holds every
id ever read, some 50 bytes each on disk: exact replays at any distance need it.

Each micro-batch's changed groups (full current totals, update mode) are
appended to a versioned table; ``current_rows`` reads the latest per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopflow.functions.dates import DEFAULT_TZ, local_day
from shopflow.operators.movements import TYPE_COLUMNS, type_sum_columns
from shopflow.sources.schemas import SCHEMAS
from shopflow.sources.sinks import shared_folder
from shopflow.sources.tables import table_path
from shopflow.sources.versioned import current_rows, write_version

DAILY_KEYS = ("dt", "sku_id")
STOCK_KEYS = ("stock_id",)


def movement_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """The movement log as a stream of Parquet files with the declared schema. A
    batch takes all files that have landed, or at most ``files_per_batch``."""
    reader = spark.readStream.schema(SCHEMAS["stock_usage"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def daily_movement_rollup(stream: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Distinct movements summed per business day and SKU, by type and net."""
    moves = stream.dropDuplicates(["id"]).withColumn("dt", local_day("updated_at", tz))
    return moves.groupBy(*DAILY_KEYS).agg(*type_sum_columns(), F.sum("delta").alias("net_delta"))


def stock_position_rollup(stream: DataFrame) -> DataFrame:
    """Per stock: distinct movements, net change, latest movement time, and
    the after-quantity and SKU of the latest ``(updated_at, id)`` row."""
    order = F.struct("updated_at", "id")
    return stream.dropDuplicates(["id"]).groupBy(*STOCK_KEYS).agg(
        F.max_by("sku_id", order).alias("sku_id"),
        F.count(F.lit(1)).alias("movement_cnt"),
        F.sum("delta").alias("net_delta"),
        F.max("updated_at").alias("last_updated_at"),
        F.max_by("after_quantity", order).alias("last_after_quantity"),
    )


def start_rollup(rollup: DataFrame, out_path: str, checkpoint: str, keys: Sequence[str], available_now: bool = True) -> StreamingQuery:
    """Run a rollup into a versioned table; with ``available_now`` it processes
    what is there and stops, resuming from ``checkpoint`` on the next run."""
    writer = (rollup.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, batch_id: write_version(batch, out_path, batch_id, keys)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _prefer_rocksdb(spark: SparkSession) -> None:
    key = "spark.sql.streaming.stateStore.providerClass"
    if not spark.conf.get(key, None) or spark.conf.get(key).endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


def _source(spark: SparkSession, base_dir: str) -> str:
    """The movement table as a stream source: a folder, or a glob matching a
    single Parquet file (file streams list folders)."""
    path = table_path(base_dir, "stock_usage", spark)
    return path + "*" if path.endswith(".parquet") else path


def maintain_daily_movements(spark: SparkSession, source: str, out_dir: str, tz: str = DEFAULT_TZ,
                             files_per_batch: int | None = None) -> DataFrame:
    """Process the movement files available under ``source`` into
    ``out_dir/daily`` (state in ``out_dir/checkpoint``) and return the table."""
    _prefer_rocksdb(spark)
    rollup = daily_movement_rollup(movement_stream(spark, source, files_per_batch), tz)
    start_rollup(rollup, f"{out_dir}/daily", f"{out_dir}/checkpoint", DAILY_KEYS).awaitTermination()
    return current_rows(spark, f"{out_dir}/daily", DAILY_KEYS).select(*DAILY_KEYS, *TYPE_COLUMNS, "net_delta")


def maintain_stock_positions(spark: SparkSession, source: str, out_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Process the movement files under ``source`` into ``out_dir/stocks``."""
    _prefer_rocksdb(spark)
    rollup = stock_position_rollup(movement_stream(spark, source, files_per_batch))
    start_rollup(rollup, f"{out_dir}/stocks", f"{out_dir}/checkpoint", STOCK_KEYS).awaitTermination()
    return current_rows(spark, f"{out_dir}/stocks", STOCK_KEYS).select(
        "stock_id", "sku_id", "movement_cnt", "net_delta", "last_updated_at", "last_after_quantity")


# ---------------------------------------------------------------- jobs


def run_movement_stream_daily(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    return maintain_daily_movements(spark, _source(spark, base_dir), out_dir or shared_folder(spark, "movement_stream_daily"))


def run_stock_net_change_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    return maintain_stock_positions(spark, _source(spark, base_dir), out_dir or shared_folder(spark, "stock_net_change"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

MOVEMENT_STREAM_DAILY_SQL = """
WITH m AS (SELECT DISTINCT id, sku_id, type, delta, CAST(updated_at + INTERVAL {tz_hours} HOUR AS DATE) AS dt
           FROM stock_usage)
SELECT dt, sku_id,
  CAST(SUM(CASE WHEN type = 'INCOMING_COMPLETED' THEN delta ELSE 0 END) AS BIGINT) AS incoming_qty,
  CAST(SUM(CASE WHEN type = 'ADJUSTMENT_COMPLETED' THEN delta ELSE 0 END) AS BIGINT) AS adjustment_qty,
  CAST(SUM(CASE WHEN type = 'OUTGOING_COMPLETED' THEN delta ELSE 0 END) AS BIGINT) AS out_complete_qty,
  CAST(SUM(CASE WHEN type = 'OUTGOING_REQUESTED' THEN delta ELSE 0 END) AS BIGINT) AS out_request_qty,
  CAST(SUM(CASE WHEN type = 'OUTGOING_CANCELLED' THEN delta ELSE 0 END) AS BIGINT) AS out_cancel_qty,
  CAST(SUM(delta) AS BIGINT) AS net_delta
FROM m GROUP BY dt, sku_id
"""

STOCK_NET_CHANGE_STREAM_SQL = """
WITH m AS (SELECT DISTINCT * FROM stock_usage)
SELECT stock_id, arg_max(sku_id, (updated_at, id)) AS sku_id, COUNT(*) AS movement_cnt,
  CAST(SUM(delta) AS BIGINT) AS net_delta, MAX(updated_at) AS last_updated_at,
  arg_max(after_quantity, (updated_at, id)) AS last_after_quantity
FROM m GROUP BY stock_id
"""
