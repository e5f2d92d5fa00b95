"""Spark session settings the pipelines are designed for.

* Adaptive execution re-plans joins at runtime: a dimension becomes a
  broadcast only once its materialised size is below the broadcast threshold
  (the size check), otherwise the join stays a sort-merge join; skewed
  partitions of a join are split; small shuffle partitions are coalesced.
* Shuffle partitions start high and AQE coalesces them towards the advisory
  size, so one setting serves small and very large inputs.
* Streaming state lives in RocksDB, off the JVM heap, partitioned by key.
* Timestamps are zone-less and every business-day rule converts explicitly,
  so the session time zone does not change any result.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app: str = "shopflow", master: str | None = None, shuffle_partitions: int | None = None,
                  **overrides: str) -> SparkSession:
    """A session with the recommended settings; ``overrides`` win."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update({k.replace("__", "."): v for k, v in overrides.items()})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
