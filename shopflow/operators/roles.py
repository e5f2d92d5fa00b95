"""Bill-of-materials roles from the edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARENT, COMPONENT, SINGLE = "BOM_PARENT", "BOM_COMPONENT", "SINGLE"


def edge_roles(bundled_sku: DataFrame) -> DataFrame:
    """``sku_id, role`` for every SKU on an edge: parent wins over component.

    One aggregation over the edges, which are small next to the facts that
    join it.
    """
    ends = bundled_sku.select(F.col("sku_id"), F.lit(2).alias("r")).unionByName(
        bundled_sku.select(F.col("bundled_sku_id").alias("sku_id"), F.lit(1).alias("r"))
    )
    return ends.groupBy("sku_id").agg(F.max("r").alias("r")).select(
        "sku_id", F.when(F.col("r") == 2, F.lit(PARENT)).otherwise(F.lit(COMPONENT)).alias("role")
    )


def components(bundled_sku: DataFrame) -> DataFrame:
    """Distinct component SKU ids, as ``sku_id``."""
    return bundled_sku.select(F.col("bundled_sku_id").alias("sku_id")).distinct()
