"""Catalogue views: live SKUs, their partner, and BOM roles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators.roles import SINGLE, edge_roles
from shopflow.sources.tables import Tables


def live(df: DataFrame) -> DataFrame:
    """Rows not soft-deleted."""
    return df.where(F.col("deleted_at").isNull())


def sku_master(sku: DataFrame, sku_group: DataFrame) -> DataFrame:
    """Live SKUs whose SKU group is live, with the group's business partner.

    SKU groups are a small fixed table, so the join is a broadcast once the
    runtime size is known; names and codes pass through unchanged.
    """
    groups = live(sku_group).select(F.col("id").alias("sku_group_id"), "biz_partner_id")
    return live(sku).join(groups, "sku_group_id").select(
        F.col("id").alias("sku_id"),
        F.col("name").alias("sku_nm"),
        "sku_code",
        "barcode",
        "composition_type",
        "biz_partner_id",
    )


def live_sku_with_partner(sku: DataFrame, sku_group: DataFrame) -> DataFrame:
    """Every live SKU; ``biz_partner_id`` is null unless its group is live."""
    groups = live(sku_group).select(F.col("id").alias("sku_group_id"), "biz_partner_id")
    return live(sku).join(groups, "sku_group_id", "left").select(
        F.col("id").alias("sku_id"),
        F.col("name").alias("sku_nm"),
        "sku_code",
        "barcode",
        "composition_type",
        "price_amount",
        "biz_partner_id",
    )


def bom_roles(sku: DataFrame, bundled_sku: DataFrame) -> DataFrame:
    """Every SKU row, deleted ones included, as BOM parent, component or single.

    A SKU that is both parent and component is a parent.
    """
    return (
        sku.select(F.col("id").alias("sku_id"))
        .join(edge_roles(bundled_sku), "sku_id", "left")
        .select("sku_id", F.coalesce("role", F.lit(SINGLE)).alias("bom_type"))
    )


def run_sku_master(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return sku_master(t.sku, t.sku_group)


def run_bom_roles(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return bom_roles(t.sku, t.bundled_sku)


SKU_MASTER_SQL = """
SELECT s.id AS sku_id, s.name AS sku_nm, s.sku_code, s.barcode, s.composition_type, g.biz_partner_id
FROM sku s JOIN sku_group g ON g.id = s.sku_group_id
WHERE s.deleted_at IS NULL AND g.deleted_at IS NULL
"""

BOM_ROLES_SQL = """
SELECT s.id AS sku_id,
       CASE WHEN s.id IN (SELECT sku_id FROM bundled_sku) THEN 'BOM_PARENT'
            WHEN s.id IN (SELECT bundled_sku_id FROM bundled_sku) THEN 'BOM_COMPONENT'
            ELSE 'SINGLE' END AS bom_type
FROM sku s
"""
