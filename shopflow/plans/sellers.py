"""Products, their sellers and projects, and the coupons used on them."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.dates import DEFAULT_TZ, in_local_days, local_day, log_date_window
from shopflow.sources.tables import Tables

DayBound = date | str | None

# Name fragments that mark test artists and malls (compared in lower case).
TEST_MARKERS = ("test", "테스트")
# Only ordinary products are sold by the line; memberships and the like are not.
SOLD_TYPE = "GENERAL"
PRODUCT_COLUMNS = ("product_id", "product_name", "product_type", "partner_id", "partner_name", "artist_id", "artist_name",
                   "mall_name", "project_id", "project_name", "business_model")
# Coupon types and the short codes that reports use for them.
DISCOUNT_TYPES = {"FIXED_AMOUNT_DISCOUNT": "AMOUNT", "FIXED_RATE_DISCOUNT": "RATE"}
COUPON_SCOPES = {"PRODUCT_COUPON": "PRODUCT", "CHECKOUT_COUPON": "CHECKOUT"}


def text_in(entries: Column, lang: str) -> Column:
    """The text of the first entry of ``lang`` in an array of ``type`` and ``text``; null if there is none."""
    return F.get(F.filter(entries, lambda e: e["type"] == lang), F.lit(0))["text"]


def is_test_name(name: Column) -> Column:
    lowered = F.lower(name)
    return F.coalesce(F.greatest(*[lowered.contains(m) for m in TEST_MARKERS]), F.lit(False))


def partner_names(t: Tables, lang: str) -> DataFrame:
    """Each partner's display name: that of its oldest live production mall with a name in ``lang``."""
    entries = F.transform("i18n", lambda e: F.from_json(e, "type string, text string"))
    malls = t.records("mall").where("deleted_at is null and profile = 'prod'").select(
        F.col("biz_partner_id").alias("partner_id"), "id", text_in(entries, lang).alias("name"))
    return malls.where("name is not null").groupBy("partner_id").agg(F.min_by("name", "id").alias("partner_name"))


def artist_partners(t: Tables, lang: str = "EN") -> DataFrame:
    """Live artists with their partner and its display name in ``lang``."""
    artists = t.records("artist").where("deleted_at is null").select(
        "artist_name", F.col("biz_partner_id").alias("partner_id")).distinct()
    return artists.join(partner_names(t, lang), "partner_id", "left").select("artist_name", "partner_id", "partner_name")


def project_contracts(t: Tables) -> DataFrame:
    """One row per contract of a project's sub-projects, with its business model.
    Sub-projects without a contract give none."""
    parts = t.records("contract_project").select(
        F.col("id").alias("project_id"), F.col("name").alias("project_name"), F.col("biz_partner_id").alias("partner_id"),
        F.explode("subprojects").alias("part"))
    contract = F.from_json("part", "contractId long")["contractId"].alias("contract_id")
    projects = parts.select("project_id", "project_name", "partner_id", contract).where("contract_id is not null").distinct()
    models = t.records("contract").select(F.col("id").alias("contract_id"), F.col("business_model_type").alias("business_model"))
    return projects.join(models, "contract_id", "left").select(
        "project_id", "project_name", "partner_id", "contract_id", "business_model")


def product_dim(t: Tables, start: DayBound = None, end: DayBound = None, tz: str = DEFAULT_TZ,
                lang: str = "EN") -> DataFrame:
    """Ordinary products by the business day they were created on, with seller,
    project and business model; those of test artists and malls are left out. A
    project with several contracts shows the model of its first one."""
    bounds = log_date_window(start, end, 3)
    products = t.records("order_product").where(
        in_local_days("created_at", start, end, tz) & (F.upper("product_type") == SOLD_TYPE)
        & ~is_test_name(F.col("artist_name")) & ~is_test_name(F.col("mall_name")))
    products = products if bounds is None else products.where(bounds)
    names = t.records("contract_project").select(F.col("id").alias("project_id"), F.col("name").alias("project_name"))
    models = project_contracts(t).groupBy("project_id").agg(F.min_by("business_model", "contract_id").alias("business_model"))
    return (products.withColumn("partner_id", F.col("biz_partner_id")).join(partner_names(t, lang), "partner_id", "left")
            .join(names, "project_id", "left").join(models, "project_id", "left")
            .select(local_day("created_at", tz).alias("created_dt"), F.col("id").alias("order_product_id"), *PRODUCT_COLUMNS))


def line_coupons(t: Tables, lang: str = "KO") -> DataFrame:
    """The coupon discount of each order line: type, scope, amounts in whole
    units and the coupon's name in ``lang``, null if it has none."""
    entries = F.from_json(F.get_json_object("i18n", "$.results[0].lang"), "array<struct<type: string, text: string>>")

    def code(column: str, codes: dict[str, str]) -> Column:
        return F.element_at(F.create_map(*[F.lit(x) for pair in codes.items() for x in pair]), F.col(column))

    amounts = {"base_currency_applied_discount_amount": "discount_krw_amount", "discount_amount": "coupon_amount",
               "discount_rate": "coupon_rate", "max_discount_amount": "max_discount_amount",
               "min_applicable_price": "min_applicable_price"}
    return t.records("order_coupon_discount").select(
        F.col("id").alias("order_line_id"), "coupon_policy_id", code("benefit_type", DISCOUNT_TYPES).alias("discount_type"),
        code("coupon_type", COUPON_SCOPES).alias("coupon_scope"),
        *[F.round(source).alias(name) for source, name in amounts.items()], text_in(entries, lang).alias("coupon_name"))


# ---------------------------------------------------------------- jobs


def run_artist_partners(spark: SparkSession, base_dir: str, lang: str = "EN") -> DataFrame:
    return artist_partners(Tables(spark, base_dir), lang)


def run_project_contracts(spark: SparkSession, base_dir: str) -> DataFrame:
    return project_contracts(Tables(spark, base_dir))


def run_product_dim(spark: SparkSession, base_dir: str, start: DayBound = None, end: DayBound = None) -> DataFrame:
    return product_dim(Tables(spark, base_dir), start, end)


def run_line_coupons(spark: SparkSession, base_dir: str, lang: str = "KO") -> DataFrame:
    return line_coupons(Tables(spark, base_dir), lang)
