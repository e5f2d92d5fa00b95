"""Weekly product trends: top products, KPIs, search-interest trends, recent
news and community posts, brought together in one brief per product.

The weekly product export, search interest, news and posts are landed tables, so
per-product lookups are joins and per-keyword ranks.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.functions.dates import as_date
from shopflow.sources.tables import Tables

# Weights of the weekly score: visitors and buyers.
VISITOR_WEIGHT, BUYER_WEIGHT = 0.4, 0.6
TOP_N = 5
GMV_UNIT = 10_000  # GMV is reported in units of ten thousand won
TREND_THRESHOLD = 5.0  # percent change beyond which a trend is UP or DOWN

# Search-keyword clean-up of a product name, applied in order (case-insensitive,
# Unicode white space): a one-letter version marker such as " A ver.", then a
# version, type or edition marker, then brackets.
KEYWORD_MARKER = r"(?iU)\s+[A-Za-z]\s*(ver|type|edition)\.?"
KEYWORD_VERSION = r"(?iU)\s+(ver|version|type|edition)\.?\s*[A-Za-z]?"
KEYWORD_BRACKETS = r"[()\[\]{}]"
KEYWORD_WORDS = 3
_EDGE_SPACE = r"(?U)^\s+|\s+$"
_TAG = r"<[^>]+>"


def strip_text(c: Column) -> Column:
    """Trim Unicode white space at both ends."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def core_keyword(name: Column) -> Column:
    """Search keyword of a product name: markers and brackets removed, at most
    three words."""
    s = F.regexp_replace(name, KEYWORD_MARKER, "")
    s = F.regexp_replace(s, KEYWORD_VERSION, "")
    s = strip_text(F.regexp_replace(s, KEYWORD_BRACKETS, ""))
    words = F.split(s, r"(?U)\s+")
    return F.when(F.size(words) > KEYWORD_WORDS,
                  F.array_join(F.slice(words, 1, KEYWORD_WORDS), " ")).otherwise(s)


def core_keywords(sku: DataFrame) -> DataFrame:
    """The search keyword of every SKU name."""
    return sku.select(F.col("id").alias("sku_id"), "name", core_keyword(F.col("name")).alias("keyword"))


def top_products_weighted(products: DataFrame, n: int = TOP_N, visitor_weight: float = VISITOR_WEIGHT,
                          buyer_weight: float = BUYER_WEIGHT) -> DataFrame:
    """Top ``n`` by ``visitor_weight·visitors + buyer_weight·buyers``, names
    trimmed and GMV truncated; ties go to the lower product name."""
    score = F.lit(visitor_weight) * F.coalesce("visitor_cnt", F.lit(0)) + F.lit(buyer_weight) * F.col("buyer_cnt")
    named = products.select(
        strip_text(F.col("product_name")).alias("product_name"), strip_text(F.col("artist_name")).alias("artist_name"),
        "visitor_cnt", "buyer_cnt", "order_cnt", F.col("gmv").cast("double").cast("bigint").alias("gmv"),
        score.alias("score"))
    # Ties go to the lower name, then the other shown columns, so equal rows are interchangeable.
    order = [F.col("score").desc(), *[F.col(c).asc_nulls_last() for c in named.columns if c != "score"]]
    rank = F.row_number().over(Window.orderBy(*order))
    return named.withColumn("rank", rank).where(F.col("rank") <= n).select("rank", *named.columns)


def product_kpis(products: DataFrame) -> DataFrame:
    """Conversion percent to one decimal (0 without visitors) and GMV floored
    to units of ten thousand."""
    conv = F.when(F.col("visitor_cnt") > 0, F.bround(
        F.col("buyer_cnt").cast("decimal(20,0)") * 100 / F.col("visitor_cnt").cast("decimal(20,0)"), 1
    ).cast("double")).otherwise(F.lit(0.0))
    return products.select("*", conv.alias("conversion_pct"),
                           F.floor(F.col("gmv") / F.lit(GMV_UNIT)).cast("bigint").alias("gmv_10k"))


def _window_avg(start: date, end: date) -> Column:
    inside = F.col("day").between(F.lit(start), F.lit(end))
    return F.coalesce(F.bround(F.avg(F.when(inside, F.col("ratio"))), 1), F.lit(0.0))


def week_over_week(trend: DataFrame, start: date | str, end: date | str) -> DataFrame:
    """Per keyword: mean interest in ``[start, end]`` and seven days earlier,
    each rounded to one decimal, percent change and direction. One pass."""
    s, e = as_date(start), as_date(end)
    week = timedelta(days=7)
    per = trend.groupBy("keyword").agg(_window_avg(s, e).alias("this_avg"), _window_avg(s - week, e - week)
                                       .alias("prev_avg"))
    change = F.when(F.col("prev_avg") != 0, F.bround(
        (F.col("this_avg") - F.col("prev_avg")) / F.col("prev_avg") * 100, 1)).otherwise(F.lit(0.0))
    direction = (F.when(F.col("change_pct") > TREND_THRESHOLD, "UP")
                 .when(F.col("change_pct") < -TREND_THRESHOLD, "DOWN").otherwise("FLAT"))
    return per.withColumn("change_pct", change).withColumn("direction", direction)


def dual_trend(products: DataFrame, trend: DataFrame, start: date | str, end: date | str) -> DataFrame:
    """Week-over-week interest for each product's core keyword and its artist."""
    measures = ("this_avg", "prev_avg", "change_pct", "direction")
    found = week_over_week(trend, start, end)
    keyed = products.withColumn("keyword", core_keyword(F.col("product_name")))
    for key, prefix in (("keyword", "product"), ("artist_name", "artist")):
        side = found.select(F.col("keyword").alias(key), *[F.col(m).alias(f"{prefix}_{m}") for m in measures])
        keyed = keyed.join(side, key, "left")
    return keyed.select(*products.columns, "keyword", *[f"{p}_{m}" for p in ("product", "artist") for m in measures])


def clean_text(c: Column) -> Column:
    """Markup removed, ``&quot;`` then ``&amp;`` decoded, trimmed."""
    s = F.regexp_replace(c, _TAG, "")
    return strip_text(F.replace(F.replace(s, F.lit("&quot;"), F.lit('"')), F.lit("&amp;"), F.lit("&")))


def mail_date(text: Column) -> Column:
    """Date of a mail-style stamp such as ``Mon, 14 Apr 2026 10:23:00 +0900``;
    null when it does not parse."""
    return F.to_date(F.try_to_timestamp(F.substring(text, 6, 11), F.lit("dd MMM yyyy")))


def clean_articles(news: DataFrame) -> DataFrame:
    """News search results with markup removed, the original link preferred
    and a parsed publication day."""
    return news.select(
        "id", "keyword", clean_text(F.coalesce("title", F.lit(""))).alias("title"),
        clean_text(F.coalesce("description", F.lit(""))).alias("description"),
        F.coalesce(F.nullif("originallink", F.lit("")), F.coalesce("link", F.lit(""))).alias("link"),
        mail_date(F.col("pub_date")).alias("pub_date"))


def recent_news(articles: DataFrame, start: date | str, end: date | str, n: int = TOP_N) -> DataFrame:
    """Each keyword's newest ``n`` articles in range; if it has none there, its
    newest ``n`` of all. Equal days go by id. One rank serves both cases: articles
    in range come first, and others only count where no such article leads."""
    inside = F.coalesce(F.col("pub_date").between(F.lit(as_date(start)), F.lit(as_date(end))), F.lit(False))
    newest = Window.partitionBy("keyword").orderBy(F.desc("in_range"), F.desc_nulls_last("pub_date"), "id")
    top = articles.withColumn("in_range", inside).withColumn("rank", F.row_number().over(newest)).where(F.col("rank") <= n)
    leading = F.max("in_range").over(Window.partitionBy("keyword"))
    return top.withColumn("leading", leading).where("in_range or not leading").select(
        "keyword", "rank", "title", "description", "link", "pub_date", "in_range")


def recent_posts(posts: DataFrame, n: int = TOP_N) -> DataFrame:
    """Each keyword's newest ``n`` community posts, titles cleaned. Days are read
    from ``20260103`` and mail-style stamps; posts with other stamps come last and
    show the stamp's first eight characters, or nothing if it is shorter."""
    stamp = F.coalesce("post_date", F.lit(""))
    day = F.coalesce(F.try_to_date(stamp, "yyyyMMdd"), mail_date(stamp))
    shown = F.coalesce(F.date_format(day, "yyyy-MM-dd"), F.when(F.length(stamp) >= 8, F.substring(stamp, 1, 8)), F.lit(""))
    newest = Window.partitionBy("keyword").orderBy(F.desc_nulls_last("day"), "id")
    return posts.withColumn("day", day).withColumn("rank", F.row_number().over(newest)).where(F.col("rank") <= n).select(
        "keyword", "rank", clean_text(F.coalesce("title", F.lit(""))).alias("title"), F.coalesce("link", F.lit("")).alias("link"),
        F.coalesce("club_name", F.lit("")).alias("club"), shown.alias("date"))


def normalised_series(trend: DataFrame, start: date | str, end: date | str) -> DataFrame:
    """Per keyword, the in-range series scaled to unit width and height:
    ``x = index / max(count - 1, 1)``, ``y`` min-max scaled (range 1 when flat)."""
    inside = trend.where(F.col("day").between(F.lit(as_date(start)), F.lit(as_date(end))))
    by_kw = Window.partitionBy("keyword")
    idx = F.row_number().over(by_kw.orderBy("day")) - 1
    lo, hi = F.min("ratio").over(by_kw), F.max("ratio").over(by_kw)
    span = F.when(hi - lo == 0, F.lit(1.0)).otherwise(hi - lo)
    width = F.greatest(F.count(F.lit(1)).over(by_kw) - 1, F.lit(1))
    return inside.select("keyword", "day", "ratio", (idx / width).alias("x"),
                         ((F.col("ratio") - lo) / span).alias("y"))


def weekly_brief(top: DataFrame, trend: DataFrame, articles: DataFrame, posts: DataFrame,
                 start: date | str, end: date | str, n: int = TOP_N) -> DataFrame:
    """One ranked row per top product: KPIs, product and artist trends, and
    the product's recent news and posts as ordered arrays, empty if there are none."""
    brief = dual_trend(product_kpis(top), trend, start, end)
    wanted = brief.select("keyword").distinct()
    found = {"news": recent_news(articles.join(wanted, "keyword", "left_semi"), start, end, n),
             "posts": recent_posts(posts.join(wanted, "keyword", "left_semi"), n)}
    for name, rows in found.items():
        listed = F.array_sort(F.collect_list(F.struct(*[c for c in rows.columns if c != "keyword"])))
        brief = brief.join(rows.groupBy("keyword").agg(listed.alias(name)), "keyword", "left")
        brief = brief.withColumn(name, F.coalesce(name, F.array().cast(brief.schema[name].dataType)))
    return brief.orderBy("rank")


def newest_export(t: Tables) -> tuple[DataFrame, date]:
    """The newest weekly product export and the Monday its week starts on."""
    exports = t.records("weekly_product")
    week = exports.agg(F.max("week_start")).first()[0] or date(1970, 1, 5)  # without exports any week is empty
    return exports.where(F.col("week_start") == F.lit(week)).select(
        "product_name", "artist_name", "visitor_cnt", "buyer_cnt", "order_cnt", "gmv"), week


# ---------------------------------------------------------------- jobs


def _week(t: Tables) -> tuple[date, date]:
    """First and last day of the newest exported week."""
    start = newest_export(t)[1]
    return start, start + timedelta(days=6)


def run_core_keywords(spark: SparkSession, base_dir: str) -> DataFrame:
    return core_keywords(Tables(spark, base_dir).sku)


def run_top_products_weighted(spark: SparkSession, base_dir: str, n: int = TOP_N) -> DataFrame:
    return top_products_weighted(newest_export(Tables(spark, base_dir))[0], int(n))


def run_product_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """KPIs of every product in every weekly export."""
    return product_kpis(Tables(spark, base_dir).records("weekly_product").select(
        "week_start", "product_name", "artist_name", "visitor_cnt", "buyer_cnt", "order_cnt", "gmv"))


def run_week_over_week(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return week_over_week(t.records("search_trend"), *_week(t))


def run_dual_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return dual_trend(top_products_weighted(newest_export(t)[0]), t.records("search_trend"), *_week(t))


def run_clean_articles(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_articles(Tables(spark, base_dir).records("news"))


def run_recent_news(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return recent_news(clean_articles(t.records("news")), *_week(t))


def run_recent_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    return recent_posts(Tables(spark, base_dir).records("posts"))


def run_normalised_series(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return normalised_series(t.records("search_trend"), *_week(t))


def run_weekly_product_brief(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return weekly_brief(top_products_weighted(newest_export(t)[0]), t.records("search_trend"),
                        clean_articles(t.records("news")), t.records("posts"), *_week(t))


# ---------------------------------------------------------------- reference SQL (DuckDB)
# White space as the Unicode White_Space property, spelled out for RE2.
_WS = r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

CORE_KEYWORDS_SQL = r"""
WITH s1 AS (
  SELECT id, name,
    regexp_replace(regexp_replace(name, '(?i)WS+[A-Za-z]WS*(ver|type|edition)\.?', '', 'g'),
                   '(?i)WS+(ver|version|type|edition)\.?WS*[A-Za-z]?', '', 'g') AS s
  FROM sku
),
s2 AS (
  SELECT id, name, regexp_replace(regexp_replace(s, '[()\[\]{{}}]', '', 'g'), '^WS+|WS+$', '', 'g') AS s FROM s1
)
SELECT id AS sku_id, name,
  CASE WHEN len(regexp_split_to_array(s, 'WS+')) > 3
       THEN array_to_string(regexp_split_to_array(s, 'WS+')[1:3], ' ') ELSE s END AS keyword
FROM s2
""".replace("WS", _WS.replace("{", "{{").replace("}", "}}"))
