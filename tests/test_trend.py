"""Weekly trend functions against brute-force Python on small made-up inputs,
plus keyword extraction against its SQL statement."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from shopflow.plans import trend
from shopflow.plans.sqltext import render_sql
from shopflow.sources.tables import Tables
from tests.rows import assert_same_rows

D0 = date(2026, 3, 1)


def _series(spark):
    # Made-up search-interest series: a rising keyword, a flat one, a gappy one.
    rows = []
    for i in range(21):
        rows.append(("rising", D0 + timedelta(days=i), float(10 + i)))
        rows.append(("flat", D0 + timedelta(days=i), 50.0))
        if i % 3 == 0:
            rows.append(("gappy", D0 + timedelta(days=i), float(i % 7)))
    rows.append(("late", D0 + timedelta(days=20), 5.0))
    return rows, spark.createDataFrame(rows, "keyword string, day date, ratio double")


def _py_wow(rows, start, end):
    out = {}
    for kw in {r[0] for r in rows}:
        def mean(lo, hi):
            vals = [r[2] for r in rows if r[0] == kw and lo <= r[1] <= hi]
            return round(sum(vals) / len(vals), 1) if vals else 0
        this, prev = mean(start, end), mean(start - timedelta(days=7), end - timedelta(days=7))
        chg = round((this - prev) / prev * 100, 1) if prev else 0
        out[kw] = (this, prev, chg, "UP" if chg > 5 else "DOWN" if chg < -5 else "FLAT")
    return out


@pytest.mark.parametrize("start", [D0 + timedelta(days=14), D0 + timedelta(days=10), D0])
def test_week_over_week_matches_brute_force(spark, start):
    rows, df = _series(spark)
    end = start + timedelta(days=6)
    got = {r.keyword: (r.this_avg, r.prev_avg, r.change_pct, r.direction)
           for r in trend.week_over_week(df, start, end).collect()}
    assert got == _py_wow(rows, start, end)


def test_normalised_series(spark):
    rows, df = _series(spark)
    start, end = D0 + timedelta(days=3), D0 + timedelta(days=12)
    got = {(r.keyword, r.day): (round(r.x, 9), round(r.y, 9))
           for r in trend.normalised_series(df, start, end).collect()}
    want = {}
    for kw in {r[0] for r in rows}:
        pts = sorted((r[1], r[2]) for r in rows if r[0] == kw and start <= r[1] <= end)
        if not pts:
            continue
        lo, hi = min(p[1] for p in pts), max(p[1] for p in pts)
        span = (hi - lo) or 1
        for i, (p, v) in enumerate(pts):
            want[(kw, p)] = (round(i / max(len(pts) - 1, 1), 9), round((v - lo) / span, 9))
    assert got == want


def _articles(spark, rows):
    schema = "id long, keyword string, title string, description string, originallink string, link string, pub_date string"
    return trend.clean_articles(spark.createDataFrame(rows, schema))


def _stamp(day):
    return day.strftime("%a, %d %b %Y 10:00:00 +0900")


def test_clean_articles(spark):
    # Made-up news search results with markup, entities and a broken date.
    got = {r.id: r for r in _articles(spark, [
        (1, "a", "<b>New</b> &quot;album&quot; &amp; tour ", "d1", "https://o.example/1", "https://l.example/1", _stamp(D0)),
        (2, "a", None, None, "", "https://l.example/2", "not a date")]).collect()}
    assert (got[1].title, got[1].link, got[1].pub_date) == ('New "album" & tour', "https://o.example/1", D0)
    assert (got[2].title, got[2].description, got[2].link, got[2].pub_date) == ("", "", "https://l.example/2", None)


def test_recent_news_finds_the_range_behind_many_newer_articles(spark):
    # Made-up daily articles: 40 are newer than the range, "old" has none in it.
    rows = [(i, "busy", f"t{i}", "", None, "l", _stamp(D0 + timedelta(days=i))) for i in range(50)]
    rows += [(100 + i, "old", f"o{i}", "", None, "l", _stamp(D0 - timedelta(days=9 + i))) for i in range(4)]
    got = {}
    for r in sorted(trend.recent_news(_articles(spark, rows), D0, D0 + timedelta(days=6), n=3).collect(), key=lambda r: r.rank):
        got.setdefault((r.keyword, r.in_range), []).append(r.title)
    assert got == {("busy", True): ["t6", "t5", "t4"], ("old", False): ["o0", "o1", "o2"]}


def test_recent_posts_are_the_newest_by_date(spark):
    # Made-up community posts with an 8-character date, a mail stamp and junk.
    rows = [(1, "k", "<i>t1</i>", "l1", "club", "20260301"), (2, "k", "t2", "l2", "club", "Mon, 30 Mar 2026"),
            (3, "k", "t3", "l3", None, "yesterday"), (4, "k", "t4", None, "club", None)]
    df = spark.createDataFrame(rows, "id long, keyword string, title string, link string, club_name string, post_date string")
    got = [(r.rank, r.title, r.date) for r in trend.recent_posts(df, n=4).collect()]
    assert sorted(got) == [(1, "t2", "2026-03-30"), (2, "t1", "2026-03-01"), (3, "t3", "yesterda"), (4, "t4", "")]


PRODUCTS = "product_name string, artist_name string, visitor_cnt long, buyer_cnt long, order_cnt long, gmv double"


def test_top_products_weighted_breaks_ties_by_name(spark):
    # Made-up weekly product export rows.
    rows = [("  B item ", "x", 10, 0, 0, 1.9), ("A item", "y", 10, 0, 0, 2.5), ("C", "z", None, 10, 1, 100.7)]
    got = [(r.rank, r.product_name, r.gmv) for r in trend.top_products_weighted(spark.createDataFrame(rows, PRODUCTS), n=2).collect()]
    assert got == [(1, "C", 100), (2, "A item", 2)]


def test_weekly_brief_by_hand(spark):
    # Made-up week: the product's interest doubles, its artist's falls; one product has nothing landed.
    week = D0 + timedelta(days=7)
    top = trend.top_products_weighted(spark.createDataFrame(
        [("Star Album A ver.", "Ann", 200, 15, 20, 123456.0), ("Mug", "Bob", 10, 1, 1, 9000.0)], PRODUCTS))
    series = [("Star Album", D0, 20.0), ("Star Album", week, 40.0), ("Ann", D0, 50.0), ("Ann", week, 40.0)]
    interest = spark.createDataFrame(series, "keyword string, day date, ratio double")
    news = _articles(spark, [(1, "Star Album", "older", "", None, "l", _stamp(week)),
                             (2, "Star Album", "newer", "", None, "l", _stamp(week + timedelta(days=1)))])
    posts = spark.createDataFrame([(1, "Star Album", "post", "l", "club", "20260309")],
                                  "id long, keyword string, title string, link string, club_name string, post_date string")
    star, mug = trend.weekly_brief(top, interest, news, posts, week, week + timedelta(days=6)).collect()
    assert (star.rank, star.keyword, star.conversion_pct, star.gmv_10k) == (1, "Star Album", 7.5, 12)
    assert (star.product_this_avg, star.product_prev_avg, star.product_change_pct, star.product_direction) == (40.0, 20.0, 100.0, "UP")
    assert (star.artist_change_pct, star.artist_direction) == (-20.0, "DOWN")
    assert [n.title for n in star.news] == ["newer", "older"] and [p.title for p in star.posts] == ["post"]
    assert (mug.rank, mug.product_direction, mug.news, mug.posts) == (2, None, [], [])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_core_keywords_match_sql(spark, duck_cache, sf_dir, odd_dir, folder):
    base = sf_dir if folder == "sf0.01" else odd_dir
    rel = duck_cache(base).execute(render_sql(trend.CORE_KEYWORDS_SQL))
    assert_same_rows(trend.core_keywords(Tables(spark, base).sku), rel.fetchall(), [d[0] for d in rel.description])


def test_core_keyword_examples(spark):
    # Made-up product names.
    names = ["Spring Album A ver.", "Album version 2", "Light (Blue) [Set] {X}", "One Two Three Four",
             " Tee　type B\t"]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = [r[0] for r in df.select(trend.core_keyword(df.name)).collect()]
    assert got == ["Spring Album", "Albumion 2", "Light Blue Set", "One Two Three", "Tee"]
