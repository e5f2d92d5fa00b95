"""Range extract writer: manifest, failure isolation, resume, and replacing a
single table."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from shopflow.plans.subset import RangeExtract, bom_extract_refresh, stock_sample_extract, subset_row_counts
from shopflow.sources.sinks import write_table_set
from shopflow.sources.tables import Tables

WEEK = ("2026-03-23", "2026-03-29")


def _listing(folder):
    return sorted(f for f in os.listdir(folder) if not f.startswith("."))


def test_manifest_counts_match_the_subsets(spark, sf_dir):
    ex = RangeExtract(Tables(spark, sf_dir), *WEEK)
    out = tempfile.mkdtemp(prefix="extract-")
    manifest = {r.table_name: (r.row_count, r.error) for r in stock_sample_extract(ex, out).collect()}
    assert len(manifest) == 12
    for name, build in ex.tables().items():
        assert manifest[name] == (build().count(), None), name
        assert os.path.exists(os.path.join(out, name, "_SUCCESS"))


def test_failed_table_is_reported_and_rerun_resumes(spark, sf_dir):
    ex = RangeExtract(Tables(spark, sf_dir), *WEEK)
    out = tempfile.mkdtemp(prefix="extract-")
    builders = ex.tables()

    def broken():
        return builders["stock"]().withColumn("x", F.raise_error(F.lit("disk gone")))

    first = dict(builders, stock=broken)
    m1 = {r.table_name: (r.row_count, r.error) for r in write_table_set(spark, first, out).collect()}
    assert m1["stock"][0] is None and "disk gone" in m1["stock"][1]
    assert all(err is None for name, (_, err) in m1.items() if name != "stock")
    assert not os.path.exists(os.path.join(out, "stock"))
    before = {n: _listing(os.path.join(out, n)) for n in builders if n != "stock"}

    m2 = {r.table_name: (r.row_count, r.error) for r in write_table_set(spark, builders, out).collect()}
    assert all(err is None for _, err in m2.values())
    assert m2["stock"][0] == builders["stock"]().count()
    # Complete tables were skipped, not rewritten.
    assert before == {n: _listing(os.path.join(out, n)) for n in before}
    clean = tempfile.mkdtemp(prefix="extract-")
    m3 = {r.table_name: (r.row_count, r.error) for r in stock_sample_extract(ex, clean).collect()}
    assert m2 == m3


def test_refresh_replaces_only_the_bom_table(spark, sf_dir):
    ex = RangeExtract(Tables(spark, sf_dir), *WEEK)
    out = tempfile.mkdtemp(prefix="extract-")
    stock_sample_extract(ex, out)
    before = {n: _listing(os.path.join(out, n)) for n in ex.tables() if n != "bundled_sku"}
    wider = RangeExtract(Tables(spark, sf_dir), "2026-03-01", "2026-03-31")
    refreshed = bom_extract_refresh(wider, out)
    assert refreshed.count() == wider.bundled_sku().count()
    assert spark.read.parquet(os.path.join(out, "bundled_sku")).count() == wider.bundled_sku().count()
    assert before == {n: _listing(os.path.join(out, n)) for n in before}


def test_a_partly_copied_table_is_written_anew(spark, sf_dir):
    ex = RangeExtract(Tables(spark, sf_dir), *WEEK)
    out = tempfile.mkdtemp(prefix="extract-")
    ex.deliveries().limit(1).write.parquet(f"{out}/delivery")  # under its final name, but without a completion marker
    manifest = {r.table_name: r.row_count for r in stock_sample_extract(ex, out).collect()}
    assert manifest["delivery"] == ex.deliveries().count() == spark.read.parquet(f"{out}/delivery").count() > 1


def test_row_counts_use_the_stricter_sku_rule_and_isolate_failures(spark, sf_dir):
    ex = RangeExtract(Tables(spark, sf_dir), *WEEK)
    counts = {r.table_name: (r.row_count, r.error) for r in subset_row_counts(ex, "2025-01-01").collect()}
    assert counts["stock_usage"] == (ex.stock_usage().count(), None)
    assert counts["sku"][0] == ex.strict_skus("2025-01-01").count() <= ex.skus().count()
    missing = RangeExtract(Tables(spark, os.path.join(sf_dir, "no-such-folder")), *WEEK)
    bad = {r.table_name: (r.row_count, r.error) for r in subset_row_counts(missing).collect()}
    assert len(bad) == 12 and all(c is None and e for c, e in bad.values())


def test_manifests_match_sql(spark, duck_cache, sf_dir):
    from shopflow.plans import subset
    from shopflow.plans.sqltext import render_sql
    from tests.rows import assert_same_rows

    week = {"start": WEEK[0], "end": WEEK[1]}
    ex = RangeExtract(Tables(spark, sf_dir), *WEEK)
    rel = duck_cache(sf_dir).execute(render_sql(subset.STOCK_SAMPLE_EXTRACT_SQL, **week))
    assert_same_rows(stock_sample_extract(ex, tempfile.mkdtemp(prefix="extract-")), rel.fetchall(),
                     [d[0] for d in rel.description])
    rel = duck_cache(sf_dir).execute(render_sql(subset.SUBSET_ROW_COUNTS_SQL, sku_start="2025-12-01", **week))
    assert_same_rows(subset_row_counts(ex, "2025-12-01"), rel.fetchall(), [d[0] for d in rel.description])
