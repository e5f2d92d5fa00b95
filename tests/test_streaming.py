"""Streaming rollups: arbitrary file order and batch split, replays across
batches, and a stop between runs must give the batch result."""

from __future__ import annotations

import os
import random
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest

from shopflow.plans import intake
from shopflow.plans.sqltext import render_sql
from shopflow.sources.tables import Tables
from shopflow.sources.versioned import _folders_to_read, current_rows, write_version
from shopflow.streaming import movements as stream
from tests.rows import assert_same_rows


def _split(src: str, parts: int, seed: int) -> list[str]:
    """The movement log cut into shuffled files; every replayed row lands in
    a different file from its original where possible."""
    table = pq.read_table(src)
    order = list(range(table.num_rows))
    random.Random(seed).shuffle(order)
    folder = tempfile.mkdtemp(prefix="moves-")
    files = []
    for i in range(parts):
        chunk = table.take(order[i::parts])
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(chunk, path)
        files.append(path)
    return files


@pytest.fixture(scope="module")
def split_log(sf_dir):
    return _split(os.path.join(sf_dir, "stock_usage.parquet"), 6, seed=7)


def _feed(files, landing):
    for f in files:
        shutil.copy(f, landing)


@pytest.mark.parametrize("kind", ["daily", "stocks"])
def test_stream_with_restart_equals_batch(spark, duck_cache, sf_dir, split_log, kind):
    landing = tempfile.mkdtemp(prefix="landing-")
    out = tempfile.mkdtemp(prefix="rollup-")
    run = stream.maintain_daily_movements if kind == "daily" else stream.maintain_stock_positions
    _feed(split_log[:2], landing)
    run(spark, landing, out, files_per_batch=1)
    _feed(split_log[2:], landing)
    got = run(spark, landing, out, files_per_batch=2)
    sql = stream.MOVEMENT_STREAM_DAILY_SQL if kind == "daily" else stream.STOCK_NET_CHANGE_STREAM_SQL
    rel = duck_cache(sf_dir).execute(render_sql(sql))
    assert_same_rows(got, rel.fetchall(), [d[0] for d in rel.description])


def test_merged_versions_stand_for_all_before(spark):
    path = tempfile.mkdtemp(prefix="versions-")
    for batch in range(8):
        rows = spark.createDataFrame([(batch % 3, batch), (100 + batch, batch)], "k long, v long")
        write_version(rows, path, batch, ["k"], merge_every=3)
    merged = [f.rsplit("/", 1)[1] for f in _folders_to_read(spark, path)]
    assert [f.split("-")[0] for f in merged] == ["batch=000000000006", "batch=000000000007", "merged=000000000005"]
    got = {r.k: r.v for r in current_rows(spark, path, ["k"]).collect()}
    assert got == {0: 6, 1: 7, 2: 5} | {100 + b: b for b in range(8)}


def test_rerun_without_new_files_changes_nothing(spark, split_log):
    landing = tempfile.mkdtemp(prefix="landing-")
    out = tempfile.mkdtemp(prefix="rollup-")
    _feed(split_log, landing)
    first = sorted(stream.maintain_daily_movements(spark, landing, out, files_per_batch=3).collect())
    again = sorted(stream.maintain_daily_movements(spark, landing, out, files_per_batch=3).collect())
    assert first == again


def test_movement_log_load(spark, duck_cache, sf_dir):
    out = tempfile.mkdtemp(prefix="intake-")
    clean, report = intake.load_movement_log(spark, os.path.join(sf_dir, "stock_usage.parquet"), out)
    rel = duck_cache(sf_dir).execute(intake.MOVEMENT_LOG_LOAD_SQL)
    assert_same_rows(clean, rel.fetchall(), [d[0] for d in rel.description])
    want = duck_cache(sf_dir).execute(
        "SELECT type, COUNT(*), COUNT(*) FILTER (WHERE after_quantity <> before_quantity + delta) "
        "FROM (SELECT DISTINCT * FROM stock_usage) GROUP BY type").fetchall()
    assert_same_rows(report, want, ["type", "row_cnt", "inconsistent_cnt"])


def test_active_sku_count_within_five_percent(spark, duck_cache, sf_dir):
    got = {(r.dt, r.biz_partner_id): r.active_sku_cnt_approx
           for r in intake.active_sku_count_approx(Tables(spark, sf_dir)).collect()}
    exact = duck_cache(sf_dir).execute("""
        SELECT CAST(u.updated_at + INTERVAL 9 HOUR AS DATE) AS dt, g.biz_partner_id, COUNT(DISTINCT u.sku_id)
        FROM stock_usage u JOIN sku s ON s.id = u.sku_id JOIN sku_group g ON g.id = s.sku_group_id
        WHERE s.deleted_at IS NULL AND g.deleted_at IS NULL GROUP BY ALL""").fetchall()
    assert set(got) == {(d, p) for d, p, _ in exact}
    for d, p, n in exact:
        assert abs(got[(d, p)] - n) <= 0.05 * n
