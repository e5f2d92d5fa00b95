"""Landed exports and responses, JSON members and profiles, worked out by hand."""

from __future__ import annotations

from datetime import datetime

from shopflow.functions.jsontext import json_scalar_text
from shopflow.plans import intake
from shopflow.sources.files import adjustment_rows
from tests.made import made_tables


def test_adjustment_lines(spark):
    # Made-up lines: two files' headers, a quoted comma, blank and unreadable numbers.
    header = "id,warehouse_id,sku_id,status,type,reason,adjusted_quantity,adjusting_quantity,updated_at"
    lines = ["﻿" + header, '7,1,2,COMPLETED,INTERNAL,"LOST, twice",,-3,2026-02-03 04:05:06.7', header, "",
             "8,1,2,WAIT,INTERNAL,LOST,12x,1,2026-02-03 04:05:06", "x,1,2,WAIT,INTERNAL,LOST,1,1,"]
    rows, unreadable = adjustment_rows(spark.createDataFrame([(x,) for x in lines], "line string"))
    assert [tuple(r) for r in rows.collect()] == [
        (7, 1, 2, "COMPLETED", "INTERNAL", "LOST, twice", 0, -3, datetime(2026, 2, 3, 4, 5, 6, 700000))]
    assert sorted((r.line[0], r.faults) for r in unreadable.collect()) == [("8", ["adjusted_quantity"]), ("x", ["id"])]


def test_search_responses(spark, sf_dir):
    # Made-up responses: articles, a post, a cut-off body and an error message.
    bodies = {1: ("news", '{"items":[{"title":"<b>A</b>","link":"l","originallink":"","pubDate":"Sat, 03 Jan 2026"},{"link":"m"}]}'),
              2: ("community", '{"items":[{"title":"P","cafename":"club","postdate":"20260103","pubDate":"x"}]}'),
              3: ("news", '{"items":[{"title":"lost"},{"ti'), 4: ("community", '{"error":"quota"}'), 5: ("news", None),
              6: ("trend", '{"results":[{"title":"k","data":[{"period":"2026-01-03","ratio":12.5}]}]}'), 7: ("trend", "{")}
    t = made_tables(spark, sf_dir, search_response=[{"id": i, "source": s, "query": "q", "body": b} for i, (s, b) in bodies.items()])
    rows, unreadable = intake.article_payload_rows(t.records("search_response"))
    assert sorted(tuple(r) for r in rows.collect()) == [
        (1, 1, "news", "q", "<b>A</b>", "l", "", None, None, "Sat, 03 Jan 2026"),
        (1, 2, "news", "q", None, "m", None, None, None, None),
        (2, 1, "community", "q", "P", None, None, None, "club", "20260103")]
    assert sorted(r.response_id for r in unreadable.collect()) == [3, 4, 5]
    assert [(r.keyword, str(r.day), r.ratio) for r in intake.trend_payload_rows(t.records("search_response")).collect()] == [
        ("k", "2026-01-03", 12.5)]


def test_scalar_members_keep_their_text(spark):
    text = '{"a": 10.0, "b": 1.50, "c": 1e3, "d": true, "e": null, "f": {"x": 1}, "g.h": "dot", "i": "[1]"}'
    df = spark.createDataFrame([(text,), (text[:-5],), (None,)], "t string")
    got = [tuple(r) for r in df.select(*[json_scalar_text("t", k) for k in ("a", "b", "c", "d", "e", "f", "g.h", "i", "z")]).collect()]
    assert got == [("10.0", "1.50", "1e3", "true", None, None, "dot", "[1]", None), (None,) * 9, (None,) * 9]


def test_a_nested_member_does_not_lend_its_spelling(spark):
    texts = ['{"x":{"name":1.0},"name":1}', '{"name":1,"x":{"name":1.0}}', '{"x":[{"y":{"name":1.0}}],"s":"\\"name\\":1.0 }","name":1}']
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r.t for r in df.select(json_scalar_text("t", "name").alias("t")).collect()] == ["1"] * 3
