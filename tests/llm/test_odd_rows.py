"""Every document operator on empty tables and odd rows: nulls, empty and very long
texts, repeated rows, and extra columns whose names clash with results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shopflow.llm import language_id, near_copies, packing, personal_data, pieces, shards, text_likelihood

LONG = "a very long text goes on " * 20_000
SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, score string, shard string, "
          "component_id string, spans int, batch_id string, parity string, held_out string, unit string")
ROWS = [
    (1, "one two three four five six", "en"), (1, "one two three four five six", "en"), (2, None, "en"), (3, "", None),
    (4, LONG, "en"), (5, " \t\n ", "de"), (6, "12345 !!", "de"), (7, "eins zwei drei", "de"), (None, "no id here", None),
    (8, "ONE two three four five six", None), (9, "x" * 100_000, None),
]

OPERATORS = {
    "languages": language_id.held_out_languages,
    "components": near_copies.near_copy_components,
    "personal data": personal_data.personal_data_spans,
    "shards": shards.document_shards,
    "likelihoods": text_likelihood.held_out_likelihoods,
    "encodings": lambda docs: pieces.encoding_digests(docs, pieces.read_model()),
}


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, t, lang, None if i == 3 else "s", len(t or ""), *["?"] * 3, 1, *["?"] * 4) for i, t, lang in ROWS]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("name", OPERATORS)
def test_a_row_for_each_row(odd, name):
    found = OPERATORS[name](odd).collect()
    assert sorted(str(r.doc_id) for r in found) == sorted(str(i) for i, _, _ in ROWS)


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_table(odd, name):
    assert OPERATORS[name](odd.where("false")).collect() == []


def test_packing_covers_every_byte(odd):
    found = packing.packed(odd).groupBy("doc_id").agg(F.sum("length").alias("n")).collect()
    wanted = {}
    for i, text, _ in ROWS:
        wanted[i] = wanted.get(i, 0) + len((text or "").encode()) + 1
    assert {r.doc_id: r.n for r in found} == wanted
    assert packing.packed(odd.where("false")).collect() == []


def test_pipeline_keeps_columns_until_the_last_stage(spark, odd):
    for rows in (odd, odd.where("false")):
        docs = rows
        for _, stage in corpus_pipeline.STAGES[:-1]:
            docs = stage(spark, docs, "")
            assert docs.columns == odd.columns
        kept = sorted((r.doc_id for r in docs.collect()), key=str)
        assert kept == ([1, 4, 7, 8, 9, None] if rows is odd else [])
