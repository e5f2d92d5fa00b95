"""Vector searches against all scores."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopflow.llm import block_search, vector_tree, vectors

ODD = [(9001, None), (9002, []), (9003, [float("nan")] * 8), (9004, [1.0] * 7 + [None]), (9005, [1.0, 2.0]),
       (9006, [float("inf")] * 8)]


@pytest.fixture(scope="module")
def table(spark):
    rng = np.random.default_rng(1)
    values = rng.normal(size=(10, 8))[rng.integers(0, 10, 900)] + rng.normal(size=(900, 8)) / 2
    values[100:400] = values[7]  # one very common vector: ties go to the smaller id
    values[500] = 0
    rows = [(i, v.tolist(), "?") for i, v in enumerate(values.astype(np.float32))] + [(*r, "?") for r in ODD]
    return values.astype(np.float32).astype(float), spark.createDataFrame(rows, "vec_id long, embedding array<float>, score string")


def _expected(values, every, k):
    out = {}
    for q in range(0, len(values), every):
        scores = np.einsum("rd,d->r", values, values[q])
        ids = np.delete(np.arange(len(values)), q)
        out[q] = ids[np.lexsort((ids, -scores[ids]))][:k].tolist()
    return out


def _found(df):
    out = {}
    for r in df.orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append(r.vec_id)
    return out


def test_top_matches_are_exact(table, monkeypatch):
    monkeypatch.setattr(block_search, "UNIT_ROWS", 256)
    monkeypatch.setattr(block_search, "UNIT_QUERIES", 5)
    values, df = table
    assert _found(block_search.top_matches(df, "vec_id % 50 = 0")) == _expected(np.floor(values * 256), 50, 5)


def test_nearest_vectors_reach_the_recall(table):
    values, df = table
    found, wanted = _found(vector_tree.nearest_vectors(df, "vec_id % 20 = 0")), _expected(values, 20, 20)
    assert 500 not in found and set(found) == set(wanted) - {500}
    hits = sum(len(set(found[q]) & set(wanted[q])) for q in found)
    assert hits >= 0.9 * sum(len(wanted[q]) for q in found)


def test_small_leaves_do_not_shorten_the_result(table):
    _, df = table
    copies = df.where("vec_id = 20").withColumn("_", F.explode(F.sequence(F.lit(1), F.lit(30)))).drop("_")
    found = _found(vector_tree.nearest_vectors(df.union(copies), "vec_id % 20 = 0", recall=0.01))
    assert len(found) == 44 and all(len(ids) == 20 for ids in found.values())


def test_many_parts_pass_on_few_matches(table, monkeypatch):
    _, df = table
    passed, ranked = [], vector_tree.ranked_matches

    def counted(found, k, score):
        passed.append(found.count())
        return ranked(found, k, score)

    monkeypatch.setattr(vector_tree, "ranked_matches", counted)
    whole = _found(vector_tree.nearest_vectors(df, "vec_id % 20 = 0"))
    monkeypatch.setattr(vector_tree, "UNIT_ROWS", 30)
    assert _found(vector_tree.nearest_vectors(df, "vec_id % 20 = 0")) == whole
    assert max(passed) <= 2 * sum(map(len, whole.values()))


def test_few_or_no_vectors(table, spark):
    _, df = table
    for search in (vector_tree.nearest_vectors, block_search.top_matches):
        assert search(df.where("false"), "true").collect() == []
        assert search(df.where("vec_id = 3"), "true").collect() == []
        assert _found(search(df.where("vec_id in (3, 4)"), "true")) == {3: [4], 4: [3]}


def test_best_breaks_ties_by_id():
    scores = np.array([[1.0, 3.0, 3.0, 3.0, -np.inf, 2.0]])
    ids = np.array([1, 2, 3, 5, 8, 9])
    assert [ids[c].tolist() for c in vectors.best(scores, ids, 2)] == [[2, 3]]
    assert [ids[c].tolist() for c in vectors.best(scores, ids, 4)] == [[2, 3, 5, 9]]


def test_vectors_meet_those_of_their_length(spark):
    rows = [(0, [1.0, 0.0]), (1, [0.5, 0.0]), (2, [1.0]), (3, [2.0]), (0, [0.9, 0.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    for search in (vector_tree.nearest_vectors, block_search.top_matches):
        assert _found(search(df, "vec_id in (0, 2)")) == {0: [1], 2: [3]}
