"""The exact search against inner products of all pairs."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from jobstar.llm import exact_topk

SCHEMA = "vec_id long, embedding array<float>, score string, rank int"


def brute_force(rows, asks, k):
    usable = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    found = {}
    for q, a in usable:
        if asks(q):
            scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in usable if i != q)
            found[q] = [(i, -s) for s, i in scores[:k]]
    return found


def search(spark, rows, k=10):
    table = spark.createDataFrame([(i, v, "x", 7) for i, v in rows], SCHEMA)
    got = {}
    for r in exact_topk.top_k(table, F.col("vec_id") % 5 == 0, k).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id" if "vec_id" in r else "id"], r["score"]))
        assert r["rank"] == len(got[r["query_id"]])
    return got


def rows_of(n, width, copies=0, seed=3):
    """Random vectors on a coarse grid, so that scores tie; the first is repeated ``copies`` times."""
    rng = random.Random(seed)
    rows = [(i, [rng.randrange(-8, 9) / 8 for _ in range(width)]) for i in range(n)]
    return rows + [(n + i, rows[0][1]) for i in range(copies)]


def test_results_equal_those_of_all_pairs(spark):
    rows = rows_of(300, 7, copies=150)
    rows += [(1000, None), (1005, [None] * 7), (1010, [float("nan")] * 7), (1015, [float("inf")] + [0.0] * 6), (None, [1.0] * 7), (1020, [0.0] * 7), (-5, [2000.5] * 7)]
    assert search(spark, rows) == brute_force(rows, lambda i: i % 5 == 0, 10)


def test_fewer_candidates_than_asked_for(spark):
    rows = rows_of(6, 3)
    assert search(spark, rows) == brute_force(rows, lambda i: i % 5 == 0, 10)
    assert search(spark, []) == {} and search(spark, rows[:1]) == {}


def test_queries_go_through_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(exact_topk, "QUERIES", 7)
    rows = rows_of(120, 4)
    assert search(spark, rows, k=3) == brute_force(rows, lambda i: i % 5 == 0, 3)


def test_short_vectors_count_as_continued_by_zeros(spark):
    rows = [(0, [1.0, 2.0, 3.0]), (1, [1.0]), (2, [0.0, 1.0]), (3, [])]
    assert search(spark, rows) == {0: [(2, 2 << 20), (1, 1 << 20), (3, 0)]}
