"""Best inner products against a full comparison."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from brisa.llm.vector_search import scaled, top_inner_products, usable


def expected(rows, queries, k):
    out = set()
    for q, x in queries:
        scores = sorted((-int(np.dot(x, y)), i) for i, y in rows if i != q and len(y) == len(x))[:k]
        out |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)}
    return out


@pytest.mark.parametrize("size", [3, 20])
def test_matches_full_comparison(spark, monkeypatch, size):
    monkeypatch.setattr("brisa.llm.vector_search.PAGE_ROWS", 16)
    monkeypatch.setattr("brisa.llm.vector_search.PAGES_AT_ONCE", 8)
    rng = random.Random(size)
    rows = [(i, [rng.randrange(-30, 30) for _ in range(size)]) for i in range(700)]
    rows += [(i, rows[3][1]) for i in range(1000, 1040)] + [(2000, [0] * size), (2001, [5]), (2002, [7])]
    df = spark.createDataFrame(rows, "id long, vector array<long>").repartition(3)
    queries = [r for r in rows if r[0] % 20 == 0 or r[0] == 2001]
    got = top_inner_products(df, df.where("id % 20 = 0 or id = 2001"), 10)
    assert {tuple(r) for r in got.collect()} == expected(rows, queries, 10)
    assert top_inner_products(df.where(F.lit(False)), df.where(F.lit(False))).count() == 0


def test_odd_vectors_are_left_out(spark):
    rows = [(0, [0.5, -0.0001]), (1, None), (2, [1.0, None]), (3, [float("nan"), 1.0]), (4, [float("inf"), 1.0]), (5, [])]
    df = spark.createDataFrame(rows, "id long, vector array<float>").where(usable("vector"))
    assert [tuple(r) for r in df.select("id", scaled("vector")).collect()] == [(0, [512, -1])]
