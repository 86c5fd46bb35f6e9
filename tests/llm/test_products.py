"""The product search against all products.  All vectors are made up."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from urnaflow.llm import products

SCHEMA = "vec_id long, vector array<double>, score int"


def best(rows, k):
    want = set()
    for query, q, _ in rows:
        if query % 4 == 0:
            scores = sorted((-int(np.dot(q, v)), i) for i, v, _ in rows if i != query and len(v) == len(q))
            want |= {(query, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)}
    return want


@pytest.mark.parametrize("spread", [0, 3, 40])
def test_results_equal_all_products(spark, spread, monkeypatch):
    """Copies, near copies and unlike vectors: the three ways to search a bucket."""
    monkeypatch.setattr(products, "QUERIES", 70)  # several blocks of queries
    rng = np.random.default_rng(spread)
    centres = rng.integers(-60, 60, (4, 12))
    made = centres[rng.integers(0, 4, 600)] * rng.integers(1, 4, 600)[:, None] + rng.integers(-spread, spread + 1, (600, 12))
    rows = [(k, v.astype(float).tolist(), 0) for k, v in enumerate(made)]
    rows += [(600 + k, [0.0] * 12, 0) for k in range(5)] + [(700 + k, [float(k), 1.0], 0) for k in range(9)]
    found = products.top_products(spark.createDataFrame(rows, SCHEMA).repartition(4), F.col("vec_id") % 4 == 0, k=7)
    assert {tuple(r) for r in found.collect()} == best(rows, 7)


def test_unusable_repeated_and_missing_rows(spark):
    rows = [(0, [1.0, 2.0], 0), (0, [1.0, 2.0], 0), (1, [3.0, 1.0], 0), (1, [3.0, 1.0], 0), (None, [9.0, 9.0], 0), (2, None, 0),
            (3, [], 0), (4, [1.0, None], 0), (5, [float("nan"), 1.0], 0), (6, [float("inf"), 1.0], 0), (8, [-1.0, 0.0], 0)]
    vectors = spark.createDataFrame(rows, SCHEMA)
    found = products.top_products(vectors, F.col("vec_id") == 0, k=9).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 5), (0, 2, 1, 5), (0, 3, 8, -1)]
    assert products.top_products(vectors.limit(0), F.col("vec_id") == 0).count() == 0
    with pytest.raises(Exception, match="too long"):
        products.top_products(spark.createDataFrame([(0, [1e12], 0), (1, [1e12], 0)], SCHEMA), F.col("vec_id") == 0).collect()
