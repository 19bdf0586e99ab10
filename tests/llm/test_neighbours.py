import numpy as np
import pytest
from pyspark.sql import functions as F
from tilth.llm import neighbours


def brute_force(ids, vectors, asking, k):
    found = {}
    for i in asking:
        products = vectors @ vectors[ids == i][0]
        order = [j for j in np.lexsort((ids, -products)) if ids[j] != i][:k]
        found[i] = [(int(ids[j]), float(products[j])) for j in order]
    return found


@pytest.fixture(scope="module")
def table(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(1500, 16)) + 2 * rng.normal(size=(5, 16))[rng.integers(0, 5, 1500)]
    vectors[100:160] = vectors[100]  # more copies than a result has rows
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5020, [0.0] * 16), (5040, [float("nan")] * 16), (5060, [1.0, None] * 8), (5080, [float("inf")] * 16), (None, [1.0] * 16), rows[7]]
    return vectors, spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")


def test_recall_against_brute_force(table):
    vectors, df = table
    ids = np.arange(len(vectors))
    found = {}
    for r in neighbours.nearest_neighbours(df, F.col("vec_id") % 20 == 0, k=10, descents=3).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    expected = brute_force(ids, vectors, ids[::20], 10)
    assert found.keys() == expected.keys()
    assert all(len(x) == 10 and x == sorted(x, key=lambda y: (-y[1], y[0])) for x in found.values())
    hits = [len({i for i, _ in found[q]} & {i for i, _ in expected[q]}) / 10 for q in expected]
    assert np.mean(hits) >= 0.9
    # Copies of one vector tie; the smallest ids win.
    assert {i for i, _ in found[120]} == {i for i, _ in expected[120]}


def test_few_vectors_and_none(spark):
    df = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [0.0, 1.0])], "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(df, F.col("vec_id") == 0, k=20, descents=1).orderBy("rank").collect()
    assert [(r.query_id, r.rank, r.vec_id, r.score) for r in found] == [(0, 1, 1, 0.5), (0, 2, 2, 0.0)]
    assert neighbours.nearest_neighbours(df.limit(0), F.col("vec_id") == 0, descents=1).count() == 0


def test_packing_keeps_a_hundredth():
    v = np.random.default_rng(1).normal(size=(50, 9)).astype(np.float32)
    assert np.abs(neighbours.unpack(neighbours.pack(v)) - v).max() < 0.02
