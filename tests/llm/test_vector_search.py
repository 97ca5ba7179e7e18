import math

import numpy as np
import pytest

from tidepool.llm.inner_product import top_inner_products
from tidepool.llm.nearest import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, rank int"


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(5)
    rows = rng.standard_normal((900, 12)).astype(np.float32)
    rows[100:400] = rows[7]  # many copies of one vector
    return rows


def table(spark, vectors):
    odd = [(None, [1.0] * 12), (5000, None), (5001, [math.nan] * 12), (5002, [math.inf] * 12),
           (5003, [None] * 12), (5004, []), (5005, [1.0]), (3, vectors[3].tolist())]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + odd
    return spark.createDataFrame([(*r, 1) for r in rows], SCHEMA)


def want(points, ids, k):
    found = {}
    for i in ids:
        scores = (points * points[i]).sum(axis=1)
        order = [j for j in np.lexsort((np.arange(len(points)), -scores)) if j != i][:k]
        found[i] = [(j, scores[j]) for j in order]
    return found


def by_query(df):
    found = {}
    for r in df.orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
        assert r["rank"] == len(found[r["query_id"]])
    return found


def test_integer_products_are_exact(spark, vectors):
    df = table(spark, vectors)
    got = by_query(top_inner_products(df, df.where("vec_id % 50 = 0"), k=5))
    points = np.floor(vectors.astype(np.float64) * 256)
    assert got == want(points, range(0, 900, 50), 5)
    assert top_inner_products(df.limit(0), df.limit(0)).count() == 0


def test_huge_products_stay_in_range(spark):
    df = spark.createDataFrame([(i, [1e30 * i, 1.0]) for i in range(3)], "vec_id long, embedding array<double>")
    got = by_query(top_inner_products(df, df.where("vec_id = 1"), k=5))
    assert got == {1: [(2, 2**63 - 1), (0, 65536)]}


def test_nearest_vectors_recall_order_and_scores(spark, vectors):
    df = table(spark, vectors)
    got = by_query(nearest_vectors(df, df.where("vec_id % 20 = 0"), k=20))
    brute = want(vectors.astype(np.float64), range(0, 900, 20), 20)
    assert got.keys() == brute.keys() and all(len(v) == 20 for v in got.values())
    hits = sum(len({j for j, _ in got[i]} & {j for j, _ in brute[i]}) for i in brute)
    assert hits >= 0.9 * 20 * len(brute)
    for i, found in got.items():
        assert found == sorted(found, key=lambda x: (-x[1], x[0]))
        assert all(math.isclose(s, float((vectors[j].astype(float) * vectors[i]).sum())) for j, s in found)
    few = df.where("vec_id < 4")
    assert {k: len(v) for k, v in by_query(nearest_vectors(few, few)).items()} == dict.fromkeys(range(4), 3)
    assert nearest_vectors(df.limit(0), df.limit(0)).count() == 0


def test_queries_near_a_small_cluster_get_all_their_rows(spark):
    rng = np.random.default_rng(3)
    large, small = rng.standard_normal((3000, 8)) * 0.1 + 3, rng.standard_normal((12, 8)) * 0.1 - 3
    rows = [(i, v.tolist()) for i, v in enumerate(np.vstack([large, small]))]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = by_query(nearest_vectors(df, df.where("vec_id >= 2990"), k=20))
    assert {i: len(v) for i, v in got.items()} == dict.fromkeys(range(2990, 3012), 20)
    assert {j for j, _ in got[3005][:11]} == set(range(3000, 3012)) - {3005}
