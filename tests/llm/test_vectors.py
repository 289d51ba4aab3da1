"""Vector searches against brute force, on small vectors made up for the test."""

from __future__ import annotations

import math

import numpy as np
import pytest

from cardledger.llm import nearest, top_k

SCHEMA = "vec_id long, embedding array<float>, id string"


@pytest.fixture(scope="module")
def rows():
    random = np.random.default_rng(1)
    vectors = [[float(np.float32(x)) for x in v] for v in random.normal(size=(300, 16))]
    vectors[10:60] = [vectors[9]] * 50  # many equal vectors: ties
    good = [(i, v, "other") for i, v in enumerate(vectors)]
    odd = [(900, None, None), (1000, [1.0, None], None), (1100, [math.nan] * 16, None), (1200, [math.inf] * 16, None), (None, [1.0] * 16, None)]
    return good, odd


def test_top_k_equals_brute_force(spark, rows):
    good, odd = rows
    vectors = top_k.scaled_vectors(spark.createDataFrame(good + odd, SCHEMA), "vec_id", "embedding", 1024)
    found = top_k.exact_top_k(vectors.where("id % 10 = 0"), vectors, 7, query_block=11)
    whole = np.floor(np.array([v for _, v, _ in good]) * 1024).astype(int)
    expected = []
    for q in range(0, 300, 10):
        scores = sorted((-int(s), i) for i, s in enumerate(whole @ whole[q]) if i != q)
        expected += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:7])]
    assert sorted(map(tuple, found.collect())) == expected


def test_top_k_keeps_close_scores_in_a_wide_range(spark):
    random = np.random.default_rng(3)
    values = np.r_[0, 70_000 + random.integers(0, 600, 400)].tolist()
    candidates = spark.createDataFrame([(i, [float(v)]) for i, v in enumerate(values)], "id long, vector array<double>")
    queries = spark.createDataFrame([(1000 + m, [float(m)]) for m in range(1, 40)], "id long, vector array<double>")
    found = sorted((r.query_id, r["rank"], r.id, r.score) for r in top_k.exact_top_k(queries, candidates, 10).collect())
    best = sorted((-v, i) for i, v in enumerate(values))[:10]
    assert found == [(1000 + m, rank + 1, i, -v * m) for m in range(1, 40) for rank, (v, i) in enumerate(best)]


def test_top_k_few_candidates_short_and_huge_vectors(spark):
    rows = spark.createDataFrame([(1, [1.0, 1.0]), (2, [2.0]), (3, [1e30, 0.0])], "id long, vector array<double>")
    found = {(r.query_id, r.id): r.score for r in top_k.exact_top_k(rows, rows, 5).collect()}
    assert found[1, 2] == 2 and found[1, 3] == top_k.SCORE_LIMIT and len(found) == 6
    assert top_k.exact_top_k(rows.limit(0), rows, 5).count() == 0
    assert top_k.exact_top_k(rows, rows.limit(0), 5).count() == 0


def test_neighbours_recall_and_scores(spark, rows):
    good, odd = rows
    zero = [(1300, [0.0] * 16, None)]
    vectors = nearest.usable_vectors(spark.createDataFrame(good + odd + zero, SCHEMA), "vec_id", "embedding")
    found = nearest.nearest_neighbours(vectors.where("id % 5 = 0"), vectors, 5).collect()
    unit = np.array([v for _, v, _ in good])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    hits = 0
    for q in range(0, 300, 5):
        own = [r for r in found if r.query_id == q]
        assert [r["rank"] for r in own] == [1, 2, 3, 4, 5]
        assert all(abs(r.score - unit[q] @ unit[r.id]) < 1e-12 and r.id != q for r in own)
        best = sorted((-round(float(s), 9), i) for i, s in enumerate(unit @ unit[q]) if i != q)[:5]
        hits += len({i for _, i in best} & {r.id for r in own})
    assert hits >= 0.9 * 300
    assert nearest.nearest_neighbours(vectors.limit(0), vectors, 5).count() == 0
    assert nearest.nearest_neighbours(vectors, vectors.limit(0), 5).count() == 0
