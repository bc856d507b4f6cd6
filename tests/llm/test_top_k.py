"""Exact search against all inner products."""

from __future__ import annotations

import math
import random

import numpy as np

from cohortlift.llm.top_k import SortedLists, top_products, whole_vectors


def test_best_partners_match_all_products(spark):
    rng = random.Random(6)
    rows = [(i, [rng.gauss(0, 1 + (i % 7 == 0)) for _ in range(16)]) for i in range(600)]
    rows += [(600 + i, rows[50][1]) for i in range(30)]
    rows += [(700, None), (750, []), (800, [1.0, None] * 8), (850, [math.nan] * 16), (900, [math.inf] * 16)]
    rows += [(950, [0.0] * 16), (1000, [1.0, 2.0]), (1001, [0.5, -1.0]), (1050, [3.0])]
    vectors = whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3))
    got = top_products(vectors, vectors.where("vec_id % 50 = 0")).collect()
    whole = {i: [math.floor(256 * x) for x in v] for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v)}
    want = set()
    for q, a in whole.items():
        if q % 50 == 0:
            scores = [(-sum(x * y for x, y in zip(a, b)), i) for i, b in whole.items() if i != q and len(b) == len(a)]
            want |= {(q, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:5], 1)}
    assert {tuple(r) for r in got} == want
    assert len(got) == len(want)
    assert top_products(vectors.limit(0), vectors.limit(0)).collect() == []


def test_blocks_out_of_reach_are_not_read():
    rng = np.random.default_rng(3)
    near, far = rng.integers(200, 256, (400, 8)), rng.integers(0, 50, (400, 8))
    ids = np.arange(400)
    query, name = np.full((1, 8), 9.0), np.array([-1])
    scores = np.sort(near @ query[0])
    reached = SortedLists(ids.tobytes(), near.tobytes())
    assert not SortedLists(ids.tobytes(), far.tobytes()).candidates(name, query, scores[-5:-4], 5).any()
    assert 5 <= reached.candidates(name, query, np.array([-np.inf]), 5).sum() < 400
    [(_, best)] = reached.best(name, query, scores[-5:-4], 5)
    assert best.tolist() == scores[:-6:-1].tolist()
