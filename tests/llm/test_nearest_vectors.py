"""Nearest vectors against comparing all, over invented points."""

from __future__ import annotations

import math
from itertools import product

import numpy as np

from feedpulse.llm import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, score int"


def all_nearest(rows, queries, most=10):
    kept = {i: np.array(v, np.float32).astype(float) for i, v, _ in rows
            if v is not None and any(v) and all(x is not None and math.isfinite(x) for x in v)}
    ids = np.array(sorted(kept))
    x = np.stack([kept[i] for i in ids])
    out = {}
    for q in queries:
        if q in kept:
            far = np.sqrt(((x - kept[q]) ** 2).sum(axis=1))
            out[q] = [(int(ids[n]), far[n]) for n in np.lexsort((ids, far)) if ids[n] != q][:most]
    return out


def found_nearest(spark, rows, queries):
    vectors = spark.createDataFrame(rows, SCHEMA)
    out = {}
    for r in sorted(nearest_vectors.search(vectors, vectors.where(vectors.vec_id.isin(queries))).collect()):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(out[r.query_id])
    return out


def test_curve_passes_every_cell_in_single_steps():
    for dimensions, bits in ((2, 4), (3, 3), (4, 2)):
        cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
        keys = nearest_vectors.hilbert_keys(cells, bits)
        assert sorted(keys) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_recall(spark):
    rng = np.random.default_rng(2)
    clustered = rng.normal(size=(40, 24))[rng.integers(0, 40, 4000)] + 0.1 * rng.normal(size=(4000, 24))
    for points in (clustered, rng.normal(size=(3000, 24))):
        rows = [(i, p.tolist(), 0) for i, p in enumerate(points)]
        queries = list(range(0, len(rows), 20))
        wanted, got = all_nearest(rows, queries), found_nearest(spark, rows, queries)
        assert sorted(got) == queries and all(len(g) == 10 for g in got.values())
        assert all(abs(s - np.linalg.norm(np.float32(points[q]).astype(float) - np.float32(points[i]))) < 1e-12 for q, g in got.items() for i, s in g)
        hits = sum(len({i for i, _ in wanted[q]} & {i for i, _ in got[q]}) for q in queries)
        assert hits / (10 * len(queries)) >= 0.9


def test_ties_and_odd_rows(spark):
    same = [1.0, 2.0, 0.0]
    rows = [(i, same, 0) for i in range(50, 0, -1)] + [(7, same, 0)]
    rows += [(100, None, 0), (101, [0.0] * 3, 0), (102, [1.0, None, 1.0], 0), (103, [math.nan, 1.0, 1.0], 0), (104, [1.0, 2.0, 1.0], 0)]
    queries = [3, 40, 100, 101, 102, 103, 104]
    got = found_nearest(spark, rows, queries)
    assert sorted(got) == [3, 40, 104]
    assert got[3] == [(i, 0.0) for i in (1, 2, 4, 5, 6, 7, 8, 9, 10, 11)] and got[40] == [(i, 0.0) for i in range(1, 11)]
    assert got[104] == [(i, 1.0) for i in range(1, 11)]
    assert found_nearest(spark, [], [1]) == {} and found_nearest(spark, [(1, same, 0), (2, [3.0, 2.0, 0.0], 0)], [1]) == {1: [(2, 2.0)]}
