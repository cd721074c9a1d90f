"""Vector and code searches against brute force."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from cobbler.llm import hamming, neighbours

SCHEMA = "vec_id long, embedding array<float>, score string, point int, code string"


def vectors(n=700, dims=16):
    rng = np.random.default_rng(6)
    points = (rng.standard_normal((n, dims)) + 2 * rng.standard_normal((8, dims))[np.arange(n) % 8]).astype(np.float32)
    points[100:160] = points[3]
    return points


def frame(spark, points):
    odd = [(9001, None), (9002, []), (9003, [0.0] * 16), (9004, [None] + [1.0] * 15), (9005, [float("nan")] * 16),
           (9006, [1.0]), (None, [1.0] * 16), (7, points[7].tolist())]
    return spark.createDataFrame([(i, v, "x", 1, "y") for i, v in [*enumerate(points.tolist()), *odd]], SCHEMA)


def test_recall_of_nearest_vectors(spark):
    points = vectors()
    out = neighbours.nearest_vectors(frame(spark, points), F.col("vec_id") % 20 == 0, 20).collect()
    exact = points.astype(float) @ points.T.astype(float)
    found = total = 0
    for q in range(0, len(points), 20):
        mine = sorted((r.rank, r.vec_id, r.score) for r in out if r.query_id == q)
        assert [r for r, *_ in mine] == list(range(1, 21))
        assert np.allclose([s for *_, s in mine], exact[q][[i for _, i, _ in mine]])
        assert [(-s, i) for _, i, s in mine] == sorted((-s, i) for _, i, s in mine)
        best = sorted((-exact[q][i], i) for i in range(len(points)) if i != q)[:20]
        found += len({i for _, i in best} & {i for _, i, _ in mine})
        total += 20
    assert found / total >= 0.9 and len(out) == total
    few = frame(spark, points).where("vec_id in (0, 5, 9)")
    assert neighbours.nearest_vectors(few, F.col("vec_id") % 20 == 0).count() == 2
    assert neighbours.nearest_vectors(few.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_nearest_codes_are_exact(spark):
    rng = np.random.default_rng(9)
    codes = rng.integers(-2**63, 2**63, 400)
    codes[50:90] = codes[0]
    codes[200:260] ^= 1 << rng.integers(0, 62, 60)
    rows = [(i, int(c)) for i, c in enumerate(codes)]
    docs = spark.createDataFrame([*rows, (None, 1), (9000, None), rows[5]], "vec_id long, code long")
    out = {(r.query_id, r.rank): (r.distance, r.vec_id) for r in hamming.nearest_codes(docs, F.col("vec_id") % 25 == 0, 10).collect()}
    expected = {}
    for q in range(0, 400, 25):
        near = sorted(((int(codes[q]) ^ int(c)) % 2**64).bit_count() * 1000 + i for i, c in rows if i != q)[:10]
        expected |= {(q, rank + 1): divmod(x, 1000) for rank, x in enumerate(near)}
    assert out == expected
    assert hamming.nearest_codes(docs.where("vec_id < 4"), F.col("vec_id") % 25 == 0, 10).count() == 3
    assert hamming.nearest_codes(docs.limit(0), F.col("vec_id") % 25 == 0, 10).count() == 0
    assert hamming.sign_codes(frame(spark, vectors(40))).count() == 41


def test_equal_scores_go_to_the_smaller_id(spark):
    # Made up: all candidates are equally near to vector 0, a third of them are the same vector.
    points = np.eye(200)[:, :200] + np.eye(200)[0]
    points[0] = np.eye(200)[0]
    points[40:100] = points[40]
    rows = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>").repartition(4)
    out = neighbours.nearest_vectors(rows, F.col("vec_id") == 0, 20).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in out] == [(i, 1.0) for i in range(1, 21)]


def test_recall_on_more_rows_than_are_fitted_on(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "FIT_ROWS", 1_000)
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((40, 24))
    points = centres[np.arange(6_000) % 40] + 0.3 * rng.standard_normal((6_000, 24))
    rows = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    out = neighbours.nearest_vectors(rows, F.col("vec_id") % 100 == 0, 20).collect()
    exact = points[::100] @ points.T
    exact[np.arange(60), np.arange(0, 6_000, 100)] = -np.inf
    true = {(q * 100, int(i)) for q, row in enumerate(exact) for i in np.argsort(-row)[:20]}
    assert len(true & {(r.query_id, r.vec_id) for r in out}) >= 0.9 * len(true)


def test_code_lookups_are_never_broadcast(spark):
    # Few queries make very many lookups; a copy of them or of the index must not have to fit into one process.
    codes = spark.range(60_000).select(F.col("id").alias("vec_id"), F.xxhash64("id").alias("code"))
    spark.conf.set("spark.sql.maxBroadcastTableSize", "4m")
    try:
        assert hamming.nearest_codes(codes, F.col("vec_id") % 400 == 0, 10).count() == 1_500
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")
