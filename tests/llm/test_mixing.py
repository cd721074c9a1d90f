"""Mixing: targets against hand-made sums, copies within their limits, and odd rows."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from cobbler.llm import mixing

SCHEMA = "doc_id long, text string, source string, size string, target int"


def test_targets_stop_and_reshare():
    got = mixing._targets({"=b": 100, "=a": 100, "": 1000, "=é": 10}, (5, 2, 1), 3).set_index("source_key").target
    # 1210 words by weights 5, 2, 1, 5 for a, b, é and null: a and é stop at 300 and 30, then b at 251.4.
    assert got.to_dict() == pytest.approx({"=a": 300, "=é": 30, "=b": 880 * 2 / 7, "": 880 * 5 / 7})


def test_sources_meet_their_targets(spark):
    rng = np.random.default_rng(8)
    rows = [(i, "w " * int(rng.integers(1, 400)), ["a", "b", "c", None][i % 4 if i % 7 else 0], "x", 0) for i in range(800)]
    rows += [(1000 + i, "same text here", "c", "x", 0) for i in range(300)] + [(None, None, "a", "x", 0), (5000, "", None, "x", 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    out = mixing.mix(docs).collect()
    assert len(out) == len(rows)
    taken, target = defaultdict(int), {}
    source = {r[0]: r[2] for r in rows}
    for r in out:
        assert 0 <= r.copies <= 3
        taken[source[r.doc_id]] += r.copies * r["size"]
        target[source[r.doc_id]] = r.target
    assert all(abs(taken[s] - target[s]) <= 20 for s in target)
    assert sum(target.values()) == pytest.approx(sum(r["size"] for r in out))
    assert sorted(map(str, out)) == sorted(map(str, mixing.mix(docs.repartition(7)).collect()))
    mixed = mixing.take_mix(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == sum(r.copies for r in out)


def test_one_word_documents_meet_a_low_target(spark):
    rows = [(i, "word", "a", "x", 0) for i in range(4000)] + [(i, "w " * 100, "b", "x", 0) for i in range(4000, 4200)]
    out = mixing.mix(spark.createDataFrame(rows, SCHEMA), (1, 99)).where("doc_id < 4000").collect()
    assert out[0].target == pytest.approx(240)
    assert abs(sum(r.copies for r in out) - 240) <= 1


def test_missed_targets_are_reported(spark):
    lengths = spark.createDataFrame([("=a", 5, 10)], "source_key string, size long, n long")
    sources = mixing._targets({"=a": 50}, (1,), 3).assign(target=500.0)  # more than three copies give
    with pytest.raises(RuntimeError, match="=a"):
        mixing._tilts(lengths, sources, 3)


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b", "s", "x", 0)] * 3 + [(2, "c", None, "x", 0)], SCHEMA)
    assert mixing.take_mix(docs).count() == sum(r.copies for r in mixing.mix(docs).collect())
    assert mixing.mix(docs.limit(0)).count() == 0
    assert mixing.take_mix(docs.limit(0)).count() == 0
