"""Toxicity scores on held-out documents and odd rows. The insults are made up for the tests."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from cobbler.llm import toxicity

SCHEMA = "doc_id long, text string, score string, toxic int"


def corpus(n):
    rng = np.random.default_rng(4)
    words = ["sole", "lace", "heel", "boot", "ankle", "leather", "running"]
    rows = []
    for i in range(n):
        text = list(rng.choice(words, rng.integers(5, 80)))
        if i % 3 == 0:
            text.insert(int(rng.integers(0, len(text))), str(rng.choice(["blorghead", "Snarfling", "BLORGFACE"])))
        rows.append((i, " ".join(text), "clash", 5))
    return rows, [(i, int(i % 3 == 0)) for i in range(n)]


def test_held_out_documents(spark):
    rows, labels = corpus(400)
    rows += [(None, "sole lace", "x", 1), (900, None, "x", 1), (901, "", "x", 1), (902, "lace " * 200_000, "x", 1)]
    labels += [(900, None), (None, 1), (5000, 1)]
    docs, marks = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(labels, "doc_id long, toxic int")
    model = toxicity.learn(docs, marks, F.col("doc_id") % 4 != 2)
    scores = {r.doc_id: r.score for r in toxicity.score(docs, model).collect()}
    assert len(scores) == len(rows)
    assert all((scores[i] >= 0.3) == (i % 3 == 0) for i in range(2, 400, 4))
    assert max(scores[k] for k in (None, 900, 901, 902)) < 0.3
    kept = toxicity.drop_toxic(docs, model)
    assert kept.columns == docs.columns and kept.count() == len(rows) - len(range(0, 400, 3))
    again = toxicity.learn(docs.repartition(5), marks, F.col("doc_id") % 4 != 2)
    assert np.array_equal(model.weights, again.weights)


def test_model_does_not_depend_on_row_order(spark, monkeypatch):
    rows, labels = corpus(200)
    docs, marks = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(labels, "doc_id long, toxic int")
    expected = toxicity.learn(docs, marks)
    rng, collect = np.random.default_rng(1), type(docs).toArrow

    def in_any_order(df):
        found = collect(df)
        return found.take(rng.permutation(found.num_rows))

    monkeypatch.setattr(type(docs), "toArrow", in_any_order)
    assert np.array_equal(expected.weights, toxicity.learn(docs, marks).weights)


def test_rare_insults_keep_a_weight(spark):
    """Each of 600 made-up insults marks three documents; a fourth with it is held out."""
    rng = np.random.default_rng(9)
    letters = list("bcdfghjklmnpqrstvwxz")
    insults = ["".join(rng.choice(letters, 12)) for _ in range(600)]
    plain = lambda: " ".join(rng.choice(["sole", "lace", "heel", "boot", "ankle", "leather", "running"], 12))
    rows = [(i, f"{plain()} {insults[i % 600]} {plain()}") for i in range(2400)] + [(i, plain()) for i in range(2400, 4800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    marks = spark.createDataFrame([(i, int(i < 2400)) for i, _ in rows], "doc_id long, toxic int")
    model = toxicity.learn(docs, marks, F.col("doc_id") >= 600)
    held_out = toxicity.score(docs.where("doc_id < 600"), model)
    assert held_out.where("score >= 0.3").count() == 600
    assert np.count_nonzero(model.weights) > 8000


def test_without_both_classes(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    marks = spark.createDataFrame([(1, 0)], "doc_id long, toxic int")
    for labels in (marks, marks.limit(0)):
        model = toxicity.learn(docs, labels)
        assert all(r.score < 0.01 for r in toxicity.score(docs, model).collect())
    assert toxicity.score(docs.limit(0), model).count() == 0


def test_buckets_leave_in_small_batches():
    """A task holds the buckets of few texts at once, however many texts arrive together."""
    texts = pa.array([f"boot {i}" for i in range(1001)] + [None])
    batch = pa.RecordBatch.from_arrays([texts, pa.array(range(1002), pa.int32())], ["text", "toxic"])
    found = list(toxicity._present(iter([batch])))
    assert max(map(len, found)) <= 250
    assert [t for part in found for t in part.column(0).to_pylist()] == list(range(1002))
    expected = [np.sort(b).astype(np.int32).tobytes() for b in toxicity._buckets(texts)]
    assert [b for part in found for b in part.column(1).to_pylist()] == expected
