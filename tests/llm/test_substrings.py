"""Removal of repeated passages against a plain count of all windows."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cobbler.llm import blocks, substrings

SCHEMA = "doc_id long, text string, n_words string, home long"


def plain(rows, k):
    split = [(i, (t or "").split()) for i, t, *_ in rows]
    seen = Counter(tuple(w[s:s + k]) for _, w in split for s in range(len(w) - k + 1))
    out = []
    for i, w in split:
        gone = {s + j for s in range(len(w) - k + 1) if seen[tuple(w[s:s + k])] > 1 for j in range(k)}
        out.append((i, len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)))
    return out


def check(spark, rows, k):
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA).repartition(3)
    assert sorted(map(tuple, substrings.drop_repeated_passages(docs, k).collect()), key=repr) == sorted(plain(rows, k), key=repr)


@pytest.mark.parametrize("block_words, sort_bytes", [(60, 1), (60, 8 << 20), (100_000, 500)])
def test_matches_counting_all_windows(spark, monkeypatch, block_words, sort_bytes):
    monkeypatch.setattr(blocks, "BLOCK_WORDS", block_words)
    monkeypatch.setattr(substrings, "SORT_BYTES", sort_bytes)
    rng = np.random.default_rng(3)
    word = lambda n: [f"w{x}" for x in rng.integers(0, 300, n)]
    line, passage = word(9), word(25)
    texts = [word(rng.integers(0, 30)) + line + word(20) for _ in range(30)]
    texts += [word(7) + passage[:rng.integers(10, 25)] + word(3) for _ in range(12)]
    texts += [["a"] * 40, ["a", "b"] * 20, passage, passage, word(5)]
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)] + [(None, None), (900, ""), (901, " \n"), (None, " ".join(passage))]
    check(spark, rows + rows[-6:-5], 12)


def test_long_windows_and_empty_table(spark):
    rows = [(1, "x " * 34), (2, "x " * 35), (3, "x " * 36), (4, None)]
    check(spark, rows, 35)
    assert substrings.drop_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0
    with pytest.raises(ValueError):
        substrings.drop_repeated_passages(spark.createDataFrame([], SCHEMA), 5)


def test_leftmost_minimum():
    values = np.random.default_rng(0).integers(0, 5, 60)
    for width in (1, 2, 7, 28):
        expected = [i + int(np.argmin(values[i:i + width])) for i in range(60 - width + 1)]
        assert substrings.leftmost_minimum(values, width).tolist() == expected


def test_ranks_follow_the_order_of_windows():
    words = np.random.default_rng(1).integers(0, 3, 80)
    for width in (1, 2, 5, 35):
        windows = [tuple(words[i:i + width]) for i in range(80 - width + 1)]
        order = sorted(set(windows))
        assert substrings.sorted_ranks(words, width).tolist() == [order.index(w) for w in windows]


def test_runs_are_cut_between_minimisers(monkeypatch):
    monkeypatch.setattr(substrings, "SORT_BYTES", 1)
    batches = [pa.RecordBatch.from_arrays([pa.array(keys, pa.int64())], ["minimiser"]) for keys in ([1, 1, 2], [2, 2], [2, 3], [4])]
    tables = [t["minimiser"].to_pylist() for t in substrings._whole_minimisers(iter(batches))]
    assert tables == [[1, 1], [2, 2, 2, 2], [3, 4]]


def test_a_very_long_text(spark):
    words = [f"w{i}" for i in range(300_000)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(words[1000:1040])), (3, None)], "doc_id long, text string")
    out = {r.doc_id: (r.n_words, r.n_removed) for r in substrings.drop_repeated_passages(docs).collect()}
    assert out == {1: (300_000, 40), 2: (40, 40), 3: (0, 0)}
