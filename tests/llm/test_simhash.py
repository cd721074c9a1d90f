"""SimHash near-duplicates against a plain all-pairs version."""

from __future__ import annotations

import numpy as np
import pytest
import xxhash

from cobbler.llm import simhash
from cobbler.llm.components import connected_components

SCHEMA = "doc_id long, text string, bits string, component_id long"


def plain_fingerprint(text, k=3):
    words = [w for w in "".join(c.lower() if c.isascii() else c for c in text or "").replace("\n", " ").split(" ") if w]
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + k]).encode(), 42) for i in range(max(1, len(words) - k + 1))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints):
    label = dict(prints)
    found = {i: i for i in label}
    changed = True
    while changed:
        changed = False
        for a in label:
            for b in label:
                if (label[a] ^ label[b]).bit_count() <= 3 and found[b] > found[a]:
                    found[b], changed = found[a], True
    return found


def test_matches_all_pairs(spark):
    rng = np.random.default_rng(5)
    base = [" ".join(rng.choice(["sole", "lace", "Heel", "tongue", "ÉTÉ", "box", "a"], 60)) for _ in range(12)]
    texts = base + [t + " x" for t in base] + [t.replace("sole", "SOLE") for t in base] + ["", None, " \n", "one", "one two"]
    rows = [(i + 3, t, "extra", 1) for i, t in enumerate(texts)]
    out = simhash.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    prints = {i: plain_fingerprint(t) for i, t, *_ in rows}
    assert {r.doc_id: int(r.fingerprint, 16) for r in out} == prints
    assert {r.doc_id: r.component_id for r in out} == plain_components(prints)


def test_trie_join_finds_every_link():
    rng = np.random.default_rng(1)
    centres = rng.integers(0, 1 << 48, 40, dtype=np.uint64)
    flips = np.array([sum(1 << int(b) for b in rng.choice(48, rng.integers(0, 6), replace=False)) for _ in range(900)], np.uint64)
    bits = np.unique(np.r_[centres, rng.choice(centres, 900) ^ flips])
    root = simhash.trie_self_join(np.zeros(len(bits), np.int64), bits, 3)
    found = plain_components(dict(enumerate(bits.tolist())))
    assert root.tolist() == [found[i] for i in range(len(bits))]


def test_hot_subtries_are_cut(spark, monkeypatch):
    rng = np.random.default_rng(2)
    values = {int(v) | 7 << 48 for v in rng.integers(0, 1 << 20, 400)}
    monkeypatch.setattr(simhash, "NODE_SIZE", 20)
    distinct = spark.createDataFrame([(v,) for v in values], "bits long")
    found = {r.id: r.component for r in connected_components(simhash.linked_fingerprints(distinct, 3)).collect()}
    plain = plain_components({v: v for v in sorted(values)})
    assert {v: found.get(v, v) for v in values} == plain


def test_keeps_one_document_of_each_group(spark):
    text = " ".join(f"word{i}" for i in range(80))
    rows = [(4, text), (2, text), (2, text), (None, text), (9, "another text"), (None, None), (None, "")]
    kept = simhash.drop_near_duplicates(spark.createDataFrame([(*r, "b", 0) for r in rows], SCHEMA))
    assert kept.columns == ["doc_id", "text", "bits", "component_id"]
    assert sorted((r.doc_id or -1, r.text or "") for r in kept.collect()) == [(-1, ""), (2, text), (9, "another text")]


def test_empty_table_and_bad_distance(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert simhash.near_duplicates(empty).count() == 0
    assert simhash.drop_near_duplicates(empty).count() == 0
    with pytest.raises(ValueError):
        simhash.near_duplicates(empty, max_distance=4)
