"""The similarity join against a comparison of all pairs."""

from __future__ import annotations

import random

import pytest

from cobbler.llm import jaccard


def plain(docs, words, percent):
    sets = []
    for _, text in docs:
        w = (text or "").lower().split()
        sets.append({tuple(w[i:i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
    root = list(range(len(docs)))
    for i in range(len(docs)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                root = [root[i] if r == root[j] else r for r in root]
    out = []
    for i, (doc, _) in enumerate(docs):
        ids = [d for (d, _), r in zip(docs, root) if r == root[i] and d is not None]
        out.append((doc, len(sets[i]), min(ids) if ids else None))
    return sorted(out, key=str)


def made_up_documents() -> list[tuple]:
    """Made up: chains of edited copies of one text, texts that share a passage, exact copies and odd rows."""
    rng = random.Random(5)
    word = lambda: rng.choice(["red", "fox", "shoe", "lace", "sole", "heel"]) + str(rng.randrange(50))
    base, passage = [word() for _ in range(120)], " ".join(word() for _ in range(30))
    docs = []
    for i in range(60):
        if i % 10 == 0:
            text = list(base)
        text[rng.randrange(len(text))] = word()
        docs.append((i, " ".join(text)))
    docs += [(100 + i, " ".join(word() for _ in range(20)) + " " + passage) for i in range(20)]
    docs += [(200, "One two"), (201, "one  TWO"), (202, "two one"), (203, None), (204, ""), (205, " \n "), (206, "five words are just enough"),
             (207, docs[3][1]), (207, docs[3][1]), (None, docs[3][1]), (None, "nobody knows this one text"), (208, " ".join(base * 40))]
    return docs


@pytest.mark.parametrize("tile", [4_000_000, 800])
@pytest.mark.parametrize("percent", [80, 60])
def test_no_link_is_missed(spark, monkeypatch, tile, percent):
    monkeypatch.setattr(jaccard, "TILE_SHINGLES", tile)
    docs = made_up_documents()
    found = jaccard.similar_documents(spark.createDataFrame(docs, "doc_id long, text string").repartition(3), 5, percent)
    assert sorted(map(tuple, found.collect()), key=str) == plain(docs, 5, percent)


def test_empty_table_and_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string").selectExpr("*", "1 as set_id", "2 as tile", "3 as shingle")
    assert jaccard.similar_documents(docs.limit(0)).count() == 0
    assert [tuple(r) for r in jaccard.similar_documents(docs).collect()] == [(1, 1, 1)]
