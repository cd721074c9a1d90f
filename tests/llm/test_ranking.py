"""Lexical search against a plain ranking of every document for every item."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from cobbler.llm import ranking

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def plain(docs, items, k):
    counts = [(doc, Counter(terms(text))) for doc, text in docs]
    n_docs, n_terms = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    out = []
    for item in {i for i, _ in items}:
        wanted = {t for i, text in items if i == item for t in terms(text)}
        found = []
        for doc, c in counts:
            m = 10 + 90 * sum(c.values()) * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in wanted if t in c)
            if score > 0:
                found.append((-score, doc is None, doc))
        out += [(item, rank, doc, -score) for rank, (score, _, doc) in enumerate(sorted(found)[:k], 1)]
    return out


# Made up: ties, repeated documents, missing ids and texts, terms beyond ASCII and an item given twice.
DOCS = [(1, "The red fox"), (2, "the RED fox"), (3, "red red red"), (4, None), (5, ""), (6, "...!"), (7, "Ünter füchsen: fox-trot 42"),
        (8, "fox " * 5000), (8, "fox " * 5000), (None, "The red fox"), (9, "blue\x00fox\x7fred"), (10, "no match")]
ITEMS = [(1, "red fox"), (1, "trot"), (2, "Füchsen 42"), (3, None), (4, "nowhere"), (5, "the")]


@pytest.mark.parametrize("blocks", [20_000, 2])
def test_same_ranking_as_a_plain_search(spark, monkeypatch, blocks):
    monkeypatch.setattr(ranking, "INDEX_ITEMS", blocks)
    docs = spark.createDataFrame(DOCS, "doc_id long, text string").repartition(3)
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    for k in (2, 10):
        found = ranking.best_documents(docs, items, k).collect()
        assert sorted(map(tuple, found), key=lambda r: r[:2]) == sorted(plain(DOCS, ITEMS, k), key=lambda r: r[:2])


def test_empty_tables_and_clashing_columns(spark):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string").selectExpr("*", "1 as n", "2 as terms", "3 as score")
    items = spark.createDataFrame(ITEMS, "item_id long, text string").selectExpr("*", "1 as doc_id")
    assert ranking.best_documents(docs.limit(0), items).count() == 0
    assert ranking.best_documents(docs, items.limit(0)).count() == 0
    assert ranking.best_documents(docs, items).columns == ["item_id", "rank", "doc_id", "score"]
