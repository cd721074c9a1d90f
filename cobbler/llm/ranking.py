"""Lexical search in reverse: documents stream through an inverted index of the queries' terms."""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored

# Terms are runs of digits, ASCII letters in lower case and all characters beyond ASCII; other bytes become spaces.
TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))
INDEX_BYTES, INDEX_ITEMS = 16 << 20, 20_000  # of items in one index; more items take more indexes, each with its own pass
SCORES_AT_ONCE = 1 << 20
COUNTED = "doc_id long, n long, terms array<int>, counts array<int>"
FOUND = "item_id long, doc_id long, score long"


def terms_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(TERM_BYTES).split()


@dataclass
class Index:
    """Which items hold a term: those of term ``t`` are ``items[starts[t]:starts[t + 1]]``, numbers into ``item_ids``."""

    item_ids: list[int | None]
    numbers: dict[bytes, int]
    starts: np.ndarray
    items: np.ndarray


@dataclass
class Corpus:
    """What a score needs to know of all documents: how many have terms, how many terms, and the terms' weights."""

    documents: int
    terms: int
    weights: np.ndarray


def index_of(item_ids: list[int | None], texts: list[bytes | None]) -> Index:
    """Index the items; those that share an id count as one item that holds the terms of all."""
    held: dict[int | None, set[bytes]] = {}
    for item, text in zip(item_ids, texts):
        held.setdefault(item, set()).update(terms_of(text))
    postings: dict[bytes, list[int]] = {}
    for i, terms in enumerate(held.values()):
        for term in sorted(terms):
            postings.setdefault(term, []).append(i)
    return Index(list(held), {term: t for t, term in enumerate(postings)},
                 np.cumsum([0, *map(len, postings.values())]), np.array([i for p in postings.values() for i in p], np.int64))


def best_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents that score highest for each item, over all documents.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and ``text``; other columns are ignored. Returns
    ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``, a whole number above 0 that grows with the item's terms in the
    document, their rarity and the shortness of the document. Equal scores rank by ascending ``doc_id``, a null one last.

    A null or empty text has no terms: such an item finds nothing, such a document is never found and doesn't count. Each
    repeated document row is a document of its own. An item that finds fewer than ``k`` documents has fewer rows.

    Every task keeps the best ``k`` documents per item while it reads, and only these are merged.
    """
    wanted = items.select(F.col("item_id").cast("long"), "text")
    n, size = wanted.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    blocks = max(1, math.ceil(n / INDEX_ITEMS), math.ceil(size / INDEX_BYTES))
    block = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    found = reduce(DataFrame.unionByName, [_found(docs, wanted.where(block == b), k) for b in range(blocks)])
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def _found(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """Each task's best ``k`` documents for the items of one index."""
    rows = items.toArrow()
    index = index_of(rows["item_id"].to_pylist(), rows["text"].cast(pa.binary()).to_pylist())
    shared = docs.sparkSession.sparkContext.broadcast(index)
    counted = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_count(shared), COUNTED), "term-counts")
    totals = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = counted.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    frequency = np.zeros(len(index.numbers), np.int64)
    frequency[holding["term"].to_numpy()] = holding["count"].to_numpy()
    weights = [math.floor(1000 * math.log((2 * totals[0] + 2) / (2 * df + 1))) for df in frequency.tolist()]
    return counted.mapInArrow(_rank(shared, Corpus(*totals, np.array(weights, np.int64)), k), FOUND)


def _count(shared):
    """Length and counts of the indexed terms of each document."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = shared.value.numbers.get
        for batch in batches:
            sizes, terms, counts = [], [], []
            for text in batch.column(1).cast(pa.binary()):
                words = terms_of(text.as_py())
                numbers = np.fromiter(map(find, words, repeat(-1)), np.int32, len(words))
                held, times = np.unique(numbers[numbers >= 0], return_counts=True)
                sizes.append(len(words))
                terms.append(held)
                counts.append(times)
            ends = pa.array(np.cumsum([0, *map(len, terms)]), pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate(x or [[]]), pa.int32())) for x in (terms, counts)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), *lists], ["doc_id", "n", "terms", "counts"])

    return count


def _rank(shared, corpus: Corpus, k: int):
    """Stream documents through the index, with one heap of at most ``k`` documents per item."""
    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        heaps: list[list[tuple]] = [[] for _ in index.item_ids]
        enough = np.ones(len(heaps))  # the score that a document must reach to enter
        step = max(1, SCORES_AT_ONCE // max(1, len(heaps)))
        for batch in batches:
            for start in range(0, batch.num_rows, step):
                part = batch.slice(start, step)
                scores = _scores(part, index, corpus)
                ids = part.column(0).to_pylist()
                for doc, item in zip(*(at.tolist() for at in np.nonzero(scores >= enough))):
                    heap = heaps[item]
                    entry = (int(scores[doc, item]), -math.inf if ids[doc] is None else -ids[doc])
                    if len(heap) < k:
                        heapq.heappush(heap, entry)
                    else:
                        heapq.heappushpop(heap, entry)
                    if len(heap) == k:
                        enough[item] = heap[0][0]
        rows = [(index.item_ids[i], None if name == -math.inf else -name, score) for i, heap in enumerate(heaps) for score, name in heap]
        yield pa.RecordBatch.from_arrays([pa.array([r[c] for r in rows], pa.int64()) for c in range(3)], ["item_id", "doc_id", "score"])

    return rank


def _scores(part: pa.RecordBatch, index: Index, corpus: Corpus) -> np.ndarray:
    """Scores of some documents (rows) for all items (columns); whole numbers, exact up to 2 ** 53."""
    n, n_items = part.column(1).to_numpy(), len(index.item_ids)
    terms, times = (part.column(c).flatten().to_numpy().astype(np.int64) for c in (2, 3))
    doc = np.repeat(np.arange(part.num_rows), part.column(2).value_lengths().to_numpy())
    length = 10 + 90 * n * corpus.documents // max(1, corpus.terms)
    worth = corpus.weights[terms] * (1_000_000_000 * times // (1000 * times + 8 * length[doc]))
    holders = index.starts[terms + 1] - index.starts[terms]
    at = np.arange(holders.sum()) + np.repeat(index.starts[terms] - (np.cumsum(holders) - holders), holders)
    cells = np.repeat(doc, holders) * n_items + index.items[at]
    return np.bincount(cells, np.repeat(worth, holders), part.num_rows * n_items).reshape(part.num_rows, n_items)
