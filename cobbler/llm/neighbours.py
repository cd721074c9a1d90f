"""Approximate nearest neighbours by multiprobe p-stable hashing."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored
from .vectors import first_members, matrix, usable

# Numbers of tables and of hashes in each, and widths of a hash cell in units of the longest vector, to choose from.
TABLES, HASHES, WIDTHS = (1, 2, 3), (2, 4, 8), (0.6, 1.2, 2.4, 4.8, 9.6)
MOST_PROBES = 400  # buckets that a query visits in one table
FIT_ROWS, FIT_QUERIES = 8_000, 100  # rows and queries that the hashes are fitted on
PART_ROWS, PART_QUERIES = 10_000, 2_000  # of one bucket that a task compares at once
WANTED_RECALL = 0.95


class Hashes:
    """Tables of ``floor((a x + b) / width)`` for normally distributed ``a``.

    Vectors get one more component that makes them equally long, and queries a zero there: then the
    nearest vectors are those with the largest inner product.
    """

    def __init__(self, dimensions: int, tables: int, hashes: int, width: float, longest: float, seed: int = 11):
        rng = np.random.default_rng(seed)
        self.planes = rng.standard_normal((tables, dimensions + 1, hashes))
        self.width, self.longest, self.probes = width, longest, MOST_PROBES
        self.offsets = rng.random((tables, 1, hashes)) * width
        moves = [np.zeros(hashes, np.int64)]
        for n in range(1, min(hashes, 4) + 1):
            for at, by in product(combinations(range(hashes), n), product((-1, 1), repeat=n)):
                moves.append(np.zeros(hashes, np.int64))
                moves[-1][list(at)] = by
        self.moves = np.array(moves)
        self.radix = 1009 ** np.arange(hashes)[::-1]

    def _places(self, points: np.ndarray, last: np.ndarray) -> np.ndarray:
        return (np.c_[points, last] / self.longest @ self.planes + self.offsets) / self.width

    def buckets(self, points: np.ndarray) -> np.ndarray:
        """The bucket of each vector, one row per table."""
        rest = np.sqrt(np.maximum(self.longest ** 2 - (points ** 2).sum(axis=1), 0))
        return np.floor(self._places(points, rest)).astype(np.int64) @ self.radix

    def probed(self, queries: np.ndarray) -> np.ndarray:
        """For each table and query, buckets in the order in which they are likely to hold neighbours.

        A bucket's cost is the sum of the squared distances to the cell walls on the way to it.
        """
        places = self._places(queries, np.zeros(len(queries)))
        cell = np.floor(places)
        below = places - cell
        cost = below ** 2 @ (self.moves == -1).T + (1 - below) ** 2 @ (self.moves == 1).T
        best = np.argsort(cost, axis=2, kind="stable")[:, :, :self.probes]
        return (cell.astype(np.int64) @ self.radix)[:, :, None] + (self.moves @ self.radix)[best]


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` rows with the largest inner product found for each query.

    ``vectors`` needs ``vec_id`` and ``embedding``; ``is_query`` is a condition on ``vec_id``. Returns ``query_id``,
    ``rank`` (from 1), ``vec_id`` and ``score``, ties to the smaller ``vec_id``; a query is not its own neighbour.
    Rows that ``usable`` leaves out take no part, repeated rows count once.

    Every vector is indexed. Tables, hashes, cell width and probed buckets are those that find ``WANTED_RECALL`` of the true
    neighbours with the least work on a sample of at most ``FIT_ROWS`` rows, where they are farther away than in
    the whole table. Equal vectors are compared once, and a large or much asked bucket is compared in parts.
    """
    rows = stored(usable(vectors), "vectors")
    points = stored(rows.groupBy("embedding").agg(F.min("vec_id").alias("point")), "vectors")
    sample = points.orderBy(F.xxhash64("point")).limit(FIT_ROWS).toArrow()
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x))
    hashes = fitted(matrix(sample["embedding"]), points.agg(F.max(length)).first()[0] or 1.0, k)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for table, buckets in enumerate(hashes.buckets(matrix(batch.column(0)))):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(buckets), table, np.int32)), pa.array(buckets), batch.column(1), batch.column(0)],
                                                 ["table", "bucket", "point", "embedding"])

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                part = batch.slice(start, 200)
                for table, buckets in enumerate(hashes.probed(matrix(part.column(0)))):
                    at = pa.array(np.repeat(np.arange(part.num_rows), buckets.shape[1]))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(buckets.size, table, np.int32)), pa.array(buckets.reshape(-1)), part.column(1).take(at), part.column(0).take(at)],
                        ["table", "bucket", "point", "embedding"])

    row = "table int, bucket long, point long, embedding array<double>"
    indexed = points.select("embedding", "point").mapInArrow(index, row)
    asked = rows.where(is_query).join(points, "embedding").select("vec_id", "point")
    queries = points.join(asked.select("point").distinct(), "point").select("embedding", "point").mapInArrow(probe, row)
    bucket, key = ["table", "bucket"], ["table", "bucket", "part", "ask"]
    in_parts = lambda rows, most, name: rows.groupBy(bucket).agg(F.ceil(F.count("*") / most).cast("int").alias(name))
    sizes = in_parts(indexed, PART_ROWS, "parts").join(in_parts(queries, PART_QUERIES, "asks"), bucket)
    own = lambda parts: F.pmod(F.xxhash64("point"), parts).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.col(parts) - 1))
    left = indexed.join(sizes, bucket).withColumn("part", own("parts")).withColumn("ask", every("asks")).select(*key, "point", "embedding")
    right = queries.join(sizes, bucket).withColumn("ask", own("asks")).withColumn("part", every("parts")).select(
        *[F.col(c).alias(f"q_{c}") for c in (*key, "point", "embedding")])
    scored = left.groupBy(*key).cogroup(right.groupBy(*[f"q_{c}" for c in key])).applyInArrow(
        _compare(k + 1), "query long, point long, score double").groupBy("query", "point").agg(F.max("score").alias("score"))

    # A point is the smallest id of its equal vectors, so the best k + 1 points hold the best k + 1 rows.
    first = Window.partitionBy("query").orderBy(F.desc("score"), "point")
    near = scored.withColumn("nth", F.row_number().over(first)).where(F.col("nth") <= k + 1).drop("nth")
    members = first_members(rows.join(points, "embedding").select("point", "vec_id"), "point", k + 1)
    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    found = near.join(members, "point").withColumn("nth", F.row_number().over(best)).where(F.col("nth") <= k + 1)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (asked.distinct().select(F.col("vec_id").alias("query_id"), F.col("point").alias("query"))
            .join(found.select("query", "vec_id", "score"), "query").where("vec_id != query_id")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def fitted(sample: np.ndarray, longest: float, k: int) -> Hashes:
    """The hashes that find enough true neighbours of the sample with the least work; wide cells always find enough."""
    queries = sample[:FIT_QUERIES]
    products = queries @ sample.T
    np.fill_diagonal(products, -np.inf)
    true = np.argsort(-products, axis=1)[:, :min(k, len(sample) - 1)]
    best, least = None, math.inf
    for tables, hashes, width in product(TABLES, HASHES, WIDTHS):
        tried = Hashes(sample.shape[1], tables, hashes, width, longest)
        work = _work(tried, sample, queries, true, k)
        if best is None or work < least:
            best, least = tried, work
    return best


def _work(hashes: Hashes, sample: np.ndarray, queries: np.ndarray, true: np.ndarray, k: int) -> float:
    """Set the fewest probes that find ``WANTED_RECALL`` and return the rows that a query then handles; infinite if none do."""
    if not true.size:
        return 0
    buckets, order = hashes.buckets(sample), hashes.probed(queries)
    first = np.full(true.shape, math.inf)  # how many probes it takes to find each true neighbour
    sizes = np.zeros(order.shape)
    for table, own in enumerate(buckets):
        names, counts = np.unique(own, return_counts=True)
        at = np.minimum(np.searchsorted(names, order[table]), len(names) - 1)
        sizes[table] = np.where(names[at] == order[table], counts[at], 0)
        for i, probes in enumerate(order[table]):
            same = probes[None, :] == own[true[i]][:, None]
            first[i] = np.minimum(first[i], np.where(same.any(axis=1), same.argmax(axis=1) + 1, math.inf))
    needed = np.quantile(first, WANTED_RECALL, method="higher")
    if needed == math.inf:  # out of reach for too many
        return math.inf
    hashes.probes = int(needed)
    visited = sizes[:, :, :hashes.probes]
    return (visited + (visited > 0) * 2 * (k + 1)).sum() / len(queries)  # each visit ships a query and returns its best


def _compare(most: int):
    """The best candidates of one bucket for each query that probes it; ties go to the smaller id."""
    def compare(points: pa.Table, queries: pa.Table) -> pa.Table:
        found = []
        if points.num_rows and queries.num_rows:
            ids, candidates = points["point"].to_numpy(), matrix(points["embedding"])
            names, wanted = queries["q_point"].to_numpy(), matrix(queries["q_embedding"])
            longest = np.sqrt((candidates ** 2).sum(axis=1).max())
            for start in range(0, len(names), 200):
                part = wanted[start:start + 200]
                products = part @ candidates.T
                if len(ids) > most:  # leave room for rounding: the exact scores decide
                    cut = np.partition(products, -most, axis=1)[:, -most] - 1e-12 * longest * np.sqrt((part ** 2).sum(axis=1))
                    asked, at = np.nonzero(products >= cut[:, None])
                else:
                    asked, at = np.divmod(np.arange(products.size), len(ids))
                scores = np.concatenate([(part[asked[i:i + 50_000]] * candidates[at[i:i + 50_000]]).sum(axis=1) for i in range(0, len(at), 50_000)])
                order = np.lexsort((ids[at], -scores, asked))
                asked, at, scores = asked[order], at[order], scores[order]
                kept = np.arange(len(asked)) - np.searchsorted(asked, asked) < most
                found.append((names[start + asked[kept]], ids[at[kept]], scores[kept]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
        return pa.table(dict(zip(("query", "point", "score"), columns)))

    return compare
