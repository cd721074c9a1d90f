"""Exact nearest neighbours of binary codes by multi-index hashing with growing radii."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored
from .vectors import first_members, matrix, usable


def sign_codes(vectors: DataFrame, seed: int = 7) -> DataFrame:
    """``vec_id`` and a 64-bit ``code``: on which side of 64 fixed random planes the vector lies.

    Vectors that ``usable`` leaves out have no code.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = matrix(batch.column(1))
            planes = np.random.default_rng(seed).standard_normal((points.shape[1], 64))
            codes = np.packbits(points @ planes > 0, axis=1).view(">i8").astype(np.int64).reshape(-1)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(codes)], ["vec_id", "code"])

    return usable(vectors).mapInArrow(encode, "vec_id long, code long")


def nearest_codes(codes: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The ``k`` rows nearest to each query by Hamming distance, exactly.

    ``codes`` needs ``vec_id`` and ``code`` (long); ``is_query`` is a condition on ``vec_id``. Returns ``query_id``,
    ``rank`` (from 1), ``vec_id`` and ``distance``, ties to the smaller ``vec_id``; a query is not its own
    neighbour, and has fewer rows where the table has. Rows with a null are ignored, repeated rows count once.

    Codes are cut into segments of about log2(n) bits. Two codes at most ``segments x (r + 1) - 1`` bits apart are
    within ``r`` bits of each other in some segment, so looking up all segment values within ``r`` finds every
    code that near. The radius grows until this bound covers a query's kth neighbour, or until the lookups would reach
    as many codes as there are; then the queries left are compared with each code. Equal codes
    are searched once, whether they are queries or candidates.

    Lookups are many rows from few queries, which size estimates miss, so their joins are always shuffled.
    """
    codes = stored(codes.select("vec_id", "code").dropna(), "codes")
    distinct = stored(codes.groupBy("code").agg(F.min("vec_id").alias("first")), "codes")
    members = stored(first_members(codes, "code", k + 1), "codes")
    n = distinct.count()
    segments = min(8, math.ceil(64 / math.log2(max(n, 2))))
    width = math.ceil(64 / segments)
    index = distinct.select(_segments(segments, width), "code", "first")
    pending = stored(codes.where(is_query).select(F.col("code").alias("query")).distinct(), "codes")
    apart = F.bit_count(F.col("query").bitwiseXOR(F.col("code")))
    best = Window.partitionBy("query").orderBy("distance", "first")
    order = Window.partitionBy("query").orderBy("distance", "vec_id")
    answers, total = [], members.count()
    for radius in range(width + 1):
        bound = segments * (radius + 1) - 1
        n_masks = sum(math.comb(width, i) for i in range(radius + 1))
        last = bound >= 64 or segments * n_masks >= 1 << width
        if last:
            near = pending.crossJoin(distinct)
        else:
            masks = np.arange(1 << width)
            masks = F.lit(masks[np.bitwise_count(masks) <= radius])
            probes = (pending.select(_segments(segments, width, "query"), "query").withColumn("mask", F.explode(masks))
                      .select("segment", F.col("value").bitwiseXOR(F.col("mask")).alias("value"), "query"))
            near = probes.join(index.hint("merge"), ["segment", "value"]).where((apart <= bound) & _first_found(segments, width, radius))
        # Every code has a row, so the best k + 1 rows are among those of the best k + 1 codes.
        near = near.select("query", "code", "first", apart.alias("distance")).withColumn("nth", F.row_number().over(best)).where(F.col("nth") <= k + 1)
        found = stored(near.drop("nth").join(members.hint("merge"), "code").withColumn("nth", F.row_number().over(order))
                       .where(F.col("nth") <= k + 1).select("query", "vec_id", "distance"), "near")
        if last:
            answers.append(found)
            break
        full = found.groupBy("query").count().where(F.col("count") >= min(k + 1, total)).select("query")
        answers.append(found.join(full, "query"))
        pending = stored(pending.join(full, "query", "left_anti"), "codes")
        if pending.isEmpty():
            break
    queries = codes.where(is_query).select(F.col("vec_id").alias("query_id"), F.col("code").alias("query")).distinct()
    order = Window.partitionBy("query_id").orderBy("distance", "vec_id")
    return (queries.join(reduce(DataFrame.unionByName, answers).hint("merge"), "query").where("vec_id != query_id")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "distance"))


def _segment(code: str | Column, i: int, width: int) -> Column:
    return F.shiftrightunsigned(code, i * width).bitwiseAND((1 << min(width, 64 - i * width)) - 1)


def _first_found(segments: int, width: int, radius: int) -> Column:
    """Whether no earlier segment finds the same pair of ``query`` and ``code``, so that each pair counts once."""
    differ = F.col("query").bitwiseXOR(F.col("code"))
    return reduce(lambda a, b: a & b, [(F.col("segment") <= i) | (F.bit_count(_segment(differ, i, width)) > radius) for i in range(segments)])


def _segments(segments: int, width: int, code: str = "code") -> Column:
    """One row per segment of a code: its number and value."""
    return F.inline(F.array(*[F.struct(F.lit(i).alias("segment"), _segment(code, i, width).alias("value")) for i in range(segments)]))
