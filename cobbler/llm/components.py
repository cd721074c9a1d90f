"""Connected components of a graph given as pairs of ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Label the ids of ``links`` (long columns ``a``, ``b``) with their component's smallest id.

    Returns ``id`` and ``component`` for every id that has a link to another one; links of an id
    to itself and links with a null are ignored, and no links give no rows.

    Alternates "large star" and "small star" steps: every id hands its larger, then its smaller
    neighbours to the smallest id it knows, until nothing changes. The number of links never
    grows, and minima are aggregated before they are shuffled, so a large component does not
    gather in one task.
    """
    pairs = stored(_ordered(links), "links")
    state = _state(pairs)
    while state[0]:
        pairs = stored(_small_star(_large_star(pairs)), "links")
        before, state = state, _state(pairs)
        if state == before:
            break
    return pairs.select(F.col("b").alias("id"), F.col("a").alias("component"))


def _ordered(links: DataFrame) -> DataFrame:
    """Each link once, smaller id first."""
    return (links.where("a != b")
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def _state(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _large_star(pairs: DataFrame) -> DataFrame:
    """Link the larger neighbours of every id to its smallest neighbour, or to itself."""
    ways = pairs.select(F.col("a").alias("id"), F.col("b").alias("other")).unionByName(
        pairs.select(F.col("b").alias("id"), F.col("a").alias("other")))
    lowest = ways.groupBy("id").agg(F.min(F.least("id", "other")).alias("low"))
    return _ordered(ways.where("other > id").join(lowest, "id").select(
        F.col("low").alias("a"), F.col("other").alias("b")))


def _small_star(pairs: DataFrame) -> DataFrame:
    """Link every id and its smaller neighbours to the smallest of them."""
    lowest = pairs.groupBy("b").agg(F.min("a").alias("low"))
    moved = pairs.join(lowest, "b").select(F.col("low").alias("a"), F.col("a").alias("b"))
    return _ordered(moved.unionByName(lowest.select(F.col("low").alias("a"), "b")))
