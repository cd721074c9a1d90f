"""Joins that split hot keys.

A foreign key such as the best-selling product or a wholesale account can hold
a large share of a child table's rows. In a shuffled join every row of one key
value goes to one task, so such a key makes one task as large as a big part
of the table. A key value is hot when it holds more than one task's even share
of the rows, so there are never more hot values than shuffle partitions.
``hot_keys`` finds them for any number of keys with one small sketch per task
and no shuffle of rows; ``salted_join`` spreads the rows of each over as many
join keys as it fills shares, and repeats only the matching row of the other
side. Rows go to a part by their position in the input, so equal rows spread too.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PART = "_part"
# Values the sketch tracks per shuffle partition; its count errors stay well below one task's share.
TRACKED = 16
MOST_TRACKED = 1_000_000


def hot_keys(df: DataFrame, keys: dict[str, list[Column]]) -> dict[str, dict[int, int]]:
    """Per named key: hash of each hot value -> number of parts its rows should be split into."""
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    names = list(keys)
    hashes = df.select(*[F.xxhash64(*keys[n]).alias(f"k{i}") for i, n in enumerate(names)])
    top = [F.expr(f"approx_top_k(k{i}, {tasks}, {min(TRACKED * tasks, MOST_TRACKED)})").alias(f"k{i}")
           for i in range(len(names))]
    found = hashes.agg(F.count(F.lit(1)).alias("n"), *top).first()
    share = found["n"] / tasks
    return {name: {x["item"]: math.ceil(x["count"] / share) for x in found[f"k{i}"] or []
                   if x["count"] > max(share, 1)}
            for i, name in enumerate(names)}


def with_parts(df: DataFrame, keys: dict[str, list[Column]], hot: dict[str, dict[int, int]]) -> DataFrame:
    """Add for each named key with hot values the part, ``part_name(name)``, of its value that each row belongs to.

    Do this where the rows are read, before any shuffle, so that a repeated task numbers them alike.
    """
    position = F.xxhash64(F.monotonically_increasing_id())
    return df.select("*", *[F.pmod(position, _parts(keys[n], hot[n])).cast("int").alias(part_name(n)) for n in keys if hot[n]])


def part_name(key: str) -> str:
    return f"{PART}_{key}"


def with_part(big: DataFrame, on: list[str], hot: dict[int, int]) -> DataFrame:
    """Add the part of its key value that each row belongs to: always 0 unless the value is hot."""
    return with_parts(big, {"on": [F.col(c) for c in on]}, {"on": hot}).withColumnRenamed(part_name("on"), PART)


def _parts(key: list[Column], hot: dict[int, int]) -> Column:
    value = F.xxhash64(*key)
    sizes = F.create_map(*[F.lit(x).cast("bigint") for item in hot.items() for x in item])
    return F.when(value.isin(*hot), sizes[value]).otherwise(F.lit(1).cast("bigint"))


def salted_join(big: DataFrame, small: DataFrame, on: list[str], how: str = "left",
                hot: dict[int, int] | None = None, part: str | None = None) -> DataFrame:
    """``big.join(small, on, how)`` with the hot key values of ``big`` spread over several tasks.

    ``small`` must hold one row per key value. ``how`` is one of ``inner``,
    ``left``, ``left_semi`` and ``left_anti``. ``hot`` is one entry of what
    ``hot_keys`` returns, found from ``big`` by default; without hot values
    this is the plain join. ``part`` names the column of ``big`` that ``with_parts`` added for this key, if it did.
    """
    if hot is None:
        hot = hot_keys(big, {"on": [F.col(c) for c in on]})["on"]
    if not hot:
        return big.join(small, on, how)
    types = dict(big.dtypes)  # equal values of different types have different hashes
    parts = _parts([F.col(c).cast(types[c]) for c in on], hot)
    repeated = small.withColumn(PART, F.explode(F.sequence(F.lit(0), (parts - 1).cast("int"))))
    split = big.withColumnRenamed(part, PART) if part else with_part(big, on, hot)
    return split.join(repeated, on + [PART], how).drop(PART)
