"""Mixing the sources of a corpus to target sizes by entropy balancing."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import cycle

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .keys import ROW_KEY, row_key
from .storage import stored

PRIOR_WORDS = 50  # short documents count as this much longer, which keeps them near one copy
TOLERANCE = 1e-4
PARTS = 1024  # parts of a group of equally long documents that are ranked on their own


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most_copies: int = 3) -> DataFrame:
    """How often to take each document so that the sources share the corpus by weight.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; other columns are ignored. ``weights`` go to the
    sources in code point order, null last, and repeat. A source's target stops at ``most_copies`` times its
    size; the excess is shared by weight among the others. Sizes are counted in words that ASCII white space
    separates. Returns per input row ``doc_id``, ``id_key`` and ``text_key`` (the row's key), ``size``,
    ``source_size``, ``target`` (both of its source) and ``copies`` (0 to ``most_copies``). An empty text
    is taken once. Reruns give the same result.

    Documents get the rates closest to one, in relative entropy, that meet every source's target:
    ``exp(tilt x size / (size + PRIOR_WORDS))``, with one tilt per source. Newton steps on the convex dual find the
    tilts; each step sums over the lengths that documents have, in Spark. Only totals per source are collected.
    """
    sized = stored(_sized(docs), "sizes")
    lengths = stored(sized.groupBy("source_key", "size").agg(F.count("*").alias("n")), "lengths")
    sources = _targets({r.source_key: r.total for r in lengths.groupBy("source_key").agg(F.sum(F.expr("n * size")).alias("total")).collect()},
                       weights, most_copies)
    sources["tilt"] = _tilts(lengths, sources, most_copies)
    table = _frame(docs, sources)
    copies = (lengths.join(F.broadcast(table), "source_key").groupBy("source_key")
              .applyInPandas(_rounded(most_copies), "source_key string, size long, n long, taken long"))
    return _dealt(sized, copies).join(F.broadcast(table), "source_key").select(
        "doc_id", *ROW_KEY, "size", F.col("total").alias("source_size"), "target", "copies")


def take_mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most_copies: int = 3) -> DataFrame:
    """The mixed corpus: every row of ``docs`` as often as ``mix`` takes it, all columns unchanged."""
    copies = mix(docs, weights, most_copies).groupBy(*ROW_KEY).agg(F.sum("copies").alias("copies"), F.count("*").alias("rows"))
    rows = docs.select(F.struct("*").alias("doc"), *row_key()).join(copies.where("copies > 0"), ROW_KEY)
    nth = F.row_number().over(Window.partitionBy(*ROW_KEY).orderBy("rows"))  # repeated rows share their copies
    own = F.expr("copies div rows + if(nth <= copies % rows, 1, 0)")
    return rows.withColumn("nth", nth).select("doc", F.explode(F.array_repeat(F.lit(0), own.cast("int"))).alias("copy")).select("doc.*")


def _sized(docs: DataFrame) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [len((t.as_py() or b"").split()) for t in batch.column(4).cast(pa.binary())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(sizes, pa.int64())],
                                             ["doc_id", *ROW_KEY, "source_key", "size"])

    source = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("source_key")
    return docs.select(F.col("doc_id").cast("long"), *row_key(), source, "text").mapInArrow(
        count, "doc_id long, id_key string, text_key long, source_key string, size long")


def _targets(totals: dict[str, int], weights: Sequence[float], most_copies: int) -> pd.DataFrame:
    """Share the sum of all sizes by weight, no source getting over ``most_copies`` times its own."""
    keys = sorted(totals, key=lambda k: (not k, k))  # the null source has an empty key
    out = pd.DataFrame({"source_key": keys, "total": [totals[k] for k in keys], "weight": [w for _, w in zip(keys, cycle(weights))]})
    out["target"], free, left = 0.0, np.ones(len(out), bool), float(sum(totals.values()))
    most = most_copies * out.total.to_numpy(float)
    while free.any():
        share = left * out.weight.to_numpy(float) / out.weight[free].sum()
        above = free & (share > most)
        if not above.any():
            out.loc[free, "target"] = share[free]
            break
        out.loc[above, "target"] = most[above]
        free, left = free & ~above, left - most[above].sum()
    return out


def _frame(docs: DataFrame, sources: pd.DataFrame) -> DataFrame:
    rows = list(sources[["source_key", "total", "target", "tilt"]].itertuples(index=False, name=None))
    return docs.sparkSession.createDataFrame(rows, "source_key string, total long, target double, tilt double")


def _tilts(lengths: DataFrame, sources: pd.DataFrame, most_copies: int) -> np.ndarray:
    """Newton's method for every source at once, kept within the bounds that earlier steps proved."""
    tilt, target = np.zeros(len(sources)), sources.target.to_numpy()
    # Documents of one word have the smallest share and need the widest bounds.
    low, high = (np.full(len(sources), x * (1 + PRIOR_WORDS)) for x in (-50.0, np.log(most_copies)))
    share = F.col("size") / (F.col("size") + PRIOR_WORDS)
    rate = F.exp(F.col("tilt") * share)
    words = F.col("n") * F.col("size")
    full = rate >= most_copies
    for _ in range(60):
        table = _frame(lengths, sources.assign(tilt=tilt))
        sums = lengths.join(F.broadcast(table), "source_key").groupBy("source_key").agg(
            F.sum(words * F.least(rate, F.lit(float(most_copies)))).alias("taken"),
            F.sum(F.when(full, 0.0).otherwise(words * share * rate)).alias("slope"))
        found = {r.source_key: (r.taken, r.slope) for r in sums.collect()}
        taken, slope = np.array([found[k] for k in sources.source_key], float).reshape(-1, 2).T
        short = target - taken
        if np.all(np.abs(short) <= TOLERANCE * target + 0.5):
            return tilt
        low, high = np.where(short > 0, tilt, low), np.where(short > 0, high, tilt)
        step = tilt + short / np.maximum(slope, 1e-9)
        tilt = np.where((step > low) & (step < high), step, (low + high) / 2)
    missed = sources.source_key[np.abs(short) > TOLERANCE * target + 0.5].tolist()
    raise RuntimeError(f"targets not met for the sources {missed}")


def _rounded(most_copies: int):
    """Whole copies for each length of one source, longest first; what rounding misses passes on."""
    def round_source(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("size", ascending=False)
        taken, owed = [], 0.0
        for size, n, tilt in zip(rows["size"].tolist(), rows["n"].tolist(), rows["tilt"]):
            if not size:
                taken.append(n)
                continue
            owed += n * size * min(most_copies, float(np.exp(tilt * size / (size + PRIOR_WORDS))))
            taken.append(min(max(round(owed / size), 0), n * most_copies))
            owed -= taken[-1] * size
        return rows.assign(taken=np.array(taken, np.int64))[["source_key", "size", "n", "taken"]]

    return round_source


def _dealt(sized: DataFrame, copies: DataFrame) -> DataFrame:
    """Deal the copies of each length out evenly; a hash of the rows' keys says who gets one more.

    Groups are ranked in parts, so that equally long documents never meet in one task.
    """
    group = ["source_key", "size"]
    rows = sized.withColumn("mark", F.xxhash64(*ROW_KEY)).withColumn("part", F.expr(f"pmod(mark, {PARTS})"))
    parts = rows.groupBy(*group, "part").agg(F.count("*").alias("in_part"))
    before = F.sum("in_part").over(Window.partitionBy(*group).orderBy("part")) - F.col("in_part")
    more = parts.withColumn("before", before).join(copies, group).select(
        *group, "part", F.expr("taken div n").alias("each"), F.expr("taken % n - before").alias("more"))
    nth = F.row_number().over(Window.partitionBy(*group, "part").orderBy("mark", *ROW_KEY))
    return rows.join(more, [*group, "part"]).withColumn("copies", F.col("each") + F.when(nth <= F.col("more"), 1).otherwise(0))
