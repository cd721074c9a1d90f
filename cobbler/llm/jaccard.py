"""Exact similarity join of documents by the Jaccard similarity of their word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .components import connected_components
from .keys import ROW_KEY, row_key
from .storage import stored

CELLS_LOG2 = 20  # of the table that tells frequent shingles from rare ones
PIECES = 16  # that the table is summed up in
TILE_SHINGLES = 4_000_000  # in the sets that a task compares at once


def shingles(text: bytes | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of a text's shingles of ``words`` words; A-Z in lower case. A shorter text is one shingle."""
    found = (text or b"").lower().split()  # on bytes, both touch ASCII only
    if not found:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    size = min(words, len(found))
    mixed = np.full(len(found) - size + 1, size, np.uint64)
    for i in range(size):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + len(mixed)]
    mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    mixed = np.sort(mixed ^ mixed >> np.uint64(32))
    return mixed[np.r_[True, mixed[1:] != mixed[:-1]]]


def similar_documents(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least ``percent`` % of their shingle sets.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored. Returns one row per input row, repeated rows
    included: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id`` reachable over links. A text of
    fewer words than a shingle is one shingle. A null or empty text has none and is linked with nothing. A null ``doc_id``
    is never the smallest unless a component has no other.

    No link is missed. Two similar sets share one of their rarest shingles and differ little in size. So the sets that hold
    such a shingle are sorted by size and cut into bands wherever the next one is too large to be similar; each band goes to
    the tile of its first set. In a tile, bit counts of hashed bitmaps bound the overlap from above, and only pairs
    that may reach it are intersected. Equal sets are compared once. A hot tile is compared in parts, each with the
    tile's first set; only sets not linked to that one then visit the other parts.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must lie between 1 and 100")
    rows = stored(rare_shingles(docs, shingle_words, percent, shingle_frequency(docs, shingle_words)), "shingle-sets")
    first = F.min(F.struct(*ROW_KEY)).alias("first")
    sets = stored(rows.where("n_shingles > 0").groupBy("set_id").agg(first, F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("n"))
                  .select("set_id", "first.*", "doc_id", "n"), "distinct-sets")
    placed = stored(_tiles(rows.join(sets, ["set_id", *ROW_KEY], "left_semi"), sets, percent), "tiles")
    texts = docs.select(*row_key(), "text")
    links = stored(_links(placed, texts, shingle_words, percent), "links")
    groups = connected_components(links)
    hot = placed.where("parts > 1")
    if not hot.isEmpty():
        links = links.unionByName(_links(_visits(hot, groups), texts, shingle_words, percent, visitors=True))
        groups = connected_components(links)
    labelled = sets.join(groups, sets.set_id == groups.id, "left").select(
        "set_id", "doc_id", F.coalesce("component", "set_id").alias("component"))
    smallest = labelled.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    owners = labelled.join(smallest, "component").select("set_id", "component_id")
    return rows.drop("rare").join(owners, "set_id", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def shingle_frequency(docs: DataFrame, words: int) -> np.ndarray:
    """How many documents hold a shingle of each cell, a cell being a range of hashes; tables of any size fill one array."""
    size = (1 << CELLS_LOG2) // PIECES

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << CELLS_LOG2, np.int64)
        for batch in batches:
            for text in batch.column(0).cast(pa.binary()):
                np.add.at(counts, _cells(shingles(text.as_py(), words)), 1)
        pieces = [zstandard.compress(piece.tobytes()) for piece in counts.reshape(PIECES, size)]
        yield pa.RecordBatch.from_arrays([pa.array(range(PIECES), pa.int32()), pa.array(pieces, pa.binary())], ["piece", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for piece, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                sums[piece] = sums.get(piece, 0) + np.frombuffer(zstandard.decompress(counts.as_py()), np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([s.tobytes() for s in sums.values()], pa.binary())],
                                         ["piece", "counts"])

    row = "piece int, counts binary"
    found = docs.select("text").mapInArrow(count, row).repartition("piece").mapInArrow(add, row).toArrow()
    counts = np.zeros((PIECES, size), np.int64)
    for piece, sums in zip(found["piece"].to_pylist(), found["counts"]):
        counts[piece] = np.frombuffer(sums.as_py(), np.int64)
    return counts.reshape(-1)


def _cells(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - CELLS_LOG2)).astype(np.int64)


def rare_shingles(docs: DataFrame, words: int, percent: int, frequency: np.ndarray) -> DataFrame:
    """Each document's set: ``set_id`` (equal for equal sets), ``n_shingles`` and ``rare``, its rarest shingles.

    Sets that have ``percent`` % of their union in common differ in so few shingles that they share one of the rare ones.
    """
    shared = docs.sparkSession.sparkContext.broadcast(frequency)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes, rare = [], [], []
            for text in batch.column(3).cast(pa.binary()):
                found = shingles(text.as_py(), words)
                most = len(found) - -(-percent * len(found) // 100) + 1 if len(found) else 0
                rare.append(found[np.lexsort((found, shared.value[_cells(found)]))[:most]])
                ids.append(xxhash.xxh3_64_intdigest(found.tobytes()))
                sizes.append(len(found))
            lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, rare)]), pa.int32()),
                                             pa.array(np.concatenate(rare).view(np.int64) if rare else [], pa.int64()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(np.array(ids, np.uint64).view(np.int64)), pa.array(sizes, pa.int64()), lists],
                                             ["doc_id", *ROW_KEY, "set_id", "n_shingles", "rare"])

    wanted = docs.select(F.col("doc_id").cast("long"), *row_key(), "text")
    return wanted.mapInArrow(read, "doc_id long, id_key string, text_key long, set_id long, n_shingles long, rare array<long>")


def _tiles(rows: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Where each set is compared: ``tile``, named by its first set, and ``part`` of ``parts``."""
    same = Window.partitionBy("shingle").orderBy("n_shingles", "set_id")
    smaller = F.lag("n_shingles").over(same)
    starts = F.when(smaller.isNull() | (100 * smaller < percent * F.col("n_shingles")), F.col("set_id"))
    met = (rows.select("set_id", "n_shingles", F.explode("rare").alias("shingle")).withColumn("starts", starts)
           .withColumn("tile", F.last("starts", ignorenulls=True).over(same)).where("tile != set_id").select("tile", "set_id").distinct())
    members = met.unionByName(met.select("tile", F.col("tile").alias("set_id")).distinct()).join(sets.drop("doc_id"), "set_id")
    parts = members.groupBy("tile").agg(F.ceil(F.sum("n") / TILE_SHINGLES).cast("int").alias("parts"))
    every = F.sequence(F.lit(0), F.col("parts") - 1)
    own = F.array(F.pmod("set_id", "parts").cast("int"))
    return members.join(parts, "tile").select(
        "tile", "parts", F.explode(F.when(F.col("set_id") == F.col("tile"), every).otherwise(own)).alias("part"),
        "set_id", *ROW_KEY, F.lit(False).alias("visits"))


def _visits(hot: DataFrame, groups: DataFrame) -> DataFrame:
    """Hot tiles again, where the sets that aren't linked to the tile's first one visit the parts they don't belong to."""
    found = groups.select(F.col("id").alias("set_id"), "component")
    firsts = groups.select(F.col("id").alias("tile"), F.col("component").alias("tile_component"))
    apart = hot.where("set_id != tile").join(found, "set_id", "left").join(firsts, "tile", "left").where(
        F.coalesce("component", "set_id") != F.coalesce("tile_component", "tile"))
    other = F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda p: p != F.col("part"))
    visitors = apart.withColumn("part", F.explode(other)).withColumn("visits", F.lit(True)).select(*hot.columns)
    return hot.unionByName(visitors)


def _links(placed: DataFrame, texts: DataFrame, words: int, percent: int, visitors: bool = False) -> DataFrame:
    """Links ``a``, ``b`` that connect all similar sets of each part of a tile; with ``visitors``, those between them and the others."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, visits, sets in _parts(batches, words):
            pairs = np.array(list(linked_sets(sets, percent, np.array(visits) if visitors else None)), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(np.array(ids, np.int64)[pairs[:, side]]) for side in (0, 1)], ["a", "b"])

    rows = placed.join(texts, ROW_KEY).select(F.xxhash64("tile", "part").alias("place"), "set_id", "visits", "text")
    return rows.repartition("place").sortWithinPartitions("place", "set_id").mapInArrow(compare, "a long, b long")


def _parts(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[tuple[list, list, list]]:
    """The sets of one place after the other: their ids, whether they visit, and their shingles."""
    here, ids, visits, sets = None, [], [], []
    for batch in batches:
        for place, set_id, visit, text in zip(*(c.to_pylist() for c in batch.columns[:3]), batch.column(3).cast(pa.binary())):
            if place != here:
                if len(ids) > 1:
                    yield ids, visits, sets
                here, ids, visits, sets = place, [], [], []
            if not ids or set_id != ids[-1]:  # repeated rows share a set
                ids.append(set_id)
                visits.append(visit)
                sets.append(shingles(text.as_py(), words))
    if len(ids) > 1:
        yield ids, visits, sets


def linked_sets(sets: list[np.ndarray], percent: int, visits: np.ndarray | None = None) -> Iterator[tuple[int, int]]:
    """Pairs of positions that connect all sets with a Jaccard similarity of at least ``percent`` %.

    Sets are compared in order of size, in bands that share a bitmap width. Sets already connected are not compared.
    With ``visits``, only pairs of a visitor and another set are.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    sizes = np.array([len(sets[i]) for i in order])
    reach = np.searchsorted(sizes, sizes * 100 // percent, "right")  # sets beyond are too large to be similar
    root = np.arange(len(sets))
    start = 0
    while start < len(sets):
        end = reach[start]
        band = _bitmaps([sets[i] for i in order[start:reach[end - 1]]])
        for i in range(start, end):
            others = np.arange(i + 1, reach[i])
            others = others[root[others] != root[i]]
            if visits is not None:
                others = others[visits[order[others]] != visits[order[i]]]
            if not len(others):
                continue
            mine, theirs = band[i - start], band[others - start]
            most = np.minimum(sizes[i] - np.bitwise_count(mine & ~theirs).sum(axis=1, dtype=np.int64),
                              sizes[others] - np.bitwise_count(theirs & ~mine).sum(axis=1, dtype=np.int64))
            needed = -(-percent * (sizes[i] + sizes[others]) // (100 + percent))
            joined = {root[i]}
            for other, least in zip(others[most >= needed].tolist(), needed[most >= needed].tolist()):
                if root[other] in joined:
                    continue
                if len(np.intersect1d(sets[order[i]], sets[order[other]], assume_unique=True)) >= least:
                    joined.add(root[other])
                    yield order[i], order[other]
            if len(joined) > 1:
                root[np.isin(root, list(joined))] = root[i]
        start = end


def _bitmaps(sets: list[np.ndarray]) -> np.ndarray:
    """One row of bits per set, at least twice as wide as the largest set; a shingle sets the bit its hash falls on."""
    log2 = max(6, int(2 * max(map(len, sets)) - 1).bit_length())
    bits = np.zeros((len(sets), 1 << log2), bool)
    bits[np.repeat(np.arange(len(sets)), [len(s) for s in sets]), (np.concatenate(sets) >> np.uint64(64 - log2)).astype(np.int64)] = True
    return np.packbits(bits, axis=1).view(np.uint64)
