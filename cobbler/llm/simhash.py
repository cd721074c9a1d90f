"""Near-duplicate documents by SimHash fingerprints and a binary trie self-join."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .components import connected_components
from .keys import ROW_KEY, row_key
from .storage import stored

SEGMENTS, SEGMENT_BITS = 4, 16
NODE_SIZE = 100_000  # fingerprints under one trie node that a single task joins
PAIRS_AT_ONCE = 500_000  # trie node pairs held in memory


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked by at most ``max_distance`` differing bits.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored. Returns one row per
    input row, repeated rows included: ``doc_id``, ``text_key`` (a hash of the text), ``fingerprint``
    (16 hex digits), ``component_id`` (the smallest ``doc_id`` reachable over links) and
    ``is_first`` (whether the row is the one that stands for its component; repeated rows are equal
    in this).

    A null or empty text has the fingerprint zero and is linked like any other. A null ``doc_id`` is
    never the smallest unless a component has no other; its ``component_id`` is then null.

    ``max_distance`` must be under 4: two fingerprints that differ in fewer bits than there are
    segments agree in a whole segment, which is what sends them to a common subtrie.
    """
    if not 0 <= max_distance < SEGMENTS:
        raise ValueError(f"max_distance must lie between 0 and {SEGMENTS - 1}")
    rows = stored(fingerprints(docs, shingle_words), "fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key"))
    distinct = rows.groupBy("bits").agg(first.alias("first"))
    groups = connected_components(linked_fingerprints(distinct.select("bits"), max_distance))
    labelled = distinct.join(groups, distinct.bits == groups.id, "left").select(
        "bits", "first", F.coalesce("component", "bits").alias("component"))
    smallest = labelled.groupBy("component").agg(F.min("first").alias("smallest"))
    owners = labelled.join(smallest, "component").select("bits", "smallest")
    return rows.join(owners, "bits").select(
        "doc_id", "text_key", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"),
        F.col("smallest.doc_id").alias("component_id"),
        (F.col("doc_id").eqNullSafe(F.col("smallest.doc_id"))
         & (F.col("text_key") == F.col("smallest.text_key"))).alias("is_first"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """Keep one document of each group of near-duplicates: the one with the smallest ``doc_id``.

    All columns are returned unchanged. Of repeated rows one stays.
    """
    firsts = near_duplicates(docs, shingle_words, max_distance).where("is_first").select(
        F.coalesce(F.col("doc_id").cast("string"), F.lit("none")).alias("id_key"), "text_key").distinct()
    rows = docs.select(F.struct("*").alias("doc"), *row_key())
    same = Window.partitionBy(*ROW_KEY).orderBy("id_key")
    return (rows.join(firsts, ROW_KEY).withColumn("nth", F.row_number().over(same)).where("nth = 1").select("doc.*"))


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id``, ``text_key`` and the fingerprint ``bits`` (a long) of every document."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [fingerprint(text, shingle_words) for text in batch.column(2).cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(np.array(bits, np.uint64).view(np.int64))],
                ["doc_id", "text_key", "bits"])

    wanted = docs.select(F.col("doc_id").cast("long"), row_key()[1], "text")
    return wanted.mapInArrow(read, "doc_id long, text_key long, bits long")


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """The fingerprint of one text in UTF-8: a bit is set if most of its shingles' hashes set it."""
    words = (text or b"").lower().split()  # on bytes, both touch ASCII only
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends[shingle_words - 1:].tolist() or [len(line)]
    counts, n = np.zeros(64, np.int64), len(ends)
    for at in range(0, n, 1 << 16):
        hashes = b"".join([xxhash.xxh64_digest(line[s:e], 42)
                           for s, e in zip(starts[at:at + (1 << 16)], ends[at:at + (1 << 16)])])
        counts += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > n).tobytes(), "big")


def linked_fingerprints(distinct: DataFrame, max_distance: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``bits`` at most ``max_distance`` bits apart.

    Fingerprints are dealt out by each of their four segments, turned so that the segment leads;
    those with the same leading segment form a subtrie over the other bits. A subtrie of over
    ``NODE_SIZE`` fingerprints is cut ``depth`` levels further down, and its nodes travel in pairs
    whose prefixes differ within the budget, so that no task has to hold a hot subtrie. Each task
    returns a spanning forest of the links it finds.
    """
    turned = [F.struct(F.lit(i).alias("segment"),
                       F.expr(f"shiftleft(bits, {i * SEGMENT_BITS}) | shiftrightunsigned(bits, {64 - i * SEGMENT_BITS})").alias("turned"))
              for i in range(SEGMENTS)]
    dealt = distinct.select(F.inline(F.array(*turned))).withColumn(
        "value", F.shiftrightunsigned("turned", 64 - SEGMENT_BITS))
    sizes = dealt.groupBy("segment", "value").agg(F.count("*").alias("n")).where("n > 1")
    depth = F.least(F.lit(16), F.greatest(F.lit(0), F.ceil(F.log2(F.col("n") / NODE_SIZE)))).cast("int")
    node = F.expr(f"cast(shiftrightunsigned(turned, {64 - SEGMENT_BITS - 16}) & 65535 as int) >> (16 - depth)")
    near = F.expr(f"explode(filter(sequence(0, shiftleft(1, depth) - 1), m -> bit_count(m) <= {max_distance}))")
    routed = (dealt.join(sizes.withColumn("depth", depth), ["segment", "value"])
              .select("segment", "value", "turned", node.alias("node"), near.alias("mask"))
              .withColumn("other", F.col("node").bitwiseXOR(F.col("mask")))
              .select(F.xxhash64("segment", "value", F.least("node", "other"), F.greatest("node", "other")).alias("subtrie"),
                      "segment", "turned"))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for subtrie, segment, signed in whole_groups(batches):
            bits = signed.view(np.uint64)
            root = trie_self_join(subtrie, bits, max_distance)
            linked = np.flatnonzero(root != np.arange(len(root)))
            shift = segment.astype(np.uint64) * np.uint64(SEGMENT_BITS)
            original = ((bits >> shift) | (bits << (np.uint64(64) - shift) % np.uint64(64))).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(original[linked]), pa.array(original[root[linked]])], ["a", "b"])

    spread = routed.repartition("subtrie").sortWithinPartitions("subtrie", "turned")
    return spread.mapInArrow(join, "a long, b long")


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """The columns of sorted batches, cut so that rows equal in the first column stay together."""
    held: list[list[np.ndarray]] = []
    for batch in batches:
        columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        if not len(columns[0]):
            continue
        cut = np.searchsorted(columns[0], columns[0][-1])
        if held and (cut or held[-1][0][-1] != columns[0][0]):
            yield [np.concatenate(c) for c in zip(*held, [c[:cut] for c in columns])]
            held = []
        elif cut:
            yield [c[:cut] for c in columns]
        held.append([c[cut:] for c in columns])
    if held:
        yield [np.concatenate(c) for c in zip(*held)]


def trie_self_join(subtrie: np.ndarray, bits: np.ndarray, budget: int) -> np.ndarray:
    """For each fingerprint, the first one it is connected to by links within the budget.

    ``bits`` are distinct and sorted within each ``subtrie``. A trie node is the range of fingerprints that share
    its prefix. Pairs of nodes descend together, one bit at a time; a pair whose prefixes differ in
    more than ``budget`` bits is dropped with everything below it, and a pair of single
    fingerprints is compared outright.
    """
    n = len(bits)
    root = np.arange(n)
    starts = np.flatnonzero(np.r_[True, subtrie[1:] != subtrie[:-1]])
    ends = np.r_[starts[1:], n]
    ones_before: dict[int, np.ndarray] = {}
    waiting = [(64 - SEGMENT_BITS, np.stack([starts, ends, starts, ends, np.zeros_like(starts)]))]
    while waiting:
        level, pairs = waiting.pop()
        a, a_end, b, b_end, differing = pairs
        single = (a_end - a == 1) & (b_end - b == 1)
        x, y = a[single], b[single]
        near = (x != y) & (np.bitwise_count(bits[x] ^ bits[y]) <= budget)
        _unite(root, x[near], y[near])
        a, a_end, b, b_end, differing = pairs[:, ~single]
        if not len(a):
            continue
        level -= 1
        if level not in ones_before:
            ones_before[level] = np.r_[0, np.cumsum((bits >> np.uint64(level)) & np.uint64(1), dtype=np.int64)]
        ones = ones_before[level]
        a_cut, b_cut = a_end - (ones[a_end] - ones[a]), b_end - (ones[b_end] - ones[b])
        other = a != b  # a node paired with itself has one mixed child pair, not two
        below = np.concatenate([
            np.stack([a, a_cut, b, b_cut, differing]),
            np.stack([a_cut, a_end, b_cut, b_end, differing]),
            np.stack([a, a_cut, b_cut, b_end, differing + 1]),
            np.stack([a_cut, a_end, b, b_cut, differing + 1])[:, other]], axis=1)
        below = below[:, (below[0] < below[1]) & (below[2] < below[3]) & (below[4] <= budget)]
        waiting += [(level, below[:, at:at + PAIRS_AT_ONCE]) for at in range(0, below.shape[1], PAIRS_AT_ONCE)]
    return root


def _unite(root: np.ndarray, x: np.ndarray, y: np.ndarray) -> None:
    """Connect ``x`` with ``y``: afterwards ``root`` names the first member of each component."""
    while len(x):
        low, high = np.minimum(root[x], root[y]), np.maximum(root[x], root[y])
        apart = low != high
        x, y = x[apart], y[apart]
        np.minimum.at(root, high[apart], low[apart])
        while not np.array_equal(root, above := root[root]):
            root[:] = above
