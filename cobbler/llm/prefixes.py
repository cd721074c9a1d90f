"""The trie of turns that conversations start with, built from range-partitioned shards."""

from __future__ import annotations

import bisect
import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import stored

TURN = 16  # bytes that stand for one turn in a path
SHARD_ROWS = 50_000  # conversations in a shard, roughly
MOST_SHARDS = 4_096
SAMPLES = 20  # conversations looked at for each splitter
SPLITTER_TURNS = 64  # of a splitter's path; longer ones are cut, which still splits well
ENDS_AT_ONCE = 100_000  # ids in one row on the way to a digest

NODE = ("kind int, node long, parent_node long, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
        "n_leaves long, saved_tokens long, words long, ends_sha256 string, first long, ends binary")
FINISHED, PARTIAL, ENDS = range(3)  # kinds of rows that a shard returns
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
NO_ENDS = hashlib.sha256().hexdigest()


@dataclass
class Node:
    """A trie node while the conversations under it pass by."""

    depth: int
    words: int  # in its last turn
    number: int | None  # in the skeleton, if it belongs there
    conv_id: int | None = None
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved_tokens: int = 0  # by its finished descendants
    ends: "hashlib._Hash | list | None" = None
    finished: list[dict] = field(default_factory=list)  # children that wait for this node's conv_id


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of turns that a conversation starts with, from the empty one on.

    ``turns`` needs ``conv_id`` (long), ``turn``, ``role`` and ``text``; ``conversations`` (``conv_id``) may name more conversations,
    which have no turns. Other columns are ignored. A conversation's turns are sorted by ``turn``, then by a hash of role and
    text; nulls come first and repeated rows stay. A null role or text is empty. Rows with a null ``conv_id`` belong to no
    conversation and are left out. Without conversations there are no rows.

    Returns per node ``conv_id`` (its smallest member), ``depth`` in turns, ``parent_conv_id`` (null for the root), ``n_convs``
    (members), ``n_children``, ``n_leaves`` (childless nodes in its subtree, itself included), ``saved_tokens`` (words that a
    cache of the subtree's turns saves: each node's members but one, times the words of its last text) and ``ends_sha256``, the
    digest of the comma-joined ids, ascending, of the conversations that end there.

    Conversations are sorted as paths of turn hashes and cut into shards at sampled splitters. A node is spread over
    several shards only if a splitter's path runs through it. These few nodes, the skeleton, get partial sums from each
    shard, which are added up; every other node is finished in its shard. One conversation's turns have to fit into a task.
    """
    paths = stored(_paths(turns, conversations), "paths")
    splitters = _splitters(paths)
    skeleton = _skeleton([path for path, _ in splitters])
    shared = paths.sparkSession.sparkContext.broadcast((splitters, skeleton))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cuts = shared.value[0]
        for batch in batches:
            shards = [bisect.bisect_right(cuts, key) for key in zip(batch.column(1).to_pylist(), batch.column(0).to_pylist())]
            yield pa.RecordBatch.from_arrays([pa.array(shards, pa.int32()), *batch.columns], ["shard", "conv_id", "path", "words"])

    placed = paths.mapInArrow(place, "shard int, conv_id long, path binary, words array<long>")
    found = stored(placed.repartition("shard").sortWithinPartitions("shard", "path", "conv_id").mapInArrow(_finish(shared), NODE), "trie-nodes")
    tops = _combined(found, skeleton)
    names = tops.select(F.col("node").alias("parent_node"), F.col("conv_id").alias("parent"))
    below = found.where(F.col("kind") == FINISHED).join(F.broadcast(names), "parent_node", "left").withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", "parent"))
    return below.select(*COLUMNS).unionByName(tops.select(*COLUMNS))


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """``conv_id``, ``path`` (the hashes of its turns in a row) and the ``words`` of each turn."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    said = F.md5(F.concat_ws(":", F.length(role), role, text).cast("binary"))
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    rows = turns.select(F.col("conv_id").cast("long"), F.struct("turn", said.alias("said"), words.alias("words")).alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long")), allowMissingColumns=True)
    sequence = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return sequence.select("conv_id", F.unhex(F.array_join("turns.said", "")).alias("path"), F.col("turns.words").alias("words"))


def _splitters(paths: DataFrame) -> list[tuple[bytes, int]]:
    """Paths and ids that cut the sorted conversations into shards of about the same size."""
    shards = min(MOST_SHARDS, -(-paths.count() // SHARD_ROWS))
    if shards < 2:
        return []
    path = F.substring("path", 1, SPLITTER_TURNS * TURN)
    sample = paths.orderBy(F.xxhash64("conv_id")).limit(shards * SAMPLES).select(path.alias("path"), "conv_id").toArrow()
    keys = sorted(zip(sample["path"].to_pylist(), sample["conv_id"].to_pylist()))
    return sorted({keys[i * len(keys) // shards] for i in range(1, shards)})


def _skeleton(paths: list[bytes]) -> dict[bytes, int]:
    """The trie of the splitters: every node on the way to one, numbered from the root, parents first."""
    nodes = {b""} | {path[:end] for path in paths for end in range(TURN, len(path) + 1, TURN)}
    return {path: i for i, path in enumerate(sorted(nodes, key=lambda p: (len(p), p)))}


def _finish(shared):
    """Walk each shard's sorted conversations, keeping the nodes of the current path open."""
    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        skeleton = shared.value[1]
        here, last, path_nodes, out = None, b"", [], []

        def close() -> None:
            node = path_nodes.pop()
            if node.number is not None:
                if isinstance(node.ends, list):
                    out.append(_ends(node))
                out.append({"kind": PARTIAL, "node": node.number, "conv_id": node.conv_id, "depth": node.depth, "n_convs": node.n_convs,
                            "n_children": node.n_children, "n_leaves": node.n_leaves, "saved_tokens": node.saved_tokens, "words": node.words})
                return
            parent = path_nodes[-1]
            saved = node.saved_tokens + (node.n_convs - 1) * node.words
            row = {"kind": FINISHED, "conv_id": node.conv_id, "depth": node.depth, "n_convs": node.n_convs, "n_children": node.n_children,
                   "n_leaves": node.n_leaves or 1, "saved_tokens": saved, "ends_sha256": node.ends.hexdigest() if node.ends else NO_ENDS}
            out.extend(child | {"parent_conv_id": node.conv_id} for child in node.finished)
            parent.n_children += 1
            parent.n_leaves += row["n_leaves"]
            parent.saved_tokens += saved
            if parent.number is None:
                parent.finished.append(row)
            else:
                out.append(row | {"parent_node": parent.number})

        for batch in batches:
            for shard, conv_id, path, words in zip(*(c.to_pylist() for c in batch.columns)):
                same = _common_turns(last, path) + 1 if shard == here else 0
                while len(path_nodes) > same:
                    close()
                here, last = shard, path
                for depth in range(len(path_nodes), len(path) // TURN + 1):
                    number = skeleton.get(path[:depth * TURN]) if not depth or path_nodes[-1].number is not None else None
                    path_nodes.append(Node(depth, words[depth - 1] if depth else 0, number))
                for node in path_nodes:
                    node.n_convs += 1
                    node.conv_id = conv_id if node.conv_id is None else min(node.conv_id, conv_id)
                _end_here(path_nodes[-1], conv_id, out)
                if len(out) >= 10_000:
                    yield _rows(out)
                    out.clear()
        while path_nodes:
            close()
        yield _rows(out)

    return finish


def _common_turns(a: bytes, b: bytes) -> int:
    size = min(len(a), len(b))
    differing = np.flatnonzero(np.frombuffer(a, np.uint8, size) != np.frombuffer(b, np.uint8, size))
    return (int(differing[0]) if len(differing) else size) // TURN


def _end_here(node: Node, conv_id: int, out: list[dict]) -> None:
    """Ids arrive in ascending order. A skeleton node's may continue in the next shard, so they are passed on."""
    if node.number is None:
        if node.ends is None:
            node.ends = hashlib.sha256(b"%d" % conv_id)
        else:
            node.ends.update(b",%d" % conv_id)
        return
    node.ends = node.ends or []
    node.ends.append(conv_id)
    if len(node.ends) == ENDS_AT_ONCE:
        out.append(_ends(node))


def _ends(node: Node) -> dict:
    ids, node.ends = node.ends, None
    return {"kind": ENDS, "node": node.number, "first": ids[0], "ends": ",".join(map(str, ids)).encode()}


def _rows(rows: list[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, SCHEMA)


SCHEMA = pa.schema([(name, {"int": pa.int32(), "long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[kind])
                    for name, kind in (column.split() for column in NODE.split(", "))])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest each node's ids, which come in order and in pieces."""
    here, digest, done = None, None, []
    for batch in batches:
        for node, ends in zip(batch.column(0).to_pylist(), batch.column(2)):
            if node == here:
                digest.update(b",")
            else:
                if here is not None:
                    done.append((here, digest.hexdigest()))
                here, digest = node, hashlib.sha256()
            digest.update(ends.as_py())
    if here is not None:
        done.append((here, digest.hexdigest()))
    yield pa.RecordBatch.from_arrays([pa.array([n for n, _ in done], pa.int64()), pa.array([d for _, d in done], pa.string())], ["node", "ends_sha256"])


def _combined(found: DataFrame, skeleton: dict[bytes, int]) -> DataFrame:
    """The finished skeleton nodes: the shards' sums for each, then those of the nodes below, deepest first."""
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    partial = found.where(F.col("kind") == PARTIAL).groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.max("words").alias("words"), *sums)
    ends = (found.where(F.col("kind") == ENDS).select("node", "first", "ends").repartition("node").sortWithinPartitions("node", "first")
            .mapInArrow(_digests, "node long, ends_sha256 string"))
    nodes = {r.node: r.asDict() for r in partial.join(ends, "node", "left").collect()}  # at most one per turn of a splitter
    for path, number in reversed(skeleton.items()):
        if number not in nodes:
            continue
        node = nodes[number]
        node["depth"], node["parent_conv_id"] = len(path) // TURN, None
        node["n_leaves"] = node["n_leaves"] or 1
        node["ends_sha256"] = node["ends_sha256"] or NO_ENDS
        if path:
            above = nodes[skeleton[path[:-TURN]]]
            node["saved_tokens"] += (node["n_convs"] - 1) * node["words"]
            node["parent_conv_id"] = above["conv_id"]
            above["n_children"] += 1
            above["n_leaves"] += node["n_leaves"]
            above["saved_tokens"] += node["saved_tokens"]
    schema = "node long, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
    return found.sparkSession.createDataFrame([[n[c] for c in ("node", *COLUMNS)] for n in nodes.values()], schema)
