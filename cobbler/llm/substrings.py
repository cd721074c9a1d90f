"""Removal of word passages that occur more than once in a corpus, by super-k-mers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .blocks import Block, numbering, packed, unpack
from .storage import stored

MINIMISER_WORDS = 8
SORT_BYTES = 8 << 20  # of packed runs that a task sorts at once; a larger minimiser is sorted as a whole
NONE = np.uint64(2**64 - 1)


def drop_repeated_passages(docs: DataFrame, window_words: int = 35) -> DataFrame:
    """Remove every word covered by a window of ``window_words`` words that also starts elsewhere.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Words are what ASCII white space
    separates. Windows lie within one document and are compared as they are in the input, so all
    copies of a passage go, the first one included. Returns per input row ``doc_id``, ``n_words``,
    ``n_removed`` and ``text`` (the words kept, joined by a space). A null text has no words.

    The windows of a run that share a minimiser (the m-gram of words with the smallest hash) travel
    as one packed string. Equal windows share their minimiser, so only runs whose minimiser occurs
    twice travel at all, each distinct string of a block once. A minimiser that holds a large part of
    all runs is hot: its windows choose again among the other m-grams they hold, which spreads them.
    Each bucket sorts its windows, so that equal ones stand side by side and are counted exactly. Texts
    may be of any length: a document is never split, and its block takes memory in proportion to it.
    """
    if window_words < MINIMISER_WORDS:
        raise ValueError(f"a window must have at least {MINIMISER_WORDS} words")
    blocks = packed(docs)
    repeated = stored(_repeated_minimisers(blocks, window_words), "minimisers")
    hot = _hot_minimisers(repeated)
    keys = repeated.groupBy(F.col("block").alias("home")).agg(F.collect_list("minimiser").alias("minimisers"))
    runs = blocks.join(keys, F.col("block") == F.col("home"), "left").drop("home").mapInArrow(
        _packed_runs(window_words, hot), "minimiser long, home long, starts array<int>, run binary")
    found = (runs.repartition("minimiser").sortWithinPartitions("minimiser")
             .mapInArrow(_repeated_windows(window_words), "home long, starts array<int>, lengths array<int>"))
    return blocks.groupBy("block").cogroup(found.groupBy("home")).applyInArrow(
        _without(window_words), "doc_id long, n_words long, n_removed long, text string")


def _repeated_minimisers(blocks: DataFrame, window_words: int) -> DataFrame:
    """``block``, ``minimiser`` and its ``total`` of runs, for minimisers that have several runs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, block in _each(batches):
            grams, first, _, at = super_k_mers(block, window_words)
            keys, runs = np.unique(grams[at], return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(keys), block_id)), pa.array(keys.view(np.int64)), pa.array(runs)],
                ["block", "minimiser", "runs"])

    counted = blocks.mapInArrow(count, "block long, minimiser long, runs long")
    total = F.sum("runs").over(Window.partitionBy("minimiser"))
    return counted.withColumn("total", total).where("total > 1").drop("runs")


def _hot_minimisers(repeated: DataFrame) -> np.ndarray:
    """Minimisers with more than one in ``4 x partitions`` of the repeated runs: at most that many."""
    share = 4 * int(repeated.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    totals = repeated.groupBy("minimiser").agg(F.first("total").alias("total"))
    bound = (totals.agg(F.sum("total")).first()[0] or 0) / share
    hot = [r.minimiser for r in totals.where(F.col("total") > max(bound, 2)).select("minimiser").toLocalIterator()]
    return np.sort(np.array(hot, np.int64).view(np.uint64))


def _each(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Block]]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.column("block")[i].as_py(), unpack(batch, i)


def super_k_mers(block: Block, window_words: int, hot: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """Runs of consecutive windows of a document that share one occurrence of their minimiser.

    Returns the hash of the m-gram at each word, and per run its first window, the number of its
    windows and the minimiser's position. With ``hot``, only windows whose minimiser is in it are
    returned, by the smallest of their other m-grams if they have any.
    """
    word = np.array([xxhash.xxh64_intdigest(w) for w in block.words], np.uint64)[block.numbers] if len(block.numbers) else np.zeros(0, np.uint64)
    grams, span = word, 1
    while span < MINIMISER_WORDS:  # each step joins two neighbouring hashes of half the words
        grams = (grams[:-span] * np.uint64(0x9E3779B97F4A7C15)) ^ (grams[span:] + (grams[span:] >> np.uint64(29)))
        grams = grams * np.uint64(0xBF58476D1CE4E5B9)
        grams ^= grams >> np.uint64(32)
        span *= 2
    ends = block.ends()
    room = np.repeat(ends, block.lengths) - np.arange(len(word))  # words from here to the document's end
    inside = np.flatnonzero(room >= window_words)
    if not len(inside):
        return grams, *(np.zeros(0, np.int64) for _ in range(3))
    width = window_words - MINIMISER_WORDS + 1
    at = leftmost_minimum(grams, width)[inside]
    if hot is not None:
        chosen = _among(grams[at], hot)
        inside, at = inside[chosen], at[chosen]
        if len(inside):
            other = leftmost_minimum(np.where(_among(grams, hot), NONE, grams), width)[inside]
            at = np.where(_among(grams[other], hot), at, other)
    starts = np.flatnonzero(np.r_[True, (at[1:] != at[:-1]) | (inside[1:] != inside[:-1] + 1)][:len(at)])
    return grams, inside[starts], np.diff(np.r_[starts, len(at)]), at[starts]


def _among(values: np.ndarray, sorted_set: np.ndarray) -> np.ndarray:
    if not len(sorted_set):
        return np.zeros(len(values), bool)
    return sorted_set[np.minimum(np.searchsorted(sorted_set, values), len(sorted_set) - 1)] == values


def leftmost_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """For each window of ``width`` values, the position of its first smallest value."""
    best, span = np.arange(len(values)), 1
    while span < width:
        step = min(span, width - span)
        left, right = best[:-step], best[step:]
        best = np.where(values[right] < values[left], right, left)
        span += step
    return best


def _packed_runs(window_words: int, hot: np.ndarray):
    """Pack the runs of repeated minimisers, equal runs of a block together."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                keys = batch.column("minimisers")[i]
                keys = np.sort(keys.values.to_numpy().view(np.uint64)) if keys.is_valid else np.zeros(0, np.uint64)
                keys = keys[~_among(keys, hot)]
                block = unpack(batch, i)
                runs: dict[tuple[int, bytes], list[int]] = {}
                for again in (None, hot) if len(hot) else (None,):
                    grams, first, windows, at = super_k_mers(block, window_words, again)
                    minimiser = grams[at]
                    wanted = np.ones(len(at), bool) if again is not None else _among(minimiser, keys)
                    for start, n, key in zip(*(x[wanted].tolist() for x in (first, windows, minimiser.view(np.int64)))):
                        words = block.numbers[start:start + n + window_words - 1].tolist()
                        runs.setdefault((key, b" ".join(map(block.words.__getitem__, words))), []).append(start)
                yield from _run_rows(batch.column("block")[i].as_py(), runs)

    return pack


def _run_rows(block_id: int, runs: dict[tuple[int, bytes], list[int]]) -> Iterator[pa.RecordBatch]:
    rows = list(runs.items())
    for i in range(0, len(rows), 20_000):
        part = rows[i:i + 20_000]
        yield pa.RecordBatch.from_arrays([
            pa.array([k for (k, _), _ in part], pa.int64()), pa.array([block_id] * len(part), pa.int64()),
            pa.array([s for _, s in part], pa.list_(pa.int32())), pa.array([r for (_, r), _ in part], pa.binary())],
            ["minimiser", "home", "starts", "run"])


def _repeated_windows(window_words: int):
    """Compare the windows of each minimiser's runs; return where the repeated ones start."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for runs in _whole_minimisers(batches):
            yield _stretches(runs, window_words)

    return compare


def _whole_minimisers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The sorted runs in tables of ``SORT_BYTES`` or more that split no minimiser."""
    waiting, size = [], 0
    for batch in batches:
        waiting.append(batch)
        size += batch.nbytes
        if size < SORT_BYTES:
            continue
        keys = batch.column("minimiser").to_numpy()
        ended = int(np.searchsorted(keys, keys[-1]))  # runs of the last minimiser may follow
        if ended:
            yield pa.Table.from_batches([*waiting[:-1], batch.slice(0, ended)])
            waiting = [batch.slice(ended)]
            size = waiting[0].nbytes
    if sum(map(len, waiting)):
        yield pa.Table.from_batches(waiting)


def _stretches(runs: pa.Table, window_words: int) -> pa.RecordBatch:
    """Stretches of repeated windows in ``runs``, a row for each, with its place in every copy of the run."""
    number = numbering()
    words = [np.fromiter(map(number.__getitem__, run.as_py().split(b" ")), np.int64) for run in runs["run"]]
    lengths = np.array([len(w) for w in words])
    windows = lengths - window_words + 1
    run = np.repeat(np.arange(len(words)), windows)
    place = np.arange(len(run)) - np.repeat(np.cumsum(windows) - windows, windows)  # of a window in its run
    content = sorted_ranks(np.concatenate(words), window_words)[np.repeat(np.cumsum(lengths) - lengths, windows) + place]

    at = runs["starts"].combine_chunks()
    copies = at.value_lengths().to_numpy()
    repeated = np.bincount(content, copies[run])[content] > 1
    border = run[1:] != run[:-1]
    first = np.flatnonzero(repeated & np.r_[True, border | ~repeated[:-1]])
    last = np.flatnonzero(repeated & np.r_[border | ~repeated[1:], True])

    n = copies[run[first]]
    ends = np.cumsum(n)
    source = np.arange(n.sum()) + np.repeat((np.cumsum(copies) - copies)[run[first]] - (ends - n), n)
    starts = at.flatten().to_numpy()[source] + np.repeat(place[first], n)
    offsets = pa.array(np.r_[0, ends], pa.int32())
    return pa.RecordBatch.from_arrays([
        pa.array(runs["home"].to_numpy()[run[first]], pa.int64()),
        pa.ListArray.from_arrays(offsets, pa.array(starts, pa.int32())),
        pa.ListArray.from_arrays(offsets, pa.array(np.repeat(last - first + 1, n), pa.int32()))], ["home", "starts", "lengths"])


def sorted_ranks(words: np.ndarray, width: int) -> np.ndarray:
    """The rank of each window of ``width`` numbers among the sorted distinct windows.

    Windows are sorted as pairs of shorter ones whose ranks are known, so no window is ever spelled out.
    """
    ranks, span = words, 1
    while span < width:
        step = min(span, width - span)
        left, right = ranks[:-step], ranks[step:]
        ranks = np.unique(left * (right.max() + 1) + right, return_inverse=True)[1]
        span += step
    return ranks


def _without(window_words: int):
    """Drop the words that repeated windows cover from one block's documents."""
    def drop(blocks: pa.Table, found: pa.Table) -> pa.Table:
        block = unpack(blocks)
        change = np.zeros(len(block.numbers) + 1, np.int64)
        if found.num_rows:
            starts, lengths = (found[c].combine_chunks().flatten().to_numpy() for c in ("starts", "lengths"))
            np.add.at(change, starts, 1)
            np.add.at(change, starts + lengths + window_words - 1, -1)
        kept = np.cumsum(change[:-1]) == 0
        texts, removed, start = [], [], 0
        for end in block.ends().tolist():
            keep = kept[start:end]
            texts.append(b" ".join(map(block.words.__getitem__, block.numbers[start:end][keep].tolist())))
            removed.append(len(keep) - int(keep.sum()))
            start = end
        return pa.table({"doc_id": pa.array(block.doc_ids, pa.int64()), "n_words": pa.array(block.lengths, pa.int64()),
                         "n_removed": pa.array(removed, pa.int64()), "text": pa.array(texts, pa.binary()).cast(pa.string())})

    return drop
