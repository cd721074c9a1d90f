"""Toxicity scores from character n-grams, weighted by naive Bayes log-count ratios."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import stored

SIZES = (4, 5)  # characters in an n-gram
BUCKETS = 1 << 18
LEARN_ROWS = 16_000  # labelled documents to learn from, at most
LEARN_PARTS = 16  # tasks that read them, at most, so that no more sums reach the driver at any size
TEXTS_AT_ONCE = 250  # texts whose buckets a task holds together
EXACT = 2.0 ** 30  # sums are taken in whole parts of 1 / EXACT, so that their order doesn't matter


@dataclass
class Model:
    """``weights`` of the n-gram buckets that a text holds, and the score's offset."""

    weights: np.ndarray
    offset: float


def learn(docs: DataFrame, labels: DataFrame, may_learn: Column | None = None) -> Model:
    """Learn from the texts that ``labels`` (``doc_id``, ``toxic`` 0 or 1) marks.

    At most ``LEARN_ROWS`` labelled documents are used, chosen by a hash of their id among those that
    ``may_learn``, a condition on ``doc_id``, allows. Rows without an id or a label are not used. Without
    documents of both classes every text scores the share of toxic ones (0 if there are none).

    Each n-gram's feature is its presence, scaled by the log ratio of its smoothed rates in toxic and
    other documents; a logistic regression over all n-grams of the labelled documents weighs them.
    """
    marked = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("doc_id is not null and toxic in (0, 1)")
    if may_learn is not None:
        marked = marked.where(may_learn)
    chosen = marked.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(LEARN_ROWS)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")
    rows = stored(texts.mapInArrow(_present, "toxic int, buckets binary"), "labelled").coalesce(LEARN_PARTS)
    totals = {r.toxic: r["count"] for r in rows.groupBy("toxic").count().collect()}
    if len(totals) < 2:
        return Model(np.zeros(BUCKETS, np.float32), 12.0 if 1 in totals else -12.0)

    counts = np.zeros((2, BUCKETS))
    found = rows.mapInArrow(_count, "bucket int, toxic int, n long").groupBy("bucket", "toxic").agg(F.sum("n").alias("n"))
    found = found.toArrow()  # once: the order of the rows can differ between runs
    counts[found["toxic"].to_numpy(), found["bucket"].to_numpy()] = found["n"].to_numpy()
    rates = (counts + 1) / (np.array([[totals[0]], [totals[1]]]) + 2)
    return _fit(rows, sum(totals.values()), np.log(rates[1] / rates[0]))  # near zero for what both classes share


def _fit(rows: DataFrame, n: int, ratio: np.ndarray, steps: int = 40, decay: float = 1e-4) -> Model:
    """Logistic regression on present buckets scaled by their ratios, by L-BFGS.

    Spark tasks sum the loss and its slopes over the rows; only these sums reach the driver. The offset is
    the weight of a bucket that every text has.
    """
    scale = np.r_[ratio, 1.0]

    def measure(weights: np.ndarray) -> tuple[float, np.ndarray]:
        sums = np.zeros(BUCKETS + 2)
        for part in rows.mapInArrow(_slopes(weights * scale), "sums binary").toArrow()["sums"]:
            sums += np.frombuffer(part.as_py())
        sums /= EXACT * n
        return sums[-1] + decay / 2 * (weights @ weights), sums[:-1] * scale + decay * weights

    weights = np.zeros(BUCKETS + 1)
    loss, slope = measure(weights)
    moves: list[tuple[np.ndarray, np.ndarray]] = []  # the last steps and how the slopes changed
    for _ in range(steps):
        step = _newton_step(slope, moves)
        size = 1.0 if moves else 1 / max(1.0, np.linalg.norm(slope))
        while True:
            ahead = weights + size * step
            next_loss, next_slope = measure(ahead)
            if next_loss <= loss + 1e-4 * size * (slope @ step) or size < 1e-6:
                break
            size /= 4
        if next_loss >= loss:
            break
        move, change = ahead - weights, next_slope - slope
        if move @ change > 0:
            moves = [*moves[-7:], (move, change)]
        gained, weights, loss, slope = loss - next_loss, ahead, next_loss, next_slope
        if gained < 1e-3 * loss:
            break
    return Model((weights[:-1] * ratio).astype(np.float32), float(weights[-1]))


def _newton_step(slope: np.ndarray, moves: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Downhill, with the curvature that ``moves`` showed."""
    step, parts = -slope, []
    for move, change in reversed(moves):
        parts.append(move @ step / (move @ change))
        step = step - parts[-1] * change
    if moves:
        move, change = moves[-1]
        step = step * (move @ change / (change @ change))
    for (move, change), part in zip(moves, reversed(parts)):
        step = step + (part - change @ step / (move @ change)) * move
    return step


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and the ``score`` (0 to 1, higher for likelier toxic) of every row of ``docs``.

    Whole texts are scored; a null or empty one has no n-grams and gets the score of the offset.
    """
    weights, offset = model.weights, model.offset

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = _scores(batch.column(1), weights, offset)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(read, "doc_id long, score double")


def _scores(texts: pa.Array, weights: np.ndarray, offset: float) -> np.ndarray:
    margins = np.array([weights[b].sum(dtype=np.float64) + offset for b in _buckets(texts)], float)
    return 1 / (1 + np.exp(-np.clip(margins, -30, 30)))


def _buckets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The distinct n-gram buckets of each text, in lower case."""
    last = np.zeros(BUCKETS, np.int64)
    for text in texts.cast(pa.binary()):
        lower = (text.as_py() or b"").decode(errors="replace").lower()
        data = np.frombuffer(f" {lower} ".encode("utf-32-le"), np.uint32)
        grams, found = data, []
        for size in range(2, max(SIZES) + 1):
            grams = grams[:-1] * np.uint32(0x01000193) ^ data[size - 1:]
            if size in SIZES:
                found.append((grams * np.uint32(0x9E3779B1)) >> np.uint32(32 - 18))
        at = np.concatenate(found)
        order = np.arange(len(at))
        last[at] = order
        yield at[last[at] == order]


def _present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sorted buckets of each text, which take more room than the text."""
    for batch in batches:
        for start in range(0, len(batch), TEXTS_AT_ONCE):
            part = batch.slice(start, TEXTS_AT_ONCE)
            rows = [np.sort(b).astype(np.int32).tobytes() for b in _buckets(part.column(0))]
            yield pa.RecordBatch.from_arrays([part.column(1), pa.array(rows, pa.binary())], ["toxic", "buckets"])


def _labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        for toxic, buckets in zip(batch.column(0).to_pylist(), batch.column(1)):
            yield toxic, np.frombuffer(buckets.as_py(), np.int32)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many documents of each class every bucket occurs."""
    counts = np.zeros((2, BUCKETS), np.int64)
    for toxic, buckets in _labelled(batches):
        counts[toxic, buckets] += 1
    toxic, bucket = np.nonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(bucket, pa.int32()), pa.array(toxic, pa.int32()), pa.array(counts[toxic, bucket])],
                                     ["bucket", "toxic", "n"])


def _slopes(weights: np.ndarray):
    """Sums over a task's rows: the slope of the loss for each bucket and the offset, then the loss."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(BUCKETS + 2)
        for toxic, buckets in _labelled(batches):
            margin = weights[buckets].sum() + weights[-1]
            error = np.rint((1 / (1 + np.exp(-np.clip(margin, -30, 30))) - toxic) * EXACT)
            sums[buckets] += error
            sums[-2] += error
            sums[-1] += np.rint(np.logaddexp(0, -margin if toxic else margin) * EXACT)
        yield pa.RecordBatch.from_arrays([pa.array([sums.tobytes()], pa.binary())], ["sums"])

    return add


def drop_toxic(docs: DataFrame, model: Model, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` that score under ``threshold``, all columns unchanged."""
    weights, offset = model.weights, model.offset

    @F.arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        return pa.array(_scores(texts, weights, offset), pa.float64())

    return docs.where(toxicity("text") < threshold)  # only texts and scores pass through Python
