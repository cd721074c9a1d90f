"""Marks that tell the micro-batches of all streams apart."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession


def batch_mark(spark: SparkSession, epoch_id: int) -> int:
    """A positive long for a running stream's micro-batch: the same when it is replayed after a restart.

    Batch numbers start again at 0 with every new checkpoint, so they are hashed together with the
    stream's id, which its checkpoint keeps. To be called within ``foreachBatch``.
    """
    stream = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
    if not stream:
        raise RuntimeError("no streaming query runs in this thread")
    return int(hashlib.sha256(f"{stream}:{epoch_id}".encode()).hexdigest()[:15], 16)
