"""Continuous upsert of arriving order rows by ``order_id``.

Files of raw orders are read as a Structured Streaming source with the raw
schema. Each micro-batch is merged into the version store; the merge only
adds versions not yet stored, so a micro-batch replayed after a restart adds
nothing twice, and the checkpoint records which files were consumed. The
current orders are the latest received version per ``order_id`` whatever the
order in which versions arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cobbler.plans.merge import merge_order_versions, stored_current_orders
from cobbler.sources.raw import raw_schema
from cobbler.streaming.marks import batch_mark


def start_orders_ingest(spark: SparkSession, source: str, db: str, checkpoint: str,
                        max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the stream from Parquet files in ``source``; returns the ``StreamingQuery``."""
    reader = spark.readStream.schema(raw_schema("shop_orders"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)

    def upsert(batch: DataFrame, epoch_id: int) -> None:
        merge_order_versions(batch.sparkSession, batch, db, batch_id=str(batch_mark(batch.sparkSession, epoch_id)))

    writer = stream.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def ingest_orders(spark: SparkSession, source: str, db: str, checkpoint: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Consume every file now in ``source`` and return the current orders."""
    q = start_orders_ingest(spark, source, db, checkpoint, max_files_per_trigger)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return stored_current_orders(spark, db)
