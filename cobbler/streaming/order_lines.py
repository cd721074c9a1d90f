"""Continuous validation of arriving order lines against the loaded model.

Lines arrive as Parquet files and are read as a Structured Streaming source
with the raw schema. Each line is judged by the model's rules, with foreign
keys checked against stored orders and products. The primary key is judged
in arrival order: a line breaks it when an earlier line with the same key was
accepted, in this micro-batch or any earlier one. Accepted lines are
appended to ``order_lines``, rejected ones, with labels, to
``order_lines_quarantine``.

Each micro-batch is staged once, so the position of every row is fixed
before it is compared, and the first acceptable row per key is found where
the rows of the key meet, so that a micro-batch is shuffled once for it.
Accepted lines are partitioned by the month of their order: all lines of a
key belong to one order, so checking a micro-batch for repeats reads only the
months its lines' orders fall in, not every line accepted so far.
The stored orders are read once per micro-batch, narrowed to those that its lines name.
Writes carry a mark of the stream and its micro-batch. In the first micro-batch after a start, the only one that can
be a replay, each of the two writes is skipped when its table already holds that mark, and the repeat check ignores the batch's own
accepted rows, so a micro-batch replayed after a failure between the two
writes gets the same verdicts and is neither lost nor written twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cobbler import model
from cobbler.operators.keys import parent_keys
from cobbler.operators.validate import judge
from cobbler.plans.store import COMPACT, qualified, with_stored_checks
from cobbler.sources.conform import conform
from cobbler.sources.raw import raw_schema
from cobbler.streaming.marks import batch_mark

ACCEPTED = "order_lines"
REJECTED = "order_lines_quarantine"
KEY = ["order_id", "product_id"]
OUT = ["order_id", "product_id", "quantity", "received_at"]


def _done(spark: SparkSession, db: str, name: str, batch_id: int) -> bool:
    if not spark.catalog.tableExists(f"{db}.{name}"):
        return False
    spark.catalog.refreshTable(f"{db}.{name}")
    return not spark.table(qualified(db, name)).where(F.col("batch_id") == batch_id).isEmpty()


def _write(spark: SparkSession, df: DataFrame, db: str, name: str, partition: str | None = None) -> None:
    if spark.catalog.tableExists(f"{db}.{name}"):
        df.write.insertInto(qualified(db, name))
    else:
        writer = df.write.format("parquet").options(**COMPACT)
        if partition:
            writer = writer.partitionBy(partition)
        writer.saveAsTable(qualified(db, name))


def judge_lines(spark: SparkSession, batch: DataFrame, db: str, parents: dict[str, DataFrame],
                batch_id: int, as_of=None) -> DataFrame:
    """Judge one micro-batch in arrival order; returns the staged, labelled rows and their table.

    The verdicts are written before any target is touched, so appending the
    accepted rows cannot change which rows are rejected.
    """
    t = with_stored_checks(spark, db, model.table("order_lines"))
    conf = conform(batch, t, keep=("received_at",), with_raw=True)
    attempt = uuid.uuid4().hex[:12]
    named = qualified(db, f"stage_orders_{batch_id}_{attempt}")
    (parents["orders"].select("order_id", F.trunc("order_date", "month").alias("order_month"))
     .join(conf.select("order_id").distinct(), "order_id", "left_semi").dropDuplicates(["order_id"])
     .write.format("parquet").saveAsTable(named))
    held = parents | {"orders": spark.table(named)}
    keys = {fk.name: parent_keys(held[fk.parent], fk) for fk in t.foreign_keys}
    own = judge(conf, t, as_of, keys, with_pk=False).drop("load_violations").join(held["orders"], "order_id", "left")
    pos = F.struct("received_at", F.col("quantity").isNull().alias("qnull"), "quantity", "rid")
    stage = qualified(db, f"stage_lines_{batch_id}_{attempt}")
    own.withColumn("rid", F.monotonically_increasing_id()).write.format("parquet").options(**COMPACT).saveAsTable(stage)
    spark.sql(f"DROP TABLE {named}")
    s = spark.table(stage)
    fit = (F.size("violations") == 0) & F.col("order_id").isNotNull() & F.col("product_id").isNotNull()
    stored = F.lit(None).cast("boolean")
    r = s.withColumn("_first", F.min(F.when(fit, pos)).over(Window.partitionBy(*KEY)))
    if spark.catalog.tableExists(f"{db}.{ACCEPTED}"):
        spark.catalog.refreshTable(f"{db}.{ACCEPTED}")
        # Months of the batch's orders: one row per month, bounded by the date span.
        months = [m.order_month for m in s.where(F.col("order_month").isNotNull())
                  .select("order_month").distinct().collect()]
        # Rows of this batch id are left out, so a replay judges exactly as the first attempt did.
        taken = (spark.table(qualified(db, ACCEPTED))
                 .where(F.col("order_month").isin(months) & (F.col("batch_id") != batch_id))
                 .select(*KEY).distinct().withColumn("_stored", F.lit(True)))
        r = r.join(taken, KEY, "left")
        stored = F.col("_stored")
    pk = F.coalesce(stored, F.lit(False)) | (F.col("_first").isNotNull() & (pos > F.col("_first")))
    labels = F.array_sort(F.concat("violations", F.when(pk, F.array(F.lit(t.pk))).otherwise(
        F.array().cast("array<string>"))))
    verdicts = qualified(db, f"stage_verdicts_{batch_id}_{attempt}")
    (r.select(*OUT, labels.alias("violations"), F.lit(batch_id).cast("bigint").alias("batch_id"), "order_month")
     .write.format("parquet").options(**COMPACT).saveAsTable(verdicts))
    spark.sql(f"DROP TABLE {stage}")
    return spark.table(verdicts), verdicts


def start_order_lines_ingest(spark: SparkSession, source: str, db: str, parents: dict[str, DataFrame],
                             checkpoint: str, as_of=None, max_files_per_trigger: int | None = None,
                             available_now: bool = True):
    """Start the stream from Parquet files in ``source``; returns the ``StreamingQuery``.

    ``parents`` holds the stored ``orders`` and ``products`` rows.
    """
    reader = spark.readStream.schema(raw_schema("order_lines"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)

    started = False

    def process(batch: DataFrame, epoch_id: int) -> None:
        nonlocal started
        sp = batch.sparkSession
        mark = batch_mark(sp, epoch_id)
        accepted_done, rejected_done = (not started and _done(sp, db, name, mark) for name in (ACCEPTED, REJECTED))
        started = True
        if accepted_done and rejected_done:
            return
        judged, verdicts = judge_lines(sp, batch, db, parents, mark, as_of)
        if not accepted_done:
            _write(sp, judged.where(F.size("violations") == 0).drop("violations"), db, ACCEPTED, "order_month")
        if not rejected_done:
            _write(sp, judged.where(F.size("violations") > 0).drop("order_month"), db, REJECTED)
        sp.sql(f"DROP TABLE {verdicts}")

    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def ingested_lines(spark: SparkSession, db: str) -> DataFrame:
    """Every line seen so far: accepted ones with no labels, rejected ones with theirs."""
    parts = []
    for name in (ACCEPTED, REJECTED):
        if spark.catalog.tableExists(f"{db}.{name}"):
            spark.catalog.refreshTable(f"{db}.{name}")
    if spark.catalog.tableExists(f"{db}.{ACCEPTED}"):
        parts.append(spark.table(qualified(db, ACCEPTED)).select(
            *OUT, F.lit(True).alias("accepted"), F.array().cast("array<string>").alias("violations")))
    if spark.catalog.tableExists(f"{db}.{REJECTED}"):
        parts.append(spark.table(qualified(db, REJECTED)).select(
            *OUT, F.lit(False).alias("accepted"), "violations"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ingest_order_lines(spark: SparkSession, source: str, db: str, parents: dict[str, DataFrame],
                       checkpoint: str, as_of=None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Consume every file now in ``source`` and return all lines with their verdicts."""
    q = start_order_lines_ingest(spark, source, db, parents, checkpoint, as_of, max_files_per_trigger)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return ingested_lines(spark, db)
