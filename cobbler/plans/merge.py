"""Upsert orders by ``order_id`` so the latest received version is the one stored.

Two tables hold the state, both partitioned by ranges of order ids:

* ``orders_versions``, the change log: every distinct version of an order seen so far;
* ``orders``, one row per order: its latest version.

A merge adds the versions that the log lacks and then derives ``orders`` again from the log, but only
for the id ranges that the batch touches; all other partitions stay as they are. New orders and
corrections of recent ones have neighbouring ids, so a daily batch touches few ranges. As ``orders``
is derived, re-running a batch after a failure at any point, or merging batches in any order or
split, ends in the same tables. The latest version is the one with the latest ``received_at``, then the
greatest raw ``total_price`` text in byte order (NULL lowest).
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobbler import model
from cobbler.plans.store import partition_writer, qualified
from cobbler.sources.conform import RAW_PREFIX, conform

ORDER_COLUMNS = [c.name for c in model.table("orders").columns]
VERSION_COLUMNS = ORDER_COLUMNS + ["received_at", "total_price_text"]
CURRENT = "orders"
VERSIONS = "orders_versions"
UNKEYED = "orders_unkeyed"
RANGE = "id_range"
IDS_IN_RANGE = 1_000_000  # ids are 32-bit, so there are at most 4,295 ranges


def order_versions(raw: DataFrame) -> DataFrame:
    """Conformed order rows with ``received_at`` and the raw ``total_price`` text."""
    conf = conform(raw, "orders", keep=("received_at",), with_raw=True)
    text = F.col(RAW_PREFIX + "total_price") if RAW_PREFIX + "total_price" in conf.columns else F.col("total_price").cast("string")
    return conf.select(*ORDER_COLUMNS, "received_at", text.alias("total_price_text"),
                       *[c for c in conf.columns if c.startswith(RAW_PREFIX + "order_id")])


def _same_row(a: DataFrame, b: DataFrame) -> list:
    # Stored ids are never NULL, and a plain comparison gives the join a key.
    return [a[c] == b[c] if c == "order_id" else a[c].eqNullSafe(b[c]) for c in VERSION_COLUMNS]


def _write(df: DataFrame, db: str, name: str) -> None:
    """Append to a partitioned table, creating it first; one file per range."""
    rows = df.repartition(RANGE)
    if df.sparkSession.catalog.tableExists(f"{db}.{name}"):
        rows.write.insertInto(qualified(db, name))
    else:
        rows.write.format("parquet").partitionBy(RANGE).saveAsTable(qualified(db, name))


def merge_order_versions(spark: SparkSession, raw: DataFrame, db: str, batch_id: str | None = None,
                         ids_in_range: int = IDS_IN_RANGE) -> int:
    """Merge a raw batch of orders into the tables ``orders`` and ``orders_versions`` of ``db``.

    Rows without a readable ``order_id`` are set aside in ``orders_unkeyed``
    (once per ``batch_id`` when one is given). No other rule is applied. ``ids_in_range`` has to stay the
    same for all merges into ``db``. Returns the number of new versions stored.
    """
    if spark.catalog.tableExists(f"{db}.{CURRENT}") and RANGE not in spark.table(qualified(db, CURRENT)).columns:
        raise ValueError(f"{db}.{CURRENT} was not written by merges")
    versions = order_versions(raw)
    keyed = versions.where(F.col("order_id").isNotNull()).select(*VERSION_COLUMNS).dropDuplicates()
    unkeyed = versions.where(F.col("order_id").isNull()).select(
        *VERSION_COLUMNS, F.col(RAW_PREFIX + "order_id").alias("raw_order_id"))
    stage = qualified(db, f"{VERSIONS}_incoming_{uuid.uuid4().hex[:12]}")
    in_range = F.floor(F.col("order_id") / ids_in_range).cast("int")
    keyed.withColumn(RANGE, in_range).write.format("parquet").saveAsTable(stage)
    try:
        n = _merge_staged(spark, spark.table(stage), db)
    finally:
        spark.sql(f"DROP TABLE {stage}")
    uk = qualified(db, UNKEYED)
    bid = F.lit(batch_id).cast("string")
    if not spark.catalog.tableExists(f"{db}.{UNKEYED}"):
        unkeyed.withColumn("batch_id", bid).write.format("parquet").saveAsTable(uk)
    elif batch_id is None or spark.table(uk).where(F.col("batch_id") == batch_id).isEmpty():
        unkeyed.withColumn("batch_id", bid).write.insertInto(uk)
    return n


def _merge_staged(spark: SparkSession, batch: DataFrame, db: str) -> int:
    touched = [r[0] for r in batch.select(RANGE).distinct().collect()]
    new = batch
    if spark.catalog.tableExists(f"{db}.{VERSIONS}"):
        spark.catalog.refreshTable(f"{db}.{VERSIONS}")
        log = spark.table(qualified(db, VERSIONS)).where(F.col(RANGE).isin(touched))
        new = batch.join(log, reduce(lambda x, y: x & y, _same_row(batch, log)), "left_anti")
    n = new.count()
    if n or not spark.catalog.tableExists(f"{db}.{VERSIONS}"):
        _write(new, db, VERSIONS)
    writer = partition_writer(spark)
    writer.catalog.refreshTable(f"{db}.{VERSIONS}")
    latest = current_orders(writer.table(qualified(db, VERSIONS)).where(F.col(RANGE).isin(touched)), RANGE)
    if spark.catalog.tableExists(f"{db}.{CURRENT}"):
        latest.repartition(RANGE).write.insertInto(qualified(db, CURRENT), overwrite=True)
    else:
        _write(latest, db, CURRENT)
    return n


def current_orders(versions: DataFrame, *extra: str) -> DataFrame:
    """One row per ``order_id``: its latest received version and ``n_versions``; ``extra`` columns depend on the id."""
    order = F.struct("received_at", "total_price_text", *[c for c in ORDER_COLUMNS if c != "order_id"])
    latest = (versions.groupBy("order_id", *extra)
              .agg(F.max(order).alias("v"), F.count(F.lit(1)).alias("n_versions")))
    return latest.select(*[F.col("order_id") if c == "order_id" else F.col(f"v.{c}").alias(c)
                           for c in ORDER_COLUMNS],
                         F.col("v.received_at").alias("received_at"), "n_versions", *extra)


def stored_current_orders(spark: SparkSession, db: str) -> DataFrame:
    """The stored orders of ``db``, listing their files afresh.

    A stream writes through its own session, so this session's cached file
    listing is refreshed first.
    """
    spark.catalog.refreshTable(f"{db}.{CURRENT}")
    return spark.table(qualified(db, CURRENT)).drop(RANGE)
