"""Second chances for quarantined rows: load those that have become valid, keep the rest."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobbler import model
from cobbler.plans.load import load_all
from cobbler.plans.store import COMPACT, qualified, replace_table
from cobbler.sources.conform import FEED_COLUMNS

QUARANTINE = "quarantine"


def recover_quarantined(spark: SparkSession, db: str, as_of=None) -> DataFrame:
    """Judge all quarantined rows of ``db`` again, as one delivery on top of the stored model.

    Rows are read back from the values that arrived. Those that are equal in all of them count once, so exact
    repeats no longer exclude each other. Valid rows move to their model tables; the quarantine keeps the
    others with the labels they have now. It is replaced only after the new one is complete.

    Returns per model table ``n_quarantined`` rows before, ``n_repeats`` dropped as repeats, ``recovered`` and
    ``remaining``. A second run recovers nothing, unless parents arrived in between.
    """
    run = uuid.uuid4().hex[:12]
    retry, left = f"{QUARANTINE}_retry_{run}", f"{QUARANTINE}_left_{run}"
    spark.catalog.refreshTable(f"{db}.{QUARANTINE}")
    held = spark.table(qualified(db, QUARANTINE))
    counted_records(held).write.format("parquet").options(**COMPACT).partitionBy("table_name").saveAsTable(qualified(db, retry))
    try:
        rows = spark.table(qualified(db, retry))
        batch = {name: rows.where(F.col("table_name") == name).select(
            F.from_json("record", ", ".join(f"`{c}` string" for c in _arrived_columns(name))).alias("r")).select("r.*") for name in model.TABLES}
        spark.createDataFrame([], held.schema).write.format("parquet").options(**COMPACT).saveAsTable(qualified(db, left))
        result = load_all(spark, batch, db, as_of, "quarantine", incremental=True, quarantine=left)
        replace_table(spark, db, QUARANTINE, left)
        before = {r.table_name: r for r in rows.groupBy("table_name").agg(F.sum("n").alias("n"), F.count("*").alias("distinct")).collect()}
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {qualified(db, retry)}")
        spark.sql(f"DROP TABLE IF EXISTS {qualified(db, left)}")
    out = []
    for r in result.summary.collect():  # one row per model table
        n, distinct = (before[r.table_name].n, before[r.table_name].distinct) if r.table_name in before else (0, 0)
        out.append((r.table_name, n, n - distinct, r.accepted, r.rejected))
    return spark.createDataFrame(out, "table_name string, n_quarantined bigint, n_repeats bigint, recovered bigint, remaining bigint")


def counted_records(held: DataFrame) -> DataFrame:
    """Each distinct record of a quarantine with the number ``n`` of its rows, similar ones side by side so that they take less room."""
    return held.groupBy("table_name", "record").agg(F.count("*").alias("n")).sortWithinPartitions("table_name", "record")


def _arrived_columns(name: str) -> list[str]:
    t = model.table(name)
    return [*t.names, *[c for c in FEED_COLUMNS.get(t.source, ()) if c == "received_at"]]
