"""Publish loaded orders as Parquet partitioned by order year and month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobbler.plans.store import qualified


def with_order_month(orders: DataFrame) -> DataFrame:
    return orders.select("*", F.year("order_date").alias("order_year"),
                         F.month("order_date").alias("order_month"))


def export_orders_by_month(spark: SparkSession, orders: DataFrame, db: str,
                           name: str = "orders_by_month") -> DataFrame:
    """Write ``orders`` to table ``name`` with one folder per order year and month.

    The first run creates the partitioned table; later runs overwrite only the
    partitions they write (dynamic partition overwrite), leaving other months
    untouched. Returns the table as read back.
    """
    # A month's rows gather in as few tasks as they fill, so that it gets few files.
    out = with_order_month(orders).hint("rebalance", "order_year", "order_month")
    target = qualified(db, name)
    if spark.catalog.tableExists(f"{db}.{name}"):
        # Dynamic overwrite replaces only the partitions present in ``out``.
        key = "spark.sql.sources.partitionOverwriteMode"
        previous = spark.conf.get(key)
        spark.conf.set(key, "dynamic")
        try:
            out.write.insertInto(target, overwrite=True)
        finally:
            spark.conf.set(key, previous)
    else:
        out.write.format("parquet").partitionBy("order_year", "order_month").saveAsTable(target)
    return spark.table(target)
