"""Storage jobs: guarded appends, blocked deletes and order corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobbler.functions.text import as_of_literal
from cobbler.jobs.rules import conformed_table
from cobbler.model import DEFAULT_AS_OF
from cobbler.operators.keys import referenced_keys
from cobbler.plans.merge import merge_order_versions, stored_current_orders
from cobbler.plans.store import append, new_database
from cobbler.sources import read_raw


def append_orders_strict(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Append the raw orders to an empty stored table only if every row is valid."""
    db = new_database(spark, "append")
    res = append(spark, read_raw(spark, root, "shop_orders"), "orders", db, as_of, "fail",
                 parents={"credit_cards": conformed_table(spark, root, "credit_cards")})
    return spark.createDataFrame([(res.rows_in, res.rows_bad, res.rows_written)],
                                 "rows_in bigint, rows_bad bigint, rows_written bigint")


def append_order_lines_quarantine(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Append the raw order lines, keeping valid rows and returning rejected ones with labels."""
    db = new_database(spark, "append")
    res = append(spark, read_raw(spark, root, "order_lines"), "order_lines", db, as_of, "quarantine",
                 parents={"orders": conformed_table(spark, root, "orders"),
                          "products": conformed_table(spark, root, "products")})
    return res.rejects.select("order_id", "product_id", "quantity", "violations")


def purge_orders_blocked(spark: SparkSession, root: str, before: str = "2024-01-01") -> DataFrame:
    """Orders dated before ``before`` that cannot be deleted because lines reference them."""
    batch = conformed_table(spark, root, "orders").where(
        (F.col("order_date") < F.lit(before).cast("date")) & F.col("order_id").isNotNull())
    out = referenced_keys(batch, "orders", {
        "fk_line_order": conformed_table(spark, root, "order_lines"),
        "fk_custom_line_order": conformed_table(spark, root, "custom_order_lines"),
    })
    return out.select("order_id", F.col("n_order_lines").alias("n_lines"),
                      F.col("n_custom_order_lines").alias("n_custom_lines"))


def purge_expired_cards_blocked(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Cards expired by ``as_of`` that cannot be deleted because orders reference them."""
    cards = conformed_table(spark, root, "credit_cards")
    batch = cards.where(~(F.col("expiration").cast("timestamp_ntz") > as_of_literal(as_of)))
    out = referenced_keys(batch, "credit_cards", {"fk_order_card": conformed_table(spark, root, "orders")},
                          extra={"fk_order_card": [F.max("order_date").alias("last_order_date")]})
    return out.select("card_number", F.col("n_orders").alias("n_orders"), "last_order_date")


def merge_order_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Merge every raw order row into a fresh store; the latest received version per order wins."""
    db = new_database(spark, "merge")
    merge_order_versions(spark, read_raw(spark, root, "shop_orders"), db)
    return stored_current_orders(spark, db)
