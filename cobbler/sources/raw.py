"""The shop's raw feeds: one Parquet table each, read with a declared schema.

Schemas are explicit so a feed that drifts fails loudly at the scan instead of
being silently inferred, and so the scan reads only the columns a job uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

RAW_SCHEMAS: dict[str, str] = {
    "lookup_values": "lookup string, code string",
    "products": "product_id bigint, name string, category string",
    "versions": "product_id bigint, size decimal(10,2), color string, price decimal(10,2)",
    "custom_designs": (
        "product_id bigint, size decimal(10,2), color string, material string, "
        "color_sole string, color_tongue string, color_heel string, personalization string"
    ),
    "customers": (
        "email string, password string, birthdate string, address_country string, "
        "address_city string, address_postal_code string, currency string, coupon decimal(10,2)"
    ),
    "credit_cards": (
        "card_number string, owner_id bigint, expiration date, cvv int, customer_email string"
    ),
    "shop_orders": (
        "order_id bigint, order_date date, eta date, total_price string, card_number string, "
        "use_coupon decimal(10,2), received_at timestamp_ntz"
    ),
    "order_lines": "order_id bigint, product_id bigint, quantity int, received_at timestamp_ntz",
    "interests": "email string, product_id bigint, size decimal(10,2), color string",
    "custom_order_lines": (
        "product_id bigint, size decimal(10,2), color string, order_id bigint, "
        "color_sole string, color_tongue string, color_heel string, quantity int"
    ),
}


def raw_schema(name: str) -> StructType:
    return StructType.fromDDL(RAW_SCHEMAS[name])


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the raw feed ``name`` from ``root`` (a folder of ``<name>.parquet``)."""
    return spark.read.schema(raw_schema(name)).parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_delivery(spark: SparkSession, root: str, name: str = "next_delivery") -> dict[str, DataFrame]:
    """A delivery of all feeds in one table, whose ``feed`` column names each row's feed; rows of others are left out."""
    rows = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    return {feed: rows.where(rows["feed"] == feed).select(*raw_schema(feed).fieldNames()) for feed in RAW_SCHEMAS}


def read_all(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """All raw feeds under ``root``, keyed by feed name."""
    return {name: read_raw(spark, root, name) for name in RAW_SCHEMAS}
