"""A copy of the model for analysts: rows still join, but nobody can tell who a customer is or what a card's number is."""

from __future__ import annotations

import hashlib
import hmac

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cobbler.plans.store import qualified

MASKED = ("customers", "credit_cards", "orders", "interests")


def tokens(secret: bytes, kind: str):
    """A function that turns a normalised key into a token, which can't be worked out without the secret.

    It runs in Python, so that the secret travels with the code: query plans and event logs show expressions, not code.
    """
    key = hmac.digest(secret, kind.encode(), hashlib.sha256)

    @F.arrow_udf("string")
    def token(values: pa.Array) -> pa.Array:
        return pa.array([None if v is None else hmac.digest(key, v.encode(), hashlib.sha256).hex()[:32] for v in values.to_pylist()], pa.string())

    return token


def _norm(column: str) -> Column:
    return F.lower(F.rtrim(F.col(column)))


def masked_model(tables: dict[str, DataFrame], secret: bytes) -> dict[str, DataFrame]:
    """``customers``, ``credit_cards``, ``orders`` and ``interests`` with tokens in place of emails and card numbers.

    Passwords, security codes and holder ids are left out. An email or card number has the same token in every table, and
    under the same secret also in later copies. Orders get their customer's token too.
    """
    if len(secret) < 16:
        raise ValueError("the secret needs at least 16 bytes")
    customer, card = tokens(secret, "customer"), tokens(secret, "card")
    cards = tables["credit_cards"].select(
        _norm("card_number").alias("card_key"), card(_norm("card_number")).alias("card_token"), "expiration",
        customer(_norm("customer_email")).alias("customer_token"))
    orders = tables["orders"].select("order_id", "order_date", "eta", "total_price", "use_coupon", _norm("card_number").alias("card_key"))
    return {
        "customers": tables["customers"].select(customer(_norm("email")).alias("customer_token"), "birthdate", "address_country",
                                                "address_city", "address_postal_code", "currency", "coupon"),
        "credit_cards": cards.drop("card_key"),
        "orders": orders.join(cards.drop("expiration"), "card_key", "left").drop("card_key"),
        "interests": tables["interests"].select(customer(_norm("email")).alias("customer_token"), "product_id", "size", "color"),
    }


def write_masked_model(spark: SparkSession, tables: dict[str, DataFrame], db: str, secret: bytes) -> dict[str, DataFrame]:
    """Write the masked tables to ``db`` and return them."""
    for name, rows in masked_model(tables, secret).items():
        rows.write.format("parquet").saveAsTable(qualified(db, name))
    return {name: spark.table(qualified(db, name)) for name in MASKED}
