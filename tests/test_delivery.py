"""The next day's delivery, dropping a model, earlier column names and the repair queue's raw values."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from cobbler import model
from cobbler.jobs import loading
from cobbler.plans.load import _rejected
from cobbler.operators.validate import judge
from cobbler.sources.conform import conform
from cobbler.sources.raw import read_delivery


def test_every_delivered_row_is_accepted_or_rejected(spark, odd):
    found = {r.table_name: r for r in loading.load_next_day(spark, odd).collect()}
    delivered = read_delivery(spark, odd)
    assert set(found) == set(model.TABLES)
    for name in ("customers", "orders", "order_lines"):
        row = found[name]
        assert row.accepted + row.rejected == delivered[model.table(name).source].count(), name
        assert row.n_stored >= row.accepted > 0, name


def test_dropping_the_model(spark, odd):
    dropped = sorted(loading.drop_model_tables(spark, odd).collect(), key=lambda r: r.position)
    assert [r.table_name for r in dropped] == list(model.DROP_ORDER)
    at = {r.table_name: r.position for r in dropped}
    assert all(at[child] < r.position for r in dropped for child in r.referenced_by)
    assert dropped[3].referenced_by == ["custom_designs", "interests"]


def test_earlier_column_names(spark):
    # A made-up card under the column names of the first database.
    cards = spark.createDataFrame([("4000000000000002", 7, "2030-01-31", 123, "a@b.example")],
                                  "CardNumber string, CustomerID long, Expiration string, CVV int, CustomerEmail string")
    assert conform(cards, "credit_cards").first().owner_id == 7


def test_rejected_rows_keep_what_arrived(spark):
    # A made-up order whose total can't be read.
    orders = spark.createDataFrame([(1, "$1,249.90", "4000000000000002")], "order_id long, total_price string, card_number string").select(
        "*", F.lit("2024-01-01").cast("date").alias("order_date"), F.lit("2024-01-02").cast("date").alias("eta"),
        F.lit("2024-01-01 10:00:00").cast("timestamp_ntz").alias("received_at"))
    judged = judge(conform(orders, "orders", keep=("received_at",), with_raw=True), "orders", keep_raw=True)
    row = _rejected(judged, "orders").first()
    assert row.violations == ["type:total_price"]
    record = json.loads(row.record)
    assert record["total_price"] == "$1,249.90" and record["received_at"].startswith("2024-01-01T10:00")
