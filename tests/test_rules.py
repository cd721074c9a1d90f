"""Boundary cases of every rule, on small hand-built rows.

Every email, password and card number here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cobbler import model
from cobbler.operators import blocked_changes, check_violations, duplicate_keys, judge, orphans, referenced_keys
from cobbler.sources import conform

AS_OF = "2024-06-15 12:00:00"


def customers(spark, rows):
    cols = "email string, password string, birthdate string"
    return conform(spark.createDataFrame(rows, cols), "customers", with_raw=True)


def failed(df, check):
    return check_violations(df, model.CHECKS[check], AS_OF)


def test_model_counts():
    tables = model.TABLES.values()
    assert len(model.TABLES) == 13
    assert sum(len(t.columns) for t in tables) == 53
    assert sum(len(t.required) for t in tables) == 42
    assert len(model.FOREIGN_KEYS) == 14 and len(model.CHECKS) == 8
    assert sum(len(t.text) for t in tables) == 27
    for fk in model.FOREIGN_KEYS.values():
        assert model.table(fk.parent).level < model.table(fk.child).level
        assert fk.parent_columns == model.table(fk.parent).key or set(fk.parent_columns) <= set(model.table(fk.parent).key)
    assert set(model.LATER_CONSTRAINTS) == set(model.CHECKS) - {"ck_card_length"} | set(model.FOREIGN_KEYS)


def test_password_counts_bytes(spark):
    df = customers(spark, [("a@b.c", "abcdefgh", None), ("b@b.c", "abcdefg ", None),
                           ("c@b.c", "éééé", None), ("d@b.c", "abcdefg", None), ("e@b.c", None, None)])
    assert sorted(r.email for r in failed(df, "ck_password_length").collect()) == ["d@b.c"]
    labels = {r.email: r.violations for r in judge(df, "customers", AS_OF).collect()}
    assert labels["e@b.c"] == ["null:password"]
    long = customers(spark, [("f@b.c", "x" * 21, None)])
    assert judge(long, "customers", AS_OF).first().violations == ["length:password"]


def test_birthdate_before_clock(spark):
    df = customers(spark, [("a@b.c", "password", None), ("b@b.c", "password", "2024-06-15"),
                           ("c@b.c", "password", "2024-06-16"), ("d@b.c", "password", "2024-02-30"),
                           ("e@b.c", "password", "2024"), ("f@b.c", "password", " 2000-01-02 ")])
    assert [r.email for r in failed(df, "ck_birthdate_past").collect()] == ["c@b.c"]
    labels = {r.email: r.violations for r in judge(df, "customers", AS_OF).collect()}
    assert labels["d@b.c"] == ["type:birthdate"] and labels["e@b.c"] == ["type:birthdate"]
    assert labels["f@b.c"] == []


def test_email_shape_is_loose(spark):
    ok = ["a@b.c", "@.", "a@@b..c"]
    bad = ["a.b@c", "abc", ""]
    df = customers(spark, [(e, "password", None) for e in ok + bad])
    assert sorted(r.email for r in failed(df, "ck_email_shape").collect()) == sorted(bad)


def test_card_rules(spark):
    cards = spark.createDataFrame(
        [("1234567890123456", 1, dt.date(2024, 6, 16), 1, "a@b.c"),
         ("abc", 2, dt.date(2024, 6, 15), 2, "a@b.c"),
         ("", 3, None, 3, "a@b.c"),
         ("12345678901234567", 3_000_000_000, dt.date(2030, 1, 1), 4, "a@b.c")],
        "card_number string, owner_id bigint, expiration date, cvv int, customer_email string")
    conf = conform(cards, "credit_cards", with_raw=True)
    assert [r.card_number for r in failed(conf, "ck_card_length").collect()] == ["12345678901234567"]
    assert [r.card_number for r in failed(conf, "ck_card_unexpired").collect()] == ["abc"]
    labels = {r.card_number: r.violations for r in judge(conf, "credit_cards", AS_OF).collect()}
    assert labels["12345678901234567"] == ["ck_card_length", "type:owner_id"]
    assert labels[""] == ["null:expiration"]


def test_order_total_money_range(spark):
    texts = ["0.0001", "922337203685477.5807", "0", "-1", "922337203685477.5808", "$1,249.90", "129,99",
             "1e3", " 89.50", "", "N/A", None]
    rows = [(i, dt.date(2024, 1, 1), dt.date(2024, 1, 2), t, "c", None) for i, t in enumerate(texts)]
    raw = spark.createDataFrame(rows, "order_id bigint, order_date date, eta date, total_price string, "
                                      "card_number string, use_coupon decimal(10,2)")
    conf = conform(raw, "orders", with_raw=True)
    got = {r.order_id: r.violations for r in judge(conf, "orders", AS_OF).collect()}
    labels = [got[i] for i in range(len(texts))]
    assert labels[0] == [] and labels[1] == [] and labels[7] == [] and labels[8] == []
    assert labels[2] == ["ck_order_total_positive"] and labels[3] == ["ck_order_total_positive"]
    for i in (4, 5, 6, 9, 10):
        assert labels[i] == ["type:total_price"], texts[i]
    assert labels[11] == ["null:total_price"]


def test_order_id_is_32_bit(spark):
    raw = spark.createDataFrame([(0,), (2147483647,), (2147483648,)], "order_id bigint")
    lines = conform(raw.withColumn("product_id", F.lit(1).cast("bigint")), "order_lines", with_raw=True)
    got = {r.order_id: r.violations for r in judge(lines, "order_lines", AS_OF).collect()}
    assert got[0] == [] and got[2147483647] == [] and got[None] == ["type:order_id"]


def test_quantities(spark):
    raw = spark.createDataFrame([(1, 1, 1), (2, 1, None), (3, 1, 0), (4, 1, -1)],
                                "order_id bigint, product_id bigint, quantity int")
    conf = conform(raw, "order_lines")
    assert sorted(r.order_id for r in failed(conf, "ck_line_quantity_positive").collect()) == [3, 4]
    custom = spark.createDataFrame([(1, Decimal("9.50"), "b", 1, "s", "t", "h", q) for q in (0, -1, None)],
                                   "product_id bigint, size decimal(10,2), color string, order_id bigint, "
                                   "color_sole string, color_tongue string, color_heel string, quantity int")
    cconf = conform(custom, "custom_order_lines", with_raw=True)
    assert all("ck" not in " ".join(r.violations) for r in judge(cconf, "custom_order_lines", AS_OF).collect())


def test_price_rounds_before_the_check(spark):
    raw = spark.createDataFrame([("0.005",), ("0.004",), (None,), ("99999999.995",)], "price string")
    df = raw.select(F.lit(1).cast("bigint").alias("product_id"), F.lit(Decimal("9.50")).alias("size"),
                    F.lit("b").alias("color"), "price")
    conf = conform(df, "versions", with_raw=True)
    got = [r.price for r in conf.collect()]
    assert got[:3] == [Decimal("0.01"), Decimal("0.00"), None] and got[3] is None
    assert [r.price for r in failed(conf, "ck_version_price_positive").collect()] == [Decimal("0.00")]


def test_keys_ignore_case_and_trailing_spaces(spark):
    df = customers(spark, [("a@b.c", "password", None), ("b@b.c", "password", None),
                           ("A@B.C", "password", None), ("a@b.c ", "password", None)])
    dups = duplicate_keys(df, "customers").collect()
    assert [(r.email, r.n_rows) for r in dups] == [("a@b.c", 3)]
    labels = {r.email: r.violations for r in judge(df, "customers", AS_OF).collect()}
    assert labels["b@b.c"] == [] and labels["A@B.C"] == ["pk_customers"]


def test_variant_keys_compare_after_rounding(spark):
    raw = spark.createDataFrame([(1, "9.50", "b"), (1, "9.51", "b"), (2, "9.501", "b"), (2, "9.504", "b")],
                                "product_id bigint, size string, color string")
    conf = conform(raw.withColumn("size", F.col("size").cast("decimal(12,3)")), "versions")
    dups = duplicate_keys(conf, "versions").collect()
    assert [(r.product_id, r.size, r.n_rows) for r in dups] == [(2, Decimal("9.50"), 2)]


def test_design_key_leaves_out_material(spark):
    cols = ("product_id bigint, size decimal(10,2), color string, material string, color_sole string, "
            "color_tongue string, color_heel string, personalization string")
    raw = spark.createDataFrame([(1, Decimal("9.5"), "b", "mesh", "s", "t", "h1", None),
                                 (1, Decimal("9.5"), "b", "mesh", "s", "t", "h2", None),
                                 (2, Decimal("9.5"), "b", "mesh", "s", "t", "h", None),
                                 (2, Decimal("9.5"), "b", "leather", "s", "t", "h", "x")], cols)
    dups = duplicate_keys(conform(raw, "custom_designs"), "custom_designs").collect()
    assert [(r.product_id, r.n_rows) for r in dups] == [(2, 2)]


def test_null_country_passes_and_empty_fails(spark):
    raw = spark.createDataFrame([("a@b.c", "password", None), ("b@b.c", "password", ""),
                                 ("c@b.c", "password", "Narnia"), ("d@b.c", "password", "france ")],
                                "email string, password string, address_country string")
    lists = spark.createDataFrame([("country", "France")], "lookup string, code string")
    child = conform(raw, "customers")
    got = sorted(r.email for r in orphans(child, conform(lists, "countries"), "fk_customer_country").collect())
    assert got == ["b@b.c", "c@b.c"]


def test_composite_parent_needs_the_whole_tuple(spark):
    versions = conform(spark.createDataFrame([(1, Decimal("9.50"), "black"), (1, Decimal("10.00"), "white")],
                                             "product_id bigint, size decimal(10,2), color string"), "versions")
    interests = conform(spark.createDataFrame([("a@b.c", 1, Decimal("9.50"), "BLACK "),
                                               ("a@b.c", 1, Decimal("9.50"), "white")],
                                              "email string, product_id bigint, size decimal(10,2), color string"),
                        "interests")
    got = [r.color for r in orphans(interests, versions, "fk_interest_version").collect()]
    assert got == ["white"]


def test_deleting_an_order_with_lines_is_blocked(spark):
    orders = spark.createDataFrame([(1,), (2,), (3,)], "order_id int")
    lines = spark.createDataFrame([(1, 10), (1, 11)], "order_id int, product_id int")
    custom = spark.createDataFrame([(2,)], "order_id int").select(
        F.lit(1).alias("product_id"), F.lit(Decimal("9.50")).alias("size"), F.lit("b").alias("color"),
        "order_id", F.lit("s").alias("color_sole"), F.lit("t").alias("color_tongue"),
        F.lit("h").alias("color_heel"))
    got = referenced_keys(orders, "orders", {"fk_line_order": lines, "fk_custom_line_order": custom}).collect()
    assert sorted((r.order_id, r.n_order_lines, r.n_custom_order_lines) for r in got) == [(1, 2, 0), (2, 0, 1)]


def test_conform_rejects_unknown_and_missing_columns(spark):
    with pytest.raises(ValueError):
        conform(spark.createDataFrame([("a",)], "name string"), "products")
    with pytest.raises(ValueError):
        conform(spark.createDataFrame([(1, "n", "c", 5)], "product_id bigint, name string, category string, x int"),
                "products")
    named = spark.createDataFrame([("a@b.c", "pw", "Spain")], "Email string, PASSWORD string, `Address-Country` string")
    assert conform(named, "customers").first().address_country == "Spain"


def test_blocked_changes_for_inserts_and_deletes(spark):
    stored = spark.createDataFrame([(1,), (2,)], "order_id int")
    batch = spark.createDataFrame([(2,), (3,), (None,)], "order_id int")
    assert [r.order_id for r in blocked_changes(batch, "orders", {"orders": stored}, "insert").collect()] == [2]
    lines = spark.createDataFrame([(1, 10)], "order_id int, product_id int")
    got = blocked_changes(stored, "orders", {"order_lines": lines}, "delete").collect()
    assert [(r.order_id, r.n_order_lines) for r in got] == [(1, 1)]
    with pytest.raises(ValueError):
        blocked_changes(batch, "orders", {}, "update")
