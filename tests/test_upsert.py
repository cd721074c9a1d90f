"""Deliveries applied as changes, replaced card lists, repaired formats and cards judged at their first order."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

from pyspark.sql import functions as F

from cobbler import model
from cobbler.jobs import loading
from cobbler.operators.keys import orphans
from cobbler.plans.reports import price_drop_followers
from cobbler.plans.store import new_database, qualified, store_rows
from cobbler.plans.upsert import replace_cards, replaced_rows, row_changes, upsert_all
from cobbler.sources import read_all, repair


def test_changes_keep_the_stored_spelling_of_keys(spark):
    # Made-up accounts; the first column is the key.
    t = model.table("versions")
    schema = "product_id int, size decimal(10,2), color string, price decimal(10,2)"
    row = lambda i, color, price: (i, 9, color, price)
    rows = lambda *r: spark.createDataFrame(r, "a int, b int, c string, d int").select(
        F.col("a").alias("product_id"), F.col("b").cast("decimal(10,2)").alias("size"), F.col("c").alias("color"),
        F.col("d").cast("decimal(10,2)").alias("price"))
    stored = rows(row(1, "Red", 10), row(2, "blue ", None), row(3, "grey", 5), row(4, "sail", 7))
    delivered = rows(row(1, "red", 12), row(2, "BLUE", None), row(3, "grey", None), row(5, "New", 1))
    found = {r.product_id: r for r in row_changes(stored, delivered, t).collect()}
    assert {i: (r.color, r.price, r.change) for i, r in found.items()} == {
        1: ("Red", 12, "updated"), 2: ("blue ", None, "unchanged"), 3: ("grey", None, "updated"), 5: ("New", 1, "inserted")}
    assert found[1].old.price == 10 and found[5].old is None
    assert row_changes(stored, delivered.limit(0), t).count() == 0
    assert row_changes(spark.createDataFrame([], schema), delivered, t).where("change = 'inserted'").count() == 4


def test_a_delivery_applied_twice(spark, odd):
    db = loading.copied_model(spark, odd)
    delivery = loading.stored_delivery(spark, odd, db)
    before = {name: [tuple(r) for r in spark.table(qualified(db, name)).collect()] for name in model.TABLES}
    first = upsert_all(spark, delivery, db, loading.NEXT_DAY)
    counts = {r.table_name: r for r in first.summary.collect()}
    after = {name: [tuple(r) for r in spark.table(qualified(db, name)).collect()] for name in model.TABLES}
    for name, t in model.TABLES.items():
        c = counts[name]
        assert len(after[name]) == c.n_stored == len(before[name]) + c.inserted, name
        fed = delivery[t.source] if t.lookup is None else delivery[t.source].where(F.col("lookup") == t.lookup)
        assert c.inserted + c.updated + c.unchanged + c.rejected == fed.count(), name
        lost = Counter(before[name]) - Counter(after[name])
        assert lost == Counter(tuple(r) for r in replaced_rows(spark, db, name, first.run_id).collect()), name
        assert sum(lost.values()) == c.updated, name
        key = [t.names.index(k) for k in t.key]
        assert {tuple(r[k] for k in key) for r in before[name]} <= {tuple(r[k] for k in key) for r in after[name]}, name
    assert counts["orders"].updated and counts["customers"].inserted
    for fk in model.FOREIGN_KEYS.values():
        assert orphans(spark.table(qualified(db, fk.child)), spark.table(qualified(db, fk.parent)), fk).isEmpty(), fk.name
    again = upsert_all(spark, delivery, db, loading.NEXT_DAY)
    assert again.summary.agg(F.sum("inserted") + F.sum("updated")).first()[0] == 0
    assert replaced_rows(spark, db, "versions", again.run_id).isEmpty()


def test_followers_of_cheaper_variants(spark):
    # Made-up variants and accounts.
    variants = lambda *r: spark.createDataFrame(r, "product_id int, s int, color string, p int").select(
        "product_id", F.col("s").cast("decimal(10,2)").alias("size"), "color", F.col("p").cast("decimal(10,2)").alias("price"))
    tables = {
        "versions": variants((1, 9, "Red", 5), (1, 10, "Red", 5), (2, 9, "blue", None), (3, 9, "grey", 8), (4, 9, "sail", 3)),
        "interests": variants((1, 9, "red ", 0), (1, 10, "red", 0), (2, 9, "blue", 0), (3, 9, "grey", 0), (4, 9, "sail", 0)).select(
            F.lit("ANA@shop.example ").alias("email"), "product_id", "size", "color"),
        "customers": spark.createDataFrame([("ana@shop.example",), ("bo@shop.example",)], "email string"),
    }
    old = variants((1, 9, "Red", 7), (2, 9, "blue", 7), (3, 9, "grey", 7), (4, 9, "sail", None))
    assert [tuple(r) for r in price_drop_followers(tables, old).collect()] == [("ana@shop.example", 1, 9, "Red", 7, 5)]


def test_card_lists_are_replaced_as_a_whole(spark):
    # Made-up customers a to f and their cards; the numbers belong to nobody.
    db = new_database(spark, "cards")
    day = dt.date(2030, 1, 1)
    cards = lambda *r: spark.createDataFrame([(n, i, day, 123, e) for n, i, e in r], "card_number string, owner_id int, expiration date, cvv int, customer_email string")
    people = spark.createDataFrame([(c,) for c in "Abcdef"], "email string")
    for c in model.table("customers").names[1:]:
        people = people.withColumn(c, F.lit(None).cast(model.table("customers").col(c).type))
    store_rows(spark, people, model.table("customers"), db)
    stored = [("1", 1, "a"), ("2", 2, "A "), ("3", 3, "b"), ("4", 4, "b"), ("5", 5, "c"), ("6", 6, "d"), ("7", 7, "e")]
    store_rows(spark, cards(*stored), model.table("credit_cards"), db)
    orders = spark.createDataFrame([(1, "1"), (2, "3"), (3, "5")], "order_id int, card_number string")
    for c in ("order_date", "eta", "total_price", "use_coupon"):
        orders = orders.withColumn(c, F.lit(None).cast(model.table("orders").col(c).type))
    store_rows(spark, orders, model.table("orders"), db)
    listed = cards(("1", 2, "a"), ("2", 1, "a"),  # two cards swap their numbers
                   ("3", 3, "B"), ("8", 8, "b"),  # one without orders goes, a new one comes
                   ("9", 5, "c"),  # a card with an order would get another number
                   ("7", 6, "d"),  # belongs to e
                   ("10", 9, "f"), ("11", 9, "nobody"))
    found = {r.email: tuple(r)[1:] for r in replace_cards(spark, db, listed.withColumn("violations", F.array().cast("array<string>"))).collect()}
    assert found == {"A": (2, 0, 0, 0, True, 2), "b": (2, 0, 1, 0, True, 2), "c": (1, 0, 1, 1, False, 1),
                     "d": (1, 1, 1, 0, False, 1), "f": (1, 0, 0, 0, True, 1)}
    now = {(r.card_number, r.owner_id) for r in spark.table(qualified(db, "credit_cards")).collect()}
    assert now == {("1", 2), ("2", 1), ("3", 3), ("8", 8), ("5", 5), ("6", 6), ("7", 7), ("10", 9)}


def test_repaired_values(spark):
    # Made-up values as feeds might write them.
    totals = {"$1,249.90": "1249.90", "129,99": "129.99", "-1,000": "-1000", " $ 5 ": " 5 ", "12,34,567": "12,34,567", "1,24,99": "1,24,99",
              "1e3": "1e3", "N/A": "N/A", "": "", None: None, "12.50": "12.50", "1.249,90": "1.249,90", "$-25.00": "-25.00",
              "$999,999,999,999,999.00": "$999,999,999,999,999.00"}
    dates = {"31/12/1988": "1988-12-31", "19881231": "1988-12-31", "31/02/1988": "31/02/1988", "1988-12-31": "1988-12-31", "": "", None: None}
    cards = {"4000-0000 0002": "400000000002", "40": "40", None: None}
    for fix, values in ((repair.money, totals), (repair.birthdate, dates), (repair.card_number, cards)):
        rows = spark.createDataFrame([(v,) for v in values], "v string").select("v", fix(F.col("v")).alias("once"))
        found = rows.select("*", fix(F.col("once")).alias("twice")).collect()
        assert {r.v: r.once for r in found} == values
        assert all(r.once == r.twice for r in found)


def test_repaired_rows_let_their_dependants_in(spark, odd):
    raw = read_all(spark, odd)
    assert set(repair.repaired_rows(repair.repair_feeds(raw)).values()) == {0}
    found = {r.table_name: r for r in loading.repair_feed_formats(spark, odd).collect()}
    assert found["orders"].n_repaired and found["orders"].gained > 0 and found["products"].gained == 0


def test_cards_are_judged_at_their_first_order(spark, odd):
    held = spark.table(qualified(loading.loaded_database(spark, odd), "quarantine")).where("table_name = 'credit_cards'").collect()
    expired = [json.loads(r.record) for r in held if r.violations == ["ck_card_unexpired"]]
    first: dict[str, dt.datetime] = {}
    for r in read_all(spark, odd)["shop_orders"].select("card_number", "received_at").collect():
        if r.card_number is not None and r.received_at is not None:
            card = r.card_number.rstrip(" ").lower()
            first[card] = min(first.get(card, r.received_at), r.received_at)
    now = dt.datetime(2024, 7, 1)
    then = [min(now, first.get(r["card_number"].rstrip(" ").lower(), now)) for r in expired]
    expected = sum(dt.datetime.fromisoformat(r["expiration"]) > t for r, t in zip(expired, then))
    gained = {r.table_name: r.gained for r in loading.backfill_history(spark, odd).collect()}
    assert gained["credit_cards"] == expected > 0 and gained["orders"] > 0
    assert {n for n, g in gained.items() if g} <= {"credit_cards", "orders", "order_lines", "custom_order_lines"}
