"""Letter case of keys, key changes, masked copies, sales facts and companion products, against plain Python."""

from __future__ import annotations

from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from cobbler import model
from cobbler.jobs.loading import loaded_model
from cobbler.jobs.reports import build_sales_facts
from cobbler.jobs.rules import compare_case_sensitivity, conformed_model, conformed_table
from cobbler.operators.keys import blocked_key_changes
from cobbler.plans.masking import masked_model
from cobbler.plans.sales import companion_products, sales_facts
from cobbler.plans.store import schema_of


def test_case_report(spark, odd):
    found = {r.rule: (r.table_name, r.n_insensitive, r.n_sensitive) for r in compare_case_sensitivity(spark, odd).collect()}
    assert len(found) == 18
    tables = {n: [r.asDict() for r in df.collect()] for n, df in conformed_model(spark, odd).items()}

    def keys(name, columns, lower):
        fit = lambda v: (v.rstrip(" ").lower() if lower else v.rstrip(" ")) if isinstance(v, str) else v
        return [tuple(fit(r[c]) for c in columns) for r in tables[name] if all(r[c] is not None for c in columns)]

    for rule, (name, *counts) in found.items():
        for lower, n in zip((True, False), counts):
            if rule.startswith("pk_"):
                expected = sum(c for c in Counter(keys(name, model.table(name).key, lower)).values() if c > 1)
            else:
                fk = model.FOREIGN_KEYS[rule]
                parents = set(keys(fk.parent, fk.parent_columns, lower))
                expected = sum(k not in parents for k in keys(name, fk.columns, lower))
            assert n == expected, (rule, lower)


def test_key_changes_count_as_a_whole(spark):
    # Made-up products 1 to 5; only 3 is on an order line.
    products = spark.createDataFrame([(i, "shoe", "kind") for i in range(1, 6)], "product_id int, name string, category string")
    lines = spark.createDataFrame([(10, 3, 1)], "order_id int, product_id int, quantity int")
    stored = {"products": products, "order_lines": lines}
    blocked = lambda *rows: {(r[0], r[1]): r.violations for r in blocked_key_changes(
        spark.createDataFrame(rows, "old_product_id int, new_product_id int"), "products", stored).collect()}
    assert blocked((1, 2), (2, 1)) == {}
    assert blocked((3, 4), (4, 3)) == {}
    assert blocked((1, 9), (2, None), (None, 2)) == {}
    assert blocked((3, 9)) == {(3, 9): ["fk_line_product"]}
    assert blocked((3, None), (99, None)) == {(3, None): ["fk_line_product"]}
    assert blocked((1, 2)) == {(1, 2): ["pk_products"]}
    assert blocked((None, 7), (4, 7)) == {(None, 7): ["pk_products"], (4, 7): ["pk_products"]}
    assert blocked((3, 1)) == {(3, 1): ["fk_line_product", "pk_products"]}


def test_masked_copies_join_and_hide(spark, odd):
    tables = loaded_model(spark, odd)
    secret, other = b"made up for this test", b"another made-up secret"  # not in use anywhere
    masked = masked_model(tables, secret)
    plan = masked["orders"]._jdf.queryExecution().toString()
    assert secret.decode() not in plan and "HashAggregate" not in plan
    orders = {r.order_id: r for r in masked["orders"].collect()}
    norm = lambda c: F.lower(F.rtrim(c))
    cards = {r[0]: r[1] for r in tables["credit_cards"].select(norm("card_number"), norm("customer_email")).collect()}
    paid = {r[0]: r[1] for r in tables["orders"].select("order_id", norm("card_number")).collect()}
    assert set(orders) == set(paid)
    for token, value in (("card_token", lambda o: paid[o]), ("customer_token", lambda o: cards[paid[o]])):
        pairs = {(r[token], value(o)) for o, r in orders.items()}
        assert len(pairs) == len({t for t, _ in pairs}) == len({v for _, v in pairs})
    everyone = {r.customer_token for r in masked["customers"].collect()}
    assert {r.customer_token for r in orders.values()} | {r.customer_token for r in masked["interests"].collect()} <= everyone
    assert {r.card_token for r in orders.values()} <= {r.card_token for r in masked["credit_cards"].collect()}
    assert everyone == {r.customer_token for r in masked_model(tables, secret)["customers"].collect()}
    assert not everyone & {r.customer_token for r in masked_model(tables, other)["customers"].collect()}
    hidden = {"email", "password", "card_number", "cvv", "owner_id", "customer_email"}
    assert not hidden & {c for df in masked.values() for c in df.columns}
    with pytest.raises(ValueError):
        masked_model(tables, b"short")


def test_one_sales_fact_per_line(spark, odd):
    tables = loaded_model(spark, odd)
    facts = build_sales_facts(spark, odd).collect()
    lines = Counter(("standard", r.order_id, r.product_id, r.quantity) for r in tables["order_lines"].collect())
    lines += Counter(("custom", r.order_id, r.product_id, r.quantity) for r in tables["custom_order_lines"].collect())
    assert Counter((r.line_kind, r.order_id, r.product_id, r.quantity) for r in facts) == lines
    dates = {r.order_id: r.order_date for r in tables["orders"].collect()}
    names = {r.product_id: r.name for r in tables["products"].collect()}
    countries = {r.country for r in tables["countries"].collect()}
    customers = {r.email: r for r in tables["customers"].collect()}
    for r in facts:
        assert r.order_date == dates[r.order_id] and r.product_name == names[r.product_id]
        own = customers[r.email].address_country
        assert r.country is None if own is None else r.country in countries and r.country.lower() == own.rstrip(" ").lower()


def test_sales_facts_shuffle_no_lines_by_product_if_products_are_few(spark):
    tables = {name: spark.createDataFrame([], schema_of(t)) for name, t in model.TABLES.items()}
    tables["products"] = spark.createDataFrame([(1, "Ridge", "running"), (2, "Orbit", "running")], schema_of(model.table("products")))
    tables["order_lines"] = spark.createDataFrame([(i, 1 + i % 2, 1) for i in range(30)], schema_of(model.table("order_lines")))
    facts = sales_facts(tables)
    assert "hashpartitioning(product_id" not in facts._jdf.queryExecution().executedPlan().toString()
    assert Counter(r.product_name for r in facts.collect()) == {"Ridge": 15, "Orbit": 15}


def test_companions_with_one_order_that_holds_most_products(spark, odd):
    tables = loaded_model(spark, odd)
    everything = tables["products"].selectExpr("-1 as order_id", "product_id", "1 as quantity")
    more = spark.range(2500).selectExpr("-1 as order_id", "cast(id + 1e8 as int) as product_id", "1 as quantity")  # made-up products
    lines = tables["order_lines"].unionByName(everything).unionByName(more.where("product_id % 50 = 0"))
    baskets: dict[int, set[int]] = {}
    for df in (lines, tables["custom_order_lines"]):
        for r in df.select("order_id", "product_id").collect():
            baskets.setdefault(r.order_id, set()).add(r.product_id)
    pairs: dict[int, Counter] = {}
    for basket in baskets.values():
        for a, b in permutations(basket, 2):
            pairs.setdefault(a, Counter())[b] += 1
    expected = {(a, i + 1, b, n) for a, c in pairs.items() for i, (b, n) in enumerate(sorted(c.items(), key=lambda x: (-x[1], x[0]))[:5])}
    assert {tuple(r) for r in companion_products(dict(tables, order_lines=lines)).collect()} == expected


def test_earlier_names_of_the_owner(spark):
    from cobbler.sources.conform import conform

    # A made-up card from an export that calls the owner's email CustomerID.
    card = spark.createDataFrame([("4000000000000002", 7, "2030-01-31", 123, "a@b.example")],
                                 "CARDNUMBER string, OWNERID long, Expiration string, CVV int, CustomerID string")
    row = conform(card, "credit_cards").first()
    assert (row.owner_id, row.customer_email) == (7, "a@b.example")
