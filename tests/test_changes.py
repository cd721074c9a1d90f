"""Changes to a stored model: attached checks, second chances for rejected rows, purges and order corrections."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from cobbler import model
from cobbler.jobs import loading
from cobbler.jobs.loading import NEXT_DAY, copied_model, stored_delivery
from cobbler.operators.audit import audit
from cobbler.plans.load import load_all
from cobbler.plans.merge import current_orders, merge_order_versions, order_versions, stored_current_orders
from cobbler.plans.purge import delete_with_dependants, dormant_customers
from cobbler.plans.recover import counted_records, recover_quarantined
from cobbler.plans.store import add_constraints, append, new_database, qualified, stored_constraints
from cobbler.sources import conform, read_raw
from cobbler.spec import sql_check


def stored(spark, db, name):
    spark.catalog.refreshTable(f"{db}.{name}")
    return spark.table(qualified(db, name))


def sizes(spark, db):
    return {name: stored(spark, db, name).count() for name in model.TABLES}


def broken_rules(spark, db, as_of):
    rows = {n: conform(stored(spark, db, n), model.table(n), with_raw=True) for n in model.TABLES}
    # A card may have expired since it was stored.
    return [r.rule for r in audit(rows, as_of).where("n_violations > 0").collect() if r.rule != "ck_card_unexpired"]


def test_later_writes_obey_attached_checks(spark, odd):
    db = copied_model(spark, odd)
    cheap = sql_check("ck_it's_cheap", "orders", "total_price < 400 AND card_number NOT LIKE 'x\\\\_%'")
    never = sql_check("ck_never", "orders", "order_id < 0")
    with_check = {r.constraint_name: r.added for r in add_constraints(spark, db, [never, *model.SHOP_CHECKS]).collect()}
    assert not with_check["ck_never"] and "ck_never" not in stored_constraints(spark, db, "orders")
    spark.sql(f"TRUNCATE TABLE {qualified(db, 'orders')}")
    assert [r.added for r in add_constraints(spark, db, [cheap]).collect()] == [True]

    delivery = stored_delivery(spark, odd, db)
    loaded = load_all(spark, delivery, db, NEXT_DAY, "quarantine", incremental=True)
    dear = conform(delivery["shop_orders"], "orders").where("total_price >= 400").count()
    assert dear and ("orders", "ck_it's_cheap", dear) in loaded.failures
    assert stored(spark, db, "orders").where("total_price >= 400").count() == 0

    # A made-up order that breaks nothing else.
    order = spark.sql("SELECT 77L order_id, DATE'2024-06-01' order_date, DATE'2024-06-02' eta, '500' total_price, '4000000000000002' card_number, "
                      "CAST(NULL AS DECIMAL(10,2)) use_coupon, TIMESTAMP_NTZ'2024-06-01 10:00:00' received_at")
    rejects = append(spark, order, "orders", db, on_error="quarantine").rejects.collect()
    assert [r.violations for r in rejects] == [["ck_it's_cheap"]] and json.loads(rejects[0].record)["total_price"] == "500"


def test_checks_of_the_shop(spark, odd):
    found = {r.constraint_name: r for r in loading.enforce_added_rules(spark, odd).collect()}
    assert set(found) == {c.name for c in model.SHOP_CHECKS}
    lines = loading.loaded_model(spark, odd)["custom_order_lines"]
    assert found["ck_custom_quantity_positive"].n_stored_violations == lines.where("quantity <= 0").count()
    assert all(r.added == (r.n_stored_violations == 0) and (r.added or r.n_rejected == 0) for r in found.values())


def test_quarantined_rows_get_a_second_chance(spark, odd):
    db = copied_model(spark, odd)
    load_all(spark, stored_delivery(spark, odd, db), db, NEXT_DAY, "quarantine", incremental=True)
    held, before = stored(spark, db, "quarantine"), sizes(spark, db)
    n_held = {r.table_name: r["count"] for r in held.groupBy("table_name").count().collect()}
    distinct = {r.table_name: r["count"] for r in held.select("table_name", "record").distinct().groupBy("table_name").count().collect()}

    found = {r.table_name: r for r in recover_quarantined(spark, db, NEXT_DAY).collect()}
    assert {t: r.n_quarantined for t, r in found.items() if r.n_quarantined} == n_held
    assert {t: r.recovered + r.remaining for t, r in found.items() if r.n_quarantined} == distinct
    assert all(r.n_quarantined == r.n_repeats + r.recovered + r.remaining for r in found.values())
    assert sum(r.recovered for r in found.values()) > 0
    assert sizes(spark, db) == {t: before[t] + r.recovered for t, r in found.items()}
    assert stored(spark, db, "quarantine").count() == sum(r.remaining for r in found.values())
    assert broken_rules(spark, db, NEXT_DAY) == []

    again = recover_quarantined(spark, db, NEXT_DAY).collect()
    assert all(r.recovered == r.n_repeats == 0 for r in again)


def test_quarantined_records_are_shuffled_once(spark, tmp_path):
    """Records made up for the test, some of them repeated."""
    rows = [("orders", f'{{"order_id":"{i % 70}"}}') for i in range(100)] + [("products", '{"order_id":"1"}'), ("products", None)]
    spark.createDataFrame(rows, "table_name string, record string").write.parquet(str(tmp_path / "held"))
    counted = counted_records(spark.read.parquet(str(tmp_path / "held")))
    assert counted._jdf.queryExecution().sparkPlan().toString().count("Exchange") == 0  # no shuffle but the one that grouping needs
    assert counted._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    found = {(r.table_name, r.record): r.n for r in counted.collect()}
    assert len(found) == 72 and sum(found.values()) == 102 and found["orders", '{"order_id":"1"}'] == 2


def test_purge_leaves_no_broken_reference(spark, odd):
    db, since = copied_model(spark, odd), "2024-01-01"
    tables = lambda: {name: stored(spark, db, name) for name in model.TABLES}
    before = sizes(spark, db)
    norm = lambda c: F.lower(F.rtrim(c))
    cards = {r[0]: r[1] for r in tables()["credit_cards"].select(norm("card_number"), norm("customer_email")).collect()}
    active = {cards[r[0]] for r in tables()["orders"].where(f"order_date >= '{since}'").select(norm("card_number")).collect()}
    everyone = {r[0] for r in tables()["customers"].select(norm("email")).collect()}

    found = {r.table_name: r for r in delete_with_dependants(spark, db, "customers", dormant_customers(tables(), since)).collect()}
    assert {r[0] for r in tables()["customers"].select(norm("email")).collect()} == everyone & active
    assert 0 < found["customers"].n_deleted == len(everyone - active)
    assert {t: r.n_kept for t, r in found.items()} == sizes(spark, db)
    assert {t: r.n_deleted + r.n_kept for t, r in found.items()} == before
    assert broken_rules(spark, db, "2024-07-01 00:00:00") == []
    again = delete_with_dependants(spark, db, "customers", dormant_customers(tables(), since)).collect()
    assert all(r.n_deleted == 0 for r in again)


def test_merge_rewrites_only_touched_ranges(spark, odd):
    db, raw = new_database(spark, "test_ranges"), read_raw(spark, odd, "shop_orders")
    low, high = raw.selectExpr("min(order_id)", "percentile(order_id, 0.9)").first()
    width = max(1, int(high - low) // 8)
    files = lambda: set(stored(spark, db, "orders").inputFiles())
    merge_order_versions(spark, raw, db, ids_in_range=width)
    first = files()
    assert len(first) > 5 and merge_order_versions(spark, raw, db, ids_in_range=width) == 0

    # A made-up correction of one order.
    one = raw.where(F.col("order_id") == low).limit(1).withColumn("received_at", F.lit("2030-01-01 00:00:00").cast("timestamp_ntz"))
    before = files()
    assert merge_order_versions(spark, one, db, ids_in_range=width) == 1
    assert len(before - files()) == 1
    latest = stored_current_orders(spark, db)
    assert latest.where(F.col("order_id") == low).first().received_at.year == 2030
    expected = current_orders(order_versions(raw.unionByName(one)).where("order_id IS NOT NULL").drop("_raw_order_id").distinct())
    assert latest.exceptAll(expected).isEmpty() and expected.exceptAll(latest).isEmpty()


def test_merge_refuses_the_orders_of_a_loaded_model(spark, odd):
    with pytest.raises(ValueError):
        merge_order_versions(spark, read_raw(spark, odd, "shop_orders"), copied_model(spark, odd))
