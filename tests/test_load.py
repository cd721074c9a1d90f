"""Properties of loading, appending and merging, on the small tables with odd rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cobbler import model
from cobbler.jobs.rules import validate_order_lines
from cobbler.operators import audit
from cobbler.plans.load import load_all
from cobbler.plans.merge import merge_order_versions, stored_current_orders
from cobbler.plans.store import append, new_database, qualified
from cobbler.sources import conform, read_all, read_raw
from helpers import as_multiset

AS_OF = "2024-07-01 00:00:00"


@pytest.fixture(scope="module")
def quarantined(spark, odd):
    db = new_database(spark, "test_load")
    res = load_all(spark, read_all(spark, odd), db, AS_OF, "quarantine")
    return db, {r.table_name: (r.accepted, r.rejected) for r in res.summary.collect()}


def test_accepted_plus_rejected_is_the_input(spark, odd, quarantined):
    db, counts = quarantined
    raw = read_all(spark, odd)
    for name, t in model.TABLES.items():
        n_in = conform(raw[t.source], t).count()
        assert sum(counts[name]) == n_in, name
        assert spark.table(qualified(db, name)).count() == counts[name][0]
    quarantine = spark.table(qualified(db, "quarantine")).groupBy("table_name").count().collect()
    assert {r.table_name: r["count"] for r in quarantine} == {n: c[1] for n, c in counts.items() if c[1]}


def test_loaded_tables_audit_clean(spark, quarantined):
    db, _ = quarantined
    stored = {n: conform(spark.table(qualified(db, n)), model.table(n), with_raw=True) for n in model.TABLES}
    bad = audit(stored, AS_OF).where(F.col("n_violations") > 0).collect()
    assert bad == []


def test_strict_load_refuses_and_writes_nothing(spark, odd):
    db = new_database(spark, "test_strict")
    res = load_all(spark, read_all(spark, odd), db, AS_OF, "fail")
    assert res.refused and res.failures
    assert all(r.accepted == 0 for r in res.summary.collect())
    for name in model.TABLES:
        assert not spark.catalog.tableExists(f"{db}.{name}")


def test_labels_do_not_depend_on_partitioning(spark, odd):
    one = validate_order_lines(spark, odd).select("order_id", "product_id", "quantity",
                                                  F.concat_ws(",", "violations").alias("v"))
    raw = read_raw(spark, odd, "order_lines").repartition(7, "quantity")
    conf = {n: conform(read_raw(spark, odd, model.table(n).source).repartition(3), n) for n in ("orders", "products")}
    from cobbler.operators import validate
    other = validate(conform(raw, "order_lines", with_raw=True), "order_lines", conf, AS_OF).select(
        "order_id", "product_id", "quantity", F.concat_ws(",", "violations").alias("v"))
    assert as_multiset(one.collect()) == as_multiset(other.collect())


def test_quarantine_append_twice(spark, odd):
    db = new_database(spark, "test_append")
    parents = {"orders": conform(read_raw(spark, odd, "shop_orders"), "orders"),
               "products": conform(read_raw(spark, odd, "products"), "products")}
    batch = read_raw(spark, odd, "order_lines")
    first = append(spark, batch, "order_lines", db, AS_OF, "quarantine", parents)
    assert first.rows_written + first.rejects.count() == batch.count()
    second = append(spark, batch, "order_lines", db, AS_OF, "quarantine", parents)
    assert second.rows_written == 0
    assert spark.table(qualified(db, "order_lines")).count() == first.rows_written


def test_strict_append_writes_nothing_on_bad_rows(spark, odd):
    db = new_database(spark, "test_append_strict")
    res = append(spark, read_raw(spark, odd, "shop_orders"), "orders", db, AS_OF, "fail",
                 {"credit_cards": conform(read_raw(spark, odd, "credit_cards"), "credit_cards")})
    assert res.rows_bad > 0 and res.rows_written == 0
    assert spark.table(qualified(db, "orders")).count() == 0


def test_merge_is_order_and_split_independent(spark, odd):
    raw = read_raw(spark, odd, "shop_orders")
    whole = new_database(spark, "test_merge")
    merge_order_versions(spark, raw, whole)
    split = new_database(spark, "test_merge_split")
    parts = raw.randomSplit([1.0, 1.0, 1.0], seed=7)
    for part in (parts[2], parts[0], parts[1], parts[0]):
        merge_order_versions(spark, part, split)
    a = stored_current_orders(spark, whole).collect()
    b = stored_current_orders(spark, split).collect()
    assert as_multiset(a) == as_multiset(b)
    assert len(a) == conform(raw, "orders").where("order_id IS NOT NULL").select("order_id").distinct().count()


def test_plans_stay_in_the_jvm(spark, odd):
    plan = validate_order_lines(spark, odd)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_quarantine_summary_matches_the_load_report(spark, odd):
    from cobbler.jobs.loading import load_all_quarantine, quarantine_summary

    per_rule = quarantine_summary(spark, odd).collect()
    report = {r.table_name: r.rejected for r in load_all_quarantine(spark, odd).collect()}
    assert {r.table_name for r in per_rule} == {t for t, n in report.items() if n}
    for t, n in report.items():
        rules = [r.n_rows for r in per_rule if r.table_name == t]
        assert (sum(rules) >= n) if n else not rules


def test_export_rewrites_only_the_months_it_writes(spark, quarantined):
    from cobbler.plans.export import export_orders_by_month

    db, _ = quarantined
    orders = spark.table(qualified(db, "orders"))
    first = export_orders_by_month(spark, orders, db, "orders_export_test")
    before = {(r.order_year, r.order_month): r["count"] for r in first.groupBy("order_year", "order_month").count().collect()}
    # Re-export one month with a single order: that month shrinks, all others stay.
    one = orders.where("year(order_date) = 2024 AND month(order_date) = 3").limit(1)
    after_df = export_orders_by_month(spark, one, db, "orders_export_test")
    spark.catalog.refreshTable(f"{db}.orders_export_test")
    after = {(r.order_year, r.order_month): r["count"] for r in after_df.groupBy("order_year", "order_month").count().collect()}
    assert after[(2024, 3)] == 1
    assert {k: v for k, v in after.items() if k != (2024, 3)} == {k: v for k, v in before.items() if k != (2024, 3)}
    assert first.columns == orders.columns + ["order_year", "order_month"]


def test_a_later_delivery_loads_on_top_of_stored_rows(spark, odd):
    raw = read_all(spark, odd)
    cut = F.lit("2024-01-01 00:00:00").cast("timestamp_ntz")
    first_day = dict(raw, shop_orders=raw["shop_orders"].where(F.col("received_at") < cut),
                     order_lines=raw["order_lines"].where(F.col("received_at") < cut))
    next_day = {name: df.limit(0) for name, df in raw.items()}
    next_day.update(shop_orders=raw["shop_orders"].where(F.col("received_at") >= cut),
                    order_lines=raw["order_lines"].where(F.col("received_at") >= cut))
    db = new_database(spark, "test_incremental")
    load_all(spark, first_day, db, AS_OF, "quarantine")
    with pytest.raises(ValueError):
        load_all(spark, next_day, db, AS_OF, "quarantine")
    before = spark.table(qualified(db, "orders")).count()
    second = {r.table_name: (r.accepted, r.rejected)
              for r in load_all(spark, next_day, db, AS_OF, "quarantine", incremental=True).summary.collect()}
    assert sum(second["orders"]) == next_day["shop_orders"].count()
    assert spark.table(qualified(db, "orders")).count() == before + second["orders"][0]
    stored = {n: conform(spark.table(qualified(db, n)), model.table(n), with_raw=True) for n in model.TABLES}
    assert audit(stored, AS_OF).where(F.col("n_violations") > 0).collect() == []
