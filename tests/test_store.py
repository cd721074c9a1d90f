"""Creating, evolving, constraining and dropping stored tables."""

from __future__ import annotations

from dataclasses import replace
from decimal import Decimal

import pytest

from cobbler import model
from cobbler.plans.store import (
    ConstraintRefused,
    add_column,
    add_constraint,
    create_table,
    drop_tables,
    new_database,
    stored_constraints,
)


def test_create_evolve_constrain_drop(spark):
    db = new_database(spark, "test_store")
    orders = model.table("orders")
    before = orders.without_columns(("use_coupon",))
    create_table(spark, before, db)
    with pytest.raises(Exception):
        create_table(spark, before, db)
    after = add_column(spark, before, orders.col("use_coupon"), db)
    assert spark.table(f"{db}.orders").columns[-1] == "use_coupon" and after.names == orders.names
    with pytest.raises(ValueError):
        add_column(spark, after, orders.col("use_coupon"), db)

    # Made-up rows for the test: one order with a positive total, one with zero.
    spark.createDataFrame([(1, None, None, Decimal("5"), "c", None)], "order_id int, order_date date, eta date, "
                          "total_price decimal(19,4), card_number string, use_coupon decimal(10,2)"
                          ).write.insertInto(f"`{db}`.`orders`")
    tables = {"orders": spark.table(f"{db}.orders")}
    check = model.CHECKS["ck_order_total_positive"]
    bare = replace(after, checks=())
    spec = add_constraint(spark, tables, bare, check, db=db)
    assert [c.name for c in spec.checks].count(check.name) == 1
    assert stored_constraints(spark, db, "orders") == ["ck_order_total_positive"]
    spark.createDataFrame([(2, None, None, Decimal("0"), "c", None)], spark.table(f"{db}.orders").schema
                          ).write.insertInto(f"`{db}`.`orders`")
    with pytest.raises(ConstraintRefused) as refused:
        add_constraint(spark, {"orders": spark.table(f"{db}.orders")}, bare, check)
    assert refused.value.n_violations == 1 and "0" not in refused.value.rule

    create_table(spark, "order_lines", db)
    with pytest.raises(ValueError):
        drop_tables(spark, ["orders"], db)
    drop_tables(spark, ["orders", "order_lines"], db)
    assert not spark.catalog.tableExists(f"{db}.orders")


def test_command_line_finds_jobs():
    from cobbler.__main__ import find_job
    from cobbler.jobs import rules

    assert find_job("audit_model") is rules.audit_model
    with pytest.raises(SystemExit):
        find_job("no_such_job")
    with pytest.raises(SystemExit):
        find_job("conform")
