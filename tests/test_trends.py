"""Returning customers, sales subtotals and demand forecasts, against plain Python."""

from __future__ import annotations

from itertools import product

from pyspark.sql import functions as F

from cobbler.jobs import reports
from cobbler.jobs.loading import loaded_model
from cobbler.plans.demand import forecast, monthly_demand
from cobbler.plans.sales import sales_cube


def _key(text: str) -> str:
    return text.rstrip(" ").lower()


def test_cohorts(spark, odd):
    tables = loaded_model(spark, odd)
    owner = {_key(r.card_number): _key(r.customer_email) for r in tables["credit_cards"].collect()}
    months: dict[str, set] = {}
    for r in tables["orders"].select("card_number", "order_date").collect():
        months.setdefault(owner[_key(r.card_number)], set()).add(r.order_date.year * 12 + r.order_date.month - 1)
    latest = max(max(m) for m in months.values())
    expected = {}
    for cohort in {min(m) for m in months.values()}:
        members = [m for m in months.values() if min(m) == cohort]
        for month in range(cohort, latest + 1):
            n = sum(month in m for m in members)
            expected[cohort, month - cohort] = (len(members), n, n / len(members))
    found = reports.cohort_retention(spark, odd).collect()
    assert {(r.cohort.year * 12 + r.cohort.month - 1, r.months_after): (r.n_customers, r.n_active, r.rate) for r in found} == expected
    assert len(found) == len(expected)


def test_subtotals(spark, odd):
    facts = reports.build_sales_facts(spark, odd)
    groups: dict[tuple, list] = {}
    for r in facts.collect():
        values = (r.order_date.replace(day=1), r.country, r.category)
        for by in product((True, False), repeat=3):
            groups.setdefault((*by, *[v if b else None for b, v in zip(by, values)]), []).append(r)
    expected = {g: (len(rows), len({r.order_id for r in rows}), len({r.email for r in rows}), sum(r.quantity or 0 for r in rows))
                for g, rows in groups.items()}
    found = sales_cube(facts).collect()
    assert {tuple(r)[:6]: tuple(r)[6:] for r in found} == expected
    assert len(found) == len(expected)
    assert sales_cube(facts.limit(0)).count() == 0


def test_forecasts(spark, odd):
    tables = loaded_model(spark, odd)
    demand = monthly_demand(tables)
    before = {r.product_id: r.units for r in forecast(demand, "2024-06-01").collect()}
    without_june = monthly_demand(dict(tables, orders=tables["orders"].where("order_date < '2024-06-01'")))
    assert {r.product_id: r.units for r in forecast(without_june, "2024-06-01").collect()} == before
    assert forecast(demand, "2020-01-01").count() == 0
    rows = reports.forecast_product_demand(spark, odd).collect()
    may = {r.product_id: r.units for r in demand.where(F.col("month") == "2024-05-01").collect()}
    assert len(rows) == tables["products"].count()
    assert all(r.forecast >= 0 and r.next_month >= 0 for r in rows)
    assert sum(abs(r.forecast - r.sold) for r in rows) <= sum(abs(may.get(r.product_id, 0) - r.sold) for r in rows)
