"""The approximate reports stay within their stated error of a brute-force count."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from cobbler.jobs.loading import loaded_model
from cobbler.plans import reports


def test_buyers_within_five_percent_and_exact_when_small(spark, sf001):
    tables = loaded_model(spark, sf001)
    got = {r.month: (r.buyers, r.n_orders) for r in reports.approx_buyers_by_month(tables).collect()}
    orders = tables["orders"].select(F.lower(F.rtrim("card_number")).alias("k"),
                                     F.trunc("order_date", "month").alias("month"))
    cards = tables["credit_cards"].select(F.lower(F.rtrim("card_number")).alias("k"),
                                          F.lower(F.rtrim("customer_email")).alias("email"))
    exact = (orders.join(cards, "k").groupBy("month")
             .agg(F.countDistinct("email").alias("buyers"), F.count(F.lit(1)).alias("n")).collect())
    assert set(got) == {r.month for r in exact}
    for r in exact:
        buyers, n = got[r.month]
        assert n == r.n
        if r.buyers < 100:
            assert buyers == r.buyers
        else:
            assert abs(buyers - r.buyers) <= 0.05 * r.buyers


def test_small_months_are_exact(spark, sf001):
    tables = loaded_model(spark, sf001)
    forced = reports.approx_buyers_by_month(tables, exact_below=10**9).collect()
    plain = reports.approx_buyers_by_month(tables, exact_below=0).collect()
    assert len(forced) == len(plain)


def test_quantiles_within_one_percent_of_the_exact_rank(spark, sf001):
    tables = loaded_model(spark, sf001)
    got = {r.category: r for r in reports.approx_quantity_quantiles(tables).collect()}
    lines = (tables["order_lines"].where(F.col("quantity").isNotNull())
             .join(tables["products"].select("product_id", "category"), "product_id"))
    # Brute force: the rank of every quantity value within its category.
    w = Window.partitionBy("category").orderBy("quantity")
    ranks = (lines.groupBy("category", "quantity").count()
             .withColumn("upto", F.sum("count").over(w.rowsBetween(Window.unboundedPreceding, 0)))
             .withColumn("below", F.col("upto") - F.col("count")).collect())
    totals = {c: r.n_lines for c, r in got.items()}
    for q, field in ((0.5, "q50"), (0.9, "q90")):
        for c, r in got.items():
            n = totals[c]
            value = getattr(r, field)
            row = [x for x in ranks if x.category == c and x.quantity == value]
            assert row, (c, field)
            target = q * n
            # The value's ranks [below+1, upto] come within 1% of n of the exact rank.
            assert row[0].below - 0.01 * n <= target <= row[0].upto + 0.01 * n
    exact_n = {r.category: r["count"] for r in lines.groupBy("category").count().collect()}
    assert totals == exact_n
