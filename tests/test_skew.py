"""Hot-key splitting changes plans, never results."""

from __future__ import annotations

from pyspark.sql import functions as F

from cobbler.jobs import rules
from cobbler.operators.skew import PART, hot_keys, salted_join, with_part
from helpers import as_multiset


def _with_partitions(spark, n, fn):
    """With more shuffle partitions a task's share is smaller, so more keys are hot; with one, none is."""
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(n))
    try:
        return fn()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_salted_join_matches_plain_join(spark):
    # Made-up rows: key 1 and the NULL key are hot, key 3 has no partner.
    big = spark.createDataFrame([(1, i) for i in range(200)] + [(2, 0), (3, 0)] + [(None, 0)] * 100, "k int, v int")
    small = spark.createDataFrame([(1, "a"), (2, "b")], "k long, s string")
    hot = _with_partitions(spark, 10, lambda: hot_keys(big, {"k": [F.col("k")]})["k"])
    assert sorted(hot.values()) == [4, 7]
    for how in ("inner", "left", "left_semi", "left_anti"):
        got = salted_join(big, small, ["k"], how, hot)
        want = big.join(small, ["k"], how)
        assert as_multiset(got.select(*want.columns).collect()) == as_multiset(want.collect()), how


def test_equal_rows_are_spread_evenly(spark):
    same = spark.range(8000).select(F.lit(7).alias("k"))
    hot = _with_partitions(spark, 8, lambda: hot_keys(same, {"k": [F.col("k")]})["k"])
    sizes = [r["count"] for r in with_part(same, ["k"], hot).groupBy(PART).count().collect()]
    assert len(sizes) == 8 and max(sizes) < 1200


def test_rule_queries_agree_with_and_without_hot_keys(spark, odd):
    for name in ["validate_order_lines", "validate_interests", "fk_line_product", "fk_interest_version",
                 "validate_credit_cards"]:
        job = getattr(rules, name)
        split = _with_partitions(spark, 60, lambda: job(spark, odd))
        assert name != "fk_line_product" or PART in split._jdf.queryExecution().optimizedPlan().toString()
        plain = _with_partitions(spark, 1, lambda: job(spark, odd))
        assert as_multiset(split.collect()) == as_multiset(plain.collect()), name
