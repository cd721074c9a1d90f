"""What rows carry while they are judged."""

from __future__ import annotations

from pyspark.sql import functions as F

from cobbler import model
from cobbler.operators.keys import duplicate_keys
from cobbler.operators.rules import arrived
from cobbler.operators.validate import judge, match
from cobbler.sources.conform import conform
from helpers import as_multiset


def test_few_repeated_keys_need_no_shuffle_of_the_rows(spark, tmp_path):
    # Made-up lines: one key twice, an id beyond 32 bits, a missing id.
    t = model.table("order_lines")
    rows = [(i, 7, 1) for i in range(50)] + [(3, 7, 2), (2**40, 7, 1), (None, 7, 1)]
    raw = spark.createDataFrame(rows, "order_id bigint, product_id bigint, quantity int")
    lines = conform(raw, t, with_raw=True)
    duplicate_keys(lines, t).write.parquet(f"{tmp_path}/keys")
    judged = judge(lines, t, keep_raw=True, duplicates=spark.read.parquet(f"{tmp_path}/keys"))
    assert "hashpartitioning" not in judged._jdf.queryExecution().executedPlan().toString()
    assert as_multiset(judged.collect()) == as_multiset(judge(lines, t, keep_raw=True).collect())
    labels = {tuple(r.violations): r.n for r in judged.groupBy("violations").agg(F.count("*").alias("n")).collect()}
    assert labels == {(): 49, (t.pk,): 2, ("type:order_id",): 1, ("null:order_id",): 1}
    read = spark.read.json(judged.select(arrived(judged, t).alias("r")).rdd.map(lambda r: r.r), "order_id string, product_id string, quantity string")
    assert as_multiset(read.collect()) == as_multiset(raw.select(*[F.col(c).cast("string") for c in raw.columns]).collect())
    assert judged.where("_raw_order_id is not null").count() == 1  # a readable id is carried once


def test_rows_carry_verdicts_instead_of_keys_that_were_looked_up(spark):
    # Made-up interests: an unknown customer, a refused one, an unknown variant, a repeated row.
    t = model.table("interests")
    rows = [("a@x.y ", 1, "red"), ("A@x.y", 1, "RED"), ("b@x.y", 1, "red"), ("c@x.y", 1, "red"), ("a@x.y", 2, "red"), (None, 1, "red")]
    raw = spark.createDataFrame(rows, "email string, product_id bigint, color string").withColumn("size", F.lit(9).cast(model.AMOUNT))
    interests = conform(raw, t, with_raw=True)
    parents = {"fk_interest_customer": spark.createDataFrame([("a@x.y", True), ("b@x.y", False)], "_k0 string, ok boolean"),
               "fk_interest_version": spark.createDataFrame([(1, "red", True)], "_k0 int, _k2 string, ok boolean").withColumn(
                   "_k1", F.lit(9).cast(model.AMOUNT))}
    found = match(interests, t, parents=parents).rows
    assert {kind for name, kind in found.dtypes if name not in interests.columns} == {"boolean"}
    labels = [(r.email, r.product_id, r.violations, r.load_violations) for r in judge(interests, t, parents=parents).collect()]
    customer, version = ["fk_interest_customer"], ["fk_interest_version"]
    assert sorted(labels, key=str) == sorted([
        ("a@x.y ", 1, [t.pk], [t.pk]), ("A@x.y", 1, [t.pk], [t.pk]), ("b@x.y", 1, [], customer), ("c@x.y", 1, customer, customer),
        ("a@x.y", 2, version, version), (None, 1, ["null:email"], ["null:email"])], key=str)


def test_keys_are_counted_where_a_foreign_key_has_clustered_the_rows(spark):
    # Made-up lines: one key twice, a missing id twice, one key that is stored already, and so many others that no key is hot.
    t = model.table("order_lines")
    others = [(i, i) for i in range(10, 60)]
    raw = spark.createDataFrame([(1, 7), (1, 7), (1, 8), (2, 7), (None, 7), (None, 7), *others], "order_id bigint, product_id bigint").withColumn("quantity", F.lit(1))
    lines = conform(raw, t, with_raw=True)
    orders = {"fk_line_order": spark.range(1, 60).select(F.col("id").cast("int").alias("_k0"), F.lit(True).alias("ok")).hint("merge")}
    judged = judge(lines, t, parents=orders)
    assert judged._jdf.queryExecution().executedPlan().toString().count("hashpartitioning") == 2  # the lines and the orders, once each
    labels = lambda rows: sorted(((r.order_id, r.product_id, r.violations) for r in rows.where("product_id < 10").collect()), key=str)
    unread = [(None, 7, ["null:order_id"])] * 2
    assert labels(judged) == sorted([(1, 7, [t.pk]), (1, 7, [t.pk]), (1, 8, []), (2, 7, []), *unread], key=str)
    stored = lines.where("order_id = 2")
    assert labels(judge(lines, t, parents=orders, stored_keys=stored)) == sorted(
        [(1, 7, [t.pk]), (1, 7, [t.pk]), (1, 8, []), (2, 7, [t.pk]), *unread], key=str)


def test_text_is_carried_only_where_the_value_read_from_it_does_not_tell_it(spark):
    t = model.table("orders")
    totals = ["82.50", "82.5", " 82.50", "1e2", "82.505", "n/a", None]  # made up for the test
    raw = spark.createDataFrame([(i, x) for i, x in enumerate(totals)], "order_id bigint, total_price string").select(
        "*", F.lit("2024-01-01").cast("date").alias("order_date"), F.lit("2024-01-02").cast("date").alias("eta"), F.lit("1").alias("card_number"))
    judged = judge(conform(raw, t, with_raw=True), t, keep_raw=True)
    assert {r.order_id for r in judged.where("_raw_total_price is not null").collect()} == {1, 2, 3, 4, 5}
    told = judged.select("order_id", F.get_json_object(arrived(judged, t), "$.total_price").alias("total")).collect()
    assert {r.order_id: r.total for r in told} == dict(enumerate(totals))
