"""Business reports over the loaded model.

Loaded tables have unique normalised keys and every foreign key finds its
parent, so joins along foreign keys never multiply rows. Orders have no
customer column: they reach their customer through the paying card. Large
tables are aggregated to their join key before they meet a dimension, which
keeps hot keys (the wholesale account, the best-selling product) to one row
per task in every shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cobbler import model
from cobbler.functions.text import key_text
from cobbler.operators.skew import salted_join


def _n(c: str) -> F.Column:
    return F.lower(F.rtrim(F.col(c)))


def card_owners(tables: dict[str, DataFrame]) -> DataFrame:
    """``card_key`` (normalised card number) -> ``email_key`` of its customer."""
    return tables["credit_cards"].select(_n("card_number").alias("card_key"),
                                         _n("customer_email").alias("email_key"))


def monthly_revenue_by_currency(tables: dict[str, DataFrame]) -> DataFrame:
    """Orders, revenue and coupon use per month and customer currency (never mixed)."""
    cust = tables["customers"].select(_n("email").alias("email_key"),
                                      F.upper(F.rtrim("currency")).alias("currency"))
    card_currency = card_owners(tables).join(cust, "email_key", "left").select("card_key", "currency")
    orders = tables["orders"].select(
        _n("card_number").alias("card_key"),
        F.trunc("order_date", "month").alias("month"),
        "total_price", F.coalesce("use_coupon", F.lit(0)).alias("coupon"))
    per_card = (orders.groupBy("card_key", "month")
                .agg(F.count(F.lit(1)).alias("n"), F.sum("total_price").alias("rev"),
                     F.sum("coupon").alias("cpn")))
    return (per_card.join(card_currency, "card_key", "left")
            .groupBy("month", "currency")
            .agg(F.sum("n").cast("bigint").alias("n_orders"),
                 F.sum("rev").cast("decimal(38,4)").alias("revenue"),
                 F.sum("cpn").cast("decimal(38,2)").alias("coupons")))


def customer_order_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """Per loaded customer: cards, orders, amount spent, first and last order date."""
    per_card = (tables["orders"].groupBy(_n("card_number").alias("card_key"))
                .agg(F.count(F.lit(1)).alias("n"), F.sum("total_price").alias("spent"),
                     F.min("order_date").alias("first"), F.max("order_date").alias("last")))
    per_customer = (card_owners(tables).join(per_card, "card_key", "left")
                    .groupBy("email_key")
                    .agg(F.count(F.lit(1)).alias("n_cards"), F.sum("n").alias("n_orders"),
                         F.sum("spent").alias("spent"), F.min("first").alias("first_order"),
                         F.max("last").alias("last_order")))
    cust = tables["customers"].select("email", _n("email").alias("email_key"))
    return cust.join(per_customer, "email_key", "left").select(
        "email",
        F.coalesce("n_cards", F.lit(0)).cast("bigint").alias("n_cards"),
        F.coalesce("n_orders", F.lit(0)).cast("bigint").alias("n_orders"),
        F.coalesce("spent", F.lit(0)).cast("decimal(38,4)").alias("spent"),
        "first_order", "last_order")


def top_products_by_quantity(tables: dict[str, DataFrame], k: int = 10) -> DataFrame:
    """The ``k`` products with the largest ordered quantity over standard lines.

    Ties go to the smaller product id. Keys of loaded lines are unique, so the
    number of orders of a product is its number of lines.
    """
    per_product = (tables["order_lines"].groupBy("product_id")
                   .agg(F.sum("quantity").alias("total_quantity"),
                        F.count(F.lit(1)).alias("n_orders"))
                   .where(F.col("total_quantity").isNotNull()))
    top = per_product.orderBy(F.desc("total_quantity"), F.asc("product_id")).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("total_quantity"), F.asc("product_id"))).cast("int"))
    # At most k rows: the broadcast side is bounded by the report size.
    return F.broadcast(ranked).join(tables["products"], "product_id").select(
        "rank", "product_id", "name", "category",
        F.col("total_quantity").cast("bigint").alias("total_quantity"),
        F.col("n_orders").cast("bigint").alias("n_orders"))


def design_color_popularity(tables: dict[str, DataFrame]) -> DataFrame:
    """Lines, orders and quantity per sole, tongue and heel colour combination."""
    lines = tables["custom_order_lines"].select(
        _n("color_sole").alias("color_sole"), _n("color_tongue").alias("color_tongue"),
        _n("color_heel").alias("color_heel"), "order_id", "quantity")
    return (lines.groupBy("color_sole", "color_tongue", "color_heel")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.countDistinct("order_id").alias("n_orders"),
                 F.sum("quantity").cast("bigint").alias("total_quantity")))


def interest_conversion(tables: dict[str, DataFrame]) -> DataFrame:
    """Per followed product: followers, followers who ordered it, and the rate."""
    followers = (tables["interests"].select(_n("email").alias("email_key"), "product_id").distinct())
    order_owner = (tables["orders"].select("order_id", _n("card_number").alias("card_key"))
                   .join(card_owners(tables), "card_key").select("order_id", "email_key"))
    lines = (tables["order_lines"].select("order_id", "product_id")
             .unionByName(tables["custom_order_lines"].select("order_id", "product_id")))
    bought = (lines.join(order_owner, "order_id").select("email_key", "product_id").distinct()
              .withColumn("bought", F.lit(True)))
    return (followers.join(bought, ["email_key", "product_id"], "left")
            .groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("n_followers"),
                 F.count_if(F.col("bought").isNotNull()).alias("n_converted"))
            .select("product_id", "n_followers", "n_converted",
                    (F.col("n_converted") / F.col("n_followers")).cast("double").alias("rate")))


def approx_buyers_by_month(tables: dict[str, DataFrame], rsd: float = 0.01, exact_below: int = 200) -> DataFrame:
    """Distinct paying customers per order month, estimated with HyperLogLog++.

    Months whose estimate is below ``exact_below`` are counted exactly: only
    their (month, customer) pairs are shuffled, which is small by definition,
    so small months are exact and large ones cost one sketch per task.
    """
    orders = (tables["orders"].select(_n("card_number").alias("card_key"),
                                      F.trunc("order_date", "month").alias("month"))
              .join(card_owners(tables), "card_key", "left"))
    est = (orders.groupBy("month")
           .agg(F.approx_count_distinct("email_key", rsd).alias("approx"),
                F.count(F.lit(1)).alias("n_orders")))
    # One row per month at most: bounded by the date span, not by the data volume.
    small = est.where(F.col("approx") < exact_below).select("month")
    exact = (orders.join(F.broadcast(small), "month", "left_semi")
             .groupBy("month").agg(F.countDistinct("email_key").alias("exact")))
    return (est.join(exact, "month", "left")
            .select("month", F.coalesce("exact", "approx").cast("bigint").alias("buyers"),
                    F.col("n_orders").cast("bigint").alias("n_orders")))


def approx_quantity_quantiles(tables: dict[str, DataFrame]) -> DataFrame:
    """Median and 90th percentile of line quantity per product category.

    Lines are counted by product and quantity before they meet their product, so the best-selling
    one costs a few rows; the ranks then come from running totals over the distinct quantities.
    """
    lines = (tables["order_lines"].where(F.col("quantity").isNotNull())
             .groupBy("product_id", "quantity").agg(F.count(F.lit(1)).alias("n")))
    counts = (lines.join(tables["products"].select("product_id", "category"), "product_id")
              .groupBy("category", "quantity").agg(F.sum("n").alias("n")))
    whole = Window.partitionBy("category")
    ranked = counts.select("category", "quantity", F.sum("n").over(whole).alias("n_lines"),
                           F.sum("n").over(whole.orderBy("quantity")).alias("upto"))
    return ranked.groupBy("category", "n_lines").agg(*[
        F.min(F.when(F.col("upto") >= F.col("n_lines") * share, F.col("quantity"))).alias(name)
        for name, share in (("q50", 0.5), ("q90", 0.9))])


def key_skew(conformed: dict[str, DataFrame]) -> DataFrame:
    """Per foreign key: the most frequent child key value and its share of keyed rows.

    Counting is a hash aggregate per key value; choosing the top value is a
    second, global aggregate over those counts (ties: smallest key text).
    """
    parts = []
    for fk in model.FOREIGN_KEYS.values():
        t = model.table(fk.child)
        df = conformed[fk.child]
        parts_text = [key_text(F.col(c), t.col(c).type) for c in fk.columns]
        present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in fk.columns])
        counts = (df.where(present).groupBy(*[p.alias(f"k{i}") for i, p in enumerate(parts_text)])
                  .agg(F.count(F.lit(1)).alias("n"))
                  .select(F.concat_ws("|", *[f"k{i}" for i in range(len(parts_text))]).alias("top_key"), "n"))
        parts.append(counts.agg(
            F.min_by("top_key", F.struct((-F.col("n")).alias("o"), F.col("top_key").alias("k"))).alias("top_key"),
            F.max("n").alias("n_rows"), F.sum("n").alias("total"))
            .select(F.lit(fk.name).alias("fk"), F.lit(fk.child).alias("table_name"), "top_key",
                    F.col("n_rows").cast("bigint").alias("n_rows"),
                    (F.col("n_rows") / F.col("total")).cast("double").alias("share")))
    return reduce(lambda a, b: a.unionByName(b), parts)


__all__ = [
    "approx_buyers_by_month",
    "approx_quantity_quantiles",
    "customer_order_summary",
    "design_color_popularity",
    "interest_conversion",
    "key_skew",
    "monthly_revenue_by_currency",
    "orders_without_lines",
    "top_products_by_quantity",
    "variant_price_coverage",
]


def orders_without_lines(tables: dict[str, DataFrame]) -> DataFrame:
    """Loaded orders with neither a standard nor a custom line: checkouts that were abandoned.

    Two anti-joins against the distinct order ids of each kind of line; the
    line tables are reduced to their order ids before the shuffle.
    """
    line_orders = tables["order_lines"].select("order_id").distinct()
    custom_orders = tables["custom_order_lines"].select("order_id").distinct()
    return (tables["orders"].join(line_orders, "order_id", "left_anti")
            .join(custom_orders, "order_id", "left_anti"))


def variant_price_coverage(tables: dict[str, DataFrame]) -> DataFrame:
    """Per loaded product: its variants, how many have a price, and the price range."""
    per_product = (tables["versions"].groupBy("product_id")
                   .agg(F.count(F.lit(1)).alias("n_variants"),
                        F.count("price").alias("n_priced"),
                        F.min("price").alias("min_price"),
                        F.max("price").alias("max_price")))
    return (tables["products"].select("product_id", "name", "category")
            .join(per_product, "product_id", "left")
            .select("product_id", "name", "category",
                    F.coalesce("n_variants", F.lit(0)).cast("bigint").alias("n_variants"),
                    F.coalesce("n_priced", F.lit(0)).cast("bigint").alias("n_priced"),
                    "min_price", "max_price"))


def cohort_retention(tables: dict[str, DataFrame]) -> DataFrame:
    """Per month of customers' first order and each month since: how many of them ordered then.

    An order belongs to the customer whose card paid it. Months without orders are included, up to that of the latest order.
    """
    month = F.trunc("order_date", "month").alias("month")
    per_card = tables["orders"].select(_n("card_number").alias("card_key"), month).distinct()
    customers = per_card.join(card_owners(tables), "card_key").groupBy("email_key").agg(F.collect_set("month").alias("months"))
    active = customers.select(F.array_min("months").alias("cohort"), F.explode("months").alias("month")).groupBy("cohort", "month").agg(
        F.count("*").alias("n_active"))
    latest = tables["orders"].agg(F.trunc(F.max("order_date"), "month")).first()[0]
    until = F.sequence("cohort", F.lit(latest).cast("date"), F.expr("interval 1 month"))
    grid = active.where("cohort = month").select("cohort", F.col("n_active").alias("n_customers"), F.explode(until).alias("month"))
    n_active = F.coalesce("n_active", F.lit(0))
    return grid.join(active, ["cohort", "month"], "left").select(
        "cohort", F.months_between("month", "cohort").cast("int").alias("months_after"), "n_customers", n_active.alias("n_active"),
        (n_active / F.col("n_customers")).alias("rate"))


def price_drop_followers(tables: dict[str, DataFrame], replaced: DataFrame) -> DataFrame:
    """The customers who follow a variant that has become cheaper, with its old and new price.

    ``replaced`` holds the old versions of the variants updated since, spelled as they are stored. A variant that had
    no price before, or has none now, has not become cheaper.
    """
    key = ["product_id", "size", "color"]
    drops = tables["versions"].join(replaced.select(*key, F.col("price").alias("old_price")), key).where("price < old_price").select(
        *key, "old_price", F.col("price").alias("new_price"), _n("color").alias("color_key"))
    follows = tables["interests"].select("product_id", "size", _n("color").alias("color_key"), _n("email").alias("email_key"))
    customers = tables["customers"].select("email", _n("email").alias("email_key"))
    return salted_join(follows, drops, ["product_id", "size", "color_key"], "inner").join(customers, "email_key").select(
        "email", *key, "old_price", "new_price")
