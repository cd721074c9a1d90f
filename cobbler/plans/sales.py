"""What was sold: a flat table of all lines, and products bought together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cobbler.operators.skew import hot_keys, salted_join
from cobbler.plans.reports import card_owners

CUSTOM = ("size", "color", "color_sole", "color_tongue", "color_heel")
# So many products at most go to all tasks, if there are so many lines for each: their names travel less than the lines would.
FEW_PRODUCTS, LINES_PER_PRODUCT = 2_000_000, 10
FACTS = ("line_kind", "order_id", "order_date", "email", "country", "currency", "product_id", "product_name", "category", *CUSTOM, "quantity")


def _norm(column: str) -> Column:
    return F.lower(F.rtrim(F.col(column)))


def sales_facts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per stored order line, standard or custom, with its order, customer and product.

    Countries, currencies and categories are spelled as in the allowed-value lists. Orders are joined to their customers
    first, so that the lines, the largest input, are shuffled once, by order. Only if there are too many products to send
    them to the lines, these are shuffled again, by product; the one that most lines name is then split.
    """
    def listed(name: str, column: str) -> DataFrame:
        return tables[name].select(_norm(column).alias(f"{column}_key"), F.col(column).alias(f"listed_{column}"))

    customers = tables["customers"].select(_norm("email").alias("email_key"), "email", _norm("address_country").alias("country_key"),
                                           _norm("currency").alias("currency_key"))
    customers = customers.join(listed("countries", "country"), "country_key", "left").join(listed("currencies", "currency"), "currency_key", "left")
    owners = card_owners(tables).join(customers, "email_key", "left").select(
        "card_key", "email", F.col("listed_country").alias("country"), F.col("listed_currency").alias("currency"))
    orders = salted_join(tables["orders"].select("order_id", "order_date", _norm("card_number").alias("card_key")), owners, ["card_key"]).drop("card_key")
    products = tables["products"].select("product_id", F.col("name").alias("product_name"), _norm("category").alias("category_key")).join(
        listed("categories", "category"), "category_key", "left").select("product_id", "product_name", F.col("listed_category").alias("category"))
    standard = tables["order_lines"].select(F.lit("standard").alias("line_kind"), "order_id", "product_id", "quantity")
    custom = tables["custom_order_lines"].select(F.lit("custom").alias("line_kind"), "order_id", "product_id", "quantity", *CUSTOM)
    lines = standard.unionByName(custom, allowMissingColumns=True)
    sold = lines.join(orders, "order_id", "left")
    if tables["products"].count() <= min(FEW_PRODUCTS, lines.count() // LINES_PER_PRODUCT):
        return sold.join(F.broadcast(products), "product_id", "left").select(*FACTS)
    return salted_join(sold, products, ["product_id"], "left", hot_keys(lines, {"on": [F.col("product_id")]})["on"]).select(*FACTS)


def companion_products(tables: dict[str, DataFrame], k: int = 5) -> DataFrame:
    """For each product, the ``k`` others that most orders hold together with it, ties to the smaller id.

    Each pair is counted once, smaller id first, where the join finds it, and then read both ways. An order with very
    many products is spread over several tasks.
    """
    baskets = tables["order_lines"].select("order_id", "product_id").unionByName(
        tables["custom_order_lines"].select("order_id", "product_id")).distinct()
    sizes = baskets.groupBy("order_id").agg(F.count("*").alias("n")).where("n > 1")
    baskets = baskets.join(sizes, "order_id")
    part = F.pmod(F.xxhash64("product_id"), F.ceil(F.col("n") / 1_000)).cast("int")
    one = baskets.select("order_id", part.alias("part"), "product_id")
    every = F.explode(F.sequence(F.lit(0), F.ceil(F.col("n") / 1_000).cast("int") - 1))
    other = baskets.select("order_id", every.alias("part"), F.col("product_id").alias("companion_id"))
    pairs = one.join(other, ["order_id", "part"]).where("product_id < companion_id").groupBy("product_id", "companion_id").agg(
        F.count("*").alias("n_orders"))
    both = pairs.unionByName(pairs.select(F.col("companion_id").alias("product_id"), F.col("product_id").alias("companion_id"), "n_orders"))
    order = Window.partitionBy("product_id").orderBy(F.desc("n_orders"), "companion_id")
    return both.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("product_id", "rank", "companion_id", "n_orders")


def sales_cube(facts: DataFrame) -> DataFrame:
    """Lines, orders, customers and units of ``sales_facts`` by month, country and category, with all subtotals.

    ``by_month``, ``by_country`` and ``by_category`` tell which of the three a row is split by; the others are NULL.
    Rows are reduced to orders and then to customers before they are repeated for the eight groupings. An order with several
    categories counts in each of them; one of its rows is marked, so that it counts once where categories are not told apart.
    """
    dims = ["month", "country", "category"]
    per_order = facts.groupBy("order_id", "email", F.trunc("order_date", "month").alias("month"), "country", "category").agg(
        F.count("*").alias("n_lines"), F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"))
    first = F.row_number().over(Window.partitionBy("order_id").orderBy("category")) == 1
    per_customer = per_order.withColumn("first", first.cast("int")).groupBy("email", *dims).agg(
        F.sum("n_lines").alias("n_lines"), F.sum("units").alias("units"), F.count("*").alias("in_category"), F.sum("first").alias("in_all"))
    inside = [(F.grouping(d) == 0).alias(f"by_{d}") for d in dims]
    totals = per_customer.cube(*dims).agg(
        *inside, F.sum("n_lines").alias("n_lines"), F.sum("in_category").alias("in_category"), F.sum("in_all").alias("in_all"),
        F.count_distinct("email").alias("n_customers"), F.sum("units").alias("units"))
    n_orders = F.when(F.col("by_category"), F.col("in_category")).otherwise(F.col("in_all")).alias("n_orders")
    return totals.select("by_month", "by_country", "by_category", *dims, "n_lines", n_orders, "n_customers", "units")
