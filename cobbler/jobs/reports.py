"""Report jobs over the model as a quarantine load of the raw feeds writes it."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession

from cobbler.jobs.loading import NEXT_DAY, copied_model, loaded_database, loaded_model, stored_delivery
from cobbler.jobs.rules import conformed_model
from cobbler.model import DEFAULT_AS_OF
from cobbler.plans import demand, reports, sales
from cobbler.plans.export import export_orders_by_month as export_orders
from cobbler.plans.masking import write_masked_model
from cobbler.plans.store import COMPACT, new_database, qualified
from cobbler.plans.upsert import replaced_rows, upsert_all


def monthly_revenue_by_currency(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return reports.monthly_revenue_by_currency(loaded_model(spark, root, as_of))


def customer_order_summary(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return reports.customer_order_summary(loaded_model(spark, root, as_of))


def top_products_by_quantity(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return reports.top_products_by_quantity(loaded_model(spark, root, as_of))


def design_color_popularity(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return reports.design_color_popularity(loaded_model(spark, root, as_of))


def interest_conversion(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return reports.interest_conversion(loaded_model(spark, root, as_of))


def approx_buyers_by_month(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return reports.approx_buyers_by_month(loaded_model(spark, root, as_of))


def approx_quantity_quantiles(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return reports.approx_quantity_quantiles(loaded_model(spark, root, as_of))


def key_skew_report(spark: SparkSession, root: str) -> DataFrame:
    """Most frequent referenced key per foreign key over all conformed raw rows."""
    return reports.key_skew(conformed_model(spark, root))


def export_orders_by_month(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Publish the loaded orders partitioned by order year and month, read back."""
    db = loaded_database(spark, root, as_of)
    return export_orders(spark, spark.table(qualified(db, "orders")), db)


def orders_without_lines(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Loaded orders that have neither standard nor custom lines."""
    return reports.orders_without_lines(loaded_model(spark, root, as_of))


def variant_price_coverage(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per loaded product: variants, priced variants and the price range."""
    return reports.variant_price_coverage(loaded_model(spark, root, as_of))


def build_sales_facts(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Store one flat table of all lines sold, for BI tools."""
    target = qualified(new_database(spark, "facts"), "sales_facts")
    sales.sales_facts(loaded_model(spark, root, as_of)).write.format("parquet").options(**COMPACT).saveAsTable(target)
    return spark.table(target)


def companion_products(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The five products most often bought together with each product."""
    return sales.companion_products(loaded_model(spark, root, as_of))


def mask_model_copy(spark: SparkSession, root: str, secret: bytes | None = None, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Write a masked copy of the loaded model and return its orders.

    Copies made with the same ``secret`` join with each other; without one, a new secret is drawn and forgotten.
    """
    db = new_database(spark, "masked")
    masked = write_masked_model(spark, loaded_model(spark, root, as_of), db, secret or secrets.token_bytes(32))
    return masked["orders"].select("order_id", "order_date", "total_price", "use_coupon", "card_token", "customer_token")


def cohort_retention(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """What share of the customers of each first month ordered again in later months."""
    return reports.cohort_retention(loaded_model(spark, root, as_of))


def sales_cube(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Everything sold by month, country and category, with all subtotals."""
    return sales.sales_cube(build_sales_facts(spark, root, as_of))


def forecast_product_demand(spark: SparkSession, root: str, last_month: str = "2024-06-01", next_month: str = "2024-07-01",
                            as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Pairs of each product sold last month, what was expected then, and what to expect next month."""
    tables, target = loaded_model(spark, root, as_of), qualified(new_database(spark, "demand"), "monthly_demand")
    demand.monthly_demand(tables).write.format("parquet").saveAsTable(target)
    return demand.restocking(tables["products"], spark.table(target), last_month, next_month)


def price_drop_alerts(spark: SparkSession, root: str, as_of: str = NEXT_DAY) -> DataFrame:
    """Apply the next delivery and list the customers who follow a variant that it makes cheaper."""
    db = copied_model(spark, root)
    run = upsert_all(spark, stored_delivery(spark, root, db), db, as_of).run_id
    tables = {name: spark.table(qualified(db, name)) for name in ("versions", "interests", "customers")}
    return reports.price_drop_followers(tables, replaced_rows(spark, db, "versions", run))
