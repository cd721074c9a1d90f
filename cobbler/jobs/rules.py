"""Rule jobs over raw feeds: duplicate keys, orphans, failed checks, labels, audit.

Each job takes a SparkSession and the folder holding the raw feeds and
returns a lazy DataFrame; nothing is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cobbler import model
from cobbler.model import DEFAULT_AS_OF
from cobbler.operators import (
    audit,
    check_violations,
    duplicate_keys,
    length_summary,
    null_summary,
    orphans,
    type_summary,
    validate,
    validate_lookups,
)
from cobbler.operators.letter_case import case_report
from cobbler.sources import conform, read_raw


def conformed_table(spark: SparkSession, root: str, name: str, with_raw: bool = False,
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """Model table ``name`` conformed from its raw feed under ``root``."""
    t = model.table(name)
    return conform(read_raw(spark, root, t.source), t, keep=keep, with_raw=with_raw)


def conformed_model(spark: SparkSession, root: str, with_raw: bool = False) -> dict[str, DataFrame]:
    """All 13 model tables conformed from the raw feeds under ``root``."""
    return {name: conformed_table(spark, root, name, with_raw) for name in model.TABLES}


def _duplicates(spark: SparkSession, root: str, name: str) -> DataFrame:
    return duplicate_keys(conformed_table(spark, root, name), name)


def _orphans(spark: SparkSession, root: str, fk_name: str) -> DataFrame:
    fk = model.FOREIGN_KEYS[fk_name]
    return orphans(conformed_table(spark, root, fk.child), conformed_table(spark, root, fk.parent), fk)


def _failed(spark: SparkSession, root: str, check: str, as_of: str) -> DataFrame:
    rule = model.CHECKS[check]
    return check_violations(conformed_table(spark, root, rule.table), rule, as_of)


def _validated(spark: SparkSession, root: str, name: str, as_of: str) -> DataFrame:
    t = model.table(name)
    parents = {fk.parent: conformed_table(spark, root, fk.parent) for fk in t.foreign_keys}
    return validate(conformed_table(spark, root, name, with_raw=True), t, parents, as_of)


# Primary keys: normalised key values held by two or more rows.

def pk_customers(spark: SparkSession, root: str) -> DataFrame:
    return _duplicates(spark, root, "customers")


def pk_products(spark: SparkSession, root: str) -> DataFrame:
    return _duplicates(spark, root, "products")


def pk_credit_cards(spark: SparkSession, root: str) -> DataFrame:
    return _duplicates(spark, root, "credit_cards")


def pk_orders(spark: SparkSession, root: str) -> DataFrame:
    return _duplicates(spark, root, "orders")


def pk_order_lines(spark: SparkSession, root: str) -> DataFrame:
    return _duplicates(spark, root, "order_lines")


def pk_versions(spark: SparkSession, root: str) -> DataFrame:
    return _duplicates(spark, root, "versions")


def pk_custom_designs(spark: SparkSession, root: str) -> DataFrame:
    return _duplicates(spark, root, "custom_designs")


def pk_interests(spark: SparkSession, root: str) -> DataFrame:
    return _duplicates(spark, root, "interests")


def pk_custom_order_lines(spark: SparkSession, root: str) -> DataFrame:
    return _duplicates(spark, root, "custom_order_lines")


def pk_countries(spark: SparkSession, root: str) -> DataFrame:
    return _duplicates(spark, root, "countries")


def pk_currencies(spark: SparkSession, root: str) -> DataFrame:
    return _duplicates(spark, root, "currencies")


def pk_categories(spark: SparkSession, root: str) -> DataFrame:
    return _duplicates(spark, root, "categories")


def pk_sizes(spark: SparkSession, root: str) -> DataFrame:
    return _duplicates(spark, root, "sizes")


# Foreign keys: child rows naming no parent row.

def fk_card_customer(spark: SparkSession, root: str) -> DataFrame:
    return _orphans(spark, root, "fk_card_customer")


def fk_order_card(spark: SparkSession, root: str) -> DataFrame:
    return _orphans(spark, root, "fk_order_card")


def fk_line_order(spark: SparkSession, root: str) -> DataFrame:
    return _orphans(spark, root, "fk_line_order")


def fk_line_product(spark: SparkSession, root: str) -> DataFrame:
    return _orphans(spark, root, "fk_line_product")


def fk_version_product(spark: SparkSession, root: str) -> DataFrame:
    return _orphans(spark, root, "fk_version_product")


def fk_design_version(spark: SparkSession, root: str) -> DataFrame:
    return _orphans(spark, root, "fk_design_version")


def fk_interest_customer(spark: SparkSession, root: str) -> DataFrame:
    return _orphans(spark, root, "fk_interest_customer")


def fk_interest_version(spark: SparkSession, root: str) -> DataFrame:
    return _orphans(spark, root, "fk_interest_version")


def fk_custom_line_design(spark: SparkSession, root: str) -> DataFrame:
    return _orphans(spark, root, "fk_custom_line_design")


def fk_custom_line_order(spark: SparkSession, root: str) -> DataFrame:
    return _orphans(spark, root, "fk_custom_line_order")


def fk_customer_country(spark: SparkSession, root: str) -> DataFrame:
    return _orphans(spark, root, "fk_customer_country")


def fk_customer_currency(spark: SparkSession, root: str) -> DataFrame:
    return _orphans(spark, root, "fk_customer_currency")


def fk_product_category(spark: SparkSession, root: str) -> DataFrame:
    return _orphans(spark, root, "fk_product_category")


def fk_version_size(spark: SparkSession, root: str) -> DataFrame:
    return _orphans(spark, root, "fk_version_size")


# Checks: rows for which the rule's test is FALSE (NULL passes).

def ck_password_length(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return _failed(spark, root, "ck_password_length", as_of)


def ck_birthdate_past(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return _failed(spark, root, "ck_birthdate_past", as_of)


def ck_email_shape(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return _failed(spark, root, "ck_email_shape", as_of)


def ck_card_length(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return _failed(spark, root, "ck_card_length", as_of)


def ck_card_unexpired(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return _failed(spark, root, "ck_card_unexpired", as_of)


def ck_order_total_positive(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return _failed(spark, root, "ck_order_total_positive", as_of)


def ck_line_quantity_positive(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return _failed(spark, root, "ck_line_quantity_positive", as_of)


def ck_version_price_positive(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return _failed(spark, root, "ck_version_price_positive", as_of)


# Column-rule summaries.

def null_violations(spark: SparkSession, root: str) -> DataFrame:
    """Per model table and required column, rows that arrived NULL there."""
    return null_summary(conformed_model(spark, root, with_raw=True))


def length_violations(spark: SparkSession, root: str) -> DataFrame:
    """Per model text column, rows wider than the column allows in bytes."""
    return length_summary(conformed_model(spark, root))


def type_violations(spark: SparkSession, root: str) -> DataFrame:
    """Per converted model column, rows whose raw value cannot be read as the model type."""
    return type_summary(conformed_model(spark, root, with_raw=True))


def audit_model(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Violations of every declared rule across the model, zeros included."""
    return audit(conformed_model(spark, root, with_raw=True), as_of)


# Row labels before loading.

def validate_customers(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return _validated(spark, root, "customers", as_of)


def validate_products(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return _validated(spark, root, "products", as_of)


def validate_credit_cards(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return _validated(spark, root, "credit_cards", as_of)


def validate_orders(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return _validated(spark, root, "orders", as_of)


def validate_order_lines(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return _validated(spark, root, "order_lines", as_of)


def validate_versions(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return _validated(spark, root, "versions", as_of)


def validate_custom_designs(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return _validated(spark, root, "custom_designs", as_of)


def validate_interests(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return _validated(spark, root, "interests", as_of)


def validate_custom_order_lines(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return _validated(spark, root, "custom_order_lines", as_of)


def validate_lookups_job(spark: SparkSession, root: str) -> DataFrame:
    """Label every allowed-value row of the four lists with the rules it breaks."""
    return validate_lookups(read_raw(spark, root, "lookup_values"))


def compare_case_sensitivity(spark: SparkSession, root: str) -> DataFrame:
    """Rows that each text key would reject if letter case doesn't count and if it does."""
    return case_report(conformed_model(spark, root))
