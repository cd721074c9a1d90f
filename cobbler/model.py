"""The shop's data model: 13 tables, 13 primary keys, 14 foreign keys, 8 checks.

Customers hold payment cards; orders are paid with a card; an order has
standard lines (a product) and custom lines (a design of a product variant).
Four allowed-value lists constrain countries, currencies, categories and sizes.
Levels give the load order: a table only references tables of lower levels.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cobbler.spec import Check, Col, ForeignKey, Table, sql_check

MONEY = "decimal(19,4)"
AMOUNT = "decimal(10,2)"

# Range of the model's money type; decimal(19,4) alone would allow more.
MONEY_MIN = "-922337203685477.5808"
MONEY_MAX = "922337203685477.5807"

DEFAULT_AS_OF = "2024-07-01 00:00:00"


def _midnight(c: Column) -> Column:
    return c.cast("timestamp_ntz")


CHECKS = {
    c.name: c
    for c in (
        Check("ck_password_length", "customers", "password",
              lambda as_of: F.octet_length("password") >= 8,
              "password has at least 8 bytes"),
        Check("ck_birthdate_past", "customers", "birthdate",
              lambda as_of: _midnight(F.col("birthdate")) < as_of,
              "birthdate is earlier than as_of"),
        Check("ck_email_shape", "customers", "email",
              lambda as_of: F.col("email").like("%@%.%"),
              "email has an @ followed later by a dot"),
        Check("ck_card_length", "credit_cards", "card_number",
              lambda as_of: F.octet_length("card_number") <= 16,
              "card_number has at most 16 bytes"),
        Check("ck_card_unexpired", "credit_cards", "expiration",
              lambda as_of: _midnight(F.col("expiration")) > as_of,
              "expiration is later than as_of"),
        Check("ck_order_total_positive", "orders", "total_price",
              lambda as_of: F.col("total_price") > 0,
              "total_price is above zero"),
        Check("ck_line_quantity_positive", "order_lines", "quantity",
              lambda as_of: F.col("quantity") > 0,
              "quantity is above zero"),
        Check("ck_version_price_positive", "versions", "price",
              lambda as_of: F.col("price") > 0,
              "price is above zero"),
    )
}

VARIANT = ("product_id", "size", "color")
DESIGN = ("product_id", "size", "color", "color_sole", "color_tongue", "color_heel")

FOREIGN_KEYS = {
    f.name: f
    for f in (
        ForeignKey("fk_card_customer", "credit_cards", ("customer_email",), "customers", ("email",)),
        ForeignKey("fk_order_card", "orders", ("card_number",), "credit_cards", ("card_number",)),
        ForeignKey("fk_line_order", "order_lines", ("order_id",), "orders", ("order_id",)),
        ForeignKey("fk_line_product", "order_lines", ("product_id",), "products", ("product_id",)),
        ForeignKey("fk_version_product", "versions", ("product_id",), "products", ("product_id",)),
        ForeignKey("fk_design_version", "custom_designs", VARIANT, "versions", VARIANT),
        ForeignKey("fk_interest_customer", "interests", ("email",), "customers", ("email",)),
        ForeignKey("fk_interest_version", "interests", VARIANT, "versions", VARIANT),
        ForeignKey("fk_custom_line_design", "custom_order_lines", DESIGN, "custom_designs", DESIGN),
        ForeignKey("fk_custom_line_order", "custom_order_lines", ("order_id",), "orders", ("order_id",)),
        ForeignKey("fk_customer_country", "customers", ("address_country",), "countries", ("country",)),
        ForeignKey("fk_customer_currency", "customers", ("currency",), "currencies", ("currency",)),
        ForeignKey("fk_product_category", "products", ("category",), "categories", ("category",)),
        ForeignKey("fk_version_size", "versions", ("size",), "sizes", ("size",)),
    )
}

# Constraints the schema attaches after creating the tables, in declaration order.
LATER_CONSTRAINTS = (
    "ck_password_length", "ck_birthdate_past", "ck_email_shape", "fk_card_customer",
    "ck_card_unexpired", "fk_order_card", "ck_order_total_positive", "fk_line_order",
    "fk_line_product", "ck_line_quantity_positive", "fk_version_product",
    "ck_version_price_positive", "fk_design_version", "fk_interest_customer",
    "fk_interest_version", "fk_custom_line_design", "fk_custom_line_order",
    "fk_customer_country", "fk_customer_currency", "fk_product_category", "fk_version_size",
)

# Checks that the shop attaches to its stored tables; they hold from the next write on.
SHOP_CHECKS = (
    sql_check("ck_coupon_range", "orders", "use_coupon BETWEEN 0 AND 100"),
    sql_check("ck_eta_not_early", "orders", "eta >= order_date"),
    sql_check("ck_custom_quantity_positive", "custom_order_lines", "quantity > 0"),
)

# Columns added to existing tables after creation (nullable, NULL in old rows).
ADDED_COLUMNS = {"orders": "use_coupon", "customers": "coupon"}

# Names that exports of the shop's first database give to these columns; some call the owner's email CustomerID, some the id.
EARLIER_NAMES = {"owner_id": "CustomerID", "customer_email": "CustomerID", "coupon": "Cupon", "use_coupon": "useCupon",
                 "personalization": "PersonalizationContent"}

# The schema drops its tables in this order; each comes after all that reference it.
DROP_ORDER = ("custom_order_lines", "custom_designs", "interests", "versions", "sizes", "order_lines", "orders",
              "credit_cards", "customers", "countries", "currencies", "products", "categories")


def _s(name: str, width: int = 20, nullable: bool = False) -> Col:
    return Col(name, "string", nullable, width)


def _id(name: str) -> Col:
    return Col(name, "int", False, None, "bigint")


_TABLES = (
    Table("countries", (_s("country"),), ("country",), "pk_countries", 0,
          "lookup_values", "country", {"country": "code"}),
    Table("currencies", (_s("currency"),), ("currency",), "pk_currencies", 0,
          "lookup_values", "currency", {"currency": "code"}),
    Table("categories", (_s("category", 30),), ("category",), "pk_categories", 0,
          "lookup_values", "category", {"category": "code"}),
    Table("sizes", (Col("size", AMOUNT, False, None, "string"),), ("size",), "pk_sizes", 0,
          "lookup_values", "size", {"size": "code"}),
    Table("customers", (
        _s("email", 50), _s("password"), Col("birthdate", "date", True, None, "string"),
        _s("address_country", nullable=True), _s("address_city", 50, True),
        _s("address_postal_code", nullable=True), _s("currency", nullable=True),
        Col("coupon", AMOUNT, True)), ("email",), "pk_customers", 1, "customers"),
    Table("products", (_id("product_id"), _s("name", 30), _s("category", 30)),
          ("product_id",), "pk_products", 1, "products"),
    Table("credit_cards", (
        _s("card_number"), _id("owner_id"), Col("expiration", "date"), Col("cvv", "int"),
        _s("customer_email", 50)), ("card_number",), "pk_credit_cards", 2, "credit_cards"),
    Table("versions", (_id("product_id"), Col("size", AMOUNT), _s("color"), Col("price", AMOUNT, True)),
          VARIANT, "pk_versions", 2, "versions"),
    Table("orders", (
        _id("order_id"), Col("order_date", "date"), Col("eta", "date"),
        Col("total_price", MONEY, False, None, "string"), _s("card_number"),
        Col("use_coupon", AMOUNT, True)), ("order_id",), "pk_orders", 3, "shop_orders"),
    Table("custom_designs", (
        _id("product_id"), Col("size", AMOUNT), _s("color"), _s("material", 30),
        _s("color_sole"), _s("color_tongue"), _s("color_heel"), _s("personalization", 50, True)),
        DESIGN, "pk_custom_designs", 3, "custom_designs"),
    Table("interests", (_s("email", 50), _id("product_id"), Col("size", AMOUNT), _s("color")),
          ("email",) + VARIANT, "pk_interests", 3, "interests"),
    Table("order_lines", (_id("order_id"), _id("product_id"), Col("quantity", "int", True)),
          ("order_id", "product_id"), "pk_order_lines", 4, "order_lines"),
    Table("custom_order_lines", (
        _id("product_id"), Col("size", AMOUNT), _s("color"), _id("order_id"),
        _s("color_sole"), _s("color_tongue"), _s("color_heel"), Col("quantity", "int", True)),
        ("product_id", "size", "color", "order_id", "color_sole", "color_tongue", "color_heel"),
        "pk_custom_order_lines", 4, "custom_order_lines"),
)


def _attach(t: Table) -> Table:
    checks = tuple(c for c in CHECKS.values() if c.table == t.name)
    fks = tuple(f for f in FOREIGN_KEYS.values() if f.child == t.name)
    return Table(t.name, t.columns, t.key, t.pk, t.level, t.source, t.lookup,
                 t.source_columns, checks, fks)


TABLES: dict[str, Table] = {t.name: _attach(t) for t in _TABLES}

# Model tables in load order (parents first); drop in reverse.
LOAD_ORDER = tuple(sorted(TABLES, key=lambda n: TABLES[n].level))

LOOKUPS = ("countries", "currencies", "categories", "sizes")

# Raw feeds and the model tables conformed from them.
RAW_TABLES = ("lookup_values", "customers", "products", "credit_cards", "versions",
              "shop_orders", "custom_designs", "interests", "order_lines", "custom_order_lines")


def table(name: str) -> Table:
    return TABLES[name]


def levels() -> list[list[str]]:
    out: dict[int, list[str]] = {}
    for n in LOAD_ORDER:
        out.setdefault(TABLES[n].level, []).append(n)
    return [out[k] for k in sorted(out)]


def parents_of(name: str) -> set[str]:
    return {f.parent for f in TABLES[name].foreign_keys}


def children_of(name: str) -> list[ForeignKey]:
    return [f for f in FOREIGN_KEYS.values() if f.parent == name]
