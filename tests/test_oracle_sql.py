"""Each rule query returns the same rows as its DuckDB reference statement."""

from __future__ import annotations

import pytest

from cobbler.jobs import loading, reports, rules, sql_text, store
from helpers import as_multiset, duckdb_rows

REFERENCE_SQL = {
    "pk_countries": "duplicate_keys_countries.sql",
    "pk_currencies": "duplicate_keys_currencies.sql",
    "pk_categories": "duplicate_keys_categories.sql",
    "pk_sizes": "duplicate_keys_sizes.sql",
    "pk_customers": "duplicate_keys_customers.sql",
    "pk_products": "duplicate_keys_products.sql",
    "pk_credit_cards": "duplicate_keys_credit_cards.sql",
    "pk_versions": "duplicate_keys_versions.sql",
    "pk_orders": "duplicate_keys_orders.sql",
    "pk_custom_designs": "duplicate_keys_custom_designs.sql",
    "pk_interests": "duplicate_keys_interests.sql",
    "pk_order_lines": "duplicate_keys_order_lines.sql",
    "pk_custom_order_lines": "duplicate_keys_custom_order_lines.sql",
    "fk_card_customer": "orphans_card_customer.sql",
    "fk_order_card": "orphans_order_card.sql",
    "fk_line_product": "orphans_line_product.sql",
    "fk_version_product": "orphans_version_product.sql",
    "fk_design_version": "orphans_design_version.sql",
    "fk_interest_customer": "orphans_interest_customer.sql",
    "fk_custom_line_design": "orphans_custom_line_design.sql",
    "fk_custom_line_order": "orphans_custom_line_order.sql",
    "fk_customer_country": "orphans_customer_country.sql",
    "fk_customer_currency": "orphans_customer_currency.sql",
    "fk_product_category": "orphans_product_category.sql",
    "fk_version_size": "orphans_version_size.sql",
    "ck_birthdate_past": "failed_birthdate_past.sql",
    "ck_card_length": "failed_card_length.sql",
    "ck_card_unexpired": "failed_card_unexpired.sql",
    "ck_line_quantity_positive": "failed_line_quantity_positive.sql",
    "ck_version_price_positive": "failed_version_price_positive.sql",
    "null_violations": "null_counts.sql",
    "length_violations": "length_counts.sql",
    "type_violations": "type_counts.sql",
    "purge_orders_blocked": "orders_blocked_from_purge.sql",
    "purge_expired_cards_blocked": "expired_cards_blocked_from_purge.sql",
    "validate_customers": "labels_customers.sql",
    "validate_products": "labels_products.sql",
    "validate_credit_cards": "labels_credit_cards.sql",
    "validate_versions": "labels_versions.sql",
    "validate_orders": "labels_orders.sql",
    "validate_custom_designs": "labels_custom_designs.sql",
    "validate_interests": "labels_interests.sql",
    "validate_order_lines": "labels_order_lines.sql",
    "validate_custom_order_lines": "labels_custom_order_lines.sql",
    "validate_lookups": "labels_lookups.sql",
    "key_skew_report": "foreign_key_skew.sql",
    "audit_model": "model_audit.sql",
}

JOBS = {**{n: getattr(rules, n) for n in dir(rules) if n.startswith(("pk_", "fk_", "ck_", "validate_"))},
        "null_violations": rules.null_violations,
        "length_violations": rules.length_violations,
        "type_violations": rules.type_violations,
        "purge_orders_blocked": store.purge_orders_blocked,
        "purge_expired_cards_blocked": store.purge_expired_cards_blocked,
        "merge_order_corrections": store.merge_order_corrections,
        "validate_lookups": rules.validate_lookups_job,
        "key_skew_report": reports.key_skew_report,
        "audit_model": rules.audit_model,
        "load_all_quarantine": loading.load_all_quarantine,
        "cascade_rejects": loading.cascade_rejects,
        "load_all_strict": loading.load_all_strict,
        "quarantine_summary": loading.quarantine_summary,
        "append_order_lines_quarantine": store.append_order_lines_quarantine,
        "append_orders_strict": store.append_orders_strict,
        **{n: getattr(reports, n) for n in ("monthly_revenue_by_currency", "customer_order_summary",
                                            "top_products_by_quantity", "design_color_popularity",
                                            "interest_conversion", "export_orders_by_month",
                                            "orders_without_lines", "variant_price_coverage")}}


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sql(spark, sf001, name):
    got = JOBS[name](spark, sf001).collect()
    want = duckdb_rows(sf001, sql_text(REFERENCE_SQL[name]))
    assert as_multiset(got) == as_multiset(want)
