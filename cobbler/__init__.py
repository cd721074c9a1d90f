"""Typed retail data model with distributed integrity checking and validated loading.

The package declares a 13-table shop model (customers, cards, products,
variants, custom designs, orders and their lines, plus four allowed-value
lists) and checks raw feeds against it with Spark DataFrame jobs: duplicate
keys, orphaned references, failed checks, unreadable values, and loads that
refuse or quarantine bad rows.
"""

__version__ = "0.1.0"
