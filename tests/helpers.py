"""Comparing Spark results with DuckDB results as multisets of rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import duckdb

RAW = ("lookup_values", "customers", "products", "credit_cards", "versions", "shop_orders",
       "custom_designs", "interests", "order_lines", "custom_order_lines")


def duckdb_rows(root: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for name in RAW:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return ("d", str(v.normalize()) if v == v else str(v))
    if isinstance(v, float):
        return ("f", round(v, 9))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, (dt.date, dt.datetime)):
        return ("t", v.isoformat())
    if v is None:
        return ("n",)
    return ("v", v)


def as_multiset(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)
