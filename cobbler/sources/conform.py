"""Conform a raw DataFrame to a model table (names, order and types).

Conforming is one ``select``: Catalyst prunes unused raw columns at the scan
and the conversions compile into the same code-generated stage.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobbler import model
from cobbler.functions.text import to_model_type
from cobbler.spec import Table

# Feed bookkeeping columns that are not part of the model.
FEED_COLUMNS = {
    "shop_orders": ("received_at",),
    "order_lines": ("received_at",),
    "lookup_values": ("lookup",),
}

RAW_PREFIX = "_raw_"


def _simple(name: str) -> str:
    return re.sub(r"[^0-9a-z]", "", name.lower())


def _resolve(df: DataFrame, table: Table) -> dict[str, str]:
    """Map each model column to the input column feeding it (any case or spelling)."""
    by_simple: dict[str, str] = {}
    for c in df.columns:
        by_simple.setdefault(_simple(c), c)
    out: dict[str, str] = {}
    for col in table.columns:
        hit = by_simple.get(_simple(col.name))
        if hit is None and col.name in table.source_columns:
            hit = by_simple.get(_simple(table.source_columns[col.name]))
        if hit is not None:
            out[col.name] = hit
    for col in table.columns:  # an earlier name counts where no column has the present one
        hit = by_simple.get(_simple(model.EARLIER_NAMES.get(col.name, "")))
        if col.name not in out and hit is not None and hit not in out.values():
            out[col.name] = hit
    return out


def conform(df: DataFrame, table: Table | str, keep: tuple[str, ...] = (),
            with_raw: bool = False) -> DataFrame:
    """Rename, order and cast ``df`` to ``table``'s columns.

    An absent nullable column becomes NULL; an absent required column or an
    unknown one raises ``ValueError``. Values that cannot be read as the model
    type become NULL. ``keep`` passes feed columns such as ``received_at``
    through after the model columns. ``with_raw`` also keeps, as
    ``_raw_<column>``, each input value that needed a conversion, so callers can
    tell an unreadable value from a missing one.
    """
    if isinstance(table, str):
        table = model.table(table)
    if table.lookup is not None and "lookup" in df.columns:
        df = df.where(F.col("lookup") == table.lookup)
    mapping = _resolve(df, table)
    missing = [c.name for c in table.required if c.name not in mapping]
    if missing:
        raise ValueError(f"{table.name}: input lacks required columns {missing}")
    feed = set(FEED_COLUMNS.get(table.source, ())) | set(keep)
    known = set(mapping.values()) | {c for c in df.columns if _simple(c) in {_simple(f) for f in feed}}
    unknown = [c for c in df.columns if c not in known]
    if unknown and table.lookup is None:
        raise ValueError(f"{table.name}: unknown input columns {unknown}")
    types = dict(df.dtypes)
    fields = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    raws = []
    for col in table.columns:
        src = mapping.get(col.name)
        if src is None:
            cols.append(F.lit(None).cast(col.type).alias(col.name))
            continue
        converted = types[src] != col.type
        expr = to_model_type(F.col(src), fields[src], col.type) if converted else F.col(src)
        if col.type == model.MONEY:
            low, high = F.lit(model.MONEY_MIN).cast(col.type), F.lit(model.MONEY_MAX).cast(col.type)
            expr = F.when(expr.between(low, high), expr)
        cols.append(expr.alias(col.name))
        if with_raw and converted:
            raws.append(F.col(src).alias(RAW_PREFIX + col.name))
    kept = [F.col(k) for k in keep if k in df.columns]
    return df.select(*cols, *kept, *raws)


def conform_all(raw: dict[str, DataFrame], keep: dict[str, tuple[str, ...]] | None = None,
                with_raw: bool = False) -> dict[str, DataFrame]:
    """Conform every model table from its raw feed (lists from ``lookup_values``)."""
    keep = keep or {}
    return {
        name: conform(raw[t.source], t, keep.get(name, ()), with_raw)
        for name, t in model.TABLES.items()
    }
