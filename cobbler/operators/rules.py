"""Row rules: required columns, byte widths, readable types and CHECKs.

A table's rules are evaluated together in one aggregation, so counting every
rule of a table costs one scan with partial (map-side) aggregation and a
single-row shuffle, whatever the data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cobbler import model
from cobbler.functions.text import as_of_literal, byte_width
from cobbler.sources.conform import RAW_PREFIX
from cobbler.spec import Check, Col, Table


def raw_value(df: DataFrame, col: Col) -> Column:
    """The value as it arrived: the kept raw input when the column was converted."""
    name = RAW_PREFIX + col.name
    if name not in df.columns:
        return F.col(col.name)
    usual = _usual(df, col)
    return F.col(name) if usual is None else F.coalesce(name, usual)


def _usual(df: DataFrame, col: Col) -> Column | None:
    """What arrives for a readable value in most cases: the same whole number, or its text with two decimals for money."""
    arrives = dict(df.dtypes).get(RAW_PREFIX + col.name)
    if arrives == "string":
        return F.col(col.name).cast("decimal(19,2)" if col.type == model.MONEY else col.type).cast("string")
    return F.col(col.name).cast("bigint") if col.type == "int" and arrives == "bigint" else None


def without_repeats(df: DataFrame, table: Table) -> DataFrame:
    """``df`` with raw values only where the model column doesn't tell them: ``raw_value`` finds the others there."""
    usual = {RAW_PREFIX + c.name: _usual(df, c) for c in table.columns}
    return df.withColumns({raw: F.when(~F.col(raw).eqNullSafe(value), F.col(raw)) for raw, value in usual.items() if value is not None})


def arrived(df: DataFrame, table: Table) -> Column:
    """A row's values as they arrived, each as text, in JSON: enough to repair the row and to read it again."""
    values = [raw_value(df, c).cast("string").alias(c.name) for c in table.columns]
    if "received_at" in df.columns:
        values.append(F.date_format("received_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("received_at"))
    return F.to_json(F.struct(*values))


def is_unreadable(df: DataFrame, col: Col) -> Column:
    """TRUE when a value arrived but could not be read as the model type."""
    name = RAW_PREFIX + col.name
    if name not in df.columns:
        return F.lit(False)
    return F.col(name).isNotNull() & F.col(col.name).isNull()


def _as_of(as_of) -> Column:
    return as_of if isinstance(as_of, Column) else as_of_literal(as_of)


def check_violations(df: DataFrame, rule: Check, as_of=None) -> DataFrame:
    """Rows for which ``rule`` is FALSE; NULL passes, as in a SQL CHECK."""
    return df.where(~rule.test(_as_of(as_of)))


def null_violations(df: DataFrame, table: Table) -> DataFrame:
    """Rows holding NULL (as they arrived) in a required column."""
    cond = F.lit(False)
    for c in table.required:
        cond = cond | raw_value(df, c).isNull()
    return df.where(cond)


def length_violations(df: DataFrame, table: Table) -> DataFrame:
    """Rows with a text value wider than its column, trailing spaces aside."""
    cond = F.lit(False)
    for c in table.text:
        cond = cond | (byte_width(F.col(c.name)) > c.width)
    return df.where(cond)


def type_violations(df: DataFrame, table: Table) -> DataFrame:
    """Rows with a value that arrived but cannot be read as the model type."""
    cond = F.lit(False)
    for c in table.parsed:
        cond = cond | is_unreadable(df, c)
    return df.where(cond)


def _unpivot(row: DataFrame, table: Table, names: list[str], fields: list[str]) -> DataFrame:
    """Turn a one-row aggregate into one row per column name."""
    structs = [
        F.struct(F.lit(table.name).alias("table_name"), F.lit(n).alias("column_name"),
                 *[F.col(f"{f}_{i}").alias(f) for f in fields])
        for i, n in enumerate(names)
    ]
    return row.select(F.inline(F.array(*structs)))


def null_counts(df: DataFrame, table: Table) -> DataFrame:
    """Per required column: rows whose value arrived NULL (unreadable ones excluded)."""
    cols = table.required
    row = df.agg(*[F.count_if(raw_value(df, c).isNull()).alias(f"n_rows_{i}") for i, c in enumerate(cols)])
    return _unpivot(row, table, [c.name for c in cols], ["n_rows"])


def length_counts(df: DataFrame, table: Table) -> DataFrame:
    """Per text column: rows wider than allowed, and the widest such value in bytes."""
    cols = table.text
    aggs = []
    for i, c in enumerate(cols):
        w = byte_width(F.col(c.name))
        aggs.append(F.count_if(w > c.width).alias(f"n_rows_{i}"))
        aggs.append(F.max(F.when(w > c.width, w)).cast("int").alias(f"max_bytes_{i}"))
    row = df.agg(*aggs)
    return _unpivot(row, table, [c.name for c in cols], ["n_rows", "max_bytes"])


def type_counts(df: DataFrame, table: Table) -> DataFrame:
    """Per converted column: rows whose value could not be read as the model type."""
    cols = table.parsed
    row = df.agg(*[F.count_if(is_unreadable(df, c)).alias(f"n_rows_{i}") for i, c in enumerate(cols)])
    return _unpivot(row, table, [c.name for c in cols], ["n_rows"])


def own_rules(df: DataFrame, table: Table, as_of) -> dict[str, Column]:
    """Per rule that a row can break on its own: the condition under which it does."""
    as_of = _as_of(as_of)
    broken = {}
    for c in table.columns:
        if not c.nullable:
            broken[f"null:{c.name}"] = raw_value(df, c).isNull()
        if c.width is not None:
            broken[f"length:{c.name}"] = byte_width(F.col(c.name)) > c.width
        if c.reads is not None:
            broken[f"type:{c.name}"] = is_unreadable(df, c)
    for rule in table.checks:
        broken[rule.name] = ~rule.test(as_of)
    return broken
