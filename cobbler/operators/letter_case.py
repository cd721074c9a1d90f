"""What letter case means for text keys: rows rejected when it counts and when it doesn't.

Keys are counted with their exact letters first, and these counts are then rolled up to lower case. Child and parent keys
are counted together, so no join is needed, and a hot key is reduced to one row per task before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cobbler import model
from cobbler.functions.text import norm_key
from cobbler.operators.keys import _all_not_null
from cobbler.spec import Table


def _exact(table: Table, columns: tuple[str, ...]) -> list[Column]:
    """Key parts that only ignore trailing spaces."""
    return [(F.rtrim(F.col(c)) if table.col(c).is_text else norm_key(F.col(c), table.col(c).type)).alias(f"k{i}")
            for i, c in enumerate(columns)]


def _counts(df: DataFrame, table: Table, columns: tuple[str, ...], as_parent: bool = False) -> DataFrame:
    keys = df.select(*_exact(table, columns))
    return keys.where(_all_not_null([F.col(k) for k in keys.columns])).select(
        "*", F.lit(0 if as_parent else 1).alias("n"), F.lit(as_parent).alias("is_parent"))


def _rolled_up(keys: DataFrame) -> DataFrame:
    """Per key in lower case: ``rows`` and ``parent``, and its spellings with their own."""
    parts = [k for k in keys.columns if k.startswith("k")]
    texts = {f.name for f in keys.schema.fields if f.dataType.typeName() == "string"}
    spelled = keys.groupBy(*parts).agg(F.sum("n").alias("n"), F.max("is_parent").alias("is_parent"))
    return spelled.groupBy(*[F.lower(k).alias(k) if k in texts else F.col(k) for k in parts]).agg(
        F.sum("n").alias("n"), F.max("is_parent").alias("is_parent"),
        F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(0)).alias("n_repeated"),
        F.sum(F.when(~F.col("is_parent"), F.col("n")).otherwise(0)).alias("n_unmatched"))


def case_report(conformed: dict[str, DataFrame]) -> DataFrame:
    """Per primary and foreign key with a text column: the rows that break it if letter case doesn't count and if it does.

    A row breaks a primary key if another row holds its key, and a foreign key if no parent row holds it. Keys with a
    NULL part break neither. Returns ``table_name``, ``rule``, ``n_insensitive`` and ``n_sensitive``.
    """
    parts = []

    def add(table: str, rule: str, insensitive: Column, sensitive: Column, keys: DataFrame) -> None:
        zero = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
        parts.append(_rolled_up(keys).agg(zero(insensitive).alias("n_insensitive"), zero(sensitive).alias("n_sensitive")).select(
            F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), "n_insensitive", "n_sensitive"))

    for name, t in model.TABLES.items():
        if any(t.col(c).is_text for c in t.key):
            add(name, t.pk, F.when(F.col("n") > 1, F.col("n")), F.col("n_repeated"), _counts(conformed[name], t, t.key))
    for fk in model.FOREIGN_KEYS.values():
        child, parent = model.table(fk.child), model.table(fk.parent)
        if any(child.col(c).is_text for c in fk.columns):
            both = _counts(conformed[fk.child], child, fk.columns).unionByName(
                _counts(conformed[fk.parent], parent, fk.parent_columns, as_parent=True))
            add(fk.child, fk.name, F.when(~F.col("is_parent"), F.col("n")), F.col("n_unmatched"), both)
    return reduce(DataFrame.unionByName, parts)
