"""Model-wide data-quality counts, zeros included.

Each table costs one pass over its judged rows: all of its rule counts are
``count_if`` aggregates in one ``agg``, then unpivoted to one row per rule.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobbler import model
from cobbler.operators.keys import duplicate_keys
from cobbler.operators.rules import length_counts, null_counts, type_counts
from cobbler.operators.validate import all_parent_keys, match
from cobbler.spec import Table


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def rules_of(t: Table) -> list[tuple[str, str]]:
    """(rule, kind) for every rule the model declares on ``t``."""
    out = [(t.pk, "pk")]
    out += [(f.name, "fk") for f in t.foreign_keys]
    out += [(c.name, "check") for c in t.checks]
    out += [(f"null:{c.name}", "null") for c in t.required]
    out += [(f"length:{c.name}", "length") for c in t.text]
    out += [(f"type:{c.name}", "type") for c in t.parsed]
    return out


def audit(conformed: dict[str, DataFrame], as_of=None) -> DataFrame:
    """One row per table and declared rule: ``table_name, rule, kind, n_violations``.

    Primary keys count duplicated key values; every other rule counts the rows
    it labels (foreign keys match any conformed parent row). ``conformed`` maps
    all 13 model tables to frames conformed with ``with_raw=True``.
    """
    def table_part(name: str) -> DataFrame:
        t = model.table(name)
        found = match(conformed[name], t, as_of, all_parent_keys(conformed, t), with_pk=False)
        broken = found.own | found.any_parent
        rules = [r for r in rules_of(t) if r[1] != "pk"]
        row = found.rows.agg(*[F.count_if(broken[r]).alias(f"n{i}") for i, (r, _) in enumerate(rules)])
        structs = [F.struct(F.lit(name).alias("table_name"), F.lit(r).alias("rule"),
                            F.lit(k).alias("kind"), F.col(f"n{i}").alias("n_violations"))
                   for i, (r, k) in enumerate(rules)]
        pk = duplicate_keys(conformed[name], t).agg(F.count(F.lit(1)).alias("n_violations"))
        return row.select(F.inline(F.array(*structs))).unionByName(
            pk.select(F.lit(name).alias("table_name"), F.lit(t.pk).alias("rule"),
                      F.lit("pk").alias("kind"), "n_violations"))

    # Building a part runs its small hot-key counting jobs; the tables are independent.
    with ThreadPoolExecutor(max_workers=len(model.TABLES)) as pool:
        parts = list(pool.map(table_part, model.TABLES))
    return _union(parts)


def null_summary(conformed: dict[str, DataFrame]) -> DataFrame:
    """Per model table and required column: rows that arrived NULL there."""
    return _union([null_counts(conformed[n], t) for n, t in model.TABLES.items() if t.required])


def length_summary(conformed: dict[str, DataFrame]) -> DataFrame:
    """Per model text column: rows wider than the column, and the widest in bytes."""
    return _union([length_counts(conformed[n], t) for n, t in model.TABLES.items() if t.text])


def type_summary(conformed: dict[str, DataFrame]) -> DataFrame:
    """Per converted column: rows whose value could not be read as the model type."""
    return _union([type_counts(conformed[n], t) for n, t in model.TABLES.items() if t.parsed])
