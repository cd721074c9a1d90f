"""Label every incoming row with each model rule it breaks.

``match`` is the one place where rows meet their rules. ``judge`` turns its
conditions into two sorted label arrays on each row:

* ``violations``: the row's own rules (null, length, type, primary key,
  checks) plus foreign keys matched against *any* parent row;
* ``load_violations``: the same, but foreign keys match only parent rows
  that were themselves accepted, which is what a parents-first load needs.

Primary keys and foreign keys are matched through de-duplicated key sets with
left joins, so no input row is multiplied or dropped; every rule is judged
alone over the whole input.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cobbler import model
from cobbler.functions.text import as_of_literal, norm_key
from cobbler.operators.keys import _all_not_null, duplicate_keys, norm_columns, parent_keys
from cobbler.operators.rules import own_rules, without_repeats
from cobbler.operators.skew import hot_keys, part_name, salted_join, with_parts
from cobbler.sources.conform import RAW_PREFIX
from cobbler.spec import Table


@dataclass
class Matched:
    """Rows joined to their keys, and per rule the condition under which a row breaks it."""

    rows: DataFrame
    own: dict[str, Column]
    any_parent: dict[str, Column]
    accepted_parent: dict[str, Column]


def _labels(broken: dict[str, Column]) -> Column:
    """Sorted names of the rules broken; free of lambdas, so it stays in generated code."""
    found = F.array(*[F.when(broken[rule], F.lit(rule)) for rule in sorted(broken)])
    return F.array_except(found, F.array(F.lit(None).cast("string")))


def match(df: DataFrame, table: Table | str, as_of=None, parents: dict[str, DataFrame] | None = None,
          stored_keys: DataFrame | None = None, with_pk: bool = True, duplicates: DataFrame | None = None) -> Matched:
    """Join conformed ``df`` to the key sets its rules need; parameters as for ``judge``."""
    t = model.table(table) if isinstance(table, str) else table
    as_of = as_of if isinstance(as_of, Column) else as_of_literal(as_of)
    parents = parents or {}
    out = Matched(df, own_rules(df, t, as_of), {}, {})

    fks = [fk for fk in t.foreign_keys if fk.name in parents]
    keys = {fk.name: norm_columns(t, fk.columns, "_") for fk in fks}
    if with_pk:
        keys[t.pk] = norm_columns(t, t.key, "_")
    hot = hot_keys(df, keys) if keys else {}
    part = {name: part_name(name) if found else None for name, found in hot.items()}
    base = _with_keys(with_parts(df, keys, hot), t, t.key)

    # Every join leaves only its verdict on the rows, so that the next shuffle carries no keys that have been looked up.
    def join_primary_key(base: DataFrame, clustered: bool = False) -> DataFrame:
        names = [_key_name(t, c) for c in t.key]
        present = _all_not_null([F.col(n) for n in names])
        out.own[t.pk], dups = F.col("_dup"), None
        if clustered:
            # Rows of one key are in one task already, so counting them there needs no shuffle of all keys.
            base = base.withColumn("_repeated", present & (F.count(F.lit(1)).over(Window.partitionBy(*names)) > 1))
            out.own[t.pk] = F.col("_repeated")
            if stored_keys is None:
                return base.drop(*[n for n in names if n not in df.columns])
            out.own[t.pk] = F.col("_repeated") | F.coalesce("_dup", F.lit(False))
        else:
            dups = (duplicate_keys(df, t) if duplicates is None else duplicates).select(*[F.col(c).alias(n) for c, n in zip(t.key, names)])
        if stored_keys is not None:
            # Only stored keys that the batch uses matter; the rest never meet a batch row.
            batch_keys = _with_keys(df, t, t.key).select(*names).where(present).distinct()
            stored = (stored_keys.select(*[c.alias(n) for c, n in zip(norm_columns(t, t.key, "_"), names)]).where(present)
                      .join(batch_keys, names, "left_semi"))
            dups = (stored if dups is None else dups.unionByName(stored)).distinct()
        joined = salted_join(base, dups.withColumn("_dup", F.lit(True)), names, "left", hot[t.pk], part[t.pk])
        return joined.drop(*[n for n in names if n not in df.columns])

    # Foreign keys on part of the primary key join first: the rows are then already
    # clustered on that part, which the primary-key join can reuse instead of a shuffle
    # (with spark.sql.requireAllClusterKeysForCoPartition=false). The one on the leading
    # key column joins last, so its clustering is the one reused.
    def join_order(fk):
        if not set(fk.columns) <= set(t.key):
            return (1, 0)
        return (0, -min(t.key.index(c) for c in fk.columns))

    fks = sorted(fks, key=join_order)
    inside = [fk for fk in fks if set(fk.columns) <= set(t.key)]
    clustered = bool(with_pk and duplicates is None and inside and not hot[inside[-1].name] and not hot[t.pk])
    pk_done = not with_pk
    for j, fk in enumerate(fks):
        within_key = set(fk.columns) <= set(t.key)
        if not pk_done and not within_key:
            base, pk_done = join_primary_key(base, clustered), True
        base = _with_keys(base, t, fk.columns)
        names = [_key_name(t, c) for c in fk.columns]
        k = parents[fk.name].select(*[F.col(f"_k{i}").alias(n) for i, n in enumerate(names)], "ok", F.lit(True).alias("_any"))
        joined = salted_join(base, k, names, "left", hot[fk.name], part[fk.name])
        present = _all_not_null([F.col(n) for n in names])
        used = set() if within_key else {n for n in names if n not in df.columns}
        base = joined.select(*[c for c in base.columns if c not in used and c != part[fk.name]],
                             (present & F.col("_any").isNull()).alias(f"_orphan{j}"),
                             (present & ~F.coalesce("ok", F.lit(False))).alias(f"_refused{j}"))
        out.any_parent[fk.name], out.accepted_parent[fk.name] = F.col(f"_orphan{j}"), F.col(f"_refused{j}")
    out.rows = base if pk_done else join_primary_key(base, clustered)
    return out


def _key_name(t: Table, column: str) -> str:
    """The column that holds the normalised values of key column ``column``: itself, unless it is text."""
    return f"_key_{column}" if t.col(column).is_text else column


def _with_keys(df: DataFrame, t: Table, columns: tuple[str, ...]) -> DataFrame:
    """Add the normalised values of text key ``columns`` that ``df`` lacks."""
    added = {_key_name(t, c): norm_key(F.col(c), t.col(c).type) for c in columns if _key_name(t, c) not in df.columns}
    return df.withColumns(added) if added else df


def judge(df: DataFrame, table: Table | str, as_of=None,
          parents: dict[str, DataFrame] | None = None,
          stored_keys: DataFrame | None = None, with_pk: bool = True, keep_raw: bool = False,
          duplicates: DataFrame | None = None) -> DataFrame:
    """Add ``violations`` and ``load_violations`` to each row of conformed ``df``.

    ``df`` comes from ``conform(..., with_raw=True)``. ``parents`` maps foreign
    key names to ``parent_keys`` frames; a foreign key without an entry is not
    judged. ``stored_keys`` holds primary keys already stored in the target:
    batch rows with such a key also break the primary key. ``with_pk=False``
    leaves the primary key to the caller (for arrival-ordered streams).
    ``keep_raw`` keeps what ``raw_value`` needs to tell the values as they arrived. ``duplicates`` holds what
    ``duplicate_keys`` returns for ``df``, if the caller has stored it: where few keys repeat, the rows then need no shuffle for them.
    """
    df = without_repeats(df, model.table(table) if isinstance(table, str) else table)
    found = match(df, table, as_of, parents, stored_keys, with_pk, duplicates)
    return found.rows.select(*[c for c in df.columns if keep_raw or not c.startswith(RAW_PREFIX)],
                             _labels(found.own | found.any_parent).alias("violations"),
                             _labels(found.own | found.accepted_parent).alias("load_violations"))


def all_parent_keys(conformed: dict[str, DataFrame], table: Table | str) -> dict[str, DataFrame]:
    """Key sets of every parent of ``table``, from all conformed parent rows."""
    t = model.table(table) if isinstance(table, str) else table
    return {fk.name: parent_keys(conformed[fk.parent], fk) for fk in t.foreign_keys if fk.parent in conformed}


def validate(df: DataFrame, table: Table | str, conformed: dict[str, DataFrame], as_of=None,
             stored_keys: DataFrame | None = None) -> DataFrame:
    """Conformed rows of ``table`` plus ``violations``; foreign keys match any parent row.

    ``df`` must be conformed with ``with_raw=True``; ``conformed`` maps parent
    table names to their conformed rows.
    """
    judged = judge(df, table, as_of, all_parent_keys(conformed, table), stored_keys)
    return judged.drop("load_violations")


def validate_lookups(lookup_values: DataFrame) -> DataFrame:
    """Label every allowed-value row of the four lists with the rules it breaks."""
    from cobbler.sources.conform import conform

    parts = []
    for name in model.LOOKUPS:
        t = model.table(name)
        conf = conform(lookup_values, t, keep=("lookup", "code"), with_raw=True)
        size = F.col("size") if name == "sizes" else F.lit(None).cast(model.AMOUNT)
        parts.append(judge(conf, t).select("lookup", "code", size.alias("size"), "violations"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
