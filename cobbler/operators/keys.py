"""Key operators: duplicate primary keys, orphaned foreign keys, blocked changes.

Keys compare normalised (text without trailing spaces, lower-cased). Every
operator aggregates keys before it joins, so a hot key value costs one row in
the shuffle instead of all of its rows, and the big side of each join is
matched against a de-duplicated key set that cannot multiply its rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cobbler import model
from cobbler.functions.text import norm_key
from cobbler.spec import ForeignKey, Table


def _all_not_null(cols: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, [c.isNotNull() for c in cols])


def norm_columns(table: Table, columns: tuple[str, ...], prefix: str) -> list[Column]:
    """Normalised key parts of ``columns`` named ``<prefix>0``, ``<prefix>1``, ..."""
    return [norm_key(F.col(c), table.col(c).type).alias(f"{prefix}{i}") for i, c in enumerate(columns)]


def duplicate_keys(df: DataFrame, table: Table | str) -> DataFrame:
    """Normalised primary-key values held by two or more rows, with their row count.

    Rows with a NULL key part are ignored. The count is a hash aggregate with a
    map-side partial step, so a key that holds a large share of all rows is
    reduced to one row per task before the shuffle.
    """
    if isinstance(table, str):
        table = model.table(table)
    key = [norm_key(F.col(c), table.col(c).type).alias(c) for c in table.key]
    return (df.select(*key)
            .where(_all_not_null([F.col(c) for c in table.key]))
            .groupBy(*table.key)
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .where(F.col("n_rows") > 1))


def parent_keys(parent: DataFrame, fk: ForeignKey, accepted: Column | None = None) -> DataFrame:
    """Distinct normalised parent keys ``_k0..`` with ``ok``: some row of the key is accepted."""
    pt = model.table(fk.parent)
    ok = F.lit(True) if accepted is None else F.coalesce(accepted, F.lit(False))
    keys = norm_columns(pt, fk.parent_columns, "_k")
    names = [f"_k{i}" for i in range(len(keys))]
    return (parent.select(*keys, ok.alias("_ok"))
            .where(_all_not_null([F.col(n) for n in names]))
            .groupBy(*names)
            .agg(F.bool_or("_ok").alias("ok")))


def orphans(child: DataFrame, parent: DataFrame, fk: ForeignKey | str) -> DataFrame:
    """Child rows whose key has no NULL part and matches no parent key.

    Any parent row counts, valid or not. The parent side is reduced to its
    distinct keys first; Spark then picks a broadcast or a shuffled anti-join
    from the measured size of that key set.
    """
    from cobbler.operators.skew import salted_join

    if isinstance(fk, str):
        fk = model.FOREIGN_KEYS[fk]
    ct = model.table(fk.child)
    names = [f"_k{i}" for i in range(len(fk.columns))]
    keyed = (child.where(_all_not_null([F.col(c) for c in fk.columns]))
             .select("*", *norm_columns(ct, fk.columns, "_k")))
    keys = parent_keys(parent, fk).drop("ok")
    return salted_join(keyed, keys, names, "left_anti").select(*child.columns)


def taken_keys(batch: DataFrame, stored: DataFrame, table: Table | str) -> DataFrame:
    """Batch rows whose primary key is already held by a stored row (an insert conflict)."""
    if isinstance(table, str):
        table = model.table(table)
    names = [f"_k{i}" for i in range(len(table.key))]
    keys = (stored.select(*norm_columns(table, table.key, "_k"))
            .where(_all_not_null([F.col(n) for n in names]))
            .distinct())
    bk = [norm_key(F.col(c), table.col(c).type) for c in table.key]
    cond = [bk[i] == keys[names[i]] for i in range(len(bk))]
    return batch.where(_all_not_null([F.col(c) for c in table.key])).join(keys, cond, "left_semi")


def referenced_keys(batch: DataFrame, table: Table | str, children: dict[str, DataFrame],
                    extra: dict[str, list[Column]] | None = None) -> DataFrame:
    """Keys of ``batch`` (rows to delete) that stored child rows still reference.

    ``children`` maps each referencing foreign key name to the stored child
    rows. The result has the normalised key columns, one ``n_<child table>``
    count per foreign key and any ``extra`` aggregates per foreign key. Children
    are aggregated by key before the join, so the shuffle carries one row per
    referenced key and per task, not one per child row. Keys nobody references
    are absent: those rows may be deleted.
    """
    if isinstance(table, str):
        table = model.table(table)
    extra = extra or {}
    names = list(table.key)
    bkeys = (batch.select(*[norm_key(F.col(c), table.col(c).type).alias(c) for c in names])
             .where(_all_not_null([F.col(c) for c in names]))
             .distinct())
    out = bkeys
    counts = []
    for fk_name, child in children.items():
        fk = model.FOREIGN_KEYS[fk_name]
        ct = model.table(fk.child)
        col_n = f"n_{fk.child}"
        agg = (child.select(*[norm_key(F.col(c), ct.col(c).type).alias(p)
                              for c, p in zip(fk.columns, fk.parent_columns)],
                              *[F.col(c) for c in child.columns if c not in fk.columns])
               .where(_all_not_null([F.col(p) for p in fk.parent_columns]))
               .groupBy(*fk.parent_columns)
               .agg(F.count(F.lit(1)).alias(col_n), *extra.get(fk_name, [])))
        out = out.join(agg, on=names, how="left")
        counts.append(F.coalesce(F.col(col_n), F.lit(0)))
    referenced = reduce(lambda a, b: a + b, counts) > 0
    fill = {f"n_{model.FOREIGN_KEYS[n].child}": 0 for n in children}
    return out.where(referenced).fillna(fill)


def blocked_changes(batch: DataFrame, table: Table | str, stored: dict[str, DataFrame], action: str) -> DataFrame:
    """Rows of a change batch that the stored data forbids; no change cascades.

    ``action="insert"``: batch rows whose primary key a stored row of ``table``
    already holds (``stored[table]``). ``action="delete"``: keys of the batch
    that stored children still reference, with a count per referencing foreign
    key; ``stored`` maps child table names to their stored rows.
    """
    t = model.table(table) if isinstance(table, str) else table
    if action == "insert":
        return taken_keys(batch, stored[t.name], t)
    if action == "delete":
        children = {fk.name: stored[fk.child] for fk in model.children_of(t.name) if fk.child in stored}
        return referenced_keys(batch, t, children)
    raise ValueError("action must be 'insert' or 'delete'")


def blocked_key_changes(changes: DataFrame, table: Table | str, stored: dict[str, DataFrame]) -> DataFrame:
    """Changes of a batch that break a key once the whole batch is applied.

    ``changes`` has the columns ``old_<key>`` and ``new_<key>`` for each column of the primary key; without an old key (a
    NULL part) a change inserts a row, without a new one it deletes it. ``stored`` maps table names to their rows. Only the
    net effect counts: a key that one change frees may be taken by another, so two rows can swap their keys. Returns the
    blocked changes with ``violations``: the primary key if the new key would be held twice, and each foreign key whose
    children would lose the old one. Old keys that no stored row holds change nothing.
    """
    t = model.table(table) if isinstance(table, str) else table
    names = list(t.key)
    side = lambda prefix: [norm_key(F.col(f"{prefix}_{c}"), t.col(c).type).alias(c) for c in names]
    flags = ("held", "freed", "taken")
    present = _all_not_null([F.col(c) for c in names])
    keys = lambda df, key, what: df.select(*key, *[F.lit(int(f == what)).alias(f) for f in flags]).where(present)
    batch = keys(changes, side("old"), "freed").unionByName(keys(changes, side("new"), "taken"))
    own = keys(stored[t.name], [norm_key(F.col(c), t.col(c).type).alias(c) for c in names], "held")
    after = (batch.unionByName(own.join(batch.select(*names).distinct(), names, "left_semi")).groupBy(*names)
             .agg(*[F.sum(f).alias(f) for f in flags]))
    remain = F.col("held") - F.least("held", "freed") + F.col("taken")
    twice = after.where((F.col("taken") > 0) & (remain > 1)).select(*names, F.array(F.lit(t.pk)).alias("new_violations"))
    gone = after.where((F.col("held") > 0) & (remain == 0)).select(*names)
    children = {fk.name: stored[fk.child] for fk in model.children_of(t.name) if fk.child in stored}
    lost = twice.limit(0).withColumnRenamed("new_violations", "old_violations")
    if children:
        used = referenced_keys(gone, t, children)
        broken = F.array_compact(F.array(*[F.when(F.col(f"n_{model.FOREIGN_KEYS[n].child}") > 0, F.lit(n)) for n in sorted(children)]))
        lost = used.select(*names, broken.alias("old_violations"))
    rows = changes
    for prefix, found in (("old", lost), ("new", twice)):
        found = found.select(*[F.col(c).alias(f"_{prefix}_{c}") for c in names], f"{prefix}_violations")
        match = [k == found[f"_{prefix}_{c}"] for k, c in zip(side(prefix), names)]
        rows = rows.join(found, reduce(lambda a, b: a & b, match), "left")
    none = F.array().cast("array<string>")
    return rows.select(*changes.columns, F.concat(F.coalesce("old_violations", none), F.coalesce("new_violations", none)).alias("violations")).where(
        F.size("violations") > 0)
