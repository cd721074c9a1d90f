"""Stored model tables in a Spark database: create, append, evolve, constrain, drop.

Spark's Parquet catalog enforces no key, foreign key or check, so every write
goes through ``judge`` first. Writes are staged: the judged batch is written
once, and the target and the quarantine are filled from that staged copy, so
rejects cannot change after the write and a refused batch writes nothing.
One writer per table is assumed; there are no cross-table transactions.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cobbler import model
from cobbler.operators.keys import parent_keys
from cobbler.operators.rules import arrived
from cobbler.operators.validate import judge
from cobbler.sources.conform import RAW_PREFIX, conform
from cobbler.spec import Check, Col, ForeignKey, Table, sql_check

log = logging.getLogger(__name__)

# Written once and read a few times at most, so a smaller file is worth its time.
COMPACT = {"compression": "zstd"}
CONSTRAINT_PROPERTY = "cobbler.constraint."
PREDICATE_PROPERTY = "cobbler.check."  # followed by the name of a check that later writes obey


def schema_of(table: Table) -> StructType:
    return StructType.fromDDL(", ".join(f"`{c.name}` {c.type}" for c in table.columns))


def qualified(db: str, name: str) -> str:
    return f"`{db}`.`{name}`"


def new_database(spark: SparkSession, prefix: str = "shop") -> str:
    """Create a fresh database in the session's warehouse and return its name."""
    name = f"{prefix}_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE `{name}`")
    return name


def create_table(spark: SparkSession, table: Table | str, db: str) -> DataFrame:
    """Create an empty typed Parquet table for ``table``; fails if it exists."""
    t = model.table(table) if isinstance(table, str) else table
    spark.createDataFrame([], schema_of(t)).write.format("parquet").options(**COMPACT).saveAsTable(qualified(db, t.name))
    return spark.table(qualified(db, t.name))


def ensure_table(spark: SparkSession, table: Table, db: str) -> None:
    if not spark.catalog.tableExists(f"{db}.{table.name}"):
        create_table(spark, table, db)


def drop_tables(spark: SparkSession, names: list[str] | tuple[str, ...], db: str) -> DataFrame:
    """Drop model tables children first; refuse a missing table or a referenced one.

    Returns one row per dropped table: ``table_name``, its ``position`` in the model's drop order,
    ``n_rows`` it held and ``referenced_by``, the model tables with a foreign key to it.
    """
    names = sorted(set(names), key=model.DROP_ORDER.index)
    for n in names:
        if not spark.catalog.tableExists(f"{db}.{n}"):
            raise ValueError(f"table {n} does not exist in {db}")
    for n in names:
        for fk in model.children_of(n):
            if fk.child not in names and spark.catalog.tableExists(f"{db}.{fk.child}"):
                raise ValueError(f"{n} is still referenced by {fk.child} ({fk.name})")
    dropped = []
    for n in names:
        spark.catalog.refreshTable(f"{db}.{n}")
        dropped.append((n, model.DROP_ORDER.index(n) + 1, spark.table(qualified(db, n)).count(),
                        sorted({fk.child for fk in model.children_of(n)})))
    for n in names:
        spark.sql(f"DROP TABLE {qualified(db, n)}")
    return spark.createDataFrame(dropped, "table_name string, position int, n_rows bigint, referenced_by array<string>")


def add_column(spark: SparkSession, table: Table | str, column: Col, db: str) -> Table:
    """Append a nullable column to a stored table; old rows read NULL there.

    The schema changes in place (``ALTER TABLE ... ADD COLUMNS``); no data file
    is rewritten. Adding a column that exists fails and changes nothing.
    """
    t = model.table(table) if isinstance(table, str) else table
    if not column.nullable:
        raise ValueError("only nullable columns can be added to a stored table")
    existing = [f.name.lower() for f in spark.table(qualified(db, t.name)).schema.fields]
    if column.name.lower() in existing:
        raise ValueError(f"{t.name} already has column {column.name}")
    spark.sql(f"ALTER TABLE {qualified(db, t.name)} ADD COLUMNS (`{column.name}` {column.type})")
    return t.with_column(column)


class ConstraintRefused(ValueError):
    """Stored rows already break the constraint; carries the rule name and count only."""

    def __init__(self, rule: str, n_violations: int):
        super().__init__(f"{rule}: {n_violations} stored rows break it; constraint not added")
        self.rule = rule
        self.n_violations = n_violations


def constraint_violations(tables: dict[str, DataFrame], rule: Check | ForeignKey, as_of=None) -> DataFrame:
    """Stored rows that break ``rule``, counted as the rule's own query counts them."""
    from cobbler.operators.keys import orphans
    from cobbler.operators.rules import check_violations

    if isinstance(rule, Check):
        return check_violations(tables[rule.table], rule, as_of)
    return orphans(tables[rule.child], tables[rule.parent], rule)


def record_constraint(spark: SparkSession, db: str, rule: Check | ForeignKey) -> None:
    """Store an accepted constraint as a property of its stored table."""
    name = rule.table if isinstance(rule, Check) else rule.child
    if isinstance(rule, Check):
        text = f"CHECK {rule.text}"
    else:
        text = f"FOREIGN KEY ({', '.join(rule.columns)}) REFERENCES {rule.parent} ({', '.join(rule.parent_columns)})"
    found = {CONSTRAINT_PROPERTY + rule.name: text}
    if isinstance(rule, Check) and rule.sql:
        found[PREDICATE_PROPERTY + rule.name] = rule.sql
    _set_properties(spark, db, name, found)


def _set_properties(spark: SparkSession, db: str, name: str, values: dict[str, str]) -> None:
    quoted = lambda s: "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"
    pairs = ", ".join(f"{quoted(k)} = {quoted(v)}" for k, v in values.items())
    spark.sql(f"ALTER TABLE {qualified(db, name)} SET TBLPROPERTIES ({pairs})")


def _properties(spark: SparkSession, db: str, name: str, prefix: str) -> dict[str, str]:
    rows = spark.sql(f"SHOW TBLPROPERTIES {qualified(db, name)}").where(F.col("key").startswith(prefix)).collect()
    return {r.key: r.value for r in rows}


def stored_constraints(spark: SparkSession, db: str, name: str) -> list[str]:
    return sorted(k[len(CONSTRAINT_PROPERTY):] for k in _properties(spark, db, name, CONSTRAINT_PROPERTY))


def with_stored_checks(spark: SparkSession, db: str, table: Table) -> Table:
    """``table`` as its stored rows in ``db`` are bound: the model's rules and the checks attached there since."""
    if not spark.catalog.tableExists(f"{db}.{table.name}"):
        return table
    for key, predicate in sorted(_properties(spark, db, table.name, PREDICATE_PROPERTY).items()):
        table = table.with_constraint(sql_check(key[len(PREDICATE_PROPERTY):], table.name, predicate))
    return table


def replace_table(spark: SparkSession, db: str, name: str, fresh: str) -> None:
    """Put the written table ``fresh`` in the place of ``name``, whose constraints it takes over.

    Readers of ``name`` find either all old or all new rows. ``fresh`` may have been computed from ``name``.
    """
    constraints = _properties(spark, db, name, "cobbler.")
    if constraints:
        _set_properties(spark, db, fresh, constraints)
    old = f"{name}_before_{uuid.uuid4().hex[:12]}"
    spark.sql(f"ALTER TABLE {qualified(db, name)} RENAME TO {qualified(db, old)}")
    spark.sql(f"ALTER TABLE {qualified(db, fresh)} RENAME TO {qualified(db, name)}")
    spark.sql(f"DROP TABLE {qualified(db, old)}")


def partition_writer(spark: SparkSession) -> SparkSession:
    """A session over the same tables that overwrites single partitions; the setting of ``spark`` itself stays."""
    session = spark.newSession()
    for key in ("spark.sql.session.timeZone", "spark.sql.shuffle.partitions"):
        session.conf.set(key, spark.conf.get(key))
    session.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    return session


def add_constraint(spark: SparkSession, tables: dict[str, DataFrame], table: Table, rule: Check | ForeignKey,
                   as_of=None, db: str | None = None) -> Table:
    """Attach ``rule`` to ``table`` unless stored rows already break it.

    Returns the spec with the rule; raises ``ConstraintRefused`` otherwise. Only
    a row count reaches the driver.
    """
    n = constraint_violations(tables, rule, as_of).count()
    if n:
        raise ConstraintRefused(rule.name, n)
    if db is not None:
        record_constraint(spark, db, rule)
    return table.with_constraint(rule)


@dataclass
class AppendResult:
    rows_in: int
    rows_bad: int
    rows_written: int
    rejects: DataFrame


def _stage(spark: SparkSession, df: DataFrame, db: str, label: str) -> str:
    name = f"stage_{label}_{uuid.uuid4().hex[:12]}"
    df.write.format("parquet").saveAsTable(qualified(db, name))
    return name


def append(spark: SparkSession, batch: DataFrame, table: Table | str, db: str, as_of=None,
           on_error: str = "fail", parents: dict[str, DataFrame] | None = None) -> AppendResult:
    """Append a raw batch to a stored table after judging every row.

    ``parents`` maps parent table names to their stored (or conformed) rows;
    foreign keys match any of them. Checks attached to the stored table count too.
    The batch's primary keys must be unique within the batch and new to the stored table. ``on_error="fail"`` writes
    nothing if any row is bad; ``"quarantine"`` appends the good rows and
    stores the rejected ones, with their labels and as ``record`` the values that arrived, in ``<table>_rejects``.
    Rejects are read back from that table, so they do not change afterwards.
    """
    if on_error not in ("fail", "quarantine"):
        raise ValueError("on_error must be 'fail' or 'quarantine'")
    t = model.table(table) if isinstance(table, str) else table
    ensure_table(spark, t, db)
    t = with_stored_checks(spark, db, t)
    target = qualified(db, t.name)
    # Another session (a stream, another job) may have written since this one listed the files.
    spark.catalog.refreshTable(f"{db}.{t.name}")
    parents = parents or {}
    keys = {fk.name: parent_keys(parents[fk.parent], fk) for fk in t.foreign_keys if fk.parent in parents}
    conformed = conform(batch, t, with_raw=True)
    judged = judge(conformed, t, as_of, keys, stored_keys=spark.table(target), keep_raw=True).drop("load_violations")
    judged = judged.withColumn("record", F.when(F.size("violations") > 0, arrived(judged, t)))
    judged = judged.drop(*[c for c in judged.columns if c.startswith(RAW_PREFIX)])
    stage = _stage(spark, judged.withColumn("batch_id", F.lit(uuid.uuid4().hex)), db, t.name)
    try:
        return _append_staged(spark, judged, spark.table(qualified(db, stage)), t, db, on_error)
    finally:
        spark.sql(f"DROP TABLE {qualified(db, stage)}")


def _append_staged(spark: SparkSession, judged: DataFrame, staged: DataFrame, t: Table, db: str, on_error: str) -> AppendResult:
    target = qualified(db, t.name)
    counts = staged.agg(F.count(F.lit(1)).alias("n"),
                        F.count_if(F.size("violations") > 0).alias("bad")).first()
    rows_in, rows_bad = counts["n"], counts["bad"]
    rejects_table = qualified(db, f"{t.name}_rejects")
    if rows_bad and on_error == "quarantine":
        staged.where(F.size("violations") > 0).write.format("parquet").mode("append").saveAsTable(rejects_table)
    written = 0
    if on_error == "quarantine" or rows_bad == 0:
        staged.where(F.size("violations") == 0).select(*t.names).write.insertInto(target)
        written = rows_in - rows_bad
    else:
        log.warning("append to %s refused: %d of %d rows break rules", t.name, rows_bad, rows_in)
    batch_id = staged.select("batch_id").first()["batch_id"] if rows_in else None
    if rows_bad and on_error == "fail":
        rejects = judged.where(F.size("violations") > 0)  # nothing was written, so this still holds
    elif rows_bad:
        rejects = spark.table(rejects_table).where(F.col("batch_id") == batch_id).drop("batch_id")
    else:
        rejects = spark.createDataFrame([], judged.schema)
    return AppendResult(rows_in, rows_bad, written, rejects)


def add_constraints(spark: SparkSession, db: str, names: list | tuple, as_of=None) -> DataFrame:
    """Attach each check or foreign key, given itself or by its name in the model, to the stored tables of ``db``, in order.

    A constraint that stored rows already break is refused and not stored; it
    does not affect the others. All violation counts are computed in one job
    (one aggregate per constraint); accepted constraints are recorded as table
    properties, and later writes obey checks that have a SQL predicate.
    Returns ``constraint_name, table_name, n_violations, added``.
    """
    tables = {n: spark.table(qualified(db, n)) for n in model.TABLES if spark.catalog.tableExists(f"{db}.{n}")}
    rules = [n if isinstance(n, (Check, ForeignKey)) else model.CHECKS.get(n) or model.FOREIGN_KEYS[n] for n in names]
    counts = [
        constraint_violations(tables, r, as_of).agg(F.count(F.lit(1)).alias("n_violations"))
        .select(F.lit(i).alias("i"), "n_violations")
        for i, r in enumerate(rules)
    ]
    union = counts[0]
    for c in counts[1:]:
        union = union.unionByName(c)
    found = {row.i: row.n_violations for row in union.collect()}
    out = []
    for i, r in enumerate(rules):
        n = found[i]
        if n == 0:
            record_constraint(spark, db, r)
        out.append((r.name, r.table if isinstance(r, Check) else r.child, n, n == 0))
    return spark.createDataFrame(out, "constraint_name string, table_name string, n_violations bigint, added boolean")


def store_rows(spark: SparkSession, df: DataFrame, table: Table, db: str) -> DataFrame:
    """Write conformed rows to a new table of ``db`` as they are, without judging them."""
    create_table(spark, table, db)
    df.select(*table.names).write.insertInto(qualified(db, table.name))
    return spark.table(qualified(db, table.name))


def column_report(spark: SparkSession, db: str, table: str, column: str) -> DataFrame:
    """Position of ``column`` in a stored table, its stored rows and how many are NULL there."""
    stored = spark.table(qualified(db, table))
    position = [f.name for f in stored.schema.fields].index(column) + 1
    return stored.agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col(column).isNull()).alias("n_null")).select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
        F.lit(position).cast("int").alias("position"), "n_rows", "n_null")
