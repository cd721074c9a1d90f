"""Delete stored rows together with everything that references them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobbler import model
from cobbler.functions.text import norm_key
from cobbler.operators.keys import norm_columns
from cobbler.operators.skew import salted_join
from cobbler.plans.store import qualified, replace_table
from cobbler.spec import ForeignKey


def _key(name: str, columns: tuple[str, ...]) -> list:
    t = model.table(name)
    return [norm_key(F.col(c), t.col(c).type).alias(c) for c in columns]


def dormant_customers(tables: dict[str, DataFrame], since: str) -> DataFrame:
    """Normalised emails of the customers none of whose cards paid an order dated ``since`` or later."""
    recent = tables["orders"].where(F.col("order_date") >= F.lit(since).cast("date")).select(*_key("orders", ("card_number",))).distinct()
    cards = tables["credit_cards"].select(*_key("credit_cards", ("card_number", "customer_email")))
    active = cards.join(recent, "card_number", "left_semi").select(F.col("customer_email").alias("email")).distinct()
    return tables["customers"].select(*_key("customers", ("email",))).join(active, "email", "left_anti")


def _matched(child: DataFrame, fk: ForeignKey, gone: DataFrame, how: str) -> DataFrame:
    """Rows of ``child`` that reference a key of ``gone`` (``left_semi``) or don't (``left_anti``); NULL references nothing."""
    names = [f"_k{i}" for i in range(len(fk.columns))]
    keyed = child.select("*", *norm_columns(model.table(fk.child), fk.columns, "_k"))
    keys = gone.select(*[F.col(c).alias(n) for c, n in zip(fk.parent_columns, names)])
    return salted_join(keyed, keys, names, how).select(*child.columns)


def delete_with_dependants(spark: SparkSession, db: str, name: str, keys: DataFrame) -> DataFrame:
    """Delete the rows of table ``name`` with the given normalised primary keys, and all stored rows that depend on them.

    The keys of deleted rows pass from parents to children along the foreign keys. What each table keeps is written
    beside it first; then the tables are replaced, children before parents, so a reader never meets a
    broken reference and a run that fails can be repeated. Tables that lose no row aren't rewritten.

    Returns per model table ``n_deleted`` and ``n_kept``.
    """
    run = uuid.uuid4().hex[:12]
    gone: dict[str, DataFrame] = {}
    kept: dict[str, str] = {}
    counts: dict[str, tuple[int, int]] = {}
    scratch = []

    def written(df: DataFrame, label: str) -> str:
        scratch.append(f"{label}_{run}")
        df.write.format("parquet").saveAsTable(qualified(db, scratch[-1]))
        return scratch[-1]

    try:
        for table in model.LOAD_ORDER:
            spark.catalog.refreshTable(f"{db}.{table}")
            rows, t = spark.table(qualified(db, table)), model.table(table)
            before = rows.count()
            counts[table] = (0, before)
            if table == name:
                own = ForeignKey("", table, t.key, table, t.key)
                causes = [(own, keys.distinct())]
            else:
                causes = [(fk, gone[fk.parent]) for fk in t.foreign_keys if fk.parent in gone]
            if not causes:
                continue
            left = rows
            for fk, parents in causes:
                left = _matched(left, fk, parents, "left_anti")
            stage = written(left, f"kept_{table}")
            after = spark.table(qualified(db, stage)).count()
            if after == before:
                continue
            counts[table], kept[table] = (before - after, after), stage
            if model.children_of(table):
                lost = [_matched(rows, fk, parents, "left_semi").select(*_key(table, t.key)) for fk, parents in causes]
                for more in lost[1:]:
                    lost[0] = lost[0].unionByName(more)
                gone[table] = spark.table(qualified(db, written(lost[0].distinct(), f"gone_{table}")))
        for table in reversed(model.LOAD_ORDER):
            if table in kept:
                replace_table(spark, db, table, kept[table])
    finally:
        for label in scratch:
            spark.sql(f"DROP TABLE IF EXISTS {qualified(db, label)}")
    return spark.createDataFrame([(t, *n) for t, n in counts.items()], "table_name string, n_deleted bigint, n_kept bigint")
