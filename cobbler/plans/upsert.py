"""Apply a delivery as changes: add new rows, update rows that were sent again, keep what they replace.

Every delivered row is judged before any table changes. Changes are then worked out against the stored rows and
written beside them, so that each table is replaced or appended to in one step, parents before children. Applying
a delivery again after a failure, or a second time, changes nothing that is already in place.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobbler import model
from cobbler.functions.text import as_of_literal
from cobbler.operators.keys import norm_columns
from cobbler.plans.load import broken_rules, drop_staged, each, quarantine_rejected, stage_model
from cobbler.plans.store import qualified, replace_table, schema_of
from cobbler.spec import Table

log = logging.getLogger(__name__)

SUMMARY = "table_name string, inserted bigint, updated bigint, unchanged bigint, rejected bigint, n_stored bigint"


@dataclass
class Upserted:
    """``run_id`` marks the rows that this run moved to the history tables."""

    summary: DataFrame
    run_id: str


def row_changes(stored: DataFrame, delivered: DataFrame, table: Table) -> DataFrame:
    """Each delivered row as it is to be stored, what it is to its table (``change``) and the row it replaces (``old``).

    Both inputs hold valid rows, one per key. A row whose key is stored keeps the stored spelling of the key; it is
    ``updated`` if any other column differs and ``unchanged`` otherwise. Stored rows are narrowed to the delivered
    keys first, so a small delivery is broadcast by its measured size and the stored table isn't shuffled.
    """
    keys = [f"_k{i}" for i in range(len(table.key))]
    new = delivered.select(*norm_columns(table, table.key, "_k"), *table.names)
    held = stored.select(*norm_columns(table, table.key, "_k"), F.struct(*table.names).alias("old")).join(new.select(*keys), keys, "left_semi")
    others = [c for c in table.names if c not in table.key]
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"old.{c}")) for c in others], F.lit(True))
    change = F.when(F.col("old").isNull(), "inserted").when(same, "unchanged").otherwise("updated")
    return new.join(held, keys, "left").select(
        *[F.coalesce(f"old.{c}", c).alias(c) if c in table.key else F.col(c) for c in table.names], "old", change.alias("change"))


def upsert_all(spark: SparkSession, raw: dict[str, DataFrame], db: str, as_of=None) -> Upserted:
    """Apply all feeds of a delivery to the stored model of ``db``.

    Rows are judged as by an incremental load, except that a key held by a stored row isn't taken. Rejected rows go to
    ``quarantine``; the old version of each updated row goes to ``<table>_history`` with ``replaced_at`` (the clock
    ``as_of``) and ``run_id``. Only tables with updated rows are rewritten. A run that fails while it writes can be
    repeated; an old version may then be in the history twice.

    The summary has one row per model table: delivered rows ``inserted``, ``updated``, ``unchanged`` and ``rejected``,
    and ``n_stored``, the rows stored afterwards.
    """
    run = uuid.uuid4().hex[:12]
    changes, fresh = f"changes_{run}", f"fresh_{run}"

    def compare(name: str) -> dict[str, int]:
        t, accepted = model.table(name), spark.table(qualified(db, staged[name])).where(F.size("load_violations") == 0)
        row_changes(spark.table(qualified(db, name)), accepted, t).write.format("parquet").saveAsTable(qualified(db, f"{changes}_{name}"))
        found = spark.table(qualified(db, f"{changes}_{name}")).groupBy("change").count().collect()  # three rows at most
        return {r["change"]: r["count"] for r in found}

    def prepare(name: str) -> None:
        if not counts[name].get("updated"):
            return
        t, rows = model.table(name), spark.table(qualified(db, f"{changes}_{name}"))
        updated = rows.where("change = 'updated'")
        kept = spark.table(qualified(db, name)).join(updated.select("old.*").select(*t.key), list(t.key), "left_anti").select(*t.names)
        kept.unionByName(rows.where("change != 'unchanged'").select(*t.names)).write.format("parquet").saveAsTable(qualified(db, f"{fresh}_{name}"))
        updated.select("old.*", as_of_literal(as_of).alias("replaced_at"), F.lit(run).alias("run_id")).write.format(
            "parquet").mode("append").saveAsTable(qualified(db, f"{name}_history"))

    def apply(name: str) -> None:
        if counts[name].get("updated"):
            replace_table(spark, db, name, f"{fresh}_{name}")
        elif counts[name].get("inserted"):
            rows = spark.table(qualified(db, f"{changes}_{name}")).where("change = 'inserted'")
            rows.select(*model.table(name).names).write.insertInto(qualified(db, name))
        spark.catalog.refreshTable(f"{db}.{name}")

    try:
        staged = stage_model(spark, raw, db, as_of, run, incremental=True, updates=True)
        counts: dict[str, dict[str, int]] = {}
        for level in model.levels():
            counts.update(zip(level, each(compare, level)))
        for step in (prepare, apply):
            for level in model.levels():
                each(step, level)
        rejected = {name: spark.table(qualified(db, s)).where(F.size("load_violations") > 0).count() for name, s in staged.items()}
        if any(rejected.values()):
            log.warning("upsert rejected rows: %s", "; ".join(f"{t}.{r}={n}" for t, r, n in broken_rules(spark, db, staged)))
            quarantine_rejected(spark, db, staged)
    finally:
        drop_staged(spark, db, run)
        for name in model.TABLES:
            for label in (changes, fresh):
                spark.sql(f"DROP TABLE IF EXISTS {qualified(db, f'{label}_{name}')}")
    rows = [(name, *[counts[name].get(c, 0) for c in ("inserted", "updated", "unchanged")], rejected[name],
             spark.table(qualified(db, name)).count()) for name in model.TABLES]
    return Upserted(spark.createDataFrame(rows, SUMMARY), run)


def replaced_rows(spark: SparkSession, db: str, name: str, run_id: str) -> DataFrame:
    """The old versions of the rows that one upsert updated in table ``name``."""
    if not spark.catalog.tableExists(f"{db}.{name}_history"):
        return spark.createDataFrame([], schema_of(model.table(name)))
    spark.catalog.refreshTable(f"{db}.{name}_history")
    return spark.table(qualified(db, f"{name}_history")).where(F.col("run_id") == run_id).select(*model.table(name).names)


def replace_cards(spark: SparkSession, db: str, cards: DataFrame) -> DataFrame:
    """Replace the stored cards of every stored customer whom ``cards`` names by the cards listed there.

    ``cards`` holds conformed rows with ``violations``. A customer's change is applied as a whole or refused as a whole:
    refused if a listed card is invalid or stored for another customer, or if a stored order was paid with a card that is
    no longer listed. Listed cards that are stored already take over the other columns and keep their number's spelling.

    Returns per such customer ``email``, ``n_delivered``, ``n_invalid``, ``n_removed``, ``n_blocked``, ``applied`` and
    ``n_cards``, the cards stored afterwards. These verdicts stay in ``db`` as a table of their own.
    """
    t, run = model.table("credit_cards"), uuid.uuid4().hex[:12]
    norm = lambda c: F.lower(F.rtrim(F.col(c)))
    stored, fresh, verdicts = (spark.table(qualified(db, t.name)), f"fresh_cards_{run}", f"card_changes_{run}")
    customers = spark.table(qualified(db, "customers")).select(norm("email").alias("owner"), "email")
    listed = cards.select(*t.names, "violations", norm("card_number").alias("card"), norm("customer_email").alias("owner"))
    held = stored.select(norm("card_number").alias("card"), norm("customer_email").alias("holder"))
    invalid = (F.size("violations") > 0) | (F.col("holder") != F.col("owner"))
    taken = held.join(listed.select("card"), "card", "left_semi")
    delivered = listed.join(taken, "card", "left").groupBy("owner").agg(
        F.count("*").alias("n_delivered"), F.count_if(F.coalesce(invalid, F.lit(False))).alias("n_invalid"))
    # Only customers who are in the delivery matter from here on, and of the orders only those paid with a removed card.
    own = held.withColumnRenamed("holder", "owner").join(delivered.select("owner"), "owner", "left_semi")
    removed = own.join(listed.select("card", "owner").distinct(), ["card", "owner"], "left_anti")
    paid = spark.table(qualified(db, "orders")).select(norm("card_number").alias("card")).join(removed, "card", "left_semi").distinct().withColumn(
        "paid", F.lit(1))
    lost = removed.join(paid, "card", "left").groupBy("owner").agg(F.count("*").alias("n_removed"), F.count("paid").alias("n_blocked"))
    before = own.groupBy("owner").agg(F.count("*").alias("n_before"))
    none = lambda c: F.coalesce(c, F.lit(0))
    applied = (F.col("n_invalid") == 0) & (none("n_blocked") == 0)
    changes = delivered.join(customers, "owner").join(lost, "owner", "left").join(before, "owner", "left").select(
        "owner", "email", "n_delivered", "n_invalid", none("n_removed").alias("n_removed"), none("n_blocked").alias("n_blocked"),
        applied.alias("applied"), F.when(applied, F.col("n_delivered")).otherwise(none("n_before")).alias("n_cards"))
    changes.write.format("parquet").saveAsTable(qualified(db, verdicts))
    out = spark.table(qualified(db, verdicts))
    changed = out.where("applied").select("owner")
    new = row_changes(stored, listed.join(changed, "owner", "left_semi"), t).select(*t.names)
    others = stored.withColumn("owner", norm("customer_email")).join(changed, "owner", "left_anti").select(*t.names)
    others.unionByName(new).write.format("parquet").saveAsTable(qualified(db, fresh))
    replace_table(spark, db, t.name, fresh)
    return out.drop("owner")
