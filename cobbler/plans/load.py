"""Parents-first bulk load of the whole model, with refusal or quarantine.

Level by level (the four lists; customers and products; cards and variants;
orders, designs and interests; order lines and custom lines) every table is
judged against its *accepted* parents and staged as a Parquet table. Staging
cuts the lineage between levels, so each level reads its parents' accepted
keys from storage instead of re-running the levels below. Nothing reaches a
target table until every table is staged.
"""

from __future__ import annotations

import logging
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cobbler import model
from cobbler.operators.keys import duplicate_keys, parent_keys
from cobbler.operators.rules import arrived
from cobbler.operators.validate import judge
from cobbler.plans.store import COMPACT, ensure_table, qualified, with_stored_checks
from cobbler.session import reused_clustering
from cobbler.sources.conform import conform

log = logging.getLogger(__name__)

# Keys of a parent that is this much smaller than its child go to all tasks, instead of the child's rows being shuffled.
FEW_KEYS, CHILD_ROWS_PER_KEY = 2_000_000, 100


class LoadRefused(RuntimeError):
    """A strict load found bad rows; the message names rules and counts only."""


@dataclass
class LoadResult:
    """``failures`` names the broken rules: table, rule and how many rows break it."""

    summary: DataFrame
    refused: bool
    failures: list[tuple[str, str, int]]
    db: str


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _stored(spark: SparkSession, db: str, name: str) -> DataFrame | None:
    if not spark.catalog.tableExists(f"{db}.{name}"):
        return None
    spark.catalog.refreshTable(f"{db}.{name}")
    return spark.table(qualified(db, name))


def stage_model(spark: SparkSession, raw: dict[str, DataFrame], db: str, as_of=None,
                run_id: str | None = None, incremental: bool = False, updates: bool = False,
                clocks: dict[str, Column] | None = None) -> dict[str, str]:
    """Judge every model table, parents first, into staging tables of ``db``.

    Each staged table holds the conformed rows with ``violations`` (foreign
    keys against any parent row) and ``load_violations`` (foreign keys against
    accepted parent rows only). With ``incremental`` the model tables already
    stored in ``db`` count too: a new row's key must be new to its stored
    table (unless ``updates`` lets it stand for the stored row), and stored rows are accepted parents. Checks attached to a stored
    table bind its new rows. ``clocks`` names tables that are judged as of a time of each row instead of ``as_of``. ``raw`` holds the feeds by name, or a table's rows under
    the name of the table. Returns model table name -> staged table name.
    """
    run_id = run_id or uuid.uuid4().hex[:12]
    staged: dict[str, str] = {}
    sizes: dict[str, int] = {}

    def stage_one(name: str) -> str:
        t = with_stored_checks(spark, db, model.table(name))
        conformed = conform(raw[name] if name in raw else raw[t.source], t, keep=("received_at",), with_raw=True)
        sizes[name] = conformed.count()
        parents, clustered = {}, False
        for fk in t.foreign_keys:
            p = spark.table(qualified(db, staged[fk.parent]))
            keys = parent_keys(p, fk, accepted=F.size("load_violations") == 0)
            held = _stored(spark, db, fk.parent) if incremental else None
            if held is not None:
                keys = (keys.unionByName(parent_keys(held, fk))
                        .groupBy(*[c for c in keys.columns if c != "ok"]).agg(F.bool_or("ok").alias("ok")))
            n_keys = sizes[fk.parent] + (held.count() if held is not None else 0)
            few = n_keys <= min(FEW_KEYS, sizes[name] // CHILD_ROWS_PER_KEY) and not any(t.col(c).is_text for c in fk.columns)
            parents[fk.name] = F.broadcast(keys) if few else keys
            clustered = clustered or not few and set(fk.columns) <= set(t.key)
        stored_keys = _stored(spark, db, name) if incremental and not updates else None
        stage = _stage_name(run_id, name)
        repeated = None  # rows that a foreign key clusters by their primary key are counted where they are
        if not clustered:
            held_keys = qualified(db, _stage_name(run_id, name) + "_keys")
            duplicate_keys(conformed, t).write.format("parquet").saveAsTable(held_keys)  # its size decides how the rows are joined to it
            repeated = spark.table(held_keys)
        judged = judge(conformed, t, (clocks or {}).get(name, as_of), parents, stored_keys=stored_keys, keep_raw=True, duplicates=repeated)
        judged.write.format("parquet").options(**COMPACT).saveAsTable(qualified(db, stage))
        return stage

    with reused_clustering(spark):
        for level in model.levels():
            staged.update(zip(level, each(stage_one, level)))
    return staged


def _stage_name(run_id: str, name: str) -> str:
    return f"stage_{run_id}_{name}"


def each(fn, names: list[str]) -> list:
    """Run ``fn`` for every name as concurrent Spark jobs; the tables of one level are independent."""
    with ThreadPoolExecutor(max_workers=len(names)) as pool:
        return list(pool.map(fn, names))


def drop_staged(spark: SparkSession, db: str, run_id: str) -> None:
    """Drop what a run staged, also where it failed halfway."""
    for name in model.TABLES:
        for stage in (_stage_name(run_id, name), _stage_name(run_id, name) + "_keys"):
            spark.sql(f"DROP TABLE IF EXISTS {qualified(db, stage)}")


def rule_counts(spark: SparkSession, db: str, staged: dict[str, str], column: str = "load_violations") -> DataFrame:
    """Rows per table and broken rule in the staged model (names and counts, no values)."""
    return _union([
        spark.table(qualified(db, s)).select(F.lit(n).alias("table_name"), F.explode(column).alias("rule"))
        .groupBy("table_name", "rule").agg(F.count(F.lit(1)).alias("n_rows"))
        for n, s in staged.items()
    ])


def _rejected(staged: DataFrame, name: str) -> DataFrame:
    """Rejected rows as JSON of the values that arrived, so that unreadable ones can be repaired."""
    return staged.where(F.size("load_violations") > 0).select(
        F.lit(name).alias("table_name"), arrived(staged, model.table(name)).alias("record"),
        F.col("load_violations").alias("violations"))


def broken_rules(spark: SparkSession, db: str, staged: dict[str, str]) -> list[tuple[str, str, int]]:
    """Table, rule and how many staged rows break it."""
    return [(r.table_name, r.rule, r.n_rows) for r in rule_counts(spark, db, staged).orderBy("table_name", "rule").collect()]


def quarantine_rejected(spark: SparkSession, db: str, staged: dict[str, str], quarantine: str = "quarantine") -> None:
    """Add the rejected rows of all staged tables to the quarantine."""
    _union([_rejected(spark.table(qualified(db, s)), n) for n, s in staged.items()]).write.format(
        "parquet").options(**COMPACT).mode("append").saveAsTable(qualified(db, quarantine))


def load_all(spark: SparkSession, raw: dict[str, DataFrame], db: str, as_of=None,
             on_error: str = "quarantine", raise_on_refusal: bool = False,
             incremental: bool = False, quarantine: str = "quarantine", clocks: dict[str, Column] | None = None) -> LoadResult:
    """Load all raw feeds into the 13 model tables of ``db``, parents first.

    A row is accepted when it breaks no rule and each of its foreign keys
    finds an accepted parent, so children of rejected rows are rejected too.
    ``on_error="quarantine"`` writes accepted rows to the model tables and
    rejected ones, with table name and labels, to the table ``quarantine``;
    ``"fail"`` writes all tables only if no row is rejected and otherwise
    writes nothing. The summary has ``table_name, accepted, rejected``.
    ``incremental=True`` loads a later delivery into tables that already hold
    rows: keys must be new to them and their rows serve as accepted parents.
    ``clocks`` is as for ``stage_model``.
    """
    if on_error not in ("fail", "quarantine"):
        raise ValueError("on_error must be 'fail' or 'quarantine'")
    if not incremental:
        held = [n for n in model.TABLES if (t := _stored(spark, db, n)) is not None and not t.isEmpty()]
        if held:
            raise ValueError(f"{db} already holds rows in {held}; load into empty tables or use incremental=True")
    run_id = uuid.uuid4().hex[:12]
    try:
        staged = stage_model(spark, raw, db, as_of, run_id, incremental, clocks=clocks)
        return _write_staged(spark, staged, db, on_error, raise_on_refusal, quarantine)
    finally:
        drop_staged(spark, db, run_id)


def _write_staged(spark: SparkSession, staged: dict[str, str], db: str, on_error: str, raise_on_refusal: bool,
                  quarantine: str) -> LoadResult:
    summary = _union([
        spark.table(qualified(db, s)).agg(
            F.count_if(F.size("load_violations") == 0).alias("accepted"),
            F.count_if(F.size("load_violations") > 0).alias("rejected"))
        .select(F.lit(n).alias("table_name"), "accepted", "rejected")
        for n, s in staged.items()
    ])
    report = spark.createDataFrame(summary.collect(), summary.schema)  # one row per model table
    n_rejected = report.agg(F.sum("rejected")).first()[0] or 0
    failures: list[tuple[str, str, int]] = []
    refused = on_error == "fail" and n_rejected > 0
    if n_rejected:
        failures = broken_rules(spark, db, staged)
        log.warning("load %s: %d rejected rows; %s", "refused" if refused else "quarantined", n_rejected,
                    "; ".join(f"{t}.{r}={n}" for t, r, n in failures))
    if not refused:
        def write_one(name: str) -> None:
            t = model.table(name)
            ensure_table(spark, t, db)
            (spark.table(qualified(db, staged[name])).where(F.size("load_violations") == 0)
             .select(*t.names).write.insertInto(qualified(db, name)))

        for level in model.levels():
            each(write_one, level)
        if n_rejected:
            quarantine_rejected(spark, db, staged, quarantine)
    accepted = F.lit(0).cast("bigint") if refused else F.col("accepted")
    summary = report.select("table_name", accepted.alias("accepted"), "rejected")
    if refused and raise_on_refusal:
        raise LoadRefused(f"load refused: {n_rejected} rows break rules: "
                          + ", ".join(f"{t}.{r}={n}" for t, r, n in failures))
    return LoadResult(summary, refused, failures, db)


def cascade_counts(spark: SparkSession, raw: dict[str, DataFrame], db: str, as_of=None) -> DataFrame:
    """Rows that break no rule of their own but reference only rejected parents.

    One row per child table and foreign key (all 14): rows whose own labels
    are empty, whose key finds some parent row but no accepted one.
    """
    run_id = uuid.uuid4().hex[:12]
    try:
        staged = stage_model(spark, raw, db, as_of, run_id)
        parts = []
        for fk in model.FOREIGN_KEYS.values():
            s = spark.table(qualified(db, staged[fk.child]))
            parts.append(s.agg(F.count_if((F.size("violations") == 0)
                                          & F.array_contains("load_violations", fk.name)).alias("n_rows"))
                         .select(F.lit(fk.child).alias("table_name"), F.lit(fk.name).alias("fk"), "n_rows"))
        counts = _union(parts)
        return spark.createDataFrame(counts.collect(), counts.schema)  # one row per foreign key
    finally:
        drop_staged(spark, db, run_id)


def stored_values(spark: SparkSession, db: str) -> DataFrame:
    """Per column of the stored model: the rows of its table and how many hold a value there."""
    parts = []
    for name, t in model.TABLES.items():
        spark.catalog.refreshTable(f"{db}.{name}")
        counts = spark.table(qualified(db, name)).agg(F.count("*").alias("n_rows"), *[F.count(c).alias(f"n_{c}") for c in t.names])
        parts.append(counts.select(F.lit(name).alias("table_name"), "n_rows", F.explode(F.map_from_arrays(
            F.array(*[F.lit(c) for c in t.names]), F.array(*[F.col(f"n_{c}") for c in t.names]))).alias("column_name", "n_values")))
    return _union(parts).select("table_name", "column_name", "n_rows", "n_values")
