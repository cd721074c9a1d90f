"""Loading jobs: whole-model loads into a fresh database, and the loaded model.

Each job creates its own database in the session's warehouse, so target
tables start empty and runs never see each other's rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobbler import model
from cobbler.functions.text import as_of_literal
from cobbler.model import DEFAULT_AS_OF
from cobbler.operators.validate import validate
from cobbler.plans.load import cascade_counts, load_all
from cobbler.plans.purge import delete_with_dependants, dormant_customers
from cobbler.plans.recover import recover_quarantined
from cobbler.plans.store import COMPACT, add_constraints, drop_tables, new_database, qualified
from cobbler.plans.upsert import replace_cards, upsert_all
from cobbler.sources import conform, read_all
from cobbler.sources.raw import RAW_SCHEMAS, raw_schema, read_delivery
from cobbler.sources.repair import repair_feeds, repaired_rows

_LOADED: dict[tuple[str, str, str], str] = {}


def load_all_quarantine(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Load every raw feed, writing valid rows and quarantining the rest; per-table counts."""
    return load_all(spark, read_all(spark, root), new_database(spark, "load"), as_of, "quarantine").summary


def load_all_strict(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Load every raw feed only if no row is rejected; otherwise write nothing."""
    return load_all(spark, read_all(spark, root), new_database(spark, "strict"), as_of, "fail").summary


def cascade_rejects(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Rows valid on their own but rejected because their parents were, per foreign key."""
    return cascade_counts(spark, read_all(spark, root), new_database(spark, "cascade"), as_of)


def load_next_day(spark: SparkSession, root: str, as_of: str = "2024-07-02 00:00:00") -> DataFrame:
    """Load the next delivery of every feed on top of a loaded model.

    New rows must not reuse a stored key and may reference stored rows. Per table: the delivered
    rows accepted and rejected, and the rows stored afterwards.
    """
    db = new_database(spark, "daily")
    load_all(spark, read_all(spark, root), db, DEFAULT_AS_OF, "quarantine")
    summary = load_all(spark, read_delivery(spark, root), db, as_of, "quarantine", incremental=True).summary
    stored = []
    for name in model.TABLES:
        spark.catalog.refreshTable(f"{db}.{name}")
        stored.append(spark.table(qualified(db, name)).agg(F.count(F.lit(1)).alias("n_stored"))
                      .select(F.lit(name).alias("table_name"), "n_stored"))
    return summary.join(reduce(DataFrame.unionByName, stored), "table_name")


def drop_model_tables(spark: SparkSession, root: str, names: tuple[str, ...] = model.DROP_ORDER) -> DataFrame:
    """Load the model, then drop ``names`` children first; one row per dropped table."""
    db = new_database(spark, "dropped")
    load_all(spark, read_all(spark, root), db, DEFAULT_AS_OF, "quarantine")
    return drop_tables(spark, names, db)


def loaded_database(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> str:
    """The database holding a quarantine load of ``root`` at ``as_of``.

    The load runs once per session, feed folder and clock; later calls reuse
    the stored tables.
    """
    key = (spark.sparkContext.applicationId, root, str(as_of))
    db = _LOADED.get(key)
    if db is None or not spark.catalog.databaseExists(db):
        db = new_database(spark, "model")
        load_all(spark, read_all(spark, root), db, as_of, "quarantine")
        _LOADED[key] = db
    return db


def loaded_model(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """The 13 model tables as a quarantine load of ``root`` writes them."""
    db = loaded_database(spark, root, as_of)
    return {name: spark.table(qualified(db, name)) for name in model.TABLES}


def quarantine_summary(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per table and broken rule, the rows a quarantine load of ``root`` rejected.

    Read back from the stored quarantine table; a row breaking several rules
    counts under each. This is the repair queue of the data team.
    """
    db = loaded_database(spark, root, as_of)
    spark.catalog.refreshTable(f"{db}.quarantine")
    q = spark.table(qualified(db, "quarantine"))
    return (q.select("table_name", F.explode("violations").alias("rule"))
            .groupBy("table_name", "rule").agg(F.count(F.lit(1)).alias("n_rows")))


NEXT_DAY = "2024-07-02 00:00:00"


def copied_model(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, quarantine: bool = True) -> str:
    """A new database with its own copy of the loaded model, and of its quarantine if the job uses that, for jobs that change them."""
    source, db = loaded_database(spark, root, as_of), new_database(spark, "copy")
    for name in (*model.TABLES, *["quarantine"] * quarantine):
        if spark.catalog.tableExists(f"{source}.{name}"):
            spark.table(qualified(source, name)).write.format("parquet").options(**COMPACT).saveAsTable(qualified(db, name))
    return db


def stored_delivery(spark: SparkSession, root: str, db: str, name: str = "next_delivery") -> dict[str, DataFrame]:
    """The feeds of a delivery, written once by feed, so that each later scan reads only its own rows."""
    rows = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    rows.where(F.col("feed").isin(*RAW_SCHEMAS)).write.format("parquet").options(**COMPACT).partitionBy("feed").saveAsTable(qualified(db, name))
    table = spark.table(qualified(db, name))
    return {feed: table.where(F.col("feed") == feed).select(*raw_schema(feed).fieldNames()) for feed in RAW_SCHEMAS}


def enforce_added_rules(spark: SparkSession, root: str, as_of: str = NEXT_DAY) -> DataFrame:
    """Attach the shop's own checks to the stored model, then load the next delivery under them.

    Per check: the stored rows that break it, whether it was attached, and the delivered rows it kept out.
    """
    db = copied_model(spark, root)
    added = add_constraints(spark, db, model.SHOP_CHECKS).withColumnRenamed("n_violations", "n_stored_violations")
    loaded = load_all(spark, stored_delivery(spark, root, db), db, as_of, "quarantine", incremental=True)
    rejected = spark.createDataFrame([(rule, n) for _, rule, n in loaded.failures], "constraint_name string, n_rejected bigint")
    return added.join(rejected, "constraint_name", "left").select(
        "constraint_name", "table_name", "n_stored_violations", "added", F.coalesce("n_rejected", F.lit(0)).alias("n_rejected"))


def recover_quarantined_rows(spark: SparkSession, root: str, as_of: str = NEXT_DAY) -> DataFrame:
    """Load the next delivery, then retry all rows rejected so far; per table, how many got in and how many stay."""
    db = copied_model(spark, root)
    load_all(spark, stored_delivery(spark, root, db), db, NEXT_DAY, "quarantine", incremental=True)
    return recover_quarantined(spark, db, as_of)


def purge_dormant_customers(spark: SparkSession, root: str, since: str = "2024-01-01") -> DataFrame:
    """Delete the customers who paid no order since a day, and all that depends on them; rows deleted and kept per table."""
    db = copied_model(spark, root, quarantine=False)
    tables = {name: spark.table(qualified(db, name)) for name in model.TABLES}
    return delete_with_dependants(spark, db, "customers", dormant_customers(tables, since))


def upsert_next_day(spark: SparkSession, root: str, as_of: str = NEXT_DAY) -> DataFrame:
    """Apply the next delivery as changes to the stored model: new rows, updated ones and their history; counts per table."""
    db = copied_model(spark, root)
    return upsert_all(spark, stored_delivery(spark, root, db), db, as_of).summary


def replace_customer_cards(spark: SparkSession, root: str, as_of: str = NEXT_DAY) -> DataFrame:
    """Take the delivered cards as the new card lists of their customers, each applied as a whole or refused."""
    db = copied_model(spark, root, quarantine=False)
    cards = conform(stored_delivery(spark, root, db)["credit_cards"], "credit_cards", with_raw=True)
    return replace_cards(spark, db, validate(cards, "credit_cards", {"customers": spark.table(qualified(db, "customers"))}, as_of))


def _with_gains(spark: SparkSession, root: str, summary: DataFrame, as_of: str) -> DataFrame:
    """Add how many more rows of each table a load accepted than a plain one does."""
    plain = [(name, rows.count()) for name, rows in loaded_model(spark, root, as_of).items()]
    return summary.join(spark.createDataFrame(plain, "table_name string, n bigint"), "table_name").withColumn(
        "gained", F.col("accepted") - F.col("n")).drop("n")


def backfill_history(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Load past orders with each card judged as of the first order that named it, not as of now."""
    raw, now = read_all(spark, root), as_of_literal(as_of)
    card = F.lower(F.rtrim("card_number")).alias("card_key")
    first = raw["shop_orders"].groupBy(card).agg(F.min("received_at").alias("received_at"))
    cards = raw["credit_cards"]
    raw["credit_cards"] = cards.select("*", card).join(first, "card_key", "left").select(
        *cards.columns, F.coalesce(F.least("received_at", now), now).alias("received_at"))
    summary = load_all(spark, raw, new_database(spark, "backfill"), as_of, "quarantine", clocks={"credit_cards": F.col("received_at")}).summary
    return _with_gains(spark, root, summary, as_of)


def repair_feed_formats(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Mend card numbers, totals and birthdates written in other formats, then load the model; per table, what that gained."""
    raw = read_all(spark, root)
    summary = load_all(spark, repair_feeds(raw), new_database(spark, "repaired"), as_of, "quarantine").summary
    n_repaired = repaired_rows(raw)
    mended = spark.createDataFrame([(name, n_repaired.get(t.source, 0)) for name, t in model.TABLES.items()], "table_name string, n_repaired bigint")
    return _with_gains(spark, root, mended.join(summary, "table_name"), as_of)
