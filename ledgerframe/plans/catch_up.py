"""Bring a migrated target up to date with what the legacy writer has added since.

The first migration runs while the writer goes on.  The writer then stops only for the
time that it takes to find and convert the new rows.  Tables that only grow gain a
folder with their new rows; the old folders stay part of them.  A transaction's accepting
block can change, so that narrow table is written anew.  All tables are published together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.errors import MigrationError
from ledgerframe.operators.checks import require_empty
from ledgerframe.operators.reshape import assign_surrogate_ids, dedupe_first
from ledgerframe.plans import migrate
from ledgerframe.plans.audits import preflight_migration_check
from ledgerframe.sources import tables as store
from ledgerframe.sources.schemas import TARGET, TARGET_TABLES

#: Tables that gain rows; ``vars`` and the acceptances are written anew, and the others stay as they are.
GROWING = (
    "blocks", "subnetworks", "blocks_transactions", "transactions", "transactions_inputs", "transactions_outputs", "addresses_transactions",
)


def new_rows(rows: DataFrame, target: DataFrame, keys: list[str]) -> DataFrame:
    """Converted rows whose key the target lacks.

    Only keys are shuffled to find these.  The new keys are written out first, so that
    Spark can broadcast them to the wide rows if they are few.
    """
    unseen = rows.select(*keys).join(target.select(*keys), keys, "left_anti").distinct()
    return rows.join(store.written(unseen, "new-keys"), keys, "left_semi").select(*rows.columns)


def new_subnetworks(transactions: DataFrame, current: DataFrame) -> DataFrame:
    """Texts that the dictionary lacks, numbered on from its highest id in code-point order."""
    texts = transactions.select("subnetwork_id").distinct().join(current, "subnetwork_id", "left_anti")
    highest = current.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    return assign_surrogate_ids(texts, "subnetwork_id", "id").select((F.col("id") + F.lit(highest)).cast("int").alias("id"), "subnetwork_id")


def catch_up_migration(spark: SparkSession, legacy: dict[str, DataFrame], location: str) -> DataFrame:
    """Add to the published tables at ``location`` what the legacy tables hold beyond them.

    The result equals a full migration, except that subnetworks keep their ids.  Rows
    may only have been added since, or have got another accepting block.  A row that a full
    migration would reject fails the job, and the target stays as it was.  Returns
    ``table_name, rows_before, rows_added, row_count`` for each target table.
    """
    before, folders = store.published(spark, location), store.published_folders(spark, location)
    if "vars" not in before:
        raise MigrationError(f"no finished migration at {location}")
    require_empty(preflight_migration_check(legacy), "the legacy tables hold a row that cannot be migrated")
    current = {t: store.read_published(spark, location, TARGET[t]) for t in GROWING}
    tx = legacy["transactions"]

    def unseen(df: DataFrame, table: str) -> DataFrame:
        return df.join(current[table].select(*TARGET[table].key), list(TARGET[table].key), "left_anti")

    def transactions(staged: dict) -> DataFrame:
        dictionary = current["subnetworks"].unionByName(spark.read.schema(TARGET["subnetworks"].schema).parquet(staged["subnetworks"][0]))
        return new_rows(migrate.migrate_transactions(tx, dictionary, check_keys=False), current["transactions"], ["transaction_id"])

    def dedupe_new(table: str):
        return lambda rows, keys, order_by: dedupe_first(new_rows(rows, current[table], keys), keys, order_by)

    builders = {
        "blocks": lambda s: new_rows(migrate.migrate_blocks(legacy["blocks"], check_keys=False), current["blocks"], ["hash"]),
        "subnetworks": lambda s: new_subnetworks(tx, current["subnetworks"]),
        "blocks_transactions": lambda s: unseen(migrate.build_blocks_transactions(tx, check_keys=False), "blocks_transactions"),
        "transactions_acceptances": lambda s: migrate.build_acceptances(tx, check_keys=False),
        "transactions": transactions,
        "transactions_inputs": lambda s: migrate.migrate_inputs(legacy["transactions_inputs"], dedupe_new("transactions_inputs")),
        "transactions_outputs": lambda s: migrate.migrate_outputs(legacy["transactions_outputs"], dedupe_new("transactions_outputs")),
        "addresses_transactions": lambda s: unseen(migrate.migrate_address_map(legacy["tx_id_address_mapping"], check_keys=False), "addresses_transactions"),
        "vars": lambda s: migrate.stamp_schema_version(legacy["vars"]),
    }
    run_id = store.new_run_id()
    staged = migrate.stage_concurrently(builders, lambda table, build, done: migrate.stage_and_validate(spark, location, table, build(done), run_id))

    entries, earlier, rows = [], {}, []
    for table in TARGET_TABLES:
        old = before[table][1]
        path, count = staged.get(table, before[table][:2])
        earlier[table] = folders[table] if table in GROWING else [] if table in staged else folders[table][:-1]
        count += old if table in GROWING else 0
        entries.append((table, path, count))
        rows.append((table, old, count - old, count))
    store.publish(spark, location, entries, run_id, earlier)
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_added bigint, row_count bigint")
