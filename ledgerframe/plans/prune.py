"""Shrink a migrated ledger: old transactions without unspent coins move to an archive.

Balances stay as they are.  To keep them, an archived transaction takes the outputs that it
spent with it: without their spender, these would look unspent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.errors import MigrationError
from ledgerframe.operators.checks import require_empty
from ledgerframe.plans import migrate
from ledgerframe.plans.export import MigratedLedger
from ledgerframe.plans.ledger import spent_outpoints, unspent_outputs
from ledgerframe.sources import tables as store
from ledgerframe.sources.legacy import read_legacy_table
from ledgerframe.sources.schemas import TARGET, TARGET_TABLES

#: Tables whose rows go with their transaction.
OF_TRANSACTIONS = ("transactions", "transactions_acceptances", "blocks_transactions", "transactions_inputs", "addresses_transactions")


def unspent_coins(accepted: DataFrame, inputs: DataFrame, outputs: DataFrame) -> DataFrame:
    """Keys of the unspent outputs, each with a digest of its amount and address."""
    digest = F.xxhash64("amount", "script_public_key_address").alias("coin")
    return unspent_outputs(accepted, inputs, outputs.select("transaction_id", "index", digest))


def keys_to_archive(ledger: MigratedLedger, unspent: DataFrame, before: int) -> dict[str, DataFrame]:
    """For each table that shrinks, the keys of the rows that go; ``before`` is in epoch ms.

    Outputs go by transaction: all of them, or those in ``indexes``.
    """
    old = ledger.target("transactions").where(F.col("block_time") < before).select("transaction_id")
    done = store.written(old.join(unspent, "transaction_id", "left_anti"), "old-transactions")
    spent = spent_outpoints(ledger.migrated_inputs, done.join(ledger.accepted_ids, "transaction_id", "left_semi"))
    links = ledger.bridge.select("transaction_id", "block_hash").unionByName(ledger.acceptances.select("transaction_id", "block_hash"))
    in_use = links.join(done, "transaction_id", "left_anti").select(F.col("block_hash").alias("hash"))
    blocks = ledger.block_times.where(F.col("timestamp") < before).select("hash").join(in_use, "hash", "left_anti")
    parts = done.withColumn("index", F.lit(None).cast("smallint")).unionByName(spent)
    outputs = parts.groupBy("transaction_id").agg(F.max(F.col("index").isNull()).alias("all"), F.collect_set("index").alias("indexes"))
    return {t: done for t in OF_TRANSACTIONS} | {"transactions_outputs": store.written(outputs, "old-outputs"), "blocks": store.written(blocks, "old-blocks")}


def prune_old_history(spark: SparkSession, location: str, archive: str, before: int) -> DataFrame:
    """Move history from before a time (epoch ms) out of the published tables at ``location``.

    A transaction goes if its block_time is earlier and none of its outputs is unspent; a
    block goes if it is earlier and no remaining transaction names it.  Rows without a time
    stay.  The archived rows are written unchanged to ``<archive>/<table>/<run>``.  All
    smaller tables are published together, once the unspent outputs have proved to be the same.
    Returns ``table_name, rows_before, rows_archived, row_count`` for each target table.
    """
    current = store.published(spark, location)
    if "vars" not in current:
        raise MigrationError(f"no finished migration at {location}")
    ledger, run_id = MigratedLedger(spark, location), store.new_run_id()
    unspent = store.written(unspent_coins(ledger.accepted_ids, ledger.migrated_inputs, ledger.migrated_outputs), "unspent")

    def split(table: str, gone: DataFrame, _: dict) -> tuple[str, int]:
        key = gone.columns[0]
        goes = F.col("all") | F.array_contains("indexes", F.col("index")) if "indexes" in gone.columns else F.lit(True)
        # each row meets its key once; both writes take it from the cache
        rows = ledger.target(table).join(gone.withColumn("_gone", F.lit(True)), key, "left").withColumn("_gone", F.col("_gone").isNotNull() & goes)
        rows = rows.select(*TARGET[table].columns, "_gone").persist()
        path = store.load_table(rows.where(~F.col("_gone")), TARGET[table], store.staged_path(location, table, run_id))
        aside = store.load_table(rows.where("_gone"), TARGET[table], store.staged_path(archive, table, run_id))
        rows.unpersist()
        kept, archived = (spark.read.schema(TARGET[table].schema).parquet(p).count() for p in (path, aside))
        if kept + archived != current[table][1]:
            raise MigrationError(f"{table}: {kept} rows kept and {archived} archived of {current[table][1]}")
        return path, kept

    staged = migrate.stage_concurrently(keys_to_archive(ledger, unspent, before), split)
    left = {t: spark.read.schema(TARGET[t].schema).parquet(path) for t, (path, _) in staged.items()}
    still = unspent_coins(left["transactions_acceptances"].select("transaction_id"), left["transactions_inputs"], left["transactions_outputs"])
    both = unspent.withColumn("_n", F.lit(1)).unionByName(still.withColumn("_n", F.lit(-1)))
    require_empty(both.groupBy(*unspent.columns).agg(F.sum("_n").alias("_n")).where("_n != 0"), "pruning would change the unspent outputs")

    store.publish(spark, location, [(t, path, kept) for t, (path, kept) in staged.items()], run_id)
    counts = [(t, current[t][1], staged.get(t, current[t])[1]) for t in TARGET_TABLES]
    rows = [(t, old, old - kept, kept) for t, old, kept in counts]
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_archived bigint, row_count bigint")


def prune_old_history_job(spark: SparkSession, legacy_dir: str, before: int | None = None) -> DataFrame:
    """Migrate the export, then archive what is older than ``before``, by default the median block time."""
    if before is None:
        before = read_legacy_table(spark, legacy_dir, "transactions").agg(F.percentile_approx("block_time", 0.5)).first()[0] or 0
    location = store.fresh_location(spark, "pruned")
    migrate.migrate_all(spark, legacy_dir, location)
    return prune_old_history(spark, location, store.fresh_location(spark, "archive"), before)
