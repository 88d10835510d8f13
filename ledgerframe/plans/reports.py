"""Ledger reports from the version-1 tables alone, for the time after the legacy tables are gone."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.plans import ledger, migrate, stats
from ledgerframe.plans.export import LegacyExport, MigratedLedger
from ledgerframe.sources import tables as store

Source = LegacyExport | MigratedLedger


def utxo_set(x: Source) -> DataFrame:
    return ledger.utxo_set(x.accepted_ids, x.migrated_inputs, x.migrated_outputs)


#: Each report from a source of either kind, and the column that its summary adds up.
REPORTS: dict[str, tuple[Callable[[Source], DataFrame], str]] = {
    "utxo_set": (utxo_set, "amount"),
    "address_balances": (lambda x: ledger.address_balances(utxo_set(x)), "balance"),
    "address_received_spent": (lambda x: ledger.address_received_spent(x.accepted_ids, x.migrated_inputs, x.migrated_outputs), "spent"),
    "transaction_fees": (lambda x: ledger.transaction_fees(x.migrated_inputs, x.migrated_outputs), "fee"),
    "output_lifetimes": (lambda x: ledger.output_lifetimes(x.transaction_times, x.migrated_inputs, x.migrated_outputs), "lifetime_ms"),
    "double_spends": (lambda x: ledger.double_spends(x.migrated_inputs, x.accepted_ids), "accepted_spenders"),
    "block_summary": (lambda x: ledger.block_summary(x.block_hashes, x.transaction_masses, x.bridge, x.migrated_outputs), "output_value"),
    "daily_transaction_stats": (lambda x: stats.daily_transaction_stats(x.transaction_times, x.migrated_outputs, x.address_map), "output_value"),
    "address_first_last_seen": (lambda x: stats.address_tx_counts(x.address_map), "tx_count"),
}
#: Reports that are written at the same time.
REPORT_THREADS = 3


def write_reports(spark: SparkSession, location: str, out: str) -> DataFrame:
    """Write every report on the published tables at ``location`` to ``<out>/<report>``.

    Returns ``report, row_count, total``: the number of rows written and the sum of
    the report's main column, null when no row has a value.
    """
    source, out = MigratedLedger(spark, location), out.rstrip("/")
    coins = spark.read.parquet(store.write_table(utxo_set(source), f"{out}/utxo_set"))

    def write(item: tuple[str, tuple[Callable[[Source], DataFrame], str]]) -> DataFrame:
        name, (build, column) = item
        path = f"{out}/{name}"
        if name != "utxo_set":
            # balances add up the coins that are written already
            store.write_table(ledger.address_balances(coins) if name == "address_balances" else build(source), path)
        total = F.sum(F.col(column).cast("decimal(38,0)")).cast("decimal(38,0)").alias("total")
        return spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count"), total).select(F.lit(name).alias("report"), "row_count", "total")

    with ThreadPoolExecutor(REPORT_THREADS) as pool:
        summaries = list(pool.map(write, REPORTS.items()))
    found = summaries[0]
    for summary in summaries[1:]:
        found = found.unionByName(summary)
    return found


def reports_on_migrated_tables_job(spark: SparkSession, legacy_dir: str) -> DataFrame:
    """Migrate the export, then write all reports from the migrated tables."""
    location = store.fresh_location(spark, "migration")
    migrate.migrate_all(spark, legacy_dir, location)
    return write_reports(spark, location, store.fresh_location(spark, "reports"))
