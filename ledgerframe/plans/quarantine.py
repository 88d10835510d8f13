"""Migration of a dirty export: rows that would make it fail are set aside, the rest migrates."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.functions import try_hex_to_binary
from ledgerframe.plans import migrate
from ledgerframe.plans.audits import repeated_block_links, repeated_values, unique_keys, value_checks
from ledgerframe.sources import tables as store
from ledgerframe.sources.legacy import read_legacy_tables
from ledgerframe.sources.schemas import LEGACY_TABLES

#: Folder, beside the target tables, that holds the rows set aside.
QUARANTINE = "_quarantine"
#: Legacy table that each target table is made from; the others are made from none.
MADE_FROM = {
    "vars": "vars",
    "blocks": "blocks",
    "subnetworks": "transactions",
    "blocks_transactions": "transactions",
    "transactions_acceptances": "transactions",
    "transactions": "transactions",
    "transactions_inputs": "transactions_inputs",
    "transactions_outputs": "transactions_outputs",
    "addresses_transactions": "tx_id_address_mapping",
}


def _reason(column: str, reason: str) -> Column:
    return F.struct(F.lit(column).alias("column_name"), F.lit(reason).alias("reason"))


def repeated_groups(df: DataFrame, table: str) -> dict[str, tuple[dict[str, Column], DataFrame]]:
    """For each key that may not repeat: its parts by name, and the values of these that do repeat.

    The values are written out.  There are few of them, so that Spark can look them up
    without shuffling the table.
    """
    found = {column: (keys, repeated_values(df, keys)) for column, keys in unique_keys(table).items()}
    if table == "transactions":
        found["block_hash"] = [try_hex_to_binary("transaction_id")], repeated_block_links(df)
    groups = {}
    for number, (column, (keys, values)) in enumerate(found.items()):
        names = [f"_g{number}_{i}" for i in range(len(keys))]
        groups[column] = dict(zip(names, keys, strict=True)), store.written(values.toDF(*names), "repeated-keys")
    return groups


def without_faults(df: DataFrame, table: str, groups: dict[str, tuple[dict[str, Column], DataFrame]]) -> DataFrame:
    """Rows that the migration accepts.

    Single rows are checked first: Spark may evaluate a conversion, which fails for a bad
    value, before a join but not before an earlier filter.
    """
    _, checks = value_checks(table)
    rows = df.where(reduce(lambda a, b: a & b, [~F.coalesce(bad, F.lit(False)) for _, _, bad, _ in checks]))
    for keys, values in groups.values():
        rows = rows.withColumns(keys).join(values, list(keys), "left_anti")
    return rows.select(*df.columns)


def with_faults(df: DataFrame, table: str, groups: dict[str, tuple[dict[str, Column], DataFrame]]) -> DataFrame:
    """The other rows, with all ``reasons``; every row that shares a forbidden repeated key is among them."""
    _, checks = value_checks(table)
    found = [F.when(F.coalesce(bad, F.lit(False)), _reason(column, reason)) for column, reason, bad, _ in checks]
    marked = df
    for number, (column, (keys, values)) in enumerate(groups.items()):
        marked = marked.withColumns(keys).join(values.withColumn(f"_repeated{number}", F.lit(True)), list(keys), "left")
        found.append(F.when(F.col(f"_repeated{number}"), _reason(column, "duplicate_key")))
    return marked.select(*df.columns, F.filter(F.array(*found), lambda x: x.isNotNull()).alias("reasons")).where(F.size("reasons") > 0)


def migrate_with_quarantine(spark: SparkSession, legacy: dict[str, DataFrame], location: str) -> DataFrame:
    """Migrate what can be migrated, and write the rest to ``<location>/_quarantine/<run id>/<table>``.

    Rows set aside keep all their columns and gain ``table_name`` and ``reasons``.
    Returns ``table_name, row_count, quarantined_rows`` for each target table; the last
    counts the rows set aside from the legacy table that it is made from.  An already
    stamped ``vars`` fails the job.
    """
    run_id, clean, aside = store.new_run_id(), {}, {}
    for table in LEGACY_TABLES:
        groups = repeated_groups(legacy[table], table)
        clean[table] = without_faults(legacy[table], table, groups)
        path = f"{location.rstrip('/')}/{QUARANTINE}/{run_id}/{table}"
        store.write_table(with_faults(legacy[table], table, groups).withColumn("table_name", F.lit(table)), path)
        aside[table] = spark.read.parquet(path).count()
    counts = migrate.migrate_tables(spark, clean, location, run_id)
    rows = [(target, aside[table]) for target, table in MADE_FROM.items()]
    quarantined = spark.createDataFrame(rows, "table_name string, quarantined_rows bigint")
    return counts.join(F.broadcast(quarantined), "table_name", "left").fillna(0, ["quarantined_rows"])


def migrate_with_quarantine_job(spark: SparkSession, legacy_dir: str) -> DataFrame:
    return migrate_with_quarantine(spark, read_legacy_tables(spark, legacy_dir), store.fresh_location(spark, "quarantine"))
