"""Incremental loads into already migrated tables, and label upserts.

A later batch of legacy rows is converted exactly like the full migration and
merged into the target without rewriting it:

* inputs and outputs skip keys the target already holds (first write wins), and
  the lowest id wins among new rows of one key;
* the address map accepts no collision at all;
* the label feed replaces each address's row by its newest label.

A target is a ``BatchTable``: the first load is batch 0 and every merge writes
its new rows as the next batch, in one Spark job, into a fresh attempt folder.
Readers only see attempts that Spark committed, so a merge that fails (a bad
value raises inside the job) or is interrupted during its commit leaves the
target as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.functions import strip_prefix
from ledgerframe.operators.checks import check_primary_key, require_empty, require_primary_key
from ledgerframe.plans import migrate
from ledgerframe.plans.export import LegacyExport
from ledgerframe.plans.stats import known_addresses
from ledgerframe.sources import tables as store
from ledgerframe.sources.schemas import ADDRESS_PREFIX_LENGTH, TARGET
from ledgerframe.sources.tables import BatchTable


def merge_keep_existing(target: BatchTable, table: str, new_rows: DataFrame) -> DataFrame:
    """Append, as the target's next batch, the rows whose key the target does not hold yet."""
    keys = list(TARGET[table].key)
    fresh = new_rows.join(target.read().select(*keys), keys, "left_anti")
    target.write(store.conform(fresh, TARGET[table]), target.next_batch_id())
    return target.read()


def append_rejecting_collisions(target: BatchTable, table: str, new_rows: DataFrame) -> DataFrame:
    """Append ``new_rows`` as the next batch; a key already present, repeated or NULL fails before writing."""
    keys = list(TARGET[table].key)
    batch = new_rows.checkpoint()
    require_primary_key(batch, keys, f"{table} batch")
    require_empty(batch.select(*keys).join(target.read().select(*keys), keys, "left_semi"), f"{table}: batch key already present")
    target.write(store.conform(batch, TARGET[table]), target.next_batch_id())
    return target.read()


def _initial(spark: SparkSession, location: str, table: str, df: DataFrame) -> BatchTable:
    target = BatchTable(spark, store.staged_path(location, table, store.new_run_id()), TARGET[table].schema)
    target.write(store.conform(df, TARGET[table]), 0)
    return target


def merge_inputs_batch(spark: SparkSession, inputs: DataFrame, cutoff_id: int, location: str) -> DataFrame:
    """Migrate inputs with ``id <= cutoff_id``, then merge the rest as a later batch."""
    target = _initial(spark, location, "transactions_inputs", migrate.migrate_inputs(inputs.where(F.col("id") <= cutoff_id)))
    later = migrate.migrate_inputs(inputs.where(F.col("id") > cutoff_id))
    return merge_keep_existing(target, "transactions_inputs", later)


def merge_outputs_batch(spark: SparkSession, outputs: DataFrame, cutoff_id: int, location: str) -> DataFrame:
    """Migrate outputs with ``id <= cutoff_id``, then merge the rest as a later batch."""
    target = _initial(spark, location, "transactions_outputs", migrate.migrate_outputs(outputs.where(F.col("id") <= cutoff_id)))
    later = migrate.migrate_outputs(outputs.where(F.col("id") > cutoff_id))
    return merge_keep_existing(target, "transactions_outputs", later)


def append_address_map_batch(spark: SparkSession, mapping: DataFrame, cutoff_id: int, location: str) -> DataFrame:
    """Migrate mapping rows with ``id <= cutoff_id``, then append the rest, rejecting collisions."""
    first = migrate.migrate_address_map(mapping.where(F.col("id") <= cutoff_id))
    target = _initial(spark, location, "addresses_transactions", first)
    later = migrate.migrate_address_map(mapping.where(F.col("id") > cutoff_id), check_keys=False)
    return append_rejecting_collisions(target, "addresses_transactions", later)


def upsert_addresses_known(spark: SparkSession, labels: DataFrame, location: str) -> DataFrame:
    """Apply a label feed to the published addresses_known at ``location``.

    For every address in the feed the newest label replaces the current row
    (a retracted newest label removes it); other addresses keep their rows.
    The result is staged, checked (unique address, non-null name) and
    published as a new version; applying the same feed again yields the same rows.
    """
    spec = TARGET["addresses_known"]
    current = (
        store.read_published(spark, location, spec)
        if "addresses_known" in store.published(spark, location)
        else spark.createDataFrame([], spec.schema)
    )
    feed_addresses = labels.select(strip_prefix("address", ADDRESS_PREFIX_LENGTH).alias("address")).distinct()
    kept = current.join(feed_addresses, "address", "left_anti")
    merged = kept.unionByName(known_addresses(labels))
    return migrate.publish_one(spark, location, "addresses_known", merged)


def _median_id(df: DataFrame) -> int:
    """Approximate median legacy id: splits a table into two batches of similar size (0 for an empty table)."""
    return int(df.select(F.percentile_approx("id", 0.5, 1000)).first()[0] or 0)


# --------------------------------------------------------------------------
# Jobs over a legacy export folder (two batches split at the median id)
# --------------------------------------------------------------------------


def merge_inputs_batch_job(spark: SparkSession, legacy_dir: str) -> DataFrame:
    x = LegacyExport(spark, legacy_dir)
    return merge_inputs_batch(spark, x.inputs, _median_id(x.inputs), store.fresh_location(spark, "merge-inputs"))


def merge_outputs_batch_job(spark: SparkSession, legacy_dir: str) -> DataFrame:
    x = LegacyExport(spark, legacy_dir)
    return merge_outputs_batch(spark, x.outputs, _median_id(x.outputs), store.fresh_location(spark, "merge-outputs"))


def append_address_map_batch_job(spark: SparkSession, legacy_dir: str) -> DataFrame:
    x = LegacyExport(spark, legacy_dir)
    return append_address_map_batch(spark, x.mapping, _median_id(x.mapping), store.fresh_location(spark, "append-address-map"))


def load_addresses_known_job(spark: SparkSession, legacy_dir: str) -> DataFrame:
    x = LegacyExport(spark, legacy_dir)
    return upsert_addresses_known(spark, x.labels, store.fresh_location(spark, "addresses-known"))


def publish_staged_table_job(spark: SparkSession, legacy_dir: str) -> DataFrame:
    """Publish four migrated tables, then replace each by a copy sorted for reads.

    The sorted version is validated on its key before the swap, and the first
    one stays on disk.  Returns the publication log of the location (two
    versions of each table).
    """
    x = LegacyExport(spark, legacy_dir)
    location = store.fresh_location(spark, "publish-staged")
    tables = {
        "blocks": (migrate.migrate_blocks(x.blocks, check_keys=False), ["blue_score", "hash"]),
        "transactions": (migrate.migrate_transactions(x.transactions, check_keys=False), ["block_time", "transaction_id"]),
        "transactions_inputs": (migrate.migrate_inputs(x.inputs), ["transaction_id", "index"]),
        "transactions_outputs": (migrate.migrate_outputs(x.outputs), ["transaction_id", "index"]),
    }
    for table, (rows, order) in tables.items():
        keys = list(TARGET[table].key)
        migrate.publish_one(spark, location, table, rows)
        store.publish_staged_table(
            spark,
            location,
            TARGET[table],
            lambda df, order=order: df.repartitionByRange(*order).sortWithinPartitions(*order),
            lambda df, keys=keys: check_primary_key(df.select(*keys), keys),
        )
    return spark.read.json(f"{location}/{store.PUBLISH_LOG}").select("table_name", "row_count", "run_id", "path")
