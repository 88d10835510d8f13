"""Continuous migration: legacy rows arriving as files, converted batch by batch.

Each job reads a folder that receives legacy Parquet files, converts every
micro-batch with the same expressions as the batch migration, and appends to a
``BatchTable``.  Keys already written by earlier batches are either skipped
(inputs and outputs: first write wins) or rejected (blocks, acceptances, the
address map: any collision fails the stream at that batch, earlier batches
stay).  Progress lives in the streaming checkpoint folder, so a restarted job
continues after its last finished batch without losing or repeating rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerframe.errors import MigrationError
from ledgerframe.operators.checks import check_primary_key
from ledgerframe.plans import convert, migrate
from ledgerframe.sources.schemas import LEGACY, TARGET
from ledgerframe.streaming.sinks import BatchTable, legacy_stream, run_to_end


def _first_write_wins(target: BatchTable, keys: list[str], build):
    def handle(batch: DataFrame, batch_id: int) -> None:
        if target.committed(batch_id):
            return
        rows = build(batch)
        fresh = rows.join(target.earlier(batch_id).select(*keys), keys, "left_anti")
        target.write(fresh, batch_id)

    return handle


def _reject_collisions(target: BatchTable, keys: list[str], build, label: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        if target.committed(batch_id):
            return
        staged = build(batch).checkpoint()
        bad = check_primary_key(staged.select(*keys), keys).take(1)
        if bad:
            raise MigrationError(f"{label}: repeated or null key in batch {batch_id}: {bad[0].asDict()}")
        clash = staged.select(*keys).join(target.earlier(batch_id).select(*keys), keys, "left_semi").take(1)
        if clash:
            raise MigrationError(f"{label}: key already written, batch {batch_id}: {clash[0].asDict()}")
        target.write(staged, batch_id)

    return handle


def stream_migrate_inputs(spark: SparkSession, source_dir: str, target_dir: str, checkpoint_dir: str, files_per_batch: int | None = None) -> DataFrame:
    spec = TARGET["transactions_inputs"]
    target = BatchTable(spark, target_dir, spec.schema)
    stream = legacy_stream(spark, source_dir, LEGACY["transactions_inputs"].schema, files_per_batch)
    run_to_end(stream, _first_write_wins(target, list(spec.key), migrate.migrate_inputs), checkpoint_dir, "migrate_inputs")
    return target.read()


def stream_migrate_outputs(spark: SparkSession, source_dir: str, target_dir: str, checkpoint_dir: str, files_per_batch: int | None = None) -> DataFrame:
    spec = TARGET["transactions_outputs"]
    target = BatchTable(spark, target_dir, spec.schema)
    stream = legacy_stream(spark, source_dir, LEGACY["transactions_outputs"].schema, files_per_batch)
    run_to_end(stream, _first_write_wins(target, list(spec.key), migrate.migrate_outputs), checkpoint_dir, "migrate_outputs")
    return target.read()


def stream_migrate_address_map(spark: SparkSession, source_dir: str, target_dir: str, checkpoint_dir: str, files_per_batch: int | None = None) -> DataFrame:
    spec = TARGET["addresses_transactions"]
    target = BatchTable(spark, target_dir, spec.schema)
    stream = legacy_stream(spark, source_dir, LEGACY["tx_id_address_mapping"].schema, files_per_batch)
    handler = _reject_collisions(target, list(spec.key), convert.convert_address_map, "addresses_transactions")
    run_to_end(stream, handler, checkpoint_dir, "migrate_address_map")
    return target.read()


def stream_migrate_blocks(spark: SparkSession, source_dir: str, target_dir: str, checkpoint_dir: str, files_per_batch: int | None = None) -> DataFrame:
    spec = TARGET["blocks"]
    target = BatchTable(spark, target_dir, spec.schema)
    stream = legacy_stream(spark, source_dir, LEGACY["blocks"].schema, files_per_batch)
    handler = _reject_collisions(target, list(spec.key), convert.convert_blocks, "blocks")
    run_to_end(stream, handler, checkpoint_dir, "migrate_blocks")
    return target.read()


def stream_acceptances(spark: SparkSession, source_dir: str, target_dir: str, checkpoint_dir: str, files_per_batch: int | None = None) -> DataFrame:
    spec = TARGET["transactions_acceptances"]
    target = BatchTable(spark, target_dir, spec.schema)
    stream = legacy_stream(spark, source_dir, LEGACY["transactions"].schema, files_per_batch)
    handler = _reject_collisions(target, list(spec.key), convert.convert_acceptances, "transactions_acceptances")
    run_to_end(stream, handler, checkpoint_dir, "acceptances")
    return target.read()
