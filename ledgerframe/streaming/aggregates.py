"""Running aggregates over legacy streams: hourly counts, double-spend alerts, balances."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, ShortType, StructField, StructType

from ledgerframe.plans import migrate
from ledgerframe.plans.convert import convert_acceptances
from ledgerframe.plans.ledger import address_balances, utxo_set
from ledgerframe.sources.schemas import LEGACY, TARGET
from ledgerframe.streaming.migrate_stream import _first_write_wins
from ledgerframe.streaming.sinks import BatchTable, await_all, legacy_stream, run_to_end, start_until_caught_up

HOUR_MS = 3_600_000
_HOURLY = StructType([StructField("hour_ms", LongType()), StructField("transactions", LongType()), StructField("accepted", LongType())])


def stream_hourly_transactions(spark: SparkSession, source_dir: str, target_dir: str, checkpoint_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Per-hour transaction and acceptance counts, kept in the streaming state store.

    The aggregation runs in update mode with no watermark, so a late row updates
    its own hour however late it comes (the state holds one row per hour).  Each
    batch appends the hours it changed; the current totals are the newest row
    per hour.
    """
    stream = legacy_stream(spark, source_dir, LEGACY["transactions"].schema, files_per_batch)
    hourly = (
        stream.where(F.col("block_time").isNotNull())
        .groupBy((F.floor(F.col("block_time") / HOUR_MS) * HOUR_MS).cast("bigint").alias("hour_ms"))
        .agg(F.count(F.lit(1)).alias("transactions"), F.count_if(F.col("accepting_block_hash").isNotNull()).alias("accepted"))
    )
    target = BatchTable(spark, target_dir, _HOURLY)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if not target.committed(batch_id):
            target.write(batch, batch_id)

    query = (
        hourly.writeStream.queryName("hourly_transactions")
        .outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(handle)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return hourly_totals(target)


def hourly_totals(target: BatchTable) -> DataFrame:
    w = Window.partitionBy("hour_ms").orderBy(F.col("batch_id").desc())
    return target.read(with_batch=True).withColumn("_r", F.row_number().over(w)).where("_r = 1").select("hour_ms", "transactions", "accepted")


_ALERT = StructType(
    [
        StructField("previous_outpoint_hash", BinaryType()),
        StructField("previous_outpoint_index", ShortType()),
        StructField("spenders_at_alert", LongType()),
    ]
)


def stream_double_spend_alerts(spark: SparkSession, source_dir: str, target_dir: str, checkpoint_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Alert once per outpoint when a second distinct transaction spends it.

    Each batch first merges its inputs into the migrated inputs (first write
    wins, as in the batch migration); outpoints the batch touched are then
    recounted against all migrated inputs, and those reaching two spenders that
    have no alert yet get one.  Returns the alerted outpoints with their
    current spender counts.
    """
    spec = TARGET["transactions_inputs"]
    inputs = BatchTable(spark, f"{target_dir}/inputs", spec.schema)
    alerts = BatchTable(spark, f"{target_dir}/alerts", _ALERT)
    merge = _first_write_wins(inputs, list(spec.key), migrate.migrate_inputs)
    outpoint = ["previous_outpoint_hash", "previous_outpoint_index"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        if alerts.committed(batch_id):
            return
        merge(batch, batch_id)
        batch_rows = inputs.read(with_batch=True).where(F.col("batch_id") == batch_id)
        touched = batch_rows.where(F.col("previous_outpoint_hash").isNotNull() & F.col("previous_outpoint_index").isNotNull()).select(*outpoint).distinct()
        upto = inputs.read(with_batch=True).where(F.col("batch_id") <= batch_id)
        counts = (
            upto.join(touched, outpoint, "left_semi")
            .select(*outpoint, "transaction_id")
            .distinct()
            .groupBy(*outpoint)
            .agg(F.count(F.lit(1)).alias("spenders_at_alert"))
            .where(F.col("spenders_at_alert") >= 2)
        )
        new_alerts = counts.join(alerts.earlier(batch_id).select(*outpoint), outpoint, "left_anti")
        alerts.write(new_alerts, batch_id)

    stream = legacy_stream(spark, source_dir, LEGACY["transactions_inputs"].schema, files_per_batch)
    run_to_end(stream, handle, checkpoint_dir, "double_spend_alerts")
    return current_spenders(alerts, inputs)


def current_spenders(alerts: BatchTable, inputs: BatchTable) -> DataFrame:
    outpoint = ["previous_outpoint_hash", "previous_outpoint_index"]
    counts = (
        inputs.read()
        .join(alerts.read().select(*outpoint), outpoint, "left_semi")
        .select(*outpoint, "transaction_id")
        .distinct()
        .groupBy(*outpoint)
        .agg(F.count(F.lit(1)).alias("spenders"))
    )
    return counts


def stream_address_balances(
    spark: SparkSession,
    transactions_dir: str,
    inputs_dir: str,
    outputs_dir: str,
    target_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Balances kept current while transactions, inputs and outputs arrive as streams.

    The three streams each maintain their migrated table (accepted transaction
    ids; inputs and outputs with first write winning), so their arrival order
    does not matter: a spend that arrives before its output is already in the
    inputs table when the output comes.  Balances are the utxo view over those
    tables, correct after every batch of any stream.  Restarts continue from
    each stream's checkpoint without counting a row twice.
    """
    accepted = BatchTable(spark, f"{target_dir}/accepted", StructType([StructField("transaction_id", BinaryType())]))
    ins_spec, outs_spec = TARGET["transactions_inputs"], TARGET["transactions_outputs"]
    inputs = BatchTable(spark, f"{target_dir}/inputs", ins_spec.schema)
    outputs = BatchTable(spark, f"{target_dir}/outputs", outs_spec.schema)

    def accept(batch: DataFrame, batch_id: int) -> None:
        if not accepted.committed(batch_id):
            accepted.write(convert_acceptances(batch).select("transaction_id"), batch_id)

    streams = [
        (transactions_dir, "transactions", accept),
        (inputs_dir, "transactions_inputs", _first_write_wins(inputs, list(ins_spec.key), migrate.migrate_inputs)),
        (outputs_dir, "transactions_outputs", _first_write_wins(outputs, list(outs_spec.key), migrate.migrate_outputs)),
    ]
    # the three sources are independent queries and run side by side
    running = [
        start_until_caught_up(legacy_stream(spark, source, LEGACY[table].schema, files_per_batch), handler, f"{checkpoint_dir}/{table}", f"balances_{table}")
        for source, table, handler in streams
    ]
    await_all(running)
    return current_balances(accepted, inputs, outputs)


def current_balances(accepted: BatchTable, inputs: BatchTable, outputs: BatchTable) -> DataFrame:
    return address_balances(utxo_set(accepted.read(), inputs.read(), outputs.read()))
