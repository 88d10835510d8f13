"""Ledger analytics over migrated inputs and outputs: spends, balances, fees.

A transaction counts as accepted when its legacy row names an accepting block
(the ``is_accepted`` flag is unreliable and ignored).  All joins are equi-joins
on decoded ids; aggregations pre-aggregate before the shuffle, so a hot address
costs no more than its partial sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerframe.functions import hex_to_binary
from ledgerframe.plans.export import LegacyExport


def resolve_outpoints(inputs: DataFrame, outputs: DataFrame) -> DataFrame:
    """Each migrated input with the amount and address of the output it spends (left join)."""
    o = outputs.select(
        F.col("transaction_id").alias("_otid"),
        F.col("index").alias("_oidx"),
        F.col("amount"),
        F.col("script_public_key_address").alias("address"),
    )
    joined = inputs.join(o, (inputs["previous_outpoint_hash"] == o["_otid"]) & (inputs["previous_outpoint_index"] == o["_oidx"]), "left")
    return joined.select(
        "transaction_id",
        "index",
        "previous_outpoint_hash",
        "previous_outpoint_index",
        "amount",
        "address",
        F.col("_otid").isNotNull().alias("resolved"),
    )


def spent_outpoints(inputs: DataFrame, accepted: DataFrame) -> DataFrame:
    """Distinct (transaction_id, index) outpoints named by inputs of accepted transactions."""
    return (
        inputs.join(accepted, "transaction_id", "left_semi")
        .where(F.col("previous_outpoint_hash").isNotNull() & F.col("previous_outpoint_index").isNotNull())
        .select(F.col("previous_outpoint_hash").alias("transaction_id"), F.col("previous_outpoint_index").alias("index"))
        .distinct()
    )


def unspent_outputs(accepted: DataFrame, inputs: DataFrame, outputs: DataFrame) -> DataFrame:
    """Rows of ``outputs`` of accepted transactions not spent by any accepted transaction."""
    # the anti-join runs first: outputs leave their dedup partitioned on
    # (transaction_id, index) and the distinct spent outpoints arrive partitioned
    # the same way, so that join needs no further exchange
    unspent = outputs.join(spent_outpoints(inputs, accepted), ["transaction_id", "index"], "left_anti")
    return unspent.join(accepted, "transaction_id", "left_semi")


def utxo_set(accepted: DataFrame, inputs: DataFrame, outputs: DataFrame) -> DataFrame:
    """Outputs of accepted transactions not spent by any accepted transaction."""
    unspent = unspent_outputs(accepted, inputs, outputs)
    return unspent.select("transaction_id", "index", "amount", F.col("script_public_key_address").alias("address"))


def address_balances(utxo: DataFrame) -> DataFrame:
    """Sum of unspent amounts and count of unspent outputs per address."""
    return (
        utxo.where(F.col("address").isNotNull())
        .groupBy("address")
        .agg(F.coalesce(F.sum("amount"), F.lit(0)).cast("bigint").alias("balance"), F.count(F.lit(1)).alias("utxo_count"))
    )


def rich_list(balances: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` largest balances; ties to the smaller address."""
    order = [F.col("balance").desc(), F.col("address").asc()]
    top = balances.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "address", "balance", "utxo_count")


def address_received_spent(accepted: DataFrame, inputs: DataFrame, outputs: DataFrame) -> DataFrame:
    """Per address: outputs received and spent (through accepted transactions) and their sums."""
    addressed = outputs.where(F.col("script_public_key_address").isNotNull())
    spent = spent_outpoints(inputs, accepted).withColumn("_spent", F.lit(True))
    # outpoint join first, reusing the dedup's (transaction_id, index) partitioning
    flagged = addressed.join(spent, ["transaction_id", "index"], "left").join(accepted, "transaction_id", "left_semi")
    is_spent = F.col("_spent").isNotNull()
    return flagged.groupBy(F.col("script_public_key_address").alias("address")).agg(
        F.count(F.lit(1)).alias("outputs_received"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("bigint").alias("received"),
        F.count_if(is_spent).alias("outputs_spent"),
        F.coalesce(F.sum(F.when(is_spent, F.col("amount"))), F.lit(0)).cast("bigint").alias("spent"),
    )


def output_totals(outputs: DataFrame) -> DataFrame:
    """Per transaction: migrated output count, sum of non-null amounts, and NULL-amount count."""
    return outputs.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("output_count"),
        F.sum("amount").alias("amount_sum"),
        F.count_if(F.col("amount").isNull()).alias("null_amounts"),
    )


def transaction_fees(inputs: DataFrame, outputs: DataFrame) -> DataFrame:
    """Inputs' value minus outputs' value for every transaction that has migrated inputs."""
    r = resolve_outpoints(inputs, outputs)
    ins = r.groupBy("transaction_id").agg(
        F.when(F.count_if(F.col("amount").isNull()) > 0, F.lit(None)).otherwise(F.sum("amount")).cast("bigint").alias("input_total")
    )
    outs = output_totals(outputs)
    j = ins.join(outs, "transaction_id", "left")
    output_total = (
        F.when(F.col("output_count").isNull(), F.lit(0))
        .when(F.col("null_amounts") > 0, F.lit(None))
        .otherwise(F.col("amount_sum"))
        .cast("bigint")
    )
    return j.select("transaction_id", "input_total", output_total.alias("output_total")).withColumn(
        "fee", F.col("input_total") - F.col("output_total")
    )


def output_lifetimes(transaction_times: DataFrame, inputs: DataFrame, outputs: DataFrame) -> DataFrame:
    """Time from an accepted output's transaction to its first accepted spending transaction."""
    acc = transaction_times.where("accepted").select("transaction_id", "block_time")
    spends = (
        inputs.join(acc, "transaction_id")
        .where(F.col("previous_outpoint_hash").isNotNull() & F.col("previous_outpoint_index").isNotNull())
        .groupBy(F.col("previous_outpoint_hash").alias("transaction_id"), F.col("previous_outpoint_index").alias("index"))
        .agg(F.min("block_time").alias("spent_ms"))
    )
    # outpoint join first (both sides already partitioned on it), then the creating transaction
    spent = outputs.select("transaction_id", "index").join(spends, ["transaction_id", "index"])
    created = spent.join(acc, "transaction_id").withColumnRenamed("block_time", "created_ms")
    return created.select(
        "transaction_id", "index", "created_ms", "spent_ms", (F.col("spent_ms") - F.col("created_ms")).alias("lifetime_ms")
    )


def acceptance_delay(transactions: DataFrame, block_times: DataFrame) -> DataFrame:
    """Per accepted transaction: its block_time, the accepting block's time, and the difference."""
    acc = transactions.where(F.col("accepting_block_hash").isNotNull()).select(
        hex_to_binary("transaction_id", "transactions.transaction_id").alias("transaction_id"),
        F.col("block_time"),
        hex_to_binary("accepting_block_hash", "transactions.accepting_block_hash").alias("_block"),
    )
    b = block_times.select(F.col("hash").alias("_block"), F.col("timestamp").alias("accepted_ms"))
    return acc.join(b, "_block", "left").select(
        "transaction_id", "block_time", "accepted_ms", (F.col("accepted_ms") - F.col("block_time")).alias("delay_ms")
    )


def block_summary(block_hashes: DataFrame, masses: DataFrame, bridge: DataFrame, outputs: DataFrame) -> DataFrame:
    """Per block: contained transactions, their total mass and total output value."""
    values = outputs.groupBy("transaction_id").agg(F.sum("amount").alias("value"))
    per_tx = masses.join(values, "transaction_id", "left")
    per_block = (
        bridge.join(per_tx, "transaction_id", "left")
        .groupBy(F.col("block_hash").alias("hash"))
        .agg(F.count(F.lit(1)).alias("tx_count"), F.sum("mass").cast("bigint").alias("total_mass"), F.sum("value").alias("output_value"))
    )
    return block_hashes.join(per_block, "hash", "left").select(
        "hash",
        F.coalesce("tx_count", F.lit(0)).cast("bigint").alias("tx_count"),
        "total_mass",
        F.coalesce("output_value", F.lit(0)).cast("bigint").alias("output_value"),
    )


def large_transfers(transaction_times: DataFrame, outputs: DataFrame, min_value: int) -> DataFrame:
    """Accepted transactions whose outputs sum to at least ``min_value``."""
    acc = transaction_times.where("accepted").select("transaction_id", "block_time")
    j = acc.join(output_totals(outputs), "transaction_id", "left").select(
        "transaction_id",
        "block_time",
        F.coalesce("output_count", F.lit(0)).cast("bigint").alias("output_count"),
        F.coalesce("amount_sum", F.lit(0)).cast("bigint").alias("output_value"),
    )
    return j.where(F.col("output_value") >= F.lit(min_value))


def address_links(accepted: DataFrame, inputs: DataFrame, outputs: DataFrame) -> DataFrame:
    """(spending address, receiving address) pairs of accepted transactions with their transaction count.

    The pairing joins a transaction's distinct input addresses with its distinct
    output addresses, so its size is bounded by each transaction's own inputs
    and outputs, never by how popular an address is.
    """
    r = resolve_outpoints(inputs.join(accepted, "transaction_id", "left_semi"), outputs)
    senders = r.where(F.col("address").isNotNull()).select("transaction_id", F.col("address").alias("from_address")).distinct()
    receivers = (
        outputs.join(accepted, "transaction_id", "left_semi")
        .where(F.col("script_public_key_address").isNotNull())
        .select("transaction_id", F.col("script_public_key_address").alias("to_address"))
        .distinct()
    )
    pairs = senders.join(receivers, "transaction_id").where(F.col("from_address") != F.col("to_address"))
    return pairs.groupBy("from_address", "to_address").agg(F.count(F.lit(1)).alias("tx_count"))


def double_spends(inputs: DataFrame, accepted: DataFrame) -> DataFrame:
    """Outpoints named by inputs of two or more distinct transactions.

    Each distinct (outpoint, spender) pair is flagged accepted or not by a join
    on the spender's id, then counted per outpoint with a partial aggregation,
    so an outpoint spent by very many transactions is never gathered in one task.
    """
    spends = (
        inputs.where(F.col("previous_outpoint_hash").isNotNull() & F.col("previous_outpoint_index").isNotNull())
        .select("previous_outpoint_hash", "previous_outpoint_index", "transaction_id")
        .distinct()
    )
    flagged = spends.join(accepted.distinct().withColumn("_acc", F.lit(True)), "transaction_id", "left")
    return (
        flagged.groupBy("previous_outpoint_hash", "previous_outpoint_index")
        .agg(F.count(F.lit(1)).alias("spenders"), F.count_if(F.col("_acc").isNotNull()).alias("accepted_spenders"))
        .where(F.col("spenders") >= 2)
    )


def dangling_outpoints(inputs: DataFrame, outputs: DataFrame) -> DataFrame:
    """Migrated inputs whose outpoint names no migrated output (NULL parts included)."""
    o = outputs.select(F.col("transaction_id").alias("_otid"), F.col("index").alias("_oidx"))
    cond = (inputs["previous_outpoint_hash"] == o["_otid"]) & (inputs["previous_outpoint_index"] == o["_oidx"])
    return inputs.join(o, cond, "left_anti").select("transaction_id", "index", "previous_outpoint_hash", "previous_outpoint_index")


# --------------------------------------------------------------------------
# Jobs over a legacy export folder
# --------------------------------------------------------------------------


def resolve_outpoints_job(spark: SparkSession, legacy_dir: str) -> DataFrame:
    x = LegacyExport(spark, legacy_dir)
    return resolve_outpoints(x.migrated_inputs, x.migrated_outputs)


def utxo_set_job(spark: SparkSession, legacy_dir: str) -> DataFrame:
    x = LegacyExport(spark, legacy_dir)
    return utxo_set(x.accepted_ids, x.migrated_inputs, x.migrated_outputs)


def address_balances_job(spark: SparkSession, legacy_dir: str) -> DataFrame:
    return address_balances(utxo_set_job(spark, legacy_dir))


def rich_list_job(spark: SparkSession, legacy_dir: str) -> DataFrame:
    return rich_list(address_balances_job(spark, legacy_dir), 100)


def address_received_spent_job(spark: SparkSession, legacy_dir: str) -> DataFrame:
    x = LegacyExport(spark, legacy_dir)
    return address_received_spent(x.accepted_ids, x.migrated_inputs, x.migrated_outputs)


def transaction_fees_job(spark: SparkSession, legacy_dir: str) -> DataFrame:
    x = LegacyExport(spark, legacy_dir)
    return transaction_fees(x.migrated_inputs, x.migrated_outputs)


def output_lifetimes_job(spark: SparkSession, legacy_dir: str) -> DataFrame:
    x = LegacyExport(spark, legacy_dir)
    return output_lifetimes(x.transaction_times, x.migrated_inputs, x.migrated_outputs)


def acceptance_delay_job(spark: SparkSession, legacy_dir: str) -> DataFrame:
    x = LegacyExport(spark, legacy_dir)
    return acceptance_delay(x.transactions, x.block_times)


def block_summary_job(spark: SparkSession, legacy_dir: str) -> DataFrame:
    x = LegacyExport(spark, legacy_dir)
    return block_summary(x.block_hashes, x.transaction_masses, x.bridge, x.migrated_outputs)


# Threshold of the registered large-transfer report: 100 coins of 10^8 smallest units.
LARGE_TRANSFER_THRESHOLD = 10_000_000_000


def large_transfers_job(spark: SparkSession, legacy_dir: str, min_value: int = LARGE_TRANSFER_THRESHOLD) -> DataFrame:
    x = LegacyExport(spark, legacy_dir)
    return large_transfers(x.transaction_times, x.migrated_outputs, min_value)


def address_links_job(spark: SparkSession, legacy_dir: str) -> DataFrame:
    x = LegacyExport(spark, legacy_dir)
    return address_links(x.accepted_ids, x.migrated_inputs, x.migrated_outputs)


def double_spends_job(spark: SparkSession, legacy_dir: str) -> DataFrame:
    x = LegacyExport(spark, legacy_dir)
    return double_spends(x.migrated_inputs, x.accepted_ids)


def dangling_outpoints_job(spark: SparkSession, legacy_dir: str) -> DataFrame:
    x = LegacyExport(spark, legacy_dir)
    return dangling_outpoints(x.migrated_inputs, x.migrated_outputs)


def daily_fee_stats(transaction_times: DataFrame, inputs: DataFrame, outputs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per UTC day of accepted transactions with a known fee: count, total and approximate median fee."""
    from ledgerframe.functions import utc_day_from_millis

    acc = transaction_times.where("accepted").where(F.col("block_time").isNotNull()).select(
        "transaction_id", utc_day_from_millis("block_time").alias("day")
    )
    fees = transaction_fees(inputs, outputs).where(F.col("fee").isNotNull()).join(acc, "transaction_id")
    return fees.groupBy("day").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("fee").cast("bigint").alias("total_fee"),
        F.percentile_approx("fee", 0.5, accuracy).alias("median_fee"),
    )


def daily_fee_stats_job(spark: SparkSession, legacy_dir: str) -> DataFrame:
    x = LegacyExport(spark, legacy_dir)
    return daily_fee_stats(x.transaction_times, x.migrated_inputs, x.migrated_outputs)


def address_balance_history(transaction_times: DataFrame, inputs: DataFrame, outputs: DataFrame) -> DataFrame:
    """Per address and UTC day: amounts received and spent, and the balance at the end of the day.

    Received: outputs of accepted transactions, dated by their transaction.
    Spent: those outputs once an accepted transaction spends them, dated by the
    first such spender.  Events whose date is unknown (no block_time) fall on a
    NULL day that sorts before every dated day, so the last balance of each
    address always equals its unspent total.  The running sum is a window per
    address over at most one row per day, never over the address's outputs.
    """
    from ledgerframe.functions import utc_day_from_millis

    acc = transaction_times.where("accepted").select("transaction_id", "block_time")
    outs = (
        outputs.where(F.col("script_public_key_address").isNotNull())
        .join(acc, "transaction_id")
        .select("transaction_id", "index", F.col("script_public_key_address").alias("address"), "amount", utc_day_from_millis("block_time").alias("day"))
    )
    spends = (
        inputs.join(acc, "transaction_id")
        .where(F.col("previous_outpoint_hash").isNotNull() & F.col("previous_outpoint_index").isNotNull())
        .groupBy(F.col("previous_outpoint_hash").alias("transaction_id"), F.col("previous_outpoint_index").alias("index"))
        .agg(F.min("block_time").alias("spent_ms"))
    )
    received = outs.groupBy("address", "day").agg(F.sum("amount").alias("_r"))
    spent = (
        outs.drop("day")
        .join(spends, ["transaction_id", "index"])
        .groupBy("address", utc_day_from_millis("spent_ms").alias("day"))
        .agg(F.sum("amount").alias("_s"))
    )
    r, s = received.alias("r"), spent.alias("s")
    daily = r.join(s, (F.col("r.address") == F.col("s.address")) & F.col("r.day").eqNullSafe(F.col("s.day")), "full_outer").select(
        F.coalesce("r.address", "s.address").alias("address"),
        F.when(F.col("r.address").isNotNull(), F.col("r.day")).otherwise(F.col("s.day")).alias("day"),
        F.coalesce("_r", F.lit(0)).cast("bigint").alias("received"),
        F.coalesce("_s", F.lit(0)).cast("bigint").alias("spent"),
    )
    w = Window.partitionBy("address").orderBy(F.col("day").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("balance", F.sum(F.col("received") - F.col("spent")).over(w).cast("bigint"))


def address_balance_history_job(spark: SparkSession, legacy_dir: str) -> DataFrame:
    x = LegacyExport(spark, legacy_dir)
    return address_balance_history(x.transaction_times, x.migrated_inputs, x.migrated_outputs)
