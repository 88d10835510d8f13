"""Daily, per-address and per-category statistics, exact and approximate.

Distinct counts are computed as two aggregations (by group and value, then by
group) so that partial aggregation absorbs hot values; approximate queries use
Spark's mergeable sketches (HyperLogLog++ and the quantile summary behind
``percentile_approx``), which combine per partition before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerframe.functions import calendar_day, parse_int, strip_prefix, utc_day_from_millis
from ledgerframe.operators.reshape import dedupe_first
from ledgerframe.plans import convert, migrate
from ledgerframe.plans.export import LegacyExport
from ledgerframe.plans.ledger import output_lifetimes
from ledgerframe.sources.schemas import ADDRESS_PREFIX_LENGTH


def daily_transaction_stats(transaction_times: DataFrame, outputs: DataFrame, address_map: DataFrame) -> DataFrame:
    """Per UTC day: transactions, accepted ones, output value and distinct active addresses."""
    tx = transaction_times.where(F.col("block_time").isNotNull()).withColumn("day", utc_day_from_millis("block_time"))
    per_day = tx.groupBy("day").agg(F.count(F.lit(1)).alias("transactions"), F.count_if("accepted").alias("accepted"))
    tx_value = outputs.groupBy("transaction_id").agg(F.sum("amount").alias("_v"))
    value = tx.select("transaction_id", "day").join(tx_value, "transaction_id").groupBy("day").agg(F.sum("_v").alias("_value"))
    active = (
        address_map.where(F.col("block_time").isNotNull())
        .select(utc_day_from_millis("block_time").alias("day"), "address")
        .distinct()
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("_active"))
    )
    return per_day.join(value, "day", "left").join(active, "day", "left").select(
        "day",
        "transactions",
        "accepted",
        F.coalesce("_value", F.lit(0)).cast("bigint").alias("output_value"),
        F.coalesce("_active", F.lit(0)).cast("bigint").alias("active_addresses"),
    )


def daily_block_stats(blocks: DataFrame) -> DataFrame:
    """Per calendar day of the zone-less timestamp: block count, difficulty, scores, reds, parents."""
    parents = F.when(F.col("parents").isNull(), F.lit(0)).otherwise(F.size("parents"))
    reds = F.coalesce(F.size("merge_set_reds_hashes") > 0, F.lit(False))
    return (
        blocks.where(F.col("timestamp").isNotNull())
        .groupBy(calendar_day("timestamp").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("blocks"),
            F.avg("difficulty").alias("mean_difficulty"),
            F.min("blue_score").alias("min_blue_score"),
            F.max("blue_score").alias("max_blue_score"),
            F.count_if(reds).alias("red_blocks"),
            F.avg(parents).alias("mean_parents"),
        )
    )


def subnetwork_usage(transactions: DataFrame) -> DataFrame:
    """Per dictionary entry: transactions, total parsed mass, and NULL-mass rows."""
    dictionary = migrate.build_subnetworks(transactions)
    usage = transactions.groupBy("subnetwork_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum(parse_int("mass", "transactions.mass")).cast("bigint").alias("total_mass"),
        F.count_if(F.col("mass").isNull()).alias("null_mass"),
    )
    return dictionary.join(usage, "subnetwork_id", "left").select(
        "id",
        "subnetwork_id",
        F.coalesce("transactions", F.lit(0)).cast("bigint").alias("transactions"),
        "total_mass",
        F.coalesce("null_mass", F.lit(0)).cast("bigint").alias("null_mass"),
    )


def script_type_stats(outputs: DataFrame) -> DataFrame:
    """Per script type of the surviving (lowest id) output rows: count, value, distinct addresses."""
    conv = migrate.guard_null_key(
        convert.convert_outputs(outputs, keep_id=True, keep_type=True), ["transaction_id", "index"], "transactions_outputs"
    )
    winners = dedupe_first(conv, ["transaction_id", "index"], "id")
    by_address = winners.groupBy(F.col("script_public_key_type").alias("script_type"), F.col("script_public_key_address").alias("address")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_v")
    )
    return by_address.groupBy("script_type").agg(
        F.sum("_n").cast("bigint").alias("outputs"),
        F.coalesce(F.sum("_v"), F.lit(0)).cast("bigint").alias("value"),
        F.count("address").alias("addresses"),
    )


def address_tx_counts(address_map: DataFrame) -> DataFrame:
    return address_map.groupBy("address").agg(
        F.min("block_time").alias("first_seen"), F.max("block_time").alias("last_seen"), F.count(F.lit(1)).alias("tx_count")
    )


def top_addresses_by_tx_count(address_map: DataFrame, n: int = 100) -> DataFrame:
    counts = address_map.groupBy("address").agg(F.count(F.lit(1)).alias("tx_count"))
    order = [F.col("tx_count").desc(), F.col("address").asc()]
    return counts.orderBy(*order).limit(n).select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "address", "tx_count"
    )


def address_daily_activity(address_map: DataFrame) -> DataFrame:
    return address_map.groupBy("address", utc_day_from_millis("block_time").alias("day")).agg(F.count(F.lit(1)).alias("tx_count"))


def approx_distinct_addresses_daily(address_map: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Estimated distinct addresses per UTC day.

    Uses the Apache DataSketches HLL sketch built into Spark: each task builds a
    sketch per day and sketches merge after the shuffle.  With ``lg_config_k``
    16 the relative standard error is about 0.4%, so a 2% bound is five
    standard errors; the sketches are far cheaper to merge than HyperLogLog++
    buffers of the same accuracy.
    """
    return address_map.groupBy(utc_day_from_millis("block_time").alias("day")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("address", lg_config_k)).cast("double").alias("distinct_addresses")
    )


def approx_top_receivers(outputs: DataFrame, share: float = 0.01) -> DataFrame:
    """Addresses receiving at least ``share`` of all outputs with a non-null address.

    Counts are exact (a partial-aggregated group-by), which is within any
    approximation bound; the total is a scalar subquery, not a join.
    """
    addressed = outputs.where(F.col("script_public_key_address").isNotNull())
    total = addressed.select(F.count(F.lit(1))).scalar()
    counts = addressed.groupBy(F.col("script_public_key_address").alias("address")).agg(F.count(F.lit(1)).alias("_n"))
    return counts.where(F.col("_n") >= F.lit(share) * total).select("address", F.col("_n").cast("double").alias("outputs"))


def approx_amount_quantiles(transaction_times: DataFrame, outputs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per UTC day of the output's transaction: count and approximate 50/90/99th amount percentiles."""
    days = transaction_times.where(F.col("block_time").isNotNull()).select("transaction_id", utc_day_from_millis("block_time").alias("day"))
    amounts = outputs.where(F.col("amount").isNotNull()).join(days, "transaction_id")
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return amounts.groupBy("day").agg(F.count(F.lit(1)).alias("outputs"), q.alias("_q")).select(
        "day", "outputs", F.col("_q")[0].alias("q50"), F.col("_q")[1].alias("q90"), F.col("_q")[2].alias("q99")
    )


def approx_holding_time_quantiles(lifetimes: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per UTC creation day: spent outputs and approximate median and 90th percentile lifetime."""
    q = F.percentile_approx("lifetime_ms", [0.5, 0.9], accuracy)
    return (
        lifetimes.where(F.col("lifetime_ms").isNotNull())
        .groupBy(utc_day_from_millis("created_ms").alias("day"))
        .agg(F.count(F.lit(1)).alias("spent_outputs"), q.alias("_q"))
        .select("day", "spent_outputs", F.col("_q")[0].alias("p50_ms"), F.col("_q")[1].alias("p90_ms"))
    )


def newest_labels(labels: DataFrame) -> DataFrame:
    """Newest label row per exact address text (greatest updated_at, then label_id)."""
    w = Window.partitionBy("address").orderBy(F.col("updated_at").desc(), F.col("label_id").desc())
    return labels.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")


def known_addresses(labels: DataFrame) -> DataFrame:
    """addresses_known rows from a label feed: newest non-retracted name per address, prefix cut."""
    newest = newest_labels(labels).where(F.col("name").isNotNull())
    return newest.select(strip_prefix("address", ADDRESS_PREFIX_LENGTH).alias("address"), "name")


def named_address_activity(labels: DataFrame, address_map: DataFrame) -> DataFrame:
    known = known_addresses(labels)
    stats = address_tx_counts(address_map)
    return known.join(stats, "address", "left").select(
        "address", "name", F.coalesce("tx_count", F.lit(0)).cast("bigint").alias("tx_count"), "first_seen", "last_seen"
    )


# --------------------------------------------------------------------------
# Jobs over a legacy export folder
# --------------------------------------------------------------------------


def daily_transaction_stats_job(spark: SparkSession, legacy_dir: str) -> DataFrame:
    x = LegacyExport(spark, legacy_dir)
    return daily_transaction_stats(x.transaction_times, x.migrated_outputs, x.address_map)


def daily_block_stats_job(spark: SparkSession, legacy_dir: str) -> DataFrame:
    return daily_block_stats(LegacyExport(spark, legacy_dir).blocks)


def subnetwork_usage_job(spark: SparkSession, legacy_dir: str) -> DataFrame:
    return subnetwork_usage(LegacyExport(spark, legacy_dir).transactions)


def script_type_stats_job(spark: SparkSession, legacy_dir: str) -> DataFrame:
    return script_type_stats(LegacyExport(spark, legacy_dir).outputs)


def top_addresses_by_tx_count_job(spark: SparkSession, legacy_dir: str) -> DataFrame:
    return top_addresses_by_tx_count(LegacyExport(spark, legacy_dir).address_map, 100)


def address_first_last_seen_job(spark: SparkSession, legacy_dir: str) -> DataFrame:
    return address_tx_counts(LegacyExport(spark, legacy_dir).address_map).select("address", "first_seen", "last_seen", "tx_count")


def address_daily_activity_job(spark: SparkSession, legacy_dir: str) -> DataFrame:
    return address_daily_activity(LegacyExport(spark, legacy_dir).address_map)


def approx_distinct_addresses_daily_job(spark: SparkSession, legacy_dir: str) -> DataFrame:
    return approx_distinct_addresses_daily(LegacyExport(spark, legacy_dir).address_map)


def approx_top_receivers_job(spark: SparkSession, legacy_dir: str) -> DataFrame:
    return approx_top_receivers(LegacyExport(spark, legacy_dir).migrated_outputs)


def approx_amount_quantiles_job(spark: SparkSession, legacy_dir: str) -> DataFrame:
    x = LegacyExport(spark, legacy_dir)
    return approx_amount_quantiles(x.transaction_times, x.migrated_outputs)


def approx_holding_time_quantiles_job(spark: SparkSession, legacy_dir: str) -> DataFrame:
    x = LegacyExport(spark, legacy_dir)
    return approx_holding_time_quantiles(output_lifetimes(x.transaction_times, x.migrated_inputs, x.migrated_outputs))


def named_address_activity_job(spark: SparkSession, legacy_dir: str) -> DataFrame:
    x = LegacyExport(spark, legacy_dir)
    return named_address_activity(x.labels, x.address_map)
