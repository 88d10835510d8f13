"""Where coins come from and go: new coins, their age, flows between owners, and tainted coins.

``tainted_balances`` follows coins through the spend graph.  Transactions are cut
into blocks by time.  Each block is settled in one task, however long the paths in
it are, and is settled again only when a share that it takes from another block
changes.  The number of rounds depends on how many blocks a path crosses, not on
its length.
"""

from __future__ import annotations

from array import array

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerframe.functions import utc_day_from_millis
from ledgerframe.operators.checks import require_primary_key
from ledgerframe.plans.convert import convert_inputs, convert_outputs
from ledgerframe.plans.dag import address_clusters
from ledgerframe.plans.export import LegacyExport
from ledgerframe.plans.ledger import double_spends, resolve_outpoints, utxo_set
from ledgerframe.plans.migrate import publish_one
from ledgerframe.plans.stats import known_addresses
from ledgerframe.sources import tables as store

#: Spend links that one task settles together, about 100 bytes each.
BLOCK_LINKS = 1_000_000
#: Shares that change by less are settled.
SETTLED = 1e-12


def mining_rewards(accepted: DataFrame, inputs: DataFrame, outputs: DataFrame) -> DataFrame:
    """Per address: accepted transactions that create coins for it, their sum, and its share of all new coins.

    A transaction creates coins if it has no inputs.  The share is null if no coins were created.
    """
    paid = outputs.where(F.col("script_public_key_address").isNotNull()).join(accepted, "transaction_id", "left_semi")
    new = paid.join(inputs.select("transaction_id"), "transaction_id", "left_anti")
    per_transaction = new.groupBy(F.col("script_public_key_address").alias("address"), "transaction_id").agg(F.sum("amount").alias("_sum"))
    total = new.select(F.sum("amount")).scalar()
    reward = F.coalesce(F.sum("_sum"), F.lit(0)).cast("bigint")
    rewards = per_transaction.groupBy("address").agg(F.count(F.lit(1)).alias("reward_transactions"), reward.alias("reward"))
    return rewards.withColumn("reward_share", F.col("reward").cast("double") / F.nullif(total, F.lit(0)))


def unspent_value_by_age(transaction_times: DataFrame, inputs: DataFrame, outputs: DataFrame) -> DataFrame:
    """For each UTC day: number and value of the coins unspent at its end, by the day of their creation.

    Coins are first added up by the days on which they were created and spent.
    Everything after that grows with the calendar, not with the ledger.
    """
    times = transaction_times.where("accepted")
    dated = times.where(F.col("block_time").isNotNull()).select("transaction_id", utc_day_from_millis("block_time").alias("created_day"))
    spends = (
        inputs.join(times, "transaction_id")
        .groupBy(F.col("previous_outpoint_hash").alias("transaction_id"), F.col("previous_outpoint_index").alias("index"))
        .agg(F.min("block_time").alias("_spent_ms"), F.lit(True).alias("_spent"))
    )
    coins = (
        outputs.select("transaction_id", "index", "amount")
        .join(spends, ["transaction_id", "index"], "left")
        .where(F.col("_spent").isNull() | F.col("_spent_ms").isNotNull())
        .join(dated, "transaction_id")
        .groupBy("created_day", utc_day_from_millis("_spent_ms").alias("_spent_day"))
        .agg(F.count(F.lit(1)).alias("_n"), F.coalesce(F.sum("amount"), F.lit(0)).alias("_v"))
    )
    created = F.struct(F.col("created_day").alias("day"), F.col("_n").alias("n"), F.col("_v").alias("v"))
    spent = F.struct(F.col("_spent_day").alias("day"), (-F.col("_n")).alias("n"), (-F.col("_v")).alias("v"))
    moves = coins.select("created_day", F.inline(F.array(created, spent))).where(F.col("day").isNotNull())
    days = dated.select(F.col("created_day").alias("day")).distinct().agg(F.collect_list("day").alias("_days"))
    grid = days.select("_days", F.explode("_days").alias("created_day")).select(
        "created_day", F.explode(F.filter("_days", lambda day: day >= F.col("created_day"))).alias("day"), F.lit(0).alias("n"), F.lit(0).alias("v")
    )
    so_far = Window.partitionBy("created_day").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = moves.unionByName(grid).groupBy("created_day", "day").agg(F.sum("n").alias("n"), F.sum("v").alias("v"))
    left = totals.select("day", "created_day", F.sum("n").over(so_far).alias("unspent_outputs"), F.sum("v").over(so_far).cast("bigint").alias("unspent_value"))
    return left.where((F.col("day") >= F.col("created_day")) & (F.col("unspent_outputs") > 0))


def rebuild_address_map(transaction_times: DataFrame, inputs: DataFrame, outputs: DataFrame) -> DataFrame:
    """Every transaction with the addresses that it pays or whose coins it spends."""
    paid = outputs.select(F.col("script_public_key_address").alias("address"), "transaction_id")
    touched = paid.unionByName(resolve_outpoints(inputs, outputs).select("address", "transaction_id")).where(F.col("address").isNotNull()).distinct()
    return touched.join(transaction_times.select("transaction_id", "block_time"), "transaction_id").select("address", "transaction_id", "block_time")


def owner_flows(clusters: DataFrame, known: DataFrame, accepted: DataFrame, inputs: DataFrame, outputs: DataFrame) -> DataFrame:
    """Value that accepted transactions move between address clusters, with the known names of both.

    ``clusters``: ``address, cluster_id``; ``known``: ``address, name``.  All addresses
    whose coins a transaction spends lie in one cluster, so one of them tells the sender.
    """
    clusters = clusters.select("address", "cluster_id")
    spent = resolve_outpoints(inputs.join(accepted, "transaction_id", "left_semi"), outputs).where(F.col("address").isNotNull())
    senders = spent.groupBy("transaction_id").agg(F.min("address").alias("address")).join(clusters, "address")
    payments = (
        outputs.join(accepted, "transaction_id", "left_semi")
        .groupBy("transaction_id", F.col("script_public_key_address").alias("address"))
        .agg(F.sum("amount").alias("_sum"))
        .join(clusters, "address")
        .groupBy("transaction_id", F.col("cluster_id").alias("to_cluster"))
        .agg(F.sum("_sum").alias("_sum"))
    )
    flows = (
        payments.join(senders.select("transaction_id", F.col("cluster_id").alias("from_cluster")), "transaction_id")
        .where(F.col("from_cluster") != F.col("to_cluster"))
        .groupBy("from_cluster", "to_cluster")
        .agg(F.count(F.lit(1)).alias("tx_count"), F.coalesce(F.sum("_sum"), F.lit(0)).cast("bigint").alias("value"))
    )
    names = known.join(clusters, "address").groupBy("cluster_id").agg(F.sort_array(F.collect_set("name")).alias("_names"))
    for side in ("from", "to"):
        named = names.select(F.col("cluster_id").alias(f"{side}_cluster"), F.col("_names").alias(f"{side}_names"))
        flows = flows.join(named, f"{side}_cluster", "left").withColumn(f"{side}_names", F.coalesce(f"{side}_names", F.array().cast("array<string>")))
    return flows.select("from_cluster", "to_cluster", "tx_count", "value", "from_names", "to_names")


def settle(links: pd.DataFrame, outside: pd.DataFrame) -> pd.DataFrame:
    """Shares of the transactions of one block, parents first, given those of parents in other blocks.

    Repeated until nothing changes, so that links in a circle settle too.
    """
    codes, ids = pd.factorize(pd.concat([links["child"], links["parent"], outside["parent"]], ignore_index=True))
    n = len(links)
    child, parent = codes[:n], codes[n : 2 * n]
    share = np.zeros(len(ids))
    share[codes[2 * n :]] = outside["share"]
    base = np.bincount(child, links["base"], len(ids))
    order = np.argsort(child, kind="stable")
    own = np.unique(child)
    # a node's links lie at first[node] to first[node + 1]; views of arrays take far less memory than lists
    first = memoryview(np.searchsorted(child[order], np.arange(len(ids) + 1)))
    parents, weights = memoryview(parent[order]), memoryview(links["weight"].to_numpy(dtype=float)[order])
    ordered, seen = array("q"), bytearray(len(ids))
    for start in own.tolist():
        stack = [start]
        while stack:
            node = stack.pop()
            if node < 0:  # all its parents are done
                ordered.append(~node)
            elif not seen[node]:
                seen[node] = 1
                stack.append(~node)
                for parent_node in parents[first[node] : first[node + 1]]:
                    if not seen[parent_node] and first[parent_node] < first[parent_node + 1]:
                        stack.append(parent_node)
    values, base, change = memoryview(share), memoryview(base), 1.0
    while change > SETTLED:
        change = 0.0
        for node in ordered:
            own_links = slice(first[node], first[node + 1])
            new = base[node] + sum(w * values[p] for p, w in zip(parents[own_links], weights[own_links], strict=True))
            change, values[node] = max(change, abs(new - values[node])), new
    return pd.DataFrame({"block": links["block"].iloc[0], "transaction_id": ids[own], "share": share[own]})


def tainted_shares(marked: DataFrame, transaction_times: DataFrame, inputs: DataFrame, outputs: DataFrame, block_links: int = BLOCK_LINKS) -> DataFrame:
    """Share of each spending transaction's coins that stems from the ``marked`` addresses, followed to its end."""
    spent = resolve_outpoints(inputs, outputs).where(F.col("amount") > 0)
    spent = spent.join(marked.select("address", F.lit(True).alias("_marked")).distinct(), "address", "left")
    tainted = F.when(F.col("_marked"), F.col("amount")).otherwise(0)
    pairs = spent.groupBy(F.col("transaction_id").alias("child"), F.col("previous_outpoint_hash").alias("parent")).agg(F.sum("amount").alias("_all"), F.sum(tainted).alias("_tainted"))
    total = F.sum("_all").over(Window.partitionBy("child"))
    times = transaction_times.groupBy(F.col("transaction_id").alias("child")).agg(F.min("block_time").alias("_time"))
    links = pairs.select("child", "parent", ((F.col("_all") - F.col("_tainted")) / total).alias("weight"), (F.col("_tainted") / total).alias("base"))
    links = links.join(times, "child", "left").checkpoint()
    blocks = links.count() // block_links + 1
    links = links.repartitionByRange(blocks, "_time", "child").select(F.spark_partition_id().alias("block"), "child", "parent", "weight", "base").checkpoint()
    owners = links.select(F.col("child").alias("parent"), F.col("block").alias("_owner")).distinct()
    borders = links.join(owners, "parent").where(F.col("block") != F.col("_owner")).select("parent", "block").distinct().checkpoint()

    kind = "block int, transaction_id binary, share double"
    shares, active = links.sparkSession.createDataFrame([], kind), links.select("block").distinct()
    while True:
        outside = borders.join(active, "block", "left_semi").join(shares.select(F.col("transaction_id").alias("parent"), "share"), "parent")
        outside = outside.toDF(*outside.columns)  # new column identities: both sides of the cogroup stem from the links
        solved = links.join(active, "block", "left_semi").groupBy("block").cogroup(outside.groupBy("block")).applyInPandas(settle, kind).checkpoint()
        before = shares.select("transaction_id", F.col("share").alias("_before"))
        changed = solved.join(before, "transaction_id", "left").where(F.abs(F.col("share") - F.coalesce("_before", F.lit(0.0))) > SETTLED)
        shares = shares.join(active, "block", "left_anti").unionByName(solved).checkpoint()
        active = borders.join(changed.select(F.col("transaction_id").alias("parent")), "parent", "left_semi").select("block").distinct().checkpoint()
        if active.isEmpty():
            return shares.select("transaction_id", "share")


def tainted_balances(marked: DataFrame, shares: DataFrame, utxo: DataFrame) -> DataFrame:
    """Balance of every address and the part of it that stems from the ``marked`` addresses."""
    coins = utxo.where(F.col("address").isNotNull()).join(shares, "transaction_id", "left")
    sums = coins.groupBy("address").agg(
        F.coalesce(F.sum("amount"), F.lit(0)).cast("bigint").alias("balance"), F.coalesce(F.sum(F.col("amount") * F.coalesce("share", F.lit(0.0))), F.lit(0.0)).alias("_part")
    )
    flagged = sums.join(marked.select("address", F.lit(True).alias("_marked")).distinct(), "address", "left")
    return flagged.select("address", "balance", F.when(F.col("_marked"), F.col("balance").cast("double")).otherwise(F.col("_part")).alias("tainted_balance"))


# --------------------------------------------------------------------------
# Jobs over a legacy export folder
# --------------------------------------------------------------------------


def mining_rewards_job(spark: SparkSession, legacy_dir: str) -> DataFrame:
    x = LegacyExport(spark, legacy_dir)
    return mining_rewards(x.accepted_ids, x.migrated_inputs, x.migrated_outputs)


def unspent_value_by_age_job(spark: SparkSession, legacy_dir: str) -> DataFrame:
    x = LegacyExport(spark, legacy_dir)
    return unspent_value_by_age(x.transaction_times, x.migrated_inputs, x.migrated_outputs)


def rebuild_address_map_job(spark: SparkSession, legacy_dir: str) -> DataFrame:
    """Write addresses_transactions without the legacy map; values that the migration refuses fail here too."""
    x = LegacyExport(spark, legacy_dir)
    require_primary_key(x.transaction_times, ["transaction_id"], "transactions")
    for rows in (convert_inputs(x.inputs), convert_outputs(x.outputs)):
        rows.agg(F.bit_xor(F.xxhash64(*rows.columns))).collect()  # converts every value, so that bad ones raise
    rebuilt = rebuild_address_map(x.transaction_times, x.migrated_inputs, x.migrated_outputs)
    return publish_one(spark, store.fresh_location(spark, "rebuilt-address-map"), "addresses_transactions", rebuilt)


def owner_flows_job(spark: SparkSession, legacy_dir: str) -> DataFrame:
    x = LegacyExport(spark, legacy_dir)
    clusters = address_clusters(x.migrated_inputs, x.migrated_outputs)
    return owner_flows(clusters, known_addresses(x.labels), x.accepted_ids, x.migrated_inputs, x.migrated_outputs)


def tainted_balances_job(spark: SparkSession, legacy_dir: str, addresses: list[str] | None = None) -> DataFrame:
    """Taint from ``addresses`` (without prefix), or else from all addresses whose coins were spent twice."""
    x = LegacyExport(spark, legacy_dir)
    if addresses is None:
        twice = double_spends(x.migrated_inputs, x.accepted_ids).select(F.col("previous_outpoint_hash").alias("transaction_id"), F.col("previous_outpoint_index").alias("index"))
        spent_twice = x.migrated_outputs.join(twice, ["transaction_id", "index"], "left_semi")
        marked = spent_twice.select(F.col("script_public_key_address").alias("address")).where(F.col("address").isNotNull()).distinct().checkpoint()
    else:
        marked = spark.createDataFrame([(a,) for a in addresses], "address string")
    shares = tainted_shares(marked, x.transaction_times, x.migrated_inputs, x.migrated_outputs)
    return tainted_balances(marked, shares, utxo_set(x.accepted_ids, x.migrated_inputs, x.migrated_outputs))
