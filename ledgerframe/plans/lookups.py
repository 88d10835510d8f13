"""Lookups that the legacy indexes served: by key set, by address, by score and by time.

Key-set parameters are given either as a Python list of texts or as a DataFrame
with one text column; hex parameters are decoded under the same strict rule as
the data (so case and surrounding white space do not matter).  Lookups are
semi-joins against the keys as given: Spark's statistics pick a broadcast or a
shuffle join, and as neither side is aggregated first, it can split a hot key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerframe.functions import epoch_millis, hex_to_binary, strip_prefix
from ledgerframe.plans import migrate
from ledgerframe.plans.export import LegacyExport
from ledgerframe.sources import tables as store
from ledgerframe.sources.schemas import ADDRESS_PREFIX_LENGTH, TARGET


def key_set(spark: SparkSession, keys, decode_hex: bool) -> DataFrame:
    """One-column DataFrame ``_k`` of the parameter keys (decoded when hex), nulls left out; keys may repeat."""
    df = keys.select(F.col(keys.columns[0]).alias("_k")) if isinstance(keys, DataFrame) else spark.createDataFrame([(k,) for k in keys], "_k string")
    if decode_hex:
        df = df.select(hex_to_binary("_k", "lookup parameter").alias("_k"))
    return df.where(F.col("_k").isNotNull())


def semi_join(df: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    return df.join(keys, df[column] == keys["_k"], "left_semi")


def blocks_by_blue_score(blocks: DataFrame, lo: int, hi: int, chain_only: bool = False) -> DataFrame:
    """Blocks with ``lo <= blue_score <= hi`` ascending (optionally only flagged chain blocks)."""
    cond = F.col("blue_score").between(lo, hi)
    if chain_only:
        cond = cond & F.coalesce(F.col("is_chain_block"), F.lit(False))
    return (
        blocks.where(cond)
        .select(hex_to_binary("hash", "blocks.hash").alias("hash"), "blue_score", "daa_score", epoch_millis("timestamp").alias("timestamp"))
        .orderBy(F.col("blue_score").asc(), F.col("hash").asc())
    )


def _ranked_top(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def latest_transactions(transactions: DataFrame, n: int, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """The ``n`` newest transactions (NULL block_time first unless a range is set)."""
    df = transactions.select(hex_to_binary("transaction_id", "transactions.transaction_id").alias("transaction_id"), "block_time")
    if lo is not None:
        df = df.where(F.col("block_time") >= lo)
    if hi is not None:
        df = df.where(F.col("block_time") <= hi)
    out = _ranked_top(df, [F.col("block_time").desc_nulls_first(), F.col("transaction_id").asc()], n)
    return out.select("transaction_id", "block_time", "rank")


def latest_address_activity(address_map: DataFrame, n: int, lo: int | None = None, hi: int | None = None) -> DataFrame:
    df = address_map
    if lo is not None:
        df = df.where(F.col("block_time") >= lo)
    if hi is not None:
        df = df.where(F.col("block_time") <= hi)
    order = [F.col("block_time").desc_nulls_first(), F.col("address").asc(), F.col("transaction_id").asc()]
    return _ranked_top(df, order, n).select("address", "transaction_id", "block_time", "rank")


def transactions_containing_block(transactions: DataFrame, hashes: DataFrame) -> DataFrame:
    """Legacy array membership: (transaction, element) pairs whose decoded element is in ``hashes``."""
    elems = transactions.select(
        hex_to_binary("transaction_id", "transactions.transaction_id").alias("transaction_id"),
        F.explode("block_hash").alias("_e"),
    ).select("transaction_id", hex_to_binary("_e", "transactions.block_hash").alias("block_hash"))
    return semi_join(elems, "block_hash", hashes)


def block_transactions(bridge: DataFrame, hashes: DataFrame) -> DataFrame:
    return semi_join(bridge, "block_hash", hashes).select("block_hash", "transaction_id")


def transaction_blocks(bridge: DataFrame, tx_ids: DataFrame) -> DataFrame:
    return semi_join(bridge, "transaction_id", tx_ids).select("transaction_id", "block_hash")


def accepted_by_block(acceptances: DataFrame, hashes: DataFrame) -> DataFrame:
    return semi_join(acceptances, "block_hash", hashes).select("block_hash", "transaction_id")


def rows_of_transactions(df: DataFrame, tx_ids: DataFrame) -> DataFrame:
    """Rows of a migrated table (inputs, outputs, address map) of the given transactions."""
    return semi_join(df, "transaction_id", tx_ids)


def outputs_by_address(outputs: DataFrame, addresses: DataFrame) -> DataFrame:
    return semi_join(outputs, "script_public_key_address", addresses)


def address_history(
    mapping: DataFrame,
    addresses: DataFrame,
    lo: int | None = None,
    hi: int | None = None,
    accepted: bool | None = None,
) -> DataFrame:
    """Transactions of the given (prefix-less) addresses in address, time, id order."""
    df = mapping
    if lo is not None:
        df = df.where(F.col("block_time") >= lo)
    if hi is not None:
        df = df.where(F.col("block_time") <= hi)
    if accepted is not None:
        df = df.where(F.col("is_accepted") == F.lit(accepted))
    conv = df.select(
        strip_prefix("address", ADDRESS_PREFIX_LENGTH).alias("address"),
        hex_to_binary("transaction_id", "tx_id_address_mapping.transaction_id").alias("transaction_id"),
        "block_time",
    )
    return semi_join(conv, "address", addresses).orderBy("address", "block_time", "transaction_id")


def write_clustered_address_map(spark: SparkSession, mapping: DataFrame, location: str) -> DataFrame:
    """Migrate the address map and write it range-clustered on (address, block_time).

    Reads by address and time range then touch few files and row groups; the
    hot address is spread over several files by its block_time.
    """
    df = migrate.migrate_address_map(mapping, check_keys=False)  # the written copy is checked before it is published
    run_id = store.new_run_id()
    path = store.staged_path(location, "addresses_transactions", run_id)
    ranges = store.spreading_ranges(df, "address")
    store.write_clustered(df, path, ["address", "block_time", "transaction_id"], ["address", "transaction_id"], ranges)
    rows = migrate.validate_staged(spark, "addresses_transactions", path)
    store.publish(spark, location, [("addresses_transactions", path, rows)], run_id)
    return spark.read.schema(TARGET["addresses_transactions"].schema).parquet(path)


def layout(table: str) -> tuple[list[Column], Column]:
    """Sort order of a table that is laid out for reads, and the same order as one value that ascends."""
    if table == "blocks":
        score = F.col("blue_score")
        return [score.asc_nulls_last()], F.struct(score.isNull().alias("last"), score.alias("value"))
    if table == "transactions":
        time = F.col("block_time")
        return [time.desc_nulls_first()], F.struct(time.isNotNull().alias("last"), (-time).alias("value"))
    columns = ["address", "block_time", "transaction_id"]
    return [F.col(c).asc() for c in columns], F.struct(*columns)


def overlapping_files(df: DataFrame, key: Column) -> DataFrame:
    """One row ``row_count, overlapping_files`` for a table in files: how many files share more than an end value with another.

    Only the smallest and largest key of each file are compared.
    """
    ranges = df.select(F.col("_metadata.file_path").alias("path"), key.alias("key")).groupBy("path").agg(
        F.min("key").alias("lo"), F.max("key").alias("hi"), F.count(F.lit(1)).alias("n")
    )
    wide = F.col("lo") < F.col("hi")
    starts = ranges.groupBy("lo").agg(F.max("hi").alias("far"), F.count_if(wide).alias("wide"))
    order = Window.orderBy("lo")
    starts = starts.select("lo", "wide", F.max("far").over(order.rowsBetween(Window.unboundedPreceding, -1)).alias("before"), F.lead("lo").over(order).alias("after"))
    shared = (F.col("before") > F.col("lo")) | (F.col("after") < F.col("hi")) | (wide & (F.col("wide") > 1))
    return ranges.join(starts, "lo").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("row_count"), F.count_if(shared).alias("overlapping_files"))


def write_clustered_tables(spark: SparkSession, tables: dict[str, DataFrame], location: str) -> DataFrame:
    """Write migrated tables sorted across files, so that a narrow range is read from few of them.

    ``tables`` has ``blocks`` (by blue score), ``transactions`` (newest first) and
    ``addresses_transactions`` (by address and time).  Keys are checked before anything is
    published.  Returns ``table_name, row_count, overlapping_files``, read back from the files.
    """
    run_id, entries, found = store.new_run_id(), [], []
    for table, rows in tables.items():
        path, (order, key) = store.staged_path(location, table, run_id), layout(table)
        ranges = store.spreading_ranges(rows, "address") if table == "addresses_transactions" else None
        store.write_clustered(store.conform(rows, TARGET[table]), path, order, [TARGET[table].key[0]], ranges)
        entries.append((table, path, migrate.validate_staged(spark, table, path)))
        written = spark.read.schema(TARGET[table].schema).parquet(path)
        found.append(overlapping_files(written, key).select(F.lit(table).alias("table_name"), "row_count", "overlapping_files"))
    store.publish(spark, location, entries, run_id)
    return reduce(DataFrame.unionByName, found)


# --------------------------------------------------------------------------
# Jobs over a legacy export folder.  Their parameter sets come from the
# export itself: every legacy block hash or transaction id (so the lookup runs
# over the whole table), or the addresses of the label feed.
# --------------------------------------------------------------------------


def _all_block_hashes(x: LegacyExport) -> DataFrame:
    return key_set(x.spark, x.blocks.select("hash"), decode_hex=True)


def _all_transaction_ids(x: LegacyExport) -> DataFrame:
    return key_set(x.spark, x.transactions.select("transaction_id"), decode_hex=True)


def _labelled_addresses(x: LegacyExport) -> DataFrame:
    return key_set(x.spark, x.labels.select(strip_prefix("address", ADDRESS_PREFIX_LENGTH)), decode_hex=False)


def blocks_by_blue_score_job(spark: SparkSession, legacy_dir: str, lo: int = 0, hi: int = 2**63 - 1, chain_only: bool = False) -> DataFrame:
    return blocks_by_blue_score(LegacyExport(spark, legacy_dir).blocks, lo, hi, chain_only)


def latest_transactions_job(spark: SparkSession, legacy_dir: str, n: int = 100) -> DataFrame:
    return latest_transactions(LegacyExport(spark, legacy_dir).transactions, n)


def latest_address_activity_job(spark: SparkSession, legacy_dir: str, n: int = 100) -> DataFrame:
    return latest_address_activity(LegacyExport(spark, legacy_dir).address_map, n)


def transactions_containing_block_job(spark: SparkSession, legacy_dir: str) -> DataFrame:
    x = LegacyExport(spark, legacy_dir)
    return transactions_containing_block(x.transactions, _all_block_hashes(x))


def block_transactions_job(spark: SparkSession, legacy_dir: str) -> DataFrame:
    x = LegacyExport(spark, legacy_dir)
    return block_transactions(x.bridge, _all_block_hashes(x))


def transaction_blocks_job(spark: SparkSession, legacy_dir: str) -> DataFrame:
    x = LegacyExport(spark, legacy_dir)
    return transaction_blocks(x.bridge, _all_transaction_ids(x))


def accepted_by_block_job(spark: SparkSession, legacy_dir: str) -> DataFrame:
    x = LegacyExport(spark, legacy_dir)
    return accepted_by_block(x.acceptances, _all_block_hashes(x))


def inputs_of_transactions_job(spark: SparkSession, legacy_dir: str) -> DataFrame:
    x = LegacyExport(spark, legacy_dir)
    return rows_of_transactions(x.migrated_inputs, _all_transaction_ids(x))


def outputs_of_transactions_job(spark: SparkSession, legacy_dir: str) -> DataFrame:
    x = LegacyExport(spark, legacy_dir)
    return rows_of_transactions(x.migrated_outputs, _all_transaction_ids(x))


def addresses_of_transactions_job(spark: SparkSession, legacy_dir: str) -> DataFrame:
    x = LegacyExport(spark, legacy_dir)
    return rows_of_transactions(x.address_map, _all_transaction_ids(x)).select("transaction_id", "address", "block_time")


def outputs_by_address_job(spark: SparkSession, legacy_dir: str) -> DataFrame:
    x = LegacyExport(spark, legacy_dir)
    return outputs_by_address(x.migrated_outputs, _labelled_addresses(x))


def address_history_job(spark: SparkSession, legacy_dir: str) -> DataFrame:
    x = LegacyExport(spark, legacy_dir)
    return address_history(x.mapping, _labelled_addresses(x))


def write_clustered_address_map_job(spark: SparkSession, legacy_dir: str) -> DataFrame:
    x = LegacyExport(spark, legacy_dir)
    return write_clustered_address_map(spark, x.mapping, store.fresh_location(spark, "address-map-clustered"))


def subnetworks_by_text(subnetworks: DataFrame, texts: DataFrame) -> DataFrame:
    """Dictionary rows (id, subnetwork_id) of the given exact subnetwork texts."""
    return semi_join(subnetworks, "subnetwork_id", texts)


def subnetworks_by_text_job(spark: SparkSession, legacy_dir: str) -> DataFrame:
    """Dictionary rows of every subnetwork text that legacy transactions use."""
    transactions = LegacyExport(spark, legacy_dir).transactions
    return subnetworks_by_text(migrate.build_subnetworks(transactions), key_set(spark, transactions.select("subnetwork_id"), decode_hex=False))


def write_clustered_tables_job(spark: SparkSession, legacy_dir: str) -> DataFrame:
    x = LegacyExport(spark, legacy_dir)
    tables = {
        "blocks": migrate.migrate_blocks(x.blocks, check_keys=False),
        "transactions": migrate.migrate_transactions(x.transactions, check_keys=False),
        "addresses_transactions": x.address_map,
    }
    return write_clustered_tables(spark, tables, store.fresh_location(spark, "clustered"))
