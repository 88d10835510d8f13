"""Row conversions from the legacy schema to the version-1 schema.

These are pure projections (no shuffle).  Bad values raise inside the
projection, so every converted row is checked, including duplicates that a
later dedup drops.  The functions here do not check keys; the jobs in
``ledgerframe.plans.migrate`` add the key checks and the writes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerframe.functions import (
    hex_to_binary,
    narrow_to_smallint,
    parse_int,
    strip_prefix,
)
from ledgerframe.operators.columns import (
    convert_epoch_millis_columns,
    convert_hex_array_columns,
    convert_hex_columns,
    convert_padded_hex_columns,
    convert_text_bytes_columns,
    narrow_int_columns,
    widen_int_columns,
)
from ledgerframe.operators.reshape import add_null_column, filter_not_null, unnest_bridge
from ledgerframe.sources.schemas import ADDRESS_PREFIX_LENGTH, TARGET


def convert_blocks(blocks: DataFrame) -> DataFrame:
    """Legacy blocks (18 columns) to target blocks (17 columns), row for row, in one projection."""
    df = convert_hex_columns(blocks, ["hash", "accepted_id_merkle_root", "selected_parent_hash", "hash_merkle_root", "utxo_commitment"], "blocks")
    df = convert_padded_hex_columns(df, ["pruning_point"], "blocks")
    df = convert_hex_array_columns(df, ["merge_set_blues_hashes", "merge_set_reds_hashes", "parents"], "blocks")
    df = convert_text_bytes_columns(df, ["blue_work", "nonce"])
    df = convert_epoch_millis_columns(df, ["timestamp"])
    df = widen_int_columns(df, ["bits"])
    df = narrow_int_columns(df, ["version"], "blocks")
    return df.select(*TARGET["blocks"].columns)


def convert_bridge(transactions: DataFrame, null_elements_fail: bool = True) -> DataFrame:
    """One (block_hash, transaction_id) row per element of each block_hash array.

    A NULL element is a NULL key part of the bridge: it fails the conversion
    unless ``null_elements_fail`` is off (key reports count it instead).
    """
    exploded = unnest_bridge(transactions, ["transaction_id"], "block_hash", "block_hash")
    decoded = hex_to_binary("block_hash", "transactions.block_hash")
    if null_elements_fail:
        decoded = F.when(
            F.col("block_hash").isNull(), F.raise_error(F.lit("transactions.block_hash: null element")).cast("binary")
        ).otherwise(decoded)
    return exploded.select(
        decoded.alias("block_hash"),
        hex_to_binary("transaction_id", "transactions.transaction_id").alias("transaction_id"),
    )


def convert_acceptances(transactions: DataFrame) -> DataFrame:
    """Transactions with an accepting block, mapped to it (is_accepted is ignored)."""
    return filter_not_null(transactions, "accepting_block_hash").select(
        hex_to_binary("transaction_id", "transactions.transaction_id").alias("transaction_id"),
        hex_to_binary("accepting_block_hash", "transactions.accepting_block_hash").alias("block_hash"),
    )


def convert_transactions(transactions: DataFrame) -> DataFrame:
    """Compact transaction columns, still holding the subnetwork text."""
    compact = transactions.select(
        hex_to_binary("transaction_id", "transactions.transaction_id").alias("transaction_id"),
        F.col("subnetwork_id"),
        hex_to_binary("hash", "transactions.hash").alias("hash"),
        parse_int("mass", "transactions.mass").alias("mass"),
        F.col("block_time"),
    )
    with_payload = add_null_column(compact, "payload", "binary")
    return with_payload.select("transaction_id", "subnetwork_id", "hash", "mass", "payload", "block_time")


def convert_inputs(inputs: DataFrame, keep_id: bool = True) -> DataFrame:
    cols = [F.col("id")] if keep_id else []
    return inputs.select(
        *cols,
        hex_to_binary("transaction_id", "transactions_inputs.transaction_id").alias("transaction_id"),
        narrow_to_smallint("index", "transactions_inputs.index").alias("index"),
        hex_to_binary("previous_outpoint_hash", "transactions_inputs.previous_outpoint_hash").alias("previous_outpoint_hash"),
        narrow_to_smallint("previous_outpoint_index", "transactions_inputs.previous_outpoint_index").alias("previous_outpoint_index"),
        hex_to_binary("signature_script", "transactions_inputs.signature_script").alias("signature_script"),
        narrow_to_smallint("sig_op_count", "transactions_inputs.sig_op_count").alias("sig_op_count"),
    )


def convert_outputs(outputs: DataFrame, keep_id: bool = True, keep_type: bool = False) -> DataFrame:
    cols = [F.col("id")] if keep_id else []
    extra = [F.col("script_public_key_type")] if keep_type else []
    return outputs.select(
        *cols,
        hex_to_binary("transaction_id", "transactions_outputs.transaction_id").alias("transaction_id"),
        narrow_to_smallint("index", "transactions_outputs.index").alias("index"),
        F.col("amount"),
        hex_to_binary("script_public_key", "transactions_outputs.script_public_key").alias("script_public_key"),
        strip_prefix("script_public_key_address", ADDRESS_PREFIX_LENGTH).alias("script_public_key_address"),
        *extra,
    )


def convert_address_map(mapping: DataFrame) -> DataFrame:
    return mapping.select(
        strip_prefix("address", ADDRESS_PREFIX_LENGTH).alias("address"),
        hex_to_binary("transaction_id", "tx_id_address_mapping.transaction_id").alias("transaction_id"),
        F.col("block_time"),
    )
