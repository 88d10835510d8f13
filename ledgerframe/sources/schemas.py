"""Declared schemas of the legacy ledger tables and of the version-1 target tables.

Every table is read and written under one of these explicit ``StructType``s;
nothing is inferred.  Keys, required columns and length limits are kept next to
the schema so the checks and the migration use a single source of truth.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: StructType
    key: tuple[str, ...]
    required: tuple[str, ...] = ()
    max_length: dict[str, int] = field(default_factory=dict)
    unique: tuple[tuple[str, ...], ...] = ()

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


def _schema(*cols: tuple[str, DataType]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in cols])


_S, _I, _L, _D, _B, _Y, _H = StringType(), IntegerType(), LongType(), DoubleType(), BooleanType(), BinaryType(), ShortType()

LEGACY: dict[str, TableSpec] = {
    "vars": TableSpec("vars", _schema(("key", _S), ("value", _S)), ("key",), required=("value",)),
    "blocks": TableSpec(
        "blocks",
        _schema(
            ("hash", _S),
            ("accepted_id_merkle_root", _S),
            ("difficulty", _D),
            ("is_chain_block", _B),
            ("merge_set_blues_hashes", ArrayType(_S)),
            ("merge_set_reds_hashes", ArrayType(_S)),
            ("selected_parent_hash", _S),
            ("bits", _I),
            ("blue_score", _L),
            ("blue_work", _S),
            ("daa_score", _L),
            ("hash_merkle_root", _S),
            ("nonce", _S),
            ("parents", ArrayType(_S)),
            ("pruning_point", _S),
            ("timestamp", TimestampNTZType()),
            ("utxo_commitment", _S),
            ("version", _I),
        ),
        ("hash",),
    ),
    "transactions": TableSpec(
        "transactions",
        _schema(
            ("transaction_id", _S),
            ("subnetwork_id", _S),
            ("hash", _S),
            ("mass", _S),
            ("block_hash", ArrayType(_S)),
            ("block_time", _L),
            ("is_accepted", _B),
            ("accepting_block_hash", _S),
        ),
        ("transaction_id",),
    ),
    "transactions_inputs": TableSpec(
        "transactions_inputs",
        _schema(
            ("id", _L),
            ("transaction_id", _S),
            ("index", _I),
            ("previous_outpoint_hash", _S),
            ("previous_outpoint_index", _I),
            ("signature_script", _S),
            ("sig_op_count", _I),
        ),
        ("id",),
    ),
    "transactions_outputs": TableSpec(
        "transactions_outputs",
        _schema(
            ("id", _L),
            ("transaction_id", _S),
            ("index", _I),
            ("amount", _L),
            ("script_public_key", _S),
            ("script_public_key_address", _S),
            ("script_public_key_type", _S),
            ("accepting_block_hash", _S),
        ),
        ("id",),
    ),
    "tx_id_address_mapping": TableSpec(
        "tx_id_address_mapping",
        _schema(("id", _L), ("transaction_id", _S), ("address", _S), ("block_time", _L), ("is_accepted", _B)),
        ("id",),
        required=("transaction_id", "address", "block_time"),
        max_length={"transaction_id": 64, "address": 70},
        unique=(("transaction_id", "address"),),
    ),
}

# The label feed that fills addresses_known.
ADDRESS_LABELS = TableSpec(
    "address_labels",
    _schema(("label_id", _L), ("address", _S), ("name", _S), ("source", _S), ("updated_at", TimestampNTZType())),
    ("label_id",),
)

LEGACY_TABLES = ("vars", "blocks", "transactions", "transactions_inputs", "transactions_outputs", "tx_id_address_mapping")

TARGET: dict[str, TableSpec] = {
    "vars": TableSpec("vars", _schema(("key", _S), ("value", _S)), ("key",), required=("value",)),
    "chain_blocks": TableSpec("chain_blocks", _schema(("block_hash", _Y)), ("block_hash",)),
    "blocks": TableSpec(
        "blocks",
        _schema(
            ("hash", _Y),
            ("accepted_id_merkle_root", _Y),
            ("difficulty", _D),
            ("merge_set_blues_hashes", ArrayType(_Y)),
            ("merge_set_reds_hashes", ArrayType(_Y)),
            ("selected_parent_hash", _Y),
            ("bits", _L),
            ("blue_score", _L),
            ("blue_work", _Y),
            ("daa_score", _L),
            ("hash_merkle_root", _Y),
            ("nonce", _Y),
            ("parents", ArrayType(_Y)),
            ("pruning_point", _Y),
            ("timestamp", _L),
            ("utxo_commitment", _Y),
            ("version", _H),
        ),
        ("hash",),
    ),
    "subnetworks": TableSpec("subnetworks", _schema(("id", _I), ("subnetwork_id", _S)), ("id",), required=("subnetwork_id",)),
    "blocks_transactions": TableSpec(
        "blocks_transactions", _schema(("block_hash", _Y), ("transaction_id", _Y)), ("block_hash", "transaction_id")
    ),
    "transactions_acceptances": TableSpec(
        "transactions_acceptances", _schema(("transaction_id", _Y), ("block_hash", _Y)), ("transaction_id",)
    ),
    "transactions": TableSpec(
        "transactions",
        _schema(("transaction_id", _Y), ("subnetwork_id", _I), ("hash", _Y), ("mass", _I), ("payload", _Y), ("block_time", _L)),
        ("transaction_id",),
    ),
    "transactions_inputs": TableSpec(
        "transactions_inputs",
        _schema(
            ("transaction_id", _Y),
            ("index", _H),
            ("previous_outpoint_hash", _Y),
            ("previous_outpoint_index", _H),
            ("signature_script", _Y),
            ("sig_op_count", _H),
        ),
        ("transaction_id", "index"),
    ),
    "transactions_outputs": TableSpec(
        "transactions_outputs",
        _schema(("transaction_id", _Y), ("index", _H), ("amount", _L), ("script_public_key", _Y), ("script_public_key_address", _S)),
        ("transaction_id", "index"),
    ),
    "addresses_transactions": TableSpec(
        "addresses_transactions", _schema(("address", _S), ("transaction_id", _Y), ("block_time", _L)), ("address", "transaction_id")
    ),
    "addresses_known": TableSpec("addresses_known", _schema(("address", _S), ("name", _S)), ("address",), required=("name",)),
}

# Order in which a full migration reports (and writes) its target tables.
TARGET_TABLES = (
    "vars",
    "chain_blocks",
    "blocks",
    "subnetworks",
    "blocks_transactions",
    "transactions_acceptances",
    "transactions",
    "transactions_inputs",
    "transactions_outputs",
    "addresses_transactions",
    "addresses_known",
)

SCHEMA_VERSION_KEY = "schema_version"
SCHEMA_VERSION = "1"
# Characters of network prefix the migration cuts from addresses ("chain:").
ADDRESS_PREFIX_LENGTH = 6
